"""Query plan utilities shared by the operators: materialization, skew-aware joins, ranking and resumable stages."""
