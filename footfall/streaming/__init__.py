"""Materialized views that Structured Streaming updates incrementally as log lines arrive.

Log lines can arrive days late or have timestamps years in the future, so a watermark would drop data.
These streams therefore use no watermarks, and late data corrects earlier results. Spark's state store
holds only aggregates; state that grows with the number of requests is stored in Parquet tables.
"""
