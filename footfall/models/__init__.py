"""Machine learning models. Each writes its artifacts and evaluation metrics to an `output` directory."""
