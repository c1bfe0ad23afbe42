"""End-to-end jobs that read input paths and write output. The CLI runs them by name.

An input path ending in `.parquet` is read as the corresponding input table; any other path is read as
text. Each job returns the data it wrote and fails if the output directory already exists, unless it is
documented as resuming or updating existing output.
"""
