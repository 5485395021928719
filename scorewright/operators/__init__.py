"""DataFrame -> DataFrame building blocks of the survey pipelines."""
