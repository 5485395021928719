"""End-to-end queries: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding the survey tables as `<name>.parquet`.
"""
