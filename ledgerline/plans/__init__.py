"""The pipeline's jobs, each a function of ``(spark, data_dir)`` returning a DataFrame."""
