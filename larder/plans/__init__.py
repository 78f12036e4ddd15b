"""Reports and jobs. Each query is a function of ``(spark, tables_dir)`` returning a DataFrame."""
