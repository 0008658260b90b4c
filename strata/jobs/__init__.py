"""Job entry points: each function takes ``(spark, source_dir)``, reads the tables it
needs from ``source_dir/<table>.parquet`` and returns the result as a DataFrame."""
