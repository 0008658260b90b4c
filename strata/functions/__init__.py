"""Column expressions: strict parsing, text cleaning, code decoding and standardising.

Every function takes and returns a ``pyspark.sql.Column`` built from native Spark
expressions, so it runs inside whole-stage code generation on the executors.
"""
