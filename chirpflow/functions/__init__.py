"""Column expressions shared by every operator.

They are plain ``pyspark.sql.Column`` builders, so they run inside the JVM,
take part in whole-stage code generation and work on batch and streaming
DataFrames alike.
"""
