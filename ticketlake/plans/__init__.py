"""End-to-end jobs. Each job has a pure form over DataFrames and a ``*_job(spark, root)`` form that
reads the tables of dataset folder ``root``."""
