"""End-to-end jobs: each reads the tables of a data folder and returns one
result DataFrame. Every job takes ``(spark, root)`` where ``root`` is the
folder holding the input tables as Parquet."""
