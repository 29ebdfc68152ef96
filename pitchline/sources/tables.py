"""Load the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchline import schemas
from pitchline.session import prepare


class Tables:
    """Named access to the Parquet tables under one folder.

    ``Tables(spark, root).season_results`` reads
    ``<root>/season_results.parquet`` with its declared schema.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
