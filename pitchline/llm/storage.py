"""Reading text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pitchline.session import new_folder, prepare, ship_package

# Frees a query's shuffle files as soon as its result is written.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "4m"


def ready(spark: SparkSession) -> SparkSession:
    """Prepare a session for the text operators' Python code."""
    # Texts are large: small batches keep an executor's Python processes small.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ship_package(spark)
    return prepare(spark)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return ready(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def gathered(frame: DataFrame) -> pd.DataFrame:
    """A table of bounded size, such as counts by bucket, in the driver's memory.

    It is sent by columns whatever the session's settings are: one Python object
    for each row and value would take many times the memory.
    """
    return frame.toArrow().to_pandas()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back.

    Later steps then depend on files that outlive any executor, not on
    the work that made them.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
