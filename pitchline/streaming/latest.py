"""Keep the latest delivery per key from a table read as a stream.

The state lives in Structured Streaming's state store: a streaming
aggregation keeps, per key, the greatest (order, values) struct. Each
micro-batch emits only the keys it changed ("update" mode); they are
appended to a changes table under the batch id, overwriting that batch's
partition if the batch is replayed after a failure, so a restart neither
repeats nor loses an update. The current table is the last change per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


BATCH_FILES = 200


def read_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``folder`` as a file stream with a declared schema.

    ``name`` is a pattern for the table's files or folders of files in ``folder``.
    A micro-batch reads at most ``max_files_per_trigger`` files; the rest wait
    for the next ones.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or BATCH_FILES)
    return reader.parquet(f"{folder.rstrip('/')}/{name}")


def run_latest_stream(stream: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                      changes_path: str, checkpoint: str,
                      on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run the stream over everything available, then stop.

    ``order`` columns rank deliveries (greatest wins, NULL lowest); the
    remaining ``values`` break exact ties deterministically.
    """
    agg = stream.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("v"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*keys, "v.*").withColumn("batch_id", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(changes_path))
        if on_batch is not None:
            on_batch(rows, batch_id)

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current(spark: SparkSession, changes_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest change per key: the current state of the upserted table."""
    ch = spark.read.parquet(changes_path)
    rest = [c for c in ch.columns if c not in keys and c != "batch_id"]
    g = ch.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("r"))
    return g.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])
