"""Keep the latest delivery per key.

Feeds re-deliver rows: exact repeats and later corrections. The latest
delivery wins; among deliveries tied on the ordering, all must be equal,
otherwise the job stops naming the key. One shuffle on the key feeds a
sorted window that ranks the deliveries of each key; equality of tied
rows is checked with a 64-bit hash of the whole row over the same
window, so rows are never compared field by field. The hash is taken before
the shuffle, so columns that nothing else needs are not moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash of all columns of ``df`` but ``keys``."""
    # The hash skips NULLs, so which columns are NULL is hashed as well.
    return F.xxhash64(*[v for c in df.columns if c not in keys for v in (F.col(c), F.col(c).isNull())])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              label: str, check_ties: bool = True, hashed: str | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (NULL lowest).

    When ``check_ties`` is set, two different rows tied on ``order`` stop
    the job with an error naming ``label`` and the key. ``hashed`` names a column
    with the ``row_hash`` of rows that were shuffled before.
    """
    ranked = Window.partitionBy(*keys).orderBy(*[F.col(o).desc_nulls_last() for o in order])
    if not check_ties:
        return df.withColumn("_rn", F.row_number().over(ranked)).filter(F.col("_rn") == 1).drop("_rn")
    out = df.withColumn("_row", F.col(hashed) if hashed else row_hash(df, keys)).withColumn("_rn", F.row_number().over(ranked))
    out = out.withColumn("_top", F.rank().over(ranked) == 1) \
        .withColumn("_h", F.when(F.col("_top"), F.col("_row")))
    whole = Window.partitionBy(*keys)
    out = out.withColumn("_same", F.min("_h").over(whole) == F.max("_h").over(whole)).filter(F.col("_rn") == 1)
    key_text = F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL")))
                                   for k in keys])
    # A filter predicate is always evaluated, so the check survives column pruning.
    check = F.when(~F.col("_same"), F.raise_error(
        F.concat(F.lit(f"{label}: tied deliveries differ for "), key_text))).otherwise(F.lit(True))
    return out.filter(check).select(*df.columns)
