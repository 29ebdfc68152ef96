"""Mix sources to target weights.

A source's share of all tokens is raised to an exponent between 0 (all
sources equal) and 1 (shares as they are) and normalised. The exponent is
found by bisection: the smallest change from the given shares that reaches
a wanted entropy, or the flattest mix in which no source is read more than
``max_passes`` times as often as another.

The weights are then realised. The documents of a source are dealt into
blocks of about ``block_tokens`` tokens by a hash of their id. Each pass over
a source takes its blocks in a new random order until the source's budget is
spent, the last block only in part. The budget is the smallest at which
every source is used in full at least once, so no document is lost.

Definitions: a null source is a source of its own; an empty or null text has
no tokens and is used at least once. Repeated rows are dealt together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"
# Sources are names of collections. More than this is an error, not a cut.
MAX_SOURCES = 100_000
ALWAYS = float("inf")


def word_count(text: Column) -> Column:
    """Words between white space, a tokenizer-free measure of length."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _weights(shares: Column, exponent: Column) -> Column:
    total = _total(F.transform(shares, lambda s: F.pow(s, exponent)))
    return F.transform(shares, lambda s: F.pow(s, exponent) / total)


def source_weights(totals: DataFrame, max_passes: float | None = 2.0, entropy: float | None = None,
                   steps: int = 40) -> DataFrame:
    """Per source: ``number``, ``tokens``, ``share``, ``weight`` and ``passes``, how often it is read.

    ``totals`` has one row per source (``source``, ``tokens`` over 0). Give
    either ``max_passes`` or ``entropy`` (in nats). An entropy that no
    exponent reaches gives the nearest mix.
    """
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")
    listed = totals.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "tokens"))).alias("sources"))
    few = F.size("sources") <= MAX_SOURCES
    listed = listed.where(F.when(few, True).otherwise(F.raise_error(F.lit(f"more than {MAX_SOURCES} sources")).cast("boolean")))
    tokens = F.transform("sources", lambda s: s["tokens"].cast("double"))
    listed = listed.withColumn("all_tokens", _total(tokens))
    listed = listed.withColumn("shares", F.transform(tokens, lambda t: t / F.col("all_tokens")))

    def too_flat(exponent: Column) -> Column:
        weights = _weights(F.col("shares"), exponent)
        if max_passes is not None:
            passes = F.zip_with(weights, "shares", lambda w, s: w / s)
            return F.array_max(passes) > F.array_min(passes) * max_passes
        return -_total(F.transform(weights, lambda w: w * F.ln(w))) > entropy

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        flat = too_flat(middle)
        return F.struct(F.when(flat, middle).otherwise(span["low"]).alias("low"),
                        F.when(flat, span["high"]).otherwise(middle).alias("high"))

    whole = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    exponent = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), whole, halve, lambda span: span["high"])
    listed = listed.withColumn("exponent", exponent)
    listed = listed.withColumn("weights", _weights(F.col("shares"), F.col("exponent")))
    listed = listed.withColumn("ratios", F.zip_with("weights", "shares", lambda w, s: w / s))
    each = F.transform("sources", lambda s, i: F.struct(
        s["source"].alias("source"), i.alias("number"), s["tokens"].alias("tokens"),
        F.get("shares", i).alias("share"), F.get("weights", i).alias("weight"),
        (F.get("ratios", i) / F.array_min("ratios")).alias("passes")))
    return listed.select(F.inline(each))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_passes: float | None = 2.0, entropy: float | None = None,
                block_tokens: int = 100_000, seed: int = 0, with_rows: bool = True) -> DataFrame:
    """The mixed corpus: one row per use of a document.

    Columns: ``id``, ``source``, ``tokens``, ``pass`` (0, 1, ...), ``place``
    (the block's random place in that pass over its source) and, with
    ``with_rows``, ``row``: the input row.
    """
    columns = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("tokens")]
    narrow = stored(docs.select(*columns), "source-sizes")
    plan = source_weights(narrow.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), max_passes, entropy)
    plan = F.broadcast(plan.select(
        F.col("source").alias("of"), "number", "passes", F.col("tokens").alias("source_tokens"),
        F.ceil(F.col("tokens") / block_tokens).alias("blocks")))

    def dealt(frame: DataFrame) -> DataFrame:
        """Adds ``block``, a number of its own for each block of each source."""
        draw = F.xxhash64("id", F.lit(seed))
        block = F.shiftleft(F.col("number").cast("bigint"), 32) + F.pmod(draw, F.col("blocks"))
        # Sources without a token have no plan; their rows are only spread out.
        return frame.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
            "block", F.coalesce(block, -1 - F.pmod(draw, F.lit(1 << 20))))

    # A block is read in a pass as far as the source's budget for that pass goes.
    uses = dealt(narrow).where("number is not null").groupBy("number", "block", "passes", "source_tokens").agg(
        F.sum("tokens").alias("block_size"))
    last_pass = F.greatest(F.ceil(F.col("passes") - 1e-9) - 1, F.lit(0)).cast("int")
    uses = uses.withColumn("pass", F.explode(F.sequence(F.lit(0), last_pass)))
    uses = uses.withColumn("place", F.xxhash64("block", "pass", F.lit(seed)))
    ahead = Window.partitionBy("number", "pass").orderBy("place", "block").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("block_size").over(ahead), F.lit(0))
    room = (F.col("passes") - F.col("pass")) * F.col("source_tokens") - spent
    # The first pass is whole by construction; it is not left to rounding.
    uses = uses.withColumn("room", F.when(F.col("pass") == 0, F.lit(ALWAYS)).otherwise(room)).where("room > 0")
    uses = uses.groupBy("block").agg(F.collect_list(F.struct("pass", "place", "room")).alias("uses"))

    rows = docs.select(*columns, F.struct("*").alias("row")) if with_rows else narrow
    order = Window.partitionBy("block").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    once = F.array(F.struct(F.lit(0).alias("pass"), F.lit(0).cast("bigint").alias("place"), F.lit(ALWAYS).alias("room")))
    used = dealt(rows).join(uses, "block", "left").withColumn("before", before)
    used = used.withColumn("use", F.explode(F.coalesce("uses", once))).where("before < use.room")
    return used.select("id", "source", "tokens", "use.pass", "use.place", *["row"] * with_rows)
