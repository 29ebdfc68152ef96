"""Alias proposals for unresolved feed names, for a person to approve.

A proposal never approves itself: it carries evidence and a confidence,
and only ids that exist in the registry are proposed. Candidates come from
context shared with rows that are already resolved, by equi-joins: a club
name is compared with the clubs of the competition seasons it plays in, a
person's name with the people of the club seasons it plays for. The size
of a league or a squad bounds the candidates of a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def similarity(left: Column, right: Column) -> Column:
    """1 for equal names, 0 for names without a letter in place; case and punctuation do not count."""
    plain = [F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", "")) for name in (left, right)]
    return 1 - F.levenshtein(*plain) / F.greatest(*map(F.length, plain), F.lit(1))


def _agreeing(names: DataFrame, contexts: DataFrame, place: list[str], known_id: str, registry: DataFrame,
              entity_type: str) -> DataFrame:
    """Per name and candidate: the places where both occur, of all places of the name."""
    wanted = names.filter(F.col("entity_type") == entity_type).select("source", "raw_name")
    places = contexts.join(wanted, ["source", "raw_name"], "left_semi").select("source", "raw_name", *place).distinct()
    known = contexts.filter(F.col(known_id).isNotNull()).select(*place, F.col(known_id).alias("canonical_id")).distinct()
    hits = places.join(known, place).groupBy("source", "raw_name", "canonical_id").agg(F.count("*").alias("agreeing"))
    totals = places.groupBy("source", "raw_name").agg(F.count("*").alias("contexts"))
    hits = hits.join(totals, ["source", "raw_name"]).withColumn("entity_type", F.lit(entity_type))
    return hits.join(registry, ["canonical_id", "entity_type"])


def propose_aliases(unresolved: DataFrame, club_contexts: DataFrame, person_contexts: DataFrame,
                    entities: DataFrame) -> DataFrame:
    """The best candidates of every unresolved name, with confidence and evidence.

    ``club_contexts``: (source, raw_name, competition, season, club_id)
    rows, ``club_id`` NULL when the row's name is unresolved.
    ``person_contexts``: (source, raw_name, club_id, season, person_id).
    Confidence is the share of the name's contexts that the candidate
    shares, times the similarity of both names. A name without any
    candidate has one row with a NULL id and status ``unmatched``.
    """
    names = unresolved.select("source", "entity_type", "raw_name").distinct()
    registry = entities.select(F.col("entity_id").alias("canonical_id"), "entity_type", "name").distinct()
    hits = _agreeing(names, club_contexts, ["competition", "season"], "club_id", registry, "club").unionByName(
        _agreeing(names, person_contexts.filter(F.col("club_id").isNotNull()), ["club_id", "season"], "person_id",
                  registry, "person"))
    alike = similarity(F.col("raw_name"), F.col("name"))
    hits = hits.withColumn("alike", alike).withColumn("confidence", F.round(F.col("agreeing") / F.col("contexts") * alike, 3))
    # An id may be registered under several names; the closest counts.
    key = ["source", "entity_type", "raw_name"]
    hits = hits.groupBy(*key, "canonical_id").agg(F.max(F.struct("confidence", "alike", "agreeing", "contexts")).alias("h"))
    best = hits.select(*key, "canonical_id", "h.*").filter(F.col("confidence") > 0)
    best = best.withColumn("_rank", F.rank().over(Window.partitionBy(*key).orderBy(F.desc("confidence")))).filter("_rank = 1")
    place = F.when(F.col("entity_type") == "club", "competition seasons").otherwise("club seasons")
    evidence = F.format_string("shares %d of %d %s; names %d %% alike", "agreeing", "contexts", place,
                               F.round(F.col("alike") * 100).cast("int"))
    found = names.join(best, key, "left")
    matched = F.col("canonical_id").isNotNull()
    return found.select(
        *key, "canonical_id", "confidence",
        F.when(matched, evidence).otherwise("no registered name shares a place with it").alias("evidence"),
        F.when(matched, "proposed").otherwise("unmatched").alias("status"))
