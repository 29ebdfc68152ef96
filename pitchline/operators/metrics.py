"""Registry-driven metrics.

The metric registry is a small configuration table (one row per plottable
metric; it does not grow with the data), so it is read to the driver once
and turned into column expressions. Mart rows never leave the executors.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.columns import season_label_ok

IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class Entry:
    id: str
    grain: str
    kind: str
    unit: str | None
    available_from: str | None
    precision: int | None
    expression: str | None
    higher_is_better: bool | None


LABEL = re.compile(r"^([0-9]{4})-([0-9]{2})$")


def first_season(label: str | None) -> int | None:
    """First season of a well-formed 'YYYY-YY' label (YY = (YYYY + 1) mod 100), else None."""
    m = LABEL.match(label or "")
    if not m or (int(m.group(1)) + 1) % 100 != int(m.group(2)):
        return None
    return int(m.group(1))


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


ARITHMETIC = {ast.Add: "try_add", ast.Sub: "try_subtract", ast.Mult: "try_multiply", ast.Div: "try_divide"}


def forgiving_sql(expression: str) -> str:
    """An arithmetic expression over columns as SQL that gives NULL, not an error, for a division by zero."""
    def sql(node: ast.expr) -> str:
        if isinstance(node, ast.BinOp) and type(node.op) in ARITHMETIC:
            return f"{ARITHMETIC[type(node.op)]}({sql(node.left)}, {sql(node.right)})"
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
            return f"(-{sql(node.operand)})"
        if isinstance(node, (ast.Name, ast.Constant)):
            return ast.unparse(node)
        raise ValueError(f"not an arithmetic expression: {expression}")

    return sql(ast.parse(expression.strip(), mode="eval").body)


def expression_sql(entry: Entry, columns: set[str]) -> str | None:
    """SQL for an entry's rounded expression, or None when it names other columns."""
    if entry.expression and expression_names(entry.expression) <= columns:
        return f"ROUND(CAST({forgiving_sql(entry.expression)} AS DOUBLE), {int(entry.precision or 0)})"
    return None


def value_sql(entry: Entry, columns: set[str]) -> str | None:
    """SQL for an entry's value over a mart, or None when it has none."""
    if entry.id in columns:
        return f"CAST(`{entry.id}` AS DOUBLE)"
    return expression_sql(entry, columns) if entry.kind == "constructed" else None


def item_sql(entry: Entry, value: str) -> str:
    """SQL for (metric_id, value), NULL before the entry is available."""
    return (f"named_struct('metric_id', {sql_text(entry.id)}, "
            f"'value', CAST(CASE WHEN {_available_sql(entry)} THEN {value} END AS DOUBLE))")


def panel_sql(entries: list[Entry], columns: set[str], value: Callable[[Entry, set[str]], str | None]) -> str:
    """SQL for the array of (metric_id, value) of all entries that have a value, by metric id."""
    found = [(e, value(e, columns)) for e in sorted(entries, key=lambda e: e.id)]
    items = [item_sql(e, sql) for e, sql in found if sql is not None]
    return f"CAST(array({', '.join(items)}) AS array<struct<metric_id:string,value:double>>)"


def _available_sql(entry: Entry) -> str:
    start = first_season(entry.available_from)
    return "FALSE" if start is None else f"season >= {start}"


def load_entries(registry: DataFrame) -> list[Entry]:
    """The registry's entries; repeated rows count once."""
    rows = registry.select(
        "id", "grain", "kind", "unit", "available_from", "precision", "expression", "higher_is_better"
    ).collect()
    return list(dict.fromkeys(Entry(*r) for r in rows))


def expression_names(expression: str | None) -> set[str]:
    """Identifiers named by a registry expression (numbers and operators skipped)."""
    return set(IDENT.findall(expression or ""))


def metric_values(spark: SparkSession, marts: dict[str, tuple[DataFrame, str]],
                  entries: list[Entry], carry: Sequence[str] = ()) -> DataFrame:
    """Long table (grain, competition, season, entity_id, metric_id, value),
    after the mart columns named in ``carry``.

    ``marts`` maps a grain to its mart and entity column. Each mart is
    scanned once; its rows are expanded to one row per registry entry with
    ``inline``, so no join is needed. Values are NULL before the entry's
    ``available_from`` and always when that label is malformed.
    """
    parts = []
    for grain, (mart, entity_col) in marts.items():
        cols = set(mart.columns)
        items = []
        for e in entries:
            if e.grain != grain:
                continue
            value = value_sql(e, cols)
            if value is None:
                continue
            items.append(item_sql(e, value))
        if not items:
            continue
        parts.append(mart.selectExpr(
            *carry, f"{sql_text(grain)} AS grain", "competition", "season", f"`{entity_col}` AS entity_id",
            f"inline(array({', '.join(items)}))",
        ))
    if not parts:
        return spark.createDataFrame(
            [], "grain string, competition string, season int, entity_id string, metric_id string, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constructed_metrics(spark: SparkSession, person_seasons: DataFrame, entries: list[Entry]) -> DataFrame:
    """Constructed person-season metrics at the registered precision."""
    cols = set(person_seasons.columns)
    items = []
    for e in entries:
        if e.grain != "person_season" or e.kind != "constructed":
            continue
        value = value_sql(e, cols)
        if value is None:
            continue
        items.append(f"named_struct('metric_id', {sql_text(e.id)}, 'value', {value})")
    if not items:
        return spark.createDataFrame(
            [], "person_id string, competition string, season int, metric_id string, value double")
    return person_seasons.selectExpr("person_id", "competition", "season", f"inline(array({', '.join(items)}))")


def mask_by_tier(club_seasons: DataFrame, entries: list[Entry], key: list[str]) -> DataFrame:
    """NULL each registered column in seasons before its entry is available.

    An entry with a malformed ``available_from`` masks its column in every
    season (fail closed). Key columns and unregistered columns pass through.
    """
    by_id: dict[str, list[Entry]] = {}
    for e in entries:
        if e.grain == "club_season":
            by_id.setdefault(e.id, []).append(e)
    out = []
    for c in club_seasons.columns:
        if c in key or c not in by_id:
            out.append(f"`{c}`")
            continue
        ok = " AND ".join(f"({_available_sql(e)})" for e in by_id[c])
        out.append(f"CASE WHEN {ok} THEN `{c}` END AS `{c}`")
    return club_seasons.selectExpr(*out)


def tier_honesty(club_seasons: DataFrame, entries: list[Entry], key: list[str]) -> DataFrame:
    """Club-season values present before their metric becomes available.

    Only entries with a well-formed label are checked; run this before
    masking, which would hide the values.
    """
    items = []
    for e in entries:
        if e.grain != "club_season" or e.id not in club_seasons.columns or e.id in key:
            continue
        start = first_season(e.available_from)
        if start is None:
            continue
        items.append(f"named_struct('metric_id', {sql_text(e.id)}, 'value', CAST(`{e.id}` AS BIGINT), "
                     f"'start', {start})")
    if not items:
        return club_seasons.sparkSession.createDataFrame(
            [], "competition string, season int, club_id string, metric_id string, value bigint")
    long = club_seasons.selectExpr(*[f"`{k}`" for k in key], f"inline(array({', '.join(items)}))")
    return long.filter((F.col("season") < F.col("start")) & F.col("value").isNotNull()).select(
        *key, "metric_id", "value")


def registry_coverage(registry: DataFrame, mart_columns: list[str]) -> DataFrame:
    """Findings (check, subject) on the registry against the club-season mart."""
    spark = registry.sparkSession
    cols = spark.createDataFrame([(c,) for c in mart_columns], "column string")
    club = registry.filter(F.col("grain") == "club_season")
    column_without_entry = cols.join(club, cols["column"] == club["id"], "left_anti").select(
        F.lit("column_without_entry").alias("check"), F.col("column").alias("subject"))
    entry_without_column = club.filter(F.col("kind") == "observed").join(
        cols, club["id"] == cols["column"], "left_anti").select(
        F.lit("entry_without_column").alias("check"), F.col("id").alias("subject"))
    r = registry
    bad_kind = r.filter(~F.coalesce(F.col("kind").isin("observed", "constructed"), F.lit(False))).select(
        F.lit("bad_kind").alias("check"), F.col("id").alias("subject"))
    ratio_observed = r.filter(F.col("unit").isin("ratio", "per_90") & (F.col("kind") == "observed")).select(
        F.lit("ratio_observed").alias("check"), F.col("id").alias("subject"))
    bad_from = r.filter(~season_label_ok(F.col("available_from"))).select(
        F.lit("bad_available_from").alias("check"), F.col("id").alias("subject"))
    no_def = r.filter(F.col("definition_url").isNull()).select(
        F.lit("no_definition").alias("check"), F.col("id").alias("subject"))
    out = column_without_entry
    for p in (entry_without_column, bad_kind, ratio_observed, bad_from, no_def):
        out = out.unionByName(p)
    return out.distinct()
