"""Shared stages of the league build, assembled from the input tables.

``LeagueBuild`` wires the operators together once per data folder so that
each job reuses the same logical stages (staging, resolution, merge,
marts). Stages are lazy DataFrames; nothing runs until a job acts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import marts, metrics, players, reconcile
from pitchline.sources.results import scan_results_history, scan_season_files
from pitchline.session import shared_root, written
from pitchline.sources.tables import Tables


class LeagueBuild:
    def __init__(self, spark: SparkSession, root: str, loaded_until: dt.datetime | None = None,
                 entities: DataFrame | None = None, without: Collection[str] = ()):
        """``loaded_until`` leaves out per-season results rows and player rows loaded
        after that instant, rebuilding the state before the latest deliveries.

        ``entities`` (columns ``grain``, ``entity_id``) restricts the marts
        to those clubs and people. A club's season totals depend only on
        the matches it played and a person's only on their appearances, so
        the restricted marts hold exactly the same rows for those entities,
        while the merge and aggregation work shrinks to them.

        ``without`` names sources whose rows are left out: ``spine``, ``primary``,
        ``fantasy`` or ``shotmap``.
        """
        self.spark = spark
        self.t = Tables(spark, root)
        self.loaded_until = loaded_until
        self.entities = entities
        self.without = frozenset(without)

    def _ids(self, grain: str) -> DataFrame:
        return self.entities.filter(F.col("grain") == grain).select(F.col("entity_id").alias("_id")).distinct()

    def _delivered(self, rows: DataFrame) -> DataFrame:
        """Rows of a feed that had been loaded by ``loaded_until``."""
        return rows if self.loaded_until is None else rows.filter(F.col("loaded_at") <= F.lit(self.loaded_until))

    def _used(self, rows: DataFrame, source: F.Column) -> DataFrame:
        """Rows of sources that are not left out."""
        return rows.filter(~source.isin(*self.without)) if self.without else rows

    # results feeds
    @cached_property
    def spine(self) -> DataFrame:
        return scan_results_history(self._used(self.t.results_history, F.lit("spine")))

    @cached_property
    def primary(self) -> DataFrame:
        return scan_season_files(self._used(self._delivered(self.t.season_results), F.lit("primary")))

    @cached_property
    def aliases(self) -> DataFrame:
        return self.t.name_aliases

    @cached_property
    def staged(self) -> DataFrame:
        return reconcile.stage_results(self.spine, self.primary)

    @cached_property
    def resolved(self) -> DataFrame:
        return reconcile.resolve_staged(self.staged, self.aliases)

    @cached_property
    def detail(self) -> DataFrame:
        rows = self.resolved
        if self.entities is not None:
            # Both clubs are part of the match key, so every row can tell by itself.
            for side in ("home", "away"):
                named = self._ids("club_season").select(F.col("_id").alias(f"_{side}"))
                rows = rows.join(named, F.col(f"{side}_club_id") == F.col(f"_{side}"), "left")
            rows = rows.filter("_home IS NOT NULL OR _away IS NOT NULL").drop("_home", "_away")
        return reconcile.merge_detail(rows)

    @cached_property
    def merged(self) -> DataFrame:
        return reconcile.merge_matches(self.detail)

    @cached_property
    def club_season(self) -> DataFrame:
        out = marts.club_season(self.detail)
        if self.entities is not None:
            # the opponents of restricted clubs appear with partial seasons
            clubs = self._ids("club_season")
            out = out.join(clubs, out["club_id"] == clubs["_id"], "left_semi")
        return out

    # registry
    @cached_property
    def entries(self) -> list[metrics.Entry]:
        return metrics.load_entries(self.t.metric_registry)

    @cached_property
    def club_season_masked(self) -> DataFrame:
        return metrics.mask_by_tier(self.club_season, self.entries, marts.CLUB_SEASON_KEY)

    # players and shots
    @cached_property
    def staged_players(self) -> DataFrame:
        return players.stage_player_rows(self._used(self._delivered(self.t.player_match_rows), F.col("row_source")))

    @cached_property
    def resolved_players(self) -> DataFrame:
        return players.resolve_players(self.staged_players, self.aliases)

    @cached_property
    def appearances(self) -> DataFrame:
        rows = self.resolved_players
        if self.entities is not None:
            people = self._ids("person_season")
            rows = rows.join(people, rows["person_id"] == people["_id"], "left_semi")
        return players.appearances(rows)

    @cached_property
    def person_season(self) -> DataFrame:
        return players.person_season(self.appearances)

    @cached_property
    def staged_shots(self) -> DataFrame:
        return players.stage_shots(self.t.shot_rows)

    @cached_property
    def resolved_shots(self) -> DataFrame:
        return players.resolve_shots(self.staged_shots, self.aliases)

    @cached_property
    def xg(self) -> DataFrame:
        return players.xg_rollup(self.resolved_shots)

    @cached_property
    def metric_values(self) -> DataFrame:
        return metrics.metric_values(self.spark, {
            "club_season": (self.club_season, "club_id"),
            "person_season": (self.person_season, "person_id"),
        }, self.entries)

    def materialize(self, *stages: str) -> None:
        """Write the named stages once; what is built on them starts from the files."""
        for stage in stages:
            self.__dict__[stage] = written(getattr(self, stage), stage)

    def materialize_matches(self) -> None:
        """Write the merged matches once to the shared checkpoint folder.

        Jobs that read them many times (every quality gate does) then start
        from the written copy: the lineage is cut, and a lost executor does
        not send the whole resolve-and-merge back through the cluster.
        """
        shared_root(self.spark)
        self.__dict__.pop("merged", None)
        self.__dict__.pop("club_season", None)
        self.__dict__["detail"] = self.detail.checkpoint(eager=True)

    def per_source(self) -> DataFrame:
        return reconcile.per_source_matches(self.detail)

