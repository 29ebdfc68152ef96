"""Values that change when a source may no longer be used."""

from __future__ import annotations

from pitchline.operators import ingest
from pitchline.plans import publish
from pitchline.plans.build import LeagueBuild


def values(build):
    return {tuple(r)[:5]: r["value"] for r in build.metric_values.select(
        "grain", "competition", "season", "entity_id", "metric_id", "value").collect()}


def test_values_without_withdrawn_sources(spark, sf0001):
    before, after = values(LeagueBuild(spark, sf0001)), values(LeagueBuild(spark, sf0001, without=["fantasy", "scrape-beta"]))
    wanted = {k: (before.get(k), after.get(k), k not in after) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    found = {tuple(r)[:5]: tuple(r)[5:] for r in publish.withdraw_source(spark, sf0001).collect()}
    assert found == wanted and {gone for *_, gone in wanted.values()} == {True, False}


def test_no_withdrawn_source_changes_nothing(spark, sf0001):
    register = (*ingest.REGISTER, ingest.RegisteredSource("scrape-beta", "cleared", False))
    assert publish.withdraw_source(spark, sf0001, register).isEmpty()
