"""Spans answered from monthly summaries are close to exact counts."""

from __future__ import annotations

import datetime as dt

from pitchline.operators import spans
from pitchline.sources.tables import Tables


def test_spans_are_close_to_exact_counts(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    rows = t.player_match_rows.unionByName(t.moved_player_rows).where("season >= 2023")
    months = {}
    for r in rows.select("row_source", "loaded_at", "player_ref", "club_name").collect():
        day = r["loaded_at"].date().replace(day=1)
        months.setdefault(r["row_source"], {}).setdefault(day, []).append((r["player_ref"], r["club_name"]))
    # The last month comes in a second delivery, which leaves the earlier files alone.
    table = str(tmp_path / "months")
    last = max(max(m) for m in months.values())
    spans.store_new_months(rows.where(rows["loaded_at"] < dt.datetime.combine(last, dt.time(), dt.timezone.utc)), table)
    before = {p for p in (tmp_path / "months").rglob("*.parquet")}
    summaries = spans.store_new_months(rows, table)
    assert all(f"month={last}" in str(p) for p in set((tmp_path / "months").rglob("*.parquet")) - before)
    found = spans.delivery_spans(summaries).collect()
    assert len(found) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for r in found:
        inside = [row for day, rows in months[r["row_source"]].items() if r["from_month"] <= day <= r["to_month"] for row in rows]
        assert r["rows"] == len(inside)
        for place, name in enumerate(("players", "clubs")):
            exact = len({row[place] for row in inside})
            assert abs(r[name] - exact) <= max(1, 0.05 * exact)
