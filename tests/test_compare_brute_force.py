"""The registry-driven metric table and the comparison answers against a
plain-Python evaluation of the registry over the collected marts."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from pitchline.plans import league
from pitchline.plans.build import LeagueBuild

IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def first_season(label):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})", label or "")
    if not m or (int(m.group(1)) + 1) % 100 != int(m.group(2)):
        return None
    return int(m.group(1))


def evaluate(expression, row):
    names = set(IDENT.findall(expression))
    if any(row[n] is None for n in names):
        return None
    try:
        return float(eval(expression, {}, {n: row[n] for n in names}))
    except ZeroDivisionError:
        return None


def round_half_away(x, digits):
    if x is None:
        return None
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP))


def python_metric_values(b: LeagueBuild):
    registry = [r.asDict() for r in b.t.metric_registry.collect()]
    marts = {"club_season": ([r.asDict() for r in b.club_season.collect()], "club_id"),
             "person_season": ([r.asDict() for r in b.person_season.collect()], "person_id")}
    out = {}
    for grain, (rows, entity) in marts.items():
        if not rows:
            continue
        cols = set(rows[0])
        for e in registry:
            if e["grain"] != grain:
                continue
            if e["id"] in cols:
                kind = "column"
            elif e["kind"] == "constructed" and e["expression"] and set(IDENT.findall(e["expression"])) <= cols:
                kind = "expression"
            else:
                continue
            start = first_season(e["available_from"])
            for r in rows:
                if kind == "column":
                    v = None if r[e["id"]] is None else float(r[e["id"]])
                else:
                    v = round_half_away(evaluate(e["expression"], r), e["precision"] or 0)
                if start is None or r["season"] < start:
                    v = None
                out[(grain, r["competition"], r["season"], r[entity], e["id"])] = v
    return out


def test_metric_values_and_compare_by_hand(spark, sf001):
    b = LeagueBuild(spark, sf001)
    want = python_metric_values(b)
    got = {(r.grain, r.competition, r.season, r.entity_id, r.metric_id): r.value
           for r in league.metric_values(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9, (k, got[k], v)

    registry = {r.id: r for r in b.t.metric_registry.collect()}
    problems = {r.comparison_id for r in league.validate_comparisons(spark, sf001).collect()}
    requests = [r for r in b.t.comparison_requests.collect() if r.comparison_id not in problems]
    by_entity_season = {}
    for (grain, comp, season, entity, metric), v in want.items():
        by_entity_season.setdefault((grain, entity, season), set()).add(comp)
    expected = {}
    for q in requests:
        for entity in dict.fromkeys(q.entity_ids):
            for season in range(q.season_from, q.season_to + 1):
                comps = sorted(by_entity_season.get((q.grain, entity, season), {None}), key=str)
                for metric in dict.fromkeys(q.metric_ids):
                    start = first_season(registry[metric].available_from)
                    for comp in comps:
                        v = want.get((q.grain, comp, season, entity, metric))
                        reason = None if v is not None else (
                            "before_available_from" if start is None or season < start else "no_data")
                        expected[(q.comparison_id, entity, season, metric, comp)] = [v, reason, None]
    for (cid, entity, season, metric, comp), cell in expected.items():
        hib = registry[metric].higher_is_better
        if cell[0] is None or hib is None:
            continue
        peers = [c[0] for (c2, e2, s2, m2, _), c in expected.items()
                 if c2 == cid and s2 == season and m2 == metric and c[0] is not None]
        better = sum(1 for p in peers if (p > cell[0] if hib else p < cell[0]))
        cell[2] = 1 + better
    got = {(r.comparison_id, r.entity_id, r.season, r.metric_id, r.competition): [r.value, r.reason, r.rank]
           for r in league.compare(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, cell in expected.items():
        g = got[k]
        assert g[1:] == cell[1:], (k, g, cell)
        assert (g[0] is None and cell[0] is None) or abs(g[0] - cell[0]) < 1e-9
