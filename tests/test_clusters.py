"""Alias clusters equal those of a search from every id."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pitchline.operators import clusters


@pytest.fixture(scope="module")
def aliases():
    """Made-up aliases: a long chain, a spelling used for many ids, loose pairs, repeats and other types of the same name."""
    draw = random.Random(7)
    order = draw.sample(range(100, 160), 60)
    rows = [("person", f"chain{i}", f"p{order[i + step]}") for i in range(59) for step in (0, 1)]
    rows += [("person", "?", f"q{i}") for i in range(80)]
    rows += [(draw.choice(["club", "person"]), f"n{draw.randrange(60)}", f"c{draw.randrange(90)}") for _ in range(120)]
    return rows + rows[:50] + [("club", "chain3", "p100"), ("club", "Chain3", "p101")]


def by_search(aliases):
    names, ids = defaultdict(set), defaultdict(set)
    for kind, name, entity in aliases:
        names[kind, entity].add(name)
        ids[kind, name].add(entity)
    found = {}
    for kind, root in sorted(names):
        if (kind, root) in found:
            continue
        distance, level = {root: 0}, [root]
        for entity in level:
            for name in names[kind, entity]:
                for other in ids[kind, name] - distance.keys():
                    distance[other] = distance[entity] + 1
                    level.append(other)
        found |= {(kind, entity): (root, len(distance), d) for entity, d in distance.items()}
    return {key: value for key, value in found.items() if value[1] > 1}


@pytest.mark.parametrize("large", [0, 100, clusters.LARGE])
def test_clusters(spark, aliases, large, monkeypatch):
    monkeypatch.setattr(clusters, "LARGE", large)
    if large == 0:
        aliases = [row for row in aliases if "chain" not in row[1] or int(row[1][5:]) < 6]
    rows = clusters.alias_clusters(spark.createDataFrame(aliases, "entity_type string, raw_name string, canonical_id string")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:5] for r in rows} == by_search(aliases)
    links = set(aliases)
    for r in rows:
        path = r["path"]
        assert path[0] == r["cluster"] and path[-1] == r["entity_id"] and len(path) == 2 * r["distance"] + 1
        assert all((r["entity_type"], path[i], path[i + step]) in links for i in range(1, len(path), 2) for step in (-1, 1))
