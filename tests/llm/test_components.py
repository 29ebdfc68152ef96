"""Components of chains, rings and trees, with few jobs for small graphs."""

from __future__ import annotations

import random

import pytest

from pitchline.llm import components as module
from pitchline.llm.components import connected_components
from pitchline.llm.storage import ready


def components_of(links):
    root = {node: node for link in links for node in link}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in root}


@pytest.fixture
def written_links(monkeypatch):
    """Counts how often links are written."""
    written = []

    def stored(frame, name, original=module.stored):
        written.append(name)
        return original(frame, name)

    monkeypatch.setattr(module, "stored", stored)
    return written


def test_small_graph_needs_no_rounds(spark, written_links):
    ready(spark)
    chain = [(i, i + 1) for i in range(200)] + [(1000, 999), (5000, 5001), (5001, 5002), (5000, 5002), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == components_of(chain)
    assert len(written_links) == 1


def test_links_of_a_component_in_many_tasks(spark, written_links):
    ready(spark)
    draw = random.Random(3)
    links = [(str(draw.randrange(900)), str(draw.randrange(900))) for _ in range(700)] + [(f"n{i}", f"n{i + 1}") for i in range(300)]
    links = [(a, b) for a, b in links if a != b]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == components_of(links)
    assert len(written_links) > 1
