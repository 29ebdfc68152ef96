"""Randomised check of the one-pass capture replay against the sequential
rules, over generated observation histories (made-up bodies and statuses)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchline.operators import ingest
from pitchline.schemas import FEED_LANDING
from tests.test_ingest import sequential_outcomes

observation = st.tuples(
    st.sampled_from(["P/a", "P/b"]),          # partition
    st.integers(min_value=0, max_value=4),    # run date (week number)
    st.integers(min_value=0, max_value=3),    # hour received
    st.sampled_from([200, 200, 200, 304, 404, 500]),
    st.sampled_from([b"A", b"B", b"C", b"", None]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=14))
def test_replay_matches_sequential_rules(spark, history):
    rows = []
    for i, (key, week, hour, status, body) in enumerate(history):
        run_date = dt.date(2025, 8, 4) + dt.timedelta(weeks=week)
        received = dt.datetime.combine(run_date, dt.time(hour, i % 60))
        rows.append(("spine", key, run_date, status, f"e{i}", body if status == 200 else None, received))
    want = sorted(sequential_outcomes([dict(zip(FEED_LANDING.fieldNames(), r)) for r in rows]),
                  key=lambda x: (x[1], x[2], x[3]))
    landing = spark.createDataFrame(rows, FEED_LANDING)
    got = sorted(((r.source, r.partition_key, r.run_date, r.received_at, r.status, r.content_sha256, r.outcome)
                  for r in ingest.outcomes(landing).collect()), key=lambda x: (x[1], x[2], x[3]))
    assert got == want
