"""Workflow metrics against plain-Python computations over the same pages."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

from pitchline.operators import workflow
from pitchline.schemas import API_PAGES
from pitchline.sources import api


def load_pages(spark, folder):
    return spark.read.schema(API_PAGES).parquet(os.path.join(folder, "api_pages.parquet"))


def iso(s):
    return None if s is None else dt.datetime.fromisoformat(s.replace("Z", "+00:00")).replace(tzinfo=None)


def python_prs(rows):
    pages = {}
    for r in rows:
        k = (r.repo, r.endpoint, r.page, r.body)
        pages[k] = max(pages.get(k, r.fetched_at), r.fetched_at)
    best = {}
    for (repo, endpoint, page, body), fetched in pages.items():
        if endpoint != "pulls?state=closed":
            continue
        for pr in json.loads(body):
            key = (repo, pr["number"])
            if key not in best or (fetched, page) > best[key][0]:
                best[key] = ((fetched, page), pr)
    return {k: v[1] for k, v in best.items()}, pages


def test_interventions_and_medians(spark, sf001):
    pages_df = load_pages(spark, sf001)
    prs, pages = python_prs(pages_df.collect())
    bots = set(workflow.BOT_LOGINS)
    kids = {}
    for (repo, endpoint, page, body), _ in pages.items():
        m = re.match(r"^pulls/([0-9]+)/(commits|reviews|comments)$", endpoint)
        if m:
            kids.setdefault((repo, int(m.group(1)), m.group(2)), []).extend(json.loads(body))
    want = set()
    hours = {}
    for (repo, number), pr in prs.items():
        if pr.get("merged_at") is None:
            continue
        commits = kids.get((repo, number, "commits"), [])
        human = sum(1 for c in commits if isinstance(c.get("author"), dict)
                    and c["author"].get("login") is not None and c["author"]["login"] not in bots)
        reviews = len(kids.get((repo, number, "reviews"), []))
        comments = len(kids.get((repo, number, "comments"), []))
        want.add((repo, number, human, reviews, comments, human + reviews + comments))
        if pr.get("created_at") is not None:
            secs = (iso(pr["merged_at"]) - iso(pr["created_at"])).total_seconds()
            h = float((Decimal(str(secs)) / Decimal(3600)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            hours.setdefault(repo, []).append(h)
    scanned = api.scan_api_pages(pages_df)
    got = {tuple(r) for r in workflow.pr_interventions(scanned, pages_df).collect()}
    assert got == want
    medians = {r.repo: (r.requests, r.median_hours) for r in workflow.lead_time_median(scanned).collect()}
    for repo, hs in hours.items():
        hs = sorted(hs)
        assert medians[repo] == (len(hs), hs[len(hs) // 2])


def test_upper_median_and_rounding(spark):
    # Made-up pull requests with lead times of 1 to 4 hours and 18 seconds.
    rows = [("r", i, "closed", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), True,
             [], None, None, None) for i, h in enumerate([1, 2, 3, 4])]
    rows.append(("r", 9, "closed", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 18), True, [], None, None, None))
    schema = ("repo string, number bigint, state string, created_at timestamp, merged_at timestamp, merged boolean, "
              "labels array<string>, author_login string, head_ref string, milestone string")
    prs = spark.createDataFrame(rows, schema)
    r = workflow.lead_time_median(prs).first()
    # 0.005 hours (18 s) rounds half up to 0.01; sorted 0.01, 1, 2, 3, 4 has upper median 2
    assert (r.requests, r.median_hours) == (5, 2.0)
    even = workflow.lead_time_median(prs.filter("number < 4")).first()
    assert even.median_hours == 3.0


def test_report_ratios_half_up(spark):
    from pitchline.functions.columns import round_half_up_ratio
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 8), (5, 12), (0, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [0.13, 0.42, None, 0.67]


def test_approx_lead_time_quantiles_rank_bounds(spark, sf001):
    pages_df = load_pages(spark, sf001)
    prs, _ = python_prs(pages_df.collect())
    per_repo = {}
    for (repo, _n), pr in prs.items():
        if pr.get("merged_at") is not None and pr.get("created_at") is not None:
            per_repo.setdefault(repo, []).append((iso(pr["merged_at"]) - iso(pr["created_at"])).total_seconds() / 3600)
    got = {r.repo: r for r in workflow.approx_lead_time_quantiles(api.scan_api_pages(pages_df)).collect()}
    for repo, hs in per_repo.items():
        hs = sorted(hs)
        n = len(hs)
        for q, value in ((0.5, got[repo].p50_hours), (0.9, got[repo].p90_hours)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, h in enumerate(hs) if math.isclose(h, value, abs_tol=1e-9)]
            assert any(abs(rk - exact) <= 0.01 * n for rk in ranks), (repo, q, value)


def test_automation_report_by_hand(spark, sf001):
    from pitchline.plans import repos
    pages_df = load_pages(spark, sf001)
    prs, pages = python_prs(pages_df.collect())
    report = {r.repo: r for r in repos.automation_report_frame(spark, sf001).collect()}
    interventions = {(r.repo, r.number): r for r in
                     workflow.pr_interventions(api.scan_api_pages(pages_df), pages_df).collect()}
    for repo in {k[0] for k in pages}:
        merged = [k for k, pr in prs.items() if k[0] == repo and pr.get("merged_at") is not None]
        r = report[repo]
        assert r.merged_pull_requests == len(merged)
        autonomous = sum(1 for k in merged if interventions[k].human_commits == 0)
        assert (r.autonomous, r.human_touched) == (autonomous, len(merged) - autonomous)
        if merged:
            share = float((Decimal(autonomous) / Decimal(len(merged))).quantize(Decimal("0.001"), ROUND_HALF_UP))
            mean = float((Decimal(sum(interventions[k].interventions for k in merged)) / Decimal(len(merged)))
                         .quantize(Decimal("0.01"), ROUND_HALF_UP))
            assert (r.share_autonomous, r.interventions_mean) == (share, mean)
        else:
            assert r.share_autonomous is None and r.interventions_mean is None
        lanes = {}
        for k in merged:
            lane = "data" if "data" in [x["name"] for x in prs[k].get("labels") or []] else "code"
            lanes[lane] = lanes.get(lane, 0) + 1
        assert dict(r.merged_by_lane) == lanes


def test_reports_written_per_repository(spark, sf001, tmp_path):
    import json as js
    from pitchline.plans import repos
    out = str(tmp_path / "reports")
    report = repos.automation_report(spark, sf001, out=out)
    repos_seen = {r.repo for r in report.collect()}
    folders = [d for d in os.listdir(out) if d.startswith("repository=")]
    assert len(folders) == len(repos_seen)
    docs = []
    for d in folders:
        for f in os.listdir(os.path.join(out, d)):
            if f.endswith(".json"):
                docs += [js.loads(line) for line in open(os.path.join(out, d, f)) if line.strip()]
    assert sorted(d["repo"] for d in docs) == sorted(repos_seen)
