"""Paged JSON from a code host, flattened to typed rows.

Each page is one row, so a page is parsed on its own (concatenated pages
would be read as the first page only). Repeated pages with the same repo,
endpoint, page and body count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PULLS_ENDPOINT = "pulls?state=closed"
RUNS_ENDPOINT = "actions/runs?status=failure"

PULL_SCHEMA = (
    "array<struct<number:bigint,state:string,created_at:string,merged_at:string,"
    "labels:array<struct<name:string>>,user:struct<login:string>,head:struct<ref:string>,"
    "milestone:struct<title:string>>>"
)
RUN_FIELDS = "struct<id:bigint,name:string,status:string,conclusion:string,created_at:string>"
COMMIT_SCHEMA = "array<struct<author:struct<login:string>>>"
ANY_ARRAY_SCHEMA = "array<string>"
EVENT_SCHEMA = "array<struct<event:string,check_name:string,rule:string,created_at:string>>"

CHILD_ENDPOINT = r"^pulls/([0-9]+)/(commits|reviews|comments|timeline)$"


def page_digest(pages: DataFrame) -> DataFrame:
    """Pages with a digest of the body; repeats are recognised by the digest,
    so page bodies never need to be shuffled to drop them."""
    return pages.withColumn("body_sha", F.sha2(F.col("body"), 256))


def iso_instant(text) -> F.Column:
    """An ISO-8601 UTC instant such as 2025-09-07T08:53:13Z."""
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")


def scan_api_pages(pages: DataFrame) -> DataFrame:
    """One typed row per (repo, number) from the closed pull-request listings.

    When a number appears on several pages, the page fetched last wins.
    """
    p = pages.filter(F.col("endpoint") == PULLS_ENDPOINT)
    items = p.select("repo", "fetched_at", "page",
                     F.explode(F.from_json("body", PULL_SCHEMA)).alias("pr"))
    rows = items.select(
        "repo", F.col("pr.number").alias("number"), "fetched_at", "page",
        F.struct(
            F.col("pr.state").alias("state"),
            iso_instant(F.col("pr.created_at")).alias("created_at"),
            iso_instant(F.col("pr.merged_at")).alias("merged_at"),
            F.coalesce(F.transform("pr.labels", lambda x: x["name"]),
                       F.array().cast("array<string>")).alias("labels"),
            F.col("pr.user.login").alias("author_login"),
            F.col("pr.head.ref").alias("head_ref"),
            F.col("pr.milestone.title").alias("milestone"),
        ).alias("v"),
    )
    latest = rows.groupBy("repo", "number").agg(
        F.max_by("v", F.struct("fetched_at", "page")).alias("v"))
    return latest.select(
        "repo", "number", "v.state", "v.created_at", "v.merged_at",
        F.col("v.merged_at").isNotNull().alias("merged"),
        "v.labels", "v.author_login", "v.head_ref", "v.milestone",
    )


def scan_run_pages(pages: DataFrame) -> DataFrame:
    """One row per (repo, run_id) from the failed workflow-run pages.

    The body is an object whose ``workflow_runs`` holds the runs; a bare
    array is read as the run list itself and an empty body gives no rows.
    """
    p = pages.filter(F.col("endpoint") == RUNS_ENDPOINT)
    body = F.trim(F.col("body"))
    runs = F.when(body.startswith("["), F.from_json(body, f"array<{RUN_FIELDS}>")).otherwise(
        F.from_json(body, f"struct<workflow_runs:array<{RUN_FIELDS}>>")["workflow_runs"])
    items = p.select("repo", "fetched_at", "page", F.explode(runs).alias("r"))
    latest = items.groupBy("repo", F.col("r.id").alias("run_id")).agg(
        F.max_by("r", F.struct("fetched_at", "page")).alias("r"))
    return latest.select(
        "repo", "run_id", "r.name", "r.status", "r.conclusion",
        iso_instant(F.col("r.created_at")).alias("created_at"),
    )


def child_pages(pages: DataFrame) -> DataFrame:
    """Pages of per-request endpoints with the request number, child kind and body digest."""
    p = page_digest(pages.filter(F.col("endpoint").rlike(CHILD_ENDPOINT)))
    return p.select(
        "repo", "endpoint",
        F.regexp_extract("endpoint", CHILD_ENDPOINT, 1).cast("bigint").alias("number"),
        F.regexp_extract("endpoint", CHILD_ENDPOINT, 2).alias("kind"),
        "page", "body", "body_sha",
    )


def timeline_events(pages: DataFrame) -> DataFrame:
    """(repo, number, event, check_name, rule, created_at) from timeline pages.

    Events are exploded where the pages are read; a repeated page yields
    the same (page, digest, position) keys and is dropped on those keys.
    """
    t = child_pages(pages).filter(F.col("kind") == "timeline")
    e = t.select("repo", "endpoint", "number", "page", "body_sha",
                 F.posexplode(F.from_json("body", EVENT_SCHEMA)).alias("pos", "e"))
    e = e.dropDuplicates(["repo", "endpoint", "page", "body_sha", "pos"])
    return e.select("repo", "number", "e.event", "e.check_name", "e.rule",
                    iso_instant(F.col("e.created_at")).alias("created_at"))
