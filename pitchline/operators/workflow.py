"""Repository workflow metrics: merged requests, human interventions, lead
times, failed runs and guardrail blocks, grouped by repository."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.columns import hours_2dp, hours_exact, round_half_up_ratio, utf8_text
from pitchline.sources.api import COMMIT_SCHEMA, ANY_ARRAY_SCHEMA, child_pages

# Bot accounts whose commits are not human interventions.
BOT_LOGINS = ("release-bot", "ci-runner[bot]", "agent-writer[bot]")
DATA_LABEL = "data"
HOOK_LOG = ".hooks/blocks.log"


def merged_by_lane(prs: DataFrame) -> DataFrame:
    """Merged requests per repo and lane: ``data`` when labelled exactly so, else ``code``."""
    lane = F.when(F.array_contains("labels", DATA_LABEL), "data").otherwise("code")
    return prs.filter("merged").groupBy("repo", lane.alias("lane")).agg(F.count(F.lit(1)).alias("merged"))


def pr_interventions(prs: DataFrame, pages: DataFrame, bots: Iterable[str] = BOT_LOGINS) -> DataFrame:
    """Human commits + reviews + comments per merged request.

    Each child page is counted where it is read (array sizes, no explode);
    repeated pages are dropped by digest, the counts are summed per request
    and joined to the merged requests, so a request with no child rows gets
    a true 0.
    """
    kids = child_pages(pages).filter(F.col("kind").isin("commits", "reviews", "comments"))
    bots = list(bots)
    human = F.greatest(F.size(F.filter(
        F.from_json("body", COMMIT_SCHEMA),
        lambda c: c["author"]["login"].isNotNull() & ~c["author"]["login"].isin(bots))), F.lit(0))
    items = F.size(F.from_json("body", ANY_ARRAY_SCHEMA))
    per_page = kids.select(
        "repo", "endpoint", "page", "body_sha", "number", "kind",
        F.when(F.col("kind") == "commits", human).otherwise(F.lit(0)).alias("h"),
        F.greatest(items, F.lit(0)).alias("n"),
    ).dropDuplicates(["repo", "endpoint", "page", "body_sha"])
    counts = per_page.groupBy("repo", "number").agg(
        F.sum("h").alias("human_commits"),
        F.sum(F.when(F.col("kind") == "reviews", F.col("n")).otherwise(0)).alias("reviews"),
        F.sum(F.when(F.col("kind") == "comments", F.col("n")).otherwise(0)).alias("comments"),
    )
    merged = prs.filter("merged").select("repo", "number")
    j = merged.join(counts, ["repo", "number"], "left").na.fill(0, ["human_commits", "reviews", "comments"])
    return j.select(
        "repo", "number",
        *[F.col(c).cast("bigint").alias(c) for c in ("human_commits", "reviews", "comments")],
        (F.col("human_commits") + F.col("reviews") + F.col("comments")).cast("bigint").alias("interventions"),
    )


def lead_time_median(prs: DataFrame) -> DataFrame:
    """Upper median of creation-to-merge hours (2 decimals, half up) per repo.

    With the values sorted ascending the median is the one at position
    floor(n / 2): the discrete 0.5 percentile taken in descending order.
    """
    rows = prs.filter(F.col("merged") & F.col("created_at").isNotNull()).select(
        "repo", hours_2dp(F.col("created_at"), F.col("merged_at")).alias("h"))
    return rows.groupBy("repo").agg(
        F.count(F.lit(1)).alias("requests"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY h DESC)").cast("double").alias("median_hours"),
    )


def failed_runs_by_name(runs: DataFrame) -> DataFrame:
    """Failed runs per repo and workflow name; a missing name counts as ``unknown``."""
    return runs.groupBy("repo", F.coalesce(F.col("name"), F.lit("unknown")).alias("name")).agg(
        F.count_distinct("run_id").alias("runs"))


def blocks_by_rule(files: DataFrame, revision: str = "head", log_path: str = HOOK_LOG) -> DataFrame:
    """Guardrail blocks per repo and rule from the hook log lines."""
    logs = files.filter((F.col("revision") == revision) & (F.col("path") == log_path))
    lines = logs.select("repo", F.explode(F.split(utf8_text(F.col("content")), "\r\n|\n|\r")).alias("line"))
    blocked = lines.filter(F.col("line").startswith("BLOCKED ["))
    rule = F.regexp_extract("line", r"^BLOCKED \[([^\]]*)", 1)
    return blocked.groupBy("repo", rule.alias("rule")).agg(F.count(F.lit(1)).alias("blocks"))


def counter_map(df: DataFrame, key: str, value: str) -> DataFrame:
    """(repo, map) of a per-repo counter table, keys in sorted order."""
    return df.groupBy("repo").agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct(F.col(key).alias("k"), F.col(value).cast("bigint").alias("v"))))).alias("m"))


def automation_report(repos: DataFrame, interventions: DataFrame, medians: DataFrame, lanes: DataFrame,
                      runs: DataFrame, blocks: DataFrame, generated_at) -> DataFrame:
    """One report row per repository; counts are 0 and ratios NULL on empty input."""
    per = interventions.groupBy("repo").agg(
        F.count(F.lit(1)).alias("merged_pull_requests"),
        F.count_if(F.col("human_commits") == 0).alias("autonomous"),
        F.sum("interventions").alias("_sum"),
    )
    empty = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<bigint>"))
    j = (repos.join(per, "repo", "left")
         .join(medians.select("repo", F.col("median_hours").alias("lead_time_median_hours")), "repo", "left")
         .join(counter_map(lanes, "lane", "merged").withColumnRenamed("m", "merged_by_lane"), "repo", "left")
         .join(counter_map(failed_runs_by_name(runs), "name", "runs")
               .withColumnRenamed("m", "failed_runs_by_name"), "repo", "left")
         .join(counter_map(blocks, "rule", "blocks").withColumnRenamed("m", "blocks_by_rule"), "repo", "left"))
    merged = F.coalesce(F.col("merged_pull_requests"), F.lit(0)).cast("bigint")
    auto = F.coalesce(F.col("autonomous"), F.lit(0)).cast("bigint")
    return j.select(
        "repo", F.lit(generated_at).cast("timestamp").alias("generated_at"),
        merged.alias("merged_pull_requests"), auto.alias("autonomous"),
        (merged - auto).alias("human_touched"),
        round_half_up_ratio(auto, merged, 3).alias("share_autonomous"),
        round_half_up_ratio(F.coalesce(F.col("_sum"), F.lit(0)), merged, 2).alias("interventions_mean"),
        "lead_time_median_hours",
        F.coalesce("merged_by_lane", empty).alias("merged_by_lane"),
        F.coalesce("failed_runs_by_name", empty).alias("failed_runs_by_name"),
        F.coalesce("blocks_by_rule", empty).alias("blocks_by_rule"),
    )


def delivery_metrics(prs: DataFrame, events: DataFrame) -> DataFrame:
    """Per repo and milestone: delivery times and event counts of merged requests."""
    per_pr = events.groupBy("repo", "number").agg(
        F.min(F.when(F.col("event") == "head_ref_created", F.col("created_at"))).alias("branch"),
        F.max(F.when(F.col("event") == "merged", F.col("created_at"))).alias("merge"),
        F.collect_list(F.when(F.col("event") == "deployed", F.col("created_at"))).alias("deploys"),
        F.count_if(F.col("event") == "review_requested").alias("rr"),
        F.count_if(F.col("event") == "check_failed").alias("cf"),
        F.count_if(F.col("event") == "gate_violation").alias("gv"),
    )
    deploy = F.array_min(F.filter("deploys", lambda d: d >= F.col("merge")))
    merged = prs.filter("merged").select("repo", "number", "milestone", "created_at")
    j = merged.join(per_pr, ["repo", "number"], "left").withColumn("deploy", deploy)
    return j.groupBy("repo", "milestone").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(hours_exact(F.col("branch"), F.col("merge"))).alias("branch_to_merge_hours"),
        F.avg(hours_exact(F.col("merge"), F.col("deploy"))).alias("merge_to_deploy_hours"),
        F.avg(hours_exact(F.col("created_at"), F.col("deploy"))).alias("request_to_deploy_hours"),
        F.coalesce(F.sum("rr"), F.lit(0)).cast("bigint").alias("re_requested_reviews"),
        F.coalesce(F.sum("cf"), F.lit(0)).cast("bigint").alias("check_failures"),
        F.coalesce(F.sum("gv"), F.lit(0)).cast("bigint").alias("gate_violations"),
    )


def milestone_record(prs: DataFrame, interventions: DataFrame, events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per repo and milestone: autonomous share, interventions, time to deploy and violations.

    A violation was preventable when its rule is one that the repository's
    own hooks have blocked.
    """
    rules = blocks.select("repo", "rule").distinct().withColumn("known", F.lit(True))
    violation = F.col("event") == "gate_violation"
    per_request = events.join(rules, ["repo", "rule"], "left").groupBy("repo", "number").agg(
        F.max(F.when(F.col("event") == "merged", F.col("created_at"))).alias("merge"),
        F.collect_list(F.when(F.col("event") == "deployed", F.col("created_at"))).alias("deploys"),
        F.count_if(violation).alias("violations"), F.count_if(violation & F.col("known")).alias("preventable"))
    deploy = F.array_min(F.filter("deploys", lambda d: d >= F.col("merge")))
    requests = prs.filter("merged").select("repo", "number", "milestone", "created_at").join(interventions, ["repo", "number"])
    requests = requests.join(per_request, ["repo", "number"], "left").withColumn("deploy", deploy)
    counted = ["human_commits", "reviews", "comments", "interventions", "violations", "preventable"]
    totals = requests.groupBy("repo", "milestone").agg(
        F.count("*").alias("merged"), F.count_if(F.col("human_commits") == 0).alias("autonomous"),
        F.avg(hours_exact(F.col("created_at"), F.col("deploy"))).alias("request_to_deploy_hours"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counted])
    return totals.select(
        "repo", "milestone", "merged", round_half_up_ratio(F.col("autonomous"), F.col("merged"), 3).alias("share_autonomous"),
        "human_commits", "reviews", "comments",
        round_half_up_ratio(F.col("interventions"), F.col("merged"), 2).alias("interventions_mean"),
        "request_to_deploy_hours", "violations", "preventable")


def check_failures_by_name(events: DataFrame) -> DataFrame:
    """Failed checks per repo and check name over every request's timeline."""
    f = events.filter(F.col("event") == "check_failed")
    return f.groupBy("repo", "check_name").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("number").alias("requests"))


def approx_lead_time_quantiles(prs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of unrounded lead hours per repo.

    ``percentile_approx`` returns observed values whose rank error is at
    most 1 / accuracy of the group size.
    """
    rows = prs.filter(F.col("merged") & F.col("created_at").isNotNull()).select(
        "repo", hours_exact(F.col("created_at"), F.col("merged_at")).alias("h"))
    g = rows.groupBy("repo").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("q"))
    return g.select("repo", "requests", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
