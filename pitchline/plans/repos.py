"""Repository jobs: workflow metrics over code-host pages and text rule scans
over tracked files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import textrules, workflow
from pitchline.session import new_folder
from pitchline.sources import api
from pitchline.sources.tables import Tables

log = logging.getLogger("pitchline")


def _pages(spark, root) -> DataFrame:
    return Tables(spark, root).api_pages


def scan_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per pull request from the closed-request listing pages."""
    return api.scan_api_pages(_pages(spark, root))


def scan_run_pages(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per failed workflow run from the run pages."""
    return api.scan_run_pages(_pages(spark, root))


def merged_by_lane(spark: SparkSession, root: str) -> DataFrame:
    """Merged pull requests per repository and lane (data or code)."""
    return workflow.merged_by_lane(api.scan_api_pages(_pages(spark, root)))


def pr_interventions(spark: SparkSession, root: str) -> DataFrame:
    """Human commits, reviews and comments per merged pull request."""
    pages = _pages(spark, root)
    return workflow.pr_interventions(api.scan_api_pages(pages), pages)


def lead_time_median(spark: SparkSession, root: str) -> DataFrame:
    """Upper median of creation-to-merge hours per repository."""
    return workflow.lead_time_median(api.scan_api_pages(_pages(spark, root)))


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of lead hours per repository."""
    return workflow.approx_lead_time_quantiles(api.scan_api_pages(_pages(spark, root)))


def failed_runs_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Failed workflow runs per repository and workflow name."""
    return workflow.failed_runs_by_name(api.scan_run_pages(_pages(spark, root)))


def blocks_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Guardrail hook blocks per repository and rule."""
    return workflow.blocks_by_rule(Tables(spark, root).repo_files)


def delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Delivery times and review, check and gate events per repository and milestone."""
    pages = _pages(spark, root)
    return workflow.delivery_metrics(api.scan_api_pages(pages), api.timeline_events(pages))


def milestone_record(spark: SparkSession, root: str) -> DataFrame:
    """Delivery numbers of every milestone, with the violations that reached review."""
    pages, files = _pages(spark, root), Tables(spark, root).repo_files
    prs = api.scan_api_pages(pages)
    return workflow.milestone_record(prs, workflow.pr_interventions(prs, pages), api.timeline_events(pages), workflow.blocks_by_rule(files))


def check_failures_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Failed checks per repository and check name over all request timelines."""
    return workflow.check_failures_by_name(api.timeline_events(_pages(spark, root)))


def automation_report_frame(spark: SparkSession, root: str, generated_at=None) -> DataFrame:
    """The automation report rows, one per repository, without writing them."""
    t = Tables(spark, root)
    pages = t.api_pages
    if generated_at is None:
        generated_at = pages.agg(F.max("fetched_at")).first()[0]
    prs = api.scan_api_pages(pages)
    return workflow.automation_report(
        pages.select("repo").distinct(),
        workflow.pr_interventions(prs, pages),
        workflow.lead_time_median(prs),
        workflow.merged_by_lane(prs),
        api.scan_run_pages(pages),
        workflow.blocks_by_rule(t.repo_files),
        generated_at,
    )


def automation_report(spark: SparkSession, root: str, generated_at=None, out: str | None = None) -> DataFrame:
    """Report per repository, written as one JSON document per repository.

    The reports go to ``out`` (a new folder under the shared root when not
    given), one JSON file per repository partition.
    """
    report = automation_report_frame(spark, root, generated_at)
    target = out or new_folder(spark, "automation-report")
    # One folder per repository; the document keeps its repo field.
    (report.withColumn("repository", F.col("repo")).repartition("repository")
     .write.mode("errorifexists").partitionBy("repository").json(target, ignoreNullFields=False))
    log.info("automation reports written to %s", target)
    return report


def scan_text_rules(spark: SparkSession, root: str, revision: str = "head") -> DataFrame:
    """Long-dash and banned-word findings by path and line in one revision."""
    return textrules.scan_text_rules(Tables(spark, root).repo_files, revision)


def house_style_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: house style findings and a clean verdict."""
    files = Tables(spark, root).repo_files
    return textrules.house_style(files, textrules.scan_text_rules(files, "head"))


def changed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents added, copied or modified between the base and head revisions."""
    return textrules.changed_documents(Tables(spark, root).repo_files)


def first_violation(spark: SparkSession, root: str) -> DataFrame:
    """The first rule each changed document breaks."""
    files = Tables(spark, root).repo_files
    changed = textrules.changed_documents(files)
    return textrules.first_violation(changed, textrules.rule_flags(textrules.changed_files(files, changed)))


def guardrail_changed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: changed documents checked, blocked paths and the verdict."""
    files = Tables(spark, root).repo_files
    changed = textrules.changed_documents(files)
    return textrules.guardrail_scan(files, changed, textrules.rule_flags(textrules.changed_files(files, changed)))
