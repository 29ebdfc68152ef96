"""Checks that stop a build: each runs its job and raises when it finds
offending rows, naming the first offending values.

These are the failing forms of jobs that otherwise return their findings:
unresolved names, house style, the guardrail scan on changed documents,
publish drift and the quality gates.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitchline.operators.quality import fail_if_any
from pitchline.plans import publish, quality, repos
from pitchline.plans.build import LeagueBuild


def require_resolved_names(spark: SparkSession, root: str) -> None:
    fail_if_any(quality.unresolved_names(spark, root), "unresolved names",
                ["source", "entity_type", "raw_name", "rows"])


def require_house_style(spark: SparkSession, root: str) -> None:
    files = repos.scan_text_rules(spark, root)
    fail_if_any(files, "house style findings", ["repo", "path", "line", "rule", "word"])


def require_clean_changes(spark: SparkSession, root: str) -> None:
    fail_if_any(repos.first_violation(spark, root), "blocked documents", ["repo", "path", "rule"])


def require_no_drift(spark: SparkSession, root: str) -> None:
    fail_if_any(publish.publish_drift(spark, root), "publish drift",
                ["side", "competition", "season", "club_id"])


def require_gates(spark: SparkSession, root: str) -> None:
    """Stop on any gate with unwaived violations, naming the gates and the table of all offending values."""
    publish.require_gates(LeagueBuild(spark, root))
