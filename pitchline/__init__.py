"""pitchline: league data jobs on Spark.

Change-gated feed capture, name reconciliation, match and season marts,
quality gates, registry-driven comparisons, repository workflow metrics
and text rule scans, all written as DataFrame jobs.
"""

__version__ = "0.1.0"
