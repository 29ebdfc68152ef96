"""Text rule scans over tracked files of repository revisions.

Files are rows of (repo, revision, path, content). Content must decode as
UTF-8, otherwise the file is skipped. Rules are column expressions, so a
scan is one pass over the files with no shuffle until the final counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.columns import file_suffix, split_lines, utf8_text

# Suffixes checked for long dashes, and the banned words of Markdown prose.
DASH_SUFFIXES = (".md", ".py", ".sql", ".ts", ".tsx", ".yml", ".yaml")
BANNED_WORDS = (
    "delve", "leverage", "robust", "pivotal", "crucial", "seamless", "tapestry",
    "testament", "underscore", "boasts", "nuanced", "multifaceted", "landscape",
    "realm", "navigate", "foster", "garner", "showcase", "intricate", "notably",
    "moreover", "furthermore", "consequently",
)
DASHES = "[\u2014\u2013]"
LONG_LINE = 400


def banned_word_pattern(words: Sequence[str] = BANNED_WORDS) -> str:
    """Whole word, any case: not next to a Unicode letter, digit or underscore."""
    alternatives = "|".join(words)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}_])({alternatives})(?![\p{{L}}\p{{N}}_])"


def decoded(files: DataFrame) -> DataFrame:
    """Files whose content is valid UTF-8, with the text and suffix."""
    return files.withColumn("text", utf8_text(F.col("content"))).filter(F.col("text").isNotNull()) \
        .withColumn("suffix", file_suffix(F.col("path")))


def scan_text_rules(files: DataFrame, revision: str = "head",
                    words: Sequence[str] = BANNED_WORDS) -> DataFrame:
    """Long-dash and banned-word findings by path and 1-based line."""
    pattern = banned_word_pattern(words)
    d = decoded(files.filter(F.col("revision") == revision))
    lines = d.select("repo", "path", "suffix", F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
    dash = lines.filter(F.col("suffix").isin(*DASH_SUFFIXES) & F.col("line").rlike(DASHES)).select(
        "repo", "path", (F.col("pos") + 1).cast("int").alias("line"), F.lit("dash").alias("rule"),
        F.lit(None).cast("string").alias("word"))
    banned = lines.filter((F.col("suffix") == ".md") & F.col("line").rlike(pattern)).select(
        "repo", "path", (F.col("pos") + 1).cast("int").alias("line"), F.lit("banned_word").alias("rule"),
        F.regexp_extract("line", pattern, 1).alias("word"))
    return dash.unionByName(banned)


def house_style(files: DataFrame, findings: DataFrame) -> DataFrame:
    """Per repository: dash and banned-word findings and a clean verdict."""
    counts = findings.groupBy("repo").agg(
        F.count_if(F.col("rule") == "dash").alias("dash_findings"),
        F.count_if(F.col("rule") == "banned_word").alias("banned_findings"))
    repos = files.select("repo").distinct()
    j = repos.join(counts, "repo", "left").na.fill(0, ["dash_findings", "banned_findings"])
    total = F.col("dash_findings") + F.col("banned_findings")
    return j.select("repo", F.col("dash_findings").cast("bigint"), F.col("banned_findings").cast("bigint"),
                    total.cast("bigint").alias("findings"), (total == 0).alias("clean"))


def changed_documents(files: DataFrame, base: str = "base", head: str = "head") -> DataFrame:
    """Head paths added, copied or modified since the base revision.

    Only digests of the contents are shuffled, never the contents.
    """
    digests = files.select("repo", "revision", "path", F.sha2("content", 256).alias("sha"))
    b = digests.filter(F.col("revision") == base).select("repo", "path", F.col("sha").alias("base_sha")).distinct()
    h = digests.filter(F.col("revision") == head).select("repo", "path", "sha").distinct()
    j = h.join(b, ["repo", "path"], "left")
    base_shas = b.select("repo", F.col("base_sha").alias("sha")).distinct().withColumn("_in_base", F.lit(True))
    j = j.join(base_shas, ["repo", "sha"], "left")
    status = (
        F.when(F.col("base_sha").isNotNull() & (F.col("base_sha") == F.col("sha")), None)
        .when(F.col("base_sha").isNotNull(), "modified")
        .when(F.col("_in_base"), "copied")
        .otherwise("added")
    )
    return j.select("repo", "path", status.alias("status")).filter(F.col("status").isNotNull())


def changed_files(files: DataFrame, changed: DataFrame) -> DataFrame:
    """The files at changed paths, so that rules read no other content."""
    return files.join(changed.select("repo", "path"), ["repo", "path"], "left_semi")


RULE_ORDER = ("no_dash", "banned_word", "long_line")


def rule_flags(files: DataFrame, revision: str = "head", words: Sequence[str] = BANNED_WORDS) -> DataFrame:
    """Per decodable file of a revision: which ordered rules fire, and the first."""
    pattern = banned_word_pattern(words)
    d = decoded(files.filter(F.col("revision") == revision))
    lines = split_lines(F.col("text"))
    dash = F.col("text").rlike(DASHES)
    banned = (F.col("suffix") == ".md") & F.exists(lines, lambda ln: ln.rlike(pattern))
    long_line = F.exists(lines, lambda ln: F.length(ln) > LONG_LINE)
    rule = F.when(dash, "no_dash").when(banned, "banned_word").when(long_line, "long_line")
    no = F.when(dash, 1).when(banned, 2).when(long_line, 3)
    return d.select("repo", "path", rule.alias("rule"), no.cast("int").alias("rule_no")).distinct()


def first_violation(changed: DataFrame, flags: DataFrame) -> DataFrame:
    """The first rule that fires for each changed document."""
    return changed.join(flags, ["repo", "path"]).filter(F.col("rule").isNotNull()).select(
        "repo", "path", "rule", "rule_no")


def guardrail_scan(files: DataFrame, changed: DataFrame, flags: DataFrame) -> DataFrame:
    """Per repository: changed documents checked and blocked, and the verdict."""
    checked = changed.join(flags, ["repo", "path"])
    g = checked.groupBy("repo").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("rule").isNotNull()).alias("blocked"),
        F.array_sort(F.collect_list(F.when(F.col("rule").isNotNull(), F.col("path")))).alias("blocked_paths"),
    )
    repos = files.select("repo").distinct()
    j = repos.join(g, "repo", "left")
    blocked = F.coalesce(F.col("blocked"), F.lit(0)).cast("bigint")
    return j.select(
        "repo", F.coalesce(F.col("checked"), F.lit(0)).cast("bigint").alias("checked"), blocked.alias("blocked"),
        F.coalesce(F.col("blocked_paths"), F.array().cast("array<string>")).alias("blocked_paths"),
        F.when(blocked == 0, "clean").otherwise("blocked").alias("verdict"),
    )
