"""Reusable column expressions.

Everything here composes built-in functions so that it stays inside
whole-stage code generation; there are no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def round_half_up_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half up to ``digits`` decimals, computed exactly.

    Both inputs are non-negative integers; the result is NULL when den is
    NULL or 0. Integer arithmetic avoids the binary-float ties that make
    rounding a double differ from rounding the exact quotient.
    """
    scale = 10 ** digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.floor((n * (2 * scale) + d) / (d * 2))
    return F.when(d != 0, (q / F.lit(scale)).cast("double"))


def hours_2dp(start: Column, end: Column) -> Column:
    """Hours from start to end rounded half up (away from zero) to 2 decimals.

    Works on the microsecond difference in integer arithmetic, so a
    duration that is exactly on a tie rounds up as written in decimal.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    unit = 36_000_000  # microseconds in a hundredth of an hour
    mag = F.floor((F.abs(micros) * 2 + unit) / (unit * 2))
    return (F.signum(micros) * mag / F.lit(100.0)).cast("double")


def hours_exact(start: Column, end: Column) -> Column:
    """Unrounded hours between two instants."""
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)).cast("double")


def season_code(season: Column) -> Column:
    """File code of a season start year: 1993 -> '9394', 1999 -> '9900', 2000 -> '0001'."""
    return F.concat(
        F.lpad(F.pmod(season, F.lit(100)).cast("string"), 2, "0"),
        F.lpad(F.pmod(season + 1, F.lit(100)).cast("string"), 2, "0"),
    )


def current_season(run_date: Column, first_month: int = 7) -> Column:
    """Season start year of a date: a new season begins in ``first_month``."""
    return F.when(F.month(run_date) >= first_month, F.year(run_date)).otherwise(F.year(run_date) - 1)


def season_label_ok(label: Column) -> Column:
    """True for a well-formed 'YYYY-YY' label whose YY is (YYYY + 1) mod 100."""
    yyyy = F.substring(label, 1, 4).cast("int")
    yy = F.substring(label, 6, 2).cast("int")
    return F.coalesce(
        label.rlike(r"^[0-9]{4}-[0-9]{2}$") & (F.pmod(yyyy + 1, F.lit(100)) == yy),
        F.lit(False),
    )


def season_label_start(label: Column) -> Column:
    """First season of a 'YYYY-YY' label; NULL when the label is malformed."""
    return F.when(season_label_ok(label), F.substring(label, 1, 4).cast("int"))


def available(season: Column, available_from: Column) -> Column:
    """True when a metric with that ``available_from`` exists in ``season``.

    A malformed label is never available (fail closed).
    """
    start = season_label_start(available_from)
    return F.coalesce(season >= start, F.lit(False))


def points(goals_for: Column, goals_against: Column, win: int = 3, draw: int = 1) -> Column:
    return (
        F.when(goals_for > goals_against, F.lit(win))
        .when(goals_for == goals_against, F.lit(draw))
        .when(goals_for < goals_against, F.lit(0))
    )


def complete_sum(value: Column) -> Column:
    """Sum that is NULL unless every row of the group has the value."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value))


def complete_exact_sum(value: Column) -> Column:
    """``complete_sum`` of a double, added up as decimals so that the order of rows never shows."""
    return complete_sum(value.try_cast("decimal(28,12)")).cast("double")


def complete_sum_if(value: Column, observed: Column) -> Column:
    """Sum of value that is NULL unless ``observed`` holds on every row."""
    return F.when(F.bool_and(F.coalesce(observed, F.lit(False))), F.sum(value))


# Line breaks of text files: LF, CR, CRLF, VT, FF, U+001C to U+001E, U+0085,
# U+2028 and U+2029.
LINE_BREAK = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"


def split_lines(text: Column, line_break: str = LINE_BREAK) -> Column:
    """Array of lines; a final line break adds no empty last line."""
    parts = F.split(text, line_break, -1)
    n = F.size(parts)
    return F.when(
        (n > 1) & (F.element_at(parts, -1) == ""), F.slice(parts, 1, n - 1)
    ).otherwise(parts)


def utf8_text(content: Column) -> Column:
    """Binary content as text when it is valid UTF-8, else NULL."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def file_suffix(path: Column) -> Column:
    """Suffix from the last '.' of the file name ('' when none), case kept."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


# A field in double quotes up to the next comma or the end, else all up to the next comma.
QUOTED = '"[^"]*(?:""[^"]*)*"'
FIELD = f",({QUOTED}(?![^,])|[^,]*)"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line; in quotes a comma is text and a doubled quote is one."""
    written = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(written, lambda f: F.when(
        f.rlike(f"^{QUOTED}\\z"), F.replace(F.substring(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
