"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Kinds found:

- ``email``, ``ip`` (four parts of at most 255), ``card`` (13 to 19 digits
  that pass the Luhn test) and ``phone`` (international form, 9 to 15
  digits), which are always reported;
- ``iban`` (mod-97 test), and ``local_phone``, a number without country
  code, which is reported only when a word such as "tel" or "call" is near.

Every span has a score from 0 to 1: a prior for its kind, raised when a
word that usually introduces such data stands within CONTEXT_CHARS.
A null or empty text has no spans.

Everything is built-in SQL. The patterns are anchored so that the regular
expression engine reads each character a bounded number of times, however
long a run of similar characters is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
REPORT_FROM = 0.5
NEAR_BONUS = 0.3


@dataclass(frozen=True)
class Kind:
    """``hint``: a literal pattern that any text with such a span matches cheaply."""

    name: str
    pattern: str
    prior: float
    words: str
    hint: str


KINDS = (
    # \G lets a match start where the last one ended, inside a run of word characters.
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.7, r"mail|contact|write|reach", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, r"\bip\b|address|server|host", r"[0-9]\.[0-9]"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+", 0.7, r"card|visa|credit|pay", r"[0-9][0-9 -]{11}[0-9]"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, r"phone|tel|call|mobile|fax", r"\+[0-9]"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.7, r"iban|bank|account|konto|transfer",
         r"[A-Z]{2}[0-9]{2}"),
    Kind("local_phone", r"(?<![0-9+().-])(?<![0-9+().-] )\(?0[0-9]{2,4}\)?[ -/][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])", 0.3,
         r"phone|tel|call|mobile|fax", r"0[0-9]{2}"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_ok(digits: Column) -> Column:
    """True when a string of digits passes the Luhn test."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Remainder by 97 of an account number read as digits, its first four characters last."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add)


def _confirmed(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return (count <= 19) & luhn_ok(_digits(value))
    if kind == "phone":
        return count.between(9, 15)
    if kind == "iban":
        return mod_97(value) == 1
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind with their places and scores, in order."""
    # The pieces between matches and the matches themselves alternate, so
    # running lengths give each match its place.
    pairs = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"),
    )
    none = F.expr("cast(array() as array<struct<start:int, value:string>>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        found = F.struct(start.alias("start"), pair["value"].alias("value"))
        ok = F.coalesce(_confirmed(kind.name, pair["value"]), F.lit(False))
        return F.struct(
            (start + F.coalesce(F.length(pair["value"]), F.lit(0))).alias("at"),
            F.when(ok & pair["value"].isNotNull(), F.concat(state["found"], F.array(found)))
            .otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])

    def scored(span: Column) -> Column:
        end = span["start"] + F.length(span["value"])
        before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.concat(
            F.substring(text, before + 1, span["start"] - before), F.lit(" "),
            F.substring(text, end + 1, F.lit(CONTEXT_CHARS)),
        ).rlike(f"(?i){kind.words}")
        return F.struct(
            F.lit(kind.name).alias("kind"), span["start"].alias("start"), end.alias("end"),
            (F.lit(kind.prior) + F.when(near, NEAR_BONUS).otherwise(0.0)).alias("score"),
        )

    spans = F.filter(F.transform(found, scored), lambda s: s["score"] >= REPORT_FROM)
    return F.when(text.rlike(kind.hint), spans).otherwise(
        F.expr("cast(array() as array<struct<kind:string, start:int, end:int, score:double>>)"))


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (kind, start, end, score), by kind in the order of KINDS, then start.

    Places count characters from 0; ``end`` is exclusive. A column that
    already has the name ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(into, F.concat(*[_spans(text, kind) for kind in KINDS]))


def as_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
