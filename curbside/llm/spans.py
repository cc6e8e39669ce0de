"""Regular-expression matches with their places in a text, as DataFrame expressions.

A span is (kind_no, kind, start, end, found): places count characters from 0,
and the end is the first character after the match. Patterns follow
``java.util.regex``. Repeated groups in them are possessive, which keeps long
matches off the call stack, and they match no empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind_no:int,end:int,kind:string,found:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def spans(text: Column, pattern: str, kind: str, kind_no: int) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap; null text has none.

    The parts between matches give the places: each match starts where the
    parts and matches before it end.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["hit"].alias("found"))
        return F.when(part["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out")))

    start = F.struct(F.lit(0).alias("at"), no_spans().alias("out"))
    found = F.aggregate(parts, start, step, lambda state: state["out"])
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def in_order(found: Column) -> Column:
    """Spans by start, then by kind."""
    return F.array_sort(found)


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def inside_any(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with one of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def blanked(text: Column, found: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.concat(state["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return (F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), new.alias("out")))
                .otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(in_order(found), start, step,
                        lambda st: F.concat(st["out"], F.substring(text, st["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, whole).otherwise(text)
