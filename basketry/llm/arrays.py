"""Column helpers for work on arrays inside a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of ``pattern`` as ``array<struct<start, end, value>>`` in code points, end exclusive.

    What stands between the matches gives their places: its lengths and those of
    the matches add up to each start.
    """
    rule = F.lit(pattern) if isinstance(pattern, str) else pattern
    nothing = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    def from_place(parts: Column, at: Column) -> Column:
        return F.aggregate(parts, F.struct(at.alias("at"), nothing.alias("found")), step, lambda s: s["found"])

    def in_blocks(parts: Column) -> Column:
        """The same for many parts. A list is copied whenever it grows, so each block of parts has its own."""
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), size), lambda first: F.slice(parts, first, size))
        long = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda sum, part: sum + long(part)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda ends, n: F.concat(ends, F.array(F.element_at(ends, -1) + n)))
        return let(blocks, lambda b: let(starts, lambda s: F.flatten(F.transform(b, lambda block, i: from_place(block, F.get(s, i))))))

    def place(values: Column) -> Column:
        parts = F.arrays_zip(F.split(text, rule, -1).alias("gap"), values.alias("value"))
        return F.when(F.size(values) == 0, nothing).when(F.size(values) < 200, from_place(parts, F.lit(0))).otherwise(let(parts, in_blocks))

    return F.coalesce(let(F.regexp_extract_all(text, rule, F.lit(0)), place), nothing)
