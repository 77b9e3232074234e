"""Column helpers shared by the text operators that stay within Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def match_places(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match of ``pattern``: array of (start, end), in code points.

    ``pattern`` never matches the empty string.  Splitting at the matches gives the
    text between them, and the lengths of both add up to positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(found: Column, step: Column) -> Column:
        begin = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + step["gap"]
        return F.concat(found, F.array(F.struct(begin.alias("start"), (begin + step["size"]).alias("end"))))

    return F.aggregate(F.filter(steps, lambda s: s["size"].isNotNull()), none, add)
