"""Secret scan: credentials by their form, and random-looking strings by their entropy.

Three forms are matched directly: assignments to a secret's name, access keys and
long hexadecimal strings.  Any other long string of key characters is a candidate:
a window slides over it, and where the Shannon entropy of the window is as high as
that of random characters of its class, the string is reported too.  Counts are
updated for the one character that enters and the one that leaves.  An allow list
silences strings that are random by nature but no secrets.

Everything is a column expression; no rows leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm.expressions import let, match_places

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")
#: Shortest value of an assignment that counts as a secret.
SHORTEST_VALUE = 6

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Strings that are no secrets: UUIDs, checksums named as such, data and file paths, and words joined by signs or capitals.
ALLOWED = (r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$", r"^(sha|md5)[0-9]*[-=_]", r"^/?([a-z0-9_-]+/)+[a-z0-9_-]*$",
           r"^[-_=]*[A-Za-z][a-z]*([-_=]+[A-Za-z][a-z]*)+[-_=]*$", r"^[A-Z]?[a-z]+([A-Z][a-z]{2,})+$")
WINDOW = 20
#: Least entropy (bits) of a window, by the characters that the string is made of.
DIGITS_BITS, HEX_BITS, KEY_BITS, LETTERS_BITS = 3.1, 3.3, 3.7, 3.6


def find_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED,
                 out: str = "secrets") -> DataFrame:
    """Add ``out``: array of (start, kind, end) for every secret in ``text``.

    Positions are code points, ends are exclusive, and the array is ordered by
    start and then by kind in the order of ``KINDS``.  Kinds are matched
    independently, so an assigned hexadecimal string appears twice.  Strings that
    match a pattern in ``allowed`` are not reported for their entropy.

    A null or empty text has no secrets.  Texts are scanned whole, whatever their
    length.  Repeated rows repeat their result, and an existing column named
    ``out`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def ranked(kind: int, places: Column) -> Column:
        return F.transform(places, lambda p: F.struct(p["start"], F.lit(kind).alias("kind"), p["end"]))

    def where(pattern: str, spans: Column) -> Column:
        return F.when(body.rlike(pattern), spans).otherwise(none)

    values = F.regexp_extract_all(body, F.lit(ASSIGNMENT), F.lit(2))
    assigned = F.filter(
        F.arrays_zip(match_places(body, ASSIGNMENT).alias("place"), F.transform(values, F.length).alias("size")),
        lambda m: m["size"] >= SHORTEST_VALUE)
    found = F.concat(
        where(ASSIGNMENT, ranked(0, F.transform(assigned, lambda m: m["place"]))),
        where(ACCESS_KEY, ranked(1, match_places(body, ACCESS_KEY))),
        where(HEX_STRING, ranked(2, match_places(body, HEX_STRING))),
        where(CANDIDATE, ranked(3, _random_strings(body, allowed))))
    return docs.withColumn(out, F.array_sort(found))


def _random_strings(body: Column, allowed: tuple[str, ...]) -> Column:
    """Places of candidate strings that look random and are not allowed."""
    words = F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0))
    pairs = F.arrays_zip(words.alias("word"), match_places(body, CANDIDATE).alias("place"))

    def suspect(pair: Column) -> Column:
        word = pair["word"]
        listed = F.lit(False)
        for pattern in allowed:
            listed = listed | word.rlike(pattern)
        bits = (F.when(~word.rlike("[0-9]"), LETTERS_BITS).when(word.rlike("^[0-9]+$"), DIGITS_BITS)
                .when(word.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(KEY_BITS))
        return F.when(listed, False).otherwise(highest_entropy(word) >= bits)

    return F.transform(F.filter(pairs, suspect), lambda p: p["place"])


def highest_entropy(word: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With c the count of each character in the window, entropy is
    log2(window) - sum(c * log2(c)) / window.  Only the counts of the entering and
    the leaving character change from one window to the next.  0 for shorter strings.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def count(char: Column, inside: Column) -> Column:
        return F.length(inside) - F.length(F.replace(inside, char, F.lit("")))

    def slide(state: Column, char: Column) -> Column:
        # the state carries the window's characters, so a step costs the same anywhere in the string
        before = state["inside"]
        full = F.length(before) == window
        kept = F.when(full, F.substring(before, 2, window)).otherwise(before)
        leaving = F.when(full, let(count(F.substring(before, 1, 1), before), lambda c: weight(c - 1) - weight(c))).otherwise(0.0)
        entering = let(count(char, kept), lambda c: weight(c + 1) - weight(c))
        return let(F.struct((state["total"] + leaving + entering).alias("total"), F.concat(kept, char).alias("inside")), lambda s: F.struct(
            s["total"].alias("total"), F.when(F.length(s["inside"]) == window, F.least(state["least"], s["total"])).otherwise(state["least"]).alias("least"),
            s["inside"].alias("inside")))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(window * math.log2(window)).alias("least"), F.lit("").alias("inside"))
    return F.aggregate(F.split(word, ""), start, slide, lambda s: F.lit(math.log2(window)) - s["least"] / window)
