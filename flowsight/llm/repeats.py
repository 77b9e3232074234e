"""Repeated passages: remove long byte strings that occur elsewhere in the corpus.

The longest-previous-factor array of a text says, for every position, how long a
string starting there already occurred earlier.  To remove passages of ``length`` bytes
or more, only one question about it matters: is the value at least ``length``?  So the
array and the suffix order behind it are never built.  Suffixes are grouped, not sorted,
by a 64-bit name of their first ``length`` bytes (equal strings have equal names), and
the smallest position under a name is the earlier match of all the others.

Naming every suffix of a corpus would shuffle many times its size, so names are given
to few of them.  Every window of ``length`` bytes holds a landmark, the shorter string
within it whose hash is smallest, and equal windows hold equal landmarks.  Windows whose
landmark occurs once are unique.  Consecutive windows with the same landmark form a run;
a run whose whole bytes occur elsewhere is repeated as a whole, and only one copy of it,
and only where other runs share its landmark, is named suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.shingles import byte_run_hashes, chunks, mix, prefix_sums, text_buffers
from flowsight.llm.workers import prepare_workers
from flowsight.session import cut_lineage

#: Texts with repeats up to which their spans are sent to every executor.
BROADCAST_TEXTS = 2_000_000


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = 400, keep: str = "first") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    ``keep="first"`` leaves the earliest occurrence (by ``key``, then position)
    in place; ``keep="none"`` removes every occurrence.  Texts are UTF-8 bytes and
    matches never cross documents; overlapping occurrences count.

    Returns one row per input row: ``key``, ``n_bytes``, ``spans`` (removed runs as
    start and end bytes, in order, never touching) and ``kept`` (the remaining
    bytes, binary).  A null text is empty, and a text shorter than ``length`` stays
    as it is.  Repeated rows are copies of each other like any others; among rows
    with the same key and text, none is first, so all stay or go together.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    if keep not in ("first", "none"):
        raise ValueError("keep is 'first' or 'none'")
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "sig", F.xxhash64("text"))
    texts = cut_lineage(rows.groupBy("sig").agg(
        F.count("*").alias("copies"), F.min("id").alias("least"), F.octet_length(F.first("text")).alias("n")), "texts")
    affected = cut_lineage(_texts_with_shared_landmarks(rows, texts, length), "landmarks")
    runs = cut_lineage(_runs(affected, length), "runs")
    repeated = _repeated_runs(runs, affected, length, keep == "first")
    # runs of a text are apart and in order, so their ends are in order as well
    spans = repeated.groupBy("sig").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("at")).select(
        "sig", F.expr("""
        arrays_zip(
            transform(filter(at, (x, i) -> i = 0 or x.start > at[i - 1].end), x -> x.start),
            transform(filter(at, (x, i) -> i = size(at) - 1 or at[i + 1].start > x.end), x -> x.end))
        """).cast("array<struct<start:int,end:int>>").alias("spans"))
    spans = cut_lineage(spans.join(texts.filter(f"copies > 1 and n >= {length}"), "sig", "full").select(
        "sig", "spans", "copies", "least"), "spans")
    if spans.count() <= BROADCAST_TEXTS:
        spans = F.broadcast(spans)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end")))
    copied = F.col("copies").isNotNull()
    if keep == "first":
        copied = copied & ~F.col("id").eqNullSafe(F.col("least"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = rows.join(spans, "sig", "left").withColumn(
        "spans", F.when(copied, whole).otherwise(F.coalesce("spans", none)))
    return found.select(F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), "spans",
                        _cut(F.encode("text", "UTF-8"), "spans").alias("kept"))


def _cut(data, spans: str):
    """``data`` without the byte ranges in the column ``spans``."""
    pieces = F.transform(F.col(spans), lambda s, i: F.struct(
        F.when(i == 0, F.lit(0)).otherwise(F.get(F.col(spans), i - 1)["end"]).alias("from"), s["start"].alias("to")))
    begin = F.aggregate(pieces, F.lit(b""), lambda kept, p: F.concat(
        kept, F.substring(data, p["from"] + 1, p["to"] - p["from"])))
    rest = F.coalesce(F.try_element_at(F.col(spans), F.lit(-1))["end"], F.lit(0))
    return F.when(F.size(spans) == 0, data).otherwise(
        F.concat(begin, F.substring(data, rest + 1, F.octet_length(data) - rest)))


def _texts_with_shared_landmarks(rows: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(sig, least, text, marks): once each, the texts that share landmarks, with the hashes of those."""
    long_rows = rows.filter(F.octet_length("text") >= length).select("text", "sig")

    def marks(with_place: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sigs = batch.column("sig").to_numpy()
                for first, part, bounds in _parts(batch.column("text")):
                    hashes, places = _landmarks(part, bounds, length)
                    at = np.unique(places[places >= 0])
                    row = np.searchsorted(bounds, at, side="right") - 1
                    owner = sigs[first + row]
                    if with_place:  # the same for copies of a text, different for anything else
                        owner = owner ^ ((at - bounds[row]) * np.int64(0x5851F42D4C957F2D))
                    yield pa.RecordBatch.from_pydict({"mark": pa.array(hashes[at].view(np.int64)), "sig": pa.array(owner)})
        return run

    shared = (long_rows.mapInArrow(marks(True), "mark long, sig long")
              .groupBy("mark").agg(F.min("sig").alias("a"), F.max("sig").alias("b")).filter("a <> b").select("mark"))
    held = cut_lineage(long_rows.mapInArrow(marks(False), "mark long, sig long").join(shared, "mark", "left_semi")
                       .groupBy("sig").agg(F.collect_set("mark").alias("marks")), "shared-landmarks")
    wanted = held.select("sig")
    if held.count() <= BROADCAST_TEXTS:
        wanted = F.broadcast(wanted)
    once = long_rows.join(wanted, "sig", "left_semi").dropDuplicates(["sig"])
    return once.join(held, "sig").join(texts.select("sig", "least"), "sig")


def _runs(affected: DataFrame, length: int) -> DataFrame:
    """(mark, name, sig, start, count): windows in a row with the same shared landmark; name stands for all their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sigs, shared = batch.column("sig").to_numpy(), batch.column("marks")
            for first, part, bounds in _parts(batch.column("text")):
                hashes, places = _landmarks(part, bounds, length)
                sums, inverses = prefix_sums(part)
                begins = np.flatnonzero((places >= 0) & (np.diff(places, prepend=-1) != 0))
                # a run ends where the next one begins, or with the last window of its text
                row = np.searchsorted(bounds, begins, side="right") - 1
                ends = np.minimum(np.append(begins[1:], len(part)), bounds[row + 1] - length + 1)
                marks = hashes[places[begins]]
                known = np.zeros(len(begins), bool)
                for i in range(len(bounds) - 1):
                    own = slice(*np.searchsorted(row, [i, i + 1]))
                    known[own] = np.isin(marks[own], np.array(shared[first + i].as_py(), np.int64).view(np.uint64))
                begins, ends, row, marks = begins[known], ends[known], row[known], marks[known]
                last = ends + length - 1
                names = mix((sums[last] - sums[begins]) * inverses[begins] + (last - begins).astype(np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "mark": pa.array(marks.view(np.int64)), "name": pa.array(names.view(np.int64)), "sig": pa.array(sigs[first + row]),
                    "start": pa.array((begins - bounds[row]).astype(np.int32)), "count": pa.array((ends - begins).astype(np.int32))})

    return affected.select("sig", "text", "marks").mapInArrow(run, "mark long, name long, sig long, start int, count int")


def _repeated_runs(runs: DataFrame, affected: DataFrame, length: int, later_only: bool) -> DataFrame:
    """(sig, start, end): bytes covered by repeated windows, or with ``later_only`` by all but the earliest of each."""
    least = affected.select("sig", "least")
    placed = runs.join(least, "sig")
    place = F.struct("least", "sig", "start")
    kinds = cut_lineage(placed.groupBy("mark", "name").agg(F.count("*").alias("times"), F.min(place).alias("earliest"),
                                                           F.max("count").alias("count")), "run-kinds")
    mixed = cut_lineage(kinds.groupBy("mark").count().filter("count > 1").select("mark"), "mixed-landmarks")
    if mixed.count() <= BROADCAST_TEXTS:
        mixed = F.broadcast(mixed)
    whole = placed.join(kinds.filter("times > 1").select("mark", "name", "earliest"), ["mark", "name"])
    if later_only:
        whole = whole.filter(place != F.col("earliest"))
    asked = kinds.join(mixed, "mark", "left_semi").select("earliest.*", "count").groupBy("sig", "least").agg(
        F.collect_list(F.struct("start", "count")).alias("asked"))

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sigs, runs_of, least_of = batch.column("sig"), batch.column("asked"), batch.column("least")
            for first, part, bounds in _parts(batch.column("text")):
                hashes = byte_run_hashes(part, length)
                for i in range(len(bounds) - 1):
                    starts = np.concatenate([np.arange(r["start"], r["start"] + r["count"]) for r in runs_of[first + i].as_py()])
                    same = pa.array(np.full(len(starts), first + i))
                    yield pa.RecordBatch.from_pydict({
                        "name": pa.array(hashes[bounds[i] + starts].view(np.int64)), "sig": sigs.take(same),
                        "least": least_of.take(same), "start": pa.array(starts.astype(np.int32))})

    kind = dict(affected.dtypes)["least"]
    named = cut_lineage(affected.select("sig", "text").join(asked, "sig").mapInArrow(
        names, f"name long, sig long, least {kind}, start int"), "suffix-names")
    first = named.groupBy("name").agg(F.min(place).alias("earliest"), F.count("*").alias("times")).filter("times > 1")
    single = named.join(first.select("name", "earliest"), "name")
    if later_only:
        single = single.filter(place != F.col("earliest"))
    # consecutive windows become one range, as a run is
    order = Window.partitionBy("sig").orderBy("start")
    covered = whole.select("sig", "start", F.col("count")).unionByName(single.select("sig", "start", F.lit(1).alias("count")))
    joined = covered.distinct().withColumn("after", F.coalesce(F.max(F.expr("start + count")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1)))
    islands = joined.withColumn("island", F.sum((F.col("start") > F.col("after")).cast("int")).over(order))
    return islands.groupBy("sig", "island").agg(F.min("start").alias("start"), (F.max(F.expr("start + count")) + length - 1).alias("end"))


def _parts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of texts: the first row, the bytes, and the bounds of each text within them."""
    raw, ends = text_buffers(column)
    for first, last in chunks(ends):
        yield first, raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first]


def _landmarks(part: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the shorter string at every byte, and where the landmark of the window
    that starts there lies (-1 where no window fits).  Of equal hashes the first counts."""
    spread = length // 4 + 1  # a window holds so many strings of length - spread + 1 bytes
    hashes = byte_run_hashes(part, length - spread + 1)
    low = np.uint64((1 << 24) - 1)
    starts = np.arange(len(part), dtype=np.int64)
    keys = (hashes & ~low) | (starts.astype(np.uint64) & low)
    blocks = np.full(-(-(len(keys) + spread - 1) // spread) * spread, ~np.uint64(0))
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, spread)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: len(keys)]
    from_begin = np.minimum.accumulate(blocks, axis=1).ravel()[spread - 1: spread - 1 + len(keys)]
    found = np.minimum(to_end, from_begin)
    places = starts + ((found - starts.astype(np.uint64)) & low).astype(np.int64)
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        places[max(begin, end - length + 1): end] = -1
    return hashes, places
