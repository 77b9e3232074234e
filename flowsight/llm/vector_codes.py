"""Vector compression: each part of a vector is replaced by the index of a codebook entry.

Vectors hold integers, so a batch has few distinct values in each dimension.  They form
the dimension's dictionary, and the squared differences of every dictionary value to all
codebook entries are tabulated once.  The distances of a part are then gathered from the
tables by dictionary code and added up, without arithmetic on the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm.workers import prepare_workers

#: Integer components must be smaller, so that squared distances fit in 64 bits.
LIMIT = 1 << 27


@dataclass(frozen=True)
class Codebooks:
    """Entries of every part position: an integer array (part, entry, position within part)."""

    entries: np.ndarray
    scale: int

    def text(self) -> str:
        """All components in order, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def train_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Fit codebooks to all usable vectors, whose components count as floor(``scale`` * x).

    They start from the vectors with the ``entries`` smallest keys (null keys come last,
    equal keys are told apart by their vectors; fewer vectors give fewer entries).  Each
    round assigns every part to its nearest entry, ties to the lower index, and moves each
    entry to the rounded-down mean of its parts; an entry without parts stays.  No usable
    vector gives codebooks without entries.

    The sums of a round are as large as the codebooks, whatever the number of vectors.
    """
    prepare_workers(vectors.sparkSession)
    kept = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    if len({len(r.vector) for r in first}) > 1 or len(first[0].vector) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    start = _integers(np.array([r.vector for r in first]), scale)
    books = Codebooks(start.reshape(len(first), parts, -1).transpose(1, 0, 2), scale)
    for _ in range(rounds):
        books = _moved(kept.select("vector"), books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Add ``code`` (the index of every part's entry) and ``error`` (squared distance to the entries).

    Rows without a usable vector are dropped, and so are vectors of another length than
    the codebooks'.  All other columns stay; ones named ``code`` or ``error`` are replaced.
    """
    prepare_workers(vectors.sparkSession)
    length = books.entries.shape[0] * books.entries.shape[2]
    kept = vectors.filter(usable(F.col(vector)) & (F.size(vector) == length))

    @F.arrow_udf("struct<code:array<int>,error:bigint>")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = _nearest(_matrix(column, books.scale), books.entries)
        lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1], codes.astype(np.int32).ravel())
        return pa.StructArray.from_arrays([lists, pa.array(errors)], ["code", "error"])

    found = kept.withColumn("code", encode(F.col(vector).cast("array<double>")))
    return found.withColumns({"error": F.col("code.error"), "code": F.col("code.code")})


def _integers(values: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(values * scale)
    if scaled.size and np.abs(scaled).max() >= LIMIT:
        raise ValueError(f"vector components times {scale} must stay below {LIMIT}")
    return scaled.astype(np.int64)


def _matrix(column: pa.Array, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return _integers(values.reshape(len(column), -1), scale)


def _nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, and the squared distances summed over parts."""
    parts, _, width = entries.shape
    codes, errors = np.zeros((len(rows), parts), np.int64), np.zeros(len(rows), np.int64)
    for part in range(parts if len(rows) else 0):
        distance = 0
        for position in range(width):
            values, places = np.unique(rows[:, part * width + position], return_inverse=True)
            table = (values[:, None] - entries[part, :, position]) ** 2
            distance = distance + table[places]
        codes[:, part] = distance.argmin(axis=1)
        errors += distance.min(axis=1)
    return codes, errors


def _moved(kept: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means of the parts assigned to them."""
    entries, scale = books.entries, books.scale
    parts, size, width = entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # position ``width`` of an entry counts its parts
        sums = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            column = batch.column(0).filter(pc.equal(pc.list_value_length(batch.column(0)), parts * width))
            rows = _matrix(column, scale)
            codes, _ = _nearest(rows, entries)
            for part in range(parts):
                np.add.at(sums[part, :, :width], codes[:, part], rows[:, part * width: (part + 1) * width])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=size)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": sums.ravel()[cells]})

    totals = kept.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros(parts * size * (width + 1), np.int64)
    for r in totals:
        sums[r.cell] = r.total
    sums = sums.reshape(parts, size, width + 1)
    counts = sums[:, :, width:]
    return Codebooks(np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), entries), scale)
