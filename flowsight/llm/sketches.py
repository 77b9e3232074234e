"""Document fingerprints: threshold-scaled sketches of byte shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.  Unlike a
sketch of fixed size, it grows with the document, so documents of very unequal length
can be compared for containment, and the sketch of joined documents is the union of
theirs.  Shingles are runs of 16 bytes, so texts without spaces work too.

A fingerprint is a sketch as text: the kept hashes in order, ``DIGITS`` characters each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from flowsight.llm.shingles import byte_run_hashes, chunks, mix, text_buffers
from flowsight.llm.workers import prepare_workers

SHINGLE_BYTES = 16
#: One hash in so many is kept; enough for texts of a few words to be compared.
SCALE = 2
#: Digits to base 64 of one hash, in ascending order of their bytes.
DIGITS = 6
_ALPHABET = np.frombuffer(b"-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", np.uint8)
_SHIFTS = np.arange(6 * DIGITS - 6, -1, -6, dtype=np.uint32).astype(np.uint64)


def _sketches(texts: pa.Array) -> Iterator[np.ndarray]:
    """The kept hashes of every text, in order."""
    limit = np.uint32((1 << 32) // SCALE)
    raw, ends = text_buffers(texts)
    for first, last in chunks(ends):
        part, bounds = raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first]
        hashes = (byte_run_hashes(part, SHINGLE_BYTES) >> np.uint64(32)).astype(np.uint32)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            own = hashes[begin: max(begin, end - SHINGLE_BYTES + 1)]
            if end > begin and not len(own):
                whole = int.from_bytes(part[begin:end].tobytes(), "little")
                own = (mix(np.array([whole & (2 ** 64 - 1), whole >> 64], np.uint64)).sum(keepdims=True)
                       >> np.uint64(32)).astype(np.uint32)
            kept = np.unique(own[own < limit])
            yield own.min(keepdims=True) if len(own) and not len(kept) else kept


def _written(sketch: np.ndarray) -> str:
    return _ALPHABET[(sketch.astype(np.uint64)[:, None] >> _SHIFTS) & np.uint64(63)].tobytes().decode("ascii")


def _read(fingerprint: str | None) -> np.ndarray:
    digits = np.searchsorted(_ALPHABET, np.frombuffer((fingerprint or "").encode("ascii"), np.uint8)).astype(np.uint64)
    return (digits.reshape(-1, DIGITS) << _SHIFTS).sum(axis=1, dtype=np.uint64).astype(np.uint32)


def _alike(x: np.ndarray, y: np.ndarray, contained: bool = False) -> float:
    if np.array_equal(x, y):
        return 1.0
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, min(len(x), len(y)) if contained else len(x) + len(y) - both)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text.

    Equal texts have equal fingerprints.  A text whose hashes all lie above the
    threshold keeps its smallest one, a text shorter than a shingle is one shingle, and
    a null or empty text has an empty fingerprint.
    """
    return pa.array(map(_written, _sketches(texts)), pa.string())


def _compare(a: pa.Array, b: pa.Array, contained: bool) -> pa.Array:
    return pa.array([_alike(_read(x), _read(y), contained) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of two fingerprinted texts, 0 to 1; two empty ones are alike."""
    return _compare(a, b, contained=False)


@F.arrow_udf(DoubleType())
def containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of the smaller text's shingles that the other holds, 0 to 1."""
    return _compare(a, b, contained=True)


def merged(fingerprints: Column) -> Column:
    """The fingerprint of several texts taken together, from an array of theirs."""
    hashes = F.flatten(F.transform(fingerprints, lambda f: F.regexp_extract_all(f, F.lit(f".{{{DIGITS}}}"), F.lit(0))))
    return F.array_join(F.array_sort(F.array_distinct(hashes)), "")


def compare_texts(rows: DataFrame, text: str, others: list[str], printed: list[str]) -> DataFrame:
    """Replace text columns by what their fingerprints say.

    Adds ``near_<other>``, the likeness of ``text`` to each of ``others``, and
    ``<column>_fingerprint`` for the columns in ``printed``; ``text`` and ``others`` are
    dropped, all further columns stay.  A null counts as an empty text, and an empty table
    gives an empty result.

    Equal texts that lie close together are sketched once.  A worker holds the sketches of
    a slice of about 256 kB of text, or of one longer text.
    """
    prepare_workers(rows.sparkSession)
    texts = [text, *others]
    kept = [f for f in rows.schema if f.name not in texts]
    schema = StructType([*kept, *[StructField(f"{c}_fingerprint", StringType()) for c in printed],
                         *[StructField(f"near_{c}", DoubleType()) for c in others]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ends = text_buffers(batch.column(text))
            for first, last in chunks(ends):
                part = batch.slice(first, last - first)
                coded = pa.chunked_array([part.column(c).cast(pa.large_string()).fill_null("") for c in texts]).combine_chunks().dictionary_encode()
                sketches = list(_sketches(coded.dictionary))
                places = coded.indices.to_numpy().reshape(len(texts), -1)
                out = [part.column(f.name) for f in kept]
                out += [pa.array([_written(sketches[i]) for i in places[texts.index(c)]], pa.string()) for c in printed]
                out += [pa.array([_alike(sketches[i], sketches[j]) for i, j in zip(places[0], own, strict=True)], pa.float64()) for own in places[1:]]
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return rows.mapInArrow(run, schema)
