"""Toxicity: class-conditional Kneser-Ney models over characters, and models over words.

One model reads toxic documents and one reads ordinary ones.  Each predicts a character
from the four before it with absolute discounting; what the discount frees goes to a
shared model of shorter contexts, whose continuation counts come from every document,
labelled or not, so expressions rare in one class are judged by how the whole corpus
writes.  A second pair of models does the same for whole words of any length, without
context.  A text's score compares the log-likelihoods, over the whole text and over its
most toxic passage.

Characters are those of any script, with digits and signs; only case and the kind of
white space are ignored.  All runs and words of the corpus are counted in a table that
grows with it.  Documents are joined with that table: it is sent to every executor while
it is small, and else each group of documents gets the entries that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from flowsight.llm.shingles import chunks, mix, text_buffers, word_hashes
from flowsight.llm.workers import prepare_workers
from flowsight.session import cut_lineage

#: Characters in one run.
ORDER = 5
#: Characters, and words, in one passage.
PASSAGE, PASSAGE_WORDS = 64, 10
#: One labelled row in so many calibrates the score.
CALIBRATION = 5
#: Steps of the stored log-likelihood ratio per unit.
STEPS = 8.0
#: Entries up to which the table is sent to every executor, and documents that share a part of a larger one.
BROADCAST_ENTRIES, GROUP_ROWS = 5_000_000, 1000
#: Bytes of text read at once: many to count runs, as most of them repeat, and few to look them up.
COUNT_BYTES, READ_BYTES = 1 << 20, 1 << 17

_BLANK, _CHARACTERS = 32, 0x110000
_IS_BLANK = np.zeros(_CHARACTERS, bool)
_IS_BLANK[[*range(33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Punctuation parts words; other signs belong to them, as they often stand for letters.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[list(b".,;:!?\"'()[]")] = _BLANK


def _run_codes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Code of the ``size`` symbols from every position on; the last ones run into blanks."""
    codes = np.zeros(len(symbols), np.uint64)
    padded = np.append(symbols, np.full(size, _BLANK, np.uint64))
    for j in range(size):
        codes *= _BASE
        codes += padded[j: j + len(symbols)]
    return mix(codes + np.uint64(size))


def _sums_at(symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What :func:`_run_codes` mixes for the runs of ``ORDER`` symbols at ``places``."""
    sums = np.zeros(len(places), np.uint64)
    for j in range(ORDER):
        sums = sums * _BASE + symbols[places + j]
    return sums


def _in_groups(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places`` in an order that puts equal codes side by side.

    Sorting the leading bits of the codes with their places in one number is several times
    faster than sorting places by code.  Codes that agree in these bits may mix, which only
    splits their groups.
    """
    low = np.uint64((1 << len(codes).bit_length()) - 1)
    return (np.sort((codes[places] & ~low) | places.astype(np.uint64)) & low).astype(np.int64)


def _read(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their characters and n + 1 offsets, and the hashes of their words and n + 1 offsets."""
    lower = pc.utf8_lower(column.fill_null("").cast(pa.large_string()))
    raw, ends = text_buffers(lower)
    for first, last in chunks(ends, size):
        part, bounds = raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first]
        words, word_bounds = word_hashes(_WORD_BYTES[part], bounds)
        starts = np.append(0, np.cumsum((part & 0xC0) != 0x80))  # bytes that begin a character
        symbols = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
        bounds = starts[bounds]
        blank = _IS_BLANK[symbols]
        again = np.zeros(len(symbols), bool)
        again[1:] = blank[1:] & blank[:-1]
        again[bounds[:-1][bounds[:-1] < len(symbols)]] = False
        bounds = np.append(0, np.cumsum(~again))[bounds]
        lead = (ORDER - 1) * np.arange(len(bounds))  # blanks before each text, so that its first characters are predicted too
        led = np.full(bounds[-1] + lead[-1], _BLANK, np.uint64)
        led[np.arange(bounds[-1]) + np.repeat(lead[1:], np.diff(bounds))] = np.where(blank, _BLANK, symbols)[~again]
        yield led, bounds + lead, words, word_bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of runs with their first and last character, and codes of words, with how often each class has them."""
    for batch in batches:
        label = np.array([-1 if x is None else x for x in batch.column("label").to_pylist()], np.int8)
        first = 0
        for symbols, bounds, words, word_bounds in _read(batch.column("text"), COUNT_BYTES):
            own = label[first: first + len(bounds) - 1]
            first += len(own)
            whole = np.arange(len(symbols)) + ORDER <= np.repeat(bounds[1:], np.diff(bounds))
            for codes, kind, places in ((_run_codes(symbols, ORDER), np.repeat(own, np.diff(bounds)), np.flatnonzero(whole)),
                                        (words, np.repeat(own, np.diff(word_bounds)), np.arange(len(words)))):
                if not len(places):
                    continue
                places = _in_groups(codes, places)
                found = codes[places]
                starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                at = places[starts]
                sums, first_character, last_character = (found[starts], *[pa.nulls(len(at), pa.int32())] * 2) if codes is words else (
                    _sums_at(symbols, at), symbols[at].astype(np.int32), symbols[at + ORDER - 1].astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "sum": pa.array(sums.view(np.int64)), "first": first_character, "last": last_character,
                    "toxic": pa.array(np.add.reduceat((kind[places] == 1).astype(np.int64), starts)),
                    "ordinary": pa.array(np.add.reduceat((kind[places] == 0).astype(np.int64), starts))})


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of :func:`_count` with the codes of runs and of the parts they are judged by; words have the context 0.

    The sum of a run without its first or last character follows from that of the whole run.
    """
    for batch in batches:
        is_run = batch.column("first").is_valid().to_numpy(zero_copy_only=False)
        sums = batch.column("sum").to_numpy().view(np.uint64)
        first, last = (batch.column(c).fill_null(0).to_numpy().astype(np.uint64) for c in ("first", "last"))
        suffix = sums - first * _BASE ** np.uint64(ORDER - 1)
        parts = {"context": ((sums - last) * _INVERSE, ORDER - 1), "suffix": (suffix, ORDER - 1), "middle": ((suffix - last) * _INVERSE, ORDER - 2)}
        codes = {"code": np.where(is_run, mix(sums + np.uint64(ORDER)), sums)} | {
            name: np.where(is_run, mix(part + np.uint64(size)), np.uint64(0)) for name, (part, size) in parts.items()}
        yield pa.RecordBatch.from_pydict({name: pa.array(c.view(np.int64)) for name, c in codes.items()} | {
            "toxic": batch.column("toxic"), "ordinary": batch.column("ordinary")})


def count_entries(texts: DataFrame) -> DataFrame:
    """How often each class has the runs and words of ``texts``, with their codes.

    The codes of a run's parts are as long as its own, so they are added after the shuffle.
    """
    found = texts.mapInArrow(_count, "sum long, first int, last int, toxic long, ordinary long").groupBy("sum", "first", "last").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    return found.mapInArrow(_with_codes, "code long, context long, suffix long, middle long, toxic long, ordinary long")


def _shared_model(runs: DataFrame) -> DataFrame:
    """Probability of each run's last character after the three before it, from continuation counts."""
    suffixes = runs.groupBy("middle", "suffix").agg(F.count("*").alias("before"))  # different characters seen in front
    middles = suffixes.groupBy("middle").agg(F.sum("before").alias("total"), F.count("*").alias("kinds"))
    return suffixes.join(middles, "middle").select(
        "suffix", ((F.col("before") - 0.5 + 0.5 * F.col("kinds") / _CHARACTERS) / F.col("total")).alias("shared"))


def _ratios(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Log-likelihood ratio (toxic over ordinary) of every entry, in ``1 / STEPS``; entries that favour neither are left out.

    ``counts`` has a ``shared`` probability for what the discount frees.
    """
    classes = ("toxic", "ordinary")
    seen = counts.agg(*[F.count_if(F.col(c) == n).alias(f"{c}{n}") for c in classes for n in (1, 2)]).first()

    def likelihood(name: str) -> Column:
        once, twice = seen[f"{name}1"], seen[f"{name}2"]
        discount = once / (once + 2 * twice) if once else 0.5
        total = F.greatest(F.col(f"{name}_total"), F.lit(1))
        freed = F.when(F.col(f"{name}_total") > 0, discount * F.col(f"{name}_kinds") / total).otherwise(1.0)
        return F.log(F.greatest(F.col(name) - discount, F.lit(0.0)) / total + freed * F.col("shared"))

    ratio = F.rint((likelihood("toxic") - likelihood("ordinary")) * STEPS)
    return (counts.join(totals, "context").select("code", F.greatest(F.least(ratio, F.lit(127)), F.lit(-127)).cast("byte").alias("ratio"))
            .filter("ratio <> 0"))


def compare_models(counts: DataFrame) -> DataFrame:
    """(code, ratio) of the runs and words of the corpus, from how often each class has them."""
    def totals(entries: DataFrame) -> DataFrame:
        return entries.groupBy("context").agg(*[f(c).alias(f"{c}_{n}") for c in ("toxic", "ordinary") for n, f in (
            ("total", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))])

    runs, words = counts.filter("context <> 0"), counts.filter("context = 0")
    known = words.filter("toxic + ordinary > 0")  # other words say nothing
    return _ratios(runs.join(_shared_model(runs), "suffix"), totals(runs)).unionByName(
        _ratios(known.withColumn("shared", F.lit(1 / max(1, words.count()))), F.broadcast(totals(known))))


class Entries:
    """The ratio of every entry, found by the leading bits of its code."""

    def __init__(self, table: pa.Table) -> None:
        codes = table["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        bits = len(codes).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        # the last entry stops every search
        self.codes = np.append(codes[order], np.uint64(2 ** 64 - 1))
        self.ratios = np.append(table["ratio"].to_numpy()[order], 0).astype(np.int8)
        self.starts = np.searchsorted(self.codes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The ratio of every code, 0 for those without an entry."""
        places = self.starts[(codes >> self.shift).view(np.int64)]
        before = np.flatnonzero(self.codes[places] < codes)
        while len(before):  # codes are spread evenly, so few entries share their leading bits
            places[before] += 1
            before = before[self.codes[places[before]] < codes[before]]
        return np.where(self.codes[places] == codes, self.ratios[places], 0)


def _evidence(texts: pa.Array, entries: Entries) -> pa.Array:
    """Mean log-likelihood ratio and that of the most toxic passage, by characters and by words.

    ``entries`` hold every run and word of the texts that favours a class.
    """
    out = []
    for symbols, bounds, words, word_bounds in _read(texts, READ_BYTES):
        parts = []
        for own, starts, ends, passage in (
                (_run_codes(symbols, ORDER), bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - ORDER + 1), PASSAGE),
                (words, word_bounds[:-1], word_bounds[1:], PASSAGE_WORDS)):
            sums = np.append(0, np.cumsum(entries.find(own), dtype=np.int64)) / STEPS
            for a, b in zip(starts, ends, strict=True):
                run = sums[a: b + 1]
                peak = (run[passage:] - run[:-passage]).max() if b - a > passage else run[-1] - run[0]
                parts.append([(run[-1] - run[0]) / max(1, b - a), peak / passage])
        n = len(parts) // 2
        out += [a + b for a, b in zip(parts[:n], parts[n:], strict=True)]
    return pa.array(out, pa.list_(pa.float64()))


def _with_evidence(rows: DataFrame, table: DataFrame) -> DataFrame:
    """(id, label, aside, evidence) of every row."""
    if table.count() <= BROADCAST_ENTRIES:
        entries = rows.sparkSession.sparkContext.broadcast(Entries(table.toArrow()))

        @F.arrow_udf("array<double>")
        def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield _evidence(texts, entries.value)

        return rows.select("id", "label", "aside", evidence("text").alias("evidence"))

    grouped = cut_lineage(rows.withColumn("group", F.floor(F.monotonically_increasing_id() / GROUP_ROWS)), "toxicity-groups")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("group").to_numpy()
            for group in np.unique(groups):
                texts = batch.column("text").filter(pa.array(groups == group))
                codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *[
                    np.unique(np.append(_run_codes(symbols, ORDER), words)) for symbols, _, words, _ in _read(texts, COUNT_BYTES)]]))
                yield pa.RecordBatch.from_pydict({"group": pa.array(np.full(len(codes), group)), "code": pa.array(codes.view(np.int64))})

    def score(docs: pa.Table, entries: pa.Table) -> pa.Table:
        texts = pa.concat_arrays(docs["text"].chunks)
        return docs.select(["id", "label", "aside"]).append_column("evidence", _evidence(texts, Entries(entries)))

    needed = grouped.select("group", "text").mapInArrow(held, "group long, code long").distinct().join(table, "code")
    schema = StructType(rows.select("id", "label", "aside").schema.fields).add("evidence", ArrayType(DoubleType()))
    return grouped.groupBy("group").cogroup(needed.groupBy("group")).applyInArrow(score, schema)


def score_toxicity(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label") -> DataFrame:
    """Learn from the rows of ``docs`` with a ``label`` (1 toxic, 0 ordinary) and score every row.

    One labelled row in ``CALIBRATION``, by ``key``, stays out of the class models and
    calibrates the score, since a model always favours the texts it has counted.

    Returns one row per input row: ``key`` and ``score``, the probability of toxicity, 0
    to 1.  Texts are read whole.  Rows with a null label only add to the shared counts.
    A null or empty text, and one of white space, scores as a text that favours neither
    class.  Repeated rows count as often as they occur.  If a class has no rows, every
    score is 0.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                       (F.pmod(F.xxhash64(F.col(key)), F.lit(CALIBRATION)) == 0).alias("aside"))
    counts = cut_lineage(count_entries(rows.select("text", F.when(~F.col("aside"), F.col("label")).alias("label"))), "toxicity-counts")
    seen = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not seen[0] or not seen[1]:
        return rows.select(F.col("id").alias(key), F.lit(0.0).alias("score"))
    found = cut_lineage(_with_evidence(rows, cut_lineage(compare_models(counts), "toxicity-ratios")), "toxicity")
    vectors = found.select("id", "label", "aside", array_to_vector("evidence").alias("features"))
    known = vectors.filter("label is not null").select(F.col("label").cast("double").alias("label"), "aside", "features")
    unread = known.filter("aside")
    model = LogisticRegression(regParam=1e-4).fit(unread if unread.select("label").distinct().count() == 2 else known)
    return model.transform(vectors).select(F.col("id").alias(key), F.get(vector_to_array("probability"), 1).alias("score"))
