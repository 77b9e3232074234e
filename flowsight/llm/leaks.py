"""Benchmark decontamination: find benchmark passages in training documents.

A document is contaminated where it holds ``words`` consecutive words of a benchmark
item.  Winnowing finds the documents: of the hashes of every run of five words, keep
the smallest in each window of ``words`` words.  A shared window keeps the same hash
on both sides, so joining the kept hashes misses no shared window, and about two in
seven hashes are kept.  The matched documents then extend their hits: every window of
theirs is looked up among the benchmark's windows, word by word.

Everything is a column expression or a join; no rows leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm.expressions import let, lower_ascii
from flowsight.session import cut_lineage

#: Anything but digits, lower-case letters and characters beyond ASCII parts words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in one hashed run.
RUN = 5
#: Rows up to which a table of benchmark windows or of matched texts is sent to every executor.
BROADCAST_ROWS = 1_000_000


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", words: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a passage of ``words`` benchmark words.

    Words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII.
    An item with fewer than ``words`` words, but some, is one shorter passage.

    Returns one row per row of ``docs``: ``key``, ``n_words``, ``n_hit`` (words
    inside any passage, each counted once), ``items`` (items with passages in the
    document, sorted as strings) and ``contaminated`` (``n_hit`` > 0).  Null and empty
    texts have no words and match nothing, on either side.  Repeated rows repeat their
    result; repeated items count once; an item with a null id is reported in no list,
    though its passages are hits.  Other columns are ignored.
    """
    if words < RUN:
        raise ValueError(f"passages have {RUN} words or more")
    items = cut_lineage(benchmark.select(F.col(item).cast("string").alias("item"), _words(F.col(item_text)).alias("words"))
                        .filter("size(words) > 0"), "items")
    passages = cut_lineage(items.select("item", _passages(F.col("words"), [words], whole=words)).select(
        "item", "passage.size", "passage.text").distinct(), "passages")
    short = sorted(r[0] for r in passages.filter(F.col("size") < words).select("size").distinct().collect())

    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    marked = cut_lineage(
        source.select("id", F.xxhash64("text").alias("sig"), _words(F.col("text")).alias("words"))
        .select("id", "sig", F.size("words").cast("long").alias("n_words"), _marks(F.col("words"), words, short).alias("marks")),
        "winnowed")
    wanted = items.select(F.explode(F.when(F.size("words") >= words, _marks(F.col("words"), words, [])).otherwise(
        F.array(_whole(F.col("words"))))).alias("mark")).distinct()
    suspects = cut_lineage(marked.select("sig", F.explode("marks").alias("mark"))
                           .join(_small(cut_lineage(wanted, "marks")), "mark", "left_semi").select("sig").distinct(), "suspects")
    texts = (source.withColumn("sig", F.xxhash64("text")).join(_small(suspects), "sig", "left_semi")
             .dropDuplicates(["sig"]).select("sig", _words(F.col("text")).alias("words")))
    windows = (texts.select("sig", F.posexplode(_passages(F.col("words"), [words, *short])).alias("_", "passage"))
               .select("sig", "passage.size", "passage.text", "passage.start"))
    known = passages.groupBy("size", "text").agg(F.collect_set("item").alias("items"))
    hits = windows.join(_small(cut_lineage(known, "known")), ["size", "text"])
    result = hits.groupBy("sig").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(start, start + size - 1)"))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return marked.select("id", "sig", "n_words").join(result, "sig", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def _small(df: DataFrame) -> DataFrame:
    """``df``, sent to every executor if it is small; larger tables are shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAKS), "")


def _whole(words: Column) -> Column:
    return F.xxhash64(F.size(words), words)


def _marks(words: Column, size: int, short: list[int]) -> Column:
    """Distinct smallest run hashes of all windows of ``size`` words, and hashes of all ``short`` runs."""
    runs = size - RUN + 1

    def winnow(hashes: Column) -> Column:
        joined = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (RUN - 1), F.lit(0))),
                             lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, RUN)]))
        return let(joined, lambda run: F.transform(
            F.slice(run, 1, F.greatest(F.size(run) - (runs - 1), F.lit(0))),
            lambda h, i: F.least(h, *[F.get(run, i + j) for j in range(1, runs)]) if runs > 1 else h))

    def marks(own: Column) -> Column:
        smallest = let(F.transform(own, lambda w: F.xxhash64(w)), winnow)
        return F.array_distinct(F.concat(smallest, *[every_run(own, n) for n in short]))

    def every_run(own: Column, n: int) -> Column:
        return F.transform(F.slice(own, 1, F.greatest(F.size(own) - (n - 1), F.lit(0))), lambda _, i: _whole(F.slice(own, i + 1, n)))

    return let(words, marks)


def _passages(words: Column, sizes: list[int], whole: int = 0) -> Column:
    """Every run of each size: array of (size, text, start).  Fewer than ``whole`` words are one run."""
    def runs(own: Column, size: int) -> Column:
        return F.transform(F.slice(own, 1, F.greatest(F.size(own) - (size - 1), F.lit(0))), lambda _, i: F.struct(
            F.lit(size).alias("size"), F.array_join(F.slice(own, i + 1, size), " ").alias("text"), i.alias("start")))

    def every(own: Column) -> Column:
        found = F.concat(*[runs(own, size) for size in sizes])
        if not whole:
            return found
        return F.when(F.size(own) < whole, F.array(F.struct(
            F.size(own).alias("size"), F.array_join(own, " ").alias("text"), F.lit(0).alias("start")))).otherwise(found)

    passages = let(words, every)
    return F.explode(passages).alias("passage") if whole else passages
