"""Categorical and numeric encoders: learned one-hot vocabularies,
alphabetical label encoding and min-max scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.columns import indicator


def learn_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of each categorical column, sorted by code point.

    Returns (source_column, category, indicator, position) with positions
    numbered from 1 across the columns in the given order.  The vocabulary is
    small, so its final numbering runs over the distinct values only.
    """
    order = {c: i for i, c in enumerate(columns)}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(order[c]).alias("_k"), F.lit(c).alias("source_column"),
                 F.col(c).alias("category")) for c in columns])).alias("p")).select("p.*")
    vocab = pairs.where(F.col("category").isNotNull()).distinct()
    w = Window.orderBy("_k", "category")
    return vocab.select("source_column", "category",
                        F.concat(F.col("source_column"), F.lit("_"), F.col("category")).alias("indicator"),
                        F.row_number().over(w).cast("int").alias("position"))


def one_hot_learned(df: DataFrame, columns: list[str], vocabulary: DataFrame) -> DataFrame:
    """Apply a learned vocabulary: one indicator per (column, category); the
    source columns are removed.  The vocabulary is model-sized and collected."""
    cats = vocabulary.orderBy("position").collect()
    out = df.withColumns({r["indicator"]: indicator(r["source_column"], r["category"]) for r in cats})
    return out.drop(*columns)


def label_encode(df: DataFrame, column: str) -> DataFrame:
    """Class names to indexes 0..K-1 in code-point order, with row counts.

    Returns (name, class_index, n); K is the number of classes, so the final
    numbering window runs over K rows.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col(column).isNotNull())
    w = Window.orderBy(column)
    return counts.select(column, (F.row_number().over(w) - 1).cast("int").alias("class_index"), "n")


def minmax_scale(df: DataFrame, columns: list[str], keep: list[str] | tuple = ()) -> DataFrame:
    """Rescale each column to [0, 1] with its min and max; a constant column gives 0.5."""
    stats = df.agg(*[F.min(c).alias(f"_min_{c}") for c in columns],
                   *[F.max(c).alias(f"_max_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in columns:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled.append(F.when(hi == lo, F.lit(0.5))
                      .otherwise((F.col(c).cast("double") - lo) / (hi - lo)).alias(c))
    return joined.select(*keep, *scaled)
