"""Profiling aggregates: column types and counts, distinct values, class shares,
histograms.  Each is one aggregate with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type, non-null cells (NaN counts), rows."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                      F.lit(f.dataType.simpleString()).alias("type"),
                      F.col(f"_nn{i}").alias("non_null")) for i, f in enumerate(fields)]
    return stats.select(F.inline(F.array(*items)), F.col("_rows").alias("rows"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included once if present."""
    return df.select(column).distinct()


def class_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per class value, compared exactly; null classes left out."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")))


def class_share(df: DataFrame, column: str) -> DataFrame:
    """Rows per class and their share in percent, rounded half up to 2 decimals.

    The rounding is done in integer arithmetic so no binary fraction can tip it.
    """
    counts = class_counts(df, column)
    total = counts.agg(F.sum("n").alias("_total"))
    cents = F.expr("(n * 20000 + _total) div (_total * 2)")
    return (counts.crossJoin(F.broadcast(total))
            .select(column, "n", (cents.cast("double") / 100.0).alias("pct")))


def label_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width counts over [min, max]; the last bin is also closed on the right.

    All ``bins`` rows are returned, empty ones with n = 0.
    """
    spark: SparkSession = df.sparkSession
    v = F.col(column).cast("double")
    rng = df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    counts = (df.select(v.alias("_v")).crossJoin(F.broadcast(rng))
              .select(F.when(width == 0, F.lit(0)).otherwise(
                  F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)))
                  .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.col("_lo") + F.col("bin") * width).alias("lo"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def columns_by_kind(df: DataFrame, exclude: list[str] | tuple = ()) -> list[tuple[int, str, str, str]]:
    """(position, column, kind, subkind) from the schema: numeric integer/float or
    categorical string.  Read from metadata only; no job runs."""
    out = []
    for i, f in enumerate(df.schema.fields):
        if f.name in exclude:
            continue
        t = f.dataType.simpleString()
        if t in ("bigint", "int", "smallint", "tinyint"):
            out.append((i + 1, f.name, "numeric", "integer"))
        elif t in ("double", "float") or t.startswith("decimal"):
            out.append((i + 1, f.name, "numeric", "float"))
        else:
            out.append((i + 1, f.name, "categorical", "string"))
    return out


def violation_condition(column: Column, data_type: str, kind: str) -> Column:
    """True for a non-null cell that breaks a declared kind (integer, binary, float)."""
    if kind == "float":
        return F.lit(False)
    if data_type in ("double", "float"):
        x = column
        bad_number = F.isnan(x) | (x != F.floor(x))
    elif data_type in ("bigint", "int", "smallint", "tinyint"):
        x = column.cast("double")
        bad_number = F.lit(False)
    else:
        x = column.try_cast("double")
        bad_number = x.isNull() | F.isnan(x) | (x != F.floor(x))
    if kind == "binary":
        return bad_number | ~x.isin(0.0, 1.0)
    return bad_number
