"""Cleaning and projection of flow tables.

All operators are narrow projections or filters, so they pipeline into one
whole-stage-codegen stage and push filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions.columns import is_complete, with_indicators


def sentinel_to_null(df: DataFrame, column: str, sentinel: str = "-") -> DataFrame:
    """Null a value equal to ``sentinel`` as a whole (the service field uses '-')."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(sentinel)))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Null empty strings in every string column, without trimming."""
    repl = {f.name: F.nullif(F.col(f.name), F.lit(""))
            for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(repl) if repl else df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.where(is_complete(df))


def clean_flows(df: DataFrame) -> DataFrame:
    """Unknown service ('-') and empty text become null, then incomplete rows go.

    Surviving rows are unchanged (a null never survives), so this is a pure
    filter that Spark can push towards the scan.
    """
    return drop_incomplete(blank_to_null(sentinel_to_null(df, "service")))


def select_features(df: DataFrame, features: list[str], target: str | None = None,
                    keep: list[str] | tuple = ()) -> DataFrame:
    """Project ``keep`` columns, the ordered feature list (indicators derived by
    name) and the target.  Binding is by name, never by position."""
    need = [f for f in features if f not in df.columns]
    if need:
        df = with_indicators(df, need)
    cols = list(keep) + list(features) + ([target] if target else [])
    return df.select(*cols)


def strip_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Remove every match of a regular expression from a string column."""
    return df.withColumn(column, F.regexp_replace(F.col(column), pattern, ""))


def tag_models(df: DataFrame, binary: str, multi: str) -> DataFrame:
    """Add the constant model-family tags that later choose the explainer."""
    return df.withColumns({"model_bin": F.lit(binary), "model_mult": F.lit(multi)})


def trimmed_attack(column: str = "attack_cat") -> Column:
    """The attack category with surrounding blanks removed, case kept."""
    return F.trim(F.col(column))
