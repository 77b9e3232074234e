"""Column expressions for flow records: completeness, indicators, verdicts, JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.schema import ATTACK_NAMES, FLOW_SCHEMA, INDICATORS


def is_complete(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` is null or NaN."""
    cols = columns or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    conds = []
    for c in cols:
        cond = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def indicator(column: str, value: str) -> Column:
    """1 when ``column`` equals ``value`` exactly, else 0 (null counts as no match)."""
    return F.col(column).eqNullSafe(F.lit(value)).cast("int")


def indicator_columns(names: list[str] | None = None) -> dict[str, Column]:
    """The served 0/1 indicators, optionally only those in ``names``."""
    wanted = set(names) if names is not None else None
    return {name: indicator(col, value) for name, col, value in INDICATORS
            if wanted is None or name in wanted}


def with_indicators(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add served indicator columns in one projection."""
    return df.withColumns(indicator_columns(names))


def feature_column(name: str) -> Column:
    """A model feature read by name: a flow field, or an indicator derived on the fly."""
    for ind, col, value in INDICATORS:
        if ind == name:
            return indicator(col, value)
    return F.col(name)


def resolve_feature(df: DataFrame, name: str) -> Column:
    """A feature read from ``df``: its own column when present, else derived."""
    return F.col(f"`{name}`") if name in df.columns else feature_column(name)


def as_class_index(c: Column) -> Column:
    """A prediction read as a number and truncated to an integer."""
    return c.cast("double").cast("long")


def attack_name(index: Column, names: list[str] = ATTACK_NAMES) -> Column:
    """Name of an attack class index; null outside the list."""
    return F.get(F.array(*[F.lit(n) for n in names]), index.cast("int"))


def verdict_columns(predictions: Column, predictions_multi: Column) -> dict[str, Column]:
    """``is_anomaly`` YES/NO and the attack ``type`` name, '-' for normal records."""
    anomalous = as_class_index(predictions) == 1
    is_anomaly = F.when(anomalous, F.lit("YES")).otherwise(F.lit("NO"))
    kind = F.when(anomalous, attack_name(as_class_index(predictions_multi))).otherwise(F.lit("-"))
    return {"is_anomaly": is_anomaly, "type": kind}


def decode_flow(value: Column) -> Column:
    """Parse a UTF-8 JSON payload into the 43-field flow struct.

    A field that is missing, null or of the wrong kind is null; a payload that
    is not a JSON object gives null in every field.  NaN stays NaN.

    The parser turns numbers and objects in text fields into text.  Payloads that
    seem to hold one are parsed again for the kinds of those fields.
    """
    text = value.cast("string")
    flow = F.from_json(text, FLOW_SCHEMA)
    texts = [f.name for f in FLOW_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    kinds = F.from_json(text, ", ".join(f"{name} variant" for name in texts))
    strict = flow
    for name in texts:
        strict = strict.withField(name, F.when(F.schema_of_variant(kinds[name]) == "STRING", flow[name]))
    return F.when(text.rlike(rf'"({"|".join(texts)})"\s*:\s*[^"\s]'), strict).otherwise(flow)


def encode_json(columns: list[str]) -> Column:
    """All ``columns`` as one JSON object string; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
