"""Broker message payloads: flow validation and scored-record parsing."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.schema import FLOW_FIELDS, INDICATOR_COLUMNS, NUMERIC_FIELDS

# Marker text that stands in for a bare NaN number, which strict JSON parsing rejects.
_NAN_MARK = "__flowsight_nan__"

# Reasons a flow message fails validation, in the order they are checked.
REASONS = ["not_json", "missing_field", "null_field", "bad_type", "nan", "no_service"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _type_name(field: Column, name: str, kind: str) -> Column:
    """JSON type name of the variant ``field``; 'NAN' for a bare NaN, 'NOSERVICE' for an unknown service."""
    found = F.schema_of_variant(field)
    if kind == "integer":  # no text is valid
        return found
    text = F.try_variant_get(field, "$", "string")
    special = F.when(text == _NAN_MARK, "NAN")
    if name == "service":
        special = special.when(text.isin("-", ""), "NOSERVICE")
    return F.when(found == "STRING", special.otherwise("STRING")).otherwise(found)


def _field_code(kind: str, t: Column) -> Column:
    """Reason code of one field: 0 valid, 1 missing, 2 null, 3 wrong type, 4 NaN,
    5 unknown service; ``t`` is the field's type name."""
    code = F.when(t.isNull(), 1).when(t == "VOID", 2)
    if kind == "integer":
        code = code.when(t == "BIGINT", 0)
    elif kind == "float":
        code = code.when(t == "NAN", 4).when(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"), 0)
    else:
        code = code.when(t == "NOSERVICE", 5).when(t == "STRING", 0)
    return code.otherwise(3)


def rejection_reason(value: Column) -> Column:
    """The first reason a raw flow payload is invalid, or null when it is valid.

    A valid payload is one JSON object holding all 43 flow fields, none null,
    integers as whole numbers, floats as numbers and not NaN, strings as text,
    and a known service (neither '-' nor empty).  Extra fields are allowed.

    The payload is parsed once (where that fails, bare NaN numbers of float fields, which
    strict JSON rejects, are rewritten to a marker string and typed 'NAN').  A one-element
    ``transform`` binds its fields to a lambda variable, so that all checks read them
    without parsing again.  Each field gets a reason code; the smallest non-zero code
    wins, which is the order of the checks.
    """
    text = value.cast("string")
    floats = "|".join(n for n, k in FLOW_FIELDS if k == "float")
    # only a bare NaN right after the name of a float field; text values stay as they are
    marked = F.regexp_replace(text, rf'((?<!\\)"(?:{floats})"\s*:\s*)NaN(?=\s*[,}}])', f'$1"{_NAN_MARK}"')
    parsed = F.try_variant_get(F.coalesce(F.try_parse_json(text), F.try_parse_json(marked)), "$",
                               f"struct<{', '.join(f'{n}: variant' for n, _ in FLOW_FIELDS)}>")

    def first_code(flow: Column) -> Column:
        codes = []
        for kind in ("integer", "float", "string"):
            types = F.array(*[_type_name(flow[n], n, k) for n, k in FLOW_FIELDS if k == kind])
            codes.append(F.transform(F.array_distinct(types), partial(_field_code, kind)))
        return F.when(flow.isNull(), 0).otherwise(F.array_min(F.filter(F.concat(*codes), lambda c: c > 0)))

    return F.get(F.array(*[F.lit(r) for r in REASONS]), F.get(F.transform(F.array(parsed), first_code), F.lit(0)))


def with_rejection(df: DataFrame, value: str = "value", out: str = "reason") -> DataFrame:
    """Add ``out``: the first reason the payload in ``value`` is invalid, or null
    (see :func:`rejection_reason`)."""
    return df.withColumn(out, rejection_reason(F.col(value)))


def scored_record_schema() -> T.StructType:
    """Fields of a scored record that downstream jobs read."""
    fields = [T.StructField(c, T.DoubleType(), True) for c in NUMERIC_FIELDS + INDICATOR_COLUMNS]
    fields += [T.StructField("predictions", T.DoubleType(), True),
               T.StructField("predictions_multi", T.DoubleType(), True),
               T.StructField("model_bin", T.StringType(), True),
               T.StructField("model_mult", T.StringType(), True)]
    return T.StructType(fields)


def parse_scored(value: Column) -> Column:
    return F.from_json(value.cast("string"), scored_record_schema())


