"""Profiling and preparation jobs over the labelled flow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.operators import encode, profile
from flowsight.operators.prepare import strip_pattern, trimmed_attack
from flowsight.plans.inputs import clean_attacks, clean_table
from flowsight.plans.sql_fragments import CLEAN_WHERE
from flowsight.schema import FLOAT_FIELDS, FLOW_COLUMNS, LABEL_COLUMNS
from flowsight.sources.csv import write_single_csv
from flowsight.sources.tables import read_table
from flowsight.session import work_path


def clean_training_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Training flows with service '-' and empty text as null, incomplete rows dropped."""
    return clean_table(spark, folder, "train_flows")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null count of every training column, with the row count."""
    return profile.profile_columns(read_table(spark, folder, "train_flows"))


def distinct_state_ttl_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of the connection-state TTL counter in the training table."""
    return profile.distinct_values(read_table(spark, folder, "train_flows"), "ct_state_ttl")


def attack_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per attack category, compared exactly as stored."""
    return profile.class_counts(read_table(spark, folder, "train_flows"), "attack_cat")


def attack_class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each attack category's share of the training rows in percent."""
    return profile.class_share(read_table(spark, folder, "train_flows"), "attack_cat")


def split_columns_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Training columns (targets left out) as numeric integer/float or categorical."""
    cols = profile.columns_by_kind(read_table(spark, folder, "train_flows"), exclude=LABEL_COLUMNS)
    return spark.createDataFrame(cols, "position int, column string, kind string, subkind string")


def strip_service_hyphens(spark: SparkSession, folder: str) -> DataFrame:
    """Service names of the training flows with every hyphen removed."""
    df = read_table(spark, folder, "train_flows").select("id", "service")
    return strip_pattern(df, "service", "-")


def union_labelled_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Training then test flows in one table, duplicates kept, with their source."""
    train = read_table(spark, folder, "train_flows").withColumn("source", F.lit("train"))
    test = read_table(spark, folder, "test_flows").withColumn("source", F.lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def sample_rows(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` clean training rows without replacement.

    Rows are ordered by a seeded hash of the id, so the same seed and input give
    the same rows on any cluster layout; ``orderBy().limit()`` runs as a
    distributed top-k.
    """
    rows = clean_table(spark, folder, "train_flows")
    return (rows.withColumn("_h", F.xxhash64(F.col("id"), F.lit(seed)))
            .withColumn("_tie", F.xxhash64(*[F.col(c) for c in rows.columns]))
            .orderBy("_h", "id", "_tie").limit(n).drop("_h", "_tie"))


def first_rows_per_class(df: DataFrame, label: str, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows of each class in ``order``.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per class in
    each partition before the shuffle (a window group limit), so a class holding
    most rows never travels whole.
    """
    w = Window.partitionBy(label).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def export_demo_sample(spark: SparkSession, folder: str, out: str | None = None,
                       per_label: int = 150) -> DataFrame:
    """The first 150 clean test flows of each label, without the label columns,
    written as one headed CSV file; returns the sampled rows."""
    rows = clean_table(spark, folder, "test_flows")
    rows = rows.withColumn("_tie", F.xxhash64(*[F.col(c) for c in rows.columns]))
    sample = first_rows_per_class(rows, "label", per_label, ["id", "_tie"]).select(*FLOW_COLUMNS)
    write_single_csv(sample, out or work_path(spark, "demo-sample"))
    return sample


def validate_by_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Check the training table against the data dictionary: which documented
    fields exist, and how many null cells and kind violations each has."""
    table = read_table(spark, folder, "train_flows")
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    dictionary = (read_table(spark, folder, "feature_dictionary")
                  .withColumn("kind", F.lower(F.trim(F.col("field_type")))))
    entries = dictionary.select("field_name", "kind").distinct().collect()  # about 50 rows
    checked = sorted({(r["field_name"], r["kind"]) for r in entries
                      if r["field_name"] in types and r["kind"] in ("integer", "binary", "float")})
    if checked:
        aggs = []
        for i, (name, kind) in enumerate(checked):
            col = F.col(f"`{name}`")
            aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
            aggs.append(F.count_if(col.isNotNull() & profile.violation_condition(
                col, types[name], kind)).alias(f"_v{i}"))
        stats = table.agg(*aggs).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("field_name"), F.lit(kind).alias("kind"),
                     F.col(f"_n{i}").alias("nulls"), F.col(f"_v{i}").alias("violations"))
            for i, (name, kind) in enumerate(checked)])))
    else:
        stats = spark.createDataFrame([], "field_name string, kind string, nulls bigint, violations bigint")
    matched = F.col("field_name").isin(list(types)) if types else F.lit(False)
    return (dictionary.join(F.broadcast(stats), ["field_name", "kind"], "left")
            .select("position", "field_name", "kind", matched.alias("matched"), "nulls", "violations"))


def attack_code_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Histogram of the alphabetical attack-class code of clean training attacks."""
    attacks = clean_attacks(spark, folder, "train_flows")
    codes = encode.label_encode(attacks, "attack")
    coded = attacks.join(F.broadcast(codes.select("attack", "class_index")), "attack")
    return profile.label_histogram(coded, "class_index", bins)


def learn_one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator vocabulary of proto, service and state learned from clean training rows."""
    return encode.learn_vocabulary(clean_table(spark, folder, "train_flows"),
                                   ["proto", "service", "state"])


def label_encode_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """Attack names of clean training attacks to alphabetical class indexes, with counts."""
    attacks = clean_attacks(spark, folder, "train_flows")
    return encode.label_encode(attacks, "attack").withColumnRenamed("attack", "attack_cat")


def minmax_scale_floats(spark: SparkSession, folder: str) -> DataFrame:
    """Every float flow field of the clean training rows rescaled to [0, 1]."""
    return encode.minmax_scale(clean_table(spark, folder, "train_flows"), FLOAT_FIELDS, keep=["id"])


# ---- reference SQL -----------------------------------------------------------------

CLEAN_TRAINING_FLOWS_SQL = f"SELECT * FROM train_flows WHERE {CLEAN_WHERE}"

DISTINCT_STATE_TTL_VALUES_SQL = "SELECT DISTINCT ct_state_ttl FROM train_flows"

ATTACK_CLASS_COUNTS_SQL = """SELECT attack_cat, count(*) AS n FROM train_flows
WHERE attack_cat IS NOT NULL GROUP BY attack_cat"""

ATTACK_CLASS_SHARE_SQL = """WITH c AS (SELECT attack_cat, count(*) AS n FROM train_flows
WHERE attack_cat IS NOT NULL GROUP BY attack_cat), t AS (SELECT sum(n) AS total FROM c)
SELECT attack_cat, n, CAST((n * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS pct FROM c, t"""

STRIP_SERVICE_HYPHENS_SQL = "SELECT id, replace(service, '-', '') AS service FROM train_flows"

UNION_LABELLED_FLOWS_SQL = """SELECT *, 'train' AS source FROM train_flows
UNION ALL SELECT *, 'test' AS source FROM test_flows"""

EXPORT_DEMO_SAMPLE_SQL = f"""WITH c AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY id) AS rn
FROM test_flows WHERE {CLEAN_WHERE})
SELECT {", ".join(FLOW_COLUMNS)} FROM c WHERE rn <= 150"""

LEARN_ONE_HOT_VOCABULARY_SQL = f"""WITH c AS (SELECT * FROM train_flows WHERE {CLEAN_WHERE}),
v AS (SELECT DISTINCT 0 AS k, 'proto' AS source_column, proto AS category FROM c
      UNION SELECT DISTINCT 1, 'service', service FROM c
      UNION SELECT DISTINCT 2, 'state', state FROM c)
SELECT source_column, category, source_column || '_' || category AS indicator,
       CAST(row_number() OVER (ORDER BY k, category) AS INTEGER) AS position FROM v"""

LABEL_ENCODE_ATTACKS_SQL = f"""WITH c AS (SELECT trim(attack_cat) AS attack_cat FROM train_flows
WHERE {CLEAN_WHERE} AND label = 1), n AS (SELECT attack_cat, count(*) AS n FROM c GROUP BY 1)
SELECT attack_cat, CAST(row_number() OVER (ORDER BY attack_cat) - 1 AS INTEGER)
       AS class_index, n FROM n"""

ATTACK_CODE_HISTOGRAM_SQL = f"""WITH c AS (SELECT trim(attack_cat) AS a FROM train_flows
WHERE {CLEAN_WHERE} AND label = 1),
k AS (SELECT a, row_number() OVER (ORDER BY a) - 1 AS code FROM (SELECT DISTINCT a FROM c)),
x AS (SELECT CAST(code AS DOUBLE) AS code FROM c JOIN k USING (a)),
r AS (SELECT min(code) AS lo, max(code) AS hi, (max(code) - min(code)) / 10 AS w FROM x),
b AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(CAST(floor((code - lo) / w) AS INTEGER), 9) END AS bin
      FROM x, r)
SELECT CAST(g.i AS INTEGER) AS bin, lo + g.i * w AS lo, lo + (g.i + 1) * w AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.i) AS n FROM range(10) g(i), r"""

MINMAX_SCALE_FLOATS_SQL = f"""WITH c AS (SELECT * FROM train_flows WHERE {CLEAN_WHERE}),
m AS (SELECT {", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in FLOAT_FIELDS)} FROM c)
SELECT id, {", ".join(f"CASE WHEN hi_{f} = lo_{f} THEN 0.5 ELSE ({f} - lo_{f}) / (hi_{f} - lo_{f}) END AS {f}" for f in FLOAT_FIELDS)}
FROM c, m"""
