"""Reusable pieces of the reference SQL (DuckDB dialect) that states what the
jobs return.  Tests run each statement over the same tables, registered as
views under their table names, and compare the results with the Spark jobs."""

from __future__ import annotations

from flowsight.schema import (FLOAT_FIELDS, INDICATORS, LABELLED_COLUMNS, NUMERIC_FIELDS,
                              STRING_FIELDS)

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in LABELLED_COLUMNS)
_NOT_NAN = " AND ".join(f"NOT isnan({c})" for c in FLOAT_FIELDS)
_NOT_EMPTY = " AND ".join(f"{c} <> ''" for c in STRING_FIELDS + ["attack_cat"])

# Filter of clean rows: no null or NaN anywhere, service neither '-' nor empty.
CLEAN_WHERE = f"{_NOT_NULL} AND {_NOT_NAN} AND {_NOT_EMPTY} AND service <> '-'"

# Served indicators as SQL expressions, 1 on an exact match.
INDICATOR_SQL = ", ".join(
    f"CAST(coalesce({col} = '{value}', false) AS INTEGER) AS \"{name}\""
    for name, col, value in INDICATORS)


def clean_cte(table: str, alias: str) -> str:
    """CTE ``alias``: clean rows of ``table`` with a unique ``rid`` per row."""
    return (f"{alias} AS (SELECT row_number() OVER () AS rid, * FROM {table} "
            f"WHERE {CLEAN_WHERE})")


def tree_leaf_ctes(rows: str, task: str, family: str, prefix: str) -> str:
    """CTEs that walk each row of ``rows`` (with ``rid``) down every tree of a
    stored model and give ``{prefix}_leaf(rid, tree_id, leaf_value)``."""
    value_cols = ", ".join(f"CAST({c} AS DOUBLE) AS \"{c}\"" for c in NUMERIC_FIELDS)
    ind_cols = ", ".join(
        f"CAST(coalesce({col} = '{value}', false) AS DOUBLE) AS \"{name}\""
        for name, col, value in INDICATORS)
    return f"""{prefix}_nodes AS (SELECT DISTINCT task, family, tree_id, node_id, feature, threshold,
        left_child, right_child, leaf_value FROM tree_nodes WHERE task = '{task}' AND family = '{family}'),
    {prefix}_wide AS (SELECT rid, {value_cols}, {ind_cols} FROM {rows}),
    {prefix}_long AS (UNPIVOT {prefix}_wide ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE val),
    {prefix}_walk AS (
        SELECT r.rid, t.tree_id, 0 AS node_id FROM {rows} r,
            (SELECT DISTINCT tree_id FROM {prefix}_nodes) t
        UNION ALL
        SELECT w.rid, w.tree_id,
               CASE WHEN l.val <= n.threshold THEN n.left_child ELSE n.right_child END
        FROM {prefix}_walk w
        JOIN {prefix}_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
        JOIN {prefix}_long l ON l.rid = w.rid AND l.feature = n.feature
        WHERE n.left_child IS NOT NULL),
    {prefix}_leaf AS (SELECT w.rid, w.tree_id, n.leaf_value FROM {prefix}_walk w
        JOIN {prefix}_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
        WHERE n.left_child IS NULL)"""


def argmax_sql(arr: str) -> str:
    """0-based index of the largest element, lowest index on ties."""
    return f"(list_position({arr}, list_max({arr})) - 1)"


def wide_numeric_cte(alias: str, where: str, columns: list[str], extra: str = "") -> str:
    """CTE ``alias``: one row per clean row with ``rid`` and every column as a
    double (indicators derived by exact match)."""
    ind = {name: (col, value) for name, col, value in INDICATORS}
    exprs = []
    for c in columns:
        if c in ind:
            col, value = ind[c]
            exprs.append(f"CAST(coalesce({col} = '{value}', false) AS DOUBLE) AS \"{c}\"")
        else:
            exprs.append(f"CAST({c} AS DOUBLE) AS \"{c}\"")
    return (f"{alias} AS (SELECT row_number() OVER () AS rid, {', '.join(exprs)}{extra} "
            f"FROM {where})")


def kendall_pairs_sql(source: str, columns: list[str], pairs: list[tuple[str, str]]) -> str:
    """Brute-force Kendall tau-b over all row pairs; one output row per pair,
    with its 1-based pair number ``k``."""
    idx = {c: i for i, c in enumerate(columns)}
    diffs = ", ".join(f'sign(a."{c}" - b."{c}") AS d{idx[c]}' for c in columns)
    ties = ", ".join(f"count(*) FILTER (WHERE d{idx[c]} = 0) AS t{idx[c]}" for c in columns)
    sums = ", ".join(f"sum(d{idx[a]} * d{idx[b]}) AS s{k}" for k, (a, b) in enumerate(pairs))
    rows = " UNION ALL ".join(
        f"SELECT {k + 1} AS k, '{a}' AS a, '{b}' AS b, CASE WHEN (n0 - t{idx[a]}) * (n0 - t{idx[b]}) > 0 "
        f"THEN s{k} / sqrt(CAST(n0 - t{idx[a]} AS DOUBLE) * CAST(n0 - t{idx[b]} AS DOUBLE)) END AS tau FROM agg"
        for k, (a, b) in enumerate(pairs))
    return (f"WITH {source}, p AS (SELECT {diffs} FROM w a JOIN w b ON a.rid < b.rid), "
            f"agg AS (SELECT count(*) AS n0, {ties}, {sums} FROM p), "
            f"res AS ({rows})")


def pearson_pairs_sql(source: str, columns: list[str], pairs: list[tuple[str, str]]) -> str:
    """Pearson r per pair from population moments; null for a constant column."""
    idx = {c: i for i, c in enumerate(columns)}
    sds = ", ".join(f'stddev_pop("{c}") AS sd{idx[c]}' for c in columns)
    covs = ", ".join(f'covar_pop("{a}", "{b}") AS cv{k}' for k, (a, b) in enumerate(pairs))
    rows = " UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN sd{idx[a]} > 0 AND sd{idx[b]} > 0 "
        f"THEN cv{k} / (sd{idx[a]} * sd{idx[b]}) END AS r FROM agg"
        for k, (a, b) in enumerate(pairs))
    return f"WITH {source}, agg AS (SELECT {sds}, {covs} FROM w), res AS ({rows})"


def feature_long_cte(rows: str, alias: str) -> str:
    """CTE ``alias``(rid, feature, val): every numeric field and indicator of
    ``rows`` (which has ``rid``) as one row per feature."""
    value_cols = ", ".join(f"CAST({c} AS DOUBLE) AS \"{c}\"" for c in NUMERIC_FIELDS)
    ind_cols = ", ".join(
        f"CAST(coalesce({col} = '{value}', false) AS DOUBLE) AS \"{name}\""
        for name, col, value in INDICATORS)
    return (f"{alias}_wide AS (SELECT rid, {value_cols}, {ind_cols} FROM {rows}), "
            f"{alias} AS (UNPIVOT {alias}_wide ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE val)")


# Served logistic model terms, one row per (class, feature), copies removed.
LINEAR_TERMS_CTE = """terms AS (SELECT DISTINCT task, family, class_index, position, feature, coefficient,
    intercept FROM linear_terms)"""
