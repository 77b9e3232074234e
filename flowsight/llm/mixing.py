"""Mixing sources to target weights by iterative proportional fitting.

A corpus has cells, the combinations of its sources, languages and topics.  Raking
scales the cells' token weights to one marginal after another until all of them hold,
which changes the corpus's own joint distribution as little as possible.  A document is
then kept with the probability that gives its cell its weight.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.session import cut_lineage

#: Cells up to which they are raked in memory and sent to every executor; more stay in Spark tables.
SMALL_CELLS = 100_000

Targets = Mapping[str, Mapping[str, float] | float]


def rake(tokens: np.ndarray, places: list[np.ndarray], shares: list[np.ndarray], budget: float,
         rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Tokens to take from each cell, so that their shares by marginal are ``shares``.

    ``places[m]`` is each cell's value index in marginal m.  No cell gives more than it
    has; where targets ask for more, the rest of the corpus fills the budget as near to
    the targets as rounds allow.  Values with no tokens take no share.
    """
    take = tokens * budget / max(tokens.sum(), 1)
    for _ in range(rounds):
        before = take
        for place, share in zip(places, shares, strict=True):
            held = np.bincount(place, weights=take, minlength=len(share)).astype(float)
            asked = np.where(held > 0, share, 0)
            factor = np.divide(asked * budget / max(asked.sum(), 1e-300), held, out=np.zeros_like(held), where=held > 0)
            take = np.minimum(take * factor[place], tokens)
        if np.abs(take - before).sum() <= tolerance * budget:
            break
    return take


def rake_table(cells: DataFrame, targets: list[Mapping[str, float] | float], budget: float,
               rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """:func:`rake` for any number of cells: ``cells`` (``_0``, ``_1``, ..., ``tokens``) with ``take``.

    Each step sums the cells by one marginal and joins its factors back.
    """
    spark = cells.sparkSession
    shares = []
    for i, target in enumerate(targets):
        if isinstance(target, Mapping):
            asked = spark.createDataFrame([(v, float(s)) for v, s in target.items()], f"_{i} string, asked double")
        else:
            asked = cells.groupBy(f"_{i}").agg(F.sum("tokens").alias("_sum")).filter("_sum > 0").select(f"_{i}", F.pow("_sum", F.lit(target)).alias("asked"))
        shares.append(cut_lineage(asked, "mixture-shares"))
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    take = cells.withColumn("take", F.col("tokens") * F.lit(budget / total))
    for _ in range(rounds):
        step = take.withColumn("_before", F.col("take"))
        for i, asked in enumerate(shares):
            held = step.groupBy(f"_{i}").agg(F.sum("take").alias("_held")).filter("_held > 0").join(asked, f"_{i}")
            factors = cut_lineage(held.select(f"_{i}", "asked", "_held"), "mixture-factors")
            asked_sum = factors.agg(F.sum("asked")).first()[0] or 1
            factor = F.coalesce(F.col("asked") * F.lit(budget / asked_sum) / F.col("_held"), F.lit(0.0))
            step = cut_lineage(step.join(factors, f"_{i}", "left").withColumn("take", F.least(F.col("take") * factor, "tokens")).drop("asked", "_held"), "mixture")
        moved = step.agg(F.sum(F.abs(F.col("take") - F.col("_before")))).first()[0] or 0
        take = step.drop("_before")
        if moved <= tolerance * budget:
            break
    return take


def keep_probabilities(docs: DataFrame, targets: Targets, share: float, text: str = "text",
                       key: str = "doc_id", seed: int = 17, small_cells: int = SMALL_CELLS) -> DataFrame:
    """Add ``keep_probability`` and ``kept`` to every row of ``docs``.

    ``targets`` names the marginals: for each column, the share of tokens that each value
    should have, or an exponent that tempers the corpus's own shares (1 leaves them, 0
    makes them equal).  Values missing from given shares get none.  ``share`` is the part
    of the corpus's tokens to keep.  Tokens are words between white space.

    A null value is a value of its own, named "" (as is the empty string).  A null text
    has no tokens; such rows are kept like others of their cell, and a cell without any
    tokens is dropped.  ``kept`` depends on ``key`` alone, so repeated rows stay or go
    together.  An empty table gives an empty result.  The cells are counted over all
    rows, and may be as many as the rows; up to ``small_cells`` of them are raked in
    memory, more in Spark tables, with the same result.
    """
    columns = list(targets)
    named = {f"_{i}": F.coalesce(F.col(c).cast("string"), F.lit("")) for i, c in enumerate(columns)}
    cells = docs.select(*[c.alias(n) for n, c in named.items()], F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).alias("words"))
    counted = cut_lineage(cells.groupBy(*named).agg(F.sum("words").cast("double").alias("tokens")), "mixture-cells")
    if counted.count() <= small_cells:
        table = F.broadcast(_rake_in_memory(counted, [targets[c] for c in columns], share))
    else:
        taken = rake_table(counted, [targets[c] for c in columns], share * counted.agg(F.sum("tokens")).first()[0])
        table = taken.select(*named, F.coalesce(F.try_divide("take", "tokens"), F.lit(0.0)).alias("keep_probability"))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / float(2 ** 53)
    return (docs.drop("keep_probability", "kept").withColumns(named).join(table, list(named), "left").drop(*named)
            .withColumn("kept", draw < F.col("keep_probability")))


def _rake_in_memory(cells: DataFrame, targets: list[Mapping[str, float] | float], share: float) -> DataFrame:
    """The ``keep_probability`` of each of a few cells."""
    counted = cells.toPandas()
    names, tokens = [c for c in counted.columns if c != "tokens"], counted["tokens"].to_numpy(float)
    places, shares = [], []
    for name, target in zip(names, targets, strict=True):
        values, place = np.unique(counted[name].to_numpy(str), return_inverse=True)
        places.append(place)
        shares.append(_target_shares(values, np.bincount(place, weights=tokens, minlength=len(values)), target))
    take = rake(tokens, places, shares, share * tokens.sum())
    counted["keep_probability"] = np.divide(take, tokens, out=np.zeros_like(take), where=tokens > 0)
    return cells.sparkSession.createDataFrame(list(counted.drop(columns="tokens").itertuples(index=False, name=None)),
                                              ", ".join([*[f"{n} string" for n in names], "keep_probability double"]))


def _target_shares(values: np.ndarray, tokens: np.ndarray, target: Mapping[str, float] | float) -> np.ndarray:
    if isinstance(target, Mapping):
        return np.array([target.get(v, 0.0) for v in values], float)
    weights = np.where(tokens > 0, np.power(np.maximum(tokens, 1e-300), target), 0)
    return weights / max(weights.sum(), 1e-300)


def content_kind(text: Column) -> Column:
    """A coarse topic of a text: licensed, table, contact or prose (null texts too)."""
    return (F.when(text.rlike(r"(?i)licen[sc]ed? under|all rights reserved|copyright"), "licensed")
            .when(text.contains(" | "), "table").when(text.contains("@"), "contact").otherwise("prose"))
