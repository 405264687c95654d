"""Mix a corpus to target weights: rake token totals to marginals, then sample documents.

Iterative proportional fitting scales the token totals of all (source, language, topic) cells
in turn until each column's totals meet its targets.  The ratio of fitted to present tokens
gives a cell's documents their sampling probability.  Every value of a column has its own target,
however small; tables of too many cells for one machine are raked by Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.token_counts import token_counts
from casebook.session import stored

#: The driver rakes tables of up to this many cells.
MAX_CELLS = 1_000_000
TEMPERATURE = 0.9
OTHER = "(other)"


def rake(
    totals: np.ndarray,
    cells: list[np.ndarray],
    targets: list[np.ndarray],
    tolerance: float = 1e-9,
    max_rounds: int = 1000,
) -> np.ndarray:
    """Scale cell ``totals`` until the share of each value in each column meets its target.

    ``cells[k][i]`` is the value that cell ``i`` has in column ``k``, and ``targets[k]`` the
    wanted share of each value.  Targets of values without tokens are spread over the others.
    """
    fitted = totals / max(totals.sum(), 1e-300)
    for _ in range(max_rounds):
        worst = 0.0
        for values, wanted in zip(cells, targets):
            present = np.bincount(values, fitted, len(wanted))
            reachable = np.where(present > 0, wanted, 0)
            reachable = reachable / max(reachable.sum(), 1e-300)
            factor = np.divide(reachable, present, np.zeros(len(wanted)), where=present > 0)
            worst = max(worst, np.abs(present - reachable).max(initial=0))
            fitted = fitted * factor[values]
        if worst < tolerance:
            break
    return fitted


def content_kind(text: Column) -> Column:
    """A coarse topic read off a text's form: tables, records full of numbers, lists or prose."""
    length = F.octet_length(text)
    # ``replace`` searches bytes; ``translate`` looks up every character, which takes many times as long.
    count = lambda character: length - F.octet_length(F.replace(text, F.lit(character), F.lit("")))
    bars, breaks = count("|"), count("\n")
    return (
        F.when(100 * bars > length, "table")
        .when(100 * breaks > length, "list")
        .when(text.rlike(r"[0-9]{4}"), "record")
        .otherwise("prose")
    )


def with_wanted_shares(
    cells: DataFrame, names: list[str], targets: list[dict[str, float] | None], temperature: float
) -> DataFrame:
    """``cells`` with the share ``want_<name>`` that each of its values should have."""
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    for name, given in zip(names, targets):
        shares = cells.groupBy(name).agg(F.sum("tokens").alias("n"))
        want = F.pow(F.col("n") / total, F.lit(temperature))
        if given:
            pairs = [F.lit(x) for value in given for x in (value, float(given[value]))]
            want = F.coalesce(F.create_map(*pairs)[F.col(name)], F.lit(0.0))
        # Targets of values without tokens are spread over the others.
        shares = stored(shares.select(name, F.when(F.col("n") > 0, want).otherwise(0.0).alias("want")), "shares")
        reached = shares.agg(F.sum("want")).first()[0] or 1.0
        cells = cells.join(shares.select(name, (F.col("want") / reached).alias(f"want_{name}")), name)
    return stored(cells, "cells")


def rake_cells(cells: DataFrame, names: list[str], tolerance: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """``rake`` for a table that no machine holds: adds ``fitted`` to ``cells`` with their wants."""
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    fitted = cells.withColumn("fitted", F.col("tokens") / total)
    for _ in range(max_rounds):
        worst = []
        for name in names:
            present = fitted.groupBy(name).agg(F.sum("fitted").alias("present"), F.first(f"want_{name}").alias("want"))
            factor = F.when(F.col("present") > 0, F.col("want") / F.col("present")).otherwise(0.0)
            present = stored(present.select(name, factor.alias("factor"), F.abs(F.col("present") - F.col("want")).alias("off")), "factors")
            worst.append(present.agg(F.max("off")).first()[0] or 0.0)
            fitted = fitted.join(present.drop("off"), name).withColumn("fitted", F.col("fitted") * F.col("factor")).drop("factor")
        fitted = stored(fitted, "fitted")
        if max(worst) < tolerance:
            break
    return fitted


def cell_probabilities(
    totals: DataFrame,
    names: list[str],
    targets: list[dict[str, float] | None],
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Each cell's ``probability``, from its ``tokens``; the best-wanted cell has probability 1."""
    cells = with_wanted_shares(totals, names, targets, temperature)
    if cells.count() > MAX_CELLS:
        fitted = rake_cells(cells, names)
    else:
        rows = cells.toPandas()
        values = [np.unique(rows[name], return_inverse=True) for name in names]
        wanted = [rows.groupby(name)[f"want_{name}"].first()[list(known)].to_numpy() for name, (known, _) in zip(names, values)]
        rows["fitted"] = rake(rows["tokens"].to_numpy(), [at for _, at in values], wanted)
        schema = cells.select(*names, "tokens", F.lit(0.0).alias("fitted")).schema
        fitted = cells.sparkSession.createDataFrame(rows[[*names, "tokens", "fitted"]], schema)
    ratio = stored(
        fitted.select(*names, F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens")).otherwise(0.0).alias("ratio")),
        "ratios",
    )
    most = ratio.agg(F.max("ratio")).first()[0] or 1.0
    return ratio.select(*names, (F.col("ratio") / most).alias("probability"))


def mix_to_targets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    columns: tuple[str, ...] = ("source", "lang"),
    targets: dict[str, dict[str, float]] | None = None,
    temperature: float = TEMPERATURE,
    seed: int = 17,
    tokenizer: str | None = None,
) -> DataFrame:
    """Sample ``docs`` to the token shares wanted for ``columns`` and the kind of content.

    ``targets`` gives the wanted share of a column's values (the kind of content is ``topic``);
    values that it leaves out get none.  A column without targets gets its own shares raised to
    ``temperature``, which lifts small values.  Null is a value of its own.

    Returns the sampled rows with all their columns and ``topic`` and ``probability``, which
    replace columns of these names.  A hash of id, text and ``seed`` decides, so a repeated run
    draws the same documents, and repeated rows share their fate.  No document is repeated.  Null
    and empty texts have no tokens and are left out.
    """
    text = F.col(text_col)
    kinds = [*(F.col(c).cast("string") for c in columns), content_kind(text)]
    names = [f"cell{k}" for k in range(len(kinds))]
    cell = F.struct(*(F.coalesce(kind, F.lit(OTHER)).alias(name) for name, kind in zip(names, kinds)))
    counted = token_counts(docs.select(cell.alias("cell"), text.alias("text")), "cell", tokenizer=tokenizer)
    totals = counted.groupBy("cell").agg(F.sum("n_tokens").cast("double").alias("tokens")).select("cell.*", "tokens")
    given = [(targets or {}).get(column) for column in (*columns, "topic")]
    weights = cell_probabilities(stored(totals, "token-totals"), names, given, temperature)

    drawn = F.pmod(F.xxhash64(id_col, text_col, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    # All of the caller's columns travel in one, so that none clashes with those made here.
    rows = docs.filter(F.octet_length(text) > 0).select(F.struct("*").alias("row"), drawn.alias("drawn"), cell.alias("cell"))
    mixed = rows.select("row", "drawn", "cell.*").join(weights, names).filter("drawn < probability")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("topic", "probability")]
    return mixed.select(*kept, F.col(names[-1]).alias("topic"), "probability")
