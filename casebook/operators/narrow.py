"""Narrowing a whole-table view to some keys.

Every view here answers for all ids at once; a caller that wants one agent, one visitor
or a batch of them narrows the view afterwards.  A single value or a list becomes a
filter, which Catalyst pushes through the view's joins and aggregates into the Parquet
scans; a DataFrame of keys becomes a left-semi join, so any number of keys works without
collecting them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def narrow(view: DataFrame, keys: object, column: str) -> DataFrame:
    """``view`` restricted to rows whose ``column`` is among ``keys``: one value, an
    iterable of values, or a DataFrame holding a column of that name."""
    if isinstance(keys, DataFrame):
        return view.join(keys.select(column).distinct(), column, "left_semi")
    if isinstance(keys, Iterable) and not isinstance(keys, (str, bytes)):
        return view.filter(F.col(column).isin(list(keys)))
    return view.filter(F.col(column) == F.lit(keys))
