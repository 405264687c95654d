"""Column expressions shared by the views, rules and workflows.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a comma-separated item: white space.
WHITE_SPACE = " \t\n\r\f\v"


def code_name(col: Column | str, codes: dict[int, str]) -> Column:
    """The name of a code from a fixed list; NULL for an unknown or missing code."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, name in codes.items():
        expr = (F.when(col == code, F.lit(name))) if expr is None else expr.when(col == code, F.lit(name))
    return expr


def skill_items(text: Column | str) -> Column:
    """Comma-separated items of a skill list, each trimmed of white space, empties dropped.

    A NULL list gives an empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    return F.filter(items, lambda x: x != F.lit(""))


def first_of_month(day: Column | str) -> Column:
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def within(day: Column | str, start: Column | str, end: Column | str) -> Column:
    """``start <= day <= end`` with an open (NULL) end."""
    day = F.col(day) if isinstance(day, str) else day
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (day >= start) & (end.isNull() | (day <= end))


def seeded_hash(*parts: Column | str | int) -> Column:
    """A 60-bit non-negative hash of the parts: the first 15 hex digits of an MD5.

    Generated data picks its random values with it, so output never depends on how
    rows are partitioned.
    """
    cols = [F.lit(p) if isinstance(p, int) else (F.col(p) if isinstance(p, str) else p) for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_pick(n: Column | int, *parts: Column | str | int) -> Column:
    """A pseudo-random number in 1..n from the seeded hash of the parts."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(seeded_hash(*parts), n) + 1
