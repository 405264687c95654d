"""Agent nicknames: A, B, ..., Z, AA, AB, ..., ZZ, AAA, ... (bijective base 26).

The k-th name (k >= 1) has m letters, where m is the largest length with
``T(m) = (26**m - 1) / 25 <= k``; its letters are the m base-26 digits of ``k - T(m)``,
with A for 0.  Both directions are plain Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of up to 13 letters: 26**13 still fits a 64-bit integer exactly.
MAX_LETTERS = 13


def _pow26(e: Column) -> Column:
    return F.pow(F.lit(26), e).cast("long")


def _idiv(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs (decimal, not floating point)."""
    return F.floor(a.cast("decimal(20,0)") / b.cast("decimal(20,0)")).cast("long")


def nickname(k: Column | str) -> Column:
    """The k-th nickname of the sequence."""
    k = F.col(k) if isinstance(k, str) else k
    lengths = F.sequence(F.lit(1), F.lit(MAX_LETTERS))
    m = F.size(F.filter(lengths, lambda j: _idiv(_pow26(j) - 1, F.lit(25)) <= k))
    offset = k - _idiv(_pow26(m) - 1, F.lit(25))
    positions = F.sequence(F.greatest(m - 1, F.lit(0)), F.lit(0), F.lit(-1))
    letters = F.transform(
        positions,
        lambda i: F.char(F.pmod(_idiv(offset, _pow26(i)), F.lit(26)) + 65),
    )
    return F.when(k >= 1, F.array_join(letters, ""))


def python_nickname(k: int) -> str:
    """The same sequence in plain Python, for checks on small inputs."""
    letters = []
    while k > 0:
        k, rest = divmod(k - 1, 26)
        letters.append(chr(65 + rest))
    return "".join(reversed(letters))
