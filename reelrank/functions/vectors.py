"""Column expressions for latent factor vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TERMS_PER_PART = 16


def dot(left: str, right: str, size: int) -> Column:
    """Return the double-precision dot product of two array columns of length `size`.

    The result is null if either array is null. The sum is unrolled because `zip_with` and
    `aggregate` are interpreted element by element. A single flat sum would generate a method too
    large for the JIT, so each partial sum is referenced twice: Spark's subexpression elimination
    then moves it into its own method.
    """
    terms = [f"double({left}[{i}]) * {right}[{i}]" for i in range(size)]
    parts = (
        " + ".join(terms[start : start + _TERMS_PER_PART])
        for start in range(0, size, _TERMS_PER_PART)
    )
    return expr(" + ".join(f"greatest({part}, {part})" for part in parts) or "0D")
