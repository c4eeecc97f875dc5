"""Record hashes of loaded rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_HASH_SEPARATOR = "||"


def record_hash(cols: Sequence[str | Column], sep: str = RECORD_HASH_SEPARATOR) -> Column:
    """Lowercase hex SHA-256 of the non-null values joined by ``sep``.

    Nulls are skipped, so ``(a, NULL, b)`` and ``(a, b, NULL)`` hash alike;
    use :func:`null_safe_hash` where that matters.
    """
    return F.sha2(F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols]), 256)


def null_safe_hash(cols: Sequence[str | Column]) -> Column:
    """SHA-256 of a compact JSON array of the values as strings, nulls kept as ``null``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.sha2(F.to_json(F.array(*values)), 256)
