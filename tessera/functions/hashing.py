"""Portable, retry-safe pseudo-random numbers derived from stable keys.

A row's random draw must not depend on partitioning, task retries or the engine, so it is a
pure function of a key: ``h`` is the integer value of the first 13 hex digits of
``md5(seed || ':' || key)`` and ``u = (h + 0.5) / 2**52`` lies strictly inside (0, 1).  The
same value is computed in DuckDB as ``('0x' || substr(md5(...), 1, 13))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def key_hash(key: Column, seed: int | str = 42) -> Column:
    """52-bit integer hash of ``key`` (a string column) under ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def uniform(key: Column, seed: int | str = 42) -> Column:
    """Uniform value in (0, 1) from ``key``."""
    return (key_hash(key, seed).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def composite_key(*cols: Column | str, sep: str = "|") -> Column:
    """Join key parts as text; a null part becomes the empty string."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)
