"""Names for helper columns that leave a caller's own columns alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(rows: DataFrame, *names: str) -> list[str]:
    """``names``, with as many underscores in front as it takes for none of them to be a column of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while taken & {n.lower() for n in names}:
        names = tuple(f"_{n}" for n in names)
    return list(names)
