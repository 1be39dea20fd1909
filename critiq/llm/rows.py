"""Working on a table without touching its columns, whatever their names are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame, **working: Column) -> DataFrame:
    """Each row of ``rows`` as one column ``row``, beside the given working columns."""
    return rows.select(F.struct("*").alias("row"), *(value.alias(name) for name, value in working.items()))


def put_back(rows: DataFrame, changed: dict[str, Column] | None = None) -> list[Column]:
    """The columns of ``rows`` out of the column ``row``, with new values for the changed ones."""
    changed = changed or {}
    return [changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in rows.columns]
