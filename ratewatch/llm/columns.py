"""Column names that can't clash with those a caller's table brings along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def column(name: str) -> Column:
    """The column of exactly that name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_but(df: DataFrame, *replaced: str) -> list[Column]:
    """All columns of ``df`` except those a result is about to replace."""
    out = {c.lower() for c in replaced}
    return [column(c) for c in df.columns if c.lower() not in out]
