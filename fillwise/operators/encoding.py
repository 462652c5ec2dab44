"""Indicator (one-hot) encoding with a level list from one distributed pass.

Each categorical column is replaced by indicator columns ``<col>_0``, ``<col>_1``, ... in sorted
level order, appended after the other columns; a missing value gives all zeros.
Columns are numbered because levels may differ only in case, which column names
ignore; each column's metadata names its ``level``. Levels come from one ``distinct`` over the
columns, or are given, which streams need because they cannot look ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def levels_of(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """The distinct values of each column in byte order; every one of them becomes a column."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("v")) for c in cols]))
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in df.select(cells.alias("x")).select("x.col", "x.v").where(F.col("v").isNotNull()).distinct().collect():
        out[r["col"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}


def one_hot(df: DataFrame, cols: list[str], levels: dict[str, list[str]] | None = None, drop_first: bool = False,
            dtype: str = "tinyint") -> DataFrame:
    """Replace each of ``cols`` by indicator columns over its levels."""
    levels = levels if levels is not None else levels_of(df, cols)
    indicators = [F.coalesce(F.col(c).cast("string") == F.lit(v), F.lit(False)).cast(dtype).alias(f"{c}_{i}", metadata={"level": v})
                  for c in cols for i, v in enumerate(levels.get(c, [])) if i or not drop_first]
    return df.select(*[F.col(c) for c in df.columns if c not in cols], *indicators)
