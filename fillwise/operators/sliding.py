"""Feature merits over trailing row windows of each line's stream, and the merits in force.

For the row at seq t the window is the line's rows t-W .. t-1, all classes
together, with numeric values scaled by the running bounds of their own row
(never rescaled) and booleans as 1.0/0.0. Rows are cut into blocks per line;
each block also receives a copy of the W rows before it (a halo), and one pandas
call per block computes every row's window AED with prefix sums. Blocks are
bounded, so a hot line is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import Feature
from ..functions.columns import compact
from ..functions.window_aed import categorical_window_aed, merit_from_aed, numeric_window_aed
from ..session import ship_package
from ..sources.tables import LABEL
from .sequence import DEFAULT_BLOCK_ROWS, running, with_halo

KEYS = ["unit_id", "loaded_at", "line_id", "seq"]
WINDOW = 200
SLIDING_BLOCK_ROWS = 20_000


def merit_col(f: Feature) -> str:
    return f"m_{f.name}"


def scale_observed(stream: DataFrame, features: list[Feature], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Stream keys, label and features, numeric ones scaled with the line's running
    bounds of observed values (this row included), booleans as 1.0/0.0."""
    specs = []
    for f in features:
        if f.kind == "numeric":
            x = F.col(f.name).cast("double")
            specs += [(f"_lo_{f.name}", "min", x), (f"_hi_{f.name}", "max", x)]
    d = running(stream, ["line_id"], "seq", specs, inclusive=True, block_rows=block_rows) if specs else stream
    cols = []
    for f in features:
        x = F.col(f.name)
        if f.kind == "numeric":
            lo, hi = F.col(f"_lo_{f.name}"), F.col(f"_hi_{f.name}")
            x = x.cast("double")
            cols.append(F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(0.0))
                        .otherwise((x - lo) / (hi - lo)).alias(f.name))
        elif f.kind == "boolean":
            cols.append(x.cast("double").alias(f.name))
        else:
            cols.append(x.cast("string").alias(f.name))
    return d.select(*KEYS, LABEL, *cols)


def block_window_merits(pdf: pd.DataFrame, features: list[Feature], window: int) -> pd.DataFrame:
    """Merits of every row of one sorted block (halo rows first) over its trailing window."""
    pdf = pdf.sort_values("seq", kind="stable").reset_index(drop=True)
    codes, classes = pd.factorize(pdf[LABEL], use_na_sentinel=True)
    n_classes = max(len(classes), 1)
    codes = np.where(codes < 0, 0, codes)
    out = pdf.loc[:, KEYS + ["_halo"]].copy()
    for f in features:
        if f.kind == "categorical":
            aed = categorical_window_aed(pdf[f.name], codes, n_classes, window)
        else:
            aed = numeric_window_aed(pdf[f.name].to_numpy(dtype=float, na_value=np.nan), codes, n_classes, window)
        out[merit_col(f)] = merit_from_aed(aed, f.price)
    return out[~out["_halo"].astype(bool)].drop(columns=["_halo"])


def sliding_merits(scaled: DataFrame, features: list[Feature], window: int = WINDOW,
                   block_rows: int = SLIDING_BLOCK_ROWS) -> DataFrame:
    """Per stream row: one ``m_<feature>`` column per feature, NULL when the window has no value."""
    ship_package(scaled.sparkSession)
    blocks = with_halo(scaled, "seq", max(block_rows, window), window)
    fields = [scaled.schema[k] for k in KEYS] + [T.StructField(merit_col(f), T.DoubleType(), True)
                                                  for f in features]
    schema = T.StructType(fields)
    feats = list(features)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return block_window_merits(pdf, feats, window)

    out = blocks.groupBy("line_id", "_blk").applyInPandas(fn, schema)
    return out.select(*KEYS, *[F.nanvl(F.col(merit_col(f)), F.lit(None).cast("double")).alias(merit_col(f))
                               for f in features])


def merits_map(features: list[Feature]) -> Column:
    """A map from feature to merit holding only the features that have a merit."""
    entries = [F.when(F.col(merit_col(f)).isNotNull(),
                      F.struct(F.lit(f.name).alias("key"), F.col(merit_col(f)).alias("value"))) for f in features]
    return F.map_from_entries(compact(entries, "struct<key:string,value:double>"))


def has_missing(features: list[Feature], schema: T.StructType) -> Column:
    from ..functions.columns import is_missing
    cond = None
    for f in features:
        c = is_missing(F.col(f.name), schema[f.name].dataType)
        cond = c if cond is None else cond | c
    return cond


def merits_as_of(stream: DataFrame, merits: DataFrame, features: list[Feature],
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The merits in force at every row: those computed at the latest row (this one
    included) that had a missing feature. Returns stream keys, as_of_seq and the
    ``m_<feature>`` columns (all NULL before the first incomplete row)."""
    flag = stream.select(*KEYS, F.when(has_missing(features, stream.schema), F.col("seq")).alias("_ms"))
    d = running(flag, ["line_id"], "seq", [("as_of_seq", "max", F.col("_ms"))], inclusive=True,
                block_rows=block_rows).drop("_ms")
    m = merits.select(F.col("line_id").alias("_l"), F.col("seq").alias("_s"),
                      *[F.col(merit_col(f)) for f in features])
    return (d.join(m, (F.col("line_id") == F.col("_l")) & (F.col("as_of_seq") == F.col("_s")), "left")
            .drop("_l", "_s"))
