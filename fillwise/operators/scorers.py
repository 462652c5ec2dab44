"""Feature scorers: how much each feature is worth buying at each row.

A scorer is a function ``(stream, features) -> DataFrame`` returning the stream
keys (unit_id, loaded_at, line_id, seq) and one ``m_<feature>`` merit column per
feature (NULL = no merit). The acquisition jobs take any such function, so a
user can plug in their own in place of AED or random merits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import Feature
from ..functions.columns import is_missing, uniform
from ..sinks.stage import stage
from . import sliding

KEYS = ["unit_id", "loaded_at", "line_id", "seq"]
Scorer = Callable[[DataFrame, list[Feature]], DataFrame]


def aed_scorer(window: int = sliding.WINDOW) -> Scorer:
    """Sliding-window AED over observed values; merits in force as of the latest incomplete row."""
    def score(stream: DataFrame, features: list[Feature]) -> DataFrame:
        m = stage(sliding.sliding_merits(sliding.scale_observed(stream, features), features, window),
                  "sliding_merits")
        return sliding.merits_as_of(stream, m, features).drop("as_of_seq")
    return score


def random_scorer(seed: int = 42) -> Scorer:
    """A seeded uniform merit in [0, 1) for each missing feature of each row; known features get none."""
    def score(stream: DataFrame, features: list[Feature]) -> DataFrame:
        cols = []
        for f in features:
            miss = is_missing(F.col(f.name), stream.schema[f.name].dataType)
            cols.append(F.when(miss, uniform(seed, "unit_id", "loaded_at", F.lit(f.name))).alias(sliding.merit_col(f)))
        return stream.select(*KEYS, *cols)
    return score


def price_scorer() -> Scorer:
    """A cost-only baseline: every feature's merit is 1 / (1 + price), so the cheapest
    missing values (free ones first) are bought first."""
    def score(stream: DataFrame, features: list[Feature]) -> DataFrame:
        cols = [F.lit(1.0 / (1.0 + max(f.cost, 0.0))).alias(sliding.merit_col(f)) for f in features]
        return stream.select(*KEYS, *cols)
    return score
