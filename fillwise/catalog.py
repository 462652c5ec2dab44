"""The feature catalog: which columns are features, their kind, order and price.

The catalog is metadata, one row per feature column, so it is read to the driver
once to build column expressions (its size is checked). Everything that touches
rows stays in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_FEATURES = 10_000
KINDS = ("numeric", "categorical", "boolean")
NON_FEATURES = ("unit_id", "line_id", "observed_at", "loaded_at", "note", "defect_class")


@dataclass(frozen=True)
class Feature:
    name: str
    pos: int
    kind: str
    price: float

    @property
    def cost(self) -> float:
        """Price used for merits and offers; a feature without a price costs 1."""
        return 1.0 if self.price is None else float(self.price)


def features_from_catalog(catalog: DataFrame) -> list[Feature]:
    """Catalog rows as Feature objects in pos order (the table holds one row per feature)."""
    rows = catalog.select("feature", "pos", "kind", "price").limit(MAX_FEATURES + 1).collect()
    if len(rows) > MAX_FEATURES:
        raise ValueError(f"catalog has more than {MAX_FEATURES} features")
    feats = [Feature(r["feature"], int(r["pos"]), r["kind"], r["price"]) for r in rows]
    for f in feats:
        if f.kind not in KINDS:
            raise ValueError(f"unknown feature kind {f.kind!r} for {f.name}")
    return sorted(feats, key=lambda f: f.pos)


def kind_of(dtype: T.DataType) -> str:
    """numeric for integer and floating types, boolean for BOOLEAN, else categorical."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return "numeric"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "categorical"


def feature_catalog(spark: SparkSession, schema: T.StructType, catalog: DataFrame,
                    exclude: tuple[str, ...] = NON_FEATURES) -> DataFrame:
    """List the features of a table schema in column order with their kind and catalog price.

    Only the schema is used, so an empty table gives the same output. A feature
    without a catalog row is priced 1.0.
    """
    cols = [f for f in schema.fields if f.name not in exclude]
    rows = [(f.name, i, kind_of(f.dataType)) for i, f in enumerate(cols)]
    listed = spark.createDataFrame(rows, "feature string, pos int, kind string")
    prices = catalog.select("feature", "price")
    return (listed.join(F.broadcast(prices), "feature", "left")
            .select("feature", "pos", "kind", F.coalesce("price", F.lit(1.0)).alias("price")))


COST_STRATEGIES = ("equal", "increasing", "decreasing")


def check_cost_strategy(strategy: str) -> None:
    if strategy not in COST_STRATEGIES:
        raise ValueError(f"unknown cost strategy {strategy!r}; use one of {COST_STRATEGIES}")


def feature_costs(catalog: DataFrame, strategies=COST_STRATEGIES, base_cost: float = 1.0) -> DataFrame:
    """Price features by position: equal = base, increasing = (pos+1)*base, decreasing = (d-pos)*base."""
    for s in strategies:
        check_cost_strategy(s)
    d = catalog.count()
    base = F.lit(float(base_cost))
    exprs = {
        "equal": base,
        "increasing": (F.col("pos") + 1).cast("double") * base,
        "decreasing": (F.lit(d) - F.col("pos")).cast("double") * base,
    }
    parts = [catalog.select(F.lit(s).alias("strategy"), "feature", exprs[s].alias("cost"))
             for s in strategies]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
