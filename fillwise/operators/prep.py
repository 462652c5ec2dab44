"""Preparation of the unit stream: loads, repeats, lateness, long form, gaps, pairing,
running scaling and running imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import Feature
from ..functions.columns import compact, is_missing, nan_to_null, uniform
from ..sources import schemas
from ..sources.tables import LABEL
from .sequence import DEFAULT_BLOCK_ROWS, running, with_sequence

VALID_CLASSES = ("ok", "minor", "major")
KEYS = ["unit_id", "loaded_at", "line_id", "seq"]


def split_valid(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """NaN to NULL, then split into valid rows and quarantined rows with a reason."""
    clean = nan_to_null(units)
    reason = (F.when(F.col(LABEL).isNull(), F.lit("defect_class is null"))
              .when(~F.col(LABEL).isin(*VALID_CLASSES), F.lit("defect_class not one of ok, minor, major"))
              .when(F.col("loaded_at") < F.col("observed_at"), F.lit("loaded_at before observed_at")))
    tagged = clean.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def late_loads(units: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Distinct loads whose delay from measurement to load exceeds the limit."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("observed_at")).cast("double") / 1e6
    late = (units.select("unit_id", "loaded_at", "line_id", "observed_at", delay.alias("delay_s"))
            .where(F.col("delay_s") > F.lit(float(max_delay_seconds))))
    return late.dropDuplicates(schemas.UNIT_KEYS)


def first_n(stream: DataFrame, n: int | None, seq_col: str = "seq") -> DataFrame:
    """The first n rows per key of a sequenced stream (all rows when n is None)."""
    if n is None:
        return stream
    return stream.where(F.col(seq_col) < F.lit(int(n)))


def cell_value_columns(f: Feature, col: Column) -> tuple[Column, Column]:
    """(num, cat) of a cell: numbers and booleans as DOUBLE, categories as stored."""
    if f.kind == "categorical":
        return F.lit(None).cast("double"), col.cast("string")
    return col.cast("double"), F.lit(None).cast("string")


def unpivot_cells(stream: DataFrame, features: list[Feature]) -> DataFrame:
    """One row per stream row and feature, missing cells kept."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("feature"), *[c.alias(n) for c, n in
                                                    zip(cell_value_columns(f, F.col(f.name)), ("num", "cat"))])
        for f in features]))
    return (stream.select(*KEYS, LABEL, cells.alias("c"))
            .select(*KEYS, LABEL, "c.feature", "c.num", "c.cat"))


def missing_known(stream: DataFrame, features: list[Feature]) -> DataFrame:
    """Names of the missing and of the known features of each row, in pos order."""
    types = {f.name: f.dataType for f in stream.schema.fields}
    missing = compact([F.when(is_missing(F.col(f.name), types[f.name]), F.lit(f.name)) for f in features])
    known = compact([F.when(~is_missing(F.col(f.name), types[f.name]), F.lit(f.name)) for f in features])
    return stream.select(*KEYS, missing.alias("missing"), known.alias("known"),
                         (F.size(missing) == 0).alias("complete"))


def pair_with_truth(stream: DataFrame, truth: DataFrame, features: list[Feature]) -> DataFrame:
    """Each stream row with obs_ and true_ values of every feature and has_truth."""
    t = truth.select("unit_id", F.lit(True).alias("has_truth"), *[F.col(f.name).alias(f"true_{f.name}")
                                                                   for f in features])
    return (stream.join(t, "unit_id", "left")
            .select(*KEYS, LABEL, *[F.col(f.name).alias(f"obs_{f.name}") for f in features],
                    *[F.col(f"true_{f.name}") for f in features],
                    F.coalesce("has_truth", F.lit(False)).alias("has_truth")))


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def running_minmax(paired: DataFrame, features: list[Feature], block_rows: int = DEFAULT_BLOCK_ROWS,
                   keep_categorical: bool = False) -> DataFrame:
    """Scale obs_ and true_ numeric values with each line's running bounds of observed values.

    Bounds include the current row; true values use the same bounds, unclipped.
    Booleans pass through as 1.0/0.0. With ``keep_categorical`` the label and the
    categorical obs_/true_ columns are kept as they are.
    """
    nums = [f for f in features if f.kind == "numeric"]
    specs = []
    for f in nums:
        x = F.col(f"obs_{f.name}").cast("double")
        specs += [(f"lo_{f.name}", "min", x), (f"hi_{f.name}", "max", x)]
    d = running(paired, ["line_id"], "seq", specs, inclusive=True, block_rows=block_rows)
    out = []
    for f in features:
        if f.kind == "numeric":
            lo, hi = F.col(f"lo_{f.name}"), F.col(f"hi_{f.name}")
            out += [_scaled(F.col(f"obs_{f.name}").cast("double"), lo, hi).alias(f"obs_{f.name}"),
                    _scaled(F.col(f"true_{f.name}").cast("double"), lo, hi).alias(f"true_{f.name}")]
        elif f.kind == "boolean":
            out += [F.col(f"obs_{f.name}").cast("double").alias(f"obs_{f.name}"),
                    F.col(f"true_{f.name}").cast("double").alias(f"true_{f.name}")]
        elif keep_categorical:
            out += [F.col(f"obs_{f.name}"), F.col(f"true_{f.name}")]
    extra = [LABEL] if keep_categorical else []
    return d.select(*KEYS, *extra, *out)


def impute_running(stream: DataFrame, features: list[Feature], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill missing cells from statistics of the line's strictly earlier present values.

    Numbers get the running mean; categories and booleans the running mode, ties to
    the smallest value (code-point order, false before true). Filled values are not
    counted for later rows. For the mode, categorical cells go to long form; each
    value's running count is a prefix scan keyed by (line, feature, value), and the
    mode at a row is the running maximum of (count, smaller value first) over the
    line's earlier cells of that feature.
    """
    nums = [f for f in features if f.kind == "numeric"]
    cats = [f for f in features if f.kind != "numeric"]
    specs = []
    for f in nums:
        x = F.col(f.name).cast("double")
        specs += [(f"_s_{f.name}", "sum", x), (f"_n_{f.name}", "count", x)]
    d = running(stream, ["line_id"], "seq", specs, inclusive=False, block_rows=block_rows) if specs else stream
    if cats:
        cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col(f.name).cast("string").alias("value"))
                                    for f in cats]))
        long = stream.select("line_id", "seq", cells.alias("c")).select("line_id", "seq", "c.feature", "c.value")
        ranks = (long.where(F.col("value").isNotNull()).select("line_id", "feature", "value").distinct()
                 .withColumn("_r", F.dense_rank().over(Window.partitionBy("line_id", "feature").orderBy("value"))))
        long = long.join(ranks, ["line_id", "feature", "value"], "left")
        long = running(long, ["line_id", "feature", "value"], "seq", [("_c", "count", F.col("value"))],
                       inclusive=True, block_rows=block_rows)
        ev = F.when(F.col("value").isNotNull(), F.struct(F.col("_c").alias("c"), (-F.col("_r")).alias("r"),
                                                         F.col("value").alias("v")))
        long = running(long, ["line_id", "feature"], "seq", [("_m", "max", ev)], inclusive=False,
                       block_rows=block_rows)
        modes = long.groupBy("line_id", "seq").agg(
            *[F.max(F.when(F.col("feature") == f.name, F.col("_m")["v"])).alias(f"_mode_{f.name}") for f in cats])
        d = d.join(modes, ["line_id", "seq"])
    out = []
    for f in features:
        if f.kind == "numeric":
            mean = F.col(f"_s_{f.name}") / F.col(f"_n_{f.name}")
            out.append(F.coalesce(F.col(f.name).cast("double"), F.when(F.col(f"_n_{f.name}") > 0, mean)).alias(f.name))
        else:
            dtype = stream.schema[f.name].dataType
            out.append(F.coalesce(F.col(f.name), F.col(f"_mode_{f.name}").cast(dtype)).alias(f.name))
    return d.select(*KEYS, *out)


def inject_missingness(df: DataFrame, features: list[Feature], rate: float, seed: int, key: str = "unit_id",
                       buckets: int = 1 << 16) -> DataFrame:
    """Blank exactly floor(N * rate) cells per feature column, chosen uniformly at random.

    Every cell gets a seeded uniform draw from (seed, feature, key); a column blanks
    its floor(N*rate) smallest draws. The cutoff is found from a histogram of
    ``buckets`` hash buckets per column, so only the rows of one bucket per column
    are ever ranked.
    """
    rate = float(rate)
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    n = df.count()
    k = int(n * rate)
    if k == 0:
        return df
    draws = F.explode(F.array(*[F.struct(F.lit(f.name).alias("feature"), uniform(seed, F.lit(f.name), key).alias("u"))
                                for f in features]))
    cells = df.select(key, draws.alias("c")).select(key, "c.feature", "c.u",
                                                    F.floor(F.col("c.u") * buckets).cast("int").alias("b"))
    hist = cells.groupBy("feature", "b").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("feature").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("n").over(upto))
    cut = (hist.where(F.col("cum") >= k).groupBy("feature")
           .agg(F.min_by(F.struct("b", (F.lit(k) - F.col("cum") + F.col("n")).alias("need")), F.col("b")).alias("x"))
           .select("feature", "x.b", "x.need"))
    cuts = {r["feature"]: (r["b"], r["need"]) for r in cut.collect()}
    edge = None
    for f in features:
        b, need = cuts[f.name]
        cond = (F.col("feature") == f.name) & (F.col("b") == b)
        edge = cond if edge is None else edge | cond
    rank = Window.partitionBy("feature").orderBy("u", key)
    need_col = F.lit(None).cast("long")
    for f in features:
        need_col = F.when(F.col("feature") == f.name, F.lit(cuts[f.name][1])).otherwise(need_col)
    chosen = (cells.where(edge).withColumn("_r", F.row_number().over(rank))
              .where(F.col("_r") <= need_col)
              .groupBy(key).agg(F.collect_set("feature").alias("_edge")))
    out = df.join(chosen, key, "left")
    cols = []
    feat_names = {f.name for f in features}
    for c in df.columns:
        if c not in feat_names:
            cols.append(F.col(c))
            continue
        b, _ = cuts[c]
        u = uniform(seed, F.lit(c), key)
        bucket = F.floor(u * buckets)
        blank = (bucket < b) | ((bucket == b) & F.coalesce(F.array_contains("_edge", c), F.lit(False)))
        cols.append(F.when(blank, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
    return out.select(*cols)


def mask_by_probability(df: DataFrame, features: list[Feature], rate: float, seed: int,
                        key: str = "unit_id") -> DataFrame:
    """Blank each feature cell with probability ``rate`` from a draw of (seed, key, feature).

    Row-local, so it works on streams and gives the same result whatever the
    micro-batches; the count per column is only approximately N * rate.
    """
    names = {f.name for f in features}
    return df.select(*[
        F.when(uniform(seed, F.col(key), F.lit(c)) < F.lit(float(rate)), F.lit(None).cast(df.schema[c].dataType))
        .otherwise(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])


def prepend_burn_in(observed: DataFrame, truth: DataFrame, features: list[Feature], seed: int) -> DataFrame:
    """Per line, a seeded random truth row first (obs = true), then every row at seq + 1.

    The chosen row is copied, not moved: it also keeps its own place later on.
    """
    order = ["observed_at", "unit_id"]
    obs = observed.select("unit_id", *[F.col(f.name).alias(f"obs_{f.name}") for f in features])
    t = truth.select("unit_id", "line_id", "observed_at", LABEL,
                     *[F.col(f.name).alias(f"true_{f.name}") for f in features])
    rows = with_sequence(t.join(obs, "unit_id"), ["line_id"], order, "seq")
    rows = rows.select("line_id", (F.col("seq") + 1).alias("seq"), "unit_id", F.lit(False).alias("is_burn_in"),
                       *[F.col(f"obs_{f.name}") for f in features], *[F.col(f"true_{f.name}") for f in features],
                       LABEL)
    pick = (t.groupBy("line_id")
            .agg(F.min_by(F.struct(*[c for c in t.columns if c != "line_id"]),
                          uniform(seed, F.col("unit_id"))).alias("r"))
            .select("line_id", "r.*"))
    first = pick.select("line_id", F.lit(0).cast("long").alias("seq"), "unit_id", F.lit(True).alias("is_burn_in"),
                        *[F.col(f"true_{f.name}").alias(f"obs_{f.name}") for f in features],
                        *[F.col(f"true_{f.name}") for f in features], LABEL)
    return first.unionByName(rows)
