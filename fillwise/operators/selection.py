"""Choosing what to buy for each incomplete row, pricing the offer, applying purchases.

All of it works on one row at a time with array functions (no shuffle), so it
runs unchanged on batch tables and streams. A row carries its merits as
``m_<feature>`` columns (NULL = no merit) and its feature values. "Sorted" means
by merit descending (compared at 12 decimals, so float noise cannot flip a
tie), then catalog pos ascending.

* k-best: the first k missing features that have a merit.
* k-global-best: those of the first k scored features that are missing here.
* k-max-mean: walk the sorted missing features; take one while its merit is
  strictly above the mean merit of the known features plus those taken so far.

Quality of a feature set is the mean merit of its members that have a merit, 0
when none has. An offer's gain is quality(known + candidates) - quality(known).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import Feature
from ..functions.columns import compact, is_missing
from .sliding import merit_col

STRATEGIES = ("k-best", "k-global-best", "k-max-mean")


def check_strategy(strategy: str, k: int) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown acquisition strategy {strategy!r}; use one of {STRATEGIES}")
    if int(k) < 1:
        raise ValueError("k must be at least 1")


SCALAR_LIMIT = 64


def _key(f: Feature) -> Column:
    return F.col(f"_k_{f.name}")


def with_sort_keys(df: DataFrame, features: list[Feature]) -> DataFrame:
    """Merits rounded to 12 decimals, the keys every ranking compares."""
    return df.select("*", *[F.round(F.col(merit_col(f)), 12).alias(f"_k_{f.name}") for f in features])


def _better(g: Feature, f: Feature) -> Column:
    """g sorts before f: higher merit (at 12 decimals), then lower pos."""
    kg, kf = _key(g), _key(f)
    return (kg > kf) | ((kg == kf) & F.lit(g.pos < f.pos))


def _rank_expr(features: list[Feature], eligible: dict, f: Feature) -> Column:
    """0-based rank of f among the eligible features (NULL when f is not eligible)."""
    r = F.lit(0)
    for g in features:
        if g is not f:
            r = r + F.when(eligible[g.name] & _better(g, f), 1).otherwise(0)
    return F.when(eligible[f.name], r)


def _name_at(features: list[Feature], j: int, extra: dict | None = None) -> Column:
    c = F.lit(None).cast("string")
    for f in features:
        cond = F.col(f"_r_{f.name}") == j
        if extra is not None:
            cond = cond & extra[f.name]
        c = F.when(cond, F.lit(f.name)).otherwise(c)
    return c


def _merit_at(features: list[Feature], j: int) -> Column:
    c = F.lit(None).cast("double")
    for f in features:
        c = F.when(F.col(f"_r_{f.name}") == j, F.col(merit_col(f))).otherwise(c)
    return c


def with_candidates(df: DataFrame, features: list[Feature], strategy: str, k: int,
                    out: str = "candidates", flags: bool = False) -> DataFrame:
    """Add the chosen features of each row, in order, as ARRAY<STRING> column ``out``.

    Up to ``SCALAR_LIMIT`` features this is plain column arithmetic in a few
    projections (rounded keys, ranks by pairwise comparison, the name at each
    rank), which all stays in generated code; beyond it, array functions. With
    ``flags`` a boolean ``_chosen_<feature>`` column per feature is kept as well.
    """
    check_strategy(strategy, k)
    k = min(int(k), len(features))
    schema = df.schema
    if len(features) > SCALAR_LIMIT:
        d = df.withColumn(out, candidates(features, schema, strategy, k))
        if flags:
            d = d.select("*", *[F.array_contains(out, f.name).alias(f"_chosen_{f.name}") for f in features])
        return d
    scored = {f.name: F.col(merit_col(f)).isNotNull() for f in features}
    miss = {f.name: is_missing(F.col(f.name), schema[f.name].dataType) for f in features}
    eligible = scored if strategy == "k-global-best" else {n: scored[n] & miss[n] for n in scored}
    d = with_sort_keys(df, features).select("*", *[eligible[f.name].alias(f"_e_{f.name}") for f in features])
    flag = {f.name: F.col(f"_e_{f.name}") for f in features}
    d = d.select("*", *[_rank_expr(features, flag, f).alias(f"_r_{f.name}") for f in features])
    helpers = ([f"_k_{f.name}" for f in features] + [f"_e_{f.name}" for f in features]
               + [f"_r_{f.name}" for f in features])
    rank = {f.name: F.col(f"_r_{f.name}") for f in features}
    if strategy == "k-best":
        names = [_name_at(features, j) for j in range(k)]
        chosen = {n: F.coalesce(rank[n] < k, F.lit(False)) for n in rank}
    elif strategy == "k-global-best":
        names = [_name_at(features, j, miss) for j in range(k)]
        chosen = {n: F.coalesce(rank[n] < k, F.lit(False)) & miss[n] for n in rank}
    else:
        s = F.lit(0.0)
        c = F.lit(0)
        for f in features:
            take = scored[f.name] & ~miss[f.name]
            s = s + F.when(take, F.col(merit_col(f))).otherwise(0.0)
            c = c + F.when(take, 1).otherwise(0)
        d = d.select("*", s.alias("_s0"), c.alias("_c0"), *[_merit_at(features, j).alias(f"_m{j}") for j in range(k)])
        s, c = F.col("_s0"), F.col("_c0")
        oks, ok = [], F.lit(True)
        for j in range(k):
            m = F.col(f"_m{j}")
            mean = F.when(c > 0, s / c).otherwise(F.lit(0.0))
            ok = ok & m.isNotNull() & (m > mean)
            oks.append(ok)
            s = s + F.when(ok, m).otherwise(0.0)
            c = c + F.when(ok, 1).otherwise(0)
        d = d.select("*", sum((F.when(o, 1).otherwise(0) for o in oks), F.lit(0)).alias("_taken"))
        helpers += ["_s0", "_c0", "_taken"] + [f"_m{j}" for j in range(k)]
        names = [F.when(F.col("_taken") > j, _name_at(features, j)) for j in range(k)]
        chosen = {n: F.coalesce(rank[n] < F.col("_taken"), F.lit(False)) for n in rank}
    d = d.select("*", *[n.alias(f"_n{j}") for j, n in enumerate(names)],
                 *[chosen[f.name].alias(f"_chosen_{f.name}") for f in features])
    helpers += [f"_n{j}" for j in range(len(names))]
    if not flags:
        helpers += [f"_chosen_{f.name}" for f in features]
    d = d.withColumn(out, compact([F.col(f"_n{j}") for j in range(len(names))]))
    return d.drop(*helpers)


def _entries(features: list[Feature], schema: T.StructType) -> Column:
    """Array of (neg merit rounded, pos, feature, merit, missing, cost), scored features only, sorted."""
    items = []
    for f in features:
        m = F.col(merit_col(f))
        items.append(F.struct((-F.round(m, 12)).alias("key"), F.lit(f.pos).alias("pos"), F.lit(f.name).alias("feature"),
                              m.alias("merit"), is_missing(F.col(f.name), schema[f.name].dataType).alias("missing"),
                              F.lit(f.cost).alias("cost")))
    arr = F.filter(F.array(*items), lambda e: e["merit"].isNotNull())
    return F.array_sort(arr)


def candidates(features: list[Feature], schema: T.StructType, strategy: str, k: int) -> Column:
    """The chosen features as one array expression (array functions; any feature count)."""
    check_strategy(strategy, k)
    k = int(k)
    ent = _entries(features, schema)
    if strategy == "k-best":
        chosen = F.slice(F.filter(ent, lambda e: e["missing"]), 1, k)
    elif strategy == "k-global-best":
        chosen = F.filter(F.slice(ent, 1, k), lambda e: e["missing"])
    else:
        known = F.filter(ent, lambda e: ~e["missing"])
        init = F.struct(F.aggregate(known, F.lit(0.0), lambda acc, e: acc + e["merit"]).alias("s"),
                        F.size(known).cast("int").alias("c"),
                        F.array().cast("array<string>").alias("x"))

        def take(acc, e):
            mean = F.when(acc["c"] > 0, acc["s"] / acc["c"]).otherwise(F.lit(0.0))
            ok = (F.size(acc["x"]) < k) & (e["merit"] > mean)
            return F.when(ok, F.struct((acc["s"] + e["merit"]).alias("s"), (acc["c"] + 1).alias("c"),
                                       F.concat(acc["x"], F.array(e["feature"])).alias("x"))).otherwise(acc)

        folded = F.aggregate(F.filter(ent, lambda e: e["missing"]), init, take)
        return folded["x"]
    return F.transform(chosen, lambda e: e["feature"])


def quality_of(features: list[Feature], member: dict) -> Column:
    """Mean merit of the features f with ``member[f]`` true that have a merit; 0 if none."""
    s = F.lit(0.0)
    c = F.lit(0)
    for f in features:
        m = F.col(merit_col(f))
        take = member[f.name] & m.isNotNull()
        s = s + F.when(take, m).otherwise(0.0)
        c = c + F.when(take, 1).otherwise(0)
    return F.when(c > 0, s / c).otherwise(F.lit(0.0))


def quality(features: list[Feature], members: Column) -> Column:
    """Mean merit of those features in ``members`` (ARRAY<STRING>) that have a merit; 0 if none."""
    return quality_of(features, {f.name: F.coalesce(F.array_contains(members, f.name), F.lit(False))
                                 for f in features})


def known_features(features: list[Feature], schema: T.StructType) -> Column:
    return compact([F.when(~is_missing(F.col(f.name), schema[f.name].dataType), F.lit(f.name)) for f in features])


def missing_features(features: list[Feature], schema: T.StructType) -> Column:
    return compact([F.when(is_missing(F.col(f.name), schema[f.name].dataType), F.lit(f.name)) for f in features])


def total_cost(features: list[Feature], chosen: Column) -> Column:
    terms = [F.when(F.array_contains(chosen, f.name), F.lit(f.cost)).otherwise(F.lit(0.0)) for f in features]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def make_offers(df: DataFrame, features: list[Feature], strategy: str = "k-best", k: int = 2) -> DataFrame:
    """Add candidates, total_cost, quality_before, quality_after, gain and has_offer.

    Offer columns are NULL when the row has no candidates (no offer).
    """
    check_strategy(strategy, k)
    schema = df.schema
    d = with_candidates(df, features, strategy, k, "_cand", flags=True)
    known = {f.name: ~is_missing(F.col(f.name), schema[f.name].dataType) for f in features}
    chosen = {f.name: F.col(f"_chosen_{f.name}") for f in features}
    has = F.size("_cand") > 0
    before = quality_of(features, known)
    after = quality_of(features, {n: known[n] | chosen[n] for n in known})
    cost = F.lit(0.0)
    for f in features:
        cost = cost + F.when(chosen[f.name], F.lit(f.cost)).otherwise(0.0)
    d = d.select("*", has.alias("has_offer"), F.when(has, F.col("_cand")).alias("candidates"),
                 F.when(has, cost).alias("total_cost"), F.when(has, before).alias("quality_before"),
                 F.when(has, after).alias("quality_after"))
    return (d.withColumn("gain", F.col("quality_after") - F.col("quality_before"))
            .drop("_cand", *[f"_chosen_{f.name}" for f in features]))
