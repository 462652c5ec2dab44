from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fillwise.llm.mixing import mix_sources, poisson_steps
from fillwise.llm.shards import interleaved_shards

from .texts import rows

SCHEMA = "doc_id long, source string, shard string"


def test_shards_have_equal_rows_and_mixture(spark):
    made = [(i, ["big", "big", "small", None][i % 4], "clash") for i in range(1003)]
    got = interleaved_shards(rows(spark, made, SCHEMA), 7).toPandas()
    assert sorted(got.doc_id) == list(range(1003))
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    sizes = got.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    mixture = got.fillna("none").groupby(["source", "shard"]).size().unstack()
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    again = interleaved_shards(rows(spark, made, SCHEMA).repartition(5), 7).toPandas()
    assert set(zip(again.doc_id, again.shard, again.slot)) == set(zip(got.doc_id, got.shard, got.slot))


def test_shards_of_odd_tables(spark):
    assert interleaved_shards(rows(spark, [], SCHEMA), 4).count() == 0
    same = interleaved_shards(rows(spark, [(None, None, None)] * 6, SCHEMA), 4).collect()
    assert Counter(r.shard for r in same) == {0: 2, 1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize("rate", [0.0, 0.3, 5.0, 900.0])
def test_poisson_distribution(rate):
    steps = poisson_steps(pd.Series([rate]))[0]
    probability = np.diff(steps, prepend=0)
    assert steps[-1] == pytest.approx(1) and (probability * np.arange(len(steps))).sum() == pytest.approx(rate)


def test_sources_reach_their_weights(spark):
    made = [(i, "a" if i % 10 else "b", "x") for i in range(20000)] + [(None, None, "x"), (7, "unweighted", "x")]
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("absent", -1.0)], "source string, weight double")
    docs = rows(spark, made, SCHEMA)
    got = Counter(r.source for r in mix_sources(docs, weights).collect())
    assert set(got) == {"a", "b"} and abs(got["a"] / 10001 - 1) < 0.05 and abs(got["b"] / 10001 - 1) < 0.05
    assert mix_sources(docs.limit(0), weights).count() == 0
    assert mix_sources(docs, weights.limit(0)).columns == docs.columns
