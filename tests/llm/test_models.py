import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from fillwise.llm import quality
from fillwise.llm.language_id import GatedNetwork, identify_languages
from fillwise.llm.quality import score_quality
from fillwise.llm.token_counts import PieceCounter, build_tree, edit_tree, read_ranks, recount_after_edits, token_trees

from .texts import rows


def test_gradients_match_differences():
    network, draw = GatedNetwork(3, 4), np.random.default_rng(0)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    letters, length, labels = draw.integers(1, 5, (5, 6)).astype(np.uint8), np.array([6, 3, 1, 4, 5]), np.array([0, 1, 2, 0, 1])

    def loss():
        p = network.probabilities(letters, length)[:, np.arange(5), labels]
        return -(np.log(p) * (np.arange(6)[:, None] < length)).sum() / length.sum()

    for name, gradient in network.gradients(letters, length, labels).items():
        at = (2,) * gradient.ndim
        kept = network.p[name][at]
        network.p[name][at] = kept + 1e-3
        up = loss()
        network.p[name][at] = kept - 1e-3
        slope = (up - loss()) / 2e-3
        network.p[name][at] = kept
        assert abs(slope - gradient[at]) < 1e-4


def test_languages_of_held_out_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    got = identify_languages(docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 > 0").select("lang", "text")).where("lang IS NOT NULL").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97 and all(0 <= r.score <= 1 for r in got)
    odd = rows(spark, [(1, None, 1), (2, "", 1), (3, "12 !!", 1), (4, "é" * 3000, 1)], "doc_id long, text string, score int")
    assert {r.doc_id: r.lang_pred == "und" for r in identify_languages(odd, docs.select("lang", "text")).collect()} == {1: True, 2: True, 3: True, 4: False}
    assert {r.lang_pred for r in identify_languages(odd, docs.limit(0).select("lang", "text")).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf):
    docs, labels = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(f"{sf}/labels.parquet")
    scored = score_quality(docs, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    odd = rows(spark, [(None, None, None, None), (1, "", "s", "en")] * 2, "doc_id long, text string, source string, lang string")
    assert [r.score for r in score_quality(odd, labels.limit(0)).collect()] == [0.5] * 4
    assert score_quality(odd.limit(0), labels).count() == 0


def test_edited_trees_count_like_a_full_encoding(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counter, draw = PieceCounter(read_ranks(vocabulary)), random.Random(0)
    parts = ["a", "b", " ", "  ", "\n", "'", "'s", "'r", "e", "1", "!", "é", "word ", " the"]
    for _ in range(300):
        text = "".join(draw.choice(parts) for _ in range(draw.choice([0, 3, 50, 900])))
        tree = build_tree(text, counter)
        for _ in range(5):
            start, deleted, new = draw.randint(0, len(text) + 2), draw.choice([0, 1, 5, 200]), "".join(draw.choice(parts) for _ in range(draw.choice([0, 1, 4, 300])))
            wanted = text[:start] + new + text[start + deleted:]
            text, tree, _ = edit_tree(text, tree, start, deleted, new, counter)
            assert text == wanted and tree.tokens[1] == len(counter.encoding.encode_ordinary(text))

    docs = rows(spark, [(1, "one two three", 0), (2, None, 0), (None, "no key", 0), (3, "kept as it is", 0)], "doc_id long, text string, n_tokens int")
    edits = spark.createDataFrame([(1, 2, 0, 3, "1"), (1, 1, 99, None, " four"), (2, 1, None, 5, "new"), (8, 1, 0, 0, "unknown")],
                                  "doc_id long, edit_no int, start int, deleted int, inserted string")
    got = {r.doc_id: r for r in recount_after_edits(token_trees(docs, vocabulary), edits, vocabulary).collect()}
    assert {k: r.text for k, r in got.items()} == {1: "1 two three four", 2: "new", None: "no key", 3: "kept as it is"}
    assert all(r.n_tokens == len(counter.encoding.encode_ordinary(r.text)) for r in got.values())
    assert token_trees(docs.limit(0), vocabulary).count() == 0


def test_text_features_take_little_memory_and_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["some words of a text, " * 100, None, "", "a"] * 450)
    quality.text_features(texts)  # leaves tables that later calls share
    tracemalloc.start()
    whole = quality.text_features(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most - whole.nbytes < 50_000_000
    monkeypatch.setattr(quality, "PAIRS_AT_ONCE", 1_501)
    assert np.array_equal(quality.text_features(texts), whole)
