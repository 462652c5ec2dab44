import random
from collections import Counter
from itertools import combinations

import numpy as np

from fillwise.llm import ann
from fillwise.llm.ann import nearest_by_inner_product
from fillwise.llm.decontaminate import leaked_passages
from fillwise.llm.license_scan import HEADERS, NOTICES, known_texts, license_notices

from .texts import rows

VECTORS = "vec_id long, embedding array<float>, rank string"


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(900, 12)).astype(np.float32)
    x[100:160] = x[100]  # equal vectors: ties go to the smaller id
    made = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(9001, None, "x"), (9002, [0.0] * 12, "x"), (9003, [float("nan")] * 12, "x"), (9004, [None] * 12, "x"), (9005, [1.0], "x"), (None, [1.0] * 12, "x")]
    vectors = rows(spark, made + odd, VECTORS)
    got = nearest_by_inner_product(vectors, vectors.where("vec_id % 20 = 0 OR vec_id > 9000"), k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 900, 20))
    wanted = {}
    for q in found:
        scores = (x.astype(float) * x[q].astype(float)).sum(axis=1).round(12)
        wanted[q] = [i for i in np.argsort(-scores, kind="stable") if i != q][:10]
    recall = np.mean([len(set(found[q]) & set(wanted[q])) / 10 for q in found])
    assert recall >= 0.9
    assert found[100] == wanted[100]


def test_neighbours_are_exact_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(ann, "LIST_ROWS", 2)  # 2,000 lists
    x = np.random.default_rng(1).normal(size=(4_000, 32)).astype(np.float32)
    vectors = rows(spark, [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(7, x[7].tolist(), "x")] * 30, VECTORS)
    got = nearest_by_inner_product(vectors, vectors.where("vec_id % 100 = 0"), k=10).collect()
    scores = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == {(q, n + 1, i) for q in range(0, 4_000, 100) for n, i in enumerate(np.argsort(-scores[q])[:10])}


def test_neighbours_of_nothing_and_few(spark):
    assert nearest_by_inner_product(rows(spark, [], VECTORS), rows(spark, [], VECTORS)).count() == 0
    few = rows(spark, [(1, [1.0, 0.0], "x"), (2, [0.5, 0.0], "x")], VECTORS)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest_by_inner_product(few, few).collect()) == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]


def test_leaks_are_found_with_replaced_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi"
    changed = item.replace("eta theta", "eta changed").upper().replace(" ", ", ")
    docs = [(1, f"before {item} after", "x"), (2, f"before {changed} after", "x"), (3, " ".join(reversed(item.split())), "x"),
            (4, None, "x"), (5, "", "x"), (6, "alpha beta gamma delta epsilon zeta and nothing more of it", "x"), (1, f"before {item} after", "x")]
    items = rows(spark, [(7, item, "x"), (8, None, "x"), (9, "too short", "x")], "item_id long, text string, doc_id string")
    got = leaked_passages(rows(spark, docs, "doc_id long, text string, item_id string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (2, 7)]
    assert leaked_passages(rows(spark, [], "doc_id long, text string"), items).count() == 0


def test_leaks_are_found_wherever_words_are_replaced(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (*range(6, 14), 40)}
    docs = []
    for n, words in items.items():
        replaced = [range(0, n, 5)] if n == 40 else combinations(range(n), 1 if n < 10 else 2)
        for at in replaced:
            docs.append((1000 * n + len(docs), " ".join(["before", *("new" if i in at else w for i, w in enumerate(words)), "after"])))
    got = leaked_passages(rows(spark, docs, "doc_id long, text string"),
                          rows(spark, [(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted((d, d // 1000) for d, _ in docs)


def test_license_notices_by_line(spark):
    notices = spark.createDataFrame(NOTICES, "license_id string, notice string")
    docs = [(1, "Some text.\nReleased under the  MIT license\nmore", "x"), (2, "This work is licensed under the GNU General Public License, version 3", "x"),
            (3, "released\nunder\n\nthe", "x"), (4, None, "x"), (5, "", "x"), (1, "Some text.\nReleased under the  MIT license\nmore", "x")]
    got = license_notices(rows(spark, docs, "doc_id long, text string, line string"), notices).collect()
    assert sorted((r.doc_id, r.line, r.license_id, r.similarity) for r in got) == [(1, 1, "MIT", 1.0), (2, 0, "GPL-3.0-only", 1.0)]
    assert license_notices(rows(spark, [], "doc_id long, text string"), notices).count() == 0


def test_licenses_over_several_lines_and_inside_long_ones(spark):
    known = known_texts()
    full = {name: text for name, text in known[len(NOTICES + HEADERS):]}
    docs = [(1, "Some text.\nmore of it, released under\nthe MIT License. And much more text follows on the very same line here"),
            (2, "A first line\n" + HEADERS[0][1]), *[(10 + i, f"before it\n{text}\nafter it") for i, text in enumerate(full.values())]]
    got = license_notices(rows(spark, docs, "doc_id long, text string"), spark.createDataFrame(known, "license_id string, notice string")).collect()
    found = {(r.doc_id, r.license_id) for r in got if r.similarity > 0.99}
    assert found >= {(1, "MIT"), (2, "Apache-2.0"), *[(10 + i, name) for i, name in enumerate(full)]}
    assert [r.line for r in got if r.doc_id == 1] == [1]


def best_dice(words: list[str], notice: list[str]) -> float:
    """Brute force: the similarity of the run that is most like the notice, over all runs."""
    wanted, grams = Counter(zip(notice, notice[1:])), list(zip(words, words[1:]))
    best = 0.0
    for a in range(len(grams)):
        left, shared = wanted.copy(), 0
        for b in range(a, len(grams)):
            if left[grams[b]]:
                left[grams[b]] -= 1
                shared += 1
            best = max(best, 2 * shared / (b - a + 1 + wanted.total()))
    return best


def test_changed_notices_match_all_runs(spark):
    draw = random.Random(5)
    notice = "you may use copy and change this work for any purpose if you keep this note and the names of all who made this work".split()
    texts = {}
    for i in range(150):  # made-up texts: the notice with words lost, added and replaced, between some of its own words
        copy = []
        for word in notice:
            change = draw.random() * 5 / (1 + i % 5)
            copy += [] if change < 0.04 else [word, f"x{i}"] if change < 0.08 else [f"y{i}"] if change < 0.12 else [word]
        around = [" ".join(draw.choice(notice + ["z", "\n"]) for _ in range(draw.randrange(12))) for _ in range(2)]
        texts[i] = f"{around[0]} {' '.join(copy)} {around[1]}"
    best = {i: best_dice(text.split(), notice) for i, text in texts.items()}
    got = license_notices(rows(spark, list(texts.items()), "doc_id long, text string"), rows(spark, [("own", " ".join(notice))], "license_id string, notice string"))
    found = {r.doc_id: r.similarity for r in got.collect()}
    assert 20 < len(found) < 150 and set(found) == {i for i in texts if best[i] >= 0.8}
    assert max(best[i] - found[i] for i in found) < 0.03 and min(best[i] - found[i] for i in found) > -1e-9
