from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fillwise.llm import merkle

from .texts import rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string"


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes):
    """The root and every node's path: a list of (run, place in it)."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i // 3 * 3:i // 3 * 3 + 3], i % 3))
        level, at = [h(level[i:i + 3]) for i in range(0, len(level), 3)], [i // 3 for i in at]
    return level[0], paths


def manifest(docs, change):
    """Brute force over a list of (doc_id, source, lang, n_chars, text)."""
    sources = {}
    for doc in docs:
        sources.setdefault(doc[1], []).append(doc)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    sub = {}
    for s in order:
        sources[s].sort(key=lambda d: (d[0] is not None, d[0] or 0, leaf(*d)))
        sub[s] = tree([leaf(*d) for d in sources[s]])
    root, tops = tree([sub[s][0] for s in order])
    out = []
    for s, top in zip(order, tops):
        for doc, path in zip(sources[s], sub[s][1]):
            node, proof = leaf(*doc[:4], change(doc[4])), []
            for run, i in path + top:
                proof += run[:i] + run[i + 1:]
                node = h([*run[:i], node, *run[i + 1:]])
            out.append((doc[0], leaf(*doc), sub[s][0], root, h(proof), node, node == root))
    return out


def key(row):
    return (row[0] is not None, row[0] or 0, *row[1:])


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_matches_a_plain_tree(spark, height):
    sizes = {None: 4, "": 1, "a": 29, "b": 3, "É": 10, "z": 2, "big": 91}
    docs = [(i * 37 % 1000, s, ["en", None][i % 2], i or None, f"made up\ntext {i}" if i % 5 else [None, "", "no break"][i % 3])
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs += [(None, "a", None, None, "x\ny"), (37, "a", None, None, "same id"), (37, "a", None, None, "same id"), (2 ** 62 + 1, "b", "de", 1, "x" * 100_000)]
    table = rows(spark, [(*d, "clash") for d in docs], SCHEMA)
    got = merkle.dataset_manifest(table, {"text": F.translate("text", "\n", "")}, height).collect()
    assert sorted(map(tuple, got), key=key) == sorted(manifest(docs, lambda t: t and t.replace("\n", "")), key=key)


def test_manifest_of_one_row_and_of_none(spark):
    doc = (5, None, None, None, None)
    assert [tuple(r) for r in merkle.dataset_manifest(rows(spark, [(*doc, "x")], SCHEMA)).collect()] == manifest([doc], lambda t: t)
    assert merkle.dataset_manifest(rows(spark, [], SCHEMA)).count() == 0
