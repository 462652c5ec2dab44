import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fillwise.llm.alignment import align_tokenizers, aligned_documents, gallop

from .texts import rows

BYTE, PIECE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute(texts):
    """Groups, links and counts of a list of texts, document by document."""
    a_model, b_model = Tokenizer.from_file(BYTE), SentencePieceProcessor(model_file=PIECE)
    a_model.encode_special_tokens = True
    signs = ByteLevel.alphabet()
    keep = {chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    to_byte = {c: ord(c) for c in keep} | {c: i for i, c in zip((i for i in range(256) if chr(i) not in keep), sorted(set(signs) - keep))}
    docs = []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(to_byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            docs.append(([], [], [], []))
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in spelt]).tolist() for spelt in (a_bytes, b_bytes))
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(cut, i) + 1, ends_b.index(cut, j) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        docs.append((a, b, groups, [(x, y) for g, h in groups for x in g for y in h]))
    count = Counter(p for *_, links in docs for p in set(links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return count, best, [(len(a), len(b), len(g), len(l), sum(count[p] == best[p[0]] for p in l), sum(count[p] for p in l),
                          sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g).encode()).hexdigest() if g else "") for a, b, g, l in docs]


def test_gallop_finds_the_first_place_not_below():
    draw = np.random.default_rng(1)
    longer = np.unique(draw.integers(0, 5000, 900))
    values = draw.integers(0, longer[-1] + 1, 400)
    expected = np.searchsorted(longer, values)
    assert gallop(values, longer, np.maximum(expected - draw.integers(0, 300, 400), 0)).tolist() == expected.tolist()


def test_alignment_matches_plain_loops(spark):
    texts = ["Hello world, tokenization matters.", "Hello   world\n\nagain ", " leading", None, "", " ", "日本語 と 中文字符", "é à ê <s> </s> <|endoftext|> <0x41>",
             "has ▁ in it", "aaaaaaaaaaaaaaaaaaaaaaaa" * 40, "12345 67890 3.14", "Ünïcödé 🎉🎉 emoji", "Hello world, tokenization matters.", " wide space",
             "=" * 500 + "-" * 300 + "\t" * 90, "the " * 3000]
    docs = rows(spark, [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "Hello again", "x")], "doc_id long, text string, pairs string")
    got, pairs = align_tokenizers(docs, BYTE, PIECE)
    count, best, expected = brute([*texts, "Hello again"])
    found = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert found == {i if i < len(texts) else None: (*e[:4], e[4], e[5], e[6]) for i, e in enumerate(expected)}
    assert {((r.a_id, r.b_id), r.n_docs, r.best) for r in pairs.collect()} == {(p, n, n == best[p[0]]) for p, n in count.items()}


def test_alignment_of_nothing(spark):
    got, pairs = align_tokenizers(rows(spark, [], "doc_id long, text string"), BYTE, PIECE)
    assert got.count() == pairs.count() == 0
    got, pairs = align_tokenizers(rows(spark, [(1, None), (1, "")], "doc_id long, text string"), BYTE, PIECE)
    assert [tuple(r) for r in got.collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2 and pairs.count() == 0


@pytest.mark.parametrize("table", ["sf0.001"])
def test_alignment_of_a_whole_table(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet").select("doc_id", "text").collect()
    expected = dict(zip([d.doc_id for d in docs], brute([d.text for d in docs])[2]))
    assert {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, f"{data_dir}/{table}").collect()} == expected
