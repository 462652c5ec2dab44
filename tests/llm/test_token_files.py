import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fillwise.llm.huffman import Coder, code_lengths
from fillwise.llm.token_files import REMEMBERED, document_token_files, read_token_files, write_token_files
from fillwise.llm.word_tokens import WordEncoder
from fillwise.session import work_dir

from .texts import rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string"


@pytest.mark.parametrize("n, symbols", [(0, 5), (1, 1), (7, 2), (128, 3), (129, 300), (50_000, 40_000)])
def test_ids_survive_the_code(n, symbols):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), symbols) - 1
    coder = Coder(code_lengths(np.bincount(ids, minlength=symbols)))
    coded, runs = coder.encode(ids)
    assert coder.decode(coded, runs, n).tolist() == ids.tolist()


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(3 ** i for i in range(30))])
    lengths = code_lengths(counts, 12)
    assert lengths[0] == 0 and lengths.max() == 12 and (0.5 ** lengths[1:]).sum() == 1
    assert code_lengths(np.array([5, 5, 5, 5])).tolist() == [2, 2, 2, 2]
    assert code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


def test_files_give_back_every_document_in_order(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = ["", None, " ", "a b", "  two  spaces and\nlines \n", "it's 's <|endoftext|> é à 日本 語", "no break space", "word " * 30_000, "x" * 3_000]
    made = [(i * 7 % 40 - 5, texts[i % len(texts)], "clash") for i in range(40)] + [(None, "no id", "x"), (3, "same id", "x"), (3, "same id", "x")]
    path = work_dir(spark, "files")
    write_token_files(rows(spark, made, SCHEMA), path, VOCABULARY, end_id=9)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [9]) for i, t, _ in made]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert [i is not None and i for i, _ in found] == [False, *sorted(i for i, *_ in made if i is not None)]
    assert [r.start for r in got] == np.cumsum([0] + [len(ids) for _, ids in found])[:-1].tolist()


def test_files_of_nothing(spark):
    for name, made in (("empty", []), ("ends", [(1, None, "x"), (2, "", "x")])):
        path = work_dir(spark, name)
        write_token_files(rows(spark, made, SCHEMA), path, VOCABULARY)
        assert sorted((r.doc_id, r.start, r.ids) for r in read_token_files(spark, path).collect()) == [(i, k, bytes(4)) for k, (i, *_) in enumerate(made)]


def test_checksums_of_a_whole_table(spark, sf):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    start = 0
    got = {r.doc_id: r for r in document_token_files(spark, sf).collect()}
    for doc in spark.read.parquet(f"{sf}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(got.pop(doc.doc_id)) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_remembered_words_take_little_memory():
    """Rare words come in without end; a worker forgets them before they take much of its memory."""
    one_each = WordEncoder(lambda words: (np.zeros(len(words), np.int64), np.ones(len(words), np.int64)))
    most = 0
    for start in range(0, 1_500_000, 50_000):
        one_each.lookup(pa.array([f" {i}" for i in range(start, start + 50_000)], pa.large_string()))
        most = max(most, sum(x.nbytes for x in (one_each.hashes, one_each.numbers, one_each.checks.room, one_each.starts.room, one_each.ids.room)))
    assert most < 32_000_000


def test_a_million_words_are_encoded_once_for_token_files():
    encoded = []

    def one_each(words):
        encoded.append(len(words))
        return np.zeros(len(words), np.int64), np.ones(len(words), np.int64)

    encoder = WordEncoder(one_each, REMEMBERED)
    for start in [*range(0, 1_000_000, 100_000)] * 2:
        encoder.lookup(pa.array([f" {i}" for i in range(start, start + 100_000)], pa.large_string()))
    assert sum(encoded) == 1_000_000
