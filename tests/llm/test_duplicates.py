import random

import pytest

from fillwise.llm.near_dedup import near_duplicates
from fillwise.llm.substring_dedup import remove_repeated_passages

from .texts import prose, rows, words_of

SCHEMA = "doc_id long, text string, run string"


def groups(texts: dict[int, str | None], shingle: int) -> dict[int, int]:
    """Brute force: compare all pairs and follow the links."""
    sets = {}
    for i, text in texts.items():
        w = [x.lower() if x.isascii() else x for x in words_of(text)]
        sets[i] = {tuple(w[k:k + shingle]) for k in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set())
    links = [(i, j) for i in texts for j in texts if i < j and sets[i] & sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = {i: i for i in texts}
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates_match_all_pairs(spark, shingle):
    draw = random.Random(shingle)
    texts = {0: None, 1: "", 2: " \n ", 3: "one", 4: "One", 5: "one two", 6: "a b c d e", 7: "a b c d e f"}
    base = prose(draw, 60).split()
    for i in range(10, 45):  # a chain of copies that drift apart
        base[draw.randrange(60)] = f"x{i}"
        texts[i] = " ".join(base)
    texts |= {50 + i: prose(draw, 40) for i in range(8)}
    texts |= {60: texts[50] + " end", 61: texts[50], 62: prose(draw, 9000)}
    texts[63] = texts[62] + " tail"
    got = near_duplicates(rows(spark, [(i, t, "clash") for i, t in texts.items()], SCHEMA), shingle=shingle).collect()
    assert {r.doc_id: r.component_id for r in got} == groups(texts, shingle)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_short_texts_are_linked_to_copies_with_a_passage_appended(spark):
    draw = random.Random(3)
    texts = []
    for i in range(400):
        n = 4 * draw.randint(15, 22)  # shingles of the text; its copy has a quarter more
        words = [f"w{draw.randrange(10**9)}" for _ in range(n + n // 4 + 4)]
        texts += [(2 * i, " ".join(words[:n + 4]), "x"), (2 * i + 1, " ".join(words), "x")]
    got = near_duplicates(rows(spark, texts, SCHEMA)).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(rows(spark, [], SCHEMA)).count() == 0
    assert near_duplicates(rows(spark, [(None, "a b", "x")], SCHEMA)).count() == 0


def without_repeats(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    first, out = {}, {}
    for i in sorted(texts):
        w = words_of(texts[i])
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k:k + size]), i)
    for i, text in texts.items():
        w, gone = words_of(text), set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < i:
                gone |= set(range(k, k + size))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_passages_of_earlier_documents_go(spark):
    draw = random.Random(3)
    shared = prose(draw, 12)
    texts = {i: f"{prose(draw, draw.randint(0, 15))}\n{shared}  {prose(draw, 4)}" for i in range(20, 40)}
    texts |= {1: None, 2: "", 3: "few words", 4: f"{shared} {shared}", 5: "same " * 30, 6: "same " * 30, 7: shared.upper()}
    got = remove_repeated_passages(rows(spark, [(i, t, "x") for i, t in texts.items()], SCHEMA), size=10).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == without_repeats(texts, 10)
    assert remove_repeated_passages(rows(spark, [], SCHEMA)).count() == 0
