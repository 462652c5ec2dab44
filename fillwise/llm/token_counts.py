"""Token counts that follow edits without encoding whole documents again.

Every document keeps a segment tree. Its leaves are runs of pre-tokens (the pieces that
a byte-pair tokenizer never joins), and each node holds the characters and tokens
below it. An edit finds its leaves through the character sums. Only those and the
pre-tokens whose split can depend on the edited place are encoded again, up to the first
old leaf border that is also a border of the new split; the sums above are then updated.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices
from .workers import prepare_workers

#: The pre-token split of the byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters behind a pre-token that its split can depend on.
LOOK_AHEAD = 2
LEAF_PIECES = 32
TREE = "struct<chars:array<int>,tokens:array<int>>"


class PieceCounter:
    """Tokens of single pre-tokens; frequent ones are remembered, up to a fixed number."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 500_000):
        self.split = regex.compile(PATTERN)
        self.encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}
        self.remembered = remembered

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            n = len(self.encoding.encode_ordinary(piece))
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[piece] = n
        return n


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class TokenTree:
    """Sums in heap order: node i is the sum of 2i and 2i + 1, and the leaves are the second half."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_leaves(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        half = 1 << max(len(chars) - 1, 0).bit_length()
        sums = []
        for leaves in (chars, tokens):
            nodes = np.zeros(2 * half, np.int32)
            nodes[half:half + len(leaves)] = leaves
            level = half
            while level > 1:
                nodes[level // 2:level] = nodes[level:2 * level:2] + nodes[level + 1:2 * level:2]
                level //= 2
            sums.append(nodes)
        return cls(*sums)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` (the last one, if beyond), and where it starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2


def _leaves(pieces: list[str], counter: PieceCounter) -> tuple[list[int], list[int]]:
    groups = [pieces[i:i + LEAF_PIECES] for i in range(0, len(pieces), LEAF_PIECES)]
    return [sum(map(len, g)) for g in groups], [sum(map(counter.count, g)) for g in groups]


def build_tree(text: str, counter: PieceCounter) -> TokenTree:
    return TokenTree.of_leaves(*_leaves(counter.split.findall(text), counter))


def edit_tree(text: str, tree: TokenTree, start: int, deleted: int, inserted: str, counter: PieceCounter) -> tuple[str, TokenTree, int]:
    """Replace ``deleted`` characters at ``start``; returns the new text, its tree and the characters encoded again."""
    start = min(max(start, 0), len(text))
    deleted = min(max(deleted, 0), len(text) - start)
    new, shift = text[:start] + inserted + text[start + deleted:], len(inserted) - deleted
    first, begin = tree.leaf_at(max(start - LOOK_AHEAD, 0))
    leaf, border, pieces = first + 1, begin + int(tree.chars[first]), []
    for found in counter.split.finditer(new, begin):
        pieces.append(found.group())
        old = found.end() - shift
        while leaf < len(tree.chars) and border < max(old, start + deleted):
            border += int(tree.chars[leaf])
            leaf += 1
        if border == old and old >= start + deleted:
            break
    else:
        leaf = len(tree.chars)
    chars, tokens = _leaves(pieces, counter)
    if len(chars) <= 2:
        tree.set_leaf(first, sum(chars), sum(tokens))
        for node in range(first + 1, leaf):
            tree.set_leaf(node, 0, 0)
    else:  # too much new text for one leaf: lay the leaves out again, from their sums
        half = len(tree.chars) // 2
        both = [[*old[half:first].tolist(), *mid, *old[leaf:].tolist()] for old, mid in ((tree.chars, chars), (tree.tokens, tokens))]
        full = [i for i, n in enumerate(both[0]) if n]
        tree = TokenTree.of_leaves(*[[x[i] for i in full] for x in both])
    return new, tree, sum(chars)


def token_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text, tree, n_tokens) for every row of ``docs``.

    ``vocabulary`` is the path of a .tiktoken file. A null text stays null and counts 0 tokens.
    Repeated rows and null doc_ids are kept; other columns are left out.
    """
    prepare_workers(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches):
        counter = PieceCounter(ranks.value)
        for batch in batches:
            for part in slices(batch):
                trees = [build_tree(t or "", counter) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text"),
                    pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])),
                    pa.array([int(t.tokens[1]) for t in trees], pa.int64())], ["doc_id", "text", "tree", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, text string, tree {TREE}, n_tokens long")


def recount_after_edits(trees: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Apply ``edits`` (doc_id, edit_no, start, deleted, inserted) to the output of ``token_trees``.

    The edits of a document are applied in order of edit_no, each to the text that the one before left:
    ``deleted`` characters from ``start`` are replaced by ``inserted``. Places beyond the text are moved to its
    end, nulls mean 0 or an empty string, and a null text is edited as an empty one. Returns the
    columns of ``token_trees`` and encoded_chars, the characters that were encoded again;
    documents without edits are returned as they are, and edits of unknown documents are ignored.
    """
    ranks = trees.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    of_doc = edits.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "edit_no", F.coalesce(F.col("start").cast("int"), F.lit(0)).alias("start"), F.coalesce(F.col("deleted").cast("int"), F.lit(0)).alias("deleted"),
        F.coalesce("inserted", F.lit("")).alias("inserted")))).alias("edits"))

    def run(batches):
        counter = PieceCounter(ranks.value)
        for batch in batches:
            for part in slices(batch):
                out = []
                for row in part.to_pylist():
                    text, encoded = row["text"] or "", 0
                    tree = TokenTree(*(np.array(row["tree"][k], np.int32) for k in ("chars", "tokens")))
                    for e in row["edits"] or []:
                        text, tree, n = edit_tree(text, tree, e["start"], e["deleted"], e["inserted"], counter)
                        encoded += n
                    out.append({"doc_id": row["doc_id"], "text": text if row["edits"] else row["text"], "tree": {"chars": tree.chars, "tokens": tree.tokens},
                                "n_tokens": int(tree.tokens[1]), "encoded_chars": encoded})
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("doc_id", pa.int64()), ("text", pa.string()), ("tree", pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])),
                    ("n_tokens", pa.int64()), ("encoded_chars", pa.int64())]))

    return trees.join(of_doc, "doc_id", "left").mapInArrow(run, f"doc_id long, text string, tree {TREE}, n_tokens long, encoded_chars long")
