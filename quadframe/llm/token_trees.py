"""Token counts that follow edits without encoding whole texts again.

A text's pre-tokens, the parts that a tokenizer encodes one by one, are kept in
leaves of a segment tree that holds sums of characters and tokens. An edit
encodes the leaves it touches again, from a little before it until the old
boundaries return, and corrects the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
#: A boundary stands if this many characters after the next space are untouched.
CONTEXT_CHARS = 4
KNOWN_PARTS = 500_000
BLOCK_CHARS = 1 << 20


class TokenCounter(dict):
    """Tokens of pre-tokens, remembered up to KNOWN_PARTS of them."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        import regex
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.parts = regex.compile(pattern)
        self.encode = tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, part: str) -> int:
        if len(self) >= KNOWN_PARTS:
            self.clear()
        self[part] = n = len(self.encode(part))
        return n


class TokenTree:
    """Sums of characters and tokens over the leaves of one text.

    Node 1 is the root, and nodes ``2 * i`` and ``2 * i + 1`` lie below ``i``."""

    def __init__(self, text: str, leaves: Sequence[tuple[int, int]]):
        self.text, self.encoded_chars = text, 0
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars, self.tokens = ([0] * (2 * self.width) for _ in range(2))
        for i, (chars, tokens) in enumerate(leaves):
            self.chars[self.width + i], self.tokens[self.width + i] = chars, tokens
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @classmethod
    def build(cls, text: str, counter: TokenCounter) -> TokenTree:
        parts = counter.parts.findall(text)
        tree = cls(text, [_leaf(parts[i : i + LEAF], counter) for i in range(0, len(parts), LEAF)])
        tree.encoded_chars = len(text)
        return tree

    def leaves(self) -> list[tuple[int, int]]:
        return list(zip(self.chars[self.width :], self.tokens[self.width :]))

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, removed: int, inserted: str, counter: TokenCounter) -> None:
        """Replace ``removed`` characters at ``start``; places past the end mean the end."""
        old = self.text
        start = min(max(start, 0), len(old))
        removed = min(max(removed, 0), len(old) - start)
        self.text = old[:start] + inserted + old[start + removed :]
        first, at = self._find(start)
        while first and len(old[at:start].lstrip()) < CONTEXT_CHARS:
            first -= 1
            at -= self.chars[self.width + first]

        shift = len(inserted) - removed
        last, end = first, at + self.chars[self.width + first]
        parts = []
        for part in counter.parts.finditer(self.text, at):
            parts.append(part[0])
            # An old boundary after the edit that is one again ends the work.
            while end + shift < part.end() and last + 1 < self.width:
                last += 1
                end += self.chars[self.width + last]
            if end + shift == part.end() and end >= start + removed:
                break
        else:
            last = self.width - 1
        share = max(1, -(-len(parts) // (last - first + 1)))
        for i, leaf in enumerate(range(first, last + 1)):
            chars, tokens = _leaf(parts[i * share : (i + 1) * share], counter)
            self.chars[self.width + leaf], self.tokens[self.width + leaf] = chars, tokens
        self.encoded_chars += sum(map(len, parts))
        low, high = self.width + first, self.width + last
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self._add_up(node)


def _leaf(parts: list[str], counter: TokenCounter) -> tuple[int, int]:
    return sum(map(len, parts)), sum(map(counter.__getitem__, parts))


TREE = "text string, leaf_chars array<int>, leaf_tokens array<int>, n_tokens long"


def _row(tree: TokenTree) -> tuple:
    leaves = tree.leaves()
    return tree.text, [c for c, _ in leaves], [t for _, t in leaves], tree.tokens[1]


def build_trees(docs: DataFrame, ranks_file: str) -> DataFrame:
    """A tree for each whole text of ``docs`` (``doc_id``, ``text``).

    ``ranks_file`` holds a byte-pair vocabulary, one token and its rank per
    line; Spark sends it to the executors. Returns one row per row: ``doc_id``,
    ``text``, the characters and tokens of each leaf, and ``n_tokens``. A NULL
    text counts as empty. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)

    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(SparkFiles.get(name))
        for part in parts:
            texts = [t if isinstance(t, str) else "" for t in part["text"]]
            for block in blocks([len(t) for t in texts], BLOCK_CHARS):
                rows = pd.DataFrame([_row(TokenTree.build(t, counter)) for t in texts[block]], columns=["text", "leaf_chars", "leaf_tokens", "n_tokens"])
                yield rows.assign(doc_id=part["doc_id"].iloc[block].to_numpy())

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(build, f"{TREE}, doc_id {id_type}").select("doc_id", "text", "leaf_chars", "leaf_tokens", "n_tokens")


def apply_edits(trees: DataFrame, edits: DataFrame, ranks_file: str) -> DataFrame:
    """``trees`` after ``edits`` (``doc_id``, ``seq``, ``start``, ``removed``, ``inserted``).

    A document's edits apply in the order of ``seq``, each to the text that the
    one before it left; ``start`` and ``removed`` count characters. Returns the
    columns of ``trees``, and ``encoded_chars``, the characters encoded again.
    Edits of unknown or NULL documents do nothing; rows that repeat an id all
    get its edits. NULL counts as 0 or as no text.
    """
    trees.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)

    def update(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(SparkFiles.get(name))
        for part in parts:
            for block in blocks([len(t) for t in part["text"]], BLOCK_CHARS):
                rows = []
                for text, chars, tokens, steps in part.iloc[block][["text", "leaf_chars", "leaf_tokens", "edits"]].itertuples(index=False):
                    tree = TokenTree(text, list(zip(map(int, chars), map(int, tokens))))
                    for e in steps if steps is not None else ():
                        tree.edit(e["start"], e["removed"], e["inserted"], counter)
                    rows.append((*_row(tree), tree.encoded_chars))
                out = pd.DataFrame(rows, columns=["text", "leaf_chars", "leaf_tokens", "n_tokens", "encoded_chars"])
                yield out.assign(doc_id=part["doc_id"].iloc[block].to_numpy())

    step = F.struct("seq", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("start", "removed")],
                    F.coalesce("inserted", F.lit("")).alias("inserted"))
    steps = edits.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.array_sort(F.collect_list(step)).alias("edits"))
    id_type = trees.schema["doc_id"].dataType.simpleString()
    return (
        trees.join(steps, "doc_id", "left")
        .mapInPandas(update, f"{TREE}, encoded_chars long, doc_id {id_type}")
        .select("doc_id", "text", "leaf_chars", "leaf_tokens", "n_tokens", "encoded_chars")
    )
