"""Token counts that follow edits without encoding the whole text again.

A document is kept as a segment tree: its leaves are stretches of text that are tokenised
independently of each other, its nodes sum characters and tokens. An edit re-encodes the
leaves it touches, plus the neighbours whose edge it could move, and updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrays import groups
from tessera.llm.bpe import Transducer, load

LEAF_CHARS = 96
# Before a single space between two words a piece always ends, whatever stands further off.
_EDGE = regex.compile(r"(?<=\S) (?=\S)")


class TokenTree:
    """Characters and tokens of one text, kept current through edits."""

    def __init__(self, text: str, encoder: Transducer, leaf_chars: int = LEAF_CHARS):
        self._encoder, self._leaf_chars = encoder, leaf_chars
        self._leaves = self._cut(text)
        self._size = 1 << (len(self._leaves) - 1).bit_length()
        self._chars, self._tokens = [0] * 2 * self._size, [0] * 2 * self._size
        self.encoded_chars = 0
        for i, count in enumerate(self._count(self._leaves)):
            self._chars[self._size + i], self._tokens[self._size + i] = len(self._leaves[i]), count
        for node in range(self._size - 1, 0, -1):
            self._sum(node)

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def _cut(self, text: str) -> list[str]:
        leaves, at = [], 0
        while edge := _EDGE.search(text, pos=at + self._leaf_chars):
            leaves.append(text[at:edge.start()])
            at = edge.start()
        return [*leaves, text[at:]]

    def _count(self, texts: list[str]) -> list[int]:
        self.encoded_chars += sum(map(len, texts))
        return [len(ids) // 4 for ids in self._encoder.encode(texts)]

    def _sum(self, node: int) -> None:
        for sums in (self._chars, self._tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where that leaf starts."""
        node, start = 1, 0
        while node < self._size:
            node *= 2
            if position >= start + self._chars[node] and self._chars[node + 1]:
                start += self._chars[node]
                node += 1
        return node - self._size, start

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace `removed` characters from `start` on; both are cut to the text's range."""
        total = self._chars[1]
        start = min(max(start, 0), total)
        end = min(start + max(removed, 0), total)
        # The three characters around a leaf's edge decide that it is one: keep them whole.
        first, first_start = self._leaf_at(max(start - 2, 0))
        last, last_start = self._leaf_at(min(end + 1, max(total - 1, 0)))
        old = "".join(self._leaves[first:last + 1])
        new = old[:start - first_start] + inserted + old[end - first_start:]
        for leaf in range(first, last + 1):
            self._set(leaf, new if leaf == first else "")

    def _set(self, leaf: int, text: str) -> None:
        self._leaves[leaf], node = text, self._size + leaf
        self._chars[node], self._tokens[node] = len(text), self._count([text])[0] if text else 0
        while node > 1:
            node //= 2
            self._sum(node)


def recount(docs: DataFrame, tokenizer: str, text: str = "text", edits: str = "edits", keep: list[str] | None = None) -> DataFrame:
    """Add `n_tokens`, `edited_tokens`, `edited_chars` and `reencoded_chars`.

    `edits` is an array of (start, removed, inserted), applied in order; positions count
    code points of the text as the edits before left it. NULL texts are empty, NULL edits
    or fields change nothing.
    """
    added = T.StructType.fromDDL("n_tokens long, edited_tokens long, edited_chars long, reencoded_chars long")
    kept = [f for f in docs.schema if (keep is None or f.name in keep) and f.name not in added.names]

    def follow(value: str | None, changes: list[dict] | None, encoder: Transducer) -> tuple[int, int, int, int]:
        tree = TokenTree(value or "", encoder)
        before, encoded = tree.tokens, tree.encoded_chars
        for change in changes or []:
            if change:
                tree.edit(change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
        return before, tree.tokens, len(tree.text), tree.encoded_chars - encoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer)
        for batch in (part for whole in batches for part in groups(whole, text)):
            # New words are encoded quickest side by side; the trees then look them up.
            encoder.learn(chain.from_iterable(encoder.pieces(t or "") for t in batch.column(text).to_pylist()))
            rows = [follow(t, e, encoder) for t, e in zip(batch.column(text).to_pylist(), batch.column(edits).to_pylist())]
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *columns], names=[*(f.name for f in kept), *added.names])

    return docs.mapInArrow(run, T.StructType([*kept, *added.fields]))
