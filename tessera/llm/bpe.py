"""Byte-pair encoding as a streaming transducer, and its inverse.

Merges are applied lowest rank first. Whether two neighbouring symbols stay apart can
depend on what follows, but only through a chain of merges of falling rank, so the reach
of that influence has a bound that follows from the merge list: the lookahead. A long
piece is therefore read through a window, and a token is emitted once at least the
lookahead lies behind it in the window; memory stays constant however long the piece is.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.arrays import map_texts

# The byte-level split pattern: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for text of Latin, Greek and Cyrillic letters alone, where the faster built-in
# engine knows the same classes.
_UNUSUAL = re.compile("[^\n\r\t -~À-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ]").search
_FIND_USUAL = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""").findall
_SHIFT = 24
_NONE = 1 << 60
# Pieces up to this length are remembered with their ids, up to so many of them.
_MEMO_CHARS, _MEMO_SIZE = 48, 250_000
_BLOCK_CHARS = 1 << 20
# Fewer new pieces than this are encoded one by one, which is quicker then.
_FEW = 100


class Transducer(dict):
    """Maps a piece of text to its packed ids (little-endian unsigned 32-bit integers).

    It is a dictionary that fills itself, so frequent pieces cost one lookup.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, chars = spec["model"]["vocab"], byte_characters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(chars[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        self._symbols = [vocab[c] for c, _ in sorted(chars.items(), key=lambda x: x[1])]
        self._ranks, self._results = {}, []
        lengths = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left] << _SHIFT | vocab[right]] = rank
            self._results.append(vocab[left + right])
            lengths.append((vocab[left], vocab[right], len(right)))
        self.lookahead = self._sufficient_lookahead(lengths)
        longest = max(map(len, self.bytes_of.values()))
        self._window = 2 * self.lookahead + 2 * longest
        self._table = np.fromiter(self._ranks, np.int64), np.fromiter(self._ranks.values(), np.int64)
        order = np.argsort(self._table[0])
        self._table = tuple(np.append(x[order], _NONE) for x in self._table)
        symbols = np.array(self._symbols)
        # Every piece starts as bytes, whose pairs are looked up directly.
        self._byte_ranks = self._pair_ranks(np.repeat(symbols, 256), np.tile(symbols, 256))
        self._find = regex.compile(PATTERN).findall
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split if self.added else None

    def _sufficient_lookahead(self, merges: list[tuple[int, int, int]]) -> int:
        """How many bytes after a token can still change that token or its right edge.

        A merge across the edge is prevented only if its right symbol is taken by an
        earlier merge with what follows, or never forms for the same reason. Going
        through the merges by rank, `waits` holds the reach of all merges so far that
        start with a symbol, and `inner` the reach that decides whether a symbol forms.
        """
        waits: dict[int, int] = {}
        inner: dict[int, int] = {}
        for (left, right, length), result in zip(merges, self._results):
            inner[result] = max(waits.get(right, 0), inner.get(right, 0), inner.get(result, 0))
            waits[left] = max(waits.get(left, 0), length + inner[result])
        return max([1, *waits.values(), *inner.values()])

    def __missing__(self, piece: str) -> bytes:
        if piece in self.added:
            return self.added[piece].to_bytes(4, "little")
        return np.fromiter(self.tokens(piece.encode()), "<u4").tobytes()

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new short pieces side by side and remember them."""
        pieces = set(pieces)
        short = lambda: [p for p in pieces if p not in self and len(p) <= _MEMO_CHARS and p not in self.added]
        new = short()
        if len(self) + len(new) > _MEMO_SIZE:
            # What was met first is most likely met again.
            oldest = dict(islice(self.items(), _MEMO_SIZE // 2))
            self.clear()
            self.update(oldest)
            new = short()
        if len(new) < _FEW:
            self.update({p: self[p] for p in new})
            return
        for at in range(0, len(new), _MEMO_SIZE // 8):
            some = new[at:at + _MEMO_SIZE // 8]
            self.update(zip(some, self._merge_all([p.encode() for p in some])))

    def tokens(self, piece: bytes) -> Iterator[int]:
        """Ids of one piece, each given out once no later byte can change it."""
        at = 0
        while at < len(piece):
            window = piece[at:at + self._window]
            ids = self._merge([self._symbols[b] for b in window])
            if at + len(window) == len(piece):
                yield from ids
                return
            settled, used = len(window) - self.lookahead, 0
            for i in ids:
                if used + len(self.bytes_of[i]) > settled:
                    break
                used += len(self.bytes_of[i])
                yield i
            at += used

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merges one by one, lowest rank first."""
        rank = self._ranks.get
        pairs = [rank(a << _SHIFT | b, _NONE) for a, b in zip(ids, ids[1:])]
        while pairs and (lowest := min(pairs)) < _NONE:
            i = pairs.index(lowest)
            ids[i:i + 2] = [self._results[lowest]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(ids[i] << _SHIFT | ids[i + 1], _NONE)
            if i:
                pairs[i - 1] = rank(ids[i - 1] << _SHIFT | ids[i], _NONE)
        return ids

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many short pieces: in each round every piece makes its next merge."""
        symbols, results = np.array(self._symbols), np.array(self._results)
        units = np.frombuffer(b"".join(pieces), np.uint8)
        ids = symbols[units]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        done, numbers = [b""] * len(pieces), np.arange(len(pieces))
        last = np.cumsum(sizes) - 1
        ranks = self._byte_ranks[units.astype(np.int64) << 8 | np.append(units[1:], 0)]
        ranks[last] = _NONE
        while len(numbers):
            starts = last - sizes + 1
            lowest = np.minimum.reduceat(ranks, starts)
            # The leftmost of several equal pairs merges first.
            places = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            owner = np.searchsorted(last, places)
            places = places[np.diff(owner, prepend=-1) > 0]
            over = lowest >= _NONE
            if over.any():
                packed = ids.astype("<u4").tobytes()
                for i, a, b in zip(numbers[over].tolist(), (4 * starts[over]).tolist(), (4 * last[over] + 4).tolist()):
                    done[i] = packed[a:b]
            merging = places[~over]
            ids[merging] = results[ranks[merging]]
            keep = np.repeat(~over, sizes)
            keep[merging + 1] = False
            final = np.zeros(len(ids), bool)
            final[last] = True
            ranks[merging] = np.where(final[merging + 1], _NONE, 0)
            moved = np.cumsum(keep) - 1
            ids, ranks = ids[keep], ranks[keep]
            numbers, sizes = numbers[~over], sizes[~over] - 1
            last, at = np.cumsum(sizes) - 1, moved[merging]
            inner = at[ranks[at] < _NONE]
            ranks[inner] = self._pair_ranks(ids[inner], ids[inner + 1])
            before = at[at > last - sizes + 1] - 1
            ranks[before] = self._pair_ranks(ids[before], ids[before + 1])
        return done

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _SHIFT | right
        places = np.searchsorted(self._table[0], keys)
        return np.where(self._table[0][places] == keys, self._table[1][places], _NONE)

    def pieces(self, text: str) -> list[str]:
        """The text cut by the split pattern, strings of added tokens standing alone."""
        if self._split and any(token in text for token in self.added):
            parts = [p for p in self._split(text) if p]
            return list(chain.from_iterable([p] if p in self.added else self.pieces(p) for p in parts))
        return (self._find if _UNUSUAL(text) else _FIND_USUAL)(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts; the strings of added tokens become their ids."""
        if len(texts) == 1 and len(parts := list(blocks(texts[0]))) > 1:
            return [b"".join(self.encode([part])[0] for part in parts)]
        cut = [self.pieces(t) for t in texts]
        self.learn(chain.from_iterable(cut))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=2)
def load(path: str) -> Transducer:
    """The encoder of a file; a worker process keeps it, with what it remembers, for its next task."""
    return Transducer(path)


def blocks(text: str, size: int = _BLOCK_CHARS) -> Iterator[str]:
    """Cut a very long text before single spaces between words, where pieces always part."""
    at = 0
    while len(text) - at > size:
        cut = regex.search(r"(?<=\S) (?=\S)", text, pos=at + size)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Decoder:
    """Turns ids back into text piece by piece, holding back unfinished characters.

    Bytes that are not valid UTF-8 become U+FFFD.
    """

    def __init__(self, bytes_of: dict[int, bytes]):
        self._bytes_of = bytes_of
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self._state.decode(b"".join(map(self._bytes_of.__getitem__, ids)), last)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `n_tokens` and `ids` (packed little-endian unsigned 32-bit integers).

    `tokenizer` is the path of a byte-level BPE file, readable on every executor. A NULL
    or empty text has no ids; every other row, copies included, gets the ids of its whole
    text. `keep` names the columns to return beside them (default: all).
    """
    def make():
        encoder = load(tokenizer)

        def compute(texts: pa.Array):
            ids = encoder.encode(texts.to_pylist())
            return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]

        return compute

    return map_texts(docs, text, "n_tokens long, ids binary", make, keep)


def text_ids(tokenizer: str, end: int) -> Callable[[], Callable[[pa.Array], list[bytes]]]:
    """For other operators' tasks: turns texts into packed ids, each followed by the id `end`."""
    def make():
        encoder, tail = load(tokenizer), end.to_bytes(4, "little")
        return lambda texts: [ids + tail for ids in encoder.encode(texts.fill_null("").to_pylist())]

    return make


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the text that the packed ids stand for. NULL ids give ''."""
    return encoded.mapInArrow(partial(_decode, tokenizer, ids), _with_decoded(encoded))


def _with_decoded(encoded: DataFrame):
    from pyspark.sql import types as T

    return T.StructType([*(f for f in encoded.schema if f.name != "decoded"), T.StructField("decoded", T.StringType())])


def _decode(tokenizer: str, ids: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bytes_of = load(tokenizer).bytes_of
    for batch in batches:
        texts = []
        for packed in batch.column(ids).to_pylist():
            decoder, values = Decoder(bytes_of), np.frombuffer(packed or b"", "<u4")
            parts = [decoder.feed(values[i:i + 65536].tolist()) for i in range(0, len(values), 65536)]
            texts.append("".join(parts) + decoder.feed([], True))
        names = [n for n in batch.schema.names if n != "decoded"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())], names=[*names, "decoded"])
