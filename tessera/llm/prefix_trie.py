"""The tree of conversation openings: who shares which first turns, and what sharing saves.

Conversations are sorted by their turns, so all that share an opening stand together. Tasks
read them in shards of bounded size. A shard's tree is one row of parentheses, in which a
node's subtree is the span between its opening and closing one. Finding that span takes a
tree of minima over the running excess of opening parentheses; every count of a subtree is
then the difference of two running sums.

Only nodes on a shard's first or last path can go on in a neighbouring shard. Those alone are
added up across shards, after the parts that two neighbours both counted are taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import land


# Bytes of a turn's key.
_KEY = 16
_SUMS = ["n_convs", "n_children", "n_leaves", "repeated", "distinct"]
_FIELDS = ["kind", "part", "conv_id", "depth", "key", "parent_key", "parent_conv_id", *_SUMS, "ends", "path", "sizes"]
_SCHEMA = ("kind string, part long, conv_id long, depth long, key binary, parent_key binary, parent_conv_id long, "
           + ", ".join(f"{s} long" for s in _SUMS) + ", ends string, path binary, sizes array<long>")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as a key of role and text and the text's bytes.

    NULL turn numbers come first; equal ones go by role and text. A NULL role or text is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    key = F.substring(F.unhex(F.sha2(said, 256)), 1, _KEY)
    rows = rows.select("conv_id", F.row_number().over(order).alias("at"), key.alias("key"), F.octet_length("text").cast("long").alias("size"))
    listed = F.sort_array(F.collect_list(F.struct("at", "key", "size")))
    return rows.groupBy("conv_id").agg(F.transform(listed, lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


class Parentheses:
    """A tree as a row of opening (1) and closing (0) parentheses."""

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self.rank = np.cumsum(bits)
        # A binary tree of minima over the excess; leaf i stands at place `size` + i.
        self._size = 1 << (len(bits) - 1).bit_length()
        self._excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        self._least = np.full(2 * self._size, len(bits))
        self._least[self._size:self._size + len(bits)] = self._excess
        at = self._size
        while at > 1:
            self._least[at // 2:at] = self._least[at:2 * at].reshape(-1, 2).min(1)
            at //= 2

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: where the excess first falls below it."""
        below, at = self._excess[opens] - 1, self._size + opens + 1
        while len(far := np.flatnonzero(self._least[at] > below)):
            after = at[far] + 1
            # Go on with the largest block that starts there.
            at[far] = after // (after & -after)
        while len(inner := np.flatnonzero(at < self._size)):
            left = 2 * at[inner]
            at[inner] = left + (self._least[left] > below[inner])
        return at - self._size


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """How many turns two paths share from the start."""
    n = min(len(one), len(other))
    return int(np.append((one[:n] == other[:n]).all(1), False).argmin())


def _node_keys(path: np.ndarray) -> list[bytes]:
    """Keys of all nodes on a path, the root first."""
    state, keys = hashlib.sha256(), []
    for turn in [b"", *(t.tobytes() for t in path)]:
        state.update(turn)
        keys.append(state.digest()[:_KEY])
    return keys


class _Shard:
    """The tree of some consecutive conversations."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray):
        self.ids, self.keys, self.sizes = ids, keys, sizes
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        # How many turns each conversation shares with the one before it.
        conv = np.repeat(np.arange(len(ids)), lengths)
        turn = np.arange(len(keys)) - self.bounds[conv]
        before = np.append(0, lengths)[conv]
        there = np.minimum(np.append(0, self.bounds)[conv] + turn, len(keys) - 1)
        same = (conv > 0) & (turn < before) & (keys == keys[there]).all(1)
        shared = lengths.copy()
        np.minimum.at(shared, conv[~same], turn[~same])
        new = turn >= shared[conv]
        opened, closed = lengths - shared, np.append(0, lengths[:-1]) - np.where(np.arange(len(ids)) > 0, shared, 0)
        steps = np.concatenate([[0, 1], np.column_stack([closed, opened]).ravel(), [lengths[-1] + 1, 0]])
        self.tree = Parentheses(np.repeat(np.arange(len(steps)) % 2, steps))
        # Nodes in the order they open, the root first.
        self.conv, self.depth = np.append(0, conv[new]), np.append(0, turn[new] + 1)
        self.size = np.append(0, sizes[new])
        self.last = np.cumsum(opened)
        self._count()

    def _count(self) -> None:
        tree, n = self.tree, len(self.conv)
        close = tree.find_close(tree.opens)
        first, after = np.arange(n), tree.rank[close]
        upto = np.append(self.conv, len(self.ids))[after]
        total = lambda values: (lambda run: run[after] - run[first])(np.concatenate([[0], np.cumsum(values)]))
        self.n_convs = upto - self.conv
        self.n_leaves = total(close == tree.opens + 1)
        self.repeated, self.distinct = total(self.size * self.n_convs), total(self.size)
        # The parent is the last node before with one turn less.
        by_depth = np.sort(self.depth * n + first)
        self.parent = by_depth[np.searchsorted(by_depth, (self.depth - 1) * n + first) - 1] % n
        self.parent[0] = -1
        self.n_children = np.bincount(self.parent[1:], minlength=n)
        spans = np.column_stack([self.conv, upto]).ravel()
        self.least = np.minimum.reduceat(np.append(self.ids, np.iinfo(np.int64).max), spans)[::2]
        # Conversations that end at a node follow each other.
        self.end_from, self.end_to = np.searchsorted(self.last, first), np.searchsorted(self.last, first, "right")

    def path(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[i], self.bounds[i + 1])
        return self.keys[part], self.sizes[part]

    def rows(self) -> Iterator[dict]:
        """Finished nodes, nodes that may go on in a neighbour, and the ends of the latter."""
        edge = {}
        for i in (0, len(self.ids) - 1):
            node = self.last[i]
            for key in reversed(_node_keys(self.path(i)[0])):
                edge[node] = key
                node = self.parent[node]
        names = list(map(str, self.ids.tolist()))
        columns = {k: getattr(self, k).tolist() for k in ["depth", *_SUMS]}
        for i, (least, parent, a, b) in enumerate(zip(self.least.tolist(), self.parent.tolist(), self.end_from.tolist(), self.end_to.tolist())):
            row = {k: v[i] for k, v in columns.items()} | {"conv_id": least, "parent_key": edge.get(parent)}
            ends = ",".join(names[a:b])
            if i not in edge:
                known = None if parent in edge else int(self.least[parent])
                yield row | {"kind": "node", "parent_conv_id": known, "ends": hashlib.sha256(ends.encode()).hexdigest()}
                continue
            yield row | {"kind": "edge", "key": edge[i]}
            if ends:
                yield {"kind": "ends", "key": edge[i], "conv_id": int(self.ids[a]), "ends": ends}


def _counted_twice(one: tuple, other: tuple) -> Iterator[dict]:
    """What to take off the nodes that the last path of a shard shares with the first of the next."""
    shared = _common(one[0], other[0])
    sizes = np.append(0, one[1][:shared])
    goes_on = shared == len(one[0])
    for depth, key in enumerate(_node_keys(one[0][:shared])):
        yield {"kind": "edge", "key": key, "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -int(goes_on),
               "repeated": 0, "distinct": -int(sizes[depth:].sum())}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"kind": pa.string(), "ends": pa.string(), "key": pa.binary(), "parent_key": pa.binary(), "path": pa.binary(), "sizes": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array([r.get(f) for r in rows], kinds.get(f, pa.int64())) for f in _FIELDS], names=_FIELDS)


def _shards(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    held, turns, step = [], 0, min(shard_turns, 1024)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            held.append(part)
            turns += len(part.column("sizes").flatten()) + part.num_rows
            if turns > shard_turns:
                yield _shard(held)
                held, turns = [], 0
    if held:
        yield _shard(held)


def _shard(parts: list[pa.RecordBatch]) -> _Shard:
    table = pa.Table.from_batches(parts).combine_chunks()
    sizes, keys = table["sizes"].combine_chunks(), table["keys"].combine_chunks()
    packed = np.frombuffer(b"".join(keys.flatten().to_pylist()), "<u8").reshape(-1, _KEY // 8)
    return _Shard(table["conv_id"].to_numpy(), sizes.value_lengths().to_numpy().astype(np.int64), packed, sizes.flatten().to_numpy())


def _build(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, first, last = TaskContext.get().partitionId(), None, None
    for shard in _shards(shard_turns, batches):
        rows = list(_counted_twice(last, shard.path(0))) if last else []
        first, last = first or shard.path(0), shard.path(len(shard.ids) - 1)
        for row in shard.rows():
            rows.append(row)
            if len(rows) == 10000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)
    if last:
        yield _batch([{"kind": kind, "part": part, "path": keys.tobytes(), "sizes": sizes.tolist()} for kind, (keys, sizes) in (("first", first), ("last", last))])


def _between_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = lambda path, sizes: (np.frombuffer(path, "<u8").reshape(-1, _KEY // 8), np.array(sizes, np.int64))
    for batch in batches:
        for r in batch.to_pylist():
            yield _batch(list(_counted_twice(unpack(r["path"], r["sizes"]), unpack(r["next_path"], r["next_sizes"]))))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest a node of all its ends, read in order and never held together."""
    key, state = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends"])
    for batch in batches:
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own != key:
                if state:
                    yield done()
                key, state = own, hashlib.sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
    if state:
        yield done()


def prefix_trie(paths: DataFrame, shard_turns: int = 1 << 17) -> DataFrame:
    """One row for each different opening of the conversations in `paths` (see `conversation_paths`).

    conv_id is the smallest of the n_convs conversations that begin so, depth the opening's
    number of turns, and parent_conv_id the conv_id of the opening one turn shorter (NULL for
    the root, which has no turns). n_children counts openings one turn longer, n_leaves the
    openings from here on that no conversation continues, and saved_tokens the text bytes
    that need not be stored or computed again from here on. ends_sha256 is the digest of the
    ids of conversations that end here, ascending and joined by commas.

    Conversations without turns belong to the root; those with a NULL id are left out. No
    conversations give no rows. Tasks hold about `shard_turns` turns at a time, without texts.
    """
    rows = paths.where("conv_id is not null").select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))
    spread = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(spread, "keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    built = land(rows.mapInArrow(partial(_build, shard_turns), _SCHEMA), "subtrees")
    # One row for each task that had conversations.
    following = lambda c: F.lead(c).over(Window.orderBy("part", "kind")).alias(f"next_{c}")
    borders = built.where("kind in ('first', 'last')").select("kind", "path", "sizes", following("path"), following("sizes"))
    borders = borders.where("kind = 'last' and next_path is not null").drop("kind").mapInArrow(_between_parts, _SCHEMA)
    ends = built.where("kind = 'ends'").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = ends.drop("conv_id").mapInArrow(_hash_ends, "key binary, ends string")
    merged = built.where("kind = 'edge'").unionByName(borders).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *[F.sum(s).alias(s) for s in _SUMS])
    merged = land(merged.join(ends, "key", "left").withColumn("ends", F.coalesce("ends", F.sha2(F.lit(""), 256))), "shared-nodes")
    nodes = built.where("kind = 'node'")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends"]
    below = nodes.where("parent_key is not null").drop("parent_conv_id", "key").unionByName(merged.drop("key"), allowMissingColumns=True)
    below = below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent_key is null").select(columns).unionByName(below.select(columns)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("repeated") - F.col("distinct")).alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
