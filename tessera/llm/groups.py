"""Find similar items among those that share a bucket, and the groups they form.

Buckets may be large: no pair within one is listed wholesale. In every round, a few leaders
of each bucket are compared with the items not yet connected to them; items that turn out
connected need no comparison among themselves. A round's leaders have met everyone left, so
they drop out, and the search ends when every bucket holds a single group or item: by then
no similar pair with a common bucket is left unconnected. After the first rounds the items
left are mostly unlike, and then only those meet that also share one of their rarest members,
as any similar pair does (`rare_members`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import mix
from tessera.session import forget, land

# Rounds in which all items of a bucket meet its leader, while groups still grow together. Among
# rare members there are more leaders at first, and so many times more in each later round.
FIRST_ROUNDS, RARE_LEADERS, MORE_LEADERS = 2, 16, 256
# Links that a task joins up at a time.
LINKS_AT_ONCE = 1 << 18


def heads(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number connected to each of 0, 1, 2...; a and b are the ends of the links."""
    head = np.arange(max(a.max(), b.max()) + 1)
    while True:
        low = np.minimum(head[a], head[b])
        new = head.copy()
        for ends in (a, b):
            np.minimum.at(new, head[ends], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == head).all():
            return head
        head = new


def components(links: DataFrame, at_once: int = LINKS_AT_ONCE, level: int = 0) -> DataFrame:
    """(item, group) for every linked item; the group is the smallest item connected to it.

    `links` has columns a and b. Tasks join up `at_once` links at a time, which leaves a row per
    item under the head of its part. Where an item has several heads, they are linked in turn, and
    these links, far fewer, are joined up in the same way. So few links need a single step.
    """
    links = land(links.where("a <> b").select("a", "b"), "links")
    few = links.count() <= at_once

    def join_up(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        items, ends = np.unique(np.concatenate([rows["a"].to_numpy(), rows["b"].to_numpy()]), return_inverse=True)
        # Heads are drawn by lot if there are more links, so that long chains shrink at every level.
        order = np.arange(len(items)) if few else np.argsort(mix(items.astype(np.uint64) + np.uint64(level)))
        place = np.empty(len(items), np.int64)
        place[order] = np.arange(len(items))
        a, b = np.split(place[ends], 2)
        return pa.RecordBatch.from_arrays([pa.array(items[order]), pa.array(items[order][heads(a, b)])], names=["item", "group"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in (batch.slice(at, at_once) for at in range(0, len(batch), at_once)):
                if held and n + len(part) > at_once:
                    yield join_up(held)
                    held, n = [], 0
                held, n = [*held, part], n + len(part)
        if n:
            yield join_up(held)

    parts = (links.coalesce(1) if few else links).mapInArrow(run, "item long, group long")
    if few:
        groups = land(parts, "groups")
        forget(links)
        return groups
    parts = land(parts.groupBy("item").agg(F.min("group").alias("head"), F.collect_set("group").alias("heads")), "parts")
    forget(links)
    joined = components(parts.select(F.explode("heads").alias("a"), F.col("head").alias("b")).where("a <> b").distinct(), at_once, level + 1)
    named = parts.join(joined.withColumnRenamed("item", "head"), "head", "left").select("item", F.coalesce("group", "head").alias("head"))
    groups = land(named.join(named.groupBy("head").agg(F.min("item").alias("group")), "head").select("item", "group"), "groups")
    for done_with in (parts, joined):
        forget(done_with)
    return groups


def jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add `similarity` to pairs (a, b) of items, from `sets` (item, members).

    Members are packed unsigned 32-bit hashes, sorted and distinct. Two empty sets give 1.
    """
    rows = pairs.join(sets.select(F.col("item").alias("a"), F.col("members").alias("of_a")), "a")
    rows = rows.join(sets.select(F.col("item").alias("b"), F.col("members").alias("of_b")), "b").select("a", "b", "of_a", "of_b")

    def compare(one: bytes, other: bytes) -> float:
        if one == other:
            return 1.0
        x, y = np.frombuffer(one, "<u4"), np.frombuffer(other, "<u4")
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return shared / (len(x) + len(y) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [compare(x.as_py(), y.as_py()) for x, y in zip(batch.column("of_a"), batch.column("of_b"))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(values, pa.float64())], names=["a", "b", "similarity"])

    return rows.mapInArrow(run, "a long, b long, similarity double")


def rare_members(items: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Entries (bucket, item, size, left): the members by which similar items must meet.

    Order all members by how few of `items` hold them. The first one that two items share has at
    least as many members after it in each as they can share at all, so only an item's rarest
    members need a bucket; those of no other item need none. `left` counts the item's members from
    that one on that others hold too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, packed in enumerate(batch.column("members")):
                members = np.frombuffer(packed.as_py(), "<u4").astype(np.int64)
                if len(members):
                    item = batch.column("item").slice(i, 1).take(pa.array(np.zeros(len(members), np.int32)))
                    yield pa.RecordBatch.from_arrays([item, pa.array(np.full(len(members), len(members))), pa.array(members)], names=["item", "size", "bucket"])

    held = sets.join(items, "item", "left_semi").select("item", "members").mapInArrow(run, "item long, size long, bucket long")
    holders = held.groupBy("bucket").agg(F.count("*").alias("holders")).where("holders > 1")
    order = Window.partitionBy("item").orderBy(F.desc("holders"), F.desc("bucket"))
    return held.join(holders, "bucket").withColumn("left", F.row_number().over(order)).where(F.col("left") >= threshold * F.col("size")).drop("holders")


def similar_groups(entries: DataFrame, sets_of, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links (a, b, similarity) and groups (item, group) of the similar items.

    `entries` has a row (bucket, item) for each bucket of an item. `sets_of` takes the items
    that share a bucket with others (one column, item) and returns their sets, see `jaccard`.
    """
    # One shuffle of all entries both counts a bucket's items and finds those that share it.
    shared = land(entries.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1"), "entries")
    # The item that meets most others leads first: it is likely the one the others stem from.
    weight = land(shared.groupBy("item").agg(F.sum("size").cast("double").alias("weight")), "weights")
    sets = land(sets_of(weight.select("item")), "sets")
    about = weight.join(sets.select("item", (F.length("members") / 4).cast("long").alias("size")), "item")
    rest = shared.withColumnRenamed("size", "together").join(about, "item").select(
        "bucket", "together", "item", "weight", "size", F.col("size").alias("left"), F.col("item").alias("group"))
    links, groups, slots, done = None, None, 1, 0
    while True:
        # In a bucket with no more items than leaders, all lead.
        slot = F.when(F.col("together") <= slots, F.col("item")).otherwise(F.pmod(F.xxhash64("item"), F.lit(slots)))
        leaders = rest.groupBy("bucket", slot.alias("slot")).agg(F.max(F.struct("weight", "item", "group", "size", "left")).alias("leader")).select("bucket", "leader")
        # Two sets of these sizes are similar only if they share this many members.
        needed = threshold / (1 + threshold) * (F.col("size") + F.col("leader.size")) - 1e-6
        met = rest.join(leaders, "bucket").where((F.col("group") != F.col("leader.group")) & (F.least("left", "leader.left") >= needed))
        pairs = met.select(F.least("item", "leader.item").alias("a"), F.greatest("item", "leader.item").alias("b")).distinct()
        found = land(jaccard(pairs, sets).where(F.col("similarity") >= threshold), "similar")
        links = found if links is None else links.unionByName(found)
        if groups is None:
            groups = components(found)
        elif not found.isEmpty():
            before, groups = groups, components(groups.select(F.col("item").alias("a"), F.col("group").alias("b")).unionByName(found.select("a", "b")))
            forget(before)
        left = rest.join(leaders.select("bucket", F.col("leader.item").alias("item")), ["bucket", "item"], "left_anti").drop("group", "together")
        done += 1
        if done == FIRST_ROUNDS:
            # What is left is mostly unlike: from here on, items must share a rare member too.
            left = rare_members(_open(_grouped(left, groups)).select("item").distinct(), sets, threshold)
            left, slots = left.withColumn("weight", F.col("left") / F.col("size")), RARE_LEADERS
        elif done > FIRST_ROUNDS:
            slots *= MORE_LEADERS
        before, rest = rest, land(_open(_grouped(left, groups)), "entries")
        forget(shared if done == 1 else before)
        if rest.isEmpty():
            for done_with in (rest, weight, sets):
                forget(done_with)
            return links, groups


def _grouped(entries: DataFrame, groups: DataFrame) -> DataFrame:
    return entries.join(groups, "item", "left").withColumn("group", F.coalesce("group", "item"))


def _open(entries: DataFrame) -> DataFrame:
    """Entries of the buckets that hold more than one group."""
    several = entries.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("together")).where("low < high")
    return entries.join(several.select("bucket", "together"), "bucket").select("bucket", "together", "item", "weight", "size", "left", "group")
