"""Phrases, shared openings and vector search against plain versions, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import collocations, prefix_trie, vector_search


def plain_collocations(rows, longest, least, top):
    found, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            found[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 50 * f[p[i:i + n]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    r = random.Random(1)
    text = lambda n: "".join(r.choice(["a", "B", "the", "É", "x\x1fy", "中文"]) + r.choice([" ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(n))
    rows = [(text(300), r.choice(["en", "de", None])) for _ in range(30)] + [(None, "en"), ("", None), (" \n", "fr"), (text(5000), "en")] + [("one two three four", "en")] * 7
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("other"))
    for longest in (2, 3, 4):
        got = collocations.collocations(docs, longest, least=5, top=40)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, longest, 5, 40)
    assert collocations.collocations(docs.where("false")).isEmpty()


def test_phrases_across_chunks_are_counted_once(monkeypatch):
    monkeypatch.setattr(collocations, "_CHUNK_WORDS", 7)
    r = random.Random(2)
    text = " ".join(r.choice(["a", "b", "c."]) for _ in range(100))
    total = Counter()
    for batch in collocations._blocks("en", [pa.array([text])], 3, 4):
        for phrases, counts in zip(batch.column("phrases").to_pylist(), batch.column("counts").to_pylist()):
            total.update(dict(zip(phrases.split("\n"), np.frombuffer(counts, "<u4").tolist())))
    pieces = [p.split() for p in text.split(".")]
    assert total == Counter(" ".join(p[i:i + n]) for p in pieces for n in (1, 2, 3) for i in range(len(p) - n + 1))


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = lambda n: [m for m in members if m[:len(n)] == n]
    childless = {m for m in members if not any(len(x) == len(m) + 1 for x in below(m))}
    return sorted((
        min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), sum(len(x) == len(n) + 1 for x in below(n)), len(childless & set(below(n))),
        sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(n) if x), hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def test_openings_equal_a_plain_tree(spark):
    # Made-up turns: few different ones, so that openings are shared and whole conversations repeat.
    r = random.Random(3)
    said = [("user", "hi"), ("user", "é"), ("assistant", ""), (None, None), ("", "a:b")]
    conversations = {c: [r.choice(said) for _ in range(r.choice([1, 1, 2, 3, 6]))] for c in range(150)} | {c: [said[0]] for c in range(200, 260)}
    rows = [(c, None if i == 0 else i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    r.shuffle(rows)
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    paths = paths.unionByName(paths.limit(2).select(F.lit(None).cast("long").alias("conv_id"), "turns"))
    silent = paths.limit(1).select(F.explode(F.array(F.lit(900).cast("long"), F.lit(-5).cast("long"))).alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    plain = plain_trie({c: tuple((a or "", b or "") for a, b in t) for c, t in conversations.items()} | {900: (), -5: ()})
    for shard_turns in (5, 1 << 17):
        got = prefix_trie.prefix_trie(paths.unionByName(silent), shard_turns).collect()
        assert sorted((*x[:2], -1 if x[2] is None else x[2], *x[3:]) for x in got) == plain
    assert prefix_trie.prefix_trie(paths.where("false")).isEmpty()


def test_every_parenthesis_finds_its_partner():
    r = random.Random(4)
    for _ in range(50):
        bits, stack, partner = [1], [0], {}
        while stack:
            if len(bits) < 200 and r.random() < 0.5:
                stack.append(len(bits))
                bits.append(1)
            else:
                partner[stack.pop()] = len(bits)
                bits.append(0)
        tree = prefix_trie.Parentheses(np.array(bits))
        assert tree.find_close(tree.opens).tolist() == [partner[i] for i in tree.opens.tolist()]


def test_search_equals_a_full_comparison(spark, monkeypatch):
    r = np.random.default_rng(5)
    rows = [(i, r.normal(0, 0.2, 8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 330)] + [(i, [1e3 * i, -3.0]) for i in range(330, 333)]
    odd = [(350, None), (351, [None, 1.0]), (400, [float("nan")] * 8), (401, [float("inf")] * 8), (402, [])]
    known = [(i, np.append(np.floor(256 * np.array(v)), np.zeros(8 - len(v))).astype(np.int64)) for i, v in [*rows, odd[-1]]]
    expected = []
    for q, v in known:
        if q % 10 == 0:
            best = sorted((-int(v @ w), i) for i, w in known if i != q)[:5]
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))
    for tile in (1 << 14, 50):
        monkeypatch.setattr(vector_search, "_CANDIDATES", tile)
        got = vector_search.nearest(vectors, F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == sorted(expected)
    few = vector_search.nearest(vectors.where("vec_id < 3"), F.lit(True)).collect()
    assert Counter(x["query_id"] for x in few) == {0: 2, 1: 2, 2: 2}
    assert vector_search.nearest(vectors.where("false"), F.lit(True)).isEmpty()
