"""Word counts, top words and longest texts.

Counting explodes each text into tokens and aggregates by token. The aggregate is
combined per partition before the shuffle, so a very common word costs one row per
task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import STOP_TOKENS, keep_token, split_tokens
from tessera.operators.ranking import top_k


def tokens_with(df: DataFrame, text: str, keep: Sequence[str], stop: Sequence[str] = STOP_TOKENS) -> DataFrame:
    """The `keep` columns with each kept token (column `word`) of every non-NULL text."""
    words = df.select(*keep, F.explode(split_tokens(F.col(text))).alias("word"))
    return words.where(keep_token(F.col("word"), stop))


def tokens(df: DataFrame, text: str, stop: Sequence[str] = STOP_TOKENS) -> DataFrame:
    """One row per kept token (column `word`) of every non-NULL text, tokenised per row."""
    return tokens_with(df, text, [], stop)


def word_counts(df: DataFrame, text: str, stop: Sequence[str] = STOP_TOKENS) -> DataFrame:
    """(word, count) for every distinct kept token."""
    return tokens(df, text, stop).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """(rank, word, count) of the k most frequent words; ties by word in code-point order."""
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)


def telling_words(counts: DataFrame, group: str, k: int = 20) -> DataFrame:
    """(group, rank, word, occurrences, score): the k words that set each group's texts apart.

    `counts` has one row per group and word. The score is the log-likelihood ratio of the
    word's frequency in the group and outside of it: twice the sum of O * ln(O / E) over the
    occurrences O of the word and of all others, inside and outside, where E is what equal
    frequencies would give. Only words more frequent inside count. Ties go by word.
    """
    total = counts.agg(F.sum("occurrences").cast("double")).scalar()
    inside = counts.groupBy(group).agg(F.sum("occurrences").cast("double").alias("inside"))
    words = counts.groupBy("word").agg(F.sum("occurrences").cast("double").alias("everywhere"))
    rows = counts.join(words, "word").join(inside, group).withColumn("total", total)
    outside, a = F.col("total") - F.col("inside"), F.col("occurrences").cast("double")
    b, c = F.col("everywhere") - a, F.col("inside") - a
    others = F.col("total") - F.col("everywhere")
    part = lambda seen, row, column: F.when(seen > 0, seen * F.ln(seen * F.col("total") / (row * column))).otherwise(0.0)
    score = 2 * (part(a, F.col("everywhere"), F.col("inside")) + part(b, F.col("everywhere"), outside)
                 + part(c, others, F.col("inside")) + part(others - c, others, outside))
    rows = rows.where((outside > 0) & (a * outside > b * F.col("inside"))).withColumn("score", score)
    # Rounding keeps words with equal counts tied, whatever order their sums were worked out in.
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.round("score", 6).desc(), "word"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select(group, "rank", "word", "occurrences", "score")


def report_lines(top: DataFrame) -> DataFrame:
    """(rank, line) with line = '[word] ==> count'."""
    line = F.format_string("[%s] ==> %d", F.col("word"), F.col("count"))
    return top.select("rank", line.alias("line"))


def longest(df: DataFrame, text: str, tie_break: Sequence[Column] = ()) -> DataFrame:
    """The row with the longest non-NULL `text` in code points, with its `length`.

    Ties go to the smallest text in code-point order, then to `tie_break`.
    An empty input gives no row.
    """
    scored = df.where(F.col(text).isNotNull()).withColumn("length", F.length(text))
    order = [F.col("length").desc(), F.col(text).asc(), *tie_break]
    return scored.orderBy(*order).limit(1)


def fused_tokens(df: DataFrame, order_col: str, text: str, sep: str = " ", bucket_width: int = 1 << 20) -> DataFrame:
    """Tokens of all texts concatenated in `order_col` order with no separator, split at `sep`.

    The concatenation is never built. A text containing a separator contributes its
    inner pieces as finished tokens; its first piece closes the token that is still
    open before it and its last piece opens a new one. Texts without a separator join
    the open token whole. Each text learns which open token it belongs to from the
    number of separator-bearing texts before it, a prefix count computed per bucket
    of `bucket_width` consecutive order values plus a running total over the (few)
    bucket sums. Only the pieces of one open token are gathered together, so a group
    is as long as a run of separator-free texts, not the whole input.
    `order_col` must be unique. Returns one column, `word`, with empty pieces kept.
    """
    base = df.where(F.col(text).isNotNull()).select(
        F.col(order_col).alias("pos"),
        F.col(text).alias("t"),
        (F.floor(F.col(order_col) / bucket_width)).alias("bucket"),
        (F.instr(F.col(text), sep) > 0).cast("int").alias("open_close"),
    ).withColumn("p", split_tokens(F.col("t"), sep))

    # One shuffle by bucket serves both the running count inside each bucket and the
    # bucket totals, so the input is read and parsed once.
    local = Window.partitionBy("bucket").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    numbered = base.withColumn("before", F.coalesce(F.sum("open_close").over(local), F.lit(0))).withColumn(
        "in_bucket", F.sum("open_close").over(Window.partitionBy("bucket"))
    )
    per_bucket = numbered.groupBy("bucket").agg(F.first("in_bucket").alias("n"))
    offsets = per_bucket.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("offset"),
    )
    numbered = numbered.join(offsets, "bucket").withColumn("k", F.col("offset") + F.col("before"))

    spaced = numbered.where(F.col("open_close") == 1)
    inner = spaced.select(
        F.explode(F.slice(F.col("p"), 2, F.size(F.col("p")) - 2)).alias("word")
    )
    heads = spaced.select(F.col("k").alias("g"), "pos", F.element_at(F.col("p"), 1).alias("piece"))
    tails = spaced.select((F.col("k") + 1).alias("g"), "pos", F.element_at(F.col("p"), -1).alias("piece"))
    wholes = numbered.where(F.col("open_close") == 0).select(F.col("k").alias("g"), "pos", F.col("t").alias("piece"))
    open_pieces = heads.unionByName(tails).unionByName(wholes)
    joined = open_pieces.groupBy("g").agg(
        F.sort_array(F.collect_list(F.struct("pos", "piece"))).alias("parts")
    )
    fused = joined.select(F.array_join(F.col("parts.piece"), "").alias("word"))
    return inner.unionByName(fused)
