"""Turn a folder of documents into packed training sequences, stage by stage.

Every stage reads what the one before it kept. All but the last return the columns of the
documents table: low-quality and rule-breaking documents go, one document of each group of
near copies stays, passages that documents share stay in one of them, and the rest is packed.
Further columns pass through the filtering stages unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_copies, passages, quality, rules
from tessera.llm.groups import land
from tessera.llm.queries import GOOD_SCORE, held_out, pack_tokens, read


def beside_others(docs: DataFrame, used: set[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage while all columns but the used ones have names that it cannot replace."""
    names = {c: c if c in used else f"_{i}_of_input" for i, c in enumerate(docs.columns)}
    return stage(docs.withColumnsRenamed(names)).select(*[F.col(new).alias(old) for old, new in names.items()])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, read(spark, sf_dir, "labels"), usable=~held_out())
    return beside_others(docs, {"text"}, lambda rows: quality.score(rows, model).where(F.col("score") >= GOOD_SCORE))


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    found = rules.references(docs)
    return beside_others(docs, {"text", "lang"}, lambda rows: rules.judge(rows, found).where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows are told apart by a number of their own, as ids may repeat or be NULL. It is written
    with them, so that it stays the same whenever they are read.
    """
    def one_of_each(named: DataFrame) -> DataFrame:
        rows = land(named.withColumn("row", F.monotonically_increasing_id()), "rows")
        classes = near_copies.group_near_copies(rows, "row").join(rows.select("row", "doc_id"), "row")
        first = classes.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row")
        return rows.join(first, "row", "left_semi")

    return beside_others(docs, {"doc_id", "text"}, one_of_each)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too; `n_chars`, if there, follows."""
    found = passages.repeated_passages(docs)
    cut = beside_others(docs, {"doc_id", "text"}, lambda rows: passages.remove_passages(rows, found))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document in a packed sequence."""
    return pack_tokens(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near copies", keep_one_of_near_copies),
    ("shared passages", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
