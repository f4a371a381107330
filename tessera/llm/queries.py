"""Jobs over the tables of a data folder, one for each operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, packing, pages, passages, quality, rules
from tessera.llm import collocations as collocations_of
from tessera.llm import near_copies as near_copies_of
from tessera.llm import vector_search
from tessera.session import table_path

TOKENIZER = "byte_bpe_50k.json"
# The id that ends every packed document.
END_ID = 1
# Documents that score less are rejected.
GOOD_SCORE = 0.3


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document's whole text and decode the ids: counts and digests of both."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_path(), keep=["doc_id"])
    return bpe.decode(encoded, tokenizer_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Pack every document's tokens and its end token into sequences of at most 2048."""
    return packing.pack(docs, ids="text", make_ids=bpe.text_ids(tokenizer_path(), END_ID)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in cost-balanced sequences: one row per piece."""
    return pack_tokens(read(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(read(spark, data_dir, "pages"), keep=["page_id", "url"]).select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that documents share: where it is, and which document keeps it."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by a hash of the id, from which no labels are learnt."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier that saw none of the held-out labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, read(spark, data_dir, "labels"), usable=~held_out())
    return quality.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the corpus's languages, and the verdict for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = rules.judge(docs, rules.references(docs), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its links and exact copies."""
    return near_copies_of.group_near_copies(read(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases of two and three words."""
    return collocations_of.collocations(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
