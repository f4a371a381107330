"""Rolling review scores up through albums to bands and countries.

Reviews are the large, skewed table (one album may hold a large share of them), so
they are first reduced: copies of a review id are removed (a shuffle on the review
id, which is spread evenly), then reviews are summed per album with a map-side
partial aggregate, so a hot album costs one row per task. Only these per-album sums
meet the album and band tables, one row per key on both sides, so no join is skewed
and no review row is ever joined.

Scores are whole hundredths (score * 100 rounded); NULL and NaN scores are ignored.
A mean is the exact fraction of summed hundredths over the number of scores, rounded
half up to 2 decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.rounding import hundredths, ratio_half_up


def unique_reviews(reviews: DataFrame, id_col: str = "id", columns: Sequence[str] = ("album", "score")) -> DataFrame:
    """One row per review id (rows equal in id are copies)."""
    return reviews.select(id_col, *columns).dropDuplicates([id_col])


def per_album(reviews: DataFrame, album_col: str = "album", score_col: str = "score") -> DataFrame:
    """(album, reviews, sum_h, n_h) from de-duplicated reviews."""
    h = hundredths(F.col(score_col))
    return reviews.groupBy(album_col).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(h).alias("sum_h"),
        F.count(h).alias("n_h"),
    )


def mean_score(sum_h: str = "sum_h", n_h: str = "n_h") -> "F.Column":
    """Exact mean of hundredths as a score rounded half up to 2 decimals; NULL without scores."""
    return ratio_half_up(F.col(sum_h), F.col(n_h) * 100, 2)


def per_entity(album_sums: DataFrame, albums: DataFrame, album_key: str = "id", entity_col: str = "band") -> DataFrame:
    """Per-album sums carried to the album's entity and summed: (entity, reviews, sum_h, n_h).

    Albums without an entity, and album sums without an album, drop out.
    """
    linked = album_sums.join(
        albums.select(F.col(album_key).alias("album"), F.col(entity_col).alias("entity")), "album"
    )
    return linked.where(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.sum("reviews").alias("reviews"), F.sum("sum_h").alias("sum_h"), F.sum("n_h").alias("n_h")
    )


def entity_scores(entities: DataFrame, albums: DataFrame, reviews: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Entity attributes with the mean score over all reviews of all its albums.

    One row per entity with at least one joined review; each review weighs the same,
    whatever its album. `entities` must have an ``id`` column; `attributes` are kept.
    """
    sums = per_entity(per_album(unique_reviews(reviews)), albums)
    scored = entities.select("id", *attributes).join(sums.withColumnRenamed("entity", "id"), "id")
    return scored.select("id", *attributes, mean_score().alias("score"))


def entity_scores_per_value(
    entities: DataFrame, albums: DataFrame, reviews: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """One row per entity and distinct review score: the literal grouping by (id, name, score).

    Each group's mean is its own score, rounded half up to 2 decimals (NULL and NaN
    stay as they are). This is what grouping by the score alongside the entity gives;
    `entity_scores` is the per-entity mean.
    """
    pairs = reviews.select("album", "score").distinct()
    linked = pairs.join(albums.select(F.col("id").alias("album"), F.col("band").alias("id")), "album")
    per_value = linked.select("id", "score").distinct()
    joined = entities.select("id", *attributes).join(per_value, "id")
    return joined.select("id", *attributes, F.round(F.col("score").cast("double"), 2).alias("score"))
