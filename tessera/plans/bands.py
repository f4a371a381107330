"""Band catalogue jobs: profiling, joins, score roll-ups and classification.

Bands have albums and albums have reviews (``albums.band -> bands.id``,
``band_reviews.album -> albums.id``); references may dangle. Review ids that occur
more than once are copies and count once wherever reviews are counted or averaged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.classify import (
    category_index,
    complete_rows,
    evaluate_predictions,
    feature_arrays,
    fit_forest,
    in_train,
    predict,
)
from tessera.operators.joins import join_splitting_hot_keys
from tessera.operators.profile import (
    approx_distinct_counts,
    crosstab_long,
    preview,
    ranked_value_counts,
    table_profile,
)
from tessera.operators.ranking import top_k
from tessera.operators.scores import (
    entity_scores,
    entity_scores_per_value,
    mean_score,
    per_album,
    per_entity,
    unique_reviews,
)
from tessera.session import fresh_folder
from tessera.sources.delimited import HEADER_CSV, read_delimited, write_delimited
from tessera.sources.tables import BAND_REVIEWS, load

BAND_ATTRIBUTES = ["name", "country", "status", "formed_in", "genre"]


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load(spark, data_dir, "bands"),
        load(spark, data_dir, "albums"),
        load(spark, data_dir, "band_reviews"),
    )


def band_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of bands (without theme and active), albums, and reviews (without content)."""
    bands, albums, reviews = _tables(spark, data_dir)
    return (
        table_profile(bands.drop("theme", "active"), "bands")
        .unionByName(table_profile(albums, "albums"))
        .unionByName(table_profile(reviews.drop("content"), "band_reviews"))
    )


def band_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, status, count): bands per exact status value, most common first."""
    return ranked_value_counts(load(spark, data_dir, "bands"), "status")


def band_formed_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """(formed_in, status, count) for every observed pair of values, zero-filled."""
    return crosstab_long(load(spark, data_dir, "bands"), "formed_in", "status")


def album_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review with a matching album, album and review columns kept apart.

    Reviews of the few albums holding a large share of them join a broadcast of those
    albums; the rest take a shuffled join.
    """
    _, albums, reviews = _tables(spark, data_dir)
    a = albums.select(
        F.col("id").alias("album_id"), "band", F.col("title").alias("album_title"), "year"
    )
    r = reviews.select(
        F.col("album").alias("album_id"), F.col("id").alias("review_id"),
        F.col("title").alias("review_title"), "score",
    )
    return join_splitting_hot_keys(r, a, "album_id").select(
        "album_id", "band", "album_title", "year", "review_id", "review_title", "score"
    )


def _albums_with_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums with a known band, carrying the band's attributes: one row per album.

    Joining the two catalogue tables first means the review table, the large and
    skewed one, meets a single table in a single join.
    """
    bands = load(spark, data_dir, "bands").select(F.col("id").alias("band"), *BAND_ATTRIBUTES)
    albums = load(spark, data_dir, "albums").select(
        F.col("id").alias("album_id"), "band", F.col("title").alias("album_title"), "year"
    )
    return albums.join(bands, "band")


def band_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review whose album has a known band, with band attributes."""
    reviews = load(spark, data_dir, "band_reviews").select(
        F.col("album").alias("album_id"), F.col("id").alias("review_id"), "score"
    )
    joined = join_splitting_hot_keys(reviews, _albums_with_bands(spark, data_dir), "album_id")
    return joined.select(
        F.col("band").alias("band_id"), *BAND_ATTRIBUTES, "album_title", "year", "review_id", "score"
    )


def band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewed band's attributes with its mean review score over all its reviews."""
    bands, albums, reviews = _tables(spark, data_dir)
    return entity_scores(bands, albums, reviews, BAND_ATTRIBUTES)


def band_scores_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per band and distinct review score: the grouping by (id, name, score), in
    which each group's mean is its own score. Kept next to the per-band mean for comparison."""
    bands, albums, reviews = _tables(spark, data_dir)
    return entity_scores_per_value(bands, albums, reviews, BAND_ATTRIBUTES)


def album_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(album_id, band, title, year, reviews, score) per reviewed album."""
    _, albums, reviews = _tables(spark, data_dir)
    sums = per_album(unique_reviews(reviews))
    a = albums.select(F.col("id").alias("album"), "band", "title", "year")
    return a.join(sums, "album").select(
        F.col("album").alias("album_id"), "band", "title", "year", "reviews", mean_score().alias("score")
    )


def country_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(country, bands, reviews, score) over bands with at least one joined review."""
    bands, albums, reviews = _tables(spark, data_dir)
    sums = per_entity(per_album(unique_reviews(reviews)), albums)
    joined = bands.select(F.col("id").alias("entity"), "country").join(sums, "entity")
    per_country = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("bands"),
        F.sum("reviews").alias("reviews"),
        F.sum("sum_h").alias("sum_h"),
        F.sum("n_h").alias("n_h"),
    )
    return per_country.select("country", "bands", "reviews", mean_score().alias("score"))


def album_most_reviewed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(rank, album_id, title, reviews) for the k albums with most distinct reviews."""
    _, albums, reviews = _tables(spark, data_dir)
    counts = unique_reviews(reviews, columns=("album",)).groupBy("album").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    best = top_k(
        counts.select(F.col("album").alias("album_id"), "reviews"),
        [F.col("reviews").desc(), F.col("album_id").asc()],
        k,
    )
    titles = albums.select(F.col("id").alias("album_id"), "title")
    return best.join(titles, "album_id", "left").select("rank", "album_id", "title", "reviews").orderBy("rank")


def band_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n bands by id, text longer than 20 characters shortened to 17 plus '...'."""
    return preview(load(spark, data_dir, "bands"), [F.col("id").asc()], n)


def band_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, in_train): a deterministic 80/20 split by a hash of the band id."""
    return load(spark, data_dir, "bands").select("id", in_train(F.col("id")).alias("in_train"))


def band_status_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """(status, count, status_index): statuses numbered by falling frequency."""
    return category_index(load(spark, data_dir, "bands"), "status", "status_index")


def band_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, status, features=[score, formed_in]) of reviewed bands with both values present."""
    scores = band_scores(spark, data_dir).withColumn("formed_in", F.col("formed_in").cast("double"))
    return feature_arrays(scores, ["score", "formed_in"], keep=["id", "status"])


def _eligible(spark: SparkSession, data_dir: str, label: str, features: list[str]) -> DataFrame:
    scores = band_scores(spark, data_dir).withColumn("formed_in", F.col("formed_in").cast("double"))
    return complete_rows(scores, [label, *features]).withColumn("in_train", in_train(F.col("id")))


def _fit_status_model(rows: DataFrame) -> PipelineModel:
    return fit_forest(rows.where("in_train"), "status", ["score", "formed_in"], prediction_col="predicted_status")


def band_status_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, status, predicted_status) for held-out bands, from a 10-tree random forest
    trained on score and formation year."""
    rows = _eligible(spark, data_dir, "status", ["score", "formed_in"])
    model = _fit_status_model(rows)
    return predict(model, rows.where(~F.col("in_train")), ["id", "status"], "predicted_status")


def band_genre_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, genre, predicted_genre) for held-out bands; features are score, formation
    year and status as a category."""
    rows = _eligible(spark, data_dir, "genre", ["score", "formed_in", "status"])
    model = fit_forest(
        rows.where("in_train"), "genre", ["score", "formed_in"], categorical=["status"],
        prediction_col="predicted_genre",
    )
    return predict(model, rows.where(~F.col("in_train")), ["id", "genre"], "predicted_genre")


def band_status_forest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row judging the band-status forest on held-out bands: held_out rows, accuracy,
    weighted F1, and the accuracy of always predicting the most common training status."""
    rows = _eligible(spark, data_dir, "status", ["score", "formed_in"])
    model = _fit_status_model(rows)
    scored = model.transform(rows.where(~F.col("in_train")))
    return evaluate_predictions(scored, rows.where("in_train"), "status", "_label", "_prediction")


def band_status_model_reuse(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit the band-status forest, save it, load it back and score every eligible band."""
    rows = _eligible(spark, data_dir, "status", ["score", "formed_in"])
    model = _fit_status_model(rows)
    folder = folder or fresh_folder(spark, "band-status-model")
    model.write().save(folder)
    loaded = PipelineModel.load(folder)
    return predict(loaded, rows, ["id", "status"], "predicted_status")


def review_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """(genre, reviews, q25, q50, q75) of joined review scores per band genre.

    Reviews are de-duplicated by id and stripped of NULL and NaN scores before their one
    join (to albums that carry their band's genre). Quartiles come from Spark's mergeable
    quantile sketch (relative rank error 1/`accuracy`), so a genre holding most reviews
    is summarised per task, not gathered.
    """
    reviews = unique_reviews(load(spark, data_dir, "band_reviews"))
    scored = reviews.where(F.col("score").isNotNull() & ~F.isnan("score")).select(
        F.col("album").alias("album_id"), F.col("score").cast("double").alias("score")
    )
    genres = _albums_with_bands(spark, data_dir).select("album_id", "genre")
    joined = join_splitting_hot_keys(scored, genres, "album_id")
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    per_genre = joined.groupBy("genre").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    return per_genre.select(
        "genre", "reviews", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def review_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, rows, distinct_values) for every review column, from HyperLogLog++ sketches."""
    return approx_distinct_counts(load(spark, data_dir, "band_reviews"))


# The year that 'present' stands for in the bands' active years.
PRESENT = 2020


def active_spans(column: str, present: int = PRESENT) -> Column:
    """The spans of years of a text such as '1991, 1993-1995, 2001-present': (first, last, still).

    A span of any other form, or one that ends before it begins, is left out. NULL has none.
    """
    form = r"(?i)\A\s*([0-9]{4})(?:-([0-9]{4}|present))?\s*\z"

    def span(text: Column) -> Column:
        first, last = F.regexp_extract(text, form, 1), F.regexp_extract(text, form, 2)
        start, still = first.try_cast("int"), F.lower(last) == "present"
        end = F.when(last == "", start).when(still, present).otherwise(last.try_cast("int"))
        return F.struct(start.alias("first"), end.alias("last"), still.alias("still"))

    return F.filter(F.transform(F.split(F.coalesce(column, F.lit("")), ","), span), lambda s: s["first"] <= s["last"])


def band_activity_by_year(spark: SparkSession, data_dir: str, present: int = PRESENT) -> DataFrame:
    """(year, active_bands, formed_bands, albums) for each year in which any of them is above 0.

    A band is active in the years its spans cover: '1991', '1991-1993' or '1991-present',
    separated by commas. A span of any other form, or one that ends first, covers none.
    """
    bands, albums = load(spark, data_dir, "bands"), load(spark, data_dir, "albums")
    covered = F.flatten(F.transform(active_spans("active", present), lambda s: F.sequence(s["first"], s["last"])))
    active = bands.select(F.explode(F.array_distinct(covered)).alias("year"))
    parts = {"active_bands": active, "formed_bands": bands.select(F.col("formed_in").alias("year")), "albums": albums.select("year")}
    events = reduce(DataFrame.unionByName, [df.select("year", F.lit(name).alias("what")) for name, df in parts.items()])
    return events.where(F.col("year").isNotNull()).groupBy("year").agg(
        *[F.count_if(F.col("what") == name).alias(name) for name in parts])


BAND_ACTIVITY_BY_YEAR_SQL = r"""
WITH spans AS (SELECT id, TRIM(UNNEST(STRING_SPLIT(active, ',')), E' \t\n\r') AS span FROM bands),
bounds AS (SELECT id, CAST(span[1:4] AS INT) AS first,
                  CASE WHEN LENGTH(span) = 4 THEN CAST(span[1:4] AS INT)
                       WHEN LOWER(span[6:]) = 'present' THEN 2020 ELSE CAST(span[6:] AS INT) END AS last
           FROM spans WHERE REGEXP_FULL_MATCH(span, '(?i)[0-9]{4}(-([0-9]{4}|present))?')),
a AS (SELECT year, COUNT(DISTINCT id) AS n FROM (SELECT id, UNNEST(RANGE(first, last + 1)) AS year FROM bounds) GROUP BY year),
f AS (SELECT formed_in AS year, COUNT(*) AS n FROM bands WHERE formed_in IS NOT NULL GROUP BY 1),
r AS (SELECT year, COUNT(*) AS n FROM albums WHERE year IS NOT NULL GROUP BY 1)
SELECT y.year, COALESCE(a.n, 0) AS active_bands, COALESCE(f.n, 0) AS formed_bands, COALESCE(r.n, 0) AS albums
FROM (SELECT year FROM a UNION SELECT year FROM f UNION SELECT year FROM r) y
LEFT JOIN a ON a.year = y.year LEFT JOIN f ON f.year = y.year LEFT JOIN r ON r.year = y.year
"""


def band_csv_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the reviews as UTF-8 CSV with a header and read them back with the declared schema.

    Fields are quoted where needed and quotes doubled, and records may span lines, so
    commas, quotes, line breaks and non-ASCII text inside texts survive the round trip.
    """
    reviews = load(spark, data_dir, "band_reviews")
    folder = folder or fresh_folder(spark, "band-reviews-csv")
    write_delimited(reviews, folder, HEADER_CSV)
    return read_delimited(spark, folder, BAND_REVIEWS, HEADER_CSV)


# DuckDB statements over the same tables, used as independent checks of the jobs above.
# Sample standard deviation of whole numbers from exact sums: one rounding before sqrt.
_STDDEV_WHOLE = (
    "CASE WHEN COUNT({c}) > 1 THEN sqrt(CAST(COUNT({c}) * SUM(CAST({c} AS HUGEINT) * {c}) - SUM({c}) * SUM({c}) AS DOUBLE)"
    " / CAST(COUNT({c}) * (COUNT({c}) - 1) AS DOUBLE)) END"
)


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for c, kind in columns:
        if kind == "float":
            value = f"CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END"
            nan = f"CAST(COUNT(*) FILTER (WHERE isnan({c})) AS BIGINT)"
        elif kind == "num":
            value, nan = f"CAST({c} AS DOUBLE)", "CAST(NULL AS BIGINT)"
        else:
            value, nan = "CAST(NULL AS DOUBLE)", "CAST(NULL AS BIGINT)"
        spread = _STDDEV_WHOLE.format(c=c) if kind == "num" else f"STDDEV_SAMP({value})"
        parts.append(
            f"""SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows,
       COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS null_count, {nan} AS nan_count,
       COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_count,
       AVG({value}) AS mean, {spread} AS stddev, MIN({value}) AS min, MAX({value}) AS max
FROM {table}"""
        )
    return "\nUNION ALL\n".join(parts)


BAND_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("bands", [("id", "num"), ("name", "text"), ("country", "text"), ("status", "text"),
                               ("formed_in", "num"), ("genre", "text")]),
        _profile_sql("albums", [("id", "num"), ("band", "num"), ("title", "text"), ("year", "num")]),
        _profile_sql("band_reviews", [("id", "num"), ("album", "num"), ("title", "text"), ("score", "float")]),
    ]
)

BAND_STATUS_COUNTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, status ASC NULLS LAST) AS INTEGER) AS rank,
       status, COUNT(*) AS count
FROM bands GROUP BY status
"""

BAND_FORMED_STATUS_CROSSTAB_SQL = """
WITH y AS (SELECT DISTINCT formed_in FROM bands), s AS (SELECT DISTINCT status FROM bands),
c AS (SELECT formed_in, status, COUNT(*) AS n FROM bands GROUP BY ALL)
SELECT y.formed_in, s.status, COALESCE(c.n, 0) AS count
FROM y CROSS JOIN s
LEFT JOIN c ON c.formed_in IS NOT DISTINCT FROM y.formed_in AND c.status IS NOT DISTINCT FROM s.status
"""

ALBUM_REVIEW_JOIN_SQL = """
SELECT a.id AS album_id, a.band, a.title AS album_title, a.year,
       r.id AS review_id, r.title AS review_title, r.score
FROM albums a JOIN band_reviews r ON a.id = r.album
"""

BAND_REVIEW_JOIN_SQL = """
SELECT b.id AS band_id, b.name, b.country, b.status, b.formed_in, b.genre,
       a.title AS album_title, a.year, r.id AS review_id, r.score
FROM albums a JOIN band_reviews r ON a.id = r.album JOIN bands b ON a.band = b.id
"""

_HUNDREDTHS = "CASE WHEN NOT isnan(score) THEN CAST(round(CAST(score AS DOUBLE) * 100) AS BIGINT) END"
_MEAN = "CASE WHEN COUNT(h) > 0 THEN CAST((2 * SUM(h) + COUNT(h)) // (2 * COUNT(h)) AS DOUBLE) / 100 END"

_REVIEWS_JOINED = f"""
WITH r AS (SELECT DISTINCT id, album, score FROM band_reviews),
j AS (SELECT b.*, r.id AS review_id, {_HUNDREDTHS} AS h
      FROM r JOIN albums a ON a.id = r.album JOIN bands b ON b.id = a.band)
"""

BAND_SCORES_SQL = f"""{_REVIEWS_JOINED}
SELECT id, name, country, status, formed_in, genre, {_MEAN} AS score
FROM j GROUP BY id, name, country, status, formed_in, genre
"""

BAND_SCORES_LITERAL_SQL = """
WITH j AS (SELECT DISTINCT b.id, b.name, b.country, b.status, b.formed_in, b.genre, r.score
           FROM albums a JOIN band_reviews r ON a.id = r.album JOIN bands b ON a.band = b.id)
SELECT id, name, country, status, formed_in, genre, round(CAST(score AS DOUBLE), 2) AS score FROM j
"""

ALBUM_SCORES_SQL = f"""
WITH r AS (SELECT DISTINCT id, album, score FROM band_reviews),
j AS (SELECT a.id AS album_id, a.band, a.title, a.year, r.id AS review_id, {_HUNDREDTHS} AS h
      FROM r JOIN albums a ON a.id = r.album)
SELECT album_id, band, title, year, COUNT(*) AS reviews, {_MEAN} AS score
FROM j GROUP BY album_id, band, title, year
"""

COUNTRY_SCORES_SQL = f"""{_REVIEWS_JOINED}
SELECT country, COUNT(DISTINCT id) AS bands, COUNT(DISTINCT review_id) AS reviews, {_MEAN} AS score
FROM j GROUP BY country
"""

ALBUM_MOST_REVIEWED_SQL = """
WITH c AS (SELECT album, COUNT(DISTINCT id) AS reviews FROM band_reviews GROUP BY album),
t AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY reviews DESC, album) AS INTEGER) AS rank, album, reviews
      FROM c ORDER BY rank LIMIT 10)
SELECT t.rank, t.album AS album_id, a.title, t.reviews FROM t LEFT JOIN albums a ON a.id = t.album
"""


def _short(c: str) -> str:
    return f"CASE WHEN length({c}) > 20 THEN substr({c}, 1, 17) || '...' ELSE {c} END AS {c}"


BAND_PREVIEW_SQL = f"""
SELECT id, {_short('name')}, {_short('country')}, {_short('status')}, formed_in,
       {_short('genre')}, {_short('theme')}, {_short('active')}
FROM bands ORDER BY id LIMIT 10
"""

BAND_TRAIN_TEST_SPLIT_SQL = """
SELECT id, (('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 80 AS in_train FROM bands
"""

BAND_STATUS_INDEX_SQL = """
SELECT status, COUNT(*) AS count,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, status) - 1 AS DOUBLE) AS status_index
FROM bands WHERE status IS NOT NULL GROUP BY status
"""

BAND_FEATURES_SQL = f"""
WITH s AS ({BAND_SCORES_SQL})
SELECT id, status, [score, CAST(formed_in AS DOUBLE)] AS features FROM s
WHERE score IS NOT NULL AND NOT isnan(score) AND formed_in IS NOT NULL
"""

BAND_CSV_LOAD_SQL = "SELECT id, album, title, score, content FROM band_reviews"
