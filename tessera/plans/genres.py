"""What sets the genres of bands apart: the words of their reviews and how long bands last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_title
from tessera.operators.scores import unique_reviews
from tessera.operators.words import telling_words, tokens_with
from tessera.plans.bands import PRESENT, active_spans
from tessera.plans.titles import _clean_sql
from tessera.session import land
from tessera.sources.tables import load


def genre_review_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(genre, rank, word, occurrences, score): the words that set a genre's reviews apart.

    Words are counted per album before the counts meet the albums' bands, so no review text
    is joined. Reviews of bands without a genre are left out everywhere.
    """
    reviews = unique_reviews(load(spark, data_dir, "band_reviews"), columns=("album", "content"))
    counts = tokens_with(reviews.withColumn("text", clean_title(F.col("content"))), "text", ["album"]).groupBy("album", "word").agg(F.count("*").alias("n"))
    bands = load(spark, data_dir, "bands").where("genre is not null").select(F.col("id").alias("band"), "genre")
    albums = load(spark, data_dir, "albums").select(F.col("id").alias("album"), "band").join(bands, "band").select("album", "genre")
    by_genre = counts.join(albums, "album").groupBy("genre", "word").agg(F.sum("n").alias("occurrences"))
    return telling_words(land(by_genre, "genre-words"), "genre", k)


GENRE_REVIEW_WORDS_SQL = f"""
WITH d AS (SELECT DISTINCT id, album, content FROM band_reviews),
c AS (SELECT b.genre, {_clean_sql('d.content')} AS t FROM d JOIN albums a ON a.id = d.album JOIN bands b ON b.id = a.band WHERE b.genre IS NOT NULL),
w AS (SELECT genre, UNNEST(STRING_SPLIT(t, ' ')) AS word FROM c WHERE t IS NOT NULL),
n AS (SELECT genre, word, COUNT(*) AS a FROM w WHERE word NOT IN ('', ' ', 'the', 'and') GROUP BY 1, 2),
p AS (SELECT genre, word, CAST(a AS DOUBLE) AS a, SUM(a) OVER (PARTITION BY word) - a AS b, SUM(a) OVER (PARTITION BY genre) - a AS c, SUM(a) OVER () AS t FROM n),
q AS (SELECT genre, word, a, CAST(b AS DOUBLE) AS b, CAST(c AS DOUBLE) AS c, CAST(t - a - b - c AS DOUBLE) AS d, CAST(t AS DOUBLE) AS t FROM p),
s AS (SELECT genre, word, CAST(a AS BIGINT) AS occurrences,
             2 * (a * LN(a * t / ((a + b) * (a + c))) + CASE WHEN b > 0 THEN b * LN(b * t / ((a + b) * (b + d))) ELSE 0 END
                + CASE WHEN c > 0 THEN c * LN(c * t / ((c + d) * (a + c))) ELSE 0 END + CASE WHEN d > 0 THEN d * LN(d * t / ((c + d) * (b + d))) ELSE 0 END) AS score
      FROM q WHERE b + d > 0 AND a * (b + d) > b * (a + c))
SELECT genre, CAST(ROW_NUMBER() OVER o AS INTEGER) AS rank, word, occurrences, score
FROM s WINDOW o AS (PARTITION BY genre ORDER BY ROUND(score, 6) DESC, word) QUALIFY rank <= 20
"""


def band_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """(genre, years, at_risk, ended, still_active, surviving_share): how long bands last.

    A band's length runs from its first active year to its last. Bands still active count as
    at risk up to their present length and never as ended (the Kaplan-Meier estimate).
    """
    spans = load(spark, data_dir, "bands").select("genre", active_spans("active").alias("s")).where(F.size("s") > 0)
    bands = spans.select("genre", (F.array_max("s.last") - F.array_min("s.first") + 1).alias("years"), F.exists("s", lambda s: s["still"]).alias("still"))
    counts = bands.groupBy("genre", "years").agg(F.count_if(~F.col("still")).alias("ended"), F.count_if("still").alias("still_active"))
    # From here on there is one row per genre and length.
    longest_first = Window.partitionBy("genre").orderBy(F.col("years").desc())
    counts = counts.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_active")).over(longest_first))
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("genre").orderBy("years"))
    return counts.select("genre", "years", "at_risk", "ended", "still_active", share.alias("surviving_share"))


BAND_SURVIVAL_SQL = rf"""
WITH s AS (SELECT id, genre, TRIM(UNNEST(STRING_SPLIT(active, ',')), E' \t\n\r') AS span FROM bands),
b AS (SELECT id, genre, CAST(span[1:4] AS INT) AS first, LENGTH(span) > 4 AND LOWER(span[6:]) = 'present' AS still,
             CASE WHEN LENGTH(span) = 4 THEN CAST(span[1:4] AS INT) WHEN LOWER(span[6:]) = 'present' THEN {PRESENT} ELSE CAST(span[6:] AS INT) END AS last
      FROM s WHERE REGEXP_FULL_MATCH(span, '(?i)[0-9]{{4}}(-([0-9]{{4}}|present))?')),
l AS (SELECT id, genre, MAX(last) - MIN(first) + 1 AS years, BOOL_OR(still) AS still FROM b WHERE first <= last GROUP BY 1, 2),
c AS (SELECT genre, years, COUNT(*) FILTER (NOT still) AS ended, COUNT(*) FILTER (still) AS still_active FROM l GROUP BY 1, 2),
r AS (SELECT *, CAST(SUM(ended + still_active) OVER (PARTITION BY genre ORDER BY years DESC) AS BIGINT) AS at_risk FROM c)
SELECT r.genre, r.years, r.at_risk, r.ended, r.still_active,
       (SELECT PRODUCT(1 - x.ended / x.at_risk) FROM r x WHERE x.genre IS NOT DISTINCT FROM r.genre AND x.years <= r.years) AS surviving_share
FROM r
"""
