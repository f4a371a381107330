"""Title analytics over the exported title file and the movies table.

The title file has one line per movie, ``id<TAB>title<TAB>yyyy-MM-dd``, with no header
and no quoting. It is parsed by position with its declared columns; malformed lines
are dropped from the analytics and can be set aside in a quarantine folder. Titles are
cleaned (parenthesised years and numbers removed, lower-cased, ends stripped) before
their words are counted or their lengths compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_title, keep_token
from tessera.operators.periods import distinct_entities
from tessera.operators.words import (
    fused_tokens,
    longest,
    report_lines,
    top_words,
    word_counts,
)
from tessera.session import fresh_folder
from tessera.sources.delimited import malformed_lines, parse_lines, write_lines
from tessera.sources.tables import TITLE_FILE, load


def parsed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, id, title, release_date) for every well-formed line of the title file."""
    lines = load(spark, data_dir, "title_lines")
    return parse_lines(lines, "line", TITLE_FILE, keep=("line_id",))


def title_tsv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the title file; malformed and empty lines are dropped."""
    return parsed_titles(spark, data_dir)


def title_tsv_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the malformed lines (line_id, line) to a quarantine folder and read them back."""
    lines = load(spark, data_dir, "title_lines")
    bad = malformed_lines(lines, "line", TITLE_FILE, keep=("line_id",))
    target = target or fresh_folder(spark, "title-quarantine")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_titles(spark, data_dir).select("line_id", clean_title(F.col("title")).alias("t"))


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count) over all cleaned titles of the well-formed lines, repeats included."""
    return word_counts(_clean_titles(spark, data_dir), "t")


def title_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(rank, word, count) of the k most frequent title words."""
    return top_words(title_word_counts(spark, data_dir), k)


def title_top_words_literal(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top words when cleaned titles are concatenated in file order without a separator.

    A title's last word fuses with the next title's first word ('red sky' then
    'red sea' gives 'red', 'skyred', 'sea'). Kept for comparison with the per-title
    count, which never fuses words of different titles.
    """
    words = fused_tokens(_clean_titles(spark, data_dir), "line_id", "t")
    counts = words.where(keep_token(F.col("word"))).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_words(counts, k)


def title_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, length) of the longest cleaned title in the title file."""
    return longest(_clean_titles(spark, data_dir), "t").select(F.col("t").alias("title"), "length")


def title_words_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write '[word] ==> count' lines of the top ten words, in rank order, as a text folder.

    Returns the (rank, line) rows that were written.
    """
    lines = report_lines(title_top_words(spark, data_dir))
    target = target or fresh_folder(spark, "title-words-report")
    write_lines(lines, "rank", "line", target)
    return lines


def _clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = load(spark, data_dir, "movies")
    return movies.select("id", clean_title(F.col("title")).alias("t"))


def movie_title_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title_clean, length) for every movie; a NULL title gives NULLs."""
    return _clean_movies(spark, data_dir).select(
        "id", F.col("t").alias("title_clean"), F.length("t").alias("length")
    )


def movie_longest_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, title, length) of the movie with the longest cleaned title."""
    best = longest(_clean_movies(spark, data_dir), "t", tie_break=[F.col("id").asc()])
    return best.select("id", F.col("t").alias("title"), "length")


def movie_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(rank, word, count) of the k most frequent words in cleaned movie titles."""
    return top_words(word_counts(_clean_movies(spark, data_dir), "t"), k)


def review_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(rank, word, count) of the k most frequent words of review texts, cleaned like titles.

    A review id that occurs more than once counts once.
    """
    reviews = distinct_entities(load(spark, data_dir, "band_reviews"), "id", ["content"])
    cleaned = reviews.select(clean_title(F.col("content")).alias("t"))
    return top_words(word_counts(cleaned, "t"), k)


# DuckDB statements over the same tables, used as independent checks of the jobs above.
# DuckDB lower-cases 'İ' to one code point, so it is first mapped to 'i' plus U+0307.

def _clean_sql(c: str) -> str:
    lowered = f"lower(replace(regexp_replace({c}, '\\([0-9{{4}})]*\\)', '', 'g'), 'İ', 'i' || chr(775)))"
    return f"regexp_replace({lowered}, '^\\s+|\\s+$', '', 'g')"


PARSED_TITLES_SQL = """
WITH f AS (SELECT line_id, line, string_split(line, chr(9)) AS p FROM title_lines)
SELECT line_id,
       CAST(p[1] AS BIGINT) AS id,
       CASE WHEN p[2] <> '' THEN p[2] END AS title,
       CASE WHEN p[3] <> '' THEN CAST(p[3] AS DATE) END AS release_date
FROM f
WHERE line <> '' AND len(p) = 3
  AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
  AND (p[3] = '' OR (regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND TRY_CAST(p[3] AS DATE) IS NOT NULL))
"""

TITLE_TSV_LOAD_SQL = PARSED_TITLES_SQL

TITLE_TSV_QUARANTINE_SQL = f"""
SELECT line_id, line FROM title_lines
WHERE line <> '' AND line_id NOT IN (SELECT line_id FROM ({PARSED_TITLES_SQL}))
"""

TITLE_WORD_COUNTS_SQL = f"""
WITH c AS (SELECT {_clean_sql('title')} AS t FROM ({PARSED_TITLES_SQL})),
w AS (SELECT unnest(string_split(t, ' ')) AS word FROM c WHERE t IS NOT NULL)
SELECT word, COUNT(*) AS count FROM w WHERE word NOT IN ('', ' ', 'the', 'and') GROUP BY word
"""


def _top_sql(counts_sql: str, k: int) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({counts_sql}) ORDER BY rank LIMIT {k}
"""


TITLE_TOP_WORDS_SQL = _top_sql(TITLE_WORD_COUNTS_SQL, 10)

TITLE_TOP_WORDS_LITERAL_SQL = _top_sql(
    f"""
WITH c AS (SELECT line_id, {_clean_sql('title')} AS t FROM ({PARSED_TITLES_SQL})),
s AS (SELECT string_agg(t, '' ORDER BY line_id) AS whole FROM c WHERE t IS NOT NULL),
w AS (SELECT unnest(string_split(whole, ' ')) AS word FROM s)
SELECT word, COUNT(*) AS count FROM w WHERE word NOT IN ('', ' ', 'the', 'and') GROUP BY word
""",
    10,
)

TITLE_LONGEST_SQL = f"""
WITH c AS (SELECT {_clean_sql('title')} AS t FROM ({PARSED_TITLES_SQL}))
SELECT t AS title, CAST(length(t) AS INTEGER) AS length FROM c WHERE t IS NOT NULL
ORDER BY length(t) DESC, t LIMIT 1
"""

TITLE_WORDS_REPORT_SQL = f"""
SELECT rank, '[' || word || '] ==> ' || CAST(count AS VARCHAR) AS line FROM ({TITLE_TOP_WORDS_SQL})
"""

MOVIE_TITLE_CLEAN_SQL = f"""
WITH c AS (SELECT id, {_clean_sql('title')} AS t FROM movies)
SELECT id, t AS title_clean, CAST(length(t) AS INTEGER) AS length FROM c
"""

MOVIE_LONGEST_TITLE_SQL = f"""
WITH c AS (SELECT id, {_clean_sql('title')} AS t FROM movies)
SELECT id, t AS title, CAST(length(t) AS INTEGER) AS length FROM c WHERE t IS NOT NULL
ORDER BY length(t) DESC, t, id LIMIT 1
"""

MOVIE_TOP_WORDS_SQL = _top_sql(
    f"""
WITH c AS (SELECT {_clean_sql('title')} AS t FROM movies),
w AS (SELECT unnest(string_split(t, ' ')) AS word FROM c WHERE t IS NOT NULL)
SELECT word, COUNT(*) AS count FROM w WHERE word NOT IN ('', ' ', 'the', 'and') GROUP BY word
""",
    10,
)

REVIEW_TOP_WORDS_SQL = _top_sql(
    f"""
WITH d AS (SELECT DISTINCT id, content FROM band_reviews),
c AS (SELECT {_clean_sql('content')} AS t FROM d),
w AS (SELECT unnest(string_split(t, ' ')) AS word FROM c WHERE t IS NOT NULL)
SELECT word, COUNT(*) AS count FROM w WHERE word NOT IN ('', ' ', 'the', 'and') GROUP BY word
""",
    20,
)
