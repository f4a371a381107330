import pytest

from tessera.operators.words import telling_words
from tessera.plans import bands, genres
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (genres.genre_review_words, genres.GENRE_REVIEW_WORDS_SQL),
    (genres.band_survival, genres.BAND_SURVIVAL_SQL),
    (bands.band_activity_by_year, bands.BAND_ACTIVITY_BY_YEAR_SQL),
], ids=["words", "survival", "activity"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_planted_words_come_first(spark):
    rows = [(g, w, 50) for g in "xyz" for w in ("a", "b", "c")] + [("x", "planted", 9), ("y", "planted", 1), ("z", "other", 30)]
    found = telling_words(spark.createDataFrame(rows, "genre string, word string, occurrences long"), "genre").where("rank = 1")
    assert {r["genre"]: r["word"] for r in found.collect()} == {"x": "planted", "y": "a", "z": "other"}
    alone = spark.createDataFrame(rows[:3], "genre string, word string, occurrences long")
    assert telling_words(alone, "genre").isEmpty()


def test_survival_of_three_bands(spark, tmp_path):
    rows = [(1, "2001-2002"), (2, "2018-Present"), (3, "1990, 1993-1994"), (4, "N/A"), (5, None), (6, "1999-1998")]
    table = spark.createDataFrame(rows, "id long, active string").selectExpr(
        "id", "'n' AS name", "'c' AS country", "'s' AS status", "1 AS formed_in", "cast(null as string) AS genre", "'t' AS theme", "active")
    table.write.parquet(str(tmp_path / "bands.parquet"))
    got = genres.band_survival(spark, str(tmp_path)).orderBy("years").collect()
    assert [(r["years"], r["at_risk"], r["ended"], r["still_active"], round(r["surviving_share"], 4)) for r in got] == [
        (2, 3, 1, 0, 0.6667), (3, 2, 0, 1, 0.6667), (5, 1, 1, 0, 0)]
