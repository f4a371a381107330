import pytest

from tessera.plans import bands
from tests.oracle import assert_matches

CASES = [
    (bands.band_activity_by_year, bands.BAND_ACTIVITY_BY_YEAR_SQL),
    (bands.band_table_profile, bands.BAND_TABLE_PROFILE_SQL),
    (bands.band_status_counts, bands.BAND_STATUS_COUNTS_SQL),
    (bands.band_formed_status_crosstab, bands.BAND_FORMED_STATUS_CROSSTAB_SQL),
    (bands.album_review_join, bands.ALBUM_REVIEW_JOIN_SQL),
    (bands.band_review_join, bands.BAND_REVIEW_JOIN_SQL),
    (bands.band_scores, bands.BAND_SCORES_SQL),
    (bands.band_scores_literal, bands.BAND_SCORES_LITERAL_SQL),
    (bands.album_scores, bands.ALBUM_SCORES_SQL),
    (bands.country_scores, bands.COUNTRY_SCORES_SQL),
    (bands.album_most_reviewed, bands.ALBUM_MOST_REVIEWED_SQL),
    (bands.band_preview, bands.BAND_PREVIEW_SQL),
    (bands.band_train_test_split, bands.BAND_TRAIN_TEST_SPLIT_SQL),
    (bands.band_status_index, bands.BAND_STATUS_INDEX_SQL),
    (bands.band_features, bands.BAND_FEATURES_SQL),
    (bands.band_csv_load, bands.BAND_CSV_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_csv_round_trip_counts_do_not_depend_on_columns(spark, odd, tmp_path):
    df = bands.band_csv_load(spark, odd, folder=str(tmp_path / "reviews"))
    full = df.count()
    assert df.select("id").count() == full == df.select("content").count() == df.select("score", "title").count()
