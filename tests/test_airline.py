import pytest

from tessera.plans import airline
from tests.oracle import assert_matches

CASES = [
    (airline.record_correlation, airline.RECORD_CORRELATION_SQL),
    (airline.incident_totals, airline.INCIDENT_TOTALS_SQL),
    (airline.accident_totals, airline.ACCIDENT_TOTALS_SQL),
    (airline.fatality_totals, airline.FATALITY_TOTALS_SQL),
    (airline.incident_share, airline.INCIDENT_SHARE_SQL),
    (airline.accident_share, airline.ACCIDENT_SHARE_SQL),
    (airline.fatality_share, airline.FATALITY_SHARE_SQL),
    (airline.period_comparison_report, airline.PERIOD_REPORT_SQL),
    (airline.period_means_whole, airline.PERIOD_MEANS_WHOLE_SQL),
    (airline.period_means, airline.PERIOD_MEANS_SQL),
    (airline.top_fatalities, airline.TOP_FATALITIES_SQL),
    (airline.top_exposure, airline.TOP_EXPOSURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_register_round_trip(spark, request, folder, tmp_path):
    import os

    data_dir = request.getfixturevalue(folder)
    landing = str(tmp_path / "carriers")
    back = airline.csv_register(spark, data_dir, folder=landing, database="aviation_test", table="carriers")
    assert_matches(back, data_dir, airline.CSV_REGISTER_SQL)
    raw = b"".join(open(os.path.join(landing, f), "rb").read() for f in os.listdir(landing) if f.startswith("part-"))
    assert b"\n" not in raw and b'"' not in raw
    spark.sql("DROP TABLE aviation_test.carriers")
    assert any(f.startswith("part-") for f in os.listdir(landing))
