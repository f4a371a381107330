from tessera.__main__ import main


def test_cli_runs_a_job_and_writes_it(spark, sf001, tmp_path):
    out = str(tmp_path / "scores")
    assert main(["incident_share", sf001, out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["period_a", "period_a_pct", "period_b", "period_b_pct", "total"]
    assert back.count() == 1


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "band_scores" in listed and "title_top_words" in listed


def test_cli_writes_csv_with_a_header(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["title_top_words", sf001, out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["rank", "word", "count"]
    assert back.count() <= 10
