import pytest

from tessera.plans import titles
from tests.oracle import assert_matches

CASES = [
    (titles.title_tsv_load, titles.TITLE_TSV_LOAD_SQL),
    (titles.title_tsv_quarantine, titles.TITLE_TSV_QUARANTINE_SQL),
    (titles.title_word_counts, titles.TITLE_WORD_COUNTS_SQL),
    (titles.title_top_words, titles.TITLE_TOP_WORDS_SQL),
    (titles.title_top_words_literal, titles.TITLE_TOP_WORDS_LITERAL_SQL),
    (titles.title_longest, titles.TITLE_LONGEST_SQL),
    (titles.title_words_report, titles.TITLE_WORDS_REPORT_SQL),
    (titles.movie_title_clean, titles.MOVIE_TITLE_CLEAN_SQL),
    (titles.movie_longest_title, titles.MOVIE_LONGEST_TITLE_SQL),
    (titles.movie_top_words, titles.MOVIE_TOP_WORDS_SQL),
    (titles.review_top_words, titles.REVIEW_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parsed_quarantined_and_empty_lines_partition_the_file(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    parsed = {r[0] for r in titles.title_tsv_load(spark, data_dir).select("line_id").collect()}
    quarantined = {r[0] for r in titles.title_tsv_quarantine(spark, data_dir, str(tmp_path / "q")).select("line_id").collect()}
    lines = spark.read.parquet(f"{data_dir}/title_lines.parquet")
    empty = {r[0] for r in lines.where("line = ''").select("line_id").collect()}
    everything = {r[0] for r in lines.select("line_id").collect()}
    assert not (parsed & quarantined) and not (parsed & empty) and not (quarantined & empty)
    assert parsed | quarantined | empty == everything


def test_words_report_is_written_in_rank_order(spark, sf001, tmp_path):
    import glob

    target = str(tmp_path / "report")
    rows = titles.title_words_report(spark, sf001, target).orderBy("rank").collect()
    written = []
    for part in sorted(glob.glob(f"{target}/part-*")):
        written += open(part, encoding="utf-8").read().splitlines()
    assert written == [r["line"] for r in rows]
    assert len(written) == 10 and all(line.startswith("[") and "] ==> " in line for line in written)
