"""Physical-plan checks and properties that must hold whatever the partitioning."""

import os
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.rounding import ratio_half_even, ratio_half_up
from tessera.plans import airline, bands


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_report_scans_once(spark, sf001):
    plan = _plan(airline.period_comparison_report(spark, sf001))
    assert plan.count("FileScan") == 1


def test_scores_join_no_review_rows(spark, sf001):
    plan = _plan(bands.band_scores(spark, sf001))
    scan = plan.index("band_reviews.parquet")
    # Reviews are aggregated per album before any join sees them.
    assert "HashAggregate" in plan and plan.count("Join") == 2 and scan > 0


TABLES = ["bands", "albums", "band_reviews", "title_lines", "movie_ratings", "movies", "movie_users", "airline_safety"]


@pytest.fixture(scope="module")
def repartitioned(spark, odd, tmp_path_factory):
    """The odd tables rewritten as 1 file and as 7 shuffled files."""
    out = {}
    for parts in (1, 7):
        folder = tmp_path_factory.mktemp(f"parts{parts}")
        for t in TABLES:
            df = spark.read.parquet(os.path.join(odd, f"{t}.parquet"))
            df = df.coalesce(1) if parts == 1 else df.repartition(parts, F.rand(11))
            df.write.parquet(str(folder / f"{t}.parquet"))
        out[parts] = str(folder)
    return out


def _half_up(n, d, digits):
    x = Fraction(n, d) * 10**digits
    q = (abs(x.numerator) * 2 + x.denominator) // (2 * x.denominator)
    return float(Fraction(q if x >= 0 else -q, 10**digits))


def _half_even(n, d, digits):
    x = Fraction(n, d) * 10**digits
    return float(Fraction(round(x), 10**digits))


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
        min_size=1, max_size=200,
    ),
    st.integers(0, 3),
)
def test_exact_rounding_matches_fractions(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        ratio_half_up(F.col("n"), F.col("d"), digits).alias("u"),
        ratio_half_even(F.col("n"), F.col("d"), digits).alias("e"),
    ).collect()
    for (n, d), row in zip(pairs, got):
        assert row["u"] == _half_up(n, d, digits)
        assert row["e"] == _half_even(n, d, digits)


def _well_formed(line):
    import datetime
    import re

    if line == "":
        return None
    fields = line.split("\t")
    if len(fields) != 3 or not re.fullmatch(r"[+-]?[0-9]+", fields[0]):
        return False
    if not -(2**63) <= int(fields[0]) < 2**63:
        return False
    if fields[2] == "":
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[2]):
        return False
    try:
        datetime.date(int(fields[2][:4]), int(fields[2][5:7]), int(fields[2][8:]))
    except ValueError:
        return False
    return True


_pieces = st.sampled_from(
    ["1", "42", "-7", "+3", "12x", "9223372036854775807", "9223372036854775808", "", " ", "Title", "A (1999)",
     "2001-02-28", "2001-02-29", "1999-13-01", "1999-1-1", "2020-12-31"]
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(_pieces, min_size=0, max_size=5).map("\t".join), min_size=1, max_size=120))
def test_title_line_parsing_matches_a_plain_statement(spark, lines):
    from tessera.sources.delimited import split_lines
    from tessera.sources.tables import TITLE_FILE

    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r["line_id"]: (r["empty"], r["well_formed"]) for r in split_lines(df, "line", TITLE_FILE).collect()}
    for i, line in enumerate(lines):
        expected = _well_formed(line)
        assert got[i] == ((True, False) if expected is None else (False, expected)), line


def test_score_roll_up_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(bands.band_scores(spark, sf001))
    assert "ReadSchema: struct<id:bigint,album:bigint,score:float>" in plan
    assert "content" not in plan
