"""Edge cases on small invented rows."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.rounding import ratio_half_even, ratio_half_up
from tessera.functions.text import clean_title
from tessera.operators.classify import feature_arrays, fit_forest, in_train, predict
from tessera.operators.periods import column_means, period_shares
from tessera.operators.profile import crosstab_long, table_profile, value_counts
from tessera.operators.scores import entity_scores, entity_scores_per_value
from tessera.operators.words import fused_tokens, longest, word_counts
from tessera.plans import airline
from tessera.sources.delimited import CR_RECORDS, HEADER_CSV, IMPORT_CSV, IMPORT_TEXT_CSV, parse_lines, read_delimited, write_delimited
from tessera.sources.tables import AIRLINE_SAFETY, MOVIE_RATINGS, TITLE_FILE


def test_tab_separated_lines_keep_only_well_formed(spark):
    # Made up for the test: one good line and deliberately broken ones.
    lines = spark.createDataFrame(
        [
            (1, "1\tGood (1995)\t1995-01-01"),
            (2, "2x\tBad id\t1995-01-01"),
            (3, "3\tBad date\t1987-13-45"),
            (4, "4\tShort"),
            (5, "5\tLong\t1995-01-01\textra"),
            (6, ""),
            (7, "7\t\t"),
        ],
        "line_id long, line string",
    )
    parsed = parse_lines(lines, "line", TITLE_FILE, keep=("line_id",))
    assert parsed.count() == 2
    assert parsed.select("id").count() == 2
    rows = sorted(parsed.collect())
    assert rows[0]["title"] == "Good (1995)" and rows[0]["release_date"] == datetime.date(1995, 1, 1)
    assert rows[1]["title"] is None and rows[1]["release_date"] is None


def test_carriage_return_records(spark, tmp_path):
    # Made up for the test: three carrier records separated by bare carriage returns.
    path = tmp_path / "carriers.csv"
    path.write_bytes(b"a,1\rb*,2\rc,3")
    schema = "name string, n int"
    df = spark.read.schema(schema).options(**CR_RECORDS.options()).csv(str(path))
    assert sorted(tuple(r) for r in df.collect()) == [("a", 1), ("b*", 2), ("c", 3)]


def test_delimited_round_trip_keeps_nulls_blanks_and_microseconds(spark, tmp_path):
    ts = datetime.datetime(2019, 3, 4, 5, 6, 7, 123456)
    rows = [(1, None, 1, 5, ts), (2, 7, 8, None, None)]
    df = spark.createDataFrame(rows, MOVIE_RATINGS)
    out = str(tmp_path / "ratings")
    write_delimited(df, out, IMPORT_CSV)
    back = read_delimited(spark, out, MOVIE_RATINGS, IMPORT_CSV)
    assert sorted(back.collect()) == sorted(df.collect())
    plain = [(None,), ("",), (" x,y ",)]
    for i, (fmt, rows) in enumerate([(IMPORT_TEXT_CSV, plain), (HEADER_CSV, plain + [('say "hi"\nbye',)])]):
        text = spark.createDataFrame(rows, "t string")
        out2 = str(tmp_path / f"text{i}")
        write_delimited(text, out2, fmt)
        back2 = read_delimited(spark, out2, text.schema, fmt)
        assert sorted(back2.collect(), key=repr) == sorted(text.collect(), key=repr)


def test_exact_rounding_modes(spark):
    df = spark.createDataFrame([(4,)] * 7 + [(5,)], "x int")
    row = column_means(df, {"up": "x"}, digits=2, mode="half_up").first()
    assert row["up"] == 4.13
    row = column_means(df, {"even": "x"}, digits=2, mode="half_even").first()
    assert row["even"] == 4.12
    probe = spark.createDataFrame([(15, 2), (827, 200), (-15, 2), (1, 0)], "n long, d long")
    got = probe.select(ratio_half_up(F.col("n"), F.col("d"), 0).alias("u"), ratio_half_even(F.col("n"), F.col("d"), 2).alias("e")).collect()
    assert [r["u"] for r in got] == [8.0, 4.0, -8.0, None]
    assert [r["e"] for r in got] == [7.5, 4.14, -7.5, None]


def test_shares_zero_and_example(spark):
    zero = spark.createDataFrame([(0, 0), (0, 0)], "a int, b int")
    row = period_shares(zero, "a", "b").first()
    assert (row["total"], row["period_a_pct"], row["period_b_pct"]) == (0, None, None)
    ex = spark.createDataFrame([(2, 1), (1, None)], "a int, b int")
    assert tuple(period_shares(ex, "a", "b").first()) == (3, 75.0, 1, 25.0, 4)


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_top_k_ties_break_by_name_whatever_the_partitioning(spark, tmp_path, parts):
    rows = [("b", 5), ("a", 5), ("c", None)]
    df = spark.createDataFrame(
        [(n, 1, 1, 1, 1, 1, 1, d) for n, d in rows], AIRLINE_SAFETY
    ).repartition(parts)
    folder = tmp_path / f"t{parts}"
    df.write.parquet(str(folder / "airline_safety.parquet"))
    got = airline.top_fatalities(spark, str(folder), k=2).collect()
    assert [(r["rank"], r["airline"]) for r in got] == [(1, "a"), (2, "b")]


def test_title_cleaning(spark):
    df = spark.createDataFrame(
        [("A (1995)",), ("B (12) C",), ("D ()",), ("E (Le Film)",), ("\tCafé (2001) ",), ("İ",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(clean_title(F.col("t"))).collect()]
    assert got == ["a", "b  c", "d", "e (le film)", "café", "i̇", None]
    lengths = df.select(F.length(clean_title(F.col("t")))).collect()
    assert lengths[4][0] == 4


def test_word_counts_per_title_and_fused(spark):
    df = spark.createDataFrame([(1, "red sky"), (2, "red sea")], "pos long, t string")
    counts = dict(word_counts(df, "t").collect())
    assert counts == {"red": 2, "sky": 1, "sea": 1}
    fused = sorted(r[0] for r in fused_tokens(df, "pos", "t").collect())
    assert fused == ["red", "sea", "skyred"]


@pytest.mark.parametrize("seed", range(4))
def test_fused_tokens_equal_splitting_the_concatenation(spark, seed):
    rng = random.Random(seed)
    pieces = ["a", "b", "the", "", " ", "x y", "and z", "q  r", "s "]
    rows = [(i * 3 + rng.randint(0, 2), rng.choice(pieces) if rng.random() > 0.1 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "pos long, t string").repartition(3)
    expected = sorted("".join(t for _, t in sorted(rows) if t is not None).split(" "))
    got = sorted(r[0] for r in fused_tokens(df, "pos", "t", bucket_width=7).collect())
    assert got == expected


def test_longest_breaks_ties_by_text_and_skips_empty_input(spark):
    df = spark.createDataFrame([(2, "bb"), (1, "aa"), (3, None)], "id long, t string")
    row = longest(df, "t", tie_break=[F.col("id")]).first()
    assert (row["t"], row["length"]) == ("aa", 2)
    assert longest(df.limit(0), "t").count() == 0


def test_profile_counts_nulls_nans_and_distinct_values(spark):
    df = spark.createDataFrame(
        [(1.0, "x"), (float("nan"), "x"), (None, "y"), (3.0, None)], "v double, s string"
    )
    rows = {r["column_name"]: r for r in table_profile(df, "t").collect()}
    v, s = rows["v"], rows["s"]
    assert (v["rows"], v["non_null"], v["null_count"], v["nan_count"], v["distinct_count"]) == (4, 3, 1, 1, 4)
    assert (v["mean"], v["min"], v["max"]) == (2.0, 1.0, 3.0)
    assert (s["null_count"], s["nan_count"], s["distinct_count"], s["mean"]) == (1, None, 3, None)
    ints = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    r = table_profile(ints, "t").first()
    assert (r["non_null"], r["mean"], r["stddev"], r["min"], r["max"]) == (3, 2.0, 1.0, 1.0, 3.0)


def test_crosstab_zero_fills_and_keeps_null_keys(spark):
    df = spark.createDataFrame([(1990, "x"), (1991, "y"), (None, "x")], "year int, status string")
    got = sorted((tuple(r) for r in crosstab_long(df, "year", "status").collect()), key=repr)
    assert got == sorted(
        [(1990, "x", 1), (1990, "y", 0), (1991, "x", 0), (1991, "y", 1), (None, "x", 1), (None, "y", 0)], key=repr
    )
    assert sum(r[2] for r in got) == df.count()


def test_value_counts_keep_null(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "s string")
    assert dict((r[0], r[1]) for r in value_counts(df, "s").collect()) == {"x": 2, "y": 1, None: 1}


def test_entity_score_averages_all_reviews(spark):
    entities = spark.createDataFrame([(1, "one"), (2, "two")], "id long, name string")
    albums = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "id long, band long")
    reviews = spark.createDataFrame(
        [(100, 10, 0.5), (101, 10, 0.5), (102, 11, 0.8), (102, 11, 0.8), (103, 99, 0.1)],
        "id long, album long, score float",
    )
    got = entity_scores(entities, albums, reviews, ["name"]).collect()
    assert [(r["id"], r["score"]) for r in got] == [(1, 0.6)]
    literal = sorted((r["id"], r["score"]) for r in entity_scores_per_value(entities, albums, reviews, ["name"]).collect())
    assert literal == [(1, 0.5), (1, 0.8)]


def test_split_is_stable_across_partitionings(spark):
    ids = spark.range(1, 2001)
    a = {r[0]: r[1] for r in ids.repartition(2).select("id", in_train(F.col("id"))).collect()}
    b = {r[0]: r[1] for r in ids.repartition(5).select("id", in_train(F.col("id"))).collect()}
    assert a == b and a[1] is True
    share = sum(a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_features_skip_or_raise_on_missing(spark):
    df = spark.createDataFrame([(1, 0.5, 1990.0), (2, None, 1991.0), (3, float("nan"), 1992.0)], "id long, s double, y double")
    assert [r["id"] for r in feature_arrays(df, ["s", "y"], keep=["id"]).collect()] == [1]
    with pytest.raises(Exception):
        feature_arrays(df, ["s", "y"], keep=["id"], handle_invalid="error").collect()


def test_forest_rejects_label_as_feature_and_learns_a_planted_signal(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        x = rng.random()
        rows.append((i, x, rng.random(), "high" if x > 0.5 else "low"))
    df = spark.createDataFrame(rows, "id long, x double, noise double, label string").withColumn(
        "in_train", in_train(F.col("id"))
    )
    with pytest.raises(ValueError):
        fit_forest(df, "label", ["x", "label"])
    model = fit_forest(df.where("in_train"), "label", ["x", "noise"])
    held = predict(model, df.where(~F.col("in_train")), ["id", "label"]).collect()
    accuracy = sum(r["label"] == r["predicted"] for r in held) / len(held)
    assert accuracy > 0.9


def test_tail_distinct_skips_crowding_copies(spark):
    from tessera.operators.ranking import tail_distinct

    rows = [(i, f"v{i}") for i in range(1, 31)] + [(30, "v30")] * 50 + [(29, "v29")] * 7
    df = spark.createDataFrame(rows, "id long, v string").repartition(4)
    got = [(r["position"], r["id"]) for r in tail_distinct(df, "id", 5).collect()]
    assert got == [(1, 26), (2, 27), (3, 28), (4, 29), (5, 30)]
    assert tail_distinct(df.limit(0), "id", 5).count() == 0
    assert [r["id"] for r in tail_distinct(df, "id", 50).collect()] == list(range(1, 31))


def test_crosstab_with_many_column_values(spark):
    rows = [(i % 3, i) for i in range(100)] + [(None, None), (1, None)]
    df = spark.createDataFrame(rows, "r int, c int")
    got = crosstab_long(df, "r", "c").collect()
    assert len(got) == 4 * 101
    assert sum(x["count"] for x in got) == len(rows)
    cells = {(x["r"], x["c"]): x["count"] for x in got}
    assert cells[(None, None)] == 1 and cells[(1, None)] == 1 and cells[(0, 3)] == 1 and cells[(1, 3)] == 0


def test_hot_keys_join_apart_and_match_a_plain_join(spark):
    from tessera.operators.joins import hot_keys, join_splitting_hot_keys

    # One album holds a third of the reviews.
    reviews = [(i, 7 if i % 3 == 0 else i % 50, float(i)) for i in range(3000)] + [(9999, None, 1.0)]
    big = spark.createDataFrame(reviews, "review_id long, album_id long, score double").repartition(5)
    small = spark.createDataFrame([(a, f"t{a}") for a in range(0, 60, 2)], "album_id long, title string")
    assert [r[0] for r in hot_keys(big, "album_id", tasks=10).collect()] == [7]
    for how in ("inner", "left"):
        got = join_splitting_hot_keys(big, small, "album_id", how, tasks=10)
        plain = big.join(small, "album_id", how)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.select(*got.columns).collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_a_key_with_one_row_in_a_hundred_is_split(spark):
    from tessera.operators.joins import hot_keys

    rows = spark.range(10000).select(F.when(F.col("id") < 90, -1).otherwise(F.col("id")).alias("k"))
    assert [r[0] for r in hot_keys(rows, "k").collect()] == [-1]


def test_largest_distinct_keys_with_a_third_of_rows_copied(spark):
    from tessera.operators.ranking import largest_distinct_keys

    rows = [(i,) for i in range(1, 2001)] + [(2000,)] * 1000 + [(None,)] * 5
    df = spark.createDataFrame(rows, "id long").repartition(6)
    assert largest_distinct_keys(df, "id", 4) == [2000, 1999, 1998, 1997]
    assert largest_distinct_keys(df.where("id IS NULL"), "id", 4) == []


def test_keyed_table_takes_the_latest_batch_and_ignores_replays(spark, tmp_path):
    from tessera.streaming.keyed import read_current, upsert_batch

    target = str(tmp_path / "keyed")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    upsert_batch(first, target, 0)
    second = spark.createDataFrame([(2, 25), (3, 30)], "k long, v long")
    upsert_batch(second, target, 1)
    upsert_batch(second, target, 1)  # the same micro-batch replayed after a failure
    got = sorted(tuple(r) for r in read_current(spark, target, ["k"], "k bigint, v bigint").collect())
    assert got == [(1, 10), (2, 25), (3, 30)]


def test_profile_batches_distinct_counts_of_wide_tables(spark):
    cols = [f"c{i}" for i in range(11)]
    df = spark.createDataFrame([tuple(j * (i + 1) % 5 for i in range(11)) for j in range(20)], ", ".join(f"{c} int" for c in cols))
    narrow = {r["column_name"]: r["distinct_count"] for r in table_profile(df, "t", distinct_batch=3).collect()}
    wide = {r["column_name"]: r["distinct_count"] for r in table_profile(df, "t").collect()}
    assert narrow == wide and len(narrow) == 11


def test_rank_all_numbers_every_row_across_partitions(spark):
    from tessera.operators.ranking import rank_all

    rows = [(f"v{i:04d}", (i * 7919) % 97) for i in range(2000)]
    df = spark.createDataFrame(rows, "value string, n long").repartition(7)
    got = rank_all(df, [F.col("n").desc(), F.col("value").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["rank"], r["value"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        (i + 1, v) for i, (v, _) in enumerate(expected)
    ]


def test_declared_schema_turns_unparseable_fields_into_nulls(spark, tmp_path):
    from tessera.sources.tables import ALBUMS, read_declared

    # Made up for the test: an album file whose numeric columns arrived as text.
    raw = spark.createDataFrame(
        [("1", "10", "Demo", "1999"), ("2", "x", "Live", "n/a"), ("3", None, "Split", "2001")],
        "c0 string, c1 string, c2 string, c3 string",
    )
    path = str(tmp_path / "albums.parquet")
    raw.write.parquet(path)
    got = sorted(tuple(r) for r in read_declared(spark, path, ALBUMS).collect())
    assert got == [(1, 10, "Demo", 1999), (2, None, "Live", None), (3, None, "Split", 2001)]
    assert read_declared(spark, path, ALBUMS).schema == ALBUMS


def test_whole_number_stddev_is_exact_and_falls_back_on_overflow(spark):
    import statistics

    from tessera.functions.moments import stddev_whole

    values = [random.Random(5).randint(-10**9, 10**9) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(7)
    got = df.agg(stddev_whole(F.col("x"))).first()[0]
    assert got == pytest.approx(statistics.stdev(values), rel=1e-15)
    single = spark.createDataFrame([(4,), (None,)], "x long")
    assert single.agg(stddev_whole(F.col("x"))).first()[0] is None
    huge = spark.createDataFrame([(9 * 10**18,), (-9 * 10**18,), (9 * 10**18,)], "x long")
    fallback = huge.agg(stddev_whole(F.col("x")), F.stddev_samp("x")).first()
    assert fallback[0] == fallback[1]


def test_joins_keep_columns_apart_and_same_named_bands_separate(spark, tmp_path):
    from tessera.plans import bands as band_jobs
    from tessera.sources.tables import ALBUMS, BAND_REVIEWS, BANDS

    # Made up for the test: two different bands share a name.
    spark.createDataFrame(
        [(1, "Twin", "X", "Active", 1990, "Death Metal", None, None),
         (2, "Twin", "Y", "Split-up", 1991, "Death Metal", None, None)], BANDS
    ).write.parquet(str(tmp_path / "bands.parquet"))
    spark.createDataFrame([(10, 1, "Demo", 1995), (11, 2, "Demo", 1996)], ALBUMS).write.parquet(
        str(tmp_path / "albums.parquet")
    )
    spark.createDataFrame(
        [(100, 10, "Great", 0.5, "text"), (101, 11, "Fine", 0.8, "text")], BAND_REVIEWS
    ).write.parquet(str(tmp_path / "band_reviews.parquet"))
    joined = band_jobs.album_review_join(spark, str(tmp_path))
    assert len(set(joined.columns)) == len(joined.columns)
    assert {"album_title", "review_title", "album_id", "review_id"} <= set(joined.columns)
    scores = sorted((r["id"], r["name"], r["score"]) for r in band_jobs.band_scores(spark, str(tmp_path)).collect())
    assert scores == [(1, "Twin", 0.5), (2, "Twin", 0.8)]


def test_crosstab_takes_any_number_of_column_values(spark):
    df = spark.range(10_001).select((F.col("id") % 2).alias("r"), F.col("id").alias("c"))
    got = crosstab_long(df, "r", "c")
    assert got.agg(F.count("*"), F.sum("count"), F.max("count")).first()[:] == (20_002, 10_001, 1)


def test_rank_all_keeps_every_row_with_columns_outside_the_order(spark):
    from tessera.operators.ranking import rank_all

    df = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.concat(F.lit("x"), "id").alias("extra"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranks = rank_all(df, [F.col("key").asc()]).agg(F.count("*"), F.countDistinct("rank"), F.max("rank")).first()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert ranks[:] == (400_000, 400_000, 400_000)


def test_ids_and_dates_ending_in_a_line_terminator_are_malformed(spark):
    from tessera.sources.delimited import split_lines
    from tessera.sources.tables import TITLE_FILE

    lines = spark.createDataFrame([("1\tA\t1995-01-01",), ("1\tA\t1995-01-01\r",), ("3\n\tA\t1995-01-01",)], "line string")
    kept = split_lines(lines, "line", TITLE_FILE)
    assert [r["well_formed"] for r in kept.orderBy("line").collect()] == [True, False, False]


def test_shares_of_very_large_sums(spark):
    from tessera.operators.periods import with_shares

    totals = spark.createDataFrame([(3 * 10**18, 10**18, 4 * 10**18)], "period_a long, period_b long, total long")
    row = with_shares(totals).first()
    assert (float(row["period_a_pct"]), float(row["period_b_pct"])) == (75.0, 25.0)


def test_forest_takes_categories_with_many_values(spark):
    from tessera.operators.classify import fit_forest

    rows = spark.range(400).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("kind"), (F.col("id") % 7).cast("double").alias("x"),
                                   F.concat(F.lit("s"), F.col("id") % 40).alias("status"))
    assert fit_forest(rows, "kind", ["x"], categorical=["status"]).transform(rows).count() == 400


# Made up for the test: texts that break careless delimited files.
ODD_TEXTS = [None, "", "\\N", "a\nb", "a\r\nb", "\r", "x\r", 'q"uo"te', '"', '""', " lead", "trail \t", ",", "\t", "\\", '\\"', "漢é", "null"]


@pytest.mark.parametrize("name", ["IMPORT_TEXT_CSV", "IMPORT_TEXT_TSV", "HEADER_CSV"])
def test_any_text_survives_a_landing(spark, tmp_path, name):
    from tessera.sources import delimited

    rows = spark.createDataFrame([(i, text, text) for i, text in enumerate(ODD_TEXTS)], "id long, a string, b string")
    fmt, folder = getattr(delimited, name), str(tmp_path / "texts")
    delimited.write_delimited(rows, folder, fmt)
    back = delimited.read_delimited(spark, folder, rows.schema, fmt)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_an_unquoted_file_refuses_texts_with_separators(spark, tmp_path):
    from tessera.sources.delimited import CR_RECORDS, write_delimited

    for i, text in enumerate(["Air, Land", "Air\rLand"]):
        with pytest.raises(Exception, match="separator"):
            write_delimited(spark.createDataFrame([(text, 1)], "name string, n int"), str(tmp_path / str(i)), CR_RECORDS)


def test_files_read_by_one_task_stay_small(spark, tmp_path, monkeypatch):
    from tessera.sources import delimited

    monkeypatch.setattr(delimited, "_FILE_ROWS", 10)
    rows = [(i, f"made up\n{i}") for i in range(35)]
    target = str(tmp_path / "texts")
    delimited.write_delimited(spark.createDataFrame(rows, "id long, text string").coalesce(1), target, delimited.IMPORT_TEXT_TSV)
    back = delimited.read_delimited(spark, target, spark.createDataFrame([], "id long, text string").schema, delimited.IMPORT_TEXT_TSV)
    assert sorted(map(tuple, back.collect())) == rows
    assert back.select("_metadata.file_path").distinct().count() == 4
