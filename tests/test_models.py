"""Jobs without an exact result: sketches within their error bounds, forests above
their quality bars, and a saved model that predicts like the fitted one."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import bands
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_distinct_counts_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["column_name"]: r for r in bands.review_approx_distinct_counts(spark, data_dir).collect()}
    for column in ["id", "album", "title", "score", "content"]:
        _, ((rows, exact),) = duck(data_dir, f"SELECT COUNT(*), COUNT(DISTINCT {column}) FROM band_reviews")
        assert got[column]["rows"] == rows
        assert abs(got[column]["distinct_values"] - exact) <= max(0.05 * exact, 2), column


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quartiles_within_rank_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["genre"]: r for r in bands.review_score_quantiles(spark, data_dir).collect()}
    _, rows = duck(
        data_dir,
        """SELECT DISTINCT b.genre, r.id, CAST(r.score AS DOUBLE) FROM band_reviews r
           JOIN albums a ON a.id = r.album JOIN bands b ON b.id = a.band
           WHERE r.score IS NOT NULL AND NOT isnan(r.score)""",
    )
    by_genre = {}
    for genre, _, score in rows:
        by_genre.setdefault(genre, []).append(score)
    assert set(got) == set(by_genre)
    for genre, scores in by_genre.items():
        scores.sort()
        n = len(scores)
        assert got[genre]["reviews"] == n
        slack = math.ceil(0.01 * n)
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == got[genre][col]]
            assert ranks and min(ranks) <= target + slack and max(ranks) >= target - slack, (genre, col)


def _accuracy_and_baseline(spark, data_dir, job, label, predicted, features):
    out = job(spark, data_dir).collect()
    rows = bands._eligible(spark, data_dir, label, features)
    top = rows.where("in_train").groupBy(label).count().orderBy(F.desc("count"), label).first()[0]
    accuracy = sum(r[label] == r[predicted] for r in out) / len(out)
    baseline = sum(r[label] == top for r in out) / len(out)
    return out, accuracy, baseline


def test_status_forest_beats_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    out, accuracy, baseline = _accuracy_and_baseline(
        spark, data_dir, bands.band_status_forest, "status", "predicted_status", ["score", "formed_in"]
    )
    assert accuracy > baseline
    held = {r["id"] for r in bands.band_train_test_split(spark, data_dir).where("NOT in_train").collect()}
    assert {r["id"] for r in out} <= held


def test_genre_forest_close_to_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    _, accuracy, baseline = _accuracy_and_baseline(
        spark, data_dir, bands.band_genre_forest, "genre", "predicted_genre", ["score", "formed_in", "status"]
    )
    assert accuracy >= baseline - 0.03


def test_saved_model_predicts_like_the_fitted_one(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    reused = {r["id"]: r["predicted_status"] for r in bands.band_status_model_reuse(spark, data_dir, str(tmp_path / "m")).collect()}
    direct = {r["id"]: r["predicted_status"] for r in bands.band_status_forest(spark, data_dir).collect()}
    assert direct and all(reused[i] == p for i, p in direct.items())
    eligible = bands._eligible(spark, data_dir, "status", ["score", "formed_in"]).count()
    assert len(reused) == eligible


def test_forest_evaluation_agrees_with_predictions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    row = bands.band_status_forest_evaluation(spark, data_dir).first()
    _, accuracy, baseline = _accuracy_and_baseline(
        spark, data_dir, bands.band_status_forest, "status", "predicted_status", ["score", "formed_in"]
    )
    assert row["held_out"] > 0
    assert abs(row["accuracy"] - accuracy) < 1e-9
    assert abs(row["majority_accuracy"] - baseline) < 1e-9
    assert row["accuracy"] > row["majority_accuracy"]
    assert 0 < row["weighted_f1"] <= 1


def test_a_forest_fits_as_many_categories_as_rows(spark):
    from tessera.operators.classify import fit_forest, predict

    rows = spark.createDataFrame([(i, float(i), f"s{i}", "ab"[i % 2]) for i in range(6)], "id long, score double, status string, genre string")
    for n in (2, 6):
        model = fit_forest(rows.where(F.col("id") < n), "genre", ["score"], categorical=["status"])
        assert predict(model, rows, ["id"]).where("predicted in ('a', 'b')").count() == 6
