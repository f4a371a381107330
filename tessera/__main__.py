"""Run one batch job and write its result.

    python -m tessera <job> <data_dir> <output> [--format parquet|csv|json]
    spark-submit --py-files tessera.zip tessera/__main__.py <job> <data_dir> <output>
    python -m tessera --list

`data_dir` holds one Parquet dataset per table; the result is written to `output`,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans import airline, bands, genres, ingest, ratings, recommendations, titles

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (airline, [
            "incident_totals", "accident_totals", "fatality_totals", "incident_share", "accident_share",
            "fatality_share", "period_comparison_report", "period_means_whole", "period_means",
            "top_fatalities", "top_exposure", "record_correlation", "csv_register",
        ]),
        (titles, [
            "title_tsv_load", "title_tsv_quarantine", "title_word_counts", "title_top_words",
            "title_top_words_literal", "title_longest", "title_words_report", "movie_title_clean",
            "movie_longest_title", "movie_top_words", "review_top_words",
        ]),
        (bands, [
            "band_table_profile", "band_status_counts", "band_formed_status_crosstab", "album_review_join",
            "band_review_join", "band_scores", "band_scores_literal", "album_scores", "country_scores",
            "album_most_reviewed", "band_preview", "band_train_test_split", "band_status_index",
            "band_features", "band_status_forest", "band_genre_forest", "band_status_forest_evaluation",
            "band_status_model_reuse", "review_score_quantiles", "review_approx_distinct_counts",
            "band_activity_by_year", "band_csv_load",
        ]),
        (ratings, [
            "movie_rating_stats", "movie_most_rated", "rating_value_counts", "ratings_profile",
            "rating_year_crosstab", "occupation_mean_ratings", "ratings_approx_distinct_users",
            "ratings_tail_rows", "ratings_delimited_export", "movie_monthly_chart", "movie_user_retention",
            "ratings_profile_updates",
        ]),
        (recommendations, ["movie_rating_predictions", "movie_recommendations", "movie_also_liked", "movie_fair_scores"]),
        (genres, ["genre_review_words", "band_survival"]),
        (ingest, ["movie_tsv_tables", "import_dangling_rows"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description="Run one batch job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in JOBS:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
