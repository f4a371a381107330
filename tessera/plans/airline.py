"""Airline-safety period comparison and rankings.

The carrier file holds one row per carrier with incidents, fatal accidents and deaths
for 1985-1999 (period a) and 2000-2014 (period b). Exact repeated rows of a carrier
count once. Each job reads the file with its declared eight-column schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.periods import (
    column_means,
    distinct_entities,
    period_report,
    period_shares,
    period_totals,
)
from tessera.operators.ranking import top_k
from tessera.session import fresh_folder
from tessera.sources.catalog import ensure_database, register_external
from tessera.sources.delimited import CR_RECORDS, write_delimited
from tessera.sources.tables import AIRLINE_SAFETY, load

KEY = "aerolinea"
# Measures and their period columns: (1985-1999, 2000-2014).
MEASURES = {
    "incidents": ("incidentes_85_99", "incidentes_00_14"),
    "fatal_accidents": ("fatales_85_99", "fatales_00_14"),
    "deaths": ("muertes_85_99", "muertes_00_14"),
}
MEAN_COLUMNS = {
    "incidents_a": "incidentes_85_99",
    "accidents_a": "fatales_85_99",
    "incidents_b": "incidentes_00_14",
    "accidents_b": "fatales_00_14",
}


def carriers(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per carrier with the given columns, copies removed."""
    return distinct_entities(load(spark, data_dir, "airline_safety"), KEY, columns)


def _totals(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    a, b = MEASURES[measure]
    return period_totals(carriers(spark, data_dir, [a, b]), a, b)


def _shares(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    a, b = MEASURES[measure]
    return period_shares(carriers(spark, data_dir, [a, b]), a, b)


def incident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents in each period and their total."""
    return _totals(spark, data_dir, "incidents")


def accident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal accidents in each period and their total."""
    return _totals(spark, data_dir, "fatal_accidents")


def fatality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths in each period and their total."""
    return _totals(spark, data_dir, "deaths")


def incident_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents in each period with each period's percentage of the total."""
    return _shares(spark, data_dir, "incidents")


def accident_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal accidents in each period with percentages."""
    return _shares(spark, data_dir, "fatal_accidents")


def fatality_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths in each period with percentages."""
    return _shares(spark, data_dir, "deaths")


def period_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three period comparisons as one report, one row per measure, from one scan."""
    cols = [c for pair in MEASURES.values() for c in pair]
    return period_report(carriers(spark, data_dir, cols), MEASURES)


def period_means_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean incidents and fatal accidents per carrier and period, whole numbers, half up."""
    df = carriers(spark, data_dir, list(MEAN_COLUMNS.values()))
    return column_means(df, MEAN_COLUMNS, digits=0, mode="half_up")


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same means to two decimals, exact ties to even."""
    df = carriers(spark, data_dir, list(MEAN_COLUMNS.values()))
    return column_means(df, MEAN_COLUMNS, digits=2, mode="half_even")


def top_fatalities(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k carriers with the most deaths in 2000-2014; name breaks ties."""
    df = carriers(spark, data_dir, ["muertes_00_14"]).select(
        F.col(KEY).alias("airline"), F.col("muertes_00_14").alias("fatalities_b")
    )
    return top_k(df, [F.col("fatalities_b").desc_nulls_last(), F.col("airline").asc()], k)


def top_exposure(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k carriers flying the most seat-km per week; 2000-2014 deaths, then name, break ties."""
    df = carriers(spark, data_dir, ["km_semanal", "muertes_00_14"]).select(
        F.col(KEY).alias("airline"),
        F.col("km_semanal").alias("km_weekly"),
        F.col("muertes_00_14").alias("fatalities_b"),
    )
    order = [
        F.col("km_weekly").desc_nulls_last(),
        F.col("fatalities_b").desc_nulls_last(),
        F.col("airline").asc(),
    ]
    return top_k(df, order, k)


def record_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(measure, carriers, correlation) between the carriers' rates in the two periods.

    A rate is a count per weekly seat-km; every carrier with both counts and seat-km above 0
    weighs the same. NULL with fewer than two carriers or when a period's rates are all equal.
    """
    carriers = load(spark, data_dir, "airline_safety").distinct().where("km_semanal > 0")
    measures = {"incidents": "incidentes", "fatal_accidents": "fatales", "deaths": "muertes"}
    rates = carriers.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), (F.col(f"{c}_85_99") / F.col("km_semanal")).alias("early"),
                 (F.col(f"{c}_00_14") / F.col("km_semanal")).alias("late"))
        for name, c in measures.items()
    ]))).where("early IS NOT NULL AND late IS NOT NULL")
    varied = (F.min("early") < F.max("early")) & (F.min("late") < F.max("late"))
    found = rates.groupBy("measure").agg(
        F.count("*").alias("carriers"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("early", "late")))).alias("correlation"))
    names = spark.createDataFrame([(name,) for name in measures], "measure string")
    return names.join(found, "measure", "left").select(
        "measure", F.coalesce("carriers", F.lit(0)).cast("long").alias("carriers"), "correlation")


RECORD_CORRELATION_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS measure, COUNT(*) AS carriers,
CASE WHEN MIN(a) < MAX(a) AND MIN(b) < MAX(b) THEN CORR(a, b) END AS correlation
FROM (SELECT {c}_85_99 / km_semanal AS a, {c}_00_14 / km_semanal AS b FROM (SELECT DISTINCT * FROM airline_safety)
WHERE km_semanal > 0 AND {c}_85_99 IS NOT NULL AND {c}_00_14 IS NOT NULL)"""
    for name, c in [("incidents", "incidentes"), ("fatal_accidents", "fatales"), ("deaths", "muertes")]
)


def csv_register(
    spark: SparkSession, data_dir: str, folder: str | None = None,
    database: str = "aviation", table: str = "airline_safety",
) -> DataFrame:
    """Land the carrier file as headerless, unquoted comma-separated records separated by
    a bare carriage return, declare it as an external table in `database` (created if
    absent and made current) by position, and read it back through the catalog.

    NULL fields are written empty and come back NULL; names keep '*', ' / ', '-' and
    accents. Dropping the table leaves the files in place.
    """
    folder = folder or fresh_folder(spark, "airline-file")
    write_delimited(load(spark, data_dir, "airline_safety"), folder, CR_RECORDS)
    ensure_database(spark, database, location=folder + ".db")
    return register_external(spark, database, table, AIRLINE_SAFETY, folder, CR_RECORDS)


# DuckDB statements over the same tables, used as independent checks of the jobs above.
# Integer arithmetic makes the rounding exact: round half up of x/y is (2x + y) // 2y.

def _totals_sql(a: str, b: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM airline_safety),
s AS (SELECT CAST(SUM({a}) AS BIGINT) AS period_a, CAST(SUM({b}) AS BIGINT) AS period_b FROM d)
SELECT period_a, period_b, period_a + period_b AS total FROM s
"""


def _share_sql(a: str, b: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM airline_safety),
s AS (SELECT CAST(SUM({a}) AS BIGINT) AS pa, CAST(SUM({b}) AS BIGINT) AS pb FROM d),
t AS (SELECT pa, pb, pa + pb AS tot FROM s)
SELECT pa AS period_a,
       CASE WHEN tot <> 0 THEN ((CAST(pa AS HUGEINT) * 20000 + tot) // (2 * tot)) / 100.0 END AS period_a_pct,
       pb AS period_b,
       CASE WHEN tot <> 0 THEN ((CAST(pb AS HUGEINT) * 20000 + tot) // (2 * tot)) / 100.0 END AS period_b_pct,
       tot AS total
FROM t
"""


INCIDENT_TOTALS_SQL = _totals_sql("incidentes_85_99", "incidentes_00_14")
ACCIDENT_TOTALS_SQL = _totals_sql("fatales_85_99", "fatales_00_14")
FATALITY_TOTALS_SQL = _totals_sql("muertes_85_99", "muertes_00_14")
INCIDENT_SHARE_SQL = _share_sql("incidentes_85_99", "incidentes_00_14")
ACCIDENT_SHARE_SQL = _share_sql("fatales_85_99", "fatales_00_14")
FATALITY_SHARE_SQL = _share_sql("muertes_85_99", "muertes_00_14")

PERIOD_REPORT_SQL = f"""
SELECT 'incidents' AS measure, * FROM ({INCIDENT_SHARE_SQL})
UNION ALL SELECT 'fatal_accidents', * FROM ({ACCIDENT_SHARE_SQL})
UNION ALL SELECT 'deaths', * FROM ({FATALITY_SHARE_SQL})
"""


def _mean_sql(c: str, digits: int, mode: str) -> str:
    scale = 10**digits
    num = f"(CAST(SUM({c}) AS HUGEINT) * {scale})"
    den = f"COUNT({c})"
    if mode == "half_up":
        q = f"(2 * {num} + {den}) // (2 * {den})"
    else:
        q = (
            f"({num} // {den} + CASE WHEN 2 * ({num} % {den}) > {den} "
            f"OR (2 * ({num} % {den}) = {den} AND ({num} // {den}) % 2 = 1) THEN 1 ELSE 0 END)"
        )
    return f"CASE WHEN {den} > 0 THEN CAST({q} AS DOUBLE) / {scale} END"


def _means_sql(digits: int, mode: str) -> str:
    cols = ",\n       ".join(f"{_mean_sql(c, digits, mode)} AS {name}" for name, c in MEAN_COLUMNS.items())
    return f"WITH d AS (SELECT DISTINCT * FROM airline_safety)\nSELECT {cols}\nFROM d"


PERIOD_MEANS_WHOLE_SQL = _means_sql(0, "half_up")
PERIOD_MEANS_SQL = _means_sql(2, "half_even")

TOP_FATALITIES_SQL = """
WITH d AS (SELECT DISTINCT aerolinea, muertes_00_14 FROM airline_safety)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY muertes_00_14 DESC NULLS LAST, aerolinea) AS INTEGER) AS rank,
       aerolinea AS airline, muertes_00_14 AS fatalities_b
FROM d ORDER BY rank LIMIT 3
"""

TOP_EXPOSURE_SQL = """
WITH d AS (SELECT DISTINCT aerolinea, km_semanal, muertes_00_14 FROM airline_safety)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY km_semanal DESC NULLS LAST, muertes_00_14 DESC NULLS LAST,
                                aerolinea) AS INTEGER) AS rank,
       aerolinea AS airline, km_semanal AS km_weekly, muertes_00_14 AS fatalities_b
FROM d ORDER BY rank LIMIT 3
"""

CSV_REGISTER_SQL = "SELECT * FROM airline_safety"
