"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb

TABLES = [
    "airline_safety", "bands", "albums", "band_reviews", "movies", "movie_ratings",
    "movie_users", "occupations", "title_lines",
]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches(df, data_dir, sql):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted(rows_of(df), key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
