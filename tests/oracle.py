"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from propensa.sources.tables import CAMPAIGN_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in [*CAMPAIGN_TABLES, "prospect_results"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v, places: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, "inf" if v > 0 else "-inf")
        return (1, f"{(0.0 if abs(v) < 1e-9 else v) + 0.0:.10g}")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.10g}")
    if isinstance(v, datetime.datetime):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x, places) for x in v]))
    return (1, str(v))


def normalised_rows(rows, places: int = 6):
    return sorted(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(spark_df, sql: str, tables_dir: str, places: int = 6) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    res = con.execute(sql)
    want = res.fetchall()
    names = [d[0] for d in res.description]
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    g, w = normalised_rows(got, places), normalised_rows(want, places)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
