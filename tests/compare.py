"""Compare a Spark DataFrame with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import decimal

import duckdb
import pyarrow as pa

LOG_TABLES = ("order_log", "store_log", "greeting_log", "word_log", "alphabet_log")


def _norm_value(v):
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in v.items())
    return v


def _rows(table: pa.Table):
    cols = []
    for name in table.column_names:
        col = table.column(name)
        if pa.types.is_timestamp(col.type):
            col = col.cast(pa.timestamp("us", tz=col.type.tz)).cast(pa.int64())
        cols.append([_norm_value(v) for v in col.to_pylist()])
    return sorted(zip(*cols), key=repr) if cols else []


def duckdb_rows(log_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{log_dir}/{t}.parquet')")
    return _rows(con.execute(sql).to_arrow_table())


def spark_rows(df):
    return _rows(df.toArrow())


def assert_same(spark_df, log_dir: str, sql: str):
    got = spark_rows(spark_df)
    want = duckdb_rows(log_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark={g} reference={w}"
