"""Comparison of a Spark result with a DuckDB statement over the same input tables.

The Spark result is written to Parquet and both sides are compared inside DuckDB with
EXCEPT ALL in each direction, so repeated rows must repeat equally often. Doubles are
rounded to 6 decimals on both sides; column names must match in order.
"""

from __future__ import annotations

import os
import uuid

import duckdb

from stormgrid.sources.tables import INPUT_TABLES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        p = table_path(data_dir, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _projection(con, relation_sql: str) -> tuple[list[str], str]:
    cur = con.execute(f"DESCRIBE {relation_sql}")
    desc = cur.fetchall()
    cols, exprs = [], []
    for name, typ, *_ in desc:
        cols.append(name)
        q = '"' + name.replace('"', '""') + '"'
        if typ in ("DOUBLE", "FLOAT") or typ.startswith("DECIMAL"):
            exprs.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        elif typ.startswith("TIMESTAMP"):
            exprs.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        elif typ in ("HUGEINT", "INTEGER", "BIGINT", "SMALLINT", "TINYINT", "UBIGINT"):
            exprs.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    return cols, ", ".join(exprs)


def assert_same_rows(spark_df, con, sql: str, scratch: str) -> None:
    path = os.path.join(scratch, f"result-{uuid.uuid4().hex}")
    spark_df.write.parquet(path)
    got = f"(SELECT * FROM read_parquet('{path}/*.parquet'))"
    want = f"({sql})"
    gcols, gexpr = _projection(con, got)
    wcols, wexpr = _projection(con, want)
    assert gcols == wcols, (gcols, wcols)
    ng = con.execute(f"SELECT count(*) FROM {got}").fetchone()[0]
    nw = con.execute(f"SELECT count(*) FROM {want}").fetchone()[0]
    assert ng == nw, f"row count {ng} != {nw}"
    extra = con.execute(f"SELECT {gexpr} FROM {got} EXCEPT ALL SELECT {wexpr} FROM {want} LIMIT 5").fetchall()
    missing = con.execute(f"SELECT {wexpr} FROM {want} EXCEPT ALL SELECT {gexpr} FROM {got} LIMIT 5").fetchall()
    assert not extra and not missing, f"unexpected {extra}; missing {missing}"
