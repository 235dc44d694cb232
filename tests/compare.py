"""Compare a Spark result with DuckDB SQL over the same tables.

The Spark result is written to parquet (timestamps as epoch microseconds)
and compared inside DuckDB with EXCEPT ALL in both directions, so large
results are never pulled through Python.
"""

from __future__ import annotations

import os
import uuid

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.tables import SCHEMAS


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_to_parquet(df: DataFrame, scratch: str) -> str:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    path = os.path.join(scratch, uuid.uuid4().hex)
    df.select(*cols).write.parquet(path)
    return path


def assert_same(df: DataFrame, sql: str, base_dir: str, scratch: str) -> int:
    con = connect(base_dir)
    rel = con.sql(sql)
    names, types = list(rel.columns), [str(t) for t in rel.types]
    assert df.columns == names, (df.columns, names)
    sel = ", ".join(f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"'
                    for n, t in zip(names, types))
    con.execute(f"CREATE TEMP TABLE o AS SELECT {sel} FROM ({sql}) AS q")
    path = spark_to_parquet(df, scratch)
    con.execute(f"CREATE TEMP TABLE s AS SELECT {', '.join(chr(34) + n + chr(34) for n in names)} "
                f"FROM read_parquet('{path}/*.parquet')")
    missing = con.sql("SELECT * FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM s) LIMIT 3").fetchall()
    extra = con.sql("SELECT * FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM o) LIMIT 3").fetchall()
    n_missing = con.sql("SELECT count(*) FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM s)").fetchall()[0][0]
    n_extra = con.sql("SELECT count(*) FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM o)").fetchall()[0][0]
    total = con.sql("SELECT count(*) FROM s").fetchall()[0][0]
    con.close()
    assert not n_missing and not n_extra, (
        f"{n_missing} missing, e.g. {missing}; {n_extra} extra, e.g. {extra}")
    return total
