import datetime
import decimal
import math
import os

import duckdb


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.date().isoformat() if value.time() == datetime.time() else value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duckdb_over(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def duckdb_rows(con, statement: str):
    rel = con.execute(statement)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(normalize(v) for v in r) for r in rel.fetchall()), key=repr)


def write_lake(spark, folder: str, tables: dict) -> str:
    """Write small hand-built tables as a lake; declared columns not given are NULL."""
    from pyspark.sql import functions as F

    from cdmaudit.schemas import TABLE_COLUMNS

    for name, (ddl, rows) in tables.items():
        df = spark.createDataFrame(rows, ddl)
        for col, typ in TABLE_COLUMNS.get(name, {}).items():
            if col not in df.columns:
                df = df.withColumn(col, F.lit(None).cast(typ))
        if "cdm_release" not in df.columns:
            df = df.withColumn("cdm_release", F.lit("r1"))
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
