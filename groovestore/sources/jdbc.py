"""Deliver store tables to a relational database by keyed merge.

Each table is bulk-written to a staging table through Spark's JDBC writer
(parallel, batched inserts), then merged into the target with one `MERGE`
statement run inside the database, and read back through Spark's JDBC
reader. Matched keys are overwritten, new keys inserted, other database rows
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.schemas import STORE_KEYS, store_column_names


def merge_statement(table: str, staging: str, target: str | None = None) -> str:
    """The ANSI `MERGE` that applies a staging table to its target."""
    target = target or table
    key = STORE_KEYS[table]
    cols = store_column_names(table)
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    rest = [c for c in cols if c not in key]
    update = f"WHEN MATCHED THEN UPDATE SET {', '.join(f't.{c} = s.{c}' for c in rest)} " if rest else ""
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}) {update}"
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )


def _execute(spark: SparkSession, url: str, properties: dict[str, str], sql: str) -> None:
    """Run one statement in the database over a JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def publish_store_jdbc(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str], batchsize: int = 10_000
) -> DataFrame:
    """Merge each table into a same-named database table; read-back sizes."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for t, df in tables.items():
        df = df.select(*store_column_names(t))
        df.limit(0).write.option("batchsize", batchsize).jdbc(url, t, mode="append", properties=properties)
        staging = f"{t}_staging"
        df.write.option("batchsize", batchsize).option("truncate", "true").jdbc(
            url, staging, mode="overwrite", properties=properties
        )
        _execute(spark, url, properties, merge_statement(t, staging))
        back = spark.read.jdbc(url, t, properties=properties)
        parts.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
