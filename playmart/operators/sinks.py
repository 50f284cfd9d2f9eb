"""Writing tables: append, replace, and replace-after-validation.

Parquet tables have no transactions, and overwriting a path that the same
plan reads deletes the input before it is read. A replace therefore writes
each new version to its own folder, validates it there, and only then points
the catalog table at it (``ALTER TABLE ... SET LOCATION``), so a failed or
rejected load leaves the previous version in place and readers never see a
half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class LoadRejected(RuntimeError):
    """A new table version failed validation and was not published."""


def create_database(spark: SparkSession, name: str, drop: bool = False,
                    location: str | None = None) -> None:
    if drop:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def create_table(spark: SparkSession, table: str, ddl: str, location: str | None = None,
                 partition_by: list[str] | None = None) -> None:
    """CREATE TABLE IF NOT EXISTS ... USING parquet."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{parts}{where}")


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def append(df: DataFrame, table: str) -> None:
    """Append rows to an existing table by column position."""
    df.write.insertInto(table, overwrite=False)


def write_version(df: DataFrame, table: str, root: str,
                  validate: Callable[[DataFrame], None] | None = None,
                  partition_by: list[str] | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as a new, not yet visible version of ``table``: (location, rows).

    ``validate`` receives the written version and raises to reject it.
    """
    location = f"{root.rstrip('/')}/{table.replace('.', '/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(location)
    written = df.sparkSession.read.schema(df.schema).parquet(location)
    if validate is not None:
        try:
            validate(written)
        except Exception as exc:
            raise LoadRejected(f"new version of {table} rejected: {exc}") from exc
    return location, written


def switch_version(spark: SparkSession, table: str, location: str, schema: StructType,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Point ``table`` at a written version.

    Plain external tables change their location in one step. Managed and
    partitioned ones are registered anew under another name, partitions
    included, and take the old table's place only when that has worked.
    """
    exists = spark.catalog.tableExists(table)
    if exists and not partition_by:
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").first()
        if kind and kind["data_type"].strip().upper() != "MANAGED":
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return spark.table(table)
    name = f"{table}_{uuid.uuid4().hex}" if exists else table
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    if exists:
        spark.sql(f"DROP TABLE {table}")
        spark.sql(f"ALTER TABLE {name} RENAME TO {table}")
    return spark.table(table)


def publish(df: DataFrame, table: str, root: str,
            validate: Callable[[DataFrame], None] | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` as a new version under ``root``.

    If ``validate`` rejects it, the table still shows the previous version.
    """
    location, _ = write_version(df, table, root, validate, partition_by)
    return switch_version(df.sparkSession, table, location, df.schema, partition_by)
