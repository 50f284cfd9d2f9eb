"""Data-quality checks on the star schema.

Rules are configuration (a SQL text and an expected number each), so the
rule list is small and is read on the driver; each rule's SQL runs as an
ordinary distributed Spark query, and only its first cell comes back.
Constraint and null-key checks are single aggregate passes per table.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("check_sql", T.StringType()),
    T.StructField("expected_value", T.LongType()),
    T.StructField("actual", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

STAR_VIEWS = ("songplays", "users", "songs", "artists", "time")


class QualityCheckFailed(RuntimeError):
    """A quality rule returned something other than its expected value."""


def _first_cell(spark: SparkSession, sql: str):
    row = spark.sql(sql).first()
    if row is None or len(row) == 0 or row[0] is None:
        return None
    return int(row[0])


@contextmanager
def _views(spark: SparkSession, star: dict[str, DataFrame]):
    """The tables as temporary views; the caller's own views return afterwards."""
    own = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in star if name in own}
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in star:
            spark.catalog.dropTempView(name)
        for name, df in before.items():
            df.createOrReplaceTempView(name)


def run_rules(spark: SparkSession, rules: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Run rules in rule_id order against the given tables; stop at the first failure.

    The rules' SQL sees the tables under their star-schema names. Rules are
    read one partition at a time, so their number is not limited.
    """
    report = []
    with _views(spark, star):
        for spec in rules.orderBy("rule_id").toLocalIterator():
            actual = _first_cell(spark, spec["check_sql"])
            expected = int(spec["expected_value"])
            passed = actual is not None and actual == expected
            report.append((int(spec["rule_id"]), spec["check_sql"], expected, actual, passed))
            if not passed:
                break
    return spark.createDataFrame(report, REPORT_SCHEMA)


def raise_on_failure(report: DataFrame) -> None:
    failed = report.where(~F.col("passed")).select("rule_id", "check_sql").first()
    if failed is not None:
        raise QualityCheckFailed(f"rule {failed['rule_id']} failed: {failed['check_sql']}")


def null_key_counts(checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows (not values) with a NULL key, per (table, key column)."""
    parts = [df.agg(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                    F.count_if(F.col(key).isNull()).alias("null_rows"))
             for table, key, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def constraint_violations(table: str, df: DataFrame, key: str,
                          not_null: list[str]) -> DataFrame:
    """NOT NULL and primary-key violations of one table in one aggregate pass."""
    any_null = F.lit(False)
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                  F.count_if(any_null).alias("nulls"))
    has_key = F.col(key).isNotNull()
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count_if(has_key & (F.col("n") > 1)).alias("duplicate_keys"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count_if(has_key)
         - F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0))).cast("bigint")
        .alias("extra_rows"))
