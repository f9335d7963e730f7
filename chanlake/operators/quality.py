"""Declared data tests: uniqueness and not-null checks, and the report that
runs every enabled rule of a rule table.

A test fails on the rows it returns: ``unique`` returns the non-null values
occurring more than once with their counts, ``not_null`` the rows whose column
is NULL.  For the raw table's ``file_path`` the unit of uniqueness is a load
of a file, so the test runs on distinct (file_path, loaded_at) pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.schemas import STAGING_COLUMNS


def unique_rows(relation: str, column: str, df: DataFrame) -> DataFrame:
    """The rows a uniqueness test runs on."""
    if relation == "raw_messages" and column == "file_path":
        return df.select("file_path", "loaded_at").distinct()
    return df


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(unique_field, n_records) for non-null values occurring more than once."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def _column_failures(relation: str, df: DataFrame, rules: list) -> DataFrame:
    """(relation, column_name, test, failures) for all rules of one relation, from one scan.

    Each row gives its values of the tested columns; where only NULLs matter, only these.
    Counts per value then answer both tests.
    """
    unique = {r["column_name"] for r in rules if r["test"] == "unique"}

    def entry(column: str):
        # A file path may repeat within one load; only a second load of it fails.
        by_load = relation == "raw_messages" and column == "file_path"
        value = F.col(column).cast("string")
        load = F.unix_micros("loaded_at") if by_load else F.lit(None).cast("long")
        found = F.struct(F.lit(column).alias("column_name"), value.alias("value"), load.alias("load"))
        return found if column in unique else F.when(value.isNull(), found)

    columns = sorted({r["column_name"] for r in rules})
    values = df.select(F.explode(F.array_compact(F.array(*map(entry, columns)))).alias("v")).select("v.*")
    counts = values.groupBy("column_name", "value").agg(
        F.count("*").alias("n"), (F.coalesce(F.min("load") < F.max("load"), F.count("load") == 0) & (F.count("*") > 1)).alias("repeated"))
    totals = counts.groupBy("column_name").agg(F.count_if(F.col("value").isNotNull() & F.col("repeated")).alias("unique"),
                                               F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("not_null"))
    return totals.unpivot(["column_name"], ["unique", "not_null"], "test", "failures").select(F.lit(relation).alias("relation"), "*")


def enabled_rules(rules: DataFrame) -> list:
    """The enabled rules; a rule table is configuration (a handful of rows)."""
    return rules.where(F.col("enabled")).orderBy("rule_id").collect()


def quality_report(relations: dict, rules: DataFrame) -> DataFrame:
    """One row per enabled rule: its failures and whether it passed.

    Every relation is read once, however many rules it has.
    """
    chosen = enabled_rules(rules)
    unknown = [r["rule_id"] for r in chosen if r["test"] not in ("unique", "not_null")]
    if unknown:
        raise ValueError(f"rules with unknown tests: {unknown}")
    meta = rules.where(F.col("enabled")).select("rule_id", "relation", "column_name", "test", "severity")
    found = [_column_failures(name, relations[name], [r for r in chosen if r["relation"] == name])
             for name in sorted({r["relation"] for r in chosen})]
    if found:
        counts = reduce(DataFrame.unionByName, found)
    else:
        counts = rules.sparkSession.createDataFrame([], "relation string, column_name string, test string, failures long")
    return (meta.join(counts, ["relation", "column_name", "test"], "left")
            .select("rule_id", "relation", "column_name", "test", "severity",
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def unique_failures(relations: dict, rules: DataFrame) -> DataFrame:
    """Every value breaking an enabled uniqueness rule, with its count."""
    parts = []
    for r in enabled_rules(rules):
        if r["test"] != "unique":
            continue
        df = unique_rows(r["relation"], r["column_name"], relations[r["relation"]])
        parts.append(check_unique(df, r["column_name"]).select(
            F.lit(r["rule_id"]).cast("bigint").alias("rule_id"),
            F.col("unique_field").cast("string").alias("value"), "n_records"))
    if not parts:
        return rules.sparkSession.createDataFrame([], "rule_id bigint, value string, "
                                                      "n_records bigint")
    return reduce(DataFrame.unionByName, parts)


class QualityError(RuntimeError):
    """An enabled rule of severity 'error' failed."""


def failed_errors(report: DataFrame) -> list:
    return report.where((F.col("severity") == "error") & ~F.col("passed")).collect()


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Fail the run when an enabled rule of severity 'error' has failures."""
    bad = failed_errors(report)
    if bad:
        raise QualityError(f"quality rules failed: {[r['rule_id'] for r in bad]}")
    return report


def null_value_report(stg: DataFrame) -> DataFrame:
    """NULL count of every staging column, from one aggregation pass."""
    counts = stg.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in STAGING_COLUMNS])
    long = counts.unpivot("rows", STAGING_COLUMNS, "column_name", "null_count")
    return long.select("column_name", F.col("null_count").cast("bigint"), "rows")
