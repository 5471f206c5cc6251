"""Dry-run validation of pending load records: report rule violations without loading anything.

Redelivered records are deduplicated in the check results rather than in the input, so payloads are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from dishlake.functions.evaluation import pushdown_barrier
from dishlake.functions.json_text import get_member, parse_object_members
from dishlake.loading.records import inspect_records, records_for, unknown_keys
from dishlake.operators.joins import skew_join
from dishlake.operators.unions import union_with_label
from dishlake.schema import LOAD_RECORDS
from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Source, Tables, open_tables


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Report ``malformed`` records and missing required values."""
    return _find_rule_violations(open_tables(spark, source), "malformed", "not_null")


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Report values that are ``too_long`` for their column or a ``bad_value`` for their type."""
    return _find_rule_violations(open_tables(spark, source), "too_long", "bad_value")


def check_load_references(spark: SparkSession, source: Source) -> DataFrame:
    """Report well-formed foreign keys that match no stored row, as ``missing_id``."""
    t = open_tables(spark, source)
    foreign_keys = materialize(_explode_check_results(t, "keys").distinct(), "keys")
    missing_id = col("parent_id").alias("missing_id")
    return unknown_keys(foreign_keys, t).select(
        "table_name", "column_name", "record_id", missing_id
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Report redelivered records and records with a duplicate email address.

    ``occurrences`` is the number of deliveries, or of stored users and records with that email.
    """
    t = open_tables(spark, source)
    key_cols = (col("target_table").alias("table_name"), "record_id")
    redelivered = _find_duplicates(t[LOAD_RECORDS].select(*key_cols))

    email = pushdown_barrier(
        get_member(parse_object_members(col("payload")), "email")
    ).alias("email")
    incoming_emails = (
        records_for(t[LOAD_RECORDS], ["users"]).select(*key_cols, email).dropna()
    )
    incoming_emails = materialize(incoming_emails.distinct(), "emails")
    duplicate_emails = _find_duplicates(
        incoming_emails.select("email").unionByName(t["users"].select("email"))
    )
    conflicts = skew_join(
        incoming_emails, duplicate_emails, "email", spread_by="record_id"
    ).drop("email")

    violations = union_with_label(
        {"record_id": redelivered, "email": conflicts}, "column_name"
    )
    return violations.select("table_name", "column_name", "record_id", "occurrences")


def _explode_check_results(t: Tables, array_col: str) -> DataFrame:
    inspected = inspect_records(records_for(t[LOAD_RECORDS]))
    return inspected.select(
        col("target_table").alias("table_name"), inline(array_col), "record_id"
    )


def _find_rule_violations(t: Tables, *rules: str) -> DataFrame:
    return (
        _explode_check_results(t, "faults").where(col("rule").isin(*rules)).distinct()
    )


def _find_duplicates(df: DataFrame) -> DataFrame:
    counts = df.groupBy(*df.columns).agg(count("*").alias("occurrences"))
    return counts.where(col("occurrences") > 1)
