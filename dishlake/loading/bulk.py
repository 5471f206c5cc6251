"""Bulk loading of raw records into a store.

A load is the deduplicated records of one ``batch_id`` and ``target_table``. It is accepted or
rejected atomically. The result is equivalent to applying the loads sequentially in batch order, but
all loads are validated, assigned ids and written together. The store has three audit tables:

- ``loads``: one row per load, with its outcome and assigned id range.
- ``loaded_records``: the id assigned to each accepted record.
- ``rejected_records``: every other record, with the load's rejection ``reason`` and the record's
  own validation errors in ``faults``.

The audit tables are written in the same commit as the data. Reruns are idempotent: they skip the
records listed there, so a batch is never loaded twice. A record that arrives after its load was
processed is rejected as ``late``, which is logged and reported by ``build_load_report``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    when,
)

from dishlake.defaults import PERIOD_END
from dishlake.functions.json_text import has_member, get_member
from dishlake.loading.append import default_value
from dishlake.loading.records import (
    fault_struct,
    inspect_records,
    records_for,
    unknown_keys,
    without_copies,
)
from dishlake.operators.claims import find_rejected_claimants
from dishlake.operators.joins import skew_join
from dishlake.operators.serial_ids import assign_serial_ids
from dishlake.parallel import run_parallel
from dishlake.schema import LOAD_RECORDS, TABLES, Field
from dishlake.sources.scratch import materialize, scratch_scope
from dishlake.sources.store import (
    Store,
    build_sequence_metadata,
    get_or_create_working_copy,
)
from dishlake.sources.tables import Tables, open_tables

LOADS = "loads"
LOADED = "loaded_records"
REJECTED = "rejected_records"
AUDIT_TABLES = (LOADS, LOADED, REJECTED)
LOAD_KEY = ["batch_id", "target_table"]

log = logging.getLogger(__name__)


def bulk_load_batches(
    spark: SparkSession, export: str, location: str | None = None
) -> DataFrame:
    """Load an export's pending records into a working copy of it; return one row per load."""
    return _load_export(spark, export, location, TABLES).read(LOADS)


def bulk_load_orders(
    spark: SparkSession, export: str, location: str | None = None
) -> DataFrame:
    """Load only the order batches; return the appended orders with their ``record_id``."""
    store = _load_export(spark, export, location, ["delivery_orders"])
    return get_loaded_rows(store, "delivery_orders")


def bulk_load_users(
    spark: SparkSession, export: str, location: str | None = None
) -> DataFrame:
    """Load only the user batches; return the appended users with their ``record_id``."""
    return get_loaded_rows(_load_export(spark, export, location, ["users"]), "users")


def _load_export(
    spark: SparkSession,
    export: str,
    location: str | None,
    target_tables: Collection[str],
) -> Store:
    store = get_or_create_working_copy(spark, export, location)
    load_records(store, open_tables(spark, export)[LOAD_RECORDS], target_tables)
    return store


def get_loaded_rows(store: Store, table: str) -> DataFrame:
    """Return the rows of a table that came from bulk loads, with their ``record_id``."""
    id_mapping = records_for(store.read(LOADED), [table]).select("id", "record_id")
    return store.table(table).join(id_mapping, "id")


def build_load_report(store: Store) -> DataFrame:
    """Return each load's outcome and its count of rejected late arrivals (``late_records``)."""
    late_by_load = _filter_late_records(store.read(REJECTED)).groupBy(*LOAD_KEY)
    late_counts = late_by_load.agg(count("*").alias("late_records"))
    return (
        store.read(LOADS).join(late_counts, LOAD_KEY, "left").fillna(0, "late_records")
    )


def _filter_late_records(rejected: DataFrame) -> DataFrame:
    return rejected.where(col("reason") == "late")


def load_records(
    store: Store,
    records: DataFrame,
    target_tables: Collection[str] = TABLES,
    load_time: datetime = PERIOD_END,
) -> None:
    """Validate the new records for ``target_tables`` and append the accepted loads in one commit.

    Foreign keys must reference rows that existed in the store before this call. Omitted timestamps
    default to ``load_time``, and other omitted columns to null.
    """
    pending = _filter_unprocessed_records(
        store, without_copies(records_for(records, target_tables))
    )
    with scratch_scope(store.spark):
        outputs, next_ids = _build_rows_to_append(
            store, pending, target_tables, load_time
        )
        staged = run_parallel(
            store.spark, lambda table: store.stage(table, outputs[table]), outputs
        )
    if LOADS in store and (
        late_count := _filter_late_records(store.read_staged(staged[REJECTED])).count()
    ):
        log.warning(
            "%d records came after their loads were decided, and are left out",
            late_count,
        )
    store.commit(append=staged.values(), notes=build_sequence_metadata(next_ids))


def _build_rows_to_append(
    store: Store,
    pending: DataFrame,
    target_tables: Collection[str],
    load_time: datetime,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Return the new rows for the target and audit tables, and the next id of each sequence."""
    inspected = materialize(inspect_records(pending), "inspected")
    errors = materialize(
        _collect_errors_by_record(inspected, Tables(store.table), target_tables),
        "faults",
    )
    loads = materialize(
        _validate_loads(store, inspected, errors, "users" in target_tables), "loads"
    )

    reasons = loads.select(*LOAD_KEY, "reason")
    validated = skew_join(
        inspected.drop("faults"), reasons, LOAD_KEY, spread_by="record_id"
    )
    accepted, next_ids = _assign_ids(store, validated.where(col("reason").isNull()))
    rejected = validated.where(col("reason").isNotNull()).select(
        *pending.columns, "reason"
    )

    outputs = {
        table: _build_typed_rows(accepted, table, load_time) for table in next_ids
    } | {
        LOADS: _build_load_outcomes(loads, accepted),
        LOADED: accepted.select("record_id", *LOAD_KEY, "id"),
        REJECTED: rejected.join(errors.drop(*LOAD_KEY), "record_id", "left"),
    }
    return outputs, next_ids


def _filter_unprocessed_records(store: Store, records: DataFrame) -> DataFrame:
    if LOADS not in store:
        return records
    processed_ids = (
        store.read(LOADED)
        .select("record_id")
        .union(store.read(REJECTED).select("record_id"))
    )
    return records.join(processed_ids, "record_id", "left_anti")


def _collect_errors_by_record(
    inspected: DataFrame, tables: Tables, target_tables: Collection[str]
) -> DataFrame:
    """Return each invalid record with its errors in ``faults``, at most one per column."""
    record_key = (*LOAD_KEY, "record_id")
    unmatched_keys = unknown_keys(
        inspected.select(*record_key, inline("keys")), tables, target_tables
    )
    foreign_key_error = fault_struct(col("column_name"), lit("foreign_key"))
    return (
        inspected.select(*record_key, explode("faults").alias("fault"))
        .union(unmatched_keys.select(*record_key, foreign_key_error))
        .groupBy(*record_key)
        .agg(sort_array(collect_list("fault")).alias("faults"))
    )


def _validate_loads(
    store: Store, inspected: DataFrame, errors: DataFrame, check_emails: bool
) -> DataFrame:
    """Return each load's ``records``, ``bad_records`` and rejection ``reason``, null if accepted."""
    invalid_counts = errors.groupBy(*LOAD_KEY).agg(count("*").alias("bad_records"))
    loads = (
        inspected.groupBy(*LOAD_KEY)
        .agg(count("*").alias("records"))
        .join(invalid_counts.withColumn("reason", lit("bad_records")), LOAD_KEY, "left")
        .fillna(0, "bad_records")
    )
    if LOADS in store:
        loads = _mark_rejected(loads, store.read(LOADS), "late")
    if check_emails:
        valid_loads = (
            records_for(loads, ["users"])
            .where(col("reason").isNull())
            .select(*LOAD_KEY)
        )
        users = records_for(inspected, ["users"])
        candidates = skew_join(
            users, valid_loads, LOAD_KEY, "left_semi", spread_by="record_id"
        )
        loads = _mark_rejected(
            loads,
            _find_email_conflicts(candidates, store.table("users")),
            "email_clash",
        )
    return loads


def _mark_rejected(
    loads: DataFrame, loads_to_reject: DataFrame, reason: str
) -> DataFrame:
    rejections = loads_to_reject.select(*LOAD_KEY, lit(reason).alias("mark"))
    joined = loads.join(rejections, LOAD_KEY, "left")
    return joined.withColumn("reason", coalesce("mark", "reason")).drop("mark")


def _find_email_conflicts(
    candidates: DataFrame, existing_users: DataFrame
) -> DataFrame:
    """Return the user loads that violate email uniqueness.

    An email conflicts if it is duplicated within the load, already exists in the store, or belongs
    to an earlier accepted load.
    """
    email = get_member(col("members"), "email").alias("email")
    email_counts = (
        candidates.select("batch_id", email)
        .dropna()
        .groupBy("batch_id", "email")
        .count()
    )
    existing_emails = existing_users.select(
        "email", lit(True).alias("stored")
    ).distinct()
    is_duplicate = (col("count") > 1) | col("stored").isNotNull()
    emails = skew_join(
        email_counts, existing_emails, "email", "left", spread_by="batch_id"
    )
    emails = materialize(
        emails.select("batch_id", "email", is_duplicate.alias("blocked")), "emails"
    )

    blocked_batches = emails.where("blocked").select("batch_id").distinct()
    eligible_emails = skew_join(
        emails, blocked_batches, "batch_id", "left_anti", spread_by="email"
    )
    conflicting_batches = find_rejected_claimants(
        eligible_emails.selectExpr("batch_id AS claimant", "email AS resource")
    )
    return blocked_batches.union(conflicting_batches).withColumn(
        "target_table", lit("users")
    )


def _assign_ids(store: Store, accepted: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the records with an assigned ``id``, and the next id of each table that receives rows.

    A single sort numbers the records of all tables; each table's range is then offset to continue
    its id sequence.
    """
    sort_columns = ["target_table", "batch_id", "record_id"]
    numbered = assign_serial_ids(
        accepted.select(*sort_columns, "members"), sort_columns, name="position"
    ).rows
    table_ranges = (
        numbered.groupBy("target_table").agg(F.min("position"), count("*")).collect()
    )
    first_ids = store.next_ids(table for table, _, _ in table_ranges)
    id_offset = lit(0)
    for table, first_position, _ in table_ranges:
        is_table = col("target_table") == table
        id_offset = when(is_table, first_ids[table] - first_position).otherwise(
            id_offset
        )
    next_ids = {
        table: first_ids[table] + row_count for table, _, row_count in table_ranges
    }
    return numbered.withColumn("id", col("position") + id_offset), next_ids


def _build_typed_rows(
    accepted: DataFrame, table: str, load_time: datetime
) -> DataFrame:
    members = col("members")

    def build_column(field: Field) -> Column:
        default = default_value(field, load_time)
        if not field.loadable:
            return default
        typed_value = get_member(members, field.name).cast(field.data_type)
        return when(has_member(members, field.name), typed_value).otherwise(default)

    columns = [
        build_column(field).alias(field.name) for field in TABLES[table].fields[1:]
    ]
    return records_for(accepted, [table]).select("id", *columns)


def _build_load_outcomes(loads: DataFrame, accepted: DataFrame) -> DataFrame:
    id_ranges = accepted.groupBy(*LOAD_KEY).agg(
        count("*").alias("rows_loaded"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return (
        loads.where(~col("reason").eqNullSafe("late"))
        .select(
            *LOAD_KEY,
            "records",
            "bad_records",
            col("reason").isNull().alias("accepted"),
        )
        .join(id_ranges, LOAD_KEY, "left")
        .fillna(0, "rows_loaded")
    )
