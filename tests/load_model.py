"""Sequential pure-Python reference implementation of the load rules, to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from dishlake.schema import LOAD_RECORDS, TABLES, Field, FieldType
from dishlake.sources.export import EXPORTED_TABLES
from tests.support import read_column, read_rows

INTEGER_RANGES = {
    FieldType.BIGINT: range(-(2**63), 2**63),
    FieldType.INT: range(-(2**31), 2**31),
    FieldType.SECOND_OF_DAY: range(86401),
}


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def parse_payload(payload: str | None) -> dict | None:
    """Parse a flat JSON payload into raw string values, or return ``None`` if it is malformed."""
    try:
        parsed = parse_strict_json(payload or "")
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        k: v if v is None or isinstance(v, str) else json.dumps(v)
        for k, v in parsed.items()
    }


def parse_field_value(field: Field, raw_value: str):
    """Convert a raw string to the field's type, raising ``ValueError`` if it is invalid."""
    if field.kind in INTEGER_RANGES:
        if (
            re.fullmatch("-?[0-9]+", raw_value)
            and int(raw_value) in INTEGER_RANGES[field.kind]
        ):
            return int(raw_value)
    elif field.kind == FieldType.RATING:
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", raw_value) and abs(
            Decimal(raw_value)
        ) < Decimal("999.995"):
            return Decimal(raw_value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    elif field.kind == FieldType.BOOLEAN:
        if raw_value in ("true", "false"):
            return raw_value == "true"
    elif field.kind == FieldType.TIMESTAMP:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", raw_value, re.ASCII
        ):
            return datetime.strptime(
                raw_value if "." in raw_value else f"{raw_value}.0",
                "%Y-%m-%d %H:%M:%S.%f",
            )
    else:
        if field.kind == FieldType.JSON:
            parse_strict_json(raw_value)
        return raw_value
    raise ValueError(raw_value)


class LoadReferenceModel:
    """Compute the expected results of loading an export's pending records."""

    def __init__(self, folder: str):
        def explode_column(table: str, column: str) -> list[dict]:
            return [
                entry for row in read_column(folder, table, column) for entry in row
            ]

        category_links = explode_column("dishes", "categories") + explode_column(
            "commodities", "categories"
        )
        discount_links = explode_column("discounts", "targets")
        self.ids = {
            name: set(read_column(folder, name, "id")) for name in EXPORTED_TABLES
        } | {
            "categories": {link["category_id"] for link in category_links},
            "categories_to_targets": {link["link_id"] for link in category_links},
            "discount_to_targets": {link["link_id"] for link in discount_links},
        }
        self.emails = set(read_column(folder, "users", "email"))
        records_by_id = {
            row["record_id"]: row for row in read_rows(folder, LOAD_RECORDS)
        }
        self.records = [
            row
            for _, row in sorted(records_by_id.items())
            if row["target_table"] in TABLES
        ]

    def inspect(self, record: dict) -> tuple[dict, list[tuple[str, str]]]:
        """Validate a record and return its parsed row and its (column, rule) violations."""
        raw_values = parse_payload(record["payload"])
        if raw_values is None:
            return {}, [("payload", "malformed")]
        row = dict.fromkeys(TABLES[record["target_table"]].columns)
        violations = []
        for field in TABLES[record["target_table"]].load_fields:
            raw_value = raw_values.get(field.name)
            if raw_value is None:
                if field.required:
                    violations.append((field.name, "not_null"))
                if field.kind == FieldType.TIMESTAMP and field.name not in raw_values:
                    row[field.name] = datetime(2025, 1, 1)
            elif field.max_length and len(raw_value) > field.max_length:
                violations.append((field.name, "too_long"))
            else:
                try:
                    row[field.name] = parse_field_value(field, raw_value)
                    if field.parent and row[field.name] not in self.ids[field.parent]:
                        violations.append((field.name, "foreign_key"))
                except ValueError:
                    violations.append((field.name, "bad_value"))
        return row, violations

    def findings(self, *rules: str) -> list[tuple]:
        return sorted(
            (record["target_table"], column, rule, record["record_id"])
            for record in self.records
            for column, rule in self.inspect(record)[1]
            if rule in rules
        )

    def load(self) -> tuple[list[tuple], dict[str, list[tuple]]]:
        """Return each load's outcome and each table's inserted rows, with record ids appended."""
        records_by_load = defaultdict(list)
        outcomes = []
        inserted_rows = defaultdict(list)
        for record in self.records:
            records_by_load[record["batch_id"], record["target_table"]].append(record)
        existing_emails = set(self.emails)
        max_existing_ids = {
            table: max(ids, default=0) for table, ids in self.ids.items()
        }
        for (batch_id, table), records in sorted(records_by_load.items()):
            rows, violations = zip(*map(self.inspect, records), strict=True)
            n_invalid = sum(map(bool, violations))
            emails = [row["email"] for row in rows if row.get("email") is not None]
            if (
                n_invalid
                or len(set(emails)) < len(emails)
                or existing_emails.intersection(emails)
            ):
                outcomes.append(
                    (batch_id, table, len(rows), n_invalid, False, 0, None, None)
                )
                continue
            existing_emails.update(emails)
            first_id = max_existing_ids[table] + len(inserted_rows[table]) + 1
            for new_id, (row, record) in enumerate(
                zip(rows, records, strict=True), first_id
            ):
                inserted_rows[table].append(
                    (*(row | {"id": new_id}).values(), record["record_id"])
                )
            outcomes.append(
                (batch_id, table, len(rows), 0, True, len(rows), first_id, new_id)
            )
        return outcomes, inserted_rows
