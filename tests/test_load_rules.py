"""Tests for raw record validation. The malformed payloads here are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, struct

from dishlake.functions.json_text import is_json, get_member, parse_object_members
from dishlake.functions.value_forms import parse_value
from dishlake.loading import checks
from dishlake.schema import FieldType
from dishlake.sources.literals import create_literal_df
from tests.load_model import LoadReferenceModel, parse_payload
from tests.support import assert_matches_sql, make_tables, make_load_record, values


def evaluate_expression(spark, texts, expression) -> dict:
    df = create_literal_df(spark, zip(texts), "text string")
    return dict(df.select("text", expression).collect())


def test_parser_accepts_only_a_single_strict_json_object(spark):
    valid = [
        "{}",
        ' \n{"a": 1}\t',
        '{"a": {"b": [1, null]}}',
        '{"a": 1, "a": 2}',
        '{"": "}"}',
    ]
    malformed = [
        *(
            None,
            "",
            " ",
            "null",
            "1",
            '"{}"',
            "[]",
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1,}',
        ),
        *(
            '{"a": 1} x',
            '{"a": 1}{"b": 2}',
            '{"a": 1}, {"b": 2}',
            '{"a": 1}}',
            '{"a": 1}}} x',
        ),
        *(
            '{}, "b": {}',
            '{}}, "frame": {"b": {}',
            '{}}, "other": {"b": {}',
            "{'a': 1}",
            "{a: 1}",
        ),
        *('{"a": NaN}', '{"a": 01}', '{"a": +1}', '{"a": .5}', '{"a": tru, "b": 1}'),
        *('{"a": "\t"}', r'{"a": "\x"}', '{"a": [1,]}', '{"a": 1} // note', "\ufeff{}"),
    ]
    actual = evaluate_expression(
        spark, valid + malformed, parse_object_members(col("text")).isNotNull()
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)


def test_fuzzed_payloads_match_python_parser(spark):
    rng = random.Random(5)
    valid_payload = (
        '{"b": [1, {"c": null}], "a": -12.50e1, "d": "x\\"\\u00e9", "e": true}'
    )

    def mutate_payload() -> str:
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            char = rng.choice([*'{}[]",:\\ \t0-+.eE/', ""])
            text = text[:position] + char + text[position + rng.randint(0, 1) :]
        return text

    payloads = sorted({mutate_payload() for _ in range(5000)})
    members = parse_object_members(col("text"))
    actual = evaluate_expression(
        spark, payloads, struct(members.isNotNull(), get_member(members, "a"))
    )
    expected = {payload: parse_payload(payload) for payload in payloads}
    assert actual == {
        p: (parsed is not None, (parsed or {}).get("a"))
        for p, parsed in expected.items()
    }


def test_get_member_preserves_source_text(spark):
    expected = {
        '{"a": 12}': "12",
        '{"a": "12"}': "12",
        '{"a": 12.50}': "12.50",
        '{"a":1e2 }': "1e2",
        '{"a": -0}': "-0",
        '{"a": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"a": true}': "true",
        '{"a": null, "b": 1.0}': None,
        '{"a": "null", "b": 1.0}': "null",
        '{"A": 1, "b": {"a": 2}}': None,
        '{"b": [{"a": "]\\""}], "a": [1,  {"c": "}"} ]}': '[1,  {"c": "}"} ]',
        '{"\\u0061": "caf\\u00e9\\n", "b": 1.0}': "café\n",
        '{"a": 1, "a": 2}': "2",
    }
    assert (
        evaluate_expression(
            spark, expected, get_member(parse_object_members(col("text")), "a")
        )
        == expected
    )


def test_long_and_wide_payloads_are_fully_parsed(spark):
    long = '{"b": "' + '\\"x' * 200_000 + '", "a": 1.50}'
    wide = "{" + "".join(f'"k{n}": [{n}], ' for n in range(20_000)) + '"a": 1.50}'
    actual = evaluate_expression(
        spark, [long, wide], get_member(parse_object_members(col("text")), "a")
    )
    assert list(actual.values()) == ["1.50", "1.50"]


@pytest.mark.parametrize("keep_quotes", [False, True])
def test_members_after_deeply_nested_values_preserve_source_text(spark, keep_quotes):
    nested_values = ["[ " * 25 + "1.0" + "]" * 25, '{"a": [' * 100 + "]}" * 100]
    expected = {
        f'{{"x": {nested}, "a": {value}}}': (
            nested,
            value if keep_quotes else value.strip('"'),
        )
        for nested in nested_values
        for value in ("1e2", "0.0001", "1.50", '"5"')
    }
    members = parse_object_members(col("text"), keep_quotes)
    members_struct = struct(get_member(members, "x"), get_member(members, "a"))
    assert evaluate_expression(spark, expected, members_struct) == expected


def test_is_json_accepts_any_single_json_value(spark):
    valid = ["1", "null", '"a"', "[]", " {} "]
    malformed = ["", "ten off", "1 2", "1,2", "{", "NaN"]
    actual = evaluate_expression(spark, valid + malformed, is_json(col("text")))
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            FieldType.BIGINT,
            {"007": "7", "-0": "0", "-9223372036854775808": "-9223372036854775808"},
            [
                "",
                " 1",
                "1\n",
                "+1",
                "1.0",
                "1e2",
                "\u0661",
                "9223372036854775808",
                "1L",
            ],
        ),
        (FieldType.INT, {"2147483647": "2147483647"}, ["2147483648", "3000000000"]),
        (
            FieldType.SECOND_OF_DAY,
            {"0": "0", "86400": "86400"},
            ["-1", "86401", "9" * 30],
        ),
        (
            FieldType.RATING,
            {
                "4.567": "4.57",
                "-0.005": "-0.01",
                "999.994" + "9" * 60: "999.99",
                "0" * 50: "0.00",
            },
            ["999.995", "-999.995", "4.", ".5", "4,5", "1e1", "NaN", "9" * 50],
        ),
        (
            FieldType.BOOLEAN,
            {"true": "true", "false": "false"},
            ["True", "1", "yes", "true "],
        ),
        (
            FieldType.TIMESTAMP,
            {
                "2024-02-29 23:59:59.5": "2024-02-29 23:59:59.5",
                "2024-03-10 02:30:00": None,
            },
            [
                *("2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60"),
                *(
                    "2024-01-01",
                    "2024-1-1 00:00:00",
                    "2024-01-01T00:00:00",
                    "0000-01-01 00:00:00",
                ),
                *(
                    "2024-01-01 00:00:00.",
                    "2024-01-01 00:00:00.1234567",
                    "2024-01-01 00:00:00Z",
                ),
            ],
        ),
    ],
)
def test_parse_value_validates_format_and_range(spark, kind, accepted, refused):
    actual = evaluate_expression(
        spark, [*accepted, *refused], parse_value(col("text"), kind).cast("string")
    )
    expected = {text: value or text for text, value in accepted.items()}
    assert actual == expected | dict.fromkeys(refused)


@pytest.mark.parametrize("source", ["large_export", "odd_export"])
def test_checks_match_reference_model(spark, source, request):
    export = request.getfixturevalue(source)
    model = LoadReferenceModel(export)
    assert values(checks.check_not_null(spark, export)) == model.findings(
        "malformed", "not_null"
    )
    assert values(checks.check_domains(spark, export)) == model.findings(
        "too_long", "bad_value"
    )
    rows_by_id = {row["record_id"]: model.inspect(row)[0] for row in model.records}
    assert values(checks.check_load_references(spark, export)) == [
        (table, column, record_id, rows_by_id[record_id][column])
        for table, column, _, record_id in model.findings("foreign_key")
    ]
    assert_matches_sql(checks.check_unique(spark, export), "check_unique", export)


def test_length_check_counts_code_points_and_reports_duplicates_once(spark):
    too_long = make_load_record(
        2, 1, "user_cards", {"user_id": 1, "card_number": "1" * 19 + " "}
    )
    records = [
        make_load_record(
            1, 1, "user_cards", {"user_id": 1, "card_number": "\U0001f35c" * 19}
        ),
        *(too_long, too_long),
        make_load_record(3, 2, "Users", "not json"),
        make_load_record(4, 3, "catalog", None),
    ]
    tables = make_tables(spark, load_records=records)
    assert values(checks.check_domains(spark, tables)) == [
        ("user_cards", "card_number", "too_long", 2)
    ]
    assert values(checks.check_not_null(spark, tables)) == []


def test_unique_check_reports_every_record_with_duplicate_email(spark):
    records = [
        *[make_load_record(1, 1, "users", {"email": "only@example.com"})] * 2,
        make_load_record(2, 1, "users", {"email": ""}),
        make_load_record(3, 2, "users", {"email": "", "name": "n" * 300}),
        make_load_record(4, 2, "users", {"email": "Stored@example.com"}),
        *(
            make_load_record(5, 2, "users", {"email": None}),
            make_load_record(6, 2, "users", {}),
        ),
        make_load_record(7, 3, "couriers", {"email": ""}),
    ]
    users = [{"email": "stored@example.com"}, {"email": ""}, {}]
    tables = make_tables(spark, load_records=records, users=users)
    assert values(checks.check_unique(spark, tables)) == [
        ("users", "email", 2, 3),
        ("users", "email", 3, 3),
        ("users", "record_id", 1, 2),
    ]
