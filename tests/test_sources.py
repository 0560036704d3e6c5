"""Tests for conforming inputs to the declared table schemas and validating export records."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from almoner.sources.constraints import violations
from almoner.sources.export import validate_records
from almoner.sources.readers import SchemaError, conform
from almoner.sources.schemas import CONSTITUENT, GIFT
from tests.tables import RECEIVED_AT, export_record, make_df, gift, rows

IDS = {"gift_id": "G1", "constituent_id": "C1"}
ID_JSON_FIELDS = '"gift_id": "G1", "constituent_id": "C1"'


def collect_checked_records(data, payloads, table="gift") -> list:
    data.add(
        crm_export=[
            export_record(n, table, payload) for n, payload in enumerate(payloads)
        ]
    )
    return sorted(validate_records(data.table("crm_export")).collect())


def test_conform_casts_csv_input_and_fills_missing_columns(spark, tmp_path):
    path = tmp_path / "gifts.csv"
    path.write_text(
        "GIFT_ID,Constituent_Id,GIFT_DATE,GIFT_AMOUNT,OTHER\nG1,C1,2015-07-01,12.5,x\n"
    )
    now = datetime(2020, 1, 2, 3, 4)
    gifts_df = conform(spark.read.csv(str(path), header=True), GIFT, now)
    assert gifts_df.schema.simpleString() == GIFT.schema.simpleString()
    assert rows(gifts_df) == [
        ("G1", "C1", date(2015, 7, 1), 2016, 12.5, *[None] * 4, True, now)
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    schema = "constituent_id string, is_deceased boolean, research_rating string"
    [record] = conform(
        make_df(spark, schema, [("C1", None, "$25,000+")]), CONSTITUENT
    ).collect()
    assert (record.is_deceased, record.is_disqualified) == (None, False)
    assert record.research_rating_amt == 25_000
    assert record.created_at is not None and record.created_at == record.updated_at


def test_conform_rejects_input_missing_id_column(spark):
    with pytest.raises(SchemaError, match="gift_id"):
        conform(make_df(spark, "constituent_id string", []), GIFT)


def test_violations_count_null_ids_and_measure_length_in_code_points(data):
    data.add(
        gift=[gift("😀" * 10), gift("x" * 11), gift(None, gift_id=None), gift(None)]
    )
    assert set(rows(violations(data.table("gift"), GIFT).filter("violations > 0"))) == {
        ("gift", "constituent_id", "length", 1),
        ("gift", "constituent_id", "required", 2),
        ("gift", "gift_id", "required", 1),
    }


def test_defaults_apply_only_to_omitted_export_fields(data):
    explicit_nulls = {**IDS, "is_hard_credit": None, "created_at": None}
    quoted = {
        **IDS,
        "is_hard_credit": "false",
        "fiscal_year": "2018",
        "GIFT_AMOUNT": "unknown key",
    }
    records = collect_checked_records(data, [IDS, explicit_nulls, quoted])
    assert [
        (r.is_hard_credit, r.created_at, r.fiscal_year, r.reasons) for r in records
    ] == [
        (True, RECEIVED_AT, None, []),
        (None, None, None, []),
        (False, RECEIVED_AT, 2018, []),
    ]


def test_unquoted_amounts_are_parsed_without_precision_loss(data):
    amounts = ["9999999999999.99", "10000000.00", "-0.1", "7"]
    records = collect_checked_records(
        data, [f'{{{ID_JSON_FIELDS}, "gift_amount": {amount}}}' for amount in amounts]
    )
    assert [record.gift_amount for record in records] == list(map(Decimal, amounts))


def test_invalid_values_fail_type_validation(data):
    # Synthetic values, each intentionally invalid.
    invalid_values = {
        "fiscal_year": ["FY18", " 2018", "2018.0", 2018.5, 2**31, True, ""],
        "gift_amount": [
            "$1,200.00",
            "12,50",
            "1.005",
            "1e3",
            "10000000000000",
            "NaN",
            [1],
        ],
        "is_hard_credit": ["yes", "TRUE", 1],
        "gift_date": [
            "2018-02-30",
            "2018-7-1",
            "2018-07-01 10:00",
            "0000-01-01",
            "2018-07-01\n",
        ],
        "created_at": ["2018-07-01", "2018-07-01T10:00:00", "2018-07-01 24:00:00"],
    }
    cases = [
        (column, value) for column, values in invalid_values.items() for value in values
    ]
    records = collect_checked_records(
        data, [{**IDS, column: value} for column, value in cases]
    )
    assert [record.reasons for record in records] == [
        [(column, "type")] for column, _ in cases
    ]


def test_unquoted_values_are_validated_as_raw_json_text(data):
    # Synthetic payloads; all but the last are intentionally invalid.
    json_fields = [
        '"gift_id": {"a": 1}, "constituent_id": [1]',
        f'{ID_JSON_FIELDS}, "gift_amount": 1e3, "fiscal_year": 2018.0',
        f'{ID_JSON_FIELDS}, "x": 1, "x": {{"y": 2, "y": 3}},'
        r' "fund_name": "[\"7\": 1e3]", "fund_code": 1.50',
    ]
    nested, misformatted, valid = collect_checked_records(
        data, [f"{{{text}}}" for text in json_fields]
    )
    assert nested.reasons == [("gift_id", "type"), ("constituent_id", "type")]
    assert misformatted.reasons == [("fiscal_year", "type"), ("gift_amount", "type")]
    assert (valid.reasons, valid.fund_name, valid.fund_code) == (
        [],
        '["7": 1e3]',
        "1.50",
    )


def test_payload_must_be_one_complete_json_object(data):
    # Synthetic payloads, intentionally corrupted.
    valid_json = f"{{{ID_JSON_FIELDS}}}"
    malformed = [
        None,
        "",
        "null",
        "7",
        valid_json[:-1],
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    trailing_data = [
        f"{valid_json} junk",
        f"{valid_json}]",
        f"{valid_json},{valid_json}",
        valid_json + valid_json,
    ]
    trailing_data += [
        f'{valid_json},"end of payload"',
        f'{valid_json},{{"_end": ""}}]',
        f"{{{ID_JSON_FIELDS}, 1: 2}}",
    ]
    records = collect_checked_records(
        data, [*malformed, *trailing_data, f" {valid_json}\n"]
    )
    assert [r.reasons for r in records] == [[("*", "unreadable")]] * (
        len(records) - 1
    ) + [[]]


def test_record_lists_all_rule_violations(data):
    names = {"first_name": "a" * 50, "last_name": "b" * 50, "full_name": "ignored"}
    payload = {**names, "state": "abc", "gift_amount": "another table's column"}
    [record] = collect_checked_records(data, [payload], "constituent")
    assert record.reasons == [
        ("constituent_id", "required"),
        ("full_name", "length"),
        ("state", "length"),
    ]


def test_unknown_table_suppresses_other_rejection_reasons(data):
    [record] = collect_checked_records(data, [None], "Gift")
    assert record.reasons == [("*", "unknown_table")]
