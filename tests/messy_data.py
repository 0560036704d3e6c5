"""Small synthetic versions of all seven tables, with deliberate data quality issues.

The data includes nulls in any optional column, exact and conflicting duplicates, tied dates,
misspelled codes, orphan records, and a hot key: one constituent owns about a third of every table.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.tables import SPECS, export_record

HOT_PERSON = "C07"
_NAMES = ("Ada", "ada ", "Bo", "Émile", "ÉMILE", "Zoë", "李", "😀", "")
_ORGANIZATIONS = (
    *(
        f"{stem} {suffix}"
        for stem in ("Alder", "Birch", "Cedar")
        for suffix in ("College", "Trust")
    ),
    "Alder  college ",
    "The Long Meadow Foundation",
    "The Long Meadow Foundations",
    "ab",
)
_AMOUNTS = (
    "0",
    "-50",
    "0.01",
    "33.33",
    "100",
    "999.99",
    "1000",
    "9999.99",
    "10000",
    "750000",
)


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_timestamp() -> datetime:
        return datetime(2008, 6, 30, 23, 59, 59) + timedelta(
            days=183 * rng.randrange(22)
        )

    def generate_date() -> date:
        valid_date = date(2006, 7, 1) + timedelta(
            days=73 * rng.randrange(64) + rng.randrange(2)
        )
        return rng.choices([valid_date, date(1900, 1, 1)], [50, 1])[0]

    def one_of(*values):
        return lambda: rng.choice(values)

    generators_by_column = {
        "constituent_id": lambda: f"C{rng.randrange(60):02d}",
        "first_name": one_of(*_NAMES),
        "last_name": one_of(*_NAMES),
        "class_year": one_of(0, 1990, 1990, 2012, 9999),
        "primary_email": lambda: rng.choice(["p%d@example.org", " P%d@Example.org"])
        % rng.randrange(12),
        "city": one_of("Ashby", "ashby", "Brook"),
        "state": one_of("AA", "aa", "BB"),
        "is_deceased": one_of(*[False] * 9, True),
        "is_disqualified": one_of(*[False] * 9, True),
        "research_rating": one_of(
            "$500,000-999,999", " 25,000 +", "$1M+", "Under $10,000", ""
        ),
        "research_rating_amt": one_of("0", "25000", "499999.99", "500000", "1000000"),
        "fiscal_year": one_of(1900, *range(2006, 2020)),
        "gift_year": one_of(*range(2004, 2020)),
        "fund_code": one_of("F1", "F1", "F2", "f2", "F3", "F4", "F5", "F6"),
        "is_hard_credit": one_of(*[True] * 5, False),
        "organization_name": one_of(*_ORGANIZATIONS),
    }
    generators_by_type = {
        "string": one_of("Kim", "kim", "Lee", "Noor"),
        "boolean": one_of(True, False),
        "date": generate_date,
        "timestamp_ntz": generate_timestamp,
        "decimal(15,2)": one_of(*_AMOUNTS),
    }

    def generate_record(table: str, id_pool_size: int) -> dict:
        record = {}
        for field in SPECS[table].supplied:
            if field.name in generators_by_column:
                value = generators_by_column[field.name]()
            elif field.required:
                value = f"{table[0].upper()}{rng.randrange(id_pool_size)}"
            elif field.codes:
                value = rng.choice(
                    [*field.codes * 4, field.codes[0].lower() + " ", "Other", ""]
                )
            else:
                value = generators_by_type[field.type.simpleString()]()
            record[field.name] = (
                None if not field.required and rng.random() < 0.06 else value
            )
        if rng.random() < 1 / 3:
            record["constituent_id"] = HOT_PERSON
        return record

    def add_duplicates(records: list[dict]) -> list[dict]:
        records += rng.choices(records, k=len(records) // 8)
        rng.shuffle(records)
        return records

    def generate_change(change_id: int) -> dict:
        overrides = {"constituent_type": "Friend", "research_rating_amt": None}
        change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "Delete"])
        metadata = {
            "change_id": change_id,
            "change_type": change_type,
            "updated_at": generate_timestamp(),
        }
        return {**generate_record("constituent", 1), **overrides, **metadata}

    def generate_export_record(record_id: int) -> dict:
        table, batch_no = rng.choice(list(row_counts)), 1 + record_id % 4
        fields = {
            k: v
            for k, v in generate_record(table, 999).items()
            if "_id" in k or rng.random() < 0.8
        }
        payload = json.dumps(fields, default=str)
        # Even-numbered batches are valid. Deliberately corrupt some records in the odd ones.
        if batch_no % 2 and rng.random() < 0.5:
            corrupted = {
                **fields,
                rng.choice(list(fields)): rng.choice(["n/a", "x" * 600, None]),
            }
            payload = rng.choice(
                [corrupted, corrupted, corrupted, payload[:-5], "", None]
            )
            table = rng.choices([table, "unheard_of"], [9, 1])[0]
        return export_record(record_id, table, payload, batch_no)

    row_counts = {
        "constituent": 120,
        "gift": 700,
        "engagement": 300,
        "external_giving": 400,
        "prospect_assignment": 60,
    }
    tables = {
        table: add_duplicates(
            [generate_record(table, row_count * 8) for _ in range(row_count)]
        )
        for table, row_count in row_counts.items()
    }
    change_ids = rng.sample(range(-(2**62), 2**62, 2**20), 150)
    tables["constituent_change"] = add_duplicates(
        [generate_change(change_id) for change_id in change_ids]
    )
    tables["crm_export"] = [
        generate_export_record(record_id) for record_id in range(200)
    ]
    return tables
