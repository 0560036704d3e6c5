"""Helpers for building small test tables and comparing results. All data is synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from almoner.functions.numbers import MONEY
from almoner.sources.readers import Sources, read_sources, read_table
from almoner.sources.schemas import (
    CONSTITUENT_CHANGE,
    CRM_EXPORT,
    DATE,
    SOURCE_TABLES,
    TIME,
)
from almoner.sources.store import TableStore

SPECS = {spec.name: spec for spec in (*SOURCE_TABLES, CONSTITUENT_CHANGE, CRM_EXPORT)}
RECEIVED_AT = datetime(2018, 7, 14, 12)

_PARSERS = {MONEY: Decimal, DATE: date.fromisoformat, TIME: datetime.fromisoformat}
_id_counter = count(1)


class DataFolder:
    """A directory holding all seven Parquet tables, initially empty and populated via ``add``."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark, self.path = spark, str(root)
        self.add(**dict.fromkeys(SPECS, ()))

    def add(self, **tables: Iterable[dict]) -> DataFolder:
        """Append dict records to each given table as one new Parquet file.

        Missing columns are null. Monetary amounts, dates and timestamps may be passed as strings.
        """
        for name, records in tables.items():
            spec, records = SPECS[name], list(records)
            columns = {
                field.name: [
                    _parsed(record.get(field.name), field.type) for record in records
                ]
                for field in spec.supplied
            }
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.table(columns, schema=to_arrow_schema(spec.input_schema))
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(table, table_dir / "_unfinished")
            (table_dir / "_unfinished").rename(
                table_dir / f"part-{next(_id_counter)}.parquet"
            )
        return self

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, SPECS[name])

    def sources(self) -> Sources:
        return read_sources(self.spark, self.path)


def person(constituent_id: str, **values) -> dict:
    """Build an eligible constituent record; ``values`` overrides the defaults."""
    flags = {"is_deceased": False, "is_disqualified": False}
    return {"constituent_id": constituent_id, **flags, **values}


def gift(constituent_id: str, year: int | None = 2016, amount=100, **values) -> dict:
    """Build a hard-credit annual gift with a unique ID; ``values`` overrides the defaults."""
    return {
        "gift_id": f"G{next(_id_counter)}",
        "constituent_id": constituent_id,
        "fiscal_year": year,
        "gift_amount": amount,
        "gift_level": "Annual",
        "is_hard_credit": True,
        **values,
    }


def contact(
    constituent_id: str,
    contact_type="Personal Visit",
    year: int | None = 2016,
    **values,
) -> dict:
    return {
        "engagement_id": f"E{next(_id_counter)}",
        "constituent_id": constituent_id,
        "engagement_type": contact_type,
        "fiscal_year": year,
        **values,
    }


def external_gift(
    constituent_id: str, organization="Org", amount=100, year=2010, **values
) -> dict:
    return {
        "ext_gift_id": f"X{next(_id_counter)}",
        "constituent_id": constituent_id,
        "organization_name": organization,
        "high_gift_amount": amount,
        "gift_year": year,
        **values,
    }


def assignment(constituent_id: str, status: str | None = "Active", **values) -> dict:
    ids = {
        "assignment_id": f"A{next(_id_counter):08d}",
        "constituent_id": constituent_id,
    }
    return {**ids, "status": status, **values}


def change(
    change_id: int, constituent_id: str, change_type: str = "upsert", **values
) -> dict:
    metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "updated_at": "2018-07-01",
    }
    return {**metadata, "constituent_id": constituent_id, **values}


def export_record(
    record_id: int, target_table: str, payload: dict | str | None, batch_no=1
) -> dict:
    return {
        "record_id": record_id,
        "batch_no": batch_no,
        "target_table": target_table,
        "received_at": RECEIVED_AT,
        "payload": (
            json.dumps(payload, default=str) if isinstance(payload, dict) else payload
        ),
    }


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame with the given schema, spread over several partitions."""
    return spark.createDataFrame(list(records), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving result order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(rows(df, *columns))


def assert_every_reader_sees(
    expected_df: DataFrame, store: TableStore, table: str
) -> None:
    """Assert a table matches ``expected_df`` via a new store reader, SQL and its published view."""
    spark = store.spark
    reader = TableStore(store.spark, store.folder.path)
    database = f"seen_{next(_id_counter)}"
    reader.publish(database)
    published_df = spark.newSession().table(f"{database}.{table}")
    for df in (reader.read(table), reader.sql(f"SELECT * FROM {table}"), published_df):
        assert (df.dtypes, row_multiset(df)) == (
            expected_df.dtypes,
            row_multiset(expected_df),
        )


def run_duckdb_query(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in an in-process DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.read_parquet(
                _files(Path(data_dir, f"{name}.parquet"))
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in set(actual.column_names) - set(exact_columns):
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
        )


def _files(table_path: Path) -> str:
    return str(table_path / "*.parquet" if table_path.is_dir() else table_path)


def _parsed(value, data_type):
    parse = _PARSERS.get(data_type)
    return parse(str(value)) if parse and value is not None else value
