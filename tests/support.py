"""Test helpers for writing small input datasets, running reference SQL and comparing results."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tests.awkward import bar
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.statements import statement

# A sum this close to a rounding midpoint may round either way, depending on summation order.
FLOAT_TOLERANCE = 1e-12


def make_arrow_table(table_name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an input table from rows. Omitted columns are null; timestamps may be ISO strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]

    def coerce_value(value, field: pa.Field):
        is_timestamp_string = isinstance(value, str) and pa.types.is_timestamp(
            field.type
        )
        return datetime.fromisoformat(value) if is_timestamp_string else value

    columns = [
        [coerce_value(row.get(field.name), field) for row in records]
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.pop(table, [])), folder / f"{table}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def day(offset: int) -> str:
    """Return the ISO date ``offset`` days after 2021-01-01."""
    return (date(2021, 1, 1) + timedelta(offset)).isoformat()


def make_company_rows(*tickers: str | None) -> list[tuple]:
    """Build company list rows, all in one sector and with 30 years of dividend increases."""
    return [(ticker, "Name", "Energy", 30) for ticker in tickers]


def closes(ticker: str, close_by_day: dict[int, float]) -> list[dict]:
    return [bar(ticker, day(offset), close) for offset, close in close_by_day.items()]


def yearly(ticker: str, total_by_year: dict[int, float]) -> list[tuple]:
    """Build one dividend row per year, dated 1 March."""
    return [(ticker, f"{year}-03-01", total) for year, total in total_by_year.items()]


def run_duckdb_sql(sql: str, data_dir: str, epsilon: float = 0.0) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``, perturbing round() inputs by ``epsilon``."""
    with duckdb.connect() as connection:
        if epsilon:
            connection.execute(
                f"CREATE MACRO nudged(x, n) AS round(x + {epsilon} * (abs(x) + 1), n)"
            )
            sql = re.sub(r"\bround\(", "nudged(", sql)
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def get_reference_rows(query_name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return run_duckdb_sql(statement(query_name), data_dir).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, with dates and timestamps as ISO strings."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized = [
        tuple(v.isoformat() if isinstance(v, date) else v for v in row) for row in rows
    ]
    return sorted(normalized, key=_nulls_last)


def describe_differences(
    actual: pa.Table, expected: pa.Table, perturbed: Sequence[pa.Table] = ()
) -> str:
    """Describe the first mismatch, ignoring row order and float error; return "" if there is none.

    A value may also match the same row in a ``perturbed`` result, where a midpoint was rounded
    the other way.
    """
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns are {schemas[0]}, expected {schemas[1]}"
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_counts, expected_counts = (
        Counter(zip(*t.select(columns).to_pydict().values()))
        for t in (actual, expected)
    )
    extra, missing = (
        sorted(c.elements(), key=_nulls_last)
        for c in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if len(extra) != len(missing):
        return f"{actual.num_rows} rows, expected {expected.num_rows}: {extra[:3]} / {missing[:3]}"
    num_key_columns = sum(
        not pa.types.is_floating(field.type) for field in actual.schema
    )
    variants = defaultdict(set)
    for table in perturbed:
        for row in set(zip(*table.select(columns).to_pydict().values())) - set(
            expected_counts
        ):
            variants[row[:num_key_columns]].add(row)
    for actual_row, expected_row in zip(extra, missing):
        accepted = zip(expected_row, *variants[expected_row[:num_key_columns]])
        for name, value, candidates in zip(columns, actual_row, accepted):
            if not any(_values_match(value, candidate) for candidate in candidates):
                return f"{name} is {value}, expected {candidates[0]}, in {actual_row}"
    return ""


def assert_matches_reference(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the named reference SQL statement run on ``data_dir``."""
    actual = df.toArrow()
    expected = run_duckdb_sql(statement(query_name), data_dir)
    if describe_differences(actual, expected):
        perturbed = [
            run_duckdb_sql(statement(query_name), data_dir, eps)
            for eps in (-FLOAT_TOLERANCE, FLOAT_TOLERANCE)
        ]
        assert not (diff := describe_differences(actual, expected, perturbed)), diff


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _nulls_last(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]
