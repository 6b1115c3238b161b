"""Tests for reading the company list, mixed-schema files and vendor responses."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward import responses
from tests.support import collect_sorted_rows, write_tables
from yieldmill.models.queries import stg_dividends
from yieldmill.plans.extraction import NoPricesExtracted, run_extraction
from yieldmill.plans.queries import extract_dry_run
from yieldmill.settings import NEXT_RUN_DATE
from yieldmill.sources import mixed_files, vendor
from yieldmill.sources.company_list import HEADER, load_company_list, read_list_file
from yieldmill.sources.mixed_files import read_mixed_files
from yieldmill.sources.schemas import SCHEMAS, SchemaMismatch
from yieldmill.sources.tables import read_table, read_tables

DIVIDEND_SCHEMA = SCHEMAS["raw_dividends"]


def test_every_line_is_skipped_accepted_or_rejected(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "company_list_lines")
    accepted_df, rejected_df = load_company_list(lines_df, str(tmp_path))
    skipped = [
        (line_no,) for line_no, text in lines_df.collect() if text in ("", HEADER)
    ]
    processed = (
        collect_sorted_rows(accepted_df, "line_no")
        + collect_sorted_rows(rejected_df, "line_no")
        + skipped
    )
    assert sorted(processed) == collect_sorted_rows(lines_df, "line_no")
    assert ("AAA", 'Alpha, "the first"', "Energy", 31) in collect_sorted_rows(
        accepted_df.drop("line_no")
    )
    reason_counts = dict(rejected_df.groupBy("reason").count().collect())
    assert reason_counts == {"bad_years": 4, "malformed_record": 4}


def test_list_file_preserves_line_numbers_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "200")
    lines = [
        HEADER,
        "",
        *[f"T{number},Name,Energy,{number}" for number in range(100, 0, -1)],
    ]
    file = tmp_path / "list.csv"
    file.write_text("\r\n".join(lines), encoding="utf-8-sig")
    assert collect_sorted_rows(read_list_file(spark, str(file))) == list(
        enumerate(lines, start=1)
    )


def test_mixed_schema_files_are_read_as_one_table(spark, tmp_path):
    noon = datetime(2020, 1, 2, 12)
    files = {
        "nanos": {
            "ticker": ["N"],
            "date": pa.array([-1], pa.timestamp("ns")),
            "amount": [1],
        },
        "odd [name]": {
            "Ticker": ["C"],
            "Date": pa.array([noon], pa.timestamp("ms")),
            "A B": [0],
        },
        "zoned": {
            "ticker": ["Z"],
            "date": [noon.replace(tzinfo=UTC)],
            "amount": [None],
        },
        "KEYLESS": {"date": [noon.date()], "AMOUNT": pa.array([0.5], pa.float32())},
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    legacy_table = pa.table({"ticker": ["L"], "date": [noon]})
    pq.write_table(
        legacy_table, tmp_path / "legacy.parquet", use_deprecated_int96_timestamps=True
    )
    combined_df = read_mixed_files(
        spark, str(tmp_path), DIVIDEND_SCHEMA, key_from_file_name="ticker"
    )
    assert collect_sorted_rows(combined_df) == [
        ("C", "2020-01-02T12:00:00", None),
        ("KEYLESS", "2020-01-02T00:00:00", 0.5),
        ("L", "2020-01-02T12:00:00", None),
        ("N", "1969-12-31T23:59:59.999999", 1.0),
        ("Z", "2020-01-02T12:00:00", None),
    ]


def test_empty_folder_is_read_as_empty_table(spark, tmp_path):
    df = read_mixed_files(spark, str(tmp_path), DIVIDEND_SCHEMA)
    assert (df.columns, df.count()) == (DIVIDEND_SCHEMA.names, 0)


def test_validated_read_casts_pandas_types(spark, tmp_path):
    timestamps = pa.array([datetime(2020, 1, 2)], pa.timestamp("ns"))
    columns = {"ticker": ["A"], "date": timestamps, "amount": [2]}
    pq.write_table(pa.table(columns), tmp_path / "raw_dividends.parquet")
    assert collect_sorted_rows(stg_dividends(spark, str(tmp_path))) == [
        ("A", "2020-01-02", 2.0)
    ]


@pytest.mark.parametrize("amount", [{}, {"amount": ["much"]}])
def test_validated_read_rejects_missing_or_incompatible_column(spark, tmp_path, amount):
    columns = {"ticker": ["A"], "date": [date(2020, 1, 2)]}
    folder = tmp_path / "raw_dividends.parquet"
    folder.mkdir()
    pq.write_table(pa.table({**columns, "amount": [1.0]}), folder / "first.parquet")
    assert stg_dividends(spark, str(tmp_path)).count() == 1
    pq.write_table(pa.table({**columns, **amount}), folder / "second.parquet")
    with pytest.raises(SchemaMismatch, match="second.parquet.* amount"):
        stg_dividends(spark, str(tmp_path))


def test_schemas_are_grouped_by_folder_instead_of_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mixed_files, "MAX_EXCEPTIONS", 1)
    for folder, amount in {"whole": 1, "fractional": 0.5}.items():
        (tmp_path / folder).mkdir()
        for number in range(5):
            pq.write_table(
                pa.table({"amount": [amount]}), tmp_path / folder / f"{number}.parquet"
            )
    combined_df = read_mixed_files(spark, str(tmp_path), DIVIDEND_SCHEMA)
    assert collect_sorted_rows(combined_df, "amount") == [(0.5,)] * 5 + [(1.0,)] * 5


def test_read_table_discovers_partition_columns(spark, table, tmp_path):
    payments_df = table(
        "raw_dividends", ("A", "2020-01-02", 1.0), ("7", "2020-01-03", 2.0)
    )
    payments_df.write.partitionBy("ticker").parquet(f"{tmp_path}/raw_dividends.parquet")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "raw_dividends")
    ) == collect_sorted_rows(payments_df)


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_duplicate_json_keys_use_last_value_regardless_of_session_config(
    answer, configure, allowed
):
    configure("spark.sql.variant.allowDuplicateKeys", allowed)
    info = '{"longName": "Old", "officers": {"a": 1, "a": 2}, "longName": "New"}'
    input_tables = {
        "companies": [("A",)],
        "vendor_responses": responses(1, "A", info=info),
    }
    assert [row[:2] for row in answer("extract_fundamentals", **input_tables)] == [
        ("A", "New")
    ]


@pytest.mark.parametrize(
    "unpack", ["unpack_prices", "unpack_dividends", "flatten_snapshots"]
)
def test_failed_write_leaves_all_raw_tables_unchanged(
    spark, awkward_dir, tmp_path, monkeypatch, unpack
):
    def collect_raw_tables() -> list[list[tuple]]:
        names = ("raw_prices", "raw_dividends", "raw_fundamentals")
        return [
            collect_sorted_rows(df) for df in read_tables(spark, str(tmp_path), *names)
        ]

    run_extraction(spark, awkward_dir, str(tmp_path), NEXT_RUN_DATE)
    tables_before = collect_raw_tables()
    original_unpack = getattr(vendor, unpack)
    error_expr = F.raise_error(F.concat(F.lit("lost "), "ticker")).cast("string")
    monkeypatch.setattr(
        vendor,
        unpack,
        lambda *args: original_unpack(*args).withColumn("ticker", error_expr),
    )
    with pytest.raises(PySparkException):
        run_extraction(spark, awkward_dir, str(tmp_path), NEXT_RUN_DATE, dry_run=True)
    assert collect_raw_tables() == tables_before and all(tables_before)


def test_extracted_bars_are_split_by_year_and_can_be_overwritten(
    spark, sample_dir, tmp_path
):
    run_extraction(spark, sample_dir, str(tmp_path), NEXT_RUN_DATE)
    bars_df = read_table(spark, str(tmp_path), "raw_prices")
    years_per_file_df = bars_df.groupBy(F.input_file_name()).agg(
        F.count_distinct(F.year("date")).alias("years")
    )
    assert set(collect_sorted_rows(years_per_file_df, "years")) == {(1,)}
    write_tables(tmp_path, raw_prices=[("NEW",)])
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "raw_prices"), "ticker"
    ) == [("NEW",)]


def test_extraction_is_atomic_per_company(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result = run_extraction(spark, awkward_dir, str(tmp_path), NEXT_RUN_DATE)
        assert result.row_counts == {
            "raw_prices": 5,
            "raw_dividends": 9,
            "raw_fundamentals": 3,
        }
    stored_df = read_table(spark, str(tmp_path), "raw_fundamentals")
    assert collect_sorted_rows(stored_df, "ticker", "currency") == [
        ("AAA", None),
        ("BBB", "USD"),
        ("FLAT", "USD"),
    ]
    failed_feeds = dict(result.failed.collect())
    assert [failed_feeds[ticker] for ticker in ("CUT", "DDD", "CCC", "ZERO")] == [
        "prices",
        "dividends",
        "info",
        "info",
    ]


def test_extraction_without_prices_writes_nothing_but_dry_run_reports(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        companies=[("AAA",)],
        company_list_lines=[(1, "AAA,Alpha,Energy,30")],
        vendor_responses=responses(1, "AAA", dividends='[["2025-01-01", 1]]'),
    )
    with pytest.raises(NoPricesExtracted):
        run_extraction(spark, data_dir, str(tmp_path / "out"), NEXT_RUN_DATE)
    assert not any(path.is_file() for path in Path(tmp_path, "out").rglob("*"))
    assert collect_sorted_rows(extract_dry_run(spark, data_dir)) == [
        (1, "AAA", "loaded", 0, 1)
    ]
