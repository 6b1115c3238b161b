"""End-to-end CLI tests, from CSV ingestion to querying the warehouse."""

import pandas as pd
import pytest

from yieldmill.catalog import all_queries
from yieldmill.cli import main
from yieldmill.sources.company_list import HEADER


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that turns kwargs into flags and returns the exit code and stdout."""

    def run_command(*args: str, **options) -> tuple[int, str]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*args, *flags]), capsys.readouterr().out

    return run_command


def test_pipeline_steps_run_individually(run, awkward_dir, tmp_path):
    raw = tmp_path / "raw"
    warehouse = tmp_path / "warehouse"
    reports = tmp_path / "reports"
    list_file = tmp_path / "list.csv"
    list_file.write_text(f"{HEADER}\nAAA,Alpha,Energy,40\nBBB,Beta,Energy,many\n")

    assert "bad_years" in run("load-list", file=list_file, output=raw)[1]
    extract_options = {
        "input": awkward_dir,
        "list_file": list_file,
        "run_date": "2026-06-06",
    }
    assert run("extract", "--dry-run", output=raw, **extract_options)[0] == 0
    assert run("build", input=raw, warehouse=warehouse, run_date="2026-06-06")[0] == 0
    assert (
        "AAA"
        in run("sql", "SELECT * FROM marts__mart_buy_signals", warehouse=warehouse)[1]
    )
    exit_code, stdout = run("check", warehouse=warehouse, output=reports)
    assert exit_code == 1 and "currency" in stdout
    assert run("freshness", input=raw, output=reports, at="2026-06-20")[0] == 0
    assert (
        run("freshness", input=raw, output=reports, at="2026-08-01T00:00+02:00")[0] == 1
    )
    assert (
        "published_rows"
        in run("publish", warehouse=warehouse, output=tmp_path / "public")[1]
    )
    assert "filled_rows" in run("document", warehouse=warehouse, output=reports)[1]


def test_refresh_writes_reports_when_checks_fail(run, awkward_dir, tmp_path):
    exit_code, stdout = run(
        "refresh", input=awkward_dir, output=tmp_path, run_date="2026-06-06"
    )
    assert exit_code == 1 and "signals" in stdout
    reports = {file.name for file in (tmp_path / "reports").iterdir()}
    assert reports == {"quality_report.parquet", "source_freshness.json"}


def test_converts_per_ticker_pandas_file_to_input_table(run, tmp_path):
    bars = pd.DataFrame(
        {"Date": pd.to_datetime(["2026-05-08"]), "Close": [9.5], "Volume": [700]}
    )
    bars.to_parquet(tmp_path / "AAA.parquet")
    run(
        "convert", "raw_prices", files=tmp_path / "AAA.parquet", output=tmp_path / "raw"
    )
    stdout = run("query", "stg_prices", input=tmp_path / "raw")[1]
    assert "|AAA|2026-05-08|NULL|NULL|NULL|9.5|700|" in stdout.replace(" ", "")


def test_rules_command_fails_on_errors_but_not_warnings(run, awkward_dir, tmp_path):
    rule = '[dated]\nrelation = "raw_prices"\ncolumn = "date"\ncheck = "not_null"\nseverity = "{}"'
    for severity, exit_code in {"warn": 0, "error": 1}.items():
        (rule_file := tmp_path / "rules.toml").write_text(rule.format(severity))
        assert (
            run("rules", rule_file=rule_file, input=awkward_dir, output=tmp_path)[0]
            == exit_code
        )
        assert pd.read_parquet(tmp_path / "rule_report.parquet").severity.tolist() == [
            severity
        ]


def test_mart_overwrites_table_at_given_location(run, awkward_dir, empty_dir, tmp_path):
    for data_dir, is_empty in {awkward_dir: False, empty_dir: True}.items():
        run("query", "mart_sectors", input=data_dir, location=tmp_path)
        assert pd.read_parquet(tmp_path / "mart_sectors.parquet").empty == is_empty


def test_extract_fails_on_empty_input(run, empty_dir, tmp_path):
    assert run("extract", input=empty_dir, output=tmp_path)[0] == 1


def test_backfill_writes_partition_for_each_quarter_start_in_range(
    run, awkward_dir, tmp_path
):
    run(
        "backfill",
        input=awkward_dir,
        output=tmp_path,
        first="2024-02-01",
        last="2024-07-01",
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("run_date=*")} == {
        "run_date=2024-04-01",
        "run_date=2024-07-01",
    }


def test_query_accepts_parameters_and_saves_result(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "dividend_cuts",
        input=awkward_dir,
        run_date="2000-01-01",
        save_in=tmp_path,
    )
    saved_df = spark.read.parquet(f"{tmp_path}/dividend_cuts.parquet")
    assert [
        (row.ticker, row.cut_year) for row in saved_df.orderBy("cut_year").collect()
    ] == [
        ("ROCKET", 1970),
        ("FLAT", 1991),
        ("AAA", 1993),
    ]
    with pytest.raises(SystemExit):
        run("query", "stg_prices", input=awkward_dir, run_date="2000-01-01")


def test_every_query_is_listed_with_a_description(run):
    lines = [line.split(maxsplit=1) for line in run("list")[1].splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        all_queries()
    )
