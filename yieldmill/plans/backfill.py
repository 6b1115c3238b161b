"""Point-in-time backfill of buy signals, using only data dated before each run date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldmill.functions.dates import timestamp_literal
from yieldmill.models import intermediate, marts
from yieldmill.models.staging import stage_dividends, stage_prices
from yieldmill.operators.series import latest_per_key
from yieldmill.settings import last_complete_year
from yieldmill.sources.company_list import listed_tickers
from yieldmill.sources.tables import read_tables
from yieldmill.storage.journal import CommitLog
from yieldmill.storage.workspace import materialize

# Number of run dates computed per scan of the history tables. Progress is committed per batch.
DATES_PER_PASS = 24

FIGURES = (
    "current_price",
    "current_yield_pct",
    "yield_5y_avg_pct",
    "yield_premium_pct",
    "cagr_5y_pct",
)
_SCHEMA = "run_date date, ticker string, " + ", ".join(
    f"{name} double" for name in FIGURES
)


def quarter_starts(first: date, last: date) -> list[date]:
    """Return the quarter start dates between ``first`` and ``last``, inclusive."""
    years = range(first.year, last.year + 1)
    starts = [date(year, month, 1) for year in years for month in (1, 4, 7, 10)]
    return [start for start in starts if first <= start <= last]


def compute_signals_as_of(
    companies: DataFrame,
    raw_prices: DataFrame,
    raw_dividends: DataFrame,
    snapshots: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Compute the signals for all ``run_dates`` in a single scan of each history table.

    Rows are pre-aggregated by year and by the first run in which they are visible. Only these
    small aggregates are forward-filled to later runs, never the price bars or payments themselves.
    """
    run_dates = sorted(set(run_dates))
    cutoff = timestamp_literal(run_dates[-1])
    keys = ["ticker", "first_run"]

    prices = stage_prices(raw_prices.filter(F.col("date") < cutoff))
    payments = stage_dividends(raw_dividends.filter(F.col("date") < cutoff))
    partial_aggregates = intermediate.company_years(
        intermediate.annual_totals(
            _with_first_run(payments, "dividend_date", run_dates), keys
        ),
        intermediate.year_end_prices(
            _with_first_run(prices, "price_date", run_dates), keys
        ),
        keys,
    )
    cumulative_window = Window.partitionBy("ticker", "dividend_year").orderBy(
        "first_run"
    )
    years = partial_aggregates.repartition("ticker").withColumns(
        {
            "annual_dividend": F.sum("annual_dividend").over(cumulative_window),
            "price_date": F.max("price_date").over(cumulative_window),
            "year_end_price": F.last("year_end_price", ignorenulls=True).over(
                cumulative_window
            ),
        }
    )
    # A year without a price is only needed as the start or end year of a growth rate.
    min_start_year = last_complete_year(run_dates[0]) - max(
        intermediate.GROWTH_HORIZONS
    )
    is_required = F.isnotnull("year_end_price") | (
        F.col("dividend_year") >= min_start_year
    )
    summary = intermediate.market_summary(
        _forward_fill_run_dates(
            years.filter(is_required), ["ticker", "dividend_year"], run_dates
        ),
        end_year=F.year("run_date") - 1,
        keys=["ticker", "run_date"],
    )

    snapshots = snapshots.filter(F.col("extracted_at") < cutoff)
    run_snapshots = _with_first_run(snapshots, "extracted_at", run_dates)
    yields = latest_per_key(
        run_snapshots.select(*keys, "extracted_at", "dividend_yield"),
        keys,
        ["extracted_at"],
    ).withColumn("current_dividend_yield", F.col("dividend_yield") / 100)
    listed_yields = yields.join(listed_tickers(companies), "ticker")
    signals = marts.filter_buy_signals(
        _forward_fill_run_dates(listed_yields, ["ticker"], run_dates),
        summary,
        ["ticker", "run_date"],
    )
    return marts.show(signals, "run_date", "ticker", *FIGURES)


def backfill_signals(
    spark: SparkSession,
    input_dir: str,
    location: str,
    run_dates: Sequence[date],
    rerun: bool = False,
) -> DataFrame:
    """Write one ``run_date=<date>`` partition per run date and read those partitions back.

    Dates marked as finished in the commit log are skipped unless ``rerun`` is set. Writing a date
    overwrites only its own partition.
    """
    if not run_dates:
        raise ValueError("There is no run date to fill")
    commit_log = CommitLog(spark, location)
    requested = sorted(set(run_dates))
    finished = set((commit_log.last() or {}).get("finished", []))
    if rerun:
        finished -= set(map(str, requested))
        commit_log.append({"finished": sorted(finished)})
    pending = [run_date for run_date in requested if str(run_date) not in finished]

    tables = read_tables(
        spark,
        input_dir,
        "companies",
        "raw_prices",
        "raw_dividends",
        "fundamentals_history",
    )
    for start in range(0, len(pending), DATES_PER_PASS):
        batch = pending[start : start + DATES_PER_PASS]
        _write_partitions(
            materialize(compute_signals_as_of(*tables, batch)), location, batch
        )
        finished |= set(map(str, batch))
        commit_log.append({"finished": sorted(finished)})

    partition_paths = [f"{location}/run_date={run_date}" for run_date in requested]
    signals = (
        spark.read.schema(_SCHEMA)
        .option("basePath", location)
        .parquet(*partition_paths)
    )
    return signals.select("run_date", "ticker", *FIGURES)


def _with_first_run(
    rows: DataFrame, date_col: str, run_dates: Sequence[date]
) -> DataFrame:
    """Add ``first_run``, the index of the first run date after the row's date."""
    row_date = F.col(date_col).cast("date")
    first_run = F.when(row_date < run_dates[0], 0)
    for index, run_date in enumerate(run_dates[1:], start=1):
        first_run = first_run.when(row_date < run_date, index)
    return rows.withColumn("first_run", first_run)


def _forward_fill_run_dates(
    rows: DataFrame, keys: Sequence[str], run_dates: Sequence[date]
) -> DataFrame:
    """Forward-fill each row to every ``run_date`` until the key's next row supersedes it."""
    next_run = F.lead("first_run", default=len(run_dates))
    run_count = next_run.over(Window.partitionBy(*keys).orderBy("first_run")) - F.col(
        "first_run"
    )
    effective_dates = F.slice(
        F.lit(list(run_dates)), F.col("first_run") + 1, F.col("runs")
    )
    return rows.withColumn("runs", run_count).withColumn(
        "run_date", F.explode(effective_dates)
    )


def _write_partitions(
    signals: DataFrame, location: str, run_dates: Sequence[date]
) -> None:
    writer = signals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_date").parquet(location)
    # Dynamic overwrite skips dates with no rows, so clear any stale data from those partitions.
    written_dates = {
        row.run_date for row in signals.select("run_date").distinct().collect()
    }
    for run_date in set(run_dates) - written_dates:
        empty_df = signals.drop("run_date").limit(0)
        empty_df.write.mode("overwrite").parquet(f"{location}/run_date={run_date}")
