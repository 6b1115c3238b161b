"""Metadata for the twelve warehouse relations and their lineage from the raw tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.models import intermediate, marts, staging
from yieldmill.session import run_concurrently
from yieldmill.settings import LOOKBACK_YEARS, RUN_DATE, last_complete_year
from yieldmill.sources.company_list import filter_qualifying_companies
from yieldmill.sources.tables import read_table
from yieldmill.storage.workspace import materialize


class Relations(Protocol):
    """Interface for looking up a DataFrame by name in models, a warehouse or a dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Relation:
    """A relation's layer, description and sort order (``-`` prefix for descending)."""

    layer: str
    description: str
    order: tuple[str, ...] = ()

    @property
    def stored_as(self) -> str:
        return "table" if self.layer in ("seed", "marts") else "view"

    def present(self, df: DataFrame) -> DataFrame:
        """Apply this relation's sort order to the stored rows, with nulls last."""
        sort_columns = [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in self.order
        ]
        return df.orderBy(*sort_columns) if sort_columns else df


RELATIONS = {
    "companies": Relation("seed", "The hand-kept list of companies"),
    "stg_prices": Relation("staging", "Daily bars with a positive close"),
    "stg_dividends": Relation("staging", "Payments with a positive amount"),
    "stg_fundamentals": Relation("staging", "Vendor snapshots of listed companies"),
    "int_annual_dividends": Relation(
        "intermediate", "Dividends per year and their growth"
    ),
    "int_dividend_cagr": Relation(
        "intermediate", "Five- and ten-year compound dividend growth"
    ),
    "int_yield_history": Relation(
        "intermediate", "Yearly yields and their rolling mean"
    ),
    "mart_company_overview": Relation(
        "marts",
        "Price, valuation, yield and growth of every company",
        ("sector", "ticker"),
    ),
    "mart_dividend_growth": Relation(
        "marts", "Long-term and recent dividend growth", ("-cagr_5y_pct", "ticker")
    ),
    # Written sorted by the unrounded ratio, so file position breaks ties between rounded values.
    "mart_valuation": Relation(
        "marts",
        "Valuation multiples against the sector's medians",
        ("sector", "trailing_pe", "_metadata.file_name", "_metadata.row_index"),
    ),
    "mart_sectors": Relation(
        "marts", "A profile of each sector", ("-company_count", "sector")
    ),
    "mart_buy_signals": Relation(
        "marts",
        "Companies that yield more than their own mean",
        ("-yield_premium_pct", "ticker"),
    ),
}
MARTS = tuple(name for name, relation in RELATIONS.items() if relation.layer == "marts")

# Upstream steps shared by several marts, and the subset each mart depends on.
SHARED_STEPS = ("stg_fundamentals", "annual_totals", "year_end_prices")
STEPS_BY_MART = {
    "mart_company_overview": SHARED_STEPS,
    "mart_dividend_growth": ("stg_fundamentals", "annual_totals"),
    "mart_valuation": ("stg_fundamentals",),
    "mart_sectors": ("stg_fundamentals", "annual_totals"),
    "mart_buy_signals": SHARED_STEPS,
}


class Models:
    """Lazy DataFrames for the relations over one set of raw tables: ``models["mart_sectors"]``.

    ``source`` loads a raw table by name and is called only for the tables that are needed. Raw
    tables can also be looked up by name on this object.
    ``lookback_years`` is the window size of the rolling mean yield. If ``min_years`` is set, the
    marts exclude companies with fewer consecutive dividend increases in the company list.
    """

    def __init__(
        self,
        source: Callable[[str], DataFrame],
        run_date: date,
        lookback_years: int = LOOKBACK_YEARS,
        min_years: int | None = None,
    ):
        self._source = source
        self._end_year = last_complete_year(run_date)
        self._lookback_years = lookback_years
        self._min_years = min_years

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
    ) -> "Models":
        """Create models that read their raw tables from ``data_dir``."""
        return cls(partial(read_table, spark, data_dir), run_date)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name) if name in RELATIONS else self._source(name)

    def share_steps(
        self,
        names: Sequence[str] = SHARED_STEPS,
        store: Callable[[str, DataFrame], DataFrame] = lambda _, df: materialize(df),
    ) -> "Models":
        """Materialize small, reused steps so that the raw tables are scanned only once.

        Call this before accessing any relation that depends on them.
        """
        if steps := {name: getattr(self, name) for name in names}:
            spark = steps[names[0]].sparkSession
            materialized = run_concurrently(
                spark, lambda name: store(name, steps[name]), names
            )
            vars(self).update(zip(names, materialized))
        return self

    @cached_property
    def companies(self) -> DataFrame:
        return self._source("companies")

    @cached_property
    def stg_prices(self) -> DataFrame:
        return staging.stage_prices(self._source("raw_prices"))

    @cached_property
    def stg_dividends(self) -> DataFrame:
        return staging.stage_dividends(self._source("raw_dividends"))

    @cached_property
    def stg_fundamentals(self) -> DataFrame:
        qualifying = filter_qualifying_companies(self.companies, self._min_years)
        return staging.stage_fundamentals(self._source("raw_fundamentals"), qualifying)

    @cached_property
    def annual_totals(self) -> DataFrame:
        return intermediate.annual_totals(self.stg_dividends)

    @cached_property
    def year_end_prices(self) -> DataFrame:
        return intermediate.year_end_prices(self.stg_prices)

    @cached_property
    def market_summary(self) -> DataFrame:
        years = intermediate.company_years(self.annual_totals, self.year_end_prices)
        return intermediate.market_summary(years, self._end_year, self._lookback_years)

    @cached_property
    def int_annual_dividends(self) -> DataFrame:
        return intermediate.with_yearly_growth(self.annual_totals)

    @cached_property
    def int_dividend_cagr(self) -> DataFrame:
        return intermediate.dividend_cagr(self.annual_totals, self._end_year)

    @cached_property
    def int_yield_history(self) -> DataFrame:
        totals = self.annual_totals
        prices = self.year_end_prices
        return intermediate.yield_history(totals, prices, self._lookback_years)

    @cached_property
    def mart_company_overview(self) -> DataFrame:
        return marts.company_overview(self.stg_fundamentals, self.market_summary)

    @cached_property
    def mart_dividend_growth(self) -> DataFrame:
        annual_dividends = self.int_annual_dividends
        return marts.dividend_growth(
            self.stg_fundamentals, annual_dividends, self._end_year
        )

    @cached_property
    def mart_valuation(self) -> DataFrame:
        return marts.valuation(self.stg_fundamentals)

    @cached_property
    def mart_sectors(self) -> DataFrame:
        return marts.sectors(self.stg_fundamentals, self.int_dividend_cagr)

    @cached_property
    def mart_buy_signals(self) -> DataFrame:
        return marts.buy_signals(self.stg_fundamentals, self.market_summary)
