"""Business settings shared by the jobs. Jobs take them as arguments; these are the defaults."""

from datetime import date

# Extraction dates of the raw tables and the landed vendor responses, respectively.
RUN_DATE = date(2026, 5, 9)
NEXT_RUN_DATE = date(2026, 6, 6)

# Years in a company's yield baseline, and consecutive annual dividend increases needed to qualify.
LOOKBACK_YEARS = 5
MIN_CONSECUTIVE_YEARS = 25

# Freshness thresholds: age in days beyond which data is stale.
WARN_AFTER_DAYS = 7
ERROR_AFTER_DAYS = 30

# Valid sector names for the company list.
ACCEPTED_SECTORS = (
    "Health Care",
    "Information Technology",
    "Financials",
    "Materials",
    "Industrials",
    "Consumer Staples",
    "Consumer Discretionary",
    "Energy",
    "Utilities",
    "Real Estate",
)


def last_complete_year(run_date: date) -> int:
    """Return the latest calendar year with complete dividend data as of ``run_date``."""
    return run_date.year - 1
