"""CSV ingestion and deduplicated views of the manually maintained company list.

Spark's CSV reader silently accepts stray quotes and padded numbers. In a manually edited file such
lines should be rejected for correction, so each line is validated against a strict format.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldmill.operators.ordered import running_totals
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.storage.workspace import materialize, write_outputs

_COLUMNS = SCHEMAS["companies"]
HEADER = ",".join(_COLUMNS.names)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = r"\A" + ",".join([_FIELD] * len(_COLUMNS)) + r"\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


class CompanyList(NamedTuple):
    """Parsed rows with their ``line_no``, and rejected lines with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def read_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a CSV file, or from a directory of CSV files in filename order."""
    lines = spark.read.text(path).select(
        F.regexp_replace("value", "\\A\ufeff", "").alias("line_text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    numbered = running_totals(
        materialize(lines), [], ["file", "block", "place"], line_no=F.lit(1)
    )
    return numbered.select("line_no", "line_text")


def parse_company_list(lines: DataFrame) -> CompanyList:
    """Parse and validate lines, skipping empty lines and headers. Whitespace is not trimmed."""
    text = F.col("line_text")
    parsed = lines.filter(~text.isin("", HEADER)).withColumns(
        {
            name: _extract_field(text, index)
            for index, name in enumerate(_COLUMNS.names, start=1)
        }
    )
    years = F.col("consecutive_years")
    bad_years = years.isNotNull() & (
        ~years.rlike(_INTEGER) | years.try_cast("int").isNull()
    )
    validated = parsed.withColumn(
        "reason",
        F.when(~text.rlike(_RECORD), "malformed_record").when(bad_years, "bad_years"),
    )
    typed_columns = [F.col(field.name).try_cast(field.dataType) for field in _COLUMNS]
    return CompanyList(
        accepted=validated.filter(F.col("reason").isNull()).select(
            "line_no", *typed_columns
        ),
        rejected=validated.filter(F.col("reason").isNotNull()).select(
            "line_no", "line_text", "reason"
        ),
    )


def load_company_list(lines: DataFrame, output_dir: str) -> CompanyList:
    """Parse lines and overwrite ``companies`` and ``rejected_company_lines`` in ``output_dir``."""
    parsed = parse_company_list(lines)
    outputs = {"companies": parsed.accepted, "rejected_company_lines": parsed.rejected}
    return CompanyList(*write_outputs(outputs, output_dir).values())


def sector_members(companies: DataFrame) -> DataFrame:
    """Return distinct (ticker, sector) pairs. A ticker listed in two sectors belongs to both."""
    return companies.select("ticker", "sector").dropna().distinct()


def filter_qualifying_companies(
    companies: DataFrame, min_years: int | None
) -> DataFrame:
    """Keep rows with at least ``min_years`` consecutive dividend increases, or all if ``None``."""
    if min_years is None:
        return companies
    return companies.filter(F.col("consecutive_years") >= min_years)


def listed_tickers(companies: DataFrame, min_years: int | None = None) -> DataFrame:
    """Return the distinct tickers selected by :func:`filter_qualifying_companies`."""
    return (
        filter_qualifying_companies(companies, min_years)
        .select("ticker")
        .dropna()
        .distinct()
    )


def claimed_years(companies: DataFrame) -> DataFrame:
    """Return the maximum ``consecutive_years`` listed for each ticker."""
    by_ticker = companies.dropna(subset="ticker").groupBy("ticker")
    return by_ticker.agg(F.max("consecutive_years").alias("consecutive_years"))


def _extract_field(line: Column, index: int) -> Column:
    """Extract and unquote the CSV field at the 1-based ``index``. Empty fields become null."""
    unquoted = F.regexp_replace(F.regexp_extract(line, _RECORD, index), r'\A"|"\z', "")
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))
