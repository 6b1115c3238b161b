"""Top-N summary report built from the stored marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldmill.models.relations import Relations
from yieldmill.operators.cleaning import union_labelled

# Maps each list name to (source mart, entry column, score column).
TOP_LISTS = {
    "growers": ("mart_dividend_growth", "ticker", "cagr_5y_pct"),
    "signals": ("mart_buy_signals", "ticker", "yield_premium_pct"),
    "sectors": ("mart_sectors", "sector", "company_count"),
}


def top_lists(marts: Relations, top_n: int = 5) -> DataFrame:
    """Return the fastest dividend growers, the strongest signals and the largest sectors."""
    rankings = {
        name: _rank_top_n(marts[mart], entry_col, score_col, top_n)
        for name, (mart, entry_col, score_col) in TOP_LISTS.items()
    }
    return union_labelled("list_name", rankings)


def _rank_top_n(df: DataFrame, entry_col: str, score_col: str, top_n: int) -> DataFrame:
    top_entries = (
        df.dropna(subset=[entry_col, score_col])
        .groupBy(F.col(entry_col).alias("entry"))
        .agg(F.max(score_col).cast("double").alias("score"))
        .orderBy(F.desc("score"), "entry")
        .limit(top_n)
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), "entry", "score"))
    )
    ranked = top_entries.agg(sorted_entries.alias("list")).select(F.posexplode("list"))
    return ranked.select((F.col("pos") + 1).alias("place"), "col.entry", "col.score")
