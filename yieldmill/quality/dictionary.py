"""Data dictionary generated from the warehouse relations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldmill.functions import constant
from yieldmill.models.glossary import column_description
from yieldmill.models.relations import RELATIONS, Relations
from yieldmill.operators.cleaning import union_labelled
from yieldmill.quality.suite import CHECKS

_COLUMNS = """array<struct<
    column_no: int, column_name: string, description: string, data_type: string, checks: string>>"""


def data_dictionary(relations: Relations) -> DataFrame:
    """List each relation's columns with their description, type, checks and non-null count."""
    return union_labelled(
        "relation",
        {name: _build_dictionary_entries(name, relations[name]) for name in RELATIONS},
    )


def _build_dictionary_entries(name: str, df: DataFrame) -> DataFrame:
    checks = CHECKS.get(name, [])
    column_metadata = [
        {
            "column_no": position,
            "column_name": column,
            "description": column_description(name, column),
            "data_type": data_type,
            "checks": ",".join(
                check.name for check in checks if check.column == column
            ),
        }
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    non_null_counts = F.array(*map(F.count, df.columns)).alias("filled")
    return (
        df.agg(F.count("*").alias("row_count"), non_null_counts)
        .select(
            F.lit(RELATIONS[name].layer).alias("layer"),
            F.lit(RELATIONS[name].description).alias("relation_description"),
            F.inline(constant(column_metadata, _COLUMNS)),
            "*",
        )
        .withColumn("filled_rows", F.element_at("filled", F.col("column_no")))
        .drop("filled")
    )
