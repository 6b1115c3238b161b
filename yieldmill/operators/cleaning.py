"""Operators for cleaning source tables and conforming them to a target schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldmill.functions.numeric import whole_number


def normalize_name(name: str) -> str:
    """Lowercase a column name and replace spaces with underscores."""
    return name.lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Apply :func:`normalize_name` to every column."""
    return df.toDF(*map(normalize_name, df.columns))


def select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls."""
    existing = set(df.columns)
    columns = {
        name: F.col(name) if name in existing else F.lit(None) for name in schema.names
    }
    return df.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in schema])


def union_all(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def union_labelled(label_col: str, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches with :func:`union_all`, prepending each batch's name as ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in batches.items()
    )


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows in which the column is null, zero or negative."""
    return df.filter(F.col(column) > 0)


def conform(
    df: DataFrame, mapping: Mapping[str, tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast columns using a mapping of new name to (source column, type).

    Columns in ``keep`` pass through unchanged. Floating-point values are rounded when converted
    to bigint, because a plain cast would truncate them.
    """
    source_types = dict(df.dtypes)
    columns = []
    for name, (source, dtype) in mapping.items():
        lossy = dtype == "bigint" and source_types[source] in ("float", "double")
        columns.append(
            (whole_number(source) if lossy else F.col(source).cast(dtype)).alias(name)
        )
    return df.select(*columns, *keep)


def enrich_from_dimension(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    overrides: Sequence[str],
    fallbacks: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a dimension table, overriding some columns and filling nulls in others.

    ``overrides`` always come from the dimension. ``fallbacks`` maps a column of ``df`` to the
    dimension column used to fill its nulls. The dimension may be as large as ``df``, so Spark
    decides whether to broadcast it based on its size.
    """
    aliases = {column: f"_fallback_{column}" for column in fallbacks}
    renamed = [
        F.col(source).alias(aliases[column]) for column, source in fallbacks.items()
    ]
    lookup = dimension.select(join_key, *overrides, *renamed)
    return (
        df.drop(*overrides)
        .join(lookup, join_key, how)
        .withColumns(
            {column: F.coalesce(column, alias) for column, alias in aliases.items()}
        )
        .drop(*aliases.values())
    )
