"""Join and materialization helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldmill.session import temporary_settings
from yieldmill.storage.workspace import materialize, materialize_and_clean_up

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def store_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``store``, but also delete the intermediate results that ``compute`` materialized."""
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_clean_up(spark, compute)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a sortable key that identifies a document, even if ids are duplicated or null.

    Rows with the same id and text are one document. Keys sort by id, nulls last, then by text hash.
    """
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lower-case ``name`` until it collides with no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` and add columns derived from it, replacing any of the same name.

    ``results`` must have at most one row per value of its ``key`` column. ``build_columns``
    receives the remaining columns as a struct, which is null for unmatched rows.
    """
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_found")
    value_cols = [column for column in results.columns if column != "key"]
    lookup = results.select(
        F.col("key").alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    joined = df.withColumn(key_col, key).join(lookup, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def with_row_position(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a Parquet table from 0, in the order in which they were written.

    Spark does not preserve file order, so a sorted table is no longer sorted once it is read.
    Input without file metadata is materialized first. An existing ``output_col`` is replaced.
    """
    source_col = unique_column_name(df, "_place")
    offset_col = unique_column_name(df, "_start")

    def add_source_location(table: DataFrame) -> DataFrame:
        metadata = table.metadataColumn("_metadata")
        fields = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
        return table.withColumn(source_col, F.struct(*fields))

    try:
        with_source = add_source_location(df)
    except AnalysisException:
        with_source = add_source_location(store(df))
    file = F.col(source_col)["file"]
    row = F.col(source_col)["row"]
    row_counts = with_source.groupBy(file.alias("file")).agg(
        (F.max(row) + 1).alias("size")
    )
    # One row per file. Part numbers are padded to five digits only, so sort by name length first.
    first_row = F.sum("size").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "size"
    )
    offsets = store(
        row_counts.select(F.struct("file", first_row.alias("row")).alias(offset_col))
    )
    joined = with_source.join(offsets, file == F.col(offset_col)["file"], "left")
    return joined.withColumn(output_col, F.col(offset_col)["row"] + row).drop(
        source_col, offset_col
    )


def anti_join(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` has no match in the ``key`` column of ``excluded``."""
    key_col = unique_column_name(df, "_key")
    excluded_keys = excluded.select(F.col("key").alias(key_col))
    return (
        df.withColumn(key_col, key)
        .join(excluded_keys, key_col, "left_anti")
        .drop(key_col)
    )
