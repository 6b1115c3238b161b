"""Read Parquet files written by different extractors with different schemas.

Column names differ in case, columns may be missing, and timestamps may use any unit, including
nanoseconds, for which Spark has no type. Executors read every file's footer to find the distinct
schemas. Spark then scans each group of files that share a schema together.
"""

import json
import re
from collections.abc import Callable, Collection
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_type

from yieldmill.operators.cleaning import (
    normalize_column_names,
    normalize_name,
    select_schema_columns,
    union_all,
)
from yieldmill.sources.schemas import SchemaMismatch
from yieldmill.storage.files import absolute_path, file_uri, fingerprint

# Limit on folders, or files in mixed-schema folders, that differ from the most common schema.
MAX_EXCEPTIONS = 10_000

_CASTABLE_TYPE_GROUPS = (
    NumericType,
    (DateType, TimestampNTZType),
    StringType,
    BooleanType,
)
_NANOSECONDS = "nanoseconds"
_IN_PATH = "in path"
_ALL_NULL = "void"


class _SchemaGroup(NamedTuple):
    """Files sharing a schema: the column types, an example file, and the folder or file paths."""

    columns: dict[str, str]
    example: str
    places: list[str]


def read_mixed_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Collection[str] = (),
    key_from_file_name: str | None = None,
) -> DataFrame:
    """Read all Parquet files at or under ``path`` into one DataFrame with the given ``schema``.

    Missing columns are filled with nulls, unless they are ``required``. For folders with one file
    per company, ``key_from_file_name`` names a column to derive from the file name when missing.
    """
    path = absolute_path(spark, path)
    # A glob pattern has no fingerprint, so it always misses the cache.
    groups = _discover_schema_groups(
        spark, path, frozenset(schema.names), fingerprint(spark, path) or object()
    )
    outlier_paths = [group_path for group in groups for group_path in group.places]
    dfs = []
    for group in groups:
        _check_required_columns(group, {*required} - {key_from_file_name})
        df, conversions = _scan(spark, path, group, schema)
        if outlier_paths:
            df = df.where(
                _build_path_filter(group.places)
                if group.places
                else ~_build_path_filter(outlier_paths)
            )
        if key_from_file_name and key_from_file_name not in map(
            normalize_name, df.columns
        ):
            stem = F.regexp_replace("_metadata.file_name", r"\.parquet\z", "")
            df = df.withColumn(key_from_file_name, stem)
        if df.schema != schema:
            df = select_schema_columns(
                normalize_column_names(df).withColumns(conversions), schema
            )
        dfs.append(df)
    return union_all(dfs) if dfs else spark.createDataFrame([], schema)


@lru_cache(maxsize=256)
def _discover_schema_groups(
    spark: SparkSession, path: str, names: frozenset[str], _version: object
) -> list[_SchemaGroup]:
    """Group the files under a path by schema.

    The largest group has empty ``places`` and covers every file not in another group.
    """
    read_schema = _make_schema_reader(names)
    if single_file_uri := file_uri(spark, path):
        return [_SchemaGroup(json.loads(read_schema(single_file_uri)), path, [])]

    def read_schemas(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_schema, uris.to_pylist()), pa.string())

    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files = listing.select(_file_path_column().alias("file"), _folder().alias("folder"))
    files = files.withColumn("layout", F.arrow_udf(read_schemas, "string")("file"))
    schema_counts = files.groupBy("layout").agg(F.count("*"), F.min("file")).collect()
    groups = {
        schema_json: _SchemaGroup(json.loads(schema_json), example, [])
        for schema_json, _, example in schema_counts
    }
    if len(groups) > 1:
        most_common_schema = max(schema_counts, key=lambda row: row[1:]).layout
        folders = files.groupBy("folder").agg(
            (F.min("layout") == F.max("layout")).alias("uniform")
        )
        outlier_path = F.when(F.col("uniform"), F.col("folder")).otherwise(
            F.col("file")
        )
        outlier_files = files.where(F.col("layout") != most_common_schema).join(
            folders, "folder"
        )
        outliers = (
            outlier_files.select("layout", outlier_path)
            .distinct()
            .limit(MAX_EXCEPTIONS + 1)
            .collect()
        )
        if len(outliers) > MAX_EXCEPTIONS:
            raise SchemaMismatch(
                f"{path} mixes layouts too finely; give each a folder of its own"
            )
        for schema_json, outlier_path in outliers:
            groups[schema_json].places.append(outlier_path)
    return list(groups.values())


def _make_schema_reader(names: frozenset[str]) -> Callable[[str], str]:
    """Build a function that returns a file's types for the declared columns as JSON.

    Partition columns in the file's path are included. The closure is serialized by value, so
    executors need pyarrow but not this package.
    """

    def serialize_type(arrow_type: pa.DataType) -> str | dict:
        if pa.types.is_timestamp(arrow_type):
            return _NANOSECONDS if arrow_type.unit == "ns" else "timestamp_ntz"
        return from_arrow_type(arrow_type).jsonValue()

    def read_schema(uri: str) -> str:
        columns = {name: _IN_PATH for name in sorted(names) if f"/{name}=" in uri}
        uri = re.sub(r"\As3a:", "s3:", uri)
        with pq.ParquetFile(uri, coerce_int96_timestamp_unit="us") as file:
            for field in file.schema_arrow:
                if field.name.lower().replace(" ", "_") in names:
                    columns[field.name] = serialize_type(field.type)
        return json.dumps(columns)

    return read_schema


def _check_required_columns(layout: _SchemaGroup, required: set[str]) -> None:
    if missing := required - set(map(normalize_name, layout.columns)):
        raise SchemaMismatch(f"{layout.example} lacks {', '.join(sorted(missing))}")


def _scan(
    spark: SparkSession, path: str, layout: _SchemaGroup, schema: StructType
) -> tuple[DataFrame, dict[str, Column]]:
    """Read the path with one group's schema, and also return conversions a cast cannot handle."""
    file_schema, conversions = StructType(), {}
    for source_name, type_spec in layout.columns.items():
        name = normalize_name(source_name)
        target_type = schema[name].dataType
        if type_spec == _ALL_NULL:
            continue
        source_type = (
            target_type if type_spec == _IN_PATH else _parse_data_type(type_spec)
        )
        if not any(
            isinstance(source_type, types) and isinstance(target_type, types)
            for types in _CASTABLE_TYPE_GROUPS
        ):
            raise SchemaMismatch(
                f"{layout.example}: {name} is {type_spec}, not {target_type.typeName()}"
            )
        if type_spec == _NANOSECONDS:
            source_type, conversions[name] = LongType(), _nanos_to_timestamp(name)
        file_schema.add(source_name, source_type)
    is_unpartitioned = _IN_PATH not in layout.columns.values()
    return (
        spark.read.schema(file_schema).parquet(
            path, recursiveFileLookup=is_unpartitioned
        ),
        conversions,
    )


def _parse_data_type(type_spec: str | dict) -> DataType:
    if type_spec == _NANOSECONDS:
        return TimestampNTZType()
    return StructField.fromJson({"name": "stored", "type": type_spec}).dataType


def _file_path_column() -> Column:
    return F.col("_metadata.file_path")


def _folder() -> Column:
    return F.regexp_replace(_file_path_column(), r"[^/]*\z", "")


def _build_path_filter(paths: list[str]) -> Column:
    """Match file or folder paths. Spark prunes other files during listing, without opening them."""
    return _file_path_column().isin(paths) | _folder().isin(paths)


def _nanos_to_timestamp(column: str) -> Column:
    """Convert epoch nanoseconds to a timestamp.

    Floors to microseconds with integer arithmetic, so a value never rounds into the next day.
    """
    microseconds = f"(`{column}` - pmod(`{column}`, 1000)) DIV 1000"
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + ({microseconds}) * INTERVAL '0.000001' SECOND"
    )
