"""Read a data folder's input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from yieldmill.sources.mixed_files import read_mixed_files
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.storage.editions import resolve_table_path

# Set to false for a file system that Spark can read but Arrow cannot.
CHECK_FILES_SETTING = "spark.yieldmill.checkFiles"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table after validating each of its files against the declared schema.

    A missing column raises an error rather than silently reading as nulls. Other numeric widths
    and timestamp units, such as those pandas writes, are converted. File schemas are cached until
    the files change.
    """
    path = resolve_table_path(spark, data_dir, table)
    schema = SCHEMAS[table]
    if spark.conf.get(CHECK_FILES_SETTING, "true").lower() == "false":
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return read_mixed_files(spark, path, schema, required=schema.names)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # Spark would otherwise skip a file that lands a week after it was written.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern allows the path to be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
