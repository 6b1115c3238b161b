"""Helpers for skewed data, where one group, such as a sector, may hold a large share of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_GROUP_ROWS_SETTING = "spark.yieldmill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

SALTS = 32

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 500

_SALT = "_salt"
_SALTS = "_salts"


def max_group_rows(rows: DataFrame) -> int:
    """Return the maximum group size, in rows, that a single task may process."""
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_group_values(
    rows: DataFrame,
    group_values: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``group_values``, which has one row per group.

    The join is salted with a hash of ``spread_by``, so a large group is distributed across many
    tasks even when ``group_values`` is too large to broadcast.
    """
    salted = rows.withColumn(_SALT, F.pmod(F.hash(*spread_by), F.lit(SALTS)))
    replicated = group_values.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return join_null_safe(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table`` on a potentially skewed key.

    Hot keys are salted with a hash of ``spread_by``, using a number of salts proportional to
    their row count, and only their rows in ``table`` are replicated. A hot key must hold more than
    ``1 / MAX_HOT_KEYS`` of all rows, which bounds the size of the broadcast hot-key list. Pass
    ``counts`` (key, approximate row count) to avoid recounting. ``hint`` is a join strategy hint.
    """
    counts = (rows.groupBy(key).count() if counts is None else counts).toDF(
        key, "count"
    )
    rows_per_salt = F.greatest(F.sum("count") / MAX_HOT_KEYS, F.lit(MIN_ROWS_PER_SALT))
    salt_count = F.ceil(F.col("count") / counts.select(rows_per_salt).scalar())
    hot_keys = counts.filter(F.col("count") > MIN_ROWS_PER_SALT).select(
        key, salt_count.alias(_SALTS)
    )
    hot_keys = F.broadcast(hot_keys.filter(F.col(_SALTS) > 1))

    num_buckets = F.coalesce(_SALTS, F.lit(1))
    row_salt = F.pmod(F.xxhash64(*spread_by), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted = rows.join(hot_keys, key, "left").withColumn(_SALT, row_salt).drop(_SALTS)
    replicated = (
        table.join(hot_keys, key, "left").withColumn(_SALT, all_salts).drop(_SALTS)
    )
    return salted.join(
        replicated.hint(hint) if hint else replicated, [key, _SALT], how
    ).drop(_SALT)
