"""Interleave sources in exact proportions using proportionate-fair (Pfair) scheduling.

The mixture is a sequence of slots, each holding one block from one source. For a source of weight
``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. No
deadline is missed, so after any ``t`` slots each source is less than one block away from
``w * t``. A training run can therefore stop at any point and still match the target mixture.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is
scheduled, and each block's slot is computed from it. The weights and the schedule are DataFrames,
so the number of sources is not limited.

When a very small source is exhausted, its remaining slots stay empty. Other sources keep their
release times and deadlines, so the bound still holds for them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldmill.llm.frames import unique_column_name, store
from yieldmill.operators.skew import max_group_rows

_BUCKETS_PER_PARTITION = 8
# Stream key shared by the null source and any source not listed in the weights.
_OTHERS = ""

Weights = DataFrame | Mapping[str | None, int]


def compute_temperature_weights(
    docs: DataFrame,
    source_col: str = "source",
    size: Column | None = None,
    exponent: float = 0.5,
    total_weight: int = 1000,
    min_weight: int = 10,
) -> DataFrame:
    """Compute a ``weight`` proportional to size ** ``exponent`` per ``source``, including null.

    Weights are integers that sum to about ``total_weight``, scaled up if needed so the smallest
    reaches ``min_weight``. The relative rounding error is at most ``1 / (2 * min_weight)``.
    """
    source_sizes = store(
        docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
            F.sum(_size(size)).alias("size")
        )
    )
    raw_weight = F.when(F.col("size") > 0, F.col("size") ** exponent)
    raw_total, raw_min = source_sizes.agg(F.sum(raw_weight), F.min(raw_weight)).first()
    scale = max(total_weight / raw_total, min_weight / raw_min) if raw_total else 0.0
    weight = F.greatest(F.bround(raw_weight * scale).cast("long"), F.lit(1))
    return source_sizes.select("source", weight.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
    content: Column | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """Repeat each row ``epochs`` times and assign each copy a position in the mixture.

    ``weights`` gives each source a positive integer, as a mapping or a DataFrame of ``source`` and
    ``weight``. ``None`` covers null and all unlisted sources as one group. Each source's rows are
    shuffled using ``seed`` and split into blocks of ``block_size`` units of ``size`` (rows by
    default). A row belongs to the block it starts in.

    The mixture ends at the first slot whose source has no full block left, unless that source is
    both under ``min_share`` of the corpus and smaller than the size-weighted median source. In
    that case the slot stays empty, so slot numbers may have gaps.

    Adds ``target_weight``, ``epoch``, ``block``, ``release``, ``deadline``, ``slot`` and
    ``in_mixture``, overwriting existing columns with those names. Unscheduled rows have a null
    slot, and rows from an unweighted source also have a null block. Sources that cannot fill one
    block are treated as unweighted. A null or negative size counts as 0. Duplicate rows each get a
    position. Rows with the same id and source get consecutive positions, ordered by a hash of
    ``content`` (all columns by default). Rows with a null id are shuffled by that hash. Positions
    are therefore deterministic across task retries.
    """
    if min(block_size, epochs) < 1:
        raise ValueError("block_size and epochs must be at least 1")
    weight_table = _build_weight_table(docs.sparkSession, weights)

    position_col = unique_column_name(docs, "_place")
    hash_col = unique_column_name(docs, "_digest")
    # Cast to string because Spark cannot hash every column type.
    content_str = (F.struct("*") if content is None else content).cast("string")
    hashed = docs.withColumn(hash_col, F.xxhash64(F.lit(seed), content_str))
    sort_key = F.when(F.col(id_col).isNull(), F.col(hash_col)).otherwise(
        F.xxhash64(F.lit(seed), id_col)
    )
    with_offsets, stream_totals = _with_stream_offsets(
        hashed,
        position_col,
        _stream_key(source_col),
        weight_table,
        sort_key,
        F.col(hash_col),
        _size(size),
    )

    def count_full_blocks(total: Column) -> Column:
        return F.call_function("div", total * epochs, F.lit(block_size))

    streams = stream_totals.withColumn("blocks", count_full_blocks(F.col("total")))
    schedule, period, end_slot = _build_schedule(
        streams.filter("parts > 0 AND blocks > 0"), min_share
    )

    position = F.col(position_col)
    turn_col = unique_column_name(docs, "_turn")
    schedule = schedule.select(F.struct("stream", "turn", "slot").alias(turn_col))
    weight = F.when(count_full_blocks(position["total"]) > 0, position["parts"])
    start = F.when(
        weight.isNotNull(), F.col("epoch") * position["total"] + position["start"]
    )
    block = F.col("block")
    join_condition = (position["stream"] == F.col(turn_col)["stream"]) & (
        block % weight == F.col(turn_col)["turn"]
    )
    slot = _slot(block, weight, period, F.col(turn_col)["slot"])
    return (
        with_offsets.withColumn(
            "target_weight", F.coalesce(weight / max(period, 1), F.lit(0.0))
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
        .withColumn("block", F.call_function("div", start, F.lit(block_size)))
        .join(
            F.broadcast(schedule) if period <= max_group_rows(docs) else schedule,
            join_condition,
            "left",
        )
        .withColumns(
            {
                "release": _release_time(block, weight, period),
                "deadline": _deadline(block, weight, period),
                "slot": F.when(slot < end_slot, slot),
                "in_mixture": F.coalesce(slot < end_slot, F.lit(False)),
            }
        )
        .drop(position_col, hash_col, turn_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
    min_share: float = 0.01,
) -> DataFrame:
    """Return the rows ``schedule_sources`` includes in the mixture, unchanged and in slot order."""
    wrapped = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        _size(size).alias("size"),
    )
    size, content = F.col("size"), F.col("row")
    scheduled = schedule_sources(
        wrapped,
        weights,
        "id",
        "source",
        size,
        block_size,
        epochs,
        seed,
        content,
        min_share,
    )
    return scheduled.filter("in_mixture").orderBy("slot", "id").select("row.*")


def _size(size: Column | None) -> Column:
    return (F.lit(1) if size is None else F.greatest(size, F.lit(0))).cast("long")


def _release_time(block: Column, weight: Column, period: int) -> Column:
    return F.call_function("div", block * period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return F.call_function("div", (block + 1) * period + weight - 1, weight)


def _slot(block: Column, weight: Column, period: int, slot_in_period: Column) -> Column:
    return F.call_function("div", block, weight) * period + slot_in_period


def _stream_key(source_col: str) -> Column:
    """Return a non-null key that preserves the sort order of the sources, with nulls first."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(_OTHERS)
    )


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return each ``stream`` with its slots per period (``parts``)."""
    if not isinstance(weights, DataFrame):
        sources = F.lit(list(weights)).cast("array<string>")
        pairs = F.arrays_zip(
            sources, F.lit(list(weights.values())).cast("array<double>")
        )
        weights = (
            spark.range(1, numPartitions=1)
            .select(F.inline(pairs))
            .toDF("source", "weight")
        )
    stream = _stream_key("source")
    weight = F.col("weight")
    n_rows, n_valid, n_streams = weights.agg(
        F.count("*"),
        F.count_if((weight >= 1) & (weight % 1 == 0)),
        F.count_distinct(stream),
    ).first()
    if not n_rows == n_valid == n_streams:
        raise ValueError("Weights must be positive whole numbers, one for each source")
    return weights.select(stream.alias("stream"), weight.cast("long").alias("parts"))


def _build_schedule(streams: DataFrame, min_share: float) -> tuple[DataFrame, int, int]:
    """Return one period's ``slot`` per ``stream`` and ``turn``, its length and the end slot."""
    weight = F.col("parts")
    blocks = F.col("blocks")
    total = F.col("total")
    min_size_expr = F.least(
        F.sum(total) * min_share, F.floor(F.percentile(total, 0.5, total))
    )
    n_streams, period, min_size = streams.agg(
        F.count("*"), F.sum(weight), min_size_expr
    ).first()
    if not n_streams:
        return (
            streams.select("stream", weight.alias("turn"), weight.alias("slot")),
            0,
            0,
        )
    large_streams = streams.filter(total >= min_size)

    # The mixture ends before the first missing block's deadline, so skip scheduling later turns.
    horizon = min(
        period, large_streams.agg(F.min(_deadline(blocks, weight, period))).first()[0]
    )
    last_turn = F.call_function("div", weight * horizon - 1, F.lit(period))
    turn = F.col("turn")
    jobs = streams.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), last_turn))
    ).select(
        "stream",
        "turn",
        _release_time(turn, weight, period).alias("release"),
        _deadline(turn, weight, period).alias("deadline"),
    )
    schedule = store(_earliest_deadline_first(jobs, min(period, horizon + n_streams)))
    missing = large_streams.withColumn("turn", blocks % weight).join(
        schedule, ["stream", "turn"]
    )
    return (
        schedule,
        period,
        missing.agg(F.min(_slot(blocks, weight, period, F.col("slot")))).first()[0],
    )


def _earliest_deadline_first(jobs: DataFrame, n_slots: int) -> DataFrame:
    """Assign each job (``stream``, ``turn``) the same ``slot`` as sequential EDF scheduling.

    Uses Dekel and Sahni's algorithm, which ranks the jobs twice per level of a binary tree over
    the slots. In the bottom-up pass, bit ``k`` of ``fits`` records whether a job would be scheduled
    within the ``2**k`` slots containing its release, assuming no backlog. In the top-down pass, the
    first half of each range is filled from those jobs and the backlog, in deadline order.
    """
    n_levels = (n_slots - 1).bit_length()
    release, slot = F.col("release"), F.col("slot")

    def is_selected(is_eligible: Column, group: Column, capacity: int) -> Column:
        deadline_window = Window.partitionBy(group, is_eligible).orderBy(
            "deadline", "stream"
        )
        return is_eligible & (F.row_number().over(deadline_window) <= capacity)

    def fits(level: int) -> Column:
        return F.getbit("fits", F.lit(level)) == 1

    if n_slots <= max_group_rows(jobs):
        # Rank short periods in a single partition to avoid a shuffle per level.
        jobs = jobs.repartition(1)
    jobs = jobs.withColumn("fits", is_selected(F.lit(True), release, 1).cast("long"))
    for level in range(n_levels - 1):
        released_early = F.getbit(release, F.lit(level)) == 0
        in_second_half = is_selected(
            released_early != fits(level), F.shiftright(release, level + 1), 2**level
        )
        fits_bit = ((released_early & fits(level)) | in_second_half).cast("long")
        jobs = jobs.withColumn("fits", F.col("fits") + F.shiftleft(fits_bit, level + 1))
    jobs = jobs.withColumn("slot", F.lit(0).cast("long"))
    for level in reversed(range(n_levels)):
        midpoint = slot + 2**level
        is_ready = (release < slot) | ((release < midpoint) & fits(level))
        in_first_half = is_selected(is_ready, slot, 2**level)
        jobs = jobs.withColumn("slot", F.when(in_first_half, slot).otherwise(midpoint))
    return jobs.select("stream", "turn", "slot")


def _with_stream_offsets(
    docs: DataFrame,
    output_col: str,
    source: Column,
    weights: DataFrame,
    sort_key: Column,
    tie_breaker: Column,
    size: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add a struct with each row's ``start`` offset by ``sort_key``, and return stream totals too.

    Both include the ``stream``, its weight (``parts``) and its ``total`` size. The cumulative sum
    is computed in buckets, each a range of sort keys, so it scales to streams of any size.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (n_partitions * _BUCKETS_PER_PARTITION - 1).bit_length()
    bucket_col = unique_column_name(docs, "_bucket")
    range_id = F.shiftright(sort_key, 64 - range_bits).alias("lots")
    bucketed = docs.withColumn(bucket_col, F.struct(source.alias("source"), range_id))
    range_id = F.col(bucket_col)["lots"]
    bucket_info = F.col(output_col)

    stream_window = Window.partitionBy("stream")
    preceding_buckets = stream_window.orderBy(range_id).rangeBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("size").over(preceding_buckets), F.lit(0)).alias("offset")
    buckets = store(
        bucketed.groupBy(bucket_col)
        .agg(F.sum(size).alias("size"))
        .join(
            weights.select("stream"),
            F.col(bucket_col)["source"] == F.col("stream"),
            "left",
        )
        .fillna({"stream": _OTHERS})
        .join(weights, "stream", "left")
        .select(
            bucket_col,
            "stream",
            "parts",
            F.sum("size").over(stream_window).alias("total"),
            offset,
        )
    )
    bucket_lookup = buckets.select(
        bucket_col, F.struct("stream", "parts", "total", "offset").alias(output_col)
    )
    bucket_window = Window.partitionBy(bucket_info["stream"], range_id).orderBy(
        sort_key, tie_breaker
    )
    row_offset = F.sum(size).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    position = bucket_info.withField(
        "start", bucket_info["offset"] + F.coalesce(row_offset, F.lit(0))
    )
    with_offsets = (
        bucketed.join(bucket_lookup, bucket_col)
        .withColumn(output_col, position)
        .drop(bucket_col)
    )
    return with_offsets, store(buckets.select("stream", "parts", "total").distinct())
