"""Tests for source mixing against a sequential reference scheduler and the fairness bound."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from yieldmill.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from yieldmill.llm.queries import source_mixture
from yieldmill.operators.skew import MAX_GROUP_ROWS_SETTING


@pytest.fixture
def sources(spark):
    def build(sizes):
        names = [name for name, size in sizes.items() for _ in range(size)]
        return spark.createDataFrame(
            list(enumerate(names)), "doc_id long, source string"
        )

    return build


def reference_schedule(weights, block_counts):
    """Return ``(source, block, release, deadline)`` for each slot until a source is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    emitted, slots = Counter(), []
    while True:
        windows = {
            n: (floor(emitted[n] / w), ceil((emitted[n] + 1) / w))
            for n, w in shares.items()
        }
        _, name = min(
            (deadline, n)
            for n, (release, deadline) in windows.items()
            if release <= len(slots)
        )
        if emitted[name] == block_counts[name]:
            return slots
        slots.append((name, emitted[name], *windows[name]))
        emitted[name] += 1


def assert_proportional(order, shares):
    counts = Counter()
    for n_slots, name in enumerate(order, 1):
        counts[name] += 1
        assert all(
            abs(counts[source] - share * n_slots) < 1
            for source, share in shares.items()
        )


def test_schedule_with_dominant_source_follows_earliest_deadline_first(
    sources, many_partitions
):
    # Sorting by deadline alone, without release times, would let "a" run several blocks ahead.
    weights = {"a": 11, "b": 3, **dict.fromkeys("cdefghi", 1)}
    sizes = {"a": 300, **dict.fromkeys("bcdefghi", 20)}
    schedule = schedule_sources(sources(sizes), weights).collect()
    mixed = sorted(
        (row for row in schedule if row.in_mixture), key=lambda row: row.slot
    )
    assert len(schedule) == sum(sizes.values())
    assert [row.slot for row in mixed] == list(range(len(mixed)))
    assert [
        (r.source, r.block, r.release, r.deadline) for r in mixed
    ] == reference_schedule(weights, sizes)
    assert_proportional(
        [row.source for row in mixed], {n: Fraction(w, 21) for n, w in weights.items()}
    )


def test_epochs_repeat_small_source_and_blocks_respect_document_sizes(sources):
    size = F.when(F.col("source") == "long", 10).otherwise(5)
    docs = sources({"long": 3, "short": 100})
    mixed = mix_sources(
        docs, {"long": 1, "short": 1}, size=size, block_size=10, epochs=2
    ).collect()
    assert [row.source for row in mixed] == ["long", "short", "short"] * 6
    assert sorted(Counter(row.doc_id for row in mixed).values()) == [1] * 12 + [2] * 3


def test_order_is_independent_of_partitioning(sources, configure):
    docs = sources({"a": 40, "b": 40})
    weights = {"a": 2, "b": 1}
    expected = mix_sources(docs, weights).collect()
    configure("spark.sql.shuffle.partitions", "1")
    assert mix_sources(docs.repartition(5), weights).collect() == expected


def test_duplicate_and_null_ids_are_scheduled_independently_of_input_order(spark):
    rows = [
        (7 if n % 2 else None, "a" if n < 30 else "b", n, {"n": n}) for n in range(40)
    ]
    schema = "doc_id long, source string, n int, tags map<string, int>"
    weights = {"a": 1, "b": 1}
    mixed = mix_sources(spark.createDataFrame(rows, schema), weights).collect()
    schedule_df = schedule_sources(spark.createDataFrame(rows[::-1], schema), weights)
    scheduled_rows = schedule_df.where("in_mixture").orderBy("slot").collect()
    assert len(mixed) == 21
    assert [row.n for row in scheduled_rows] == [row.n for row in mixed]


@pytest.mark.parametrize("rows_per_task", ["10", "100000"])
def test_uneven_weights_follow_earliest_deadline_first(
    sources, configure, rows_per_task
):
    configure(MAX_GROUP_ROWS_SETTING, rows_per_task)
    rng = random.Random(rows_per_task)
    weights = {f"s{n}": rng.randint(3, 12) ** 4 for n in range(30)}
    sizes = {name: 8 + weight // 1000 for name, weight in weights.items()}
    schedule_df = (
        schedule_sources(sources(sizes), weights).where("in_mixture").orderBy("slot")
    )
    actual = schedule_df.select(
        "slot", "source", "block", "release", "deadline"
    ).collect()
    assert actual == [
        (n, *entry) for n, entry in enumerate(reference_schedule(weights, sizes))
    ]


def test_temperature_weights_downsample_dominant_source(sources):
    docs = sources({"hot": 500, **{f"s{n}": 10 for n in range(100)}})
    schedule_df = schedule_sources(docs, compute_temperature_weights(docs))
    mixed = schedule_df.where("in_mixture").orderBy("slot").collect()
    order = [row.source for row in mixed]
    assert order.count("hot") / len(order) == pytest.approx(0.066, abs=0.002)
    assert len(order) - order.count("hot") == 1000
    assert_proportional(order, {row.source: row.target_weight for row in mixed})


def test_tiny_sources_keep_weights_and_do_not_truncate_mixture(sources):
    weights = compute_temperature_weights(sources({"a": 900, "b": 100}))
    assert dict(weights.collect()) == {"a": 750, "b": 250}
    tiny_sources = [f"tiny{n}" for n in range(1100)]
    docs = sources({"a": 900, "b": 400, None: 4, **dict.fromkeys(tiny_sources, 1)})
    weights = compute_temperature_weights(docs)
    assert dict(weights.collect()) == {
        "a": 300,
        "b": 200,
        None: 20,
        **dict.fromkeys(tiny_sources, 10),
    }
    mixed = schedule_sources(docs, weights).where("in_mixture").collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == {
        "a": 601,
        "b": 400,
        None: 4,
        **dict.fromkeys(tiny_sources, 1),
    }
    assert len({row.slot for row in mixed}) == len(mixed)
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, "unlisted")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn(
        "slot", F.lit("x")
    )
    mixed = mix_sources(docs, {"a": 1, None: 1, "absent": 5}).collect()
    assert Counter(map(tuple, mixed)) == Counter((*row, "x") for row in rows)
    schedule = schedule_sources(docs, {"a": 1}).collect()
    assert Counter(row.slot for row in schedule) == {0: 1, 1: 1, None: 2}
    assert (
        mix_sources(docs.limit(0), compute_temperature_weights(docs.limit(0))).collect()
        == []
    )
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(docs, {"a": 0.5})


def test_sample_mixture_is_proportional_and_uses_no_python_udfs(
    spark, sample_dir, capsys
):
    schedule_df = source_mixture(spark, sample_dir)
    schedule_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    mixed = schedule_df.where("in_mixture").orderBy("slot").collect()
    assert_proportional(
        [row.source for row in mixed], {row.source: row.target_weight for row in mixed}
    )
