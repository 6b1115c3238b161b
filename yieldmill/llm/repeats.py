"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_bytes`` bytes within one document. Every window that also occurs
at an earlier position in the corpus is removed. A suffix array of the whole corpus would not fit
on one machine, so the text is partitioned to co-locate equal windows in the same small shard:

1. Windows are grouped into runs by their anchor (see ``anchors``). A run with a unique anchor
   cannot contain a repeat. The remaining runs are *candidates* (the ``suspects`` column).
2. Each anchor gets a *route*, a partition key derived from one of the documents containing it.
   Runs of a copied passage therefore usually share a route and are shuffled as one *segment*
   (a row of ``pieces``).
3. Identical segments are deduplicated, keeping the earliest. Routes too large for one shard are
   split using longer anchors.
4. Each shard's suffix array groups equal windows and finds the first occurrence in each group
   (the ``originals`` column).
5. All other candidate windows are removed from their documents.

Hashes are only used for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from yieldmill.llm.anchors import find_anchor_runs
from yieldmill.llm.batches import run_slices, chunk_slices, run_starts, utf8
from yieldmill.llm.frames import (
    join_results,
    document_key,
    unique_column_name,
    store,
    store_and_clean_up,
)
from yieldmill.llm.suffix_array import permuted_prefix_lengths, build_suffix_array
from yieldmill.operators.skew import look_up

SHARD_BYTES = 1 << 20

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_REMOVAL_RESULT = pa.struct([("spans", pa.list_(_SPAN)), ("kept", pa.binary())])


def find_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``removed_spans`` (``start`` and ``end`` as UTF-8 byte offsets) and ``kept_bytes``.

    A byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs earlier:
    in a document with a smaller id, or at a lower offset in the same document. Occurrences may
    overlap, are matched against the original input and never cross documents. Spans are maximal
    and sorted. Each shard is smaller than ``2 * shard_bytes``; this setting does not affect the
    result.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result. Null ids sort last, and different texts with the same id are ordered by hash.
    Existing columns with either output name are overwritten.
    """
    result_col = unique_column_name(docs, "_cut")
    annotated = _with_removal_result(
        docs,
        result_col,
        id_col,
        text_col,
        min_bytes,
        shard_bytes,
        whole_characters=False,
    )
    outputs = {
        "removed_spans": F.col(result_col)["spans"],
        "kept_bytes": F.col(result_col)["kept"],
    }
    return annotated.withColumns(outputs).drop(result_col)


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each document's text.

    Partially removed characters are dropped entirely, as are documents that lose all their text.
    Null and empty texts, and all other columns, are left unchanged.
    """
    result_col = unique_column_name(docs, "_cut")
    annotated = _with_removal_result(
        docs,
        result_col,
        id_col,
        text_col,
        min_bytes,
        shard_bytes,
        whole_characters=True,
    )
    is_unchanged = F.size(F.col(result_col)["spans"]) == 0
    kept_bytes = F.col(result_col)["kept"]
    text = F.when(F.col(text_col).isNotNull(), kept_bytes.cast("string"))
    return (
        annotated.where(is_unchanged | (F.length(kept_bytes) > 0))
        .withColumn(text_col, text)
        .drop(result_col)
    )


def _with_removal_result(
    docs: DataFrame,
    result_col: str,
    id_col: str,
    text_col: str,
    window: int,
    shard_bytes: int,
    whole_characters: bool,
) -> DataFrame:
    if window < 1:
        raise ValueError("A repeat has at least one byte")
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("key"), utf8(text_col).alias("text"))
    candidates = store_and_clean_up(
        docs.sparkSession, partial(_find_candidate_runs, texts, window)
    )
    find_originals = partial(
        _find_earliest_windows,
        _extract_segments(texts, candidates, window),
        window,
        shard_bytes,
    )
    originals = store_and_clean_up(docs.sparkSession, find_originals)

    def deduplicate_batch(
        texts: pa.Array, candidates: pa.Array, originals: pa.Array
    ) -> pa.Array:
        def iter_results() -> Iterator[tuple[list, bytes]]:
            for text, candidate_runs, original_runs in zip(
                texts, candidates, originals
            ):
                spans = _compute_removed_spans(candidate_runs, original_runs, window)
                yield spans, _remove_spans(text.as_py(), spans, whole_characters)

        return pa.array(iter_results(), _REMOVAL_RESULT)

    def build_columns(runs: Column) -> dict[str, Column]:
        dedup_udf = F.arrow_udf(
            deduplicate_batch, from_arrow_type(_REMOVAL_RESULT)
        ).asNondeterministic()
        return {
            result_col: dedup_udf(utf8(text_col), runs["suspects"], runs["originals"])
        }

    return join_results(
        docs, key, candidates.join(originals, "key", "left"), build_columns
    )


def _schema_with_key(df: DataFrame, columns_ddl: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate runs and their routes, omitting documents with none."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            runs = find_anchor_runs(
                batch["text"].to_pylist(), window, max(window // 3, 1)
            )._asdict()
            yield pa.record_batch({"key": batch["key"].take(runs.pop("text")), **runs})

    schema = _schema_with_key(
        texts, "start int, windows int, anchor long, occurrences int"
    )
    runs = store(texts.mapInArrow(extract_runs, schema))
    repeated_anchors = store(
        runs.groupBy("anchor")
        .agg(
            F.min("key.digest").alias("route"),
            F.sum("occurrences").alias("occurrences"),
        )
        .where(F.col("occurrences") > 1)
    )
    counts = repeated_anchors.select("anchor", "occurrences")
    routed = look_up(
        runs, repeated_anchors.drop("occurrences"), "anchor", ["key", "start"], counts
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "windows", "route")))
    return routed.repartition("key").groupBy("key").agg(sorted_runs.alias("suspects"))


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract candidate text, merging adjacent runs with the same route into one segment."""

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            row_idx = np.repeat(
                np.arange(len(batch)), batch["suspects"].value_lengths()
            )
            start, n_windows, route = (
                x.to_numpy() for x in batch["suspects"].flatten().flatten()
            )
            skipped = start - (np.cumsum(n_windows) - n_windows)
            first_runs = np.flatnonzero(
                run_starts(row_idx) | run_starts(route) | run_starts(skipped)
            )
            sizes = np.add.reduceat(n_windows, first_runs) + window - 1
            yield _slice_segments(
                batch, row_idx[first_runs], start[first_runs], sizes, route[first_runs]
            )

    candidate_docs = texts.join(candidates, "key").withColumn("start", F.lit(0))
    return candidate_docs.mapInArrow(
        merge_runs, _schema_with_key(texts, "start int, text binary, route long")
    )


def _split_oversized_routes(
    pieces: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Deduplicate segments and split routes so that each fits in one shard.

    Oversized routes are split using progressively longer anchors. The final anchor is the full
    window, so a route then holds only copies of one window, which deduplicate to a few segments.
    """
    pieces = store(_deduplicate_segments(pieces))
    within_limit = pieces.limit(0)
    for anchor_bytes in (window - window // 2, window - window // 8, window):
        route_stats = pieces.groupBy("route").agg(
            F.sum("size").alias("size"), F.count("*").alias("count")
        )
        oversized = store(route_stats.where(F.col("size") > shard_bytes).drop("size"))
        if oversized.isEmpty():
            break
        joined = look_up(
            pieces, oversized, "route", ["key", "start"], oversized, "left"
        )
        within_limit = within_limit.unionByName(
            joined.where(F.col("count").isNull()).drop("count")
        )
        split_segments = joined.where(F.col("count").isNotNull()).mapInArrow(
            partial(_split_by_anchor, window=window, anchor_bytes=anchor_bytes),
            _schema_with_key(pieces, "start int, text binary, route long"),
        )
        pieces = store(_deduplicate_segments(split_segments))
    return within_limit.unionByName(pieces).drop("size")


def _deduplicate_segments(pieces: DataFrame) -> DataFrame:
    return (
        pieces.groupBy("route", "text")
        .agg(F.min(F.struct("key", "start")).alias("earliest"))
        .select("earliest.*", "text", "route", F.length("text").alias("size"))
    )


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        runs = find_anchor_runs(batch["text"].to_pylist(), window, anchor_bytes)
        routes = batch["route"].to_numpy()[runs.text] + runs.anchor
        yield _slice_segments(
            batch, runs.text, runs.start, runs.windows + window - 1, routes
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def _slice_segments(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    route: np.ndarray,
) -> pa.RecordBatch:
    """Slice segments from the batch's texts and return them with document-relative offsets."""
    texts = batch["text"].to_pylist()
    bounds = zip(row_idx.tolist(), start.tolist(), (start + size).tolist())
    return pa.record_batch(
        {
            "key": batch["key"].take(row_idx),
            "start": batch["start"].to_numpy()[row_idx] + start,
            "text": pa.array(
                [texts[i][begin:end] for i, begin, end in bounds], batch["text"].type
            ),
            "route": route,
        }
    )


def _find_earliest_windows(
    pieces: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each document's runs of candidate windows that are first occurrences in the corpus."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _group_into_shards(batches, shard_bytes):
            segment_idx, offset, n_windows = _find_first_occurrences(
                shard["text"].to_pylist(), window
            )
            start = shard["start"].to_numpy()[segment_idx] + offset
            columns = {
                "key": shard["key"].take(segment_idx),
                "start": start,
                "windows": n_windows,
            }
            yield from pa.table(columns).to_batches()

    return (
        _split_oversized_routes(pieces, window, shard_bytes)
        .repartition("route")
        .sortWithinPartitions("route", "key", "start")
        .mapInArrow(search_shards, _schema_with_key(pieces, "start long, windows long"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "windows")).alias("originals"))
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group segments into shards without splitting a route. Input must be sorted by route."""
    buffered, size, last_route = [], 0, None
    for batch in batches:
        routes, row_offset = batch["route"].to_numpy(), 0
        byte_offsets = np.cumsum([0, *pc.binary_length(batch["text"]).to_pylist()])
        for run in run_slices(routes):
            if size >= shard_bytes and routes[run.start] != last_route:
                yield pa.Table.from_batches([*buffered, batch[row_offset : run.start]])
                buffered, size, row_offset = [], 0, run.start
            size += byte_offsets[run.stop] - byte_offsets[run.start]
            last_route = routes[run.start]
        buffered.append(batch[row_offset:])
    if size:
        yield pa.Table.from_batches(buffered)


def _find_first_occurrences(pieces: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return the segment index, offset and length of each run of first-occurrence windows."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    text = b"".join(pieces)
    order = build_suffix_array(np.frombuffer(text, np.uint8))
    group_starts = np.flatnonzero(
        (permuted_prefix_lengths(text, order) < window).take(order)
    )

    # Suffixes too close to the end of their segment for a full window get a position that sorts last.
    mask_lengths = np.column_stack(
        [sizes - window + 1, np.full(len(sizes), window - 1)]
    )
    is_window_start = np.tile([True, False], len(sizes)).repeat(mask_lengths.ravel())
    positions = np.where(is_window_start.take(order), order, len(text))
    is_first = np.zeros(len(text) + 1, bool)
    is_first[np.minimum.reduceat(positions, group_starts)] = True
    is_first[-1] = False

    is_boundary = run_starts(is_first)
    is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    run_idx = np.flatnonzero(is_first[bounds])
    start, stop = bounds[run_idx], bounds[run_idx + 1]
    segment_idx = np.searchsorted(ends, start, side="right")
    return segment_idx, start - (ends - sizes)[segment_idx], stop - start


def _compute_removed_spans(
    candidates: pa.ListScalar, originals: pa.ListScalar, window: int
) -> list[tuple]:
    """Return the merged byte spans covered by candidate windows that are not first occurrences."""
    if not candidates.is_valid:
        return []
    endpoints = []
    for runs in (candidates, originals):
        if runs.is_valid:
            start, n_windows, *_ = (field.to_numpy() for field in runs.values.flatten())
            endpoints += [start, start + n_windows]
    # Originals are a subset of candidates, so repeats start and end at endpoints with an odd count.
    positions, counts = np.unique(np.concatenate(endpoints), return_counts=True)
    spans = []
    for start, stop in positions[counts % 2 == 1].reshape(-1, 2).tolist():
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + window - 1))
    return spans


def _remove_spans(text: bytes, spans: list[tuple], whole_characters: bool) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    if spans and whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return b"".join(parts)
