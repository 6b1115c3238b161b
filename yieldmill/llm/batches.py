"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 20

_WORD_ALIGNED_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % CHUNK_BYTES, re.DOTALL)


def utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b""))


def map_texts(
    func: Callable[[list[bytes]], Sequence], text_col: str, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to lists of whole UTF-8 encoded texts through an Arrow UDF."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield pa.array(func(texts[chunk].to_pylist()), return_type)

    # Marked nondeterministic so that Spark evaluates it once, however many expressions use it.
    return F.arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        utf8(text_col)
    )


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of whole texts, each with about ``CHUNK_BYTES`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy()
    return run_slices((np.cumsum(lengths) - lengths) // CHUNK_BYTES)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    bounds = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows; only the last may have fewer."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def words(text: bytes) -> Iterator[bytes]:
    """Split on ASCII whitespace lazily, to avoid holding all words of a long text in memory."""
    return chain.from_iterable(
        match[0].split() for match in _WORD_ALIGNED_CHUNK_PATTERN.finditer(text)
    )
