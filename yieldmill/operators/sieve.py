"""Bloom filtering to find the rows of a large table that may match keys, without shuffling it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_SECTION = 2**15

_WORD, _BITS = "_word", "_bits"
# Each key sets three bits in its word, at positions read from these bit offsets in its hash.
_HASH_OFFSETS = (40, 48, 56)


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, section: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    ``section`` is a low-cardinality integer expression over the key, such as its month. Each
    section has a fixed-size Bloom filter, so the broadcast is bounded regardless of the number of
    keys. A saturated filter only raises the false positive rate of its own section.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    )
    section_offset = F.coalesce(section.cast("long"), F.lit(0)) * WORDS_PER_SECTION
    word_index = section_offset + F.pmod(key_hash, F.lit(WORDS_PER_SECTION))
    shifts = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_OFFSETS
    ]
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR, [F.call_function("shiftleft", one, shift) for shift in shifts]
    )

    bloom_filter = keys.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(mask).alias(_BITS)
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col(_WORD), "left")
    may_match = F.col(_BITS).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(_WORD, _BITS), probed.filter(~may_match).drop(
        _WORD, _BITS
    )
