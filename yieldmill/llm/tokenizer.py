"""SentencePiece encoding and decoding of whole columns."""

import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldmill.llm.batches import map_texts
from yieldmill.llm.piece_model import SPACE_MARK, PieceModel
from yieldmill.llm.prefix_table import PrefixTableEncoder

_IDS = pa.list_(pa.int32())
_ROUND_TRIP = pa.struct([("ids", _IDS), ("decoded", pa.string())])
# UTF-8 uses neither byte. The first marks control ids, and the second stands in for it elsewhere.
_CONTROL, _STRAY = b"\xff", b"\xfe"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(text_col: str, model: PieceModel) -> Column:
    """The ids of a whole text, as the sentencepiece library gives them without begin and end ids.

    A null or empty text has no ids. Bytes that are not UTF-8 count as U+FFFD.
    """
    return map_texts(_make_encoder(model), text_col, _IDS)


def decode(ids_col: str, model: PieceModel) -> Column:
    """The text of an array of ids, as the sentencepiece library decodes it.

    No ids give the empty text, and a byte piece that is part of no character gives U+FFFD. The
    result is null if the array is null or holds a null or an id that the model lacks.
    """
    return F.arrow_udf(_make_decoder(model), "string")(ids_col)


def round_trip(text_col: str, model: PieceModel) -> Column:
    """A struct of the ``ids`` that ``encode`` gives, and the text ``decoded`` from them.

    Both are made in one Python worker, portion by portion. Applying ``decode`` to the result of
    ``encode`` takes a second worker for every task, and sends all ids there.
    """
    ids_of = _make_encoder(model)
    texts_of = _make_decoder(model)

    def there_and_back(texts: list[bytes]) -> pa.StructArray:
        ids = ids_of(texts)
        return pa.StructArray.from_arrays([ids, texts_of(ids)], _ROUND_TRIP.names)

    return map_texts(there_and_back, text_col, _ROUND_TRIP)


def _make_encoder(model: PieceModel) -> Callable[[list[bytes]], pa.ListArray]:
    return lambda texts: _get_cached_encoder(model).encode(
        [_decode_utf8(text) for text in texts]
    )


@lru_cache(maxsize=2)
def _get_cached_encoder(model: PieceModel) -> PrefixTableEncoder:
    """A worker keeps the automaton and the tested pairs, both of fixed size, from task to task."""
    return PrefixTableEncoder(model)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    spelled = (surface.encode(errors="surrogateescape") for surface in model.surfaces)
    surfaces = pa.array(
        [data.replace(_CONTROL, _STRAY) or _CONTROL for data in spelled]
    )
    spaced = {
        number for piece, number in model.ids.items() if piece.startswith(SPACE_MARK)
    }

    def text_of(ids: pa.ListScalar, data: pa.BinaryScalar) -> str | None:
        if not (ids.is_valid and data.is_valid):
            return None
        # A control id shows nothing, but the bytes around it don't join into a character.
        text = "".join(map(_decode_utf8, data.as_py().split(_CONTROL)))
        numbers = (number.as_py() for number in ids.values)
        first = next((number for number in numbers if model.surfaces[number]), None)
        return text[1:] if model.adds_leading_space and first in spaced else text

    def texts_of(arrays: pa.Array) -> pa.Array:
        ids = arrays.values
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(surfaces)))
        pieces = surfaces.take(pc.if_else(is_known, ids, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(arrays.offsets, pieces), b"")
        return pa.array(map(text_of, arrays, joined), pa.string())

    return texts_of


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
