"""Merge (BPE) encoding by a table of prefixes, for the texts that one task holds.

A sequence of pieces is the merge encoding of its text exactly if each two neighbours are
*compatible*, meaning that their joined text encodes as these two. Every prefix of an encoding is
therefore an encoding too, and each prefix of a text has a unique last piece: the one that ends
there and is compatible with the last piece of the prefix before it. An Aho-Corasick automaton
offers the pieces that end at each position, one pass fills the table, and the ids are read off
backwards. The time is linear in the text, however long its words are.

A *word* ends between any two characters that no piece has side by side. Words encode
independently, so each distinct one is done once, and all advance through the table in step.
"""

from functools import cached_property
from itertools import groupby, pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from yieldmill.llm.piece_model import SPACE_MARK, PieceModel

_NONE = -1
_SMALL_BATCH_WORDS = 32
_CHARACTERS_PER_BATCH = 1 << 21
_PAIR_CACHE_SIZE = 1_000_003
_CODE_POINTS = 0x110000


class _Automaton(NamedTuple):
    """Characters that join others are numbered from 1 as symbols. State 0 has read nothing."""

    symbol: np.ndarray
    joins: np.ndarray
    next_state: np.ndarray
    # By state, the longest piece that ends there; by piece, the next shorter one and the length.
    longest: np.ndarray
    shorter: np.ndarray
    length: np.ndarray


class PrefixTableEncoder:
    """Builds its tables on first use, that is, inside the task."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        lead = " " * self._model.adds_leading_space
        texts = [text and lead + text for text in texts]
        marked = "".join(texts).replace(" ", SPACE_MARK)
        characters = np.frombuffer(marked.encode("utf-32-le"), "<u4")
        text_bounds = np.cumsum([0, *map(len, texts)])
        bounds = self._word_bounds(characters, text_bounds)

        buffers = [
            None,
            pa.py_buffer(bounds * characters.itemsize),
            pa.py_buffer(characters),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        distinct = words.dictionary_encode()
        by_word = self._encode_words(distinct.dictionary).take(distinct.indices)
        offsets = by_word.offsets.take(np.searchsorted(bounds, text_bounds))
        return pa.ListArray.from_arrays(offsets, by_word.values)

    def _word_bounds(
        self, characters: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        is_bound = np.ones(len(characters) + 1, bool)
        for at in range(0, len(characters), _CHARACTERS_PER_BATCH):
            symbols = self._automaton.symbol.take(
                characters[at : at + _CHARACTERS_PER_BATCH + 1]
            )
            is_bound[at + 1 : at + len(symbols)] = ~self._automaton.joins[
                symbols[:-1], symbols[1:]
            ]
        is_bound[text_bounds] = True
        return np.flatnonzero(is_bound)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        _, offsets, content = words.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(words) + 1) // 4
        characters = np.frombuffer(content, "<u4", bounds[-1])
        last = self._last_pieces(characters, bounds)

        id_counts = np.zeros(len(last), np.int8)
        starts, ends = bounds[:-1], bounds[1:] - 1
        while len(ends):
            id_counts[ends] = 1
            ends = ends - self._automaton.length[last[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]

        # A character that is no piece is spelled out in bytes.
        unknown = characters[last == _NONE]
        id_counts[last == _NONE] += np.digitize(unknown, [0x80, 0x800, 0x10000])
        ids = last.repeat(id_counts)
        spelled = np.frombuffer(
            unknown.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == _NONE] = np.take(self._model.byte_ids, spelled)
        ids_before = np.append(np.int32(0), id_counts.cumsum(dtype=np.int32))
        return pa.ListArray.from_arrays(ids_before[bounds], ids)

    def _last_pieces(self, characters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The table: at each position, the last piece of its word's prefix up to there."""
        symbol, _, next_state, longest, shorter, length = self._automaton
        symbols = symbol.take(characters)
        last = self._piece_of_character.take(characters)
        at = bounds[:-1]
        stops = bounds[1:]
        states = np.zeros(len(bounds) - 1, np.intp)
        read = 0
        while len(at) > _SMALL_BATCH_WORDS:
            states = next_state[states, symbols.take(at)]
            read = read + 1
            places, offered = at, longest.take(states)
            while read > 1 and len(places):
                last[places] = offered
                follows = np.flatnonzero(length.take(offered) < read)
                places = places.take(follows)
                offered = offered.take(follows)
                refused = ~self._are_compatible(
                    last.take(places - length.take(offered)), offered
                )
                places = places.compress(refused)
                offered = shorter.take(offered.compress(refused))
            longer = np.flatnonzero(at + 1 < stops)
            at = at.take(longer) + 1
            stops = stops.take(longer)
            states = states.take(longer)

        # For the few longest words, arrays would only slow the same steps down.
        for first, stop, state in zip(at.tolist(), stops.tolist(), states.tolist()):
            for place in range(first, stop):
                state = next_state.item(state, symbols.item(place))
                piece = longest.item(state) if state else last.item(place)
                while (before := place - length.item(piece)) >= first - read:
                    if self._is_compatible(last.item(before), piece):
                        break
                    piece = shorter.item(piece)
                last[place] = piece
        return last

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self._model.surfaces) + right
        known_pairs, known_verdicts = self._remembered
        slots = pairs % _PAIR_CACHE_SIZE
        verdicts = known_verdicts.take(slots)
        is_new = known_pairs.take(slots) != pairs
        new, which = np.unique(pairs[is_new], return_inverse=True)
        sides = (side.tolist() for side in np.divmod(new, len(self._model.surfaces)))
        found = np.fromiter(map(self._is_compatible, *sides), bool, len(new))
        verdicts[is_new] = found[which]
        slots, first = np.unique(new % _PAIR_CACHE_SIZE, return_index=True)
        known_pairs[slots], known_verdicts[slots] = new[first], found[first]
        return verdicts

    def _is_compatible(self, left_id: int, right_id: int) -> bool:
        """Replay two pieces' histories side by side, and tell whether no merge joins them."""
        left = self._histories[left_id]
        right = self._histories[right_id]
        while True:
            across = self._model.scores.get(left.last + right.first)
            if across is not None and across > left.score and across >= right.score:
                return False
            if left.score < right.score:
                right = right.following
            elif (left := left.following) is None:
                return True

    @cached_property
    def _remembered(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(_PAIR_CACHE_SIZE, _NONE), np.zeros(_PAIR_CACHE_SIZE, bool)

    @cached_property
    def _piece_of_character(self) -> np.ndarray:
        singles = {
            ord(piece): number
            for piece, number in self._model.ids.items()
            if not piece[1:]
        }
        pieces = np.full(_CODE_POINTS, _NONE, np.int32)
        pieces[list(singles)] = list(singles.values())
        return pieces

    @cached_property
    def _histories(self) -> dict[int, "_Stage"]:
        """The first stage of each piece that merges can reach."""
        stages = {
            n: _first_stage(p, self._model.scores) for p, n in self._model.ids.items()
        }
        return {number: stage for number, stage in stages.items() if stage}

    @cached_property
    def _automaton(self) -> _Automaton:
        reachable = {
            piece: n for piece, n in self._model.ids.items() if n in self._histories
        }
        return _build_automaton(reachable, len(self._model.surfaces))


class _Stage(NamedTuple):
    """A piece partly merged: its outer symbols, the score of its next merge, and what follows."""

    first: str
    last: str
    score: float
    following: "_Stage | None"


def _first_stage(piece: str, scores: dict[str, float]) -> _Stage | None:
    """The merge with the highest score comes first, and of equal ones the leftmost."""
    symbols, stages = list(piece), []
    while len(symbols) > 1:
        offers = [scores.get(left + right, -inf) for left, right in pairwise(symbols)]
        if (best := max(offers)) == -inf:
            return None
        stages.append((symbols[0], symbols[-1], best))
        at = offers.index(best)
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    stage = _Stage(piece, piece, -inf, None)
    for earlier in reversed(stages):
        stage = _Stage(*earlier, stage)
    return stage


def _build_automaton(pieces: dict[str, int], id_count: int) -> _Automaton:
    merged = [piece for piece in pieces if len(piece) > 1]
    characters = set("".join(merged))
    prefixes = characters | {
        piece[:end] for piece in merged for end in range(2, len(piece) + 1)
    }
    states = {
        prefix: state for state, prefix in enumerate(["", *sorted(prefixes, key=len)])
    }
    alphabet = sorted(map(ord, characters))
    symbol = np.zeros(_CODE_POINTS, np.min_scalar_type(len(alphabet)))
    symbol[alphabet] = np.arange(1, len(alphabet) + 1)

    joins = np.zeros((len(alphabet) + 1,) * 2, bool)
    next_state = np.zeros(
        (len(states), len(alphabet) + 1), np.min_scalar_type(len(states))
    )
    fallback = np.zeros(len(states), np.intp)
    longest = np.full(len(states), _NONE, np.int32)
    # The extra last entry is that of a character that is no piece.
    shorter = np.full(id_count + 1, _NONE, np.int32)
    length = np.ones(id_count + 1, np.int32)
    for depth, level in groupby(list(states)[1:], len):
        edges = [
            (
                states[p],
                states[p[:-1]],
                ord(p[-2:][0]),
                ord(p[-1]),
                pieces.get(p, _NONE),
            )
            for p in level
        ]
        state, parent, previous, character, piece = np.array(edges).T
        joins[symbol[previous], symbol[character]] |= depth > 1
        fallback[state] = next_state[fallback[parent], symbol[character]]
        next_state[parent, symbol[character]] = state
        next_state[state] = next_state[fallback[state]]
        inherited = longest[fallback[state]]
        is_piece = piece != _NONE
        longest[state] = np.where(is_piece, piece, inherited)
        shorter[piece[is_piece]], length[piece[is_piece]] = inherited[is_piece], depth
    return _Automaton(symbol, joins, next_state, longest, shorter, length)
