"""Compile a SentencePiece BPE model into a deterministic transducer from bytes to token counts.

A piece sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). An NFA can
therefore check each candidate piece against its predecessor, and subset construction makes it
deterministic. A state holds the last piece in the encoding of the input so far, plus partial
matches of longer pieces. Each transition emits the change in token count, which is zero or
negative when a longer piece replaces shorter ones.

The full state space is too large to precompute, and a corpus visits only a small part of it.
Transitions are therefore compiled on first use, like the lazy DFA in a regex engine.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import sentencepiece

from sojourn.errors import ConfigurationError
from sojourn.llm.arrays import expand_ranges

# This byte never occurs in UTF-8 and is a no-op in every state.
PADDING = 0xFF

_SPACE_MARK = "▁"
_NO_MERGE_RANK = 1 << 30
_NORMALISATION_PROBE = " A  ﬁ\té "


@dataclass(frozen=True, eq=False)
class MergeRules:
    """Sorted vocabulary pieces and their BPE merges, which apply in ascending ``rank`` order.

    ``right_part`` is the right operand of a piece's final merge, or -1 for a single character.
    ``merges`` has the columns ``(left, right, rank)``. ``left_edges`` has ``(part, piece, until)``:
    while ``piece`` is being built, ``part`` is its leftmost symbol until the merge of rank
    ``until``. Both are sorted by their first column.
    """

    pieces: list[str]
    rank: np.ndarray
    right_part: list[int]
    merges: np.ndarray
    left_edges: np.ndarray

    @classmethod
    def from_file(cls, model_file: str) -> "MergeRules":
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.vocab_size()))
        expected = f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
        if (
            model.normalize(_NORMALISATION_PROBE) != expected
            or sum(model.is_byte(ids)) != 256
        ):
            raise ConfigurationError(
                f"{model_file} must leave text unchanged and have byte pieces"
            )
        is_special = np.any(
            [model.is_byte(ids), model.is_control(ids), model.is_unknown(ids)], axis=0
        )
        regular_ids = np.flatnonzero(~is_special).tolist()
        ranks = np.unique(
            np.negative(model.get_score(regular_ids)), return_inverse=True
        )[1]
        return cls.from_ranks(dict(zip(model.id_to_piece(regular_ids), ranks.tolist())))

    @classmethod
    def from_ranks(cls, ranks: dict[str, int]) -> "MergeRules":
        pieces = sorted(ranks)
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        final_merges = {
            piece: _last_merge(piece, ranks) for piece in pieces if len(piece) > 1
        }
        merges, left_edges = [], []
        for piece in pieces:
            merges += [
                (piece_to_id[piece[:split]], piece_to_id[piece[split:]], ranks[piece])
                for split in range(1, len(piece))
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id
            ]
            symbol = piece
            left_edges.append((piece_to_id[symbol], piece_to_id[piece], _NO_MERGE_RANK))
            while symbol in final_merges:
                symbol, end_rank = final_merges[symbol][0], ranks[symbol]
                left_edges.append((piece_to_id[symbol], piece_to_id[piece], end_rank))
        return cls(
            pieces,
            np.array(
                [ranks[piece] if piece in final_merges else -1 for piece in pieces]
            ),
            [
                piece_to_id[final_merges[piece][1]] if piece in final_merges else -1
                for piece in pieces
            ],
            *(_columns_sorted_by_first(rows) for rows in (merges, left_edges)),
        )

    def followers(self, piece_id: int) -> int:
        """Return a bitmask of the pieces that can follow ``piece_id`` in an encoding.

        A piece is excluded if the symbols at the boundary would merge before both pieces are built.
        Rank ties are resolved in favour of the leftmost merge.
        """
        allowed = np.ones(len(self.pieces), bool)
        symbol_id, end_rank = piece_id, _NO_MERGE_RANK
        while symbol_id >= 0:
            conflicting_ids, merge_ranks = _left_boundary_merges(self, symbol_id)
            allowed[conflicting_ids[merge_ranks < end_rank]] = False
            symbol_id, end_rank = self.right_part[symbol_id], self.rank[symbol_id]
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


def _columns_sorted_by_first(rows: list[tuple[int, int, int]]) -> np.ndarray:
    table = np.array(rows, np.int64).reshape(-1, 3)
    return table[np.argsort(table[:, 0])].T.copy()


def _last_merge(piece: str, ranks: dict[str, int]) -> list[str]:
    """Return the two operands of the final merge when ``piece`` is encoded on its own."""
    symbols, applied_ranks = list(piece), []
    while len(symbols) > 2:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK)
            for left, right in zip(symbols, symbols[1:])
        ]
        index = pair_ranks.index(min(pair_ranks))
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        applied_ranks.append(pair_ranks[index])
    applied_ranks.append(ranks[piece])
    if applied_ranks != sorted(applied_ranks) or not all(
        symbol in ranks for symbol in symbols
    ):
        raise ConfigurationError(
            f"not a BPE model: no merges of ascending rank give {piece!r}"
        )
    return symbols


@lru_cache(maxsize=1024)
def _left_boundary_merges(
    rules: MergeRules, symbol_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pieces whose left edge merges with a preceding ``symbol_id``, and the merge ranks."""
    start, end = np.searchsorted(rules.merges[0], [symbol_id, symbol_id + 1])
    _, right_ids, merge_ranks = rules.merges[:, start:end]
    starts, ends = np.searchsorted(rules.left_edges[0], [right_ids, right_ids + 1])
    edge_ids, piece_ids, end_ranks = rules.left_edges[
        :, expand_ranges(starts, ends - starts)
    ]
    merge_ranks = np.repeat(merge_ranks, ends - starts)
    can_merge = np.maximum(merge_ranks, rules.rank[symbol_id]) <= end_ranks
    return (
        piece_ids[can_merge],
        np.maximum(merge_ranks, rules.rank[edge_ids])[can_merge],
    )


class State(NamedTuple):
    """Transducer state: the last piece, partial matches and any incomplete UTF-8 character.

    ``last`` is -1 if any piece may follow, and ``partial`` buffers the incomplete character. Each
    entry in ``guesses`` is ``(prefix, candidates, token_offset)``: the characters matched so far, a
    bitmask of possible completions indexed from the first piece with that prefix, and the token
    count before the match, relative to the current count.
    """

    last: int = -1
    guesses: tuple[tuple[str, int, int], ...] = ()
    partial: bytes = b""


class Transducer:
    """Lazy transducer whose table entries pack a target state id and token delta (0 = uncompiled)."""

    NEUTRAL = 0

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.followers = lru_cache(maxsize=8192)(rules.followers)
        self.spans: dict[str, list[int]] = {}
        for piece_id, piece in enumerate(rules.pieces):
            for prefix_length in range(len(piece) + 1):
                self.spans.setdefault(piece[:prefix_length], [piece_id, 0])[1] += 1
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states to bound memory usage. This invalidates existing state ids."""
        self.states, self.numbers = [State()], {State(): self.NEUTRAL}
        self.table = np.zeros((256, 1024), np.int32)

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan chunks in lockstep from their entry states. Return exit states and token counts."""
        counts = np.full(len(chunks), -128 * chunks.shape[1])
        for column in np.ascontiguousarray(chunks.T):
            transitions = self.table[column, states]
            if not transitions.all():
                is_uncompiled = transitions == 0
                for byte, state_id in set(
                    zip(column[is_uncompiled].tolist(), states[is_uncompiled].tolist())
                ):
                    self._compile(state_id, byte)
                transitions = self.table[column, states]
            states = transitions >> 8
            counts += transitions & 0xFF
        return states, counts

    def _compile(self, state_id: int, byte: int) -> None:
        target_state, token_delta = self._read_byte(self.states[state_id], byte)
        target_id = self.numbers.setdefault(target_state, len(self.states))
        if target_id == len(self.states):
            self.states.append(target_state)
            if target_id == self.table.shape[1]:
                # Copy only used rows, so rows for unseen bytes stay untouched and use no memory.
                used_rows = self.table.any(axis=1)
                old_table = self.table
                self.table = np.zeros((256, 2 * target_id), np.int32)
                self.table[used_rows, :target_id] = old_table[used_rows]
        self.table[byte, state_id] = target_id << 8 | token_delta + 128

    def _read_byte(self, state: State, byte: int) -> tuple[State, int]:
        if byte < 0x80:
            return self._read_character(
                state, _SPACE_MARK if byte == 0x20 else chr(byte), 1
            )
        # A chunk scanned from a predicted state may start inside a multi-byte character.
        is_continuation = byte < 0xC0
        if byte == PADDING or (is_continuation and not state.partial):
            return state, 0
        char_bytes = (state.partial if is_continuation else b"") + bytes([byte])
        if len(char_bytes) < 2 + (char_bytes[0] >= 0xE0) + (char_bytes[0] >= 0xF0):
            return State(state.last, state.guesses, char_bytes), 0
        return self._read_character(
            state, char_bytes.decode(errors="replace")[0], len(char_bytes)
        )

    def _read_character(
        self, state: State, character: str, num_bytes: int
    ) -> tuple[State, int]:
        if character not in self.spans:
            return State(), num_bytes
        last_piece_id, token_delta, active_matches = -1, num_bytes, []
        for prefix, candidates, token_offset in (
            *state.guesses,
            ("", self.followers(state.last), 0),
        ):
            next_prefix = prefix + character
            if next_prefix in self.spans:
                first_id, num_pieces = self.spans[next_prefix]
                candidates = (candidates >> (first_id - self.spans[prefix][0])) & (
                    (1 << num_pieces) - 1
                )
                if candidates & 1 and self.rules.pieces[first_id] == next_prefix:
                    last_piece_id, token_delta, candidates = (
                        first_id,
                        token_offset + 1,
                        candidates - 1,
                    )
                if candidates:
                    active_matches.append((next_prefix, candidates, token_offset))
        rebased_matches = [
            (prefix, candidates, token_offset - token_delta)
            for prefix, candidates, token_offset in active_matches
        ]
        return State(last_piece_id, tuple(rebased_matches)), token_delta
