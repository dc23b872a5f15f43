"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the canonical BPE output if and only if every adjacent pair is unchanged when
re-encoded on its own (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA",
2024). A nondeterministic automaton can therefore guess token boundaries and check each token
against its predecessor. The subset construction makes it deterministic: a state is the set of
viable candidate tokenizations, and tokens are emitted as soon as all candidates agree. A candidate
is pruned once its partial token is not a prefix of any token, so the lookahead is bounded by the
vocabulary regardless of input length.
"""

import struct
from functools import lru_cache, partial
from typing import NamedTuple

Tokens = tuple[bytes, ...]


class State(NamedTuple):
    """The candidate tokenizations of the pending bytes.

    Each entry of ``guesses`` is a sequence of complete tokens followed by a token prefix.
    ``final`` is the tokenization to emit if the input ends in this state.
    """

    guesses: tuple[Tokens, ...]
    final: Tokens


class Transducer:
    """Builds transitions lazily and resets its cache after ``capacity`` transitions."""

    def __init__(self, ranks: dict[bytes, int], capacity: int = 300_000):
        self._ranks, self._capacity = ranks, capacity
        prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        # Intern the prefixes so that all states share one copy of each.
        self._prefixes = dict(zip(prefixes, prefixes))
        self._is_stable = lru_cache(capacity // 4)(partial(_is_canonical_bpe, ranks))
        self._states: list[State] = []
        self._numbers: dict[bytes, int] = {}
        self._moves: dict[int, tuple[int, bytes]] = {}
        self._restart()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as little-endian int32 ids; a piece in the vocabulary maps to its id."""
        if piece in self._ranks:
            return self._packed((piece,))
        state_id, emitted = self.feed(0, piece)
        return emitted + self.finish(state_id)

    def feed(self, state_id: int, data: bytes) -> tuple[int, bytes]:
        """Consume ``data`` from the last state, or 0; return the new state and the emitted ids."""
        transitions, emitted = self._moves, []
        for byte in data:
            state_id, ids = transitions.get(state_id + byte) or self._add_move(
                state_id, byte
            )
            emitted.append(ids)
        return state_id, b"".join(emitted)

    def finish(self, state_id: int) -> bytes:
        """Return the token ids still pending at the end of the input."""
        return self._packed(self._states[state_id >> 8].final)

    def _add_move(self, state_id: int, byte: int) -> tuple[int, bytes]:
        state = self._states[state_id >> 8]
        symbol = bytes([byte])
        if len(self._moves) >= self._capacity:
            self._restart()
            state_id = self._number(state)
        candidates = [
            (*tokens[:-1], extended)
            for tokens in state.guesses
            if (extended := self._prefixes.get(tokens[-1] + symbol))
        ]
        candidates.append((*state.final, symbol))
        emitted = []
        while all(
            len(tokens) > 1 and tokens[0] == candidates[0][0] for tokens in candidates
        ):
            emitted.append(candidates[0][0])
            candidates = [tokens[1:] for tokens in candidates]
        final = next(
            c for c in candidates if c[-1] in self._ranks and self._is_stable(c[-2:])
        )
        transition = self._number(State(tuple(candidates), final)), self._packed(
            emitted
        )
        self._moves[state_id + byte] = transition
        return transition

    def _number(self, state: State) -> int:
        """Get or assign the state's id, a multiple of 256 so that id + byte is a transition key."""
        pending = b"".join(state.final)
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states) << 8
            self._states.append(state)
        return self._numbers[pending]

    def _restart(self) -> None:
        for table in (self._states, self._numbers, self._moves):
            table.clear()
        self._number(State((), ()))

    def _packed(self, tokens: Tokens | list[bytes]) -> bytes:
        return struct.pack(f"<{len(tokens)}i", *map(self._ranks.get, tokens))


def _is_canonical_bpe(ranks: dict[bytes, int], tokens: Tokens) -> bool:
    """Return whether BPE (lowest rank, then leftmost) reproduces ``tokens`` from their bytes."""
    parts = [bytes([byte]) for byte in b"".join(tokens)]
    while True:
        pair_ranks = map(ranks.get, map(bytes.__add__, parts, parts[1:]))
        merges = [
            (rank, index) for index, rank in enumerate(pair_ranks) if rank is not None
        ]
        if not merges:
            return tuple(parts) == tokens
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
