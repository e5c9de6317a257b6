"""Finite-state transducers for byte-level BPE: a bytes-to-tokens encoder and an incremental UTF-8 decoder."""

from __future__ import annotations

import marshal
from collections.abc import Mapping

# A candidate tokenization of the pending bytes: the completed tokens and the prefix of the next token.
_Hypothesis = tuple[tuple[bytes, ...], bytes]

_NO_RANK = float("inf")


class MergeTransducer:
    """A single-pass, left-to-right BPE encoder whose output matches greedy merging by rank.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair in it
    (Berglund and van der Merwe, 2023). This defines a nondeterministic transducer that guesses token boundaries and
    validates each token against the previous one. This class determinizes it: a state is the set of active hypotheses,
    and a token is emitted as soon as all of them agree on it, which requires a lookahead bounded by the vocabulary.

    States are built lazily and cached. At ``max_transitions`` transitions, the cache is cleared and rebuilt on demand,
    which bounds memory use without affecting the output.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 350_000
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._forget()

    def encode(self, data: bytes) -> list[int]:
        """Tokenize ``data`` and return the token ranks."""
        state, emitted = self.start, []
        for byte in data:
            output, state = self._transitions.get(state + byte) or self.step(
                state, byte
            )
            emitted += output
        emitted += self.flush(state)
        return emitted

    def step(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        """Build the transition for one input byte, returning the token ranks to emit and the next state."""
        hypotheses = self._advance(
            marshal.loads(self._guesses[state >> 8]), bytes([byte])
        )
        num_common = 0
        for candidates in zip(*(tokens for tokens, _ in hypotheses)):
            if candidates.count(candidates[0]) < len(candidates):
                break
            num_common += 1
        output = tuple(self._ranks[token] for token in hypotheses[0][0][:num_common])
        pending = tuple((tokens[num_common:], prefix) for tokens, prefix in hypotheses)
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            return output, self._state_of(pending)
        transition = self._transitions[state + byte] = output, self._state_of(pending)
        return transition

    def flush(self, state: int) -> tuple[int, ...]:
        """Return the remaining token ranks to emit if the input ends in ``state``."""
        return self._owed[state >> 8]

    def _advance(
        self, hypotheses: tuple[_Hypothesis, ...], byte: bytes
    ) -> list[_Hypothesis]:
        """Return the hypotheses still valid after ``byte``. Exactly one completes a token, and it is listed first."""
        active, completed = [], None
        for tokens, prefix in reversed(hypotheses):
            prefix += byte
            if prefix in self._unfinished:
                active.append((tokens, prefix))
            if (
                completed is None
                and prefix in self._ranks
                and self._survives(*tokens[-1:], prefix)
            ):
                completed = ((*tokens, prefix), b"")
        return [completed, *reversed(active)]

    def _survives(self, *tokens: bytes) -> bool:
        """Return whether BPE-encoding the bytes of one or two tokens reproduces exactly those tokens."""
        cache_key = (
            self._ranks[tokens[0]] << 32
            | self._ranks[tokens[-1]] << 1
            | len(tokens) - 1
        )
        if cache_key not in self._verdicts:
            self._verdicts[cache_key] = self._merged(b"".join(tokens)) == tokens
        return self._verdicts[cache_key]

    def _merged(self, data: bytes) -> tuple[bytes, ...]:
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], _NO_RANK) for i in range(len(data) - 1)]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_RANK)
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_RANK)
        return tuple(parts)

    def _state_of(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        """Get or create a state id. Ids are multiples of 256, so ``state + byte`` is a unique transition key."""
        # Serialized hypotheses use far less memory. Marshal version 2 serializes equal values to identical bytes.
        serialized = marshal.dumps(hypotheses, 2)
        state = self._states.setdefault(serialized, len(self._guesses) << 8)
        if len(self._states) > len(self._guesses):
            self._guesses.append(serialized)
            self._owed.append(tuple(self._ranks[token] for token in hypotheses[0][0]))
        return state

    def _forget(self) -> None:
        self._transitions: dict[int, tuple[tuple[int, ...], int]] = {}
        self._states: dict[bytes, int] = {}
        self._guesses: list[bytes] = []
        self._owed: list[tuple[int, ...]] = []
        self._verdicts: dict[int, bool] = {}
        self.start = self._state_of((((), b""),))


_CONTINUATION_BYTES = range(0x80, 0xC0)
# Well-formed multi-byte UTF-8 sequences: maps each lead byte to the valid ranges of its continuation bytes.
_CONTINUATION_RANGES = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class IncrementalUtf8Decoder:
    """A streaming UTF-8 decoder. Tokens can end mid-character, so incomplete sequences are buffered.

    Invalid bytes are replaced with U+FFFD, exactly as if the whole input had been decoded at once.
    """

    def __init__(self) -> None:
        self._waiting = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the newly completed characters."""
        data = self._waiting + data
        # Track the byte ranges still expected. UTF-8 is self-synchronizing, so only the last three bytes matter.
        expected_ranges, sequence_start = (), len(data)
        for i in range(max(len(data) - 3, 0), len(data)):
            if expected_ranges and data[i] in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
            else:
                expected_ranges = _CONTINUATION_RANGES.get(data[i], ())
                sequence_start = i
        decodable_end = sequence_start if expected_ranges else len(data)
        self._waiting = data[decodable_end:]
        return data[:decodable_end].decode(errors="replace")

    def finish(self) -> str:
        """End the stream, returning U+FFFD if an incomplete character is still buffered."""
        buffered, self._waiting = self._waiting, b""
        return "\ufffd" if buffered else ""
