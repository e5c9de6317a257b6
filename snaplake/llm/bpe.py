"""Byte-level BPE: texts to token ids through a finite-state transducer, and ids back to texts as a stream."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from snaplake.llm.columns import to_python_strings, expand_struct
from snaplake.llm.transducers import MergeTransducer, IncrementalUtf8Decoder

# The usual split ahead of byte-level merges: contractions, then runs of letters, digits, other marks or white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_TOKENS = 1024

Machine = TypeVar("Machine", "Encoder", "Decoder")

# An encoder remembers the ids of so many pieces of at most so many characters. Others are encoded each time.
_REMEMBERED_PIECES = 300_000
_REMEMBERED_LENGTH = 40


@dataclass(frozen=True)
class Vocabulary:
    """The rank, which is also the id, of every token, and the pattern whose matches are encoded separately."""

    ranks: Mapping[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a local file with a token in Base64 and its rank on each line. Executors do not need the file."""
        pairs = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, split_pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the whole ``text``, without special tokens. No row is shuffled.

    A null or empty text gives no ids. Each row is encoded on its own, so repeated rows agree.
    """
    machine = _make_worker_cache(docs, vocabulary)
    to_ids = arrow_udf(lambda texts: machine(Encoder).encode_batch(texts), "array<int>")
    return expand_struct(docs, struct(to_ids("text").alias("token_ids")))


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Add ``decoded_text``, decoded from ``token_ids`` in blocks of ``block_tokens``. No row is shuffled.

    A null or empty list gives an empty text. Null and unknown ids, and bytes that form no character, give U+FFFD.
    """
    machine = _make_worker_cache(encoded, vocabulary)
    to_text = arrow_udf(
        lambda id_lists: machine(Decoder).decode_batch(id_lists, block_tokens), "string"
    )
    return expand_struct(encoded, struct(to_text("token_ids").alias("decoded_text")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode`` and then ``decode``, with one Python worker per task instead of two."""
    machine = _make_worker_cache(docs, vocabulary)

    @arrow_udf("token_ids array<int>, decoded_text string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = machine(Encoder).encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, machine(Decoder).decode_batch(ids)], ["token_ids", "decoded_text"]
        )

    return expand_struct(docs, there_and_back("text"))


def _make_worker_cache(
    frame: DataFrame, vocabulary: Vocabulary
) -> Callable[[type[Machine]], Machine]:
    """A function that gives a task its worker's encoder or decoder.

    A worker keeps the value of a broadcast from task to task, and with it the states that the encoder has built.
    """
    shared = frame.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.ranks), vocabulary.split_pattern, {})
    )

    def machine(kind: type[Machine]) -> Machine:
        ranks, split_pattern, built = shared.value
        if kind.__name__ not in built:
            built[kind.__name__] = kind(Vocabulary(ranks, split_pattern))
        return built[kind.__name__]

    return machine


class Encoder(dict):
    """Encodes texts. As a mapping, it remembers the packed ids of the pieces that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._ranks = vocabulary.ranks
        self._splitter = regex.compile(vocabulary.split_pattern)
        self._transducer = MergeTransducer(vocabulary.ranks)

    def encode(self, text: str) -> np.ndarray:
        pieces = self._splitter.findall(text, concurrent=False)
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.intc)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.encode(text) for text in to_python_strings(texts)],
            pa.list_(pa.int32()),
        )

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece that is a token is taken whole, even if no series of merges leads to it.
        packed = array(
            "i",
            (
                [self._ranks[data]]
                if data in self._ranks
                else self._transducer.encode(data)
            ),
        ).tobytes()
        if len(piece) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class Decoder:
    """Decodes ids as they arrive."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._unknown = max(vocabulary.ranks.values()) + 1
        self._tokens = np.full(self._unknown + 1, "�".encode(), dtype=object)
        for token, rank in vocabulary.ranks.items():
            self._tokens[rank] = token

    def stream(self, blocks: Iterable[Sequence[int]]) -> Iterator[str]:
        """For each block of ids the characters that it completes, and at last whatever is left."""
        characters = IncrementalUtf8Decoder()
        for block in blocks:
            # As unsigned numbers, negative ids lie beyond the vocabulary too.
            known = np.minimum(np.asarray(block).astype(np.uint64), self._unknown)
            yield characters.feed(b"".join(self._tokens[known].tolist()))
        yield characters.finish()

    def decode_batch(
        self, id_lists: pa.Array, block_tokens: int = BLOCK_TOKENS
    ) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = (
            "".join(
                self.stream(
                    own[at : at + block_tokens]
                    for at in range(0, len(own), block_tokens)
                )
            )
            for own in np.split(ids, ends)[:-1]
        )
        return pa.array(texts, pa.string())
