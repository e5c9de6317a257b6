import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from snaplake.llm import bpe, queries
from snaplake.llm.transducers import MergeTransducer, IncrementalUtf8Decoder
from snaplake.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    write_corpus,
    assert_passed_through,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks)


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    text=st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from(" \n\t\x1c\x85'stea1=")
    )
)
def test_encoder_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode(text).tolist() == expected_ids(text)


@pytest.mark.parametrize("seed", range(10))
def test_transducer_matches_tiktoken_with_random_ranks_and_cache_eviction(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = MergeTransducer(ranks, max_transitions=25)
    reference_encode = make_tiktoken_encoder(ranks)
    for _ in range(100):
        text = "".join(rng.choices("ab", k=rng.randint(6, 40)))
        assert transducer.encode(text.encode()) == reference_encode(text)


def test_piece_in_vocabulary_encodes_as_single_token():
    ranks = BYTE_RANKS | {b"abc": 256}
    assert bpe.Encoder(bpe.Vocabulary(ranks)).encode(
        "abc,abcd"
    ).tolist() == make_tiktoken_encoder(ranks)("abc,abcd")


@pytest.mark.parametrize("unit", ["a", "ha", "=", "the", "é漢"])
def test_transducer_emits_tokens_with_bounded_lookahead(vocabulary, unit):
    transducer = MergeTransducer(vocabulary.ranks)
    token_lengths = {rank: len(t) for t, rank in vocabulary.ranks.items()}
    state, pending_bytes = transducer.start, 0
    for byte in (unit * 2000).encode():
        emitted, state = transducer.step(state, byte)
        pending_bytes += 1 - sum(map(token_lengths.get, emitted))
        assert pending_bytes <= 3 * 33


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe0", b"\xed", b"\xc3"])
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_emits_character_on_its_last_token():
    pieces = bpe.Decoder(bpe.Vocabulary(BYTE_RANKS)).stream(
        [byte] for byte in "a😀".encode()
    )
    assert list(pieces) == ["a", "", "", "", "😀", ""]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


def test_query_returns_token_id_and_text_digests(
    spark, small_tables, expected_ids, tmp_path
):
    rows = [
        *queries.load_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect(),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        ids = expected_ids(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(
        queries.token_round_trip(spark, write_corpus(documents(spark, rows), tmp_path)),
        expected,
    )


def test_token_by_token_round_trip_preserves_text_and_extra_columns(spark, vocabulary):
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "token_ids", "decoded_text"
    )
    rows = bpe.decode(
        bpe.encode(docs_df, vocabulary), vocabulary, block_tokens=1
    ).collect()
    assert all(row.decoded_text == (row.text or "") for row in rows)
    assert_passed_through(rows)


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_character(spark):
    tokens_df = create_local_df(
        spark, [(None,), ([],), ([97, None, -5, 999, 0xC3],)], "token_ids array<int>"
    )
    assert_same_rows(
        bpe.decode(tokens_df, bpe.Vocabulary(BYTE_RANKS)).select("decoded_text"),
        [("",), ("",), ("a����",)],
    )
