"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import struct
import sys
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm import byte_bpe
from jobmart.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from jobmart.llm.pre_tokens import SPLIT_PATTERN, build_character_classes, split_texts
from jobmart.llm.queries import token_digests
from tests.llm.support import read_documents, make_documents_df, prose
from tests.support import assert_same_rows

BYTES = [bytes([value]) for value in range(256)]
CHARACTERS = [
    chr(code_point)
    for code_point in range(sys.maxunicode + 1)
    if not 0xD800 <= code_point <= 0xDFFF
]


@cache
def both_codecs(
    name: str = "byte_bpe_50k.tiktoken",
) -> tuple[ByteBpe, tiktoken.Encoding]:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_rank_file(name), reference


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n\t'sla1.▁\x1c\x85"), max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, reference = both_codecs(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_arrow().to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_new_and_unassigned_code_points():
    # These two-byte tokens are emitted only when a character is in the same pre-token as the preceding letter or digit.
    tokens = [*BYTES, *(bytes(pair) for pair in product(b"a1", range(256)))]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = "".join(f"a{character}\n1{character}\n" for character in CHARACTERS)
    assert ByteBpe(tokens).encode(
        pa.array([text])
    ).values.tolist() == reference.encode_ordinary(text)


def test_pre_tokenization_matches_regex_for_all_short_texts():
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("'slre1. \n\u2003", repeat=length)
    ]
    pre_tokens, offsets = split_texts(pa.array(texts), build_character_classes())
    parts = pre_tokens.cast(pa.large_string()).to_pylist()
    regex_findall = regex.compile(SPLIT_PATTERN).findall
    assert [parts[start:end] for start, end in pairwise(offsets)] == list(
        map(regex_findall, texts)
    )


def test_merge_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 10)
    codec, reference = both_codecs()
    for text in (prose(1), "we've they'd I'm don't", prose(1)):
        assert codec.encode(
            pa.array([text])
        ).values.tolist() == reference.encode_ordinary(text)


def test_token_digests_hashes_token_ids_and_decoded_bytes(spark, corpus):
    def expected_row(doc_id, text):
        ids = both_codecs()[1].encode_ordinary(text or "")
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert_same_rows(
        token_digests(spark, corpus),
        [expected_row(*document) for document in read_documents(corpus)],
    )


def test_documents_round_trip_with_special_tokens_as_plain_text(spark):
    texts = ["<|endoftext|> <unk> <s>", None, "  two  spaces ", "😀"]
    codec = both_codecs()[0]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, texts), codec), codec
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, (text or "").encode()) for doc_id, text in enumerate(texts)],
    )


def test_lowest_rank_merges_first_and_exact_vocabulary_match_skips_merging():
    ids = ByteBpe([*BYTES, b"bc", b"ab", b"aa", b"xyz"]).encode(
        pa.array(["abc", "aaa", "xyz", "xyzz"])
    )
    assert ids.to_arrow().to_pylist() == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 122],
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe(BYTES[1:])
