"""Byte-level BPE encoding and decoding, using SentencePiece to apply the merges.

A tiktoken vocabulary is converted to a SentencePiece BPE model: each byte maps to a distinct Unicode letter, each
token becomes a piece scored by its negative rank, and normalisation is disabled. Merging the highest-scoring pair
first is then equivalent to merging the lowest rank first, and a piece's id equals its rank. No tokenizer is trained.

Most pre-tokens repeat, so each batch is dictionary-encoded: every distinct pre-token is looked up or merged once,
and Arrow gathers the resulting ids.
"""

import base64
import os
import struct
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from jobmart.errors import ConfigurationError
from jobmart.llm.arrays import Ragged
from jobmart.llm.corpus import map_texts, sanitize_text
from jobmart.llm.pre_tokens import build_character_classes, split_texts

# U+0100 to U+01FF are all letters, so SentencePiece gives none of them a special meaning.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}
# A worker clears its cache of merged pre-tokens once their total size exceeds this limit.
_REMEMBERED_BYTES = 3 << 20


class ByteBpe:
    """A byte-level BPE codec for one vocabulary. ``tokens`` must be in rank order and include all 256 single bytes."""

    def __init__(self, tokens: Sequence[bytes]):
        if (
            len(set(tokens)) < len(tokens)
            or sum(len(token) == 1 for token in tokens) < 256
        ):
            raise ValueError(
                "a vocabulary needs a token for every byte, and no token twice"
            )
        self.model = _serialize_sentencepiece_model(tokens)
        self._classes = build_character_classes()
        self._merged_bytes = 0

    @classmethod
    def from_rank_file(
        cls, filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "ByteBpe":
        """Load a tiktoken file from a local folder (default: ``TOKENIZER_DIR``). Executors do not need access to it."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ConfigurationError(
                "name the folder of the vocabulary, or set TOKENIZER_DIR"
            )
        fields = Path(folder, filename).read_bytes().split()
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise ValueError(
                f"the ranks in {filename} must count up from 0 without gaps"
            )
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def __getstate__(self) -> dict:
        return {"model": self.model, "_classes": self._classes, "_merged_bytes": 0}

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of token ids."""
        pre_tokens, offsets = split_texts(texts, self._classes)
        dict_encoded = pre_tokens.dictionary_encode()
        packed_ids = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes = Ragged.of_bytes(packed_ids.take(dict_encoded.indices))
        return Ragged(id_bytes.values.view("<i4"), id_bytes.offsets[offsets] // 4)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes. An out-of-vocabulary id raises an error."""
        tokens = Ragged.of_bytes(self._token_bytes.take(ids.values))
        return _to_binary_array(Ragged(tokens.values, tokens.offsets[ids.offsets]))

    def _packed_ids(self, pre_tokens: Sequence[bytes]) -> pa.Array:
        """Return the packed ids of each distinct pre-token, encoding all cache misses in one SentencePiece call."""
        if self._merged_bytes > _REMEMBERED_BYTES:
            del self._known
            self._merged_bytes = 0
        cache = self._known
        if misses := [pre_token for pre_token in pre_tokens if pre_token not in cache]:
            cache.update(
                zip(
                    misses,
                    map(
                        _pack_token_ids,
                        self._processor.encode(list(map(_token_to_piece, misses))),
                    ),
                    strict=True,
                )
            )
            self._merged_bytes += sum(map(len, misses))
        return pa.array(
            [cache[pre_token] for pre_token in pre_tokens], pa.large_binary()
        )

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        """A cache of packed ids by pre-token, seeded with the vocabulary so that whole tokens are never split."""
        return {
            token: _pack_token_ids([rank])
            for rank, token in enumerate(self._token_bytes.to_pylist())
        }

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model, num_threads=1)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        processor = self._processor
        pieces = [
            "" if processor.is_control(rank) else processor.id_to_piece(rank)
            for rank in range(processor.unk_id())
        ]
        return pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )


def encode_documents(docs_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Tokenize documents into ``(doc_id, n_tokens, token_ids)`` without a shuffle.

    Empty texts produce no ids, and there are no special tokens.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode(texts: pa.Array) -> Sequence:
        ids = broadcast_codec.value.encode(texts)
        return ids.lengths, ids.to_arrow()

    return map_texts(
        docs_df.select("doc_id", sanitize_text().alias("text")),
        encode,
        "n_tokens long, token_ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into ``(doc_id, decoded)``. The output is binary because the ids may end mid-character."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(Ragged.of_lists(ids))

    return encoded_df.select("doc_id", decode("token_ids").alias("decoded"))


def round_trip(docs_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Encode and decode in one pass, returning ``(doc_id, packed_ids, decoded)`` with ids as little-endian int32."""
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> Sequence:
        ids = broadcast_codec.value.encode(texts)
        return _to_binary_array(ids), broadcast_codec.value.decode(ids)

    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    return map_texts(texts_df, encode_and_decode, "packed_ids binary, decoded binary")


def _to_binary_array(rows: Ragged) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _serialize_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialised ``ModelProto``. Field numbers and enum values come from sentencepiece_model.proto."""
    normal_type = 1
    unknown_type = 2
    control_type = 3
    bpe_model_type = 2
    # Each piece has a text, a score and a type. Pieces cannot be empty, so an empty token becomes a placeholder.
    pieces = [
        _encode_protobuf_message(
            (1, _token_to_piece(token) or "<empty>"),
            (2, -float(rank)),
            (3, normal_type if token else control_type),
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf_message((1, "<unk>"), (2, 0.0), (3, unknown_type)))
    # Set the model type and the id of the unknown piece.
    trainer_spec = _encode_protobuf_message((3, bpe_model_type), (40, len(tokens)))
    # Disable the dummy prefix, whitespace removal and whitespace escaping.
    normalizer_spec = _encode_protobuf_message((1, "identity"), (3, 0), (4, 0), (5, 0))
    return _encode_protobuf_message(
        *((1, piece) for piece in pieces), (2, trainer_spec), (3, normalizer_spec)
    )


def _encode_protobuf_message(*fields: tuple[int, int | float | str | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs in the protobuf wire format."""
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
