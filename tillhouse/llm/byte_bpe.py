"""Byte-level byte-pair encoding (BPE) using a SentencePiece model built directly from a table of token ranks.

SentencePiece merges characters, highest score first. Each byte is therefore mapped to a unique character, each token
becomes a piece scored by its negated rank, and normalisation is disabled. The resulting token ids match tiktoken's.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Batches
from tillhouse.llm.documents import select_utf8_texts

# Pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of the letters and digits added after Unicode 16. The ``regex`` module recognises them, but tiktoken
# treats them as unassigned, so they must not match as letters or digits.
NEWER_CODE_POINTS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF "
    "10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 "
    "16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 "
    "1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 "
    "1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)

_NEWER_CODE_POINTS_PATTERN = (
    "["
    + regex.sub(r"(\w+) ?", lambda number: chr(int(number[1], 16)), NEWER_CODE_POINTS)
    + "]"
)
_UNASSIGNED = "\uffff"
# Maps each byte to a character that has no special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)}
# A task resets its pre-token cache when the number of entries or cached token ids exceeds these limits.
_CACHED_PRE_TOKENS = 400_000
_CACHED_IDS = 4_000_000
_CHUNK_BYTES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised ``ModelProto`` in which each token's id is its rank. The ``<unk>`` piece comes last."""
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "the ranks must run from 0 without gaps and include every single byte"
        )
    pieces = [
        _encode_field(1, _bytes_to_chars(token))
        + _encode_field(2, float(-ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    unknown_type, bpe_type = 2, 2
    pieces.append(_encode_field(1, "<unk>") + _encode_field(3, unknown_type))
    trainer_spec = _encode_field(3, bpe_type) + _encode_field(4, len(pieces))
    # Preserve whitespace by disabling add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_field(1, "identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        b"".join(_encode_field(1, piece) for piece in pieces)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser_spec)
    )


def encode(
    docs: DataFrame,
    model: bytes,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``n_tokens`` and ``ids`` (packed as little-endian uint32).

    Each match of ``pattern`` is encoded independently, with no special tokens. With ``round_trip``, the token ids are
    also decoded into ``decoded`` in the same pass. Null text yields no tokens, invalid UTF-8 becomes the replacement
    character, and null or duplicate document ids are passed through. Other columns are ignored. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = _Codec(broadcast_model.value, pattern)
        for chunk in arrays.iter_chunks(batches, limit=_CHUNK_BYTES):
            ids = codec.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(arrays.string_buffers(ids)[1]) // 4,
                "ids": ids,
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if round_trip else {})
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return select_utf8_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode the output of ``encode``, returning ``doc_id`` and ``decoded``. Null ``ids`` decode to empty bytes."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = _Codec(broadcast_model.value, SPLIT_PATTERN)
        for chunk in arrays.iter_chunks(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "decoded": codec.decode(chunk["ids"])}
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


class _Codec:
    """Per-task SentencePiece wrapper that caches the packed token ids of recently seen pre-tokens."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        tokens = [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        self._tokens = pa.array(tokens, pa.large_binary())
        # A pre-token found in the vocabulary encodes to a single token, even if no sequence of merges produces it.
        self._whole = {
            token.decode(errors="surrogateescape"): _pack_ids([rank])
            for rank, token in enumerate(tokens)
        }
        self._known = dict(self._whole)
        self._cached_ids = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        split_texts = list(
            map(
                self._split,
                texts.to_pylist(),
                pc.match_substring_regex(texts, _NEWER_CODE_POINTS_PATTERN).to_pylist(),
            )
        )
        if len(self._known) > _CACHED_PRE_TOKENS or self._cached_ids > _CACHED_IDS:
            self._known, self._cached_ids = dict(self._whole), 0
        if cache_misses := list(set().union(*split_texts).difference(self._known)):
            encoded = self._processor.encode(
                [_bytes_to_chars(pre_token.encode()) for pre_token in cache_misses],
                num_threads=1,
            )
            self._known.update(zip(cache_misses, map(_pack_ids, encoded)))
            self._cached_ids += sum(map(len, encoded))
        return pa.array(
            [
                b"".join(map(self._known.__getitem__, pre_tokens))
                for pre_tokens in split_texts
            ],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        id_bytes, row_offsets = arrays.string_buffers(packed_ids)
        token_bytes, token_offsets = arrays.string_buffers(
            self._tokens.take(id_bytes.view("<u4"))
        )
        return arrays.to_binary_array(token_bytes, token_offsets[row_offsets // 4])

    def _split(self, text: str, has_newer_code_points: bool) -> list[str]:
        if not has_newer_code_points:
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                regex.sub(_NEWER_CODE_POINTS_PATTERN, _UNASSIGNED, text)
            )
        ]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _encode_field(number: int, value: int | float | str | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
