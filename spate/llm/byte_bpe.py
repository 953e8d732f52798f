"""Byte-level BPE tokenization from a rank file, backed by SentencePiece.

SentencePiece BPE merges the adjacent pair whose concatenation has the highest score, leftmost first. This is
equivalent to rank-ordered byte-level BPE when each byte maps to a character, each token's score is its negative rank
and normalisation is disabled. The model is therefore built directly from the vocabulary, without training.
"""

import base64
import struct
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2

from spate.llm.columns import text_or_empty
from spate.session import shipped

# Splits text into pre-tokens: contractions, letters, digits, symbols and whitespace. Merges never span pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to U+0100 through U+01FF, which have no special meaning in SentencePiece.
_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_FROM_PIECE = {char: byte for byte, char in _TO_PIECE.items()}

_NONCHARACTER = "\uffff"
_MAX_CACHED_PRE_TOKENS = 300_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model, its piece-to-token-id mapping and the pre-tokenization pattern.

    Characters in ``unassigned`` are treated as neither letters nor digits during pre-tokenization.
    """

    model: bytes
    token_ids: tuple[int, ...]
    pattern: str
    unassigned: frozenset[str]

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from token ranks, which are also the token ids. All 256 bytes must be tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        return cls(
            _serialize_model_proto(ranks),
            tuple(ranks.values()),
            pattern,
            _find_tiktoken_unsupported_chars(),
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file with one base64 token and its rank per line. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``token_ids`` (packed as little-endian uint32).

    If ``round_trip`` is set, ``decoded`` holds the bytes decoded from the ids. Null or empty text produces no tokens,
    and no string is treated as a special token. Other columns are dropped.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @shipped
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(**broadcast_vocab.value)
        for batch in _split_batches(batches):
            packed = [
                codec.encode(text.decode(errors="replace"))
                for text in batch["text"].to_pylist()
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": pa.array(packed, pa.binary()),
            }
            if round_trip:
                columns["decoded"] = pa.array(map(codec.decode, packed), pa.binary())
            yield pa.record_batch(columns)

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    output_fields = (
        "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    )
    encoded = texts.mapInArrow(
        encode_batches, f"doc_id {texts.dtypes[0][1]}, {output_fields}"
    )
    return encoded.withColumn("n_tokens", expr("length(token_ids) div 4"))


def with_checksums(round_trip: DataFrame) -> DataFrame:
    """Replace ``decoded`` with ``decoded_sha256`` and add ``ids_sha256`` to audit stored tokens without their text."""
    checksums = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return round_trip.withColumns(checksums).drop("decoded")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and the ``decoded`` bytes.

    Null ``token_ids`` decode to empty bytes. An unknown token id raises an error.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @shipped
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(**broadcast_vocab.value)
        for batch in _split_batches(batches):
            texts = [
                codec.decode(packed or b"") for packed in batch["token_ids"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": pa.array(texts, pa.binary())}
            )

    ids = encoded.select("doc_id", "token_ids")
    return ids.mapInArrow(decode_batches, f"doc_id {ids.dtypes[0][1]}, decoded binary")


class _Codec(dict):
    """A per-task encoder and decoder. The underlying dict caches packed token ids by pre-token."""

    def __init__(
        self,
        model: bytes,
        token_ids: tuple[int, ...],
        pattern: str,
        unassigned: frozenset[str],
    ):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._unassigned = unassigned
        self._packed_ids = [struct.pack("<I", token_id) for token_id in token_ids]
        pieces = self._processor.id_to_piece(list(range(len(token_ids))))
        self._tokens = dict(
            zip(
                token_ids,
                (piece.translate(_FROM_PIECE).encode("latin-1") for piece in pieces),
            )
        )
        self._whole_pieces = dict(zip(pieces, self._packed_ids))

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        merged = b"".join(
            map(self._packed_ids.__getitem__, self._processor.encode(piece))
        )
        # A pre-token found in the vocabulary encodes as a single token, even if no merge sequence produces it.
        packed = self._whole_pieces.get(piece, merged)
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._pre_tokens(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(
            map(self._tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._pattern.findall(text)
        masked = text.translate(
            dict.fromkeys(map(ord, self._unassigned.intersection(text)), _NONCHARACTER)
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _find_tiktoken_unsupported_chars() -> frozenset[str]:
    """Return the letters and digits from Unicode versions that ``regex`` supports but tiktoken does not.

    These are masked during pre-tokenization because the token ids must match tiktoken's.
    """
    pattern = r"[\p{L}\p{N}]"
    regex_chars = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(regex_chars).difference(
        encoding.decode(encoding.encode_ordinary(regex_chars))
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).to_batches(_ROWS_PER_BATCH)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_PIECE)


def _serialize_model_proto(ranks: Mapping[bytes, int]) -> bytes:
    """Encode the token ranks as a SentencePiece ``ModelProto`` message in protobuf wire format."""
    # ModelProto: 1 pieces, 2 trainer_spec, 3 normalizer_spec. Each piece: 1 text, 2 score, 3 type (2 is UNKNOWN).
    pieces = [
        _encode_field(1, _token_to_piece(token).encode())
        + _encode_field(2, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(_encode_field(1, b"<unk>") + _encode_field(3, 2))
    # TrainerSpec: 3 model_type (2 is BPE), 4 vocab_size, 40 unk_id.
    trainer = (
        _encode_field(3, 2)
        + _encode_field(4, len(pieces))
        + _encode_field(40, len(ranks))
    )
    # NormalizerSpec: 1 name, 3 add_dummy_prefix, 4 remove_extra_whitespaces, 5 escape_whitespaces.
    normalizer = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        b"".join(_encode_field(1, piece) for piece in pieces)
        + _encode_field(2, trainer)
        + _encode_field(3, normalizer)
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
