"""Tests for the serialized SentencePiece model: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from spate.llm import queries
from spate.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from spate.llm.tables import literal_table
from tests.llm import corpus
from tests.support.compare import assert_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_bpe_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def expected_packed_token_ids(
    ranks: dict[bytes, int], rows: list[tuple]
) -> list[bytes]:
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        struct.pack(f"<{len(ids)}I", *ids)
        for ids in (encoding.encode_ordinary(row[1] or "") for row in rows)
    ]


def tokenizer_edge_case_documents() -> list[tuple]:
    rng = random.Random(5)
    fragments = [
        *" \n\t\r\x1c\x85\u00a0\u2581\ufeff'sdaé1٣😀中!",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<unk>",
        "aaaa",
        "====",
    ]
    return corpus.documents(
        ["".join(rng.choices(fragments, k=200)) for _ in range(60)], 5000
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, small_dir, tmp_path
):
    rows = (
        corpus.read_input_rows(small_dir, "documents")
        + tokenizer_edge_case_documents()
        + corpus.edge_case_documents()
    )
    expected = [
        (
            row[0],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((row[1] or "").encode()).hexdigest(),
        )
        for row, ids in zip(
            rows,
            expected_packed_token_ids(load_bpe_ranks("byte_bpe_50k.tiktoken"), rows),
        )
    ]
    assert_rows(
        queries.token_round_trip(spark, corpus.folder(spark, tmp_path, documents=rows)),
        expected,
    )


def test_pretokenization_matches_tiktoken_across_code_points(spark):
    code_points = [cp for cp in range(0x40000) if not 0xD800 <= cp <= 0xDFFF]
    texts = (
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 1024])
        for i in range(0, len(code_points), 1024)
    )
    rows = corpus.documents(texts)
    ranks = {**SINGLE_BYTE_RANKS, b"'s": 256}
    ids_by_doc = dict(
        encode(corpus.create_corpus_df(spark, rows), Vocabulary.from_ranks(ranks))
        .drop("n_tokens")
        .collect()
    )
    assert [
        doc_id
        for doc_id, ids in enumerate(expected_packed_token_ids(ranks, rows))
        if ids_by_doc[doc_id] != ids
    ] == []


def test_encodes_and_decodes_stored_ids_with_alternate_vocabulary(spark):
    rows = tokenizer_edge_case_documents()
    ranks = load_bpe_ranks("byte_bpe_multi_50k.tiktoken")
    vocabulary = Vocabulary.from_ranks(ranks)
    encoded_df = encode(corpus.create_corpus_df(spark, rows), vocabulary).select(
        "doc_id", "token_ids"
    )
    assert_rows(
        encoded_df,
        [
            (row[0], ids)
            for row, ids in zip(rows, expected_packed_token_ids(ranks, rows))
        ],
    )
    stored_df = encoded_df.union(
        literal_table(spark, [(1, None)], "doc_id long, token_ids binary")
    )
    assert_rows(
        decode(stored_df, vocabulary),
        [(1, b""), *((row[0], row[1].encode()) for row in rows)],
    )


def test_supports_non_contiguous_ranks_and_tokens_unreachable_by_merges(spark):
    rows = corpus.documents(["xyz", "xyzw", "aaab"])
    ranks = {b"xyz": 70_000, b"ab": 300, b"aa": 400, **SINGLE_BYTE_RANKS}
    encoded_df = encode(
        corpus.create_corpus_df(spark, rows), Vocabulary.from_ranks(ranks)
    )
    assert_rows(
        encoded_df.select("doc_id", "token_ids"),
        list(enumerate(expected_packed_token_ids(ranks, rows))),
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary.from_ranks({b"a": 0})
