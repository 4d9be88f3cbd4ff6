"""Tests for the serialised SentencePiece model, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings, strategies

from rainloom.llm import bpe, queries
from rainloom.sources.tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import make_documents

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  \n\n b ",
    "It's <|endoftext|> <unk> ▁",
    "\x00\x1c\x85\xa0\u2028 ",
    "😀 日本語 ١٢٣",
]
EDGE_CASE_TEXTS.append("ab" * 20_000)


def _build_reference_encoding(rank_file: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        rank_file, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=[bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    tokenizer = bpe.Tokenizer.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return (
        tokenizer.encoder(),
        tokenizer.decoder(),
        _build_reference_encoding(request.param).encode_ordinary,
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(strategies.text() | strategies.text(" \n\t'sae1.é"))
def test_encoding_matches_tiktoken_and_round_trips(codecs, text):
    encode, decode, reference_encode = codecs
    assert encode(text).tolist() == reference_encode(text)
    assert decode(reference_encode(text)) == text.encode()


def test_round_trip_query_digests_match_tiktoken(spark, tables, document_table):
    reference_encode = _build_reference_encoding(bpe.DEFAULT_RANK_FILE).encode_ordinary
    expected = Counter()
    for doc_id, text in zip(document_table.doc_id, document_table.text.fillna("")):
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, reference_encode(text))), text)
        )
        expected[doc_id, len(reference_encode(text)), *digests] += 1
    assert (
        Counter(map(tuple, queries.bpe_round_trip(spark, tables).collect())) == expected
    )


def test_encode_and_decode_handle_edge_cases(spark):
    tokenizer = bpe.Tokenizer.from_rank_file()
    reference_encode = _build_reference_encoding(bpe.DEFAULT_RANK_FILE).encode_ordinary
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    actual = bpe.decode(
        bpe.encode(docs_df.withColumnRenamed("lang", "token_ids"), tokenizer), tokenizer
    ).collect()
    expected = [
        (reference_encode(text or ""), (text or "").encode())
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert [(row.token_ids, row.decoded) for row in actual] == expected
    assert (
        bpe.round_trip(
            docs_df.withColumnRenamed("lang", "token_ids"), tokenizer
        ).collect()
        == actual
    )
    assert (
        corpus.preserves_conflicting_columns(actual)
        and bpe.round_trip(make_documents(spark, []), tokenizer).isEmpty()
    )

    token_ids_df = create_local_dataframe(
        spark, [(None,), ([-1],), ([50_256],), ([None],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, tokenizer).collect()] == [
        b"",
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer.from_tokens([b"a", b"b", b"ab"])
