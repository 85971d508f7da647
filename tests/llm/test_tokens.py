"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, read_table_rows
from tests.support import sort_rows, rows_of
from tierhouse.llm import queries
from tierhouse.llm.bpe import Codec, decode, encode
from tierhouse.llm.merge_tree import MergeTable, merge_words
from tierhouse.llm.pieces import tokenizer_file
from tierhouse.llm.token_counts import count_tokens
from tierhouse.sources.literals import literal_table

BYTES = queries.COUNTING_VOCABULARY
WORDS = queries.ENCODING_VOCABULARY
FRAGMENTS = [
    *"aB1'.<é ΣİßǅⅧ½漢😀\n\t\x00\x1c\x85\xa0́  　﻿",
    *[
        "  ",
        " ",
        " ",
        "'s",
        "'LL",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "</w>",
    ],
    "<|ENDOFTEXT|>",
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(tokenizer_file(name)))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def edge_case_texts():
    rng = random.Random(5)
    long_words = ["a" * 50_000, "".join(rng.choices("etaoinshrdlu", k=50_000))]
    return long_words + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_codec_matches_reference_tokenizer_on_edge_cases(name):
    tokenizer = load_reference_tokenizer(name)
    texts = edge_case_texts()
    result = Codec(tokenizer_file(name).read_bytes()).encode_and_decode(
        pa.array(texts, pa.binary())
    )
    for text, actual in zip(texts, result.to_pylist(), strict=True):
        ids = encode_token_ids(tokenizer, text)
        assert actual == {
            "token_ids": ids,
            "decoded": tokenizer.decode(ids, False),
        }, repr(text)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=6),
    st.randoms(),
)
def test_merge_tree_merges_leftmost_lowest_rank_pair_first(words, rng):
    words = words * rng.choice([1, 12])
    merges = [
        (rng.randrange(new_id), rng.randrange(new_id), new_id)
        for new_id in range(3, 12)
    ]
    rng.shuffle(merges)
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}

    def merge_naively(word):
        pairs = enumerate(zip(word, word[1:], strict=False))
        rank, pos = min(
            ((ranks[pair], i) for i, pair in pairs if pair in ranks), default=(0, -1)
        )
        return (
            word
            if pos < 0
            else merge_naively([*word[:pos], merges[rank][2], *word[pos + 2 :]])
        )

    lengths = np.array([len(word) for word in words], int)
    merge_table = MergeTable(np.array(merges), 12)
    tokens, counts = merge_words(merge_table, np.array(sum(words, [])), lengths)
    expected = [merge_naively(word) for word in words]
    assert (tokens.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_round_trip_handles_edge_cases_and_empty_input(odd, nothing):
    path = tokenizer_file(BYTES)
    decoded = rows_of(decode(encode(odd, path), path), "doc_id", "decoded")
    assert decoded == sort_rows(
        (doc_id, text or "") for doc_id, text, *_ in edge_case_rows()
    )
    assert decode(encode(nothing, path), path).count() == 0


def test_decode_skips_unknown_and_null_ids(spark):
    ids = literal_table(
        spark, [(None,), ([],), ([-5, 64, None, 10**6],)], "token_ids array<int>"
    )
    assert rows_of(decode(ids, tokenizer_file(BYTES)), "decoded") == [
        ("",),
        ("",),
        ("a",),
    ]


def test_queries_match_reference_tokenizers(spark, small):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    word_bpe = load_reference_tokenizer(WORDS)
    byte_bpe = load_reference_tokenizer(BYTES)
    encodings = []
    counts = []
    for row in read_table_rows(small):
        ids = encode_token_ids(word_bpe, row["text"])
        count = len(encode_token_ids(byte_bpe, row["text"]))
        digests = hash_text(" ".join(map(str, ids))), hash_text(
            word_bpe.decode(ids, False)
        )
        encodings.append((row["doc_id"], len(ids), *digests))
        counts.append((row["doc_id"], len(row["text"].encode()), count, count > 512))
    assert rows_of(queries.bpe_round_trip(spark, small)) == sort_rows(encodings)
    assert rows_of(queries.token_counts(spark, small)) == sort_rows(counts)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, odd, tmp_path):
    tokenizer = load_reference_tokenizer(BYTES)
    cache_path = str(tmp_path / "cache")
    second_batch = list(enumerate([*edge_case_texts(), edge_case_rows()[1][1]]))
    seen = set()
    for docs, rows in (
        (odd, edge_case_rows()),
        (documents(spark, second_batch), second_batch),
    ):
        texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
        assert rows_of(
            count_tokens(docs, tokenizer_file(BYTES), cache_path)
        ) == sort_rows(
            (
                doc_id,
                len(text.encode()),
                len(encode_token_ids(tokenizer, text)),
                text in seen,
            )
            for doc_id, text in texts
        )
        seen.update(text for _, text in texts)
        assert spark.read.parquet(cache_path).count() == len(seen)


def test_token_counts_are_cached_per_tokenizer(spark, nothing, tmp_path):
    docs = documents(spark, [(1, "Unbelievably 12345")])
    text = "unbelievably 12345"
    spm_path = tokenizer_file("piece_bpe_32k.model")
    expected = {
        tokenizer_file(BYTES): len(
            encode_token_ids(load_reference_tokenizer(BYTES), text)
        ),
        spm_path: len(SentencePieceProcessor(model_file=str(spm_path)).encode(text)),
    }
    for path, count in expected.items():
        counts_df = count_tokens(docs, path, str(tmp_path), content=F.lower("text"))
        assert rows_of(counts_df, "n_tokens", "was_cached") == [(count, False)]
    assert count_tokens(nothing, spm_path, str(tmp_path / "unused")).count() == 0
