"""Encode text to token ids and decode it with a byte-level BPE vocabulary.

The vocabulary is a `tokenizers` .json file, and the output matches that library's. Its normaliser
and pre-tokeniser split text into words, since they define which characters count as letters; the
BPE merges are applied by `merge_tree`.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierhouse.llm.batches import SLICE_SIZE, map_slices
from tierhouse.llm.columns import text_or_empty
from tierhouse.llm.merge_tree import MergeTable, merge_words
from tierhouse.llm.pieces import (
    TOKENIZER_SLICE_BYTES,
    split_distinct_pieces,
    iter_piece_batches,
    splits_at_spaces,
)

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


def encode(docs: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Add the `token_ids` of each text, without truncation or BOS/EOS tokens.

    Null or empty text produces no ids, and special token strings map to their token ids. Encoding
    a word of n bytes takes O(n log n) time.
    """
    ids = _apply_codec(
        docs, vocab_path, Codec.encode, text_or_empty().cast("binary"), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` column, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. If the vocabulary
    has no decoder, tokens are joined with spaces.
    """
    ids = F.coalesce(F.col("token_ids"), F.array()).cast("array<bigint>")
    text = _apply_codec(df, vocab_path, Codec.decode, ids, "string", SLICE_SIZE)
    return df.withColumn("decoded", text)


def encode_and_decode(docs: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Apply `encode` followed by `decode` in a single Python UDF pass."""
    return_type = "struct<token_ids: array<int>, decoded: string>"
    result = _apply_codec(
        docs,
        vocab_path,
        Codec.encode_and_decode,
        text_or_empty().cast("binary"),
        return_type,
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def _apply_codec(
    df: DataFrame,
    vocab_path: str | Path,
    method: Callable,
    column: Column,
    return_type: str,
    slice_size: int = TOKENIZER_SLICE_BYTES,
) -> Column:
    source = Path(vocab_path).read_bytes()
    _validate_tokenizer_config(json.loads(source))
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(source)
    return map_slices(
        lambda: partial(method, Codec(broadcast_vocab.value)),
        column,
        return_type,
        slice_size,
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] * bool(config["normalizer"])),
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class Codec:
    """A per-task BPE encoder and decoder for Arrow arrays of texts or token id lists."""

    def __init__(self, source: bytes):
        config = json.loads(source)
        model = config["model"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"] | self._special
        vocab_size = max(vocab.values()) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._table = MergeTable(np.array(merges, np.int64).reshape(-1, 3), vocab_size)

        self._inner_id, self._final_id = np.zeros(
            (2, ord(max(_CHAR_TO_BYTE)) + 1), np.int64
        )
        for char in _CHAR_TO_BYTE:
            self._inner_id[ord(char)] = vocab[char]
            self._final_id[ord(char)] = vocab[
                char + (model["end_of_word_suffix"] or "")
            ]

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalise = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._at_spaces = splits_at_spaces(config)
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._to_bytes = config["decoder"] is not None
        id_to_bytes = {id_: self._spell(token) for token, id_ in vocab.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_) for id_ in range(vocab_size + 1)], pa.binary()
        )
        self._known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def _spell(self, token: str) -> bytes:
        if self._to_bytes and _CHAR_TO_BYTE.keys() >= set(token):
            return bytes(map(_CHAR_TO_BYTE.get, token))
        return token.encode()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts to token id lists. Each distinct piece of text is encoded once."""
        pieces, piece_indices, text_offsets = split_distinct_pieces(
            texts, self._at_spaces
        )
        batches = [self._encode_pieces(batch) for batch in iter_piece_batches(pieces)]
        encoded = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *batches]).take(
            piece_indices
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        words = []
        piece_offsets = [0]
        special_ids_by_index = {}
        for piece in pieces:
            for part in self._specials.split(piece):
                if part in self._special:
                    # Insert a one-symbol placeholder; it is replaced by the special token id below.
                    special_ids_by_index[len(words)] = self._special[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self._split(self._normalise(part))]
            piece_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        word_ends = np.cumsum(lengths) - 1
        symbols = self._inner_id[code_points]
        symbols[word_ends] = self._final_id[code_points[word_ends]]
        symbols[word_ends[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, counts = merge_words(self._table, symbols, lengths)
        offsets = np.concatenate([[0], np.cumsum(counts)])[piece_offsets]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.astype(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token id lists to texts."""
        unknown_id = len(self._known) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy().clip(-1, unknown_id)
        is_known = self._known[ids]
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        offsets -= np.flatnonzero(~is_known).searchsorted(offsets).astype(np.int32)
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids[is_known]))
        if not self._to_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        """Return a struct array of each text's token ids and the text decoded from them."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )
