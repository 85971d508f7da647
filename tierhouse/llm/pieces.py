"""Split texts into pieces that a tokenizer can encode independently."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Large slices deduplicate better: the more text per slice, the lower the share of distinct pieces.
TOKENIZER_SLICE_BYTES = 12 << 20
PIECE_BATCH_SIZE = 20_000


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def splits_at_spaces(config: dict) -> bool:
    """Check if a `tokenizers` config is known to start a token at every space after a word."""
    normalizers = _steps(config.get("normalizer"), "normalizers")
    pre_tokenizers = _steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        all(map(_is_word_local, normalizers))
        and bool(pre_tokenizers)
        and _ends_words_at_spaces(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_word_local(step: dict) -> bool:
    collapses_spaces = step == {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return collapses_spaces or step["type"] in ("NFC", "NFD", "Lowercase")


def _ends_words_at_spaces(step: dict) -> bool:
    if step["type"] == "ByteLevel":
        return step.get("use_regex", True)
    # Split pattern of end-of-word vocabularies: contractions, letters, single digits, punctuation.
    word_pattern = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    split_config = {"type": "Split", "behavior": "Removed", "invert": True}
    return step == split_config | {"pattern": {"Regex": word_pattern}}


def split_distinct_pieces(
    texts: pa.Array, at_spaces: bool
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Split UTF-8 texts into pieces and dictionary-encode them.

    If `at_spaces` is set, split before spaces that follow a word; otherwise each text is one piece.
    Returns the distinct pieces, the dictionary index of every piece in text order, and each text's
    start offset into those indices, followed by the final end offset.
    """
    lengths = pc.binary_length(texts).to_numpy()
    text_offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    data = b"".join(texts.to_pylist())
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    if at_spaces:
        # Visible ASCII and two-byte characters from U+00C0 upwards are never whitespace.
        is_boundary[1:] = (byte_values > 0x20) & (byte_values < 0x7F)
        is_boundary[2:] |= (byte_values[:-1] >= 0xC3) & (byte_values[:-1] <= 0xDF)
        is_boundary[:-1] &= byte_values == 0x20
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return pieces.dictionary, pieces.indices, np.searchsorted(offsets, text_offsets)


def iter_piece_batches(pieces: pa.Array) -> Iterator[list[str]]:
    """Yield decoded pieces in batches of at most `PIECE_BATCH_SIZE`."""
    for start in range(0, len(pieces), PIECE_BATCH_SIZE):
        batch = pieces.slice(start, PIECE_BATCH_SIZE).to_pylist()
        yield [piece.decode(errors="replace") for piece in batch]
