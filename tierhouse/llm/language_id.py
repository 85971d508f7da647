"""Language identification with a small byte-level convolutional neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import map_slices
from tierhouse.llm.columns import evaluate_once, deterministic_uniform, text_or_empty
from tierhouse.llm.fitting import adam, balanced_sample, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_INFERENCE_BATCH_SIZE = 16
_TRAINING_BATCH_SIZE = 64


@dataclass(frozen=True)
class ByteCNN:
    """CNN with byte embeddings, multi-width filters, max pooling and a softmax over `languages`.

    All filters share one matrix sized for the widest; narrower filters are zero-padded at the end.
    """

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as `gradients`."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and feature maps, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * EMBEDDING_SIZE, axis=1
        )[:, ::EMBEDDING_SIZE]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return pooled, softmax(pooled @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        batches = np.split(
            windows, range(_INFERENCE_BATCH_SIZE, len(windows), _INFERENCE_BATCH_SIZE)
        )
        return np.concatenate(
            [self._classify(self._convolve(batch)[1])[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches, feature_maps = self._convolve(windows)
        pooled, d_logits = self._classify(feature_maps)
        rows = np.arange(len(windows))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pool = d_logits @ self.output.T * (pooled > 0)
        argmax = feature_maps.argmax(axis=0)
        d_filters = (
            np.einsum("wfk,wf->kf", patches[argmax, rows[:, None]], d_pool)
            * _filter_mask()
        )
        byte_ids = windows[
            rows[:, None, None], argmax[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ]
        d_bytes = (d_pool[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.stack(
            [np.bincount(byte_ids.ravel(), grad, 256) for grad in d_bytes.T], 1
        )
        return [
            d_embedding,
            d_filters,
            d_pool.sum(0),
            pooled.T @ d_logits,
            d_logits.sum(0),
        ]


def train_language_network(
    labelled_docs: DataFrame, max_windows: int = 20_000, steps: int = 600, seed: int = 0
) -> ByteCNN:
    """Train a network to predict `lang` from `text`, ignoring documents with a null `lang`.

    Training uses at most `max_windows` windows, sampled from all parts of all texts that contain a
    letter and balanced across languages as evenly as possible.
    """
    texts = labelled_docs.filter(_has_letter()).select(
        evaluate_once(
            F.col("lang").cast("string").alias("label"),
            F.xxhash64("doc_id", text_or_empty()).alias("content"),
            text_or_empty().cast("binary").alias("data"),
        )
    )
    starts = F.explode(F.sequence(F.lit(1), F.length("data"), F.lit(WINDOW_BYTES)))
    sample = balanced_sample(
        texts.withColumn("start", starts).select(
            "label",
            deterministic_uniform("content", "start", F.lit(seed)).alias("draw"),
            F.substring("data", F.col("start"), F.lit(WINDOW_BYTES)).alias("window"),
        ),
        max_windows,
    )
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    windows, _, _ = split_into_windows(sample["window"].to_pylist())
    rng = np.random.default_rng(seed)
    network = init_network(languages.tolist(), rng)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        return network.gradients(windows[batch], labels[batch])

    if len(languages) > 1:
        adam(network.parameters, compute_gradients, steps, rate=0.02)
    return network


def init_network(languages: list[str], rng: np.random.Generator) -> ByteCNN:
    """Create a network with random weights and zero biases."""
    mask = _filter_mask()

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return ByteCNN(
        languages,
        embedding=init_weights(0.3, 256, EMBEDDING_SIZE),
        filters=init_weights(0.2, *mask.shape) * mask,
        filter_bias=np.zeros(mask.shape[1], np.float32),
        output=init_weights(0.1, mask.shape[1], len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )


def identify_language(docs: DataFrame, network: ByteCNN) -> DataFrame:
    """Add each text's predicted language as `lang_pred` and its probability as `score`.

    Texts are not truncated: probabilities are averaged over all windows, weighted by window
    length. Ties go to the language that sorts first. Null texts and texts without letters get
    `und` with a score of 0, as does every text if the network had no training data.
    """
    if not network.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(texts: pa.Array) -> pa.Array:
        windows, sizes, offsets = split_into_windows(texts.to_pylist())
        weighted_probs = np.add.reduceat(
            network.probabilities(windows) * sizes[:, None], offsets
        )
        languages = pa.array(network.languages).take(weighted_probs.argmax(axis=1))
        scores = pa.array(weighted_probs.max(axis=1) / weighted_probs.sum(axis=1))
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])

    return_type = "struct<lang: string, score: double>"
    prediction = map_slices(
        lambda: predict, text_or_empty().cast("binary"), return_type
    )
    return docs.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, network: ByteCNN, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language score is above `min_score`.

    If the network has no languages to score against, only texts without letters are dropped.
    """
    if not network.languages:
        return docs.filter(_has_letter())
    scored_docs = identify_language(
        docs.select("text", F.struct("*").alias("row")), network
    )
    return scored_docs.filter(F.col("score") > min_score).select("row.*")


def split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded windows, their unpadded sizes, and each text's first window index."""
    lengths = np.array([len(text) or 1 for text in texts], np.int64)
    counts = -(-lengths // WINDOW_BYTES)
    padded = (
        text.ljust(n * WINDOW_BYTES, b"\0")
        for text, n in zip(texts, counts, strict=True)
    )
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
    ends = np.cumsum(counts)
    sizes = np.full(len(windows), WINDOW_BYTES)
    sizes[ends - 1] = lengths - (counts - 1) * WINDOW_BYTES
    return np.pad(windows, ((0, 0), (0, _MAX_FILTER_WIDTH - 1))), sizes, ends - counts


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
