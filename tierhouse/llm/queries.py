"""Queries that run each operator on the full `documents` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.bpe import encode_and_decode
from tierhouse.llm.exact_dedup import exact_duplicates
from tierhouse.llm.jaccard_join import jaccard_components
from tierhouse.llm.language_id import identify_language, train_language_network
from tierhouse.llm.line_dedup import remove_repeated_lines
from tierhouse.llm.mixing import DomainClassifier, mixing_rates, train_domain_classifier
from tierhouse.llm.pieces import tokenizer_file
from tierhouse.llm.pii import detect_pii, train_span_classifier
from tierhouse.llm.quality_ranker import score_quality
from tierhouse.llm.quality_rules import apply_quality_rules
from tierhouse.llm.token_counts import count_tokens
from tierhouse.scratch import new_scratch_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 512

LOW_QUALITY = "low_quality"
# Target fraction of tokens per domain in the training mix.
MIX_TARGETS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.02}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag rows in the 20% holdout split. The flag is null if `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def corpus_domain_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier whose domains are the languages of good documents, plus `LOW_QUALITY`."""
    languages = docs.select("doc_id", "lang").distinct()
    labelled_df = (
        labels.select("doc_id", "quality").distinct().join(languages, "doc_id")
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    return train_domain_classifier(docs, labelled_df.withColumn("domain", domain))


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for `MIX_TARGETS`."""
    docs = read_table(spark, data_dir)
    classifier = corpus_domain_classifier(docs, read_table(spark, data_dir, "labels"))
    rates_df = mixing_rates(docs, classifier, MIX_TARGETS)
    posteriors = F.to_json("posteriors").alias("posteriors")
    return rates_df.select("doc_id", "source", "n_tokens", posteriors, "rate", "copies")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained record."""
    return exact_duplicates(read_table(spark, data_dir))


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, excluding held-out labels from training."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored_df = score_quality(read_table(spark, data_dir), labels)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "strength"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, base span digest and full span list."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    pii_df = detect_pii(docs, train_span_classifier(docs))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, data_dir)
    predictions = identify_language(
        docs, train_language_network(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and outlier check."""
    return apply_quality_rules(read_table(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard threshold 0.9 on 3-word shingles."""
    return jaccard_components(read_table(spark, data_dir), words=3, similarity=0.9)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Starts with an empty cache if `cache_dir` is unset."""
    counts_df = count_tokens(
        read_table(spark, data_dir),
        tokenizer_file(COUNTING_VOCABULARY),
        cache_dir or new_scratch_path(spark, "token-cache"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokens_df = encode_and_decode(
        read_table(spark, data_dir), tokenizer_file(ENCODING_VOCABULARY)
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
