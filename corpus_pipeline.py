"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. Every stage except the last preserves the columns
of `docs`, regardless of their names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.bpe import encode
from tierhouse.llm.jaccard_join import drop_near_duplicates
from tierhouse.llm.language_id import filter_by_language_score, train_language_network
from tierhouse.llm.line_dedup import remove_repeated_lines
from tierhouse.llm.mixing import resample_documents
from tierhouse.llm.pieces import tokenizer_file
from tierhouse.llm.queries import (
    ENCODING_VOCABULARY,
    MIX_TARGETS,
    corpus_domain_classifier,
    read_table,
)
from tierhouse.scratch import cut_lineage

# Fraction of tokens to sample. Leaves room to meet the domain targets without oversampling.
MIX_BUDGET = 0.7


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no dominant language.

    The language model is trained on the input's `lang` column. If no document is labeled, every
    text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_network(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents left with null or blank text are dropped. Duplicate rows retain the same lines.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("others")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", metadata))
    df = deduped_df.select(
        F.inline(F.array(F.col("others").withField("text", F.col("text"))))
    )
    df = df.filter(F.col("text").rlike(r"\S"))
    return df.withColumn("n_chars", F.length("text").cast("long"))


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping one row with the lowest ID per cluster.

    Clusters are connected components of documents whose 5-word shingle sets have a Jaccard
    similarity of at least 0.8, which includes duplicate rows. Documents with null text or no
    words are always kept.
    """
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement towards `MIX_TARGETS`, excluding those with no words.

    The domain classifier is trained on the `labels` table. Duplicate rows are kept or dropped
    together.
    """
    classifier = corpus_domain_classifier(docs, read_table(spark, sf_dir, "labels"))
    return resample_documents(
        docs, classifier, MIX_TARGETS, budget=MIX_BUDGET, max_rate=1.0
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`.

    Null text yields zero tokens.
    """
    encoded_df = encode(docs, tokenizer_file(ENCODING_VOCABULARY))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", "token_ids", n_tokens)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_similar_documents),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each to the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
