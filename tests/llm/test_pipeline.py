"""Test each of the five pipeline stages on the output of the previous stage."""

from itertools import pairwise

from tokenizers import Tokenizer

import corpus_pipeline
from tierhouse.llm.pieces import tokenizer_file
from tierhouse.llm.queries import ENCODING_VOCABULARY, read_table
from tierhouse.scratch import cut_lineage


def collect_stage_outputs(spark, docs, data_dir):
    """Collect the input rows, followed by the output rows of each stage."""
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = cut_lineage(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_transforms_typical_and_edge_case_rows(spark, small, odd):
    source_df = read_table(spark, small)
    # Reflowed copies have no duplicate lines, but share all word shingles with their originals.
    reflowed_df = source_df.filter("size(split(text, '\n')) > 12").selectExpr(
        "doc_id + 5000 AS doc_id",
        "replace(text, '\n', ' ') AS text",
        "lang",
        "source",
        "n_chars",
    )
    edge_case_df = odd.withColumn("doc_id", odd.doc_id + 1000)
    docs = edge_case_df.unionByName(
        source_df.union(reflowed_df), allowMissingColumns=True
    )
    _, filtered, line_deduped, doc_deduped, mixed, encoded = results = (
        collect_stage_outputs(spark, docs, small)
    )

    for before, after in pairwise(results[:-1]):
        assert {row.doc_id for row in after} < {row.doc_id for row in before}
    assert sum(row.doc_id in range(1000) for row in filtered) > 0.97 * source_df.count()
    assert all(
        row.text.strip() and row.n_chars == len(row.text) for row in line_deduped
    )
    lines = [
        line.strip()
        for row in doc_deduped
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert set(mixed) <= set(doc_deduped) <= set(line_deduped)

    tokenizer = Tokenizer.from_file(str(tokenizer_file(ENCODING_VOCABULARY)))
    expected = [
        tokenizer.encode(row.text, add_special_tokens=False).ids for row in mixed
    ]
    assert sorted(row.token_ids for row in encoded) == sorted(expected)


def test_empty_corpus_produces_empty_output(spark, nothing, tmp_path):
    nothing.write.parquet(str(tmp_path / "documents.parquet"))
    nothing.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result.count() == 0
