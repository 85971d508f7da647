"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

import pyarrow.parquet as pq

from tierhouse.sources.literals import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri po ha ve".split(),
    "bb": "sch ung ber ein gen tz ach ver eit pf".split(),
    "cc": "éu oi ç aux ère qu èt ien ou ê".split(),
}

# All column names that operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row node key x score lang_pred rate copies n_tokens posteriors spans token_ids decoded "
    "n_lines n_removed removed owner content position digest kept keep_id label draw size counts "
    "recipe member others first root n_words whole _word _bits _node quality a.b"
).split()


def generate_text(rng, n_words, lang="aa"):
    """Generate synthetic text with twelve words per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n_words, 12))


def edge_case_rows():
    """Return typical documents plus nulls, empty and very long texts, ties and duplicate rows."""
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 80, lang), lang, "web")
        for i, lang in enumerate([*SYLLABLES] * 6)
    ]
    dup_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 60)
    texts = [
        None,
        None,
        "",
        " \n\t\r\v\f",
        "123 456",
        "x",
        "A b",
        "a B",
        "😀 é É ß \x00",
    ]
    texts += [generate_text(rng, 40_000), "ab" * 5_000, rows[0][1], rows[0][1].upper()]
    rows += [(100 + i, text, "aa", "web") for i, text in enumerate(texts)]
    rows += [(200, dup_text, "aa", None)] * 2 + [
        (200, generate_text(rng, 60), None, None)
    ]
    rows += [
        (None, null_id_text, "aa", "web"),
        (None, dup_text, None, "web"),
        (-(2**63), "x", "aa", ""),
    ]
    return rows


def documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)` rows."""
    padded_rows = ((*row, "aa", "web")[:4] for row in rows)
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return literal_table(spark, rows_with_length, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs):
    """Add columns whose names collide with internal ones. They must not affect any result."""
    return docs.selectExpr(
        "*", *(f"'spare' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_table_rows(data_dir, table_name="documents"):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def components(sets, threshold):
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard."""
    labels = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and labels[i] != labels[j]:
                overlap = len(a & b)
                if overlap >= threshold * (len(a) + len(b) - overlap):
                    low, high = sorted((labels[i], labels[j]))
                    labels = [low if label == high else label for label in labels]
    return labels
