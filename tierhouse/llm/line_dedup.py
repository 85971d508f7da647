"""Corpus-wide removal of near-duplicate lines, using only DataFrame operations."""

from dataclasses import dataclass
from fractions import Fraction
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.buckets import PARITY_WORDS, as_threshold, cluster_buckets
from tierhouse.llm.columns import evaluate_once, let, text_or_empty
from tierhouse.llm.workspace import MaterializedTable, Workspace

# Number of shingles assigned to bins per row. Affects performance only, not results.
_SHINGLES_PER_ROW = 6
_DONORS = 4
# Keeps the top six bits of a positive long, which select one of 64 flags.
_FLAG_SHIFT = 57
_WHITE_SPACE = " \t\r\f\v"
_LAST_ID = 2**63 - 1
# Columns that locate a line. The content hash distinguishes documents that share an id.
_PLACE = ("owner", "content", "position")
# A line's 128-bit hash. Spark groups by two longs faster than by a 16-byte binary key.
_HALVES = ("half1", "half2")


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_chars: int = 9,
    bands: int = 10,
    band_rows: int = 4,
) -> DataFrame:
    """Deduplicate similar lines in `text` across the corpus; add `n_lines` and `n_removed`.

    Lines are split on line feeds and trimmed for comparison. Two lines match if the Jaccard
    similarity of their sets of character n-grams of length `shingle_chars` is at least
    `similarity`; a shorter line is a single shingle. Each connected component of matches keeps its
    first line in the document with the minimum `doc_id`.

    Exact duplicates are always found. Other candidates must collide in one of `bands` LSH bands of
    `band_rows` MinHash values, and are then verified exactly. With the defaults, recall is about
    99% at a similarity of exactly 0.8 (98% for lines of ten shingles, 96% for five) and nearly 100%
    from 0.9 up. Lower thresholds need more bands.

    Blank lines are always kept, null texts stay null, and a text with all lines removed is empty.
    Null `doc_id`s sort last. Rows with the same id and text are treated as one document and all get
    the same result.
    """
    shingler = _CharacterShingles(shingle_chars, as_threshold(similarity))
    lines = _explode_lines(docs)
    with Workspace(docs.sparkSession, "line-dedup", dictionaries=False) as workspace:
        distinct = lines.groupBy(*_HALVES).agg(
            F.count("*").alias("weight"), F.first("text").alias("text")
        )
        banded = workspace.store(
            _with_node_ids(band_keys(distinct, shingle_chars, bands, band_rows))
        ).rows

        entries = banded.select("node", "weight", F.explode("buckets").alias("bucket"))
        shared = workspace.store(
            entries.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        # Prefilter false positives are harmless: a singleton bucket produces no candidate pairs.
        members = shared.prefilter(entries, "bucket")
        members = workspace.store(
            members.withColumns({"probes": F.lit(True), "indexed": F.lit(True)})
        )

        exact_duplicates = banded.filter("weight > 1").select("node")
        candidates = workspace.store(
            members.rows.select("node").union(exact_duplicates).distinct()
        )
        occurrences = workspace.store(
            candidates.prefilter(_with_node_ids(lines), "node")
        ).rows
        union_find = cluster_buckets(workspace, members, occurrences, shingler)

        clustered = union_find.find(occurrences, "node", "root").select(
            "root", F.struct(*_PLACE).alias("place")
        )
        earliest = workspace.store(
            clustered.groupBy("root").agg(F.min("place").alias("first"))
        )
        duplicates = (
            clustered.join(earliest.rows, "root")
            .filter("place != first")
            .select("place.*")
        )
        removals = workspace.keep(
            duplicates.groupBy("owner", "content").agg(
                F.collect_set("position").alias("removed")
            ),
            lines=F.avg(F.size("removed")),
        )
    return _apply_line_removals(docs, removals)


def _document_key() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return [doc_id.alias("owner"), F.xxhash64(text_or_empty()).alias("content")]


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its trimmed `text`, location and hash (`_HALVES`)."""
    keyed_docs = docs.select(
        evaluate_once(*_document_key(), text_or_empty().alias("whole"))
    )
    exploded = F.posexplode(F.split("whole", "\n")).alias("position", "text")
    lines = keyed_docs.select("owner", "content", exploded)
    # Trimming a character set scans the whole line, so check the first and last bytes beforehand.
    is_padded = F.expr(
        "least(substr(binary(text), 1, 1), substr(binary(text), -1, 1)) <= X'20'"
    )
    trimmed = F.when(is_padded, F.btrim("text", F.lit(_WHITE_SPACE))).otherwise(
        F.col("text")
    )
    lines = lines.withColumn("text", trimmed).filter("text != ''")
    hashes = (
        F.xxhash64(F.lit(seed), "text").alias(name)
        for seed, name in enumerate(_HALVES, 1)
    )
    return lines.select(evaluate_once(*_PLACE, "text", *hashes))


def _with_node_ids(lines: DataFrame) -> DataFrame:
    """Replace the two hash columns (`_HALVES`) with a single 16-byte `node` id."""
    node = " || ".join(f"lpad(unhex(hex({name})), 8, X'00')" for name in _HALVES)
    return lines.select(
        evaluate_once(F.expr(f"{node} AS node"), *lines.drop(*_HALVES).columns)
    )


def band_keys(lines: DataFrame, width: int, bands: int, band_rows: int) -> DataFrame:
    """Replace each line's `text` with `buckets`: one hash per band of its MinHash signature.

    The remaining columns must uniquely identify each line.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each value is the minimum shingle hash
    in one bin of the hash range. Short lines leave bins empty. These are densified from the first
    non-empty bin in a per-bin random donor list (Shrivastava, 2017), falling back to the first
    non-empty bin in the same row of any band.
    """
    bins = [f"bin{n}" for n in range(bands * band_rows)]
    fallbacks = [
        f"coalesce({', '.join(bins[i::band_rows])}) AS row{i}" for i in range(band_rows)
    ]
    id_cols = lines.drop("text").columns
    minima = _bin_minima(lines, id_cols, width, bins)
    minima = minima.select(evaluate_once(*id_cols, *bins, *map(F.expr, fallbacks)))
    rng = Random(0)

    def densify_bin(n: int) -> str:
        other_bins = bins[:n] + bins[n + 1 :]
        donors = rng.sample(other_bins, min(_DONORS, len(other_bins)))
        return f"coalesce({', '.join([bins[n], *donors])}, row{n % band_rows})"

    keys = (
        f"xxhash64({start}, {', '.join(densify_bin(start + row) for row in range(band_rows))})"
        for start in range(0, len(bins), band_rows)
    )
    buckets = F.expr(f"array({', '.join(keys)}) AS buckets")
    return minima.select(evaluate_once(*id_cols, buckets))


def _bin_minima(
    lines: DataFrame, id_cols: list[str], width: int, bins: list[str]
) -> DataFrame:
    """Return each line's `id_cols` and a column per bin with its minimum shingle hash, or null.

    UTF-32 is fixed-width, so shingles are read by offset without scanning the line. Each exploded
    row covers `_SHINGLES_PER_ROW` shingles and updates only the bins in its `filled` bitmask. No
    shuffle is needed if the lines are already partitioned by `id_cols`.
    """
    encoded = lines.selectExpr(*id_cols, "encode(text, 'UTF-32') AS wide")
    blocks = encoded.withColumn(
        "last", F.expr(f"greatest(length(wide) - {4 * width - 1}, 1)")
    )
    blocks = blocks.withColumn(
        "at", F.expr(f"explode(sequence(1, last, {4 * _SHINGLES_PER_ROW}))")
    )
    indices = range(_SHINGLES_PER_ROW)
    # Scale the hashes so that the bits above `low_bits` hold the bin index.
    low_bits = 63 - len(bins).bit_length()
    shingles = [
        f"substr(wide, least(at + {4 * n}, last), {4 * width})" for n in indices
    ]
    hashes = (
        f"(xxhash64({shingles[n]}) >>> {64 - low_bits}) * {len(bins)} h{n}"
        for n in indices
    )
    bin_mask = " | ".join(f"shiftleft(1L, int(h{n} >> {_FLAG_SHIFT}))" for n in indices)
    hashed = blocks.selectExpr(*id_cols, *hashes).withColumn("filled", F.expr(bin_mask))

    def aggregate_bin(bin_start: int) -> Column:
        offsets = ", ".join(f"h{n} ^ {bin_start}L" for n in indices)
        flag = f"shiftleft(1L, {bin_start >> _FLAG_SHIFT})"
        return F.expr(f"min(least({offsets})) FILTER (WHERE filled & {flag} != 0)")

    minima = (aggregate_bin(n << low_bits).alias(name) for n, name in enumerate(bins))
    return hashed.groupBy(*id_cols).agg(*minima)


@dataclass(frozen=True)
class _CharacterShingles:
    """Represents each line as the set of 64-bit hashes of its `width`-character shingles."""

    width: int
    threshold: Fraction

    def _runs(self, text_col: str) -> Column:
        """Return the shingle hash at every position of a line, including duplicates."""

        def hash_shingles(data: Column) -> Column:
            size = F.lit(4 * self.width)
            starts = F.sequence(
                F.lit(1), F.greatest(F.length(data) - size + 1, F.lit(1)), F.lit(4)
            )
            return F.transform(
                starts, lambda start: F.xxhash64(data.substr(start, size))
            )

        return let(F.encode(text_col, "UTF-32"), hash_shingles)

    def sketch(self, texts: DataFrame) -> DataFrame:
        # Both aggregations reuse this partitioning, so the exploded shingles are never shuffled.
        sets = texts.repartition("node").withColumn(
            "runs", F.array_distinct(self._runs("text"))
        )
        # Sets are never empty, but with a plain `explode` Spark would evaluate each twice to check.
        shingles = sets.select("node", F.explode_outer("runs").alias("shingle"))
        bits = shingles.selectExpr(
            "node", f"int(pmod(shingle, {64 * PARITY_WORDS})) AS bit"
        )
        parity_words = bits.groupBy("node", F.shiftright("bit", 6).alias("word")).agg(
            F.count("*").alias("size"), F.expr("bit_xor(shiftleft(1L, bit)) AS flips")
        )
        parity = (f"bit_xor(if(word = {n}, flips, 0L))" for n in range(PARITY_WORDS))
        return parity_words.groupBy("node").agg(
            F.sum("size").alias("size"), F.expr(f"array({', '.join(parity)}) AS parity")
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        numer, denom = self.threshold.as_integer_ratio()
        shingled = pairs.withColumns({side: self._runs(side) for side in ("a", "b")})
        shingled = shingled.withColumn("either", F.size(F.array_union("a", "b")))
        # Check an upper bound on the overlap first so most dissimilar pairs skip the intersection.
        overlaps = ("size(a) - either + size(b)", "size(array_intersect(a, b))")
        is_similar = " AND ".join(
            f"{denom}L * ({size}) >= {numer}L * either" for size in overlaps
        )
        return shingled.withColumn("similar", F.expr(is_similar))


def _apply_line_removals(docs: DataFrame, removals: MaterializedTable) -> DataFrame:
    """Remove the listed lines from each document and add line counts, preserving other columns."""
    row_bytes = 64 + 4 * (removals.figures["lines"] or 0)
    keyed_docs = docs.select(*_document_key(), F.struct("*").alias("row"))
    joined = keyed_docs.join(removals.lookup(row_bytes), ["owner", "content"], "left")
    split_docs = joined.select(
        "row", "removed", F.split("row.text", "\n").alias("lines")
    )
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    text = F.expr(f"if(removed IS NULL, row.text, array_join({retained_lines}, '\\n'))")
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_lines", F.expr("bigint(coalesce(array_size(lines), 0))"))
        .withField("n_removed", F.expr("bigint(coalesce(array_size(removed), 0))"))
    )
    return split_docs.select(row.alias("row")).select("row.*")
