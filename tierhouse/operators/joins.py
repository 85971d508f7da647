"""Join operators that handle data skew caused by hot keys."""

from collections.abc import Sequence
from functools import partial, reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.sketches import merge_salt
from tierhouse.sources.literals import literal_table

MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_FILTER_WORDS = 1 << 20

# Target and maximum keys per Bloom filter word. Above the maximum, the filter is ineffective.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 6, 24

# Maximum number of counters supported by Spark's frequent-items sketch.
_MAX_SKETCH_COUNTERS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a large table with one row per key, salting hot keys to reduce skew.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated on
    the join key, which is how such tables are built. This function therefore runs a job up front
    to detect hot keys; see `_compute_salt_counts`. Only rows with hot keys are salted, and only
    their matches in `lookup` are replicated. If `rows` is expensive to compute, pass a plain scan
    with a similar key distribution as `keys_like` to detect hot keys from that instead.

    The salt is derived from the input partition ID. Unlike a row hash, it also distributes exact
    duplicates, and unlike a random number, it is stable across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched partners of hot keys"
        )
    key_hash = _key_hash_sql(rows, lookup, keys)

    left, right, join_keys = rows, lookup, list(keys)
    if salt_counts := _compute_salt_counts(
        rows if keys_like is None else keys_like, key_hash
    ):
        salt_counts_df = F.broadcast(
            literal_table(rows.sparkSession, salt_counts, "_hash bigint, _salts int")
        )

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            with_salt_counts = df.join(
                salt_counts_df, F.expr(f"{key_hash} = _hash"), "left"
            )
            return with_salt_counts.withColumn("_salt", F.expr(salt_sql)).drop(
                "_hash", "_salts"
            )

        left = add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
        right = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
        join_keys.append("_salt")
    joined = (
        null_safe_join(left, right, join_keys, how)
        if match_nulls
        else left.join(right, join_keys, how)
    )
    added_columns = [name for name in joined.columns if name not in left.columns]
    return joined.select(*rows.columns, *added_columns)


def _key_hash_sql(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL to hash the join keys, cast to common types so equal keys get equal hashes."""
    key_types = left.select(*keys).union(right.select(*keys)).dtypes
    casts = (f"CAST(`{key}` AS {sql_type})" for key, sql_type in key_types)
    return f"xxhash64({', '.join(casts)})"


def _compute_salt_counts(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return each hot value of the SQL expression `key` with its number of salt buckets.

    The target bucket size is a quarter of an evenly sized shuffle partition. Larger keys are split
    into buckets of about that size, so there are at most four hot keys per task for any input.
    """
    num_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_counters = min(10 * num_buckets, _MAX_SKETCH_COUNTERS)
    sketch_sql = (
        f"approx_top_k({key}, {min(num_buckets, num_counters)}, {num_counters})"
    )
    # The null item holds the total row count, so it sorts first.
    total_count_sql = "array(named_struct('item', bigint(NULL), 'count', count(*)))"
    partial_counts = rows.groupBy(merge_salt()).agg(
        F.expr(f"{total_count_sql} || {sketch_sql} AS items")
    )
    merged_counts = (
        partial_counts.select(F.inline("items"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    top_items = merged_counts.orderBy(F.desc("count"), "item").take(num_buckets + 1)
    bucket_size = ceil(top_items[0]["count"] / num_buckets) if top_items else 0
    return [
        (item, ceil(count / bucket_size))
        for item, count in top_items[1:]
        if count > bucket_size
    ]


def having_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi", count: int | None = None
) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`, or anti-join with `left_anti`.

    The join is null-safe. The keys are counted first unless `count` is given. Small key sets are
    broadcast to avoid shuffling `rows`. Larger ones use a salted join, with a Bloom filter to
    reduce the rows shuffled unless there are too many keys for it to be effective.
    """
    count = keys.count() if count is None else count
    key_columns = keys.columns
    key_hash = F.expr(_key_hash_sql(rows, keys, keys.columns))
    if count <= MAX_BROADCAST_KEYS:
        # Spark builds and probes a hash table much faster on a single long than on null-safe keys.
        hashed_keys = keys.select(
            key_hash.alias("_hash"), *(F.col(c).alias(f"_key_{c}") for c in key_columns)
        )
        key_predicates = (
            f"(`{c}` = `_key_{c}` OR `{c}` IS NULL AND `_key_{c}` IS NULL)"
            for c in key_columns
        )
        join_condition = (key_hash == F.col("_hash")) & F.expr(
            " AND ".join(key_predicates)
        )
        return rows.join(F.broadcast(hashed_keys), join_condition, how)

    def join_exact(candidates: DataFrame) -> DataFrame:
        return salted_join(
            candidates, keys.distinct(), key_columns, how, match_nulls=True
        )

    words = min(count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    if count > words * _MAX_KEYS_PER_WORD:
        return join_exact(rows)
    apply_bloom_filter = partial(bloom_join, rows, keys, key_hash, words)
    verified_df = join_exact(apply_bloom_filter("left_semi"))
    return (
        apply_bloom_filter("left_anti").union(verified_df)
        if how == "left_anti"
        else verified_df
    )


def bloom_join(
    rows: DataFrame, keys: DataFrame, hashed: Column, words: int, how: str = "left_semi"
) -> DataFrame:
    """Filter `rows` by 64-bit hash against a Bloom filter of `keys`, without shuffling `rows`.

    Returns all matches plus a few false positives, or the remaining rows with `left_anti`. The
    Bloom filter is a broadcast table of `words` longs.
    """
    word_index = F.shiftrightunsigned(hashed, 30) % words
    bit_positions = (
        F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int") for i in range(5)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table, broadcasting it if small and otherwise salting batch joins."""
    if len(lookup.select(key).take(MAX_BROADCAST_ROWS + 1)) <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    elif not rows.isStreaming:
        return salted_join(rows, lookup, [key], how)
    joined = rows.join(lookup, key, how)
    return joined.select(*rows.columns, *joined.columns[len(rows.columns) :])
