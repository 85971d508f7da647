"""Tests for stored tables: partition overwrites, full refreshes, upserts and schema validation."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.made_up import on
from tests.support import (
    list_partition_files,
    get_rewritten_partitions,
    rows_of,
    stage_totals,
)
from tierhouse.monitoring.storage import partition_profile
from tierhouse.plans.warehouse import ORDER_STATUSES
from tierhouse.scratch import cut_lineage, get_shared_dir
from tierhouse.sources.folders import move_matching
from tierhouse.sources.landing import read_source
from tierhouse.sources.literals import literal_table
from tierhouse.sources.seeds import load_seed
from tierhouse.sources.table import (
    ProtectedTableError,
    SchemaDriftError,
    Table,
    TableSpec,
)
from tierhouse.sources.upsert import upsert

NOTES = TableSpec("notes", "k bigint, version bigint, d date", time_column="d")
FIRST = on("01-01")
SECOND = on("01-02")
THIRD = on("02-03")
EXISTING_ROWS = [(None, 1, SECOND), (1, 1, FIRST), (2, 1, SECOND), (3, 1, None)]
NULL_DATE_PARTITION = "/".join(
    f"{part}=__HIVE_DEFAULT_PARTITION__" for part in ("year", "month", "day")
)


def notes(table, rows):
    return table.with_partitions(literal_table(table.spark, rows, NOTES.columns))


def content(table, periods=None):
    return rows_of(table.read(periods), "k", "version", "d")


@pytest.fixture
def table(warehouse):
    notes_table = warehouse[NOTES]
    notes_table.full_refresh(notes(notes_table, EXISTING_ROWS))
    return notes_table


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    missing_table = warehouse[NOTES]
    assert missing_table.read().columns == ["k", "version", "d", "year", "month", "day"]
    assert (
        content(missing_table),
        missing_table.periods(),
        missing_table.stamps(),
    ) == ([], set(), {})
    assert missing_table.is_empty() and not missing_table.exists()


def test_reads_only_requested_partitions(table):
    assert table.periods() == {FIRST, SECOND, None}
    assert content(table, [None, THIRD]) == [(3, 1, None)]
    assert content(table, [None, FIRST]) == [(1, 1, FIRST), (3, 1, None)]
    assert len(table.read_since(SECOND).inputFiles()) == 1


def test_overwrite_replaces_only_partitions_with_incoming_rows(table):
    files_before = list_partition_files(table)
    stamps_before = table.stamps()
    table.overwrite_partitions(
        notes(table, [(4, 1, SECOND)]).select(table.schema.names[::-1])
    )
    assert content(table) == [(1, 1, FIRST), (3, 1, None), (4, 1, SECOND)]
    assert get_rewritten_partitions(files_before, table) == ["year=2024/month=1/day=2"]
    assert dict(table.stamps().items() - stamps_before.items()).keys() == {SECOND}


def test_overwrite_truncates_covered_partitions_without_incoming_rows(table):
    table.overwrite_partitions(notes(table, []), covering={SECOND, THIRD, None})
    assert content(table) == [(1, 1, FIRST)]
    assert rows_of(table.newest_partition(), "d") == [(FIRST,)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    table = NOTES.under(session, str(tmp_path))
    skewed_df = session.range(0, 200_000, numPartitions=8).selectExpr(
        "id AS k",
        "xxhash64(id) AS version",
        f"if(id < 9, DATE '{FIRST}', DATE '{SECOND}') AS d",
    )
    table.full_refresh(table.with_partitions(skewed_df))
    files = list_partition_files(table)
    assert len(files["year=2024/month=1/day=1"]) == 1
    assert len(files["year=2024/month=1/day=2"]) >= 4
    assert table.read().count() == 200_000


def test_failed_overwrite_leaves_files_unchanged(table):
    files_before = list_partition_files(table)
    failing_df = table.read().withColumn(
        "version", F.expr("if(k = 2, raise_error('broken'), 9L)")
    )
    with pytest.raises(Exception, match="broken"):
        table.overwrite_partitions(failing_df, covering=table.periods())
    with pytest.raises(Exception, match="broken"):
        table.full_refresh(failing_df)
    assert get_rewritten_partitions(files_before, table) == []
    assert [path.name for path in Path(table.path).parent.iterdir()] == [table.name]


def test_full_refresh_replaces_all_partitions_unless_table_is_protected(table):
    protected_table = replace(table, spec=replace(NOTES, protected=True))
    with pytest.raises(ProtectedTableError):
        protected_table.full_refresh(notes(table, []))
    assert content(table) == EXISTING_ROWS

    table.full_refresh(notes(table, [(5, 1, THIRD)]))
    assert list(list_partition_files(table)) == ["year=2024/month=2/day=3"]


def test_overwrite_rejects_schema_drift_and_reports_column_name(table):
    files_before = list_partition_files(table)
    df = notes(table, [(4, 1, SECOND)])
    drift_cases = {
        "channel is not": df.withColumn("channel", F.lit("web")),
        "version is missing": df.withColumnRenamed("version", "revision"),
        "k is string instead of bigint": df.withColumn("k", F.lit("4")),
        "day is missing": df.drop("day"),
    }
    for expected_error, drifted_df in drift_cases.items():
        with pytest.raises(SchemaDriftError, match=expected_error):
            table.overwrite_partitions(drifted_df)
    assert get_rewritten_partitions(files_before, table) == []


def test_schema_change_requires_full_refresh(table):
    evolved_table = replace(
        table, spec=replace(NOTES, columns=f"{NOTES.columns}, channel string")
    )
    df = notes(table, [(4, 1, SECOND)]).withColumn("channel", F.lit("web"))
    with pytest.raises(SchemaDriftError, match="channel"):
        evolved_table.overwrite_partitions(df)
    evolved_table.full_refresh(df)
    assert rows_of(evolved_table.read(), "k", "channel") == [(4, "web")]


def test_upsert_keeps_latest_version_across_partitions_and_is_idempotent(table):
    files_before = list_partition_files(table)
    updates = [
        (3, 2, THIRD),
        (None, 2, THIRD),
        (1, 0, THIRD),
        (6, 1, THIRD),
        (6, 2, THIRD),
    ]
    updates_df = literal_table(table.spark, updates, NOTES.columns)
    upsert(table, updates_df, ["k"], ["version", "d"])
    assert content(table) == [
        (None, 2, THIRD),
        (1, 1, FIRST),
        (2, 1, SECOND),
        (3, 2, THIRD),
        (6, 2, THIRD),
    ]
    assert get_rewritten_partitions(files_before, table) == [
        "year=2024/month=1/day=2",
        "year=2024/month=2/day=3",
        NULL_DATE_PARTITION,
    ]

    files_before = list_partition_files(table)
    upsert(table, updates_df, ["k"], ["version", "d"])
    assert get_rewritten_partitions(files_before, table) == []


def test_retrying_interrupted_upsert_removes_stale_duplicate(table):
    updates = [(1, 2, THIRD)]
    table.overwrite_partitions(notes(table, updates))
    upsert(
        table,
        literal_table(table.spark, updates, NOTES.columns),
        ["k"],
        ["version", "d"],
    )
    assert [row for row in content(table) if row[0] == 1] == updates


def test_upsert_recovers_all_rows_after_crash_during_partition_swap(table, monkeypatch):
    def truncate_and_crash(self, _df, _overwrite_mode):
        self._empty_partition(SECOND)
        raise KeyboardInterrupt

    def upsert_rows(*rows):
        upsert(
            table,
            literal_table(table.spark, rows, NOTES.columns),
            ["k"],
            ["version", "d"],
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", truncate_and_crash)
        upsert_rows((2, 2, SECOND))
    upsert_rows()
    assert content(table) == [
        (None, 1, SECOND),
        (1, 1, FIRST),
        (2, 2, SECOND),
        (3, 1, None),
    ]


def test_upsert_recovers_all_rows_after_crash_during_file_move(table, monkeypatch):
    def move_one_partition_and_crash(spark, source, _pattern, target):
        move_matching(spark, source, "*/*/day=1/*.parquet", target)
        raise KeyboardInterrupt

    updates = [(8, 1, FIRST), (9, 1, SECOND)]
    updates_df = literal_table(table.spark, updates, NOTES.columns)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            "tierhouse.sources.upsert.move_matching", move_one_partition_and_crash
        )
        upsert(table, updates_df, ["k"], ["version", "d"])
    upsert(table, updates_df.limit(0), ["k"], ["version", "d"])
    assert content(table) == EXISTING_ROWS + updates


def test_upsert_writes_unchanged_rows_once_without_ranking_them(spark, table):
    table.overwrite_partitions(notes(table, [(k, 1, THIRD) for k in range(10, 5010)]))
    updates_df = literal_table(spark, [(10, 2, THIRD)], NOTES.columns)
    with stage_totals(spark) as metrics:
        upsert(table, updates_df, ["k"], ["version", "d"])
    assert table.read().count() == 5004
    # Unchanged rows are shuffled only once, to control output file size.
    assert 5000 <= metrics["written"] < 5010 and metrics["shuffled"] < 5100


def test_partition_profile_matches_files_on_disk(table):
    notes(table, [(7, 1, FIRST)]).write.parquet(
        table.path, "append", NOTES.partition_columns
    )
    table.overwrite_partitions(notes(table, []), covering={SECOND})

    def get_size_bytes(partition):
        return sum(
            path.stat().st_size
            for path in Path(table.path, partition).glob("*.parquet")
        )

    assert rows_of(
        partition_profile(table), "day", "row_count", "file_count", "byte_count"
    ) == [
        (None, 1, 1, get_size_bytes(NULL_DATE_PARTITION)),
        (1, 2, 2, get_size_bytes("year=2024/month=1/day=1")),
        (2, 0, 1, get_size_bytes("year=2024/month=1/day=2")),
    ]


HEADER = "status_code,status_label,is_terminal,step\n"


def test_load_seed_preserves_text_and_keeps_existing_rows_on_invalid_csv(
    warehouse, tmp_path
):
    seed_path = tmp_path / "statuses.csv"
    statuses = warehouse[ORDER_STATUSES]
    seed_path.write_text(
        HEADER + 'A," Dépôt, ""B""\\ \nend ",true,1\n B ,"",false,\n', "utf-8"
    )
    expected = [(" B ", "", False, None), ("A", ' Dépôt, "B"\\ \nend ', True, 1)]
    for _ in range(2):
        load_seed(str(seed_path), statuses)
        assert rows_of(statuses.read()) == expected

    # Synthetic invalid inputs: a value of the wrong type, and columns in the wrong order.
    swapped_header = "status_label,status_code,is_terminal,step\n"
    for invalid_csv in (HEADER + "A,a,maybe,1\n", swapped_header + "a,A,true,1\n"):
        seed_path.write_text(invalid_csv)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            load_seed(str(seed_path), statuses)
    assert rows_of(statuses.read()) == expected


def test_read_source_supports_catalog_tables(spark):
    spark.sql("SELECT 'x' AS spare, '2024-01-01' AS d, 1 AS k").createOrReplaceTempView(
        "delivery"
    )
    assert rows_of(read_source(spark, "delivery", "k bigint, d date")) == [(1, FIRST)]


def test_cut_lineage_uses_configured_checkpoint_dir(spark):
    files = cut_lineage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
