"""Tests for publishing warehouse tables to the catalog."""

import pytest

from tests.made_up import on
from tests.support import rows_of
from tierhouse.plans.warehouse import Warehouse
from tierhouse.run import RunContext
from tierhouse.sources.catalog import PROJECT_TAG, Environment, describe_published
from tierhouse.sources.literals import literal_table
from tierhouse.sources.table import TableSpec

VISITS = TableSpec(
    "visits",
    "d date COMMENT 'Day of the visit'",
    " gold ",
    "d",
    description="Who's there? \\o/",
)


def create_visits_table(warehouse, *days):
    table = warehouse[VISITS]
    visits_df = literal_table(table.spark, [(on(day),) for day in days], VISITS.columns)
    table.full_refresh(table.with_partitions(visits_df))
    return table


def test_databases_are_named_by_environment_and_trimmed_layer(spark):
    assert (
        Environment(spark, "qa").qualified_name(" gold ", "visits") == "qa_gold.visits"
    )
    assert Environment(spark, "qa").qualified_name(None, "visits") == "qa.visits"
    with pytest.raises(ValueError, match="letters"):
        Environment(spark, "qa; DROP").database("gold")


def test_republishing_updates_only_target_environment(spark, warehouse, tmp_path):
    blue = Environment(spark, "blue")
    green = Environment(spark, "green", project="shop")
    blue.publish_table(
        create_visits_table(Warehouse(spark, str(tmp_path / "blue")), "01-01"),
        RunContext("one"),
    )
    green.publish_table(create_visits_table(warehouse, "01-01"), RunContext("two"))
    green.publish_table(
        create_visits_table(warehouse, "01-02", "01-03", None), RunContext("three")
    )
    view_sql = "SELECT d FROM green_gold.visits WHERE day > 0"
    green.publish_view("dated", view_sql, "Some", RunContext("four"))

    names = ["blue_gold.visits", "green.dated", "green_gold.visits"]
    assert rows_of(describe_published(spark, names)) == [
        (names[0], "table", "year,month,day", 1, "visits", "one", VISITS.description),
        (names[1], "view", "", 2, "dated", "four", "Some"),
        (names[2], "table", "year,month,day", 3, "visits", "three", VISITS.description),
    ]
    assert spark.catalog.listColumns(names[2])[0].description == "Day of the visit"
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {names[2]}").collect())[PROJECT_TAG]
        == "shop"
    )


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    spark.sql("CREATE DATABASE taken_gold")
    spark.range(3).write.saveAsTable("taken_gold.visits")
    with pytest.raises(ValueError, match="not an external table"):
        Environment(spark, "taken").publish_table(
            create_visits_table(warehouse, "01-01"), RunContext()
        )
    assert spark.table("taken_gold.visits").count() == 3
