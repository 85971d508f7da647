"""End-to-end CLI tests, from the initial build to publishing the warehouse."""

from tests.made_up import make_customer, make_order, make_orders_df, write_tables
from tests.support import rows_of
from tierhouse.cli import EXIT_CHECKS_FAILED, EXIT_LOAD_STALLED, main


def test_build_backfill_check_and_publish(spark, warehouse, tmp_path, capsys):
    orders = [make_order(1, "03-10"), make_order(None, "01-15", landed="03-12")]
    tables = {"raw_orders": orders, "raw_customers": [make_customer(1, "03-10")]}
    root_args = ["--root", warehouse.root]
    landing_args = ["--landing", write_tables(tmp_path, tables)]
    seed_path = tmp_path / "statuses.csv"
    seed_path.write_text(
        "status_code,status_label,is_terminal,step\nVALIDE,From the seed,false,1\n"
    )

    options = [
        "--as-of",
        "2024-03-11",
        "--run-id",
        "first",
        "--seed",
        str(seed_path),
        "--gate",
    ]
    assert main(["build", *root_args, *landing_args, *options]) == 0
    assert capsys.readouterr().out.count("written, 0 of its checks failed") == 7

    assert (
        main(["backfill", *root_args, *landing_args, "bronze_orders", "2024", "1"]) == 0
    )
    assert (
        main(["check", *root_args, "--select", "bronze", "--show", "5"])
        == EXIT_CHECKS_FAILED
    )
    stdout = capsys.readouterr().out
    assert "6 of 7 checks passed" in stdout and "2024-01-15 00:00:00" in stdout

    assert main(["monitor", *root_args, "--today", "2024-01-31"]) == 0
    assert "rejected_keys" in capsys.readouterr().out

    assert (
        main(
            [
                "build",
                *root_args,
                "--landing",
                str(tmp_path / "absent"),
                "--select",
                "gold",
            ]
        )
        == 0
    )

    assert main(["publish", *root_args, "trial"]) == 0
    silver_df = spark.table("trial_silver.silver_orders")
    assert rows_of(silver_df, "order_id", "status_label", "_run_id") == [
        (1, "From the seed", "first")
    ]
    assert {"name", "email"}.isdisjoint(spark.table("trial.masked_customers").columns)


def test_incremental_builds_from_catalog_sources_update_published_table(
    spark, warehouse, capsys
):
    spark.sql("CREATE DATABASE delivered")
    source_args = ["--landing-database", "delivered", "--select", "bronze_orders"]

    def append_and_build(*orders):
        make_orders_df(spark, orders).write.saveAsTable(
            "delivered.raw_orders", mode="append"
        )
        return main(
            ["build", "--root", warehouse.root, *source_args, "--publish", "live"]
        )

    assert append_and_build(make_order(1, "03-10")) == 0
    # This property would be lost if the catalog table were dropped and recreated.
    spark.sql(
        "ALTER TABLE live_bronze.bronze_orders SET TBLPROPERTIES (steward = 'sales')"
    )
    assert (
        append_and_build(make_order(2, "03-11"), make_order(3, "12-31", landed="03-11"))
        == 0
    )
    assert rows_of(spark.table("live_bronze.bronze_orders"), "order_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert "steward" in dict(
        spark.sql("SHOW TBLPROPERTIES live_bronze.bronze_orders").collect()
    )

    assert append_and_build(make_order(4, "03-12")) == EXIT_LOAD_STALLED
    assert "bronze_orders: stalled" in capsys.readouterr().out
