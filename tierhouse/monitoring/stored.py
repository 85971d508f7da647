"""Daily monitoring reports on persisted warehouse tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.analytics.sales import TREND_DAYS, revenue_trend
from tierhouse.functions.numbers import GRAND_TOTAL_TYPE
from tierhouse.monitoring.loads import layer_key_delta, recent_loads
from tierhouse.operators.partitions import Grain
from tierhouse.operators.stacking import union_with_label
from tierhouse.plans.warehouse import (
    BRONZE_ORDERS,
    GOLD_DAILY_SALES,
    MONEY_COLUMNS,
    SILVER_ORDERS,
    TABLES,
    Warehouse,
)
from tierhouse.sources.catalog import Environment
from tierhouse.sources.table import TableSpec


def build_daily_reports(warehouse: Warehouse, today: date) -> dict[str, DataFrame]:
    """Report loads since yesterday, this month's orders missing from Silver, and the revenue trend.

    The key delta reads only the current month of Bronze, and the trend only recent months of Gold.
    """
    warehouse.require([BRONZE_ORDERS, SILVER_ORDERS, GOLD_DAILY_SALES])
    bronze = warehouse[BRONZE_ORDERS]
    silver = warehouse[SILVER_ORDERS].read()
    current_month_df = bronze.read_since(Grain.MONTH.floor(today))
    trend_start = Grain.MONTH.floor(today - timedelta(days=TREND_DAYS))
    return {
        "recent_loads": recent_loads(bronze.read(), today),
        "layer_key_delta": layer_key_delta(current_month_df, silver, "order_id", today),
        "revenue_trend": revenue_trend(
            warehouse[GOLD_DAILY_SALES].read_since(trend_start), today
        ),
    }


def build_load_review(warehouse: Warehouse, today: date) -> DataFrame:
    """Combine the `build_daily_reports` results into one row per `report_date`, sorted by date.

    `report_date` is the update date for loads and keys, and the order date for sales. A report's
    columns are null for dates it does not cover. Nothing is written.
    """
    reports = union_with_label(build_daily_reports(warehouse, today), "report")
    dimension_columns = ("report", "order_date", *Grain.DAY.columns)
    report_date = F.coalesce("order_date", F.expr(Grain.DAY.first_day_sql)).alias(
        "report_date"
    )
    metrics = (
        F.max(name).alias(name)
        for name in reports.columns
        if name not in dimension_columns
    )
    return reports.groupBy(report_date).agg(*metrics).orderBy("report_date")


def summarize_catalog_tables(environment: Environment) -> DataFrame:
    """Report the row count, partition count and monetary total per catalog table and month.

    Rows with a null date and unpartitioned tables have a null `year` and `month`.
    """
    month_columns = Grain.MONTH.columns

    def summarize_table(name: str, spec: TableSpec) -> DataFrame:
        total_amount = (
            F.sum(MONEY_COLUMNS[spec]) if spec in MONEY_COLUMNS else F.lit(None)
        )
        by_month = environment.read(spec).groupBy(
            *spec.partition_columns[: len(month_columns)]
        )
        dfs_by_kind = {
            "row": by_month.agg(
                F.count("*").alias("row_count"), total_amount.alias("money")
            )
        }
        if spec.partition_columns:
            partition_exprs = (
                f"try_cast(str_to_map(partition, '/', '=')['{c}'] AS int) {c}"
                for c in month_columns
            )
            dfs_by_kind["partition"] = environment.spark.sql(
                f"SHOW PARTITIONS {name}"
            ).selectExpr(*partition_exprs)
        return union_with_label(dfs_by_kind, "kind")

    specs_by_name = {
        environment.qualified_name(spec.layer, name): spec
        for name, spec in TABLES.items()
    }
    summaries = union_with_label(
        {name: summarize_table(name, spec) for name, spec in specs_by_name.items()},
        "qualified_name",
    )
    return summaries.groupBy("qualified_name", *month_columns).agg(
        F.expr("zeroifnull(sum(row_count)) AS row_count"),
        F.expr("count_if(kind = 'partition') AS partition_count"),
        F.sum("money").cast(GRAND_TOTAL_TYPE).alias("total"),
    )
