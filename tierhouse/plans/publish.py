"""Publish warehouse tables to the catalog."""

from functools import partial

from tierhouse.plans.build import BuildReport, build, run_checks
from tierhouse.plans.warehouse import SILVER_CUSTOMERS, TABLES, Warehouse
from tierhouse.run import RunContext
from tierhouse.session import run_concurrently
from tierhouse.sources.catalog import Environment
from tierhouse.sources.landing import Landing

PII_COLUMNS = ("name", "email")
LANDING_LAYER = "raw"


def build_environment(environment: Environment, run: RunContext) -> BuildReport:
    """Run the nightly job for one environment, reading and writing catalog tables.

    Sources are read from `<environment>_raw` and data files are stored under `environment.folder`.
    The first run creates the databases and tables. Later runs update them in place, so readers see
    new, overwritten and emptied partitions without republishing. The data quality checks then read
    the tables through the catalog.
    """
    landing = Landing.from_catalog(
        environment.spark, environment.database(LANDING_LAYER)
    )
    warehouse = Warehouse(environment.spark, environment.folder)
    report = build(landing, warehouse, run, checks=(), environment=environment)
    report.checks = run_checks(warehouse, keep_state=True, environment=environment)
    return report


def publish(
    warehouse: Warehouse, environment: Environment, run: RunContext
) -> list[str]:
    """Register every stored table, plus a customer view that excludes unmasked PII.

    Later builds that are given the environment keep the catalog entries up to date. Nothing is
    published if any table is missing or incomplete. Returns the qualified names.
    """
    warehouse.require(TABLES.values())
    tables = [warehouse[spec] for spec in TABLES.values()]
    table_names = run_concurrently(
        warehouse.spark, partial(environment.publish_table, run=run), tables
    )

    customers_table = environment.qualified_name(
        SILVER_CUSTOMERS.layer, SILVER_CUSTOMERS.name
    )
    non_pii_columns = (
        name for name in SILVER_CUSTOMERS.schema.names if name not in PII_COLUMNS
    )
    view_name = environment.publish_view(
        "masked_customers",
        f"SELECT {', '.join(non_pii_columns)} FROM {customers_table}",
        "Cleaned customers without their name and clear email",
        run,
    )
    return [*table_names, view_name]
