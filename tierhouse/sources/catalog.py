"""Table registration in the session catalog, with one set of databases per environment."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.run import RunContext
from tierhouse.session import run_concurrently
from tierhouse.sources.table import NULL_PARTITION, Table, TableSpec

PROJECT_TAG = "tierhouse.project"
MODEL_TAG = "tierhouse.model"
RUN_TAG = "tierhouse.run_id"
DEFINITION_TAG = "tierhouse.definition"


@dataclass(frozen=True)
class Environment:
    """A warehouse environment, such as `dev` or `prod`, whose name prefixes its databases.

    Attributes:
        spark: The session whose catalog is used.
        name: The environment name, used as the database prefix.
        database_root: The root directory for new databases; `None` uses the catalog's default.
        project: The value of every published object's project tag.
    """

    spark: SparkSession
    name: str
    database_root: str | None = None
    project: str = "tierhouse"

    @property
    def folder(self) -> str:
        """The root directory for the environment's tables, alongside its database directories."""
        root = self.database_root or self.spark.conf.get("spark.sql.warehouse.dir")
        return f"{root.rstrip('/')}/{self.database(None)}.tables"

    def database(self, layer: str | None) -> str:
        """Return the database name: `<environment>_<layer>`, or `<environment>` with no layer."""
        return _validate_identifier(
            "_".join(filter(None, [self.name, (layer or "").strip()]))
        )

    def qualified_name(self, layer: str | None, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database(layer)}.{_validate_identifier(name)}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a published table by its catalog name, as downstream consumers do."""
        return self.spark.table(self.qualified_name(spec.layer, spec.name))

    def publish_table(self, table: Table, run: RunContext) -> str:
        """Register a table with its partitions, comments and tags, and return its qualified name.

        The table is external, so no data is copied, or deleted when the catalog entry is replaced.
        If its schema, comments and location are unchanged, the entry is updated in place and stays
        readable.
        """
        spec, catalog = table.spec, self.spark.catalog
        name = self.qualified_name(spec.layer, spec.name)
        partition_cols = ", ".join(spec.partition_columns)
        definition = (
            f"({spec.all_columns}) USING parquet {f'PARTITIONED BY ({partition_cols})' if partition_cols else ''}"
            f" LOCATION {_quote_sql_string(table.location())} COMMENT {_quote_sql_string(spec.description)}"
        )
        definition_hash = hashlib.sha256(definition.encode()).hexdigest()
        tags = self._tags(spec.name, run, {DEFINITION_TAG: definition_hash})

        self.create_database(spec.layer)
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not an external table; not replacing it"
                )
            if (
                _get_table_properties(self.spark, name).get(DEFINITION_TAG)
                == definition_hash
            ):
                self.spark.sql(f"ALTER TABLE {name} SET {tags}")
            else:
                self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition} {tags}")
        if partition_cols:
            self._match_partitions(name, table)
        catalog.refreshTable(name)
        return name

    def _match_partitions(self, name: str, table: Table) -> None:
        """Sync catalog partitions with storage: add new ones and drop empty or missing ones."""
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        stored = {
            "/".join(table.spec.folder_names(period))
            for period in table.filled_periods()
        }

        def build_partition_clauses(partition_paths: set[str]) -> list[str]:
            specs = (
                path.replace(NULL_PARTITION, "NULL") for path in sorted(partition_paths)
            )
            return [f"PARTITION ({spec.replace('/', ', ')})" for spec in specs]

        if add_clauses := build_partition_clauses(stored - registered):
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        if drop_clauses := build_partition_clauses(registered - stored):
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(drop_clauses)}"
            )

    def publish_view(
        self,
        name: str,
        query: str,
        description: str,
        run: RunContext,
        layer: str | None = None,
    ) -> str:
        """Create or replace a view over published tables and return its qualified name."""
        view_name = self.qualified_name(layer, name)
        self.create_database(layer)
        metadata_clauses = (
            f"COMMENT {_quote_sql_string(description)} {self._tags(name, run, {})}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} {metadata_clauses} AS {query}"
        )
        return view_name

    def create_database(self, layer: str | None) -> str:
        """Create a layer's database if it does not exist and return its name."""
        database = self.database(layer)
        statement = f"CREATE DATABASE IF NOT EXISTS {database}"
        if self.database_root:
            statement += (
                f" LOCATION {_quote_sql_string(f'{self.database_root}/{database}.db')}"
            )
        self.spark.sql(statement)
        return database

    def _tags(self, model: str, run: RunContext, extra_tags: dict[str, str]) -> str:
        tags = {
            PROJECT_TAG: self.project,
            MODEL_TAG: model,
            RUN_TAG: run.run_id,
        } | extra_tags
        properties = ", ".join(
            f"{_quote_sql_string(tag)} = {_quote_sql_string(value)}"
            for tag, value in tags.items()
        )
        return f"TBLPROPERTIES ({properties})"


def describe_published(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one row per published table or view with its catalog metadata and row count."""

    def describe_table(name: str) -> DataFrame:
        catalog_entry = spark.catalog.getTable(name)
        tags = _get_table_properties(spark, name)
        partition_cols = [
            col.name for col in spark.catalog.listColumns(name) if col.isPartition
        ]
        return spark.table(name).agg(
            F.lit(name).alias("qualified_name"),
            F.lit("view" if catalog_entry.tableType == "VIEW" else "table").alias(
                "kind"
            ),
            F.lit(",".join(partition_cols)).alias("partition_columns"),
            F.count("*").alias("row_count"),
            F.lit(tags.get(MODEL_TAG)).alias("model"),
            F.lit(tags.get(RUN_TAG)).alias("run_id"),
            F.lit(catalog_entry.description).alias("description"),
        )

    return reduce(DataFrame.union, run_concurrently(spark, describe_table, names))


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"catalog names may hold only letters, digits and underscores: {name!r}"
        )
    return name


def _quote_sql_string(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
