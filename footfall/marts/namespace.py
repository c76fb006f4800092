"""Expose staging and the stored marts to SQL under qualified names, such as `shop.sessions`."""

import re

from pyspark.sql import SparkSession

from footfall.functions.parameters import to_sql_literal
from footfall.marts.catalog import MARTS, MartStore
from footfall.marts.staging import STAGED_COLUMNS
from footfall.sources.files import Files
from footfall.sources.schema import EXPORT


def publish_namespace(
    spark: SparkSession, export_path: str, target: str, namespace: str
) -> None:
    """Register the five marts, `raw_events` and the `staging` view in the session catalog.

    The tables are external tables over the existing files. Namespaces are recorded in the target,
    so every job that modifies the marts also refreshes them. Publishing is idempotent, and a name
    conflict with a different table raises an error instead of replacing it.
    """
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError(
            f"A namespace is made of letters, digits and underscores: {namespace}"
        )
    store = MartStore(spark, target)
    files = Files(spark)
    store.require_built()
    namespace_location = to_sql_literal(
        files.qualified(f"{target}/_namespaces/{namespace}")
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {namespace_location}"
    )

    def register_table(name: str, columns: str, clauses: str, path: str) -> None:
        table = f"`{namespace}`.{name}"
        location = files.qualified(path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {clauses}"
            f" LOCATION {to_sql_literal(location)} COMMENT {to_sql_literal(location)}"
        )
        if spark.catalog.getTable(table).description != location:
            raise ValueError(f"The table {table} exists, and is not the one in {path}")

    for mart in MARTS:
        register_table(
            mart.name,
            mart.columns,
            "PARTITIONED BY (event_date)",
            store.table(mart).path,
        )
    register_table(
        "raw_events", EXPORT.toDDL(), "OPTIONS (recursiveFileLookup true)", export_path
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS `{namespace}`.staging AS"
        f" SELECT {', '.join(STAGED_COLUMNS)} FROM `{namespace}`.raw_events"
    )
    files.write_json(
        _namespaces_path(store),
        {**(files.read_json(_namespaces_path(store)) or {}), namespace: export_path},
    )
    refresh_namespaces(store)


def refresh_namespaces(store: MartStore) -> None:
    """Refresh partition and file metadata for each published namespace found in the catalog."""
    catalog = store.spark.catalog
    for namespace in Files(store.spark).read_json(_namespaces_path(store)) or {}:
        if catalog.tableExists(f"`{namespace}`.raw_events"):
            catalog.refreshTable(f"`{namespace}`.raw_events")
            for mart in MARTS:
                catalog.recoverPartitions(f"`{namespace}`.{mart.name}")


def _namespaces_path(store: MartStore) -> str:
    return f"{store.root}/namespaces.json"
