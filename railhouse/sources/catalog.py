"""Register warehouse tables in the Spark SQL catalog."""

from railhouse.sources.table import Table
from railhouse.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Create a temp view over the current snapshot of each table in the warehouse layers."""
    for table in warehouse.layers():
        table.read().createOrReplaceTempView(table.name)


def register_database(warehouse: Warehouse, database: str) -> None:
    """Register existing tables in the session catalog so reporting tools can query them.

    They are external tables, so the catalog never owns the files. Rerun this after a load to
    pick up new tables and partitions.
    """
    ddl = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path"
    warehouse.spark.sql(ddl, {"name": database, "path": f"{warehouse.root}/catalog"})
    for table in warehouse.layers():
        if table.exists():
            _register(table, f"{database}.{table.name}")


def _register(table: Table, qualified_name: str) -> None:
    catalog = table.spark.catalog
    if not catalog.tableExists(qualified_name):
        partition_by = (
            f"PARTITIONED BY ({table.partitioning.name})" if table.partitioning else ""
        )
        columns = table.stored_schema.toDDL()
        ddl = f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING parquet {partition_by} LOCATION :path"
        table.spark.sql(ddl, {"name": qualified_name, "path": table.path})
    if table.partitioning:
        catalog.recoverPartitions(qualified_name)
    catalog.refreshTable(qualified_name)
