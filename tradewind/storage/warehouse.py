"""A Spark catalog namespace and the root folder that stores its tables."""

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tradewind.specs import Dataset, TableSpec
from tradewind.storage.folders import Folder
from tradewind.storage.scratch import scratch_folder
from tradewind.storage.table import Table
from tradewind.storage.versions import promote_completed_versions, new_versions
from tradewind.trade import TRADE


class Warehouse:
    """The stored tables of one dataset.

    The files are the source of truth. With a metastore, catalog entries also persist; without one,
    tables are registered again when the same folder is opened in a new session.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = "trade",
        dataset: Dataset = TRADE,
    ) -> None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace has only letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.dataset = dataset
        self.root = Folder(spark, location)
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :root",
            {"root": self.root.uri},
        )
        registered_root = Folder(
            spark, spark.catalog.getDatabase(namespace).locationUri
        )
        if registered_root.uri != self.root.uri:
            raise ValueError(
                f"namespace {namespace} already belongs to {registered_root.uri}"
            )
        promote_completed_versions(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, dataset: Dataset = TRADE) -> "Warehouse":
        """Create an empty temporary warehouse for trial runs, deleted by application exit."""
        location = scratch_folder(spark, "warehouse").uri
        return cls(spark, location, f"trial_{uuid.uuid4().hex}", dataset)

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if missing and completing any interrupted rewrite."""
        if spec.name not in self._tables:
            table = Table(self.spark, self.namespace, self.root, spec)
            table.create()
            table.recover()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def replace_together(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[str, int]:
        """Overwrite unpartitioned tables, all or nothing, and return row counts by table name.

        Tables are staged concurrently, and none is promoted until every write has succeeded.
        """
        with new_versions(self.root) as staging_dir, ThreadPoolExecutor() as pool:
            table_dirs = [staging_dir / table.spec.name for table in dfs_by_table]
            row_counts = list(
                pool.map(
                    Table.write_copy, dfs_by_table, dfs_by_table.values(), table_dirs
                )
            )
        for table in dfs_by_table:
            self.spark.catalog.refreshTable(table.name)
        return {
            table.spec.name: count for table, count in zip(dfs_by_table, row_counts)
        }

    @property
    def fact(self) -> Table:
        """The dataset's fact table."""
        return self.table(self.dataset.fact.table)
