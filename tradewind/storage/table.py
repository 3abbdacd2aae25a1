"""Read and write operations for Parquet tables in the Spark catalog.

Plain Parquet has no transactions, so each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind.errors import InputValidationError
from tradewind.functions.columns import any_null
from tradewind.specs import TableSpec
from tradewind.storage.folders import Folder, TemporaryFolder
from tradewind.storage.versions import new_versions

# Name prefix for the files that `Table.add_delta` adds to existing partitions.
DELTA = "delta"


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a table's columns, types and defaults. A null in a required column fails the job."""
    missing_columns = set(spec.columns) - set(df.columns)
    if missing_without_default := missing_columns - set(spec.defaults):
        raise InputValidationError(
            f"{spec.name} needs the columns {sorted(missing_without_default)}"
        )
    select_exprs = []
    for name, sql_type in spec.columns.items():
        expr = f"cast({spec.defaults[name] if name in missing_columns else name} AS {sql_type})"
        if name in spec.required:
            expr = (
                f"coalesce({expr}, raise_error('{spec.name}.{name} must not be null'))"
            )
        select_exprs.append(f"{expr} AS {name}")
    return df.selectExpr(*select_exprs)


def repartition_and_sort(
    df: DataFrame, spec: TableSpec, files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that each file covers a narrow range of clustering keys.

    Range boundaries are sampled to balance sizes, so a skewed year or state spans multiple tasks.
    Salting with the input partition ID breaks ties, which splits even a single hot key.
    """
    if not spec.cluster_by:
        return df
    sort_columns = [*spec.partition_by, *spec.cluster_by]
    salted_df = df.withColumn("_salt", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *([files] if files else []), *sort_columns, "_salt"
    )
    return partitioned_df.drop("_salt").sortWithinPartitions(sort_columns)


class Table:
    """A Parquet table. Open it with `Warehouse.table`, which creates it if it does not exist."""

    def __init__(
        self, spark: SparkSession, namespace: str, root: Folder, spec: TableSpec
    ) -> None:
        self.spec = spec
        self.name = f"{namespace}.{spec.name}"
        self._spark = spark
        self._root = root
        self._folder = root / spec.name
        self._changes = root / f"_changes/{spec.name}"

    def create(self) -> None:
        """Register the table in the catalog if missing, including any files at its location."""
        if self._spark.catalog.tableExists(self.name):
            self._check_overwrite_mode()
            return
        defaults = {
            name: f" DEFAULT {value}" for name, value in self.spec.defaults.items()
        }
        columns_ddl = ", ".join(
            f"{name} {sql_type}{defaults.get(name, '')}"
            for name, sql_type in self.spec.columns.items()
        )
        partition_columns = ", ".join(self.spec.partition_by)
        location_exists = self.spec.name in self._root
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + "LOCATION :location",
            {"location": self._folder.create().uri},
        )
        if partition_columns and location_exists:
            self._spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, with columns in their declared order."""
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name).select(*self.spec.columns)

    def files(self) -> DataFrame:
        """List each data file's partition values, `file_name` and `bytes` without reading it."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition_columns = (
            F.regexp_extract("path", f".*/{name}=([^/]*)/", 1)
            .cast(sql_type)
            .alias(name)
            for name, sql_type in self.spec.columns.items()
            if name in self.spec.partition_by
        )
        files_df = reader.load(self._folder.uri)
        return files_df.select(
            *partition_columns, "_metadata.file_name", F.col("length").alias("bytes")
        )

    def check(self, df: DataFrame) -> None:
        """Raise `InputValidationError` on nulls in required columns or duplicate unique keys."""
        required_columns = [name for name in self.spec.required if name in df.columns]
        if required_columns and not df.filter(any_null(required_columns)).isEmpty():
            raise InputValidationError(
                f"{self.name} takes no nulls in {', '.join(required_columns)}"
            )
        if self.spec.unique:
            key_counts_df = (
                conform_to_schema(df, self.spec).groupBy(*self.spec.unique).count()
            )
            if (
                duplicate := key_counts_df.filter(F.col("count") > 1)
                .drop("count")
                .first()
            ):
                raise InputValidationError(
                    f"{self.name} takes no repeated key: {duplicate.asDict()}"
                )

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the row count. Nothing is written if `check` fails."""
        self.check(df)
        self.recover()
        return self._insert(df, overwrite=False)["rows"]

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        Existing rows are replaced only after every task succeeds, so a failed job leaves them
        intact. For an unpartitioned table, `df` must pass `check`. Returns the written row count.
        """
        if not self.spec.partition_by:
            self.check(df)
            with new_versions(self._root) as staging_dir:
                row_count = self.write_copy(df, staging_dir / self.spec.name)
            self._spark.catalog.refreshTable(self.name)
            return row_count
        self.recover()
        metrics = self._insert(df, overwrite=True)
        self._count_load(metrics[self.spec.partition_by[0]])
        return metrics["rows"]

    def write_copy(self, df: DataFrame, folder: Folder) -> int:
        """Write `df` to `folder` with this table's schema and layout, and return the row count."""
        df, observation = self._laid_out(df)
        df.write.parquet(folder.uri, "append", list(self.spec.partition_by))
        return observation.get["rows"]

    def replace_partitions(self, partition_values: Iterable[int], df: DataFrame) -> int:
        """Overwrite the given partitions with `df`, dropping any that receive no rows.

        A row outside these partitions fails the job. Returns the number of rows written.
        """
        (column,) = self.spec.partition_by
        partition_values = list(partition_values)
        partition_error = F.raise_error(
            f"rows for {self.name} must have {column} in {partition_values}"
        )
        validated_column = F.when(
            df[column].isin(partition_values), df[column]
        ).otherwise(partition_error)
        self.recover()
        metrics = self._insert(df.withColumn(column, validated_column), overwrite=True)
        self._count_load(metrics[column])
        for value in set(partition_values) - set(metrics[column]):
            self.drop_partition(value)
        return metrics["rows"]

    def drop_partition(self, partition_value: int) -> None:
        """Drop a partition and its data if it exists."""
        self.recover()
        (column,) = self.spec.partition_by
        partition_clause = f"PARTITION ({column} = {int(partition_value)})"
        if self._spark.sql(f"SHOW PARTITIONS {self.name} {partition_clause}").isEmpty():
            return
        # Dropping an external table's partition leaves its files behind, and a new catalog would
        # rediscover them. Empty the partition first to make the deletion permanent.
        nulls = ", ".join(["NULL"] * (len(self.spec.columns) - 1))
        self._spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_clause} SELECT {nulls} WHERE false"
        )
        self._count_load([partition_value])
        self._spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}")

    def load_number(self, partition_value: int) -> int:
        """Count a partition's overwrites and drops. Tracking starts with the first call for it."""
        return len((self._changes / f"loads/{partition_value}").create().names())

    def has_applied(self, change_id: str) -> bool:
        """Recover pending changes, then return whether this rewrite or delta has been applied."""
        self.recover()
        return change_id in self._changes / "applied"

    def rewrite(
        self,
        change_id: str,
        transform: Callable[[DataFrame], DataFrame],
        files: int | None = None,
    ) -> None:
        """Overwrite partitions with rows derived from the table itself, exactly once per change ID.

        `transform` takes the stored rows, with `file_name` and `row_index`, and returns the new
        contents of the partitions to replace. `files` optionally sets the output file count. The
        result cannot be recomputed once the overwrite starts, so it is staged first and the change
        is marked as pending. After that, `recover` can complete the change if it is interrupted.
        """
        if not self.has_applied(change_id):
            source_df = self.read().select(
                "*", "_metadata.file_name", "_metadata.row_index"
            )
            transformed_df = conform_to_schema(transform(source_df), self.spec)
            staging_dir = TemporaryFolder(self._changes / "staged", "copy")
            transformed_df.write.parquet(staging_dir.uri, mode="append")
            self._apply(change_id, staging_dir, files)

    def add_delta(self, change_id: str, df: DataFrame) -> None:
        """Append delta files exactly once per change ID, without reading or modifying others."""
        if not self.has_applied(change_id):
            staging_dir = TemporaryFolder(self._changes / "staged", DELTA)
            self.write_copy(df, staging_dir)
            self._apply(change_id, staging_dir)

    def recover(self, files: int | None = None) -> None:
        """Apply any staged changes that are still pending. Called before writing to the table."""
        pending_dir = self._changes / "pending"
        for marker in pending_dir.names():
            change_id, _, staging_name = marker.rpartition("@")
            staging_dir = self._changes / f"staged/{staging_name}"
            if staging_name.startswith(DELTA):
                self._move_in(staging_dir)
            else:
                staged_df = self._spark.read.schema(self.spec.schema).parquet(
                    staging_dir.uri
                )
                self._insert(staged_df, overwrite=True, files=files)
            pending_dir.move(marker, self._changes / "applied", change_id)

    def _apply(
        self, change_id: str, staging_dir: TemporaryFolder, files: int | None = None
    ) -> None:
        (self._changes / "pending").mark(f"{change_id}@{staging_dir.name}")
        self.recover(files)
        staging_dir.remove()

    def _move_in(self, staging_dir: Folder) -> None:
        for partition in (name for name in staging_dir.names() if "=" in name):
            if partition in self._folder:
                for file in (staging_dir / partition).names():
                    (staging_dir / partition).move(
                        file, self._folder / partition, f"{DELTA}-{file}"
                    )
            else:
                staging_dir.move(partition, self._folder, partition)
        self._spark.catalog.recoverPartitions(self.name)

    def _count_load(self, partition_values: Iterable[int]) -> None:
        loads_dir = self._changes / "loads"
        for value in set(loads_dir.names()).intersection(map(str, partition_values)):
            (loads_dir / value).mark(uuid.uuid4().hex)

    def _insert(self, df: DataFrame, overwrite: bool, files: int | None = None) -> dict:
        """Insert `df` and return metrics: the row count (`rows`) and partition values by column."""
        df, observation = self._laid_out(df, files)
        df.write.insertInto(self.name, overwrite)
        self._spark.catalog.refreshTable(self.name)
        return observation.get

    def _laid_out(
        self, df: DataFrame, files: int | None = None
    ) -> tuple[DataFrame, Observation]:
        spec, observation = self.spec, Observation()
        partition_metrics = [
            F.collect_set(name).alias(name) for name in spec.partition_by
        ]
        df = repartition_and_sort(conform_to_schema(df, spec), spec, files)
        df = df.observe(observation, F.count("*").alias("rows"), *partition_metrics)
        data_columns = [name for name in spec.columns if name not in spec.partition_by]
        return df.select(*data_columns, *spec.partition_by), observation

    def _check_overwrite_mode(self) -> None:
        """Reject an externally created table where overwriting one partition would delete all."""
        ddl = self._spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]
        if self.spec.partition_by and "'partitionOverwriteMode' = 'dynamic'" not in ddl:
            raise ValueError(
                f"{self.name} needs the option partitionOverwriteMode 'dynamic'"
            )
