"""Specs that describe a dataset's source files, fact table and dimension tables.

Loads are dataset-agnostic and driven entirely by these specs. `tradewind.trade` defines the specs
for the trade statistics; another dataset only needs to define its own.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY = "decimal(38,9)"


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and physical layout of a table.

    Attributes:
        name: Table name, without namespace.
        columns: SQL type of each column, in order.
        required: Non-nullable columns, enforced on write.
        unique: Columns that together must be unique within a batch.
        defaults: Default values for columns missing from a batch's schema.
        partition_by: Partition columns. Each value gets a directory, the unit of overwrite.
        cluster_by: Sort order within a partition, which lets filters skip files and pages.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    defaults: Mapping[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


@dataclass(frozen=True)
class Key:
    """A fact table key column and the source column it is mapped from."""

    name: str
    source: str
    sql_type: str = "bigint"


@dataclass(frozen=True)
class FactSpec:
    """Configuration for aggregating source rows, each tagged with a `flow`, into a fact table.

    Attributes:
        name: Name of the fact table.
        year: Partition key.
        lane: Remaining keys, which define the table's grain together with the year.
        value: Source column to sum.
        measures: Mapping from each flow to the measure column that holds its sum.
        cluster_by: Sort order within a year partition.
    """

    name: str
    year: Key
    lane: tuple[Key, ...]
    value: str
    measures: Mapping[str, str]
    cluster_by: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[Key, ...]:
        """All keys, starting with the year."""
        return (self.year, *self.lane)

    @property
    def key_names(self) -> tuple[str, ...]:
        """Key column names in the fact table."""
        return tuple(key.name for key in self.keys)

    @property
    def key_sources(self) -> tuple[str, ...]:
        """Key column names in the source data."""
        return tuple(key.source for key in self.keys)

    @property
    def table(self) -> TableSpec:
        """The table spec for this fact."""
        key_types = {key.name: key.sql_type for key in self.keys}
        return TableSpec(
            self.name,
            key_types | dict.fromkeys(self.measures.values(), MONEY),
            required=self.key_names,
            defaults=dict.fromkeys(self.measures.values(), 0),
            partition_by=(self.year.name,),
            cluster_by=self.cluster_by,
        )

    @property
    def off_year_table(self) -> TableSpec:
        """The table spec for rows in another year's file. Duplicates are stored once with a count."""
        source_cols = {
            "flow": "string",
            **{key.source: key.sql_type for key in self.keys},
        }
        return TableSpec(
            f"{self.name}_off_year",
            {
                "file_year": "bigint",
                **source_cols,
                self.value: MONEY,
                "source_rows": "bigint",
            },
            partition_by=("file_year",),
        )


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited text file. Fields use double quotes, escaped by doubling."""

    separator: str = ";"
    nulls: tuple[str, ...] = ("", "NA")


@dataclass(frozen=True)
class FlowFileSpec:
    """Schema and format of a fact table's yearly source files.

    Attributes:
        columns: SQL type of each column to read. Headers are the column names in upper case.
        name_template: File name, with `{flow}` and `{year}` placeholders.
        dialect: Separator and null markers.
    """

    columns: Mapping[str, str]
    name_template: str = "{flow}_{year}.csv"
    dialect: Dialect = Dialect()


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension table and the lookup file it is loaded from.

    Attributes:
        name: Name of the dimension table.
        file_name: Name of the lookup file.
        columns: SQL type of each column, key first. Headers are matched case-insensitively.
        aliases: Per-column mapping from alternative spellings to canonical names.
        encoding: Character set of the file.
        dialect: Separator and null markers.
    """

    name: str
    file_name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    encoding: str = "ISO-8859-1"
    dialect: Dialect = Dialect()

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def table(self) -> TableSpec:
        """The table spec for this dimension."""
        return TableSpec(
            self.name, self.columns, required=(self.key,), unique=(self.key,)
        )


@dataclass(frozen=True)
class Dataset:
    """The complete load configuration for one dataset."""

    fact: FactSpec
    files: FlowFileSpec
    dimensions: tuple[DimensionSpec, ...] = ()
