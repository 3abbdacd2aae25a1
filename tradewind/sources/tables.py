"""Read trade tables from a directory, stored as `<table>.parquet` or a warehouse's `<table>`."""

from pyspark.sql import DataFrame, SparkSession

from tradewind import trade
from tradewind.operators.facts import union_flows
from tradewind.specs import TableSpec
from tradewind.storage.folders import Folder


class Tables:
    """Lazy access to the tables in a directory. Explicit schemas avoid a schema inference job."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._folder = Folder(spark, data_dir)

    def location(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}" + ("" if name in self._folder else ".parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table described by `spec`, with its columns in declared order."""
        reader = self.spark.read.schema(spec.schema)
        return reader.parquet(self.location(spec.name)).selectExpr(*spec.columns)

    @property
    def fact(self) -> DataFrame:
        """Exports and imports per year and trade lane. May have duplicate keys or null measures."""
        return self.read(trade.FACT.table)

    @property
    def countries(self) -> DataFrame:
        """Partner countries by code."""
        return self.read(trade.COUNTRIES.table)

    @property
    def states(self) -> DataFrame:
        """States by code, with their regions."""
        return self.read(trade.STATES.table)

    @property
    def products(self) -> DataFrame:
        """Products by code, with their subheadings."""
        return self.read(trade.PRODUCTS.table)

    @property
    def hierarchy(self) -> DataFrame:
        """Subheadings by code, with their headings and chapters."""
        return self.read(trade.HIERARCHY.table)

    @property
    def labels(self) -> DataFrame:
        """Short chart labels by chapter."""
        return self.read(trade.CHAPTER_LABELS)

    @property
    def exports(self) -> DataFrame:
        """Typed but uncleaned rows of the export files."""
        return self.read(trade.EXPORT_FLOWS)

    @property
    def imports(self) -> DataFrame:
        """Typed but uncleaned rows of the import files."""
        return self.read(trade.IMPORT_FLOWS)

    @property
    def flows(self) -> DataFrame:
        """The union of export and import rows, tagged by `flow`."""
        return union_flows({trade.EXPORT: self.exports, trade.IMPORT: self.imports})

    @property
    def releases(self) -> DataFrame:
        """The feed of monthly republications, including redelivered rows."""
        return self.read(trade.FLOW_RELEASES)

    @property
    def lines(self) -> DataFrame:
        """The yearly files as numbered lines of text."""
        return self.read(trade.FLOW_LINES)

    @property
    def lookup_files(self) -> DataFrame:
        """All editions of the lookup files, with one row of binary content per file."""
        return self.read(trade.LOOKUP_FILES)
