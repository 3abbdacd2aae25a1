"""Full refresh of the dimension tables from one edition of the code lists."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.errors import InputValidationError
from tradewind.quality.lookup_files import MISSING_FILE, OK, validate_records
from tradewind.sources.lookup_files import (
    DEFAULT_EDITION,
    filter_by_edition,
    read_records,
    to_dimension,
)
from tradewind.sources.tables import Tables
from tradewind.specs import DimensionSpec
from tradewind.storage.scratch import materialize, scratch_scope
from tradewind.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def refresh_dimensions(warehouse: Warehouse, files: DataFrame) -> dict[str, int]:
    """Overwrite every dimension from one edition's files and return the row count per table.

    All code lists are validated before any table is written. Missing files and invalid codes are
    rejected, as are duplicate keys, which would fan out fact rows in every join. The tables are
    replaced together, so a validation or write failure leaves all of them unchanged.
    """
    specs = warehouse.dataset.dimensions
    if not specs:
        return {}
    records = materialize(read_records(files, specs))
    _validate_code_lists(records, specs)
    dimension_dfs = {
        warehouse.table(spec.table): to_dimension(records, spec) for spec in specs
    }
    row_counts = warehouse.replace_together(dimension_dfs)
    log.info("dimension rows loaded: %s", row_counts)
    return row_counts


def _validate_code_lists(records: DataFrame, specs: Sequence[DimensionSpec]) -> None:
    results = validate_records(records).collect()
    if len(editions := {result.edition for result in results}) > 1:
        raise InputValidationError(
            f"load one edition of the code lists, not {sorted(editions)}"
        )
    statuses = {spec.file_name: MISSING_FILE for spec in specs}
    statuses |= {result.file_name: result.status for result in results}
    if failures := {name: status for name, status in statuses.items() if status != OK}:
        raise InputValidationError(f"the code lists cannot be loaded: {failures}")


def unpivot_dimension(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Unpivot a dimension to one string value per code and column, so dimensions can be unioned."""
    string_df = dimension.select([F.col(name).cast("string") for name in spec.columns])
    keyed_df = string_df.withColumnRenamed(spec.key, "code")
    long_df = keyed_df.unpivot("code", None, "column_name", "cell_value")
    return long_df.select(F.lit(spec.name).alias("table_name"), "*")


def refresh_dimensions_query(
    spark: SparkSession, data_dir: str, edition: str = DEFAULT_EDITION
) -> DataFrame:
    """Load the four dimensions from their Latin-1 files and return them in long format."""
    warehouse = Warehouse.scratch(spark)
    refresh_dimensions(
        warehouse, filter_by_edition(Tables(spark, data_dir).lookup_files, edition)
    )
    specs = warehouse.dataset.dimensions
    long_dfs = [
        unpivot_dimension(warehouse.table(spec.table).read(), spec) for spec in specs
    ]
    return reduce(DataFrame.unionByName, long_dfs)
