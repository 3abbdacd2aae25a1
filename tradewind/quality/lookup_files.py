"""Check the lookup files for errors that would fail a load or cause join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.sources.lookup_files import edition_from_path, read_records
from tradewind.sources.tables import Tables
from tradewind.specs import DimensionSpec
from tradewind.trade import TRADE

OK = "ok"
INVALID = "invalid"
MISSING_COLUMN = "missing_column"
MISSING_FILE = "missing_file"


def validate_records(records: DataFrame) -> DataFrame:
    """Return the `status`, record count and error counts of each file found by `read_records`."""
    file_cols = ("edition", "file_name", "complete")
    is_data_row = F.col("record_no") > 0
    per_key = records.groupBy(*file_cols, F.col("cells")[0].alias("key")).agg(
        F.count_if(is_data_row).alias("records"),
        F.count_if(is_data_row & ~F.col("has_key")).alias("null_keys"),
        F.count_if(is_data_row & F.col("has_bad_code")).alias("bad_codes"),
    )
    per_file = per_key.groupBy(*file_cols).agg(
        *[F.sum(name).alias(name) for name in ("records", "null_keys", "bad_codes")],
        F.count_if(F.col("key").isNotNull() & (F.col("records") > 1)).alias(
            "repeated_keys"
        ),
    )
    error_cols = ("null_keys", "bad_codes", "repeated_keys")
    has_all_cols = F.col("complete")
    status = (
        F.when(~has_all_cols, MISSING_COLUMN)
        .when(F.greatest(*error_cols) > 0, INVALID)
        .otherwise(OK)
    )
    counts = [
        F.when(has_all_cols, F.col(name)).alias(name)
        for name in ("records", *error_cols)
    ]
    return per_file.select("edition", "file_name", status.alias("status"), *counts)


def validate_lookup_files(
    files: DataFrame, specs: Sequence[DimensionSpec] = TRADE.dimensions
) -> DataFrame:
    """Run `validate_records` on every edition's expected files, flagging any that are missing."""
    editions = files.select(edition_from_path().alias("edition")).distinct()
    file_names = [spec.file_name for spec in specs]
    expected = editions.withColumn("file_name", F.explode(F.lit(file_names)))
    results = validate_records(read_records(files, specs))
    return expected.join(results, ["edition", "file_name"], "left").fillna(
        {"status": MISSING_FILE}
    )


def validate_lookup_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every edition of the four lookup files."""
    return validate_lookup_files(Tables(spark, data_dir).lookup_files)
