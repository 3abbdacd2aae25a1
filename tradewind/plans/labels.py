"""Export and import the short chapter labels as a manually edited CSV file.

The file is UTF-8 and comma-separated, with a header. An empty field is null, and `""` is an empty
string.
"""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.errors import InputValidationError
from tradewind.functions import delimited
from tradewind.functions.columns import first_match
from tradewind.sources.landed import read_whole_files
from tradewind.specs import Dialect
from tradewind.storage.folders import Folder
from tradewind.storage.scratch import materialize, scratch_scope
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import CHAPTER_LABELS

_DIALECT = Dialect(",")
_CODE, *_TEXTS = CHAPTER_LABELS.columns


def export_chapter_labels(warehouse: Warehouse, path: str) -> int:
    """Write the stored labels to a new CSV file, one row per chapter, and return the row count."""
    filesystem, target = fs.FileSystem.from_uri(
        quote(Folder(warehouse.spark, path).uri, safe=":/@")
    )
    if filesystem.get_file_info(target).type != fs.FileType.NotFound:
        raise InputValidationError(f"{path} exists already")
    csv_line = F.concat_ws(_DIALECT.separator, _CODE, *map(_quote_csv_field, _TEXTS))
    labels = (
        warehouse.table(CHAPTER_LABELS).read().orderBy(_CODE).select(csv_line).collect()
    )
    lines = [
        _DIALECT.separator.join(CHAPTER_LABELS.columns),
        *(label[0] for label in labels),
    ]
    with filesystem.open_output_stream(target) as out:
        out.write("".join(f"{line}\n" for line in lines).encode())
    return len(labels)


@scratch_scope()
def load_chapter_labels(warehouse: Warehouse, path: str) -> int:
    """Overwrite the stored labels from a CSV file and return the row count.

    Columns are resolved by name. The whole file is rejected with an `InputValidationError` giving
    the reason if it is not UTF-8, lacks a column, has a row with the wrong field count, or has a
    null, non-integer or duplicate code. A validation or write failure leaves the table unchanged.
    """
    return warehouse.table(CHAPTER_LABELS).overwrite(
        _read_labels(warehouse.spark, path)
    )


def _read_labels(spark: SparkSession, path: str) -> DataFrame:
    text = F.try_validate_utf8(F.col("content").cast("string"))
    records = delimited.split_records(delimited.strip_byte_order_mark(text), _DIALECT)
    lines = materialize(
        read_whole_files(spark, path)
        .select(F.posexplode(records).alias("number", "record"))
        .withColumn("fields", delimited.raw_fields(F.col("record"), _DIALECT))
    )
    header = lines.filter(F.col("number") == 0).select(
        F.transform("fields", delimited.unquote)
    )
    column_names = [
        name.strip().lower() for row in header.take(1) for name in row[0] or ()
    ]
    if missing := [name for name in CHAPTER_LABELS.columns if name not in column_names]:
        raise InputValidationError(
            f"{path} is no UTF-8 file with the columns {missing}"
        )

    def get_field(name: str) -> Column:
        field = F.nullif(F.get("fields", column_names.index(name)), F.lit(""))
        return delimited.unquote(field).alias(name)

    code = F.when(
        get_field(_CODE).rlike(r"\A-?[0-9]+\z"), get_field(_CODE).try_cast("bigint")
    )
    error_conditions = {
        "does not have the header's fields": ~F.array_size("fields").eqNullSafe(
            len(column_names)
        ),
        f"has no {_CODE}": get_field(_CODE).isNull(),
        f"has a {_CODE} that is no integer": code.isNull(),
    }
    data_rows = lines.filter(F.col("number") > 0).withColumn(
        "fault", first_match(error_conditions)
    )
    if error := data_rows.filter(F.isnotnull("fault")).orderBy("number").first():
        raise InputValidationError(
            f"entry {error.number} of {path} {error.fault}: {error.record}"
        )
    return data_rows.select(code.alias(_CODE), *map(get_field, _TEXTS))


def _quote_csv_field(name: str) -> Column:
    quote_char = F.lit('"')
    return F.coalesce(
        F.concat(quote_char, F.replace(name, quote_char, F.lit('""')), quote_char),
        F.lit(""),
    )
