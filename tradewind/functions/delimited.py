"""Column expressions for parsing delimited text.

Spark's CSV reader applies one schema by position to every file in a scan and tolerates malformed
input that a load must detect. These expressions let a single scan read files with different
headers and report each error.
"""

import re
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.specs import Dialect

# A quoted field matches this once, plus once per escaped (doubled) quote. Possessive quantifiers on
# groups keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"[^"]*"'


def strip_byte_order_mark(header: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors prepend to a file's first line."""
    return F.regexp_replace(header, r"\A\x{FEFF}", "")


def split_records(text: Column, dialect: Dialect) -> Column:
    """Split a whole file into non-empty records. Line breaks inside quotes do not end a record."""
    separator = re.escape(dialect.separator)
    field = rf"(?:{_QUOTED})*+[^{separator}\r\n]*+"
    return F.regexp_extract_all(
        text, F.lit(rf"(?=[^\r\n]){field}(?:{separator}{field})*+"), 0
    )


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into unquoted fields; return null if a quoted field is not closed."""
    return F.transform(raw_fields(record, dialect), unquote)


def raw_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into fields, keeping quotes; return null if a quoted field is not closed."""
    field = f"({_field_pattern(dialect)}){re.escape(dialect.separator)}"
    terminated = F.concat(record, F.lit(dialect.separator))
    is_well_formed = terminated.rlike(rf"\A(?:{field})*+\z")
    return F.when(is_well_formed, F.regexp_extract_all(terminated, F.lit(field)))


def record_pattern(
    field_count: Column, positions: Column, sql_types: Sequence[str], dialect: Dialect
) -> Column:
    """Build the `extract_fields` regex for `field_count` fields with `sql_types` at `positions`."""
    field = _field_pattern(dialect)
    separator = re.escape(dialect.separator)
    nulls = "".join(f"{re.escape(marker)}|" for marker in dialect.nulls if marker)
    empty = "|" if "" in dialect.nulls else ""

    def build_capture_pattern(i: int, sql_type: str) -> str:
        if sql_type == "string":
            return f"(?<text{i}>{field}){separator}"
        number = rf'(?<q{i}>"?+)(?:{nulls}(?<text{i}>{_number_pattern(sql_type)}){empty})\k<q{i}>'
        return f"(?>{number}{separator}|(?<bad{i}>{field}{separator}))"

    patterns = F.lit(
        [field + separator, *starmap(build_capture_pattern, enumerate(sql_types))]
    )
    field_indices = F.sequence(F.lit(0), field_count - 1)
    fields = F.transform(
        field_indices, lambda index: patterns[F.array_position(positions, index)]
    )
    return F.concat(F.lit(r"\A"), F.array_join(fields, ""), F.lit(r"\z"))


def extract_fields(
    line: Column, pattern: Column, sql_types: Sequence[str], dialect: Dialect
) -> Column:
    """Validate a line and extract the selected fields in a single `record_pattern` match.

    Returns an array with the raw field for each string and the digits for each number (empty for
    null). The last element concatenates all invalid numeric fields. A line with the wrong field
    count returns a single-element array.
    """
    value_refs = [f"${{text{i}}}" for i in range(len(sql_types))]
    invalid_refs = "".join(
        f"${{bad{i}}}" for i, sql_type in enumerate(sql_types) if sql_type != "string"
    )
    terminated = F.concat(line, F.lit(dialect.separator))
    return F.split(
        F.regexp_replace(terminated, pattern, "\n".join([*value_refs, invalid_refs])),
        "\n",
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)


def header_names(header: Column, dialect: Dialect) -> Column:
    """Return the column names in a header line, or an empty array if it is missing or malformed."""
    return F.coalesce(split_fields(strip_byte_order_mark(header), dialect), F.array())


def position_of(name: str | Column, column_names: Column) -> Column:
    """Return the zero-based position of a column in the header, or -1 if it is absent."""
    return (F.array_position(column_names, name) - 1).cast("int")


def field_text(fields: Column, position: Column, dialect: Dialect) -> Column:
    """Return the unquoted field at `position`, or null if it is missing or a null marker."""
    field = F.get(fields, position)
    null_markers = [*dialect.nulls, *(f'"{marker}"' for marker in dialect.nulls)]
    return F.when(~field.isin(null_markers), unquote(field))


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse text as `string`, `bigint` or `decimal(p,s)`; null unless exactly representable.

    A plain cast would also accept padding, signed codes, exponents and extra decimal places.
    """
    if sql_type == "string":
        return text
    return F.when(
        text.rlike(rf"\A{_number_pattern(sql_type)}\z"), text.try_cast(sql_type)
    )


def _number_pattern(sql_type: str) -> str:
    if sql_type == "bigint":
        return r"[0-9]+"
    if decimal_match := re.fullmatch(r"decimal\(\d+, ?(\d+)\)", sql_type):
        return rf"-?[0-9]+(?:\.(?=[0-9])[0-9]{{0,{decimal_match[1]}}}0*)?"
    raise ValueError(f"text files cannot hold columns of type {sql_type}")


def _field_pattern(dialect: Dialect) -> str:
    """Build the regex for a single field.

    The common alternatives come first. At most one of the three can end at a separator.
    """
    return (
        rf'(?:{_QUOTED}|(?!")[^{re.escape(dialect.separator)}]*|(?:{_QUOTED}){{2,}}+)'
    )
