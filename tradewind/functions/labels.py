"""Column expressions that format names and codes for charts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName
from tradewind.trade import GEO_PREFIX

# Leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces.
TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def clauses(description: ColumnOrName) -> Column:
    """Split an official description on commas. Semicolons are not delimiters."""
    return F.split(description, ",")


def extract_clause(description: ColumnOrName, index: int) -> Column:
    """Return the trimmed clause at a zero-based index, or null if the index is out of range."""
    return F.regexp_replace(F.get(clauses(description), index), TRIM_PATTERN, "")


def first_clause(description: ColumnOrName) -> Column:
    """Return an official description up to its first comma, where the legal qualifiers begin."""
    return extract_clause(description, 0)


def chapter_label(language: str) -> Column:
    """Return a chapter's short label in `language` (`por` or `ing`), else its official name."""
    return F.coalesce(f"no_sh2_curto_{language}", f"no_sh2_{language}")


def geo_code(state: ColumnOrName, prefix: str = GEO_PREFIX) -> Column:
    """Return a state's ISO 3166-2 code for unambiguous geocoding, or null for a null state."""
    return F.concat(F.lit(prefix), state)
