"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import data_folder, make_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "a b block bucket class_id count kept measures n node redacted root rule salt satisfied score "
    "spans weight odd.name"
).split()


def random_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if index % 11 == 10 else word for index, word in enumerate(words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    """Replace the word at each given position with `prefix` followed by the position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with at most three partitions."""
    return make_df(spark, "doc_id long, text string", rows).coalesce(3)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `page_id`, `url` and `html`."""
    return make_df(spark, "page_id long, url string, html string", rows).coalesce(3)


def benchmark(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `item_id` and `text`."""
    return make_df(spark, "item_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as a literal value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long text, duplicate rows and IDs, and Unicode."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (None, random_text(1)),
        (None, None),
        (4, random_text(2)),
        (4, random_text(2)),
        (5, random_text(3)),
        (5, random_text(4)),
        (-(2**63), random_text(5, 250_000)),
        (2**63 - 1, "x" * 3000),
        (6, "İstanbul ß 漢字かな 🙂 e\u0301 \x00 \u00a0 \u2028 fin"),
    ]


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(
        f"{data_folder(scale_factor)}/{table_name}.parquet"
    ).to_pylist()
