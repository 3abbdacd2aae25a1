"""Step-by-step queries that build the enriched view, one join or derived column at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName
from tradewind.functions.labels import (
    chapter_label,
    extract_clause,
    clauses,
    first_clause,
    geo_code,
)
from tradewind.functions.money import subtract_amounts
from tradewind.functions.periods import year_start
from tradewind.operators import lookups
from tradewind.reports.dashboard import filter_by_state
from tradewind.sources.tables import Tables


def _with_subheading(tables: Tables, *columns: ColumnOrName) -> DataFrame:
    return lookups.with_hierarchy(
        tables.fact, tables.products, tables.hierarchy, *columns
    )


def join_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with the code, name and region from the state dimension."""
    tables = Tables(spark, data_dir)
    return lookups.with_state(tables.fact, tables.states, "sg_uf", "no_uf", "no_regiao")


def join_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with the partner's names from the country dimension."""
    tables = Tables(spark, data_dir)
    return lookups.with_country(tables.fact, tables.countries, "no_pais", "no_pais_ing")


def join_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with the subheading code from the product dimension."""
    tables = Tables(spark, data_dir)
    return lookups.with_product(tables.fact, tables.products, "co_sh6")


def join_hierarchy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with their subheading, heading and chapter codes."""
    return _with_subheading(Tables(spark, data_dir), "co_sh6", "co_sh4", "co_sh2")


def join_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with their chapter's official names and short labels."""
    tables = Tables(spark, data_dir)
    enriched_df = _with_subheading(tables, "co_sh2", "no_sh2_por", "no_sh2_ing")
    return lookups.with_labels(enriched_df, tables.labels)


def label_fallback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the chapter's display label: the short label, falling back to the official name."""
    display_labels = {
        f"no_sh2_{language}": chapter_label(language) for language in ("por", "ing")
    }
    labelled_df = join_labels_query(spark, data_dir).withColumns(display_labels)
    return labelled_df.drop("no_sh2_curto_por", "no_sh2_curto_ing")


def split_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of clauses in each fact row's subheading description."""
    clause_count = F.array_size(clauses("no_sh6_por")).cast("bigint").alias("clauses")
    return _with_subheading(Tables(spark, data_dir), clause_count)


def safe_element_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the first clause omitted from the short label as `qualifier`; null if there is none."""
    return _with_subheading(
        Tables(spark, data_dir), extract_clause("no_sh6_por", 1).alias("qualifier")
    )


def short_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with their subheading's short labels."""
    labels = [first_clause(name).alias(name) for name in ("no_sh6_por", "no_sh6_ing")]
    return _with_subheading(Tables(spark, data_dir), *labels)


def geo_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich fact rows with their state's geographic code; null for an unmatched state."""
    tables = Tables(spark, data_dir)
    return lookups.with_state(
        tables.fact, tables.states, geo_code("sg_uf").alias("geo_uf")
    )


def year_start_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the start date of each fact row's year."""
    return Tables(spark, data_dir).fact.withColumn("dt_ano", year_start("co_ano"))


def trade_balance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trade balance to each fact row; null if either measure is null."""
    balance = subtract_amounts("vl_fob_expo", "vl_fob_impo")
    return Tables(spark, data_dir).fact.withColumn("vl_saldo", balance)


def state_filter_query(
    spark: SparkSession, data_dir: str, state: str | None = "KA"
) -> DataFrame:
    """Apply the dashboard's state filter to the fact table."""
    tables = Tables(spark, data_dir)
    return filter_by_state(tables.fact, tables.states, state)
