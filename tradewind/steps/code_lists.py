"""Preview the dimensions that a refresh would load, with the matching fact row count per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.lookups import (
    join_dimension,
    with_country,
    with_hierarchy,
    with_product,
)
from tradewind.plans.star_schema import create_star_schema
from tradewind.sources.lookup_files import (
    DEFAULT_EDITION,
    filter_by_edition,
    read_dimension,
)
from tradewind.sources.tables import Tables
from tradewind.specs import DimensionSpec
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import CHAPTER_LABELS, COUNTRIES, HIERARCHY, PRODUCTS, STATES


def _read_default_edition(tables: Tables, spec: DimensionSpec) -> DataFrame:
    return read_dimension(filter_by_edition(tables.lookup_files, DEFAULT_EDITION), spec)


def _with_fact_row_count(
    dimension: DataFrame, dim_key: str, fact: DataFrame, fact_key: str
) -> DataFrame:
    """Add `fact_rows`, the number of fact rows whose `fact_key` matches each `dim_key`."""
    joined_df = join_dimension(
        dimension, dim_key, fact.groupBy(fact_key).count(), fact_key, "count"
    )
    return joined_df.select(
        *dimension.columns, F.zeroifnull("count").alias("fact_rows")
    )


def dim_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the refreshed country dimension."""
    tables = Tables(spark, data_dir)
    return _with_fact_row_count(
        _read_default_edition(tables, COUNTRIES), "co_pais", tables.fact, "cod_pais"
    )


def dim_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the refreshed state dimension."""
    tables = Tables(spark, data_dir)
    return _with_fact_row_count(
        _read_default_edition(tables, STATES), "sg_uf", tables.fact, "sg_uf_ncm"
    )


def dim_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the refreshed product dimension."""
    tables = Tables(spark, data_dir)
    return _with_fact_row_count(
        _read_default_edition(tables, PRODUCTS), "co_ncm", tables.fact, "co_ncm"
    )


def dim_hierarchy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the refreshed product hierarchy, matching fact rows through the stored products."""
    tables = Tables(spark, data_dir)
    enriched_df = with_product(tables.fact, tables.products, "co_sh6")
    return _with_fact_row_count(
        _read_default_edition(tables, HIERARCHY), "co_sh6", enriched_df, "co_sh6"
    )


def canonical_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the country codes and fact rows for each canonical country name."""
    return (
        dim_country_query(spark, data_dir)
        .groupBy("no_pais")
        .agg(F.count("*").alias("codes"), F.sum("fact_rows").alias("fact_rows"))
    )


def dimension_overwrite_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the country dimension and return each trade partner's old and new name."""
    tables = Tables(spark, data_dir)
    country_table = Warehouse.scratch(spark).table(COUNTRIES.table)
    country_table.overwrite(tables.countries)
    country_table.overwrite(_read_default_edition(tables, COUNTRIES))
    partners_df = tables.fact.groupBy("cod_pais").agg(F.count("*").alias("fact_rows"))
    partners_df = with_country(
        partners_df, tables.countries, F.col("no_pais").alias("old_name")
    )
    return with_country(
        partners_df, country_table.read(), F.col("no_pais").alias("new_name")
    )


def label_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the short chapter labels and read them back."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    create_star_schema(warehouse, tables.labels)
    enriched_df = with_hierarchy(
        tables.fact, tables.products, tables.hierarchy, "co_sh2"
    )
    return _with_fact_row_count(
        warehouse.table(CHAPTER_LABELS).read(), "co_sh2", enriched_df, "co_sh2"
    )
