"""Create the star schema and its views. Both steps are idempotent."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import TRIM_PATTERN
from tradewind.sources.tables import Tables
from tradewind.storage.table import Table
from tradewind.storage.warehouse import Warehouse
from tradewind.trade import CHAPTER_LABELS, GEO_PREFIX, TRADE

STAR_TABLES = (TRADE.fact.table, *(dimension.table for dimension in TRADE.dimensions))

# Catalog views must be defined in SQL. These are the SQL equivalents of `reports.enriched.enrich`,
# `reports.partners.country_concentration` and `reports.partners.top_partner_by_year`. A test
# checks that each view matches its DataFrame implementation.
VIEWS = {
    "v_trading_enriched": """
        SELECT f.co_ano,
               CASE WHEN f.co_ano BETWEEN 1 AND 9999 THEN make_date(int(f.co_ano), 1, 1) END
                   AS dt_ano,
               state.sg_uf,
               '{geo_prefix}' || state.sg_uf AS geo_uf,
               state.no_uf,
               state.no_regiao,
               partner.no_pais,
               partner.no_pais_ing,
               subheading.co_sh2,
               coalesce(label.no_sh2_curto_por, subheading.no_sh2_por) AS no_sh2_por,
               coalesce(label.no_sh2_curto_ing, subheading.no_sh2_ing) AS no_sh2_ing,
               subheading.no_sh2_por AS no_sh2_por_oficial,
               subheading.short_por AS no_sh6_por,
               subheading.short_ing AS no_sh6_ing,
               subheading.no_sh6_por AS no_sh6_por_oficial,
               f.vl_fob_expo,
               f.vl_fob_impo,
               f.vl_fob_expo::decimal(37, 9) - f.vl_fob_impo::decimal(37, 9) AS vl_saldo
        FROM {namespace}.f_trading f
        LEFT JOIN {namespace}.d_state state ON state.sg_uf = f.sg_uf_ncm
        LEFT JOIN {namespace}.d_country partner ON partner.co_pais = f.cod_pais
        LEFT JOIN {namespace}.d_ncm USING (co_ncm)
        LEFT JOIN (
            SELECT *,
                   regexp_replace(substring_index(no_sh6_por, ',', 1), r'{edges}', '') AS short_por,
                   regexp_replace(substring_index(no_sh6_ing, ',', 1), r'{edges}', '') AS short_ing
            FROM {namespace}.d_sh
        ) subheading USING (co_sh6)
        LEFT JOIN {namespace}.sh2_labels label ON label.co_sh2 = subheading.co_sh2
    """,
    "v_country_concentration": """
        SELECT co_ano, round(round(sum(pow(100 * share, 2)), 9)) AS hhi
        FROM (
            SELECT co_ano,
                   try_divide(
                       double(sum(vl_fob_expo)),
                       double(sum(sum(vl_fob_expo)) OVER (PARTITION BY co_ano))
                   ) AS share
            FROM {namespace}.f_trading
            GROUP BY co_ano, cod_pais
        )
        GROUP BY co_ano
    """,
    "v_top_partner_by_year": """
        SELECT co_ano,
               min_by(no_pais, (expo IS NULL, -expo, no_pais IS NULL, no_pais)) AS no_pais,
               max(expo) AS expo,
               try_divide(double(max(expo)), double(sum(expo))) AS share
        FROM (
            SELECT co_ano, no_pais, sum(vl_fob_expo) AS expo
            FROM {namespace}.f_trading
            LEFT JOIN {namespace}.d_country ON co_pais = cod_pais
            GROUP BY co_ano, no_pais
        )
        GROUP BY co_ano
    """,
}


def create_star_schema(warehouse: Warehouse, labels: DataFrame | None = None) -> None:
    """Create any missing tables, and overwrite the short chapter labels if `labels` is given.

    Without labels, reports fall back to the official chapter names.
    """
    for spec in (*STAR_TABLES, CHAPTER_LABELS):
        warehouse.table(spec)
    if labels is not None:
        warehouse.table(CHAPTER_LABELS).overwrite(labels)


def publish_views(warehouse: Warehouse) -> None:
    """Register the three report views in the catalog. They always reflect the current data."""
    for name, query in VIEWS.items():
        sql = query.format(
            namespace=warehouse.namespace, geo_prefix=GEO_PREFIX, edges=TRIM_PATTERN
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.namespace}.{name} AS {sql}"
        )


def describe_columns(table: Table) -> DataFrame:
    """Return one row per table column with its type, NOT NULL flag, row count and null count."""
    df = table.read()
    column_stats = [
        F.struct(
            F.lit(table.spec.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in table.spec.required).alias("required"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def create_star_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a star schema, rerun the setup, and profile the resulting tables."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    create_star_schema(warehouse, tables.labels)
    for spec in STAR_TABLES:
        warehouse.table(spec).overwrite(tables.read(spec))
    reopened = Warehouse(spark, warehouse.root.uri, warehouse.namespace)
    create_star_schema(reopened, tables.labels)
    profiles = [
        describe_columns(reopened.table(spec))
        for spec in (*STAR_TABLES, CHAPTER_LABELS)
    ]
    return reduce(DataFrame.unionByName, profiles)
