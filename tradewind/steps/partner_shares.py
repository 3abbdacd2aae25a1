"""Step-by-step queries for each year's Herfindahl-Hirschman index (HHI) and top partner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.concentration import round_index, hhi_contribution
from tradewind.operators.ranking import top_per_group, with_rank
from tradewind.reports import partners
from tradewind.sources.tables import Tables


def exports_by_partner_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum exports by year and partner code, as input to the HHI."""
    return partners.exports_by_partner_code(Tables(spark, data_dir).fact)


def exports_by_partner_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum exports by year and partner name, as input to the top partner ranking."""
    tables = Tables(spark, data_dir)
    return partners.exports_by_partner_name(tables.fact, tables.countries)


def year_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum exports by year across all partners."""
    fact_df = Tables(spark, data_dir).fact
    return fact_df.groupBy("co_ano").agg(F.sum("vl_fob_expo").alias("total_expo"))


def attach_year_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's exports with the yearly total."""
    return safe_share_query(spark, data_dir).drop("share")


def safe_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's share of yearly exports; null for a year with no exports."""
    return partners.with_year_share(exports_by_partner_code_query(spark, data_dir))


def squared_percent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's contribution to the yearly HHI."""
    shares_df = safe_share_query(spark, data_dir)
    return shares_df.select(
        "co_ano", "cod_pais", hhi_contribution("share").alias("points")
    )


def sum_squared_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's unrounded HHI."""
    contributions_df = squared_percent_query(spark, data_dir)
    return contributions_df.groupBy("co_ano").agg(F.sum("points").alias("points"))


def round_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's HHI before and after rounding."""
    return sum_squared_shares_query(spark, data_dir).withColumn(
        "hhi", round_index("points")
    )


def rank_partners_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partner names within each year by exports, in descending order."""
    return with_rank(
        exports_by_partner_name_query(spark, data_dir), ["co_ano"], "expo", "no_pais"
    )


def top_per_group_query(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return each year's top `k` partner names by exports."""
    exports_df = exports_by_partner_name_query(spark, data_dir)
    return top_per_group(exports_df, ["co_ano"], "expo", "no_pais", k).drop("place")
