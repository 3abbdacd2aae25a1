"""Left joins to dimension tables. Unmatched rows are kept, with nulls in the added columns.

Each lookup takes the columns to add. Expressions are evaluated once per dimension row, before the
join. Dimensions are joined one at a time as plain scans, so the planner knows their size and
broadcasts those under its threshold, avoiding a shuffle of the large side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName
from tradewind.operators.joins import LookupTable

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def join_dimension(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    dim_key: str,
    *columns: ColumnOrName
) -> DataFrame:
    """Add `columns` from `dimension` with a left join on `foreign_key` = `dim_key`."""
    lookup = dimension.select(F.col(dim_key).alias("_key"), *columns)
    return df.join(lookup, F.col(foreign_key) == F.col("_key"), "left").drop("_key")


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add `value_col` from a materialized `lookup` of any size, handling skewed join keys.

    `lookup` has the `count` of rows that use each integer key. If it is too large to broadcast,
    only the hot keys are broadcast and joined first. Matched rows need nothing from the full
    lookup, so their keys are salted to spread them across partitions in the second join. `df` is
    scanned only once.
    """
    table = LookupTable(lookup.select(key, value_col), stored=True)
    if table.is_small:
        return table.join_to(df, key, "left")
    hot_keys = lookup.orderBy(F.desc("count"), key).limit(_MAX_HOT_KEYS)
    hot_joined = df.join(
        F.broadcast(hot_keys.select(key, F.col(value_col).alias("_early"))), key, "left"
    )
    salt = F.when(F.isnull("_early"), 0).otherwise(F.spark_partition_id() + 1)
    salted = hot_joined.withColumn("_salted", F.col(key).bitwiseXOR(salt))
    joined = join_dimension(salted, "_salted", lookup, key, value_col)
    return joined.withColumn(value_col, F.coalesce("_early", value_col)).drop(
        "_early", "_salted"
    )


def with_state(df: DataFrame, states: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Add state columns, joining on an exact match of `sg_uf_ncm`."""
    return join_dimension(df, "sg_uf_ncm", states, "sg_uf", *columns)


def with_country(
    df: DataFrame, countries: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Add partner country columns, joining on `cod_pais`."""
    return join_dimension(df, "cod_pais", countries, "co_pais", *columns)


def with_product(
    df: DataFrame, products: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Add product columns, joining on `co_ncm`."""
    return join_dimension(df, "co_ncm", products, "co_ncm", *columns)


def with_hierarchy(
    df: DataFrame, products: DataFrame, hierarchy: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Add hierarchy columns, joining through the subheading of the product `co_ncm`."""
    joined = with_product(df, products, F.col("co_sh6").alias("_subheading"))
    return join_dimension(joined, "_subheading", hierarchy, "co_sh6", *columns).drop(
        "_subheading"
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the short chapter labels, joining on `co_sh2`."""
    return join_dimension(
        df, "co_sh2", labels, "co_sh2", "no_sh2_curto_por", "no_sh2_curto_ing"
    )


def filter_known_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Keep rows whose state exists in the state dimension."""
    return df.join(states, df["sg_uf_ncm"] == states["sg_uf"], "left_semi")


def filter_classified_products(
    df: DataFrame, products: DataFrame, hierarchy: DataFrame, level: str
) -> DataFrame:
    """Add the product's code at `level` (such as `co_sh4`) and drop rows where it is null."""
    return with_hierarchy(df, products, hierarchy, level).filter(
        F.col(level).isNotNull()
    )
