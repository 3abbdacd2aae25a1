"""Referential integrity, dimension change and label collision checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.columns import first_match
from tradewind.functions.labels import first_clause
from tradewind.functions.money import zero_if_null, total
from tradewind.operators.lookups import (
    join_dimension,
    with_country,
    with_hierarchy,
    with_product,
    with_state,
)
from tradewind.operators.ranking import top_code_by
from tradewind.operators.totals import (
    rollup_sums,
    sum_and_count_trade_by,
    sum_trade_by,
    trade_sums,
)
from tradewind.sources.lookup_files import (
    DEFAULT_EDITION,
    filter_by_edition,
    read_dimension,
    read_records,
    to_dimension,
)
from tradewind.sources.tables import Tables
from tradewind.specs import DimensionSpec
from tradewind.storage.scratch import materialize
from tradewind.trade import HIERARCHY, PRODUCTS, TRADE


def find_orphan_codes(
    fact: DataFrame,
    states: DataFrame,
    countries: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Return codes with no dimension match, by failed join (`link`), with their trade totals."""
    matched = F.lit(True)
    joined = with_state(fact, states, matched.alias("state"))
    joined = with_country(joined, countries, matched.alias("country"))
    joined = with_product(joined, products, matched.alias("product"), "co_sh6")
    joined = join_dimension(
        joined, "co_sh6", hierarchy, "co_sh6", matched.alias("hierarchy"), "co_sh2"
    )
    joined = join_dimension(joined, "co_sh2", labels, "co_sh2", matched.alias("label"))
    # The code to report for each join; null if an upstream join already failed to match.
    codes = {
        "state": F.col("sg_uf_ncm"),
        "country": F.col("cod_pais"),
        "product": F.col("co_ncm"),
        "hierarchy": F.when(F.col("product"), F.col("co_ncm")),
        "label": F.col("co_sh2"),
    }
    orphan_codes = joined.withColumns(
        {
            link: F.when(F.isnull(link), code.cast("string"))
            for link, code in codes.items()
        }
    )
    return (
        orphan_codes.dropna(how="all", subset=list(codes))
        .unpivot(["co_ano", "vl_fob_expo", "vl_fob_impo"], list(codes), "link", "code")
        .dropna(subset="code")
        .groupBy("link", "code")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("co_ano").alias("first_year"),
            F.max("co_ano").alias("last_year"),
            *trade_sums(),
        )
    )


def dimension_refresh_impact(
    fact: DataFrame,
    products: DataFrame,
    hierarchy: DataFrame,
    new_products: DataFrame,
    new_hierarchy: DataFrame,
) -> DataFrame:
    """Summarise historical trade that would change, gain or lose a chapter after a refresh.

    Dimensions keep no history (SCD type 1), so a refresh silently restates all earlier reports.
    """

    def map_to_chapters(
        products: DataFrame, hierarchy: DataFrame, alias: str
    ) -> DataFrame:
        chapter = F.col("co_sh2").alias(alias)
        return join_dimension(products, "co_sh6", hierarchy, "co_sh6", chapter).select(
            "co_ncm", alias
        )

    reclassified = materialize(
        map_to_chapters(products, hierarchy, "old_sh2")
        .join(map_to_chapters(new_products, new_hierarchy, "new_sh2"), "co_ncm", "full")
        .filter(~F.equal_null("old_sh2", "new_sh2"))
    )
    group_cols = ("co_ano", "old_sh2", "new_sh2")
    return (
        sum_and_count_trade_by(fact.join(reclassified, "co_ncm"), *group_cols, "co_ncm")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("products"),
            F.sum("fact_rows").alias("fact_rows"),
            *rollup_sums(),
        )
    )


def diff_dimension(
    old: DataFrame, new: DataFrame, spec: DimensionSpec, usage: DataFrame
) -> DataFrame:
    """Return the added, retired and changed dimension records, with their trade totals.

    `changed_columns` lists the attributes that differ in a changed record. `usage` must contain
    `fact_rows`, `exports` and `imports` per dimension key.
    """
    key = spec.key
    attributes = sorted(set(spec.columns) - {spec.key})
    joined = old.select(key, F.struct(attributes).alias("old")).join(
        new.select(key, F.struct(attributes).alias("new")), key, "full"
    )
    is_changed = F.col("old") != F.col("new")
    change_type = first_match(
        {"added": F.isnull("old"), "retired": F.isnull("new"), "changed": is_changed}
    )
    changed_cols = [
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name) for name in attributes
    ]
    return (
        joined.filter(change_type.isNotNull())
        .join(usage, key, "left")
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(key).cast("string").alias("code"),
            change_type.alias("change"),
            F.when(is_changed, F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            F.zeroifnull("fact_rows").alias("fact_rows"),
            zero_if_null("exports").alias("exports"),
            zero_if_null("imports").alias("imports"),
        )
    )


def find_short_label_collisions(
    fact: DataFrame, products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return short labels shared by several traded subheadings, which merge into one chart bar."""
    label = first_clause("no_sh6_por").alias("short_label")
    per_product = sum_trade_by(fact, "co_ncm")
    enriched = with_hierarchy(
        per_product, products, hierarchy, label, "co_sh6", "co_sh2"
    )
    return (
        enriched.dropna(subset="short_label")
        .groupBy("short_label", "co_sh6", "co_sh2")
        .agg(total("exports").alias("exports"))
        .groupBy("short_label")
        .agg(
            F.count("*").alias("subheadings"),
            F.count_distinct("co_sh2").alias("chapters"),
            total("exports").alias("exports"),
            top_code_by("co_sh6", "exports").alias("main_sh6"),
            F.max("exports").alias("main_exports"),
        )
        .filter(F.col("subheadings") > 1)
    )


def orphan_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table codes that have no matching dimension record."""
    tables = Tables(spark, data_dir)
    return find_orphan_codes(
        tables.fact,
        tables.states,
        tables.countries,
        tables.products,
        tables.hierarchy,
        tables.labels,
    )


def dimension_refresh_impact_query(
    spark: SparkSession, data_dir: str, edition: str = DEFAULT_EDITION
) -> DataFrame:
    """Summarise historical trade whose chapter a new edition of the lookup files would change."""
    tables = Tables(spark, data_dir)
    files = filter_by_edition(tables.lookup_files, edition)
    new_dimensions = read_dimension(files, PRODUCTS), read_dimension(files, HIERARCHY)
    return dimension_refresh_impact(
        tables.fact, tables.products, tables.hierarchy, *new_dimensions
    )


def dimension_changes_query(
    spark: SparkSession, data_dir: str, edition: str = DEFAULT_EDITION
) -> DataFrame:
    """Build a change log for reloading the four dimensions, which the reload does not record."""
    tables = Tables(spark, data_dir)
    files = filter_by_edition(tables.lookup_files, edition)
    records = materialize(read_records(files, TRADE.dimensions))
    fact_with_keys = with_product(
        tables.fact, tables.products, "co_sh6"
    ).withColumnsRenamed({"cod_pais": "co_pais", "sg_uf_ncm": "sg_uf"})
    keys = [spec.key for spec in TRADE.dimensions]
    grouped = fact_with_keys.groupingSets([[key] for key in keys], *keys)
    usage = materialize(grouped.agg(F.count("*").alias("fact_rows"), *trade_sums()))
    changes = []
    for spec in TRADE.dimensions:
        old = tables.read(spec.table)
        new = to_dimension(records, spec)
        changes.append(diff_dimension(old, new, spec, usage))
    return reduce(DataFrame.unionByName, changes)


def short_label_collisions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short product labels shared by several traded subheadings."""
    tables = Tables(spark, data_dir)
    return find_short_label_collisions(tables.fact, tables.products, tables.hierarchy)
