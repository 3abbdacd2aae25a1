"""Segment partner countries by the mix of product chapters they buy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.money import ratio, total
from tradewind.operators.lookups import filter_classified_products
from tradewind.operators.totals import positive_export_totals
from tradewind.sources.tables import Tables
from tradewind.storage.scratch import materialize


def build_partner_profiles(
    fact: DataFrame, products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return each partner's total `exports` and a `profile` of chapter shares, ordered by code."""
    chapters = hierarchy.agg(F.sort_array(F.collect_set("co_sh2"))).scalar()
    chapter_exports = positive_export_totals(
        filter_classified_products(fact, products, hierarchy, "co_sh2"),
        "cod_pais",
        "co_sh2",
    )
    partners = chapter_exports.groupBy("cod_pais").agg(
        F.map_from_entries(F.collect_list(F.struct("co_sh2", "exports"))).alias(
            "by_chapter"
        ),
        total("exports").alias("exports"),
    )
    profile = F.transform(
        "chapters",
        lambda code: F.zeroifnull(
            ratio(F.try_element_at("by_chapter", code), "exports")
        ),
    )
    return partners.withColumn("chapters", chapters).select(
        "cod_pais", "exports", profile.alias("profile")
    )


def cluster_partners(
    profiles: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster profiles with k-means; `distance` is the Euclidean distance to the centroid."""
    # Sort for reproducibility: k-means initialisation depends on row order.
    points = materialize(profiles.orderBy("cod_pais"))
    points = points.withColumn("features", array_to_vector("profile"))
    if points.select("profile").distinct().count() < 2:
        clustered = points.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-9, predictionCol="segment"
        )
        clustered = k_means.fit(points).transform(points)
    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "segment").select(
        "cod_pais", "exports", "segment", distance.alias("distance")
    )


def partner_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster partner countries into eight segments by product mix."""
    tables = Tables(spark, data_dir)
    return cluster_partners(
        build_partner_profiles(tables.fact, tables.products, tables.hierarchy)
    )
