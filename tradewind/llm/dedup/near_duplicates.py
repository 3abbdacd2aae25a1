"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Documents whose signatures match in a band share an LSH bucket. Two documents in a bucket are linked
if their exact weighted Jaccard similarity meets the threshold. Clusters are connected components.

Buckets are never expanded into all pairs or truncated. Members are first compared with a single
pivot, which resolves a group of duplicates in linear time. Large buckets that still span several
clusters, typically due to boilerplate, are split by their members' rare shingles. The remaining
buckets get more pivots on each pass, until no bucket contains a pair that could merge two clusters.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.core.components import connected_components, with_root
from tradewind.llm.core.counting import Corpus
from tradewind.llm.core.selection import select_columns_like, exclude_documents
from tradewind.llm.core.tables import read_table, select_id_and_text
from tradewind.llm.dedup.weighted_minhash import (
    TOLERANCE,
    band_buckets,
    split_by_rare_shingles,
    tfidf_vectors,
    weighted_jaccard,
)
from tradewind.operators.joins import LookupTable
from tradewind.storage.scratch import materialize, materialize_job

# Each shingle has weight >= 1 and takes 12 bytes, so a batch holds at most about 100 MB of vectors.
_MAX_BATCH_WEIGHT = 8e6
_LARGE_BUCKET_THRESHOLD = 32
_PIVOT_GROWTH = 16
_MEMBER_COLUMNS = ["doc_id", "weight", "reach", "bucket"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, LSH misses a pair at the threshold with a probability of about 3e-6.
    `smoothing` is added to the fraction of documents that contain a shingle. Boilerplate with a
    frequency far above `smoothing` is down-weighted, while text copied a few hundred times is not.
    """

    threshold: float = 0.8
    shingle_size: int = 5
    bands: int = 24
    band_size: int = 4
    smoothing: float = 0.05


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `class_id` (its cluster's minimum `doc_id`) and `is_duplicate` flag.

    Full texts are compared, ignoring case and punctuation. A text shorter than one shingle matches
    only the same words, and a text with no words only an identical text. Null is treated as empty.

    Returns one row per input row. Rows with the same id count as one document, which can match on
    any of their texts. Rows with a null id are not compared: they get a null `class_id` and are
    never duplicates. Other columns are ignored, and empty input produces an empty result.
    """
    ids = docs.select(F.col("doc_id").cast("long")).withColumn(
        "class_id", F.col("doc_id")
    )
    clusters = with_root(
        ids, "class_id", LookupTable(_find_duplicates(docs, config), stored=True)
    )
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select("doc_id", "class_id", is_duplicate.alias("is_duplicate"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    duplicates = _find_duplicates(docs, config).select(F.col("node").alias("doc_id"))
    retained_docs = exclude_documents(docs, duplicates)
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    repeated_ids = LookupTable(id_counts.filter(F.col("count") > 1).select("doc_id"))
    if not repeated_ids.size:
        return retained_docs
    unique_docs = repeated_ids.join_to(retained_docs, "doc_id", "left_anti")
    deduped_docs = repeated_ids.join_to(
        retained_docs, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return select_columns_like(docs, unique_docs).union(
        select_columns_like(docs, deduped_docs)
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of every row in the `documents` table."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each duplicate document (`node`) to the lowest id in its cluster (`root`)."""
    threshold = config.threshold

    def compute_clusters() -> DataFrame:
        corpus = Corpus.of(select_id_and_text(docs).filter(F.col("doc_id").isNotNull()))
        vectors = tfidf_vectors(
            corpus, config.shingle_size, config.smoothing, threshold
        )
        vectors, duplicate_edges = _deduplicate_vectors(materialize(vectors))
        members = _bucket_members(band_buckets(vectors, config.bands, config.band_size))
        clusters = connected_components(
            duplicate_edges.unionByName(
                _find_similar_pairs(members, vectors, threshold)
            )
        )
        members = members.filter(F.col("doc_id") != F.col("pivot.doc_id")).drop("pivot")
        members = _split_large_buckets(
            _unresolved_members(members, clusters), vectors, threshold
        )
        return _merge_clusters(members, clusters, vectors, threshold).rows

    return materialize_job(docs.sparkSession, compute_clusters)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per distinct vector, and edges linking it to its duplicates."""
    groups = vectors.groupBy("fingerprint").agg(
        F.min("doc_id").alias("a"), F.count("*").alias("n")
    )
    canonical_ids = LookupTable(groups.filter(F.col("n") > 1).drop("n"))
    ids = vectors.select("fingerprint", "doc_id")
    edges = canonical_ids.join_to(ids, "fingerprint", spread_by="doc_id")
    joined = canonical_ids.join_to(vectors, "fingerprint", "left", spread_by="doc_id")
    distinct_vectors = joined.filter(F.col("doc_id") == F.coalesce("a", "doc_id")).drop(
        "a"
    )
    return distinct_vectors, edges.select("a", F.col("doc_id").alias("b"))


def _bucket_members(doc_buckets: DataFrame) -> DataFrame:
    """Return the members of multi-member buckets, each with its bucket's initial `pivot`.

    The pivot is the member with the largest sum of bucket sizes (`company`), typically the original
    in a group of copies. Members whose maximum match weight (`reach`) is below the bucket's minimum
    weight cannot match anything in it and are dropped.
    """
    members = (
        materialize(doc_buckets)
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("weight").alias("least")
    )
    members = materialize(
        LookupTable(bucket_stats.filter(F.col("n") > 1))
        .join_to(members, "bucket", spread_by="doc_id")
        .filter(F.col("reach") >= F.col("least"))
        .select(
            *_MEMBER_COLUMNS,
            F.sum("n").over(Window.partitionBy("doc_id")).alias("company"),
        )
    )
    pivot = F.min(F.struct(-F.col("company"), "weight", "doc_id", "reach")).alias(
        "pivot"
    )
    pivots = LookupTable(members.groupBy("bucket").agg(pivot))
    return pivots.join_to(members, "bucket", spread_by="doc_id")


def _unresolved_members(members: DataFrame, clusters: LookupTable) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Each row includes its `class_id` and its bucket's `size`, `largest` cluster and number of
    members outside that cluster (`outsiders`).
    """
    members = members.select(*_MEMBER_COLUMNS, F.col("doc_id").alias("class_id"))
    members = with_root(members, "class_id", clusters)
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("n"), F.min("weight").alias("weight")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.max(F.struct("n", "class_id"))["class_id"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.min("weight").alias("lightest"),
    )
    unresolved_buckets = LookupTable(bucket_stats.filter(F.col("outsiders") > 0))
    members = unresolved_buckets.join_to(members, "bucket", spread_by="doc_id")
    return materialize(members.filter(F.col("reach") >= F.col("lightest")))


def _split_large_buckets(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    is_large = F.col("size") > _LARGE_BUCKET_THRESHOLD
    bucket_info = F.struct("bucket", "size")
    if members.filter(is_large).isEmpty():
        return members
    large_buckets = (
        members.filter(is_large)
        .groupBy("doc_id")
        .agg(F.collect_set(bucket_info).alias("crowds"))
    )
    split_members = split_by_rare_shingles(
        materialize(large_buckets.join(vectors, "doc_id")), threshold
    )
    return materialize(
        members.filter(~is_large).select(_MEMBER_COLUMNS).unionByName(split_members)
    )


def _merge_clusters(
    members: DataFrame, clusters: LookupTable, vectors: DataFrame, threshold: float
) -> LookupTable:
    """Merge clusters until no bucket contains an unchecked cross-cluster pair.

    Pivots are sampled from outside a bucket's largest cluster and removed from the bucket after
    they are compared.
    """
    target_pivots = 1
    while not (members := _unresolved_members(members, clusters)).isEmpty():
        target_pivots *= _PIVOT_GROWTH
        is_sampled = (
            F.pmod(F.xxhash64("doc_id", F.lit(target_pivots)), F.col("outsiders"))
            < target_pivots
        )
        is_pivot = (F.col("class_id") != F.col("largest")) & is_sampled
        pivot = F.struct("weight", "doc_id", "reach", "class_id").alias("pivot")
        pivots = LookupTable(members.filter(is_pivot).select("bucket", pivot))
        pairs = pivots.join_to(members, "bucket", spread_by="doc_id")
        pairs = pairs.filter(F.col("class_id") != F.col("pivot.class_id"))
        clusters = connected_components(
            _find_similar_pairs(pairs, vectors, threshold), clusters
        )
        members = members.filter(~is_pivot)
    return clusters


def _find_similar_pairs(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the member-pivot pairs (`a`, `b`) that meet the similarity threshold.

    Pairs are hash-partitioned into batches of bounded weight. Each vector is fetched once per batch
    that needs it.
    """
    member_id = F.col("doc_id")
    pivot_id = F.col("pivot.doc_id")
    within_weight_bounds = F.expr("weight <= pivot.reach AND pivot.weight <= reach")
    pairs = candidates.filter((member_id != pivot_id) & within_weight_bounds).select(
        F.least(member_id, pivot_id).alias("a"),
        F.greatest(member_id, pivot_id).alias("b"),
        (F.col("weight") + F.col("pivot.weight")).alias("load"),
    )
    pairs = materialize(pairs.distinct())
    total_weight = pairs.agg(F.sum("load")).first()[0]
    if not total_weight:
        return pairs.select("a", "b")
    batch_id = F.pmod(
        F.xxhash64("a", "b"), F.lit(int(total_weight / _MAX_BATCH_WEIGHT) + 1)
    ).alias("batch")
    batch_docs = pairs.select(
        batch_id, F.explode(F.array("a", "b")).alias("doc_id")
    ).distinct()
    batch_vectors = batch_docs.join(
        vectors.select("doc_id", "shingles", "weights"), "doc_id"
    )

    def verify_pairs(pair_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        vectors_by_id = {}
        for row in vector_table.to_pylist():
            vectors_by_id.setdefault(row["doc_id"], set()).add(
                (row["shingles"], row["weights"])
            )
        is_similar = [
            any(
                weighted_jaccard(x, y) >= threshold - TOLERANCE
                for x in vectors_by_id[a]
                for y in vectors_by_id[b]
            )
            for a, b in zip(pair_table["a"].to_pylist(), pair_table["b"].to_pylist())
        ]
        return pair_table.select(["a", "b"]).filter(is_similar)

    batches = (
        pairs.select(batch_id, "a", "b")
        .groupBy("batch")
        .cogroup(batch_vectors.groupBy("batch"))
    )
    return batches.applyInArrow(verify_pairs, "a long, b long")
