"""A trigram inverted index over documents, with Boolean search.

Each posting has a `trigram`, a `block` and `bits`, a bitmap of the 64 doc ids in that block. Even
the most frequent trigram needs one row per 64 documents, and lists intersect per block with `&`.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.core.arrays import flat_bytes, run_starts, split_batches
from tradewind.llm.core.tables import select_id_and_text
from tradewind.llm.secrets.trigram_query import Query


def build_index(
    docs: DataFrame, trigram_filter: Collection[bytes] | None = None
) -> DataFrame:
    """Build postings from the full text of every document with a non-null `doc_id`.

    Persist the full index to search a corpus for new patterns later. For a one-off search, pass
    the query's trigrams as `trigram_filter` to index only those.
    """
    included_codes = (
        None
        if trigram_filter is None
        else [int.from_bytes(trigram) for trigram in trigram_filter]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_included = np.zeros(1 << 24, bool)
        is_included[slice(None) if included_codes is None else included_codes] = True
        return (_build_postings(batch, is_included) for batch in split_batches(batches))

    docs_with_id = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    return docs_with_id.mapInArrow(
        index_partition, "trigram int, block long, bits long"
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `doc_id` matching any query, with one flag per query in the `satisfied` array."""
    codes = sorted(
        {int.from_bytes(trigram) for query in queries for trigram in query.trigrams()}
    )
    blocks = (
        index.filter(F.col("trigram").isin(codes))
        .groupBy("block", "trigram")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            F.array(*map(_term_bitmap, queries)).cast("array<long>").alias("bitmaps"),
        )
        .filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))
    )
    bit = F.col("bit")
    documents = blocks.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).select(
        (F.shiftleft("block", 6) + bit).alias("doc_id"),
        F.transform("bitmaps", lambda bitmap: F.getbit(bitmap, bit) == 1).alias(
            "satisfied"
        ),
    )
    return documents.filter(F.array_contains("satisfied", True))


def _term_bitmap(term: Query | bytes) -> Column:
    if isinstance(term, bytes):
        return F.zeroifnull(F.try_element_at("postings", F.lit(int.from_bytes(term))))
    bitmaps = map(_term_bitmap, term.terms)
    if term.all:
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def _build_postings(batch: pa.RecordBatch, is_included: np.ndarray) -> pa.RecordBatch:
    data, offsets = flat_bytes(pc.ascii_lower(batch["text"]))
    data = data.astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = np.flatnonzero(is_included[codes])
    rows = np.searchsorted(offsets, positions, "right") - 1
    within_doc = positions + 3 <= offsets[rows + 1]

    unique_ids, id_ranks = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    pairs = np.sort(
        codes[positions[within_doc]].astype(np.int64) << 32 | id_ranks[rows[within_doc]]
    )
    pairs = pairs[run_starts(pairs)]
    trigrams = (pairs >> 32).astype(np.int32)
    doc_ids = unique_ids[pairs & 0xFFFFFFFF]
    starts = run_starts(trigrams, doc_ids >> 6)
    bits = np.bitwise_or.reduceat(1 << (doc_ids & 63), starts)
    columns = {"trigram": trigrams[starts], "block": doc_ids[starts] >> 6, "bits": bits}
    return pa.record_batch(columns)
