"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
default masks are lossless for a 13-word window with 2 substitutions: wherever the substitutions
occur, at least one mask fits in the window without hashing them. Documents and benchmark items are
joined on their seeds, and the words around each hit are then compared exactly.

Full documents are never shuffled. A size-bounded Bloom filter of the benchmark seeds prefilters
them, so each task emits only the regions around candidate hits. A more saturated filter increases
runtime but never causes false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.core.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from tradewind.llm.core.selection import exclude_documents
from tradewind.llm.core.tables import read_table, select_id_and_text, sanitize_text
from tradewind.llm.core.words import tokenize_words, window_hashes
from tradewind.operators.joins import LookupTable, salted_join
from tradewind.storage.scratch import materialize, materialize_job

_SEEDS_SCHEMA = "seeds array<struct<seed long, place long>>"
_OVERLAP_SCHEMA = (
    "doc_id long, item_id long, first_word long, end_word long, substitutions long"
)
_BLOOM_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_BLOOM_SHIFTS = (36, 18, 0)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: `window` consecutive words with at most `substitutions` mismatches.

    Items shorter than the window must match exactly and in full. The first mask must be contiguous
    (all ones). Items shorter than that mask are too short to indicate contamination and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in mask_offsets}
            for mask_offsets in self.places
            for shift in range(self.window - mask_offsets[-1])
        ]
        mismatch_sets = combinations(range(self.window), self.substitutions)
        is_lossless = all(
            any(seed.isdisjoint(mismatches) for seed in placements)
            for mismatches in mismatch_sets
        )
        if "0" in self.masks[0] or not is_lossless:
            raise ValueError("the masks would miss some overlaps")

    @property
    def places(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find every document span that overlaps a benchmark item (`item_id`, `text`).

    Returns `doc_id`, `item_id`, the span's `first_word` and `end_word` in the document (zero-based,
    end exclusive) and its number of `substitutions`. Full texts are compared, ignoring case and
    punctuation. Null or empty texts and documents with a null ID never match. Spans from duplicate
    rows are deduplicated, extra columns are ignored, and an empty input produces an empty result.
    """

    def compute_overlaps() -> DataFrame:
        texts_df = benchmark_df.select(
            F.col("item_id").cast("long"), sanitize_text()
        ).distinct()
        items_df = texts_df.withColumn("item", F.xxhash64("item_id", "text"))
        items_df = materialize(_index_benchmark_items(items_df, config))
        seeds = LookupTable(
            items_df.select("item", F.inline("seeds")).withColumnRenamed("place", "at")
        )
        valid_docs_df = select_id_and_text(docs_df).filter(F.col("doc_id").isNotNull())
        regions_df = _find_candidate_regions(
            valid_docs_df, _build_bloom_filter(seeds), config
        )
        regions_df = materialize(
            regions_df.withColumn("region", F.xxhash64("doc_id", "start", "words"))
        )

        hits_df = seeds.join_to(
            regions_df.select("region", F.inline("seeds")), "seed", "inner", "region"
        )
        shift = (F.col("place") - F.col("at")).alias("shift")
        candidates_df = hits_df.select("region", "item", shift).distinct()
        candidates_df = candidates_df.join(regions_df.drop("seeds"), "region")
        candidates_df = salted_join(
            candidates_df, items_df.drop("seeds"), "item", spread_by="region"
        )
        return _verify_candidates(candidates_df, config).distinct()

    return materialize_job(docs_df.sparkSession, compute_overlaps)


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a `contaminated` flag for every row of `docs_df`, based on `find_overlaps`.

    Also returns the number of overlapping items (`n_items`), and the `item_id` and `overlap_words`
    of the longest overlap, breaking ties by smallest ID. For clean documents these are 0, null and 0.
    """
    span_length = F.col("end_word") - F.col("first_word")
    overlaps_df = find_overlaps(docs_df, benchmark_df, config)
    summary_df = overlaps_df.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct(-span_length, "item_id"))["item_id"].alias("item_id"),
        F.max(span_length).alias("overlap_words"),
    )
    joined_df = LookupTable(summary_df).join_to(
        select_id_and_text(docs_df).select("doc_id"), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("overlap_words").alias("overlap_words"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop every row whose `doc_id` has a benchmark overlap, preserving all columns."""
    return exclude_documents(docs_df, find_overlaps(docs_df, benchmark_df, config))


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document in `data_dir` contains a benchmark passage."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs_df, benchmark_df)


def _compute_seeds(
    hashes: np.ndarray,
    remaining_words: np.ndarray,
    config: OverlapConfig,
    bloom: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's seeds and word positions in position order, filtered by `bloom` if given."""
    seeds, positions = [], []
    for mask_index, mask_offsets in enumerate(config.places):
        seed_hashes = window_hashes(hashes, mask_offsets)
        seed_hashes += mask_index
        indices = (
            np.arange(len(seed_hashes))
            if bloom is None
            else _probe_bloom_filter(seed_hashes, bloom)
        )
        indices = indices[remaining_words[indices] > mask_offsets[-1]]
        seeds.append(seed_hashes[indices])
        positions.append(indices)
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(seeds).view(np.int64)[order], np.concatenate(positions)[order]


def _seed_lists(
    seeds: np.ndarray, positions: np.ndarray, span_starts: np.ndarray
) -> pa.Array:
    """Group seeds into one list per word span, with positions relative to the span's start."""
    offsets = np.append(np.searchsorted(positions, span_starts), len(positions))
    relative_positions = positions - np.repeat(span_starts, np.diff(offsets))
    return list_array(
        pa.StructArray.from_arrays([seeds, relative_positions], ["seed", "place"]),
        offsets,
    )


def _index_benchmark_items(benchmark_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compute the word hashes (`item_words`) and all seeds for each benchmark item."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_words(batch["text"])
            hashes = words.hashes()
            seeds = _seed_lists(
                *_compute_seeds(hashes, words.remaining(), config), words.offsets[:-1]
            )
            columns = [
                batch["item"],
                batch["item_id"],
                binary_array(hashes, words.offsets),
                seeds,
            ]
            yield pa.record_batch(
                columns, names=["item", "item_id", "item_words", "seeds"]
            )

    return benchmark_df.mapInArrow(
        index_partition, f"item long, item_id long, item_words binary, {_SEEDS_SCHEMA}"
    )


def _build_bloom_filter(seeds: LookupTable) -> np.ndarray:
    """Build a Bloom filter of the seeds as a byte array of at most 32 MB.

    Bits are aggregated on the executors, so each 64-bit word is sent to the driver only once.
    """
    num_bits = min(
        1 << (_BLOOM_BITS_PER_SEED * seeds.size + 63).bit_length(), _MAX_FILTER_BITS
    )
    probes = (
        F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _BLOOM_SHIFTS
    )
    bitmap_words = (
        seeds.rows.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, "<i8")
    bloom[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that may be in the filter. Rejected seeds skip later probes."""
    indices = None
    for shift in _BLOOM_SHIFTS:
        bits = (seeds >> shift & 8 * len(bloom) - 1).view(np.int64)
        hits = np.flatnonzero(
            (bloom[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1).view(bool)
        )
        seeds = seeds[hits]
        indices = hits if indices is None else indices[hits]
    return indices


def _find_candidate_regions(
    texts_df: DataFrame, bloom: np.ndarray, config: OverlapConfig
) -> DataFrame:
    """Extract the document regions within one window of a Bloom filter hit, with the hit seeds."""
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(bloom)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_words(batch["text"])
            hashes = words.hashes()
            seeds, positions = _compute_seeds(
                hashes, words.remaining(), config, bloom_broadcast.value
            )
            doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
            hit_starts = np.maximum(
                positions - config.window, words.offsets[doc_indices]
            )
            hit_ends = np.minimum(
                positions + config.window, words.offsets[doc_indices + 1]
            )
            first_hits = np.flatnonzero(hit_starts >= np.append(0, hit_ends)[:-1])
            starts = hit_starts[first_hits]
            lengths = np.maximum.reduceat(hit_ends, first_hits) - hit_starts[first_hits]
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices[first_hits]),
                "start": starts - words.offsets[doc_indices[first_hits]],
                "words": binary_array(
                    hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
                "seeds": _seed_lists(seeds, positions, starts),
            }
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        scan_partition, f"doc_id long, start long, words binary, {_SEEDS_SCHEMA}"
    )


def _verify_candidates(candidates_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compare each candidate region with its benchmark item, aligned at word offset `shift`."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = [field.split()[0] for field in _OVERLAP_SCHEMA.split(",")]
        for batch in split_batches(batches, "words"):
            overlaps = [
                (
                    row["doc_id"],
                    row["item_id"],
                    row["start"] + start,
                    row["start"] + end,
                    substitutions,
                )
                for row in batch.to_pylist()
                for start, end, substitutions in _find_matching_spans(row, config)
            ]
            if overlaps:
                columns = [pa.array(column, pa.int64()) for column in zip(*overlaps)]
                yield pa.record_batch(columns, names=column_names)

    return candidates_df.mapInArrow(verify_partition, _OVERLAP_SCHEMA)


def _find_matching_spans(
    row: dict, config: OverlapConfig
) -> Iterator[tuple[int, int, int]]:
    """Merge matching windows into spans and yield `(start, end, substitutions)` for each.

    Each span is trimmed to its first and last matching word.
    """
    region, item = (
        np.frombuffer(row[name], np.uint64) for name in ("words", "item_words")
    )
    low = max(row["shift"], 0)
    high = min(row["shift"] + len(item), len(region))
    window = min(config.window, len(item))
    if high - low < window:
        return
    is_match = region[low:high] == item[low - row["shift"] : high - row["shift"]]
    min_matches = window - config.substitutions if window == config.window else window
    kernel = np.ones(window, int)
    in_span = (
        np.convolve(np.convolve(is_match, kernel, "valid") >= min_matches, kernel) > 0
    )
    for start, end in np.flatnonzero(
        np.diff(in_span, prepend=False, append=False)
    ).reshape(-1, 2):
        match_indices = low + start + np.flatnonzero(is_match[start:end])
        yield match_indices[0], match_indices[-1] + 1, match_indices[
            -1
        ] + 1 - match_indices[0] - len(match_indices)
