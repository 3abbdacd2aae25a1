"""Join each document's n-grams to their corpus-wide counts.

In SQL this is `grams JOIN (SELECT gram, count(*) FROM grams GROUP BY gram) USING (gram)`. With one
row per n-gram, that shuffles ten times the corpus size and sends every occurrence of a hot key such
as "of the" to a single task. This module performs the same join on packed rows instead:

1. Documents are hashed into blocks of a few megabytes. Each block extracts and pre-aggregates its
   n-grams, so it emits each key only once, regardless of frequency.
2. The partial counts are partitioned by hash. Each partition aggregates them into its shard of the
   count table, joins the totals back, and responds to each block with only the counts, in request
   order.
3. Each block is cogrouped with its responses to compute the per-document output.

No group receives rows from more than `MAX_SENDERS` others. With more blocks than that, the partial
counts go through a tree aggregation: each intermediate node merges one key range for one group of
blocks, requests the totals from the next level and relays the responses back. This keeps rows
packed and stops a hot key's partition from receiving a row from every block. The counts do not
depend on the tree depth; one intermediate level handles about 250 TB.

The number of blocks and partitions scales with the corpus, but their size does not. Key width also
scales, up to 64 bits, so that at most about one n-gram in a million has a key collision.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tradewind.llm.core.arrays import pack_varints, run_starts, unpack_varints

BLOCK_BYTES = 4 << 20
MAX_SENDERS = 8192
_PARTIAL_COUNTS_SCHEMA = "part long, asker long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "asker long, part long, counts binary"


class ExplodedNgrams(Protocol):
    """Hashed n-grams extracted from a block of texts."""

    keys: np.ndarray


Grams = TypeVar("Grams", bound=ExplodedNgrams)


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of `doc_id` and `text` (string or packed), with its row count and byte size."""

    texts: DataFrame
    documents: int
    size: int

    @classmethod
    def of(cls, texts_df: DataFrame) -> "Corpus":
        """Build a corpus, computing its row count and size in a single scan."""
        num_docs, text_bytes = texts_df.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        return cls(texts_df, num_docs, (text_bytes or 0) + 64 * num_docs)

    @property
    def block_count(self) -> int:
        """The number of blocks needed for a target block size of `BLOCK_BYTES`."""
        return self.size // BLOCK_BYTES + 1

    def blocks(self) -> GroupedData:
        """Group documents into blocks by row hash, so task retries are deterministic."""
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.block_count))
        return self.texts.withColumn("block", block_id).groupBy("block")


def join_counts(
    corpus: Corpus,
    extract_ngrams: Callable[[pa.ChunkedArray], Grams],
    finalize: Callable[[pa.Table, Grams, np.ndarray], pa.Table],
    schema: str,
    reference: Corpus | None = None,
) -> DataFrame:
    """Apply `finalize(block, ngrams, counts)` to each block and return rows matching `schema`.

    `extract_ngrams` converts a block's texts to `ngrams`, whose `keys` must be well-mixed 64-bit
    hashes. `counts` holds each key's frequency in `reference`, which defaults to `corpus`.
    """
    space = _KeySpace.of(
        corpus.block_count + (reference.block_count if reference else 0)
    )
    blocks = corpus.blocks()

    def pre_aggregate(
        grouped: GroupedData, asks: bool, adds_counts: bool, id_offset: int = 0
    ) -> DataFrame:
        def count_block_ngrams(block: pa.Table) -> pa.Table:
            keys = space.narrow(extract_ngrams(block["text"]).keys)
            keys, counts = np.unique(keys, return_counts=True)
            sender_id = id_offset + block["block"][0].as_py()
            return space.partition(
                keys, counts * adds_counts, sender_id, level=1, asks=asks
            )

        return grouped.applyInArrow(count_block_ngrams, _PARTIAL_COUNTS_SCHEMA)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = extract_ngrams(block["text"])
        inverse_indices = np.unique(space.narrow(ngrams.keys), return_inverse=True)[1]
        return finalize(
            block, ngrams, _decode_response_counts(responses)[inverse_indices]
        )

    partial_counts_df = pre_aggregate(blocks, asks=True, adds_counts=reference is None)
    if reference:
        reference_df = pre_aggregate(
            reference.blocks(),
            asks=False,
            adds_counts=True,
            id_offset=corpus.block_count,
        )
        partial_counts_df = partial_counts_df.unionByName(reference_df)
    responses_df = _answers(partial_counts_df, space)
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        finalize_block, schema
    )


@dataclass(frozen=True)
class _KeySpace:
    """A key space sized to the corpus, range-partitioned `fan` ways at each aggregation level."""

    fan: int
    levels: int

    @classmethod
    def of(cls, num_blocks: int) -> "_KeySpace":
        """Build a key space with the fewest levels that give about one partition per block."""
        levels = 1
        while MAX_SENDERS**levels < num_blocks:
            levels += 1
        return cls(min(math.ceil(num_blocks ** (1 / levels)), MAX_SENDERS), levels)

    @property
    def bits(self) -> int:
        return min(max(40 + (self.fan**self.levels).bit_length(), 48), 64)

    def narrow(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> 64 - self.bits

    def partition(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        sender_id: int,
        level: int,
        asks: bool = True,
    ) -> pa.Table:
        """Delta-encode sorted keys and pack them with counts, one row per key range at `level`.

        Empty ranges are omitted. `part` identifies a key range for one group of senders. At the
        final level, all senders belong to a single group.
        """
        min_range_width = ((1 << self.bits) - 1) // self.fan**self.levels + 1
        range_ids = keys // (min_range_width * self.fan ** (self.levels - level))
        starts = run_starts(range_ids)
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        offsets = np.append(starts, len(keys))
        columns = {
            "part": range_ids[starts].view(np.int64)
            + (sender_id - sender_id % self.fan**level),
            "asker": pa.repeat(
                pa.scalar(sender_id if asks else None, pa.int64()), len(starts)
            ),
            "gaps": pack_varints(deltas, offsets),
            "counts": pack_varints(counts, offsets),
        }
        return pa.table(columns)


@dataclass(frozen=True)
class _Merged:
    """One partition's partial counts, with their distinct `keys` and inverse indices (`place`)."""

    sums: pa.Table
    keys: np.ndarray
    place: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sums: pa.Table) -> "_Merged":
        deltas, offsets = unpack_varints(sums["gaps"])
        keys = np.cumsum(deltas)
        keys -= np.repeat((keys - deltas)[offsets[:-1]], np.diff(offsets))
        return cls(sums, *np.unique(keys, return_inverse=True), offsets)

    def totals(self) -> np.ndarray:
        return np.bincount(
            self.place, unpack_varints(self.sums["counts"])[0].view(np.int64)
        )

    def answer(self, counts: np.ndarray) -> pa.Table:
        """Build a response for each requester with the `counts` of its requested keys."""
        responses = self.sums.select(["asker", "part"])
        responses = responses.append_column(
            "counts", pack_varints(counts[self.place], self.offsets)
        )
        return responses.filter(pc.is_valid(responses["asker"]))


def _answers(sums: DataFrame, space: _KeySpace, level: int = 1) -> DataFrame:
    """Return the corpus-wide counts for each row of `sums` with a non-null `asker`."""

    def aggregate_totals(partial_counts: pa.Table) -> pa.Table:
        merged = _Merged.of(partial_counts)
        return merged.answer(merged.totals())

    def forward_counts(partial_counts: pa.Table) -> pa.Table:
        merged = _Merged.of(partial_counts)
        return space.partition(
            merged.keys, merged.totals(), partial_counts["part"][0].as_py(), level + 1
        )

    def relay_responses(partial_counts: pa.Table, responses: pa.Table) -> pa.Table:
        return _Merged.of(partial_counts).answer(_decode_response_counts(responses))

    grouped = sums.groupBy("part")
    if level == space.levels:
        return grouped.applyInArrow(aggregate_totals, _RESPONSE_SCHEMA)
    responses_df = _answers(
        grouped.applyInArrow(forward_counts, _PARTIAL_COUNTS_SCHEMA), space, level + 1
    )
    return grouped.cogroup(responses_df.groupBy("asker")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _decode_response_counts(responses: pa.Table) -> np.ndarray:
    """Decode one requester's responses into counts aligned with its sorted keys."""
    return unpack_varints(responses.sort_by("part")["counts"])[0].view(np.int64)
