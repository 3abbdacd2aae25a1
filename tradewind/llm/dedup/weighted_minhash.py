"""TF-IDF shingle vectors, weighted MinHash signatures and weighted Jaccard similarity."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradewind.llm.core.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    row_indices,
    run_starts,
    split_batches,
)
from tradewind.llm.core.counting import Corpus, join_counts
from tradewind.llm.core.words import GOLDEN_GAMMA, mix64, tokenize_words, window_hashes

_VECTOR_SCHEMA = "doc_id long, weight double, reach double, shingles binary, weights binary, fingerprint binary"
_BAND_SCHEMA = "doc_id long, weight double, reach double, buckets array<long>"
_MEMBER_SCHEMA = "doc_id long, weight double, reach double, bucket long"
# Floating-point tolerance, so that pairs exactly at the threshold are included.
TOLERANCE = 1e-6
_SHINGLES_PER_STEP = 256


def tfidf_vectors(
    corpus: Corpus, shingle_size: int, smoothing: float, threshold: float
) -> DataFrame:
    """Build TF-IDF shingle vectors for documents that could meet the similarity `threshold`.

    A shingle found in a fraction s of all documents has weight 1 + ln((1 + smoothing) / (s +
    smoothing)) per occurrence. Shingles unique to a document cannot match, so they are collapsed
    into a single entry, which preserves all weighted Jaccard similarities.

    Unique shingles also bound the similarity. Given total `weight` W, of which S is on shared
    shingles, a match can weigh at most `reach` = S (1 + 1 / threshold) - W, and no match is
    possible if S < threshold W. The sorted `shingles` and their `weights` are packed arrays.
    Identical vectors have the same `fingerprint`.
    """
    num_docs = corpus.documents

    def extract_shingles(texts: pa.ChunkedArray) -> _Shingles:
        return _Shingles.of(texts, shingle_size)

    def build_vectors(
        block: pa.Table, shingles: _Shingles, doc_freqs: np.ndarray
    ) -> pa.Table:
        idf = 1 + np.log((1 + smoothing) / (doc_freqs / num_docs + smoothing))
        weights = (shingles.repeats * idf).astype(np.float32)
        doc_ids = block["doc_id"].to_numpy()
        return _build_vector_table(
            doc_ids, shingles, weights, doc_freqs > 1, threshold - TOLERANCE
        )

    return join_counts(corpus, extract_shingles, build_vectors, _VECTOR_SCHEMA)


def band_buckets(vectors: DataFrame, bands: int, band_size: int) -> DataFrame:
    """Compute each vector's LSH `buckets`, hashing `band_size` weighted samples per band."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles"):
            shingles, offsets = flat_bytes(batch["shingles"])
            weights = flat_bytes(batch["weights"])[0].view(np.float32)
            samples = weighted_samples(
                shingles.view(np.uint64),
                weights,
                np.diff(offsets) // 8,
                bands * band_size,
            )
            buckets = samples.reshape(-1, band_size).sum(axis=1).view(np.int64)
            column = pa.FixedSizeListArray.from_arrays(buckets, bands).cast(
                pa.list_(pa.int64())
            )
            yield batch.select(["doc_id", "weight", "reach"]).append_column(
                "buckets", column
            )

    return vectors.drop("fingerprint").mapInArrow(assign_buckets, _BAND_SCHEMA)


def split_by_rare_shingles(vectors: DataFrame, threshold: float) -> DataFrame:
    """Split large buckets using prefix filtering, without losing any similar pair.

    `crowds` lists the `bucket` and `size` of each large bucket a vector belongs to. Shingles are
    ordered by ascending frequency among these vectors, so the overlap of two vectors is bounded by
    the suffix weight from their first shared shingle (Xiao et al. 2008). If that shingle's
    frequency is under a quarter of the bucket size, the pair goes to a small bucket keyed by the
    shingle. Otherwise it stays in the original bucket, with `reach` recomputed from frequent
    shingles only, which prunes most candidates.
    """
    threshold -= TOLERANCE

    def unpack_shingles(packed: pa.ChunkedArray) -> SimpleNamespace:
        data, offsets = flat_bytes(packed)
        return SimpleNamespace(keys=data.view(np.uint64), offsets=offsets // 8)

    def rebucket_block(
        block: pa.Table, shingles: SimpleNamespace, doc_freqs: np.ndarray
    ) -> pa.Table:
        freqs_per_row = np.split(doc_freqs, shingles.offsets[1:-1])
        return pa.concat_tables(
            map(rebucket_row, block.to_pylist(), freqs_per_row)
        ).combine_chunks()

    def rebucket_row(row: dict, doc_freqs: np.ndarray) -> pa.Table:
        order = np.argsort(doc_freqs, kind="stable")
        prefix_weights = np.cumsum(
            np.frombuffer(row["weights"], np.float32)[order], dtype=float
        )
        suffix_weights = row["weight"] - np.append(0, prefix_weights)
        frequent_starts = doc_freqs[order].searchsorted(
            [bucket["size"] / 4 for bucket in row["crowds"]]
        )
        rare_indices = np.arange(
            np.count_nonzero(doc_freqs == 1), frequent_starts.max()
        )
        rare_keys = np.frombuffer(row["text"], np.int64)[order[rare_indices]]
        buckets = np.append(rare_keys, [bucket["bucket"] for bucket in row["crowds"]])
        max_overlap = suffix_weights[np.append(rare_indices, frequent_starts)]
        can_match = max_overlap >= threshold * row["weight"]
        columns = {
            "doc_id": np.full(can_match.sum(), row["doc_id"]),
            "weight": np.full(can_match.sum(), row["weight"]),
            "reach": _max_match_weight(
                max_overlap[can_match], row["weight"], threshold
            ),
            "bucket": buckets[can_match],
        }
        return pa.table(columns)

    corpus = Corpus.of(vectors.withColumnRenamed("shingles", "text"))
    return join_counts(corpus, unpack_shingles, rebucket_block, _MEMBER_SCHEMA)


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, lengths: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw hashed samples per vector using improved consistent weighted sampling (Ioffe 2010).

    Two vectors produce the same sample with probability equal to their weighted Jaccard similarity.
    Shingles are processed in fixed-size chunks, so sampling memory is independent of vector length.
    """
    rows = row_indices(lengths)
    min_scores = np.full((len(lengths), num_samples), np.inf, np.float32)
    samples = np.zeros((len(lengths), num_samples), np.uint64)
    columns = np.arange(num_samples)
    for start in range(0, len(keys), _SHINGLES_PER_STEP):
        chunk = slice(start, start + _SHINGLES_PER_STEP)
        scores, levels = _draw_samples(keys[chunk], weights[chunk], num_samples)
        bounds = np.append(run_starts(rows[chunk]), len(scores))
        for row_start, row_end in zip(bounds, bounds[1:]):
            row = rows[start + row_start]
            best = row_start + scores[row_start:row_end].argmin(axis=0)
            is_new_min = scores[best, columns] < min_scores[row]
            level = levels[best, columns].astype(np.int64) * num_samples + columns
            min_scores[row, is_new_min] = scores[best, columns][is_new_min]
            samples[row, is_new_min] = (
                keys[start + best] + level.view(np.uint64) * GOLDEN_GAMMA
            )[is_new_min]
    return mix64(samples)


def weighted_jaccard(left: tuple[bytes, bytes], right: tuple[bytes, bytes]) -> float:
    """Return sum(min weights) / sum(max weights) for two packed (shingles, weights) vectors."""
    (left_keys, left_weights), (right_keys, right_weights) = (
        (np.frombuffer(keys, np.uint64), np.frombuffer(weights, np.float32))
        for keys, weights in (left, right)
    )
    indices = np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
    min_weights = np.minimum(left_weights, right_weights[indices])[
        right_keys[indices] == left_keys
    ]
    overlap = min_weights.sum(dtype=float)
    return overlap / (
        left_weights.sum(dtype=float) + right_weights.sum(dtype=float) - overlap
    )


def _draw_samples(
    keys: np.ndarray, weights: np.ndarray, num_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return Ioffe's ln a and t per shingle and sample. The shingle hash seeds r, c and beta."""
    streams = (np.arange(3 * num_samples, dtype=np.uint64) * GOLDEN_GAMMA).reshape(
        3, 1, num_samples
    )
    random_bits = mix64(keys[:, None] + streams).view(np.uint32)
    uniform = ((random_bits >> 9).astype(np.float32) + np.float32(0.5)) * np.float32(
        2**-23
    )
    rate, scale = -np.log(uniform[:2, :, :num_samples] * uniform[:2, :, num_samples:])
    shift = uniform[2, :, :num_samples]
    level = np.floor(np.log(weights)[:, None] / rate + shift)
    return np.log(scale) - rate * (level - shift + 1), level


@dataclass(frozen=True)
class _Shingles:
    """Distinct shingle hashes for each text in a block, with row indices and occurrence counts."""

    keys: np.ndarray
    rows: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, shingle_size: int) -> "_Shingles":
        """Shingle each text. A short text gets one hash of its words, or its bytes if it has none."""
        words = tokenize_words(texts)
        hashes = words.hashes()
        shingle_hashes = mix64(window_hashes(hashes, range(shingle_size)))
        keys_per_text = []
        for row, (start, end) in enumerate(zip(words.offsets, words.offsets[1:])):
            if end - start >= shingle_size:
                keys_per_text.append(
                    np.sort(shingle_hashes[start : end - shingle_size + 1])
                )
            else:
                hash_input = hashes[start:end].tobytes() or texts[row].as_py().encode()
                keys_per_text.append(np.frombuffer(_digest(hash_input, 8), np.uint64))
        keys = np.concatenate(keys_per_text)
        rows = row_indices(np.maximum(words.counts - shingle_size + 1, 1))
        first_indices = run_starts(keys, rows)
        return cls(
            keys[first_indices],
            rows[first_indices],
            np.diff(first_indices, append=len(keys)),
        )


def _build_vector_table(
    doc_ids: np.ndarray,
    shingles: _Shingles,
    weights: np.ndarray,
    is_shared: np.ndarray,
    threshold: float,
) -> pa.Table:
    rows, num_docs = shingles.rows, len(doc_ids)
    total_weight = np.bincount(rows, weights, num_docs)
    shared_weight = np.bincount(rows, weights * is_shared, num_docs)
    can_match = shared_weight >= threshold * total_weight

    unshared_indices = np.flatnonzero(~is_shared)
    placeholder_indices = unshared_indices[run_starts(rows[unshared_indices])]
    weights[placeholder_indices] = (total_weight - shared_weight)[
        rows[placeholder_indices]
    ]
    keep_mask = is_shared.copy()
    keep_mask[placeholder_indices] = True
    keep_mask &= can_match[rows]

    offsets = lengths_to_offsets(
        np.bincount(rows[keep_mask], minlength=num_docs)[can_match]
    )
    packed = binary_array(shingles.keys[keep_mask], offsets), binary_array(
        weights[keep_mask], offsets
    )
    fingerprints = [
        _digest(keys.as_py() + values.as_py(), 16) for keys, values in zip(*packed)
    ]
    columns = {
        "doc_id": doc_ids[can_match],
        "weight": total_weight[can_match],
        "reach": _max_match_weight(shared_weight, total_weight, threshold)[can_match],
        "shingles": packed[0],
        "weights": packed[1],
        "fingerprint": pa.array(fingerprints, pa.binary()),
    }
    return pa.table(columns)


def _max_match_weight(
    overlap: np.ndarray, weight: np.ndarray | float, threshold: float
) -> np.ndarray:
    return overlap * (1 + 1 / threshold) - weight


def _digest(data: bytes, size: int) -> bytes:
    return hashlib.blake2b(data, digest_size=size).digest()
