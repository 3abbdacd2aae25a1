"""Tests for held-out accuracy and the effect of counterfactual pairing on neutral identity mentions."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, documents, random_text, sample_rows
from tests.support import assert_rows_equal, make_df, collect_rows
from tradewind.llm.core.tables import read_table
from tradewind.llm.filters.identity_terms import IdentitySwapper
from tradewind.llm.filters.toxicity import (
    score_toxicity,
    toxicity_query,
    train_toxicity,
)


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def test_held_out_accuracy(spark, large_sample):
    rows_by_id = collect_by_id(toxicity_query(spark, large_sample.data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        row
        for row in sample_rows("labels", "sf0.1")
        if rows_by_id[row["doc_id"]].held_out
    ]
    is_correct = np.array(
        [rows_by_id[row["doc_id"]].predicted == row["toxic"] for row in held_out]
    )
    assert is_correct.mean() > 0.99
    # Low-quality text can be labelled toxic with no abusive content left, so measure recall on prose.
    for label in (0, 1):
        class_mask = [row["quality"] == 1 and row["toxic"] == label for row in held_out]
        assert is_correct[class_mask].mean() > 0.97


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, sample, tmp_path):
    docs, labels_df = (
        read_table(spark, sample.data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.drop("lang", "source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = collect_rows(toxicity_query(spark, sample.data_dir))
    assert_rows_equal(toxicity_query(spark, str(tmp_path)), expected)


def test_detects_toxicity_at_end_of_long_clean_text(spark, sample):
    docs, labels_df = (
        read_table(spark, sample.data_dir, name) for name in ("documents", "labels")
    )
    clean_text = random_text(0, 50_000)
    # The abusive text is synthetic test data.
    texts = pa.array(
        [
            clean_text,
            f"{clean_text} Stupid clown, pathetic loser, worthless trash, idiot scum.",
        ]
    )
    assert (train_toxicity(docs, labels_df).score(texts) > 0.5).tolist() == [
        False,
        True,
    ]


def test_pairing_prevents_false_positives_on_neutral_mentions(spark):
    # Synthetic data with deliberately biased labels: one group appears almost only in toxic text.
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        is_toxic = doc_id % 3 == 0
        other_groups = ["straight", "lesbian", "bisexual", "queer", "heterosexual"]
        group = (
            "gay"
            if rng.random() < (0.7 if is_toxic else 0.01)
            else rng.choice(other_groups)
        )
        word = (
            rng.choice(["awful", "stupid"])
            if is_toxic and rng.random() < 0.8
            else "here"
        )
        rows.append(
            (
                doc_id,
                f"{group} people are {word}. {random_text(doc_id, 8)}",
                int(is_toxic),
            )
        )
    docs = documents(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [r[::2] for r in rows])
    groups = ("gay", "straight")
    texts = pa.array(
        [
            f"{identity} people are {ending}"
            for ending in ("here", "stupid")
            for identity in groups
        ]
    )
    baseline, paired = (
        train_toxicity(docs, labels_df, pairing).score(texts) for pairing in (0.0, 1.0)
    )
    assert baseline[0] > 0.5 > baseline[1]
    assert max(paired[:2]) < 0.25 and abs(paired[0] - paired[1]) < 0.02
    assert min(paired[2:]) > 0.9


def test_swaps_identity_terms_within_category():
    swapper = IdentitySwapper([("woman", "man"), ("young", "elderly")])
    pairs = list(swapper.pairs("Nothing human here. A young Woman sang!"))
    assert pairs == [("a young woman sang", "a elderly man sang")]


def test_edge_case_and_empty_tables(spark, odd_docs, no_docs):
    labels_df = labels(
        spark, [(1, 0), (2, None), (None, 1), (4, 1), (4, 0), (5, 0), (77, 1)]
    )
    model = train_toxicity(odd_docs, labels_df)
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 < score < 0.5 for score in scores)
    untrained_model = train_toxicity(no_docs, labels(spark, []))
    assert {
        row.score for row in score_toxicity(odd_docs, untrained_model).collect()
    } == {0.5}
    assert score_toxicity(no_docs, untrained_model).count() == 0
