"""Check quality metrics against SQL and known values, and the label model against unseen labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, documents, random_text, sample_rows
from tests.support import assert_rows_equal, assert_tables_equal, make_df, run_sql
from tradewind import catalog
from tradewind.llm.filters.quality import (
    QualityRule,
    fit_label_model,
    score_quality,
    filter_by_quality,
    quality_rules_query,
)


def test_basic_metrics_match_reference_sql(spark, sample):
    expected = run_sql(sample.data_dir, catalog.expected_sql("basic_text_measures"))
    scored_df = quality_rules_query(spark, sample.data_dir).select(
        expected.column_names
    )
    assert_tables_equal(scored_df.toArrow(), expected)


def test_basic_metrics_match_known_values(spark):
    ngram = "a b c d e f g h"
    repeated_ngram = f"{ngram} x\n{ngram} y"
    texts = [
        "é#\u00a0x <b>\vé#\u00a0x",
        "a\n \na\n \na\r\na",
        repeated_ngram,
        "z " * 9,
        ngram,
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)))
    assert_rows_equal(
        scored_df.select(scored_df.columns[:6]),
        [
            (0, 3, 11, 4, 0, 0),
            (1, 4, 4, 0, 2, 0),
            (2, 18, 18, 0, 0, 16),
            (3, 9, 9, 0, 0, 9),
            (4, 8, 8, 0, 0, 0),
        ],
    )


def test_predictions_match_unseen_labels(spark, large_sample):
    rows_by_id = collect_by_id(quality_rules_query(spark, large_sample.data_dir))
    labelled = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in sample_rows("labels", "sf0.1")
    ]
    for label in (0, 1):
        predictions = [
            row.kept
            for row, quality in labelled
            if quality == label and not row.base_failed
        ]
        assert np.mean(predictions) == pytest.approx(label, abs=0.01)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55}
    labels = rng.random(20_000) < 0.7
    votes = [
        (labels == (rng.random(len(labels)) < accuracy)).tolist()
        for accuracy in accuracies.values()
    ]
    votes_df = make_df(spark, "a boolean, b boolean, c boolean, d boolean", zip(*votes))
    metrics = F.struct(
        *(F.col(n).cast("int").alias(n) for n in accuracies), F.lit(1).alias("one")
    )
    rules = [
        QualityRule(name, name, "one", (1, 1), (1, 1), min_whole=1)
        for name in accuracies
    ]
    model = fit_label_model(votes_df, metrics, rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_single_rule_violation_drops_no_rows_from_clean_corpus(spark):
    texts = [random_text(seed) for seed in range(200)] + [
        random_text(200).replace(".", "")
    ]
    rows_by_id = collect_by_id(score_quality(documents(spark, enumerate(texts))))
    assert rows_by_id[200].objections == "sentences"
    assert all(row.kept for row in rows_by_id.values())


def test_edge_case_and_empty_tables(odd_docs, no_docs):
    expected_ids = [(None,), (4,), (4,), (5,), (5,), (-(2**63),)]
    scored_df = score_quality(odd_docs)
    filtered_df = filter_by_quality(odd_docs)
    assert scored_df.count() == odd_docs.count()
    assert_rows_equal(scored_df.filter("kept").select("doc_id"), expected_ids)
    assert_rows_equal(filtered_df.select("doc_id"), expected_ids)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert score_quality(no_docs).count() == filter_by_quality(no_docs).count() == 0
