"""Test Stupid Backoff scores against hand-computed values and a reference SQL query."""

from math import log10

import pytest

from tests.llm.corpus import collect_by_id, documents
from tests.support import assert_tables_equal, run_sql
from tradewind import catalog
from tradewind.llm.scoring.backoff import backoff_scores_query, score_documents


@pytest.mark.parametrize("large", [False, True])
def test_query_matches_reference_sql(spark, sample, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    expected = run_sql(sample.data_dir, catalog.expected_sql("backoff_scores"))
    assert_tables_equal(
        backoff_scores_query(spark, sample.data_dir).toArrow(), expected
    )


def test_scores_with_training_corpus_match_hand_computed_values(spark):
    training_df = documents(
        spark, [(1, "a b c"), (2, "A, b d."), (3, "c d"), (4, None)]
    )
    row = score_documents(documents(spark, [(9, "a b c d a z")]), training_df).first()
    word_scores = [3 / 9, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.16 * 3 / 9, 0.16 * 1 / 9]
    assert row[:4] == (9, 6, 1, 3)
    assert row.log10_score == pytest.approx(sum(map(log10, word_scores)))
    assert row.perplexity == pytest.approx(10 ** (-row.log10_score / 6))


def test_scoring_uses_leave_one_out_counts(spark):
    scores = collect_by_id(
        score_documents(documents(spark, [(1, "x x x"), (2, "y")]), order=2)
    )
    assert scores[1].n_unknown == 3
    assert scores[1].log10_score == pytest.approx(log10(0.5 * 0.2 * 0.2))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    rows = score_documents(odd_docs).collect()
    scores = {row.doc_id: row for row in rows}
    assert len(rows) == odd_docs.count()
    assert scores[1][1:] == scores[2][1:] == scores[3][1:] == (0, 0, 0, 0.0, None)
    assert (scores[4].n_backed_off, scores[-(2**63)].n_words) == (0, 250_000)
    assert score_documents(no_docs).count() == 0
    assert score_documents(documents(spark, [(1, None)]), no_docs).first().n_words == 0
