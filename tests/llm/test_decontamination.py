"""Test spaced-seed overlap detection against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    benchmark,
    collect_by_id,
    documents,
    replace_words,
    random_text,
    sample_rows,
)
from tests.support import assert_rows_equal
from tradewind.llm.dedup import decontamination
from tradewind.llm.dedup.decontamination import (
    OverlapConfig,
    decontamination_query,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)


def overlaps(text, item):
    def get_windows(words):
        return [words[start : start + 13] for start in range(len(words) - 12)]

    doc_windows = get_windows(text.split())
    item_windows = get_windows(item.split())
    return any(
        sum(a != b for a, b in zip(x, y)) <= 2
        for x in doc_windows
        for y in item_windows
    )


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = random_text(0, 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{random_text(1, doc_id % 20)} {replace_words(item, positions)} the end"
        for doc_id, positions in enumerate(edits)
    ]
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(7, item)])
    )
    expected = [(doc_id, len(positions) <= 2) for doc_id, positions in enumerate(edits)]
    assert_rows_equal(flagged_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize("large", [False, True])
def test_overlap_pairs_match_brute_force(spark, large, request, monkeypatch):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("abc", k=30)) for _ in range(n)] for n in (80, 15)
    )
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    expected = [
        (d, i)
        for d, a in enumerate(texts)
        for i, b in enumerate(items)
        if overlaps(a, b)
    ]
    assert len(expected) > 20
    assert_rows_equal(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_overlap_spans_match_hand_computed_values(spark):
    item = random_text(0, 40)
    short_item = random_text(1, 8)
    texts = [
        f"x y {replace_words(item, [0, 9, 18]).upper()} z",
        short_item,
        replace_words(short_item, [7]),
        "tiny item",
    ]
    items_df = benchmark(
        spark, [(1, item), (1, item), (2, short_item), (3, "tiny item"), (4, None)]
    )
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), items_df)
    assert_rows_equal(overlaps_df, [(0, 1, 3, 42, 2), (1, 2, 0, 8, 0)])


def test_config_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError):
        OverlapConfig(substitutions=3)


def test_query_flags_documents_containing_benchmark_items(spark, sample):
    rows_by_id = collect_by_id(decontamination_query(spark, sample.data_dir))
    items = [" ".join(row["text"].split()) for row in sample_rows("benchmark")]
    texts = {
        doc["doc_id"]: " ".join(doc["text"].split()) for doc in sample_rows("documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= len(verbatim_ids) + 3
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    suffix = " ".join(random_text(5, 250_000).split()[-20:])
    items_df = benchmark(
        spark,
        [
            (None, random_text(2)),
            (9, suffix),
            (8, suffix),
            (1, random_text(1)),
            (2, ""),
        ],
    )
    flagged_df = flag_contamination(odd_docs, items_df)
    assert flagged_df.count() == odd_docs.count()
    assert_rows_equal(
        flagged_df.filter("contaminated"),
        [(4, True, 1, None, 120)] * 2 + [(-(2**63), True, 2, 8, 20)],
    )
    clean_df = drop_contaminated(odd_docs, benchmark(spark, []))
    assert clean_df.dtypes == odd_docs.dtypes and clean_df.count() == odd_docs.count()
    assert drop_contaminated(no_docs, items_df).count() == 0
