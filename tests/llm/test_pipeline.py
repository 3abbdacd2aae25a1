"""End-to-end pipeline tests on documents with one injected defect each. The password is fake."""

import corpus_pipeline
from tests.llm.corpus import (
    benchmark,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tradewind.llm.tokenization.pieces import decode_documents


def run(spark, data_dir, docs, items):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark(spark, enumerate(items)).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage(spark, tmp_path):
    clean_rows = [(doc_id, random_text(doc_id, 300)) for doc_id in range(100, 120)]
    item = random_text(50, 30)
    dirty_rows = [
        (10, "!! ".join(random_text(100, 300).upper().split())),
        (200, random_text(101, 300)),
        (201, replace_words(random_text(102, 300), [150])),
        (202, f"{random_text(51)} {replace_words(item, [10, 20])} {random_text(52)}"),
        (203, f"{random_text(53)} password=hunter2222"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows + edge_case_rows())
    )
    edge_rows = [
        (None, random_text(1)),
        (4, random_text(2)),
        (5, random_text(3)),
        (5, random_text(4)),
    ]
    assert_rows_equal(
        decode_documents(run(spark, tmp_path, docs, [item])),
        [
            *clean_rows,
            *edge_rows,
            (-(2**63), random_text(5, 250_000)),
            (203, f"{random_text(53)} password=[SECRET]"),
        ],
    )


def test_empty_tables(spark, tmp_path, no_docs):
    assert run(spark, tmp_path, no_docs, []).count() == 0
