"""Check the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tradewind.llm.secrets.scan import (
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    secret_scan_query,
)
from tradewind.llm.secrets.trigram_index import build_index, search
from tradewind.llm.secrets.trigram_query import MATCH_ALL, Query, build_trigram_query

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "\u212aey",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é🙂",
    ),
    *(
        "AKIA",
        "EXAMPLE12345",
        HEX,
        "short",
        "ghp_" + "x" * 36,
        "xoxb-",
        "db://user:",
        "pw@",
    ),
]
ATOMS = st.sampled_from(
    ["a", "b", "ab", "abc", "B", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.tuples(inner, inner).map("(?:{0[0]}|{0[1]})".format)
    | st.tuples(inner, st.sampled_from("? * + {2} {1,2} {4}".split())).map(
        "({0[0]}){0[1]}".format
    ),
    max_leaves=6,
)


def satisfies(term, data):
    if not isinstance(term, Query):
        return term in data
    return (all if term.all else any)(
        satisfies(subterm, data) for subterm in term.terms
    )


def brute_force_scan(text):
    spans = [span for rule in RULES for span in rule.spans(text or "")]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=300)
@given(PATTERNS, st.sampled_from(["", "(?i)"]), st.randoms(use_true_random=True))
def test_trigram_query_has_no_false_negatives(pattern, flags, rng):
    query = build_trigram_query(flags + pattern)
    for _ in range(60):
        text = "".join(rng.choices(["a", "b", "ab", "abc", "B", "é", " "], k=7))
        if match := re.search(flags + pattern, text, re.ASCII):
            assert satisfies(query, match[0].encode().lower())


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(
        True, frozenset({b"aki", b"kia"})
    )


def test_search_intersects_and_unions_posting_lists(spark):
    texts = {
        -70: "a SECRET",
        0: "secr",
        1: "ret tok",
        63: "token",
        64: "tokens secrets",
        65: None,
    }
    index = build_index(documents(spark, texts.items()))
    candidates_df = search(
        index,
        [build_trigram_query("secret|token"), build_trigram_query("token.*secret")],
    )
    assert_rows_equal(
        candidates_df, [(-70, [True, False]), (63, [True, False]), (64, [True, True])]
    )


@pytest.mark.parametrize("stored", [False, True])
def test_indexed_scan_matches_full_scan(spark, stored, request):
    rng = random.Random(1)
    texts = {
        rng.randrange(-999, 999): "".join(rng.choices(FRAGMENTS, k=12))
        for _ in range(400)
    }
    docs = documents(spark, texts.items())
    if stored:
        request.getfixturevalue("as_if_large")
    rows_by_id = collect_by_id(
        find_secrets(docs, index=build_index(docs) if stored else None)
    )
    assert {doc_id: row.spans for doc_id, row in rows_by_id.items()} == {
        doc_id: brute_force_scan(text) for doc_id, text in texts.items()
    }
    assert len({span.kind for row in rows_by_id.values() for span in row.spans}) >= 6


def test_spans_match_known_offsets(spark):
    texts = [
        f'🙂 Token = "{HEX}"',
        "token=token: abcdefgh",
        "AKIA12345678901",
        "AKIA123456789012",
    ]
    rows_by_id = collect_by_id(find_secrets(documents(spark, enumerate(texts))))
    assert [rows_by_id[doc_id].spans for doc_id in range(4)] == [
        [("assign", 2, 43), ("hex", 11, 43)],
        [],
        [],
        [("access", 0, 16)],
    ]


def test_spans_with_same_start_follow_rule_order(spark):
    result = find_secrets(documents(spark, [(1, f"Authorization: Bearer {HEX}")]))
    assert result.first().spans == [("hex", 22, 54), ("bearer", 22, 54)]


def test_supports_rules_without_trigrams(spark):
    result = find_secrets(
        documents(spark, [(1, "ab 12")]), [SecretRule("number", r"\d+")]
    )
    assert result.first().spans == [("number", 3, 5)]


def test_redaction_preserves_rows_and_schema(spark):
    rows = [
        (1, f"token={HEX}, {HEX}!"),
        (1, "clean"),
        (None, "passwd: hunter2222"),
        (2, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text"))
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "n_chars", "redacted"),
        [
            (1, "token=[SECRET], [SECRET]!", 25, "redacted"),
            (1, "clean", 5, "redacted"),
            (None, "passwd: [SECRET]", 16, "redacted"),
            (2, None, None, "redacted"),
        ],
    )


def test_redaction_preserves_assignment_name_and_quotes(spark):
    docs = documents(
        spark, [(1, '{"api_key": "abcdefgh"}'), (2, f"{HEX}apikey=abcdefgh")]
    )
    assert_rows_equal(
        redact_secrets(docs),
        [(1, '{"api_key": "[SECRET]"}'), (2, "[SECRET]pikey=[SECRET]")],
    )


def test_edge_case_and_empty_tables(odd_docs, no_docs):
    assert_rows_equal(
        find_secrets(odd_docs), [(doc_id, []) for doc_id, _ in edge_case_rows()]
    )
    assert find_secrets(no_docs).count() == redact_secrets(no_docs).count() == 0


def test_query_matches_full_scan_on_sample(spark, sample):
    rows_by_id = collect_by_id(secret_scan_query(spark, sample.data_dir))
    for doc in sample_rows("documents"):
        spans, row = brute_force_scan(doc["text"]), rows_by_id[doc["doc_id"]]
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        base_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            base_spans,
            hashlib.sha256(base_spans.encode()).hexdigest(),
        )


def test_query_assignment_span_covers_name_and_value(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("password=abcdefgh", (1, 0, 0), "assign:0:17", ""),
        ("password=abcdefg", (0, 0, 0), "", ""),
        ('é🙂 {"API_key" : "abcdefgh"}', (1, 0, 0), "assign:5:25", ""),
        (
            f"{HEX} token=AKIA123456789012",
            (1, 1, 1),
            "hex:0:32,assign:33:55,access:39:55",
            "",
        ),
        (
            "secret: abcdefgh db://user:pw@host",
            (1, 0, 0),
            "assign:0:16",
            ",url_password:27:29",
        ),
        (None, (0, 0, 0), "", ""),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        secret_scan_query(spark, str(tmp_path)),
        [
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                base_spans + extra_spans,
            )
            for doc_id, (_, counts, base_spans, extra_spans) in enumerate(cases)
        ],
    )


def test_query_matches_reference_regexes_near_length_limits(spark, tmp_path):
    # Define the patterns independently so a bug in the library's rules cannot affect the expected rows.
    name_pattern = "(?:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            rf"""(?ai){name_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }

    def build_expected_summary(text):
        spans = sorted(
            (match.start(), rule_index, match.end(), kind)
            for rule_index, (kind, (pattern, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        base_spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        return (
            *map(base_spans.count, rules),
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans,
        )

    # These credentials are fake.
    fragments = [
        *(
            "PassWord=",
            "passwd : '",
            'secret":"',
            "TOKEN=",
            "api_key:",
            "ApiKey = ",
            "token\t=",
        ),
        *(
            "to\u212aen=",
            "x+/_.=-",
            "AKIAEXAMPLE1234",
            HEX[1:],
            "0",
            "F",
            " ",
            "\n",
            "İ🙂\x00",
        ),
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=10)) for _ in range(500)]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        secret_scan_query(spark, str(tmp_path)),
        [(doc_id, *build_expected_summary(text)) for doc_id, text in enumerate(texts)],
    )
