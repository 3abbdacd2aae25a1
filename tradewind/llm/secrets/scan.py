"""Credential scanning for documents.

Each rule's regex is compiled to a Boolean trigram query, and runs only on the candidate documents
that the index returns for that query. Rules with no required trigram fall back to a full scan.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.core.selection import select_columns_like
from tradewind.llm.core.tables import read_table, sanitize_text
from tradewind.llm.secrets.trigram_index import build_index, search
from tradewind.llm.secrets.trigram_query import MATCH_ALL, build_trigram_query
from tradewind.operators.joins import LookupTable, unique_column_name

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags capture `group` of `pattern` if it has at least `min_length` characters.

    The span covers the group or, with `whole_match`, the full match, such as all of `token=value`.
    Matches are leftmost and do not overlap. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a (kind, start, end) span for each secret in `text`."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span(0 if self.whole_match else self.group)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule(
        "bearer", r"(?i)authorization: *bearer +([\w.~+/-]+=*)", group=1, min_length=16
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----([\sA-Za-z0-9+/=]+)",
        1,
        32,
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`), sorted by start, then rule.

    Offsets are in code points, and `end` is exclusive. `index` is a stored `build_index` result for
    the same documents. If it is omitted, the postings required by the rules are built first.

    Returns one row per input row, including null or duplicate ids. Rows with a null id are scanned
    with all rules. Texts are not truncated, and null or empty texts have no spans. Other columns are
    ignored, and empty input produces an empty result.
    """

    def build_span_array(results: Iterator[tuple[str, list[Span]]]) -> pa.Array:
        return pa.array([spans for _, spans in results], _SPANS_TYPE)

    schema = "array<struct<kind string, start long, end long>>"
    joined, spans = _scan_documents(
        docs.select("doc_id", "text"), rules, index, build_span_array, schema
    )
    return joined.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `mask`, preserving all rows and columns.

    Only a rule's `group` is masked, so an assignment keeps its key: `token=[SECRET]`.
    Overlapping or adjacent secrets are merged into one mask. `n_chars` is updated if present.
    Texts without secrets, including nulls, are unchanged.
    """

    def redact(results: Iterator[tuple[str, list[Span]]]) -> pa.Array:
        texts = [
            _mask_spans(text, spans, mask) if spans else None for text, spans in results
        ]
        return pa.array(texts, pa.string())

    value_rules = [replace(rule, whole_match=False) for rule in rules]
    joined, redacted_text = _scan_documents(docs, value_rules, index, redact, "string")
    redacted_col = unique_column_name("redacted", docs)
    updates = {"text": F.coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return select_columns_like(
        docs, joined.withColumn(redacted_col, redacted_text).withColumns(updates)
    )


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, a digest of those spans, and all spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _scan_documents(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    build_output: Callable[[Iterator[tuple[str, list[Span]]]], pa.Array],
    schema: str,
) -> tuple[DataFrame, Column]:
    """Return `docs` joined to the index matches, and a column applying `build_output` to the spans."""
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != MATCH_ALL]
    unindexed_rules = [rule for rule in rules if queries[rule] == MATCH_ALL]
    if index is None:
        index = build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = LookupTable(search(index, [queries[rule] for rule in indexed_rules]))
    satisfied_col = unique_column_name("satisfied", docs)
    joined = candidates.join_to(
        docs, "doc_id", "left", renamed={"satisfied": satisfied_col}
    )
    rule_order = {rule.kind: i for i, rule in enumerate(rules)}

    def scan_text(
        text: str, flags: list[bool] | None, has_id: bool
    ) -> tuple[str, list[Span]]:
        candidate_rules = (
            [*compress(indexed_rules, flags or ()), *unindexed_rules]
            if has_id
            else rules
        )
        spans = (span for rule in candidate_rules for span in rule.spans(text))
        return text, sorted(spans, key=lambda span: (span[1], rule_order[span[0]]))

    def scan_batch(texts: pa.Array, flags: pa.Array, has_id: pa.Array) -> pa.Array:
        text_iter = (text.as_py() for text in texts)
        return build_output(
            map(scan_text, text_iter, flags.to_pylist(), has_id.to_pylist())
        )

    return joined, F.arrow_udf(scan_batch, schema)(
        sanitize_text(), satisfied_col, F.col("doc_id").isNotNull()
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
