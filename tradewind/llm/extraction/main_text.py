"""Separate a page's main text from menus, ads and comments using a conditional random field (CRF).

Each page is a sequence of leaf blocks with ancestor and text features. Viterbi decoding labels the
whole sequence jointly, so a short line between two paragraphs is kept with them.
"""

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.core.arrays import split_batches, text_slices
from tradewind.llm.core.selection import bounded_sample
from tradewind.llm.core.tables import read_table, sanitize_text
from tradewind.llm.extraction.blocks import (
    CONTENT,
    CONTENT_TAGS,
    FURNITURE,
    BOILERPLATE_TAGS,
    OUTSIDE,
    UNMARKED,
    Block,
    extract_leaf_blocks,
)
from tradewind.llm.extraction.crf import LinearChainCRF, LabelledSequences, fit_crf

# Initial weights and regularisation target. Used unchanged when there are no training examples.
_PRIOR = {
    f"zone={CONTENT}": 8.0,
    f"zone={FURNITURE}": -8.0,
    f"zone={OUTSIDE}": -8.0,
    "links=3": -2.0,
    "sentence": 1.0,
}
_EXAMPLE_SCHEMA = (
    "page long, view long, features array<array<string>>, labels array<boolean>"
)


def train_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = 500,
    max_page_blocks: int = 200,
) -> LinearChainCRF:
    """Fit the CRF on a uniform sample of `max_pages` pages, `max_page_blocks` adjacent blocks each.

    `label_col` names a column of ground-truth main text, one block per line. If omitted, labels are
    derived from content markup such as `<article>`. Pages with such markup are augmented with two
    variants: one with the markup stripped, so the model learns text features, and one with some
    zones and labels flipped, so it learns that even a well-written comment is boilerplate.
    """
    ground_truth = F.col(label_col) if label_col else F.lit(None).cast("string")
    training_pages = pages.select(sanitize_text("html"), ground_truth.alias("truth"))
    if label_col:
        training_pages = training_pages.filter(F.col("truth").isNotNull())
    sample = bounded_sample(training_pages, "html", max_pages).groupBy("html")
    sample = sample.agg(F.min("truth").alias("truth")).withColumn(
        "page", F.xxhash64("html")
    )
    examples = sample.mapInArrow(
        partial(_generate_training_examples, limit=max_page_blocks), _EXAMPLE_SCHEMA
    ).toArrow()
    examples = examples.sort_by([("page", "ascending"), ("view", "ascending")])

    block_features = pc.list_flatten(examples["features"])
    features = pc.list_flatten(block_features).combine_chunks().dictionary_encode()
    sequences = LabelledSequences(
        lengths=np.asarray(pc.list_value_length(examples["labels"]), int),
        labels=np.asarray(pc.list_flatten(examples["labels"]), bool),
        sizes=np.asarray(pc.list_value_length(block_features), int),
        columns=np.asarray(features.indices, int),
        names=features.dictionary.to_pylist(),
    )
    return fit_crf(sequences, _PRIOR)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and its length in code points (`n_chars`).

    The full `html` is parsed and content blocks are joined in document order, one per line, with
    character references decoded and whitespace collapsed. Returns one row per input row, even for
    null or duplicate ids. Null, empty and boilerplate-only pages produce an empty string. Other
    columns are ignored, and empty input produces an empty result.
    """

    def extract(html: pa.Array) -> pa.Array:
        text_batches = (
            extract_text_batch(html[chunk].to_pylist(), model)
            for chunk in text_slices(html)
        )
        return pa.concat_arrays(
            [pa.array(texts, pa.string()) for texts in text_batches]
        )

    text = F.arrow_udf(extract, "string")(sanitize_text("html")).alias("text")
    extracted = pages.select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a CRF trained on pages with content markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages))


def extract_text_batch(pages: list[str], model: LinearChainCRF) -> list[str]:
    """Extract the main text from a small batch of HTML pages."""
    parsed_pages = [extract_leaf_blocks(html) for html in pages]
    labels = iter(
        model.decode([_extract_features(blocks) for blocks in parsed_pages]).tolist()
    )
    content_blocks = (
        compress(blocks, list(islice(labels, len(blocks)))) for blocks in parsed_pages
    )
    return ["\n".join(block.text for block in blocks) for blocks in content_blocks]


def _extract_features(blocks: list[Block]) -> list[list[str]]:
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.parent] += max(len(block.text) - block.linked, 0)
    total = non_link_chars.total() + 1
    features = []
    for index, block in enumerate(blocks):
        text = block.text
        flags = {
            "block": True,
            "first": index == 0,
            "last": index == len(blocks) - 1,
            "sentence": text[-1] in ".?!。",
            "copyright": "©" in text,
        }
        features.append(
            [
                f"zone={block.zone}",
                f"tag={block.tag}",
                f"words={min(text.count(' ').bit_length(), 7)}",
                f"links={min(4 * block.linked // len(text), 3)}",
                f"sibling_prose={5 * non_link_chars[block.parent] // total}",
                *[f"in={tag}" for tag in sorted(block.ancestors)],
                *[f"name={name}" for name in sorted(block.names)],
                *compress(flags, flags.values()),
            ]
        )
    return features


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for row in (
        row for batch in split_batches(batches, "html") for row in batch.to_pylist()
    ):
        for view, (blocks, labels) in enumerate(
            _labelled_views(row["html"], row["truth"], row["page"])
        ):
            start = row["page"] % max(len(blocks) - limit + 1, 1)
            window = slice(start, start + limit)
            example = {
                "features": _extract_features(blocks)[window],
                "labels": labels[window],
            }
            yield pa.RecordBatch.from_pylist(
                [{"page": row["page"], "view": view, **example}]
            )


def _labelled_views(
    html: str, ground_truth: str | None, seed: int
) -> Iterator[tuple[list[Block], list[bool]]]:
    """Yield a page's labelled sequence and any augmented variants, or nothing if it is unlabelled."""
    blocks = extract_leaf_blocks(html)
    markup_labels = [block.zone == CONTENT for block in blocks]
    content_lines = set(ground_truth.split("\n")) if ground_truth is not None else None
    labels = (
        markup_labels
        if content_lines is None
        else [block.text in content_lines for block in blocks]
    )
    if not blocks or (content_lines is None and not any(markup_labels)):
        return
    yield blocks, labels
    if any(markup_labels):
        yield [_strip_semantic_markup(block) for block in blocks], labels
        start, end = sorted(random.Random(seed).sample(range(len(blocks) + 1), 2))
        flipped_labels = [
            label != (start <= index < end) for index, label in enumerate(labels)
        ]
        zones = (
            CONTENT if label else (FURNITURE, OUTSIDE)[seed % 2]
            for label in flipped_labels
        )
        yield [
            replace(block, zone=zone) for block, zone in zip(blocks, zones)
        ], flipped_labels


def _strip_semantic_markup(block: Block) -> Block:
    """Replace a block's semantic tags with `<div>` and clear its attribute tokens and zone."""
    replacements = dict.fromkeys(CONTENT_TAGS | BOILERPLATE_TAGS, "div")
    ancestors = frozenset(replacements.get(tag, tag) for tag in block.ancestors)
    tag = replacements.get(block.tag, block.tag)
    return replace(
        block, tag=tag, ancestors=ancestors, names=frozenset(), zone=UNMARKED
    )
