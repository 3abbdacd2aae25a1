"""Test leaf block parsing, CRF decoding against brute force, and extraction on unseen layouts."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    pages,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tradewind.llm.core.tables import read_table
from tradewind.llm.extraction.blocks import extract_leaf_blocks
from tradewind.llm.extraction.crf import LinearChainCRF, LabelledSequences, fit_crf
from tradewind.llm.extraction.main_text import (
    extract_main_text,
    main_text_query,
    extract_text_batch,
    train_extractor,
)


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_extractor(read_table(spark, sample.data_dir, "pages"))


def expected_main_text(page):
    """Return the main text of a sample page. Relies on all sample pages sharing one layout."""
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article_html)
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b&nbsp; \n<i>c</i>d<br>e&#x21;<p><b>f<p>g", ["a&b cd e!", "f", "g"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ("<div>a<div>b</div>c</div></span></div>d", ["a", "b", "c", "d"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        ('<p>a<span class="ad">buy</span> b<div hidden><p>c</div>d', ["a b", "d"]),
        ("<![odd[ x ]]>a < b<script>cut off", ["a < b"]),
    ],
)
def test_extract_leaf_blocks(page, expected):
    assert [block.text for block in extract_leaf_blocks(page)] == expected


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(
        {str(feature): rng.normal() for feature in range(30)}, rng.normal(size=(2, 2))
    )
    sequences = [
        [[str(feature)] for feature in rng.integers(0, 30, size)]
        for size in (5, 0, 1, 8, 3)
    ]

    def brute_force_decode(seq):
        def score(labels):
            emission_score = sum(
                crf.weights[item[0]] * label for item, label in zip(seq, labels)
            )
            return emission_score + sum(
                crf.transitions[pair] for pair in pairwise(labels)
            )

        return max(product((0, 1), repeat=len(seq)), key=score)

    assert crf.decode(sequences).tolist() == [
        label for seq in sequences for label in brute_force_decode(seq)
    ]


def test_crf_learns_label_transitions():
    labels = np.tile([1, 1, 1, 0, 0, 0], 20)
    feature_ids = np.tile([0, 2, 0, 1, 2, 1], 20)
    crf = fit_crf(
        LabelledSequences(
            np.full(40, 3), labels, np.ones(120, int), feature_ids, "yn?"
        ),
        {},
    )
    assert crf.decode(["y?y", "n?n"]).tolist() == [1, 1, 1, 0, 0, 0]


def test_query_extracts_exact_text_of_every_article(spark, large_sample):
    rows_by_id = collect_by_id(main_text_query(spark, large_sample.data_dir))
    for page in sample_rows("pages", "sf0.1"):
        text = expected_main_text(page["html"])
        assert rows_by_id[page["page_id"]][1:] == (page["url"], text, len(text))


def test_generalizes_to_unseen_pages_without_semantic_markup(model):
    originals = [page["html"] for page in sample_rows("pages", "sf0.1")[-500:]]
    plain_pages = [
        re.sub(r'(</?)(article|nav|footer|div class="ad")>', r"\1div>", p)
        for p in originals
    ]
    matches = [
        text == expected_main_text(page)
        for text, page in zip(extract_text_batch(plain_pages, model), originals)
    ]
    assert np.mean(matches) > 0.98


@pytest.mark.parametrize("container", ["article", "main", 'div class="post-content"'])
def test_removes_boilerplate_in_and_around_article(model, container):
    filler = "".join(f"<p>{random_text(seed, 99)}</p>" for seed in range(4))
    page = f"""
        <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{filler}</div>
        <{container}><h1>Title</h1><p>{random_text(9)}</p><aside>{filler}</aside>
          <ul><li><a href="/">Source</a></li></ul><div class="ad">Buy now.</div><h2>© End</h2>
          <form><p>Subscribe today.</p></form>
          <section id="comments"><article>{filler}</article></section>
        </{container.split()[0]}><div>{filler}</div><footer>{filler}</footer>"""
    assert extract_text_batch([page], model) == [
        f"Title\n{random_text(9)}\nSource\n© End"
    ]


def test_trains_on_explicit_labels(spark):
    def make_page(seed):
        return f'<div class="x"><p>{random_text(seed)}</div><div class="y"><p>{random_text(seed + 99)}</div>'

    rows = [(make_page(seed), random_text(seed + 99)) for seed in range(20)] + [
        (make_page(20), None)
    ]
    trained_model = train_extractor(
        make_df(spark, "html string, answer string", rows), "answer"
    )
    assert extract_text_batch([make_page(50)], trained_model) == [random_text(149)]


def test_handles_edge_cases_and_empty_input(spark):
    paragraphs = [random_text(seed, 11) for seed in range(8000)]
    long_html = "<article>" + "".join(f"<div><b>{text}" for text in paragraphs)
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", "<nav>a</nav>"),
        (4, "u", long_html),
    ]
    edge_case_df = with_conflicting_columns(
        pages(spark, rows + [(None, None, "<main>🙂</main>")] * 2)
    )
    full_text = "\n".join(paragraphs)
    assert_rows_equal(
        extract_main_text(edge_case_df, train_extractor(edge_case_df)),
        [
            (1, "u", "", 0),
            (2, None, "", 0),
            (3, "u", "", 0),
            (4, "u", full_text, len(full_text)),
        ]
        + [(None, None, "🙂", 1)] * 2,
    )
    empty_df = pages(spark, [])
    assert extract_main_text(empty_df, train_extractor(empty_df)).count() == 0
