import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecastframe.llm.extraction import (
    extract_main_text,
    fit_extractor,
    label_plain_articles,
)
from forecastframe.llm.kernels import chain
from forecastframe.llm.kernels.block_features import extract_block_features
from forecastframe.llm.kernels.dom import Page
from forecastframe.sources.tables import read_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support import column, make_df

LABELLED_SCHEMA = "html STRING, text STRING"
TAGS = "p div b a h1 li td tr br script title svg article nav body".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&x ",
    "<![",
    "<!--",
    "&#",
]


def made_up_page(seed):
    """Return the HTML and main text of a synthetic page whose boilerplate resembles its article."""
    rng = random.Random(seed)
    lines = [
        generate_text((seed, i), rng.randint(1, 12)) for i in range(rng.randint(3, 9))
    ]
    parts = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}</p>" for line in lines[1:])]
    parts.insert(
        rng.randint(2, len(parts)),
        f"<div class='ad-slot'><p>{generate_text(seed, 9)}</p></div>",
    )
    boilerplate_tags = [
        "nav",
        "aside",
        "footer",
        "form",
        "div id=comments",
        "div class=cookieNotice",
    ]
    sections = [
        f"<{tag}><p>{generate_text(tag, 12)}</p></{tag.split()[0]}>"
        for tag in rng.sample(boilerplate_tags, 4)
    ]
    wrapper = rng.choice(["article", "div"])
    sections.insert(rng.randint(0, 4), "<{0}>{1}</{0}>".format(wrapper, "".join(parts)))
    return "".join(sections), "\n".join(lines)


@pytest.fixture(scope="module")
def extractor(spark):
    examples = [*map(made_up_page, range(80)), (None, "text"), ("<p>x", None), ("", "")]
    return fit_extractor(make_df(spark, examples, LABELLED_SCHEMA))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a\n\t<b>b</b>c&nbsp;&amp;amp; &#x4e2d;&eacute;</p>", ["a bc &amp; 中é"]),
        ("<p><b>one<br><p>two<li>three<li>four", ["one", "two", "three", "four"]),
        ("<div>a<div>b</div>c<br>d<br> <br>e</div>", ["a", "b", "c d", "e"]),
        (
            '<title>t</title><script>"</p><p>"</script>a<!-- b --><style>p{}</style>c',
            ["ac"],
        ),
        ("<p hidden>a</p><p style='display: none'>b</p><p>c<button>d</button>", ["c"]),
        ("<![if x]>a</span></div>b < c", ["a", "b < c"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        pytest.param("cut off" + "<a " * 50_000, ["cut off"], id="endless tag"),
    ],
)
def test_parses_blocks_from_edge_case_markup(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_extracts_features_for_every_block_of_malformed_html(markup):
    page = Page(markup)
    assert len(extract_block_features(page)) == len(page.blocks)


def test_viterbi_and_marginals_match_brute_force():
    emissions, transitions = np.random.default_rng(3).normal(size=(2, 7))
    labellings = np.array(list(product([False, True], repeat=7)))
    changes = np.pad(np.diff(labellings), ((0, 0), (1, 0)))
    weights = np.exp(labellings @ emissions + changes @ transitions)
    assert (
        chain.viterbi(emissions.tolist(), transitions.tolist())
        == labellings[weights.argmax()].tolist()
    )
    log_partition, label_probs, change_probs = chain.marginals(
        *(np.tile(part, 2) for part in (emissions, transitions, np.arange(7)))
    )
    assert log_partition == pytest.approx(2 * np.log(weights.sum()))
    assert label_probs[7:] == pytest.approx(weights @ labellings / weights.sum())
    assert change_probs[7:] == pytest.approx(weights @ changes / weights.sum())


def test_removes_boilerplate_from_held_out_pages(spark, extractor):
    pages_df = make_df(spark, map(made_up_page, range(100, 200)), LABELLED_SCHEMA)
    assert (
        extract_main_text(pages_df, extractor, into="found")
        .filter("found != text")
        .count()
        <= 2
    )


def test_handles_edge_case_pages(spark, extractor):
    lines = generate_text("long", 60_000).split("\n")
    long_page = f"<nav>Home</nav><article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}"
    page, text = made_up_page(0)
    sources = [
        None,
        "",
        "<script>x</script>",
        long_page,
        page,
        page,
        "<div>" * 5000 + page,
    ]
    pages_df = with_colliding_columns(
        make_df(spark, enumerate(sources), "pos INT, html STRING"), "text"
    )
    extracted_df = extract_main_text(pages_df, extractor)
    assert_colliding_columns_preserved(extracted_df)
    assert column(extracted_df, "text") == [
        "",
        "",
        "",
        "\n".join(lines),
        text,
        text,
        text,
    ]
    assert extract_main_text(pages_df.limit(0), extractor).isEmpty()
    assert set(
        column(
            extract_main_text(
                pages_df, fit_extractor(make_df(spark, [], LABELLED_SCHEMA))
            ),
            "text",
        )
    ) == {""}


def test_extractor_trained_on_auto_labelled_articles_generalises(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    extractor = fit_extractor(label_plain_articles(pages_df.filter("page_id % 2 = 0")))
    for page in extract_main_text(
        pages_df.filter("page_id % 2 = 1"), extractor
    ).collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, lines))
    assert label_plain_articles(
        make_df(spark, [made_up_page(1), (None, None)], LABELLED_SCHEMA)
    ).isEmpty()
