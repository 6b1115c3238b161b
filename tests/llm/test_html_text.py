"""Tests for main text extraction on synthetic pages and on known articles in the sample dataset."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from yieldmill.llm.html_text import (
    UNMARKED,
    Extractor,
    find_max_sum_region,
    fit_extractor,
)
from yieldmill.llm.queries import page_texts

# All pages are synthetic test data.
BODY_TEXT = " ".join(f"word{number}" for number in range(40))
ARTICLE = (
    "<h1>Title</h1><div class='share-bar'><a>Share</a> <a>this</a></div>"
    f"<p>{BODY_TEXT}<p>Un<b>bro</b>ken &amp;\n  <a href='a>b'>linked</a>: 1 < 2 &#233;<br>next"
    "<script>if (a<b) '</p>'</script><!-- <p>no</p> --><ul><li>one<li>two</ul>"
)
EXPECTED = f"Title {BODY_TEXT} Unbroken & linked: 1 < 2 é next one two"
PAGE_TEMPLATE = (
    "<html><head><title>Site</title><style>p {{}}</style></head><body class='has-sidebar'>"
    "<header><nav><a>Home</a> <a>About</a></nav></header><div id=cookieNotice>We use cookies</div>"
    f"{{}}<aside>{BODY_TEXT}</aside><section class=comments><article><p>{BODY_TEXT} {BODY_TEXT}</article>"
    "</section><form><label>Mail</label><input></form><footer>&copy; Someone"
)


@pytest.fixture
def pages(spark):
    def build(documents, text=None):
        rows = [(n, page, text) for n, page in enumerate(documents)]
        return spark.createDataFrame(rows, "page_id long, html string, text string")

    return build


def extract_texts(pages_df, extractor):
    return [
        text
        for _, text in sorted(
            pages_df.select("page_id", extractor.main_text("html")).collect()
        )
    ]


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_region_matches_brute_force(scores):
    sums = [
        sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)
    ]
    assert sum(scores[find_max_sum_region(scores)]) == max(sums, default=0)


def test_extracts_full_article_without_boilerplate(pages):
    tagged_articles = [
        f"<article>{ARTICLE}</article>",
        f"<form><MAIN>{ARTICLE}</MAIN></form>",
    ]
    layouts = [f"<div>Stray line of text</div>{body}" for body in tagged_articles]
    pages_df = pages([PAGE_TEMPLATE.format(body) for body in layouts * 3])
    assert extract_texts(pages_df, fit_extractor(pages_df)) == [EXPECTED] * 6


def test_extracts_article_with_headline_regardless_of_layout_classes(pages):
    layouts = [
        f"<div class='layout sidebar-right'><article>{ARTICLE}</article></div>",
        f"<article class='post comments-open'>{ARTICLE}</article>",
        f"<article>{ARTICLE}</article><aside><article><h1>Teaser</h1>{BODY_TEXT * 3}</article></aside>",
    ]
    pages_df = pages([PAGE_TEMPLATE.format(body) for body in layouts * 2])
    assert extract_texts(pages_df, fit_extractor(pages_df)) == [EXPECTED] * 6


def test_extractor_save_load_round_trip(spark, pages, tmp_path):
    for name, documents in {
        "some": [f"<article>{ARTICLE}</article>"],
        "none": [],
    }.items():
        extractor = fit_extractor(pages(documents))
        extractor.save(spark, f"{tmp_path}/{name}")
        assert Extractor.load(spark, f"{tmp_path}/{name}") == extractor


def test_training_on_labelled_pages_generalises_to_unmarked_pages(pages):
    def make_page(body):
        return f"<div><h4>Posted on Monday by someone</h4><p>{body}</p><h4>Read more</h4></div>"

    extractor = fit_extractor(
        pages([make_page(BODY_TEXT)] * 200, BODY_TEXT), text_col="text"
    )
    unseen_df = pages([make_page(BODY_TEXT.upper())])
    assert extract_texts(unseen_df, extractor) == [BODY_TEXT.upper()]
    assert extract_texts(unseen_df, Extractor()) != [BODY_TEXT.upper()]
    assert (
        extractor.weights()[UNMARKED, "h4"] < 0 < extractor.weights()[UNMARKED, "word"]
    )


def test_prefers_cjk_article_over_short_space_delimited_line(pages):
    paragraphs = [
        "今日は朝から雨が降っていたので家で本を読みました。",
        "午後には公園を散歩しました。",
    ]
    page = f"<div><p>{paragraphs[0]}</p><p>{paragraphs[1]}</p></div><div>Made by the Example team</div>"
    assert extract_texts(pages([page]), Extractor()) == [" ".join(paragraphs)]


def test_handles_html_edge_cases(pages):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        "<nav><a>Only a menu</a></nav>": "",
        "<p>cut off <a href='x": "cut off",
        "<p>before<script>never closed": "before",
        f"<p>a &#{'1' * 5000}; &#{'0' * 5000}66; &#{'0' * 5000};": "a \ufffd B \ufffd",
        "<div>tie one</div><div>tie two</div>": "tie one",
        "</div>" * 50_000 + "<b>" * 50_000 + "deep": "deep",
        "<article>" + "<p>again" * 100_000: " ".join(["again"] * 100_000),
    }
    pages_df = pages(cases).withColumn("kind", F.lit("mine"))
    assert extract_texts(pages_df, fit_extractor(pages_df)) == list(cases.values())
    assert extract_texts(pages([]), fit_extractor(pages([]))) == []


def test_extracts_sample_articles_with_and_without_article_tags(
    spark, sample_dir, sample_rows
):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page) for page in sample_rows("pages")
    }
    actual = page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)

    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    held_out_df = pages_df.filter("page_id % 2 = 1")
    unmarked_df = held_out_df.withColumn(
        "html", F.regexp_replace("html", "(</?)article>", "$1div>")
    )
    texts = extract_texts(
        unmarked_df, fit_extractor(pages_df.filter("page_id % 2 = 0"))
    )
    matches = [text == expected[2 * n + 1] for n, text in enumerate(texts)]
    assert sum(matches) > 0.95 * len(matches)
