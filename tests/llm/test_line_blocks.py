"""Tests for main text extraction across page layouts. Pages and user comments are synthetic."""

import html
import re
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthcast.llm.line_blocks import LineBlockConfig, extract_main_text, main_text
from monthcast.llm.queries import page_texts
from tests.llm.corpus import generate_text
from tests.support import assert_rows, make_df

LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 4)}</a>" for n in range(6))
    + "</ul>"
)
COMMENTS = f"<div class=c><b>ana</b><p>{generate_text(50, 12)}</p></div>" * 2
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{generate_text(1, 40)}</p></header><nav>{LINKS}</nav>
        <main><article><header><h1>{{title}}</h1></header>{{first}}<aside>{generate_text(2, 90)}</aside>
        {{rest}}<footer>Filed under news</footer></article>
        <section id="comments">{COMMENTS * 30}</section></main><footer>{generate_text(3, 99)}</footer>""",
    "classes": f"""<body class="sidebar"><form><div class="cookieBanner">{generate_text(4, 80)}</div>
        <div class="page has-sidebar"><div class="post tag-social"><h1>{{title}}</h1>
        <div class="text">{{first}}<div class="ad-slot"><p>{generate_text(5, 30)}</p></div>{{rest}}</div>
        </div><div id="side_menu">{generate_text(6, 20)}</div></div></form>""",
    "nameless": f"""<div><div>{LINKS}</div></div><div class=k1>{generate_text(7, 9)}</div>
        <div class=k2><h1>{{title}}</h1>{{first}}{LINKS}{{rest}}</div><div>{COMMENTS * 90}</div>
        <div class=k3><p>{generate_text(8, 20)}<p>2023</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h2>{{title}}</h2>{{first}}{{rest}}
        <td><p>{generate_text(9, 8)}<p>{generate_text(10, 8)}<tr><td>{generate_text(11, 12)}</table>""",
    "sections": f"{LINKS}<div><h1>{{title}}</h1><section>{{first}}</section><section>{{rest}}",
    "wrapped": "<div><h1>{title}</h1><div class=w>{first}</div><div class=w>{rest}</div></div>",
    "nested comments": f"""<article><h1>{{title}}</h1>{{first}}{{rest}}
        <section>{f"<article><p>{generate_text(12, 70)}</article>" * 9}</section></article>""",
    "wrapped article": "<article><article><h1>{title}</h1>{first}{rest}</article></article>",
    "other names": f"""<article><h1>{{title}}</h1><ins class=adsbygoogle>Buy</ins>{{first}}
        <div aria-label=Advertisement>{generate_text(13, 30)}</div><span class=ad>Buy</span>{{rest}}
        <div itemprop=comment>{generate_text(14, 9)}</div><ol class=commentlist><li>{generate_text(15, 9)}</ol>
        <div id=disqus_thread>{generate_text(16, 9)}</div><div class=comentarios>{COMMENTS}</div>""",
    "closing inset": f"""<div class=post><h1>{{title}}</h1>{{first}}<div class=note>{{rest}}</div>
        {COMMENTS}</div><div>{generate_text(17, 9)}</div>""",
    "flat": f"{LINKS}<h1>{{title}}</h1>{{first}}{{rest}}{LINKS}",
}


def reference_article_text(page: str) -> str:
    article_html = re.search("<article>(.*)</article>", page, re.S)[1]
    blocks = (
        " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def sample_pages(corpus_dir):
    return pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    rng = Random(layout)
    for seed in range(40):
        sizes = [5, 2, 60, *rng.choices((1, 3, 30, 200), k=rng.randint(1, 8))]
        title, *blocks = (
            generate_text(seed + n, size) + " <&>" for n, size in enumerate(sizes)
        )
        paragraphs = [f"<p>{html.escape(block)}</p>" for block in blocks]
        page = LAYOUTS[layout].format(
            title=html.escape(title),
            first="".join(paragraphs[:2]),
            rest="\n".join(paragraphs[2:]),
        )
        assert main_text(page) == "\n".join([title, *blocks])


def test_query_extracts_articles_from_sample_pages(spark, corpus_dir, sample_pages):
    expected = [
        (page["page_id"], page["url"], reference_article_text(page["html"]))
        for page in sample_pages
    ]
    assert_rows(
        page_texts(spark, corpus_dir), [(*row, len(row[2])) for row in expected]
    )


def test_block_distribution_finds_articles_without_semantic_markup(sample_pages):
    def strip_semantic_markup(page):
        return re.sub(r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page)

    exact_matches = [
        main_text(strip_semantic_markup(x["html"])) == reference_article_text(x["html"])
        for x in sample_pages
    ]
    assert sum(exact_matches) >= 0.97 * len(exact_matches)


def test_includes_title_block_only_when_it_shares_article_container():
    body = [generate_text(1, 80), generate_text(2, 80)]
    divs = f"<div class=a><h1>Title</h1><p>Summary</div><div><p>{body[0]}<p>{body[1]}</div>"
    assert main_text(f"<body><div>{divs}</div>").splitlines() == [
        "Title",
        "Summary",
        *body,
    ]
    assert main_text(f"<body>{divs}").splitlines() == body


def test_window_and_surge_settings_control_extraction():
    links = "<p><a href=x>one</a><p><a href=x>two</a>"
    assert LineBlockConfig(window=2).distribution([0, 3, 4, 0, 0]) == [3, 7, 4, 0]
    assert main_text(f"<p>a{links}<p>b") == "a\none\ntwo\nb"
    assert main_text(f"<p>a{links}<p>b", LineBlockConfig(window=2)) == "a\nb"

    page = f"<div>{'<p>tag' * 99}</div><div><p>{'x' * 60}<p>{'y' * 60}</div>"
    assert main_text(page) == f"{'x' * 60}\n{'y' * 60}"
    assert main_text(page, LineBlockConfig(surge=9)) == "\n".join(["tag"] * 99)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<P title='a>b'>in<B>li</b>ne \n&nbsp; 1 < 2&#33;<br>next",
            "inline 1 < 2!\nnext",
        ),
        (
            "<p>&amp;lt; &#x1F600;<script>'</p><p>no'</script><!-- <p>no --> yes",
            "&lt; 😀 yes",
        ),
        (
            "<p>a<button>Buy</button><span hidden>b</span><svg/> c<script>never closed",
            "a c",
        ),
        ("<b><div class=ad>x</b>y</div><p>text", "text"),
        ("<div><p>tie 1<p>a</div><div><p>tie 2<p>b</div>", "tie 1\na"),
        (f"<title>t</title><nav>menu</nav>{LINKS}<form><p>Name</form>", ""),
        ("<h2 id=related-work>Related work</h2><p>text", "Related work\ntext"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<nav>left open<main><p>text</main>", "text"),
        ("a&#" + "1" * 5000 + ";", "a�"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/=" &', *"</ <!-- p a td div main h1 svg page html".split()]
        )
    )
)
def test_malformed_html_yields_nonempty_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "piece", ["<div>x", "<div class=ad>x", "<a b='", "</i><b>x", "<!--", "<"]
)
def test_repeated_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [(1, None), (2, ""), *[(None, "<p>same")] * 2, (3, f"<article>{long_text}")]
    pages_df = make_df(spark, rows, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    invalid_utf8_df = pages_df.limit(1).withColumn(
        "html", F.lit(b"a\xffb").cast("string")
    )
    assert_rows(
        extract_main_text(pages_df.union(invalid_utf8_df)),
        [(1, ""), (2, ""), *[(None, "same")] * 2, (3, long_text), (1, "a�b")],
    )
    assert extract_main_text(pages_df.filter("page_id < 0")).collect() == []
