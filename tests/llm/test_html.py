"""Test HTML extraction using synthetic sites, articles and reader comments."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablehaul.llm import extract_main_text, infer_wrappers
from tablehaul.llm.html_article import SiteTemplate, extract_article_text
from tablehaul.llm.html_tokens import CLOSE, TextBlock, tokenize_html
from tablehaul.llm.html_wrappers import (
    MAX_TERMS,
    SLOT,
    build_page_expression,
    from_json,
    generalize,
    to_json,
)
from tablehaul.sources.frames import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = (
    "This site remembers what you read, and by going on you agree to that and to much more besides. "
    * 3
)
NAV_LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))

# Each layout pairs a page template (with headline, body and comment placeholders) with a single-comment template.
LAYOUTS = {
    "semantic": (
        f"<header><h1>The Site</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article><header><h1>{{title}}</h1>"
        f'</header>{{body}}<div class="ad-slot">{{noise}}</div><footer>Filed under things</footer></article>'
        f'<section id="comments">{{comments}}<form><p>Reply</p></form></section></main><aside><p>{{noise}}</p></aside>',
        "<article><p>{}</p><p>{}</p></article>",
    ),
    "named": (
        f'<div class="page has-sidebar"><div class="topMenu">{NAV_LINKS}</div><div class="post"><h1>{{title}}</h1>'
        f'<div class="entry-content">{{body}}</div></div><div class="comment-list">{{comments}}</div>'
        f'<div class="sidebar"><p>{{noise}}</p></div></div><div class="cookie-notice">{COOKIE_NOTICE}</div>',
        '<div class="comment"><b>{}</b><p>{}</p></div>',
    ),
    "meaningless names": (
        f'<div class="qa"><ul>{NAV_LINKS}</ul></div><div class="qb"><p>{COOKIE_NOTICE}</p></div><div class="qc"><h1>{{title}}</h1>'
        f'{{body}}<div class="qd">{COOKIE_NOTICE}</div><div class="qe">{{comments}}</div></div><div class="qf">Imprint</div>',
        '<div class="qg"><div class="qh">{}</div><p>{}</p></div>',
    ),
    "no names": (
        f"<div>{NAV_LINKS}</div><div><div><h1>{{title}}</h1></div><div>{{body}}</div></div><div>{{comments}}</div>"
        f"<div><p>{COOKIE_NOTICE}</p></div>",
        "<div><h4>{}</h4><p>{}</p></div>",
    ),
    "table": (
        f"<table><tr><td><ul>{NAV_LINKS}</ul><td><h1>{{title}}</h1>{{body}}<td>{COOKIE_NOTICE}<tr><td>Imprint</table>",
        "",
    ),
}


def make_page(layout, seed):
    """Return a page's HTML and expected article text. The comments are often much longer than the article."""
    rng, (page_template, comment_template) = random.Random(seed), LAYOUTS[layout]
    blocks = [
        ("p", prose(rng.randint(5, 60), f"{seed} {n}"))
        for n in range(rng.randint(1, 6))
    ]
    blocks[1:1] = [("h2", prose(3, seed))] * (seed % 2)
    title = prose(4, f"title {seed}")
    noise = prose(80, f"noise {seed}")
    comments = "".join(
        comment_template.format(f"reader{seed}{n}", prose(40, f"c {seed} {n}"))
        for n in range(seed % 4)
    )
    body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    html = page_template.format(title=title, body=body, comments=comments, noise=noise)
    return f"<html><head><title>{title}</title><body>{html}", "\n".join(
        [title, *(text for _, text in blocks)]
    )


def learn_page_wrapper(*pages):
    wrapper, *expressions = (
        build_page_expression(tokenize_html(html)) for html in pages
    )
    for expression in expressions:
        generalize(wrapper, expression)
    return from_json(to_json(wrapper))


def test_generalizes_mismatches_to_slots_optionals_and_repeated_groups():
    first = "<h1>One</h1><p>a</p><dl><dt>k<dd>v</dl>"
    second = '<h1>Two</h1><div class="Lead post-123">x</div><p>b<p>c<dl><dt>k<dd>v<dt>l<dd>w</dl>'
    assert str(learn_page_wrapper(first, second)) == (
        "<page><h1>#text</>(<div lead post>#text</>)?(<p>#text</>)+<dl>(<dt>#text</><dd>#text</>)+</></>"
    )


HTML_TOKENS = (
    "<div> </div> <p> </p> <ul> <li> </ul> <h2> <b> </b> <br> <td> x y".split()
)
TAG_SOUP_STRATEGY = st.lists(st.sampled_from(HTML_TOKENS), max_size=25)


@settings(max_examples=300, deadline=None)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=1, max_size=5))
def test_wrapper_matches_all_training_pages(pages):
    wrapper = learn_page_wrapper(*pages)
    for html in pages:
        serialized_tokens = (
            "</>" if t is CLOSE else SLOT if isinstance(t, TextBlock) else f"<{t}>"
            for t in tokenize_html(html)
        )
        assert re.fullmatch(str(wrapper), f"<page>{''.join(serialized_tokens)}</>")
        assert set(extract_article_text(html, SiteTemplate(wrapper))) <= set("xy\n")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_extracts_articles_from_all_layouts(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    cases = [
        (f"https://site{n}.example/{seed}", *make_page(layout, seed))
        for n, layout in enumerate(LAYOUTS)
        for seed in range(12)
    ]
    pages_df = create_local_df(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    result_df = extract_main_text(pages_df.repartition(4))
    assert {row.url: row.text for row in result_df.collect()} == {
        url: article for url, _, article in cases
    }


def test_inferred_wrapper_succeeds_where_single_page_extraction_fails(spark):
    crawl_df = create_local_df(
        spark,
        [
            (n, "http://A.example:80/", make_page("meaningless names", n)[0])
            for n in range(8)
        ],
        PAGE_SCHEMA,
    )
    html, article = make_page("meaningless names", 21)
    new_page_df = create_local_df(
        spark, [(1, "https://a.example/new", html)], PAGE_SCHEMA
    )
    assert (
        extract_main_text(new_page_df, infer_wrappers(crawl_df)).first().text
        == article
        != extract_article_text(html)
    )


def test_handles_many_duplicate_pages_and_recurring_texts(spark):
    cases = []
    for n in range(100):
        title = prose(4, f"title {n}")
        text = prose(30, n)
        teaser = prose(6, f"teaser {n % 33}")
        html = f'<article><h1 class="title">{title}</h1><p>{text}</p>'
        cases += [("http://copies.example/", html, f"{title}\n{text}")] * (
            3 if n < 30 else 0
        )
        teasers = f'<div class="qa">{teaser}<br>{teaser} again</div>'
        cases.append(("http://teasers.example/", html + teasers, f"{title}\n{text}"))
    pages_df = create_local_df(
        spark,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    for result_df in (
        extract_main_text(pages_df.repartition(5)),
        extract_main_text(pages_df, infer_wrappers(pages_df.coalesce(1))),
    ):
        texts = dict(result_df.select("page_id", "text").collect())
        assert [
            page_id
            for page_id, (*_, article) in enumerate(cases)
            if texts[page_id] != article
        ] == []


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extracts_article_when_host_has_one_distinct_page(layout):
    for html, article in (make_page(layout, seed) for seed in range(8)):
        assert (
            extract_article_text(html)
            == extract_article_text(html, SiteTemplate(learn_page_wrapper(*[html] * 5)))
            == article
        )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;&#x1F600; &nosuch; 1 < 2</p>",
            "a &lt; b! é😀 &nosuch; 1 < 2",
        ),
        (
            "<P> one\n\t two <b>th</b>ree <p><b>four<br>five",
            "one two three\nfour\nfive",
        ),
        (
            '<p>a<script>var t="</p><p>no";</script>b<!-- <p>no --><style>p{}</style>c',
            "abc",
        ),
        (
            '<p title="a > b">seen<span hidden>no</span><button>no</button></p><p style="display: none">no',
            "seen",
        ),
        (
            "<p>text</p><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><p>end",
            "text\none\ntwo\n3\n4\nend",
        ),
        (
            '<p>some text</p><p><a href="/x">only a link</a></p>',
            "some text\nonly a link",
        ),
        (
            "<h1>T</h1>" + "<section><h2>S</h2><p>body</p></section>" * 2,
            "T\nS\nbody\nS\nbody",
        ),
        (
            "<h1>A long headline</h1>" + "<div><p>one</p></div>" * 2,
            "A long headline\none\none",
        ),
        (
            "<p>a longer text</p><ul><li><p>one<li><p>two</ul>",
            "a longer text\none\ntwo",
        ),
        (
            '<header><h1><a href="/">Linked</a></h1><p>by someone</p></header><p>text',
            "Linked\ntext",
        ),
        ("<h1>T</h1><p>text</p></article><article><h4>reader</h4><p>no</p>", "T\ntext"),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_extracts_text_within_article(html, expected):
    assert extract_article_text(f"<nav>menu</nav><article>{html}") == expected


@pytest.mark.parametrize(("outer", "inner"), [(60, 0), (5000, 0), (100, 100)])
def test_removes_boilerplate_at_any_nesting_depth(outer, inner):
    def wrap_in_divs(text):
        return "<div>" * inner + text + "</div>" * inner

    tags = ("nav", "aside", "footer", 'div class="advert"', 'div id="comments"')
    boilerplate = "".join(
        f"<{tag}>{wrap_in_divs(prose(20, tag))}</{tag.split()[0]}>" for tag in tags
    )
    article = f"<article><h1>Title</h1><p>one</p>{boilerplate}<p>two</p></article>"
    html = (
        "<div>" * outer
        + f'{boilerplate}<div class="sidebar-layout">{wrap_in_divs(article)}</div>'
    )
    assert (
        extract_article_text(html)
        == extract_article_text(html, SiteTemplate(learn_page_wrapper(html, html)))
        == "Title\none\ntwo"
    )


def test_wrapper_respects_max_terms_without_losing_text():
    class_names = (
        f"{a}{b}{c}"
        for a in "qwxyzjkv"
        for b in "bcdfghjklmnpqrstvwxz"
        for c in "bcdfghjklmnpqrstvwxz"
    )
    html = f"<article>{''.join(f'<p class={name}>{name}</p>' for name in class_names)}</article>"
    wrapper = learn_page_wrapper(html, "<article><p>x</p></article>")
    assert (
        len(list(wrapper.terms())) <= MAX_TERMS
        and len(extract_article_text(html, SiteTemplate(wrapper)).split()) == 3200
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(200_000, 1)
    cases = [
        ("http://a.example/", None, ""),
        ("http://a.example/", "", ""),
        ("http://a.example/", "<nav>menu</nav><footer>end</footer>", ""),
        (None, "no markup", "no markup"),
        ("no address", "<div>" * 20_000 + "deep", "deep"),
        (
            "http://b.example/",
            f"<article><p>{long_text}" + "<p>more" * 5000,
            long_text + "\nmore" * 5000,
        ),
    ]
    rows = [(None, url, html) for url, html, _ in cases * 2]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, PAGE_SCHEMA), "host", "wrapper", "TEXT"
    )
    expected = [(url, "mine", text) for url, _, text in cases * 2]
    assert_same_rows(
        extract_main_text(pages_df).select("url", "host", "text"), expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
