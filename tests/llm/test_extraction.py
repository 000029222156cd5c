import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import extraction
from earshot.llm.extraction import extract_main_text, infer_wrappers, extract_site_texts
from earshot.llm.html_blocks import parse_blocks
from earshot.llm.wrappers import infer_wrapper
from tests.llm.corpus import VERY_LONG_TEXT, collect_row_counts, prose, table

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic site layouts. Only the first two label each section with semantic tags or class names.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad">{advert}</div>{rest}
        <form><label>Mail</label><button>Go</button></form></article>
        <section id="comments">{comments}</section></main><aside><p>{teaser}</p></aside>
        <footer>{notice}</footer>""",
    "named": """<form><div class="page with-sidebar"><div class="topNav">{menu}</div>
        <div class="post" id="post-{serial}"><h1>{title}</h1><div class="entry">{first}{rest}</div>
        <div class="comment-list">{comments}</div></div><div class="sidebar">{teaser}</div></div>
        </form>""",
    "scrambled": """<div class="k2"><h1>Site</h1>{menu}</div><div class="q7"><p>{notice}</p></div>
        <div class="w1"><div class="z9"><h1>{title}</h1><div class="b4">{first}<div>Follow us</div>
        {rest}<ul><li><a href="/">{advert}</a></ul></div><div class="r5"><h3>Replies</h3>{comments}
        </div></div><div class="s3"><p>{teaser}</p>{menu}</div></div>
        <div class="f8">{advert}</div>""",
    "nameless": """<div>{menu}</div><div><p>{advert}</p></div><h1>{title}</h1><div>{first}{rest}
        </div><div>{comments}</div><div><p>{notice}</p></div>""",
    "table": """<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{first}{rest}<TD>{teaser}
        <TR><TD>{comments}<TR><TD><p>{notice}</TABLE>""",
    "sections": """{menu}<article><h1>{title}</h1><section>{first}</section><section>{rest}
        </section><div class="x1">{comments}</div></article><div class="x2">{advert}</div>""",
    "bare": """<div>{menu}</div><h1>{title}</h1>{first}{rest}<div>{advert}</div>""",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(seed)

    def make_text(n: int) -> str:
        return prose(rng.getrandbits(32), n)

    title = make_text(6)
    blocks = [make_text(rng.randint(1, 80)) for _ in range(rng.randint(1, 7))]
    comment = '<div class="c{0}"><span>{1}</span><p>{2}</p></div>'
    html = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{blocks[0]}</p>",
        rest="".join(f"<p>{block}</p>" for block in blocks[1:]),
        menu="".join(
            f'<a href="/{n}">{make_text(1)}</a> | ' for n in range(rng.randint(3, 6))
        ),
        comments="".join(
            comment.format(0, make_text(1), make_text(50))
            for _ in range(rng.randrange(7))
        ),
        notice=prose(0, 300),
        advert=make_text(12),
        teaser=make_text(40),
        serial=seed,
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *blocks]
    )


def expression(*pages: str) -> str:
    return infer_wrapper(map(parse_blocks, pages)).expression()[
        len("<html>") : -len("</html>")
    ]


def test_wrapper_generalizes_mismatches_to_fields_optionals_and_repeats():
    pages = [
        "<h2>Books</h2><h1>A</h1><ul><li>a<li>b</ul>",
        "<h2>Books</h2><h1>B</h1><p>new</p><ul><li>c</ul>",
        "<h2>Books</h2><h1>C</h1><ul><li>d<li>e<li>f</ul>",
    ]
    expected = '<h2>"Books"</h2><h1>#text</h1>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul>'
    assert expression(*pages) == expected
    assert expression("<dt>a<dd>b<dt>c<dd>d") == "((<dt>#text</dt>)?(<dd>#text</dd>)?)+"


HTML_TREES = st.recursive(
    st.just(""),
    lambda children: st.lists(
        st.tuples(st.sampled_from(["nav", "ul", "ol"]), children), max_size=4
    ).map(lambda parts: "".join(f"<{tag}>{content}</{tag}>" for tag, content in parts)),
    max_leaves=8,
)


@given(st.lists(HTML_TREES, min_size=1, max_size=4))
def test_wrapper_regex_matches_all_source_pages(pages):
    assert all(re.fullmatch(expression(*pages), html) for html in pages)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    htmls, articles = zip(*(page(layout, seed) for seed in range(25)))
    assert tuple(extract_site_texts([parse_blocks(html) for html in htmls])) == articles


@pytest.mark.parametrize("layout", ["semantic", "named", "bare"])
def test_extracts_article_from_single_page_with_unambiguous_layout(layout):
    for html, article in (page(layout, seed) for seed in range(25)):
        assert extract_site_texts([parse_blocks(html)]) == [article]


# Synthetic pages and their expected article blocks. {a} and {b} vary per page.
BOILERPLATE_TEMPLATE = '<nav><a href="/">Home</a></nav><div class="ad">Buy</div>{0}<div id="comments">Yes</div>'
EXTRACTION_CASES = {
    "shared subheadings": (
        "<article><h1>{a}</h1><h2>Ingredients</h2><table><tr><th>Amount<tr><td><a href=x>{b}</a>"
        "</table><div><h2>Method</h2></div><p>{a}<p>Serve hot.</article>",
        "{a}|Ingredients|Amount|{b}|Method|{a}|Serve hot.",
    ),
    "shared subheadings without a landmark": (
        '<div class="x"><h1>{a}</h1><h2>Method</h2><p>{b}<p>Serve hot.</div>',
        "{a}|Method|{b}|Serve hot.",
    ),
    "anchors": (
        '<article><p>{a}<h2 id="social-impact">Impact</h2><section id="related-work"><p>{b}'
        '</section><p class="ad">Buy<ul class="related-links"><li>More</ul></article>',
        "{a}|Impact|{b}",
    ),
    "lead": (
        "<article><header><h1>T</h1><p>{a}</header><p>{b}<p>{b}</article>",
        "T|{a}|{b}|{b}",
    ),
    "linked quotation": (
        "<article><p>{a}<blockquote><a href=x>{b}</a></blockquote><p><a href=y>Q</a></article>",
        "{a}|{b}|Q",
    ),
    "frame": (
        '<div class="page with-sidebar"><article><h2>T</h2><p>{a}</article></div>',
        "T|{a}",
    ),
    "page-wide form": (
        "<form><article><h2>T</h2><p>{a}<p>{b}</article></form>",
        "T|{a}|{b}",
    ),
    "deep": (
        "<div>" * 3000
        + BOILERPLATE_TEMPLATE.format("<article><h1>T</h1><p>{a}</article>"),
        "T|{a}",
    ),
    "inline advert": (
        '<article><p>{a} <span class="ad">Buy <span>it</span> now</span> on <span class="comment">#'
        "</span><p><span hidden>unclosed<p>{b}</article>",
        "{a} on #|{b}",
    ),
    "named comments": (
        '<article><p>{a}<p>{a}<div class="kommentare"><p>{b}</article>',
        "{a}|{a}",
    ),
    "nameless comments": (
        '<article><h1>T</h1><p>{a}<div class="x"><div>Al<p>{b}</div><div>Bo<p>{b}</div></article>',
        "T|{a}",
    ),
    "long references": (
        f"<article>&#{'9' * 5000}; &#{'0' * 5000}65;</article>",
        "\ufffd A",
    ),
}


@pytest.mark.parametrize("n_pages", [1, 2, 3, 9])
@pytest.mark.parametrize("case", EXTRACTION_CASES)
def test_extracts_exact_article_for_any_page_count(case, n_pages):
    html, blocks = EXTRACTION_CASES[case]
    texts = [{"a": prose(n, 30), "b": prose(100 + n, 20)} for n in range(n_pages)]
    actual = extract_site_texts(
        [
            parse_blocks(BOILERPLATE_TEMPLATE.format(html.format(**fields)))
            for fields in texts
        ]
    )
    assert actual == [blocks.format(**fields).replace("|", "\n") for fields in texts]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_duplicated_across_pages_is_not_treated_as_boilerplate(tag):
    article = f"<{tag}><h1>Title</h1><p>{prose(1)}<p>{prose(2)}</{tag}>"
    pages = [
        parse_blocks(f"{article}<div><p>Served at 12:0{n}</div>") for n in range(3)
    ]
    assert extract_site_texts(pages) == [f"Title\n{prose(1)}\n{prose(2)}"] * 3


def test_alignment_finds_articles_missed_by_single_page_extraction():
    notice = f'<div class="a"><p>{prose(0, 150)}<p>{prose(1, 50)}</div>'
    articles = [[prose(10 + n, 40), prose(20 + n, 40)] for n in range(4)]
    pages = [
        parse_blocks(f'{notice}<div class="b"><p>{"<p>".join(paragraphs)}')
        for paragraphs in articles
    ]
    assert extract_site_texts(pages) == [
        "\n".join(paragraphs) for paragraphs in articles
    ]
    assert extract_site_texts(pages[:1]) == [f"{prose(0, 150)}\n{prose(1, 50)}"]


def test_strips_markup_and_splits_text_into_blocks():
    html = """<!DOCTYPE html><script>var t = "</p><p>no";</script><STYLE>p {}</STYLE><article>
        <h1 title="a > b">Fish &amp;amp;\n\tchips</h1><!-- <p>no</p> --><p><b>bo</b>ld, 1 < 2 &#x41;
        <svg><text>no</text></svg> <a href=x>linked</a> words in a sentence<br>next<p>same<p>same
        </div><ul><li>one<li>two</ul><table><tr><td>cell</table><p>cut <i class="o"""
    expected = ["Fish &amp; chips", "bold, 1 < 2 A linked words in a sentence"]
    expected += "next same same one two cell cut".split()
    assert extract_site_texts([parse_blocks(html)]) == ["\n".join(expected)]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/\"'= &x", "<p", "<div>", "</div>", "<h1>", "<nav>", "<!--"]
        )
    )
)
def test_handles_malformed_html(parts):
    assert isinstance(extract_site_texts([parse_blocks("".join(parts))])[0], str)


def test_shards_large_host_and_handles_edge_case_pages(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARD_PAGES", 50)
    rows = [
        (n, f"https://Big.example:80/{n}", *page("scrambled", n)) for n in range(150)
    ]
    rows += [
        (200 + n, f"//copies.example/{n}", f"<p>Same<!-- {n} -->", "Same")
        for n in range(4)
    ]
    rows += [
        rows[0],
        (None, "http://big.example", None, ""),
        (300, None, "<p>Alone", "Alone"),
        (301, "not a url", "", ""),
        (302, "http://menu.example", "<nav>Home</nav><footer>Imprint</footer>", ""),
        (303, "http://long.example", "<div>" * 5000 + VERY_LONG_TEXT, VERY_LONG_TEXT),
    ]
    pages = table(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    assert collect_row_counts(extract_main_text(pages)) == Counter(
        (*row[:2], row[3]) for row in rows
    )
    shard_sizes = [
        row.n_pages
        for row in infer_wrappers(pages).filter("host = 'big.example'").collect()
    ]
    assert sum(shard_sizes) == 151 and max(shard_sizes) < 60
