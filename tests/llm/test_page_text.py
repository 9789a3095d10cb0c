"""All pages in these tests are synthetic."""

import math
import random

import pytest

from haulsight.llm.main_text import extract_main_text
from haulsight.llm.page_layout import parse_layout
from haulsight.llm.style_tree import extract_text, build_style_trees
from tests.building import records, collect_sorted_tuples
from tests.llm.corpus import generate_text, table, with_clashing_columns

BODY = "The body of the article, which is longer than what stands around it."


def extract_text_by_markup(html):
    layout = parse_layout(html)
    return extract_main_text(layout, [1.0] * len(layout.boxes), 0.3)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;\n b&#33; &lt;i&gt;<p>un<b>broken</b><br>next",
            "a & b! <i>\nunbroken\nnext",
        ),
        (
            '<title>t</title><script>var a="</p>"</script><style>p{}</style><!-- <p>no --><p a=">">1 < 2',
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><div>text</div><aside>s</aside><footer>f</footer>",
            "text",
        ),
        (
            "<article><header><h1>T</h1><p>by me</p></header><p>a<div class='ad-slot'>buy</div><p>b</article>",
            "T\na\nb",
        ),
        (
            f"<main><h1>T</h1><p>{BODY}<section id=comments><article>{BODY * 9}</article></section></main>",
            f"T\n{BODY}",
        ),
        (
            f"<form><div class=sidebar-layout><h1>T</h1>{BODY}<div class=sideBar>s</div></div></form>",
            f"T\n{BODY}",
        ),
        (
            "<p>a<form>Sign up<input><button>Go</button></form><p hidden>h<p style='display: none'>n<p>b",
            "a\nb",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul><p>See <a href=/y>this</a> too",
            "See this too",
        ),
        (
            "<p>a <span class=ad><span>x</span>y</span>b<pre><span class=comment>#c</span></pre>",
            "a b\n#c",
        ),
        (
            f"<article>teaser</article><div><h1>T</h1><p>{BODY}</div><div>other</div>",
            f"T\n{BODY}",
        ),
        (
            f"<h1>T</h1><article><p>{BODY}<ul><li>x<li>y</ul><table><tr><td>1<td>2</table>",
            f"T\n{BODY}\nx\ny\n1\n2",
        ),
        (
            f"<h1>Site</h1><div><h1>T</h1>{BODY * 5}</div><div>{BODY * 50}</div>",
            f"T\n{BODY * 5}",
        ),
        (
            f"<div>buy</div><h2>T</h2><div><p>{BODY}<ol><li>{BODY * 3}<li>y</ol></div>bye",
            f"T\n{BODY}\n{BODY * 3}\ny",
        ),
        (
            "<body class=sidebar><div class=post><header><h1>T</h1>by me</header><h2 class=header>a</h2>b",
            "T\na\nb",
        ),
        (
            "<div class=c-1ad4>a</div><div class=ad7f>b</div><div class=ad2>c</div><div class=topAd>d</div>",
            "a\nb",
        ),
        ("</div></p>plain <b", "plain"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:25],
)
def test_html_parsing_follows_browser_rules(html, expected):
    assert extract_text_by_markup(html) == expected


PROSE = f"{BODY} {BODY}"
REPLIES = f"<article>{'First! ' * 60}</article><article>{'Me too. ' * 50}</article>"


@pytest.mark.parametrize(
    "html",
    [
        f"<article><h1>T</h1><p>{PROSE}<section><h2>Your views</h2>{REPLIES}</section></article>",
        f"<article><h1>T</h1><p>{PROSE}<article>The only reply</article></article>",
        f"<div><h1>T</h1><p>{PROSE}</div><section><h2>Your views</h2>{REPLIES}</section>",
        f"<article><h1>T</h1><p>{PROSE}<div><h3 class=x>Leave a reply</h3><div>Be kind</div></div></article>",
        f"<article><h1>T</h1><p>{PROSE}<h2>2 Kommentare</h2><h4>Kim</h4><p>Gut<h2>Related posts</h2><p>More</article>",
        f"<article><h1>T</h1><div><small>Advertisement</small><p>Buy now</div><p>{PROSE}</article>",
        f"<article><div>Advertisement</div><h1>T</h1><p>{PROSE}</article>",
        f"<article><header><h1>T</h1><p>by me<p>{PROSE}</header></article>",
        f"<article><h1>T</h1><article><p>{PROSE}</article></article>",
    ],
    ids=range(9),
)
def test_removes_comments_and_ads_without_class_or_id_hints(html):
    assert extract_text_by_markup(html) == f"T\n{PROSE}"


@pytest.mark.parametrize(
    "html",
    [
        f"<article><h1>T</h1><p>{PROSE}<h2>Comments</h2><p>They start with #<h2>Loops</h2><p>They repeat</article>",
        f"<article><h1>T</h1>{PROSE}<section><h2>Comments</h2>a</section><section><h2>Loops</h2>b</section></article>",
        f"<article><h1>Comments</h1><p>{PROSE}</article>",
        f"<article><h1>Advertisement</h1><p>{PROSE}</article>",
        f"<article><h1>T</h1><p>{PROSE}<table><tr><th>Comments<th>Score<tr><td>good<td>3</table></article>",
        f"<article><h1>T</h1>{PROSE}<article><h2>Noon</h2>a</article><article><h2>Night</h2>b</article></article>",
        f"<article><header><h1>T</h1><p>{PROSE}</header><article><p>{BODY}</article></article>",
    ],
    ids=range(7),
)
def test_keeps_article_content_that_resembles_boilerplate(html):
    assert extract_text_by_markup(html).split("\n") == [
        block.text for block in parse_layout(html).blocks
    ]


def make_section(section_id, heading, inner_html=""):
    return f"<section id={section_id}><h2>{heading}</h2><p>{BODY}</p>{inner_html}</section>"


def test_keeps_content_section_whose_id_is_its_heading_slug():
    social_history = make_section("social-history", "2. Social history")
    boilerplate = (
        make_section("comments", "Comments")
        + make_section("social", "Follow us")
        + make_section("sponsored", "Sponsored")
    )
    expected = f"T\nEarly years\n{BODY}\n2. Social history\n{BODY}"
    for sections in (
        make_section("early-years", "Early years") + social_history,
        make_section("early-years", "Early years", social_history),
    ):
        assert (
            extract_text_by_markup(
                f"<article><h1>T</h1>{sections}{boilerplate}</article>"
            )
            == expected
        )
    share_section = make_section("share-this", "Share this")
    assert (
        extract_text_by_markup(
            f"<article><h1>T</h1><p>{PROSE}</p>{share_section}</article>"
        )
        == f"T\n{PROSE}"
    )


@pytest.mark.parametrize(
    "notice",
    ["&copy; Site", "Copyright 2020 Site", "Site GmbH. Alle Rechte vorbehalten."],
)
def test_removes_copyright_notice_only_at_end_of_page_without_article(notice):
    assert (
        extract_text_by_markup(f"<h1>T</h1><p>{PROSE}<p>{notice}<p>All rights reserved")
        == f"T\n{PROSE}"
    )
    assert extract_text_by_markup(f"<p>{notice}") == ""
    for html in (
        f"<h1>T</h1><p>{notice}<p>{PROSE}",
        f"<article><h1>T</h1><p>{PROSE}<p>{notice}</article>",
    ):
        assert extract_text_by_markup(html).count("\n") == 2


@pytest.mark.parametrize(
    "last", ["Copyright lasts 70 years.", "Few books still say all rights reserved."]
)
def test_keeps_prose_about_copyright(last):
    assert (
        extract_text_by_markup(f"<h1>T</h1><p>{PROSE}<p>{last}")
        == f"T\n{PROSE}\n{last}"
    )


def make_unmarked_page(visitor_number, article):
    """Build a page with no markup hints to distinguish the template from the article."""
    paragraphs = "".join(f"<p>{line}</p>" for line in article)
    return (
        f"<div><div>Welcome to our site, visitor {visitor_number}</div></div>"
        f"<div>{paragraphs}<div class=x1>Please tell your friends about us</div></div>"
        f"<table><tr><td>Opening hours and other things that never change</td></tr></table>"
    )


def test_style_tree_removes_repeated_boilerplate_per_site(large_spark):
    rng = random.Random(1)
    articles = [
        [generate_text(rng, 20) for _ in range(rng.randint(1, 4))] for _ in range(30)
    ]
    articles[:10] = [articles[0]] * 10
    pages = [
        (n, f"https://Site.test/{n}", make_unmarked_page(n, article))
        for n, article in enumerate(articles)
    ]
    pages.append((30, "https://lonely.test/", make_unmarked_page(0, ["text"])))
    texts = [
        text
        for _, text in collect_sorted_tuples(
            extract_text(table(large_spark, "pages", pages)), "page_id", "text"
        )
    ]
    assert texts[:30] == ["\n".join(article) for article in articles]
    assert texts[30].count("\n") == 3


@pytest.mark.parametrize(
    "sizes",
    [(91, 9), (600, 4), (5,) * 12],
    ids=["small section", "tiny section", "many layouts"],
)
def test_removes_template_from_every_site_layout(large_spark, sizes):
    rng = random.Random(3)
    wrappers = [
        f"layout-{letter}"
        for letter, size in zip("abcdefghijkl", sizes)
        for _ in range(size)
    ]
    articles = [
        [generate_text(rng, 20) for _ in range(rng.randint(1, 4))] for _ in wrappers
    ]
    pages = [
        (
            n,
            f"https://site.test/{n}",
            f"<div class={wrapper}>{make_unmarked_page(n, article)}</div>",
        )
        for n, (wrapper, article) in enumerate(zip(wrappers, articles))
    ]
    extracted = collect_sorted_tuples(
        extract_text(table(large_spark, "pages", [*pages, pages[-1]])),
        "page_id",
        "text",
    )
    assert [text for _, text in extracted] == [
        "\n".join(article) for article in [*articles, articles[-1]]
    ]


def test_importance_propagates_to_root_from_any_depth(spark):
    pages = [
        (n, "http://s.test", "<div>" * 15 + word)
        for n, word in enumerate(["one", "two", "six", "ten"])
    ]
    nodes = records(build_style_trees(table(spark, "pages", pages)))
    expected = {depth: 0.9 ** (16 - depth) for depth in range(17)}
    assert {node["depth"]: node["composite"] for node in nodes} == pytest.approx(
        expected
    )
    assert {node["branch"] for node in nodes} == {1}


def test_keeps_numeric_table_cells_as_content(spark):
    pages = [
        (n, "http://s.test", f"<p>{'word ' * n}end<table><tr><td>{n} kg</table>")
        for n in range(8)
    ]
    assert all(
        text.endswith(f"end\n{n} kg")
        for n, _, text in collect_sorted_tuples(
            extract_text(table(spark, "pages", pages))
        )
    )


def test_importance_matches_style_and_content_entropy(spark):
    bodies = ["<div class=a>same</div><div class=b>one</div>"] * 2 + [
        "<div class=a>same</div><div class=b>two</div>",
        "<div class=b>six</div><div class=a>same</div>",
    ]
    nodes = records(
        build_style_trees(
            table(
                spark,
                "pages",
                [(n, "http://s.test", body) for n, body in enumerate(bodies)],
            )
        )
    )
    by_label = {node["label"]: node for node in nodes}
    content_importance = {
        node["parent"]: node["importance"] for node in nodes if node["label"] == "#text"
    }
    style_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert content_importance == pytest.approx(
        {by_label["div.a"]["node"]: 0, by_label["div.b"]["node"]: 1 - 0.5 / 3}, abs=1e-5
    )
    assert by_label["page"]["importance"] == pytest.approx(style_entropy, abs=1e-5)
    assert by_label["page"]["composite"] == pytest.approx(
        0.19 * style_entropy + 0.81 * (0 + 0.9 * 5 / 6) / 2, abs=1e-5
    )
    assert by_label["page"]["branch"] == pytest.approx(5 / 6, abs=1e-5)


def test_extract_text_edge_cases(spark):
    long_text = generate_text(random.Random(2), 300_000)
    pages = [
        (0, None, "<p>no url"),
        (1, "http://a.test", None),
        (2, "http://a.test", ""),
        (3, "no scheme", "x"),
    ]
    pages += [(4, "http://copies.test", "<div>all alike</div>")] * 5
    pages += [
        (5, "http://b.test", f"<p>{long_text}"),
        (6, "http://b.test", "<div>" * 20_000 + "deep"),
    ]
    pages_df = with_clashing_columns(
        table(spark, "pages", pages), "host", "tree", "text"
    )
    expected = [
        (0, "no url"),
        (1, ""),
        (2, ""),
        (3, "x"),
        *[(4, "all alike")] * 5,
        (5, long_text),
        (6, "deep"),
    ]
    assert collect_sorted_tuples(extract_text(pages_df), "page_id", "text") == expected
    assert collect_sorted_tuples(
        extract_text(table(spark, "pages", [(None, None, "x")]))
    ) == [(None, None, "x")]
    assert extract_text(table(spark, "pages", [])).count() == 0
