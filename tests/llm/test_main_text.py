"""Tests for main text extraction, which uses templates to remove boilerplate when a host has enough pages."""

import html
import re

import pytest

from lootline.llm import queries
from lootline.llm.html_blocks import read_page
from lootline.llm.main_text import article_of, extract_main_text
from lootline.llm.page_templates import infer_templates
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_pages, generate_text, read_sample_rows

ARTICLE_TEXT = generate_text("story", 60)


def run_extraction(spark, rows, **options):
    pages_df = make_pages(spark, rows)
    return collect_sorted_rows(
        extract_main_text(pages_df, infer_templates(pages_df), **options).drop("url")
    )


def make_page_without_hints(page_id, paragraphs):
    """Build a page with non-semantic class names and a sidebar that may be longer than the article."""
    comments = "".join(
        f'<div class="q7"><p>{generate_text(100 * page_id + n, 25)}</p></div>'
        for n in range(page_id % 7)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div><a href="/">Home</a> <a href="/{page_id}">Next</a></div>'
        f'<div class="k1"><p>{generate_text("legal", 300)}</p></div>'
        f'<div class="m2"><h1>Title {page_id}</h1><div class="z">{body}<p>Get our letter every week.</p></div></div>'
        f'<div class="t3"><p>{generate_text(f"side{page_id}", 200 if page_id == 0 else 9)}</p></div>'
        f'<div class="r">{comments}</div>'
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a &amp;amp; b&#x21; &lt;i&gt;\n  c<br>d</p><P>e<b>f</p>g",
            "a &amp; b! <i> c d\n\nef\n\ng",
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><!-- <p>c</p> --><p title='a>b'>1 < 2<style>p{}",
            "1 < 2",
        ),
        (
            "<article><header><h1>T</h1><p>by A</p></header><p>b<footer>f</footer></article><aside>c</aside>",
            "T\n\nb",
        ),
        (
            "<article><p>a <span class=ad>b <span>c</span></span>d<form>e<input></form><p hidden>f</article>",
            "a d",
        ),
        (
            "<article><ul><li>a<li>b<li><a href=x>more</a></ul><table><tr><td>c<td>d</table>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            f"<article><p>a</article><div id=comments><article><p>{ARTICLE_TEXT}</article></div>",
            "a",
        ),
        (
            f"<form><div class=menu-open><nav>n</nav><h1>T</h1><p>{ARTICLE_TEXT}</div></form>",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<h1>T</h1><div class=c><p>{ARTICLE_TEXT}</div><p>fine print",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=x>tiny</div><div class=y>{ARTICLE_TEXT}<br><br>end</div>",
            f"{ARTICLE_TEXT}\n\nend",
        ),
        (
            f"<div id=sidebar-left><article><h1>T<h2 id=search>S</article></div><p class=ad>{ARTICLE_TEXT}",
            "T\n\nS",
        ),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;", "\N{REPLACEMENT CHARACTER} A"),
        ("<p>a</p><script>x = '</scripts>'; y = 1</script ><p>b", "a\n\nb"),
        (
            f"<div class=post><header><h1>T</h1><p>by A</header><div class=body><p>{ARTICLE_TEXT}",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<main><div class=postHeader><h1>T</h1></div><div class=a><div class=b><p>{ARTICLE_TEXT}",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<main><header><h1>T</h1></header><p>{ARTICLE_TEXT}</main>",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=post><div class=title><h1>T</h1></div><div class=body><p>{ARTICLE_TEXT}",
            f"T\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<header><h1>Site</h1></header><div class=body><p>{ARTICLE_TEXT}",
            ARTICLE_TEXT,
        ),
        (
            f"<div id=page><header><h1>Site</h1><li><a href=/>Home</a></header><div class=body><p>{ARTICLE_TEXT}",
            ARTICLE_TEXT,
        ),
        (
            f"<div id=page><aside><h1>Elsewhere</h1></aside><div class=body><p>{ARTICLE_TEXT}",
            ARTICLE_TEXT,
        ),
        (
            f"<div role=main><p>{ARTICLE_TEXT}</div><div class=x><p>{ARTICLE_TEXT} and more</div>",
            ARTICLE_TEXT,
        ),
        (
            "<article><pre><span class=comment># why</span>\nx = 1</pre></article>",
            "# why x = 1",
        ),
        (
            "<article><p>a<div class=commentList>b</div><div id=adSlot>c</div><p style='Visibility: hidden'>d",
            "a",
        ),
        ("<article><p>a <video>No player</video><canvas/>b</article>", "a b"),
        ("<nav><p>only a menu</nav>", ""),
        ("no markup at all", "no markup at all"),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_article_without_template(markup, expected):
    assert article_of(read_page("a.example", markup), (), None) == expected


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_template_removes_boilerplate_without_semantic_hints(spark, max_broadcast):
    articles = [
        [generate_text(f"{n}/{line}", 30) for line in range(1 + n % 4)]
        for n in range(16)
    ]
    articles = [
        article + ["A common line."] * (len(article) > 1) for article in articles
    ]
    rows = [
        (n, f"https://News.example/{n}", make_page_without_hints(n, article))
        for n, article in enumerate(articles)
    ]
    expected = [
        (n, "\n\n".join([f"Title {n}", *article])) for n, article in enumerate(articles)
    ]
    assert run_extraction(spark, rows, max_broadcast=max_broadcast) == expected
    assert article_of(read_page("news.example", rows[0][2]), (), None) != expected[0][1]


def test_extracts_article_from_non_semantic_layouts(spark):
    layouts = [
        "<div class=c1><p>{aside}</div><div class=c2>{article}</div><div class=c3><p>{remark}<p>{remark}</div>",
        "<div class=box><p>{aside}</div><div class=box>{article}</div><div class=box><p>{remark}</div>",
        "<table><tr><td>{aside}<tr><td>{article}<tr><td>{remark}</table>",
        "<div class=a><p>{aside}</div><div class=post{number}>{article}</div>",
    ]
    rows, expected = [], []
    for page_id in range(6 * len(layouts)):
        parts = {
            "aside": generate_text(-page_id, 9),
            "remark": generate_text(f"remark {page_id}", 50),
            "number": page_id,
        }
        markup = layouts[page_id // 6].format(
            article=f"<h1>Title {page_id}</h1><p>{generate_text(page_id, 60)}", **parts
        )
        rows.append((page_id, f"http://site{page_id // 6}.example/", markup))
        expected.append((page_id, f"Title {page_id}\n\n{generate_text(page_id, 60)}"))
    assert run_extraction(spark, rows) == expected


def test_infers_template_per_layout_on_same_host(spark):
    layout = (
        "<div class=top><p>{teaser}</div><div class=a{kind}><p>{aside}</div>"
        "<div class=b{kind}><p>{story}<p>Tell a friend about section {kind}.</div>"
    )
    rows = [
        (
            99,
            "http://a.example/",
            f"<div class=top><p>teaser</div><div class=unique><p>{generate_text(99, 60)}</div>",
        )
    ]
    for page_id, kind in enumerate("x" * 10 + "y" * 8 + "z" * 6):
        texts = {
            "teaser": generate_text(f"t{page_id}", 30),
            "aside": generate_text(f"a{page_id}", 9 if page_id % 6 else 90),
        }
        rows.append(
            (
                page_id,
                "http://a.example/",
                layout.format(kind=kind, story=generate_text(page_id, 60), **texts),
            )
        )
    assert run_extraction(spark, rows) == [
        (page_id, generate_text(page_id, 60)) for page_id, _, _ in sorted(rows)
    ]


def test_article_repeated_on_most_pages_is_not_boilerplate(spark):
    titles = ["Same"] * 8 + ["Other", "Third"]
    markup = (
        "<nav>{0}</nav><article><h1>{1}</h1><p>{1} story.</p><p>Edit {0}.</p></article>"
    )
    rows = [
        (n, "http://a.example/", markup.format(n, title))
        for n, title in enumerate(titles)
    ]
    assert run_extraction(spark, rows) == [
        (n, f"{title}\n\n{title} story.\n\nEdit {n}.") for n, title in enumerate(titles)
    ]


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(line, 20) for line in range(5_000)]
    rows = [
        (None, None, "<p>a"),
        (1, "", None),
        (2, "::", ""),
        (3, "//b.example", "<p>".join(paragraphs)),
    ]
    rows += [(4, "http://c.example", "<p>b</p><p>b</p>")] * 5
    assert run_extraction(spark, rows) == [
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, "\n\n".join(paragraphs)),
        *[(4, "b\n\nb")] * 5,
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_page_articles_query_on_sample_data(spark, sample_data):
    expected = []
    for page in read_sample_rows(sample_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_articles(spark, sample_data)) == sorted(
        expected
    )
