import html

import pytest

from tessera.llm import pages

# Invented pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">One</a><li><a>Two</a></ul></nav><!-- x <p>no</p> -->
<div class="cookie-notice">We use cookies, as all do. Agree?</div><script>var t="</p><p>no</p>";</script>
<article><h1>A  heading</h1><p><b>First, a paragraph&nbsp;of text &amp; more.<br>Still the first.<p>Second one, 1 &lt; 2.</p><div title="a>b">Third.</div></article>
<div id="comments"><p>I liked it, really, a lot!</p></div><form><p>Write, please.</p></form><footer>&copy; someone</footer></body></html>"""


def test_article_blocks_in_order():
    assert pages.main_text(PAGE) == "A heading\n\nFirst, a paragraph of text & more. Still the first.\n\nSecond one, 1 < 2.\n\nThird."


def test_pages_without_named_parts():
    long = "A sentence of the story, with a comma. " * 5
    menu = "".join(f"<div><div><div>Item {i}</div></div></div>" for i in range(9))
    got = pages.main_text(f"<body>{menu}<div><p>{long}<p>{long}</div></body>")
    assert got == "\n\n".join([long.strip()] * 2)


@pytest.mark.parametrize("name", ["layout has-sidebar", "container no-sidebar", "sidebar-layout", "comments-enabled", "menu-open site", "withComments", "widget-page"])
def test_names_of_layouts_keep_the_article(name):
    want = pages.main_text(PAGE)
    body = PAGE.index("<article>"), PAGE.index("</article>") + len("</article>")
    assert pages.main_text(f'{PAGE[:body[0]]}<div class="{name}">{PAGE[slice(*body)]}</div>{PAGE[body[1]:]}') == want
    assert pages.main_text(f'<form id="page" class="{name}">{PAGE[slice(*body)]}</form>') == want


@pytest.mark.parametrize("name", ["content-ad", "post-comments", "entry-footer", "ad", "articleComments", "story_share", "related-posts", "newsletter-signup"])
def test_other_parts_inside_an_article_go(name):
    part = f'<div class="{name}"><p>Not a part of the story, but written, as it were, at length.</p></div>'
    for at in ("</article>", "<p>Second"):
        assert pages.main_text(PAGE.replace(at, part + at)) == pages.main_text(PAGE)


def test_long_comments_go():
    thread = "".join(f'<div class="comment"><p>I have read it, and {i} times, with joy. Thanks, really!</p></div>' for i in range(9))
    assert pages.main_text(PAGE.replace("</form>", f'</form><section id="comments">{thread}</section>')) == pages.main_text(PAGE)


def test_head_without_end_tag():
    want = pages.main_text(PAGE)
    assert want and pages.main_text(PAGE.replace("</head>", "")) == want
    assert pages.main_text(PAGE.replace("</head>", "").replace('<body class="has-sidebar">', "")) == want
    assert pages.main_text(PAGE.replace("</title>", "").replace("<style>p{}</style>", "")) == want


def test_lists_and_tables_of_an_article_stay():
    long = ("Some words of a story, told at length, go on and on here. " * 10).strip()
    items, cells = [f"short entry number {i} of it" for i in range(6)], [f"cell {i}" for i in range(6)]
    table = "".join(f"<tr><td>{a}<td>{b}</tr>" for a, b in zip(cells[::2], cells[1::2]))
    body = f"<p>{long}</p><ul>{''.join(f'<li>{x}</li>' for x in items)}</ul><p>{long}</p><table>{table}</table><p>{long}</p>"
    want = "\n\n".join([long, *items, long, *cells, long])
    menu = f"<ul>{''.join(f'<li><a href=/{i}>Page {i}</a>' for i in range(15))}</ul>"
    for page in (f"<body>{menu}<article>{body}</article>{menu}", f"<body>{menu}<div><div>{body}</div></div>{menu}", f"<body>{menu}{body}{menu}"):
        assert pages.main_text(page) == want
    refs = "<ul><li><a href=/r>A source</a></ul>"
    assert pages.main_text(f"<body>{menu}<article>{body}{refs}</article>") == want + "\n\nA source"


def test_odd_rows(spark):
    rows = [(1, "u", None, 5), (None, None, "", 6), (2, "u", "just text", 7), (3, "u", "<p>open <b", 8), (4, "u", "<p>" + html.escape("x, <y> " * 50_000), 9), (5, "u", "<" * 5000 + '<a b="' * 2000, 1)]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[1] == got[None] == "" and got[2] == "just text" and got[4] == ("x, <y> " * 50_000).strip()
    assert pages.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
