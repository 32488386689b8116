"""Main text of made-up pages, and line alignment against the textbook table."""

from __future__ import annotations

import random

from roadtrace.llm.main_text import Page, extract_text, shared_lines

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="nav-open">
<nav><ul><li><a href="/x">Menu</a></ul></nav><header><h2>Site</h2></header><div class="ad">Buy<div>now</div>!</div>
<article id=a1><header><h1>One &amp; two</h1></header><p>A  <b>bold</b>\n word,<br>then more &lt;b&gt;.<p>Second &#233;&nbsp;end
<aside>Related</aside><form><p>Your mail<input></form><div class='cookie-notice'><p>We use cookies</div>
<table><tr><td>x<td>y</table><p>Last</p><section id="comments"><p>Nice!</section></article>
<!-- <p>not shown --><footer>&copy; us</footer></body></html>"""


def _lines(html):
    return Page(html).candidates()


def test_article_without_its_surroundings():
    assert _lines(ARTICLE) == (True, ["One & two", "A bold word, then more <b>.", "Second é end", "x", "y", "Last"])
    assert _lines("") == _lines("<p></p>") == _lines("<nav>a") == (False, [])
    assert _lines("a < b & c <d") == (False, ["a < b & c"])
    assert _lines("<article><p>cut &am") == (True, ["cut &am"])
    assert _lines("<main><p>in</main><div>out</div>") == (False, ["in"])
    assert _lines("<article>a</article><article class=comment>b</article>") == (True, ["a"])
    assert _lines("<p>x<!-- open <p>y") == (False, ["x"])


def test_long_pages_take_linear_time():
    assert len(_lines("<div>" * 50_000 + "</b>" * 50_000 + "x")[1]) == 1
    assert len(_lines('<a href="x' * 50_000)[1]) == 0
    assert len(_lines("<article>" + "<p>x y" * 200_000)[1]) == 200_000


def test_alignment_is_a_longest_one():
    rng = random.Random(2)
    for size in [*range(12), 300, 700]:
        a, b = ([rng.randrange(size // 2 + 2) for _ in range(rng.randrange(size + 1))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(x in rest for x in found)


def test_neighbours_show_what_is_furniture(spark):
    """Pages without an article element: the frame that all pages of a host share goes."""
    def page(host, n):
        return f"<div>{host} home</div><div>About us</div><div><p>Story {n} of {host}</p><p>It ends {n}.</p></div><div>Imprint</div>"

    rows = [(f"https://{host}/news/{n:03d}?x={n}", page(host, n), n, "an input column") for host in "ab" for n in range(60)]
    rows += [("http://a/news/zzz", ARTICLE, 60, None), (None, None, 61, None), ("http://c/", "<p>Alone</p>", 62, None), rows[0]]
    pages = spark.createDataFrame(rows, "url string, html string, n int, text string")
    got = extract_text(pages).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"url", "n", "text"}
    for row in got:
        if row.n < 60:
            assert row.text == f"Story {row.n} of {row.url[8]}\nIt ends {row.n}."
    assert {row.n: row.text for row in got if row.n > 60} == {61: "", 62: "Alone"}
    assert next(row.text for row in got if row.n == 60).startswith("One & two\nA bold")
    assert extract_text(pages.limit(0)).count() == 0


def test_neighbours_show_furniture_inside_articles(spark):
    """Lines that another page has in a row outside its article go; quotations, headings and words of the own menu stay."""
    def page(title, inside, frame="<p>Read us daily</p><p>Or weekly</p>"):
        return (f"<nav><li>Home<li>Maps</nav><article><h1>{title}</h1>{inside}<p>We all quote this.</p></article>{frame}"
                f"<div class=related><p>Second</p></div>")

    rows = [("http://a/1", page("First", "<p>One</p><p>Read us daily</p><p>Or weekly</p><p>Maps</p>", "")), ("http://a/2", page("Second", "<p>Two</p>")),
            ("http://d/1", page("First", "<p>Or weekly</p>", "")), ("http://d/2", page("Third", "<p>Two</p>")),
            ("http://b/1", page("Second", "<p>Read us daily</p>")), ("http://c/1", page("Second", "<p>Home</p>")), ("http://c/2", page("Second", "<p>Home</p>"))]
    got = {row.url: row.text for row in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {"http://a/1": "First\nOne\nMaps\nWe all quote this.", "http://a/2": "Second\nTwo\nWe all quote this.",
                   "http://d/1": "First\nOr weekly\nWe all quote this.", "http://d/2": "Third\nTwo\nWe all quote this.",
                   "http://b/1": "Second\nRead us daily\nWe all quote this.", **{f"http://c/{n}": "Second\nHome\nWe all quote this." for n in (1, 2)}}
