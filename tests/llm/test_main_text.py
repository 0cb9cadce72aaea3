"""Main text of made-up pages."""

import pytest

from quillguard.llm.main_text import extract_main_text, main_text

PROSE = "The cat is on the mat and it is not the one that was in the house with you."

PAGES = {
    "": "",
    "Only text &amp; no markup": "Only text & no markup",
    "<p>Short.</p>": "Short.",
    # A short article between a menu and a footer, unclosed tags, and an advert like the text.
    "<head><title>T</title></head><nav><ul><li><a href='/a'>A</a></ul></nav><!-- x --><div class='ad'>The ad is in it.</div>"
    "<article><h1>Head&lt;</h1><p><b>One<br>two.<br><p>Three\n  four&nbsp;five</article><footer>&copy; me</footer>":
        "Head<\n\nOne two.\n\nThree four five",
    # Without an article element: links make a menu, short blocks follow their neighbours, comments are left out.
    f"<div><a href=1>Start</a></div><div><a href=2>News of the day</a></div><div>Menu</div><div><a href=3>More</a></div>"
    f"<h2>Title</h2><p>{PROSE}</p><p>Yes.</p><div id='comments'><p>{PROSE}</p></div>": f"Title\n\n{PROSE}\n\nYes.",
    "<article><p>a</p><script>if (a < b) '</p><p>no</p>'</script><p>b > a</p><form>Name <input name=n></form></article>":
        "a\n\nb > a",
    "<main><header><h1>Kept</h1></header><p>x <a title='a > b' href=y>y</a> z</p><aside>no</aside><p>end": "Kept\n\nx y z\n\nend",
    "<article><p>open <b attribute='never closed>text</p></article>": "open",
    "1 < 2 & 3 <4": "1 < 2 & 3 <4",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


@pytest.mark.parametrize("bad", ["<a ", "<!--", "<script>", "<div>", "</div>", "<p title='", "&amp", "<span>", "< "])
def test_long_broken_pages_end(bad):
    assert len(main_text("<p>x</p>" + bad * 30_000)) <= 3 * 30_000 + 2


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "<p>Ünï &#128512;</p>", "y"), (3, "v", f"<p>{PROSE * 9000}</p>", "z")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [tuple(r) for r in got[:3]] == [(1, "u", "", 0), (1, "u", "", 0), (2, None, "Ünï 😀", 5)]
    assert got[3].n_chars == len(PROSE) * 9000
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
