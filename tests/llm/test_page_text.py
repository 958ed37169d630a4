"""Article texts of made-up pages of several hosts."""

from __future__ import annotations

import time

from strata.llm.page_text import article_text, extract_page_texts

PAGE = """<!DOCTYPE html><html><head><title>T {k}</title><style>p > a {{}}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li>One</li><li>Two</li></ul></nav><div class="cookie-notice">We use cookies</div>
<{tag}><h1>Title&nbsp;{k}</h1><p>First &amp; <b>bold
 {k}<br>text<p>Second {k} &lt;x&gt;</p>{more}<div class="ad">Buy</div><form>Mail <input name=a></form></{end}>
<div class="comments"><article><p>Reader {k}</p></article></div><aside>More</aside><!-- <p>no</p> --><footer>&copy; x</footer>"""


def test_articles(spark):
    rows, expected = [], {}
    for k in range(20):
        tag, end = [("article", "article"), ('div class="story body-text"', "div")][k % 2]
        more = "<ul><li>item</li></ul>" * (k % 3)
        rows.append((k, f"https://host{k % 2}.example/{k}?a=b", PAGE.format(k=k, tag=tag, end=end, more=more)))
        expected[k] = "\n".join([f"Title {k}", f"First & bold {k} text", f"Second {k} <x>", *["item"] * (k % 3)])
    rows += [(90, None, None), (91, "not a url", ""), (92, None, "plain &eacute; text"), (93, "//host0.example", "<p>" + "long " * 50_000)]
    expected |= {90: "", 91: "", 92: "plain é text", 93: ("long " * 50_000).strip()}
    got = extract_page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == expected
    assert all(r.n_chars == len(r.text) for r in got)
    assert {r.page_id: r.url for r in got} == {r[0]: r[1] for r in rows}


LAYOUTS = {
    "post": """<html><body class="home has-sidebar"><div id="page"><div class="content-area with-comments"><h1>{title}</h1><p>{text}</p>
<div class="share-box">Share</div></div><div class="sidebar-left"><p>{other}</p></div></div></body></html>""",
    "story": """<html><body class="no-sidebar"><main><article class="comments-open post-{k}"><h1>{title}</h1><p>{text}</p></article>
<section class="comment-list"><p>{other}</p></section></main></body></html>""",
    "teaser": """<html><body><div class="social story-page"><h1>{title}</h1><div class="text"><p>{text}</p></div></div>
<div class="related"><article><p>{other}</p></article></div></body></html>""",
}


def test_layouts_of_one_host_and_names_that_tell_of_states(spark):
    rows, expected = [], {}
    for k in range(45):
        layout = list(LAYOUTS.values())[k % 3]
        title, text, other = f"Title {k}", f"Story {k} " * (5 + k % 7), f"Other {k} " * 4
        rows.append((k, f"https://one.example/{k}", layout.format(k=k, title=title, text=text, other=other)))
        expected[k] = f"{title}\n{text.strip()}"
    got = {r.page_id: r.text for r in extract_page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == expected


def test_pages_that_end_inside_a_tag():
    cut_off = "<body><p>Text</p><a " + " ".join(f'a{k}="{k}"' for k in range(1000))
    start = time.perf_counter()
    for end in ("", ' b="', " b='x", '"' * 99, "'\"" * 99):
        assert article_text(cut_off + end, None) == "Text"
    assert time.perf_counter() - start < 1


def test_empty_table(spark):
    assert extract_page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
