import html
import re
import time

import pytest

from tidewater.llm.page_wrappers import align, extract_texts, page_blocks, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>
<header><a href=/>Site</a></header><nav><ul><li>Menu {i}</li><li>More</li></ul></nav><div class="cookie-notice">We use cookies</div>
{open}<h1>Title &amp; {i}</h1><p>First <b>bo</b>ld&nbsp;text<p>Second   line<br>after {more}<div class="ad">Buy {i}</div><form>Name <input></form>{close}
<aside>Side {i}</aside><div id="comments"><p>Nice {i}</p></div><footer>&copy; {i}</footer></body></html>"""


def page(i, article=True, more=""):
    tags = ("<article>", "</article>") if article else ('<div class="content">', "</div>")
    return PAGE.format(i=i, open=tags[0], close=tags[1], more=more)


def expected(i, more=""):
    return f"Title & {i} First bold text Second line after{' ' * bool(more)}{more}"


def test_article_text(spark):
    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(20)]
    rows += [(100 + i, f"http://b.example/{i}?x", page(i, False, f"<ul><li>x{i}</li><li>y</li></ul>" * (i % 3 == 1))) for i in range(9)]
    rows += [(200, "https://one.example", page(1, False)), (300, None, None), (301, "https://a.example/", ""), (302, "bad url", "plain <text"),
             (303, "https://cut.example/", page(5)[:PAGE.index("<br>") + 4]), (0, "https://a.example/0", page(0))]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string").repartition(4)
    found = {r.page_id: r.text for r in extract_texts(pages).collect()}
    assert all(found[i] == expected(i) for i in range(20))
    for i in range(9):
        first = found[100 + i]
        assert first.startswith(f"Title & {i}") and "cookies" not in first and "Nice" not in first and "Buy" not in first
    assert found[200] == expected(1) and found[300] == found[301] == "" and found[302] == "plain <text"
    assert found[303].startswith("Title & 5 First bold text")
    assert extract_texts(pages).count() == len(rows) and extract_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("before, after", [
    ("<app-root><article>", "</article></app-root>"),
    ("<app-root><my-text>", "</my-text></app-root>"),
    ("<body class='single-post no-sidebar'><main>", "</main></body>"),
    ("<article class='post has-comments'>", "</article>"),
    ("<article><section id='related-work'>", "</section></article>"),
    ("<div class='layout no-sidebar'><article>", "</article></div>"),
    ("<div class='content with-ads'>", "</div>"),
    ("<article data-id='menu'><div data-id='menu'>", "</div></article>"),
])
def test_names_of_surroundings_keep_the_article(spark, before, after):
    rows = [(i, f"https://a.example/{i}", f"{before}<h2 id='social-policy'>Title {i}</h2><p>Text {i}</p><div class='ad-slot'>Buy {i}</div>{after}"
             f"<div class='site-footer'>Foot {i}</div>") for i in range(3)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Text {i}" for i in range(3)}


def test_doubtful_containers_follow_the_wrapper(spark):
    rows = [(i, f"https://a.example/{i}", f"<article><div class='no-sidebar'><p>Text {i}</p></div><div class='our-newsletter'>Sign up</div></article>")
            for i in range(3)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i}" for i in range(3)}


@pytest.mark.parametrize("tags", ["<div class='no-sidebar'><article>{}</article></div>", "<article><div class='no-sidebar'>{}</div></article>", "<div>{}</div>"])
def test_copies_of_a_page_keep_their_text(spark, tags):
    rows = [(i, f"https://a.example/{i}", tags.format("<p>Short text</p>")) for i in range(2)]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["Short text"] * 2


def texts_of(spark, pages):
    rows = [(i, f"https://a.example/{i}", page) for i, page in enumerate(pages)]
    found = extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


@pytest.mark.parametrize("notice", ["All rights reserved.", "Terms of use apply to every word on these pages. " * 9])
@pytest.mark.parametrize("tags", ["<article>{}<p>{}</p></article>", "<div>{}</div><div>{}</div>", "<main><div>{}</div><section>{}</section></main>"])
def test_texts_that_every_page_repeats_are_no_article_text(spark, notice, tags):
    pages = [tags.format(f"<h2>Summary</h2><p>Story {i} " + f"tells of day {i} " * 60 + f"<p>End {i}", notice) for i in range(4)]
    assert texts_of(spark, pages) == [f"Summary Story {i} " + f"tells of day {i} " * 60 + f"End {i}" for i in range(4)]


def test_near_copies_keep_what_they_share(spark):
    pages = [f"<article><p>A long passage that all copies share, word for word.</p><p>Copy {i}</p></article>" for i in range(5)]
    assert texts_of(spark, pages) == [f"A long passage that all copies share, word for word. Copy {i}" for i in range(5)]


def test_a_form_around_the_page_keeps_the_article(spark):
    form = "<form id=all><label>Search</label><article><p>Text {0}</p><label>Your name</label></article></form><form>Mail <input></form>"
    plain = "<form><nav>Menu</nav><div><p>Text {0}</p></div></form>"
    assert texts_of(spark, [form.format(i) for i in range(3)]) == texts_of(spark, [plain.format(i) for i in range(3)]) == [f"Text {i}" for i in range(3)]


@pytest.mark.parametrize("piece", ["<a ", "<a b='", '<a b="', "<!", "</", "<form>", "<a b=", "<a b= '<"])
def test_unclosed_tags_take_linear_time(piece):
    start = time.process_time()
    page_blocks(piece * 100_000)
    assert time.process_time() - start < 5


def test_quotes_inside_plain_values_end_no_tag():
    assert page_blocks("<p title=it's>One</p><a title='x > y'>Two</a>") == [("", "One", False), ("", "Two", False)]


def test_alignment_makes_slots_and_optional_items():
    a = [["x", "same", False, False, 1, {"same"}], ["y", "one", False, False, 1, {"one"}]]
    b = [["x", "same", False, False, 1, {"same"}], ["z", "only here", False, True, 1, set()], ["y", "two", False, False, 1, {"two"}]]
    assert align(a, b) == [["x", "same", False, False, 2, {"same"}], ["z", "only here", True, True, 1, set()], ["y", None, False, False, 2, set()]]


def test_pages_table(spark, odd_root):
    for row in spark.read.parquet(f"{odd_root}/pages.parquet").join(page_texts(spark, odd_root).drop("url"), "page_id").distinct().collect():
        body = re.search(r"<article>(.*?)(?:</article>|\Z)", row.html or "", re.DOTALL)
        plain = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", body[1])).split()) if body else ""
        assert row.text == plain and row.n_chars == len(plain)
