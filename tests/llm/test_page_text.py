import html
import re
import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm.page_text import extract_main_text, shared_lines, text_blocks


def texts(blocks):
    return [text for text, _ in blocks]


def test_markup_that_is_set_apart_is_left_out():
    page = """<!DOCTYPE html><HTML><head><title>T</title><script>x="</p>"</script></head><body><header>Site</header>
    <nav><ul><li><a>Menu</a></ul></nav><!-- ad > 1 --><div class="ad">Buy</div><main><h1>Ti&shy;tle &amp; more</h1>
    <p><b>One<br>two<p>Three</p><div id='comments'><p>First!</p></div><form><p>Mail</p></form></main><footer>End"""
    assert texts(text_blocks(page)) == [html.unescape("Ti&shy;tle & more"), "One two", "Three"]
    assert text_blocks(None) == [] and texts(text_blocks("a < b <i>c")) == ["a < b c"]


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines(list("xabcy"), list("abzc")) == {1, 2, 3}


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_shared_lines_are_as_many_as_a_full_table_finds(lines, other):
    table = [[0] * (len(other) + 1) for _ in range(len(lines) + 1)]
    for i, a in enumerate(lines):
        for j, b in enumerate(other):
            table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
    shared = shared_lines(list(lines), list(other))
    assert len(shared) == table[-1][-1]
    rest = iter(other)
    assert all(lines[i] in rest for i in sorted(shared))


def test_short_articles_lose_a_long_menu(spark):
    menu = "".join(f"<p>menu entry {i}</p>" for i in range(6))
    rows = [(i, f"http://a.example/{i}", f"<body>{menu}<p>news {i}</p>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()} == {i: f"news {i}" for i in range(8)}


@pytest.mark.parametrize("partitions", [1, 8])
def test_neighbours_are_found_whatever_the_partitions_and_copies(spark, partitions):
    menu = "".join(f"<p>menu entry {i}</p>" for i in range(6))
    rows = [(i, f"http://a.example/{i // 4:03}", f"<body>{menu}<p>news {i // 4}</p>") for i in range(160)]
    rows += [(200, "http://a.example/zz", f"<body>{menu}<article>marked</article>"), (201, "http://b.example/1", "<p>alone")]
    rows += [(i, f"http://c.example/{i}", f"<body>{menu}<p>{'copy' if i < 340 else 'other'}") for i in range(300, 341)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {
        **{i: f"news {i // 4}" for i in range(160)},
        200: "marked",
        201: "alone",
        **{i: "copy" for i in range(300, 340)},
        340: "other",
    }


def test_columns_of_any_name_are_kept(spark):
    names = ["row", "host", "path", "digest", "blocks", "page", "body", "open", "part", "other", "lines"]
    pages = spark.createDataFrame([(1, *names, "http://a.example/", "<p>text")], ["page_id", *names, "url", "html"])
    found = extract_main_text(pages, keep=("page_id", *names)).first().asDict()
    assert found == {"page_id": 1, **{name: name for name in names}, "url": "http://a.example/", "main_text": "text"}


def test_long_pages_are_compared_in_little_memory():
    lines = [f"line {i}" for i in range(20_000)]
    tracemalloc.start()
    assert len(shared_lines(["a", *lines[::2], "b"], ["c", *lines[::3], "d"])) == len(range(0, 20_000, 6))
    assert tracemalloc.get_traced_memory()[1] < 10_000_000
    tracemalloc.stop()


@pytest.mark.parametrize("page", ["<a " * 100_000 + '"', "<p>" * 60_000 + "</b>" * 60_000, "<p title='" * 50_000])
def test_broken_markup_takes_linear_time(page):
    start = time.perf_counter()
    text_blocks(page)
    assert time.perf_counter() - start < 3


def test_pages_without_an_article_lose_what_their_neighbour_shares(spark):
    page = "<body><p>Site name</p><p>{}</p><p>All rights</p>"
    rows = [(i, f"http://a.example/x/{i}", page.format(f"text {i} " * 9), 1) for i in range(6)]
    rows += [(7, None, None, 1), (8, "http://b.example/", page.format("alone"), 1), (9, "", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text int")
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(pages.coalesce(1)).collect()}
    assert len(found) == 9 and found[7] == found[9] == "" and found[8] == "Site name alone All rights"
    assert "Site name" not in found[3] and found[3] == ("text 3 " * 9).strip()
    assert extract_main_text(pages.limit(0)).collect() == []


def test_marked_articles_are_compared_with_the_neighbour(spark):
    page = "<body><p>Site</p><article><h1>News {0}</h1><p>Free to copy</p></article><article><p>Most read</p></article><p>Page {0}</p>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)] + [(9, "http://b.example/", page.format(9))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    assert found == {**{i: f"News {i} Free to copy" for i in range(6)}, 9: "News 9 Free to copy Most read"}


def test_stored_articles_are_whole(spark, small_root):
    pages = spark.read.parquet(f"{small_root}/pages.parquet")
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert found[page["page_id"]] == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
