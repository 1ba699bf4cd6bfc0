"""The HTML extractor on small hand-written pages (all markup and names are made up)."""

import pyarrow as pa

from linewise.functions import html_extract as H

PAGE = """
<html><body>
<table class="sportsbook-table">
  <thead><tr><th><div class="sportsbook-table-header__title"><span><span> thu sep 4th </span></span></div></th></tr></thead>
  <tbody>
    <tr><th><span class="event-cell__start-time">6:20 pm</span><div class="event-cell__name-text">PL Bison</div></th>
      <td><span data-testid="sportsbook-outcome-cell-line">+7</span><span data-testid="sportsbook-odds">-110</span></td>
      <td><span data-testid="sportsbook-outcome-cell-line">47.5</span><span data-testid="sportsbook-odds">-105</span></td>
      <td><span data-testid="sportsbook-odds">+240</span></td></tr>
    <tr><th><div class="event-cell__name-text">RV Hawks</div></th>
      <td></td><td></td><td><span data-testid="sportsbook-odds">&minus;300</span></td></tr>
  </tbody>
</table>
<TABLE CLASS="sportsbook-table"><TBODY><TR><TH><DIV CLASS="event-cell__name-text">A<br>B</DIV><TD>x
<TR><TH>no team<TD>y<TR><TH><DIV class="event-cell__name-text">C</DIV>
</TABLE>
</body></html>
"""


def test_sportsbook_tables_structure():
    tables = H.sportsbook_tables(PAGE)
    assert len(tables) == 2
    first, second = tables
    assert first["label"].strip() == "thu sep 4th"
    assert len(first["rows"]) == 2
    away, home = first["rows"]
    assert away["name"] == "PL Bison" and away["start_time"] == "6:20 pm"
    assert away["lines"] == ["+7", "47.5"]
    assert away["second_cell_line"] == "47.5"
    assert away["prices"][-1] == "+240"
    assert home["prices"][-1] == "−300"
    assert home["start_time"] is None and home["pitcher"] is None
    # Upper-case tags, unclosed cells and rows, and <br> still give three rows.
    assert second["label"] is None
    assert [r["name"] for r in second["rows"]] == ["AB", None, "C"]
    assert [r["page_row"] for r in second["rows"]] == [2, 3, 4]


def test_truncated_page_keeps_what_it_has():
    # A page cut off mid-row on purpose.
    cut = PAGE[: PAGE.index("RV Hawks")]
    tables = H.sportsbook_tables(cut)
    assert len(tables) == 1
    assert len(tables[0]["rows"]) == 2
    assert tables[0]["rows"][1]["name"] == ""


def leaderboard(cells_per_row, wrapper=("<div class='table-savant'>", "</div>")):
    rows = []
    for n in cells_per_row:
        cells = ["<td>1</td>", "<td><a href='/p'> Ana Pérez </a></td>"] + ["<td>5</td>"] * (n - 2)
        rows.append("<tr>" + "".join(cells) + "</tr>")
    return (
        "<html><body><table id='other'><tbody><tr><td>ignore</td></tr></tbody></table>"
        + wrapper[0]
        + "<table><thead><tr><th>Rk</th></tr></thead><tbody>"
        + "".join(rows)
        + "</tbody></table>"
        + wrapper[1]
        + "</body></html>"
    )


def test_leaderboard_selector_order():
    found, rows = H.leaderboard_rows(leaderboard([27, 28, 29]))
    assert found
    assert [len(r["cells"]) for r in rows] == [27, 28, 29]
    assert rows[0]["link_text"].strip() == "Ana Pérez"
    # Without the preferred wrappers the first table on the page is taken.
    found, rows = H.leaderboard_rows(leaderboard([29], wrapper=("", "")))
    assert found and rows[0]["cells"] == ["ignore"]


def test_leaderboard_without_table():
    assert H.leaderboard_rows("<html><body><p>Service unavailable</p></body></html>") == (False, [])
    assert H.leaderboard_rows("") == (False, [])


def test_selectors():
    doc = H.parse("<div id='sortable_stats'><div><table class='a b'><tr><td>1</td></tr></table></div></div>")
    assert H.select_one(doc, "#sortable_stats table") is not None
    assert H.select_one(doc, "table.b") is not None
    assert H.select_one(doc, "table.c") is None
    assert len(H.select(doc, "td")) == 1


def test_tokenizer_edge_cases():
    page = (
        "<!-- <table class='sportsbook-table'><tbody><tr><td>x</td></tr></tbody></table> -->"
        "<script>var t = '<table class=\"sportsbook-table\">';</script>"
        "<table class=\"sportsbook-table\" data-note='a > b'><tbody>"
        "<tr><th><div class=\"event-cell__name-text\">A &amp; B</div><span class='event-cell__pitcher'/></th></tr>"
        "<tr><th><div class=\"event-cell__name-text\">1 < 2</div></th></tr>"
        "</tbody></table>"
    )
    tables = H.sportsbook_tables(page)
    assert len(tables) == 1
    names = [r["name"] for r in tables[0]["rows"]]
    assert names == ["A & B", "1 < 2"]
    assert tables[0]["rows"][0]["pitcher"] == ""
    doc = H.parse("<p title='x &quot;y&quot;'>t</p>")
    assert H.select_one(doc, "p").attrs["title"] == 'x "y"'


def test_few_pages_are_held_at_once():
    columns = {"run_id": [1] * 100, "feed": ["leaderboard"] * 100, "payload_id": range(100), "fetched_at": [0] * 100}
    body = ["<table><tbody><tr><td>1</td></tr></tbody></table>"] * 100
    batch = pa.RecordBatch.from_pydict({**columns, "body": body})
    for read in (H.sportsbook_batches, H.leaderboard_batches):
        parts = list(read([batch]))
        assert max(part.num_rows for part in parts) <= H.PAGES_AT_ONCE
        assert [i for part in parts for i in part.column("payload_id").to_pylist()] == list(range(100))


def test_repeated_attributes_are_read_once(monkeypatch):
    read = []
    attributes = H._attrs
    monkeypatch.setattr(H, "_attrs", lambda text: read.append(text) or attributes(text))
    doc = H.parse("<table class='a'>" + "<tr><td class='b'>1</td><td class='c'/></tr>" * 50 + "</table>")
    assert len(H.select(doc, "td.b")) == len(H.select(doc, "tr td.c")) == 50
    assert len(read) == len(set(read)) == 4


def test_an_element_of_plain_text_is_read_in_one_step(monkeypatch):
    searches = []

    class Counted:
        def search(self, text, pos, token=H._TOKEN):
            searches.append(pos)
            return token.search(text, pos)

    monkeypatch.setattr(H, "_TOKEN", Counted())
    doc = H.parse("<table>" + "<tr>" + "<td>1 &lt; 2</td>" * 100 + "</tr></table>")
    assert [cell.text() for cell in H.select(doc, "td")] == ["1 < 2"] * 100
    assert len(searches) < 110


def test_elements_of_plain_text_keep_their_place():
    doc = H.parse("<tr><td>a<td>b</td>c<td>d</TD>e<p>f</p><br>g</br><i/>h</i><script>1 &lt; 2</script><td></td></tr>")
    assert [cell.text() for cell in H.select(doc, "td")] == ["a", "b", "d", ""]
    assert H.select_one(doc, "tr").text() == "abcdefgh"
    assert H.select_one(doc, "i").text() == ""
    assert H.select_one(doc, "script").children == ["1 &lt; 2"]
