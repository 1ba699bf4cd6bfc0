"""Feed extraction on small documents built here (teams, names and prices are made up)."""

import datetime as dt
import json

import pytest

from linewise import schemas
from linewise.sources import feeds

FETCHED = dt.datetime(2025, 9, 4, 22, 15, 30, 123456)

SCOREBOARD = {
    "events": [
        {
            "id": "1",
            "date": "2025-09-05T00:20Z",
            "competitions": [
                {
                    "competitors": [
                        {"homeAway": "home", "team": {"name": "Hawks"}},
                        {"homeAway": "away", "team": {"name": "Bison"}},
                    ],
                    "odds": [{"details": "HAW -7", "overUnder": 47.5, "moneylineHome": -300}],
                }
            ],
        },
        {"id": "2", "date": "2025-09-05T00:20Z", "competitions": [{"competitors": [
            {"homeAway": "away", "team": {"name": "Owls"}}]}]},
        {"date": "2025-09-06T17:00Z", "competitions": [{"competitors": [
            {"homeAway": "home", "team": {"name": "Owls"}}, {"homeAway": "away", "team": {"name": "Rams"}}],
            "odds": []}]},
        {"id": "4", "date": "soon", "competitions": [{"competitors": [
            {"homeAway": "home", "team": {"name": "Owls"}}, {"homeAway": "away", "team": {"name": "Rams"}}]}]},
        {"id": "5", "date": "2025-09-07T17:00Z", "competitions": [{"competitors": [
            {"homeAway": "home", "team": {"name": " Red  Owls "}}, {"homeAway": "away", "team": {"name": "Rams"}}],
            "odds": [{"provider": {"name": "  "}, "overUnder": "44", "moneylineHome": "+150",
                      "moneylineAway": "EVEN"}]}]},
    ]
}

SCHEDULE = {
    "totalGames": 3,
    "dates": [
        {"date": "2025-08-03", "games": [
            {"gamePk": 1, "officialDate": "2025-08-03", "gameDate": "2025-08-03T17:35:00Z",
             "teams": {"away": {"team": {"name": "Lake Herons"}, "probablePitcher": {"fullName": "A. Reed"}},
                       "home": {"team": {"name": "Bay Otters"}, "probablePitcher": {"id": 7}}}},
            {"officialDate": "2025-08-03", "gameDate": "2025-08-03T20:05:00Z",
             "teams": {"away": {"team": {"name": "X"}}, "home": {"team": {"name": "Y"}}}},
        ]},
        {"games": [
            {"gamePk": 3, "officialDate": "2025-08-04",
             "teams": {"away": {"team": {"name": "Lake Herons"}, "probablePitcher": {}},
                       "home": {"team": {"name": "Bay Otters"}}}},
            {"gamePk": 4, "officialDate": "2025-02-30", "gameDate": None,
             "teams": {"away": {"team": {"name": "A"}}, "home": {"team": {"name": "B"}}}},
        ]},
    ],
}

BOOK = """<html><body><table class="sportsbook-table">
<thead><tr><th><div class="sportsbook-table-header__title"><span><span>THU SEP 4TH</span></span></div></th></tr></thead>
<tbody>
<tr><th><span class="event-cell__start-time">6:20 pm</span><div class="event-cell__name-text">PL Bison</div></th>
<td><span data-testid="sportsbook-outcome-cell-line">+7</span><span data-testid="sportsbook-odds">-110</span></td>
<td><span data-testid="sportsbook-outcome-cell-line">47.5</span><span data-testid="sportsbook-odds">-105</span></td>
<td><span data-testid="sportsbook-odds">+240</span></td></tr>
<tr><th><div class="event-cell__name-text">RV Hawks</div></th><td></td><td></td>
<td><span data-testid="sportsbook-odds">-300</span></td></tr>
<tr><th>nobody</th></tr>
<tr><th><div class="event-cell__name-text">X Owls</div></th></tr>
<tr><th><div class="event-cell__name-text">Y Rams</div></th></tr>
</tbody></table>
<table class="sportsbook-table"><tbody>
<tr><th><div class="event-cell__name-text">Z Cats</div></th>
<td><span data-testid="sportsbook-outcome-cell-line">-1</span><span data-testid="sportsbook-odds">+100</span></td>
<td><span data-testid="sportsbook-outcome-cell-line">O 44.5</span><span data-testid="sportsbook-odds">-115</span></td></tr>
<tr><th><div class="event-cell__name-text">W Dogs</div></th><td></td></tr>
</tbody></table></body></html>"""


def leaderboard_page():
    def row(n, name="<a href='/p/1'>Ana Pérez</a>"):
        values = ["2025", "300", "320", "80", "50", "20", "10", "60", "30", "18.8%", "9.4", ".267", ".480",
                  ".340", ".213", "55", "3", "12.0", ".350", ".360", "33.0", "10.1%", "45", "101.2", "92.0",
                  "25.5", "47.1%", "x"]
        cells = ["1", name] + values[: n - 2]
        return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"

    return ("<html><body><div class='table-savant'><table><tbody>"
            + row(29) + row(28) + row(27) + row(29, name="  Bo Lind ") + row(30)
            + "</tbody></table></div></body></html>")


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [
        (1, "scoreboard", 10, FETCHED, json.dumps(SCOREBOARD)),
        (1, "scoreboard", 10, FETCHED, json.dumps(SCOREBOARD)),
        # Deliberately truncated JSON and error pages, made up for the test.
        (1, "scoreboard", 11, FETCHED, '{"events": [ {"id": "9"'),
        (1, "schedule", 12, FETCHED, json.dumps(SCHEDULE)),
        (1, "nfl_sportsbook", 13, FETCHED, BOOK),
        (1, "nfl_sportsbook", 14, FETCHED, "<html><body>Access denied</body></html>"),
        (1, "mlb_sportsbook", 15, FETCHED, BOOK.replace("THU SEP 4TH", "TODAY")),
        (1, "leaderboard", 16, FETCHED, leaderboard_page()),
        (1, "leaderboard", 17, FETCHED, "<html><p>maintenance</p></html>"),
    ]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def test_scoreboard_games_and_odds(payloads):
    games = {r.seq: r for r in feeds.scoreboard_games(payloads).collect()}
    assert sorted(games) == [10_000_000, 10_000_004]
    g = games[10_000_000]
    assert (g.game_id, g.game_date, g.start_time) == ("Bison@Hawks 6:20PM", dt.date(2025, 9, 4), "2025-09-05T00:20Z")
    assert games[10_000_004].home_team == "Red  Owls"
    odds = {r.id: r for r in feeds.scoreboard_odds(payloads).collect()}
    first = odds[10_000_000]
    assert (first.provider, first.over_under, first.moneyline_home, first.moneyline_away) == ("ESPN", 47.5, -300, None)
    assert first.updated_at == dt.datetime(2025, 9, 4, 22, 15, 30)
    last = odds[10_000_004]
    assert (last.provider, last.over_under, last.moneyline_home, last.moneyline_away) == ("ESPN", 44.0, 150, None)


def test_schedule_games(payloads):
    games = {r.seq: r for r in feeds.schedule_games(payloads).collect()}
    assert sorted(games) == [12_000_000, 12_000_002]
    first = games[12_000_000]
    assert first.game_id == "Lake Herons@Bay Otters 11:35AM"
    assert (first.away_pitcher, first.home_pitcher) == ("A. Reed", "TBD")
    third = games[12_000_002]
    assert third.start_time == "TBD" and third.away_pitcher is None and third.home_pitcher is None


def test_sportsbook_rows(payloads):
    nfl = {r.seq: r for r in feeds.sportsbook_rows(payloads, "NFL").collect()}
    assert sorted(nfl) == [13_000_000, 13_000_005]
    g = nfl[13_000_000]
    assert (g.game_id, g.game_date, g.spread_details, g.over_under, g.moneyline_away, g.moneyline_home) == (
        "Bison@Hawks 6:20PM", dt.date(2025, 9, 4), "+7 | 47.5", 47.5, 240, -300
    )
    # No moneyline cell: the last price is the total's, as the page shows it.
    cats = nfl[13_000_005]
    assert cats.over_under == 44.5 and cats.moneyline_away == -115 and cats.moneyline_home is None
    mlb = {r.seq: r for r in feeds.sportsbook_rows(payloads, "MLB").collect()}
    m = mlb[15_000_000]
    assert m.game_id == "PL Bison@RV Hawks 6:20 pm" and m.spread_details is None
    assert m.game_date == dt.date(2025, 9, 4)
    assert m.provider == "DraftKings-MLB-Web"


def test_leaderboard_stats(payloads):
    rows = {r.seq: r for r in feeds.leaderboard_stats(payloads).collect()}
    assert sorted(rows) == [16_000_000, 16_000_003, 16_000_004]
    a = rows[16_000_000]
    assert a.player_name == "Ana Pérez" and a.year == 2025
    assert a.strikeout_rate == pytest.approx(0.188) and a.walk_rate == pytest.approx(0.094)
    assert a.batting_avg == pytest.approx(0.267) and a.games_played is None
    assert rows[16_000_003].player_name == "Bo Lind"
    assert a.last_updated == FETCHED


def test_rejects_and_profile(payloads):
    rejects = sorted(
        (r.payload_id, r.position if r.position is not None else -1, r.reason)
        for r in feeds.feed_rejects(feeds.ParsedFeeds.of(payloads)).collect()
    )
    assert rejects == sorted(
        [
            (10, 1, "missing_team"), (10, 2, "missing_key"), (10, 3, "bad_date"),
            (11, -1, "bad_document"),
            (12, 1, "missing_key"), (12, 3, "bad_date"),
            (13, 2, "missing_team"), (13, 4, "unpaired_row"),
            (14, -1, "bad_document"),
            (15, 2, "missing_team"), (15, 4, "unpaired_row"),
            (16, 1, "short_row"), (16, 2, "short_row"),
            (17, -1, "bad_document"),
        ]
    )
    profile = feeds.feed_profile(payloads, feeds.ParsedFeeds.of(payloads))
    prof = {r.payload_id: (r.sections, r.records, r.accepted, r.rejected) for r in profile.collect()}
    assert prof[10] == (1, 5, 2, 3)
    assert prof[11] == (0, 0, 0, 0)
    assert prof[12] == (2, 4, 2, 2)
    assert prof[13] == (2, 4, 2, 2)
    assert prof[16] == (1, 5, 3, 2)
    assert prof[17] == (0, 0, 0, 0)


def test_sportsbook_table_labels(payloads):
    pages = feeds.sportsbook_pages(payloads)
    t = {(r.payload_id, r.table_index): (r.label, r.game_date) for r in feeds.sportsbook_table_rows(pages).collect()}
    assert t[(13, 0)] == ("THU SEP 4TH", dt.date(2025, 9, 4))
    assert t[(13, 1)] == ("TBD", None)
    # TODAY on a baseball page is the fetch date at UTC-6.
    assert t[(15, 0)] == ("TODAY", dt.date(2025, 9, 4))
