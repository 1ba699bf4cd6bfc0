import datetime as dt

import pytest
from pyspark.sql import functions as F

from linewise.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name, nick",
    [("Dallas Cowboys", "Cowboys"), ("Boston Red Sox", "Sox"), ("  Foxes  ", "Foxes"), ("", ""), (None, "")],
)
def test_team_nickname(spark, name, nick):
    assert one(spark, C.team_nickname(C.trim_ws("v")), name) == nick


@pytest.mark.parametrize("text, clock", [("6:20 pm", "6:20PM"), (" 7:05PM ", "7:05PM"), (None, "TBD")])
def test_normalize_clock(spark, text, clock):
    assert one(spark, C.normalize_clock("v"), text) == clock


def test_local_start_zones(spark):
    at = C.parse_instant("v")
    assert one(spark, C.clock_12h(at, C.NFL_ZONE), "2025-12-07T18:00Z") == "11:00AM"
    assert one(spark, C.clock_12h(at, C.MLB_ZONE), "2025-12-07T18:00Z") == "12:00PM"
    assert one(spark, C.local_date(at, C.NFL_ZONE), "2025-09-05T00:20Z") == dt.date(2025, 9, 4)
    assert one(spark, C.clock_12h(at, C.NFL_ZONE), "2025-09-05T00:20Z") == "6:20PM"
    assert one(spark, at, "not a time") is None
    assert one(spark, C.parse_instant("v", z_only=True), "2025-09-05T00:20+02:00") is None


@pytest.mark.parametrize(
    "label, expected",
    [
        ("THU SEP 4TH", dt.date(2025, 9, 4)),
        ("SUN AUG 03", dt.date(2025, 8, 3)),
        ("2025-09-04", dt.date(2025, 9, 4)),
        ("TBD", None),
        ("SAT FEB 29", None),
        ("TODAY", dt.date(2025, 7, 1)),
        ("TOMORROW", dt.date(2025, 7, 2)),
        ("Today", None),
    ],
)
def test_label_to_date(spark, label, expected):
    df = spark.createDataFrame([(label, dt.date(2025, 7, 1))], "v string, d date")
    assert df.select(C.label_to_date("v", "d").alias("r")).first()["r"] == expected


@pytest.mark.parametrize(
    "text, kind, expected",
    [
        ("22.1%", "pct", 0.221),
        ("22.1", "pct", 0.221),
        (".312", "float", 0.312),
        ("12.0", "int", None),
        ("12", "int", 12),
        ("--", "int", None),
        ("", "float", None),
        (" 7 ", "int", 7),
        ("1_000", "int", None),
    ],
)
def test_stat_number(spark, text, kind, expected):
    got = one(spark, C.stat_number("v", kind), text)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected)


@pytest.mark.parametrize(
    "text, expected", [("+150", 150), ("−180", -180), ("-110", -110), ("EVEN", None), ("PK", None), ("1.5", None)]
)
def test_moneyline_text(spark, text, expected):
    assert one(spark, C.moneyline_text("v"), text) == expected


@pytest.mark.parametrize("text, expected", [("47.5", 47.5), ("O 47.5", 47.5), ("u44", 44.0), ("O", None), (None, None)])
def test_line_total(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(C.line_total("t")).first()[0] == expected


@pytest.mark.parametrize("text, expected", [("47.5", 47.5), ("O 47.5", None), ("44", 44.0), (None, None)])
def test_total_text(spark, text, expected):
    assert one(spark, C.total_text("v"), text) == expected


def test_display_helpers(spark):
    df = spark.createDataFrame([(150, None, "")], "m int, n int, p string")
    row = df.select(
        C.or_na(C.signed_moneyline("m")).alias("nfl"),
        C.or_na("m").alias("mlb"),
        C.or_na(C.signed_moneyline("n")).alias("missing"),
        C.pitcher_or_tbd("p").alias("pitcher"),
    ).first()
    assert (row.nfl, row.mlb, row.missing, row.pitcher) == ("+150", "150", "N/A", "TBD")


def test_probable_pitcher(spark):
    rows = spark.createDataFrame(
        [({"fullName": "A. Reed"},), ({"id": "7"},), ({},), (None,)], "m map<string,string>"
    ).select(C.probable_pitcher("m").alias("r"))
    assert [r.r for r in rows.collect()] == ["A. Reed", "TBD", None, None]


def test_implied_probability(spark):
    df = spark.createDataFrame([(150,), (-150,), (50,), (None,), (100,)], "m int")
    got = [r.p for r in df.select(C.implied_probability("m").alias("p")).collect()]
    assert got[0] == pytest.approx(0.4)
    assert got[1] == pytest.approx(0.6)
    assert got[2] is None and got[3] is None
    assert got[4] == pytest.approx(0.5)


def test_side_by_role(spark):
    df = spark.createDataFrame(
        [([("away", "Bison"), ("home", "Hawks")],)],
        "c array<struct<homeAway: string, team: string>>",
    )
    row = df.select(C.side_by_role("c", "home")["team"].alias("h"), C.side_by_role("c", "x").alias("x")).first()
    assert row.h == "Hawks" and row.x is None


def test_unicode_trim(spark):
    assert one(spark, C.trim_ws("v"), "  Foxes\t") == "Foxes"
    assert one(spark, C.blank_to_null("v"), "   ") is None
    assert one(spark, F.col("v"), "x") == "x"
