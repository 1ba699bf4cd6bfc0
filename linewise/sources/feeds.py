"""Feed extraction: saved JSON and HTML documents to typed game, odds and statistics rows.

Every extractor starts from the ``payloads`` table and returns *records*: one row per
event, schedule game, sportsbook row pair or leaderboard row, with a ``reject_reason``
that is NULL for usable records. Rows are numbered ``seq = payload_id * 1,000,000 + position``, which orders
them like the feed and becomes the snapshot id.

JSON is parsed with declared schemas by ``from_json``; HTML structure comes from a small
parser run per document by ``mapInArrow``. Repeated deliveries of a document are dropped
after parsing, so only the parsed fields, not raw bodies, are shuffled to find copies.
Everything after that is Spark columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linewise import schemas
from linewise.functions import columns as C
from linewise.functions import html_extract as H
from linewise.sources.tables import distinct_documents, of_feeds

# The HTML extractor runs in Python workers; ship its code with the task so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(H)

SEQ = schemas.SEQ_BASE
REASONS = ["bad_document", "unpaired_row", "missing_team", "missing_key", "bad_date", "short_row"]

RECORD_GAME_COLUMNS = [
    "sport",
    "game_id",
    "start_time",
    "game_date",
    "home_team",
    "away_team",
    "home_pitcher",
    "away_pitcher",
    "payload_id",
    "seq",
]


def _first_reason(*conds: tuple[str, F.Column]) -> F.Column:
    """The first reason (in ``REASONS`` order) whose condition holds, else NULL."""
    by_name = dict(conds)
    expr = None
    for name in REASONS:
        if name in by_name:
            cond = F.coalesce(by_name[name], F.lit(False))
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _snapshot_time(fetched_at: str = "fetched_at") -> F.Column:
    return F.date_trunc("second", F.col(fetched_at))


# ---- scoreboard (NFL JSON) -------------------------------------------------------------


CORRUPT = "_corrupt_record"


def parse_json(docs: DataFrame, schema: StructType) -> DataFrame:
    """Distinct documents with ``body`` parsed as ``doc``; NULL when the text is not valid JSON.

    In permissive mode a malformed document still yields a struct (of NULLs), so the raw
    text is captured in a corrupt-record field and such documents become NULL. The parsed
    value is a column of its own before it is looked at, so that each body is parsed once.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    meta = ["run_id", "feed", "payload_id", "fetched_at"]
    parsed = distinct_documents(docs.select(*meta, F.from_json("body", with_corrupt, options).alias("doc")))
    doc = F.col("doc")
    return parsed.withColumn("doc", F.when(doc.isNotNull() & doc[CORRUPT].isNull(), doc.dropFields(CORRUPT)))


def scoreboard_documents(payloads: DataFrame) -> DataFrame:
    """Scoreboard documents parsed with the declared schema; ``doc`` is NULL if unreadable."""
    return parse_json(of_feeds(payloads, ["scoreboard"]), schemas.SCOREBOARD_JSON)


def scoreboard_records(payloads: DataFrame) -> DataFrame:
    """One record per ``events[]`` item, with the game, its first odds item and a reject reason."""
    return scoreboard_events(scoreboard_documents(payloads))


def scoreboard_events(documents: DataFrame) -> DataFrame:
    """The records of parsed scoreboard documents."""
    docs = documents.filter(F.col("doc").isNotNull())
    ev = docs.select(
        "run_id", "feed", "payload_id", "fetched_at",
        F.posexplode(F.coalesce(F.col("doc.events"), F.array())).alias("position", "e"),
    )
    comp = F.get(F.col("e.competitions"), 0)
    home = C.side_by_role(comp["competitors"], "home")
    away = C.side_by_role(comp["competitors"], "away")
    rec = ev.select(
        "run_id", "feed", "payload_id", "fetched_at", "position",
        C.blank_to_null(F.col("e.id")).alias("event_id"),
        F.col("e.date").alias("start_time"),
        C.parse_instant(F.col("e.date"), z_only=True).alias("_at"),
        C.blank_to_null(home["team"]["name"]).alias("home_team"),
        C.blank_to_null(away["team"]["name"]).alias("away_team"),
        F.get(comp["odds"], 0).alias("_odds"),
        F.lit(None).cast("string").alias("home_pitcher"),
        F.lit(None).cast("string").alias("away_pitcher"),
    )
    reason = _first_reason(
        ("missing_team", F.col("home_team").isNull() | F.col("away_team").isNull()),
        ("missing_key", F.col("event_id").isNull()),
        ("bad_date", F.col("_at").isNull()),
    )
    clock = C.clock_12h("_at", C.NFL_ZONE)
    game_id = C.game_key(C.team_nickname("away_team"), C.team_nickname("home_team"), clock)
    return rec.select(
        "*",
        F.lit("NFL").alias("sport"),
        game_id.alias("game_id"),
        C.local_date("_at", C.NFL_ZONE).alias("game_date"),
        (F.col("payload_id") * SEQ + F.col("position")).alias("seq"),
        reason.alias("reject_reason"),
    )


def _game_rows(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reject_reason").isNull()).select(*RECORD_GAME_COLUMNS)


def scoreboard_games(payloads: DataFrame) -> DataFrame:
    """NFL game rows from accepted scoreboard events."""
    return _game_rows(scoreboard_records(payloads))


def scoreboard_odds(payloads: DataFrame) -> DataFrame:
    """One snapshot per accepted event whose first competition lists odds (first item only)."""
    return scoreboard_odds_from(scoreboard_records(payloads))


def scoreboard_odds_from(records: DataFrame) -> DataFrame:
    """Snapshots from already extracted scoreboard records (see ``scoreboard_records``)."""
    rec = records.filter(
        F.col("reject_reason").isNull() & F.col("_odds").isNotNull()
    )
    o = F.col("_odds")
    return rec.select(
        F.col("seq").alias("id"),
        "sport",
        "game_id",
        F.coalesce(C.blank_to_null(o["provider"]["name"]), F.lit("ESPN")).alias("provider"),
        o["details"].alias("spread_details"),
        C.total_text(o["overUnder"]).alias("over_under"),
        C.moneyline_text(o["moneylineHome"]).alias("moneyline_home"),
        C.moneyline_text(o["moneylineAway"]).alias("moneyline_away"),
        _snapshot_time().alias("updated_at"),
    )


# ---- schedule (MLB JSON) ---------------------------------------------------------------


def schedule_documents(payloads: DataFrame) -> DataFrame:
    return parse_json(of_feeds(payloads, ["schedule"]), schemas.SCHEDULE_JSON)


def schedule_records(payloads: DataFrame) -> DataFrame:
    """One record per ``dates[].games[]`` item, numbered across all dates of the document."""
    return scheduled_games(schedule_documents(payloads))


def scheduled_games(documents: DataFrame) -> DataFrame:
    """The records of parsed schedule documents."""
    docs = documents.filter(F.col("doc").isNotNull())
    days = docs.select(
        "run_id", "feed", "payload_id", "fetched_at",
        F.coalesce(F.col("doc.dates"), F.array()).alias("_dates"),
    ).select(
        "run_id", "feed", "payload_id", "fetched_at", "_dates",
        F.posexplode("_dates").alias("_di", "_day"),
    )
    earlier = F.aggregate(
        F.slice(F.col("_dates"), 1, F.col("_di")),
        F.lit(0),
        lambda acc, d: acc + F.coalesce(F.size(d["games"]), F.lit(0)),
    )
    games = days.select(
        "run_id", "feed", "payload_id", "fetched_at", earlier.alias("_before"),
        F.posexplode(F.coalesce(F.col("_day.games"), F.array())).alias("_gi", "g"),
    )
    g = F.col("g")
    at = C.parse_instant(g["gameDate"])
    clock = F.coalesce(C.clock_12h(at, C.MLB_ZONE), F.lit("TBD"))
    official = g["officialDate"]
    game_date = F.when(
        official.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(official, "yyyy-MM-dd")
    )
    rec = games.select(
        "run_id", "feed", "payload_id", "fetched_at",
        (F.col("_before") + F.col("_gi")).alias("position"),
        C.blank_to_null(g["gamePk"]).alias("game_pk"),
        game_date.alias("game_date"),
        clock.alias("start_time"),
        C.blank_to_null(g["teams"]["home"]["team"]["name"]).alias("home_team"),
        C.blank_to_null(g["teams"]["away"]["team"]["name"]).alias("away_team"),
        C.probable_pitcher(g["teams"]["home"]["probablePitcher"]).alias("home_pitcher"),
        C.probable_pitcher(g["teams"]["away"]["probablePitcher"]).alias("away_pitcher"),
    )
    reason = _first_reason(
        ("missing_team", F.col("home_team").isNull() | F.col("away_team").isNull()),
        ("missing_key", F.col("game_pk").isNull()),
        ("bad_date", F.col("game_date").isNull()),
    )
    return rec.select(
        "*",
        F.lit("MLB").alias("sport"),
        C.game_key("away_team", "home_team", "start_time").alias("game_id"),
        (F.col("payload_id") * SEQ + F.col("position")).alias("seq"),
        reason.alias("reject_reason"),
    )


def schedule_games(payloads: DataFrame) -> DataFrame:
    """MLB game rows with probable pitchers from accepted schedule games."""
    return _game_rows(schedule_records(payloads))


# ---- sportsbook pages (HTML) -----------------------------------------------------------


def spread_for_parsing(docs: DataFrame) -> DataFrame:
    """Parsing is Python work per document. Documents that are stored in fewer files than the
    cluster has cores are dealt out, so that every core parses; others stay where they are."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(cores) if 0 < len(docs.inputFiles()) < cores else docs


def sportsbook_pages(payloads: DataFrame, feeds=("nfl_sportsbook", "mlb_sportsbook")) -> DataFrame:
    """Each distinct sportsbook page with its tables, extracted in Python tasks via Arrow."""
    docs = spread_for_parsing(of_feeds(payloads, feeds).select(*H.PASS_THROUGH, "body"))
    parsed = docs.mapInArrow(H.sportsbook_batches, H.SPORTSBOOK_DDL)
    return distinct_documents(parsed)


def _relative_base(feed: F.Column) -> F.Column:
    """The local date that TODAY means: Denver for football pages, UTC-6 for baseball pages."""
    return F.when(feed == "nfl_sportsbook", C.local_date("fetched_at", C.NFL_ZONE)).otherwise(
        C.local_date("fetched_at", C.MLB_ZONE)
    )


def sportsbook_table_rows(pages: DataFrame) -> DataFrame:
    """One row per sportsbook table of every page, with its label and resolved date."""
    t = pages.select(
        "run_id", "feed", "payload_id", "fetched_at",
        F.posexplode("tables").alias("table_index", "_t"),
    )
    label = F.coalesce(F.upper(C.trim_ws(F.col("_t.label"))), F.lit("TBD"))
    return t.select(
        "run_id", "feed", "payload_id", "fetched_at",
        F.col("table_index").cast("int").alias("table_index"),
        label.alias("label"),
        F.col("_t.rows").alias("rows"),
    ).withColumn("game_date", C.label_to_date("label", _relative_base(F.col("feed"))))


def sportsbook_records(pages: DataFrame, sport: str) -> DataFrame:
    """One record per away/home row pair of every table (an odd last row is its own record)."""
    tables = sportsbook_table_rows(pages)
    rows = tables.select(
        "run_id", "feed", "payload_id", "fetched_at", "table_index", "game_date", "rows",
        F.posexplode("rows").alias("_pos", "a"),
    ).filter(F.col("_pos") % 2 == 0)
    h = F.get(F.col("rows"), F.col("_pos") + 1)
    a = F.col("a")
    away_team = C.blank_to_null(a["name"])
    home_team = C.blank_to_null(h["name"])
    if sport == "NFL":
        clock = C.normalize_clock(a["start_time"])
        key = C.game_key(C.team_nickname(away_team), C.team_nickname(home_team), clock)
        spread = F.when(F.size(a["lines"]) > 0, F.array_join(F.transform(a["lines"], C.trim_ws), " | "))
        provider = "DraftKings-Web"
        home_p = F.lit(None).cast("string")
        away_p = F.lit(None).cast("string")
    else:
        clock = F.coalesce(C.trim_ws(a["start_time"]), F.lit("TBD"))
        key = C.game_key(away_team, home_team, clock)
        spread = F.lit(None).cast("string")
        provider = "DraftKings-MLB-Web"
        home_p = C.trim_ws(h["pitcher"])
        away_p = C.trim_ws(a["pitcher"])
    rec = rows.select(
        "run_id", "feed", "payload_id", "fetched_at", "table_index", "game_date",
        a["page_row"].alias("position"),
        h.isNull().alias("_unpaired"),
        away_team.alias("away_team"),
        home_team.alias("home_team"),
        clock.alias("start_time"),
        key.alias("game_id"),
        away_p.alias("away_pitcher"),
        home_p.alias("home_pitcher"),
        spread.alias("spread_details"),
        C.line_total(a["second_cell_line"]).alias("over_under"),
        C.moneyline_text(F.try_element_at(h["prices"], F.lit(-1))).alias("moneyline_home"),
        C.moneyline_text(F.try_element_at(a["prices"], F.lit(-1))).alias("moneyline_away"),
    )
    reason = _first_reason(
        ("unpaired_row", F.col("_unpaired")),
        ("missing_team", F.col("away_team").isNull() | F.col("home_team").isNull()),
    )
    return rec.select(
        "*",
        F.lit(sport).alias("sport"),
        F.lit(provider).alias("provider"),
        (F.col("payload_id") * SEQ + F.col("position")).cast("long").alias("seq"),
        _snapshot_time().alias("updated_at"),
        reason.alias("reject_reason"),
    )


SPORTSBOOK_COLUMNS = [
    "seq", "payload_id", "sport", "game_id", "game_date", "start_time", "home_team", "away_team",
    "home_pitcher", "away_pitcher", "provider", "spread_details", "over_under", "moneyline_home",
    "moneyline_away", "updated_at",
]


def sportsbook_rows(payloads: DataFrame, sport: str) -> DataFrame:
    """Accepted game-and-snapshot rows of the NFL or MLB sportsbook pages."""
    feed = "nfl_sportsbook" if sport == "NFL" else "mlb_sportsbook"
    pages = sportsbook_pages(payloads, [feed])
    rec = sportsbook_records(pages, sport)
    return rec.filter(F.col("reject_reason").isNull()).select(*SPORTSBOOK_COLUMNS)


def sportsbook_games(rows: DataFrame) -> DataFrame:
    return rows.select(*RECORD_GAME_COLUMNS)


def sportsbook_odds(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("seq").alias("id"), *schemas.ODDS_COLUMNS[1:])


# ---- leaderboard pages (HTML) ----------------------------------------------------------


def leaderboard_pages(payloads: DataFrame) -> DataFrame:
    docs = spread_for_parsing(of_feeds(payloads, ["leaderboard"]).select(*H.PASS_THROUGH, "body"))
    parsed = docs.mapInArrow(H.leaderboard_batches, H.LEADERBOARD_DDL)
    return distinct_documents(parsed)


def leaderboard_cells(pages: DataFrame) -> DataFrame:
    """Each body row of the chosen table: trimmed cell texts and the cell-1 link text."""
    r = pages.select(
        "run_id", "feed", "payload_id", "fetched_at",
        F.posexplode("rows").alias("row_index", "_r"),
    )
    cells = F.transform(F.col("_r.cells"), C.trim_ws)
    return r.select(
        "run_id", "feed", "payload_id", "fetched_at",
        F.col("row_index").cast("int").alias("row_index"),
        cells.alias("cells"),
        C.trim_ws(F.col("_r.link_text")).alias("link_text"),
        F.size(cells).cast("int").alias("n_cells"),
    )


STAT_COLUMNS = ["seq"] + schemas.PLAYER_COLUMNS


def leaderboard_records(pages: DataFrame) -> DataFrame:
    """One record per body row, typed by position; rows under 29 cells are rejected."""
    rows = leaderboard_cells(pages)

    def cell(i: int) -> F.Column:
        return F.get(F.col("cells"), i)

    typed = [
        C.stat_number(cell(i + 2), kind, trimmed=True).alias(name)
        for i, (name, kind) in enumerate(schemas.STAT_FIELDS)
    ]
    return rows.select(
        "run_id", "feed", "payload_id", "row_index",
        (F.col("payload_id") * SEQ + F.col("row_index")).alias("seq"),
        F.coalesce(F.col("link_text"), cell(1)).alias("player_name"),
        *typed,
        F.col("fetched_at").alias("last_updated"),
        F.when(F.col("n_cells") < 29, F.lit("short_row")).alias("reject_reason"),
    )


def leaderboard_stats(payloads: DataFrame) -> DataFrame:
    """Typed player statistics rows from the leaderboard pages."""
    rec = leaderboard_records(leaderboard_pages(payloads))
    return rec.filter(F.col("reject_reason").isNull()).select(*STAT_COLUMNS)


# ---- rejects and per-document profile --------------------------------------------------

REJECT_COLUMNS = ["payload_id", "feed", "position", "reason"]


def _record_rejects(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reject_reason").isNotNull()).select(
        "payload_id", "feed", F.col("position").cast("int").alias("position"),
        F.col("reject_reason").alias("reason"),
    )


def _bad_documents(docs: DataFrame, readable: F.Column) -> DataFrame:
    return docs.filter(~readable).select(
        "payload_id", "feed", F.lit(None).cast("int").alias("position"),
        F.lit("bad_document").alias("reason"),
    )


@dataclass
class ParsedFeeds:
    """The documents of all feeds, parsed. Those that are ``kept`` are parsed once for all uses,
    until they are released."""

    scoreboard: DataFrame
    schedule: DataFrame
    sportsbook: DataFrame
    leaderboard: DataFrame

    @classmethod
    def of(cls, payloads: DataFrame) -> ParsedFeeds:
        parsers = (scoreboard_documents, schedule_documents, sportsbook_pages, leaderboard_pages)
        return cls(*(parse(payloads) for parse in parsers))

    @classmethod
    def kept(cls, payloads: DataFrame) -> ParsedFeeds:
        parsed = cls.of(payloads)
        for documents in (parsed.scoreboard, parsed.schedule, parsed.sportsbook, parsed.leaderboard):
            documents.persist()
        return parsed

    def release(self) -> None:
        for documents in (self.scoreboard, self.schedule, self.sportsbook, self.leaderboard):
            documents.unpersist()


def feed_rejects(parsed: ParsedFeeds) -> DataFrame:
    """Every record that cannot be used, with its feed and reason, plus unreadable documents."""
    book, board = parsed.sportsbook, parsed.leaderboard
    parts = [
        _bad_documents(parsed.scoreboard, F.col("doc").isNotNull()),
        _record_rejects(scoreboard_events(parsed.scoreboard)),
        _bad_documents(parsed.schedule, F.col("doc").isNotNull()),
        _record_rejects(scheduled_games(parsed.schedule)),
        _bad_documents(book, F.size("tables") > 0),
        _record_rejects(sportsbook_records(book.filter(F.col("feed") == "nfl_sportsbook"), "NFL")),
        _record_rejects(sportsbook_records(book.filter(F.col("feed") == "mlb_sportsbook"), "MLB")),
        _bad_documents(board, F.col("has_table")),
        _record_rejects(leaderboard_records(board).withColumnRenamed("row_index", "position")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(records: DataFrame) -> DataFrame:
    return records.groupBy("payload_id").agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).cast("int").alias("accepted"),
    )


def _named(name: F.Column) -> F.Column:
    return F.coalesce(C.trim_ws(name) != "", F.lit(False))


def sportsbook_page_counts(pages: DataFrame) -> DataFrame:
    """Per page, from its parsed tables in one projection: tables, row pairs (an odd last
    row counts as one) and accepted pairs (both rows name a team)."""

    def pair_starts(rows: F.Column) -> F.Column:
        return F.when(F.size(rows) > 0, F.sequence(F.lit(0), F.size(rows) - 1, F.lit(2))).otherwise(
            F.array().cast("array<int>")
        )

    def accepted_pairs(t: F.Column) -> F.Column:
        rows = t["rows"]
        ok = F.filter(
            pair_starts(rows),
            lambda i: (i + 1 < F.size(rows)) & _named(rows[i]["name"]) & _named(rows[i + 1]["name"]),
        )
        return F.size(ok)

    tables = F.col("tables")
    return pages.select(
        "payload_id",
        F.size(tables).alias("sections"),
        F.aggregate(tables, F.lit(0), lambda acc, t: acc + F.size(pair_starts(t["rows"]))).alias("records"),
        F.aggregate(tables, F.lit(0), lambda acc, t: acc + accepted_pairs(t)).alias("accepted"),
    )


def leaderboard_page_counts(pages: DataFrame) -> DataFrame:
    """Per page: whether a table was found, its body rows and rows with at least 29 cells."""
    return pages.select(
        "payload_id",
        F.when(F.col("has_table"), 1).otherwise(0).alias("sections"),
        F.size("rows").alias("records"),
        F.size(F.filter("rows", lambda r: F.size(r["cells"]) >= 29)).alias("accepted"),
    )


def feed_profile(payloads: DataFrame, parsed: ParsedFeeds) -> DataFrame:
    """Per document: sections found, records, accepted and rejected."""
    # Copies of a document are identical, so any aggregate picks its metadata.
    docs = payloads.groupBy("payload_id").agg(
        F.min("run_id").alias("run_id"), F.min("feed").alias("feed"), F.min("fetched_at").alias("fetched_at")
    )
    score = parsed.scoreboard.select("payload_id", F.when(F.col("doc").isNotNull(), 1).otherwise(0).alias("sections"))
    sched = parsed.schedule.select("payload_id", F.coalesce(F.size("doc.dates"), F.lit(0)).alias("sections"))
    html = sportsbook_page_counts(parsed.sportsbook).unionByName(leaderboard_page_counts(parsed.leaderboard))
    sections = score.unionByName(sched)
    records = _counts(scoreboard_events(parsed.scoreboard)).unionByName(_counts(scheduled_games(parsed.schedule)))
    json_part = sections.join(records, "payload_id", "left")
    per_doc = json_part.unionByName(html)
    out = docs.join(per_doc, "payload_id", "left")
    return out.select(
        "payload_id", "run_id", "feed", "fetched_at",
        F.coalesce(F.col("sections"), F.lit(0)).cast("int").alias("sections"),
        F.coalesce(F.col("records"), F.lit(0)).cast("int").alias("records"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("int").alias("accepted"),
        (F.coalesce(F.col("records"), F.lit(0)) - F.coalesce(F.col("accepted"), F.lit(0)))
        .cast("int").alias("rejected"),
    )
