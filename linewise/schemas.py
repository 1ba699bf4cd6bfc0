"""Fixed schemas of the stored tables and the feed documents."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPORTS = ("NFL", "MLB")

GAMES = StructType(
    [
        StructField("game_id", StringType()),
        StructField("sport", StringType()),
        StructField("start_time", StringType()),
        StructField("game_date", DateType()),
        StructField("home_team", StringType()),
        StructField("away_team", StringType()),
        StructField("home_pitcher", StringType()),
        StructField("away_pitcher", StringType()),
    ]
)
GAME_COLUMNS = [f.name for f in GAMES.fields]

ODDS = StructType(
    [
        StructField("id", LongType()),
        StructField("game_id", StringType()),
        StructField("sport", StringType()),
        StructField("provider", StringType()),
        StructField("spread_details", StringType()),
        StructField("over_under", DoubleType()),
        StructField("moneyline_home", IntegerType()),
        StructField("moneyline_away", IntegerType()),
        StructField("updated_at", TimestampType()),
    ]
)
# Column order in which odds rows are returned by the odds jobs.
ODDS_COLUMNS = [
    "id",
    "sport",
    "game_id",
    "provider",
    "spread_details",
    "over_under",
    "moneyline_home",
    "moneyline_away",
    "updated_at",
]

MEETINGS = StructType(
    [
        StructField("meeting_id", LongType()),
        StructField("sport", StringType()),
        StructField("game_id", StringType()),
        StructField("start_at", TimestampType()),
        StructField("home_score", IntegerType()),
        StructField("away_score", IntegerType()),
    ]
)

# Leaderboard statistics in page order (cells 2..28) with their kind of number.
# "int" is integer text, "float" decimal text, "pct" a percentage stored as a fraction.
STAT_FIELDS = [
    ("year", "int"),
    ("at_bats", "int"),
    ("plate_appearances", "int"),
    ("hits", "int"),
    ("singles", "int"),
    ("doubles", "int"),
    ("home_runs", "int"),
    ("strikeouts", "int"),
    ("walks", "int"),
    ("strikeout_rate", "pct"),
    ("walk_rate", "pct"),
    ("batting_avg", "float"),
    ("slg", "float"),
    ("obp", "float"),
    ("iso", "float"),
    ("rbi", "int"),
    ("stolen_bases", "int"),
    ("games_played", "int"),
    ("woba", "float"),
    ("xwoba", "float"),
    ("la_sweet_spot_pct", "pct"),
    ("barrel_pct", "pct"),
    ("hard_hit_pct", "pct"),
    ("ev50", "float"),
    ("adjusted_ev", "float"),
    ("whiff_pct", "pct"),
    ("swing_pct", "pct"),
]
METRIC_COLUMNS = [name for name, _ in STAT_FIELDS if name != "year"]
DOUBLE_METRICS = [name for name, kind in STAT_FIELDS if kind in ("float", "pct")]

PLAYER_STATS = StructType(
    [StructField("player_name", StringType())]
    + [
        StructField(name, IntegerType() if kind == "int" else DoubleType())
        for name, kind in STAT_FIELDS
    ]
    + [StructField("last_updated", TimestampType())]
)
PLAYER_COLUMNS = [f.name for f in PLAYER_STATS.fields]

PAYLOADS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("feed", StringType()),
        StructField("payload_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Feeds in the order a refresh applies them; the rank breaks ties inside one run.
FEED_ORDER = ["schedule", "mlb_sportsbook", "leaderboard", "nfl_sportsbook", "scoreboard"]

# Rows extracted from one document are numbered payload_id * SEQ_BASE + position.
SEQ_BASE = 1_000_000

TABLE_SCHEMAS = {
    "games": GAMES,
    "meetings": MEETINGS,
    "odds": ODDS,
    "player_stats": PLAYER_STATS,
    "payloads": PAYLOADS,
}

# Scoreboard JSON: prices are read as text so both numbers and strings survive.
SCOREBOARD_JSON = StructType(
    [
        StructField(
            "events",
            ArrayType(
                StructType(
                    [
                        StructField("id", StringType()),
                        StructField("date", StringType()),
                        StructField(
                            "competitions",
                            ArrayType(
                                StructType(
                                    [
                                        StructField(
                                            "competitors",
                                            ArrayType(
                                                StructType(
                                                    [
                                                        StructField("homeAway", StringType()),
                                                        StructField(
                                                            "team",
                                                            StructType(
                                                                [StructField("name", StringType())]
                                                            ),
                                                        ),
                                                    ]
                                                )
                                            ),
                                        ),
                                        StructField(
                                            "odds",
                                            ArrayType(
                                                StructType(
                                                    [
                                                        StructField(
                                                            "provider",
                                                            StructType(
                                                                [StructField("name", StringType())]
                                                            ),
                                                        ),
                                                        StructField("details", StringType()),
                                                        StructField("overUnder", StringType()),
                                                        StructField("moneylineHome", StringType()),
                                                        StructField("moneylineAway", StringType()),
                                                    ]
                                                )
                                            ),
                                        ),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

_SIDE = StructType(
    [
        StructField("team", StructType([StructField("name", StringType())])),
        StructField("probablePitcher", MapType(StringType(), StringType())),
    ]
)

SCHEDULE_JSON = StructType(
    [
        StructField("totalGames", LongType()),
        StructField(
            "dates",
            ArrayType(
                StructType(
                    [
                        StructField("date", StringType()),
                        StructField(
                            "games",
                            ArrayType(
                                StructType(
                                    [
                                        StructField("gamePk", StringType()),
                                        StructField("officialDate", StringType()),
                                        StructField("gameDate", StringType()),
                                        StructField(
                                            "status",
                                            StructType(
                                                [StructField("detailedState", StringType())]
                                            ),
                                        ),
                                        StructField(
                                            "teams",
                                            StructType(
                                                [
                                                    StructField("away", _SIDE),
                                                    StructField("home", _SIDE),
                                                ]
                                            ),
                                        ),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)
