"""Column expressions shared by the feed, board and quality jobs.

Every helper returns a native ``Column`` so it stays inside whole-stage code generation;
none of them needs Python on the executors. Regular expressions are Java regexes, and
``(?U)`` makes ``\\s`` and ``\\S`` follow Unicode white space like Python's ``str.strip``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named zone used for football clocks and dates, fixed offset used for baseball ones.
NFL_ZONE = "America/Denver"
MLB_ZONE = "-06:00"

# Month abbreviations as they appear in upper-cased sportsbook header labels.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# An ISO instant with minutes, optional seconds and a 'Z' or numeric offset.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss]XXX"
ISO_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_Z_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?Z$"

INT_TEXT_RE = r"^[+-]?[0-9]+$"
DECIMAL_TEXT_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
PERCENT_TEXT_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%?$"
MONEYLINE_TEXT_RE = r"^\+?(-?[0-9]+)$"
UNICODE_MINUS = "−"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip`` semantics)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when the text is missing or only white space."""
    t = trim_ws(c)
    return F.when(t != "", t)


def team_nickname(c: Column | str) -> Column:
    """Last run of non-white-space characters; NULL or blank text gives ''."""
    return F.coalesce(F.regexp_extract(col_(c), r"(?U)(\S+)\s*$", 1), F.lit(""))


def normalize_clock(c: Column | str) -> Column:
    """Sportsbook clock text without spaces, upper-cased (``6:20 pm`` -> ``6:20PM``); NULL -> TBD."""
    return F.coalesce(F.upper(F.regexp_replace(trim_ws(c), " ", "")), F.lit("TBD"))


def game_key(away: Column | str, home: Column | str, clock: Column | str) -> Column:
    """The ``AWAY@HOME CLOCK`` key that links feeds."""
    return F.concat(col_(away), F.lit("@"), col_(home), F.lit(" "), col_(clock))


def parse_instant(c: Column | str, z_only: bool = False) -> Column:
    """ISO instant text (minutes, optional seconds, Z or offset) to TIMESTAMP; anything else NULL."""
    text = col_(c)
    pattern = ISO_INSTANT_Z_RE if z_only else ISO_INSTANT_RE
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT)))


def local_wall_time(ts: Column | str, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone`` (session time zone must be UTC)."""
    return F.from_utc_timestamp(col_(ts), zone)


def local_date(ts: Column | str, zone: str) -> Column:
    return F.to_date(local_wall_time(ts, zone))


def clock_12h(ts: Column | str, zone: str) -> Column:
    """``h:mm`` plus AM/PM with no leading zero, e.g. ``11:00AM``, in ``zone``."""
    return F.date_format(local_wall_time(ts, zone), "h:mma")


def utc_date(ts: Column | str) -> Column:
    return F.to_date(col_(ts))


def date_label(d: Column | str) -> Column:
    """``2025-08-03`` -> ``SUN AUG 03``."""
    return F.upper(F.date_format(col_(d), "EEE MMM dd"))


def label_to_date(label: Column | str, as_of: Column | str) -> Column:
    """Resolve an upper-cased sportsbook header label to a date.

    ``TODAY`` and ``TOMORROW`` are ``as_of`` plus 0 and 1 days; ``DOW MON D[suffix]``
    (``THU SEP 4TH``) takes the year of ``as_of`` and impossible dates give NULL; an ISO
    date is itself; anything else is NULL.
    """
    lab = col_(label)
    as_of_c = col_(as_of)
    month_alt = "|".join(MONTHS)
    m = rf"^\S+\s+({month_alt})\s+([0-9]{{1,2}})(ST|ND|RD|TH)?$"
    month_num = F.array_position(F.array(*[F.lit(x) for x in MONTHS]), F.regexp_extract(lab, m, 1))
    day_num = F.regexp_extract(lab, m, 2)
    from_label = F.try_to_date(
        F.concat_ws("-", F.year(as_of_c).cast("string"), month_num.cast("string"), day_num),
        "yyyy-M-d",
    )
    return (
        F.when(lab == "TODAY", as_of_c)
        .when(lab == "TOMORROW", F.date_add(as_of_c, 1))
        .when(lab.rlike(m), from_label)
        .when(lab.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(lab, "yyyy-MM-dd"))
    )


def int_text(c: Column | str) -> Column:
    """Trimmed integer text (optional sign) to INT; anything else, including ``12.0``, NULL."""
    t = col_(c)
    return F.when(t.rlike(INT_TEXT_RE), t.try_cast("int"))


def decimal_text(c: Column | str) -> Column:
    """Trimmed decimal text (``.312``, ``47.5``, ``-3``) to DOUBLE; anything else NULL."""
    t = col_(c)
    return F.when(t.rlike(DECIMAL_TEXT_RE), t.try_cast("double"))


def percent_text(c: Column | str) -> Column:
    """Trimmed percent text with or without one trailing ``%`` as a fraction (``22.1%`` -> 0.221)."""
    t = col_(c)
    return F.when(t.rlike(PERCENT_TEXT_RE), F.rtrim(t, F.lit("%")).try_cast("double") / 100.0)


def stat_number(c: Column | str, kind: str, trimmed: bool = False) -> Column:
    """The number in a statistic's text; ``trimmed`` text has no white space around it."""
    t = col_(c) if trimmed else trim_ws(c)
    if kind == "int":
        return int_text(t)
    if kind == "float":
        return decimal_text(t)
    if kind == "pct":
        return percent_text(t)
    raise ValueError(f"unknown statistic kind {kind!r}")


def moneyline_text(c: Column | str) -> Column:
    """American odds text to INT: U+2212 counts as '-', a leading '+' is dropped; ``EVEN`` -> NULL."""
    t = F.translate(trim_ws(c), UNICODE_MINUS, "-")
    return F.when(t.rlike(MONEYLINE_TEXT_RE), F.regexp_extract(t, MONEYLINE_TEXT_RE, 1).try_cast("int"))


def total_text(c: Column | str) -> Column:
    """Posted total text to DOUBLE; text that is not a plain number (``O 47.5``) -> NULL."""
    t = F.translate(trim_ws(c), UNICODE_MINUS, "-")
    return F.when(
        t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double")
    )


def line_total(c: Column | str) -> Column:
    """The total of a posted line, which an O or U may precede (``O 47.5``)."""
    return total_text(F.regexp_replace(trim_ws(c), r"^[OoUu]\s*", ""))


def signed_moneyline(c: Column | str) -> Column:
    """Moneyline as text with '+' before positive prices; NULL stays NULL."""
    v = col_(c)
    return F.when(v > 0, F.concat(F.lit("+"), v.cast("string"))).otherwise(v.cast("string"))


def or_na(c: Column | str) -> Column:
    return F.coalesce(col_(c).cast("string"), F.lit("N/A"))


def display_game_date(c: Column | str) -> Column:
    """Game date as ``Sep 04``, or ``TBD`` when unknown."""
    return F.coalesce(F.date_format(col_(c), "MMM dd"), F.lit("TBD"))


def display_minute(c: Column | str) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm")


def pitcher_or_tbd(c: Column | str) -> Column:
    v = col_(c)
    return F.when(v.isNull() | (v == ""), F.lit("TBD")).otherwise(v)


def nfl_matchup(away: Column | str, home: Column | str) -> Column:
    """``Cowboys @ Eagles`` from the trimmed team names."""
    return F.concat(team_nickname(trim_ws(away)), F.lit(" @ "), team_nickname(trim_ws(home)))


def mlb_matchup(
    away: Column | str,
    home: Column | str,
    away_pitcher: Column | str,
    home_pitcher: Column | str,
    start: Column | str,
) -> Column:
    """``AWAY (pitcher) @ HOME (pitcher) - CLOCK`` with TBD for unknown parts."""
    return F.concat(
        col_(away),
        F.lit(" ("),
        pitcher_or_tbd(away_pitcher),
        F.lit(") @ "),
        col_(home),
        F.lit(" ("),
        pitcher_or_tbd(home_pitcher),
        F.lit(") - "),
        F.coalesce(col_(start), F.lit("TBD")),
    )


def side_by_role(competitors: Column | str, role: str) -> Column:
    """The first competitor whose ``homeAway`` equals ``role``, wherever it is in the array."""
    return F.get(F.filter(col_(competitors), lambda x: x["homeAway"] == F.lit(role)), 0)


def probable_pitcher(m: Column | str) -> Column:
    """Absent, null or ``{}`` -> NULL; an object without ``fullName`` -> TBD; else the name."""
    v = col_(m)
    return (
        F.when(v.isNull() | (F.size(v) == 0), F.lit(None).cast("string"))
        .when(F.map_contains_key(v, F.lit("fullName")), v["fullName"])
        .otherwise(F.lit("TBD"))
    )


def implied_probability(c: Column | str) -> Column:
    """Implied win probability of American odds; NULL for NULL or prices in (-100, 100)."""
    m = col_(c).cast("double")
    return (
        F.when(m >= 100, F.lit(100.0) / (m + 100.0))
        .when(m <= -100, -m / (-m + 100.0))
    )


def favourite_side(home: Column | str, away: Column | str) -> Column:
    """'home' when the home price is lower, 'away' when higher, NULL when equal or unknown."""
    h, a = col_(home), col_(away)
    return F.when(h < a, F.lit("home")).when(h > a, F.lit("away"))
