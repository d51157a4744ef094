"""Column functions for clocks, scores, periods and urls.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.schemas import DEFAULT_ARCHIVE_BASE, ELAPSED_TYPE

# Banner lines name a period: an ordinal followed by " Q" or " OT" ("1st Q", "2nd OT").
BANNER_PATTERN = r"[0-9]+(st|nd|rd|th) (Q|OT)"
# A clock reads minutes:seconds.tenths, counting down ("11:58.0", "0:00.0").
CLOCK_PATTERN = r"^[0-9]+:[0-9]+\.[0-9]+$"
# A score reads away-home as two digit runs ("10-8").
SCORE_PATTERN = r"^[0-9]+-[0-9]+$"
PERIOD_SECONDS = 720
OVERTIME_SECONDS = 300
REGULATION_PERIODS = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_banner(a) -> Column:
    """True for period banners; a null field is not a banner."""
    return F.coalesce(_col(a), F.lit("")).rlike(BANNER_PATTERN)


def period_number(text) -> Column:
    """The period that a 'Start of …' line opens, else null.

    The first digit run n gives period n for 'quarter' and n + 4 for
    'overtime'; n = 0, no digits, another wording or a null text give null.
    Matching is case-sensitive.  Only these lines are searched for digits: a failing
    cast raises an error inside Spark, which would take longer than all else done to a play.
    """
    t = _col(text)
    n = F.regexp_extract(F.when(t.contains("Start of"), t), r"([0-9]+)", 1).try_cast("int")
    opens = n.isNotNull() & (n != 0)
    return (F.when(opens & t.contains("quarter"), n)
            .when(opens & t.contains("overtime"), n + REGULATION_PERIODS))


def is_period_marker(text) -> Column:
    """True for 'Start of …' and 'End of …' lines; null text is not a marker."""
    t = _col(text)
    return F.coalesce(t.contains("Start of") | t.contains("End of"), F.lit(False))


def valid_clock(clock) -> Column:
    return F.coalesce(_col(clock).rlike(CLOCK_PATTERN), F.lit(False))


def valid_score(score) -> Column:
    return F.coalesce(_col(score).rlike(SCORE_PATTERN), F.lit(False))


def split_score(score, is_home) -> tuple[Column, Column]:
    """(team_score, opponent_score) from an 'away-home' score, seen from one side."""
    parts = F.split(_col(score), "-")
    away = F.get(parts, 0).try_cast("int")
    home = F.get(parts, 1).try_cast("int")
    home_side = _col(is_home)
    return (F.when(home_side, home).otherwise(away),
            F.when(home_side, away).otherwise(home))


def clock_seconds(clock) -> Column:
    """Seconds left on a 'M:SS.t' clock, as an exact decimal."""
    parts = F.split(_col(clock), ":")
    minutes = F.get(parts, 0).try_cast("int")
    seconds = F.get(parts, 1).try_cast(ELAPSED_TYPE)
    return (minutes * 60 + seconds).cast(ELAPSED_TYPE)


def elapsed_seconds(period, remaining) -> Column:
    """Game seconds elapsed: 720 per regulation period and 300 per overtime."""
    p = _col(period)
    played = (F.least(p, F.lit(REGULATION_PERIODS)) * PERIOD_SECONDS
              + F.greatest(p - REGULATION_PERIODS, F.lit(0)) * OVERTIME_SECONDS)
    return (played - _col(remaining)).cast(ELAPSED_TYPE)


def event_code(event) -> Column:
    """Short flag codes for charts: 'Tie' -> 'T', 'Lead change' -> 'LC'."""
    e = _col(event)
    return F.when(e == "Tie", "T").when(e == "Lead change", "LC").otherwise(e)


def game_date(game_id) -> Column:
    """The date a game was played: the first eight characters of its id."""
    return F.to_date(F.substring(_col(game_id), 1, 8), "yyyyMMdd")


def schedule_url(team, season, base: str = DEFAULT_ARCHIVE_BASE) -> Column:
    """The schedule page of one team-season."""
    return F.format_string(f"{base}/teams/%s/%s_games.html", _col(team), _col(season))


def game_id_from_href(href) -> Column:
    """The last path segment of a link, without its '.html' extension."""
    return F.regexp_replace(F.substring_index(_col(href), "/", -1), r"\.html$", "")


def pbp_url(game_id, base: str = DEFAULT_ARCHIVE_BASE) -> Column:
    """The play-by-play page of a game."""
    return F.format_string(f"{base}/boxscores/pbp/%s.html", _col(game_id))


def is_blank(text) -> Column:
    """True when a text is empty after removing Unicode white space (U+00A0 included)."""
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), r"(?U)\s", "") == ""
