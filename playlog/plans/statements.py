"""The results of the jobs stated in DuckDB SQL.

Each statement runs over views named after the input tables (``raw_lines``,
``landing_files``, ``franchises``) and gives the same rows as the matching job
in ``playlog.jobs``.  They are written independently of the Spark plans (the
checkpoint reports, for instance, are stated as unions of separately chosen
rows, as the reports are defined), so comparing the two checks both.
"""

from __future__ import annotations

K = "season, team, game_id"

_LANDED = r"""
landed AS (
  SELECT path, landed_at, body,
         string_split(path, '/')[2] AS season,
         string_split(path, '/')[3] AS team,
         regexp_replace(string_split(path, '/')[4], '\.csv$', '') AS game_id
  FROM landing_files
  WHERE right(body, 1) = chr(10)
),
landed_once AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY path, landed_at ORDER BY length(body) DESC, body DESC) = 1
),
landed_split AS (
  SELECT season, team, game_id, landed_at,
         unnest(string_split(body, chr(13) || chr(10))) AS line,
         generate_subscripts(string_split(body, chr(13) || chr(10)), 1) AS i
  FROM landed_once
),
landed_fields AS (
  SELECT season, team, game_id, CAST(i AS INTEGER) AS seq,
         nullif(string_split(line, ',')[1], '') AS a,
         nullif(string_split(line, ',')[2], '') AS b,
         nullif(string_split(line, ',')[3], '') AS c,
         nullif(string_split(line, ',')[4], '') AS d,
         nullif(string_split(line, ',')[5], '') AS e,
         nullif(string_split(line, ',')[6], '') AS f,
         nullif(string_split(line, ',')[7], '') AS event,
         landed_at
  FROM landed_split
  WHERE i > 1 AND line <> ''
)"""

_STORED = """
stored AS (
  SELECT DISTINCT season, team, game_id, seq, a, b, c, d, e, f, event, landed_at FROM raw_lines
)"""


def _deliveries(with_landing: bool) -> str:
    if not with_landing:
        return _STORED + """,
deliveries AS (SELECT * FROM stored)"""
    return _LANDED + "," + _STORED + """,
tagged AS (
  SELECT *, 0 AS src FROM landed_fields UNION ALL SELECT *, 1 AS src FROM stored
),
deliveries AS (
  SELECT * EXCLUDE (src) FROM tagged
  QUALIFY src = min(src) OVER (PARTITION BY season, team, game_id, landed_at)
)"""


def _current(with_landing: bool) -> str:
    return _deliveries(with_landing) + """,
newest AS (
  SELECT * FROM deliveries
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY season, team, game_id)
),
current_lines AS (
  SELECT * FROM newest
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id, seq ORDER BY a) = 1
)"""


_CLEAN = r"""
nobanner AS (
  SELECT * FROM current_lines
  WHERE NOT regexp_matches(coalesce(a, ''), '[0-9]+(st|nd|rd|th) (Q|OT)')
),
dedup AS (
  SELECT * FROM nobanner
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id, a, b, c, d, e, f, event ORDER BY seq) = 1
),
marked AS (
  SELECT *,
    CASE WHEN b LIKE '%Start of%' AND TRY_CAST(regexp_extract(b, '[0-9]+') AS INTEGER) <> 0 THEN
      CASE WHEN b LIKE '%quarter%' THEN TRY_CAST(regexp_extract(b, '[0-9]+') AS INTEGER)
           WHEN b LIKE '%overtime%' THEN TRY_CAST(regexp_extract(b, '[0-9]+') AS INTEGER) + 4 END
    END AS mark,
    row_number() OVER (PARTITION BY season, team, game_id ORDER BY seq) AS line_no,
    first_value(b) OVER (PARTITION BY season, team, game_id ORDER BY seq) AS away_name,
    first_value(f) OVER (PARTITION BY season, team, game_id ORDER BY seq) AS home_name
  FROM dedup
),
periods AS (
  SELECT *, coalesce(last_value(mark IGNORE NULLS) OVER (PARTITION BY season, team, game_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS period
  FROM marked
),
flagged AS (
  SELECT *, coalesce(period = 1 AND a = '12:00.0', false) AS opening,
            coalesce(b LIKE '%Start of%' OR b LIKE '%End of%', false) AS marker
  FROM periods
),
scored AS (
  SELECT *,
    CASE WHEN opening THEN '0-0'
         WHEN line_no > 1 AND NOT marker AND d IS NOT NULL THEN d
         ELSE coalesce(last_value(CASE WHEN line_no > 1 AND NOT opening AND NOT marker THEN d END IGNORE NULLS)
              OVER (PARTITION BY season, team, game_id ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '0-0')
    END AS score
  FROM flagged
),
sided AS (
  SELECT s.*, fr.location,
    CASE WHEN fr.location = s.home_name THEN true WHEN fr.location = s.away_name THEN false END AS is_home
  FROM scored s LEFT JOIN franchises fr ON fr.code = s.team
  WHERE s.line_no > 1
),
typed AS (
  SELECT *,
    TRY_CAST(split_part(score, '-', 1) AS INTEGER) AS away_pts,
    TRY_CAST(split_part(score, '-', 2) AS INTEGER) AS home_pts,
    TRY_CAST(split_part(a, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(a, ':', 2) AS DECIMAL(6,1)) AS remaining
  FROM sided
),
judged AS (
  SELECT *,
    CASE WHEN location IS NULL THEN 'unknown team'
         WHEN is_home IS NULL THEN 'team on neither side'
         WHEN bool_or(NOT regexp_full_match(score, '[0-9]+-[0-9]+')
                      OR NOT coalesce(regexp_full_match(a, '[0-9]+:[0-9]+\.[0-9]+'), false))
              OVER (PARTITION BY season, team, game_id) THEN 'malformed value'
    END AS reason
  FROM typed
),
clean AS (
  SELECT season, team, game_id, seq, a AS clock, b AS away_text, score, f AS home_text, event,
    away_name, home_name, is_home, period,
    CASE WHEN is_home THEN home_pts ELSE away_pts END AS team_score,
    CASE WHEN is_home THEN away_pts ELSE home_pts END AS opponent_score,
    CASE WHEN is_home THEN home_pts - away_pts ELSE away_pts - home_pts END AS margin,
    CAST(least(period, 4) * 720 + greatest(period - 4, 0) * 300 - remaining AS DECIMAL(6,1)) AS elapsed
  FROM judged WHERE reason IS NULL
),
plays AS (
  SELECT *,
    coalesce(CASE WHEN is_home THEN home_text ELSE away_text END,
             CASE WHEN is_home THEN away_text ELSE home_text END) AS notes,
    CASE WHEN is_home THEN away_name ELSE home_name END AS opponent_name
  FROM clean
),
finals AS (
  SELECT season, team, game_id,
    CAST(strptime(substr(game_id, 1, 8), '%Y%m%d') AS DATE) AS game_date,
    opponent_name, is_home, team_score, opponent_score, margin,
    max(period) OVER (PARTITION BY season, team, game_id) AS periods,
    max(period) OVER (PARTITION BY season, team, game_id) > 4 AS overtime,
    CASE WHEN margin > 0 THEN 'W' WHEN margin < 0 THEN 'L' ELSE 'T' END AS result,
    seq, elapsed
  FROM plays
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id ORDER BY elapsed DESC, seq DESC) = 1
)"""

PLAY_COLUMNS = ("season, team, game_id, seq, clock, score, event, period, team_score, opponent_score, "
                "margin, elapsed, notes, opponent_name")
CONTENT_COLUMNS = ("season, team, game_id, clock, score, event, period, team_score, opponent_score, "
                   "margin, elapsed, notes, opponent_name")

_CHECKPOINTS = f"""
starts AS (
  SELECT {PLAY_COLUMNS}, 0 AS branch FROM plays WHERE clock = '12:00.0'
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id, period ORDER BY seq) = 1
),
period_end_rows AS (
  SELECT {PLAY_COLUMNS} FROM plays WHERE clock = '0:00.0'
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id, period ORDER BY seq) = 1
),
game_end_row AS (
  SELECT * FROM period_end_rows
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id ORDER BY elapsed DESC, seq DESC) = 1
),
text_ordered AS (
  SELECT {PLAY_COLUMNS},
    row_number() OVER (PARTITION BY season, team, game_id, period ORDER BY clock DESC, seq) AS tpos,
    count(*) OVER (PARTITION BY season, team, game_id, period) AS tn
  FROM plays
),
first_five AS (
  SELECT season, team, game_id, period, min(tpos) AS t FROM text_ordered WHERE clock LIKE '5:%'
  GROUP BY season, team, game_id, period
),
mids AS (
  SELECT o.season, o.team, o.game_id, o.seq, o.clock, o.score, o.event, o.period, o.team_score,
         o.opponent_score, o.margin, o.elapsed, o.notes, o.opponent_name
  FROM text_ordered o JOIN first_five f USING (season, team, game_id, period)
  WHERE o.tpos = CASE WHEN f.t = 1 THEN o.tn ELSE f.t - 1 END
),
qc AS (
  SELECT * FROM (SELECT * FROM starts UNION ALL SELECT *, 1 AS branch FROM game_end_row)
  QUALIFY row_number() OVER (PARTITION BY {CONTENT_COLUMNS} ORDER BY branch, seq) = 1
),
mq AS (
  SELECT * FROM (SELECT * FROM starts UNION ALL SELECT *, 1 AS branch FROM mids
                 UNION ALL SELECT *, 2 AS branch FROM game_end_row)
  QUALIFY row_number() OVER (PARTITION BY {CONTENT_COLUMNS} ORDER BY branch, seq) = 1
)"""


def _with(*parts: str, landing: bool = True) -> str:
    return "WITH " + ",".join([_current(landing), *parts])


def _report_select(source: str, order: str) -> str:
    return f"""
SELECT season, team, game_id AS id,
  CAST(row_number() OVER (PARTITION BY season, team, game_id ORDER BY {order}) AS INTEGER) AS pos,
  clock AS "Time", score AS "Score", event AS "Event", period AS "Quarter", team_score AS "TeamScore",
  opponent_score AS "OpponentScore", margin AS "PointDifference", CAST(elapsed AS DOUBLE) AS "ElapsedTime",
  notes AS "Notes", opponent_name AS "OpponentName"
FROM {source}"""


CLEAN_PLAYS_SQL = _with(_CLEAN) + """
SELECT season, team, game_id, seq, clock, away_text, score, home_text, event, away_name, home_name,
       is_home, period, team_score, opponent_score, margin, elapsed FROM clean"""

CLEAN_REJECTS_SQL = _with(_CLEAN) + """
SELECT DISTINCT season, team, game_id, reason FROM judged WHERE reason IS NOT NULL"""

LAND_RAW_FILES_SQL = "WITH " + _LANDED + """
SELECT * FROM landed_fields
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY season, team, game_id)"""

MERGE_RAW_STORE_SQL = _with() + """
SELECT season, team, game_id, seq, a, b, c, d, e, f, event, landed_at FROM current_lines"""

DEDUP_ROWS_SQL = _with(landing=False) + """
SELECT season, team, game_id, seq, a, b, c, d, e, f, event FROM current_lines
QUALIFY row_number() OVER (PARTITION BY season, team, game_id, a, b, c, d, e, f, event ORDER BY seq) = 1"""

FILL_PERIOD_SQL = _with("""
fill_marks AS (
  SELECT *, CASE WHEN b LIKE '%Start of%' AND TRY_CAST(regexp_extract(b, '[0-9]+') AS INTEGER) <> 0 THEN
      CASE WHEN b LIKE '%quarter%' THEN TRY_CAST(regexp_extract(b, '[0-9]+') AS INTEGER)
           WHEN b LIKE '%overtime%' THEN TRY_CAST(regexp_extract(b, '[0-9]+') AS INTEGER) + 4 END END AS mark
  FROM current_lines
)""", landing=False) + """
SELECT season, team, game_id, seq,
  coalesce(last_value(mark IGNORE NULLS) OVER (PARTITION BY season, team, game_id ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS period
FROM fill_marks"""

FILL_SCORE_SQL = _with(_CLEAN, landing=False) + """
SELECT season, team, game_id, seq, score FROM clean"""

PLAYS_REPORT_SQL = _with(_CLEAN) + _report_select("plays", "elapsed, seq")

QUARTER_CHECKPOINTS_SQL = _with(_CLEAN, _CHECKPOINTS) + _report_select("qc", "elapsed, branch, seq")

MIDQUARTER_CHECKPOINTS_SQL = _with(_CLEAN, _CHECKPOINTS) + _report_select(
    "mq", "period, clock DESC, branch, seq")

QUARTER_MARGINS_SQL = _with(_CLEAN, _CHECKPOINTS, """
boundary AS (
  SELECT * FROM qc WHERE elapsed IN (720, 1440, 2160, 2880)
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id, elapsed ORDER BY branch, seq) = 1
)""") + """
SELECT season, team, game_id AS id, opponent_name AS "OpponentName",
  CAST(max(CASE WHEN elapsed = 720 THEN margin END) AS DOUBLE) AS "Q1",
  CAST(max(CASE WHEN elapsed = 1440 THEN margin END) AS DOUBLE) AS "Q2",
  CAST(max(CASE WHEN elapsed = 2160 THEN margin END) AS DOUBLE) AS "Q3",
  CAST(max(CASE WHEN elapsed = 2880 THEN margin END) AS DOUBLE) AS "Q4"
FROM boundary GROUP BY season, team, game_id, opponent_name"""

MARGIN_SERIES_SQL = _with(_CLEAN, _CHECKPOINTS) + """
SELECT season, team, game_id AS id, opponent_name AS "OpponentName",
  string_agg(CAST(margin AS VARCHAR), ',' ORDER BY elapsed, period, branch, seq) AS "Diffs"
FROM mq GROUP BY season, team, game_id, opponent_name"""

SCORE_TIMELINE_SQL = _with(_CLEAN, f"""
last_row AS (
  SELECT {PLAY_COLUMNS}, 0 AS branch FROM plays
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id ORDER BY elapsed DESC, seq DESC) = 1
),
score_firsts AS (
  SELECT {PLAY_COLUMNS}, 1 AS branch FROM plays
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id, score ORDER BY elapsed, seq) = 1
),
timeline AS (
  SELECT * FROM (SELECT * FROM last_row UNION ALL SELECT * FROM score_firsts)
  QUALIFY row_number() OVER (PARTITION BY {CONTENT_COLUMNS} ORDER BY branch, seq) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season, team, game_id ORDER BY elapsed, branch, seq) AS pos,
            count(*) OVER (PARTITION BY season, team, game_id) AS n
  FROM timeline
)""") + """
SELECT t.season, t.team, t.game_id AS id, CAST(t.pos AS INTEGER) AS pos,
  CASE WHEN t.pos = t.n THEN 'F' WHEN t.event = 'Tie' THEN 'T' WHEN t.event = 'Lead change' THEN 'LC'
       ELSE t.event END AS event,
  t.team_score AS "TeamScore", t.opponent_score AS "opponentScore", t.margin AS "pointDifference",
  CAST(t.elapsed AS DOUBLE) AS "elapsedTime", fr.code AS opponent
FROM numbered t LEFT JOIN franchises fr ON fr.location = t.opponent_name"""

PERIOD_STARTS_SQL = _with(_CLEAN, _CHECKPOINTS) + """
SELECT season, team, game_id, period, seq, margin, elapsed FROM starts"""

PERIOD_ENDS_SQL = _with(_CLEAN, _CHECKPOINTS) + """
SELECT season, team, game_id, period, seq, margin, elapsed FROM period_end_rows"""

GAME_END_SQL = _with(_CLEAN, _CHECKPOINTS) + """
SELECT season, team, game_id, period, seq, margin, elapsed FROM game_end_row"""

MIDPERIOD_SAMPLE_SQL = _with(_CLEAN, _CHECKPOINTS) + """
SELECT season, team, game_id, period, seq, clock, margin FROM mids"""

FIRST_PER_SCORE_SQL = _with(_CLEAN) + """
SELECT season, team, game_id, score, seq, elapsed, margin FROM plays
QUALIFY row_number() OVER (PARTITION BY season, team, game_id, score ORDER BY elapsed, seq) = 1"""

LAST_PLAY_SQL = _with(_CLEAN) + """
SELECT season, team, game_id, seq, period, score, team_score, opponent_score, margin, elapsed FROM plays
QUALIFY row_number() OVER (PARTITION BY season, team, game_id ORDER BY elapsed DESC, seq DESC) = 1"""

FINAL_SCORES_SQL = _with(_CLEAN) + """
SELECT season, team, game_id, game_date, opponent_name, is_home, team_score, opponent_score, margin,
       periods, overtime, result FROM finals"""

SEASON_STANDINGS_SQL = _with(_CLEAN) + """
SELECT season, team, count(*) AS games, count(*) FILTER (result = 'W') AS wins,
  count(*) FILTER (result = 'L') AS losses, count(*) FILTER (result = 'T') AS ties,
  CAST(sum(team_score) AS BIGINT) AS points_for, CAST(sum(opponent_score) AS BIGINT) AS points_against,
  avg(margin) AS avg_margin, count(*) FILTER (result = 'W') / count(*) AS win_pct
FROM finals GROUP BY season, team"""

_PAIRS = """
one_copy AS (
  SELECT * FROM finals QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY team) = 1
),
pairs AS (
  SELECT o.season, o.game_id, o.game_date, least(o.team, fr.code) AS team_a, greatest(o.team, fr.code) AS team_b,
         CASE WHEN o.team <= fr.code THEN o.margin ELSE -o.margin END AS margin_a
  FROM one_copy o JOIN franchises fr ON fr.location = o.opponent_name
)"""

HEAD_TO_HEAD_SQL = _with(_CLEAN, _PAIRS) + """
SELECT season, team_a, team_b, count(*) AS games, count(*) FILTER (margin_a > 0) AS wins_a,
       count(*) FILTER (margin_a < 0) AS wins_b, CAST(sum(margin_a) AS BIGINT) AS margin_a
FROM pairs GROUP BY season, team_a, team_b"""

OVERTIME_GAMES_SQL = _with(_CLEAN, _PAIRS) + """
SELECT season, periods - 4 AS overtimes, count(*) AS games FROM one_copy GROUP BY season, periods - 4"""

HOME_AWAY_SPLITS_SQL = _with(_CLEAN) + """
SELECT season, team, CASE WHEN is_home THEN 'home' ELSE 'away' END AS venue, count(*) AS games,
  count(*) FILTER (result = 'W') AS wins, count(*) FILTER (result = 'L') AS losses, avg(margin) AS avg_margin
FROM finals GROUP BY ALL"""

PERIOD_GAINS_SQL = _with(_CLEAN, """
ends AS (
  SELECT season, team, game_id, period, arg_max(margin, seq) AS end_margin FROM plays
  GROUP BY season, team, game_id, period
)""") + """
SELECT season, team, game_id, period,
  coalesce(lag(end_margin) OVER (PARTITION BY season, team, game_id ORDER BY period), 0) AS start_margin,
  end_margin,
  end_margin - coalesce(lag(end_margin) OVER (PARTITION BY season, team, game_id ORDER BY period), 0) AS gain
FROM ends"""

QUARTER_SCORING_SPLITS_SQL = _with(_CLEAN, """
ends AS (
  SELECT season, team, game_id, period,
         arg_max(team_score, seq) AS ts, arg_max(opponent_score, seq) AS os
  FROM plays GROUP BY season, team, game_id, period
),
per_copy AS (
  SELECT season, team, period,
    ts - coalesce(lag(ts) OVER (PARTITION BY season, team, game_id ORDER BY period), 0) AS pf,
    os - coalesce(lag(os) OVER (PARTITION BY season, team, game_id ORDER BY period), 0) AS pa
  FROM ends
)""") + """
SELECT season, team, period, count(*) AS games, CAST(sum(pf) AS BIGINT) AS points_for,
  CAST(sum(pa) AS BIGINT) AS points_against, avg(pf) AS avg_for, avg(pa) AS avg_against
FROM per_copy GROUP BY season, team, period"""

LEAD_CHANGE_COUNTS_SQL = _with(_CLEAN) + """
SELECT season, team, game_id, count(*) FILTER (event = 'Lead change') AS lead_changes,
       count(*) FILTER (event = 'Tie') AS ties
FROM plays GROUP BY season, team, game_id"""

_LEADS = """
leads AS (
  SELECT season, team, game_id,
    greatest(max(margin), 0) AS largest_lead,
    CASE WHEN max(margin) > 0 THEN arg_min(elapsed, elapsed * 100000 + seq) FILTER (margin = hi) END AS lead_elapsed,
    greatest(-min(margin), 0) AS largest_deficit,
    CASE WHEN min(margin) < 0 THEN arg_min(elapsed, elapsed * 100000 + seq) FILTER (margin = lo) END AS deficit_elapsed
  FROM (SELECT *, max(margin) OVER (PARTITION BY season, team, game_id) AS hi,
                  min(margin) OVER (PARTITION BY season, team, game_id) AS lo FROM plays)
  GROUP BY season, team, game_id
)"""

LARGEST_LEADS_SQL = _with(_CLEAN, _LEADS) + """
SELECT season, team, game_id, largest_lead, lead_elapsed, largest_deficit, deficit_elapsed FROM leads"""

COMEBACK_WINS_SQL = _with(_CLEAN, _LEADS) + """
SELECT l.season, l.team, l.game_id, l.largest_deficit, l.deficit_elapsed, f.margin, f.opponent_name
FROM leads l JOIN finals f USING (season, team, game_id)
WHERE f.result = 'W' AND l.largest_deficit >= 10"""

CLUTCH_GAMES_SQL = _with(_CLEAN) + """
SELECT p.season, p.team, p.game_id, count(*) AS clutch_plays, any_value(f.margin) AS final_margin
FROM plays p JOIN finals f USING (season, team, game_id)
WHERE p.period = 4 AND p.elapsed BETWEEN 2580 AND 2880 AND abs(p.margin) <= 5
GROUP BY p.season, p.team, p.game_id"""

_PREVIOUS = """
prev AS (
  SELECT *,
    coalesce(lag(team_score) OVER (PARTITION BY season, team, game_id ORDER BY seq), 0) AS pt,
    coalesce(lag(opponent_score) OVER (PARTITION BY season, team, game_id ORDER BY seq), 0) AS po
  FROM plays
)"""

BUZZER_SCORES_SQL = _with(_CLEAN, _PREVIOUS) + """
SELECT season, team, game_id, seq, period, CAST(team_score + opponent_score - pt - po AS INTEGER) AS points,
       team_score > pt AS by_team
FROM prev WHERE clock = '0:00.0' AND team_score + opponent_score > pt + po"""

SCORING_BY_MINUTE_SQL = _with(_CLEAN, _PREVIOUS) + """
SELECT season, team, CAST(floor(elapsed / 60) AS INTEGER) AS minute_no,
  CAST(sum(greatest(team_score - pt, 0)) AS BIGINT) AS points_for,
  CAST(sum(greatest(opponent_score - po, 0)) AS BIGINT) AS points_against
FROM prev GROUP BY ALL"""

TIME_LEADING_SQL = _with(_CLEAN, """
held AS (
  SELECT *, coalesce(lead(elapsed) OVER w - elapsed, 0) AS hold,
         CASE WHEN row_number() OVER w = 1 THEN elapsed ELSE 0 END AS opening
  FROM plays WINDOW w AS (PARTITION BY season, team, game_id ORDER BY elapsed, seq)
)""") + """
SELECT season, team, game_id,
  CAST(sum(CASE WHEN margin > 0 THEN hold ELSE 0 END) AS DECIMAL(7,1)) AS leading,
  CAST(sum(CASE WHEN margin < 0 THEN hold ELSE 0 END) AS DECIMAL(7,1)) AS trailing,
  CAST(sum(CASE WHEN margin = 0 THEN hold ELSE 0 END + opening) AS DECIMAL(7,1)) AS tied
FROM held GROUP BY season, team, game_id"""

WIN_PROBABILITY_TABLE_SQL = _with(_CLEAN, """
minute_last AS (
  SELECT season, team, game_id, CAST(floor(elapsed / 60) AS INTEGER) AS minute_no,
         arg_max(margin, elapsed * 100000 + seq) AS margin
  FROM plays WHERE elapsed < 2880 GROUP BY ALL
)""") + """
SELECT m.minute_no, least(greatest(m.margin, -20), 20) AS margin, count(*) AS games,
       count(*) FILTER (f.result = 'W') AS wins, count(*) FILTER (f.result = 'W') / count(*) AS win_rate
FROM minute_last m JOIN finals f USING (season, team, game_id)
WHERE f.result IN ('W', 'L') GROUP BY ALL"""

_QM = """
boundary AS (
  SELECT * FROM qc WHERE elapsed IN (720, 1440, 2160, 2880)
  QUALIFY row_number() OVER (PARTITION BY season, team, game_id, elapsed ORDER BY branch, seq) = 1
),
qm AS (
  SELECT season, team, game_id, opponent_name,
    CAST(max(CASE WHEN elapsed = 720 THEN margin END) AS DOUBLE) AS q1,
    CAST(max(CASE WHEN elapsed = 1440 THEN margin END) AS DOUBLE) AS q2,
    CAST(max(CASE WHEN elapsed = 2160 THEN margin END) AS DOUBLE) AS q3,
    CAST(max(CASE WHEN elapsed = 2880 THEN margin END) AS DOUBLE) AS q4
  FROM boundary GROUP BY season, team, game_id, opponent_name
)"""

HALFTIME_RECORDS_SQL = _with(_CLEAN, _CHECKPOINTS, _QM) + """
SELECT q.season, q.team, CASE WHEN q.q2 > 0 THEN 'ahead' WHEN q.q2 < 0 THEN 'behind' ELSE 'level' END AS state,
  count(*) AS games, count(*) FILTER (f.result = 'W') AS wins, count(*) FILTER (f.result = 'L') AS losses
FROM qm q JOIN finals f USING (season, team, game_id) WHERE q.q2 IS NOT NULL GROUP BY ALL"""

QUARTER_MARGIN_AVERAGES_SQL = _with(_CLEAN, _CHECKPOINTS, _QM) + """
SELECT season, team, count(*) AS games, avg(q1) AS avg_q1, avg(q2) AS avg_q2, avg(q3) AS avg_q3,
       avg(q4) AS avg_q4
FROM qm GROUP BY season, team"""

SIDE_CONSISTENCY_SQL = _with(_CLEAN, _CHECKPOINTS, _QM, """
copies AS (
  SELECT f.season, f.team, f.game_id, f.margin, q.q1, q.q2, q.q3, q.q4
  FROM finals f LEFT JOIN qm q USING (season, team, game_id)
)""") + """
SELECT a.season, a.game_id, a.team AS team_a, b.team AS team_b, a.margin AS margin_a, b.margin AS margin_b,
  a.margin = -b.margin
  AND ((a.q1 IS NULL AND b.q1 IS NULL) OR coalesce(a.q1 + b.q1 = 0, false))
  AND ((a.q2 IS NULL AND b.q2 IS NULL) OR coalesce(a.q2 + b.q2 = 0, false))
  AND ((a.q3 IS NULL AND b.q3 IS NULL) OR coalesce(a.q3 + b.q3 = 0, false))
  AND ((a.q4 IS NULL AND b.q4 IS NULL) OR coalesce(a.q4 + b.q4 = 0, false)) AS consistent
FROM copies a JOIN copies b ON a.season = b.season AND a.game_id = b.game_id AND a.team < b.team"""

TEAM_CODE_MISMATCHES_SQL = _with(_CLEAN) + """
SELECT team, substr(game_id, 10) AS id_code, count(DISTINCT game_id) AS games
FROM plays WHERE is_home AND substr(game_id, 10) <> team GROUP BY ALL"""

ROLLING_FORM_SQL = _with(_CLEAN) + """
SELECT season, team, game_id,
  CAST(row_number() OVER (PARTITION BY season, team ORDER BY game_date, game_id) AS INTEGER) AS game_no,
  CAST(count(*) OVER w AS INTEGER) AS games_last10,
  CAST(sum(CASE WHEN result = 'W' THEN 1 ELSE 0 END) OVER w AS INTEGER) AS wins_last10
FROM finals
WINDOW w AS (PARTITION BY season, team ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

WIN_STREAKS_SQL = _with(_CLEAN, """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY game_date, game_id) AS n,
            row_number() OVER (PARTITION BY season, team ORDER BY game_date, game_id)
            - row_number() OVER (PARTITION BY season, team, result ORDER BY game_date, game_id) AS island
  FROM finals
),
runs AS (
  SELECT season, team, result, island, count(*) AS len, max(n) AS last_n FROM numbered GROUP BY ALL
),
lasts AS (SELECT season, team, max(n) AS total FROM numbered GROUP BY ALL)""") + """
SELECT r.season, r.team,
  CAST(coalesce(max(len) FILTER (result = 'W'), 0) AS INTEGER) AS longest_win,
  CAST(coalesce(max(len) FILTER (result = 'L'), 0) AS INTEGER) AS longest_loss,
  CAST(coalesce(max(CASE WHEN last_n = total THEN CASE WHEN result = 'W' THEN len WHEN result = 'L' THEN -len
                         ELSE 0 END END), 0) AS INTEGER) AS current_streak
FROM runs r JOIN lasts l USING (season, team) GROUP BY r.season, r.team"""

_TEXT = """CASE WHEN away_text IS NULL OR away_text = chr(160) THEN home_text ELSE away_text END"""

PLAY_TYPE_COUNTS_SQL = _with(_CLEAN) + f"""
SELECT season, team,
  CASE WHEN coalesce({_TEXT}, '') LIKE 'Jump ball%' THEN 'jump ball'
       WHEN coalesce({_TEXT}, '') LIKE '%free throw%' THEN 'free throw'
       WHEN coalesce({_TEXT}, '') LIKE '% makes %' THEN 'made shot'
       WHEN coalesce({_TEXT}, '') LIKE '% misses %' THEN 'missed shot'
       WHEN coalesce({_TEXT}, '') LIKE '%rebound%' THEN 'rebound'
       WHEN coalesce({_TEXT}, '') LIKE '%Turnover%' THEN 'turnover'
       WHEN coalesce({_TEXT}, '') LIKE '%foul%' THEN 'foul'
       WHEN coalesce({_TEXT}, '') LIKE '%Violation%' THEN 'violation'
       ELSE 'other' END AS play_type,
  count(*) AS plays
FROM plays
WHERE NOT coalesce(away_text LIKE '%Start of%' OR away_text LIKE '%End of%', false)
GROUP BY ALL"""

_SHOTS = """
counted AS (
  SELECT p.* FROM plays p
  JOIN (SELECT DISTINCT season, team, game_id FROM plays
        QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY team) = 1) c
  USING (season, team, game_id)
),
sides AS (
  SELECT season, away_text AS text, away_name AS team_name FROM counted
  UNION ALL SELECT season, home_text, home_name FROM counted
),
shots AS (
  SELECT season, team_name, text,
    split_part(text, ' makes ', 1) AS player,
    CASE WHEN substr(text, strpos(text, ' makes ') + 7) LIKE '3-pt%' THEN 3
         WHEN substr(text, strpos(text, ' makes ') + 7) LIKE '2-pt%' THEN 2
         WHEN substr(text, strpos(text, ' makes ') + 7) LIKE 'free throw%' THEN 1 ELSE 0 END AS points
  FROM sides WHERE strpos(text, ' makes ') > 0
)"""

PLAYER_POINTS_SQL = _with(_CLEAN, _SHOTS) + """
SELECT season, team_name, player, CAST(sum(points) AS BIGINT) AS points, count(*) AS made
FROM shots GROUP BY ALL"""

PLAYER_GAME_LOGS_SQL = _with(_CLEAN, """
counted AS (
  SELECT p.* FROM plays p
  JOIN (SELECT DISTINCT season, team, game_id FROM plays
        QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY team) = 1) c
  USING (season, team, game_id)
),
sides AS (
  SELECT season, game_id, away_text AS text, away_name AS team_name FROM counted
  UNION ALL SELECT season, game_id, home_text, home_name FROM counted
),
attempts AS (
  SELECT season, game_id, team_name,
    CASE WHEN strpos(text, ' makes ') > 0 THEN split_part(text, ' makes ', 1)
         ELSE split_part(text, ' misses ', 1) END AS player,
    strpos(text, ' makes ') > 0 AS made,
    CASE WHEN strpos(text, ' makes ') = 0 THEN 0
         WHEN substr(text, strpos(text, ' makes ') + 7) LIKE '3-pt%' THEN 3
         WHEN substr(text, strpos(text, ' makes ') + 7) LIKE '2-pt%' THEN 2
         WHEN substr(text, strpos(text, ' makes ') + 7) LIKE 'free throw%' THEN 1 ELSE 0 END AS points
  FROM sides WHERE strpos(text, ' makes ') > 0 OR strpos(text, ' misses ') > 0
)""") + """
SELECT season, game_id, team_name, player, CAST(sum(points) AS BIGINT) AS points,
  count(*) FILTER (made) AS made, count(*) FILTER (NOT made) AS missed
FROM attempts GROUP BY ALL"""

CLUTCH_SCORERS_SQL = _with(_CLEAN, """
counted AS (
  SELECT p.* FROM plays p
  JOIN (SELECT DISTINCT season, team, game_id FROM plays
        QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY team) = 1) c
  USING (season, team, game_id)
  WHERE p.period = 4 AND p.elapsed BETWEEN 2580 AND 2880 AND abs(p.margin) <= 5
),
sides AS (
  SELECT season, away_text AS text, away_name AS team_name FROM counted
  UNION ALL SELECT season, home_text, home_name FROM counted
),
shots AS (
  SELECT season, team_name, split_part(text, ' makes ', 1) AS player,
    CASE WHEN substr(text, strpos(text, ' makes ') + 7) LIKE '3-pt%' THEN 3
         WHEN substr(text, strpos(text, ' makes ') + 7) LIKE '2-pt%' THEN 2
         WHEN substr(text, strpos(text, ' makes ') + 7) LIKE 'free throw%' THEN 1 ELSE 0 END AS points
  FROM sides WHERE strpos(text, ' makes ') > 0
)""") + """
SELECT season, team_name, player, CAST(sum(points) AS BIGINT) AS points, count(*) AS made
FROM shots GROUP BY ALL"""

TOP_SCORERS_SQL = _with(_CLEAN, _SHOTS) + """
SELECT season, CAST(rank_no AS INTEGER) AS rank_no, player, points FROM (
  SELECT season, player, CAST(sum(points) AS BIGINT) AS points,
         row_number() OVER (PARTITION BY season ORDER BY sum(points) DESC, player) AS rank_no
  FROM shots GROUP BY season, player)
WHERE rank_no <= 10"""

ASSIST_PAIRS_SQL = _with(_CLEAN, _SHOTS) + r"""
SELECT season, player AS scorer, regexp_extract(text, '\(assist by ([^)]*)\)', 1) AS assister, count(*) AS assists
FROM shots WHERE strpos(text, '(assist by ') > 0 GROUP BY ALL"""

STORED_GAME_CATALOG_SQL = "WITH " + _deliveries(True) + """
SELECT season, team, game_id, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed_at,
  max(landed_at) AS current_landed_at,
  count(DISTINCT seq) FILTER (landed_at = newest) AS lines
FROM (SELECT *, max(landed_at) OVER (PARTITION BY season, team, game_id) AS newest FROM deliveries)
GROUP BY season, team, game_id"""

LATE_DELIVERIES_SQL = "WITH " + _deliveries(True) + """
SELECT DISTINCT season, team, game_id, landed_at,
  CAST(date_diff('day', CAST(strptime(substr(game_id, 1, 8), '%Y%m%d') AS DATE), CAST(landed_at AS DATE)) AS INTEGER)
    AS days_late
FROM deliveries
WHERE date_diff('day', CAST(strptime(substr(game_id, 1, 8), '%Y%m%d') AS DATE), CAST(landed_at AS DATE)) > 7"""

REMOVED_DUPLICATES_SQL = _with(_CLEAN) + """
SELECT season, team, game_id, count(*) AS removed, count(*) FILTER (a IS DISTINCT FROM 'Time') AS play_lines
FROM (SELECT * FROM current_lines
      QUALIFY row_number() OVER (PARTITION BY season, team, game_id, a, b, c, d, e, f, event ORDER BY seq) > 1)
GROUP BY season, team, game_id"""

REDELIVERY_DIFFS_SQL = "WITH " + _deliveries(True) + """,
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY season, team, game_id ORDER BY landed_at DESC) AS r FROM deliveries
),
two AS (
  SELECT * FROM ranked WHERE r <= 2
  QUALIFY max(r) OVER (PARTITION BY season, team, game_id) = 2
),
times AS (
  SELECT season, team, game_id, max(landed_at) FILTER (r = 2) AS old_landed_at,
         max(landed_at) FILTER (r = 1) AS new_landed_at
  FROM two GROUP BY ALL
),
n AS (SELECT * FROM two WHERE r = 1),
o AS (SELECT * FROM two WHERE r = 2)
SELECT coalesce(n.season, o.season) AS season, coalesce(n.team, o.team) AS team,
  coalesce(n.game_id, o.game_id) AS game_id, coalesce(n.seq, o.seq) AS seq, t.old_landed_at, t.new_landed_at,
  CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM n FULL JOIN o ON n.season = o.season AND n.team = o.team AND n.game_id = o.game_id AND n.seq = o.seq
JOIN times t ON t.season = coalesce(n.season, o.season) AND t.team = coalesce(n.team, o.team)
            AND t.game_id = coalesce(n.game_id, o.game_id)
WHERE o.seq IS NULL OR n.seq IS NULL
   OR n.a IS DISTINCT FROM o.a OR n.b IS DISTINCT FROM o.b OR n.c IS DISTINCT FROM o.c
   OR n.d IS DISTINCT FROM o.d OR n.e IS DISTINCT FROM o.e OR n.f IS DISTINCT FROM o.f
   OR n.event IS DISTINCT FROM o.event"""

VERIFY_FLAGS_SQL = _with(_CLEAN, """
leads AS (
  SELECT *, sign(TRY_CAST(split_part(score, '-', 1) AS INTEGER) - TRY_CAST(split_part(score, '-', 2) AS INTEGER))
            AS lead_sign
  FROM plays
),
ctx AS (
  SELECT *,
    coalesce(lag(score) OVER w, '0-0') AS prev_score,
    coalesce(lag(lead_sign) OVER w, 0) AS prev_lead,
    last_value(CASE WHEN lead_sign <> 0 THEN lead_sign END IGNORE NULLS)
      OVER (PARTITION BY season, team, game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS last_leader
  FROM leads WINDOW w AS (PARTITION BY season, team, game_id ORDER BY seq)
),
expect AS (
  SELECT *, CASE WHEN score <> prev_score AND lead_sign = 0 AND prev_lead <> 0 THEN 'Tie'
                 WHEN score <> prev_score AND lead_sign <> 0 AND last_leader IS NOT NULL
                      AND lead_sign <> last_leader THEN 'Lead change' END AS expected_event
  FROM ctx
)""") + """
SELECT season, team, game_id, seq, score, event, expected_event FROM expect
WHERE event IS DISTINCT FROM expected_event"""

SCORING_RUNS_SQL = _with(_CLEAN, _PREVIOUS, """
scoring AS (
  SELECT *, CASE WHEN team_score > pt AND opponent_score > po THEN 'both'
                 WHEN team_score > pt THEN 'for' WHEN opponent_score > po THEN 'against' END AS side,
            CASE WHEN team_score > pt THEN team_score - pt ELSE opponent_score - po END AS gain
  FROM prev WHERE team_score > pt OR opponent_score > po
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY season, team, game_id ORDER BY seq)
          - row_number() OVER (PARTITION BY season, team, game_id, side ORDER BY seq) AS island
  FROM scoring
),
runs AS (
  SELECT season, team, game_id, side, island, sum(gain) AS pts FROM islands WHERE side <> 'both' GROUP BY ALL
)""") + """
SELECT c.season, c.team, c.game_id,
  CAST(coalesce(max(pts) FILTER (side = 'for'), 0) AS INTEGER) AS best_run_for,
  CAST(coalesce(max(pts) FILTER (side = 'against'), 0) AS INTEGER) AS best_run_against
FROM (SELECT DISTINCT season, team, game_id FROM plays) c LEFT JOIN runs r USING (season, team, game_id)
GROUP BY c.season, c.team, c.game_id"""


def statements() -> dict[str, str]:
    """Job name -> DuckDB statement of its result."""
    return {
        "clean_plays": CLEAN_PLAYS_SQL,
        "clean_rejects": CLEAN_REJECTS_SQL,
        "land_raw_files": LAND_RAW_FILES_SQL,
        "merge_raw_store": MERGE_RAW_STORE_SQL,
        "dedup_rows": DEDUP_ROWS_SQL,
        "fill_period": FILL_PERIOD_SQL,
        "fill_score": FILL_SCORE_SQL,
        "plays_report": PLAYS_REPORT_SQL,
        "score_timeline": SCORE_TIMELINE_SQL,
        "quarter_checkpoints": QUARTER_CHECKPOINTS_SQL,
        "quarter_margins": QUARTER_MARGINS_SQL,
        "midquarter_checkpoints": MIDQUARTER_CHECKPOINTS_SQL,
        "margin_series": MARGIN_SERIES_SQL,
        "period_starts": PERIOD_STARTS_SQL,
        "period_ends": PERIOD_ENDS_SQL,
        "game_end": GAME_END_SQL,
        "midperiod_sample": MIDPERIOD_SAMPLE_SQL,
        "first_per_score": FIRST_PER_SCORE_SQL,
        "last_play": LAST_PLAY_SQL,
        "final_scores": FINAL_SCORES_SQL,
        "season_standings": SEASON_STANDINGS_SQL,
        "head_to_head": HEAD_TO_HEAD_SQL,
        "overtime_games": OVERTIME_GAMES_SQL,
        "home_away_splits": HOME_AWAY_SPLITS_SQL,
        "period_gains": PERIOD_GAINS_SQL,
        "quarter_scoring_splits": QUARTER_SCORING_SPLITS_SQL,
        "lead_change_counts": LEAD_CHANGE_COUNTS_SQL,
        "largest_leads": LARGEST_LEADS_SQL,
        "comeback_wins": COMEBACK_WINS_SQL,
        "clutch_games": CLUTCH_GAMES_SQL,
        "buzzer_scores": BUZZER_SCORES_SQL,
        "scoring_by_minute": SCORING_BY_MINUTE_SQL,
        "time_leading": TIME_LEADING_SQL,
        "win_probability_table": WIN_PROBABILITY_TABLE_SQL,
        "halftime_records": HALFTIME_RECORDS_SQL,
        "quarter_margin_averages": QUARTER_MARGIN_AVERAGES_SQL,
        "side_consistency": SIDE_CONSISTENCY_SQL,
        "team_code_mismatches": TEAM_CODE_MISMATCHES_SQL,
        "rolling_form": ROLLING_FORM_SQL,
        "win_streaks": WIN_STREAKS_SQL,
        "play_type_counts": PLAY_TYPE_COUNTS_SQL,
        "player_points": PLAYER_POINTS_SQL,
        "player_game_logs": PLAYER_GAME_LOGS_SQL,
        "clutch_scorers": CLUTCH_SCORERS_SQL,
        "top_scorers": TOP_SCORERS_SQL,
        "assist_pairs": ASSIST_PAIRS_SQL,
        "stored_game_catalog": STORED_GAME_CATALOG_SQL,
        "late_deliveries": LATE_DELIVERIES_SQL,
        "redelivery_diffs": REDELIVERY_DIFFS_SQL,
        "removed_duplicates": REMOVED_DUPLICATES_SQL,
        "verify_flags": VERIFY_FLAGS_SQL,
        "scoring_runs": SCORING_RUNS_SQL,
    }
