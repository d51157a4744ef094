"""Web-page extraction: rendered pages give back the lines they were rendered from."""

import html
import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.sources import html_tables
from playlog.sources import pages as P

NB = "\u00a0"
PAGE_SCHEMA = ("page_id bigint, season string, team string, url string, fetched_at timestamp_ntz, "
               "status int, html string")
FLAG_CLASS = {"Lead change": "bbr-play-leadchange", "Tie": "bbr-play-tie"}


def _cell(text, tag="td", attrs=""):
    if text is None:
        return f"<{tag}{attrs}></{tag}>"
    body = "&nbsp;" if text == NB else html.escape(text)
    if " makes " in (text or ""):
        name, rest = text.split(" makes ", 1)
        body = f'<a href="/players/x.html">{html.escape(name)}</a> makes {html.escape(rest)}'
    return f"<{tag}{attrs}>{body}</{tag}>"


def render_page(lines):
    """An invented play-by-play page: a box-score table, then the pbp table of ``lines``."""
    rows = []
    for fields in lines:
        a, b, c, d, e, f, event = (list(fields) + [None] * 7)[:7]
        present = [x for x in (a, b, c, d, e, f)]
        while present and present[-1] is None:
            present.pop()
        cells = []
        for i, text in enumerate(present):
            attrs = ""
            if event and i == 2:
                attrs = f' class="{FLAG_CLASS[event]}"'
            cells.append(_cell(text, "th" if a in ("Time", "1st Q") else "td", attrs))
        rows.append("<tr>" + "".join(cells) + "</tr>")
    box = "<table id=\"box\"><tr><td>1</td><td>2</td></tr></table>"
    return f"<html><body>{box}<table id=\"pbp\">{''.join(rows)}</table></body></html>"


LOG = [
    ("1st Q",),
    ("Time", "Away Town", None, "Score", None, "Home City"),
    ("12:00.0", "Jump ball: P. Ölma vs. Q. Ring"),
    ("11:40.0", "A. One makes 2-pt layup", "+2", "2-0", NB, NB, None),
    ("11:20.0", NB, NB, "2-2", "+2", "B. Two makes 2-pt dunk", "Tie"),
    ("11:00.0", NB, NB, "2-5", "+3", "B. Two makes 3-pt jump shot", "Lead change"),
    ("0:00.0", "End of 1st quarter"),
]


def _expected(lines):
    out = []
    for i, fields in enumerate(lines):
        values = (list(fields) + [None] * 7)[:7]
        values = [None if v == "" else v for v in values]
        if i == 0:
            values[6] = None
        out.append((i + 2, *values))
    return out


def test_play_rows_round_trip():
    state, rows = html_tables.play_rows(render_page(LOG))
    assert state == html_tables.TABLE_ROWS
    assert rows == _expected(LOG)


def test_missing_and_empty_tables():
    assert html_tables.play_rows("<html><table id='box'><tr><td>1</td></tr></table></html>")[0] == \
        html_tables.TABLE_MISSING
    assert html_tables.play_rows('<table id="pbp"></table>')[0] == html_tables.TABLE_EMPTY
    assert html_tables.play_rows(None)[0] == html_tables.TABLE_MISSING


def test_rowspan_cell_is_copied_into_following_rows():
    page = ('<table id="pbp"><tr><td>h</td></tr>'
            '<tr><td rowspan="2">1:00.0</td><td>x</td></tr>'
            '<tr><td>y</td></tr><tr><td>z</td></tr></table>')
    _, rows = html_tables.play_rows(page)
    assert [r[1:3] for r in rows] == [("h", None), ("1:00.0", "x"), ("1:00.0", "y"), ("z", None)]


def test_rowspan_stops_at_the_table_end():
    page = '<table id="pbp"><tr><td>h</td></tr><tr><td rowspan="5">q</td></tr></table>'
    _, rows = html_tables.play_rows(page)
    assert len(rows) == 2


def test_ingest_keeps_latest_usable_fetch_and_rejects_the_rest(spark):
    url = "https://hoops-archive.example/boxscores/pbp/202401010HOM.html"
    newer = list(LOG)
    newer[3] = ("11:40.0", "A. One makes 3-pt jump shot", "+3", "3-0", NB, NB, None)
    t = dt.datetime(2024, 1, 2)
    pages = spark.createDataFrame([
        (1, "2024", "HOM", url, t, 200, render_page(LOG)),
        (2, "2024", "HOM", url, t + dt.timedelta(hours=1), 200, render_page(newer)),
        (3, "2024", "HOM", url, t + dt.timedelta(hours=2), 503, None),
        (4, "2024", "HOM", url, t + dt.timedelta(hours=3), 200, "<html>busy</html>"),
        (5, "2024", "HOM", url, t + dt.timedelta(hours=4), 200, '<table id="pbp"></table>'),
    ], PAGE_SCHEMA)
    extracted = P.extract_page_rows(pages)
    lines = P.ingested_lines(extracted).orderBy("seq").collect()
    assert {r.game_id for r in lines} == {"202401010HOM"}
    assert lines[3].b == "A. One makes 3-pt jump shot"
    assert {r.landed_at for r in lines} == {t + dt.timedelta(hours=1)}
    rejects = {r.page_id: r.reason for r in P.page_rejects(pages).collect()}
    assert rejects == {3: "bad status", 4: "missing table", 5: "empty table"}
    queue = P.refetch_queue(pages).collect()
    assert queue == []


def test_schedule_links_keep_order_and_drop_decoys(spark):
    page = ('<p><a href="/boxscores/202401010AAA.html">Outside</a></p><table id="games">'
            '<tr><td><a href="/boxscores/202401010AAA.html">Box Score</a></td></tr>'
            '<tr><td><a href="/boxscores/202401030BBB.htm">Alt</a></td>'
            '<td><a href="/teams/BBB/2024.html">Team</a></td></tr>'
            '<tr><td><a href="/boxscores/202401050CCC.html"> &nbsp; </a></td></tr>'
            '<tr><td><a href="/boxscores/202401070DDD.html">Box Score</a></td></tr>'
            '<tr><td><a href="/boxscores/202401010AAA.html">Box Score</a></td></tr></table>')
    pages = spark.createDataFrame([
        (9, "2024", "AAA", "https://hoops-archive.example/teams/AAA/2024_games.html",
         dt.datetime(2024, 2, 1), 200, page),
        (10, "2024", "AAA", "https://hoops-archive.example/teams/AAA/2024_games.html",
         dt.datetime(2024, 2, 2), 503, None),
    ], PAGE_SCHEMA)
    links = P.schedule_links(pages).orderBy("link_no").collect()
    assert [(r.link_no, r.game_id) for r in links] == [
        (1, "202401010AAA"), (2, "202401070DDD"), (3, "202401010AAA")]
    assert links[0].url == "https://hoops-archive.example/boxscores/pbp/202401010AAA.html"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_pages_give_one_copy_per_usable_url(spark, data_dir, folder):
    pages = spark.read.parquet(f"{data_dir}/{folder}/game_pages.parquet")
    extracted = P.extract_page_rows(pages)
    lines = P.ingested_lines(extracted)
    per_copy = lines.groupBy("season", "team", "game_id").agg(
        F.countDistinct("landed_at").alias("n"), F.min("seq").alias("first"))
    assert per_copy.where("n > 1 or first <> 2").count() == 0
    usable = pages.join(P.page_rejects(pages, extracted), "page_id", "left_anti")
    assert per_copy.count() == usable.select("season", "team", "url").distinct().count()


@pytest.mark.parametrize("before", [
    '<!-- <table id="pbp"><tr><td>hidden</td></tr></table> -->',
    '<script>var t = "<table id=\'pbp\'><tr><td>hidden</td></tr></table>";</script>',
    '<div title="<table id=pbp>">x</div>',
    '<table id="box"><tr><td>1</td></tr></table>',
])
def test_parsing_from_the_table_start_matches_a_whole_page_parse(before):
    # an invented page: the real play table follows text that mentions or hides one
    real = '<table id="pbp"><tr><td>1st Q</td></tr><tr><td>12:00.0</td><td>Jump ball</td></tr></table>'
    page = f"<html><body>{before}{real}<p>after</p></body></html>"
    state, rows = html_tables.play_rows(page)
    assert state == html_tables.TABLE_ROWS
    assert [r[1] for r in rows] == ["1st Q", "12:00.0"]
    assert rows[1][2] == "Jump ball"


def test_often_fetched_url_keeps_one_fetch_and_ties_go_to_the_higher_page_id(spark):
    # made-up fetches: the same url fetched 30 times; the last two share a fetch time
    url = "https://hoops-archive.example/boxscores/pbp/202401010HOM.html"
    t = dt.datetime(2024, 1, 2)
    rows = [(i, "2024", "HOM", url, t + dt.timedelta(minutes=i), 200, render_page(LOG)) for i in range(1, 29)]
    tied = list(LOG)
    tied[3] = ("11:40.0", "A. One makes 3-pt jump shot", "+3", "3-0", NB, NB, None)
    late = t + dt.timedelta(days=1)
    rows += [(40, "2024", "HOM", url, late, 200, render_page(LOG)),
             (41, "2024", "HOM", url, late, 200, render_page(tied))]
    lines = P.ingested_lines(P.extract_page_rows(spark.createDataFrame(rows, PAGE_SCHEMA))).orderBy("seq").collect()
    assert len(lines) == len(LOG)
    assert {r.landed_at for r in lines} == {late}
    assert lines[3].b == "A. One makes 3-pt jump shot"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pages_reach_python_in_small_batches_however_many_there_are(spark):
    # a made-up page; an Arrow batch would hold up to ten thousand of them and all their rows
    pages = spark.createDataFrame([(1, "2024", "HOM", "https://hoops-archive.example/boxscores/pbp/202401010HOM.html",
                                    dt.datetime(2024, 1, 2), 200, render_page(LOG))], PAGE_SCHEMA)
    for df in (P.extract_page_rows(pages), P.scan_states(pages), P.schedule_links(pages), P.player_directory(pages)):
        assert "BatchEvalPython" in _plan(df)
        assert "MapInPandas" not in _plan(df) and "ArrowEvalPython" not in _plan(df)


def test_a_filter_on_parsed_rows_does_not_parse_pages_again(spark):
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    assert _plan(P.extract_page_rows(pages).where("state = 'rows' and b is not null")).count("BatchEvalPython") <= 1
    assert _plan(P.scan_states(pages).where("state <> 'rows'")).count("BatchEvalPython") <= 1


@pytest.mark.parametrize("inside, plain", [
    ('<tr class="thead"><td colspan="2">x &amp; y</td><td>&nbsp;</td></tr>', True),
    ('<tr><td class="bbr-play-tie">a</td><td><a href="/players/x.html">b</a> c</td></tr>', True),
    ("<tr><td>1 < 2</td></tr>", False),
    ("<tr><td title='a>b'>x</td></tr>", False),
    ("<tr><td>x<!-- </td><td> --></td></tr>", False),
    ("<tr><td><script>'<td>'</script></td></tr>", False),
    ("<tr><td><table><tr><td>inner</td></tr></table></td></tr>", False),
    ("<TR><TD>x</TD></TR>", False),
])
def test_a_plain_table_is_read_as_the_parser_reads_it(monkeypatch, inside, plain):
    page = f'<p>before</p><table id="pbp" class="stats"><tr><td>1st Q</td></tr>{inside}</table><p>after</p>'
    quick = html_tables.play_rows(page), html_tables.play_links(page)
    assert (html_tables._read_plain_table(page, page.index("<table"), "pbp") is not None) == plain
    monkeypatch.setattr(html_tables, "_read_plain_table", lambda *_: None)
    assert quick == (html_tables.play_rows(page), html_tables.play_links(page))


@pytest.mark.parametrize("inside, regular", [
    ('<tr class="thead"><th colspan="2">x &amp; y</th><td>&nbsp;</td></tr>', True),
    ('<tbody><tr><td class="bbr-play-tie">&lt;a</td><td>by <a href="/players/x.html">b &amp; c</a> d<a>e</a></td></tr></tbody>', True),
    ('<tr><td rowspan="2">x</td><td rowspan="2">x</td><td rowspan="y">z</td></tr>\n<tr><td rowspan="2">x</td></tr><tr></tr>', True),
    ("<tr><td>x<b>y</b></td></tr>", False),
    ("<tr><td>x<td>y</tr>", False),
    ('<tr><td><a href="/players/x.html">b</td></tr>', False),
])
def test_a_table_of_text_and_links_is_read_cell_by_cell(monkeypatch, inside, regular):
    table = f'<table class="stats" id="pbp"><tr><td>1st Q</td></tr>{inside}</table>'
    assert (html_tables._read_regular_table(table, "pbp") is not None) == regular
    quick = html_tables.play_rows(table), html_tables.play_links(table)
    monkeypatch.setattr(html_tables, "_read_plain_table", lambda *_: None)
    assert quick == (html_tables.play_rows(table), html_tables.play_links(table))
