"""Schedule bookkeeping checked against a plain Python pass over the same tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from playlog import jobs
from playlog.sources import html_tables

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _table(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pandas()


def _scheduled(path):
    out = set()
    for page in _table(path, "schedule_pages").itertuples(index=False):
        if page.status != 200 or page.html is None:
            continue
        for _, href, blank in html_tables.table_anchors(page.html):
            if href and href.startswith("/boxscores/") and href.endswith(".html") and not blank:
                out.add((page.season, page.team, href.rsplit("/", 1)[-1][: -len(".html")]))
    return out


def _stored(path):
    raw = _table(path, "raw_lines")
    copies = set(zip(raw.season, raw.team, raw.game_id))
    for f in _table(path, "landing_files").itertuples(index=False):
        if f.body.endswith("\n"):
            _, season, team, name = f.path.split("/")
            copies.add((season, team, name[: -len(".csv")]))
    return copies


@pytest.mark.parametrize("folder", FOLDERS)
def test_pending_games(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    raw = _table(path, "raw_lines")
    stored = set(zip(raw.season, raw.team, raw.game_id))
    got = {(r.season, r.team, r.game_id) for r in jobs.pending_games(spark, path).collect()}
    assert got == _scheduled(path) - stored


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_coverage(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    scheduled, stored = _scheduled(path), _stored(path)
    want = {}
    for key in scheduled | stored:
        row = want.setdefault(key[:2], Counter())
        row["scheduled"] += key in scheduled
        row["stored"] += key in stored
        row["pending"] += key in scheduled and key not in stored
        row["unscheduled"] += key in stored and key not in scheduled
    got = {(r.season, r.team): Counter({k: r[k] for k in ("scheduled", "stored", "pending", "unscheduled")})
           for r in jobs.schedule_coverage(spark, path).collect()}
    assert {k: +v for k, v in got.items()} == {k: +v for k, v in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_summary_adds_up_the_reject_tables(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    summary = Counter()
    for r in jobs.reject_summary(spark, path).collect():
        summary[r.stage] += r.rejects
    assert summary["page"] == jobs.page_rejects(spark, path).count()
    assert summary["clean"] == jobs.clean_rejects(spark, path).count()
    incomplete = sum(not body.endswith("\n") for body in _table(path, "landing_files").body)
    assert summary["file"] == incomplete


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_links_in_document_order(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    want = {}
    for page in _table(path, "schedule_pages").itertuples(index=False):
        if page.status != 200 or page.html is None:
            continue
        kept = [href for _, href, blank in html_tables.table_anchors(page.html)
                if href and href.startswith("/boxscores/") and href.endswith(".html") and not blank]
        if kept:
            want[page.page_id] = [href.rsplit("/", 1)[-1][: -len(".html")] for href in kept]
    got = {}
    for r in jobs.extract_schedule_links(spark, path).collect():
        got.setdefault(r.page_id, {})[r.link_no] = r.game_id
    assert {p: [links[n] for n in sorted(links)] for p, links in got.items()} == want
    assert all(sorted(links) == list(range(1, len(links) + 1)) for links in got.values())
