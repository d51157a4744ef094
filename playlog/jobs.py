"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the input tables
(``raw_lines``, ``landing_files``, ``franchises``, ``game_pages``,
``schedule_pages``, one Parquet dataset each) and returns a DataFrame.  Jobs
that must also store results write them in a fresh folder under the shared
folder named by ``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.plans import approx as A
from playlog.plans import careers as CR
from playlog.plans import clean as C
from playlog.plans import deliveries as D
from playlog.plans import games as G
from playlog.plans import history as H
from playlog.plans import league as L
from playlog.plans import models as M
from playlog.plans import pipeline as PL
from playlog.plans import players as PP
from playlog.plans import ratings as RT
from playlog.plans import reports as R
from playlog.plans import similarity as SIM
from playlog.schemas import COPY_KEY, LINE_FIELDS
from playlog.session import job_folder, stage, store_folder
from playlog.sources import landing as landed
from playlog.sources import pages as P
from playlog.sources import store as ST
from playlog.sources import tables as TB
from playlog.sources.sinks import file_counts, run_writes, write_partitioned, write_table
from playlog.streaming import refresh as SR


# --- shared inputs -----------------------------------------------------------------------------

def current_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Each copy's newest delivery from stored raw lines and landed files (for cleaning)."""
    return ST.current_lines(TB.raw_lines(spark, folder), TB.landing_files(spark, folder))


def stored_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Each copy's newest delivery from stored raw lines alone."""
    return ST.merge_raw_store(TB.raw_lines(spark, folder), None)


def annotated_plays(spark: SparkSession, folder: str) -> DataFrame:
    return C.annotate_plays(current_raw(spark, folder), TB.franchises(spark, folder))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Typed plays of every copy that cleaning keeps."""
    return C.kept_plays(annotated_plays(spark, folder))


def all_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files, those of densely played seasons included."""
    return TB.landing_files(spark, folder).unionByName(TB.season_files(spark, folder))


def all_current_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Each copy's newest delivery, densely played seasons that landed as files of their own included."""
    return ST.current_lines(TB.raw_lines(spark, folder), all_landed(spark, folder))


def all_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Typed plays of every kept copy of ``all_current_raw``."""
    return C.kept_plays(C.annotate_plays(all_current_raw(spark, folder), TB.franchises(spark, folder)))


def season_team_names(spark: SparkSession, folder: str) -> DataFrame:
    return D.season_team_names(all_current_raw(spark, folder), TB.franchises(spark, folder))


def four_factors(spark: SparkSession, folder: str) -> DataFrame:
    return PP.four_factors(all_seasons(spark, folder))


def free_throw_rates(spark: SparkSession, folder: str) -> DataFrame:
    return PP.free_throw_rates(all_seasons(spark, folder))


def rest_day_results(spark: SparkSession, folder: str) -> DataFrame:
    return G.rest_day_results(G.final_scores(all_seasons(spark, folder)))


def audit_plays(spark: SparkSession, folder: str) -> DataFrame:
    return G.audit_plays(all_seasons(spark, folder))


def schedule_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return P.schedule_addresses(TB.franchises(spark, folder), TB.schedule_pages(spark, folder))


def finals(spark: SparkSession, folder: str) -> DataFrame:
    return G.final_scores(cleaned(spark, folder))


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ST.all_deliveries(TB.raw_lines(spark, folder), TB.landing_files(spark, folder))


def parsed_pages(spark: SparkSession, folder: str) -> P.ParsedPages:
    """The lasting store of parsed game pages that all jobs over one folder share."""
    return P.ParsedPages(spark, store_folder(spark, "parsed_pages", folder))


# --- ingestion and storage --------------------------------------------------------------------

def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of each landed path's newest complete file; incomplete files are set aside."""
    landing = TB.landing_files(spark, folder)
    root = job_folder(spark, "land_raw_files")
    write_table(landed.incomplete_files(landing), f"{root}/rejects/file")
    return landed.land_raw_files(landing)


def merge_raw_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert stored lines and landed files into a raw store; return the store's rows."""
    store = ST.RawStore(spark, f"{job_folder(spark, 'merge_raw_store')}/raw")
    store.upsert(ST.stored_deliveries(TB.raw_lines(spark, folder)))
    store.upsert(ST.landed_deliveries(TB.landing_files(spark, folder)))
    return store.read()


def ingest_game_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the play-by-play table of each copy's latest usable fetch into a raw store."""
    pages = TB.game_pages(spark, folder)
    root = job_folder(spark, "ingest_game_pages")
    extracted = parsed_pages(spark, folder).rows(pages)
    run_writes([lambda: write_table(P.page_rejects(pages, extracted), f"{root}/rejects/page"),
                lambda: ST.RawStore(spark, f"{root}/raw").upsert(P.ingested_lines(extracted))])
    return ST.RawStore(spark, f"{root}/raw").read().select(*COPY_KEY, "seq", *LINE_FIELDS)


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_rejects(TB.game_pages(spark, folder))


def player_directory(spark: SparkSession, folder: str) -> DataFrame:
    return P.player_directory(TB.game_pages(spark, folder))


def page_store_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the lines of fetched pages with the stored logs of the same games."""
    extracted = parsed_pages(spark, folder).rows(TB.game_pages(spark, folder))
    pages = stage(ST.merge_raw_store(P.ingested_lines(extracted), None), "page-lines")
    stored = stage(ST.merge_raw_store(TB.raw_lines(spark, folder), TB.landing_files(spark, folder)), "stored-lines")
    return D.page_store_agreement(pages, stored)


def raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of every line, by season and team, with the time it was valid."""
    path = f"{job_folder(spark, 'raw_history')}/history"
    deliveries = ST.stored_deliveries(TB.raw_lines(spark, folder)).unionByName(ST.landed_deliveries(all_landed(spark, folder)))
    versions = H.line_versions(deliveries)
    write_partitioned(versions, path, order=["seq", "valid_from"], files=file_counts(deliveries))
    return spark.read.schema(versions.schema).parquet(path).select(*H.HISTORY_COLUMNS)


def refetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    return P.refetch_queue(TB.game_pages(spark, folder))


def extract_schedule_links(spark: SparkSession, folder: str) -> DataFrame:
    return P.schedule_links(TB.schedule_pages(spark, folder))


def pending_games(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled copies with no stored raw line yet."""
    scheduled = P.scheduled_copies(P.schedule_links(TB.schedule_pages(spark, folder)))
    stored = TB.raw_lines(spark, folder).select(*COPY_KEY).distinct()
    return scheduled.join(stored, COPY_KEY, "left_anti").select(*COPY_KEY, "url")


def schedule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-season: scheduled, stored, pending and unscheduled copies."""
    scheduled = (P.schedule_links(TB.schedule_pages(spark, folder)).select(*COPY_KEY).distinct()
                 .withColumn("_scheduled", F.lit(True)))
    stored = current_raw(spark, folder).select(*COPY_KEY).distinct().withColumn("_stored", F.lit(True))
    both = scheduled.join(stored, COPY_KEY, "full")
    s, t = F.coalesce("_scheduled", F.lit(False)), F.coalesce("_stored", F.lit(False))
    return both.groupBy("season", "team").agg(
        F.count(F.when(s, 1)).alias("scheduled"), F.count(F.when(t, 1)).alias("stored"),
        F.count(F.when(s & ~t, 1)).alias("pending"), F.count(F.when(t & ~s, 1)).alias("unscheduled"))


def stored_game_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return D.stored_game_catalog(deliveries(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return D.late_deliveries(deliveries(spark, folder))


def redelivery_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return D.redelivery_diffs(deliveries(spark, folder))


def removed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return C.removed_duplicates(ST.merge_raw_store(TB.raw_lines(spark, folder), TB.landing_files(spark, folder)))


# --- cleaning -------------------------------------------------------------------------------------

def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.dedup_rows(stored_raw(spark, folder).select(*COPY_KEY, "seq", *LINE_FIELDS))


def fill_period(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_period(stored_raw(spark, folder))


def fill_score(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_score(stored_raw(spark, folder), TB.franchises(spark, folder))


def clean_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every copy, store plays and rejects by season and team, return the stored plays."""
    root = store_folder(spark, "clean_plays", folder)
    current = current_raw(spark, folder)
    PL.store_clean(current, TB.franchises(spark, folder), root, PL.pairs_to_replace(spark, current, root))
    return PL.read_clean(spark, root)


def clean_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return C.rejected_copies(annotated_plays(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Set-aside inputs counted per stage, season and reason."""
    pages = P.page_rejects(TB.game_pages(spark, folder)).select(
        F.lit("page").alias("stage"), "season", "reason")
    files = landed.incomplete_files(TB.landing_files(spark, folder)).select(
        F.lit("file").alias("stage"), "season", "reason")
    copies = C.rejected_copies(annotated_plays(spark, folder)).select(
        F.lit("clean").alias("stage"), "season", "reason")
    return (pages.unionByName(files).unionByName(copies)
            .groupBy("stage", "season", "reason").agg(F.count(F.lit(1)).alias("rejects")))


# --- the league's games -------------------------------------------------------------------------

def league_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store one log per game of the league, by season, from stored logs, landed files and fetched pages."""
    extracted = parsed_pages(spark, folder).rows(TB.game_pages(spark, folder))
    pages = stage(ST.newest_delivery(P.ingested_lines(extracted)), "page-lines")
    stored = stage(all_current_raw(spark, folder), "stored-lines")
    return L.store_league_log(spark, stored, pages, TB.franchises(spark, folder), job_folder(spark, "league_game_log"))


def possession_log(spark: SparkSession, folder: str) -> DataFrame:
    return L.possessions(league_game_log(spark, folder))


def career_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Career points per player; scorers who are no listed player are stored beside, with season and points."""
    directory = P.player_directory(TB.game_pages(spark, folder))
    scored = stage(CR.scorer_points(league_game_log(spark, folder)), "scorer-points")
    identified = stage(CR.identify_scorers(scored, directory), "identified-scorers")
    write_table(CR.unmatched_scorers(identified), f"{job_folder(spark, 'career_scoring')}/unmatched")
    return CR.career_scoring(identified)


# --- the six reports ----------------------------------------------------------------------------

def plays_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.plays_report(cleaned(spark, folder))


def score_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_timeline(cleaned(spark, folder), TB.franchises(spark, folder))


def quarter_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return R.quarter_checkpoints(cleaned(spark, folder))


def quarter_margins(spark: SparkSession, folder: str) -> DataFrame:
    return R.quarter_margins(cleaned(spark, folder))


def midquarter_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return R.midquarter_checkpoints(cleaned(spark, folder))


def margin_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.margin_series(cleaned(spark, folder))


def export_reports(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """Clean and store copies, then write their six reports as CSV per season and team.

    ``pairs`` limits the export to some (season, team) pairs; the files of all others stay.
    """
    root = store_folder(spark, "export_reports", folder)
    franchises = TB.franchises(spark, folder)
    current = current_raw(spark, folder)
    if pairs is not None:
        current = current.join(pairs.select("season", "team").distinct(), ["season", "team"], "left_semi")
    replaced = PL.pairs_to_replace(spark, current, root) if pairs is None else pairs
    PL.store_clean(current, franchises, root, replaced)
    return PL.export_reports(spark, PL.read_clean(spark, root), franchises, f"{root}/reports", replaced)


def resume_team_seasons(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """Take in scheduled games that are not stored yet, then rewrite the reports of their team-seasons.

    ``pairs`` limits the run to some (season, team) pairs; the reports of all others stay.
    """
    stored = ST.merge_raw_store(TB.raw_lines(spark, folder), TB.landing_files(spark, folder))
    return PL.resume_team_seasons(spark, P.schedule_links(TB.schedule_pages(spark, folder)), stored, TB.game_pages(spark, folder),
                                  TB.franchises(spark, folder), store_folder(spark, "resume_team_seasons", folder), pairs)


def season_reports(spark: SparkSession, folder: str) -> DataFrame:
    return PL.season_reports(spark, TB.game_pages(spark, folder), TB.raw_lines(spark, folder),
                             TB.landing_files(spark, folder), TB.franchises(spark, folder),
                             job_folder(spark, "season_reports"), parsed_pages(spark, folder))


# --- checkpoint pickers ---------------------------------------------------------------------------

def period_starts(spark: SparkSession, folder: str) -> DataFrame:
    return R.period_starts(cleaned(spark, folder)).select(*COPY_KEY, "period", "seq", "margin", "elapsed")


def period_ends(spark: SparkSession, folder: str) -> DataFrame:
    return R.period_ends(cleaned(spark, folder)).select(*COPY_KEY, "period", "seq", "margin", "elapsed")


def game_end(spark: SparkSession, folder: str) -> DataFrame:
    return R.game_end(cleaned(spark, folder)).select(*COPY_KEY, "period", "seq", "margin", "elapsed")


def midperiod_sample(spark: SparkSession, folder: str) -> DataFrame:
    return R.midperiod_sample(cleaned(spark, folder)).select(*COPY_KEY, "period", "seq", "clock", "margin")


def first_per_score(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_per_score(cleaned(spark, folder)).select(*COPY_KEY, "score", "seq", "elapsed", "margin")


def last_play(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_play(cleaned(spark, folder)).select(
        *COPY_KEY, "seq", "period", "score", "team_score", "opponent_score", "margin", "elapsed")


# --- game analytics -------------------------------------------------------------------------------

def final_scores(spark: SparkSession, folder: str) -> DataFrame:
    return finals(spark, folder)


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    return G.season_standings(finals(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return G.head_to_head(finals(spark, folder), TB.franchises(spark, folder))


def overtime_games(spark: SparkSession, folder: str) -> DataFrame:
    return G.overtime_games(finals(spark, folder))


def home_away_splits(spark: SparkSession, folder: str) -> DataFrame:
    return G.home_away_splits(finals(spark, folder))


def period_gains(spark: SparkSession, folder: str) -> DataFrame:
    return G.period_gains(cleaned(spark, folder))


def quarter_scoring_splits(spark: SparkSession, folder: str) -> DataFrame:
    return G.quarter_scoring_splits(cleaned(spark, folder))


def lead_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return G.lead_change_counts(cleaned(spark, folder))


def verify_flags(spark: SparkSession, folder: str) -> DataFrame:
    return G.verify_flags(cleaned(spark, folder))


def largest_leads(spark: SparkSession, folder: str) -> DataFrame:
    return G.largest_leads(cleaned(spark, folder))


def comeback_wins(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaned(spark, folder)
    return G.comeback_wins(G.largest_leads(clean), G.final_scores(clean))


def scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    return G.scoring_runs(cleaned(spark, folder))


def clutch_games(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaned(spark, folder)
    return G.clutch_games(clean, G.final_scores(clean))


def buzzer_scores(spark: SparkSession, folder: str) -> DataFrame:
    return G.buzzer_scores(cleaned(spark, folder))


def time_leading(spark: SparkSession, folder: str) -> DataFrame:
    return G.time_leading(cleaned(spark, folder))


def scoring_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return G.scoring_by_minute(cleaned(spark, folder))


def win_probability_table(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaned(spark, folder)
    return G.win_probability_table(clean, G.final_scores(clean))


def halftime_records(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaned(spark, folder)
    return G.halftime_records(R.quarter_margins(clean), G.final_scores(clean))


def quarter_margin_averages(spark: SparkSession, folder: str) -> DataFrame:
    return G.quarter_margin_averages(R.quarter_margins(cleaned(spark, folder)))


def side_consistency(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaned(spark, folder)
    return G.side_consistency(G.final_scores(clean), R.quarter_margins(clean))


def team_code_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return G.team_code_mismatches(cleaned(spark, folder))


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    return G.rolling_form(finals(spark, folder))


def win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return G.win_streaks(finals(spark, folder))


def nearest_games(spark: SparkSession, folder: str) -> DataFrame:
    return SIM.nearest_games(R.quarter_margins(cleaned(spark, folder)))


def massey_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return RT.massey_ratings(G.game_pairs(finals(spark, folder), TB.franchises(spark, folder)))


# --- play texts ---------------------------------------------------------------------------------------

def play_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return PP.play_type_counts(cleaned(spark, folder))


def player_points(spark: SparkSession, folder: str) -> DataFrame:
    return PP.player_points(cleaned(spark, folder))


def player_game_logs(spark: SparkSession, folder: str) -> DataFrame:
    return PP.player_game_logs(cleaned(spark, folder))


def clutch_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return PP.clutch_scorers(cleaned(spark, folder))


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return PP.top_scorers(PP.player_points(cleaned(spark, folder)))


def assist_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return PP.assist_pairs(cleaned(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_players(PP.made_shots(cleaned(spark, folder)))


def approx_margin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_margin_quantiles(finals(spark, folder))


def approx_frequent_players(spark: SparkSession, folder: str) -> DataFrame:
    return A.frequent_players(PP.named_plays(cleaned(spark, folder)))


# --- learned models --------------------------------------------------------------------------------

def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaned(spark, folder)
    return M.win_probability_model(clean, G.final_scores(clean))


def game_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return M.game_shape_clusters(cleaned(spark, folder))


def final_margin_forecast(spark: SparkSession, folder: str) -> DataFrame:
    clean = stage(cleaned(spark, folder).drop("away_text", "home_text", "event"), "clean-plays")
    return M.final_margin_forecast(clean, G.final_scores(clean))


# --- streams ----------------------------------------------------------------------------------------

def _table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` read as a file stream (the glob matches its file or its folder); a batch takes all that has arrived."""
    schema = TB.read_table(spark, folder, name).schema
    return SR.file_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", schema, files_per_batch=None)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed files into the raw store and keep the six reports current."""
    root = store_folder(spark, "incremental_refresh", folder)
    refresher = SR.StoreRefresher(spark, root, TB.franchises(spark, folder))
    refresher.follow(_table_stream(spark, folder, "landing_files"), TB.raw_lines(spark, folder), f"{root}/checkpoint")
    return R.margin_series(PL.read_clean(spark, root))


def stream_clean_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed files and keep the clean plays table current."""
    root = store_folder(spark, "stream_clean_plays", folder)
    refresher = SR.StoreRefresher(spark, root, TB.franchises(spark, folder), reports=False)
    refresher.follow(_table_stream(spark, folder, "landing_files"), TB.raw_lines(spark, folder), f"{root}/checkpoint")
    return PL.read_clean(spark, root).select(
        *COPY_KEY, "seq", "clock", "score", "event", "period", "team_score", "opponent_score",
        "margin", "elapsed")


def stream_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed files and keep season standings current."""
    root = store_folder(spark, "stream_standings", folder)
    refresher = SR.StoreRefresher(spark, root, TB.franchises(spark, folder), reports=False,
                                  standings=True)
    refresher.follow(_table_stream(spark, folder, "landing_files"), TB.raw_lines(spark, folder), f"{root}/checkpoint")
    return refresher.read_standings()


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fetched game pages into the raw store."""
    root = store_folder(spark, "stream_page_ingest", folder)
    refresher = SR.StoreRefresher(spark, root, TB.franchises(spark, folder), reports=False)
    SR.run_stream(_table_stream(spark, folder, "game_pages"), refresher.page_batch, f"{root}/checkpoint")
    return refresher.raw.read().select(*COPY_KEY, "seq", *LINE_FIELDS)
