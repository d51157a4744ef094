"""Delivery bookkeeping: what arrived when, what changed, what was late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions import scalars as S
from playlog.operators.dimension import small_side
from playlog.plans.clean import drop_banners
from playlog.schemas import COPY_KEY, LINE_FIELDS


def stored_game_catalog(deliveries: DataFrame) -> DataFrame:
    """Per copy: deliveries received, the first and current arrival, lines in the current one.

    Two aggregations, per delivery and then per copy, both combined on the map
    side, so a copy delivered very many times never gathers its lines in one task.
    """
    per_delivery = (deliveries.select(*COPY_KEY, "landed_at", "seq").distinct()
                    .groupBy(*COPY_KEY, "landed_at").agg(F.count(F.lit(1)).alias("_lines")))
    return per_delivery.groupBy(*COPY_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("current_landed_at"),
        F.max_by("_lines", "landed_at").alias("lines"))


def late_deliveries(deliveries: DataFrame, max_days: int = 7) -> DataFrame:
    """Deliveries that arrived more than ``max_days`` whole days after the game date."""
    arrivals = deliveries.select(*COPY_KEY, "landed_at").distinct()
    days = F.datediff(F.to_date("landed_at"), S.game_date("game_id"))
    return (arrivals.withColumn("days_late", days.cast("int"))
            .where(F.col("days_late") > max_days))


def redelivery_diffs(deliveries: DataFrame) -> DataFrame:
    """Lines added, removed or changed between a copy's newest and previous delivery."""
    w = Window.partitionBy(*COPY_KEY).orderBy(F.col("landed_at").desc())
    ranked = deliveries.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= 2)
    ranked = ranked.withColumn("_deliveries", F.max("_rank").over(Window.partitionBy(*COPY_KEY)))
    ranked = ranked.where(F.col("_deliveries") == 2)
    line = F.struct(*[F.col(c) for c in LINE_FIELDS])
    per_seq = ranked.groupBy(*COPY_KEY, "seq").agg(
        F.max(F.when(F.col("_rank") == 1, line)).alias("new"),
        F.max(F.when(F.col("_rank") == 2, line)).alias("old"),
        F.max(F.when(F.col("_rank") == 1, F.col("landed_at"))).alias("_new_at"),
        F.max(F.when(F.col("_rank") == 2, F.col("landed_at"))).alias("_old_at"))
    times = ranked.groupBy(*COPY_KEY).agg(
        F.max(F.when(F.col("_rank") == 2, F.col("landed_at"))).alias("old_landed_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("landed_at"))).alias("new_landed_at"))
    same = F.lit(True)
    for c in LINE_FIELDS:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    kind = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
            .when(~same, "changed"))
    return (per_seq.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull())
            .join(times, COPY_KEY)
            .select(*COPY_KEY, "seq", "old_landed_at", "new_landed_at", "change_kind"))


def page_store_agreement(page_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """How many lines agree between every fetched and every stored copy of the same game.

    Lines meet by number and agree when all their fields do, nulls included.  Both inputs hold
    each line of a copy once; both are read twice, so pass stored tables.
    """
    game = ["season", "game_id"]

    def side(lines: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        named = lines.select(*game, F.col("team").alias(f"{name}_team"), "seq", F.struct(*LINE_FIELDS).alias(name))
        return named, named.groupBy(*game, f"{name}_team").agg(F.count("*").alias(f"{name}_lines"))

    (pages, page_copies), (stored, stored_copies) = side(page_lines, "page"), side(stored_lines, "stored")
    same = F.col("page").eqNullSafe(F.col("stored"))
    pair = [*game, "page_team", "stored_team"]
    met = pages.join(stored, [*game, "seq"]).groupBy(*pair).agg(F.count_if(same).alias("equal"), F.count_if(~same).alias("changed"))
    return page_copies.join(stored_copies, game).join(met, pair, "left").na.fill(0, ["equal", "changed"]).select(
        *pair, F.col("equal").alias("equal_lines"), F.col("changed").alias("changed_lines"),
        (F.col("page_lines") - F.col("equal") - F.col("changed")).alias("page_only"),
        (F.col("stored_lines") - F.col("equal") - F.col("changed")).alias("stored_only"))


def season_team_names(lines: DataFrame, franchises: DataFrame) -> DataFrame:
    """The names each franchise played under per season, former ones included, and in how many games.

    A copy's header names both sides.  The team's own name is its location if that is one of them;
    else it is the name that no franchise bears now, provided the other side's is a known location.
    Copies of unknown teams and copies that name their team in neither way are left out.
    """
    header = F.min_by(F.struct(F.col("b").alias("away"), F.col("f").alias("home")), "seq")
    copies = drop_banners(lines).groupBy(*COPY_KEY).agg(header.alias("header")).select(*COPY_KEY, "header.*")
    teams = small_side(franchises.select(F.col("code").alias("team"), "location"))
    known = franchises.select("location").distinct()
    away, home = (small_side(known.select(F.col("location").alias(side), F.lit(True).alias(f"{side}_known"))) for side in ("away", "home"))
    named = copies.join(teams, "team").join(away, "away", "left").join(home, "home", "left")
    name = (F.when((F.col("away") == F.col("location")) | (F.col("home") == F.col("location")), F.col("location"))
            .when(F.col("away_known") & F.col("home_known").isNull(), F.col("home"))
            .when(F.col("home_known") & F.col("away_known").isNull(), F.col("away")))
    return named.select("season", "team", "location", name.alias("name")).where(~S.is_blank("name")).groupBy("season", "team", "name").agg(
        F.count("*").alias("games"), F.any_value(F.col("name") != F.col("location")).alias("is_former"))
