"""Team ratings from game results.

Massey ratings solve, per season, the least-squares system ``L r = b`` where
``L`` is the Laplacian of the games played (games per team on the diagonal,
minus games per pair off it) and ``b`` each team's summed margin.  The heavy
part, folding every game into ``L`` and ``b``, is a distributed aggregation;
what reaches one task per season is a matrix of at most franchises x
franchises entries, whose size does not grow with the number of games.  The
minimum-norm solution (pseudo-inverse) makes the ratings of every connected
group of teams sum to zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RATING_SCHEMA = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("games", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])


def normal_equations(pairs: DataFrame) -> DataFrame:
    """Entries (season, row_team, col_team, weight, rhs) of each season's system."""
    per_pair = pairs.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("margin_a").alias("m"))
    off = per_pair.select("season", F.col("team_a").alias("row_team"), F.col("team_b").alias("col_team"),
                          (-F.col("n")).alias("weight"), F.lit(0).cast("bigint").alias("rhs"))
    off_t = per_pair.select("season", F.col("team_b").alias("row_team"), F.col("team_a").alias("col_team"),
                            (-F.col("n")).alias("weight"), F.lit(0).cast("bigint").alias("rhs"))
    diag_a = per_pair.select("season", F.col("team_a").alias("row_team"), F.col("team_a").alias("col_team"),
                             F.col("n").alias("weight"), F.col("m").alias("rhs"))
    diag_b = per_pair.select("season", F.col("team_b").alias("row_team"), F.col("team_b").alias("col_team"),
                             F.col("n").alias("weight"), (-F.col("m")).alias("rhs"))
    entries = off.unionByName(off_t).unionByName(diag_a).unionByName(diag_b)
    return entries.groupBy("season", "row_team", "col_team").agg(
        F.sum("weight").alias("weight"), F.sum("rhs").alias("rhs"))


def _solve(entries: pd.DataFrame) -> pd.DataFrame:
    season = entries["season"].iloc[0]
    teams = sorted(set(entries["row_team"]) | set(entries["col_team"]))
    index = {t: i for i, t in enumerate(teams)}
    lap = np.zeros((len(teams), len(teams)))
    rhs = np.zeros(len(teams))
    for row in entries.itertuples(index=False):
        lap[index[row.row_team], index[row.col_team]] += row.weight
        if row.row_team == row.col_team:
            rhs[index[row.row_team]] += row.rhs
    ratings = np.linalg.pinv(lap) @ rhs
    games = np.diag(lap)
    return pd.DataFrame({"season": season, "team": teams,
                         "games": games.astype("int64"), "rating": ratings})


def massey_ratings(pairs: DataFrame) -> DataFrame:
    """Per-season least-squares ratings explaining every game's margin."""
    return normal_equations(pairs).groupBy("season").applyInPandas(_solve, _RATING_SCHEMA)
