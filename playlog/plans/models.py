"""Learned models over game states, trained with Spark MLlib.

Features are built with native aggregations per copy; training uses MLlib's
distributed optimisers, so no sample of the data is pulled to the driver.
Games are split into training and held-out sets by a hash of the game id, so
both copies of a game fall on the same side.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.schemas import COPY_KEY
from playlog.session import stage

HOLDOUT_BUCKETS = 5
SHAPE_POINTS = [360 * i for i in range(1, 9)]
HALF_TIME = 1440


def holdout(df: DataFrame) -> F.Column:
    """True for games in the held-out fifth (by a hash of the game id)."""
    return F.pmod(F.xxhash64("game_id"), F.lit(HOLDOUT_BUCKETS)) == 0


def _win_features(plays: DataFrame) -> DataFrame:
    share = F.col("elapsed").cast("double") / 2880.0
    return (plays.withColumn("f_margin", F.col("margin").cast("double"))
            .withColumn("f_elapsed", share)
            .withColumn("f_margin_late", F.col("margin").cast("double") * share)
            .withColumn("f_home", F.col("is_home").cast("double")))


def win_probability_model(clean: DataFrame, finals: DataFrame) -> DataFrame:
    """The tracked team's chance of winning at every play, from margin, game time and venue.

    A logistic regression is trained on plays of decided games outside the
    held-out fifth and applied to every play.
    """
    decided = finals.where(F.col("result").isin("W", "L")).select(
        *COPY_KEY, (F.col("result") == "W").cast("double").alias("label"))
    plays = _win_features(clean.join(decided, COPY_KEY))
    assembler = VectorAssembler(inputCols=["f_margin", "f_elapsed", "f_margin_late", "f_home"],
                                outputCol="features")
    train = assembler.transform(plays.where(~holdout(plays)))
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(train)
    scored = model.transform(assembler.transform(_win_features(clean)))
    return scored.select(*COPY_KEY, "seq", "elapsed", "margin",
                         vector_to_array("probability")[1].alias("win_probability"),
                         holdout(scored).alias("held_out"))


def margin_shapes(clean: DataFrame) -> DataFrame:
    """Per copy, the margin after every six minutes of regulation (eight points)."""
    order = F.struct("elapsed", "seq")
    points = [F.max_by("margin", F.when(F.col("elapsed") <= at, order)).alias(f"m{i}")
              for i, at in enumerate(SHAPE_POINTS)]
    shapes = clean.groupBy(*COPY_KEY).agg(*points)
    return shapes.where(F.col(f"m{len(SHAPE_POINTS) - 1}").isNotNull()).fillna(0)


def game_shape_clusters(clean: DataFrame, families: int = 6, seed: int = 7) -> DataFrame:
    """Families of copies whose margin paths look alike (k-means on the eight-point shape).

    There are fewer families where the games have fewer distinct shapes.
    """
    shapes = margin_shapes(clean)
    cols = [f"m{i}" for i in range(len(SHAPE_POINTS))]
    shape = F.array(*[F.col(c).cast("int") for c in cols]).alias("shape")
    if shapes.isEmpty():
        return shapes.select(*COPY_KEY, F.lit(0).alias("family"), shape)
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(shapes)
    model = KMeans(k=families, seed=seed, maxIter=40, solver="row").fit(vectors)
    clustered = model.transform(vectors)
    return clustered.select(*COPY_KEY, F.col("prediction").cast("int").alias("family"), shape)


def halftime_states(clean: DataFrame) -> DataFrame:
    """Per copy, score and margin of the last play at or before half time."""
    order = F.when(F.col("elapsed") <= HALF_TIME, F.struct("elapsed", "seq"))
    return clean.groupBy(*COPY_KEY).agg(
        F.max_by("margin", order).alias("half_margin"),
        F.max_by("team_score", order).alias("half_team_score"),
        F.max_by("opponent_score", order).alias("half_opponent_score"),
        F.first("is_home").alias("is_home")).where(F.col("half_margin").isNotNull())


def final_margin_forecast(clean: DataFrame, finals: DataFrame) -> DataFrame:
    """Forecast of each copy's final margin from its half-time state.

    A linear model is fitted on finished games outside the held-out fifth; the
    output holds the forecast and the actual margin of every copy.  Fitting reads the states
    several times, so they are staged: one row per copy instead of all its plays.
    """
    states = stage(halftime_states(clean).join(finals.select(*COPY_KEY, F.col("margin").alias("final_margin")),
                                               COPY_KEY), "half-time-states")
    feats = (states.withColumn("x_margin", F.col("half_margin").cast("double"))
             .withColumn("x_total", (F.col("half_team_score") + F.col("half_opponent_score")).cast("double"))
             .withColumn("x_home", F.col("is_home").cast("double"))
             .withColumn("label", F.col("final_margin").cast("double")))
    vectors = VectorAssembler(inputCols=["x_margin", "x_total", "x_home"], outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(vectors)
    vectors = scaler.transform(vectors)
    model = LinearRegression(maxIter=50, regParam=0.01).fit(vectors.where(~holdout(vectors)))
    scored = model.transform(vectors)
    return scored.select(*COPY_KEY, "half_margin", F.col("prediction").alias("forecast_margin"),
                         "final_margin", holdout(scored).alias("held_out"))
