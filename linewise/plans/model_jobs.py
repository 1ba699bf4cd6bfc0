"""Learned models over the odds history and statistics, trained with Spark ML.

Training data is built with DataFrame operations and fitted by Spark's distributed
optimisers; only model coefficients (one per team or feature) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import columns as C
from linewise.operators import boards
from linewise.operators.latest import GAME_KEY
from linewise.operators.movement import FIELDS, changed
from linewise.operators.players import newest_per_player_season
from linewise.operators.sequences import previous_rows
from linewise.session import checkpoint_dir, fresh_dir
from linewise.sources import tables

# ---- team strength ---------------------------------------------------------------------

# Weight of the squared-ratings penalty added to the summed cross-entropy.
RATING_PENALTY = 0.01


def market_home_probabilities(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Known games whose latest line prices both sides, with the no-vig home probability."""
    board = boards.odds_board(games, odds)
    ph = C.implied_probability("moneyline_home")
    pa = C.implied_probability("moneyline_away")
    return board.select(
        "sport",
        "game_id",
        C.trim_ws("home_team").alias("home"),
        C.trim_ws("away_team").alias("away"),
        (ph / (ph + pa)).alias("p"),
    ).filter(F.col("p").isNotNull() & F.col("home").isNotNull() & F.col("away").isNotNull())


def fit_strength_ratings(market: DataFrame, penalty: float = RATING_PENALTY) -> DataFrame:
    """Ratings r and home edge h per sport minimising
    ``sum CE(p, sigmoid(h + r_home - r_away)) + penalty * sum r^2``.

    The loss only depends on each ``(home, away)`` pair's game count n and summed
    probability s, so games are first aggregated per pair: the training set is bounded by
    the number of team pairs, not games. Each pair becomes two weighted rows (label 1 with
    weight s, label 0 with weight n - s); Spark's logistic regression averages its loss over
    the total weight (the number of games N), so ``regParam = 2 * penalty / N`` gives the
    same minimiser.
    """
    spark = market.sparkSession
    out = None
    sports = [r["sport"] for r in market.select("sport").distinct().collect()]
    for sport in sorted(sports):
        games = market.filter(F.col("sport") == sport)
        teams = games.select(F.col("home").alias("team")).union(games.select(F.col("away").alias("team")))
        # One coefficient per team: the list is as long as the league, not the data.
        labels = sorted(r["team"] for r in teams.distinct().collect())
        n_teams = len(labels)
        idx = {t: i for i, t in enumerate(labels)}
        lookup = spark.createDataFrame(list(idx.items()), "team string, idx int")
        g = (
            games.join(lookup.withColumnRenamed("team", "home").withColumnRenamed("idx", "hi"), "home")
            .join(lookup.withColumnRenamed("team", "away").withColumnRenamed("idx", "ai"), "away")
        )
        coords = F.transform(
            F.sequence(F.lit(0), F.lit(n_teams - 1)),
            lambda i: F.when(i == F.col("hi"), 1.0).when(i == F.col("ai"), -1.0).otherwise(0.0),
        )
        pairs = g.groupBy("hi", "ai").agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum("p").alias("s")
        )
        # At most (teams x teams) rows remain, so a couple of partitions keep each
        # optimiser pass to a couple of tasks.
        feats = pairs.coalesce(2).select(array_to_vector(coords).alias("features"), "n", "s")
        rows = feats.select("features", F.lit(1.0).alias("label"), F.col("s").alias("w")).union(
            feats.select("features", F.lit(0.0).alias("label"), (F.col("n") - F.col("s")).alias("w"))
        ).persist()
        n_games = rows.agg(F.sum("w")).first()[0] or 0.0
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="w",
            regParam=2.0 * penalty / max(n_games, 1.0),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-12,
        )
        model = lr.fit(rows)
        rows.unpersist()
        coef = model.coefficients.toArray().tolist()
        ratings = spark.createDataFrame(
            [(sport, t, float(coef[i]), float(model.intercept)) for t, i in idx.items()],
            "sport string, team string, rating double, home_edge double",
        )
        out = ratings if out is None else out.unionByName(ratings)
    if out is None:
        return spark.createDataFrame([], "sport string, team string, rating double, home_edge double")
    return out


def team_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One strength rating per team so that paired ratings explain no-vig home probabilities."""
    # Fitting and counting both read these rows; a checkpoint outlives this call without holding memory.
    checkpoint_dir(spark)
    market = market_home_probabilities(tables.games(spark, root), tables.odds(spark, root)).checkpoint()
    ratings = fit_strength_ratings(market)
    appearances = (
        market.select("sport", F.col("home").alias("team"))
        .unionByName(market.select("sport", F.col("away").alias("team")))
        .groupBy("sport", "team")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    return ratings.join(appearances, ["sport", "team"]).select(
        "sport", "team", "rating", "games", "home_edge"
    )


# ---- movement predictor ----------------------------------------------------------------

MOVEMENT_FEATURES = [
    "moved_now",
    "changes_now",
    "log_hours_since",
    "hour_of_day",
    "is_mlb",
    "p_home",
    "has_total",
    "provider_changed",
]
# Share of game keys (by hash) held out for evaluation.
HOLDOUT_BUCKETS = 2


def movement_training_rows(odds: DataFrame) -> DataFrame:
    """Per snapshot: features from it and the one before, and whether the next one moved
    (``label``, null for the latest snapshot of a game)."""
    carry = ["id", "updated_at", "provider"] + [c for _, c, _ in FIELDS]
    pairs = previous_rows(odds.select(*GAME_KEY, *carry), GAME_KEY, ["updated_at", "id"], carry)
    changes = sum(changed(F.col(c), F.col(f"prev_{c}")).cast("int") for _, c, _ in FIELDS)
    hours = (F.unix_seconds("updated_at") - F.unix_seconds("prev_updated_at")) / 3600.0
    rows = pairs.select(
        *GAME_KEY,
        "id",
        "prev_id",
        (changes > 0).cast("double").alias("moved_now"),
        changes.cast("double").alias("changes_now"),
        F.coalesce(F.log1p(F.greatest(hours, F.lit(0.0))), F.lit(0.0)).alias("log_hours_since"),
        F.hour("updated_at").cast("double").alias("hour_of_day"),
        (F.col("sport") == "MLB").cast("double").alias("is_mlb"),
        F.coalesce(C.implied_probability("moneyline_home"), F.lit(0.5)).alias("p_home"),
        F.col("over_under").isNotNull().cast("double").alias("has_total"),
        F.coalesce(F.col("provider") != F.col("prev_provider"), F.lit(False))
        .cast("double")
        .alias("provider_changed"),
    )
    # Every row tells the snapshot before it whether it moved, so the history is read once.
    own = F.struct("id", F.struct(*MOVEMENT_FEATURES).alias("own"), F.lit(None).cast("double").alias("label"))
    told = F.struct(
        F.col("prev_id").alias("id"), F.lit(None).alias("own"), F.col("moved_now").alias("label")
    )
    said = rows.select(*GAME_KEY, F.explode(F.array(own, told)).alias("said")).select(*GAME_KEY, "said.*")
    labelled = (
        said.filter(F.col("id").isNotNull())
        .groupBy(*GAME_KEY, "id")
        .agg(F.max("own").alias("own"), F.max("label").alias("label"))
        .select(*GAME_KEY, "id", "own.*", "label")
    )
    holdout = F.pmod(F.xxhash64(*GAME_KEY), F.lit(10)) < HOLDOUT_BUCKETS
    return labelled.withColumn("split", F.when(holdout, F.lit("test")).otherwise(F.lit("train")))


def movement_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a game's line moves at its next snapshot, learned from its history.

    Trained on 80% of game keys; ``split`` tells their snapshots from held-out ones. Every
    snapshot is scored. ``moved_next`` is null for the latest of a game, whose next is to come.
    """
    folder = fresh_dir(spark, "movement-rows")
    movement_training_rows(tables.odds(spark, root)).write.parquet(folder)
    data = spark.read.parquet(folder)
    known = data.filter((F.col("split") == "train") & F.col("label").isNotNull())
    assembler = VectorAssembler(inputCols=MOVEMENT_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    model = Pipeline(stages=[assembler, lr]).fit(known)
    return model.transform(data).select(
        *GAME_KEY,
        "id",
        "split",
        F.col("label").cast("int").alias("moved_next"),
        vector_to_array("probability")[1].alias("p_move"),
        F.col("prediction").cast("int").alias("predicted"),
    )


# ---- total line model ------------------------------------------------------------------

# Totals whose residual exceeds this many residual standard deviations stand out.
STANDOUT_Z = 2.0


def total_line_model(spark: SparkSession, root: str) -> DataFrame:
    """Expected total per game from its teams and month; flags totals far from expectation."""
    checkpoint_dir(spark)
    board = boards.odds_board(tables.games(spark, root), tables.live_odds(spark, root))
    data = board.filter(F.col("over_under").isNotNull()).select(
        "sport",
        "game_id",
        "home_team",
        "away_team",
        "over_under",
        F.concat_ws("|", "sport", C.trim_ws("home_team")).alias("home_key"),
        F.concat_ws("|", "sport", C.trim_ws("away_team")).alias("away_key"),
        F.concat_ws(
            "|", "sport", F.month(F.coalesce(F.col("game_date"), F.to_date("updated_at"))).cast("string")
        ).alias("month_key"),
    ).checkpoint()
    keys = ["home_key", "away_key", "month_key"]
    stages = [
        StringIndexer(inputCol=k, outputCol=f"{k}_i", handleInvalid="keep", stringOrderType="alphabetAsc")
        for k in keys
    ]
    stages.append(OneHotEncoder(inputCols=[f"{k}_i" for k in keys], outputCols=[f"{k}_v" for k in keys]))
    stages.append(VectorAssembler(inputCols=[f"{k}_v" for k in keys], outputCol="features"))
    stages.append(
        LinearRegression(featuresCol="features", labelCol="over_under", regParam=0.1, elasticNetParam=0.0)
    )
    fitted = Pipeline(stages=stages).fit(data)
    scored = fitted.transform(data).withColumn("residual", F.col("over_under") - F.col("prediction"))
    spread = scored.groupBy("sport").agg(F.stddev_pop("residual").alias("_sd"))
    out = scored.join(spread, "sport")
    z = F.when(F.col("_sd") > 0, F.col("residual") / F.col("_sd")).otherwise(F.lit(0.0))
    return out.select(
        "sport",
        "game_id",
        "home_team",
        "away_team",
        "over_under",
        F.col("prediction").alias("expected_total"),
        "residual",
        z.alias("z"),
        (F.abs(z) > STANDOUT_Z).alias("stands_out"),
    )


# ---- player clusters -------------------------------------------------------------------

CLUSTER_FEATURES = [
    "strikeout_rate",
    "walk_rate",
    "batting_avg",
    "obp",
    "slg",
    "iso",
    "barrel_pct",
    "hard_hit_pct",
    "whiff_pct",
    "swing_pct",
]
CLUSTERS = 5


def player_clusters(spark: SparkSession, root: str, k: int = CLUSTERS, seed: int = 11) -> DataFrame:
    """Batting profile types: k-means over standardised rate statistics of player seasons.

    Missing rates are filled with the column median so every season gets a type.
    """
    rows = newest_per_player_season(tables.player_stats(spark, root)).select(
        "player_name", "year", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES]
    )
    filled = [f"{c}_f" for c in CLUSTER_FEATURES]
    stages = [
        Imputer(inputCols=CLUSTER_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(rows)
    centers = model.stages[-1].clusterCenters()
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, centre array<double>"
    )
    scored = model.transform(rows).withColumn("cluster", F.col("cluster").cast("int"))
    joined = scored.join(F.broadcast(centre_rows), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return joined.select("player_name", "year", "cluster", distance.alias("distance"))
