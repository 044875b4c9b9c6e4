"""Feature-table and modelling jobs: feature table, preparation, folds, model comparison,
parameter search, early-stopped ensemble, out-of-fold and final predictions.

Expensive results (the feature table, the ensemble run, the comparison scores) are saved in
the shared results folder under a fingerprint of the input files, settings and code, so the
jobs that report different views of one run (predictions, out-of-fold scores, stopping
points) train it once.
"""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.operators import boosting as bt
from threadlens.operators import features as ft
from threadlens.operators import threads as th
from threadlens.operators.dedup import reduce_per_key
from threadlens.operators.drift import distribution_gaps
from threadlens.operators.folds import contiguous_folds, positions, shuffled_folds
from threadlens.operators.importance import shuffled_errors
from threadlens.operators.network import NETWORK_FEATURES
from threadlens.operators.text_stats import TEXT_FEATURES, stop_word_list, text_statistics
from threadlens.operators.threads import THREAD_FEATURES, with_depth
from threadlens.plans.clusters import fitted_centres, valid_vectors
from threadlens.plans.common import reduced_comments, saved_result_path
from threadlens.plans.reference_sql import DEPTH_CTE, PARENTS_CTE, REDUCED_COMMENTS_CTE, with_ctes
from threadlens.session import cut_lineage, path_exists
from threadlens.sources.tables import COMMENT_COLUMNS, read_comments, read_stop_words

SEEDS = (0, 1)
FOLDS = 5
FOLD_SEED = 420


INPUTS = ("comments", "comment_embeddings", "stop_words")


def _store(spark: SparkSession, kind: str, data_dir: str, *params) -> str:
    return saved_result_path(spark, kind, data_dir, INPUTS, *params)


def _saved(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else None


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 53-column feature table of the export, written as Parquet (built once per input)."""
    path = out_dir or _store(spark, "features", data_dir)
    saved = _saved(spark, path)
    if saved is not None:
        return saved
    reduced = reduced_comments(spark, data_dir, materialise=True)
    stops = stop_word_list(read_stop_words(spark, data_dir))
    table = ft.build_feature_table(reduced, stops, valid_vectors(spark, data_dir), fitted_centres(spark, data_dir))
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the comments to predict differ from the labelled ones, feature by feature."""
    rows = ft.add_comment_features(reduced_comments(spark, data_dir, materialise=True),
                                   stop_word_list(read_stop_words(spark, data_dir)))
    columns = ["created_utc", *(c for c in ft.FEATURE_COLUMNS if c in rows.columns and c not in COMMENT_COLUMNS)]
    gaps = distribution_gaps(rows, columns, F.col("ups").isNotNull())
    return gaps.select("feature", F.col("missing1").alias("missing_train"), F.col("missing2").alias("missing_predict"),
                       F.col("mean1").alias("mean_train"), F.col("mean2").alias("mean_predict"), "gap")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per ``id``, with the score of the id's preferred raw version.

    Features are built per name, so ids whose versions share a name share its features.
    """
    features = build_feature_table(spark, data_dir)
    own = reduce_per_key(read_comments(spark, data_dir), "id").select("name", "id", "ups")
    return own.join(features.drop("id", "ups"), "name").select(*features.columns)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id``, ``ups``, ``features``: numeric columns unscaled with missing values zeroed, then one
    indicator per training category (labelled rows define the categories)."""
    rows = model_rows(spark, data_dir)
    numeric = ft.numeric_features(rows)
    labelled = rows.where(F.col("ups").isNotNull())
    prep = ft.fit_preparation(labelled, numeric)
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_n_{c}") for c in numeric]
    indicators = []
    for c in prep.categorical:
        filled = F.coalesce(F.col(c).cast("double"), F.lit(prep.fill[c]))
        indicators += [(filled == F.lit(float(v))).cast("double").alias(f"_o_{c}_{i}")
                       for i, v in enumerate(prep.levels[c])]
    wide = rows.select("id", "ups", *cols, *indicators)
    names = [c for c in wide.columns if c.startswith("_n_") or c.startswith("_o_")]
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).select("id", "ups", "features")


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and one-hot positions of the categorical thread and text flags, fitted on labelled rows."""
    df = reduced_comments(spark, data_dir)
    df = th.time_parts(th.flag_deleted(th.is_root(df)))
    df = text_statistics(df).withColumn("author_is_moderator",
                                        F.coalesce((F.col("author") == "AutoModerator").cast("int"), F.lit(0)))
    features = ["is_root", "weekday", "deleted", "contains_url", "contains_html", "author_is_moderator"]
    return ft.category_codes(df, features, F.col("ups").isNotNull())


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and count of the numeric thread features over labelled rows."""
    reduced = reduced_comments(spark, data_dir, materialise=True)
    df = th.impute_parent_features(th.is_root(th.parent_lookup(reduced)))
    df = th.parent_id_count(th.author_count(th.num_comments(th.time_parts(with_depth(df)))))
    features = ["time_since_parent", "parent_ups", "depth", "hour", "num_comments", "author_count", "parent_id_count"]
    labelled = df.where(F.col("ups").isNotNull())
    aggs = []
    for c in features:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"{c}:mean"), F.stddev_pop(x).alias(f"{c}:std")]
    row = labelled.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    data = [(c, row[f"{c}:mean"], row[f"{c}:std"], row["n"]) for c in features]
    schema = "feature string, mean double, std double, n bigint"
    return spark.createDataFrame(data, schema)


def kfold_assign(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Five contiguous folds over labelled ids in ascending order."""
    rows = reduce_per_key(read_comments(spark, data_dir), "id").where(F.col("ups").isNotNull()).select("id")
    return contiguous_folds(rows, ["id"], k)


def _labelled_with_contiguous_folds(spark, data_dir):
    labelled = model_rows(spark, data_dir).where(F.col("ups").isNotNull())
    return cut_lineage(contiguous_folds(labelled, ["id"], FOLDS))


def fit_models(labelled: DataFrame, models: list[bt.Model]) -> bt.Forest:
    """Boost ``models`` on labelled feature rows with ``fold``; only feature columns enter."""
    categorical = [c for c in ft.CATEGORICAL if c in labelled.columns]
    columns = [c for c in ft.numeric_features(labelled) if c != "fold"] + categorical
    return bt.boost(labelled.withColumn("label", F.col("ups")), columns, categorical, models)


def compare_models(spark: SparkSession, data_dir: str, presets: dict[str, bt.Settings] = bt.PRESETS) -> DataFrame:
    """MAE of the two boosted-tree presets on each of five contiguous folds."""
    path = _store(spark, "compare", data_dir, presets)
    saved = _saved(spark, path)
    if saved is not None:
        return saved
    names = [(name, fold) for name in presets for fold in range(FOLDS)]
    forest = fit_models(_labelled_with_contiguous_folds(spark, data_dir), [bt.Model(presets[n], k) for n, k in names])
    rows = [(name, "mae", fold, m.errors[-1]) for (name, fold), m in zip(names, forest.models) if m.errors]
    spark.createDataFrame(rows, "model string, metric string, fold int, score double") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the fold scores per model and metric."""
    scores = compare_models(spark, data_dir)
    return scores.groupBy("model", "metric").agg(
        F.count(F.lit(1)).alias("folds"), F.min("score").alias("min_score"),
        F.median("score").alias("median_score"), F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"))


def fit_ensemble(rows: DataFrame, settings: bt.Settings = bt.CHOSEN) -> tuple[bt.Forest, DataFrame]:
    """One model per seed and shuffled fold over the labelled ``rows``, and these with their ``fold``."""
    labelled = cut_lineage(shuffled_folds(rows.where(F.col("ups").isNotNull()), "id", FOLD_SEED, FOLDS))
    return fit_models(labelled, [bt.Model(settings, k, s) for s in SEEDS for k in range(FOLDS)]), labelled


def mean_prediction(forest: bt.Forest, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``predicted``, the mean over all models of the forest."""
    total = F.aggregate("predictions", F.lit(0.0), lambda total, x: total + x)
    return forest.predict(rows, keep).select(*keep, (total / len(forest.models)).alias("predicted"))


def ensemble_run(spark: SparkSession, data_dir: str, settings: bt.Settings = bt.CHOSEN) -> str:
    """Train the seed x fold ensemble once; returns the folder holding its outputs.

    Outputs: ``models`` (readable by ``load_forest``), ``early_stopping`` (seed, fold,
    best_round, rounds_run, best_mae), ``oof`` (id, seed, fold, oof), ``predictions``
    (id, predicted) and ``predictions_csv`` (with header id,predicted).
    """
    path = _store(spark, "ensemble", data_dir, settings, SEEDS, FOLDS, FOLD_SEED)
    if _saved(spark, f"{path}/predictions") is not None:
        return path
    rows = model_rows(spark, data_dir)
    forest, labelled = fit_ensemble(rows, settings)
    forest.save(spark, f"{path}/models")
    stops = [(m.seed, m.fold, m.best_round, len(m.errors), min(m.errors)) for m in forest.models if m.errors]
    spark.createDataFrame(stops, "seed int, fold int, best_round int, rounds_run int, best_mae double") \
        .write.mode("overwrite").parquet(f"{path}/early_stopping")
    held_out = forest.predict(labelled, ["id", "fold"]).withColumn("seed", F.explode(F.array(*map(F.lit, SEEDS))))
    place = F.array_position(F.array(*map(F.lit, SEEDS)), F.col("seed")).cast("int") - 1
    held_out.select("id", "seed", "fold", F.get("predictions", place * FOLDS + F.col("fold")).alias("oof")) \
        .write.mode("overwrite").parquet(f"{path}/oof")
    predictions = cut_lineage(mean_prediction(forest, rows.where(F.col("ups").isNull()), ["id"]))
    predictions.write.mode("overwrite").option("header", "true").csv(f"{path}/predictions_csv")
    predictions.write.mode("overwrite").parquet(f"{path}/predictions")
    return path


def early_stopping_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round, rounds trained and best validation MAE of each seed and fold model."""
    return spark.read.parquet(f"{ensemble_run(spark, data_dir)}/early_stopping")


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled id's held-out prediction per seed."""
    return spark.read.parquet(f"{ensemble_run(spark, data_dir)}/oof")


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted score of every unlabelled id: the mean of the ten fold models."""
    return spark.read.parquet(f"{ensemble_run(spark, data_dir)}/predictions")


FEATURE_GROUPS = {"thread": ["created_utc", *THREAD_FEATURES], "text": TEXT_FEATURES,
                  "network": NETWORK_FEATURES, "cluster": ["clusters"]}


def feature_importance(spark: SparkSession, data_dir: str, settings: bt.Settings = bt.CHOSEN) -> DataFrame:
    """How much the out-of-fold error of the ensemble grows when a feature or feature group is shuffled."""
    path = ensemble_run(spark, data_dir, settings)
    folds = spark.read.parquet(f"{path}/oof").where(F.col("seed") == SEEDS[0]).select("id", "fold")
    rows = model_rows(spark, data_dir).withColumn("label", F.col("ups")).join(folds, "id")
    parts = [("feature", c, [c]) for group in FEATURE_GROUPS.values() for c in group]
    parts += [("group", name, group) for name, group in FEATURE_GROUPS.items()]
    *shuffled, mae = shuffled_errors(bt.load_forest(spark, f"{path}/models"), rows, [group for _, _, group in parts])
    return spark.createDataFrame([(kind, name, mae, error, error - mae) for (kind, name, _), error in zip(parts, shuffled)],
                                 "kind string, name string, mae double, shuffled_mae double, increase double")


def hide_newest(comments: DataFrame, share: int = 5) -> DataFrame:
    """One row per id with ``true_ups``, where the newest ``1/share`` of the labelled rows lose ``ups``.

    Ties in time go to the greater id.  Nothing else of a hidden row changes.
    """
    rows = cut_lineage(reduce_per_key(comments, "id"))
    labelled = rows.where(F.col("ups").isNotNull()).select("id", "created_utc")
    total = labelled.count()
    placed = positions(labelled, ["created_utc", "id"])
    newest = placed.where(F.col("_pos") >= total - total // share).select("id", F.lit(True).alias("_hidden"))
    return cut_lineage(rows.withColumn("true_ups", F.col("ups")).join(newest, "id", "left")
                       .withColumn("ups", F.when(F.col("_hidden").isNull(), F.col("ups")))
                       .withColumn("hidden", F.coalesce("_hidden", F.lit(False))).drop("_hidden"))


def holdout_predictions(spark: SparkSession, data_dir: str, settings: bt.Settings = bt.CHOSEN) -> DataFrame:
    """The newest fifth of the scores, predicted by an ensemble that never saw them.

    ``id``, ``subreddit``, ``true_ups``, ``predicted`` and ``baseline``, the median of the
    scores that were left.  Scores are hidden before any feature is built.
    """
    path = _store(spark, "holdout", data_dir, settings, SEEDS, FOLDS, FOLD_SEED)
    saved = _saved(spark, path)
    if saved is not None:
        return saved
    comments = hide_newest(read_comments(spark, data_dir))
    table = cut_lineage(ft.build_feature_table(
        comments.select(*read_comments(spark, data_dir).columns), stop_word_list(read_stop_words(spark, data_dir)),
        valid_vectors(spark, data_dir), fitted_centres(spark, data_dir)))
    forest, _ = fit_ensemble(table, settings)
    baseline = comments.agg(F.median("ups")).first()[0]
    hidden = comments.where("hidden").select("id", "subreddit", "true_ups")
    predicted = mean_prediction(forest, table.join(hidden.select("id"), "id", "left_semi"), ["id"])
    hidden.join(predicted, "id").withColumn("baseline", F.lit(baseline).cast("double")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the score prediction on scores it has never seen, per forum, beside the median's."""
    return holdout_predictions(spark, data_dir).groupBy("subreddit").agg(
        F.count("*").alias("held_out"), F.avg(F.abs(F.col("predicted") - F.col("true_ups"))).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("true_ups"))).alias("baseline_mae"))


# Search space of the parameter search: (low, high, integral).
SEARCH_SPACE = {
    "n_trees": (100, 1000, True),
    "learning_rate": (0.001, 0.3, False),
    "max_depth": (3, 15, True),
    "num_leaves": (20, 100, True),
    "subsample": (0.7, 1.0, False),
    "feature_fraction": (0.7, 0.9, False),
    "min_split_gain": (0.0, 0.3, False),
    "min_child_weight": (0.01, 0.5, False),
}


def trial_settings(p: dict) -> bt.Settings:
    """A trial of the search as settings of the booster, which counts rows where others weigh them."""
    return bt.Settings(rounds=int(p["n_trees"]), rate=float(p["learning_rate"]), depth=int(p["max_depth"]),
                       leaves=int(p["num_leaves"]), row_share=float(p["subsample"]),
                       feature_share=float(p["feature_fraction"]), min_gain=float(p["min_split_gain"]),
                       min_rows=max(1, math.ceil(p["min_child_weight"])))


def _draw(rng: random.Random, space: dict = SEARCH_SPACE) -> dict:
    out = {}
    for name, (lo, hi, integral) in space.items():
        out[name] = rng.randint(lo, hi) if integral else rng.uniform(lo, hi)
    return out


def _unit(p: dict, space: dict = SEARCH_SPACE) -> np.ndarray:
    return np.array([(p[n] - lo) / ((hi - lo) or 1.0) for n, (lo, hi, _) in space.items()])


def propose(trials: list[tuple[dict, float]], rng: random.Random, candidates: int = 2000,
            space: dict = SEARCH_SPACE) -> dict:
    """Next settings by expected improvement under a Gaussian-process fit to the trials so far."""
    x = np.array([_unit(p, space) for p, _ in trials])
    y = np.array([s for _, s in trials])
    mu, sd = y.mean(), y.std() or 1.0
    z = (y - mu) / sd
    length = 0.3

    def kern(a, b):
        d = ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
        return np.exp(-0.5 * d / length ** 2)

    k = kern(x, x) + 1e-6 * np.eye(len(x))
    alpha = np.linalg.solve(k, z)
    pool = [_draw(rng, space) for _ in range(candidates)]
    c = np.array([_unit(p, space) for p in pool])
    ks = kern(c, x)
    mean = ks @ alpha
    var = np.clip(1.0 - np.einsum("ij,ji->i", ks, np.linalg.solve(k, ks.T)), 1e-12, None)
    std = np.sqrt(var)
    best = z.min()
    imp = best - mean
    u = imp / std
    cdf = 0.5 * (1 + np.vectorize(math.erf)(u / math.sqrt(2)))
    pdf = np.exp(-0.5 * u ** 2) / math.sqrt(2 * math.pi)
    ei = imp * cdf + std * pdf
    return pool[int(np.argmax(ei))]


def tune_params(spark: SparkSession, data_dir: str, trials: int = 20, random_trials: int = 5,
                folds: int = FOLDS, seed: int = 0, space: dict = SEARCH_SPACE) -> DataFrame:
    """Sequential model-based search of boosted-tree settings by mean fold MAE; refits the best.

    The first ``random_trials`` settings are seeded random draws from ``space``; each later
    one maximises expected improvement over the trials so far.  Every score is saved when it
    is known, so a search that broke off goes on where it stopped.  The best settings are
    refitted on all labelled rows by the same booster and saved as ``refit``.
    """
    path = _store(spark, "search", data_dir, folds, seed, random_trials, sorted(space.items()))
    labelled = None
    rng = random.Random(seed)
    done: list[tuple[dict, float]] = []
    for t in range(trials):
        p = _draw(rng, space) if t < random_trials else propose(done, rng, space=space)
        saved = _saved(spark, f"{path}/trial-{t}")
        if saved is None:
            labelled = labelled or cut_lineage(contiguous_folds(
                model_rows(spark, data_dir).where(F.col("ups").isNotNull()), ["id"], folds))
            forest = fit_models(labelled, [bt.Model(trial_settings(p), k, seed) for k in range(folds)])
            score = float(np.mean([m.errors[-1] for m in forest.models]))
            spark.createDataFrame([(score,)], "mean_mae double").write.mode("overwrite").parquet(f"{path}/trial-{t}")
        else:
            score = saved.first()["mean_mae"]
        done.append((p, score))
    best = min(range(len(done)), key=lambda i: (done[i][1], i))
    if labelled is not None:
        fit_models(labelled, [bt.Model(trial_settings(done[best][0]), -1, seed)]).save(spark, f"{path}/refit")
    rows = [(i + 1, int(p["n_trees"]), float(p["learning_rate"]), int(p["max_depth"]), int(p["num_leaves"]),
             float(p["subsample"]), float(p["feature_fraction"]), float(p["min_split_gain"]),
             float(p["min_child_weight"]), s, i == best) for i, (p, s) in enumerate(done)]
    schema = T.StructType([
        T.StructField("trial", T.IntegerType()), T.StructField("n_trees", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()), T.StructField("max_depth", T.IntegerType()),
        T.StructField("num_leaves", T.IntegerType()), T.StructField("subsample", T.DoubleType()),
        T.StructField("feature_fraction", T.DoubleType()), T.StructField("min_split_gain", T.DoubleType()),
        T.StructField("min_child_weight", T.DoubleType()), T.StructField("mean_mae", T.DoubleType()),
        T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB): contiguous folds over labelled ids in ascending order.
KFOLD_ASSIGN_SQL = """
WITH per_id AS (
  SELECT id, ups FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY ups DESC NULLS LAST, length(body) DESC NULLS LAST, body DESC NULLS LAST,
               id DESC NULLS LAST, link_id DESC NULLS LAST, parent_id DESC NULLS LAST,
               subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, author DESC NULLS LAST,
               created_utc DESC NULLS LAST, name DESC NULLS LAST) AS version
    FROM comments) v
  WHERE version = 1 AND ups IS NOT NULL
),
ranked AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM per_id)
SELECT id, CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
                     ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INT) AS fold
FROM ranked"""

_SCALED = ["time_since_parent", "parent_ups", "depth", "hour", "num_comments", "author_count", "parent_id_count"]

# Reference SQL (DuckDB): mean, population deviation and count of the scaled thread features.
SCALE_NUMERIC_FEATURES_SQL = with_ctes(REDUCED_COMMENTS_CTE, DEPTH_CTE, PARENTS_CTE, """
zeroed AS (
  SELECT name, ups, author, parent_id, created_utc,
         CASE WHEN parent_id = link_id THEN 0 ELSE time_since_parent END AS tsp,
         CASE WHEN parent_id = link_id AND ups IS NOT NULL THEN 0 ELSE parent_ups END AS pu
  FROM parents
),
mode_delay AS (SELECT tsp AS v FROM zeroed WHERE tsp IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
mode_ups AS (SELECT pu AS v FROM zeroed WHERE pu IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
feat AS (
  SELECT z.ups,
         coalesce(z.tsp, (SELECT v FROM mode_delay)) AS time_since_parent,
         coalesce(z.pu, (SELECT v FROM mode_ups)) AS parent_ups,
         d.depth,
         hour(to_timestamp(z.created_utc) AT TIME ZONE 'UTC') AS hour,
         CASE WHEN z.author IS NULL THEN NULL ELSE
           row_number() OVER (PARTITION BY z.author ORDER BY z.created_utc, z.name) END AS num_comments,
         CASE WHEN z.author IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY z.author) END AS author_count,
         count(*) OVER (PARTITION BY z.parent_id) AS parent_id_count
  FROM zeroed z JOIN depths d USING (name)
),
lab AS (SELECT * FROM feat WHERE ups IS NOT NULL)""", body="\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(coalesce({c}, 0)) AS mean, stddev_pop(coalesce({c}, 0)) AS std, "
    f"count(*) AS n FROM lab" for c in _SCALED))
