"""Price models: holdout, shuffled k-fold, contiguous-fold ensemble, batch scoring.

All models learn ``ln(1 + target)`` and predictions move back with
``exp(x) - 1``.  Category statistics for a model are always fitted on that
model's training rows only; per-fold statistics come from one expanded
aggregate (``operators.encoding.fit_fold_statistics``).  Scoring several fold
models chains each fold's statistics join and model transform over the same
rows, so averaging models never needs a join back or a shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import numeric
from ..operators import columns as cols
from ..operators import encoding, metrics, models, splits
from ..operators.models import TreeParams
from ..sources.files import load_gbt_model, load_state, read_csv, save_model, save_state, write_csv
from ..sources.tables import LISTING_FEATURE_KEYS, read_table
from .common import materialize, report, run_dir
from .listings import (
    STAT_OUTPUTS,
    apply_listing_statistics,
    derived_features,
    fitted_listing_statistics,
)

SPLIT_SEED = 2023
VALIDATION_SEED = 2024

# Quick settings, about as good as more trees on listings; price_model_tuning finds those for
# other data, and every job takes them.  The full-size presets live in operators.models.
QUICK_SQUARED = TreeParams(loss="squared", trees=12, rate=0.25, depth=5)
QUICK_ABSOLUTE = TreeParams(loss="absolute", trees=12, rate=0.25, depth=5)
# The ensemble fits 18 models, so each is smaller.
ENSEMBLE_SQUARED = TreeParams(loss="squared", trees=5, rate=0.4, depth=4)
ENSEMBLE_ABSOLUTE = TreeParams(loss="absolute", trees=5, rate=0.4, depth=4)
ENSEMBLE_SAMPLED = TreeParams(loss="squared", trees=5, rate=0.4, depth=3, row_sample=0.8, column_sample=0.9)

RAW_FEATURES = [
    "neighbourhood_group",
    "room_type",
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability",
    "region_1_id",
    "region_2_id",
]
DERIVED_FEATURES = [
    "last_review_isnull",
    "last_review_year",
    "days",
    "months",
    "reviews_per_month_count",
    "availability_month",
    "availability_week",
]
STAT_FEATURES = [f"{k}_{s}" for k in LISTING_FEATURE_KEYS for s in ("target_mean", "count")]
MODEL_FEATURES = RAW_FEATURES + DERIVED_FEATURES + STAT_FEATURES

# Few enough codes for trees to split on sets of them.
CATEGORICAL = ["neighbourhood_group", "room_type", "region_1_id", "region_2_id"]

# Missing model inputs get a value outside every real range so trees can isolate them.
MISSING_INPUT = -1.0


def model_input(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Assemble ``features`` into a ``features`` vector.

    NULL becomes -1, and 0 in counts.  Category codes move up by one, so that 0 is the
    category of missing values.
    """

    def value(name: str) -> Column:
        number = F.col(name).cast("double")
        if name in CATEGORICAL:
            return F.coalesce(number + 1, F.lit(0.0))
        return F.coalesce(number, F.lit(0.0 if name.endswith("_count") else MISSING_INPUT))

    # The caller's own columns stay as they are: later models read them again.
    inputs = df.withColumns({f"__in_{c}": value(c) for c in features})
    marked = [f"__in_{c}" for c in features if c in CATEGORICAL]
    assembled = cols.assemble_features(inputs, [f"__in_{c}" for c in features], categorical=marked)
    return assembled.drop(*[f"__in_{c}" for c in features])


def without_own_price(train: DataFrame) -> DataFrame:
    """Category statistics of training rows as if each row were not among the rows they come from.

    Otherwise the mean of a rare category gives away a row's own price: the model would learn
    to trust it, and err on new listings.  A row alone in its category gets what an unknown
    category has.
    """
    changed = {}
    for key in LISTING_FEATURE_KEYS:
        n, mean = F.col(f"{key}_count"), F.col(f"{key}_target_mean")
        changed[f"{key}_target_mean"] = F.when(n > 1, (mean * n - F.col("label")) / (n - 1))
        changed[f"{key}_count"] = F.when(n > 1, n - 1)
    return train.withColumns(changed)


def _predict(model: GBTRegressionModel, df: DataFrame, out: str) -> DataFrame:
    """Log-space prediction of ``model`` on ``df`` into column ``out``; drops the feature vector."""
    scored = model.transform(model_input(df))
    return scored.withColumnRenamed("prediction", out).drop("features")


# --- settings by validation error -------------------------------------------------

CANDIDATES = [TreeParams(trees=64, rate=rate, depth=depth) for depth in (3, 8) for rate in (0.1, 0.3)]


def _validated(rows: DataFrame, candidates: Sequence[TreeParams], path: str) -> tuple[list[models.Fitted], DataFrame]:
    """Fit candidates on 80% of the ids of ``rows`` and stop them by the others; also returns the statistics used."""
    parts = splits.holdout_split(rows, "id", 0.8, VALIDATION_SEED, out="__part")
    state = fitted_listing_statistics(parts.where(F.col("__part") == "train"), path)
    held_out = F.col("__part") == "valid"
    known = apply_listing_statistics(parts, state)
    known = without_own_price(known.where(~held_out)).unionByName(known.where(held_out))
    ready = model_input(known).withColumn("__valid", held_out)
    return models.fit_until_best(ready, candidates, "__valid"), state


def price_model_tuning(listings: DataFrame, out: str, candidates: Sequence[TreeParams] = CANDIDATES) -> DataFrame:
    """Choose the settings of the price model by its error on validation listings.

    A fifth of the ids is kept for the test.  Every candidate trains on most of the other
    ids until more trees no longer help on the rest of them.  The one with the lowest error
    there is chosen and tested.  Errors are mean absolute errors in log space.

    Returns ``depth, learning_rate, trees, valid_mae, chosen, test_mae`` per candidate, and
    saves the chosen model, its settings and its category statistics below ``out``.
    """
    # Written once: the second split, the statistics and the trainings read this copy.
    split = materialize(derived_features(splits.holdout_split(listings, "id", 0.8, SPLIT_SEED)), f"{out}/listings")
    fitted, state = _validated(split.where(F.col("split") == "train"), candidates, f"{out}/category_statistics")
    chosen = min(range(len(fitted)), key=lambda i: (fitted[i].valid_mae, i))
    save_model(fitted[chosen].model, f"{out}/model")
    test = split.where(F.col("split") == "valid")
    scored = _predict(fitted[chosen].model, apply_listing_statistics(test, state), "__p")
    test_mae = scored.agg(F.avg(F.abs(F.col("__p") - F.col("label")))).first()[0]
    rows = [
        (f.params.depth, f.params.rate, f.trees, f.valid_mae, i == chosen, test_mae if i == chosen else None)
        for i, f in enumerate(fitted)
    ]
    schema = "depth int, learning_rate double, trees int, valid_mae double, chosen boolean, test_mae double"
    return materialize(listings.sparkSession.createDataFrame(rows, schema).coalesce(1), f"{out}/settings")


def price_model_tuning_job(spark: SparkSession, folder: str, candidates: Sequence[TreeParams] = CANDIDATES) -> DataFrame:
    """Error of each candidate setting of the price model, and the test error of the best one."""
    return price_model_tuning(read_table(spark, folder, "listings"), run_dir(spark, "price_model_tuning"), candidates)


# --- holdout -------------------------------------------------------------------


def price_holdout(
    listings: DataFrame, scoring: DataFrame, out: str, params: TreeParams = QUICK_SQUARED
) -> DataFrame:
    """Split 80/20 by id, fit statistics and a model on the training part,
    validate on the holdout and price the scoring rows.

    Writes ``validation`` (host_id, predict_result, target), ``predictions``
    (id, target), ``metrics``, the model and the statistics below ``out``.
    Returns ``id, set, prediction, target`` ('valid' and 'score' rows).
    """
    split = splits.holdout_split(listings, "id", 0.8, SPLIT_SEED)
    train = derived_features(split.where(F.col("split") == "train"))
    valid = derived_features(split.where(F.col("split") == "valid"))
    score = derived_features(scoring.withColumn("target", F.lit(None).cast("double")))
    state = fitted_listing_statistics(train, f"{out}/category_statistics")

    model = models.fit_gbt(model_input(without_own_price(apply_listing_statistics(train, state))), params)
    save_model(model, f"{out}/model")

    v = _predict(model, apply_listing_statistics(valid, state), "__p").select(
        "id", "host_id", F.lit("valid").alias("set"), numeric.restore_target("__p").alias("prediction"), "target"
    )
    s = _predict(model, apply_listing_statistics(score, state), "__p").select(
        "id", "host_id", F.lit("score").alias("set"), numeric.restore_target("__p").alias("prediction"), "target"
    )
    result = materialize(v.unionByName(s), f"{out}/result")
    valid_rows = result.where(F.col("set") == "valid")
    write_csv(
        valid_rows.select("host_id", F.col("prediction").alias("predict_result"), "target"), f"{out}/validation"
    )
    write_csv(result.where(F.col("set") == "score").select("id", F.col("prediction").alias("target")), f"{out}/predictions")
    report(metrics.regression_errors(valid_rows, "prediction", "target"), f"{out}/metrics", "price_holdout")
    return result.select("id", "set", "prediction", "target")


def price_holdout_job(spark: SparkSession, folder: str, params: TreeParams = QUICK_SQUARED) -> DataFrame:
    """80/20 holdout price model over the listings, pricing the scoring listings."""
    return price_holdout(
        read_table(spark, folder, "listings"), read_table(spark, folder, "scoring_listings"), run_dir(spark, "price_holdout"), params
    )


# --- fold models -----------------------------------------------------------------


def _fold_state(train: DataFrame, fold: str, k: int, path: str, extra_measure: bool) -> DataFrame:
    """Per-fold statistics (listing keys, and optionally host-count sums per room type), saved."""
    state = encoding.fit_fold_statistics(train, LISTING_FEATURE_KEYS, "label", fold, k)
    if extra_measure:
        extra = encoding.fit_fold_statistics(train, ["room_type"], "calculated_host_listings_count", fold, k).withColumn(
            "column_name", F.lit("room_type_host_listings")
        )
        state = state.unionByName(extra)
    save_state(state, path)
    return load_state(train.sparkSession, path)


def _fold_outputs(extra_measure: bool) -> dict[str, dict[str, str]]:
    out = dict(STAT_OUTPUTS)
    if extra_measure:
        out["room_type_host_listings"] = {
            "measure_sum": "room_type_calculated_host_listings_count",
            "measure_mean": "room_type_calculated_host_listings_mean",
        }
    return out


def _with_fold_stats(df: DataFrame, state: DataFrame, f: int, extra_measure: bool) -> DataFrame:
    """Attach the statistics of fold model ``f`` to every row of ``df``."""
    tagged = df.withColumn("__model", F.lit(f))
    out = encoding.apply_fold_statistics(
        tagged, state, _fold_outputs(extra_measure), "__model", key_of={"room_type_host_listings": "room_type"}
    )
    return out.drop("__model")


def _features(extra_measure: bool) -> list[str]:
    extra = ["room_type_calculated_host_listings_count", "room_type_calculated_host_listings_mean"] if extra_measure else []
    return MODEL_FEATURES + extra


def _fit_fold_models(
    train: DataFrame, state: DataFrame, fold: str, folds: Sequence[int], params: Mapping[str, TreeParams], extra_measure: bool
) -> dict[int, dict[str, GBTRegressionModel]]:
    feats = _features(extra_measure)

    def build(df: DataFrame, f: int) -> DataFrame:
        return model_input(without_own_price(_with_fold_stats(df.where(F.col(fold) != f), state, f, extra_measure)), feats)

    return models.fit_per_fold(train, folds, build, params)


def _score_chain(
    df: DataFrame, state: DataFrame, fold_models: dict[int, dict[str, GBTRegressionModel]], extra_measure: bool
) -> tuple[DataFrame, list[str]]:
    """Add one log prediction column per (fold, model) to every row of ``df``."""
    feats = _features(extra_measure)
    out, names = df, []
    base_cols = df.columns
    for f, by_name in fold_models.items():
        withf = model_input(_with_fold_stats(out, state, f, extra_measure), feats)
        for name, model in by_name.items():
            col = f"__p_{name}_{f}"
            withf = model.transform(withf).withColumnRenamed("prediction", col)
            names.append(col)
        out = withf.select(*base_cols, *names)
    return out, names


def cross_fit(
    listings: DataFrame, out: str, k: int, params: TreeParams
) -> tuple[DataFrame, DataFrame, dict[int, GBTRegressionModel]]:
    """Fit a model per shuffled fold of ids, with the statistics of the rows it trains on.

    Returns all listings with the log ``prediction`` of the model that did not see
    their id, the fold statistics and the models; models are saved below ``out``.
    """
    # Written once: every fold fit and evaluation reads this copy.
    folded = materialize(derived_features(splits.kfold_shuffled(listings, "id", k, SPLIT_SEED)), f"{out}/folded")
    state = _fold_state(folded, "fold", k, f"{out}/fold_statistics", extra_measure=False)
    found = _fit_fold_models(folded, state, "fold", list(range(k)), {"model": params}, False)
    fitted = {f: by_name["model"] for f, by_name in found.items()}
    parts = []
    for f, m in fitted.items():
        save_model(m, f"{out}/models/fold={f}")
        part = model_input(_with_fold_stats(folded.where(F.col("fold") == f), state, f, False), MODEL_FEATURES)
        parts.append(m.transform(part).select(*listings.columns, "fold", "prediction"))
    return reduce(DataFrame.unionByName, parts), state, fitted


def price_kfold(
    listings: DataFrame, scoring: DataFrame, out: str, k: int = 5, params: TreeParams = QUICK_SQUARED
) -> DataFrame:
    """Cross-validate over ``k`` shuffled folds with per-fold statistics.

    Returns ``id, set, fold, prediction, target``: out-of-fold rows ('oof') and
    scoring rows ('score', the mean of the fold models in log space).
    """
    oof, state, fitted = cross_fit(listings, out, k, params)
    oof = oof.select(
        "id", F.lit("oof").alias("set"), F.col("fold").cast("int"), numeric.restore_target("prediction").alias("prediction"), "target"
    )
    score = derived_features(scoring.withColumn("target", F.lit(None).cast("double")))
    chained, names = _score_chain(score, state, {f: {"m": m} for f, m in fitted.items()}, False)
    mean_log = sum((F.col(n) for n in names), F.lit(0.0)) / F.lit(float(len(names)))
    sc = chained.select(
        "id", F.lit("score").alias("set"), F.lit(None).cast("int").alias("fold"), numeric.restore_target(mean_log).alias("prediction"),
        F.lit(None).cast("double").alias("target"),
    )
    result = materialize(oof.unionByName(sc), f"{out}/result")
    oof_rows = result.where(F.col("set") == "oof")
    per_fold = metrics.mean_absolute_error(oof_rows, "prediction", "target", by=["fold"])
    report(per_fold, f"{out}/fold_mae", "price_kfold fold MAE")
    report(per_fold.agg(F.avg("mae").alias("mean_mae"), F.count(F.lit(1)).alias("folds")), f"{out}/mean_mae", "price_kfold mean MAE")
    write_csv(result.where(F.col("set") == "score").select("id", F.col("prediction").alias("target")), f"{out}/predictions")
    return result


def price_kfold_job(spark: SparkSession, folder: str, params: TreeParams = QUICK_SQUARED) -> DataFrame:
    """5-fold cross-validated price model; scoring rows get the mean of the fold models."""
    return price_kfold(
        read_table(spark, folder, "listings"), read_table(spark, folder, "scoring_listings"), run_dir(spark, "price_kfold"), params=params
    )


def price_error_segments(listings: DataFrame, out: str, k: int = 5, params: TreeParams = QUICK_SQUARED) -> DataFrame:
    """Errors of held-out predictions per area and room type, on the price scale.

    ``baseline_mae`` is the error of always predicting the mean price of the rows that a
    listing's model was trained on.  Writes every held-out prediction below ``out``.
    """
    held_out, _, _ = cross_fit(listings, out, k, params)
    rows = materialize(held_out.withColumn("prediction", numeric.restore_target("prediction")), f"{out}/held_out")
    write_csv(rows.select("host_id", F.col("prediction").alias("predict_result"), "target"), f"{out}/validation")
    everything = Window.partitionBy()  # a row per fold
    others = lambda c: F.sum(c).over(everything) - F.col(c)
    means = (
        rows.groupBy("fold")
        .agg(F.sum("target").alias("total"), F.count("target").alias("n"))
        .select("fold", F.try_divide(others("total"), others("n")).alias("usual"))
    )
    off = F.col("prediction") - F.col("target")
    return rows.join(F.broadcast(means), "fold").groupBy("neighbourhood_group", "room_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(off)).alias("mae"),
        F.avg(off).alias("bias"),
        F.avg(F.abs(F.col("usual") - F.col("target"))).alias("baseline_mae"),
    )


def price_error_segments_job(spark: SparkSession, folder: str, params: TreeParams = QUICK_SQUARED) -> DataFrame:
    """Where the price model errs: errors per area and room type beside those of a plain average."""
    return price_error_segments(read_table(spark, folder, "listings"), run_dir(spark, "price_error_segments"), params=params)


ENSEMBLE_MODELS = {"squared": ENSEMBLE_SQUARED, "absolute": ENSEMBLE_ABSOLUTE, "sampled": ENSEMBLE_SAMPLED}


def price_ensemble(
    listings: DataFrame, scoring: DataFrame, out: str, k: int = 6, model_params: dict[str, TreeParams] | None = None
) -> DataFrame:
    """Blend three tree model types over ``k`` contiguous folds (id order).

    Every (model type, fold) model is scored on its held-out fold (R-squared
    in log space) and on the scoring rows; the blend is ``exp(mean of all
    log outputs) - 1``.  Returns ``id, prediction`` per scoring row.
    """
    kinds = model_params or ENSEMBLE_MODELS
    # Written once: every fold fit and evaluation reads this copy.
    folded = materialize(derived_features(splits.kfold_contiguous(listings, ["id"], k)), f"{out}/folded")
    state = _fold_state(folded, "fold", k, f"{out}/fold_statistics", extra_measure=True)
    fitted = _fit_fold_models(folded, state, "fold", list(range(k)), kinds, True)
    for f, by_name in fitted.items():
        for name, m in by_name.items():
            save_model(m, f"{out}/models/{name}/fold={f}")
    feats = _features(True)
    score_rows = []
    for f, by_name in fitted.items():
        held = model_input(_with_fold_stats(folded.where(F.col("fold") == f), state, f, True), feats)
        for name, m in by_name.items():
            pred = m.transform(held)
            score_rows.append(
                metrics.r2_score(pred, "prediction", "label").select(
                    F.lit(name).alias("model"), F.lit(f).alias("fold"), "r2"
                )
            )
    scores = score_rows[0]
    for s in score_rows[1:]:
        scores = scores.unionByName(s)
    report(scores, f"{out}/fold_r2", "price_ensemble fold R2")
    report(metrics.fold_summary(scores.withColumn("all", F.lit("all")), "all", "r2"), f"{out}/mean_r2", "price_ensemble mean R2")

    score = derived_features(scoring.withColumn("target", F.lit(None).cast("double")))
    chained, names = _score_chain(score, state, fitted, True)
    mean_log = sum((F.col(n) for n in names), F.lit(0.0)) / F.lit(float(len(names)))
    result = materialize(chained.select("id", numeric.restore_target(mean_log).alias("prediction")), f"{out}/result")
    write_csv(result.select("id", F.col("prediction").alias("target")), f"{out}/predictions")
    return result


def price_ensemble_job(spark: SparkSession, folder: str, model_params: dict[str, TreeParams] | None = None) -> DataFrame:
    """Blend of 3 tree model types x 6 contiguous folds, averaged in log space."""
    return price_ensemble(
        read_table(spark, folder, "listings"), read_table(spark, folder, "scoring_listings"), run_dir(spark, "price_ensemble"), model_params=model_params
    )


# --- batch scoring ------------------------------------------------------------------


def fit_price_model(listings: DataFrame, out: str, params: TreeParams = QUICK_SQUARED) -> tuple[str, str]:
    """Fit statistics and a model on all listings; returns (statistics path, model path)."""
    train = derived_features(listings)
    state = fitted_listing_statistics(train, f"{out}/category_statistics")
    model = models.fit_gbt(model_input(without_own_price(apply_listing_statistics(train, state))), params)
    save_model(model, f"{out}/model")
    return f"{out}/category_statistics", f"{out}/model"


def score_listings(scoring: DataFrame, state_path: str, model_path: str) -> DataFrame:
    """Price rows with saved statistics and a saved model: ``id, target``."""
    state = load_state(scoring.sparkSession, state_path)
    model = load_gbt_model(model_path)
    rows = apply_listing_statistics(derived_features(scoring.withColumn("target", F.lit(None).cast("double"))), state)
    return _predict(model, rows, "__p").select("id", numeric.restore_target("__p").alias("target"))


def price_batch_scoring_job(spark: SparkSession, folder: str, params: TreeParams = QUICK_SQUARED) -> DataFrame:
    """Fit and save statistics and a model on all listings, then price the scoring listings from the saved copies."""
    out = run_dir(spark, "price_batch_scoring")
    state_path, model_path = fit_price_model(read_table(spark, folder, "listings"), out, params)
    priced = score_listings(read_table(spark, folder, "scoring_listings"), state_path, model_path)
    write_csv(priced, f"{out}/predictions")
    return read_csv(spark, f"{out}/predictions", "id bigint, target double")


# --- single models -----------------------------------------------------------------

ASSEMBLED_FEATURES = RAW_FEATURES


def assembled_listings(listings: DataFrame) -> DataFrame:
    """Raw listing features as one vector (NULL review rate -> 0) and ``label = ln(1 + target)``."""
    filled = cols.fill_constant(listings, {"reviews_per_month": 0.0})
    labelled = filled.withColumn("label", numeric.log_target("target"))
    return cols.assemble_features(labelled, ASSEMBLED_FEATURES, categorical=CATEGORICAL)


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled feature vector of every listing, one row per position."""
    assembled = assembled_listings(read_table(spark, folder, "listings"))
    return cols.explode_features(assembled, keep=["id", "label"]).select("id", "position", "value", "categorical", "label")


def _single_model(spark: SparkSession, folder: str, params: TreeParams, name: str) -> tuple[DataFrame, GBTRegressionModel, str]:
    out = run_dir(spark, name)
    data = assembled_listings(read_table(spark, folder, "listings"))
    model = models.fit_gbt(data, params)
    path = save_model(model, f"{out}/model")
    return data, model, path


def gbt_squared_job(spark: SparkSession, folder: str, params: TreeParams = QUICK_SQUARED) -> DataFrame:
    """Boosted trees on squared error over the assembled listing features; log-space predictions."""
    data, model, _ = _single_model(spark, folder, params, "gbt_squared")
    return model.transform(data).select("id", "prediction")


def gbt_absolute_job(spark: SparkSession, folder: str, params: TreeParams = QUICK_ABSOLUTE) -> DataFrame:
    """Boosted trees on absolute error over the assembled listing features; log-space predictions."""
    data, model, _ = _single_model(spark, folder, params, "gbt_absolute")
    return model.transform(data).select("id", "prediction")


def feature_importance_job(spark: SparkSession, folder: str, params: TreeParams = QUICK_SQUARED) -> DataFrame:
    """Split counts and gain importance of the squared-error tree model's features."""
    _, model, path = _single_model(spark, folder, params, "feature_importance")
    return models.feature_importance(model, path, ASSEMBLED_FEATURES)


NUMERIC_INPUTS = [
    "neighbourhood_group", "neighbourhood", "room_type", "minimum_nights", "number_of_reviews",
    "reviews_per_month", "calculated_host_listings_count", "availability",
    "region_1_id", "region_2_id", "region_3_id",
]


def model_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a tree model; predictions before and after must agree."""
    out = run_dir(spark, "model_roundtrip")
    listings = read_table(spark, folder, "listings")
    data = cols.assemble_features(
        listings.fillna(0, subset=NUMERIC_INPUTS).withColumn("label", numeric.log_target("target")), NUMERIC_INPUTS
    )
    model = models.fit_gbt(data, QUICK_SQUARED.scaled(trees=10))
    save_model(model, f"{out}/model")
    reloaded = load_gbt_model(f"{out}/model")
    before = model.transform(data).withColumnRenamed("prediction", "before")
    both = reloaded.transform(before).withColumnRenamed("prediction", "after")
    return both.select("id", "before", "after")


def cross_validate(
    data: DataFrame, fold: str, folds: Sequence[int], params: TreeParams = QUICK_SQUARED
) -> tuple[DataFrame, dict[int, GBTRegressionModel]]:
    """One model per fold on an assembled table (``features``, ``label``, ``fold``).

    Returns the out-of-fold log predictions (every row scored by the model
    that did not see it) and the fold models, all of which are kept.
    """
    found = models.fit_per_fold(data, folds, lambda df, f: df.where(F.col(fold) != f), {"model": params})
    fitted = {f: by_name["model"] for f, by_name in found.items()}
    parts = [m.transform(data.where(F.col(fold) == f)) for f, m in fitted.items()]
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    return oof, fitted
