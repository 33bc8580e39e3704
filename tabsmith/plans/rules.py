"""Text-to-rule matching jobs: catalogue, joins, tokens, vectors, matching, pairs, scorer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import numeric, vectors
from ..functions.hashing import seeded_hash
from ..functions.text import text_tokens
from ..operators import embedding, matching, metrics, pairs, splits
from ..sources.files import save_model, write_csv
from ..sources.tables import read_table
from ..sources.workbook import workbook_rows
from .common import materialize, report, run_dir

THRESHOLD = matching.DEFAULT_THRESHOLD
PAIR_SEED = 29
NEGATIVES = 3


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# --- catalogue and joins -------------------------------------------------------------


def catalogue_flags(rules: DataFrame) -> DataFrame:
    """Flag rule ids and expressions that occur on more than one catalogue row (exact text)."""
    ids = rules.groupBy(F.col("rule_id").alias("__id")).agg((F.count(F.lit(1)) > 1).alias("id_repeated"))
    texts = rules.groupBy(F.col("rule_text").alias("__tx")).agg((F.count(F.lit(1)) > 1).alias("text_repeated"))
    return (
        rules.join(ids, F.col("rule_id") == F.col("__id"), "left")
        .join(texts, F.col("rule_text") == F.col("__tx"), "left")
        .drop("__id", "__tx")
    )


def rule_catalogue_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rule catalogue in sheet order with repeated ids and expressions flagged."""
    out = run_dir(spark, "rule_catalogue_load")
    flagged = catalogue_flags(_t(spark, folder, "rules"))
    result = materialize(flagged.select("rule_order", "rule_id", "rule_text", "id_repeated", "text_repeated"), f"{out}/rules")
    report(
        result.agg(F.count_if("id_repeated").alias("rows_with_repeated_id"), F.count_if("text_repeated").alias("rows_with_repeated_text")),
        f"{out}/repeats",
        "rule catalogue repeats",
    )
    return result


def rule_workbook_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule catalogues of all workbooks, with row positions and ids as text."""
    rows = workbook_rows(_t(spark, folder, "rule_workbooks"), "file_id", "file_name", ["规则id", "规则表达式"])
    return rows.select(
        "file_id", F.col("row_number").alias("rule_order"), F.col("规则id").alias("rule_id"), F.col("规则表达式").alias("rule_text")
    )


def join_rules_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled texts with their rule expression; unmatched texts dropped."""
    j = matching.join_rules(_t(spark, folder, "utterances"), _t(spark, folder, "rules"), "inner")
    return j.select("text_id", "text", "rule_id", "rule_text", "rule_order")


def join_rules_left_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled texts with their rule expression; unmatched texts kept with NULLs."""
    j = matching.join_rules(_t(spark, folder, "utterances"), _t(spark, folder, "rules"), "left")
    return j.select("text_id", "text", "rule_id", "rule_text", "rule_order")


# --- tokens and vectors -----------------------------------------------------------------


def _texts_and_rules(spark: SparkSession, folder: str) -> DataFrame:
    rules = _t(spark, folder, "rules").select(F.lit("rule").alias("source"), F.col("rule_order").alias("id"), F.col("rule_text").alias("text"))
    texts = _t(spark, folder, "utterances").select(F.lit("text").alias("source"), F.col("text_id").alias("id"), "text")
    return rules.unionByName(texts)


def prepare_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased texts and rule expressions cut to 512 tokens, placeholders kept whole."""
    toks = _texts_and_rules(spark, folder).select("source", "id", text_tokens("text").alias("tokens"))
    return toks.withColumn("n_tokens", F.size("tokens"))


def embed_text_job(spark: SparkSession, folder: str, make_encoder: Callable | None = None) -> DataFrame:
    """Every text and rule expression as a vector of the caller's encoder, or of the lexical default."""
    if make_encoder:
        return embedding.encode_with(_texts_and_rules(spark, folder), "text", make_encoder).drop("text")
    both = _texts_and_rules(spark, folder).withColumn("__key", F.concat_ws(":", "source", F.col("id").cast("string")))
    vec = embedding.hashed_ngram_vectors(both.select("__key", "text"), "__key", "text")
    return both.join(vec, "__key").select("source", "id", "embedding")


def pool_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token vectors pooled per text: sum / sqrt(n), mean and element-wise max."""
    return embedding.pool_vectors(_t(spark, folder, "token_vectors"), "text_id", "vector")


def l2_normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text vectors scaled to unit length; zero vectors stay zero."""
    return vectors.with_unit_vector(_t(spark, folder, "text_vectors"), "embedding", "unit").select("text_id", "unit")


def cosine_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine between each labelled text's vector and the vector of each row of its rule."""
    utt = _t(spark, folder, "utterances").join(_t(spark, folder, "text_vectors"), "text_id").where(F.col("embedding").isNotNull())
    rv = _t(spark, folder, "rule_vectors").select("rule_order", F.col("rule_id").alias("__rid"), F.col("embedding").alias("__re"))
    j = utt.join(rv, F.col("rule_id") == F.col("__rid"))
    return j.select("text_id", "rule_order", vectors.cosine("embedding", "__re").alias("cosine"))


def similarity_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of every text vector against every rule vector."""
    return matching.similarity_pairs(_t(spark, folder, "text_vectors"), _t(spark, folder, "rule_vectors"))


def best_rule_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each text vector's most similar rule, accepted at similarity 0.80 or more."""
    rv = _t(spark, folder, "rule_vectors")
    best = matching.best_rule(_t(spark, folder, "text_vectors"), rv)
    return matching.accept_match(best, rv, THRESHOLD).select("text_id", "best_order", "similarity", "rule_id")


# --- matching and evaluation ---------------------------------------------------------------


def rule_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every incoming text with its best similarity and accepted rule (NULL when rejected)."""
    out = run_dir(spark, "rule_prediction")
    matched = matching.match_texts(_t(spark, folder, "new_texts"), _t(spark, folder, "text_vectors"), _t(spark, folder, "rule_vectors"), THRESHOLD)
    result = materialize(matched.select("text_id", "text", "channel", "received_at", "similarity", "rule_id"), f"{out}/matches")
    write_csv(result.select("text_id", "text", "rule_id"), f"{out}/predictions")
    return result


def labelled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Utterances with a vector and a rule id, with the matcher's answer ('-1' when rejected)."""
    utt = _t(spark, folder, "utterances").where(F.col("rule_id").isNotNull())
    vec = _t(spark, folder, "text_vectors").where(F.col("embedding").isNotNull())
    rows = utt.join(vec, "text_id", "left_semi")
    rv = _t(spark, folder, "rule_vectors")
    best = matching.accept_match(matching.best_rule(vec.join(rows.select("text_id"), "text_id", "left_semi"), rv), rv, THRESHOLD, out="__pred")
    return rows.join(best.select("text_id", "similarity", "__pred"), "text_id", "left").withColumn(
        "predicted", F.coalesce(F.col("__pred"), F.lit("-1"))
    ).drop("__pred")


def micro_f1_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled texts whose matched rule equals the annotated one."""
    return metrics.micro_f1(labelled_predictions(spark, folder), "predicted", "rule_id")


def abstention_f1_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision over answered texts, recall over all, and their F1."""
    return metrics.abstention_f1(labelled_predictions(spark, folder), "predicted", "rule_id")


# Acceptance thresholds swept when choosing the similarity floor: 0.50 to 0.95 by 0.05.
SWEEP_THRESHOLDS = [round(0.50 + 0.05 * i, 2) for i in range(10)]


def threshold_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of the matcher on labelled texts at each acceptance threshold.

    The best rule of each labelled text is found once; the sweep then shows how
    raising the similarity floor trades answered texts for precision, which is
    how the 0.80 floor is chosen.
    """
    utt = _t(spark, folder, "utterances").where(F.col("rule_id").isNotNull())
    vec = _t(spark, folder, "text_vectors").where(F.col("embedding").isNotNull())
    rows = utt.join(vec, "text_id", "left_semi")
    rv = _t(spark, folder, "rule_vectors")
    best = matching.accept_match(matching.best_rule(vec.join(rows.select("text_id"), "text_id", "left_semi"), rv), rv, -1.0, out="__best")
    scored = rows.join(best.select("text_id", "similarity", "__best"), "text_id", "left")
    return metrics.threshold_sweep(scored, "__best", "similarity", "rule_id", SWEEP_THRESHOLDS)


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Utterances whose rule id is in the catalogue (exact text) and that have a vector."""
    utt = _t(spark, folder, "utterances").join(_t(spark, folder, "rules").select("rule_id"), "rule_id", "left_semi")
    vec = _t(spark, folder, "text_vectors").where(F.col("embedding").isNotNull())
    return utt.join(vec, "text_id")


def rule_matching_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match a 10% stratified holdout of labelled texts and score the answers."""
    out = run_dir(spark, "rule_matching")
    split = splits.stratified_split(labelled_texts(spark, folder), "text_id", "rule_id", 0.1, PAIR_SEED)
    held = split.where(F.col("split") == "test")
    rv = _t(spark, folder, "rule_vectors")
    best = matching.accept_match(matching.best_rule(held.select("text_id", "embedding"), rv), rv, THRESHOLD, out="__pred")
    res = held.select("text_id", "rule_id").join(best, "text_id", "left").select(
        "text_id", "rule_id", F.coalesce(F.col("__pred"), F.lit("-1")).alias("predict_rule_id"), "similarity"
    )
    res = materialize(res.withColumn("correct", F.col("predict_rule_id") == F.col("rule_id")), f"{out}/validation_rows")
    write_csv(res.select("text_id", "rule_id", "predict_rule_id"), f"{out}/validation")
    report(metrics.micro_f1(res, "predict_rule_id", "rule_id"), f"{out}/micro_f1", "rule_matching micro F1")
    report(metrics.abstention_f1(res, "predict_rule_id", "rule_id"), f"{out}/abstention_f1", "rule_matching abstention F1")
    return res


# --- pairs and the pair scorer -----------------------------------------------------------------


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    return matching.join_rules(_t(spark, folder, "utterances"), _t(spark, folder, "rules"), "inner")


def negative_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three sampled negative rules per labelled text (seed 29), true expressions dropped."""
    return pairs.negative_sample(_matched(spark, folder), _t(spark, folder, "rules"), NEGATIVES, PAIR_SEED)


def training_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and sampled negative text-rule pairs (labels 1.0 and 0.0)."""
    p = pairs.training_pairs(_matched(spark, folder), _t(spark, folder, "rules"), NEGATIVES, PAIR_SEED)
    return p.select("text_id", "text", "rule_text", "label")


def smooth_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training pair labels softened to 0.02 and 0.95."""
    p = pairs.training_pairs(_matched(spark, folder), _t(spark, folder, "rules"), NEGATIVES, PAIR_SEED)
    return p.select("text_id", "label", numeric.smooth_labels("label").alias("smoothed"))


def _unit_products(df: DataFrame, a: str, b: str) -> DataFrame:
    """Element-wise products of the two unit vectors, and their sum (the plain cosine)."""
    ua = vectors.with_unit_vector(df, a, "__ua")
    ub = vectors.with_unit_vector(ua, b, "__ub")
    prod = F.zip_with("__ua", "__ub", lambda x, y: x * y)
    return ub.withColumn("__prod", prod).withColumn("base_score", vectors.cosine(a, b)).drop("__ua", "__ub")


def fit_scorer(pairs_df: DataFrame, label: str = "label"):
    """Least-squares weights of the element-wise unit-vector products (no intercept).

    The plain cosine is the all-ones weighting, so the fitted weights never do
    worse on the pairs they were fitted on.  Returns the weights and the model.
    """
    data = pairs_df.select(array_to_vector("__prod").alias("features"), F.col(label).alias("label"))
    model = LinearRegression(fitIntercept=False, regParam=0.0, solver="normal", standardization=False).fit(data)
    return [float(w) for w in model.coefficients], model


def score_with(df: DataFrame, weights: list[float]) -> DataFrame:
    w = F.array(*[F.lit(x) for x in weights])
    return df.withColumn("score", vectors.dot("__prod", w))


def _scorer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed pairs (3 negatives per text) over the training part of a 90/10 stratified split.

    A text whose vector is all zero stays: it has no cosine, and any weights score it 0.
    """
    train = splits.stratified_split(labelled_texts(spark, folder), "text_id", "rule_id", 0.1, PAIR_SEED).where(F.col("split") == "train")
    rules = _t(spark, folder, "rules")
    matched = matching.join_rules(train.select("text_id", "text", "rule_id"), rules, "inner")
    p = pairs.training_pairs(matched, rules, NEGATIVES, PAIR_SEED, smooth=True)
    rv = _t(spark, folder, "rule_vectors").select("rule_order", F.col("embedding").alias("__rv"))
    with_vec = p.join(train.select("text_id", F.col("embedding").alias("__tv")), "text_id").join(rv, "rule_order")
    return _unit_products(with_vec, "__tv", "__rv")


def pair_scorer_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a weighted similarity on labelled pairs; report pair loss before and after."""
    out = run_dir(spark, "pair_scorer_training")
    prepared = materialize(_scorer_pairs(spark, folder).select("text_id", "rule_order", "label", "base_score", "__prod"), f"{out}/pairs")
    weights, model = fit_scorer(prepared)
    save_model(model, f"{out}/scorer")
    scored = score_with(prepared, weights).select("text_id", "rule_order", "label", "base_score", "score")
    report(metrics.pair_loss(scored, "base_score", "label"), f"{out}/loss_before", "pair loss before")
    report(metrics.pair_loss(scored, "score", "label"), f"{out}/loss_after", "pair loss after")
    return scored


def scorer_training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each text with its own rule and three others: ``text_id, rule_id, rule_order, label``."""
    utt = _t(spark, folder, "utterances")
    vec = _t(spark, folder, "text_vectors").where(F.col("embedding").isNotNull())
    rv = _t(spark, folder, "rule_vectors")
    texts = utt.join(vec, "text_id").join(rv.select(F.col("rule_id")).distinct(), "rule_id", "left_semi")
    texts = texts.where(vectors.norm("embedding") > 0)
    pos = texts.join(rv.select("rule_id", "rule_order"), "rule_id").select("text_id", "rule_id", "rule_order", F.lit(0.95).alias("label"))
    # A text's own rule can be among the draws as often as its id occurs: draw that many more.
    repeats = rv.groupBy("rule_id").count().agg(F.max("count")).first()[0]
    draws = pairs.draw_rules(
        texts, rv.select("rule_order", "rule_id", F.col("rule_id").alias("rule_text")), "text_id", NEGATIVES + repeats, PAIR_SEED
    )
    turn = Window.partitionBy("text_id").orderBy(seeded_hash(PAIR_SEED, "text_id", F.col("rule_order")))
    neg = (
        draws.join(texts.select("text_id", F.col("rule_id").alias("__own")), "text_id")
        .where(F.col("rule_id") != F.col("__own"))
        .withColumn("__turn", F.row_number().over(turn))
        .where(F.col("__turn") <= NEGATIVES)
        .select("text_id", "rule_id", "rule_order", F.lit(0.02).alias("label"))
    )
    return pos.unionByName(neg)


def fit_pair_scorer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of a learned similarity over frozen vectors (one per dimension)."""
    texts, rv = _t(spark, folder, "text_vectors"), _t(spark, folder, "rule_vectors")
    p = scorer_training_pairs(spark, folder)
    withv = p.join(texts.select("text_id", F.col("embedding").alias("__tv")), "text_id").join(
        rv.select("rule_order", F.col("embedding").alias("__rv")), "rule_order"
    )
    weights, _ = fit_scorer(_unit_products(withv, "__tv", "__rv"))
    return spark.createDataFrame(list(enumerate(weights)), "dimension int, weight double")


def shuffle_rows_job(spark: SparkSession, folder: str, seed: int = PAIR_SEED) -> DataFrame:
    """Labelled texts in a seeded random order with mini-batches of 16."""
    return splits.shuffle_rows(_t(spark, folder, "utterances"), "text_id", seed, batch_size=16).select(
        "text_id", "position", "batch_id"
    )


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled texts split 90/10 keeping each rule's share (seed 29)."""
    utt = _t(spark, folder, "utterances").where(F.col("rule_id").isNotNull())
    return splits.stratified_split(utt, "text_id", "rule_id", 0.1, PAIR_SEED).select("text_id", "rule_id", "split")


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------


def _hash_sql(seed: int, key: str, *more: str) -> str:
    """The seeded 60-bit hash of functions.hashing in SQL."""
    s = f"'{seed}:' || CAST({key} AS VARCHAR)" + "".join(f" || ':' || {m}" for m in more)
    return f"CAST(('0x' || substr(md5({s}), 1, 15)) AS BIGINT)"


RULE_CATALOGUE_LOAD_SQL = """
SELECT rule_order, rule_id, rule_text,
       count(*) OVER (PARTITION BY rule_id) > 1 AS id_repeated,
       count(*) OVER (PARTITION BY rule_text) > 1 AS text_repeated
FROM rules
"""

JOIN_RULES_INNER_SQL = """
SELECT u.text_id, u.text, u.rule_id, r.rule_text, r.rule_order FROM utterances u JOIN rules r ON u.rule_id = r.rule_id
"""

JOIN_RULES_LEFT_SQL = """
SELECT u.text_id, u.text, u.rule_id, r.rule_text, r.rule_order FROM utterances u LEFT JOIN rules r ON u.rule_id = r.rule_id
"""


def _prepare_text_sql() -> str:
    from ..functions.text import _token_pattern, PLACEHOLDERS

    pattern = _token_pattern(PLACEHOLDERS).replace("'", "''")
    toks = f"list_slice(regexp_extract_all(lower(text), '{pattern}'), 1, 512)"
    return f"""
SELECT source, id, {toks} AS tokens, CAST(len({toks}) AS INTEGER) AS n_tokens
FROM (SELECT 'rule' AS source, rule_order AS id, rule_text AS text FROM rules
      UNION ALL SELECT 'text', text_id, text FROM utterances)
"""


PREPARE_TEXT_SQL = _prepare_text_sql()

POOL_EMBEDDINGS_SQL = """
WITH e AS (SELECT text_id, generate_subscripts(vector, 1) AS i, unnest(vector) AS v FROM token_vectors),
d AS (SELECT text_id, i, sum(CAST(v AS DOUBLE)) AS s, max(CAST(v AS DOUBLE)) AS mx, count(*) AS n FROM e GROUP BY 1, 2)
SELECT text_id, n, list(s / sqrt(n) ORDER BY i) AS sqrt_pooled, list(s / n ORDER BY i) AS mean_pooled,
       list(mx ORDER BY i) AS max_pooled
FROM d GROUP BY text_id, n
"""

L2_NORMALIZE_SQL = """
SELECT text_id,
       CASE WHEN embedding IS NULL THEN NULL
            WHEN sqrt(list_inner_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) > 0
            THEN list_transform(CAST(embedding AS DOUBLE[]),
                                lambda x: x / sqrt(list_inner_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))))
            ELSE list_transform(CAST(embedding AS DOUBLE[]), lambda x: 0.0) END AS unit
FROM text_vectors
"""


def _cos(a: str, b: str) -> str:
    da, db = f"CAST({a} AS DOUBLE[])", f"CAST({b} AS DOUBLE[])"
    na, nb = f"sqrt(list_inner_product({da}, {da}))", f"sqrt(list_inner_product({db}, {db}))"
    return f"CASE WHEN {na} > 0 AND {nb} > 0 THEN list_inner_product({da}, {db}) / ({na} * {nb}) END"


COSINE_SIMILARITY_SQL = f"""
SELECT u.text_id, r.rule_order, {_cos('v.embedding', 'r.embedding')} AS cosine
FROM utterances u JOIN text_vectors v ON u.text_id = v.text_id AND v.embedding IS NOT NULL
JOIN rule_vectors r ON u.rule_id = r.rule_id
"""

SIMILARITY_JOIN_SQL = f"""
SELECT v.text_id, r.rule_order, {_cos('v.embedding', 'r.embedding')} AS similarity
FROM text_vectors v, rule_vectors r WHERE v.embedding IS NOT NULL
"""


def _best_sql(texts: str) -> str:
    """Best rule per text of ``texts`` (text_id, embedding): best_order, similarity, accepted rule_id."""
    return f"""(SELECT text_id, best_order, similarity, CASE WHEN similarity >= 0.8 THEN rid END AS rule_id FROM (
   SELECT t.text_id, r.rule_order AS best_order, {_cos('t.embedding', 'r.embedding')} AS similarity, r.rule_id AS rid,
          row_number() OVER (PARTITION BY t.text_id
                             ORDER BY {_cos('t.embedding', 'r.embedding')} DESC NULLS LAST, r.rule_order) AS rk
   FROM {texts} t, rule_vectors r)
 WHERE rk = 1 AND similarity IS NOT NULL)"""


BEST_RULE_MATCH_SQL = f"""
SELECT v.text_id, b.best_order, b.similarity, b.rule_id
FROM text_vectors v LEFT JOIN {_best_sql('text_vectors')} b ON v.text_id = b.text_id
"""

RULE_PREDICTION_SQL = f"""
SELECT n.text_id, n.text, n.channel, n.received_at, b.similarity, b.rule_id
FROM new_texts n
LEFT JOIN {_best_sql('(SELECT * FROM text_vectors WHERE text_id IN (SELECT text_id FROM new_texts))')} b
  ON n.text_id = b.text_id
"""

RULE_PREDICTION_STREAM_SQL = RULE_PREDICTION_SQL

_LABELLED_PREDICTIONS = f"""
WITH rows AS (SELECT u.text_id, u.rule_id FROM utterances u JOIN text_vectors v ON u.text_id = v.text_id
              WHERE u.rule_id IS NOT NULL AND v.embedding IS NOT NULL),
preds AS (SELECT rows.*, coalesce(b.rule_id, '-1') AS predicted FROM rows
          LEFT JOIN {_best_sql('(SELECT * FROM text_vectors WHERE text_id IN (SELECT text_id FROM rows))')} b
          ON rows.text_id = b.text_id)"""

MICRO_F1_SQL = _LABELLED_PREDICTIONS + """
SELECT avg(CAST(predicted = rule_id AS DOUBLE)) AS micro_f1, count(*) AS rows FROM preds
"""

ABSTENTION_F1_SQL = _LABELLED_PREDICTIONS + """,
c AS (SELECT count(*) FILTER (WHERE predicted <> '-1' AND predicted = rule_id) AS correct,
             count(*) FILTER (WHERE predicted <> '-1') AS answered, count(*) AS rows FROM preds)
SELECT correct, answered, rows,
       CASE WHEN correct > 0 AND answered > 0 THEN correct / answered ELSE 0.0 END AS precision,
       CASE WHEN correct > 0 AND rows > 0 THEN correct / rows ELSE 0.0 END AS recall,
       CASE WHEN correct > 0 AND answered + rows > 0 THEN 2 * correct / (answered + rows) ELSE 0.0 END AS f1
FROM c
"""


THRESHOLD_SWEEP_SQL = f"""
WITH rows AS (SELECT u.text_id, u.rule_id FROM utterances u JOIN text_vectors v ON u.text_id = v.text_id
              WHERE u.rule_id IS NOT NULL AND v.embedding IS NOT NULL),
best AS (SELECT t.text_id, r.rule_id AS rid, {_cos('t.embedding', 'r.embedding')} AS similarity,
                row_number() OVER (PARTITION BY t.text_id
                                   ORDER BY {_cos('t.embedding', 'r.embedding')} DESC NULLS LAST, r.rule_order) AS rk
         FROM (SELECT * FROM text_vectors WHERE text_id IN (SELECT text_id FROM rows)) t, rule_vectors r),
preds AS (SELECT rows.*, b.rid, b.similarity FROM rows
          LEFT JOIN (SELECT * FROM best WHERE rk = 1 AND similarity IS NOT NULL) b ON rows.text_id = b.text_id),
th AS (SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]::DOUBLE[]) AS threshold),
c AS (SELECT threshold,
             count(*) FILTER (WHERE similarity >= threshold AND rid = rule_id) AS correct,
             count(*) FILTER (WHERE similarity >= threshold) AS answered, count(*) AS rows
      FROM th, preds GROUP BY threshold)
SELECT threshold, correct, answered, rows,
       CASE WHEN correct > 0 AND answered > 0 THEN correct / answered ELSE 0.0 END AS precision,
       CASE WHEN correct > 0 AND rows > 0 THEN correct / rows ELSE 0.0 END AS recall,
       CASE WHEN correct > 0 AND answered + rows > 0 THEN 2 * correct / (answered + rows) ELSE 0.0 END AS f1
FROM c
"""


def _stratified_sql(source: str, fraction: float = 0.1, seed: int = PAIR_SEED) -> str:
    """``source`` (text_id, rule_id, ...) with a 'train'/'test' ``split`` as in operators.splits."""
    return f"""(WITH lab AS (SELECT * FROM {source} WHERE rule_id IS NOT NULL),
tot AS (SELECT count(*) AS n, CAST(ceil({fraction} * count(*)) AS BIGINT) AS t FROM lab),
cls AS (SELECT rule_id, count(*) AS c FROM lab GROUP BY 1),
q AS (SELECT rule_id, c, CASE WHEN c >= 2 THEN floor(t * c / n) ELSE 0 END AS base,
             CASE WHEN c >= 2 THEN t * c / n - floor(t * c / n) ELSE -1.0 END AS rem FROM cls, tot),
lo AS (SELECT max(t) - sum(base) AS lo FROM q, tot),
quota AS (SELECT rule_id, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, rule_id) <= lo AND c >= 2
                                      THEN 1 ELSE 0 END AS quota FROM q, lo)
SELECT lab.*, CASE WHEN row_number() OVER (PARTITION BY lab.rule_id ORDER BY {_hash_sql(seed, 'lab.text_id')}, lab.text_id) - 1
                        < quota.quota THEN 'test' ELSE 'train' END AS split
FROM lab JOIN quota ON lab.rule_id = quota.rule_id)"""


STRATIFIED_SPLIT_SQL = f"SELECT text_id, rule_id, split FROM {_stratified_sql('utterances')}"

SHUFFLE_ROWS_SQL = f"""
SELECT text_id, position, position // 16 AS batch_id
FROM (SELECT text_id, row_number() OVER (ORDER BY {_hash_sql(PAIR_SEED, 'text_id')}, text_id) - 1 AS position FROM utterances)
"""

_LABELLED = """(SELECT u.text_id, u.rule_id, v.embedding FROM utterances u JOIN text_vectors v ON u.text_id = v.text_id
   WHERE v.embedding IS NOT NULL AND u.rule_id IN (SELECT rule_id FROM rules))"""

RULE_MATCHING_SQL = f"""
WITH held AS (SELECT * FROM {_stratified_sql(_LABELLED)} WHERE split = 'test')
SELECT h.text_id, h.rule_id, coalesce(b.rule_id, '-1') AS predict_rule_id, b.similarity,
       coalesce(b.rule_id, '-1') = h.rule_id AS correct
FROM held h LEFT JOIN {_best_sql('held')} b ON h.text_id = b.text_id
"""

_NEGATIVES = f"""
WITH m AS (SELECT u.text_id, u.text, r.rule_text, r.rule_order FROM utterances u JOIN rules r ON u.rule_id = r.rule_id),
rp AS (SELECT rule_order, rule_text, row_number() OVER (ORDER BY rule_order) - 1 AS pos FROM rules),
nr AS (SELECT count(*) AS n FROM rules),
t AS (SELECT DISTINCT text_id FROM m),
d AS (SELECT t.text_id, (({_hash_sql(PAIR_SEED, 't.text_id', "'start'")} % n)
                         + i * (1 + {_hash_sql(PAIR_SEED, 't.text_id', "'step'")} % (n // {NEGATIVES}))) % n AS pos
      FROM t, nr, range({NEGATIVES}) AS g(i)),
neg AS (SELECT d.text_id, rp.rule_order, rp.rule_text, 0.0 AS label FROM d JOIN rp ON d.pos = rp.pos
        WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.text_id = d.text_id AND m.rule_text = rp.rule_text))"""

NEGATIVE_SAMPLE_SQL = _NEGATIVES + "\nSELECT text_id, rule_order, rule_text, label FROM neg"

_PAIRS = _NEGATIVES + """,
pairs AS (SELECT text_id, text, rule_text, 1.0 AS label FROM m
          UNION ALL SELECT neg.text_id, t.text, neg.rule_text, neg.label FROM neg
          JOIN (SELECT DISTINCT text_id, text FROM m) t ON neg.text_id = t.text_id)"""

TRAINING_PAIRS_SQL = _PAIRS + "\nSELECT text_id, text, rule_text, label FROM pairs"

SMOOTH_LABELS_SQL = _PAIRS + """
SELECT text_id, label, CASE WHEN label = 0 THEN 0.02 WHEN label = 1 THEN 0.95 ELSE label END AS smoothed FROM pairs
"""
