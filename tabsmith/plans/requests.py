"""Upkeep of the rule matcher: trustworthy labels, confused rules, and texts that no rule covers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import strip_space
from ..operators import embedding, matching, metrics, splits, wording
from ..sources.files import write_rule_predictions, write_rule_validation
from ..sources.tables import read_table
from .common import materialize, report, run_dir
from .rules import PAIR_SEED, THRESHOLD, _best_sql, labelled_texts

#: Cosines of vectors that a caller's encoder makes count as equal when they are this close.
SAME_COSINE = 1e-9


def label_states(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``clean_rule_id`` and ``state`` to labelled texts.

    A final ``.0``, left by spreadsheets, is cut off the id.  The state is ``missing``
    without an id, ``unknown`` if no rule has it, ``outvoted`` if texts of the same wording
    carry another rule more often, and else ``usable``.
    """
    rule_id = F.col("rule_id")
    clean = F.when(rule_id.endswith(".0"), F.expr("left(rule_id, length(rule_id) - 2)")).otherwise(rule_id)
    cleaned = texts.withColumn("clean_rule_id", clean)
    known = rules.select(F.col("rule_id").alias("clean_rule_id")).distinct()
    votes = cleaned.join(known, "clean_rule_id", "left_semi").groupBy("text", "clean_rule_id").agg(F.count("*").alias("votes"))
    # A row per rule that a wording carries.
    votes = votes.withColumn("most", F.max("votes").over(Window.partitionBy("text")))
    state = (
        F.when(F.col("clean_rule_id").isNull(), "missing")
        .when(F.col("votes").isNull(), "unknown")
        .when(F.col("votes") < F.col("most"), "outvoted")
        .otherwise("usable")
    )
    return cleaned.join(votes, ["text", "clean_rule_id"], "left").withColumn("state", state).drop("votes", "most")


def labelled_text_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled texts with repaired rule ids; usable rows and the others go to separate tables."""
    out = run_dir(spark, "labelled_text_clean")
    states = label_states(read_table(spark, folder, "utterances"), read_table(spark, folder, "rules"))
    result = materialize(states.select("text_id", "text", "rule_id", "clean_rule_id", "state"), f"{out}/labelled")
    usable = F.col("state") == "usable"
    result.where(usable).select("text_id", "text", F.col("clean_rule_id").alias("rule_id")).write.parquet(f"{out}/training")
    result.where(~usable).write.parquet(f"{out}/quarantine")
    report(result.groupBy("state").agg(F.count("*").alias("rows")), f"{out}/states", "labelled texts by state")
    return result


def rule_confusion_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often the matcher gives labelled texts of a rule to which rule (``-1``: to none)."""
    texts, vectors = labelled_texts(spark, folder), read_table(spark, folder, "rule_vectors")
    best = matching.accept_match(matching.best_rule(texts, vectors), vectors, THRESHOLD, out="found")
    pairs = (
        texts.select("text_id", "rule_id")
        .join(best.select("text_id", F.coalesce("found", F.lit("-1")).alias("predict_rule_id")), "text_id")
        .groupBy("rule_id", "predict_rule_id")
        .agg(F.count("*").alias("texts"))
        .withColumn("share", F.col("texts") / F.sum("texts").over(Window.partitionBy("rule_id")))
    )
    wording = read_table(spark, folder, "rules").groupBy("rule_id").agg(F.min_by("rule_text", "rule_order").alias("rule_text"))
    predicted = wording.select(F.col("rule_id").alias("predict_rule_id"), F.col("rule_text").alias("predict_rule_text"))
    return pairs.join(wording, "rule_id", "left").join(predicted, "predict_rule_id", "left").select(
        "rule_id", "predict_rule_id", "rule_text", "predict_rule_text", "texts", "share"
    )


def unmatched_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming texts below the acceptance threshold, grouped by wording."""
    texts, text_vectors, rule_vectors = (read_table(spark, folder, t) for t in ("new_texts", "text_vectors", "rule_vectors"))
    scored = matching.match_texts(texts, text_vectors, rule_vectors, THRESHOLD).where(F.col("similarity") < THRESHOLD)
    return scored.groupBy(F.lower(strip_space("text")).alias("wording")).agg(
        F.count("*").alias("texts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max("similarity").alias("best_similarity"),
    )


def encode_and_match(texts: DataFrame, rules: DataFrame, make_encoder: Callable, out: str) -> DataFrame:
    """Match texts to rules by the vectors that a caller's encoder gives both.

    ``make_encoder`` is that of ``embedding.encode_with``.  Returns ``text_id``, ``text``,
    ``similarity`` and ``rule_id``, both NULL for an all-zero text vector; writes the
    prediction file below ``out``.
    """
    rules = materialize(embedding.encode_with(rules, "rule_text", make_encoder), f"{out}/rule_vectors")
    texts = materialize(embedding.encode_with(texts.select("text_id", "text"), "text", make_encoder), f"{out}/text_vectors")
    best = matching.best_rule(texts, rules, tie=SAME_COSINE)
    accepted = matching.accept_match(best, rules, THRESHOLD - SAME_COSINE).select("text_id", "similarity", "rule_id")
    result = materialize(texts.select("text_id", "text").join(accepted, "text_id"), f"{out}/matches")
    write_rule_predictions(result.select("text_id", "text", "rule_id"), f"{out}/predictions")
    return result


def text_matcher_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn to match wordings to rules from 90% of the labelled texts, test it on the rest, and match the incoming texts.

    Saves the learned matcher, a validation and a prediction file, and reports the share of
    held-out texts matched right and the F1 with abstention.
    """
    out = run_dir(spark, "text_matcher_training")
    utterances, rules, incoming = (read_table(spark, folder, t) for t in ("utterances", "rules", "new_texts"))
    labelled = utterances.join(rules.select("rule_id"), "rule_id", "left_semi").select("text_id", "text", "rule_id")
    split = materialize(splits.stratified_split(labelled, "text_id", "rule_id", 0.1, PAIR_SEED), f"{out}/split")
    model = wording.fit_wording(split.where("split = 'train'"), rules, f"{out}/matcher")

    def matched(texts: DataFrame, name: str) -> DataFrame:
        found = wording.match_wording(spark, model, texts, rules, THRESHOLD)
        rows = texts.join(found.withColumnRenamed("found", "predict_rule_id"), "text_id")
        return rows.select("text_id", "text", F.lit(name).alias("set"), "rule_id", "similarity", "predict_rule_id")

    held = matched(split.where("split = 'test'"), "valid")
    scored = matched(incoming.withColumn("rule_id", F.lit(None).cast("string")), "score")
    result = materialize(held.unionByName(scored), f"{out}/matches")
    valid = result.where("set = 'valid'")
    report(metrics.abstention_f1(valid, "predict_rule_id", "rule_id"), f"{out}/abstention_f1", "text matcher F1 with abstention")
    share = F.avg((F.coalesce("predict_rule_id", F.lit("-1")) == F.col("rule_id")).cast("double")).alias("matched_right")
    report(valid.agg(share), f"{out}/matched_right", "text matcher share matched right")
    write_rule_validation(valid.select("text_id", "text", "rule_id", "predict_rule_id"), f"{out}/validation")
    predicted = result.where("set = 'score'").select("text_id", "text", F.col("predict_rule_id").alias("rule_id"))
    write_rule_predictions(predicted, f"{out}/predictions")
    return result.select("text_id", "set", "rule_id", "similarity", "predict_rule_id")


# --- reference SQL (DuckDB dialect) ---------------------------------------------------------

LABELLED_TEXT_CLEAN_SQL = """
WITH c AS (SELECT *, regexp_replace(rule_id, '[.]0$', '') AS clean FROM utterances),
v AS (SELECT text, clean, count(*) AS n, max(count(*)) OVER (PARTITION BY text) AS most
      FROM c WHERE clean IN (SELECT rule_id FROM rules) GROUP BY text, clean)
SELECT c.text_id, c.text, c.rule_id, c.clean AS clean_rule_id,
       CASE WHEN c.clean IS NULL THEN 'missing' WHEN v.n IS NULL THEN 'unknown'
            WHEN v.n < v.most THEN 'outvoted' ELSE 'usable' END AS state
FROM c LEFT JOIN v ON c.text = v.text AND c.clean = v.clean
"""

RULE_CONFUSION_SQL = f"""
WITH t AS (SELECT u.text_id, u.rule_id, v.embedding FROM utterances u JOIN text_vectors v ON u.text_id = v.text_id
           WHERE v.embedding IS NOT NULL AND u.rule_id IN (SELECT rule_id FROM rules)),
p AS (SELECT t.rule_id, coalesce(b.rule_id, '-1') AS predict_rule_id, count(*) AS texts
      FROM t LEFT JOIN {_best_sql('t')} b ON t.text_id = b.text_id GROUP BY 1, 2),
w AS (SELECT rule_id, arg_min(rule_text, rule_order) AS rule_text FROM rules GROUP BY 1)
SELECT p.rule_id, p.predict_rule_id, w.rule_text, q.rule_text AS predict_rule_text, p.texts,
       p.texts / sum(p.texts) OVER (PARTITION BY p.rule_id) AS share
FROM p LEFT JOIN w ON p.rule_id = w.rule_id LEFT JOIN w q ON p.predict_rule_id = q.rule_id
"""

UNMATCHED_REQUESTS_SQL = f"""
SELECT lower(regexp_replace(n.text, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS wording, count(*) AS texts,
       min(n.received_at) AS first_received, max(n.received_at) AS last_received, max(b.similarity) AS best_similarity
FROM new_texts n
JOIN {_best_sql('(SELECT * FROM text_vectors WHERE text_id IN (SELECT text_id FROM new_texts))')} b ON n.text_id = b.text_id
WHERE b.similarity < 0.8 GROUP BY 1
"""
