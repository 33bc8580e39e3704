"""Labelled text-rule pairs: sampled negatives and positives for training.

Negative sampling never pairs every text with every rule.  With ``R`` rule
rows numbered 0..R-1, draw ``i`` of a text lands on position
``(h1 % R + i * step) % R`` with ``step = 1 + h2 % (R div k)``; the ``k``
positions are distinct, each rule is equally likely, and the draws are an
equi-join on position against the (small) numbered catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..functions.numeric import smooth_labels
from .splits import sequence_ids


def number_rules(rules: DataFrame, out: str = "rule_pos") -> DataFrame:
    """Rule rows numbered 0..R-1 in ``rule_order`` order."""
    return sequence_ids(rules, ["rule_order"], out=out)


def draw_rules(texts: DataFrame, rules: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """``k`` distinct rule rows per distinct text key, drawn with a seeded hash.

    Returns ``key, rule_order, rule_text`` (and the rule's other columns).
    """
    n_rules = rules.count()
    if k > n_rules:
        raise ValueError(f"cannot draw {k} distinct rules from {n_rules}")
    numbered = number_rules(rules)
    h1 = seeded_hash(seed, key, F.lit("start"))
    h2 = seeded_hash(seed, key, F.lit("step"))
    step = F.lit(1) + h2 % F.lit(n_rules // k)
    draws = (
        texts.select(key)
        .distinct()
        .select(key, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("__i"), h1.alias("__h1"), step.alias("__step"))
        .select(key, ((F.col("__h1") % n_rules + F.col("__i") * F.col("__step")) % n_rules).alias("rule_pos"))
    )
    return draws.join(numbered, "rule_pos").drop("rule_pos")


def negative_sample(
    matched: DataFrame, rules: DataFrame, k: int = 3, seed: int = 29, key: str = "text_id"
) -> DataFrame:
    """Draw ``k`` rules per text and drop draws whose expression equals a true one.

    ``matched`` holds a text's true rule rows (``key, rule_text``), for example
    the output of ``join_rules``.  Dropped draws are not redrawn, so a text
    has at most ``k`` negatives, all with distinct ``rule_order``.
    """
    drawn = draw_rules(matched, rules, key, k, seed)
    truth = matched.select(key, F.col("rule_text").alias("__true")).distinct()
    kept = drawn.join(truth, (drawn[key] == truth[key]) & (drawn["rule_text"] == truth["__true"]), "left_anti")
    return kept.select(key, "rule_order", "rule_text", F.lit(0.0).alias("label"))


def training_pairs(
    matched: DataFrame,
    rules: DataFrame,
    k: int = 3,
    seed: int = 29,
    smooth: bool = False,
    key: str = "text_id",
) -> DataFrame:
    """Positives (one per matched rule row, label 1.0) plus sampled negatives (0.0).

    Duplicates are kept.  With ``smooth``, labels become 0.95 and 0.02.
    """
    pos = matched.select(key, "text", "rule_order", "rule_text", F.lit(1.0).alias("label"))
    texts = matched.select(key, "text").dropDuplicates([key])
    neg = negative_sample(matched, rules, k, seed, key).join(texts, key).select(
        key, "text", "rule_order", "rule_text", "label"
    )
    pairs = pos.unionByName(neg)
    if smooth:
        pairs = pairs.withColumn("label", smooth_labels("label"))
    return pairs
