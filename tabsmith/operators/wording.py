"""Learn from labelled texts which wording means which rule, without an outside encoder.

Texts and rules are sets of character grams, weighted by rarity.  A linear map takes the vector
of a text to that of its rule; as rules share their parts (an action, a device), what is learned
about one rule helps the others.  The map is a ridge regression: each task sums the products
of its own texts, and one small system of equations is solved in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import load_state, save_state
from . import matching

#: Grams that texts and rules are described by, the most frequent ones.  They bound the model's size.
TEXT_GRAMS, RULE_GRAMS = 1024, 512
#: Letters of the longest gram.
LONGEST = 3
#: Weight of small coefficients against small errors.
RIDGE = 0.5
PLACEHOLDER = r"\{[^}]*\}"


def _grams(text: Column) -> Column:
    """The different grams of up to ``LONGEST`` characters of a column; none if it is NULL or empty."""

    none = F.array().cast("array<string>")

    def of_size(text: Column, n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.substring(text, start, F.lit(n)))

    def of_all_sizes(text: Column) -> Column:
        return F.array_distinct(F.concat(*[of_size(text, n) for n in range(1, LONGEST + 1)]))

    # In an array of one, the text is made once and not again for every gram.
    return F.coalesce(F.element_at(F.transform(F.array(text), of_all_sizes), 1), none)


def text_grams(text: str) -> Column:
    """Grams of a text without its white space and case; every number counts as the same one."""
    return _grams(F.regexp_replace(F.regexp_replace(F.lower(text), r"(?U)\s+", ""), r"\p{Nd}+", "0"))


def rule_grams(rule: str) -> Column:
    """Placeholders of a rule, and the grams of what stands around them."""
    return F.array_union(F.regexp_extract_all(rule, F.lit(f"({PLACEHOLDER})")), _grams(F.regexp_replace(rule, PLACEHOLDER, "|")))


def _vocabulary(df: DataFrame, grams: str, side: str, most: int) -> pd.DataFrame:
    """The most frequent grams with their places in a vector and their weights."""
    counts = df.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    found = counts.orderBy(F.desc("n"), "gram").limit(most).toPandas()
    weight = np.log((df.count() + 1) / found["n"].to_numpy(dtype=float))
    return pd.DataFrame({"side": side, "gram": found["gram"], "place": np.arange(len(found)), "weight": weight})


def _unit_rows(grams: pd.Series, vocabulary: pd.DataFrame) -> np.ndarray:
    """One unit vector for each list of grams; zero if none of them is known."""
    place = dict(zip(vocabulary["gram"], vocabulary["place"]))
    known = [[place[g] for g in row if g in place] for row in grams]
    rows = np.zeros((len(grams), len(vocabulary)))
    rows[np.repeat(np.arange(len(known)), [len(k) for k in known]), np.array([p for k in known for p in k], dtype=int)] = 1
    rows *= vocabulary["weight"].to_numpy()
    norms = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows / np.where(norms > 0, norms, 1)


def fit_wording(texts: DataFrame, rules: DataFrame, path: str) -> str:
    """Learn from ``texts`` (``text``, ``rule_id``) and ``rules`` (``rule_id``, ``rule_text``), and save to ``path``.

    Each rule is also an example of its own wording, so rules without texts can be found.
    Texts whose rule is not in the catalogue, or that are NULL, are left out; repeated rows
    count each time.  Without any rule there is nothing to learn, which is an error.
    """
    spark = rules.sparkSession
    known = rules.where("rule_text is not null").groupBy("rule_id").agg(F.min("rule_text").alias("rule_text"))
    own = known.select(F.regexp_replace("rule_text", PLACEHOLDER, "").alias("text"), "rule_text")
    pairs = texts.where("text is not null").join(known, "rule_id").select("text", "rule_text").unionByName(own)
    pairs = pairs.select(text_grams("text").alias("x"), rule_grams("rule_text").alias("y"))
    xs = _vocabulary(pairs, "x", "text", TEXT_GRAMS)
    ys = _vocabulary(known.select(rule_grams("rule_text").alias("y")), "y", "rule", RULE_GRAMS)
    if xs.empty or ys.empty:
        raise ValueError("no rule with a wording to learn from")

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(xs), len(xs) + len(ys)))
        for pdf in batches:
            x = _unit_rows(pdf["x"], xs)
            total += x.T @ np.hstack([x, _unit_rows(pdf["y"], ys)])
        yield pd.DataFrame({"place": np.arange(len(xs)), "row": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": group["place"].iloc[:1], "row": [np.sum(np.stack(group["row"]), axis=0)]})

    # Few tasks make sums, so that their size does not grow with the texts.
    few = pairs.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = "place long, row array<double>"
    sums = few.mapInPandas(products, schema).groupBy("place").applyInPandas(add, schema).toPandas().sort_values("place")
    sums = np.stack(sums["row"])
    weights = np.linalg.solve(sums[:, : len(xs)] + RIDGE * np.eye(len(xs)), sums[:, len(xs) :])
    save_state(spark.createDataFrame(pd.concat([xs, ys])), f"{path}/grams")
    save_state(spark.createDataFrame(pd.DataFrame({"place": np.arange(len(xs)), "row": weights.tolist()}), schema), f"{path}/map")
    return path


def match_wording(
    spark: SparkSession, path: str, texts: DataFrame, rules: DataFrame, threshold: float = matching.DEFAULT_THRESHOLD, key: str = "text_id"
) -> DataFrame:
    """``key``, ``similarity`` to the best rule and its ``found`` id if that is at least ``threshold``.

    ``path`` holds what ``fit_wording`` learned.  The lower ``rule_order`` wins ties.  A text
    without any known gram, NULL and empty texts included, has no similarity and no rule.
    """
    grams = load_state(spark, f"{path}/grams").toPandas().sort_values("place")
    xs, ys = (grams[grams["side"] == side] for side in ("text", "rule"))
    weights = np.stack(load_state(spark, f"{path}/map").toPandas().sort_values("place")["row"])
    model = spark.sparkContext.broadcast((xs, ys, weights))

    def encode(side: str):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            xs, ys, weights = model.value
            for pdf in batches:
                vectors = _unit_rows(pdf["grams"], xs) @ weights if side == "text" else _unit_rows(pdf["grams"], ys)
                yield pdf.drop(columns="grams").assign(embedding=list(vectors))

        return run

    wordings = texts.select(key, text_grams("text").alias("grams")).mapInPandas(encode("text"), f"{key} bigint, embedding array<double>")
    catalogue = rules.select("rule_order", "rule_id", rule_grams("rule_text").alias("grams"))
    catalogue = catalogue.mapInPandas(encode("rule"), "rule_order bigint, rule_id string, embedding array<double>")
    best = matching.best_rule(wordings, catalogue, key=key, tie=1e-9)
    found = matching.accept_match(best, rules, threshold, out="found")
    # Rounding may lift a cosine above 1.
    capped = F.when(F.col("similarity") > 1, 1.0).otherwise(F.col("similarity"))
    return found.select(key, capped.alias("similarity"), "found")
