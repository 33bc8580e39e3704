"""Matching wordings to rules by what labelled texts teach."""

import tempfile

import pytest
from pyspark.sql import functions as F
from tabsmith.operators.wording import fit_wording, match_wording, text_grams
from tabsmith.plans.requests import text_matcher_training_job

# Made-up commands: two actions and some devices; nobody has shut the roof yet.
RULES = [("1", "{open}window", 1), ("2", "{close}window", 2), ("3", "{open}roof", 3), ("4", "{close}roof", 4), ("5", "{open}roof", 5)]
TEXTS = [("please open the window", "1"), ("open window now", "1"), ("shut the window", "2"), ("shut window please", "2"), ("open the roof", "3"), (None, "1"), ("open it", "99")]
for device in ["radio", "light", "heater", "mirror"]:
    for action, word in [("open", "open"), ("close", "shut")]:
        rule = f"{action}-{device}"
        RULES.append((rule, f"{{{action}}}{device}", len(RULES) + 1))
        TEXTS += [(f"{word} the {device}", rule), (f"please {word} {device}", rule)]


@pytest.fixture(scope="module")
def matcher(spark):
    rules = spark.createDataFrame(RULES, "rule_id string, rule_text string, rule_order long")
    texts = spark.createDataFrame(TEXTS, "text string, rule_id string")
    path = fit_wording(texts, rules, tempfile.mkdtemp(prefix="wording-") + "/matcher")

    def match(*wordings, threshold=0.0):
        rows = spark.createDataFrame(list(enumerate(wordings)), "text_id long, text string")
        found = match_wording(spark, path, rows, rules, threshold).orderBy("text_id").collect()
        return [(r.found, r.similarity) for r in found]

    return match


def test_learned_actions_carry_over_to_other_devices(matcher):
    found = matcher("open window", "SHUT  the Window", "open the roof", "shut the roof")
    # No text with rule 4 was seen; rules 3 and 5 are the same, and the first one wins.
    assert [rule for rule, _ in found] == ["1", "2", "3", "4"]
    assert all(s <= 1 for _, s in found)


def test_case_space_and_unknown_characters(matcher):
    (a, b, *unknown) = matcher("open window", " O PEN\tWINDOW\n", "", None, "漢字")
    assert a[0] == b[0] and a[1] == pytest.approx(b[1])
    assert unknown == [(None, None)] * 3
    assert matcher("shut open", threshold=1.1)[0][0] is None


def test_a_text_is_cleaned_once_for_all_its_grams(spark, capsys):
    texts = spark.range(2).select(F.when(F.col("id") > 0, F.concat(F.lit(" Ab"), F.col("id").cast("string"))).alias("text"))
    grams = texts.select(text_grams("text").alias("grams"))
    assert sorted(map(tuple, (r.grams for r in grams.collect()))) == [(), ("a", "b", "0", "ab", "b0", "ab0")]
    grams.explain()
    assert capsys.readouterr().out.count("lower(") == 1
