import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_what_they_should(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    junk = spark.createDataFrame([(10**6, None), (10**6 + 1, "12 34 !")], "doc_id long, text string")
    docs = docs.unionByName(junk, allowMissingColumns=True)
    seen = [docs]
    for _, stage in corpus_pipeline.STAGES:
        seen.append(stage(spark, seen[-1], "").cache())
        seen[-1].count()
    assert all(later.columns == docs.columns for later in seen[:-1])
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in seen]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert not {10**6, 10**6 + 1} & ids[1] and len(ids[2]) > 100
    assert seen[-1].groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_run_writes_every_stage(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_repeated_rows_and_rows_without_id_keep_one_copy(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0)
    # Texts made up for this test.
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(1, text("twice")), (1, text("twice")), (2, text("copied")), (None, text("copied"))]
    rows += [(None, text("unnamed")), (None, text("unnamed")), (None, text("single")), (3, text("third")), (3, text("other"))]
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "").cache()
    expected = [(1, "twice"), (2, "copied"), (3, "other"), (3, "third"), (None, "single"), (None, "unnamed")]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=order) == [(i, text(n)) for i, n in expected]
    mixed = corpus_pipeline.mix_to_weights(spark, left, "")
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=order) == [(i, text(n)) for i, n in expected]


def test_unlabelled_corpus_is_kept(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(20)
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    junk = spark.createDataFrame([(10**6, None), (10**6 + 1, "12 34 !")], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(junk, allowMissingColumns=True), "")
    lettered = {r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")}
    assert lettered and {r.doc_id for r in kept.collect()} == lettered


def test_found_languages_decide_the_sequences(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0)
    # Texts made up for this test; the last two have no language yet.
    english, german = "the weather is nice and the children play there", "das Wetter ist schön und die Kinder spielen dort"
    rows = [(1, english, "en"), (2, german, "de"), (3, "the children play and the weather is nice", None)]
    rows += [(4, "die Kinder spielen und das Wetter ist schön", None)]
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string"), allowMissingColumns=True)
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.keep_known_languages(spark, docs, ""), "").collect()
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, set()).add(row.doc_id)
    assert sorted(map(sorted, sequences.values())) == [[1, 3], [2, 4]]
