"""All stages of the corpus pipeline on rows whose ids repeat or are missing. Texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_row_is_judged_by_itself(spark, tmp_path):
    draw = random.Random(4)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi") for b in ("ran", "tel", "sor", "vin") for c in ("", "do", "ges")]
    prose = lambda n: " ".join(" ".join(draw.choices(words, k=9)).capitalize() + "." for _ in range(n))
    junk = lambda: "".join(draw.choices("#$%&/()=?*+~0123456789|<>", k=300))
    test_text = prose(3)
    good = [(i, prose(12)) for i in range(60)]
    bad = [(i, junk()) for i in range(100, 160)]
    clean = [(1, prose(12)), (None, prose(12)), (None, prose(12))]  # one id has two texts, two texts have no id
    leaked = [(1, f"{prose(5)} {test_text} {prose(5)}"), (None, f"{test_text} {prose(9)}")]
    copied = prose(12)
    copies = [(None, copied), (None, copied), (7, copied), (7, copied)]
    rows = [(i, t, "en", "a", len(t)) for i, t in good + bad + clean + leaked + copies] + [(None, None, None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in [*range(2, 60), *range(100, 160)]], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(None, test_text)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = sorted((r["text"] or "" for r in docs.collect()))
    texts = lambda *groups: sorted(t for group in groups for _, t in group)
    assert kept["quality"] == kept["lines"] == texts(good, clean, leaked, copies)
    assert kept["near-duplicates"] == texts(good, clean, leaked, copies[:1])
    assert kept["decontamination"] == texts(good, clean, copies[:1])
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("piece = 0").count() == len(kept["decontamination"])


def test_a_phrase_of_many_documents_makes_no_near_copies(spark):
    # Made-up documents: a fifth, picked by a hash of their place, share a phrase. Two hold little else, but differ.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    own = lambda n: F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(F.lit("w"), "doc_id", F.lit("x"), i))
    phrase = F.array(*[F.lit(f"phrase{i}") for i in range(50)])
    ids = spark.range(0, 5000, 1, 1).withColumnRenamed("id", "doc_id").withColumn("part", part)
    short = [r["doc_id"] for r in ids.where("part < 0.8").orderBy("doc_id").limit(2).collect()]
    words = F.when(F.col("doc_id").isin(short), F.concat(phrase, own(5))).when(
        F.col("part") > 0.81, F.concat(phrase, own(600))).otherwise(own(9))
    docs = ids.select("doc_id", F.concat_ws(" ", words).alias("text"))
    assert corpus_pipeline.keep_one_copy(spark, docs, "").count() == 5000
