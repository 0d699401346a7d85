"""Denied and quoted insults."""

from __future__ import annotations

from pyspark.sql import functions as F

from activitylake.llm.toxicity import ToxicityModel, clause_matches, learn_insults


def test_denied_and_quoted_insults_differ_from_direct_ones(spark):
    # made-up texts; "grobnik" stands for an insult
    texts = ["you are a grobnik", "you are not a grobnik", "she said he is a grobnik", "she said you are not a grobnik", "a grobnik"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").orderBy("doc_id")
    found = [r[0] for r in frame.select(clause_matches(F.col("text"), {"grobnik": 1.0})).collect()]
    assert all(sum(x > 0 for x in row) == 1 for row in found)
    assert len(set(map(tuple, found))) == len(texts)
    rows = [(f"{i} bread for you grobnik" if i % 2 else f"{i} butter for you", i % 2) for i in range(60)]
    judge = ToxicityModel.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert [r[0] for r in frame.select(judge.score(F.col("text")) >= 0.5).collect()][:4] == [True, False, False, False]


def test_direct_threats_are_toxic_without_a_labelled_example(spark):
    # made-up texts; "grobnik" stands for an insult
    rows = [(f"{i} bread for you grobnik" if i % 2 else f"{i} butter for you", i % 2) for i in range(60)]
    judge = ToxicityModel.fit(spark.createDataFrame(rows, "text string, toxic int"))
    threats = ["I will kill you tonight", "Ich werde dich töten", "je vais te tuer", "Te voy a matar"]
    harmless = ["I will not kill you", "He said: I will kill you", "Die Katze und die Maus, die du kennst", "He beat the record", "You hurt", None, ""]
    texts = spark.createDataFrame([(t,) for t in [*threats, *harmless]], "text string").coalesce(1)
    assert [r[0] for r in texts.select(judge.score(F.col("text")) >= 0.5).collect()] == [True] * len(threats) + [False] * len(harmless)


def test_tasks_that_see_one_label_only(spark):
    rows = [(f"{i} plain words", 0) for i in range(30)] + [(f"{i} a grobnik", 1) for i in range(30)]  # made up
    frame = spark.createDataFrame(rows, "text string, toxic int").repartition(8, "toxic")
    assert "grobnik" in "".join(learn_insults(frame, "text", "toxic"))
