"""What each stage of the corpus pipeline keeps and changes, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the house of a friend was near this river", "de": "das haus eines freundes war nahe an diesem fluss"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def _docs(spark, texts):
    rows = [(i, t, "de" if i % 4 == 0 else "en", "web" if i % 3 else "book", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(n):
    rng = random.Random(6)
    return [" ".join(rng.choice(WORDS["de" if i % 4 == 0 else "en"].split()) + rng.choice(["", "", "n"]) for _ in range(40)) for i in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = "seven quick foxes jumped over nine lazy dogs before breakfast today"
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


def test_texts_without_letters_go(spark, tables):
    docs = _docs(spark, [*_texts(40), None, "", "123 !?", "  "])
    kept = corpus_pipeline.keep_known_languages(spark, docs, tables[0])
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_one_of_near_copies_stays(spark, tables):
    texts = _texts(20)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, _docs(spark, [*texts, texts[3], texts[3], texts[7].upper()]), tables[0])
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_benchmark_passages_are_cut(spark, tables):
    folder, passage = tables
    docs = _docs(spark, [f"before {passage} after", passage.upper(), "nothing here", "", None])
    kept = {r.doc_id: r for r in corpus_pipeline.cut_benchmark_passages(spark, docs, folder).collect()}
    assert {i: r.text for i, r in kept.items()} == {0: "before  after", 2: "nothing here", 3: "", 4: None}
    assert kept[0].n_chars == len("before  after") and kept[0].found == "clash"


def test_personal_values_are_replaced(spark, tables):
    texts = ["mail jo.81@mail.example now", "nothing here", None]  # made-up address
    new = {r.doc_id: r.text for r in corpus_pipeline.replace_personal_values(spark, _docs(spark, texts), tables[0]).collect()}
    assert "jo.81" not in new[0] and new[0].endswith("@mail.example now") and (new[1], new[2]) == (texts[1], None)


def test_small_sources_are_repeated(spark, tables):
    docs = _docs(spark, _texts(900))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, tables[0])
    shares = {name: n / 900 for name, n in mixed.groupBy("source").count().collect()}
    assert set(docs.columns) <= set(mixed.columns) and shares["book"] > 1 / 3 and 0.8 < sum(shares.values()) < 1.2


def test_empty_tables_pass_every_stage(spark, tables):
    docs = _docs(spark, _texts(4)).limit(0)
    assert [stage(spark, docs, tables[0]).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
