"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.llm import language
from starload.llm.common import read_table
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    found = language.document_languages(spark, folder)
    docs = read_table(spark, folder, "documents")
    judged = found.join(docs, "doc_id").where("held_out AND length(text) >= 40")
    right = judged.where(F.col("lang") == F.col("lang_pred")).count()
    assert found.count() == docs.count()
    assert right / judged.count() > 0.97
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert kept.count() > 0.98 * docs.count()


def test_odd_texts(spark, odd_documents, no_documents):
    samples = language.language_samples(read_table(spark, data_dir("sf0.01"), "documents"))
    got = language.with_language(odd_documents, samples).collect()
    assert len(got) == odd_documents.count()
    for r in got:
        assert 0 <= r.score <= 1
        if not (r.text or "").strip():
            assert (r.lang_pred, r.score, r.accepted) == ("und", 0.0, False)
    assert language.with_language(no_documents, samples).count() == 0
    assert language.language_samples(no_documents) == {}
    unlearned = language.with_language(odd_documents, {}).collect()
    assert {r.lang_pred for r in unlearned} == {"und"}


def test_samples_are_bounded(spark):
    samples = language.language_samples(read_table(spark, data_dir("sf0.1"), "documents"))
    most = 4 * language.SAMPLE_CHARS * language.SAMPLE_TEXTS
    assert len(samples) == 4 and all(0 < len(s) <= most for s in samples.values())


def test_a_language_of_one_repeated_text_is_learned(spark):
    text = "Das Boot lag still im Hafen und niemand wollte mit dem alten Netz hinaus auf die See fahren."
    rows = spark.range(5_000).select(F.lit(text).alias("text"), F.lit("de").alias("lang"))
    assert language.language_samples(rows).keys() == {"de"}


def test_nothing_to_learn_from_is_an_error(documents, no_documents):
    with pytest.raises(ValueError, match="learn"):
        language.keep_known_languages(documents([(1, "A text without a language.", None, "a")]))
    assert language.keep_known_languages(no_documents).count() == 0
