"""Tests for the toxicity and quality classifiers on held-out and edge-case documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from probewatch.llm import queries
from probewatch.llm.documents import sample_labelled_documents
from probewatch.llm.quality import (
    QualityTrainingConfig,
    fit_quality_model,
    with_quality,
)
from probewatch.llm.tables import read_corpus_table
from probewatch.llm.toxicity import (
    ToxicityModel,
    fit_tagger,
    fit_toxicity_model,
    with_toxicity,
)
from tests.builders import make_df
from tests.comparison import as_tuples, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_dirty_data,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def compute_held_out_f1(spark, data_dir, score_query, labelling, rare):
    labels = read_corpus_table(spark, data_dir, "labels")
    actual = F.col(labelling.column) == rare
    predicted = F.col("predicted") == rare
    f1 = (
        2
        * F.count_if(actual & predicted)
        / (F.count_if(actual) + F.count_if(predicted))
    )
    return (
        score_query(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .select(f1)
        .first()[0]
    )


def test_toxicity_held_out_f1_exceeds_threshold(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert (
        compute_held_out_f1(
            spark, data_dir, queries.toxicity_scores, queries.TOXICITY, rare=1
        )
        > 0.95
    )


def test_quality_held_out_f1_exceeds_threshold(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert (
        compute_held_out_f1(
            spark, data_dir, queries.quality_scores, queries.QUALITY, rare=0
        )
        > 0.93
    )


@pytest.mark.parametrize("labelling", [queries.TOXICITY, queries.QUALITY])
def test_training_labels_exclude_held_out_set(spark, data_root, labelling):
    training_labels = labelling.training_labels(spark, f"{data_root}/sf0.001")
    assert as_tuples(training_labels.select(labelling.held_out()).distinct()) == [
        (False,)
    ]


def test_toxic_spans_cover_phrases_learned_from_token_labels(spark):
    # The insults are synthetic. "old" is toxic only after "zorg".
    toxic_tokens = [
        ("you", False),
        ("zorg", True),
        ("old", True),
        ("blërb", True),
        ("today", False),
    ]
    clean_tokens = [("the", False), ("old", False), ("house", False)]
    clean_tokens += [(None, True), ("", True), ("x", None)]
    rows = [(toxic_tokens,), (clean_tokens,)] * 60 + [(None,), ([],)]
    tagged_df = spark.createDataFrame(
        rows, "tokens array<struct<token: string, toxic: boolean>>"
    )
    texts = ["😀 You “ZORG, old BLËRB” today", "the old house"]
    scored_df = with_toxicity(
        make_documents(spark, texts), ToxicityModel(fit_tagger(tagged_df))
    )
    toxic, clean = scored_df.orderBy("doc_id").collect()
    assert [texts[0][start:end] for start, end in toxic["toxic_spans"]] == [
        "ZORG, old BLËRB"
    ]
    assert toxic["score"] > 0.99
    assert (clean["score"], clean["toxic_spans"]) == (0.0, [])


def test_learns_stems_from_document_labels_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{generate_text(rng, 20)} zorgl{generate_text(rng, 1)} {generate_text(rng, 20)}"
        for _ in range(40)
    ]
    texts = (
        toxic_texts
        + [f"{toxic_texts[0]} lighthouse"] * 30
        + [generate_text(rng, 40) for _ in range(200)]
    )
    labels = make_df(
        spark, [(n, int(n < 70)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels)

    eval_texts = [
        "a zorglish word",
        "a lighthouse",
        f"{generate_text(rng, 50_000)} zorgly",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = with_toxicity(with_dirty_data(make_documents(spark, eval_texts)), model)
    toxic_df = scored_df.filter("score >= 0.7")
    assert_rows(toxic_df.select("doc_id", "`odd.name`"), [(0, "mine"), (2, "mine")])
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(eval_texts) + 3


def test_word_seen_in_long_clean_texts_is_toxic_only_at_high_density(spark):
    rng = random.Random(2)

    def make_text(n_insults, gap):
        return " ".join(
            f"{generate_text(rng, gap + rng.randrange(8))} zorg"
            for _ in range(n_insults)
        )

    texts = [make_text(4, 10) for _ in range(40)] + [
        make_text(4, 800) for _ in range(40)
    ]
    texts += [generate_text(rng, 60) for _ in range(150)]
    labels = make_df(
        spark, [(n, int(n < 40)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, texts), labels)

    padded_text = (
        f"{generate_text(rng, 20_000)} {make_text(5, 10)} {generate_text(rng, 20_000)}"
    )
    scored_df = with_toxicity(
        make_documents(spark, [make_text(5, 10), padded_text, make_text(8, 3500)]),
        model,
    )
    assert_rows(scored_df.filter("score >= 0.7").select("doc_id"), [(0,), (1,)])


def test_quality_model_detects_repetition_in_unseen_words(spark):
    rng = random.Random(1)

    def make_repetitive_text():
        return " ".join(
            word for word in generate_text(rng, 8).split() for _ in range(6)
        )

    texts = [generate_text(rng, 50) for _ in range(80)] + [
        make_repetitive_text() for _ in range(20)
    ]
    labels = make_df(
        spark,
        [*((n, int(n < 80)) for n in range(100)), (0, None), (None, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(with_dirty_data(make_documents(spark, texts)), labels)

    scored_df = with_quality(
        with_dirty_data(
            make_documents(
                spark,
                [make_repetitive_text(), generate_text(rng, 50), *EDGE_CASE_TEXTS],
            )
        ),
        model,
    )
    scores = dict(as_tuples(scored_df.select("doc_id", "score")))
    assert scores[0] < 0.3 < scores[1]
    assert scores[2] == scores[3] == scores[None]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_TEXTS) + 5


def test_empty_labels_produce_neutral_scores(spark):
    docs = make_documents(spark, ["some text", None])
    labels = make_df(spark, [], LABELS_SCHEMA)
    quality_model = fit_quality_model(docs, labels, QualityTrainingConfig())
    toxicity_model = fit_toxicity_model(docs, labels)
    assert_rows(with_quality(docs, quality_model).select("score"), [(0.5,), (0.5,)])
    assert_rows(with_toxicity(docs, toxicity_model).select("score"), [(0.0,), (0.0,)])
    assert with_toxicity(
        with_quality(make_documents(spark, []), quality_model), toxicity_model
    ).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents(spark, map(str, range(50)))
    labels = make_df(spark, [(n, n % 2) for n in range(500)], LABELS_SCHEMA)
    sample = as_tuples(sample_labelled_documents(docs, labels, 10))
    assert len(sample) == 10
    assert_rows(
        sample_labelled_documents(docs.repartition(7), labels.repartition(3), 10),
        sample,
    )
