"""Test the compression-distance toxicity classifier on held-out data. The insults are made-up nonsense words."""

from random import Random

import pytest

from lendscope.llm.dictionaries import (
    encode_windows,
    make_gain_scorer,
    train_dictionaries,
)
from lendscope.llm.jobs import fit_toxicity, is_held_out, toxicity_scores
from lendscope.llm.toxicity import ToxicityModel
from lendscope.runtime import create_local_df
from tests.llm.support import (
    make_documents,
    extra_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import pairwise_auc, read_pandas

VOCABULARY = words("vocabulary", 400)
INSULTS = ["blorg", "zib", "snarfle", "gruk"]


def make_text(seed: int, is_toxic: bool, length: int = 120) -> str:
    rng = Random(seed)
    tokens = rng.choices(VOCABULARY, k=length) + rng.choices(
        INSULTS, k=is_toxic * (3 + length // 100)
    )
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(n, make_text(n, n % 5 == 0)) for n in range(300)]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (0, 0),
        (None, 1),
        (301, None),
        (302, 0),
        (303, 7),
        (999, 1),
    ]
    documents = make_documents(
        spark, [*rows, rows[1], (None, "x"), (301, "y"), (302, None), (303, "")]
    )
    return with_conflicting_columns(documents), with_conflicting_columns(
        make_labels(spark, labels)
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_classifies_held_out_documents(spark, medium_dir):
    scored = toxicity_scores(spark, medium_dir).toPandas()
    assert sorted(scored.doc_id) == sorted(read_pandas(medium_dir, "documents").doc_id)
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    held_out = scored[scored.held_out].merge(read_pandas(medium_dir, "labels"))
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.005


def test_model_is_independent_of_held_out_labels_and_partitioning(corpus, model):
    documents, labels = corpus
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out(labels.doc_id).cast("int"))
    )
    assert fit_toxicity(documents.repartition(5), flipped_labels) == model


def test_scores_full_text_and_treats_edge_cases_as_non_toxic(spark, model):
    long_text = make_text(1, False, 20_000)
    clean = [None, "", "?!", make_text(1000, False), long_text]
    toxic = [
        make_text(1000, True),
        make_text(1000, True).upper(),
        f"{long_text} {make_text(1001, True, 6000)}",
    ]
    documents = with_conflicting_columns(
        make_documents(spark, enumerate(clean + toxic))
    )
    scored = model.score(documents)
    assert [row.predicted for row in sorted(scored.collect())] == [0] * len(clean) + [
        1
    ] * len(toxic)
    assert extra_columns_preserved(scored, "score")
    filtered_df = model.drop_toxic(documents)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean))
    ) and extra_columns_preserved(filtered_df)


def test_empty_training_set_predicts_non_toxic(spark):
    empty_model = ToxicityModel.fit(make_documents(spark, []), make_labels(spark, []))
    assert empty_model.score(make_documents(spark, [(1, "blorg")])).first()[2:] == (
        0.5,
        0,
    )
    assert empty_model.score(make_documents(spark, [])).collect() == []


def test_training_on_only_non_toxic_labels_drops_no_documents(spark, corpus):
    documents, labels = corpus
    single_class_model = ToxicityModel.fit(
        documents, labels.where("toxic = 0"), sample_windows=20
    )
    assert single_class_model.drop_toxic(documents).count() == documents.count()


@pytest.mark.parametrize("n_texts, size", [(30, 16 << 10), (3000, 8 << 10)])
def test_only_windows_with_insults_compress_better_with_toxic_dictionary(n_texts, size):
    clean, toxic = (
        [w for n in range(n_texts) for w in encode_windows(make_text(n, t), 32)]
        for t in (False, True)
    )
    dictionaries = train_dictionaries(clean, toxic, size)
    score_gain = make_gain_scorer(dictionaries)
    assert len(dictionaries[0]) < len(dictionaries[1]) < 2 * size
    assert sum(map(score_gain, encode_windows(make_text(-1, False, 1000), 32))) == 0
    assert all(
        score_gain(*encode_windows(f"{make_text(-2, False, 20)} {insult}", 32)) >= 3
        for insult in INSULTS
    )
