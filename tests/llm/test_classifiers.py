"""Test the quality and toxicity models for numerical correctness, held-out recall and edge cases."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from leafstack.llm import gru
from leafstack.llm.corpus import read_corpus_table, read_documents
from leafstack.llm.quality import (
    LineCrf,
    Lines,
    forward_backward,
    score_quality,
    train_quality_model,
)
from leafstack.llm.queries import read_training_labels
from leafstack.llm.toxicity import Tokens, score_toxicity, train_toxicity_model
from leafstack.llm.training import is_held_out, sample_labelled_docs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

MODELS = {
    "quality": (train_quality_model, score_quality),
    "toxic": (train_toxicity_model, score_toxicity),
}


def make_labels(spark, name, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {name} int")


def numeric_gradient(loss_fn, values):
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        values[index] += 1e-6
        loss_plus = loss_fn()
        values[index] -= 2e-6
        gradient[index] = (loss_plus - loss_fn()) / 2e-6
        values[index] += 1e-6
    return gradient


def test_forward_backward_marginals_match_brute_force():
    unary_scores = np.array([0.3, -2.0, 1.1, 0.4, -0.7, 2.0])
    coupling = 0.9
    good_probs, agreement_probs = forward_backward(
        unary_scores, coupling, np.array([0, 0, 5, 6])
    )
    labellings = np.array(list(product((0, 1), repeat=5)))
    same_as_previous = labellings[:, 1:] == labellings[:, :-1]
    weights = np.exp(
        labellings @ unary_scores[:5] + coupling * same_as_previous.sum(axis=1)
    )
    assert good_probs == pytest.approx(
        [*(weights @ labellings / weights.sum()), 1 / (1 + np.exp(-2))]
    )
    assert agreement_probs == pytest.approx(
        [0, *(weights @ same_as_previous / weights.sum()), 0]
    )


def test_crf_gradients_match_finite_differences():
    texts = [
        "One line.\nand 2 more\n\n$$$ ###",
        "Alone",
        "a a a a\na a a a\nThe end is near.",
    ]
    lines = Lines.of(pa.array(texts))
    labels = np.array([1, 0, 0])
    model = LineCrf.untrained(
        lines.features.mean(axis=0), lines.features.std(axis=0) + 0.05
    )
    model.weights["lines"] += np.random.default_rng(0).normal(
        0, 0.2, model.weights["lines"].shape
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.judge(lines)[2])).mean()

    for name, gradient in model.gradients(lines, labels).items():
        assert gradient == pytest.approx(
            numeric_gradient(compute_loss, model.weights[name]), abs=1e-5
        )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.6, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_gradients = np.array([1.0, -0.5])
    gradients, input_gradients = gru.Pass(
        weights, inputs, mask, training=True
    ).backward(logit_gradients)
    for values, gradient in [
        (inputs, input_gradients),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        expected = numeric_gradient(
            lambda: gru.Pass(weights, inputs, mask).logits @ logit_gradients, values
        )
        assert gradient == pytest.approx(expected, abs=1e-6)


def test_windows_overlap_and_cover_every_word():
    tokens = Tokens.of(pa.array(["a b c d e f g h", None, "“I”—j…"]))
    text_indices, windows = tokens.windows(4, 3)
    assert text_indices.tolist() == [0, 0, 0, 2]
    assert windows.T.tolist() == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [8, 9, -1, -1],
    ]


@pytest.mark.parametrize(("label", "cut"), [("quality", 0.3), ("toxic", 0.5)])
def test_held_out_recall_is_high_for_both_classes(spark, samples, label, cut):
    data_dir, (train, score) = str(samples / "sf0.1"), MODELS[label]
    docs_df = read_documents(spark, data_dir)
    scored_df = score(
        docs_df.filter(is_held_out()),
        train(docs_df, read_training_labels(spark, data_dir)),
    )
    is_correct = ((col("score") >= cut) == (col(label) == 1)).cast("int")
    recall_df = (
        scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .groupBy(label)
        .agg(avg(is_correct))
    )
    recall = dict(recall_df.collect())
    # The toxic recall target is lower because 5% of documents labelled toxic contain no toxic word.
    assert recall[0] > 0.99 and recall[1] > (0.9 if label == "toxic" else 0.99)


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    # "grumblefox" is a made-up insult.
    texts = [
        generate_text(n, 40, 300)
        + (f" grumblefox{n} " if n % 2 else " ")
        + generate_text(-n - 1, 40, 300)
        for n in range(120)
    ]
    model = train_toxicity_model(
        documents(spark, texts), make_labels(spark, "toxic", [0, 1] * 60)
    )
    long_text = generate_text("long", 30_000, 300)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} GRUMBLEFOXES!"])
    )
    assert clean_score < 0.5 < toxic_score


def test_detects_low_quality_line_among_good_lines(spark):
    def make_sentence(seed):
        return f"The {generate_text(seed, 12)} is here."

    # Synthetic low-quality line.
    junk_line = (
        "$$$ ### | %%% *** | &&& ### $$$ | %%% *** | &&& ### $$$ | %%% *** | &&& ###"
    )
    texts = [
        "\n".join(
            junk_line if (k == 2) == (n % 2 == 1) else make_sentence(n + k)
            for k in range(5)
        )
        for n in range(80)
    ]
    model = train_quality_model(
        documents(spark, texts), make_labels(spark, "quality", [0, 1] * 40)
    )
    mixed_text = f"{make_sentence(500)}\n{make_sentence(501)}\n\n{junk_line}\n{make_sentence(502)}"
    [row] = score_quality(documents(spark, [mixed_text]), model).collect()
    assert [line_score > 0.5 for line_score in row.line_scores] == [
        True,
        True,
        False,
        True,
    ]
    assert row.score > 0.5


@pytest.mark.parametrize("label", MODELS)
def test_training_and_scoring_handle_edge_case_rows(spark, label):
    (train, score), rows = MODELS[label], make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    model = train(
        docs_df,
        make_labels(spark, label, [0, 1, 1, None, 7, *[0, 1] * 7, None, None, 1]),
        steps=5,
    )
    scores = score(docs_df, model).collect()
    assert sort_rows((row.doc_id,) for row in scores) == sort_rows(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.score for row in scores if row.doc_id in (0, 1, 2)} == {0}


@pytest.mark.parametrize(("label", "passes"), [("quality", True), ("toxic", False)])
def test_model_trained_on_empty_input_rejects_no_documents(spark, label, passes):
    train, score = MODELS[label]
    model = train(documents(spark, []), make_labels(spark, label, []))
    assert score(documents(spark, []), model).count() == 0
    assert {
        row.score > 0.5
        for row in score(documents(spark, EDGE_CASE_TEXTS[3:]), model).collect()
    } == {passes}


def test_sampling_respects_size_limits_and_deduplicates(spark):
    texts = [generate_text(seed, 20) for seed in range(30)] + [
        generate_text("copied", 20)
    ] * 10
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, "toxic", [0] * 30 + [1] * 10)
    sample = sample_labelled_docs(
        docs_df, labels_df, "toxic", max_docs=20, max_bytes=10**6
    )
    assert (np.bincount(sample.labels).tolist(), sample.base_rate) == ([10, 1], 0.25)
    assert (
        0
        < sum(
            map(
                len,
                sample_labelled_docs(
                    docs_df, labels_df, "toxic", 20, max_bytes=500
                ).texts.to_pylist(),
            )
        )
        <= 500
    )
