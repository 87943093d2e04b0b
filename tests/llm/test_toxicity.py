"""Test GRU gradients against finite differences and toxicity scores on held-out texts. Toxic words are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ballast.llm.gru import ForwardPass, init_weights
from ballast.llm.toxicity import (
    ModelDimensions,
    fit_toxicity_model,
    score_toxicity,
    train,
)
from ballast.llm.word_inputs import TokenizedTexts
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import table

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
WINDOW = ModelDimensions.window
STRIDE = ModelDimensions.stride


def make_toxic_text(seed: int, n_words: int) -> str:
    """Generate text with two toxic words, randomly suffixed so that only character-level features can detect them."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["zurkwit", "vyxrot"]) + prose(rng.random(), 1),
        )
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.6, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, learning=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [1, 8, 31, 32, 33, 56, 57, 500])
def test_sliding_windows_cover_each_text_without_crossing_boundaries(n_words):
    tokens = TokenizedTexts.of(
        pa.array(["", " ".join(f"w{i}" for i in range(n_words)), "Next, TEXT!"])
    )
    windows, offsets = tokens.windows(WINDOW, STRIDE)
    window_words = [
        [tokens.words[i].as_py() for i in window if i >= 0] for window in windows.T
    ]
    assert window_words[0] == [""] and window_words[offsets[2] :] == [["next", "text"]]
    text_windows = window_words[offsets[1] : offsets[2]]
    starts = range(0, len(text_windows) * STRIDE, STRIDE)
    assert text_windows == [
        [f"w{i}" for i in range(start, min(start + WINDOW, n_words))]
        for start in starts
    ]
    assert text_windows[-1][-1] == f"w{n_words - 1}"


@pytest.fixture(scope="module")
def ordered():
    """Return a trained model and held-out text pairs that differ only in word order, where "you zurkwit" is toxic."""
    phrases = ("zurkwit you", "you zurkwit")
    texts = [
        f"{prose(i, i % 23)} {phrase} {prose(i + 999, i % 17)}"
        for i in range(450)
        for phrase in phrases
    ]
    dimensions = ModelDimensions(
        window=16, stride=12, embedding=3, hidden=6, common_words=10, buckets=512
    )
    return (
        train(pa.array(texts[:700]), np.arange(700) % 2 == 1, 0.0, dimensions, 250, 0),
        texts[700:],
    )


def test_model_distinguishes_texts_by_word_order(ordered):
    model, held_out_texts = ordered
    assert (
        np.mean(
            (model.scores(pa.array(held_out_texts)) >= 0.5) == (np.arange(200) % 2 == 1)
        )
        >= 0.98
    )


def test_scores_match_naive_reference_implementation(ordered):
    model, held_out_texts = ordered
    weights, n = model.network, model.sizes.hidden

    def compute_head_outputs(vectors: list[np.ndarray], direction: int) -> np.ndarray:
        state, outputs = np.zeros(n), []
        for vector in vectors:
            input_proj = (
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0]
            )
            hidden_proj = weights["recurrent"][direction] @ state
            reset, update = (1 / (1 + np.exp(-input_proj - hidden_proj)))[
                : 2 * n
            ].reshape(2, n)
            state = update * state + (1 - update) * np.tanh(
                input_proj[2 * n :] + reset * hidden_proj[2 * n :]
            )
            outputs.append(weights["heads"][direction] @ state)
        return np.array(outputs)

    def score_window(window: list[str]) -> float:
        vectors = [
            model.vocabulary.lookup(pa.array([word])).vectors(model.embeddings)[0]
            for word in window
        ]
        assert all(vector.all() for vector in vectors)
        attention, values = (
            compute_head_outputs(vectors, 0)
            + compute_head_outputs(vectors[::-1], 1)[::-1]
        ).T
        return 1 / (
            1
            + np.exp(
                -np.average(values, weights=np.exp(attention)) - weights["offset"][0]
            )
        )

    texts = [*held_out_texts[:10], "unheard", prose(5, 200)]
    windows_by_text = [
        [words[i : i + 16] for i in range(0, max(1, len(words) - 4), 12)]
        for words in map(str.split, texts)
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        [max(map(score_window, windows)) for windows in windows_by_text], rel=1e-3
    )


def test_classifies_held_out_texts(spark):
    rows = [
        (i, make_toxic_text(i, 30 + i % 150) if i % 5 == 0 else prose(i, 30 + i % 150))
        for i in range(700)
    ]
    labels = [(i, None if i % 41 == 1 else int(i % 5 == 0)) for i in range(500)]
    extra_texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        f"{prose(1, 30_000)} {make_toxic_text(1, 5)}",
        rows[505][1].upper(),
        rows[505][1],
    ]
    docs_df = documents(
        spark, [*rows, *enumerate(extra_texts, 1000), (None, "no id"), rows[0]]
    )
    model = fit_toxicity_model(
        docs_df, table(spark, LABEL_SCHEMA, [*labels, (1000, 0), (None, 1)])
    )

    result = collect_by_id(score_toxicity(docs_df, model))
    assert (
        np.mean([result[i].predicted == (i % 5 == 0) for i in range(500, 700)]) >= 0.98
    )
    assert [result[1000 + i].predicted for i in range(len(extra_texts))] == [0] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [1, 1, 1]
    assert result[1000].score == pytest.approx(result[1001].score)
    assert result[505].score == pytest.approx(result[999 + len(extra_texts)].score)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in result.values()
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    result = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    ).collect()
    assert len({row.score for row in result}) == 1 and {
        row.predicted for row in result
    } == {predicted}


def test_handles_empty_training_texts_and_empty_dataframe(spark):
    docs_df = documents(spark, [(1, None), (2, "")])
    model = fit_toxicity_model(
        docs_df, table(spark, LABEL_SCHEMA, [(1, 0), (2, 1)]), n_steps=3
    )
    assert all(0 < row.score < 1 for row in score_toxicity(docs_df, model).collect())
    assert score_toxicity(documents(spark, []), model).collect() == []
