"""Toxicity scores from a bidirectional GRU with attention pooling over words and their characters.

The network scores overlapping windows of words, and a text is as toxic as its worst window.
Labels mark whole texts, so each training step learns from each text's worst window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length

from ballast.llm.arrays import concat_ranges
from ballast.llm.frames import sample_by_label, with_computed_columns
from ballast.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from ballast.llm.word_inputs import TokenizedTexts, Vocabulary, build_vocabulary

_TEXTS_PER_CLASS_AND_STEP = 16
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.005
# Rows that many rare words share learn slowly, or they would just memorize the labelled texts.
_BUCKET_LEARNING_RATE = 0.0005
_COMMON_SPREAD, _OTHER_SPREAD = 0.2, 0.02
_WINDOWS_PER_PASS = 1024


@dataclass(frozen=True)
class ModelDimensions:
    """The network's sizes. A word and its characters each give ``embedding`` numbers.

    Windows hold ``window`` words and start every ``stride``. Beside all signs of toxicity, the
    ``common_words`` have embeddings of their own; other words, and other n-grams, share ``buckets``.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 4
    hidden: int = 8
    common_words: int = 64
    buckets: int = 1 << 14

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("a stride longer than the window would skip words")


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has a row per row of the vocabulary."""

    sizes: ModelDimensions
    vocabulary: Vocabulary
    embeddings: np.ndarray
    network: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        tokens = TokenizedTexts.of(texts)
        windows, offsets = tokens.windows(self.sizes.window, self.sizes.stride)
        vectors = self.vocabulary.lookup(tokens.words).vectors(self.embeddings)
        return sigmoid(
            np.maximum.reduceat(
                _compute_logits(self.network, vectors, windows), offsets[:-1]
            ).astype(float)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    sample_per_class: int = 2000,
    bytes_per_class: int = 8 << 20,
    sizes: ModelDimensions = ModelDimensions(),
    n_steps: int = 250,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on whole texts: at most ``sample_per_class`` ids and ``bytes_per_class`` of each label.

    Null labels are ignored, a null text is empty, and near copies count once. Scores are adjusted to
    the share of toxic rows among all labels. Without examples of both labels, every text gets the
    same score: above 0.5 if only toxic ones were seen, else below.
    """
    sample = sample_by_label(
        docs,
        labels,
        label_col,
        per_class=sample_per_class,
        id_col=id_col,
        text_col=text_col,
    )
    so_far = (
        Window.partitionBy("label")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = sample.filter(octet_length("text") <= bytes_per_class)
    sample = sample.withColumn("n_bytes", F.sum(octet_length("text") + 1).over(so_far))
    rows = sample.filter(col("n_bytes") <= bytes_per_class + 1).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("n_bytes", "ascending")])
    label = col(label_col).cast("int")
    n_clean, n_toxic = labels.agg(count_if(label == 0), count_if(label == 1)).first()
    prior_log_odds = float(np.log((n_toxic + 1) / (n_clean + 1)))
    return train(
        rows["text"].combine_chunks(),
        rows["label"].to_numpy() == 1,
        prior_log_odds,
        sizes,
        n_steps,
        seed,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 from a score of 0.5 on.

    Each row is scored alone, on all windows of its text, so repeated rows score alike. A null text
    scores as the empty text: one window without words. Input columns of the two names are replaced,
    and an empty table gives no rows.
    """
    scored = with_computed_columns(
        docs, "score DOUBLE", lambda texts: [model.scores(texts)], col(text_col)
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    prior_log_odds: float,
    sizes: ModelDimensions,
    n_steps: int,
    seed: int,
) -> ToxicityModel:
    """Fit embeddings and network by Adam on batches that hold both labels equally."""
    random = np.random.default_rng(seed)
    network = init_weights(2 * sizes.embedding, sizes.hidden, random)
    if is_toxic.all() or not is_toxic.any():
        network["heads"][:], network["offset"][:] = 0, 2 if is_toxic.any() else -2
        return ToxicityModel(
            sizes,
            Vocabulary((), np.zeros(0, np.uint64), 1),
            np.zeros((2, sizes.embedding)),
            network,
        )

    tokens = TokenizedTexts.of(texts)
    classes = np.array([tokens.originals(~is_toxic), tokens.originals(is_toxic)])
    vocabulary, evidence = build_vocabulary(
        tokens, classes, sizes.common_words, sizes.buckets
    )
    kind = np.repeat(
        range(4),
        [len(vocabulary.words), sizes.buckets, len(vocabulary.grams), sizes.buckets],
    )
    spread = np.where((kind == 0) & (evidence == 0), _COMMON_SPREAD, _OTHER_SPREAD)[
        :, None
    ]
    embeddings = random.normal(0, spread, (len(kind), sizes.embedding)).astype(
        np.float32
    )
    # An embedding starts from its evidence, so that even a few labels lead to the words that matter.
    embeddings[:, 0] += evidence / 4

    windows, offsets = tokens.windows(sizes.window, sizes.stride)
    row_rates = np.where(kind % 2, _BUCKET_LEARNING_RATE, _EMBEDDING_RATE).astype(
        np.float32
    )[:, None]
    adam = Adam(
        network | {"embeddings": embeddings},
        dict.fromkeys(network, _NETWORK_RATE) | {"embeddings": row_rates},
    )
    targets = np.repeat(np.float32([0, 1]), _TEXTS_PER_CLASS_AND_STEP)
    for step in range(n_steps):
        batch = np.concatenate(
            [
                random.choice(np.flatnonzero(marks), _TEXTS_PER_CLASS_AND_STEP)
                for marks in classes
            ]
        )
        n_windows = np.diff(offsets)[batch]
        seen = windows[:, concat_ranges(offsets[batch], n_windows)]
        words, local = np.unique(np.maximum(seen, 0), return_inverse=True)
        local = np.where(seen < 0, -1, local.reshape(seen.shape))
        rows = vocabulary.lookup(tokens.words.take(words))
        vectors = rows.vectors(embeddings)

        by_text = np.lexsort(
            (
                _compute_logits(network, vectors, local),
                np.repeat(np.arange(len(batch)), n_windows),
            )
        )
        worst = local[:, by_text[np.cumsum(n_windows) - 1]]
        run = ForwardPass(network, vectors[worst], worst >= 0, learning=True)
        gradients, by_inputs = run.gradients(
            (sigmoid(run.logits) - targets) / len(batch)
        )
        by_vector = np.zeros_like(vectors)
        np.add.at(by_vector, worst, by_inputs)
        by_embedding = rows.gradient(by_vector, len(embeddings))
        adam.step(
            gradients | {"embeddings": by_embedding}, min(1.0, 2 * (1 - step / n_steps))
        )
    network["offset"] += prior_log_odds
    return ToxicityModel(sizes, vocabulary, embeddings, network)


def _compute_logits(
    network: Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    parts = (
        windows[:, at : at + _WINDOWS_PER_PASS]
        for at in range(0, windows.shape[1], _WINDOWS_PER_PASS)
    )
    return np.concatenate(
        [
            ForwardPass(network, vectors.take(part, axis=0), part >= 0).logits
            for part in parts
        ]
    )
