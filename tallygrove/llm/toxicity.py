"""Toxicity scoring with a support vector machine (SVM), a subsequence string kernel and a Nystroem approximation.

Training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann 2002): each labelled sentence is a bag of
words, scored by its most toxic word. Each round fits the SVM on the highest-margin words of toxic sentences and on hard
negatives from clean sentences. The kernel is approximated by projecting onto a few hundred landmark words (Williams and
Seeger 2001). Scoring is a single pass with no shuffle, and its cost is independent of the number of landmarks.

Platt scaling converts a text's word margins into a score. By default it uses only the highest margin, but it also
weights the number of suspect words if the labels show that clean texts contain them too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, when, xxhash64

from tallygrove.functions.draws import DEFAULT_SEED
from tallygrove.llm.batches import map_text_batches
from tallygrove.llm.sentence_labels import label_sentences, sample_texts
from tallygrove.llm.string_kernel import MAX_WORD_CHARS, SubsequenceKernel
from tallygrove.llm.word_bags import NO_WORD, WordBags, normalise_text

# SQL expression for each term of a text's log-odds, mapped to its weight before calibration.
_DEFAULT_CALIBRATION_WEIGHTS = {
    "1D": 0.0,
    "worst_margin": 5.0,
    "log1p(n_suspect)": 0.0,
    "log1p(n_tokens / 100)": 0.0,
}
_CALIBRATION_RIDGE = 1.0

_SCORING_CHUNK_BYTES = 16 * 2**20
_WORDS_PER_ROUND = 1_000
_VARIANT_WEIGHT = 0.1
_MIN_EIGENVALUE = 1e-4
_NEWTON_STEPS = 30

_MODEL_SCHEMA = (
    "kernel struct<alphabet: string, decay: double>, landmarks array<string>, coefficients array<double>, "
    "bias double, calibration array<double>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_texts`` and ``max_sentences`` cap the sample size per label."""

    max_texts: int = 4_000
    max_sentences: int = 200_000
    n_landmarks: int = 600
    n_rounds: int = 4
    decay: float = 0.7
    cost: float = 10.0
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level SVM. A word's margin is ``bias`` plus the weighted sum of its kernel values with the ``landmarks``."""

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    coefficients: np.ndarray
    bias: float
    calibration: tuple[float, ...] = tuple(_DEFAULT_CALIBRATION_WEIGHTS.values())

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the margin of each word. A positive margin means toxic."""
        return (
            self.kernel.apply(
                self.kernel.combine(self.landmarks, self.coefficients), words
            )
            + self.bias
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        kernel_params = self.kernel.alphabet, float(self.kernel.decay)
        row = (
            kernel_params,
            list(self.landmarks),
            self.coefficients.tolist(),
            self.bias,
            list(self.calibration),
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).repartition(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`. The loaded model produces identical scores."""
        kernel_params, landmarks, coefficients, bias, calibration = spark.read.parquet(
            path
        ).first()
        return cls(
            SubsequenceKernel(*kernel_params),
            landmarks,
            np.array(coefficients),
            bias,
            tuple(calibration),
        )


def train_toxicity_model(
    labelled_df: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a bounded sample of rows that have a ``text`` (sentence or document) and a 0 or 1 in ``label_col``.

    Other rows and columns are ignored, and duplicates count once. If only one class has any words, the model predicts
    that class for every word. If neither does, it classifies every word as clean.
    """
    sample_df = sample_texts(labelled_df, label_col, training.max_texts)
    return _calibrate(fit_on_sentences(label_sentences(sample_df), training), sample_df)


def fit_on_sentences(
    sentences_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the SVM on the output of :func:`~tallygrove.llm.sentence_labels.label_sentences`."""
    toxic_table, clean_table = (
        _sample_sentences(sentences_df, label, training.max_sentences)
        for label in (1, 0)
    )
    toxic_bags, clean_bags = (
        WordBags(table["sentence"].combine_chunks())
        for table in (toxic_table, clean_table)
    )
    cue_counts = Counter(cue[:MAX_WORD_CHARS] for cue in toxic_table["cue"].to_pylist())
    clean_counts = clean_bags.occurrences()
    kernel = SubsequenceKernel.for_words(
        [*toxic_bags.words, *clean_counts], training.decay
    )
    if not cue_counts or not clean_counts:
        return ToxicityModel(kernel, [], np.empty(0), 1.0 if cue_counts else -1.0)

    rng, toxic_counts, hard_negatives = (
        np.random.default_rng(training.seed),
        cue_counts,
        clean_bags.words[:_WORDS_PER_ROUND],
    )
    for round_index in range(training.n_rounds):
        positives = dict(toxic_counts.most_common(_WORDS_PER_ROUND))
        landmarks = list(
            dict.fromkeys([*positives][: training.n_landmarks // 3] + hard_negatives)
        )[: training.n_landmarks]
        variants = [
            word
            for word in _generate_insertion_variants([*positives], kernel.alphabet, rng)
            if word not in clean_counts
        ]
        examples = dict.fromkeys(variants, _VARIANT_WEIGHT) | positives, {
            word: clean_counts[word] for word in hard_negatives
        }
        model = _fit_word_svm(kernel, landmarks, *examples, training.cost)
        if round_index + 1 < training.n_rounds:
            toxic_counts = cue_counts | Counter(
                _find_highest_margin_words(model, toxic_bags)
            )
            hard_negatives += list(
                dict.fromkeys(_find_highest_margin_words(model, clean_bags))
            )[:_WORDS_PER_ROUND]
            hard_negatives = [
                hard_negatives[index]
                for index in np.argsort(-model.margins(hard_negatives), kind="stable")
            ]
    return model


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``worst_word``, ``score`` in [0, 1] and ``predicted`` (1 if ``score`` >= 0.5).

    Null texts and texts without words score 0, and long texts are not truncated. Rows are scored independently,
    regardless of ids or duplicates. Ties for ``worst_word`` are broken arbitrarily. Other columns are ignored, and
    empty input returns an empty result.
    """
    log_odds = sum(
        expr(term) * weight
        for term, weight in zip(
            _DEFAULT_CALIBRATION_WEIGHTS, model.calibration, strict=True
        )
    )
    score = when(col("worst_word").isNull(), 0.0).otherwise(1 / (1 + exp(-log_odds)))
    features_df = _extract_text_features(docs_df.select("doc_id", "text"), model)
    return features_df.select(
        "doc_id",
        "worst_word",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def _extract_text_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with its highest-margin word, that margin, a token count and a soft count of suspect tokens."""

    def compute_features(texts: pa.Array) -> tuple:
        bags = WordBags(texts)
        margins = model.margins(bags.words)
        worst_indices = bags.highest(margins)
        worst_words = [
            None if index == NO_WORD else bags.words[index] for index in worst_indices
        ]
        return (
            worst_words,
            np.append(margins, 0)[worst_indices],
            bags.n_tokens,
            bags.totals(np.clip(margins + 0.5, 0, 1)),
        )

    schema = "worst_word string, worst_margin double, n_tokens bigint, n_suspect double"
    return map_text_batches(
        df.withColumn("text", normalise_text("text")),
        compute_features,
        schema,
        _SCORING_CHUNK_BYTES,
    )


def _sample_sentences(sentences_df: DataFrame, label: int, limit: int) -> pa.Table:
    """Sample up to ``limit`` sentences with ``label``, sorted by hash so the order is independent of partitioning."""
    hashed_df = sentences_df.filter(col("label") == label).withColumn(
        "draw", xxhash64("sentence", "cue")
    )
    cutoff_row = hashed_df.select("draw").orderBy("draw").offset(limit).first()
    return (
        (hashed_df.filter(col("draw") < cutoff_row[0]) if cutoff_row else hashed_df)
        .toArrow()
        .sort_by("draw")
    )


def _find_highest_margin_words(model: ToxicityModel, bags: WordBags) -> list[str]:
    """Return the highest-margin word of each sentence that has words, sorted by descending margin."""
    margins = model.margins(bags.words)
    worst_indices = bags.highest(margins)
    worst_indices = worst_indices[worst_indices != NO_WORD]
    return [
        bags.words[index]
        for index in worst_indices[np.argsort(-margins[worst_indices], kind="stable")]
    ]


def _generate_insertion_variants(
    words: Sequence[str], alphabet: str, rng: np.random.Generator
) -> list[str]:
    """Generate variants with one random character inserted, as data augmentation against obfuscated spellings."""
    variants = []
    for index in range(_WORDS_PER_ROUND):
        word = words[index % len(words)]
        position = rng.integers(1, max(2, len(word)))
        variants.append(
            (word[:position] + alphabet[rng.integers(len(alphabet))] + word[position:])[
                :MAX_WORD_CHARS
            ]
        )
    return variants


def _fit_word_svm(
    kernel: SubsequenceKernel,
    landmarks: list[str],
    positives: Mapping[str, float],
    negatives: Mapping[str, float],
    cost: float,
) -> ToxicityModel:
    """Fit an SVM with squared hinge loss in the primal (Chapelle 2007) on frequency-weighted words.

    The Nystroem features are a word's kernel values with the landmarks, whitened by the landmarks' Gram matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.between(landmarks, landmarks).astype(np.float64)
    )
    is_significant = eigenvalues > _MIN_EIGENVALUE
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel.between([*positives, *negatives], landmarks) @ whitening
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    signed_features = (
        np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    )
    sample_weights = cost * np.sqrt([*positives.values(), *negatives.values()])

    def squared_hinge_loss(margins: np.ndarray) -> tuple:
        slack = np.maximum(0, 1 - margins)
        return (
            sample_weights * slack**2 / 2,
            -sample_weights * slack,
            sample_weights * (slack > 0),
        )

    weights = _minimise(
        squared_hinge_loss,
        signed_features,
        np.zeros(signed_features.shape[1]),
        ridge=1.0,
    )
    return ToxicityModel(
        kernel, landmarks, whitening @ weights[:-1], float(weights[-1])
    )


def _calibrate(model: ToxicityModel, texts_df: DataFrame) -> ToxicityModel:
    """Fit the calibration weights on the sampled texts using logistic regression."""

    def logistic_loss(log_odds: np.ndarray) -> tuple:
        error_prob = np.exp(-np.logaddexp(0, log_odds))
        return np.logaddexp(0, -log_odds), -error_prob, error_prob * (1 - error_prob)

    features_df = _extract_text_features(texts_df, model).filter(
        "worst_word IS NOT NULL"
    )
    feature_rows = features_df.selectExpr(
        *[f"(2 * label - 1) * {term}" for term in _DEFAULT_CALIBRATION_WEIGHTS]
    ).collect()
    signed_features = np.reshape(
        sorted(feature_rows), (-1, len(_DEFAULT_CALIBRATION_WEIGHTS))
    )
    weights = _minimise(
        logistic_loss, signed_features, np.array(model.calibration), _CALIBRATION_RIDGE
    )
    return replace(model, calibration=tuple(weights.tolist()))


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple],
    signed_features: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Minimise the loss using Newton's method, with L2 regularisation towards ``prior``.

    ``loss_fn`` returns the per-row loss and its first and second derivatives.
    """

    def objective(candidate: np.ndarray) -> float:
        return (
            loss_fn(signed_features @ candidate)[0].sum()
            + ridge * np.sum((candidate - prior) ** 2) / 2
        )

    weights = prior
    for _ in range(_NEWTON_STEPS):
        _, gradients, curvatures = loss_fn(signed_features @ weights)
        weighted_features = signed_features[curvatures > 0] * np.sqrt(
            curvatures[curvatures > 0, None]
        )
        hessian = weighted_features.T @ weighted_features + ridge * np.eye(len(prior))
        step = np.linalg.solve(
            hessian, gradients @ signed_features + ridge * (weights - prior)
        )
        if np.abs(step).max() < 1e-4:
            break
        weights = min(
            (weights - step / 2**n_halvings for n_halvings in range(6)), key=objective
        )
    return weights
