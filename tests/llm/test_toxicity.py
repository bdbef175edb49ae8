"""Tests for the subsequence kernel and the toxicity classifier built on it. The toxic texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from tallygrove.llm.queries import toxicity_scores
from tallygrove.llm.sentence_labels import label_sentences, sample_texts
from tallygrove.llm.string_kernel import SubsequenceKernel
from tallygrove.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_on_sentences,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document_rows,
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import sort_rows, rows, read_stored_rows, table

INSULTS = ("nitwit", "blockhead", "simpleton", "dimwitted")


def labelled_texts():
    rng = random.Random(1)
    for n in range(200):
        sentences = [generate_text(3 * n + i, 8) for i in range(3)]
        if is_toxic := n % 3 == 0:
            sentences[rng.randrange(3)] += f" {rng.choice(INSULTS)}"
        yield ". ".join([*sentences, "A simple block with wit went ahead"]), int(
            is_toxic
        )


def reference_kernel(a, b, decay):
    def compute_features(word):
        weights, padded = Counter(), f"^{word}$"
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[i] for i in indices)] += decay ** (
                indices[-1] - indices[0] + 1
            )
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    b_features = compute_features(b)
    return sum(
        value * b_features.get(key, 0) for key, value in compute_features(a).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, 1),
        ("", 0),
        ("unlabelled nitwit", None),
        ("mislabelled nitwit", 7),
    ]
    labelled = with_clashing_columns(
        table(spark, [*labelled_texts(), *edge_cases], "text string, toxic int"),
        "label",
    )
    return train_toxicity_model(labelled, training=TrainingConfig(n_landmarks=120))


def test_kernel_matches_reference_implementation():
    words = [
        "a",
        "cat",
        "cart",
        "banana",
        "aaaaaa",
        "éclair",
        "abcabcabcabcabcabcabcabc",
    ]
    kernel = SubsequenceKernel.for_words(words, 0.6)
    expected = np.array(
        [[reference_kernel(a, b, 0.6) for b in words[1:5]] for a in words]
    )
    assert kernel.between(words, words[1:5]) == pytest.approx(expected, abs=1e-5)
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    combined = kernel.apply(kernel.combine(words[1:5], coefficients), words)
    assert combined == pytest.approx(expected @ coefficients, abs=1e-4)


def test_only_insulting_sentences_are_labelled_toxic(spark):
    toxic = (
        label_sentences(table(spark, labelled_texts(), "text string, label int"))
        .filter("label = 1")
        .collect()
    )
    assert len(toxic) == sum(label for _, label in labelled_texts())
    assert all(row.cue in INSULTS and row.cue in row.sentence for row in toxic)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "BLOCKHEAD!!",
        "blockxhead",
        "simplleton",
        "dimw7itted",
        "nit.wit",
        "n i t w i t",
        "you-nitwit",
    ]
    obfuscated += [
        "simpleeeton",
        "d-i-m-w-i-t-t-e-d",
        f"{generate_text(1, 30_000)} nitwit",
    ]
    benign = [
        "block",
        "simple",
        "ahead",
        "wit",
        "with it",
        "a b c d",
        generate_text(999, 500),
    ]
    docs = with_clashing_columns(
        documents(spark, [f"well, {text} then" for text in obfuscated + benign]),
        "score",
    )
    predicted = [
        label
        for _, label in rows(score_toxicity(docs, model).select("doc_id", "predicted"))
    ]
    assert predicted == [1] * len(obfuscated) + [0] * len(benign)


def test_texts_without_words_score_zero(spark, model):
    scored = score_toxicity(documents(spark, [None, "", " ... "]), model)
    assert rows(scored) == [(n, None, 0.0, 0) for n in range(3)]


def test_training_respects_sample_limits(spark):
    texts = table(
        spark,
        [(f"clean{n}", 0) for n in range(50)] + [("rude", 1)] * 9,
        "text string, toxic int",
    )
    sentences = label_sentences(sample_texts(texts, "toxic", max_texts=20))
    assert rows(sentences.groupBy("label").count()) == [(0, 20), (1, 1)]
    assert (
        len(fit_on_sentences(sentences, TrainingConfig(max_sentences=5)).landmarks)
        == 5 + 1
    )


def test_held_out_f1_score(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    scored = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.93
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip_held_out):
        texts, labels = zip(*labelled_texts())
        label_rows = [
            (n, 1, label ^ (flip_held_out and zlib.crc32(b"%d" % n) % 5 == 0))
            for n, label in enumerate(labels)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("labels"),
            {"documents": document_rows(texts), "labels": label_rows},
        )
        return rows(toxicity_scores(spark, data_dir))

    assert compute_scores(False) == compute_scores(True)


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    scored = rows(toxicity_scores(spark, odd_corpus))
    assert [row[:1] for row in scored] == sort_rows(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted, _ in scored
    )
    assert rows(toxicity_scores(spark, empty_corpus)) == []


def test_model_round_trip_preserves_scores_with_or_without_landmarks(
    spark, model, tmp_path
):
    docs = documents(spark, ["you nitxwit", generate_text(1, 30), "é 😀", "", None])
    for name, original in {
        "trained": model,
        "blank": ToxicityModel(model.kernel, [], np.empty(0), -1.0),
    }.items():
        original.save(spark, f"{tmp_path}/{name}")
        loaded = ToxicityModel.load(spark, f"{tmp_path}/{name}")
        assert rows(score_toxicity(docs, loaded)) == rows(
            score_toxicity(docs, original)
        )
