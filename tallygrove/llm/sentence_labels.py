"""Derive sentence-level labels from document-level labels.

All sentences in a clean text are clean, but so are most sentences in a toxic text. A sentence from a toxic text is
labelled toxic only if it contains a *cue*: a word whose stem occurs in toxic texts and rarely in clean ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    xxhash64,
)

from tallygrove.llm.tables import join_aggregate
from tallygrove.llm.word_bags import normalise_text
from tallygrove.storage import materialize

MAX_SENTENCE_CHARS = 400

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
_SENTENCE_CHUNK_PATTERN = (
    rf"(?s)\S.{{0,{MAX_SENTENCE_CHARS - 1}}}(?!\S)|\S{{1,{MAX_SENTENCE_CHARS}}}"
)
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_STEM_LENGTHS = range(3, 11)

# Rate of clean labels among texts with a toxic stem, relative to the rate among all texts.
_LABEL_NOISE = 0.2

# Log-likelihood ratio threshold, high enough to rule out chance results when testing many stems.
_MIN_CUE_EVIDENCE = 12.0

# A word with less than this fraction of another word's evidence is assumed to merely co-occur with it.
_MIN_RELATIVE_EVIDENCE = 0.3


def sample_texts(labelled: DataFrame, label_col: str, max_texts: int) -> DataFrame:
    """Sample the ``max_texts`` distinct texts with the lowest hashes for each label (0 and 1) in ``label_col``.

    Only hashes are shuffled to find the cutoffs. Rows with null text or any other label are dropped. A text that has
    both labels counts towards both.
    """
    valid_rows = (
        labelled.select("text", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    text_hash = xxhash64("text")
    hashes = materialize(valid_rows.select("label", text_hash.alias("draw")).distinct())
    samples = [
        hashes.filter(col("label") == label).orderBy("draw").limit(max_texts)
        for label in (0, 1)
    ]
    cutoffs = array(
        *[
            lit(sample.agg(F.max("draw")).first()[0]).cast("bigint")
            for sample in samples
        ]
    )
    return materialize(valid_rows.filter(text_hash <= get(cutoffs, "label")).distinct())


def label_sentences(texts: DataFrame) -> DataFrame:
    """Return distinct training sentences with their ``label``. Toxic sentences (label 1) get one row per ``cue``.

    An input ``text`` may already be a single sentence. Sentences are lowercased, and those longer than
    :data:`MAX_SENTENCE_CHARS` characters are split into chunks.
    """
    texts = texts.select(
        "label", xxhash64("text").alias("draw"), normalise_text("text").alias("text")
    )
    chunks = flatten(
        transform(
            split("text", _SENTENCE_END_PATTERN),
            lambda sentence: _extract_matches(sentence, _SENTENCE_CHUNK_PATTERN),
        )
    )
    sentences = materialize(
        texts.select("label", explode(chunks).alias("sentence")).distinct()
    )
    cues = _select_cues(_score_candidate_cues(sentences), texts.filter("label = 1"))
    toxic = join_aggregate(
        sentences.filter("label = 1").withColumn(
            "cue", _explode_distinct_words("sentence")
        ),
        cues,
        "cue",
    )
    return sentences.filter("label = 0").unionByName(
        materialize(toxic), allowMissingColumns=True
    )


def _score_candidate_cues(sentences: DataFrame) -> DataFrame:
    """Return each candidate ``cue`` with its ``evidence``: the highest log-likelihood ratio of the word or its stems.

    Counts are over distinct sentences rather than texts, so duplicate texts do not inflate them. A stem's score
    excludes its highest-scoring continuation, so one toxic word does not flag every word with the same prefix.
    """
    counts = [
        count_if(col("label") == 1).alias("n_toxic"),
        count_if(col("label") == 0).alias("n_clean"),
    ]
    word_counts = materialize(
        sentences.withColumn("cue", _explode_distinct_words("sentence"))
        .groupBy("cue")
        .agg(*counts)
    )
    n_toxic, n_clean = (
        total or 0
        for total in word_counts.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    )
    base_rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    toxic_weight = math.log((1 - _LABEL_NOISE * (1 - base_rate)) / base_rate)
    word_scores = word_counts.select(
        "cue",
        (col("n_toxic") * toxic_weight + col("n_clean") * math.log(_LABEL_NOISE)).alias(
            "own"
        ),
    )
    stems = word_scores.select("*", inline(_extract_stems(col("cue")))).filter(
        "continuation <> ''"
    )
    continuation_scores = stems.groupBy("stem", "continuation").agg(
        F.sum("own").alias("own")
    )
    stem_scores = (
        continuation_scores.groupBy("stem")
        .agg(expr("sum(own) - max(own) AS evidence"))
        .filter("evidence > 0")
    )
    inherited_scores = join_aggregate(
        stems.filter("own > 0"), stem_scores, "stem"
    ).select("cue", "evidence")
    return (
        inherited_scores.union(word_scores.filter("own > 0"))
        .groupBy("cue")
        .agg(F.max("evidence").alias("evidence"))
    )


def _select_cues(cue_scores: DataFrame, toxic_texts: DataFrame) -> DataFrame:
    """Select the words that meet the evidence threshold and are not explained by a co-occurring word.

    A cue must reach :data:`_MIN_RELATIVE_EVIDENCE` of the top word's score in at least one toxic text containing it.
    """
    cue_scores = materialize(cue_scores)
    max_evidence = cue_scores.agg(F.max("evidence")).first()[0] or 0.0
    candidates = cue_scores.filter(
        col("evidence") >= min(_MIN_CUE_EVIDENCE, max_evidence * _MIN_RELATIVE_EVIDENCE)
    )
    occurrences = toxic_texts.select(
        "draw", _explode_distinct_words("text").alias("cue")
    ).join(candidates, "cue")
    with_text_max = occurrences.withColumn(
        "best", F.max("evidence").over(Window.partitionBy("draw"))
    )
    return (
        with_text_max.filter(col("evidence") >= col("best") * _MIN_RELATIVE_EVIDENCE)
        .select("cue")
        .distinct()
    )


def _extract_stems(word: Column) -> Column:
    """Return the word's prefixes (``stem``), each paired with the next character (``continuation``)."""

    def build_stem(length: int) -> Column:
        return struct(
            word.substr(1, length).alias("stem"),
            word.substr(length + 1, 1).alias("continuation"),
        )

    return array(*map(build_stem, _STEM_LENGTHS))


def _explode_distinct_words(text_col: str) -> Column:
    return explode(array_distinct(_extract_matches(col(text_col), _WORD_PATTERN)))


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)
