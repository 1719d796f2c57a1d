"""Hierarchical language identification with linear support vector machines (SVMs).

The model predicts a text's language family first, then a language within that family. Each level uses
one-vs-one voting over hashed character n-grams, so the SVM for two closely related languages learns only
the features that distinguish them. The SVMs are trained in parallel on executors using a bounded sample,
and only their weights are collected. Inference runs on full texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.batches import split_batches_by_bytes
from logfold.llm.shipping import broadcast
from logfold.llm.spread import draw
from logfold.session import materialize

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4000
MAX_LANGUAGES = 512
MIN_SCORE = 0.5
MIN_FAMILIARITY = 0.8

# ISO 639-1 codes of widely written languages, by family.
_LANGUAGES_BY_FAMILY = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si tg ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}
FAMILY_BY_LANGUAGE = {
    language: family
    for family, members in _LANGUAGES_BY_FAMILY.items()
    for language in members.split()
}
OTHER_FAMILY = "other"

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_WINDOW_CHARS = 2**18
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

_SVM_COST = 4.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Sigmoid slope chosen so that a text on the SVM margin gets 95% confidence.
_CONFIDENCE_SLOPE = 3.0
_MAX_CLASSIFIERS = 1024

# A group holds the languages treated as one class. An empty second group in a pair represents noise.
LanguageGroup = tuple[str, ...]
GroupPair = tuple[LanguageGroup, LanguageGroup]


class SparseFeatures(NamedTuple):
    """An L2-normalized sparse feature vector."""

    indices: np.ndarray
    values: np.ndarray


def _hash_ngrams(text: str, num_positions: int) -> np.ndarray:
    """Return the feature index of every n-gram that starts in the first `num_positions` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes, indices = np.ones_like(code_points), []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (
            hashes[: len(code_points) - offset] + code_points[offset:]
        ) * _GOLDEN_RATIO
        indices.append(hashes[:num_positions] >> np.uint32(32 - _FEATURE_BITS))
    return np.concatenate(indices)


def extract_text_features(text: str) -> SparseFeatures:
    """Return square roots of the relative frequencies of hashed n-grams, counting in windows to bound memory."""
    text = f" {text.lower()} "
    if len(text) <= _WINDOW_CHARS:
        indices, counts = np.unique(_hash_ngrams(text, len(text)), return_counts=True)
    else:
        windows = (
            text[start : start + _WINDOW_CHARS + _MAX_NGRAM_LENGTH]
            for start in range(0, len(text), _WINDOW_CHARS)
        )
        totals = sum(
            np.bincount(_hash_ngrams(window, _WINDOW_CHARS), minlength=2**_FEATURE_BITS)
            for window in windows
        )
        indices = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return SparseFeatures(
        indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)
    )


def _fit_linear_svm(
    positive: Sequence[SparseFeatures], negative: Sequence[SparseFeatures]
) -> np.ndarray:
    """Fit a class-balanced linear SVM with hinge loss and return its weights.

    Implements Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    There is no intercept, so a text that shares no features with either class gets a margin near zero.
    """
    examples = [*positive, *negative]
    labels = [1.0] * len(positive) + [-1.0] * len(negative)
    costs = {
        label: _SVM_COST * len(examples) / (2 * len(samples))
        for label, samples in ((1, positive), (-1, negative))
    }
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            (indices, values), label = examples[i], labels[i]
            neg_gradient = 1 - label * float(weights.take(indices) @ values)
            step = min(max(neg_gradient, -alphas[i]), costs[label] - alphas[i])
            if step:
                alphas[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _one_vs_one_pairs(groups: Mapping[str, LanguageGroup]) -> list[GroupPair]:
    """Return all pairs of language groups, ordered by label."""
    return list(combinations((groups[label] for label in sorted(groups)), 2))


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one SVM per label pair. Row i of `pairs` maps to column i of `weights`."""

    labels: Sequence[str]
    pairs: np.ndarray
    weights: np.ndarray

    @classmethod
    def among(
        cls,
        groups: Mapping[str, LanguageGroup],
        weights_by_pair: Mapping[GroupPair, np.ndarray],
    ) -> OneVsOneClassifier:
        """Build a classifier from labelled language groups and their fitted pairwise SVM weights."""
        labels = sorted(groups)
        pairs = np.array(list(combinations(range(len(labels)), 2)), int).reshape(-1, 2)
        weights = np.zeros((2**_FEATURE_BITS, len(pairs)), np.float32)
        for pair_index, group_pair in enumerate(_one_vs_one_pairs(groups)):
            weights[:, pair_index] = weights_by_pair[group_pair]
        return cls(labels, pairs, weights)

    def winner(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the label with the most votes and a confidence derived from its minimum pairwise margin.

        Ties are broken by the largest minimum margin.
        """
        margins = np.full((len(self.labels),) * 2, np.inf)
        first, second = self.pairs.T
        margins[first, second] = features.values @ self.weights.take(
            features.indices, axis=0
        )
        margins[second, first] = -margins[first, second]
        min_margins = margins.min(axis=1)
        best_index = np.lexsort((-min_margins, -(margins > 0).sum(axis=1)))[0]
        return self.labels[best_index], float(
            1 / (1 + np.exp(-_CONFIDENCE_SLOPE * min_margins[best_index]))
        )


def _compute_familiarity_weights(
    examples: Iterable[SparseFeatures], count: int
) -> np.ndarray:
    """Return smoothed n-gram log-likelihood ratios against uniform noise, scaled so the examples average 1."""
    frequencies = np.zeros(2**_FEATURE_BITS)
    for indices, values in examples:
        frequencies[indices] += values**2 / count
    log_ratios = np.log((1 + frequencies * len(frequencies)) / 2)
    return (log_ratios / (frequencies @ log_ratios or 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier, one language classifier per family, and n-gram familiarity weights."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]
    familiarities: np.ndarray

    def predict(self, text: str | None) -> dict:
        """Return `lang`, `family`, `familiarity` and `score` (family confidence times language confidence)."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return {
                "lang": UNDETERMINED,
                "family": None,
                "score": 0.0,
                "familiarity": 0.0,
            }
        features = extract_text_features(text)
        family, family_confidence = self.families.winner(features)
        language, confidence = self.languages[family].winner(features)
        familiarity = float(
            features.values**2 @ self.familiarities.take(features.indices)
        )
        return {
            "lang": language,
            "family": family,
            "score": family_confidence * confidence,
            "familiarity": familiarity,
        }


def _sample_training_rows(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a stratified sample of distinct (lang, text) rows, splitting `max_rows` evenly by language."""
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not counts:
        return valid_df.select("lang", "text").limit(0)
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts
            for value in (lang, max_rows / len(counts) / count)
        )
    )
    return materialize(
        valid_df.filter(draw("text") < fractions[F.col("lang")])
        .select("lang", "text")
        .distinct()
    )


def _fit_pairwise_classifiers(
    sample_df: DataFrame,
    language_counts: Mapping[str, int],
    group_pairs: list[GroupPair],
) -> dict[GroupPair, np.ndarray]:
    """Fit SVM weights for each group pair, or familiarity weights when the second group is empty.

    Each pair is fitted in its own task, which receives its languages' texts in a deterministic order. Features
    are extracted after the shuffle because they are several times larger than the texts.
    """
    assignments = [
        {
            "lang": language,
            "contest": pair_index,
            "side": group_index,
            "place": language_index,
        }
        for pair_index, group_pair in enumerate(group_pairs)
        for group_index, languages in enumerate(group_pair)
        for language_index, language in enumerate(languages)
    ]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for block in split_batches_by_bytes(batches)
            for row in block.to_pylist()
        )
        for pair_index, pair_rows in groupby(rows, lambda row: row["contest"]):
            (positive_group, negative_group), examples = group_pairs[pair_index], (
                extract_text_features(row["text"]) for row in pair_rows
            )
            num_positive = sum(language_counts[language] for language in positive_group)
            if negative_group:
                examples = list(examples)
                weights = _fit_linear_svm(
                    examples[:num_positive], examples[num_positive:]
                )
            else:
                weights = _compute_familiarity_weights(examples, num_positive)
            yield pa.record_batch(
                [[pair_index], [weights.tobytes()]], names=["contest", "weights"]
            )

    weights_df = (
        sample_df.join(
            F.broadcast(
                sample_df.sparkSession.createDataFrame(
                    pa.Table.from_pylist(assignments)
                )
            ),
            "lang",
        )
        .repartitionById(len(group_pairs), F.col("contest").cast("int"))
        .sortWithinPartitions("contest", "side", "place", F.xxhash64("text"))
        .select("contest", "text")
        .mapInArrow(fit_partition, "contest BIGINT, weights BINARY")
    )
    return {
        group_pairs[pair_index]: np.frombuffer(weights, np.float32)
        for pair_index, weights in weights_df.collect()
    }


def train_identifier(
    labelled_df: DataFrame,
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> LanguageIdentifier:
    """Train a language identifier on about `max_training_rows` (text, lang) rows, split evenly by language.

    Rows with no label or no letters are ignored. Duplicates count once, so they cannot inflate or shrink
    the sample. Languages missing from `families` are grouped under `OTHER_FAMILY`. If there are no valid rows,
    the identifier labels every text as undetermined.
    """
    sample_df = _sample_training_rows(labelled_df, max_training_rows)
    language_counts = dict(sample_df.groupBy("lang").count().collect())
    if not language_counts:
        return LanguageIdentifier(
            OneVsOneClassifier.among({}, {}), {}, _compute_familiarity_weights([], 0)
        )
    languages_by_family = {}
    for language in sorted(language_counts):
        languages_by_family.setdefault(families.get(language, OTHER_FAMILY), {})[
            language
        ] = (language,)
    family_groups = {
        family: tuple(members) for family, members in languages_by_family.items()
    }
    group_pairs = [
        pair
        for groups in (family_groups, *languages_by_family.values())
        for pair in _one_vs_one_pairs(groups)
    ]
    if len(group_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(group_pairs)} machines are too many to broadcast; divide the languages into more families."
        )
    noise_pair = (
        tuple(language for group in family_groups.values() for language in group),
        (),
    )
    weights_by_pair = _fit_pairwise_classifiers(
        sample_df, language_counts, [*group_pairs, noise_pair]
    )
    return LanguageIdentifier(
        OneVsOneClassifier.among(family_groups, weights_by_pair),
        {
            family: OneVsOneClassifier.among(members, weights_by_pair)
            for family, members in languages_by_family.items()
        },
        weights_by_pair[noise_pair],
    )


def predict_language(
    spark: SparkSession, identifier: LanguageIdentifier, text: Column | str = "text"
) -> Column:
    """Return a (lang, family, score, familiarity) struct column, classifying each full text independently.

    Null texts and texts with no letters get `und` with score 0. A score near 1 indicates high confidence; below
    0.5, the family or language prediction was little better than a guess. Exact ties go to the first sorted label.
    Familiarity is about 1 for text in any mix of the training languages, and about 0 for an unseen script.
    """
    broadcast_identifier = broadcast(spark, identifier)
    prediction_type = pa.struct(
        {
            "lang": pa.string(),
            "family": pa.string(),
            "score": pa.float64(),
            "familiarity": pa.float64(),
        }
    )

    @F.arrow_udf("lang STRING, family STRING, score DOUBLE, familiarity DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_identifier.value.predict(text.as_py()) for text in texts],
            prediction_type,
        )

    return predict(text)


def filter_by_language(
    docs_df: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = MIN_SCORE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return the rows whose `text` is in the training languages, unchanged and including duplicates.

    A row is kept if it reaches `min_score` or `min_familiarity`. The familiarity threshold retains texts that are
    too short to classify confidently or that quote a second language at length; set it to infinity to drop them.
    Both thresholds must be positive. Null texts and texts with no letters are dropped.
    """
    prediction = predict_language(docs_df.sparkSession, identifier)
    return docs_df.filter(
        (prediction["score"] >= min_score)
        | (prediction["familiarity"] >= min_familiarity)
    )
