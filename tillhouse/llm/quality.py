"""A quality classifier: kernel ridge regression over document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, so training only requires the
normal equations. Each partition computes partial sums, which Spark aggregates into a single linear system whose
size depends only on the number of features. All labelled documents are used.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    stddev_pop,
    zeroifnull,
)

from tillhouse.llm import arrays, words
from tillhouse.llm.calibration import Calibration
from tillhouse.llm.corpus import get_binary_labels, row_key, select_texts, join_results
from tillhouse.llm.tasks import map_texts
from tillhouse.plans.lineage import materialize

_BYTE_CLASSES = {
    "upper_case": words.byte_class(string.ascii_uppercase),
    "digits": words.byte_class(string.digits),
    "stops_and_commas": words.byte_class(".,"),
    "symbols": words.byte_class(string.punctuation.replace(".", "").replace(",", "")),
    "line_ends": words.byte_class("\n"),
}
STATISTICS = (
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stutters",
    "repeated_phrases",
    *_BYTE_CLASSES,
)
_SHORT_WORD_BYTES, _PHRASE_WORDS = 3, 3
# Clip z-scores to this magnitude so that outliers resemble the most extreme training examples.
_MAX_Z_SCORE = 6.0
# Round raw scores to this many decimal places for calibration, to bound the histogram collected on the driver.
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class KernelRidge:
    """Hyperparameters: ``bandwidth`` is the kernel width in standard deviations and ``ridge`` is the L2 penalty."""

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate the Gaussian kernel on standardised statistics."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, spread: np.ndarray, config: KernelRidge
    ) -> FourierFeatures:
        """Sample frequencies from the kernel's spectral density. Each yields a sine and a cosine feature."""
        shape = (len(center), config.features // 2)
        return cls(
            center,
            spread,
            np.random.default_rng(config.seed).normal(0, 1 / config.bandwidth, shape),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.center) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        return np.hstack([np.sin(angles), np.cos(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Raw scores decay to 0 far from the training data, so out-of-distribution texts score low."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Replace the ``statistics`` column with ``score``, the probability that a document is high quality."""

        @arrow_udf("double")
        def predict_proba(statistics: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(
                    self.features(arrays.lists_to_matrix(statistics)) @ self.weights
                )
            )

        return stats_df.withColumn(
            "score", F.round(predict_proba("statistics"), 6)
        ).drop("statistics")


def extract_quality_features(documents: DataFrame) -> DataFrame:
    """Return materialized ``(doc_id, row_key, statistics)`` for every row. All ``STATISTICS`` are 0 for empty text."""
    texts = select_texts(documents, "doc_id", row_key())
    schema = "statistics array<float>"
    return materialize(
        map_texts(
            texts,
            lambda batch: [arrays.matrix_to_lists(compute_text_statistics(batch))],
            schema,
        )
    )


def fit_quality_model(
    stats_df: DataFrame, labels: DataFrame, config: KernelRidge = KernelRidge()
) -> QualityModel:
    """Fit a model on the output of ``extract_quality_features`` and ``labels`` with ``doc_id`` and ``quality``.

    Null and conflicting labels are ignored, and rows are deduplicated. If there are no labels, all texts score 1.
    """
    feature_map = FourierFeatures.draw(*_compute_scaling_params(stats_df), config)
    labelled_df = stats_df.join(
        get_binary_labels(labels, "quality"), "doc_id"
    ).dropDuplicates(["doc_id", "row_key"])
    train_df = materialize(labelled_df.select("statistics", "label"))
    gram, moments = _build_normal_equations(train_df, feature_map)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can hang after the process forks, e.g. to launch the JVM.
    inverse = np.linalg.pinv(gram + config.ridge * np.eye(len(gram)), hermitian=True)
    weights = inverse @ moments
    return QualityModel(
        feature_map, weights, _calibrate(train_df, feature_map, inverse, weights)
    )


def score_quality(
    documents: DataFrame, labels: DataFrame, config: KernelRidge = KernelRidge()
) -> DataFrame:
    """Train on the labelled documents and return ``(doc_id, score)`` for every row of ``documents``."""
    return _fit_and_score(documents, labels, config).drop("row_key")


def keep_good_documents(
    documents: DataFrame,
    labels: DataFrame,
    min_score: float,
    config: KernelRidge = KernelRidge(),
) -> DataFrame:
    """Return the rows of ``documents`` that score at least ``min_score``."""
    rejected_keys = (
        _fit_and_score(documents, labels, config)
        .where(col("score") < min_score)
        .select("row_key")
    )
    return join_results(
        documents, materialize(rejected_keys.distinct()), "left_anti"
    ).select("document.*")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, applying ``log1p`` to lengths and a square root to ratios."""
    utf8 = words.Utf8Buffer.of(texts)
    tokens = words.split_on_whitespace(texts)
    offsets = tokens.offsets
    counts = tokens.counts
    lengths = tokens.ends - tokens.starts
    codes = tokens.coded()[1]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.reduce_lists(np.add, offsets, values, np.int64) / np.maximum(
            counts, 1
        )

    def compute_byte_ratio(byte_class: bytes) -> np.ndarray:
        return np.add.reduceat(
            utf8.where(byte_class), utf8.offsets[:-1], dtype=np.int32
        ) / np.diff(utf8.offsets)

    distinct_offsets, _, word_frequencies = words.count_codes(offsets, codes)
    is_consecutive_repeat = np.ones(len(codes), bool)
    is_consecutive_repeat[
        arrays.run_offsets(arrays.parent_indices(offsets), codes)[:-1]
    ] = False
    ratios = [
        average_over_words(lengths <= _SHORT_WORD_BYTES),
        (counts - np.diff(distinct_offsets)) / np.maximum(counts, 1),
        arrays.reduce_lists(np.maximum, distinct_offsets, word_frequencies, np.int64)
        / np.maximum(counts, 1),
        average_over_words(is_consecutive_repeat),
        _count_repeated_phrases(offsets, codes) / np.maximum(counts, 1),
        *map(compute_byte_ratio, _BYTE_CLASSES.values()),
    ]
    return np.column_stack(
        [np.log1p(counts), np.log1p(average_over_words(lengths)), *np.sqrt(ratios)]
    ).astype(np.float32)


def _fit_and_score(
    documents: DataFrame, labels: DataFrame, config: KernelRidge
) -> DataFrame:
    stats_df = extract_quality_features(documents)
    return fit_quality_model(stats_df, labels, config).score(stats_df)


def _count_repeated_phrases(offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    offsets, phrases = words.shingles(
        offsets, arrays.mix_hash64(codes.astype(np.uint64) + 1), _PHRASE_WORDS
    )
    return np.diff(offsets) - np.diff(words.distinct(offsets, phrases)[0])


def _compute_scaling_params(stats_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    agg_exprs = [
        array(*[zeroifnull(agg_func(column)) for column in columns])
        for agg_func in (avg, stddev_pop)
    ]
    mean, stddev = map(np.array, stats_df.select(*agg_exprs).first())
    return mean, np.maximum(stddev, 0.01)


def _build_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix Z'Z and the vector Z'y over all training examples."""
    num_features = 2 * feature_map.frequencies.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_features + 1, num_features))
        for batch in batches:
            features = feature_map(arrays.lists_to_matrix(batch["statistics"]))
            total += np.column_stack([features, batch["label"].to_numpy()]).T @ features
        if total.any():
            yield pa.record_batch(
                [np.arange(num_features + 1), arrays.matrix_to_lists(total)],
                ["equation", "terms"],
            )

    partial_sums = train_df.mapInArrow(
        sum_partition, "equation bigint, terms array<double>"
    )
    totals = partial_sums.groupBy("equation").agg(
        vector_to_array(Summarizer.sum(array_to_vector(col("terms"))))
    )
    system = np.zeros((num_features + 1, num_features))
    for equation, terms in totals.collect():
        system[equation] = terms
    return system[:-1], system[-1]


def _calibrate(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> Calibration:
    """Fit the calibration on leave-one-out scores, which have a closed form in ridge regression."""

    @arrow_udf("double")
    def compute_loo_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(arrays.lists_to_matrix(statistics))
        leverage = ((features @ inverse) * features).sum(axis=1)
        return pa.array(
            np.clip(
                (features @ weights - leverage * labels.to_numpy()) / (1 - leverage),
                -1,
                2,
            )
        )

    scores = train_df.select(
        F.round(compute_loo_score("statistics", "label"), _SCORE_DECIMALS).alias(
            "score"
        ),
        "label",
    )
    histogram = scores.groupBy("score").agg(F.sum("label"), count("*")).toArrow()
    return Calibration.fit(
        *(column.to_numpy() for column in histogram.columns), default=1.0
    )
