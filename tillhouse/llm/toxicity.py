"""Score toxicity with a k-nearest-neighbours classifier using exact TF-IDF cosine similarity.

Toxicity depends on a few words, but a text's unrelated rare words would dominate its similarity to others. The
vocabulary is therefore chosen by supervised feature selection, as is usual for kNN text classifiers (Yang and
Pedersen, ICML 1997). All other words map to one out-of-vocabulary term, so a single toxic word weighs less in a long
text. Document frequencies are computed over the whole corpus. Votes are weighted by inverse squared distance, and
scores are calibrated on leave-one-out predictions for the training examples.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    explode,
    log,
    struct,
    zeroifnull,
)

from tillhouse.llm import arrays, words
from tillhouse.llm.block_max import BlockMaxIndex, SparseVectors
from tillhouse.llm.calibration import Calibration
from tillhouse.llm.corpus import (
    get_binary_labels,
    bounded_sample,
    row_key,
    select_texts,
)
from tillhouse.llm.tasks import map_texts, share
from tillhouse.plans.lineage import materialize, materialize_with_metrics

# Added to each distance so that an exact match gets a large but finite weight.
_MIN_DISTANCE = 0.02
# Shingle size in words. Texts with the same minimum or maximum shingle hash are deduplicated to one example.
_PHRASE_WORDS = 5
_QUERIES_PER_SEARCH = 1_024


@dataclass(frozen=True)
class KnnConfig:
    """Classifier hyperparameters.

    ``max_examples`` caps the sample of labelled documents, which bounds the size of the index each task holds.
    A term is selected if it raises the odds of toxicity at least ``min_odds_ratio`` times, with a p-value below
    ``significance``. The nearest ``neighbours`` examples vote, and the top ``shown`` are returned as evidence.
    """

    max_examples: int = 30_000
    min_odds_ratio: float = 8.0
    significance: float = 1e-4
    neighbours: int = 15
    shown: int = 3


@dataclass
class KnnModel:
    """Fitted kNN model. Examples with identical vectors share one index entry, which votes with their mean label."""

    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    totals: np.ndarray
    voting: KnnConfig
    calibration: Calibration

    @classmethod
    def fit(cls, examples: pa.Table, idf: np.ndarray, config: KnnConfig) -> KnnModel:
        """Index ``(doc_id, label, terms, counts)`` examples and calibrate on their leave-one-out predictions."""
        entries, first_rows, entry_ids = _deduplicate_vectors(
            tf_idf(examples["terms"], examples["counts"], idf)
        )
        labels = examples["label"].to_numpy()
        toxic = np.bincount(entry_ids, labels, 1)
        totals = np.bincount(entry_ids, minlength=1)
        index = BlockMaxIndex(entries, len(idf))

        rows, cosines = (
            result[entry_ids]
            for result in _search(index, entries, config.neighbours + 1)
        )
        is_self = rows == entry_ids[:, None]
        other_totals = totals[rows] - is_self
        in_top_k = np.cumsum(other_totals > 0, axis=1) <= config.neighbours
        votes = _compute_weighted_vote(
            cosines * in_top_k, toxic[rows] - is_self * labels[:, None], other_totals
        )
        calibration = Calibration.fit(votes, labels, np.ones(len(labels)), default=0.0)
        doc_ids = np.append(examples["doc_id"].to_numpy()[first_rows], 0)
        return cls(idf, index, doc_ids, toxic, totals, config, calibration)

    def judge(self, terms: pa.Array, counts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``evidence`` for each text, given its term ids and their counts."""
        rows, cosines = _search(
            self.index, tf_idf(terms, counts, self.idf), self.voting.neighbours
        )
        scores = self.calibration(
            _compute_weighted_vote(cosines, self.toxic[rows], self.totals[rows])
        )
        is_evidence = (cosines > 0) & (np.arange(rows.shape[1]) < self.voting.shown)
        evidence_rows = rows[is_evidence]
        evidence = pa.StructArray.from_arrays(
            [
                self.doc_ids[evidence_rows],
                cosines[is_evidence],
                self.toxic[evidence_rows] / self.totals[evidence_rows],
            ],
            ["example_id", "cosine", "toxic_share"],
        )
        evidence_lists = arrays.to_lists(
            arrays.counts_to_offsets(is_evidence.sum(axis=1)), evidence
        )
        return pa.StructArray.from_arrays(
            [scores, evidence_lists], ["score", "evidence"]
        )


def score_toxicity(
    documents: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Train on ``(doc_id, toxic)`` labels and return ``(doc_id, score, evidence, terms)`` for every document row.

    ``score`` is the probability of label 1 and depends only on the text. ``evidence`` lists the nearest examples,
    and ``terms`` lists the text's in-vocabulary terms. Null and conflicting labels are ignored. A text with no words
    gets the lowest score. If there are no labels, every score is 0.
    """
    examples, vocabulary = _select_examples_and_vocabulary(documents, labels, config)
    term_counts, metrics = materialize_with_metrics(
        map_texts(
            select_texts(documents, "doc_id", row_key()),
            lambda texts: _count_terms(texts, vocabulary),
            "terms array<int>, counts array<int>, selected array<string>",
        ),
        size=count("*"),
    )
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    for term, frequency in (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = frequency
    idf = 1 + np.log((1 + metrics["size"]) / (1 + doc_frequencies))

    labelled = term_counts.join(broadcast(examples), "row_key").dropDuplicates(
        ["row_key"]
    )
    training = (
        labelled.select(col("doc_id").cast("bigint"), "label", "terms", "counts")
        .toArrow()
        .sort_by("doc_id")
    )
    model = share(documents.sparkSession, KnnModel.fit(training, idf, config))

    @arrow_udf(
        "score double, evidence array<struct<example_id:bigint,cosine:double,toxic_share:double>>"
    )
    def predict(terms: pa.Array, counts: pa.Array) -> pa.Array:
        return model.value.judge(terms, counts)

    scored = term_counts.select(
        "doc_id",
        predict("terms", "counts").alias("verdict"),
        col("selected").alias("terms"),
    )
    return scored.select("doc_id", "verdict.*", "terms")


def tf_idf(terms: pa.Array, counts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors, using sublinear term frequency (1 + ln count)."""
    offsets, term_ids = arrays.from_lists(terms)
    weights = (1 + np.log(arrays.from_lists(counts)[1])) * idf[term_ids]
    norms = np.sqrt(arrays.reduce_lists(np.add, offsets, weights**2, np.float64))
    return SparseVectors(
        offsets,
        term_ids.astype(np.int64),
        weights / norms[arrays.parent_indices(offsets)],
    )


def _select_examples_and_vocabulary(
    documents: DataFrame, labels: DataFrame, config: KnnConfig
) -> tuple[DataFrame, pa.Array]:
    """Return the training examples as ``(row_key, label)``, and the selected vocabulary.

    Exact and near duplicates are removed first. Otherwise every rare word in a heavily duplicated toxic text would
    appear to predict toxicity.
    """
    sampled_labels = bounded_sample(
        get_binary_labels(labels, "toxic"), "doc_id", config.max_examples
    )
    texts = select_texts(documents, "doc_id", row_key()).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = materialize(
        map_texts(
            texts,
            _extract_example_features,
            "terms array<string>, lowest bigint, highest bigint",
        )
    )
    examples = features.drop("terms")
    for key in ("doc_id", "lowest", "highest"):
        examples = (
            examples.groupBy(key)
            .agg(F.min(struct("*")).alias("first"))
            .select("first.*")
        )
    examples, metrics = materialize_with_metrics(
        examples.select("row_key", "label"), base_rate=avg("label")
    )
    base_rate = metrics["base_rate"]
    if base_rate in (None, 0, 1):
        return examples, pa.array([], pa.string())

    deduplicated = features.join(
        broadcast(examples), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    by_term = deduplicated.select(explode("terms").alias("term"), "label").groupBy(
        "term"
    )
    term_stats = by_term.agg(avg("label").alias("rate"), count("*").alias("texts"))
    rate = col("rate")
    # By the Chernoff bound, the probability of a rate this high occurring by chance is at most exp(-surprise).
    kl_divergence = rate * log(rate / base_rate) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    selected_terms = term_stats.withColumn(
        "surprise", col("texts") * kl_divergence
    ).where(
        (rate * (1 - base_rate) >= config.min_odds_ratio * (1 - rate) * base_rate)
        & (col("surprise") >= -math.log(config.significance))
    )
    return (
        examples,
        selected_terms.select("term").toArrow()["term"].combine_chunks().sort(),
    )


def _extract_example_features(texts: pa.Array) -> list:
    terms = words.terms(texts)
    vocabulary, codes = terms.coded()
    offsets, term_ids, _ = words.count_codes(terms.offsets, codes)
    shingle_offsets, shingles = words.shingles(
        terms.offsets, words.hash_words(vocabulary)[codes], _PHRASE_WORDS
    )
    shingles = shingles.view(np.int64)
    min_max_hashes = [
        arrays.reduce_lists(op, shingle_offsets, shingles, np.int64)
        for op in (np.minimum, np.maximum)
    ]
    return [
        arrays.to_lists(offsets, vocabulary.take(term_ids).cast(pa.string())),
        *min_max_hashes,
    ]


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> list:
    """Return each text's ``vocabulary`` indices, counts and matched terms. The out-of-vocabulary index comes last."""
    terms = words.terms(texts)
    codes = pc.index_in(
        terms.occurrences, vocabulary.cast(pa.large_string())
    ).fill_null(len(vocabulary))
    offsets, term_ids, counts = words.count_codes(terms.offsets, codes.to_numpy())
    matches = np.flatnonzero(term_ids < len(vocabulary))
    matched_terms = arrays.to_lists(
        np.searchsorted(matches, offsets), vocabulary.take(term_ids[matches])
    )
    return [
        *(
            arrays.to_lists(offsets, column.astype(np.int32))
            for column in (term_ids, counts)
        ),
        matched_terms,
    ]


def _deduplicate_vectors(
    vectors: SparseVectors,
) -> tuple[SparseVectors, np.ndarray, np.ndarray]:
    """Return the unique vectors sorted by their top-weighted terms, the first row of each, and the inverse indices."""
    order = np.lexsort(
        [-vectors.weights.round(12), arrays.parent_indices(vectors.offsets)]
    )
    terms = tuple(vectors.terms[order].tolist())
    weights = tuple(vectors.weights[order].round(12).tolist())
    keys = [
        (terms[start:stop], weights[start:stop])
        for start, stop in itertools.pairwise(vectors.offsets)
    ]
    id_by_key = {key: entry_id for entry_id, key in enumerate(sorted(set(keys)))}
    entry_ids = np.array([id_by_key[key] for key in keys], np.int64)
    first_rows = np.unique(entry_ids, return_index=True)[1]
    return _take_rows(vectors, first_rows), first_rows, entry_ids


def _take_rows(vectors: SparseVectors, rows: np.ndarray) -> SparseVectors:
    lengths = np.diff(vectors.offsets)[rows]
    indices = arrays.concat_ranges(vectors.offsets[rows], lengths)
    return SparseVectors(
        arrays.counts_to_offsets(lengths),
        vectors.terms[indices],
        vectors.weights[indices],
    )


def _search(
    index: BlockMaxIndex, queries: SparseVectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    num_queries = len(queries.offsets) - 1
    chunks = np.array_split(
        np.arange(num_queries), num_queries // _QUERIES_PER_SEARCH + 1
    )
    rows, cosines = zip(
        *(index.nearest(_take_rows(queries, chunk), k) for chunk in chunks)
    )
    return np.vstack(rows), np.vstack(cosines)


def _compute_weighted_vote(
    cosines: np.ndarray, toxic: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    weights = np.where(
        (cosines > 0) & (totals > 0), (1 - cosines + _MIN_DISTANCE) ** -2, 0
    )
    return (weights * toxic / np.maximum(totals, 1)).sum(axis=1) / np.maximum(
        weights.sum(axis=1), np.finfo(float).tiny
    )
