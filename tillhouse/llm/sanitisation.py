"""Redact personal data (PII) and the terms that could re-identify it (Sánchez and Batet, JASIST 2016).

Identifiers such as email addresses are the protected entities. Masking one is not enough if a nickname or a street
only ever co-occurs with it, because that term then identifies it too. The disclosure risk of a term t for an entity c
is their pointwise mutual information, normalised by the entity's information content:

    disclosure = log(p(c | t) / p(c)) / log(1 / p(c))

It is 1 for a term that always co-occurs with the entity and 0 for an independent one. Probabilities are document
frequencies relative to the whole corpus. A term that reaches the threshold for any entity is replaced everywhere:
with a broader term if the same counts show that term to be safe, and with a placeholder otherwise.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.fingerprints import set_fingerprint
from tillhouse.llm import arrays, words
from tillhouse.llm.bloom import BloomFilter, LocalBloomFilter
from tillhouse.llm.corpus import row_key, select_texts, join_results
from tillhouse.llm.identifiers import DETECTORS, Detector
from tillhouse.llm.tasks import map_texts, slice_text_batches
from tillhouse.plans.lineage import (
    LoopCheckpointer,
    materialize,
    materialize_with_metrics,
)
from tillhouse.plans.skew import skew_join
from tillhouse.sources.tables import create_literal_df

TERM_KIND = "term"

_SPANS_SCHEMA = (
    "array<struct<start:bigint,place:int,end:bigint,kind:string,replacement:string>>"
)
_STEM_LETTERS = 2
# Each task flushes its partial counts once it has buffered this many.
_MAX_PENDING_COUNTS = 1 << 20
# The corpus is counted in shards: the first has up to about this many documents, then coverage grows by this factor.
_FIRST_PORTION, _PORTION_GROWTH = 8_192, 8


@dataclass(frozen=True)
class SanitisationPolicy:
    """Detectors and thresholds that control redaction.

    A term co-occurs with an entity if a document contains both, at any distance. A pair must appear in at least
    ``min_texts`` distinct texts, since any rare word can co-occur with an entity once by chance. Terms with a
    disclosure of ``max_disclosure`` or more are redacted. ``taxonomy`` is a small mapping from terms to broader
    terms; unlisted terms generalise to their first two letters followed by an asterisk.
    """

    detectors: Sequence[Detector] = DETECTORS
    min_texts: int = 2
    max_disclosure: float = 0.95
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def broader(self, terms: pa.Array) -> pa.Array:
        """Return the broader term for each of ``terms``."""
        terms = terms.cast(pa.string())
        taxonomy_indices = pc.index_in(
            terms, pa.array(list(self.taxonomy), pa.string())
        )
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, _STEM_LETTERS), "*", ""
        )
        return pc.coalesce(
            pa.array(list(self.taxonomy.values()), pa.string()).take(taxonomy_indices),
            stems,
        )


def find_personal_data(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, covering its identifiers and any disclosing terms outside them.

    A span is ``(kind, start, end, replacement)`` in code points, end exclusive. Spans are sorted by start, then by
    detector order. Identifiers of different kinds may overlap. Duplicate rows count as separate documents, but
    not as distinct texts.
    """
    return _find_sensitive_spans(documents, policy).drop("row_key")


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact the spans found by ``find_personal_data`` from ``text``. Texts without spans are unchanged."""
    affected = (
        _find_sensitive_spans(documents, policy)
        .where(size("spans") > 0)
        .drop("doc_id")
        .dropDuplicates(["row_key"])
    )
    joined = join_results(documents, materialize(affected), "left")

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    text = col("document.text")
    redacted_text = redact(
        when(col("spans").isNotNull(), make_valid_utf8(text)), "spans"
    )
    document = col("document").withField("text", coalesce(redacted_text, text))
    return joined.select(document.alias("document")).select("document.*")


def find_disclosing_terms(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``(term, disclosure)`` for terms and broader terms that reach the threshold, keyed by ``xxhash64``."""
    texts = select_texts(documents, xxhash64("text").alias("text_hash"))
    mentions, corpus_metrics = materialize_with_metrics(
        map_texts(
            texts,
            lambda texts: [_extract_entity_hashes(texts, policy)],
            "entities array<bigint>",
        ),
        size=count("*"),
    )
    information_content = log(corpus_metrics["size"] / col("with_entity"))
    # Above this document frequency, a term cannot reach the threshold even if it is in every document with the entity.
    max_doc_freq = (
        col("with_entity") * exp((1 - policy.max_disclosure) * information_content) + 1
    )
    mentions, metrics = materialize_with_metrics(
        _find_recurring_entities(mentions, policy.min_texts), count=count("*")
    )
    if not metrics["count"]:
        return create_literal_df(
            documents.sparkSession, {"term": "bigint", "disclosure": "double"}, []
        )

    candidate_texts, _ = BloomFilter(
        mentions, col("text_hash"), metrics["count"]
    ).split(texts, col("text_hash"))
    text_terms = map_texts(
        candidate_texts,
        lambda texts: [_extract_term_hashes(texts, policy)],
        "terms array<bigint>",
    )
    text_terms = materialize(text_terms.dropDuplicates(["text_hash"]))
    term = explode("terms").alias("term")
    candidate_terms = (
        text_terms.join(
            mentions.groupBy("text_hash").agg(F.max(max_doc_freq).alias("bound")),
            "text_hash",
        )
        .select(term, "bound")
        .groupBy("term")
        .agg(F.max("bound").alias("bound"), count("*").alias("texts"))
        .where(col("texts").between(policy.min_texts, col("bound")))
    )
    rare_terms = _find_rare_terms(
        documents, corpus_metrics["size"], candidate_terms.drop("texts"), policy
    )
    maybe_rare, _ = BloomFilter(rare_terms, col("term"), rare_terms.count()).split(
        text_terms.select("text_hash", term), col("term")
    )
    cooccurrences = (
        skew_join(
            materialize(skew_join(maybe_rare, rare_terms, ["term"])),
            mentions,
            ["text_hash"],
        )
        .where(col("with_term") <= max_doc_freq)
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
    )
    disclosure = 1 + try_divide(
        log(col("together") / col("with_term")), information_content
    )
    return (
        cooccurrences.where(col("texts") >= policy.min_texts)
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
        .where(col("disclosure") >= policy.max_disclosure)
    )


def _find_sensitive_spans(
    documents: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    disclosing_terms, metrics = materialize_with_metrics(
        find_disclosing_terms(documents, policy), count=count("*")
    )
    shared_filter = BloomFilter(
        disclosing_terms, col("term"), metrics["count"]
    ).shared()
    scanned = materialize(
        map_texts(
            select_texts(documents, "doc_id", row_key()),
            lambda texts: _scan_texts(texts, policy, shared_filter.value),
            f"identifiers {_SPANS_SCHEMA}, suspects array<struct<start:bigint,end:bigint,term:bigint,broader:string>>",
        )
    )
    candidates = scanned.select("row_key", inline("suspects"))
    confirmed = skew_join(
        candidates, disclosing_terms.select("term"), ["term"], "left_semi"
    )
    generalised = skew_join(
        confirmed.withColumn("term", xxhash64("broader")),
        disclosing_terms,
        ["term"],
        "left",
    )
    replacement = when(col("disclosure").isNull(), col("broader")).otherwise(
        _format_placeholder(TERM_KIND)
    )
    term_span = struct(
        "start", lit(len(policy.detectors)), "end", lit(TERM_KIND), replacement
    )
    spans_by_row = generalised.groupBy("row_key").agg(
        collect_set(term_span).cast(_SPANS_SCHEMA).alias("terms")
    )

    def to_output_span(span: Column) -> Column:
        return struct(
            *[
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            ]
        )

    sorted_spans = sort_array(concat("identifiers", coalesce("terms", array())))
    joined = scanned.join(spans_by_row, "row_key", "left")
    return joined.select(
        "row_key", "doc_id", transform(sorted_spans, to_output_span).alias("spans")
    )


def _find_recurring_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return ``(entity, text_hash, copies, with_entity)`` for entities in at least ``min_texts`` distinct texts.

    Entities that occur in exactly the same texts yield the same disclosure for every term, so only one is kept.
    """
    entity_texts = mentions.select("text_hash", explode("entities").alias("entity"))
    entity_texts = materialize(
        entity_texts.groupBy("entity", "text_hash").agg(count("*").alias("copies"))
    )
    entities = (
        entity_texts.groupBy("entity")
        .agg(
            set_fingerprint("text_hash").alias("texts"),
            F.sum("copies").alias("with_entity"),
        )
        .where(col("texts.size") >= min_texts)
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return skew_join(entity_texts, materialize(entities.drop("texts")), ["entity"])


def _find_rare_terms(
    documents: DataFrame,
    num_docs: int,
    candidates: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return ``(term, with_term)`` for the ``(term, bound)`` candidates whose document frequency is at most ``bound``.

    Terms that exceed their bound are pruned after each shard, so tasks stop emitting counts for common words.
    """
    shard_ends = [num_docs]
    checkpointer = LoopCheckpointer()
    while shard_ends[0] > _FIRST_PORTION:
        shard_ends.insert(0, shard_ends[0] // _PORTION_GROWTH)
    terms, metrics = checkpointer.advance(
        candidates.withColumn("earlier", lit(0)), count=count("*")
    )
    for start, stop in itertools.pairwise([0, *shard_ends]):
        if not metrics["count"]:
            break
        shard = documents.where(
            pmod(xxhash64("text"), lit(num_docs)).between(start, stop - 1)
        )
        counts = _compute_document_frequencies(
            shard, BloomFilter(terms, col("term"), metrics["count"]), policy
        )
        running_total = (col("earlier") + zeroifnull("with_term")).alias("earlier")
        totals = terms.join(counts, "term", "left").select(
            "term", "bound", running_total
        )
        terms, metrics = checkpointer.advance(
            totals.where(col("earlier") <= col("bound")), count=count("*")
        )
    return terms.select("term", col("earlier").alias("with_term"))


def _compute_document_frequencies(
    documents: DataFrame, term_filter: BloomFilter, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``(term, with_term)``, the document frequency of each term that passes ``term_filter``.

    A document counts if it contains the term itself or any term that generalises to it.
    """
    shared_filter = term_filter.shared()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in slice_text_batches(batches):
            pending.append(
                _count_terms_in_slice(batch["text"], policy, shared_filter.value)
            )
            if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                yield from _sum_term_counts(pending)
                pending.clear()
        yield from _sum_term_counts(pending)

    partial_counts = select_texts(documents).mapInArrow(
        count_partition, "term bigint, texts_sum bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("texts_sum").alias("with_term"))


def _sum_term_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    return (
        pa.concat_tables(counts)
        .group_by("term", use_threads=False)
        .aggregate([("texts", "sum")])
        .to_batches()
    )


def _count_terms_in_slice(
    texts: pa.Array, policy: SanitisationPolicy, term_filter: LocalBloomFilter
) -> pa.Table:
    terms = words.terms(texts)
    vocabulary, codes = terms.coded()
    form_hashes = _hash_term_forms(vocabulary, policy)
    filter_hits = term_filter.passing(form_hashes.ravel())
    hashes, inverse_indices = np.unique(
        form_hashes.ravel()[filter_hits], return_inverse=True
    )
    form_codes = np.full(form_hashes.shape, -1, np.int32)
    form_codes.flat[filter_hits] = inverse_indices
    token_codes = form_codes[codes].ravel()
    matched_idx = np.flatnonzero(token_codes >= 0)
    _, distinct_codes, _ = words.count_codes(
        np.searchsorted(matched_idx, 2 * terms.offsets), token_codes[matched_idx]
    )
    return pa.table(
        {
            "term": hashes.view(np.int64),
            "texts": np.bincount(distinct_codes, minlength=len(hashes)),
        }
    )


def _hash_term_forms(vocabulary: pa.Array, policy: SanitisationPolicy) -> np.ndarray:
    """Return one row per term, containing its hash and the hash of its broader term."""
    broader = policy.broader(vocabulary).dictionary_encode()
    broader_hashes = words.hash_words(broader.dictionary)[broader.indices.to_numpy()]
    return np.column_stack([words.hash_words(vocabulary), broader_hashes])


def _find_identifiers(
    texts: pa.Array, policy: SanitisationPolicy
) -> Iterator[tuple[int, int, str, int, int]]:
    """Yield the row index, detector index, normalised entity, start and end of each identifier."""
    for detector_idx, detector in enumerate(policy.detectors):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).to_pylist():
            for match in detector.pattern.finditer(texts[row].as_py()):
                if entity := detector.entity(match):
                    yield row, detector_idx, f"{detector.kind}:{entity}", *match.span()


def _extract_entity_hashes(texts: pa.Array, policy: SanitisationPolicy) -> pa.Array:
    """Return the distinct entity hashes for each text."""
    mentions = sorted(
        {(row, entity) for row, _, entity, _, _ in _find_identifiers(texts, policy)}
    )
    offsets = np.searchsorted([row for row, _ in mentions], np.arange(len(texts) + 1))
    return arrays.to_lists(
        offsets,
        words.hash_words(pa.array([entity for _, entity in mentions], pa.string())),
    )


def _extract_term_hashes(texts: pa.Array, policy: SanitisationPolicy) -> pa.Array:
    """Return the distinct hashes of each text's terms and their broader terms."""
    terms = words.terms(texts)
    vocabulary, codes = terms.coded()
    hashes, inverse_indices = np.unique(
        _hash_term_forms(vocabulary, policy).ravel(), return_inverse=True
    )
    offsets, distinct_codes, _ = words.count_codes(
        2 * terms.offsets, inverse_indices.reshape(-1, 2)[codes].ravel()
    )
    return arrays.to_lists(offsets, hashes[distinct_codes])


def _scan_texts(
    texts: pa.Array, policy: SanitisationPolicy, term_filter: LocalBloomFilter
) -> list:
    """Return each text's identifiers and the candidate disclosing terms that do not overlap them."""
    located = _LocatedTerms(texts)
    vocabulary, codes = located.terms.coded()
    hashes = words.hash_words(vocabulary)
    is_candidate = np.isin(codes, term_filter.passing(hashes), kind="table")
    identifiers: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, detector_idx, _, start, end in _find_identifiers(texts, policy):
        kind = policy.detectors[detector_idx].kind
        identifiers[row].append(
            (start, detector_idx, end, kind, _format_placeholder(kind))
        )
        is_candidate[located.overlapping(row, start, end)] = False
    candidate_indices = np.flatnonzero(is_candidate)
    offsets = np.searchsorted(candidate_indices, located.terms.offsets)
    text_starts = located.origins[arrays.parent_indices(offsets)]
    candidates = {
        "start": located.starts[candidate_indices] - text_starts,
        "end": located.ends[candidate_indices] - text_starts,
        "term": hashes[codes[candidate_indices]].view(np.int64),
        "broader": policy.broader(located.terms.occurrences.take(candidate_indices)),
    }
    return [
        identifiers,
        arrays.to_lists(offsets, pa.record_batch(candidates).to_struct_array()),
    ]


class _LocatedTerms:
    """Tokenised texts, with term ``starts`` and ``ends`` and text start offsets (``origins``) in code points."""

    def __init__(self, texts: pa.Array):
        utf8 = words.Utf8Buffer.folded(texts)
        char_pos = utf8.code_points_before()
        self.terms = utf8.words(utf8.where(words.ALPHANUMERIC))
        self.starts, self.ends, self.origins = (
            char_pos[self.terms.starts],
            char_pos[self.terms.ends],
            char_pos[utf8.offsets],
        )

    def overlapping(self, row: int, start: int, end: int) -> slice:
        """Return the slice of terms that overlap ``[start, end)`` in the text at ``row``."""
        first = np.searchsorted(self.ends, self.origins[row] + start, "right")
        last = np.searchsorted(self.starts, self.origins[row] + end)
        return slice(
            max(first, self.terms.offsets[row]), min(last, self.terms.offsets[row + 1])
        )


def _format_placeholder(kind: str) -> str:
    return f"[{kind.upper()}]"


def _replace_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
