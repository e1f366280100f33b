"""Incrementally scan every file version for secrets, processing identical content only once per rule.

The text of a file version is a *blob*, identified by its SHA-256. A ledger records which rule versions have scanned
each blob, along with their findings. Each run scans only the (blob, rule version) pairs missing from the ledger, then
joins the findings back to all paths, so editing a rule reruns only that rule. The ledger stores offsets, never the
secrets themselves. All scanning uses native Spark SQL expressions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import select_texts
from tillhouse.plans.lineage import materialize, materialize_with_metrics
from tillhouse.plans.skew import skew_join
from tillhouse.sources.store import Store

SCANS, FINDINGS = "blob_scans", "blob_findings"


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost non-overlapping matches of a Java regex ``pattern``, which must not match the empty string.

    If a match's capture ``group`` is shorter than ``min_length``, the match is discarded and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Generic secret patterns: values assigned to credential-like names, access key IDs and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials in standard formats: PEM private keys, JSON web tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{4,128}+@"),
)


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = (*GENERIC_RULES, *FORMAT_RULES),
) -> DataFrame:
    """Update the ledger and return ``path_columns``, ``blob`` and ``spans`` for every row of ``file_versions``.

    ``file_versions`` has a ``text`` column and location columns, such as repository, path and revision. ``spans``
    lists ``(kind, start, end)`` in code points, end exclusive, sorted by start and then by rule order. Paths may be
    null or duplicated. A run's scans and findings are committed to the ledger atomically. Without ``ledger_dir``, the
    ledger starts empty and lasts only for the lifetime of the Spark application.
    """
    ledger = Store(file_versions.sparkSession, ledger_dir)
    texts = select_texts(file_versions, struct(*path_columns).alias("path")).withColumn(
        "blob", sha2("text", 256)
    )
    paths = materialize(texts.drop("text"))
    pending_scans, metrics = materialize_with_metrics(
        _find_unscanned_blobs(paths, ledger, rules), blobs=count("*")
    )
    if metrics["blobs"] or SCANS not in ledger:
        # Read each blob from just one of its paths, so heavily duplicated files do not skew the join.
        unscanned_blobs = texts.select(_path_hash(), "blob", "text").join(
            pending_scans, ["holder", "blob"]
        )
        with ledger.transaction() as txn:
            txn.append(FINDINGS, _scan_blobs(unscanned_blobs, rules))
            txn.append(SCANS, pending_scans.select("blob", "rule_versions"))

    joined = skew_join(
        paths,
        materialize(_group_spans_by_blob(ledger.table(FINDINGS), rules)),
        ["blob"],
        "left",
    )
    return joined.select("path.*", "blob", coalesce("spans", array()).alias("spans"))


def _path_hash() -> Column:
    return xxhash64("path").alias("holder")


def _find_unscanned_blobs(
    paths: DataFrame, ledger: Store, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``(blob, holder, rule_versions)`` for blobs that at least one current rule version has not scanned."""
    blobs = paths.groupBy("blob").agg(F.min(_path_hash()).alias("holder"))
    current_versions = lit([rule.version for rule in rules])
    if SCANS not in ledger:
        return blobs.withColumn("rule_versions", current_versions)
    scanned = (
        ledger.table(SCANS)
        .groupBy("blob")
        .agg(flatten(collect_list("rule_versions")).alias("done"))
    )
    missing = array_except(current_versions, coalesce("done", array())).alias(
        "rule_versions"
    )
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", "holder", missing)
        .where(size("rule_versions") > 0)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``(blob, rule_version, start, end)`` per finding. ``end`` is the running sum of gap and match lengths."""
    rule_results = [
        struct(lit(rule.version).alias("rule_version"), _matches(rule).alias("matches"))
        for rule in rules
    ]
    scans = blobs.select("blob", inline(array(*rule_results))).where(
        col("matches").isNotNull()
    )
    matches = scans.dropDuplicates(["blob", "rule_version"]).select(
        "blob", "rule_version", posexplode("matches").alias("turn", "match")
    )
    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("match.gap") + col("match.length")).over(window)
    )
    start = (col("end") - col("match.length")).alias("start")
    return with_offsets.where("match.passes").select(
        "blob", "rule_version", start, "end"
    )


def _matches(rule: SecretRule) -> Column:
    """Return ``(gap, length, passes)`` per match, or null if the rule is not pending or does not match.

    ``gap`` is the length of the unmatched text before the match, and ``passes`` is the ``min_length`` check.
    """
    pattern = lit(rule.pattern)
    groups = regexp_extract_all("text", pattern, rule.group)
    match_info = arrays_zip(
        transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        transform(
            regexp_extract_all("text", pattern, 0), lambda match: length(match)
        ).alias("length"),
        transform(groups, lambda group: length(group) >= rule.min_length).alias(
            "passes"
        ),
    )
    return when(
        array_contains("rule_versions", rule.version) & col("text").rlike(rule.pattern),
        match_info,
    )


def _group_spans_by_blob(findings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kinds = lit([rule.kind for rule in rules])
    sorted_spans = sort_array(collect_list(struct("start", "place", "end")))

    def to_output_span(span: Column) -> Column:
        return struct(
            kinds[span["place"] - 1].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    current_findings = findings.withColumn("place", rule_position).where(
        col("place") > 0
    )
    return current_findings.groupBy("blob").agg(
        transform(sorted_spans, to_output_span).alias("spans")
    )
