"""Detect credentials in documents and distinguish copied examples from likely live secrets.

Regex patterns extract candidates. Each value is then counted across the whole corpus by its SHA-256
digest: a value with many owners and repositories is treated as a documentation example, while a
high-entropy value with a single owner may be live.

Only the few documents with candidates are shuffled. Occurrences are deduplicated by owner and repository
before counting, and adaptive query execution handles skew from frequent values when the counts are joined back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import (
    SPANS_TYPE,
    make_chunked_udf,
    text_of,
    temp_column_name,
)
from spendlens.llm.editing import replace_spans
from spendlens.operators.joins import join_lookup
from spendlens.storage import save_table, temporary_tables

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of credential. The value is the last regex group, or the whole match if none.

    Patterns must be valid in both Python and RE2. A ``tentative`` kind is reported only if it may be live,
    and a ``mixed`` one requires digits, uppercase letters and lowercase letters.
    """

    kind: str
    pattern: str
    min_length: int = 0
    tentative: bool = False
    mixed: bool = False

    def accepts(self, value: str) -> bool:
        char_checks = (str.isupper, str.islower, str.isdigit) if self.mixed else ()
        return len(value) >= self.min_length and all(
            any(map(check, value)) for check in char_checks
        )


Detectors = tuple[Detector, ...]

DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
        tentative=True,
    ),
    Detector("bearer", r"\bBearer +([A-Za-z0-9+/_.=-]{20,})", tentative=True),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]{8,})@", tentative=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})-----END",
        tentative=True,
    ),
    Detector("random", r"[A-Za-z0-9+]{32,}", tentative=True, mixed=True),
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying a value as a widely copied example or a likely real credential."""

    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.5  # bits per character


_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "detector": pa.int32(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "value_end": pa.int64(),
        "digest": pa.string(),
        "entropy": pa.float64(),
    }
)
_CANDIDATES_TYPE = """array<struct<start: bigint, detector: int, end: bigint, value_start: bigint, value_end: bigint,
    digest: string, entropy: double>>"""
_DUMMY_VALUE_PATTERN = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your[_-]|x{6}", re.IGNORECASE
)


def find_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
    detectors: Detectors = DETECTORS,
) -> DataFrame:
    """Add a ``secrets`` array of each text's findings, sorted by start offset and then by ``detectors`` order.

    Each detector contributes its leftmost non-overlapping matches. A finding has its ``kind``;
    ``start, end`` of the match and ``value_start, value_end`` in code points; the value's ``digest``;
    its counts of distinct ``owners`` and ``repositories``; and the first ``verdict`` that applies:

    - ``example``: the owner and repository counts both meet ``thresholds``
    - ``weak``: entropy is too low for a real credential, or the value is an obvious dummy
    - ``live``: the value has a single owner
    - ``shared``: anything else, which may be a live credential that others have copied

    Tentative kinds are reported only if live or shared. Null and empty texts have no findings. A null owner or
    repository counts as one distinct value. Duplicate rows each get the findings but do not affect the counts.
    """
    unmatched_df, matched_df = _scan(docs, owner, repository, thresholds, detectors)
    empty_findings = F.array().cast(matched_df.schema["findings"].dataType)
    temp_col = temp_column_name()
    combined_df = unmatched_df.withColumn(temp_col, empty_findings).union(
        matched_df.select("row.*", F.coalesce("findings", empty_findings))
    )
    return combined_df.withColumn("secrets", F.col(temp_col)).drop(temp_col)


def redact_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
    detectors: Detectors = DETECTORS,
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each value detected by :func:`find_secrets` with a placeholder, merging overlapping spans.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """
    unmatched_df, matched_df = _scan(docs, owner, repository, thresholds, detectors)
    findings = (
        F.filter("findings", lambda x: x["verdict"] != "example")
        if keep_examples
        else F.col("findings")
    )
    value_spans = F.transform(
        findings, lambda x: F.struct(x["value_start"], x["value_end"])
    ).cast(SPANS_TYPE)
    redacted_text = make_chunked_udf(
        partial(replace_spans, replacement=PLACEHOLDER), "string"
    )(text_of("row.text"), value_spans)
    redacted_df = matched_df.select(
        F.col("row")
        .withField("text", F.coalesce(redacted_text, "row.text"))
        .alias("row")
    )
    return unmatched_df.union(redacted_df.select("row.*"))


def _scan(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    thresholds: OwnershipThresholds,
    detectors: Detectors,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents that match no pattern, and the rest as a ``row`` struct with nullable ``findings``."""
    has_match_udf = make_chunked_udf(
        partial(_matches_any_detector, detectors=detectors), "boolean"
    )
    candidates_udf = make_chunked_udf(
        partial(_extract_candidates, detectors=detectors), _CANDIDATES_TYPE
    )
    scanned_df = docs.select(
        F.struct("*"), owner, repository, candidates_udf(text_of())
    )
    scanned_df = scanned_df.toDF("row", "owner", "repository", "candidates")
    with temporary_tables(docs.sparkSession, "secrets") as save:
        matched_df = save(
            scanned_df.dropna(subset="candidates").withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        classified_df = matched_df.join(
            _build_findings(matched_df, thresholds, detectors), "number", "left"
        )
        return docs.filter(~has_match_udf(text_of())), save_table(
            classified_df.select("row", "findings"), "secrets"
        )


def count_owners_and_repositories(occurrences: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per ``digest``. Repositories are scoped to their owner."""
    per_owner = (
        occurrences.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _build_findings(
    matched_df: DataFrame, thresholds: OwnershipThresholds, detectors: Detectors
) -> DataFrame:
    """Classify the candidates and return the sorted ``findings`` for each row ``number`` that has any."""
    occurrences = matched_df.select(
        "number", "owner", "repository", F.inline("candidates")
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    detector_index = F.col("detector")
    verdict = (
        F.when(
            (owners >= thresholds.example_owners)
            & (repositories >= thresholds.example_repositories),
            "example",
        )
        .when(F.col("entropy") < thresholds.min_entropy, "weak")
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    is_tentative = F.lit([d.tentative for d in detectors])
    kinds = F.lit([d.kind for d in detectors])
    finding = F.struct(
        *(
            "start",
            "detector",
            "end",
            kinds[detector_index].alias("kind"),
            "value_start",
            "value_end",
        ),
        *("digest", "owners", "repositories", verdict.alias("verdict")),
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("detector")
    )
    with_counts_df = join_lookup(
        occurrences, count_owners_and_repositories(occurrences), ["digest"]
    )
    reported_df = with_counts_df.filter(
        ~is_tentative[detector_index] | verdict.isin("live", "shared")
    )
    return reported_df.groupBy("number").agg(sorted_findings.alias("findings"))


def _matches_any_detector(texts: pa.Array, detectors: Detectors) -> pa.Array:
    """Return whether each text matches any pattern, using one combined regex in a single pass."""
    return pc.match_substring_regex(
        texts, "|".join(f"(?:{detector.pattern})" for detector in detectors)
    )


def _extract_candidates(texts: pa.Array, detectors: Detectors) -> pa.Array:
    """Return a list of candidates for each text that matches a pattern, and null for the others."""
    candidates = [None] * len(texts)
    for row in np.flatnonzero(
        _matches_any_detector(texts, detectors).to_numpy(zero_copy_only=False)
    ):
        candidates[row] = list(_iter_matches(texts[row].as_py(), detectors))
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _iter_matches(text: str, detectors: Detectors) -> Iterator[tuple]:
    for detector_index, detector in enumerate(detectors):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if detector.accepts(value):
                digest = hashlib.sha256(value.encode()).hexdigest()
                yield match.start(), detector_index, match.end(), *match.span(
                    match.re.groups
                ), digest, _entropy(value)


def _entropy(value: str) -> float:
    """Return the Shannon entropy in bits per character, or 0 for an obvious dummy value."""
    if _DUMMY_VALUE_PATTERN.search(value):
        return 0.0
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)
