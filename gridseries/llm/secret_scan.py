"""Detect and redact credentials, based on their format and on the names they are assigned to."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridseries.llm.assignments import lex_assignments
from gridseries.llm.batches import configure_arrow_batch_size

# Maps each kind to its regex, the capture group holding the secret, and the secret's minimum length.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "literal", "propagated")

# Confidence that a name with one of these suffixes holds a secret.
_SENSITIVE_ENDINGS = (
    (
        1.0,
        re.compile(
            r"(password|passwd|passphrase|secret|(api|access|private|secret|signing|master)_?key)$"
        ),
    ),
    (
        0.9,
        re.compile(
            r"(token|credentials?|authorization|connection_?string|(^|_)(pwd|pass|dsn))$"
        ),
    ),
    (0.6, re.compile(r"(^|_)(key|auth|salt|signature|cookie|session_?id)$")),
)
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
# Placeholder values that are not real secrets.
_PLACEHOLDER = re.compile(
    r"(?i)null|none|true|false|undefined|required|<.*>|\[.*\]|(your|example|change_?me|todo).*"
)
_MIN_LITERAL_CHARS = 6

_FINDINGS_SCHEMA = "array<struct<kind string, start int, end int, value_start int, name string, score double>>"


class Finding(NamedTuple):
    """A text span containing a secret. The value runs from ``value_start`` to ``end`` and is assigned to ``name``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None
    score: float


def _score_name_sensitivity(name: str) -> float:
    normalised_name = _WORD_BREAK.sub("_", name).lower().rstrip("_0123456789")
    return next(
        (
            weight
            for weight, suffix in _SENSITIVE_ENDINGS
            if suffix.search(normalised_name)
        ),
        0.0,
    )


def _score_value_plausibility(value: str, quoted: bool) -> float:
    """Score a value from 0 (too short, a placeholder or an unquoted word) to 1 (four bits of entropy per character)."""
    if (
        len(value) < _MIN_LITERAL_CHARS
        or _PLACEHOLDER.fullmatch(value)
        or not quoted
        and value.rstrip(".!?").isalpha()
    ):
        return 0.0
    probabilities = [count / len(value) for count in Counter(value).values()]
    return min(1.0, -sum(p * math.log2(p) for p in probabilities) / 4)


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Finding]:
    """Yield findings for assigned literals, scored by the most sensitive name that each value propagates to."""
    assignments = lex_assignments(text)
    sensitivities = [
        (_score_name_sensitivity(assignment.name), assignment.name)
        for assignment in assignments
    ]
    # Values only propagate forwards, so a single reverse pass resolves assignment chains of any length.
    for index, assignment in reversed(list(enumerate(assignments))):
        sensitivity, name = sensitivities[index]
        for source in assignment.sources:
            if sensitivity > sensitivities[source][0]:
                sensitivities[source] = sensitivities[index]
        for start, end, quoted in assignment.literals if sensitivity else ():
            if (
                score := sensitivity
                * _score_value_plausibility(text[start:end], quoted)
            ) >= min_score:
                yield Finding(
                    "literal" if name == assignment.name else "propagated",
                    start,
                    end,
                    start,
                    name,
                    score,
                )


def _find_secrets(text: str, min_score: float) -> list[Finding]:
    findings = [
        Finding(
            kind, *match.span(), match.start(group), match[1] if group else None, 1.0
        )
        for kind, (pattern, group, min_chars) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_chars
    ]
    if any(marker in text for marker in ("=", ":", "</", "#define")):
        findings += _find_assigned_secrets(text, min_score)
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column: an array with one struct per ``Finding``.

    The kinds ``assign``, ``access`` and ``hex`` are full matches of fixed patterns. A ``literal`` is assigned directly
    to a sensitive name, and a ``propagated`` value reaches one through other names; both must score at least
    ``min_score``. Spans are zero-based, end-exclusive code point offsets. They may overlap, and are sorted by start,
    then kind. Each row's full text is scanned independently, without a shuffle; null or empty text has no findings.
    """
    configure_arrow_batch_size(docs.sparkSession)
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_secrets(text.as_py() or "", min_score) for text in texts],
            findings_type,
        )

    return docs.withColumn("secrets", scan_batch.asNondeterministic()("text"))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Mask the values that ``scan_secrets`` finds in ``text``, merging overlaps. Other text and nulls are unchanged."""
    configure_arrow_batch_size(docs.sparkSession)

    def redact_text(text: str | None) -> str | None:
        parts, last_end = [], 0
        for start, end in sorted(
            (finding.value_start, finding.end)
            for finding in _find_secrets(text or "", min_score)
        ):
            if start > last_end or not parts:
                parts += [text[last_end:start], mask]
            last_end = max(last_end, end)
        return "".join(parts) + text[last_end:] if parts else text

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(text.as_py()) for text in texts], pa.string())

    return docs.withColumn("text", redact_batch.asNondeterministic()("text"))
