"""Tests for secret scanning and redaction. All credentials are synthetic test data."""

import pytest

from gridseries.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP12" * 2

CASES = {
    f'😀 TOKEN = "{HEX}"': [
        ("assign", f'TOKEN = "{HEX}'),
        ("hex", HEX),
        ("literal", HEX),
    ],
    f"api_key:{ACCESS}": [
        ("assign", f"api_key:{ACCESS}"),
        ("access", ACCESS),
        ("literal", ACCESS),
    ],
    f"{ACCESS[:-1]} {HEX[:-1]}": [],
    "token=token = abcdefgh": [],
    "to\N{KELVIN SIGN}en = abcdefgh": [],
    'dbPwd: str = "c0rrect h0rse!"': [("literal", "c0rrect h0rse!")],
    "settings[\"signing-key\"] = 'x9$Lq#27vB'": [("literal", "x9$Lq#27vB")],
    '#define DB_PASS "Zq7!rT2@wx"': [("literal", "Zq7!rT2@wx")],
    "<db><Password>Zq7!rT2@wx</Password></db>": [("literal", "Zq7!rT2@wx")],
    "run --db-pass=Zq7!rT2@wx --port=543210": [("literal", "Zq7!rT2@wx")],
    'a = "Jx82kQ"\nb := a + "p0Zr4m"\nc = b\nself.password = c': [
        ("propagated", "Jx82kQ"),
        ("propagated", "p0Zr4m"),
    ],
    'X=old-v4lue\nX=n3w-valu3!\nexport DB_PWD="${X}"\nX=l4ter-one': [
        ("propagated", "n3w-valu3!")
    ],
    'pwd = read("Zq7!rT2@wx"); pwd = "<your value>"; pwd = "********"; title = "Zq7!rT2@wx"': [],
    "The key: patience. A mountain pass: narrow and steep. if pwd == other9value": [],
}


@pytest.fixture(scope="module")
def found(spark):
    scanned_rows = scan_secrets(documents_from_texts(spark, CASES)).collect()
    return {
        row.text: [
            (finding.kind, row.text[finding.start : finding.end])
            for finding in row.secrets
        ]
        for row in scanned_rows
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_secret_spans(found, text):
    assert found[text] == CASES[text]


def test_propagates_constants_through_long_assignment_chain(spark):
    assignments = "".join(f"v{n + 1} = v{n}\n" for n in range(20_000))
    (row,) = scan_secrets(
        documents_from_texts(
            spark, [f'v0 = "Zq7!rT2@wx"\n{assignments}auth.passphrase = v20000']
        )
    ).collect()
    assert [finding[:5] for finding in row.secrets] == [
        ("propagated", 6, 16, 6, "auth.passphrase")
    ]


def test_redacts_each_span_once_and_preserves_other_text(spark):
    adversarial_texts = [
        "a-" * 100_000 + " =",
        "-" * 100_000 + ":",
        'x="' * 50_000,
        "a=b+" * 50_000,
        "z" * 500_000 + " :",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, *adversarial_texts]
    long_text = generate_text(0, 200_000)
    rows = [
        (None, f"{HEX} {ACCESS}"),
        *[(-1, f'{long_text} token = "{HEX}".')] * 2,
        *enumerate(clean_texts),
    ]
    expected = [
        "[REDACTED] [REDACTED]",
        *[f'{long_text} token = "[REDACTED]".'] * 2,
        *clean_texts,
    ]
    redacted_df = redact_secrets(documents(spark, rows))
    assert [
        text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")
    ] == expected
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
