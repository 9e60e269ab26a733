import random
import re
import textwrap

import pytest

from gridseries.llm import queries, scratch
from gridseries.llm.license_scan import scan_licenses
from gridseries.llm.license_templates import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


def bigrams(text):
    words = text.split()
    return set(zip(words, words[1:]))


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = [
        (f"L{n:02}", " ".join(generate_text(n // 2, 60).split()[: 3 + 3 * n]))
        for n in range(16)
    ]
    texts = []
    for _, template in templates * 20:
        words = template.split()
        prefix = words[: rng.randint(len(words) // 2, len(words))]
        texts.append(" ".join(prefix + generate_text(99, rng.randrange(9)).split()))
    expected = []
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        scores = [
            (
                -2
                * len(doc_bigrams & bigrams(text))
                / (len(doc_bigrams) + len(bigrams(text))),
                name,
            )
            for name, text in templates
        ]
        neg_dice, name = min(scores)
        expected.append(
            (doc_id, [{"license": name, "dice": -neg_dice}] if -neg_dice >= 0.8 else [])
        )
    assert (
        collect_sorted_rows(
            scan_licenses(documents_from_texts(spark, texts), templates),
            "doc_id",
            "licenses",
        )
        == expected
    )
    assert 50 < sum(bool(matches) for _, matches in expected) < 270


def test_detects_notices_headers_and_full_license_texts(spark):
    mit = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    apache = next(text for name, text in TEMPLATES if name == "Apache-2.0")
    header = textwrap.indent(textwrap.fill(apache, 40), "# ")
    cases = {
        "MIT License\n\nCopyright (c) 2020 A Made-up Holder\n\n"
        + textwrap.fill(mit, 50): ["MIT"],
        f"#!/bin/sh\n#\n{header}\n#\n{generate_text(0, 300)}": ["Apache-2.0"],
        f"{generate_text(1, 100_000)}\nLICENCED UNDER: cc by-nc 4.0\n{generate_text(2, 20)}": [
            "CC-BY-NC-4.0"
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "Released under the MIT License.\n© 2021 Someone. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "The fishing license of the boat was released under the old rules.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    notice = (None, "Licensed under the ISC License.")
    scanned = scan_licenses(documents(spark, [notice, notice, *enumerate(cases)]))
    actual = collect_sorted_rows(scanned, "doc_id", "licenses.license", "licenses.dice")
    assert actual[:2] == [(None, ["ISC"], [1])] * 2
    assert [names for _, names, _ in actual[2:]] == list(cases.values())


def test_detects_licenses_in_prose_and_multi_paragraph_headers(spark):
    def build_header(name):
        text = max(
            (text for license_id, text in TEMPLATES if license_id == name), key=len
        )
        paragraphs = re.split(r"\s(?=\d\. |THIS SOFTWARE IS)", " ".join(text.split()))
        return "\n#\n".join(
            textwrap.indent(textwrap.fill(paragraph, 70), "# ")
            for paragraph in paragraphs
        )

    code = "\n".join(generate_text(line, 8) for line in range(200))
    cases = {
        f"{code}\n{build_header('BSD-2-Clause')}\n{code}": ["BSD-2-Clause"],
        f"{build_header('BSD-3-Clause')}\n{code}\n{build_header('MIT')}\n{code}": [
            "BSD-3-Clause",
            "MIT",
        ],
        f"{generate_text(0, 50)}. Released under the MIT License. {generate_text(1, 50)}": [
            "MIT"
        ],
        f"{generate_text(0, 50)}! Licensed under the Apache\nLicense, Version 2.0. {generate_text(1, 50)}": [
            "Apache-2.0"
        ],
        f"{generate_text(0, 50)}\nLicensed under CC BY 4.0. {generate_text(1, 50)}": [
            "CC-BY-4.0"
        ],
        f"// SPDX-License-Identifier: GPL-2.0-only\n{code}": ["GPL-2.0"],
        f"// SPDX-License-Identifier: EPL-2.0\n{code}": [],
        f"Released under\nthe MIT License\n{generate_text(0, 2)}\n\n\n"
        * 20_000: ["MIT"],
    }
    actual = collect_sorted_rows(
        scan_licenses(documents_from_texts(spark, cases)), "doc_id", "licenses.license"
    )
    assert [names for _, names in actual] == list(cases.values())


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_prefilter_keeps_matches_sharing_only_shortest_bigrams(spark, min_dice):
    words = ["w" * length for length in range(1, 14)]
    docs = documents_from_texts(
        spark, [" ".join(words[: overlap + 1]) for overlap in range(13)]
    )
    actual = collect_sorted_rows(
        scan_licenses(docs, [("L", " ".join(words))], min_dice),
        "doc_id",
        "licenses.dice",
    )
    dice_scores = [2 * overlap / (overlap + 12) for overlap in range(13)]
    assert actual == [
        (overlap, [dice] * (dice >= min_dice))
        for overlap, dice in enumerate(dice_scores)
    ]


def test_handles_tied_templates_empty_input_and_oversized_template(spark):
    tied_templates = [("B", "free for all"), ("A", "Free, for all!")]
    assert collect_sorted_rows(
        scan_licenses(documents_from_texts(spark, ["free for all"]), tied_templates),
        "licenses.license",
    ) == [(["A"],)]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(documents(spark, []), [("huge", "x" * 9_000_000)])


def test_plan_avoids_python_udfs_cross_joins_and_set_recomputation(
    spark, data_root, as_on_a_cluster, monkeypatch
):
    steps, materialize = [], scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df, **options: steps.append(df) or materialize(df, **options),
    )
    steps.append(queries.document_licenses(spark, str(data_root / "sf0.001")))
    plan = "\n".join(
        step._jdf.queryExecution().executedPlan().toString() for step in steps
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|Filter .*array_distinct", plan
    )
