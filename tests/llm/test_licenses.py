import random
from pathlib import Path

import pytest

from tallyworks.llm import queries
from tallyworks.llm.license_templates import (
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    MIT_GRANT,
    LicenseTemplate,
    common_templates,
)
from tallyworks.llm.licenses import (
    TemplateIndex,
    banded_alignment,
    scan_licenses,
    winnow,
)
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, documents, random_text
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def found():
    index = TemplateIndex(common_templates(), 0.8)

    def scan(text: str) -> list[tuple[str, float, str]]:
        matches = index.matches(text.encode())
        return [
            (match["license"], match["coverage"], text[match["start"] : match["end"]])
            for match in matches
        ]

    return scan


def full_alignment_score(template: list[bytes], words: list[bytes]) -> int:
    prev_row, best_score = [0] * (len(words) + 1), 0
    for template_word in template:
        row = [0]
        for i, word in enumerate(words):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if word == template_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def test_full_width_band_matches_full_alignment():
    rng = random.Random(0)
    for _ in range(200):
        template, words = (
            rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(1, 25))
            for _ in range(2)
        )
        assert banded_alignment(template, words, -25, 25).score == full_alignment_score(
            template, words
        )


def test_shared_trigram_produces_common_fingerprint():
    for seed in range(100):
        shared = random_text(seed, 3)
        left, right = (
            f"{random_text(seed + n, 4)} {shared} {random_text(seed - n, 4)}".encode().split()
            for n in (1000, 2000)
        )
        assert set(winnow(left)[0]) & set(winnow(right)[0])


def test_each_template_matches_only_its_own_license(found):
    for template in (template for template in common_templates() if template.license):
        text = f"é🎁 {random_text(1, 30)}\n{template.text}\n{random_text(2, 30)}"
        assert found(text) == [(template.license, 1, template.text.rstrip("."))]


def test_detects_edited_grant_with_coverage_and_span(found):
    edited = (
        MIT_GRANT.upper()
        .replace("ANY PERSON", "ANYBODY AT ALL")
        .replace(" PUBLISH,", "")
        .replace("\n", "\n * ")
    )
    assert found(f"{random_text(1, 50)} {edited} {random_text(2, 50)}") == [
        ("MIT", pytest.approx(84 / 87), edited[:-1])
    ]
    assert found(MIT_GRANT[: len(MIT_GRANT) // 2]) == []
    bsd_matches = found(f"{BSD_GRANT} {BSD_THIRD_CLAUSE} {BSD_GRANT}")
    assert [name for name, *_ in bsd_matches] == ["BSD-3-Clause", "BSD-2-Clause"]


@pytest.mark.parametrize(
    ("ending", "expected"),
    [
        ("; version 2 of the License.", "GPL-2.0-only"),
        (", version 3.", "GPL-3.0-only"),
        (
            "; either version 2 of the License, or\n# (at your option) any later version.",
            "GPL-2.0-or-later",
        ),
        (
            "; either version 2, or (at your option) any later version.",
            "GPL-2.0-or-later",
        ),
        (", version 3 of the License or later.", "GPL-3.0-or-later"),
    ],
)
def test_distinguishes_gpl_only_from_or_later(found, ending, expected):
    notice = """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation"""
    assert [name for name, *_ in found(f"{notice}{ending} See below or later.")] == [
        expected
    ]


def test_spdx_tag_returns_full_expression(found):
    known_licenses = {
        template.license for template in common_templates() if template.license
    }
    other_expressions = {
        "BSD-3-Clause-Clear",
        "GPL-2.0+",
        "Zlib",
        "(MIT OR Apache-2.0)",
        "GPL-2.0-only WITH Linux-syscall-note",
    }
    for expression in known_licenses | other_expressions:
        tag = f"SPDX-License-Identifier: {expression}"
        assert (
            found(f"é🎁 /* {tag} */ or not.\n<!-- {tag}.-->")
            == [(expression, 1, tag)] * 2
        )
    assert (
        found(
            "Put an SPDX-License-Identifier in every file. SPDX-License-Identifier:\nnone"
        )
        == []
    )


def test_splits_words_on_unicode_punctuation_and_whitespace(found):
    assert found(
        "«Licensed under the “MIT License”» — All\xa0rights\u202freserved…"
    ) == [
        ("MIT", 1, "Licensed under the “MIT License"),
        ("LicenseRef-All-Rights-Reserved", 1, "All\xa0rights\u202freserved"),
    ]


def test_ignores_license_mentions_without_grant(found):
    mentions = "the GNU Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0"
    assert found(f"Secondary License means either {mentions}") == []


@pytest.mark.parametrize(
    "name", ["Apache-2.0", "CC0-1.0", "GPL-2", "GPL-3", "LGPL-2.1", "LGPL-3", "MPL-2.0"]
)
def test_full_license_text_matches_only_its_own_license(found, name):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("This system ships no license texts")
    assert {license for license, *_ in found(path.read_text())} == {
        name if "." in name else f"{name}.0"
    }


def test_indexed_banded_search_matches_exhaustive_search():
    class ExhaustiveIndex(TemplateIndex):
        def _candidates(self, words):
            return (
                (template_id, -len(template), len(words))
                for template_id, template in enumerate(self.words)
            )

    rng = random.Random(0)
    templates = common_templates()
    indexed = TemplateIndex(templates, 0.8)
    exhaustive = ExhaustiveIndex(templates, 0.8)
    n_matches = 0
    for seed, template in enumerate(templates * 2):
        words = template.text.split()
        for _ in range(rng.randint(1, 1 + len(words) // 7)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["reworded"] * rng.randint(
                0, 2
            )
        text = f"{random_text(seed, 20)} {' '.join(words)}. {random_text(-seed, 20)}".encode()
        assert indexed.matches(text) == (expected := exhaustive.matches(text)), text
        n_matches += len(expected)
    assert n_matches > len(templates) / 2


def test_ignores_notices_for_unknown_licenses(found):
    assert (
        found(
            "Released under the Foo License. Licensed under the Apache License, Version 1.0."
        )
        == []
    )


def test_finds_adjacent_matches_and_matches_at_end_of_long_text(found):
    assert len(found("All rights reserved. " * 300)) == 300
    assert (
        found(f"{random_text(1, 100_000)} Licensed under CC BY-NC 4.0")[0][0]
        == "CC-BY-NC-4.0"
    )


def test_handles_edge_cases_duplicate_rows_and_custom_templates(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "for staff use only"),
        (20, "FOR staff-use only"),
        (20, "FOR staff-use only"),
    ]
    scanned_df = scan_licenses(
        documents(spark, *rows), [LicenseTemplate("own", "For staff use only")]
    )
    match = [("own", 1, 0, 18)]
    assert collect_sorted(scanned_df) == [
        (None, match),
        *((n, []) for n in range(len(EDGE_CASE_TEXTS))),
        (20, match),
        (20, match),
    ]
    assert scan_licenses(corpus(spark, [])).isEmpty()
    assert collect_sorted(
        scan_licenses(corpus(spark, ["All rights reserved"]), [])
    ) == [(0, [])]
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(corpus(spark, []), [LicenseTemplate("short", "MIT License")])


def test_license_scan_query_finds_notices_in_sample_corpus(
    spark, sample_dir, sample_documents
):
    notices = {
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        (row["doc_id"], name)
        for row in sample_documents
        for name in [name for notice, name in notices.items() if notice in row["text"]]
        or [None]
    }
    assert (
        set(
            collect_sorted(queries.license_scan(spark, sample_dir), "doc_id", "license")
        )
        == expected
    )
