import random
import re
import textwrap
import time
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from liftledger.llm.license_scan import LicenseScanner
from liftledger.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tests.llm.support import (
    documents,
    sort_rows,
    make_corpus,
    make_edge_case_rows,
    prose,
)
from tests.support import get_physical_plan


def bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def get_full_license_text(name: str) -> str:
    return max(
        (template.text for template in COMMON_LICENSES if template.license == name),
        key=len,
    )


def test_pruned_search_matches_all_pairs_comparison(spark):
    rng = random.Random(0)
    vocabulary = [letter * size for letter in "abcdefgh" for size in range(1, 9)]
    template_words = [
        rng.choices(vocabulary, k=size) for size in (2, 3, 5, 8, 9, 15, 16, 17, 33, 60)
    ]
    texts = [
        " ".join(
            word
            for word in words + rng.choices(vocabulary, k=len(words) // 2)
            if rng.random() < keep_prob
        )
        for words in template_words * 8
        for keep_prob in (0.7, 0.9, 1.0)
    ]
    texts += [
        " ".join(words[:size])
        for words in template_words
        for size in range(len(words) + 1)
    ]
    texts += [
        " ".join(words[:4] + ["again"] * 100 + words[4:]) for words in template_words
    ]
    templates = [
        LicenseTemplate(str(i), " ".join(words))
        for i, words in enumerate(template_words)
    ]

    def reference_best_dice(text: str) -> float | None:
        text_bigrams = list(pairwise(text.split()))
        targets = [bigrams(template.text) for template in templates]
        windows = [
            set(text_bigrams[start:end])
            for start, end in combinations(range(len(text_bigrams) + 1), 2)
        ]
        best = max(
            (
                2 * len(window & target) / (len(window) + len(target))
                for window in windows
                for target in targets
            ),
            default=0,
        )
        return best if best >= 0.6 else None

    scanned_df = LicenseScanner(templates, 0.6).scan(make_corpus(spark, texts))
    actual = dict(scanned_df.select("doc_id", F.array_max("matches.dice")).collect())
    assert (
        actual == dict(enumerate(map(reference_best_dice, texts)))
        and 50 < list(actual.values()).count(None) < len(texts) - 50
    )


def test_closest_licenses_match_brute_force():
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    base_words = rng.choices(vocabulary, k=14)

    def perturb(words: list[str]) -> list[str]:
        return [
            word if rng.random() < 0.9 else rng.choice(vocabulary) for word in words
        ]

    templates = [
        LicenseTemplate(str(i), " ".join(perturb(base_words))) for i in range(8)
    ]
    scanner = LicenseScanner(templates, 0.7)
    matched_licenses = set()
    for _ in range(150):
        words = [
            *rng.choices(vocabulary, k=3),
            *perturb(rng.choice(templates).text.split()),
            *perturb(base_words[:5]),
        ]
        text_bigrams, dice_by_license = list(pairwise(words)), {}
        windows = [
            set(text_bigrams[start:end])
            for start, end in combinations(range(len(text_bigrams) + 1), 2)
        ]
        for name, target in (
            (template.license, bigrams(template.text)) for template in templates
        ):
            dice_by_license[name] = max(
                2 * len(window & target) / (len(window) + len(target))
                for window in windows
            )
        best, matches = max(dice_by_license.values()), scanner.find(" ".join(words))
        expected = {
            name for name, dice in dice_by_license.items() if dice == best >= 0.7
        }
        assert {
            match.license for match in matches if match.dice == best
        } == expected and bool(matches) == bool(expected)
        matched_licenses |= expected
    assert len(matched_licenses) == len(templates)


def test_scans_text_with_many_licenses_in_linear_time():
    text = (
        f"{get_full_license_text('MIT')}\n{get_full_license_text('ISC')}" * 300
        + " Released under the MIT License." * 5_000
    )
    start_time = time.process_time()
    assert [match[:2] for match in LicenseScanner().find(text)] == [
        ("MIT", 1),
        ("ISC", 1),
    ]
    assert time.process_time() - start_time < 10


def test_detects_notices_and_full_licenses_among_edge_cases(spark):
    # The copyright holder is fictional.
    header = textwrap.indent(
        f"Copyright (c) 2026 Example Ltd.\n\n{get_full_license_text('MIT')}\n",
        "# ",
        lambda _: True,
    )
    modified_bsd = get_full_license_text("BSD-3-Clause").replace(
        "copyright holder", "Example Ltd"
    )
    expected_by_text = {
        f"{prose(20, 60_000, 30)}\nReleased under the MIT licence.": "MIT",
        f"{prose(21)} Licensed under CC BY-NC 4.0. {prose(22)}": "CC-BY-NC-4.0",
        "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2": "GPL-2.0",
        f"{header}\n\n{prose(23, 900)}": "MIT",
        get_full_license_text("BSD-2-Clause"): "BSD-2-Clause",
        f"All rights reserved.\n{modified_bsd}": "BSD-3-Clause",
        "The fishing license is under the table, and all tables are reserved.": None,
    }
    notice_rows = [
        (doc_id, text, "a")
        for doc_id, text in zip(
            [20, 20, None, 23, 24, 25, 26], expected_by_text, strict=True
        )
    ]
    rows = make_edge_case_rows() + notice_rows + notice_rows[1:3]
    scanned_df = LicenseScanner().scan(documents(spark, rows))
    assert "Exchange" not in get_physical_plan(
        scanned_df
    ) and "BatchEvalPython" not in get_physical_plan(scanned_df)
    actual = scanned_df.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (row[0], expected_by_text.get(row[1])) for row in rows
    )
    rows_by_id = {row.doc_id: row for row in actual}
    assert [match.license for match in rows_by_id[25].matches] == [
        "BSD-3-Clause",
        "All-Rights-Reserved",
    ]
    assert 0.95 < rows_by_id[25].dice < 1 and rows_by_id[3].matches == []


def test_detects_licenses_regardless_of_line_and_paragraph_breaks(spark):
    names = [
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "ISC",
        "Apache-2.0",
        "GPL-3.0",
        "MPL-2.0",
    ]
    wrapped = [textwrap.fill(get_full_license_text(name).strip(), 60) for name in names]
    passages = [
        *wrapped,
        wrapped[0].replace("\n", "\n\n"),
        "released under\nthe MIT License",
    ]
    texts = [
        f"{prose(1, 900, 60)} İzmir {passage} and {prose(2, 900, 60)}"
        for passage in [*passages, "\n".join(wrapped)]
    ]
    *single_license_rows, multi_license_row = sorted(
        LicenseScanner().scan(make_corpus(spark, texts)).collect()
    )

    actual = [
        [(match.license, match.dice, match.passage) for match in row.matches]
        for row in single_license_rows
    ]
    assert actual == [
        [(name, 1.0, passage)]
        for name, passage in zip([*names, "MIT", "MIT"], passages, strict=True)
    ]
    assert {
        match.license: match.dice for match in multi_license_row.matches
    } == dict.fromkeys(names, 1.0)


def test_shared_prefix_alone_does_not_match_a_license(spark):
    # The notices are synthetic.
    expected = {
        "This work is licensed under the Example Company Agreement.": [],
        "Distributed under the terms of the contract between both parties.": [],
        "This work is licensed under CC BY 9.0.": [],
        "This work is licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "Licensed under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "This project is licensed under the Apache License, Version 1.0.": [],
        "This work is licensed under the GNU General Public License, version 2.1.": [],
        "This work is licensed under the GNU General Public License v3.": ["GPL-3.0"],
        "It may be distributed under the terms of the Sections above.": [],
        "MOZILLA PUBLIC LICENSE\nVersion 1.1\n1. Definitions. All Rights Reserved.": [
            "MPL-1.1",
            "All-Rights-Reserved",
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": ["CC0-1.0"],
        "This work is licensed under the GNU General Public License too.": [
            "GPL-2.0",
            "GPL-3.0",
        ],
    }
    actual = sorted(
        LicenseScanner()
        .scan(make_corpus(spark, expected))
        .select("doc_id", "matches.license")
        .collect()
    )
    assert [row.license for row in actual] == list(expected.values())


def test_handles_empty_input_and_rejects_invalid_min_dice(spark):
    assert LicenseScanner().scan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="Dice"):
        LicenseScanner(min_dice=0)
