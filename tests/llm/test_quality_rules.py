import random
import re
from collections import Counter

from liftledger.llm.quality_rules import QualityRules
from tests.llm.support import (
    assert_no_python_or_cross_join,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_stats(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_edge_case_statistics_match_reference(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(60)]
    fragments = ["a ", "b ", "A", "\n", "\r\n", "|#", "\N{GRINNING FACE}"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(60)]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [" ".join(unique_words[:size] + unique_words[:15]) for size in (44, 45)]
    rows = make_edge_case_rows() + [
        (doc_id, text, str(doc_id)) for doc_id, text in enumerate(texts, 20)
    ]

    result_df = QualityRules().assess(documents(spark, rows))
    assert_no_python_or_cross_join(result_df)
    actual = result_df.collect()
    expected = [
        (doc_id, *reference_quality_stats(text or ""), text or "")
        for doc_id, text, _ in rows
    ]
    assert sort_rows((*row[:7], row.clean_text) for row in actual) == sort_rows(
        expected
    )
    assert [row[6] for row in expected[-4:]] == [True, False, True, False]
    assert all(row.kept != row.base_failed for row in actual)


def test_boilerplate_is_removed_only_above_per_host_threshold(spark):
    footer = "Page {} of  our SITE"
    notice = prose(0, 70)
    rows = [
        (doc_id, f"{prose(doc_id, 60)}\n\n{footer.format(doc_id)}", None)
        for doc_id in range(1, 5)
    ]
    rows += [(5, f" page 1234 of our site\r\n{prose(5, 60)}", None)]
    rows += [
        (doc_id, f"{footer}\n{prose(doc_id, 60)}\n{footer}".format(1, 2), "few")
        for doc_id in (6, 7, 8, 9, 9)
    ]
    rows += [
        (doc_id, f"{notice}\n{prose(doc_id, 200 if doc_id == 10 else 20)}", "legal")
        for doc_id in range(10, 15)
    ]
    results = {
        row.doc_id: row
        for row in QualityRules().assess(documents(spark, rows)).collect()
    }

    assert [results[doc_id].n_removed_lines for doc_id in range(1, 15)] == [1] * 5 + [
        0
    ] * 4 + [1] * 5
    assert (results[1].clean_text, results[5].clean_text) == (
        f"{prose(1, 60)}\n",
        prose(5, 60),
    )
    assert not any(row.base_failed for row in results.values())
    assert {
        doc_id for doc_id, row in results.items() if row.depleted and not row.kept
    } == {11, 12, 13, 14}


def test_default_threshold_is_independent_of_host_size(spark):
    rows = [
        (
            size + i,
            prose(size + i, 9) + "\nmenu" * (i < 5) + "\nfooter" * (i < 4),
            str(size),
        )
        for size in (10, 1_000)
        for i in range(size)
    ]
    modified_df = (
        QualityRules().assess(documents(spark, rows)).where("n_removed_lines > 0")
    )
    expected = {size + i: 1 for size in (10, 1_000) for i in range(5)}
    assert dict(modified_df.select("doc_id", "n_removed_lines").collect()) == expected


def test_threshold_scales_with_host_size_up_to_cap(spark):
    def count_removed_lines(rules: QualityRules) -> int:
        return sum(row.n_removed_lines for row in rules.assess(docs_df).collect())

    docs_df = documents(
        spark,
        [
            (doc_id, prose(doc_id, 9) + "\nmenu" * (doc_id < 10), "a")
            for doc_id in range(100)
        ],
    )
    assert count_removed_lines(QualityRules(max_line_share=0.1)) == 0
    assert count_removed_lines(QualityRules(max_line_share=0.1, max_line_limit=9)) == 10


def test_empty_input_returns_no_rows(spark):
    assert QualityRules().assess(documents(spark, [])).isEmpty()


def test_results_match_reference_line_counter(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for doc_id in range(100, 220):
        shared = [
            f"{prose(rng.randrange(25), 30)}{rng.choice([' ', '  '])}{rng.randrange(99)}"
            for _ in range(3)
        ]
        doc_lines = [prose(doc_id, rng.choice([5, 40, 150])), " "]
        rows.append(
            (
                doc_id,
                "\n".join(rng.sample(shared + doc_lines, 5)),
                rng.choice(["a", "a", "b", None]),
            )
        )

    def normalize(line: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(WORD_PATTERN.findall(line.lower())))

    deduped = {(doc_id, text or "", host) for doc_id, text, host in rows}
    counts = Counter(
        (host, key)
        for _, text, host in deduped
        for key in set(map(normalize, text.split("\n")))
        if key
    )
    expected = []
    for doc_id, text, host in rows:
        lines, words = (text or "").split("\n"), WORD_PATTERN.findall(text or "")
        removed = [line for line in lines if counts[host, normalize(line)] > 4]
        is_kept = len(words) >= 50 and 2 * len("".join(removed)) <= len(text or "")
        expected.append(
            (
                doc_id,
                is_kept,
                len(removed),
                "\n".join(line for line in lines if line not in removed),
            )
        )
    result_df = QualityRules(max_repeat_percent=100).assess(documents(spark, rows))
    assert sort_rows(
        result_df.select("doc_id", "kept", "n_removed_lines", "clean_text")
    ) == sort_rows(expected)
    assert 30 < sum(row[1] for row in expected) < 100
