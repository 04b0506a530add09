import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from liftledger.llm.exact_dedup import ExactDedup
from tests.llm.support import (
    assert_no_python_or_cross_join,
    documents,
    sort_rows,
    make_corpus,
    make_edge_case_rows,
)
from tests.support import get_physical_plan

WHITESPACE_ROWS = [
    (20, "a b", "a"),
    (21, "a  b", "a"),
    (22, "\ta\nb", "a"),
    (23, "A b", "a"),
    (24, "a\N{EM SPACE}b", "a"),
]


def reference_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


def test_duplicate_groups_match_reference_on_edge_cases(spark):
    rows = make_edge_case_rows() + WHITESPACE_ROWS
    assert sort_rows(ExactDedup().mark(documents(spark, rows))) == sort_rows(
        reference_exact_dedup(rows)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = make_edge_case_rows() + WHITESPACE_ROWS
    colliding_dedup = ExactDedup(digest=lambda content: F.length(content) % 2, salts=3)
    marked_df = colliding_dedup.mark(documents(spark, rows)).drop("digest")
    assert sort_rows(marked_df) == sort_rows(
        row[:4] for row in reference_exact_dedup(rows)
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    rows = [*make_edge_case_rows(), *WHITESPACE_ROWS, (21, "a  b", "0 sorts first")]
    docs = documents(spark, rows)
    deduped_df = ExactDedup().drop_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    actual = deduped_df.collect()
    expected_ids = [
        (doc_id,) for doc_id, _, _, is_kept, _ in reference_exact_dedup(rows) if is_kept
    ]
    assert sort_rows(row[:1] for row in actual) == sort_rows(expected_ids)
    assert (21, "a  b", "0 sorts first", "extra") in [row[:4] for row in actual]


def test_aggregates_per_partition_then_per_salt_then_globally(spark):
    groups_df = ExactDedup().groups(make_corpus(spark, ["same"] * 900 + ["other"]))
    assert_no_python_or_cross_join(groups_df)
    plan_nodes = re.findall(
        r"Aggregate\(keys?=\[digest#\d+, content#\d+(, salt)?|(Exchange)",
        get_physical_plan(groups_df),
    )[::-1]
    assert plan_nodes[:4] == [
        (", salt", ""),
        ("", "Exchange"),
        (", salt", ""),
        ("", "Exchange"),
    ] and plan_nodes[-1] == ("", "")
    assert sorted(row.group_size for row in groups_df.collect()) == [1, 900]


def test_handles_empty_input_and_rejects_invalid_salts(spark):
    empty_df = documents(spark, [])
    assert (
        ExactDedup().mark(empty_df).isEmpty()
        and ExactDedup().drop_copies(empty_df).isEmpty()
    )
    with pytest.raises(ValueError, match="salt"):
        ExactDedup(salts=0)
