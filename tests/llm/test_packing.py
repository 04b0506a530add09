import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftledger.llm.bin_slack import (
    plan_bin_packing,
    solve_subset_sum,
    minimum_slack_patterns,
)
from liftledger.llm.packing import _BIN_ALLOCATION_SCHEMA, _place, assemble_sequences
from liftledger.llm.queries import load_sequence_packer
from liftledger.llm.stored_order import with_storage_position
from liftledger.llm.tokens import encoder_for
from tests.llm.support import (
    documents,
    sort_rows,
    make_corpus,
    make_edge_case_rows,
    prose,
)
from tests.support import table

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    " ",
    "  ",
    "\n",
    "\N{NO-BREAK SPACE}",
    "'s",
    *"\x1c\x85'7é語a!",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(load_sequence_packer().tokenizer_file)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    definition = (
        Path(load_sequence_packer().tokenizer_file).with_name(name).read_text("utf-8")
    )
    rng = random.Random(0)
    encode = encoder_for(definition)
    tokenizer = Tokenizer.from_str(definition)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size % 12)) for size in range(1_500)
    ]
    texts += [
        prose(1, 3_000, 9),
        "a" * 300_000,
        " " * 1_100_000 + "a",
        "".join(map(chr, range(0x500))),
    ]
    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 60),
)
@settings(deadline=None)
def test_subset_sum_is_optimal(available, capacity):
    subset = solve_subset_sum(available, capacity)
    candidates = product(
        *[range(0, length * count + 1, length) for length, count in available.items()]
    )
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_patterns_beat_best_fit_decreasing_and_pattern_count_is_bounded():
    assert sum(n_bins for _, n_bins in minimum_slack_patterns({4: 2, 3: 4}, 10)) == 2

    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 257)}
    patterns = list(minimum_slack_patterns(histogram, 256))
    packed_counts = Counter()
    for items, n_bins in patterns:
        assert sum(items.elements()) <= 256
        packed_counts.update(
            {length: count * n_bins for length, count in items.items()}
        )
    assert packed_counts == histogram and len(patterns) < 4 * 256
    assert (
        sum(n_bins for _, n_bins in patterns)
        < 1.001 * sum(map(math.prod, histogram.items())) / 256
    )
    with pytest.raises(ValueError, match="length"):
        list(minimum_slack_patterns({11: 1}, 10))


def test_slack_tolerance_is_used_only_when_it_saves_bins():
    bins_saved = []
    for seed in range(6):
        rng = random.Random(seed)
        histogram = Counter(
            int(rng.lognormvariate(6.5, 0.9)) % 1024 + 1 for _ in range(400)
        )
        strict_plan, plan = list(
            minimum_slack_patterns(histogram, 1024)
        ), plan_bin_packing(histogram, 1024)
        bins_saved.append(
            sum(n_bins for _, n_bins in strict_plan) - sum(n_bins for _, n_bins in plan)
        )
        assert bins_saved[-1] > 0 or plan == strict_plan
        assert (
            sum(
                (Counter(list(items.elements()) * n_bins) for items, n_bins in plan),
                Counter(),
            )
            == histogram
        )
    assert any(bins_saved)


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark, tokenizer):
    rows = make_edge_case_rows() + [
        (20 + size, " a" * size, "a") for size in (1022, 1023, 1024, 2047)
    ]
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -1024)[::-1]
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(pairwise([0, *ends]))
        ]

    packed_df = load_sequence_packer().pack(documents(spark, rows))
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (row.doc_id, row.piece, row.start, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    for row in pieces:
        assert (
            sequences[row.sequence_id].token_ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.token_ids
        )
    for sequence in sequences.values():
        ends = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= 1024


def test_skewed_lengths_pack_tightly_regardless_of_partitioning(spark):
    docs_df = make_corpus(
        spark, ["one two"] * 300 + [" a" * (size % 50) for size in range(600)]
    )
    packer = replace(load_sequence_packer(), capacity=64)
    pieces = packer.pack(docs_df).collect()
    assert (
        len({row.sequence_id for row in pieces})
        <= math.ceil(sum(row.length for row in pieces) / 64) + 1
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == 900
    assert sort_rows(packer.pack(docs_df.repartition(3))) == sort_rows(pieces)


def test_packing_follows_position_order_without_extra_sequences(spark):
    rng = random.Random(0)
    packer = replace(load_sequence_packer(), capacity=16)
    rows = [
        (doc_id, " a" * rng.randrange(12), doc_id / 12_000) for doc_id in range(12_000)
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, moment double",
        [*rows, (-1, "a", None), (-2, None, 1.01)],
    )
    pieces_df = packer.pack(docs_df, "moment")
    sequences = assemble_sequences(pieces_df).collect()

    lengths = Counter(piece.length for row in sequences for piece in row.pieces)
    assert lengths.total() == 12_002 and len(sequences) == sum(
        n_bins for _, n_bins in plan_bin_packing(lengths, 16)
    )
    assert [row.position for row in sequences] == sorted(
        row.position for row in sequences
    )
    for row in sequences:
        ends = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= 16
        assert all(
            abs(piece.doc_id / 12_000 - row.position) < 0.1
            for piece in row.pieces
            if piece.doc_id >= 0
        )


def test_bin_assignment_is_exact_for_a_trillion_equal_length_pieces(spark):
    half = 10**12 // 2
    allocations = [(half // 2, 2 * half, 0, 7, 2), (half, half, half, 0, 1)]
    rows = [(rank, 5, allocations) for rank in (0, 1, 2 * half - 2, 2 * half - 1)]
    ranked_df = table(
        spark, f"rank long, length long, claims array<{_BIN_ALLOCATION_SCHEMA}>", rows
    )
    assignments = [
        row[0][1:]
        for row in ranked_df.select(_place(F.col("rank"), F.col("claims"))).collect()
    ]
    assert assignments == [(half, 0), (0, 7), (half // 2 - 1, 12), (2 * half - 1, 0)]


def test_storage_position_recovers_sort_order_from_files(spark, tmp_path):
    docs_df = make_corpus(spark, [prose(size, size) for size in range(40)]).withColumn(
        "_metadata", F.lit("extra")
    )
    docs_df.repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(str(tmp_path / "sorted"))
    stored_df = spark.read.parquet(str(tmp_path / "sorted"))
    positions = dict(
        with_storage_position(stored_df).select("doc_id", "position").collect()
    )
    assert positions == {doc_id: (doc_id + 0.5) / 40 for doc_id in range(40)}
    assert with_storage_position(stored_df.where("doc_id < 0")).isEmpty()
    assert {row.position for row in with_storage_position(docs_df).collect()} == {None}


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        load_sequence_packer().pack(documents(spark, []))
    ).isEmpty()
