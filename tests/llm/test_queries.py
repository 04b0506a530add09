"""Test the built-in corpus queries and pipeline on the sample corpus against SQL and brute-force references."""

import hashlib
import math
import shutil
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from liftledger.llm import queries, queries_sql
from tests.llm.brute_force import (
    assert_meets_targets,
    reference_scores,
    distance,
    reference_simhash,
    reference_removals,
    reference_connected_components,
    reference_spans,
)
from tests.llm.support import documents, sort_rows, make_edge_case_rows
from tests.support import assert_same_rows, to_pandas


def read_document_texts(directory: str) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(f"{directory}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(tiny_dir) -> dict[int, str]:
    return read_document_texts(tiny_dir)


def run_sql(directory: str, statement: str):
    connection = duckdb.connect()
    connection.read_parquet(f"{directory}/documents.parquet").create_view("documents")
    return connection.sql(statement).to_arrow_table()


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


def test_exact_duplicates(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_sql(data_dir, queries_sql.EXACT_DUPLICATES),
    )


def test_quality_rule_verdicts(spark, data_dir):
    verdicts = queries.quality_rule_verdicts(spark, data_dir).toArrow()
    expected = run_sql(data_dir, queries_sql.WORD_STATISTICS)
    assert_same_rows(verdicts.select(expected.schema.names), expected)
    keep_rate = verdicts.to_pandas().groupby("base_failed").kept.mean()
    assert keep_rate[True] == 0 and keep_rate[False] > 0.98


def test_simhash_components(spark, tiny_dir, texts):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        [
            pair
            for pair in combinations(hashes, 2)
            if distance(*map(hashes.get, pair)) <= 2
        ]
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in hashes.items()
    ]
    assert roots and sort_rows(
        queries.simhash_components(spark, tiny_dir)
    ) == sort_rows(expected)


def test_repeated_passages(spark, tiny_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_removals(
            texts.items(), 400
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, tiny_dir)) == sort_rows(expected)


def test_packed_sequences(spark, tiny_dir, texts):
    tokenizer = Tokenizer.from_file(queries.load_sequence_packer().tokenizer_file)
    pieces = queries.packed_sequences(spark, tiny_dir).collect()
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) <= math.ceil(1.04 * n_tokens / 1024)


def test_secret_spans(spark, data_dir):
    rows = queries.secret_spans(spark, data_dir).collect()
    texts = read_document_texts(data_dir)
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized,
        )


def test_language_model_scores(spark, tiny_dir, texts):
    rows = queries.language_model_scores(spark, tiny_dir).collect()
    train_texts = [
        text for doc_id, text in texts.items() if not is_held_out(doc_id, 10)
    ]
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert sort_rows(actual) == reference_scores(train_texts, texts.items())
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_source_mix(spark, data_dir):
    rows = (
        queries.source_mix(spark, data_dir)
        .select("source", "size", "source_size", "target", "taken")
        .collect()
    )
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert_meets_targets(rows)


def test_quality_scores(spark, data_dir):
    scores = to_pandas(queries.quality_scores(spark, data_dir), "doc_id")
    assert scores.held_out.tolist() == [
        is_held_out(doc_id, 5) for doc_id in scores.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    labelled = (
        pq.read_table(f"{data_dir}/labels.parquet")
        .to_pandas()
        .join(scores, on="doc_id")
        .query("held_out")
    )
    assert (
        (labelled.predicted == labelled.quality).groupby(labelled.quality).mean() > 0.9
    ).all()


def test_license_matches(spark, tiny_dir, texts):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    expected = {
        doc_id: ",".join(name for name in notices if notices[name] in text)
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.license_matches(spark, tiny_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_phrase_collocations(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.PHRASE_COLLOCATIONS)
    assert expected.num_rows > 10
    assert_same_rows(queries.phrase_collocations(spark, data_dir), expected)


def test_each_pipeline_stage_takes_effect(spark, data_dir, tmp_path):
    # No two distinct sample texts are within Hamming distance 2, so add near-duplicates with one extra word.
    sample = pq.read_table(f"{data_dir}/documents.parquet")
    near_dups = [
        row | {"doc_id": -1 - row["doc_id"], "text": row["text"] + " end"}
        for row in sample[:60].to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(sample.to_pylist() + near_dups, sample.schema),
        tmp_path / "documents.parquet",
    )
    shutil.copy(f"{data_dir}/labels.parquet", tmp_path)

    pieces = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).collect()
    tables = list(
        map(
            pq.read_table,
            [tmp_path / "documents.parquet", *sorted(tmp_path.glob("stages/*"))[:-1]],
        )
    )
    assert all(
        tbl.schema.names == list(corpus_pipeline.DOCUMENT_COLUMNS) for tbl in tables
    )
    raw, filtered, deduped, near_deduped, mixed = (
        [tuple(row.values()) for row in tbl.to_pylist()] for tbl in tables
    )
    assert set(raw) > set(filtered) > set(deduped) > set(near_deduped) > set(
        mixed
    ) and len(set(mixed)) < len(mixed)

    assert sorted("".join(row[1].split()) for row in deduped) == sorted(
        {"".join(row[1].split()) for row in filtered}
    )
    hashes = {
        row[0]: queries.NEAR_DEDUP.fingerprint(row[1].encode()) for row in deduped
    }
    roots = reference_connected_components(
        [
            pair
            for pair in combinations(hashes, 2)
            if distance(*map(hashes.get, pair)) <= 2
        ]
    )
    assert sorted(row[0] for row in near_deduped) == sorted(
        {roots.get(doc_id, doc_id) for doc_id in hashes}
    )
    training_order = sorted(
        (row.position, row.doc_id) for row in pieces if row.piece == 0
    )
    assert [doc_id for _, doc_id in training_order] == [row[0] for row in mixed]


@pytest.mark.parametrize(
    ("number", "kept_ids"),
    [
        (0, [1, 2, 6, 7, 7, 8, 8, None, None]),
        (1, [1, 5, 6, 7, 8, 8, None]),
        (2, [1, 3, 6, 7, 8, 8, None]),
        (3, [1, 1, 1, 2, 2, 2, 6, *[7] * 6, *[8] * 6, None, None, None]),
        (4, [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, None, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tiny_dir, number, kept_ids
):
    _, stage = corpus_pipeline.STAGES[number]
    rows = make_edge_case_rows()[: -2 if stage is corpus_pipeline.mix_sources else -1]
    result_df = stage(spark, documents(spark, rows), tiny_dir)
    if stage is corpus_pipeline.pack_sequences:
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.columns == ["doc_id", "text", "source"]
    assert sort_rows(result_df.select("doc_id")) == sort_rows(zip(kept_ids))
    assert stage(spark, documents(spark, []), tiny_dir).isEmpty()
