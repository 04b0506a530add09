import numpy as np
import pyarrow as pa
import pytest

from liftledger.llm import batches, tables
from liftledger.llm.text import document_key
from tests.llm.support import sort_rows, make_corpus
from tests.support import get_physical_plan, settings


def test_slices_cover_all_texts_within_size_limit():
    texts = pa.array([b"x" * size for size in (0, 4, 4, 4, 50, 0, 1)])
    assert list(batches.iter_text_slices(texts, 10)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 7),
    ]
    assert (
        batches.unflatten_binary(*batches.flatten_binary(texts[2:6])).to_pylist()
        == texts[2:6].to_pylist()
    )


def test_sums_arrays_across_partitions(spark):
    def add_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
        np.add.at(total, np.divmod(batch["id"].to_numpy() % 70, 35), 1)

    assert batches.sum_arrays(
        spark.range(700, numPartitions=5), add_batch, (3, 35)
    ).tolist() == [[count] * 35 for count in (10, 10, 0)]


@pytest.mark.parametrize(("most_bytes", "is_broadcast"), [(10_000, True), (10, False)])
def test_broadcasts_lookup_only_below_size_threshold(
    spark, monkeypatch, most_bytes, is_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", most_bytes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = tables.join_lookup(
            spark.range(6), spark.range(4), ["id"], "left_anti"
        )
        assert (
            "Broadcast" in get_physical_plan(joined_df)
        ) == is_broadcast and sort_rows(joined_df) == [(4,), (5,)]


def test_dropping_few_documents_does_not_shuffle_text(spark):
    docs = make_corpus(spark, ["a", "b", "c", None])
    deduped_df = tables.deduplicate_by_keys(
        docs, docs.where("doc_id != 1").select(document_key().alias("key"))
    )
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert sort_rows(deduped_df) == sort_rows(docs.where("doc_id != 1"))


def test_deduplicates_skewed_key_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    docs = spark.range(40_000).selectExpr(
        "least(id, 3) AS doc_id", "'same' AS text", "map('n', id) AS key"
    )
    deduped_df = tables.deduplicate_by_keys(
        docs, docs.where("doc_id != 1").select(document_key().alias("key"))
    )
    assert "_piece" in get_physical_plan(deduped_df)
    assert sort_rows(deduped_df) == [
        (0, "same", {"n": 0}),
        (2, "same", {"n": 2}),
        (3, "same", {"n": 10_000}),
    ]


def test_checkpoint_table_uses_reliable_checkpoint_and_preserves_config(spark):
    original_value = spark.conf.get(tables._FREE_SHUFFLES)
    checkpointed_df = tables.checkpoint_table(
        spark.range(100).repartition(3).distinct()
    )
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()
    assert (
        checkpointed_df.count() == 100
        and spark.conf.get(tables._FREE_SHUFFLES) == original_value
    )
