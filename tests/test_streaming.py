"""Tests for streaming tables across restarts and failures."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from liftledger.plans.inputs import load_stores
from liftledger.queries import streams, streams_sql
from liftledger.queries.defaults import PANEL_PERIOD
from liftledger.queries.streams import stream_customer_history
from liftledger.sources.changes import ChangeLog
from liftledger.sources.schemas import SEGMENT_SNAPSHOTS
from liftledger.streaming.customers import (
    StreamingCustomerHistory,
    StreamingRedemptions,
    StreamingSegments,
)
from liftledger.streaming.feeds import read_backfill_stream, read_file_stream
from liftledger.streaming.regional import StreamingCampaignMonitor, StreamingCityPanel
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    write_warehouse,
)

STREAMING_TABLES = {
    "panel": (
        "store_orders",
        lambda folder, warehouse: StreamingCityPanel(folder, load_stores(warehouse)),
        streams_sql.STREAM_CITY_DAILY_REVENUE,
    ),
    "monitor": (
        "store_orders",
        lambda folder, warehouse: StreamingCampaignMonitor(
            folder, load_stores(warehouse), warehouse.campaigns, PANEL_PERIOD
        ),
        streams_sql.STREAM_CAMPAIGN_MONITOR,
    ),
    "history": (
        "store_orders",
        lambda folder, warehouse: StreamingCustomerHistory(
            folder, load_stores(warehouse)
        ),
        streams_sql.STREAM_CUSTOMER_HISTORY,
    ),
    "redemptions": (
        "store_orders",
        lambda folder, warehouse: StreamingRedemptions(folder, warehouse.campaigns),
        streams_sql.STREAM_PROMO_REDEMPTIONS,
    ),
    "segments": (
        "segment_snapshots",
        lambda folder, warehouse: StreamingSegments(warehouse.spark, folder),
        streams_sql.STREAM_LATEST_SEGMENTS,
    ),
}


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_exactly_once_with_failures_before_and_after_batch_write(
    spark, odd_dir, odd_warehouse, tmp_path, name
):
    source, table_factory, expected_sql = STREAMING_TABLES[name]
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(fail_at: str | None = None):
        streaming_table = table_factory(str(tmp_path / "table"), odd_warehouse)
        original_append = streaming_table.changes.append

        def failing_append(*args, **kwargs):
            if fail_at == "after storing":
                original_append(*args, **kwargs)
            raise InterruptedError

        if fail_at:
            streaming_table.changes.append = failing_append
        return streaming_table.catch_up(
            read_file_stream(
                spark, str(landing_dir), TABLE_SCHEMAS[source], batch_bytes=1
            )
        )

    pq.write_table(rows[rows.num_rows // 3 :], landing_dir / "first.parquet")
    run_stream()
    pq.write_table(rows[: rows.num_rows // 3], landing_dir / "late.parquet")
    for fail_at in ("before storing", "after storing"):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_stream(fail_at)
    pq.write_table(rows[:0], landing_dir / "empty.parquet")
    assert_same_rows(
        run_stream(), connect_duckdb(odd_dir).sql(expected_sql).to_arrow_table()
    )


def test_interrupted_backfill_resumes_from_failed_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_apply_batch = StreamingCustomerHistory.apply_batch
    attempted_batch_ids = []

    def fail_on_second_call(streaming_table, batch_df, batch_id):
        attempted_batch_ids.append(batch_id)
        if len(attempted_batch_ids) == 2:
            raise InterruptedError
        original_apply_batch(streaming_table, batch_df, batch_id)

    monkeypatch.setattr(StreamingCustomerHistory, "apply_batch", fail_on_second_call)
    with pytest.raises(StreamingQueryException):
        stream_customer_history(spark, odd_dir, str(tmp_path))
    resumed_df = stream_customer_history(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        resumed_df,
        connect_duckdb(odd_dir)
        .sql(streams_sql.STREAM_CUSTOMER_HISTORY)
        .to_arrow_table(),
    )
    assert attempted_batch_ids == [0, 1, 1, 2]
    keys_by_batch = [
        collect_sorted_rows(
            ChangeLog(spark, str(tmp_path)).read_set(i).select("customer_rk")
        )
        for i in range(3)
    ]
    assert all(0 < len(keys) == len(set(keys)) for keys in keys_by_batch)


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_splits_existing_table_into_multiple_batches(
    spark, odd_warehouse, tmp_path, files
):
    odd_warehouse.snapshots.repartition(files).write.parquet(str(tmp_path / "stored"))
    streaming_table = StreamingSegments(spark, str(tmp_path / "table"))
    stream = read_backfill_stream(
        spark,
        str(tmp_path / "stored"),
        SEGMENT_SNAPSHOTS,
        staging=str(tmp_path / "copy"),
    )
    query = streaming_table.follow(stream, every="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert len(streaming_table.changes.folders()) == 3


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_resumed_query_ingests_all_new_files_with_different_column_types(
    spark, odd_dir, tmp_path, name
):
    source = "segment_snapshots" if name == "stream_latest_segments" else "store_orders"
    shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    rows, landing_dir = (
        pq.read_table(f"{odd_dir}/{source}.parquet"),
        tmp_path / "data" / f"{source}.parquet",
    )
    type_overrides = {
        "store_rk": pa.int32(),
        "paid_wo_bonuses_amt": pa.decimal128(12, 2),
    }
    rows = rows.cast(
        pa.schema(
            [
                field.with_type(type_overrides.get(field.name, field.type))
                for field in rows.schema
            ]
        )
    )
    landing_dir.mkdir()

    for new_file_ids in ([0], [1], [2, 3]):
        for file_id in new_file_ids:
            pq.write_table(rows[file_id::4], landing_dir / f"{file_id}.parquet")
        resumed_df = getattr(streams, name)(
            spark, str(tmp_path / "data"), str(tmp_path / "live")
        )
        expected = connect_duckdb(tmp_path / "data").sql(
            getattr(streams_sql, name.upper())
        )
        assert_same_rows(resumed_df, expected.to_arrow_table())


def test_empty_source_returns_empty_table(spark, tmp_path):
    assert streams.stream_city_daily_revenue(
        spark, write_warehouse(spark, tmp_path)
    ).isEmpty()
