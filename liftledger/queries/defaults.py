"""Default campaign, date ranges and shared helpers for the built-in queries."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from liftledger.campaigns import TargetedCampaign
from liftledger.functions.times import Period
from liftledger.plans.inputs import load_analysis_table
from liftledger.plans.order_history import OrderHistory
from liftledger.sources.warehouse import Warehouse
from liftledger.sources.workspace import make_unique_path, materialize

CAMPAIGN = TargetedCampaign(
    "THAW26", "2026-02-26", "2026-03-26", pre_period_days=30, post_period_days=14
)

# Order date ranges: STUDY_PERIOD for the default campaign, PANEL_PERIOD for the revenue series and city panel.
STUDY_PERIOD = Period("2026-01-20", "2026-04-15")
PANEL_PERIOD = Period("2025-11-01", "2026-05-01")


def load_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign's analysis table as a lazily evaluated DataFrame."""
    return load_analysis_table(
        Warehouse.in_folder(spark, data_dir), CAMPAIGN, STUDY_PERIOD
    )


def materialize_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the campaign's analysis table so that repeated reads do not recompute it."""
    return materialize(load_study_table(spark, data_dir))


def sync_order_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> OrderHistory:
    """Create or update the order history table in ``output``, deriving the table name from the path."""
    table_path = output or make_unique_path(spark, "order-history")
    table_name = f"order_history_{short_path_hash(table_path)}"
    return OrderHistory.store(
        Warehouse.in_folder(spark, data_dir).orders, table_name, table_path
    )


def short_path_hash(path: str) -> str:
    """Return a short hex digest of ``path`` for use in table or directory names."""
    return sha256(str(path).encode()).hexdigest()[:12]
