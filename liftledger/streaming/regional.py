"""The city revenue panel and daily lift of regional campaigns, updated from a stream of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.estimators.regional import daily_lift
from liftledger.functions.times import ALL_TIME, Period
from liftledger.operators.orders import filter_orders, with_city
from liftledger.operators.revenue import (
    with_revenue_metrics,
    build_regional_design,
    sum_by_day,
)
from liftledger.sources.changes import ChangeLog
from liftledger.streaming.live import StreamingTable


class StreamingCityPanel(StreamingTable):
    """Order row count and revenue by date and city, excluding null cities."""

    def __init__(self, table_dir: str, stores_df: DataFrame, period: Period = ALL_TIME):
        super().__init__(stores_df.sparkSession, table_dir)
        self._stores = stores_df.where(F.col("city").isNotNull())
        self._period = period

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_revenue_metrics(
            with_city(filter_orders(stream_df, self._period), self._stores)
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return sum_by_day(df, "city")

    def read(self) -> DataFrame:
        return _cast_revenue_to_double(super().read())


class StreamingCampaignMonitor(StreamingCityPanel):
    """Each regional campaign's ``daily_lift``.

    A late-arriving order can change a pre-period mean and therefore every lift value. Each batch therefore merges its
    orders into the previous panel, which is small, and stores full snapshots of the panel and the recomputed lift.
    """

    def __init__(
        self,
        table_dir: str,
        stores_df: DataFrame,
        campaigns: DataFrame,
        period: Period = ALL_TIME,
    ):
        super().__init__(f"{table_dir}/panel", stores_df, period)
        self._campaigns = campaigns
        self._monitors = ChangeLog(stores_df.sparkSession, f"{table_dir}/monitor")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            previous_df = self.changes.read_set(batch_id - 1)
            batch_df = batch_df.select(previous_df.columns).union(previous_df)
        super().apply_batch(batch_df, batch_id)
        panel_df = _cast_revenue_to_double(self.changes.read_set(batch_id))
        self._monitors.append(
            batch_id, daily_lift(build_regional_design(panel_df, self._campaigns))
        )

    def read(self) -> DataFrame:
        return self._monitors.read_set(-1)


def _cast_revenue_to_double(panel_df: DataFrame) -> DataFrame:
    return panel_df.withColumn("revenue", F.col("revenue").cast("double"))
