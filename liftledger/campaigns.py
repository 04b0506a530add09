"""Campaign definitions, as dataclasses and as rows of the ``campaigns`` table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from enum import StrEnum
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from liftledger.functions.times import TimestampLike, Period, as_datetime
from liftledger.sources.schemas import CAMPAIGNS
from liftledger.sources.small import create_local_dataframe

DEFAULT_PRE_DAYS = 30
DEFAULT_POST_DAYS = 30
DEFAULT_ITEM_POST_DAYS = 14


class Mechanic(StrEnum):
    """The campaign's targeting type, which determines how its effect can be estimated."""

    CRM = "CRM"
    GLOBAL = "GLOBAL"
    GEO = "GEO"
    ITEM = "ITEM"


@dataclass(frozen=True)
class TargetedCampaign:
    """A promo code campaign redeemed by a subset of customers. Dates without a time are interpreted as midnight."""

    mechanic: ClassVar[Mechanic] = Mechanic.CRM

    promo_code: str | None
    promo_start: TimestampLike
    promo_end: TimestampLike
    pre_period_days: int = DEFAULT_PRE_DAYS
    post_period_days: int = DEFAULT_POST_DAYS
    promo_name: str = ""

    def __post_init__(self) -> None:
        if as_datetime(self.promo_end) < as_datetime(self.promo_start):
            raise ValueError("A campaign cannot end before it starts")
        if min(self.pre_period_days, self.post_period_days) < 0:
            raise ValueError("A period cannot have a negative number of days")

    @property
    def history(self) -> Period:
        """The period before the campaign starts. Features must not use any later data."""
        return Period.half_open(None, self.promo_start)

    @property
    def pre_period(self) -> Period:
        """The period in which a customer must have positive spend to be included in the study."""
        return Period.half_open(
            as_datetime(self.promo_start) - timedelta(self.pre_period_days),
            self.promo_start,
        )

    @property
    def promo_period(self) -> Period:
        """The period in which redeeming the code counts as treatment."""
        return Period(self.promo_start, self.promo_end)

    @property
    def post_period(self) -> Period:
        """The period over which outcome revenue is measured."""
        return Period.days_from(self.promo_end, self.post_period_days)

    @property
    def window(self) -> Period:
        """The analysis window, from the start of the pre-period to the end of the post-period."""
        return Period(self.pre_period.start, self.post_period.end)

    def shifted(self, days: int) -> "TargetedCampaign":
        """Return a copy of the campaign shifted forward by ``days``."""
        shifted_period = self.promo_period.shifted(days)
        return replace(
            self, promo_start=shifted_period.start, promo_end=shifted_period.end
        )


@dataclass(frozen=True)
class GlobalCampaign:
    """A campaign open to all customers. All four date bounds are inclusive."""

    mechanic: ClassVar[Mechanic] = Mechanic.GLOBAL

    pre_period_start: TimestampLike | None
    pre_period_end: TimestampLike | None
    promo_start: TimestampLike
    promo_end: TimestampLike
    promo_name: str = ""


@dataclass(frozen=True)
class GeoCampaign:
    """A regional campaign with treated and control cities. A city in both lists counts as treated."""

    mechanic: ClassVar[Mechanic] = Mechanic.GEO

    treated_cities: Sequence[str] | None
    control_cities: Sequence[str] | None
    pre_period_start: TimestampLike | None
    pre_period_end: TimestampLike | None
    promo_start: TimestampLike
    promo_end: TimestampLike
    promo_name: str = ""


@dataclass(frozen=True)
class ItemCampaign:
    """A campaign that promotes specific SKUs."""

    mechanic: ClassVar[Mechanic] = Mechanic.ITEM

    promo_sku_list: Sequence[str] | None
    promo_start: TimestampLike
    promo_end: TimestampLike
    pre_period_days: int = DEFAULT_PRE_DAYS
    post_period_days: int = DEFAULT_ITEM_POST_DAYS
    promo_name: str = ""


Campaign = TargetedCampaign | GlobalCampaign | GeoCampaign | ItemCampaign


def campaign_table(spark: SparkSession, campaigns: Mapping[int, Campaign]) -> DataFrame:
    """Build a ``campaigns`` DataFrame from campaigns keyed by id. Timestamps are truncated to dates."""
    date_columns = {field.name for field in CAMPAIGNS if field.dataType == DateType()}
    rows = []
    for campaign_id, campaign in campaigns.items():
        values = {
            "campaign_id": campaign_id,
            "mechanic_type": campaign.mechanic.value,
            **asdict(campaign),
        }
        values |= {
            name: as_datetime(values[name]).date()
            for name in date_columns
            if values.get(name)
        }
        rows.append([values.get(name) for name in CAMPAIGNS.names])
    return create_local_dataframe(spark, rows, CAMPAIGNS)


def filter_campaigns_by_mechanic(campaigns: DataFrame, mechanic: Mechanic) -> DataFrame:
    """Filter campaigns to one mechanic and fill null period lengths with that mechanic's defaults."""
    post_days = (
        DEFAULT_ITEM_POST_DAYS if mechanic is Mechanic.ITEM else DEFAULT_POST_DAYS
    )
    return campaigns.where(F.col("mechanic_type") == mechanic.value).fillna(
        {"pre_period_days": DEFAULT_PRE_DAYS, "post_period_days": post_days}
    )


def get_covering_period(
    campaigns: DataFrame, first_day: Column, last_day: Column
) -> Period:
    """Return the shortest period covering every campaign's date range, so scans can prune orders outside it."""
    min_date, max_date = campaigns.agg(F.min(first_day), F.max(last_day)).first()
    return (
        Period.whole_days(min_date, max_date)
        if min_date and max_date
        else Period.empty()
    )
