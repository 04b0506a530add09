"""Liftledger uses Spark to estimate the incremental revenue of marketing campaigns from order data alone."""

from liftledger.campaigns import (
    GeoCampaign,
    GlobalCampaign,
    ItemCampaign,
    Mechanic,
    TargetedCampaign,
    campaign_table,
)
from liftledger.errors import DataCheckError, SchemaError, SizeLimitError
from liftledger.functions.times import Period
from liftledger.plans.order_history import OrderHistory
from liftledger.plans.study import (
    FULL,
    QUICK,
    UNTRIMMED,
    Learners,
    StudySettings,
    TargetedStudy,
)
from liftledger.session import build_session
from liftledger.sources.database import Database
from liftledger.sources.warehouse import ColumnNames, Warehouse

__all__ = [
    "FULL",
    "QUICK",
    "UNTRIMMED",
    "ColumnNames",
    "DataCheckError",
    "Database",
    "GeoCampaign",
    "GlobalCampaign",
    "ItemCampaign",
    "Learners",
    "Mechanic",
    "OrderHistory",
    "Period",
    "SchemaError",
    "SizeLimitError",
    "StudySettings",
    "TargetedCampaign",
    "TargetedStudy",
    "Warehouse",
    "build_session",
    "campaign_table",
]
