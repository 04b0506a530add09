"""Access to the input tables, independent of the storage backend."""

from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftledger.errors import SchemaError
from liftledger.functions.times import Period
from liftledger.sources import schemas
from liftledger.sources.database import Database
from liftledger.sources.files import Location
from liftledger.sources.workspace import materialize


@dataclass(frozen=True)
class ColumnNames:
    """Source column names for order revenue, order timestamp, customer key and customer business ID."""

    revenue: str = "paid_wo_bonuses_amt"
    time: str = "created_dttm"
    customer_key: str = "customer_rk"
    business_id: str = "customer_id"

    def standardised(self, df: DataFrame) -> DataFrame:
        """Rename the mapped columns present in ``df`` to their default names, dropping any conflicting columns."""
        name_pairs = zip(astuple(self), astuple(ColumnNames()), strict=True)
        renames = {
            source: default
            for source, default in name_pairs
            if source in df.columns and source != default
        }
        if not renames:
            return df
        pruned_df = df.drop(*set(renames.values()) - set(renames))
        return pruned_df.toDF(*[renames.get(name, name) for name in pruned_df.columns])


class Warehouse:
    """Lazily loads the input tables and validates their schemas.

    ``table_loader`` takes a table name and returns a DataFrame, or None if the table does not exist.
    ``customer_bridge`` and ``segment_snapshots`` are optional for studies; see ``has``.
    """

    def __init__(
        self, spark: SparkSession, table_loader: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self._open_table = table_loader
        self._opened: dict[str, DataFrame | None] = {}
        self._opening: dict[str, Lock] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str) -> "Warehouse":
        """Create a warehouse over tables stored at ``<base_dir>/<name>.parquet``, each a file or a directory."""

        def load_table(name: str) -> DataFrame | None:
            path = get_table_path(base_dir, name)
            return spark.read.parquet(path) if Location(spark, path).exists() else None

        return cls(spark, load_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> "Warehouse":
        """Create a warehouse over tables registered as ``<database>.<name>`` in the session catalog."""

        def load_table(name: str) -> DataFrame | None:
            qualified_name = f"{database}.{name}"
            return (
                spark.table(qualified_name)
                if spark.catalog.tableExists(qualified_name)
                else None
            )

        return cls(spark, load_table)

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        database: Database,
        period: Period,
        source_tables: Mapping[str, str],
        predicates: Mapping[str, list[str]] | None = None,
    ) -> "Warehouse":
        """Create a warehouse over a relational database, with orders filtered to ``period``.

        Each table is extracted once, on first use. ``source_tables`` maps each available table to its name in the
        database. ``predicates`` holds partition predicates for parallel reads of large tables other than orders.
        """

        def load_table(name: str) -> DataFrame | None:
            if name not in source_tables:
                return None
            if name == "store_orders":
                return materialize(database.orders(spark, period, source_tables[name]))
            return materialize(
                database.table(spark, source_tables[name], (predicates or {}).get(name))
            )

        return cls(spark, load_table)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Warehouse":
        """Create a warehouse from existing DataFrames, keyed by table name."""
        return cls(spark, tables.get)

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with the given tables added or replaced."""
        return Warehouse(
            self.spark,
            lambda name: tables[name] if name in tables else self._open_table(name),
        )

    def with_names(self, column_names: ColumnNames) -> "Warehouse":
        """Return a copy of this warehouse that maps the given source columns to their default names in every table."""
        return Warehouse(
            self.spark,
            lambda name: (
                column_names.standardised(self._opened[name])
                if self.has(name)
                else None
            ),
        )

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        with self._opening.setdefault(name, Lock()):
            if name not in self._opened:
                self._opened[name] = self._open_table(name)
        return self._opened[name] is not None

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not self.has(name):
            raise SchemaError(f"Table {name} does not exist")
        return schemas.validate_schema(self._opened[name], schema, name)

    @cached_property
    def orders(self) -> DataFrame:
        """Raw orders as ingested, including duplicates."""
        return self._read("store_orders", schemas.ORDERS)

    @cached_property
    def loaded_orders(self) -> DataFrame:
        """Orders with each row's load timestamp."""
        return self._read("store_orders", schemas.LOADED_ORDERS)

    @cached_property
    def store_versions(self) -> DataFrame:
        """The history of each store's city."""
        return self._read("store_versions", schemas.STORE_VERSIONS)

    @cached_property
    def cities(self) -> DataFrame:
        """City names by key."""
        return self._read("cities", schemas.CITIES)

    @cached_property
    def bridge(self) -> DataFrame:
        """The mapping from warehouse customer keys to business IDs."""
        return self._read("customer_bridge", schemas.CUSTOMER_BRIDGE)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Dated marketing snapshots of each customer's segment, age and gender."""
        return self.wide_snapshots.select(schemas.SEGMENT_SNAPSHOTS.names)

    @cached_property
    def wide_snapshots(self) -> DataFrame:
        """Segment snapshots, including any extra columns."""
        return self._read("segment_snapshots", schemas.SEGMENT_SNAPSHOTS)

    @cached_property
    def campaigns(self) -> DataFrame:
        """The campaigns to evaluate."""
        return self._read("campaigns", schemas.CAMPAIGNS)

    @cached_property
    def receipt_lines(self) -> DataFrame:
        """One row per unit sold."""
        return self._read("receipt_lines", schemas.RECEIPT_LINES)

    @cached_property
    def order_extracts(self) -> DataFrame:
        """Orders re-imported from spreadsheets, without their original column types."""
        return self._read("order_extracts", schemas.ORDER_EXTRACTS)


def get_table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table in a warehouse directory."""
    return f"{base_dir}/{name}.parquet"
