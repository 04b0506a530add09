"""JDBC access to a relational warehouse."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.times import Period
from liftledger.sources.schemas import ORDERS, validate_schema, validate_table_name

MAX_FETCH_ROWS = 200_000
MAX_STAGED_KEY_LENGTH = 64

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds additional options for Spark's JDBC reader.

    Each task opens its own connection, which Spark closes when the task succeeds or fails.
    ``order_slices`` is the number of partitions, and therefore connections, used for large reads. ``staging_prefix``
    is the name prefix for key staging tables and may be qualified with a schema that the user can write to.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    fetch_rows: int = MAX_FETCH_ROWS
    order_slices: int = 8
    options: Mapping[str, str] = field(default_factory=dict)
    staging_prefix: str = "staged_keys"

    def __post_init__(self) -> None:
        if not 0 < self.fetch_rows <= MAX_FETCH_ROWS:
            raise ValueError(f"fetch_rows must be from 1 to {MAX_FETCH_ROWS:,}")

    @classmethod
    def postgres(
        cls, host: str, port: int, db_name: str, user: str, password: str
    ) -> "Database":
        """Create settings for a PostgreSQL-compatible warehouse. The JDBC driver must be on Spark's classpath."""
        if not all((host, db_name, user, password)):
            raise ValueError("Host, database name, user and password are all required")
        return cls(f"jdbc:postgresql://{host}:{port}/{db_name}", user, password)

    def properties(self) -> dict[str, str]:
        """Return the connection properties for Spark's JDBC reader and writer."""
        settings = {
            **self.options,
            "user": self.user,
            "password": self.password,
            "fetchsize": str(self.fetch_rows),
        }
        return {name: value for name, value in settings.items() if value is not None}

    def table(
        self, spark: SparkSession, table_name: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a full table. For large tables, pass disjoint SQL ``predicates`` to read one partition per predicate."""
        return self._read(spark, validate_table_name(table_name), predicates)

    def catalog_table(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Load a table through Spark's JDBC catalog, which pushes filters and aggregates down to the database.

        The connection settings are removed from the session configuration as soon as the table is resolved.
        """
        with closing(self._connect(spark)) as connection:
            # The catalog quotes identifiers, so their case must match how the database stores them.
            metadata = connection.getMetaData()
            identifier = (
                validate_table_name(table_name).upper()
                if metadata.storesUpperCaseIdentifiers()
                else validate_table_name(table_name)
            )
            identifier = (
                identifier.lower()
                if metadata.storesLowerCaseIdentifiers()
                else identifier
            )
        catalog = f"database_{uuid4().hex}"
        options = {
            "url": self.url,
            "pushDownAggregate": "true",
            "preferTimestampNTZ": "true",
            **self.properties(),
        }
        settings = {
            f"spark.sql.catalog.{catalog}.{option}": value
            for option, value in options.items()
        }
        settings[f"spark.sql.catalog.{catalog}"] = _JDBC_CATALOG
        try:
            for setting, value in settings.items():
                spark.conf.set(setting, value)
            return _lowercase_columns(spark.table(f"{catalog}.{identifier}"))
        finally:
            for setting in settings:
                spark.conf.unset(setting)

    def query(
        self, spark: SparkSession, statement: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Run a query in the database and read the result as one partition, or one per entry in ``predicates``."""
        return self._read(spark, f"({statement}) q", predicates)

    def queries(self, spark: SparkSession, statements: Sequence[str]) -> DataFrame:
        """Union the results of queries with the same schema, reading each as a separate partition."""
        return reduce(
            DataFrame.union, [self.query(spark, statement) for statement in statements]
        )

    @contextmanager
    def staged(self, keys_df: DataFrame) -> Iterator[str]:
        """Write a column of short string keys to a staging table for in-database joins, and drop the table on exit.

        Yields a subquery of its distinct rows, with columns ``"key"`` and ``"slice"`` (see ``staged_slices``).
        """
        spark = keys_df.sparkSession
        staging_table = validate_table_name(f"{self.staging_prefix}_{uuid4().hex[:16]}")
        self.execute(
            spark,
            f'CREATE TABLE {staging_table} ("key" VARCHAR({MAX_STAGED_KEY_LENGTH}), "slice" INTEGER)',
        )
        try:
            bucketed_keys = keys_df.toDF("key").withColumn(
                "slice", F.pmod(F.hash("key"), self.order_slices)
            )
            bucketed_keys.repartitionById(self.order_slices, "slice").write.jdbc(
                self.url, staging_table, "append", self.properties()
            )
            # Deduplicate, because a task that fails just after committing is retried and inserts its keys again.
            yield f'(SELECT DISTINCT "key", "slice" FROM {staging_table})'
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")

    def staged_slices(self) -> list[str]:
        """Return predicates that partition rows joined to ``staged`` keys across connections."""
        return [
            f'"slice" = {partition_id}' for partition_id in range(self.order_slices)
        ]

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement that returns no rows on a dedicated connection."""
        with closing(self._connect(spark)) as connection:
            connection.createStatement().execute(statement)

    def orders(
        self, spark: SparkSession, period: Period, table_name: str = "store_orders"
    ) -> DataFrame:
        """Read the orders in ``period`` as ``order_slices`` parallel time ranges, filtered in the database.

        Timestamps are transferred as strings because JDBC converts them using the client's time zone.
        """
        columns = ", ".join(ORDERS.names)
        source = f"(SELECT {columns}, CAST(created_dttm AS VARCHAR(32)) AS created_text FROM {validate_table_name(table_name)}) o"
        predicates = build_partition_predicates(period, self.order_slices)
        raw_df = spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self.properties()
        )
        typed_df = raw_df.withColumn(
            "created_dttm", F.col("created_text").cast("timestamp_ntz")
        )
        return validate_schema(
            typed_df.select(
                [F.col(name).alias(name, metadata={}) for name in ORDERS.names]
            ),
            ORDERS,
            table_name,
        )

    def _read(
        self, spark: SparkSession, source: str, predicates: list[str] | None
    ) -> DataFrame:
        return _lowercase_columns(
            spark.read.jdbc(
                self.url, source, predicates=predicates, properties=self.properties()
            )
        )

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties().items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)


def split_period(period: Period, num_partitions: int) -> list[Period]:
    """Split ``period`` into contiguous, non-overlapping periods of equal length that cover it exactly."""
    if period.start is None or period.end is None or num_partitions < 1:
        raise ValueError(
            "A database extract needs a start, an end and at least one slice"
        )
    step = (period.end - period.start) / num_partitions
    boundaries = sorted(
        {
            boundary
            for i in range(1, num_partitions)
            if period.start < (boundary := period.start + i * step) < period.end
        }
    )
    starts = [period.start, *boundaries]
    return [
        *(Period.half_open(*bounds) for bounds in pairwise(starts)),
        replace(period, start=starts[-1]),
    ]


def build_partition_predicates(period: Period, num_partitions: int) -> list[str]:
    """Build one SQL predicate on ``created_dttm`` for each subperiod returned by ``split_period``."""
    predicates = []
    for subperiod in split_period(period, num_partitions):
        end_operator = "<=" if subperiod.includes_end else "<"
        predicates.append(
            f"created_dttm >= {_to_timestamp_literal(subperiod.start)} AND created_dttm {end_operator} {_to_timestamp_literal(subperiod.end)}"
        )
    return predicates


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.select(
        [F.col(column).alias(column.lower(), metadata={}) for column in df.columns]
    )


def _to_timestamp_literal(timestamp: datetime) -> str:
    return f"'{timestamp.isoformat(' ', 'microseconds')}'"
