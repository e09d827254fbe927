"""Relational database access over JDBC.

Bulk reads and writes use Spark's JDBC source, in parallel and in batches. Only short statements run over a
direct connection from the Spark driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from nutriq.errors import PreconditionError
from nutriq.runtime import is_local

ROWS_PER_BATCH = 10_000
URL_SETTING = "spark.nutriq.jdbc.url"
LOGIN_SETTINGS = ("spark.nutriq.jdbc.user", "spark.nutriq.jdbc.password")
CONNECTIONS_SETTING = "spark.nutriq.jdbc.connections"
DEFAULT_CONNECTIONS = 4

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DATABASE_DROPPED_SQLSTATE = "08006"

# Column types by JDBC subprotocol. Lengths are doubled where a database counts UTF-16 units, not code points.
_DIALECT_TYPES = {
    "derby": {
        "identity": "BIGINT GENERATED ALWAYS AS IDENTITY",
        "code": "VARCHAR(128)",
        "path": "VARCHAR(1000)",
        "text": "CLOB",
        "timestamp": "TIMESTAMP",
    },
    "postgresql": {
        "identity": "BIGINT GENERATED ALWAYS AS IDENTITY",
        "code": "VARCHAR(64)",
        "path": "VARCHAR(500)",
        "text": "TEXT",
        "timestamp": "TIMESTAMP",
    },
    "sqlserver": {
        "identity": "BIGINT IDENTITY",
        "code": "NVARCHAR(128)",
        "path": "NVARCHAR(1000)",
        "text": "NVARCHAR(MAX)",
        "timestamp": "DATETIME2(6)",
    },
}


def _get_max_connections(spark: SparkSession) -> int:
    setting = spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
    if not (setting.isdecimal() and int(setting)):
        raise PreconditionError(
            f"{CONNECTIONS_SETTING} must be a positive whole number, not {setting!r}"
        )
    return int(setting)


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, credentials and maximum number of concurrent connections per job."""

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database from the session config, or None if no URL is set."""
        url, user, password = (
            spark.conf.get(setting, None) for setting in (URL_SETTING, *LOGIN_SETTINGS)
        )
        return (
            cls(spark, url, user, password, _get_max_connections(spark))
            if url
            else None
        )

    @classmethod
    def from_session(cls, spark: SparkSession) -> AbstractContextManager[Database]:
        """Return a context manager for the `configured` database, falling back to a temporary `embedded` one."""
        return (
            nullcontext(database)
            if (database := cls.configured(spark))
            else cls.embedded(spark)
        )

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield a new in-memory Derby database and drop it on exit. Requires local mode."""
        if not is_local(spark):
            raise PreconditionError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        system = spark._jvm.java.lang.System
        driver_manager = spark._jvm.java.sql.DriverManager
        if system.getProperty("derby.stream.error.method") is None:
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        database = cls(
            spark,
            f"jdbc:derby:memory:{uuid.uuid4().hex}",
            connections=_get_max_connections(spark),
        )
        driver_manager.getConnection(f"{database.url};create=true").close()
        try:
            yield database
        finally:
            try:
                driver_manager.getConnection(f"{database.url};drop=true")
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                    raise

    @contextmanager
    def transaction(self) -> Iterator[Callable]:
        """Yield `execute(sql, *params)`, committing on success and rolling back on error.

        `execute` returns a query's first value (None if there are no rows), or an update's affected row count.
        """
        jvm = self.spark._jvm

        def execute(sql: str, *params):
            with closing(connection.prepareStatement(sql)) as statement:
                for index, value in enumerate(params, start=1):
                    if isinstance(value, datetime):
                        value = jvm.java.sql.Timestamp.valueOf(value.isoformat(" "))
                    statement.setObject(index, value)
                if not statement.execute():
                    return statement.getUpdateCount()
                result = statement.getResultSet()
                return result.getObject(1) if result.next() else None

        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, self.user, self.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield execute
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def execute(self, sql: str, *params):
        """Execute a single statement in its own transaction."""
        with self.transaction() as execute:
            return execute(sql, *params)

    def has_table(self, table: str) -> bool:
        """Return whether the table can be queried. A failure to connect raises instead of returning False."""
        with self.transaction() as execute:
            try:
                execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def create_if_absent(self, table: str, *statements: str) -> None:
        """Fill in `{type}` placeholders and run the statements, unless `table` exists or another job creates it first."""
        if self.has_table(table):
            return
        column_types = _DIALECT_TYPES.get(self.url.split(":")[1])
        if column_types is None:
            raise PreconditionError(
                f"create {table} by hand: column types are known only for {', '.join(_DIALECT_TYPES)}"
            )
        try:
            with self.transaction() as execute:
                for statement in statements:
                    execute(statement.format(**column_types))
        except Py4JJavaError:
            if not self.has_table(table):
                raise

    def write(self, df: DataFrame, table: str, truncate: bool = False) -> None:
        """Insert `df`, one transaction per connection. `truncate` empties the table first, keeping its definition."""
        repartitioned_df = df.withColumnsRenamed(self._spellings(table)).repartition(
            self.connections
        )
        writer = repartitioned_df.write.format("jdbc").options(
            **self._options(table), batchsize=ROWS_PER_BATCH, truncate=True
        )
        writer.save(mode="overwrite" if truncate else "append")

    def read(
        self, table: str, partition_column: str, bounds: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read a table in parallel ranges of the integer `partition_column`. Filters are pushed down to the database."""
        lower, upper = bounds or [
            self.execute(f"SELECT {agg}({partition_column}) FROM {table}") or 0
            for agg in ("MIN", "MAX")
        ]
        reader = self.spark.read.format("jdbc").options(
            **self._options(table), preferTimestampNTZ=True
        )
        db_column = self._spellings(table)[partition_column]
        df = reader.load(
            partitionColumn=db_column,
            lowerBound=lower,
            upperBound=upper,
            fetchsize=ROWS_PER_BATCH,
        )
        return df.toDF(*map(str.lower, df.columns))

    def _spellings(self, table: str) -> dict[str, str]:
        """Map each lowercase column name to its exact name in the database."""
        return {
            name.lower(): name
            for name in self.spark.read.load(
                format="jdbc", **self._options(table)
            ).columns
        }

    def _options(self, table: str) -> dict:
        credentials = {
            key: value
            for key, value in (("user", self.user), ("password", self.password))
            if value is not None
        }
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            **credentials,
        }
