"""JDBC table reads and writes that neither lose nor duplicate rows when an executor fails.

Spark commits each partition independently, and a task that fails just after its commit is retried. Every load
is therefore validated by row count and retried on a mismatch, and a target table is appended to or replaced only
from a validated staging table, in one transaction. Infinity and NaN become null, as not all databases support them.
"""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strikeline.functions.numeric import is_finite
from strikeline.workspace import new_scratch_path, store

URL_CONF_KEY = "spark.strikeline.database.url"
# Maps JDBC properties to the environment variables that supply them.
CREDENTIAL_ENV_VARS = {
    "user": "STRIKELINE_DB_USER",
    "password": "STRIKELINE_DB_PASSWORD",
}
WRITE_MODES = ("overwrite", "append", "errorifexists", "ignore")
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database with at most ``connections`` open at a time. ``options`` are passed to Spark's JDBC source."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_size: int = 10_000

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the date or numeric column ``split_by``."""
        column = self._quoted(spark, table, split_by)
        lower, upper = self._query(
            spark, f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        )
        partition_options = (
            {}
            if lower is None
            else {"partitionColumn": split_by, "lowerBound": lower, "upperBound": upper}
        )
        return spark.read.options(**partition_options).jdbc(
            self.url, table, properties=self._properties()
        )

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Write ``df`` in one of Spark's ``WRITE_MODES``. Old rows are removed only after the new ones are loaded."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"Unknown write mode {mode!r}; choose one of {WRITE_MODES}."
            )
        if mode == "append":
            self._publish(df, table)
            return
        if mode != "overwrite":
            try:
                self._save(df.filter("false"), table, "errorifexists")
            except AnalysisException as error:
                if mode == "ignore" and "already exists" in str(error):
                    return
                raise
        with self._staged(df, table) as staging:
            self._save(df.filter("false"), table, "ignore")
            with self._transaction(df.sparkSession) as connection:
                is_derby = (
                    connection.getMetaData().getDatabaseProductName() == "Apache Derby"
                )
                rename_sql = (
                    "RENAME TABLE {} TO {}"
                    if is_derby
                    else "ALTER TABLE {} RENAME TO {}"
                )
                for old_name, new_name in (
                    (table, f"{staging}_old"),
                    (staging, table),
                    (f"{staging}_old", staging),
                ):
                    connection.createStatement().execute(
                        rename_sql.format(old_name, new_name.rpartition(".")[2])
                    )

    def replace_day(self, df: DataFrame, table: str, column: str, day: date) -> None:
        """Replace the table's rows for one date with ``df``, leaving all other dates unchanged."""
        self._publish(df, table, replacing=(column, day))

    def _load(self, df: DataFrame, table: str) -> None:
        float_cols = {
            name: f"`{name}`"
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
        finite_df = df.withColumns(
            {
                name: when(is_finite(quoted), col(quoted))
                for name, quoted in float_cols.items()
            }
        )
        materialized_df = store(finite_df, "database-load")
        # The count comes from the Parquet footers, so no rows are scanned.
        expected_count = materialized_df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._save(materialized_df, table, "overwrite")
            (actual_count,) = self._query(
                df.sparkSession, f"SELECT COUNT(*) AS stored_rows FROM {table}"
            )
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count} after {MAX_LOAD_ATTEMPTS} loads."
        )

    def _publish(
        self, df: DataFrame, table: str, replacing: tuple[str, date] | None = None
    ) -> None:
        self._save(df.filter("false"), table, "append")
        with self._staged(df, table) as staging, self._transaction(
            df.sparkSession
        ) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            statement = connection.createStatement()
            columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
            if replacing:
                column, day = replacing
                statement.execute(
                    f"DELETE FROM {table} WHERE {quote}{column}{quote} = {{d '{day.isoformat()}'}}"
                )
            statement.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
            )

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[str]:
        """Load ``df`` into a new staging table and yield its name. Whichever table has that name on exit is dropped."""
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        self._save(df.filter("false"), staging, "errorifexists")
        try:
            self._load(df, staging)
            yield staging
        finally:
            with self._transaction(df.sparkSession) as connection:
                connection.createStatement().execute(f"DROP TABLE {staging}")

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, self._properties())

    def _query(self, spark: SparkSession, statement: str) -> tuple:
        """Push an aggregate query down to the database and return its single row."""
        return tuple(
            spark.read.jdbc(
                self.url, f"({statement}) answer", properties=self._properties()
            ).first()
        )

    def _quoted(self, spark: SparkSession, table: str, column: str) -> str:
        if (
            column
            not in spark.read.jdbc(
                self.url, table, properties=self._properties()
            ).columns
        ):
            raise ValueError(f"{table} has no column {column!r}.")
        with self._transaction(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return f"{quote}{column}{quote}"

    def _properties(self) -> dict[str, str]:
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        tuning_options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
        }
        return {**tuning_options, **self.options, **credentials}

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a transactional JDBC connection from the session's JVM, for statements that Spark has no API for."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties().items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def get_session_database(spark: SparkSession) -> Database:
    """The database named by ``spark.strikeline.database.url``, or a new embedded one for a local session."""
    url = spark.conf.get(URL_CONF_KEY, None)
    if url:
        return Database(url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_CONF_KEY}: executors cannot reach a database embedded in another process."
        )
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    if scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {URL_CONF_KEY}: an embedded database cannot be kept on {scratch_uri.scheme}."
        )
    # Derby ships with Spark. By default it logs to the working directory.
    spark.sparkContext._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:{scratch_uri.path};create=true")
