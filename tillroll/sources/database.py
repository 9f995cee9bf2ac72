"""Load tables into a relational database over JDBC.

Values are stored unchanged, except dates from 5 to 14 October 1582: JDBC's calendar skips those
days and stores the 15th.
"""

import logging
import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Environment variable for each connection setting.
ENVIRONMENT_VARIABLES = {
    "url": "TILLROLL_JDBC_URL",
    "driver": "TILLROLL_JDBC_DRIVER",
    "host": "POSTGRES_HOST",
    "port": "POSTGRES_PORT",
    "name": "POSTGRES_DB",
    "user": "POSTGRES_USER",
    "password": "POSTGRES_PASSWORD",
}

_DEFAULT_PORT = 5432
_LOAD_ATTEMPTS = 3


class DatabaseLoadError(RuntimeError):
    """Raised when a loaded table's row count does not match the source."""


@dataclass(frozen=True)
class Database:
    """A database reachable from the executors. Its JDBC jar must be on Spark's classpath.

    Java cannot discover a driver added with `--jars` from the URL, so set `driver` to its class.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str | None = None
    connections: int = 8
    batch_size: int = 10_000
    driver: str | None = None

    @classmethod
    def from_environment(
        cls,
        environment: Mapping[str, str] = os.environ,
        defaults: Mapping[str, object] | None = None,
    ) -> Self:
        """Configure a database from `ENVIRONMENT_VARIABLES`, falling back to `defaults`.

        A full JDBC URL can target any database; host, port and name imply PostgreSQL.
        """
        settings = dict(defaults or {})
        for key, env_var in ENVIRONMENT_VARIABLES.items():
            if environment.get(env_var):
                settings[key] = environment[env_var]
        host = settings.pop("host", None)
        name = settings.pop("name", None)
        port = settings.pop("port", _DEFAULT_PORT)
        if "url" not in settings:
            if not (host and name):
                raise ValueError(
                    "Set {host} and {name}, or {url}".format(**ENVIRONMENT_VARIABLES)
                )
            settings["url"] = (
                f"jdbc:postgresql://{host}:{port}/{name}?reWriteBatchedInserts=true"
            )
        if settings["url"].startswith("jdbc:postgresql:"):
            settings.setdefault("driver", "org.postgresql.Driver")
        return cls(**settings)

    @classmethod
    def in_memory(cls) -> Self:
        """Return a new in-memory Derby database in Spark's JVM, for testing in local mode."""
        return cls(f"jdbc:derby:memory:sales{uuid.uuid4().hex};create=true")

    def replace_table(self, table: str, df: DataFrame, truncate: bool = False) -> int:
        """Overwrite `table` with the materialized `df` and return the row count.

        With `truncate`, the table is truncated instead of recreated, preserving its keys, types
        and grants. If an executor is lost just after committing, the task retry inserts
        duplicates; the row count check detects this and the load is retried.
        """
        expected = df.count()
        writer = df.write.format("jdbc").options(
            **self._connection(),
            dbtable=self.qualified(table),
            numPartitions=self.connections,
            batchsize=self.batch_size,
            truncate=truncate,
        )
        for _ in range(_LOAD_ATTEMPTS):
            writer.save(mode="overwrite")
            actual = self.count(df.sparkSession, table)
            if actual == expected:
                log.info("Database table %s holds %d rows", table, actual)
                return actual
            log.warning(
                "Database table %s holds %d rows instead of %d", table, actual, expected
            )
        raise DatabaseLoadError(f"{table} is still wrong after {_LOAD_ATTEMPTS} loads")

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        sql = f"SELECT COUNT(*) AS row_count FROM {self.qualified(table)}"
        return int(self.query(spark, sql).first()[0])

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database. A single task fetches the result, so keep it small."""
        return spark.read.format("jdbc").options(**self._connection(), query=sql).load()

    def qualified(self, table: str) -> str:
        """Return the table name, qualified with the schema if one is set."""
        return f"{self.schema}.{table}" if self.schema else table

    def _connection(self) -> dict[str, str]:
        options = {
            name: getattr(self, name) for name in ("url", "driver", "user", "password")
        }
        return {name: value for name, value in options.items() if value is not None}
