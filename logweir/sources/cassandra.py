"""Cassandra storage for the result tables that dashboards query.

Each result is stored in a table named ``result`` in its own keyspace. The first write creates both if needed.
"""

import hashlib
import hmac
import uuid
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unix_millis

from logweir.operators.series import filter_time_range
from logweir.session import scoped_settings
from logweir.sources.versions import load_table, save_table
from logweir.storage import Folder

PORT = 9042
REPLICAS = 3
CONNECTOR = "org.apache.spark.sql.cassandra"
CATALOG = "com.datastax.spark.connector.datasource.CassandraCatalog"


class StoredColumn(NamedTuple):
    ours: str
    theirs: str
    type: str


_DATE = StoredColumn("window_date", "date", "date")
_END = StoredColumn("window_end", "timestamp", "timestamp")

# Column mappings per keyspace. The first column is the partition key and the second is the clustering key.
_COLUMNS = {
    "popular": (
        StoredColumn("site_section", "path", "string"),
        _END,
        StoredColumn("hits", "value", "bigint"),
    ),
    "latency": (
        _DATE,
        _END,
        StoredColumn("min_ms", "min", "bigint"),
        StoredColumn("max_ms", "max", "bigint"),
        StoredColumn("avg_ms", "avg", "double"),
    ),
    "malicious": (
        _DATE,
        _END,
        StoredColumn("requests", "value", "bigint"),
        StoredColumn("flagged", "flagged", "bigint"),
    ),
}


@dataclass(frozen=True)
class Login:
    """Connection settings and credentials. The password is omitted from ``repr`` and redacted in Spark plans."""

    hosts: str
    port: int = PORT
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if (self.user is None) != (self.password is None):
            raise ValueError("give the store's user and password together, or neither")

    def options(self) -> dict[str, str]:
        settings = {
            "connection.host": self.hosts,
            "connection.port": str(self.port),
            "auth.username": self.user,
            "auth.password": self.password,
        }
        return {
            f"spark.cassandra.{name}": value
            for name, value in settings.items()
            if value is not None
        }


class Connector(Protocol):
    """Interface for reading and writing each keyspace's table using Cassandra column names."""

    def create(self, keyspace: str) -> None:
        """Create the keyspace and its table if they do not exist."""

    def load(self, keyspace: str) -> DataFrame: ...

    def append(self, keyspace: str, df: DataFrame) -> None:
        """Upsert rows by primary key."""


class CassandraConnector:
    """Connects to a cluster through the Spark Cassandra Connector, which must be on the classpath."""

    def __init__(self, spark: SparkSession, login: Login, replicas: int = REPLICAS):
        self.spark = spark
        self.login = login
        self.replicas = replicas
        # Spark caches a catalog with its initial options, so each login needs a unique catalog name.
        self._catalog = f"results_{uuid.uuid4().hex}"

    def create(self, keyspace: str) -> None:
        prefix = f"spark.sql.catalog.{self._catalog}"
        namespace = f"{self._catalog}.{keyspace}"
        options = {
            f"{prefix}.{name}": value for name, value in self.login.options().items()
        }
        partition_key, clustering_key = _get_key_columns(keyspace)
        with scoped_settings(self.spark, {prefix: CATALOG, **options}):
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} "
                f"WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '{self.replicas}')"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {namespace}.result ({_schema(keyspace)}) USING cassandra "
                f"PARTITIONED BY (`{partition_key}`) TBLPROPERTIES (clustering_key = '{clustering_key}.asc')"
            )

    def load(self, keyspace: str) -> DataFrame:
        return self.spark.read.load(format=CONNECTOR, **self._options(keyspace))

    def append(self, keyspace: str, df: DataFrame) -> None:
        df.write.save(format=CONNECTOR, mode="append", **self._options(keyspace))

    def _options(self, keyspace: str) -> dict[str, str]:
        return {"keyspace": keyspace, "table": "result", **self.login.options()}


class FolderConnector:
    """A file-backed fake for testing without a Cassandra server. Accepts only the first credentials used with it."""

    def __init__(self, folder: Folder, login: Login):
        self.folder = folder
        salt = folder.remember("_salt", uuid.uuid4().hex).encode()
        self._digest = hashlib.pbkdf2_hmac(
            "sha256", repr((login.user, login.password)).encode(), salt, 100_000
        ).hex()

    def create(self, keyspace: str) -> None:
        self._table(keyspace).create()

    def load(self, keyspace: str) -> DataFrame:
        return load_table(self._table(keyspace), _schema(keyspace))

    def append(self, keyspace: str, df: DataFrame) -> None:
        unchanged = self.load(keyspace).join(
            df, _get_key_columns(keyspace), "left_anti"
        )
        save_table(unchanged.unionByName(df), self._table(keyspace))

    def _table(self, keyspace: str) -> Folder:
        if not hmac.compare_digest(
            self.folder.remember("_login", self._digest), self._digest
        ):
            raise PermissionError("the store refuses this user and password")
        return self.folder / keyspace / "result"


class CassandraTable:
    """A Cassandra result table. Reads and writes skip any columns missing from an externally created table."""

    def __init__(self, connector: Connector, keyspace: str):
        self._connector = connector
        self._keyspace = keyspace
        self._written_columns: list[StoredColumn] | None = None

    def read(self, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
        table = self._connector.load(self._keyspace)
        df = table.select(
            *(col(column.theirs).alias(column.ours) for column in self._present(table))
        )
        if start_ms is not None or end_ms is not None:
            df = filter_time_range(df, start_ms, end_ms)
        with_millis = df.withColumn("window_end", unix_millis("window_end"))
        return with_millis.withColumnRenamed("window_end", "window_end_ms")

    def upsert(self, df: DataFrame) -> Self:
        if self._written_columns is None:
            self._connector.create(self._keyspace)
            self._written_columns = self._present(self._connector.load(self._keyspace))
        with_timestamp = df.withColumn("window_end", timestamp_millis("window_end_ms"))
        output_columns = (
            col(column.ours).cast(column.type).alias(column.theirs)
            for column in self._written_columns
        )
        self._connector.append(self._keyspace, with_timestamp.select(*output_columns))
        return self

    def _present(self, table: DataFrame) -> list[StoredColumn]:
        return [
            column
            for column in _COLUMNS[self._keyspace]
            if column.theirs in table.columns
        ]


def _get_key_columns(keyspace: str) -> list[str]:
    return [column.theirs for column in _COLUMNS[keyspace][:2]]


def _schema(keyspace: str) -> str:
    return ", ".join(
        f"`{column.theirs}` {column.type}" for column in _COLUMNS[keyspace]
    )
