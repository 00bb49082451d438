"""Keyed tables of windowed aggregation results."""

import json
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple, Protocol, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from logweir.functions.times import DAY_MS, MINUTE_MS, period_index
from logweir.operators.series import filter_time_range
from logweir.sources.cassandra import (
    PORT,
    CassandraConnector,
    CassandraTable,
    Connector,
    Login,
)
from logweir.sources.versions import KEPT_VERSIONS, VersionedFolder
from logweir.storage import Folder, OwnFolder
from logweir.streaming.sinks import Batch, Sink, batch_sink

# Length of a time slot, the smallest unit that a write replaces.
SLOT_MS = 10 * MINUTE_MS

# Takes the existing and incoming rows for a set of slots and returns the merged rows.
Merge = Callable[[DataFrame, DataFrame], DataFrame]
# Maps an epoch day to zero-based slot indexes within that day.
Slots = Mapping[int, set[int]]

_CASSANDRA_SCHEME = "cassandra://"
_DAY_COLUMN = "epoch_day"
_SLOTS_PER_DAY = DAY_MS // SLOT_MS
_ALL_DAY_SLOTS = frozenset(range(_SLOTS_PER_DAY))


class ResultLayout(NamedTuple):
    keys: tuple[str, ...]
    schema: str


POPULAR = ResultLayout(
    ("site_section", "window_end_ms"),
    "site_section string, window_end_ms bigint, hits bigint",
)
LATENCY = ResultLayout(
    ("window_date", "window_end_ms"),
    "window_date date, window_end_ms bigint, min_ms bigint, max_ms bigint, avg_ms double",
)
MALICIOUS = ResultLayout(
    ("window_date", "window_end_ms"),
    "window_date date, window_end_ms bigint, requests bigint, flagged bigint",
)


class ResultStore(Protocol):
    """The result table interface used by the analyses and the dashboard."""

    def read(
        self, start_ms: int | None = None, end_ms: int | None = None
    ) -> DataFrame: ...

    def upsert(self, df: DataFrame) -> Self: ...


class ResultTable:
    """A Parquet table with one row per key, where the key includes ``window_end_ms``.

    Rows are partitioned by the UTC day of their window end. A write adds a version to each affected partition.
    The version contains only the affected ten-minute slots, plus a manifest that maps the other slots to earlier
    versions. A live job therefore rewrites minutes of data rather than days, and any write can be retried after a
    crash. The table is created on its first write. Optimistic concurrency control lets a backfill run alongside
    a live job: a writer that detects a conflict on its slots retries the merge.
    """

    def __init__(self, folder: Folder, layout: ResultLayout):
        if not all(name.startswith(f"{_DAY_COLUMN}=") for name in folder.names()):
            raise ValueError(f"{folder.path} is not a result table")
        self.folder = folder
        self.layout = layout
        self._schema = StructType.fromDDL(layout.schema)
        self._own: dict[int, dict[int, OwnFolder]] = defaultdict(dict)
        # For each recent write, the versions published by this instance that it left unreferenced.
        self._superseded: deque[list[OwnFolder]] = deque()

    def read(self, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
        """Read all rows, or those whose window ends in the given range. Files outside the range are pruned."""
        if start_ms is None and end_ms is None:
            return self._current(
                dict.fromkeys(_list_partition_days(self.folder), _ALL_DAY_SLOTS)
            )
        return filter_time_range(
            self._current(self._overlapping(start_ms, end_ms)), start_ms, end_ms
        )

    def upsert(self, df: DataFrame) -> Self:
        """Insert rows, fully replacing any existing row with the same key. Input keys must be unique."""
        self._merge(
            df,
            lambda existing_df, new_df: self._join(
                existing_df, new_df, "left_anti"
            ).unionByName(new_df),
        )
        return self

    def replace_range(self, df: DataFrame, start_ms: int, end_ms: int) -> Self:
        """Overwrite all rows whose window ends in the range. Input rows outside the range are ignored."""
        outside_range = ~col("window_end_ms").between(start_ms, end_ms)
        self._merge(
            filter_time_range(df, start_ms, end_ms),
            lambda existing_df, new_df: existing_df.filter(outside_range).unionByName(
                new_df
            ),
            also=self._overlapping(start_ms, end_ms),
        )
        return self

    def accumulate(self, df: DataFrame, batch: Batch, **merge_exprs: str) -> DataFrame:
        """Fold a micro-batch's rows into the stored ones, with SQL like ``hits="old.hits + new.hits"`` per value.

        The layout needs a text column ``last_batch``, which keeps a repeated batch from counting twice.
        Returns what the table now holds for the batch's keys.
        """
        key_exprs = [
            f"coalesce(old.{key}, new.{key}) AS {key}" for key in self.layout.keys
        ]
        value_exprs = [
            f"""CASE
                WHEN old.last_batch IS NULL THEN new.{name}
                WHEN old.last_batch != new.last_batch THEN {expression}
                ELSE old.{name}
            END AS {name}"""
            for name, expression in (
                merge_exprs | {"last_batch": "new.last_batch"}
            ).items()
        ]
        affected_slots = self._merge(
            df.withColumn("last_batch", lit(batch.name)),
            lambda existing_df, new_df: self._join(
                existing_df, new_df, "full"
            ).selectExpr(*key_exprs, *value_exprs),
        )
        return self._current(affected_slots).filter(col("last_batch") == batch.name)

    def _join(self, existing_df: DataFrame, new_df: DataFrame, how: str) -> DataFrame:
        join_condition = " AND ".join(
            f"old.{key} <=> new.{key}" for key in self.layout.keys
        )
        return existing_df.alias("old").join(
            new_df.alias("new"), expr(join_condition), how
        )

    def _merge(
        self, df: DataFrame, merge_fn: Merge, also: Slots | None = None
    ) -> Slots:
        self._superseded.append([])
        with self.folder.staging() as incoming_dir:
            # Stage the new rows first to compute them only once and to find the affected slots.
            self._write(df, incoming_dir)
            pending_slots = affected_slots = self._slots_in(incoming_dir)
            for day, slots in (also or {}).items():
                affected_slots[day] |= slots
            while pending_slots:
                pending_slots = self._publish_merged(
                    pending_slots, incoming_dir, merge_fn
                )
        if len(self._superseded) > KEPT_VERSIONS:
            for version_dir in self._superseded.popleft():
                version_dir.vacate()
        return affected_slots

    def _slots_in(self, incoming_dir: Folder) -> dict[int, set[int]]:
        days = _list_partition_days(incoming_dir)
        slots = defaultdict(set)
        if not any(
            (self.folder / _format_partition_name(day)).exists() for day in days
        ):
            return slots | {day: set(_ALL_DAY_SLOTS) for day in days}
        for (epoch_slot,) in (
            self._scan(incoming_dir / _format_partition_name(day) for day in days)
            .select(_slot_number())
            .distinct()
            .collect()
        ):
            slots[epoch_slot // _SLOTS_PER_DAY].add(epoch_slot % _SLOTS_PER_DAY)
        return slots

    def _publish_merged(
        self, slots: Slots, incoming_dir: OwnFolder, merge_fn: Merge
    ) -> Slots:
        """Merge and commit the slots, returning those that must be retried because of a write conflict."""
        manifests = {day: self._holders(day) for day in slots}
        existing_slots = {day: slots[day] for day in slots if any(manifests[day])}
        with self.folder.staging() as merged_dir:
            try:
                if existing_slots:
                    new_df = self._scan(
                        incoming_dir / _format_partition_name(day)
                        for day in _list_partition_days(incoming_dir)
                        if day in existing_slots
                    )
                    self._write(
                        merge_fn(self._scan_slots(existing_slots, manifests), new_df),
                        merged_dir,
                    )
            except (PySparkException, Py4JJavaError):
                # A concurrent writer may have deleted a version's files while they were being read.
                if all(
                    _slots_unchanged(slots[day], manifests[day], self._holders(day))
                    for day in existing_slots
                ):
                    raise
                return slots
            staging_dirs = {
                day: (merged_dir if day in existing_slots else incoming_dir)
                / _format_partition_name(day)
                for day in sorted(slots)
            }
            return {
                day: slots[day]
                for day in staging_dirs
                if not self._publish(day, staging_dirs[day], slots[day], manifests[day])
            }

    def _publish(
        self,
        day: int,
        staging_dir: OwnFolder,
        slots: set[int],
        base_manifest: list[int],
    ) -> bool:
        """Commit a version, preserving concurrent writes to other slots. Return False on a conflict in these slots."""
        while _slots_unchanged(slots, base_manifest, manifest := self._holders(day)):
            version = max(manifest) + 1
            manifest = [
                version if slot in slots else slot_version
                for slot, slot_version in enumerate(manifest)
            ]
            if slots != _ALL_DAY_SLOTS:
                staging_dir.remember(
                    _format_manifest_name(version), json.dumps(manifest)
                )
            try:
                self._own[day][version] = staging_dir.create().publish(
                    self._versions(day).at(version)
                )
            except FileExistsError:
                continue
            self._superseded[-1] += [
                self._own[day].pop(old_version)
                for old_version in set(self._own[day]).difference(manifest)
            ]
            return True
        return False

    def _holders(self, day: int) -> list[int]:
        """Return the day's manifest: the current version of each slot, or 0 if it has none."""
        version = self._versions(day).latest() or 0
        manifest_file = self._versions(day).at(version) / _format_manifest_name(version)
        return (
            json.loads(manifest_file.read_text())
            if version and manifest_file.exists()
            else [version] * _SLOTS_PER_DAY
        )

    def _versions(self, day: int) -> VersionedFolder:
        return VersionedFolder(self.folder / _format_partition_name(day))

    def _write(self, df: DataFrame, target: Folder) -> None:
        (
            df.selectExpr(
                *(
                    f"CAST({field.name} AS {field.dataType.simpleString()})"
                    for field in self._schema
                )
            )
            .withColumn(_DAY_COLUMN, period_index(col("window_end_ms"), DAY_MS))
            # Coalesce small day partitions into single files and split large ones across tasks.
            .hint("rebalance", _DAY_COLUMN)
            .sortWithinPartitions(_DAY_COLUMN, "window_end_ms")
            .write.partitionBy(_DAY_COLUMN)
            .parquet(target.path)
        )

    def _overlapping(self, start_ms: int, end_ms: int) -> Slots:
        first_slot = start_ms // SLOT_MS
        last_slot = end_ms // SLOT_MS
        slots = {
            day: {
                slot
                for slot in _ALL_DAY_SLOTS
                if first_slot <= day * _SLOTS_PER_DAY + slot <= last_slot
            }
            for day in _list_partition_days(self.folder)
        }
        return {day: day_slots for day, day_slots in slots.items() if day_slots}

    def _current(self, slots: Slots) -> DataFrame:
        return self._scan_slots(slots, {day: self._holders(day) for day in slots})

    def _scan_slots(
        self, slots: Slots, manifests: Mapping[int, list[int]]
    ) -> DataFrame:
        slot_versions = [
            (day, slot, manifests[day][slot])
            for day in slots
            for slot in slots[day]
            if manifests[day][slot]
        ]
        folders = [
            self._versions(day).at(version)
            for day, version in {(day, version) for day, _, version in slot_versions}
        ]
        if len(slot_versions) == len(folders) * _SLOTS_PER_DAY:
            return self._scan(folders)
        reader = self.folder.spark.read.schema(
            f"{self.layout.schema}, {_DAY_COLUMN} bigint, version int"
        )
        df = reader.option("basePath", self.folder.path).parquet(
            *(folder.path for folder in folders)
        )
        slot_keys_sql = ", ".join(
            f"'{day * _SLOTS_PER_DAY + slot} {version}'"
            for day, slot, version in slot_versions
        )
        keyed_df = df.withColumn("_place", concat_ws(" ", _slot_number(), "version"))
        return keyed_df.filter(f"_place IN ({slot_keys_sql})").select(
            *self._schema.names
        )

    def _scan(self, folders: Iterable[Folder]) -> DataFrame:
        return self.folder.spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders)
        )


def _format_partition_name(day: int) -> str:
    return f"{_DAY_COLUMN}={day}"


def _list_partition_days(folder: Folder) -> list[int]:
    return [int(name.partition("=")[2]) for name in folder.names()]


def _format_manifest_name(version: int) -> str:
    return f"_holders-{version}.json"


def _slot_number() -> Column:
    return period_index(col("window_end_ms"), SLOT_MS)


def _slots_unchanged(
    slots: Iterable[int], base_manifest: list[int], current_manifest: list[int]
) -> bool:
    return all(base_manifest[slot] == current_manifest[slot] for slot in slots)


class ResultTables(NamedTuple):
    """The three result tables that the dashboard reads."""

    popular: ResultStore
    latency: ResultStore
    malicious: ResultStore

    @classmethod
    def under(cls, root: Folder) -> Self:
        layouts = zip(cls._fields, (POPULAR, LATENCY, MALICIOUS), strict=True)
        return cls(*(ResultTable(root / name, layout) for name, layout in layouts))

    @classmethod
    def behind(cls, connector: Connector) -> Self:
        return cls(*(CassandraTable(connector, keyspace) for keyspace in cls._fields))


def open_results(
    spark: SparkSession,
    address: str,
    port: int = PORT,
    user: str | None = None,
    password: str | None = None,
) -> ResultTables:
    """Open the result tables at a folder path, or at ``cassandra://host[,host]`` with the port and any credentials."""
    if not address.startswith(_CASSANDRA_SCHEME):
        return ResultTables.under(Folder(spark, address))
    login = Login(address.removeprefix(_CASSANDRA_SCHEME), port, user, password)
    return ResultTables.behind(CassandraConnector(spark, login))


def get_latest_per_key(df: DataFrame, keys: tuple[str, ...], newest: str) -> DataFrame:
    """Return the row with the highest value in the ``newest`` column for each key, preserving its null values."""
    value_cols = [name for name in df.columns if name not in (*keys, newest)]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), newest).alias("_row"))
        .select(*keys, "_row.*")
    )


def upsert_results(
    df: DataFrame, table: ResultTable, newest: str | None = None
) -> ResultTable:
    """Upsert rows. If ``newest`` names a column, deduplicate by key first, keeping the row with its highest value."""
    return table.upsert(
        df if newest is None else get_latest_per_key(df, table.layout.keys, newest)
    )


def upsert_sink(table: ResultStore) -> Sink:
    return batch_sink(lambda batch_df, _: table.upsert(batch_df))
