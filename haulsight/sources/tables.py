"""Parquet output tables with atomic writes, so that an interrupted job can be rerun safely.

Every write goes to a hidden staging folder and is committed by renaming it into place, so readers never see a
partial write. Like a streaming checkpoint, this requires a file system with atomic renames and a single writer
per table. Data is never overwritten, and data written by an earlier run is never deleted:
:func:`superseded_folders` lists what an operator can safely delete.
"""

import datetime as dt
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, explode, lit, pmod, when
from pyspark.sql.types import StructType

from haulsight.session import is_estimated_small, target_parallelism
from haulsight.sources.folders import Folder, new_staging_name
from haulsight.sources.views import define_view, quoted, update_view

_SCHEMA_FILE = "_schema.json"
# Spark infers partition columns from these folder names, which would shadow data columns of the same name.
_RESERVED_COLUMNS = {"load", "table_version", "step", "slot"}
_VIEW_NAMES_DIR = "_names"
# Days may be written concurrently, and a view must not be rolled back by an update based on a stale listing.
_VIEW_LOCK = Lock()

LoadName = int | str | dt.date

# Maximum concurrent file writers per task. Each has its own buffers, so too many would use more memory than a sort.
MAX_OPEN_FILES = 4


def _write_partitioned(
    df: DataFrame, partition_by: Sequence[str], path: str, file_format: str
) -> None:
    """Write ``df`` partitioned by low-cardinality columns, without a shuffle or sort.

    Concurrent writers can only be enabled per session, so a cloned session is used to avoid affecting other writes.
    """
    spark = df.sparkSession
    view = f"fan_out_{uuid.uuid4().hex}"
    df.createTempView(view)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
        )
        cloned_session.table(view).write.format(file_format).partitionBy(
            *partition_by
        ).save(path)
    finally:
        spark.catalog.dropTempView(view)


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
    ):
        """Open the table at ``path``, creating it with the declared ``schema`` if it does not exist.

        ``partition_by`` enables partition pruning, and ``sort_by`` sorts each file to enable data skipping.
        """
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        if reserved := _RESERVED_COLUMNS.intersection(self.schema.names):
            raise ValueError(f"a table can't have columns named {sorted(reserved)}")
        self._partition_by = list(partition_by)
        self._format = file_format
        self._sort_by = list(sort_by)
        self._written: set[str] = set()
        if (
            self.folder.write_once(_SCHEMA_FILE, self.schema.json())
            != self.schema.json()
        ):
            raise ValueError(
                f"the table at {path} was created with another schema than: {schema}"
            )

    def _write(self, df: DataFrame, partition: str) -> None:
        """Write the declared columns of ``df``, resolved by name, unless ``partition`` already exists."""
        if self.folder.exists(partition):
            return
        df = df.select(*self.schema.names).to(self.schema)
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        staging = new_staging_name()
        try:
            df.write.format(self._format).partitionBy(*self._partition_by).save(
                self.folder.path_of(staging)
            )
            self.folder.rename(staging, partition)
        except Exception:
            self.folder.remove(staging)
            raise
        self._written.add(partition)

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self._format).schema(self.schema)
        if not partitions:
            return reader.load([]).limit(0)
        paths = [self.folder.path_of(partition) for partition in partitions]
        return reader.load(paths, basePath=self.folder.path).select(*self.schema.names)

    def _versions(self, subdir: str = "") -> list[int]:
        return sorted(
            int(name.removeprefix("table_version="))
            for name in self.folder.names("table_version=", subdir)
        )

    def _remove_own(self, superseded: set[str]) -> None:
        """Delete only the superseded folders written by this instance, so that a stream doesn't fill the disk."""
        for partition in superseded & self._written:
            self.folder.remove(partition)
            self._written.remove(partition)


class ViewableTable(_Table, ABC):
    """A table whose files can be read directly, so a catalog view can expose it to any SQL client."""

    @abstractmethod
    def _current_parts(self) -> list[str]:
        """Return the folders that hold the table's current data."""

    def read(self) -> DataFrame:
        return self._read(self._current_parts())

    def name_as(self, name: str) -> None:
        """Register a view called ``name``, such as ``fleet.speeding``, over the current data without modifying it.

        The view name is stored with the table, so the next write from any run updates the view atomically.
        """
        define_view(self.spark, name, self._as_query(), self.folder.uri())
        self.folder.write_once(f"{_VIEW_NAMES_DIR}/{name}", "")

    def _update_names(self) -> None:
        """Refresh the registered views, skipping any that are not in this catalog or now point to another table."""
        for name in self.folder.names("", within=_VIEW_NAMES_DIR):
            with _VIEW_LOCK:
                update_view(self.spark, name, self._as_query(), self.folder.uri())

    def _as_query(self) -> str:
        partitions = self._current_parts()
        # An empty write to a partitioned table produces no files to infer the schema from.
        has_files = partitions and (
            not self._partition_by or any(map(self.folder.has_data, partitions))
        )
        types = {
            quoted(field.name): field.dataType.simpleString() for field in self.schema
        }
        columns = ", ".join(
            f"CAST({name if has_files else 'NULL'} AS {dtype}) {name}"
            for name, dtype in types.items()
        )
        if not has_files:
            return f"SELECT {columns} WHERE false"
        path_glob = (
            partitions[0] if len(partitions) == 1 else f"{{{','.join(partitions)}}}"
        )
        return f"SELECT {columns} FROM {self._format}.{quoted(f'{self.folder.uri()}/{path_glob}')}"


class Share(NamedTuple):
    """A target of :func:`write_to_tables`: rows matching ``condition`` go to ``part``, finalized by ``write``."""

    table: _Table
    part: str
    condition: Column
    write: Callable[[DataFrame], None]


def write_to_tables(df: DataFrame, *targets: Share) -> None:
    """Fan ``df`` out to several tables in a single pass. A row may be routed to any number of them.

    The tables must have the same schema and file system, and be neither partitioned nor sorted. Each target is
    committed atomically in the order given, and retrying an interrupted write commits only the missing ones.
    """
    primary = targets[0].table
    staging = new_staging_name()
    pending = {
        slot: target
        for slot, target in enumerate(targets)
        if not target.table.folder.exists(target.part)
    }
    try:
        if pending:
            slots = array(
                *(when(target.condition, slot) for slot, target in pending.items())
            )
            routed_df = df.withColumn("slot", explode(slots)).filter("slot IS NOT NULL")
            schema = StructType([*primary.schema, routed_df.schema["slot"]])
            _write_partitioned(
                routed_df.select(*schema.names).to(schema),
                ["slot"],
                primary.folder.path_of(staging),
                primary._format,
            )
        for slot, target in enumerate(targets):
            if primary.folder.exists(f"{staging}/slot={slot}"):
                primary.folder.move_to(
                    f"{staging}/slot={slot}", target.table.folder, target.part
                )
                target.table._written.add(target.part)
            # Creates an empty partition if the target received no rows; otherwise only finalizes the write.
            target.write(df.limit(0))
    finally:
        primary.folder.remove(staging)


class AppendTable(ViewableTable):
    """An append-only table with one ``load=<name>`` partition per load. Any Parquet reader can read it."""

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "AppendTable":
        """Open a Parquet table created by another job, using its stored schema."""
        folder = Folder(spark, path)
        if not folder.exists(_SCHEMA_FILE):
            raise FileNotFoundError(f"no job has created a table at {path}")
        return cls(
            spark,
            path,
            StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE))).toDDL(),
        )

    def append(self, df: DataFrame, load: LoadName) -> None:
        """Append ``df`` as one load. Idempotent: retrying a committed load adds no rows."""
        self._write(df, f"load={load}")
        self._update_names()

    def append_unshuffled(self, df: DataFrame, load: LoadName) -> None:
        """Like :meth:`append` but without a shuffle, for data spanning at most ``MAX_OPEN_FILES`` table partitions."""
        if not self.has(load):
            df = df.select(*self.schema.names).to(self.schema)
            staging = new_staging_name()
            try:
                _write_partitioned(
                    df, self._partition_by, self.folder.path_of(staging), self._format
                )
                self.folder.rename(staging, f"load={load}")
            finally:
                self.folder.remove(staging)
        self._update_names()

    def share(self, condition: Column, load: LoadName) -> Share:
        """Return a :func:`write_to_tables` target that appends the rows matching ``condition``."""
        return Share(self, f"load={load}", condition, partial(self.append, load=load))

    def has(self, load: LoadName) -> bool:
        return self.folder.exists(f"load={load}")

    def loads(self) -> list[str]:
        return sorted(name.removeprefix("load=") for name in self.folder.names("load="))

    def _current_parts(self) -> list[str]:
        return [""] if self._written or self.folder.has_any("load=") else []

    def read_loads(self, loads: Sequence[LoadName]) -> DataFrame:
        """Read the given loads without listing any other partitions."""
        return self._read([f"load={load}" for load in loads])


class VersionedTable(ViewableTable):
    """A table stored as full snapshots; the highest ``table_version=<n>`` folder is the current one."""

    def version(self) -> int | None:
        return max(self._versions(), default=None)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the new snapshot. It may be derived from the current snapshot."""
        current_version = max(self._versions(), default=-1)
        version = current_version + 1 if version is None else version
        if version > current_version:
            self._write(df, f"table_version={version}")
        self._update_names()
        self._remove_own(
            {f"table_version={old_version}" for old_version in self._versions()[:-2]}
        )

    def share(self, condition: Column, version: int) -> Share:
        """Return a :func:`write_to_tables` target that replaces the snapshot with the rows matching ``condition``."""
        return Share(
            self,
            f"table_version={version}",
            condition,
            partial(self.replace, version=version),
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys`` by rewriting the whole table."""
        self.replace(self.read().join(df, list(keys), "anti").unionByName(df))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one with a version lower than ``before``."""
        return self._read(self._current_parts(before))

    def _current_parts(self, before: int | None = None) -> list[str]:
        versions = [
            version
            for version in self._versions()
            if before is None or version < before
        ]
        return [f"table_version={version}" for version in versions[-1:]]


class DailyTable(ViewableTable):
    """A table whose daily partitions can be replaced independently: ``load=<day>/table_version=<n>``."""

    def _newest(self, load: str) -> int:
        return max(self._versions(load), default=-1)

    def replace_day(self, df: DataFrame, day: dt.date) -> None:
        load = f"load={day}"
        self._write(df, f"{load}/table_version={self._newest(load) + 1}")
        self._update_names()

    def _current_parts(self) -> list[str]:
        latest_versions = {
            load: self._newest(load) for load in self.folder.names("load=")
        }
        return [
            f"{load}/table_version={version}"
            for load, version in latest_versions.items()
            if version >= 0
        ]


class _Steps(NamedTuple):
    """The inclusive range of steps stored in one folder."""

    last: int
    first: int

    @classmethod
    def of(cls, partition: str) -> "_Steps":
        last, _, first = partition.removeprefix("step=").partition("-from-")
        return cls(int(last), int(first or last))

    @property
    def part(self) -> str:
        return (
            f"step={self.last}"
            if self.first == self.last
            else f"step={self.last}-from-{self.first}"
        )


def _list_stored_steps(folder: Folder, subdir: str = "") -> list[_Steps]:
    return sorted(map(_Steps.of, folder.names("step=", subdir)), reverse=True)


def _select_live_steps(stored: list[_Steps], before: int | None) -> list[_Steps]:
    """Return the ranges that cover each step earlier than ``before`` exactly once, newest first."""
    live = []
    for steps in stored:
        if before is None or steps.last < before:
            live.append(steps)
            before = steps.first
    return live


class MergeTable(_Table):
    """A keyed merge-on-read table, updated in numbered steps at a cost proportional to the size of the step.

    ``combine`` reduces rows to one per key and must be commutative and associative, like last-write-wins or
    a sum. Each step writes only its delta, and deltas are merged on read. Periodically a step also compacts
    earlier folders, stopping at a compacted one that is more than twice the size of all newer ones combined.
    Full rewrites therefore become rarer as the table grows, while readers still open only a few folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        compaction_interval: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._steps_between_rewrites = compaction_interval

    def _stored(self) -> list[_Steps]:
        return _list_stored_steps(self.folder)

    def _live(self, before: int | None) -> list[_Steps]:
        return _select_live_steps(self._stored(), before)

    def _worth_rewriting(self, live: list[_Steps]) -> list[_Steps]:
        newer_bytes = 0
        for index, steps in enumerate(live):
            size = self.folder.size(steps.part)
            if steps.first < steps.last and size > 2 * newer_bytes:
                return live[:index]
            newer_bytes += size
        return live

    def is_blank(self) -> bool:
        return not self.folder.has_any("step=")

    def last_step(self) -> int | None:
        return max((steps.last for steps in self._stored()), default=None)

    def has(self, step: int) -> bool:
        return any(steps.first <= step <= steps.last for steps in self._stored())

    def merge(self, df: DataFrame, step: int) -> None:
        """Merge ``df`` into the table. Idempotent: retrying a committed step is a no-op."""
        if self.has(step):
            return
        df = df.select(*self.schema.names)
        live = (
            self._live(before=step) if step % self._steps_between_rewrites == 0 else []
        )
        if to_compact := self._worth_rewriting(live):
            partition = _Steps(step, to_compact[-1].first).part
            self._write(
                self._combine(
                    df.unionByName(self._read([steps.part for steps in to_compact]))
                ),
                partition,
            )
            self._remove_own(
                self._written - {partition, *(steps.part for steps in live)}
            )
        else:
            self._write(self._combine(df), _Steps(step, step).part)

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return one row per key, now or prior to step ``before``. ``key_filter`` is applied before merging."""
        partitions = [steps.part for steps in self._live(before)]
        df = (
            key_filter(self._read(partitions))
            if key_filter and partitions
            else self._read(partitions)
        )
        return (
            self._combine(df).select(*self.schema.names) if len(partitions) > 1 else df
        )


class PeriodTable(_Table):
    """A table partitioned by a numeric ``period``, such as an hour, and appended to in numbered steps.

    A step lists and reads only the partitions of the periods it touches, so its cost doesn't grow with the
    table's history. A period that has accumulated many folders is compacted into one using ``combine``.
    Periods map to a fixed ring of ``slot=<n>`` partitions, which bounds the partition count despite clock skew.
    """

    _SLOTS = 2**15

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        folders_before_rewrite: int = 16,
    ):
        super().__init__(spark, path, f"period bigint, {schema}")
        self._combine = combine
        self._folders_before_rewrite = folders_before_rewrite

    def slots_of(self, df: DataFrame) -> list[int]:
        """Return the distinct slots that the periods in ``df`` map to, for :meth:`read` and :meth:`add`."""
        return df.agg(collect_set(pmod("period", lit(self._SLOTS)))).first()[0]

    def read(self, slots: Sequence[int], before: int) -> DataFrame:
        """Read the rows written to ``slots`` by steps earlier than ``before``, without applying ``combine``."""
        live_by_slot = {
            slot: _select_live_steps(stored, before)
            for slot, stored in self._stored(slots).items()
        }
        return self._read(
            [
                f"slot={slot}/{steps.part}"
                for slot in slots
                for steps in live_by_slot[slot]
            ]
        )

    def add(
        self, df: DataFrame, slots: Sequence[int], step: int, before: int | None = None
    ) -> None:
        """Append ``df``, whose rows must map to ``slots``. Retrying an interrupted step commits only missing slots.

        Steps earlier than ``before`` (default: ``step``) must be fully committed and never retried.
        """
        before = step if before is None else before
        df = df.select(*self.schema.names).to(self.schema)
        partitions = {}
        input_dirs = []
        for slot, stored in self._stored(slots).items():
            live = _select_live_steps(stored, before)
            self._remove_own(
                {
                    f"slot={slot}/{old.part}"
                    for old in stored
                    if old.last < before and old not in live
                }
            )
            if all(steps.last != step for steps in stored):
                to_compact = live if len(live) >= self._folders_before_rewrite else []
                partitions[slot] = (
                    f"slot={slot}/{_Steps(step, to_compact[-1].first if to_compact else step).part}"
                )
                input_dirs += [f"slot={slot}/{steps.part}" for steps in to_compact]
        if partitions:
            self._write_slots(
                self._combine(
                    df.unionByName(self._read(input_dirs)) if input_dirs else df
                ),
                partitions,
            )

    def _stored(self, slots: Sequence[int]) -> dict[int, list[_Steps]]:
        return {slot: _list_stored_steps(self.folder, f"slot={slot}") for slot in slots}

    def _write_slots(self, df: DataFrame, partitions: dict[int, str]) -> None:
        slot_df = df.withColumn("slot", pmod("period", lit(self._SLOTS)))
        # Rebalancing splits skewed slots, but would coalesce a small step into one task that writes every file.
        num_tasks = min(len(partitions), target_parallelism(self.spark))
        slot_df = (
            slot_df.repartition(num_tasks, "slot")
            if is_estimated_small(df)
            else slot_df.hint("rebalance", "slot")
        )
        staging = new_staging_name()
        try:
            slot_df.write.partitionBy("slot").parquet(self.folder.path_of(staging))
            for slot, partition in partitions.items():
                self.folder.rename(f"{staging}/slot={slot}", partition)
                self._written.add(partition)
        finally:
            self.folder.remove(staging)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of the table at ``path`` that no job will read again and an operator can delete.

    The state preceding the latest write is excluded: it may still have readers, or the write may be retried.
    """
    folder = Folder(spark, path)
    if not folder.exists(_SCHEMA_FILE):
        raise FileNotFoundError(f"no job has created a table at {path}")
    superseded = []
    for subdir in ["", *sorted(folder.names("load=") + folder.names("slot="))]:
        versions = sorted(
            int(name.removeprefix("table_version="))
            for name in folder.names("table_version=", subdir)
        )
        names = [f"table_version={version}" for version in versions[:-2]]
        if stored := _list_stored_steps(folder, subdir):
            retained = _select_live_steps(stored, None) + _select_live_steps(
                stored, stored[0].last
            )
            names += [steps.part for steps in reversed(stored) if steps not in retained]
        superseded += [f"{folder.path_of(subdir)}/{name}" for name in names]
    return superseded
