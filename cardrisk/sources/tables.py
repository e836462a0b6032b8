"""Parquet tables with atomic overwrite, append and upsert.

`mode("overwrite")` deletes the old rows before the new ones are committed, and a retried `mode("append")` creates
duplicates. Here each write goes to its own directory and is committed once the table's small state file references it.
That file lists only the active commits, so read and write overhead does not grow with the table's history. Data is
never deleted. A table supports one writer at a time and any number of readers.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.functions import clock
from cardrisk.functions.columns import quoted
from cardrisk.schemas import DataError
from cardrisk.sources import files

_STATE_FILE = "_state.json"
_LOAD_MARKERS_DIR = "_loads"

# Smaller inputs take less time to process than to shuffle, and larger ones already have enough row groups.
_REPARTITION_BYTES_RANGE = range(2**19, 2**30)
_PROBE_THRESHOLD_BYTES = 2**24

ScanFilter = Column | str | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table in the directory `path`. Its key and layout are stored with the data, so readers need only the path.

    With a `key`, appends are upserts: each key's rows come from the latest commit that contains it.

    Spark cannot skip Parquet data by a `timestamp_ntz` column, so `days` also stores the calendar `day` of `ts`, either
    as partition directories ('folders') or sorted within each file ('sorted'), which avoids a shuffle.

    Compaction is tiered: every `fold` commits at one level are compacted into a single commit at the next. After n
    appends, a read scans about log n directories and each row has been rewritten about log n times.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    days: Literal["folders", "sorted"] | None = None
    fold: int = 8

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, f"{self.path}/{_STATE_FILE}")

    def has_load(self, load_id: str) -> bool:
        """Return whether the append identified by `load_id` has been committed."""
        return self._state_after(load_id, self._state()) is not None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._next_number(None), schema, [], None)

    def replace(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. The old rows stay visible until the commit."""
        return self._write(df, _Change(self._state(), kept=[], load=load_id))

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append `df` and return its rows as stored. Retries with the same `load_id` are idempotent."""
        state = self._state()
        if load_state := self._state_after(load_id, state):
            return self._merged(load_state, load_state["commits"][-1:])
        self._require_same_layout(state, df.schema)
        while state and (level := self._level_to_fold(state["commits"])) is not None:
            compacted_df = self._merged(state, state["commits"][-self.fold :])
            self._write(
                compacted_df,
                _Change(
                    state, state["commits"][: -self.fold], facts={"level": level + 1}
                ),
            )
            state = self._state()
        change = (
            _Change(state, state["commits"], load_id, {"level": 0})
            if state
            else _Change(None, [], load_id)
        )
        return self._write(df, change)

    def replace_part(self, df: DataFrame, part: str, fingerprint: str) -> None:
        """Overwrite the logical partition `part` with `df`. `fingerprint` identifies the input it was computed from."""
        state = self._state()
        self._require_same_layout(state, df.schema)
        retained_commits = [
            commit
            for commit in (state["commits"] if state else [])
            if commit.get("part") != part
        ]
        self._write(
            df,
            _Change(
                state, retained_commits, facts={"part": part, "content": fingerprint}
            ),
        )

    def parts(self) -> dict[str, str]:
        """Return the input fingerprint of each active logical partition."""
        commits = (self._state() or {}).get("commits", [])
        return {
            commit["part"]: commit["content"] for commit in commits if "part" in commit
        }

    def last_write(self) -> tuple[int, str | None]:
        """Return the latest commit's number and load ID, or `(0, None)` if there is none."""
        state = self._state()
        return (state["number"], state["load"]) if state else (0, None)

    def read(
        self, scan_filter: ScanFilter = "true", before: str | None = None
    ) -> DataFrame:
        """Read the table.

        `scan_filter` is applied before versions of a key are merged, so it may reference only `day` and columns that
        never change for a key. `before` selects the snapshot from just before that load ID, which a retry must see.
        """
        if not (state := self._state()):
            raise DataError(f"there is no table at {self.path}")
        load_state = self._state_after(before, state)
        return self._merged(
            state,
            load_state["commits"][:-1] if load_state else state["commits"],
            scan_filter,
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by one committed load."""
        load_state = self._state_after(load_id, self._state())
        return self._merged(load_state, load_state["commits"][-1:])

    def appended_since(self, commit_number: int) -> DataFrame | None:
        """Return at least the rows written after `commit_number`, or None if no commit up to it is still active."""
        state = self._state()
        newer_commits = [
            commit for commit in state["commits"] if commit["number"] > commit_number
        ]
        return (
            self._scan(state, newer_commits).drop("commit")
            if len(newer_commits) < len(state["commits"])
            else None
        )

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per active commit, newest first."""
        state = self._state() or {"commits": []}
        return (self._merged(state, [commit]) for commit in reversed(state["commits"]))

    def compact(self) -> None:
        """Compact all commits into one. Inactive commit directories can be cleaned up by a retention policy."""
        df, state = self.read(), self._state()
        if not self.parts():
            Table(self.spark, self.path, state["key"], state["days"]).replace(df)

    def _state(self, file_name: str = _STATE_FILE) -> dict | None:
        path = f"{self.path}/{file_name}"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )

    def _state_after(self, load_id: str | None, state: dict | None) -> dict | None:
        """Return the state a load committed: either the current state or the load marker saved by the next write."""
        if load_id and not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
            raise ValueError(f"{load_id!r} cannot name a load")
        if not load_id or not state:
            return None
        return (
            state
            if state["load"] == load_id
            else self._state(f"{_LOAD_MARKERS_DIR}/{load_id}.json")
        )

    def _level_to_fold(self, commits: list[dict]) -> int | None:
        levels = [commit.get("level") for commit in commits[-self.fold :]]
        return levels[0] if len(levels) == self.fold and len(set(levels)) == 1 else None

    def _next_number(self, state: dict | None) -> int:
        if (
            not state
            and not files.glob(self.spark, self.path, "commit=*")
            and _has_data(self.spark, self.path)
        ):
            raise DataError(f"{self.path} holds files that this library did not write")
        return state["number"] + 1 if state else 1

    def _write(self, df: DataFrame, change: "_Change") -> DataFrame:
        commit_number = self._next_number(change.state)
        commit = {
            "number": commit_number,
            "folder": f"commit={commit_number:09d}-x{uuid.uuid4().hex[:12]}",
            **change.facts,
        }
        if self.days == "folders":
            # Rebalance so that a small day partition gets one file and a skewed one is split across tasks.
            writer = (
                df.withColumn("day", clock.day("ts"))
                .hint("rebalance", "day")
                .write.partitionBy("day")
            )
        elif self.days == "sorted":
            writer = (
                df.withColumn("day", clock.day("ts")).sortWithinPartitions("day").write
            )
        else:
            writer = df.write
        writer.parquet(f"{self.path}/{commit['folder']}")
        if change.state and (previous_load_id := change.state["load"]):
            files.publish_text(
                self.spark,
                f"{self.path}/{_LOAD_MARKERS_DIR}/{previous_load_id}.json",
                json.dumps(change.state),
            )
        return self._merged(
            self._publish(
                commit_number, df.schema, [*change.kept, commit], change.load
            ),
            [commit],
        )

    def _publish(
        self,
        commit_number: int,
        schema: StructType,
        commits: list[dict],
        load_id: str | None,
    ) -> dict:
        layout = {
            "key": list(self.key),
            "days": self.days,
            "schema": schema.jsonValue(),
        }
        state = {"number": commit_number, "load": load_id, "commits": commits, **layout}
        files.publish_text(self.spark, f"{self.path}/{_STATE_FILE}", json.dumps(state))
        return state

    def _require_same_layout(self, state: dict | None, schema: StructType) -> None:
        expected = (schema.simpleString(), list(self.key), self.days)
        actual = (
            (
                StructType.fromJson(state["schema"]).simpleString(),
                state["key"],
                state["days"],
            )
            if state
            else expected
        )
        if actual != expected:
            raise DataError(
                f"{self.path} has the columns, key and layout {actual}, not {expected}"
            )

    def _merged(
        self, state: dict, commits: list[dict], scan_filter: ScanFilter = "true"
    ) -> DataFrame:
        if not state["key"] or len(commits) < 2:
            return self._scan(state, commits, scan_filter).drop("commit")

        # The base commit is usually by far the largest. It is not shuffled as long as the later commits are small.
        key = F.struct(*state["key"])
        base_df, updates_df = (
            self._scan(state, commit_group, scan_filter).withColumn("_key", key)
            for commit_group in (commits[:1], commits[1:])
        )
        unchanged_df = base_df.join(updates_df.select("_key"), "_key", "left_anti")
        if len(commits) > 2:
            latest_first_window = Window.partitionBy("_key").orderBy(F.desc("commit"))
            updates_df = (
                updates_df.withColumn("_age", F.rank().over(latest_first_window))
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
        return unchanged_df.drop("_key", "commit").union(
            updates_df.drop("_key", "commit")
        )

    def _scan(
        self, state: dict, commits: list[dict], scan_filter: ScanFilter = "true"
    ) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        storage_schema = StructType(list(schema)).add("commit", "string")
        if state["days"]:
            storage_schema.add("day", "date")
        commit_paths = [
            f"{files.escape_glob(self.path)}/{commit['folder']}" for commit in commits
        ]
        df = (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*commit_paths)
        )
        filtered_df = (
            scan_filter(df) if callable(scan_filter) else df.filter(scan_filter)
        )
        return filtered_df.select(*map(quoted, schema.names), "commit")


@dataclass(frozen=True)
class _Change:
    """A pending write: its base state, the commits to retain, its load ID and the new commit's metadata."""

    state: dict | None
    kept: list[dict]
    load: str | None = None
    facts: dict = field(default_factory=dict)


def _has_data(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, path) and files.size(spark, path) > 0


def _is_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a `Table`, even one whose first write is still uncommitted."""
    return Table(spark, path).exists() or bool(files.glob(spark, path, "commit=*"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a committed `Table` or plain data files for `read_table` to read."""
    return (
        Table(spark, path).exists()
        if _is_table(spark, path)
        else _has_data(spark, path)
    )


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a `Table`, a plain Parquet file or directory, or a catalog table given as `catalog:<name>`.

    `schema` skips schema inference for plain Parquet. With `spread`, an input with few row groups is repartitioned across
    all cores, which pays off before expensive per-row work such as parsing or scoring. Large inputs are never shuffled.
    """
    if location.startswith("catalog:"):
        return spark.table(location.removeprefix("catalog:"))
    if _is_table(spark, location):
        df = Table(spark, location).read()
    elif files.exists(spark, location):
        df = (spark.read.schema(schema) if schema else spark.read).parquet(location)
    else:
        raise DataError(f"there is no table at {location}")
    return _repartition_if_needed(df, files.size(spark, location)) if spread else df


def _repartition_if_needed(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition `df` if its scan would leave half of the cores idle, since Spark cannot split a row group."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes not in _REPARTITION_BYTES_RANGE:
        return df
    if (
        size_bytes >= _PROBE_THRESHOLD_BYTES
        and 2 * df.select(F.spark_partition_id()).distinct().count() > num_cores
    ):
        return df
    return df.repartition(num_cores)
