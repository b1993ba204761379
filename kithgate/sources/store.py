"""A versioned Parquet store with atomic multi-table commits.

A job writes new directories under `<root>/data/`, then commits by creating a small manifest under
`<root>/versions/`. Readers use the latest manifest. A job that stops before committing leaves only
unreferenced directories. Data is never overwritten or deleted. Run one writer per store at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgate.plans.joins import union_all
from kithgate.sources.buckets import BucketSpec
from kithgate.sources.files import Folder
from kithgate.sources.schemas import SCHEMAS, ddl
from kithgate.sources.tables import Tables, table_path

# Each merge adds an anti join at read time, so recent deltas are compacted once a table has this many merges.
MAX_MERGES = 6

PARALLEL_WRITES = 8


@dataclass(frozen=True)
class Append:
    """Append rows without rewriting existing files. `by_day` names the timestamp column for daily partitioning."""

    rows: DataFrame
    by_day: str | None = None


@dataclass(frozen=True)
class Revert:
    """Restore a table from an earlier version's manifest entry, or drop it if no entry is given."""

    entry: dict | None = None


@dataclass(frozen=True)
class Bucketed:
    """Replace a table with rows bucketed by key, so joins and merges on those keys do not shuffle it."""

    rows: DataFrame
    buckets: BucketSpec


@dataclass(frozen=True)
class Compact:
    """Compact a table's appends and merges into its base files, or rebucket it by `buckets`. The data is unchanged.

    When compacting an already bucketed table, only the affected buckets are rewritten.
    """

    buckets: BucketSpec | None = None


@dataclass(frozen=True)
class Merge:
    """Merge changes by key, writing only the changed rows.

    Existing rows matching a key in `upserts` or `deletes` are removed, then `upserts` and `inserts` are added.
    """

    keys: Sequence[str]
    upserts: DataFrame | None = None
    deletes: DataFrame | None = None
    inserts: DataFrame | None = None

    def marked_rows(self) -> DataFrame:
        """Union the changes into one delta. `_hides` deletes older rows with the same key; `_stays` inserts the row."""
        dfs = (
            []
            if self.inserts is None
            else [self.inserts.selectExpr("*", "false AS _hides", "true AS _stays")]
        )
        if self.upserts is not None:
            dfs.append(self.upserts.selectExpr("*", "true AS _hides", "true AS _stays"))
        if self.deletes is not None:
            dfs.append(
                self.deletes.selectExpr(*self.keys, "true AS _hides", "false AS _stays")
            )
        return union_all(dfs)

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return the result of applying this merge to `target_df`."""
        return _apply_deltas(target_df, self.marked_rows(), self.keys)


# A plain DataFrame replaces the whole table.
Change = DataFrame | Append | Bucketed | Compact | Merge | Revert


class Store:
    """A versioned set of tables under `root`.

    A store with no committed versions starts from the tables in the `source` directory, if one is given.
    Source tables are read in place and never modified.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.manifests = Folder(spark, f"{self.root}/versions")
        self._source = source

    def latest(self) -> Version:
        """Return the latest committed version. Version numbers are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self.manifests.has(_manifest_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.manifests.has(_manifest_name(mid)):
                low = mid
            else:
                high = mid
        return self.version(low)

    def version(self, version_number: int) -> Version:
        """Load the snapshot at `version_number`. Version 0 is the state before the first commit."""
        if version_number:
            manifest = json.loads(
                self.manifests.read_text(_manifest_name(version_number))
            )
            return Version(self, version_number, manifest["tables"], manifest["marks"])
        if self._source is None:
            return Version(self, 0, {}, {})
        source_uri = Folder(self.spark, self._source).uri
        entries = {
            table: {
                "schema": ddl(table),
                "parts": [{"paths": [table_path(source_uri, table)], "keys": []}],
            }
            for table in SCHEMAS
        }
        return Version(self, 0, entries, {})

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Yield a store in which jobs see each other's writes. Commit them as one version if the block succeeds."""
        base_version = self.latest()
        txn_store = _DraftStore(base_version)
        yield txn_store
        self.commit(base_version, txn_store.latest().entries, txn_store.latest().marks)

    def commit(
        self, previous: Version, entries: Mapping[str, dict], marks: Mapping[str, Any]
    ) -> Version:
        """Write the manifest for the version after `previous`. The table data must already be written."""
        manifest = json.dumps({"tables": entries, "marks": marks}, indent=1)
        self.manifests.create_text(_manifest_name(previous.number + 1), manifest)
        return Version(self, previous.number + 1, entries, marks)


class _DraftStore(Store):
    """A store for an open transaction. Writes data files but keeps new versions in memory, without a manifest."""

    def __init__(self, base_version: Version):
        super().__init__(base_version.store.spark, base_version.store.root)
        self._latest = replace(base_version, store=self)

    def latest(self) -> Version:
        return self._latest

    def commit(
        self, previous: Version, entries: Mapping[str, dict], marks: Mapping[str, Any]
    ) -> Version:
        self._latest = Version(self, previous.number, entries, marks)
        return self._latest


@dataclass(frozen=True)
class Version:
    """An immutable snapshot of a store. `marks` holds progress metadata committed with the tables."""

    store: Store
    number: int
    entries: Mapping[str, dict]
    marks: Mapping[str, Any]

    @cached_property
    def tables(self) -> Tables:
        """The source tables at this version, used as operator inputs."""
        return Tables(self.read)

    def has(self, table: str) -> bool:
        """Return whether the table exists in this version."""
        return table in self.entries

    def stamps(self, *tables: str) -> dict[str, str | None]:
        """Return a fingerprint per table that changes only when a job writes to it. Compaction preserves it."""
        return {
            table: (
                _get_last_write_folder(self.entries[table]) if self.has(table) else None
            )
            for table in tables
        }

    def as_it_was(self, entries: Mapping[str, dict | None]) -> Version:
        """Return a snapshot for reading the tables referenced by earlier manifest entries."""
        return replace(
            self, entries={table: entry for table, entry in entries.items() if entry}
        )

    def read(self, table: str, since: date | None = None) -> DataFrame:
        """Read the table at this version. If it is partitioned by day, prune partitions before `since`."""
        if not self.has(table):
            raise KeyError(
                f"version {self.number} of {self.store.root} has no table {table}"
            )
        return self._laid_over(table, self.entries[table]["parts"][0], since)

    def read_if_any(self, table: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist in this version."""
        return self.read(table) if self.has(table) else None

    def differences(
        self, earlier: Version, table: str, columns: Sequence[str]
    ) -> DataFrame:
        """Diff `columns` against an earlier version. `is_current` is true for added rows and false for removed rows.

        The first column must be a unique key. If the versions differ only by appends and merges on that key,
        only the affected keys are compared.
        """
        key = columns[0]
        old_parts = earlier.entries[table]["parts"]
        new_parts = self.entries[table]["parts"]
        df = earlier.read(table).selectExpr(*columns, "false AS is_current")
        if self.stamps(table) == earlier.stamps(table):
            return df.limit(0)
        df = df.union(self.read(table).selectExpr(*columns, "true"))
        changed_parts = [
            part
            for part in (*old_parts, *new_parts)
            if (part in old_parts) != (part in new_parts)
        ]
        if old_parts[0] == new_parts[0] and all(
            part["keys"] in ([], [key]) for part in changed_parts
        ):
            changed_keys_df = union_all(
                self._marked_rows(table, part).select(key) for part in changed_parts
            )
            df = df.join(changed_keys_df, key, "left_semi")
        flags_df = df.groupBy(*columns).agg(
            F.expr("min(is_current) AS is_current"), F.expr("max(is_current) AS _stays")
        )
        return flags_df.where("is_current = _stays").drop("_stays")

    def unrecorded(self, df: DataFrame, key: str, *tracking_tables: str) -> DataFrame:
        """Return unprocessed rows, meaning those whose key is not in any of `tracking_tables`."""
        for table in filter(self.has, tracking_tables):
            df = df.join(self.read(table).select(key), key, "left_anti")
        return df

    def publish(
        self, changes: Mapping[str, Change], marks: Mapping[str, Any] | None = None
    ) -> Version:
        """Write the changes and commit them atomically as the next version.

        Raises FileExistsError if it detects that another job has committed since this version was read. This check
        is best-effort, not a lock: on some file systems, two simultaneous commits can both succeed.
        """
        # Wrap the target once per table so that each thread gets its own copy of the caller's job properties.
        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.store.spark)(self._write),
                    table,
                    change,
                )
                for table, change in changes.items()
            }
        unchanged_entries = {
            table: entry
            for table, entry in self.entries.items()
            if table not in changes
        }
        updated_entries = {
            table: entry for table in futures if (entry := futures[table].result())
        }
        return self.store.commit(
            self, unchanged_entries | updated_entries, {**self.marks, **(marks or {})}
        )

    def _laid_over(
        self, table: str, base: dict, since: date | None = None
    ) -> DataFrame:
        df = self._scan(self.entries[table]["schema"], base, since)
        for part in self.entries[table]["parts"][1:]:
            df = _apply_deltas(df, self._marked_rows(table, part, since), part["keys"])
        return df

    def _scan(self, schema: str, part: dict, since: date | None) -> DataFrame:
        if "buckets" in part:
            return BucketSpec(**part["buckets"]).read(
                self.store.spark, schema, part["held"]
            )
        paths, by_day = part["paths"], part.get("by_day", False)
        if by_day and since:
            listing = (
                (path, name)
                for path in paths
                for name in Folder(self.store.spark, path).names()
            )
            paths = [
                f"{path}/{name}"
                for path, name in listing
                if name.startswith("day=") and name >= f"day={since}"
            ]
        return (
            self.store.spark.read.schema(schema)
            .option("recursiveFileLookup", by_day)
            .parquet(*paths)
        )

    def _marked_rows(
        self, table: str, part: dict, since: date | None = None
    ) -> DataFrame:
        return self._scan(
            f"{self.entries[table]['schema']}, _hides boolean, _stays boolean",
            part,
            since,
        )

    def _write(self, table: str, change: Change) -> dict | None:
        """Write one change to a new directory and return the table's updated manifest entry."""
        if isinstance(change, Revert):
            return change.entry
        path = f"{self.store.root}/data/{table}/{self.number + 1}-{uuid4().hex}"
        if isinstance(change, Compact):
            return {
                **self._compacted(table, change.buckets, path),
                "stamp": _get_last_write_folder(self.entries[table]),
            }
        if isinstance(change, Bucketed):
            return _write_buckets(change, path, {})
        if isinstance(change, Merge) and not self.has(table):
            change = union_all(
                df for df in (change.upserts, change.inserts) if df is not None
            )
        if isinstance(change, DataFrame):
            change.write.parquet(path)
            return {
                "schema": change.schema.toNullable().toDDL(),
                "parts": [{"paths": [path], "keys": []}],
            }

        entry = self.entries.get(table) or {
            "schema": change.rows.schema.toNullable().toDDL(),
            "parts": [],
        }
        parts = list(entry["parts"])
        if isinstance(change, Append):
            by_day = change.by_day is not None
            if by_day:
                dated_df = change.rows.selectExpr(
                    "*", f"to_date({change.by_day}) AS day"
                )
                dated_df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
            else:
                change.rows.write.parquet(path)
            can_extend = (
                parts
                and not parts[-1]["keys"]
                and parts[-1].get("by_day", False) == by_day
            )
            parts.append(
                {
                    "paths": [*(parts.pop()["paths"] if can_extend else []), path],
                    "keys": [],
                    "by_day": by_day,
                }
            )
        else:
            keys = list(change.keys)
            delta_df = change.marked_rows()
            write_count = 1
            if sum(part["keys"] == keys for part in parts) >= MAX_MERGES:
                delta_df, write_count, parts = self._folded(table, delta_df, keys)
            delta_df.write.parquet(path)
            parts.append({"paths": [path], "keys": keys, "writes": write_count})
        return {"schema": entry["schema"], "parts": parts}

    def _compacted(self, table: str, bucket_spec: BucketSpec | None, path: str) -> dict:
        base, *delta_parts = self.entries[table]["parts"]
        if bucket_spec or "buckets" not in base:
            return self._write(
                table,
                (
                    Bucketed(self.read(table), bucket_spec)
                    if bucket_spec
                    else self.read(table)
                ),
            )
        if not delta_parts:
            return self.entries[table]
        bucket_spec = BucketSpec(**base["buckets"])
        affected_ids = set(range(bucket_spec.count))
        if all(
            {*bucket_spec.keys} <= {*part["keys"]}
            for part in delta_parts
            if part["keys"]
        ):
            delta_df = union_all(self._marked_rows(table, part) for part in delta_parts)
            affected_ids = {
                bucket_id
                for (bucket_id,) in delta_df.select(bucket_spec.of_row)
                .distinct()
                .collect()
            }
        stale = {
            folder: sorted(affected_ids & {*ids})
            for folder, ids in base["held"].items()
        }
        unchanged = {
            folder: rest
            for folder, ids in base["held"].items()
            if (rest := sorted({*ids} - affected_ids))
        }
        return _write_buckets(
            Bucketed(self._laid_over(table, {**base, "held": stale}), bucket_spec),
            path,
            unchanged,
        )

    def _folded(
        self, table: str, new_delta_df: DataFrame, keys: list[str]
    ) -> tuple[DataFrame, int, list[dict]]:
        """Compact a new delta with recent parts. Return the combined delta, its write count and the remaining parts.

        A part is only compacted with at least as many newer writes as it contains, so across n writes,
        each is rewritten at most log n times.
        """
        parts = list(self.entries[table]["parts"])
        delta_dfs = [new_delta_df]
        write_count = 1
        while (
            len(parts) > 1
            and parts[-1]["keys"] in ([], keys)
            and parts[-1].get("writes", 1) <= write_count
        ):
            write_count += parts[-1].get("writes", 1)
            delta_dfs.insert(0, self._marked_rows(table, parts.pop()))
        inserts_df = self.read(table).limit(0)
        for delta_df in delta_dfs:
            inserts_df = _apply_deltas(inserts_df, delta_df, keys)
        deletes_df = union_all(delta_dfs).where("_hides").select(*keys).distinct()
        return (
            Merge(keys, deletes=deletes_df, inserts=inserts_df).marked_rows(),
            write_count,
            parts,
        )


def _apply_deltas(df: DataFrame, delta_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a delta to `df`. Appended rows have null `_hides` and `_stays` flags and are treated as inserts."""
    retained_df = (
        df.join(delta_df.where("_hides").select(*keys), list(keys), "left_anti")
        if keys
        else df
    )
    return union_all([retained_df, delta_df.where("_stays IS NOT FALSE")]).selectExpr(
        *(f"`{name}`" for name in df.columns)
    )


def _write_buckets(
    change: Bucketed, path: str, unchanged_buckets: Mapping[str, list[int]]
) -> dict:
    buckets_by_path = {
        **unchanged_buckets,
        path: change.buckets.write(change.rows, path),
    }
    bucket_spec = {"keys": list(change.buckets.keys), "count": change.buckets.count}
    part = {
        "paths": list(buckets_by_path),
        "keys": [],
        "buckets": bucket_spec,
        "held": buckets_by_path,
    }
    return {"schema": change.rows.schema.toNullable().toDDL(), "parts": [part]}


def _get_last_write_folder(entry: dict) -> str:
    """Return the directory of the most recent write, ignoring compactions."""
    return entry.get("stamp") or entry["parts"][-1]["paths"][-1]


def _manifest_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
