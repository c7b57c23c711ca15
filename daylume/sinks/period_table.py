"""A Parquet table partitioned by calendar period, where updates rewrite only the affected partitions."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, rlike, substring, when

from daylume.operators.evaluation import cached, disable_broadcast
from daylume.operators.latest import get_latest_per_key
from daylume.operators.reshape import (
    null_safe_anti_join,
    conform_to_schema,
    create_empty_df,
)
from daylume.session import tuning
from daylume.sinks.tables import isolated_writer
from daylume.storage import ManagedFolder, StoragePath

Grain = Literal["day", "month", "year"]

# A month of ten-minute readings from the whole network is about 17 million rows, which is cheap to rewrite.
DEFAULT_GRAIN: Grain = "month"

_PERIOD_LENGTHS = {
    "day": len("yyyy-MM-dd"),
    "month": len("yyyy-MM"),
    "year": len("yyyy"),
}
_UNDATED_PERIOD = "undated"
_PARTITION_PREFIX = "period="
_STAGING_PREFIX = "_staging-"

# A staged replacement's manifest of periods is pending once the new rows are written, cleared once the old are deleted.
_PENDING = "_pending.json"
_CLEARED = "_cleared.json"

# Writes have per-file overhead as well as per-byte cost, so even small writes are spread across all cores.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}


class PeriodTable:
    """A table with a DDL ``schema`` and ``period=...`` partitions derived from the ``yyyy-MM-dd`` prefix of ``date_col``.

    The table supports one writer at a time and remains readable as plain Parquet. The directory listing is cached and
    refreshed only after a write through this instance. Only period names, whose count is bounded by the calendar, are
    collected to the driver. ``grain`` applies to new tables only; an existing table keeps its stored grain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_col: Column,
        grain: Grain = DEFAULT_GRAIN,
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._schema = schema
        self._grain = self._settle_grain(grain)
        self._length = _PERIOD_LENGTHS[self._grain]
        self._listing: list[str] | None = None
        has_date_prefix = rlike(date_col, lit(r"\A\d{4}-\d\d-\d\d"))
        self.period = when(
            has_date_prefix, substring(date_col, 1, self._length)
        ).otherwise(_UNDATED_PERIOD)

    def companion(self, name: str, schema: str, date_col: Column) -> PeriodTable:
        """Return a state table with the same grain in a hidden subdirectory, for this table's source data."""
        return PeriodTable(
            self._spark,
            str(self._root / "_state" / name),
            schema,
            date_col,
            self._grain,
        )

    def candidate_periods(self, date_str: str) -> list[str]:
        """Return the periods that could contain a row with this date string."""
        return [date_str[: self._length], _UNDATED_PERIOD]

    def periods(self) -> list[str]:
        """Return the table's periods in sorted order."""
        return sorted({period for period, _ in self._folders()})

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in ``df`` in sorted order."""
        return sorted(df.agg(collect_set(self.period)).first()[0])

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods without listing files in other partitions."""
        selected_periods = set(self.periods() if periods is None else periods)
        paths = [path for period, path in self._folders() if period in selected_periods]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        # Cap the listing parallelism, or Spark would launch one task per directory.
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        with tuning(
            self._spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return self._spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Add a ``period`` column and rebalance by it, splitting large periods across tasks.

        Otherwise every task would write a file for every period.
        """
        return df.withColumn("period", self.period).hint("rebalance", "period")

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows. Set ``clustered`` to skip the shuffle if ``df`` is already clustered and has ``period``."""
        self.recover()
        self._write(df, self._root, clustered)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Idempotently insert the rows whose keys are not in the table. Return all periods in ``df``."""
        self.recover()
        incoming_df = conform_to_schema(df, self._schema)
        if not self.periods():
            self.append(incoming_df)
            return self.periods()
        with cached(incoming_df):
            affected_periods = self.periods_of(incoming_df)
            self.append(
                null_safe_anti_join(
                    incoming_df, disable_broadcast(self.read(affected_periods)), keys
                )
            )
        return affected_periods

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> list[str]:
        """Upsert rows, keeping the existing or new row with the greatest ``order_by`` per key. Return the periods in ``df``.

        ``df`` must have one row per key, and the keys must determine the period. Upserts are idempotent and
        order-independent.
        """
        self.recover()
        incoming_df = conform_to_schema(df, self._schema)
        if not self.periods():
            self.append(incoming_df)
            return self.periods()
        with cached(incoming_df):
            affected_periods = self.periods_of(incoming_df)
            self.replace(
                affected_periods,
                get_latest_per_key(
                    self.read(affected_periods).unionByName(incoming_df), keys, order_by
                ),
            )
        return affected_periods

    def replace(self, periods: Collection[str], df: DataFrame) -> None:
        """Overwrite ``periods`` with ``df``, which may be derived from this table.

        Spark's partition overwrite deletes old files before the new ones are in place, so the rows are first written,
        once, to a staging directory. Only then are the old partitions truncated and the new files moved in. After a
        failure at any point, readers see either all old rows or all new rows, and the next write completes the commit.
        """
        self.recover()
        if set(periods).isdisjoint(self.periods()):
            self.append(df)
            return
        staging_dir = ManagedFolder(
            self._spark, str(self._root / f"{_STAGING_PREFIX}{uuid4().hex}")
        )
        self._write(df, staging_dir / "rows", clustered=False)
        (staging_dir / "_periods.json").write_text(json.dumps(sorted(periods)))
        (staging_dir / "_periods.json").rename(staging_dir / _PENDING)
        self.recover()
        staging_dir.remove()

    def recover(self) -> None:
        """Complete any interrupted replacement. This moves files, so call it before reading rows to write back."""
        for staging_dir, state, periods in self._unfinished():
            existing_names = set(self._names())
            self._listing = None
            if state == _PENDING:
                self._clear(
                    [
                        name
                        for period in periods
                        if (name := _PARTITION_PREFIX + period) in existing_names
                    ]
                )
                (staging_dir / _PENDING).rename(staging_dir / _CLEARED)
            for period, path in _parse_partition_paths(
                staging_dir / "rows", (staging_dir / "rows").names()
            ):
                StoragePath(self._spark, path).merge_into(
                    self._root / (_PARTITION_PREFIX + period)
                )
            (staging_dir / _CLEARED).rename(staging_dir / "_applied.json")

    def _settle_grain(self, grain: Grain) -> Grain:
        marker = self._root / "_grain"
        if marker.exists() and (stored_grain := marker.read_text()):
            return stored_grain
        if grain not in _PERIOD_LENGTHS:
            raise ValueError(
                f"unknown grain {grain!r}; choose from {tuple(_PERIOD_LENGTHS)}"
            )
        marker.write_text(grain)
        return grain

    def _write(self, df: DataFrame, output_dir: StoragePath, clustered: bool) -> None:
        clustered_df = (
            df if clustered else self.cluster(conform_to_schema(df, self._schema))
        )
        output_df = conform_to_schema(clustered_df, f"{self._schema}, period string")
        self._listing = None
        with tuning(df.sparkSession, _MAX_PARALLELISM_SETTINGS):
            isolated_writer(output_df).partitionBy("period").parquet(
                str(output_dir), mode="append"
            )

    def _clear(self, partition_names: Sequence[str]) -> None:
        empty_df = create_empty_df(self._spark, self._schema)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: empty_df.write.parquet(
                        f"{self._root}/{name}", mode="overwrite"
                    ),
                    partition_names,
                )
            )

    def _names(self) -> list[str]:
        if self._listing is None:
            self._listing = self._root.names()
        return self._listing

    def _folders(self) -> list[tuple[str, str]]:
        """Return ``(period, path)`` for each directory with current data, including staged replacements."""
        partitions = _parse_partition_paths(self._root, self._names())
        for staging_dir, state, periods in self._unfinished():
            if state == _PENDING:
                partitions = [
                    (period, path)
                    for period, path in partitions
                    if period not in periods
                ]
            partitions += _parse_partition_paths(
                staging_dir / "rows", (staging_dir / "rows").names()
            )
        return partitions

    def _unfinished(self) -> list[tuple[StoragePath, str, list[str]]]:
        staging_dirs = [
            self._root / name
            for name in self._names()
            if name.startswith(_STAGING_PREFIX)
        ]
        in_progress = [
            (path, state)
            for path in staging_dirs
            for state in (_PENDING, _CLEARED)
            if (path / state).exists()
        ]
        return [
            (path, state, json.loads((path / state).read_text()))
            for path, state in in_progress
        ]


def _parse_partition_paths(
    base_dir: StoragePath, names: Sequence[str]
) -> list[tuple[str, str]]:
    return [
        (name.removeprefix(_PARTITION_PREFIX), f"{base_dir}/{name}")
        for name in names
        if name.startswith(_PARTITION_PREFIX)
    ]
