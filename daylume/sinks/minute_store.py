"""The minute store: versioned cells keyed by station, minute, column family and qualifier."""

import datetime
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
)

from daylume.functions.clock import HOUR_PATTERN, MINUTE_PATTERN
from daylume.functions.text import matches
from daylume.operators.crowding import split_skewed_groups, num_partitions_for_groups
from daylume.operators.evaluation import cached, disable_broadcast
from daylume.operators.key_filter import split_by_key_filter
from daylume.operators.latest import get_latest_per_key
from daylume.operators.reshape import null_safe_anti_join, conform_to_schema, union_all
from daylume.operators.sizing import get_input_bytes, use_small_partitions
from daylume.sinks.period_table import Grain, PeriodTable
from daylume.sources.spectrometer import COLUMN_FAMILIES
from daylume.sources.tables import SCHEMAS
from daylume.storage import StoragePath
from daylume.workspace import materialize

CELL_KEY = ("station_code", "rowkey", "family", "qualifier")
OVERSIZED_THRESHOLD = 2000

_NUM_SALT_BUCKETS = 32
# A cell is mostly strings and needs about twice as much sort memory as a reading.
_CELL_WEIGHT = 2
# Strings are several times larger in shuffle files than in Parquet, which compresses them better.
_SHUFFLE_EXPANSION_FACTOR = 4


class MinuteStore:
    """A cell table partitioned by day, the unit of loads and purges. The store is created if it does not exist.

    Each put appends versions under the next ``load_no``. A cell's current version has the highest ``load_no``, with
    ties broken by the latest ``written_at``. Puts are append-only, so they cannot lose existing data.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "day"):
        families_path = StoragePath(spark, path) / "_families"
        if not families_path.exists():
            families_path.write_text("\n".join(COLUMN_FAMILIES))
        self._loads = StoragePath(spark, path) / "_loads"
        self.table = PeriodTable(
            spark, path, f"{SCHEMAS['minute_cells']}, load_no int", col("rowkey"), grain
        )

    def import_cells(self, cells_df: DataFrame) -> None:
        """Import all cell versions from a previous store as load 0."""
        with _use_cell_write_partitions(cells_df):
            self.table.append(cells_df.withColumn("load_no", lit(0)))

    def put(
        self,
        minutes_df: DataFrame,
        parse: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Upsert cells, skipping those whose value is unchanged from an earlier put.

        ``minutes_df`` has one row per ``station_code`` and ``rowkey``, with ``written_at``. It needs a qualifier-to-string
        map column for each family, either already present or added by ``parse``. The initial load, which is the bulk
        of an archive, is clustered by period before parsing, so its cells are never shuffled.
        """
        self.table.recover()
        # Reserve the load number before writing, so a rerun knows to check for cells from an interrupted load.
        load_no = len(self._loads.names()) + 1
        (self._loads / str(load_no)).write_text("")
        if load_no == 1:
            with _use_cell_write_partitions(minutes_df):
                self.table.append(
                    _explode_to_cells(parse(self.table.cluster(minutes_df)), load_no),
                    clustered=True,
                )
            return
        with _use_cell_write_partitions(minutes_df), cached(minutes_df):
            existing_df = _get_latest_versions(
                self.table.read(self.table.periods_of(minutes_df)).filter(
                    col("load_no") > 0
                )
            )
            cells_df = _explode_to_cells(parse(minutes_df), load_no)
            self.table.append(
                null_safe_anti_join(
                    cells_df, disable_broadcast(existing_df), [*CELL_KEY, "cell_value"]
                )
            )

    def versions(self) -> DataFrame:
        """Return all stored versions of every cell."""
        return conform_to_schema(self.table.read(), SCHEMAS["minute_cells"])

    def cells(self) -> DataFrame:
        """Return the current version of every cell.

        Minutes written by a single put have one version per cell and pass through without a shuffle. The rest are
        repartitioned into fixed-size tasks before their versions are sorted. Only skewed minutes are sorted in their
        input partitions, so a cell's many versions never end up in a single task.
        """
        stored_df = self.table.read()
        minute_key = ["station_code", "rowkey"]
        needs_dedup = (F.min("load_no") < F.max("load_no")) | (F.min("load_no") == 0)
        minute_stats_df = stored_df.groupBy(*minute_key).agg(
            needs_dedup.alias("several"), count("*").alias("count")
        )
        dedup_keys_df = materialize(
            minute_stats_df.filter("several").drop("several"), "contested-minutes"
        )
        multi_version_df, single_version_df = split_by_key_filter(
            stored_df, minute_key, dedup_keys_df.select(*minute_key)
        )
        skewed_df, non_skewed_df = split_skewed_groups(
            multi_version_df, minute_key, dedup_keys_df
        )
        repartitioned_df = non_skewed_df.repartition(
            num_partitions_for_groups(dedup_keys_df, _CELL_WEIGHT), *minute_key
        )
        return union_all(
            [
                _get_latest_versions(repartitioned_df),
                _get_latest_versions(skewed_df),
                single_version_df,
            ]
        )

    def lookup(self, key: str, family: str) -> DataFrame:
        """Return the current cells for one minute and family across all stations, pruning unrelated partitions."""
        return _get_latest_versions(
            get_cell_versions(
                self.table.read(self.table.candidate_periods(key)), key, family
            )
        )

    def delete_oversized_spectra(
        self, date: str, max_points: int = OVERSIZED_THRESHOLD
    ) -> None:
        """Delete all versions of each minute's spectrum on ``date`` that has more than ``max_points`` cells."""
        day = datetime.date.fromisoformat(date).isoformat()
        self.table.recover()
        periods = self.table.candidate_periods(day)[:1]
        stored_df = self.table.read(periods)
        spectrum_key = ["station_code", "rowkey", "family"]
        oversized_df = (
            stored_df.filter(
                col("rowkey").startswith(day) & (col("family") == "sp_ird")
            )
            .filter(matches(col("rowkey"), f"{day} {HOUR_PATTERN}{MINUTE_PATTERN}"))
            .groupBy(*spectrum_key)
            .agg(count_distinct("qualifier").alias("points"))
            .filter(col("points") > max_points)
        )
        with cached(oversized_df):
            if oversized_df.isEmpty():
                return
            # The minutes to delete are the largest groups, so salt the join key to spread them across tasks.
            salted_df = stored_df.withColumn(
                "salt", pmod(F.hash("qualifier", "written_at"), _NUM_SALT_BUCKETS)
            )
            delete_keys_df = oversized_df.withColumn(
                "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
            )
            self.table.replace(
                periods,
                null_safe_anti_join(salted_df, delete_keys_df, [*spectrum_key, "salt"]),
            )


def get_cell_versions(cells_df: DataFrame, key: str, family: str) -> DataFrame:
    """Return all cell versions for one minute and column family."""
    if family not in COLUMN_FAMILIES:
        raise ValueError(f"unknown family {family!r}; choose from {COLUMN_FAMILIES}")
    return cells_df.filter((col("rowkey") == key) & (col("family") == family))


def _use_cell_write_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that keeps cell write tasks small, since each task first sorts its cells by period.

    With one shuffle partition per task, only large periods are split and the rest still get one file each.
    """
    return use_small_partitions(
        df.sparkSession, _SHUFFLE_EXPANSION_FACTOR * get_input_bytes(df), _CELL_WEIGHT
    )


def _explode_to_cells(minutes_df: DataFrame, load_no: int) -> DataFrame:
    cells_by_family = map_from_arrays(
        lit(list(COLUMN_FAMILIES)), array(*COLUMN_FAMILIES)
    )
    return (
        minutes_df.select("*", explode(cells_by_family).alias("family", "cells"))
        .select("*", explode("cells").alias("qualifier", "cell_value"))
        .withColumn("load_no", lit(load_no))
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return get_latest_per_key(versions_df, CELL_KEY, ["load_no", "written_at"])
