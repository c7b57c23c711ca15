"""Incrementally maintained tables derived from each reading and its predecessor, supporting out-of-order input."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lit

from daylume.operators.latest import get_latest_per_key
from daylume.sinks.period_table import PeriodTable


class IncrementalLagTable:
    """Maintains the ``derived`` table by applying ``derive`` to ``readings``, which are unique by ``keys`` and ``tick``.

    Each derived row must have the same date as its source reading.

    A late reading affects its own period and the next reading for its key, however much later that is. ``ends`` stores
    the last reading per key and period, which is enough to find those later periods and to supply each period's lag
    values without rescanning the full history. ``openings`` is a snapshot of the last reading per key before the
    second-to-last period, so an in-order batch does not read the earlier periods at all.
    """

    def __init__(
        self,
        derived: PeriodTable,
        reading_schema: str,
        reading_date: Column,
        keys: Sequence[str],
        tick: str,
        derive: Callable[[DataFrame], DataFrame],
    ):
        self.derived = derived
        self.readings = derived.companion("readings", reading_schema, reading_date)
        self.ends = derived.companion("ends", reading_schema, reading_date)
        self.openings = derived.companion(
            "openings", f"{reading_schema}, opens string", col("opens")
        )
        self.keys = keys
        self.tick = tick
        self.derive = derive

    def refresh(self, updated_periods: Sequence[str]) -> None:
        """Update the derived table after readings were added to ``updated_periods``. Idempotent."""
        if not updated_periods:
            return
        readings_df = self.readings.read(updated_periods).withColumn(
            "period", self.ends.period
        )
        self.ends.replace(
            updated_periods,
            get_latest_per_key(readings_df, [*self.keys, "period"], [self.tick]),
        )

        self.openings.recover()
        snapshot_period = max(self.openings.periods(), default="")
        start_period = (
            snapshot_period if snapshot_period <= min(updated_periods) else ""
        )
        affected_periods = {*updated_periods, *self._following(updated_periods)}
        derived_df = self.derive(
            self.readings.read(affected_periods).unionByName(
                self._before(max(affected_periods), start_period, affected_periods)
            )
        )
        self.derived.replace(
            affected_periods,
            derived_df.filter(self.derived.period.isin(*affected_periods)),
        )

        new_snapshot_period = self.ends.periods()[-2:][0]
        if new_snapshot_period != start_period:
            snapshot_df = get_latest_per_key(
                self._before(new_snapshot_period, start_period), self.keys, [self.tick]
            )
            self.openings.replace(
                [new_snapshot_period],
                snapshot_df.withColumn("opens", lit(f"{new_snapshot_period}-01-01")),
            )

    def _before(
        self, end_period: str, start_period: str, excluded: Collection[str] = ()
    ) -> DataFrame:
        """Union the snapshot at ``start_period`` with ``ends`` for [start_period, end_period), minus ``excluded``."""
        periods = [
            period
            for period in self.ends.periods()
            if start_period <= period < end_period and period not in excluded
        ]
        return (
            self.openings.read([start_period])
            .drop("opens")
            .unionByName(self.ends.read(periods))
        )

    def _following(self, updated_periods: Sequence[str]) -> list[str]:
        """Return the periods that contain some key's next reading after one of the ``updated_periods``."""
        earliest_period = min(updated_periods)
        candidate_periods = {
            period for period in self.ends.periods() if period >= earliest_period
        }
        if candidate_periods <= set(updated_periods):
            return []
        previous_period = lag(self.ends.period).over(
            Window.partitionBy(*self.keys).orderBy(self.tick)
        )
        return self.ends.periods_of(
            self.ends.read(candidate_periods)
            .withColumn("preceding", previous_period)
            .filter(col("preceding").isin(*updated_periods))
        )
