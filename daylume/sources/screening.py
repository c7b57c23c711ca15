"""Validation results that hold both accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, when
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ValidationResult:
    """Parsed rows, each tagged with a rejection reason if it is invalid.

    ``rows`` has at least one row per input record, and a ``reason`` column that is null for valid rows.
    ``origin`` lists the columns used to trace a rejected row back to its source so that it can be fixed.
    """

    rows: DataFrame
    origin: Sequence[str]

    @classmethod
    def by(
        cls,
        df: DataFrame,
        reject_rules: dict[str, Column],
        origin_columns: Sequence[str],
    ) -> ValidationResult:
        """Tag each row with the first matching reason in ``reject_rules``, which maps reasons to conditions."""
        reason = coalesce(
            *(when(condition, message) for message, condition in reject_rules.items())
        )
        return cls(df.withColumn("reason", reason), origin_columns)

    def narrowed(self, schema: str) -> ValidationResult:
        """Select only the columns a load needs: those in the DDL ``schema``, the origin columns and ``reason``."""
        columns = dict.fromkeys(
            [*StructType.fromDDL(schema).names, *self.origin, "reason"]
        )
        return ValidationResult(self.rows.select(*columns), self.origin)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> ValidationResult:
        """Apply a transformation to both accepted and rejected rows."""
        return ValidationResult(func(self.rows), self.origin)

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(isnull("reason")).drop("reason")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(isnotnull("reason")).select(*self.origin, "reason")
