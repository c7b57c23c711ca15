"""SQL tables backed by a JDBC database or the Spark catalog."""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daylume.session import is_local, session_settings
from daylume.sinks.tables import isolated_temp_dir_options
from daylume.storage import StoragePath
from daylume.workspace import materialize, new_scratch_path

JDBC_URL_SETTING = "spark.daylume.jdbc.url"

IfExists = Literal["append", "replace", "fail"]
_SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
_IDS_PER_PARTITION = 100_000


class TableExistsError(Exception):
    """Raised when a write in ``fail`` mode targets an existing table. The table is left unchanged."""


class SqlTable(ABC):
    """A named SQL table. Every write mode creates the table if it does not exist."""

    name: str

    def write(
        self, df: DataFrame, if_exists: IfExists = "append", time_key: str | None = None
    ) -> None:
        """Write ``df`` to the table. If the table exists, append, overwrite or fail according to ``if_exists``.

        ``time_key`` names a non-null date or time string column. JDBC tables store it with an indexable type.
        """
        try:
            self._save(df, _SAVE_MODES[if_exists], time_key)
        except AnalysisException as error:
            if if_exists == "fail" and "already exists" in str(error):
                raise TableExistsError(self.name) from error
            raise

    def append_missing(self, df: DataFrame, id_column: str) -> None:
        """Resume an interrupted append of ``df`` by writing only the missing rows.

        ``id_column`` holds the integer ID of each row's source page or response. Only existing rows in that ID
        range are read, and identical rows are compared by count, so legitimate duplicates are preserved.
        """
        self.write(df.limit(0))
        min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
        if min_id is None:
            return
        existing_df = self._read_between(
            df.sparkSession, id_column, min_id, max_id
        ).select(*df.columns)
        # Materialize the difference first: if recomputed after an executor loss, it would see this write's own rows.
        self.write(
            df
            if existing_df.isEmpty()
            else materialize(df.exceptAll(existing_df), "missing-rows")
        )

    @abstractmethod
    def read(self, spark: SparkSession, split_by: str | None = None) -> DataFrame:
        """Read the table, optionally in parallel over ranges of ``split_by``, an integer or time key column."""

    @abstractmethod
    def _save(self, df: DataFrame, mode: str, time_key: str | None) -> None: ...

    def _read_between(
        self, spark: SparkSession, column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        return self.read(spark).filter(col(column).between(lower_bound, upper_bound))


@dataclass(frozen=True)
class JdbcTable(SqlTable):
    """A table in a JDBC database. ``properties`` are Spark's JDBC options, such as ``user`` and ``password``."""

    name: str
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, split_by: str | None = None) -> DataFrame:
        df = spark.read.jdbc(self.url, self.name, properties=self._options())
        if split_by is None:
            return df
        column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(split_by)
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}) extremes"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=self._options()
        ).first()
        if not (
            boundaries := _compute_partition_bounds(
                lower_bound, upper_bound, self.connections
            )
        ):
            return df
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in zip(boundaries, boundaries[1:])
        ]
        predicates = [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]
        return spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self._options()
        )

    def _save(self, df: DataFrame, mode: str, time_key: str | None) -> None:
        type_options = (
            {"createTableColumnTypes": f"`{time_key}` VARCHAR(32)"} if time_key else {}
        )
        # Repartition explicitly: Spark's own connection limit coalesces, which would also cap upstream parallelism.
        df.repartition(self.connections).write.jdbc(
            self.url, self.name, mode, type_options | self._options()
        )

    def _read_between(
        self, spark: SparkSession, column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        num_partitions = min(
            self.connections, 1 + (upper_bound - lower_bound) // _IDS_PER_PARTITION
        )
        df = spark.read.jdbc(
            self.url,
            self.name,
            column,
            lower_bound,
            upper_bound,
            num_partitions,
            properties=self._options(),
        )
        return df.filter(col(column).between(lower_bound, upper_bound))

    def _options(self) -> dict[str, str]:
        return {"batchsize": "10000", "fetchsize": "10000", **self.properties}


@dataclass(frozen=True)
class CatalogTable(SqlTable):
    """A Spark SQL table stored at ``path``, or in the warehouse by default. Suits data too large for one database."""

    name: str
    path: str | None = None

    def read(self, spark: SparkSession, split_by: str | None = None) -> DataFrame:
        self._adopt_stored_rows(spark)
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def _save(self, df: DataFrame, mode: str, time_key: str | None) -> None:
        self._adopt_stored_rows(df.sparkSession)
        path_options = {"path": self.path} if self.path else {}
        # Writer options would be persisted with the table and reused, so apply this per-write setting to the session.
        with session_settings(df.sparkSession, isolated_temp_dir_options()):
            df.write.saveAsTable(self.name, format="parquet", mode=mode, **path_options)

    def _adopt_stored_rows(self, spark: SparkSession) -> None:
        """Register existing Parquet files at ``path`` as the table if it is missing from the catalog.

        Without a metastore, table definitions do not persist, and recreating the table would overwrite its files.
        """
        if self.path is None or spark.catalog.tableExists(self.name):
            return
        if any(
            name.endswith(".parquet") for name in StoragePath(spark, self.path).names()
        ):
            spark.catalog.createTable(self.name, self.path, "parquet")


def _compute_partition_bounds(
    lower_bound: int | str | None, upper_bound: int | str | None, num_partitions: int
) -> list[str]:
    """Return SQL literals that split a range of integers or date-prefixed strings into roughly equal partitions."""
    if isinstance(lower_bound, int):
        return [
            str(boundary)
            for boundary in sorted(
                {
                    lower_bound + (upper_bound - lower_bound) * i // num_partitions
                    for i in range(num_partitions)
                }
            )[1:]
        ]
    try:
        first_day, last_day = (
            datetime.date.fromisoformat(str(bound)[:10]).toordinal()
            for bound in (lower_bound, upper_bound)
        )
    except ValueError:
        return []
    return [
        f"'{datetime.date.fromordinal(int(day))}'"
        for day in _compute_partition_bounds(first_day, last_day, num_partitions)
    ]


def create_scratch_table(
    spark: SparkSession, prefix: str, prefer_jdbc: bool = False
) -> SqlTable:
    """Return a uniquely named table in the database at ``spark.daylume.jdbc.url`` if set, otherwise in the catalog.

    With ``prefer_jdbc``, a local session falls back to the embedded Derby database bundled with Spark. This applies
    to local mode only, because cluster executors cannot access that database.
    """
    name = f"{prefix}_{uuid4().hex[:12]}"
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if not url and prefer_jdbc and is_local(spark):
        url = "jdbc:derby:memory:daylume;create=true"
    return (
        JdbcTable(name, url)
        if url
        else CatalogTable(name, new_scratch_path(spark, prefix))
    )
