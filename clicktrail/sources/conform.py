"""Reading the raw tracker tables with declared schemas and conforming their names."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.config import Funnel
from clicktrail.sources.schemas import EVENT_TABLE, OPTIONAL_COLUMNS, RAW_SCHEMAS, RENAMES


class SourceError(ValueError):
    """A source table is missing or lacks a declared column."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _check_columns(name: str, present: list[str], schema: StructType, optional: set[str]) -> None:
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise SourceError(f"{name} lacks declared columns {missing}")


def read_declared(spark: SparkSession, path: str, schema, optional: set[str] = frozenset()) -> DataFrame:
    """Read Parquet with an explicit schema, failing when a declared column is absent.

    Only the file footers are consulted for the check; the data is read lazily with the
    declared schema, so column pruning and filter pushdown still reach the scan.
    """
    _check_columns(path, spark.read.parquet(path).columns, schema, optional)
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw source table, untouched except for the declared types."""
    return read_declared(spark, table_path(source_dir, table), RAW_SCHEMAS[table],
                         OPTIONAL_COLUMNS.get(table, set()))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rename a raw table's columns to the conformed names; rows are unchanged."""
    renames = RENAMES[table]
    return df.select([F.col(c).alias(renames.get(c, c)) for c in df.columns])


@dataclass
class Sources:
    """Lazy raw tables of one tracker export.

    ``raw(name)`` gives a table as exported; the properties give conformed tables.  Per-event
    tables are read from files named after each funnel event, or, where such a file does not
    exist, taken from ``all_events`` filtered by name.
    """

    spark: SparkSession
    source_dir: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    parent: "Sources | None" = None

    def raw(self, table: str) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        return read_raw(self.spark, self.source_dir, table)

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """The same sources with some raw tables replaced, e.g. restricted to some users.

        Per-event tables still come from these sources, so restricting the event log does
        not narrow the funnel-source lookup built from them.
        """
        return Sources(self.spark, self.source_dir, {**self.overrides, **tables}, parent=self)

    @cached_property
    def users(self) -> DataFrame:
        return conform(self.raw("users"), "users")

    @cached_property
    def user_migrations(self) -> DataFrame:
        return conform(self.raw("user_migrations"), "user_migrations")

    @cached_property
    def sessions(self) -> DataFrame:
        return conform(self.raw("sessions"), "sessions")

    @cached_property
    def pageviews(self) -> DataFrame:
        return conform(self.raw("pageviews"), "pageviews")

    @cached_property
    def all_events(self) -> DataFrame:
        return conform(self.raw("all_events"), "all_events")

    def event_table(self, name: str) -> DataFrame:
        """Rows of one funnel event, with ``event_name`` set to the table's name."""
        key = f"event:{name}"
        if key in self.overrides:
            df = self.overrides[key]
        elif self.parent is not None:
            return self.parent.event_table(name)
        else:
            path = table_path(self.source_dir, name)
            if path_exists(self.spark, path):
                df = read_declared(self.spark, path, EVENT_TABLE)
            else:
                df = (self.raw("all_events").where(F.col("event_table_name") == F.lit(name))
                      .select([f.name for f in EVENT_TABLE.fields]))
        return df.withColumn("event_name", F.lit(name))

    def event_tables(self, funnel: Funnel) -> dict[str, DataFrame]:
        return {name: self.event_table(name) for name in funnel.names}


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def read_catalog_table(spark: SparkSession, name: str, schema: StructType, optional: set[str] = frozenset()) -> DataFrame:
    """A catalog table with its declared columns and types; absent optional columns are NULL."""
    df = spark.table(name)
    _check_columns(name, df.columns, schema, optional)
    return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def catalog_sources(spark: SparkSession, schema: str, funnel: Funnel) -> Sources:
    """The raw tables of a catalog schema.  A funnel event without a table of its own is taken from
    the event log."""
    tables = {t: read_catalog_table(spark, f"{schema}.{t}", RAW_SCHEMAS[t], OPTIONAL_COLUMNS.get(t, set()))
              for t in RAW_SCHEMAS}
    for name in funnel.names:
        own = spark.catalog.tableExists(f"{schema}.{name}")
        tables[f"event:{name}"] = (read_catalog_table(spark, f"{schema}.{name}", EVENT_TABLE) if own else
                                   tables["all_events"].where(F.col("event_table_name") == name)
                                   .select(EVENT_TABLE.fieldNames()))
    return Sources(spark, schema, tables)
