"""Catalog tables: the raw, clean and compensation layers.

Each layer is a namespace (database) in the session catalog, and every write
fully replaces its table, as a daily full rebuild needs. The storage format is a
parameter; Parquet is the default because it needs no extra package.

Nothing is written over rows that readers can see. A table's name is a view, and
its rows lie in one of two places, ``a`` and ``b``. A write fills the place that is
not in use and then switches the view, so a write that fails leaves the table as
it was. :func:`publication` switches several tables at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PLACES = ("a", "b")


@dataclass(frozen=True)
class TableLayout:
    """Where the pipeline's tables live.

    ``location``, when given, is a root folder under which each namespace keeps
    its files (``<location>/<namespace>.db``); otherwise the catalog's warehouse
    decides.
    """

    raw: str = "raw"
    clean: str = "clean"
    compensation: str = "compensation"
    location: str | None = None
    fmt: str = "parquet"

    # Table names within the layers.
    @property
    def raw_closures(self) -> str:
        return f"{self.raw}.closures"

    @property
    def raw_business_documents(self) -> str:
        return f"{self.raw}.business_documents"

    @property
    def damaged_closure_lines(self) -> str:
        return f"{self.raw}.damaged_closure_lines"

    @property
    def damaged_responses(self) -> str:
        return f"{self.raw}.damaged_responses"

    @property
    def clean_closures(self) -> str:
        return f"{self.clean}.closures"

    @property
    def clean_businesses(self) -> str:
        return f"{self.clean}.businesses"

    @property
    def business_history(self) -> str:
        return f"{self.clean}.business_history"

    @property
    def inverted_closures(self) -> str:
        return f"{self.clean}.inverted_closures_report"

    @property
    def quarantine(self) -> str:
        return f"{self.clean}.closure_quarantine"

    @property
    def business_compensation(self) -> str:
        return f"{self.compensation}.business_compensation"

    @property
    def street_compensation(self) -> str:
        return f"{self.compensation}.street_compensation"

    @property
    def statements(self) -> str:
        return f"{self.compensation}.statements"

    @property
    def statement_permits(self) -> str:
        """The permits behind each period of the statements."""
        return f"{self.compensation}.statement_permits"

    @property
    def current_statements(self) -> str:
        """The switch that both tables of statements follow."""
        return f"{self.compensation}.current_statements"

    @property
    def current_run(self) -> str:
        """The switch that both compensation tables follow."""
        return f"{self.compensation}.current_run"

    @property
    def run_log(self) -> str:
        return f"{self.compensation}.run_log"

    def namespace_of(self, table: str) -> str:
        return table.split(".")[0]


def ensure_namespace(spark: SparkSession, namespace: str, layout: TableLayout | None = None) -> None:
    """Create the namespace if it is missing."""
    if layout is not None and layout.location:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` "
                  f"LOCATION '{layout.location.rstrip('/')}/{namespace}.db'")
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def _other_place(place: str | None) -> str:
    return PLACES[1] if place == PLACES[0] else PLACES[0]


def _place_in_use(spark: SparkSession, name: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('place')").first()["value"]


def write_counted(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Write ``df`` and return its number of rows, counted as they are written."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def overwrite_table(df: DataFrame, name: str, layout: TableLayout | None = None) -> int:
    """Replace a table's rows and columns, creating its namespace if needed; returns the row count.

    ``df`` may read the table that it replaces.
    """
    layout = layout or TableLayout()
    spark = df.sparkSession
    ensure_namespace(spark, layout.namespace_of(name), layout)
    place = _other_place(_place_in_use(spark, name) if table_exists(spark, name) else None)
    writer_options = {} if layout.fmt == "parquet" else {"overwriteSchema": "true"}
    rows = write_counted(df, lambda counted: counted.write.format(layout.fmt).mode("overwrite").options(**writer_options)
                         .saveAsTable(f"{name}_{place}"))
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('place' = '{place}') AS SELECT * FROM {name}_{place}")
    return rows


def empty_unused_place(spark: SparkSession, name: str, layout: TableLayout) -> None:
    """Replace the rows that a table had before its last write by none, so that storage holds its present rows only."""
    unused = f"{name}_{_other_place(_place_in_use(spark, name))}"
    if table_exists(spark, unused):
        spark.table(name).limit(0).write.format(layout.fmt).mode("overwrite").saveAsTable(unused)


class Publication:
    """Tables being written for one run; see :func:`publication`."""

    def __init__(self, spark: SparkSession, layout: TableLayout, place: str):
        self.spark, self.layout, self.place = spark, layout, place
        self.columns: dict[str, list[str]] = {}

    def write(self, name: str, df: DataFrame) -> int:
        """Write a table's new rows where no reader sees them yet; returns the row count."""
        stored = f"{name}_runs"
        if not table_exists(self.spark, stored):
            df.limit(0).withColumn("place", F.lit(self.place)).write.format(self.layout.fmt).partitionBy("place").saveAsTable(stored)
        elif self.spark.table(stored).columns != [*df.columns, "place"]:
            raise ValueError(f"the columns of {name} can't change; publish the new ones under another name")
        self.columns[name] = df.columns
        return write_counted(df, lambda counted: self.spark.sql(
            f"INSERT OVERWRITE {stored} PARTITION (place = '{self.place}') SELECT * FROM {{rows}}", rows=counted))

    def read(self, name: str) -> DataFrame:
        """The rows just written."""
        return self.spark.table(f"{name}_runs").filter(F.col("place") == self.place).drop("place")


@contextmanager
def publication(spark: SparkSession, switch: str, layout: TableLayout) -> Iterator[Publication]:
    """Write several tables and make them visible at the same moment.

    ``switch`` names the catalog entry that says which place is in use; the tables
    written in the ``with`` block all follow it, so replacing this one entry switches
    them together. If the block fails, what it wrote is removed and readers keep the
    earlier tables. A read that is still running when the run after next writes may
    fail, because its place is then reused.
    """
    ensure_namespace(spark, layout.namespace_of(switch), layout)
    run = Publication(spark, layout, _other_place(spark.table(switch).first()["place"] if table_exists(spark, switch) else None))
    try:
        yield run
    except BaseException:
        for name in run.columns:
            spark.sql(f"ALTER TABLE {name}_runs DROP IF EXISTS PARTITION (place = '{run.place}')")
        raise
    spark.sql(f"CREATE OR REPLACE VIEW {switch} AS SELECT '{run.place}' AS place")
    for name, columns in run.columns.items():
        if not table_exists(spark, name):
            listed = ", ".join(f"`{c}`" for c in columns)
            spark.sql(f"CREATE VIEW {name} AS SELECT {listed} FROM {name}_runs WHERE place = (SELECT place FROM {switch})")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a stored table."""
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table."""
    return spark.read.parquet(path)
