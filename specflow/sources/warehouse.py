"""The warehouse table: a declared 43-column contract that survives every load.

Two kinds of target share one interface:

* ``CatalogTable`` — a Parquet table in the Spark catalog at a fixed location.
* ``JdbcTable`` — a table in a relational database reached over JDBC.

Spark's file tables forget ``NOT NULL`` and a plain JDBC overwrite drops and recreates
the table, so both classes keep the declared contract themselves: rows are conformed to
it and every required column is asserted non-null inside the write's own projection
(no extra pass), and a replacement changes rows, never the definition. A ``CatalogTable`` is replaced
as a whole: the new rows are written to a folder of their own, and the table points there once they
are complete. A load that fails midway leaves the earlier rows as they were.
Rows are spread evenly over ``shares`` files or inserting tasks and sorted by ``year``
within each share.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.schema import TARGET_SCHEMA
from specflow.sources.scratch import fresh_dir

REQUIRED_PROPERTY = "specflow.required_columns"


def conform(df: DataFrame, contract: T.StructType = TARGET_SCHEMA, keep_extra: bool = False) -> DataFrame:
    """Rows in the contract's column names, types and order.

    A missing column becomes a typed null; unknown columns are dropped unless
    ``keep_extra``. Types are converted with try-casts, so text that does not fit the
    declared type becomes null rather than failing the job.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for f in contract.fields:
        if f.name in present:
            src = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                src = src.try_cast(f.dataType)
            cols.append(src.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if keep_extra:
        names = {f.name for f in contract.fields}
        cols += [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols)


def assert_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail the write on a null in a required column, checked row by row in the projection."""
    out = []
    for c in df.columns:
        if c in required:
            out.append(
                F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NOT NULL column {c} is null")))
                .otherwise(F.col(c)).alias(c)
            )
        else:
            out.append(F.col(c))
    return df.select(*out)


def even_sorted_layout(df: DataFrame, shares: int | None = None, sort_by: Sequence[str] = ("year",),
                       by: Sequence[str] = ()) -> DataFrame:
    """Spread rows evenly and order each share by ``sort_by``.

    Shares are cut where equally many rows lie between the cuts, so each holds a narrow range of
    ``sort_by`` and readers that filter on it skip the other files. A hot value, such as a
    year with a third of the rows, is spread over several shares by a hash of the row. Adaptive execution
    merges small shares up to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.

    With ``shares`` the rows are dealt round-robin into exactly that many partitions, whose sizes differ by a
    row at most. ``by`` (a table's partition columns) keeps each value's rows together so every task writes
    few files, while a hot value is still split. All of these are deterministic under task retries, so
    a lost executor cannot move rows between shares.
    """
    if shares:
        spread = df.repartition(shares, *by) if by else df.repartition(shares)
    elif by or not sort_by:
        spread = df.hint("rebalance", *by)
    else:
        spread = df.repartitionByRange(*sort_by, F.xxhash64(*df.columns))
    return spread.sortWithinPartitions(*sort_by)


def _required_of(contract: T.StructType) -> list[str]:
    return [f.name for f in contract.fields if not f.nullable]


class CatalogTable:
    """A Parquet table registered in the session catalog, first stored at ``location``.

    Every full replacement gets a new folder beside it, ``<location>-<id>``. Earlier folders are
    left for the owner to expire once no reader needs them; ``data_folder`` names the current one.

    ``partition_by`` names columns of the contract or of ``derived``: text columns computed from
    a row, which only place it in a partition and are left out when the table is read.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, contract: T.StructType = TARGET_SCHEMA,
                 partition_by: Sequence[str] = (), derived: Mapping[str, Column] | None = None):
        self.spark = spark
        self.name = name
        self.location = location
        self.contract = contract
        self.partition_by = tuple(partition_by)
        self.derived = dict(derived or {})

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create_if_absent(self) -> bool:
        """Create the table once; an existing table and its rows are left alone."""
        if self.exists():
            return False
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString().upper()}{'' if f.nullable else ' NOT NULL'}"
            for f in self.contract.fields
        ) + "".join(f", `{c}` STRING" for c in self.derived)
        required = ",".join(_required_of(self.contract))
        partition = f" PARTITIONED BY ({', '.join(self.partition_by)})" if self.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet{partition} "
            f"LOCATION '{self.location}' TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')"
        )
        return True

    def required_columns(self) -> list[str]:
        """Required columns as declared when the table was created."""
        props = {r["key"]: r["value"] for r in
                 self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        declared = props.get(REQUIRED_PROPERTY)
        if declared is None:
            return _required_of(self.contract)
        return [c for c in declared.split(",") if c]

    def definition(self) -> T.StructType:
        """The declared schema, with the NOT NULL flags the catalog does not keep."""
        required = set(self.required_columns())
        fields = [f for f in self.spark.table(self.name).schema.fields if f.name not in self.derived]
        return T.StructType([T.StructField(f.name, f.dataType, f.name not in required) for f in fields])

    def data_folder(self) -> str:
        """Where the table's current rows are stored."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def read(self) -> DataFrame:
        """The table's rows in declared column order (partition columns included)."""
        return self.spark.table(self.name).select(*[f.name for f in self.contract.fields])

    def _prepare(self, rows: DataFrame, shares: int | None) -> DataFrame:
        prepared = assert_required(conform(rows, self.contract), self.required_columns())
        prepared = prepared.withColumns(self.derived) if self.derived else prepared
        # insertInto matches by position, and Spark stores partition columns last.
        ordered = prepared.select(*self.spark.table(self.name).columns)
        return even_sorted_layout(ordered, shares, by=self.partition_by)

    def rows_in(self, partitions: Sequence[Row]) -> DataFrame:
        """The rows of some partitions, given as rows of the partition columns' values."""
        by_first: dict = {}
        for first, *others in partitions:
            by_first.setdefault(first, []).append(others)
        found = F.lit(False)
        for first, others in by_first.items():
            same = F.col(self.partition_by[0]).eqNullSafe(first)
            for at, column in enumerate(self.partition_by[1:]):
                same &= F.col(column).isin(sorted({o[at] for o in others}))
            found |= same
        return self.spark.table(self.name).where(found).select(*[f.name for f in self.contract.fields])

    def replace_rows(self, rows: DataFrame, shares: int | None = None) -> None:
        """Replace every row, keeping the definition.

        ``rows`` may be derived from the table itself. Readers see the earlier rows until the new ones are
        complete, and keep seeing them if the write fails.
        """
        folder = f"{self.location.rstrip('/')}-{uuid.uuid4().hex[:12]}"
        writer = self._prepare(rows, shares).write
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(folder)
        if self.partition_by:  # the catalog keeps a folder for each partition
            if specs := self._partitions():
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS " + ", ".join(
                    f"PARTITION ({', '.join(map(self._partition_value, spec))})" for spec in specs))
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
        if self.partition_by:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def _partitions(self) -> list[list[str]]:
        """The catalog's partitions, each as ``column=value`` for every partition column."""
        return [r["partition"].split("/") for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]

    def _partition_value(self, shown: str) -> str:
        """``column=value`` as the catalog shows it, as SQL."""
        column, value = shown.split("=", 1)
        return f"`{column}` = {self._sql_literal(urllib.parse.unquote(value))}"

    def replace_partitions(self, rows: DataFrame, shares: int | None = None,
                           partitions: list[tuple] | None = None) -> None:
        """Overwrite only the partitions that ``rows`` hold; others keep their files.

        ``partitions`` lists partition values that must end up holding exactly the
        given rows: those of them that ``rows`` leave empty are emptied as well.
        """
        if not self.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        staged = self._stage(rows)
        ordered = self._prepare(staged, shares)
        # insertInto follows the session's overwrite mode, not a writer option.
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            ordered.write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(key, previous)
        if partitions:
            written = {tuple(r) for r in staged.withColumns(self.derived).select(*self.partition_by).distinct().collect()}
            stored = {tuple(urllib.parse.unquote(part.split("=", 1)[1]) for part in spec) for spec in self._partitions()}
            for values in map(tuple, partitions):
                if values not in written and tuple(map(str, values)) in stored:
                    self._empty_partition(values)

    def _empty_partition(self, values: tuple) -> None:
        data_cols = [f for f in self.contract.fields if f.name not in self.partition_by]
        empty = self.spark.createDataFrame([], T.StructType(data_cols))
        view = f"_specflow_empty_{abs(hash((self.name, values)))}"
        empty.createOrReplaceTempView(view)
        spec = ", ".join(f"`{c}` = {self._sql_literal(v)}" for c, v in zip(self.partition_by, values))
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({spec}) SELECT {cols} FROM {view}")
        self.spark.catalog.dropTempView(view)

    @staticmethod
    def _sql_literal(value) -> str:
        if isinstance(value, str):
            return "'" + value.replace("'", "''") + "'"
        return str(value)

    def _stage(self, rows: DataFrame) -> DataFrame:
        path = fresh_dir(self.spark, f"{self.name}-load")
        conform(rows, self.contract).write.parquet(path)
        return self.spark.read.parquet(path)


class JdbcTable:
    """A table in a relational database reached over JDBC.

    ``create_if_absent`` issues the declared DDL through Spark's JDBC writer in
    ``ignore`` mode, and ``replace_rows`` truncates before inserting, so the table's
    declared types and NOT NULL columns survive every load.
    """

    def __init__(self, spark: SparkSession, url: str, table: str,
                 properties: dict[str, str] | None = None, contract: T.StructType = TARGET_SCHEMA):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.contract = contract

    def _writer(self, df: DataFrame):
        w = df.write.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self.properties.items():
            w = w.option(k, v)
        return w

    def create_if_absent(self) -> None:
        empty = self.spark.createDataFrame([], self.contract)
        self._writer(empty).mode("ignore").save()

    def read(self) -> DataFrame:
        r = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r.load()

    def replace_rows(self, rows: DataFrame, shares: int | None = None) -> None:
        prepared = assert_required(conform(rows, self.contract), _required_of(self.contract))
        (self._writer(even_sorted_layout(prepared, shares))
         .option("truncate", "true").mode("overwrite").save())
