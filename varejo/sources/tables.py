"""Tables as Parquet folders.

``TableFolder`` reads input tables laid out as ``<dir>/<name>.parquet``.
``Warehouse`` owns a root folder with one Parquet dataset per table, the
large ones partitioned (raw rows by batch id, history by month, published
rows by batch id), and offers the writes a load needs:

* ``overwrite_partitions`` replaces only the partitions present in the new
  rows (dynamic partition overwrite), leaving every other partition alone;
* ``append`` adds files;
* ``stage`` writes an intermediate result and reads it back, so later steps
  read a durable copy instead of re-running a plan over tables that the load
  itself is changing.

A warehouse may sit on top of an input folder, which lets a load start from existing
tables. What it has not written itself is read from there: whole tables, or of a
partitioned table the partitions that were never written. So the first write to a
large table writes its own partitions and copies none.

``replace`` and the marks (``mark``, ``marked``) survive a process that stops halfway:
a table that was being replaced is put in place from its staged copy when it is next used.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varejo.functions.layout import DERIVED_PARTITIONS
from varejo.schemas import PARTITIONS, SCHEMAS

#: Stands for all partitions of a table.
WHOLE = "*"


def _partition_text(value) -> str:
    """A partition value as Spark names its folder (NULL has a reserved name)."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    A split holds at most one Parquet row group, so a scan with fewer splits
    than cores is small (a few row groups at most) and the extra shuffle is
    cheap; a large table already has more splits than cores and is left as
    it is.  Filters and column pruning still reach the scan below the
    repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        # Hash of the whole row: deterministic on retry, with no sort before the shuffle.
        return df.repartition(cores, F.xxhash64(*[F.col(c) for c in df.columns]))
    return df


def read_parquet(spark: SparkSession, path: str, name: str, partitioned: bool = False) -> DataFrame:
    """Read one table with its declared schema (partition values are never type-inferred)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.option("basePath", path) if partitioned else spark.read
    if schema is None:
        return reader.parquet(path)
    return reader.schema(schema).parquet(path).select(*schema.fieldNames())


class TableFolder:
    """Read-only input tables, one ``<name>.parquet`` file or folder each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), name)


def partition_key(name: str) -> Column:
    """A row's partition of a table as text, parts joined by '/'."""
    derived = DERIVED_PARTITIONS.get(name, {})
    parts = [derived[c]() if c in derived else F.col(c) for c in PARTITIONS[name]]
    return F.concat_ws("/", *[F.coalesce(p.cast("string"), F.lit(_partition_text(None))) for p in parts])


class Warehouse:
    """Writable tables under ``root``; what was never written is read from ``inputs``.

    One load writes at a time.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: TableFolder | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs
        self._held: set[str] = set()
        self._sound: set[str] = set()
        self._taken: dict[str, set[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, name: str) -> bool:
        """Whether the warehouse has a folder for the table, after finishing a replacement that stopped halfway."""
        if name not in self._sound:
            self._sound.add(name)
            if self.marked(f"replacing/{name}"):
                self._put(self.staged(f"replacement/{name}", SCHEMAS[name]), name)
        if name in self._held:
            return True
        try:
            # With a schema the reader only checks that the folder exists; an empty
            # partitioned table has no data files to infer from.
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        except AnalysisException:
            return False
        self._held.add(name)
        return True

    def owns(self, name: str) -> bool:
        """Whether no row of the table is read from the inputs any more."""
        return self.holds(name) and (self._input(name) is None or name not in PARTITIONS or WHOLE in self.taken(name))

    def _input(self, name: str) -> DataFrame | None:
        try:
            return self.inputs.read(name) if self.inputs else None
        except AnalysisException:
            return None

    def taken(self, name: str) -> set[str]:
        """The partitions that are no longer read from the inputs, as ``partition_key`` writes them."""
        if name not in self._taken:
            rows = self.staged(f"taken/{name}", "part string")
            self._taken[name] = {r.part for r in rows.collect()} if rows is not None else set()
        return self._taken[name]

    def _take(self, name: str, parts: set[str]) -> None:
        """Read these partitions from the warehouse from now on."""
        new = parts - self.taken(name)
        if new and self.inputs:
            self.spark.createDataFrame([(p,) for p in sorted(new)], "part string").coalesce(1).write.mode("append").parquet(f"{self.root}/_staging/taken/{name}")
            self._taken[name] |= new

    def _left(self, name: str) -> DataFrame | None:
        """Rows of a partitioned table that are still read from the inputs."""
        rows, taken = self._input(name), self.taken(name)
        if rows is None or WHOLE in taken:
            return None
        return rows.where(~partition_key(name).isin(sorted(taken))) if taken else rows

    def read(self, name: str) -> DataFrame:
        held = self.holds(name)
        own = read_parquet(self.spark, self.path(name), name, partitioned=name in PARTITIONS) if held else None
        rest = self._left(name) if name in PARTITIONS else None if held else self._input(name)
        found = [df for df in (own, rest) if df is not None]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], SCHEMAS[name])

    def read_with_layout(self, name: str) -> DataFrame:
        """The table with its derived partition columns, so filters on them prune folders.

        Rows not yet in the warehouse layout get the columns computed."""
        derived = {c: make() for c, make in DERIVED_PARTITIONS.get(name, {}).items()}
        if not derived or not self.holds(name):
            return self.read(name).withColumns(derived)
        schema = SCHEMAS[name]
        own = self.spark.read.option("basePath", self.path(name)).schema(schema).parquet(self.path(name)).select(*schema.fieldNames(), *derived)
        rest = self._left(name)
        return own if rest is None else own.unionByName(rest.withColumns(derived))

    def _writer(self, df: DataFrame, name: str):
        schema = SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        derived = DERIVED_PARTITIONS.get(name, {})
        if derived:
            df = df.withColumns({c: make() for c, make in derived.items()})
        if name in PARTITIONS:
            # Rebalance on the partition columns: adaptive execution coalesces small
            # partitions and splits a hot one (a month or batch holding a large share
            # of rows) into several tasks, so files are neither tiny nor huge.
            df = df.hint("rebalance", *PARTITIONS[name])
            return df.write.partitionBy(*PARTITIONS[name])
        return df.write

    def adopt(self, name: str) -> None:
        """Move what is still read from the inputs into the warehouse layout (a one-time migration)."""
        if not self.owns(name) and self._input(name) is not None:
            self.replace(self.read(name), name)

    def overwrite_partitions(self, df: DataFrame, name: str) -> None:
        """Replace the partitions of ``name`` that ``df`` has rows for; keep the rest."""
        if self.inputs:
            self._take(name, {r[0] for r in df.select(partition_key(name)).distinct().collect()})
        writer = self._writer(df, name).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))
        self._held.add(name)

    def clear_partitions(self, name: str, values: list[tuple]) -> None:
        """Empty the given partitions (one tuple of partition values each, in folder order).

        A dynamic overwrite only replaces partitions that receive rows, so a
        partition whose new content is empty is overwritten here with an empty
        file of the table's data columns.
        """
        self._take(name, {"/".join(map(_partition_text, parts)) for parts in values})
        columns = PARTITIONS[name]
        schema = SCHEMAS[name]
        data = T.StructType([f for f in schema.fields if f.name not in columns])
        for parts in values:
            folder = "/".join(f"{c}={_partition_text(v)}" for c, v in zip(columns, parts))
            self.spark.createDataFrame([], data).write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")
        self._held.add(name)

    def append(self, df: DataFrame, name: str) -> None:
        self.adopt(name)
        self._writer(df, name).mode("append").parquet(self.path(name))
        self._held.add(name)

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its schema."""
        self.replace(self.spark.createDataFrame([], SCHEMAS[name]), name)

    def replace(self, df: DataFrame, name: str) -> None:
        """Overwrite a whole table with ``df``, which may read the table itself."""
        self.put_replacement(self.stage_replacement(df, name), name)

    def stage_replacement(self, df: DataFrame, name: str) -> DataFrame:
        """Stage a table's new rows; the table stays as it is until they are put in place."""
        return self.stage(df.select(*SCHEMAS[name].fieldNames()), f"replacement/{name}")

    def put_replacement(self, staged: DataFrame, name: str) -> None:
        """Overwrite a whole table with its staged replacement.

        Until the rows are in place, a mark tells the table's next user to finish the overwrite.
        """
        self.mark(f"replacing/{name}")
        self._sound.discard(name)
        self._put(staged, name)
        self._sound.add(name)

    def _put(self, staged: DataFrame, name: str) -> None:
        if name in PARTITIONS:
            self._take(name, {WHOLE})
        self._writer(staged, name).mode("overwrite").parquet(self.path(name))
        self._held.add(name)
        self.unmark(f"replacing/{name}")
        self.release(f"replacement/{name}", staged.schema)

    def staged(self, key: str, schema) -> DataFrame | None:
        """A staged result written earlier under ``key`` (by this or an earlier attempt), or None."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/_staging/{key}")
        except AnalysisException:
            return None

    def stage(self, df: DataFrame, key: str) -> DataFrame:
        """Write ``df`` to the staging area under ``key`` and return the durable copy."""
        path = f"{self.root}/_staging/{key}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_more(self, df: DataFrame, key: str) -> None:
        """Add rows to a staged result."""
        df.write.mode("append").parquet(f"{self.root}/_staging/{key}")

    def release(self, key: str, schema) -> None:
        """Empty a staged result, whichever process wrote it, so that copies do not pile up."""
        if self.staged(key, schema) is not None:
            self.stage(self.spark.createDataFrame([], schema), key)

    def mark(self, key: str) -> None:
        """Note durably that something has happened."""
        self.stage(self.spark.range(1).coalesce(1), f"marks/{key}")

    def unmark(self, key: str) -> None:
        if self.marked(key):
            self.stage(self.spark.range(0), f"marks/{key}")

    def marked(self, key: str) -> bool:
        rows = self.staged(f"marks/{key}", "id long")
        return rows is not None and not rows.isEmpty()


def new_warehouse(spark: SparkSession, inputs_dir: str, work_root: str) -> Warehouse:
    """A fresh warehouse in a new folder under ``work_root`` reading its first tables from ``inputs_dir``."""
    root = f"{work_root.rstrip('/')}/warehouse-{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, root, TableFolder(spark, inputs_dir))
