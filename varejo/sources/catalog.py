"""Exposing warehouse tables to SQL users.

``create_layers`` creates databases, ``create_tables`` makes sure every table
exists (empty, with its schema and partitioning, when nothing was written
yet), ``register_catalog`` registers the tables as external Parquet tables of
a database, and ``register_views`` gives a session temporary views under the
tables' own names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from varejo.schemas import SCHEMAS
from varejo.sources.tables import Warehouse


def create_layers(spark: SparkSession, names: Iterable[str]) -> None:
    """Create each database if it does not exist."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def create_tables(wh: Warehouse, names: Iterable[str] | None = None) -> None:
    """Make every named table exist in the warehouse: copied from the inputs when they
    have it, else empty with its schema and partitioning."""
    for name in names or SCHEMAS:
        if wh.owns(name):
            continue
        wh.adopt(name)
        if not wh.owns(name):
            wh.replace(wh.spark.createDataFrame([], SCHEMAS[name]), name)


def register_catalog(wh: Warehouse, database: str, names: Iterable[str] | None = None) -> list[str]:
    """Register warehouse tables as external Parquet tables of ``database``; returns their names."""
    spark = wh.spark
    create_layers(spark, [database])
    registered = []
    for name in names or SCHEMAS:
        if not wh.owns(name):
            continue
        qualified = f"{database}.{name}"
        if not spark.catalog.tableExists(qualified):
            spark.catalog.createTable(qualified, path=wh.path(name), source="parquet", schema=SCHEMAS[name])
        registered.append(qualified)
    return registered


def register_views(wh: Warehouse, names: Iterable[str] | None = None) -> None:
    """Session-scoped views of the tables under their own names (input tables included)."""
    for name in names or SCHEMAS:
        wh.read(name).createOrReplaceTempView(name)
