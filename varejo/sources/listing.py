"""Listing a landing folder in the shape of the ``delivery_files`` table.

Only file metadata is read (the binary source skips file contents when the
``content`` column is not selected), so listing a folder of large workbooks
is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """path, file_name, size_bytes, modified_at of every file under ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("path"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
