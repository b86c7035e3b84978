"""Compare the forms in which one delivery arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.schemas import RAW_FIELDS


def reconcile_delivery_text(workbook_rows: DataFrame, text_rows: DataFrame) -> DataFrame:
    """Rows that do not occur equally often in the workbooks and the text form of a file.

    Both inputs hold file_name and the raw fields; NULL reads as ''.
    """
    columns = ["file_name", *RAW_FIELDS]

    def side(rows: DataFrame, in_workbooks: int) -> DataFrame:
        return rows.select(*columns).fillna("").withColumns({"in_workbooks": F.lit(in_workbooks), "in_text": F.lit(1 - in_workbooks)})

    both = side(workbook_rows, 1).unionByName(side(text_rows, 0))
    counts = both.groupBy(*columns).agg(F.sum("in_workbooks").alias("in_workbooks"), F.sum("in_text").alias("in_text"))
    return counts.where(F.col("in_workbooks") != F.col("in_text"))
