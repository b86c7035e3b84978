"""Delivery workbooks (.xlsx) read in place into raw feed rows.

Files are listed with the ``binaryFile`` source and decoded on executors
with ``mapInPandas``, one file per task at a time, so many workbooks decode
in parallel.  A workbook is a zip archive that cannot be split, so each file
is decoded by one task, but its sheet is parsed as a stream of XML events and
rows are emitted in bounded chunks, so a large sheet never sits in memory as
a whole.

Layout assumed: the named sheet, or else the first, holds the 18 raw fields in
order, after ``header_rows`` header rows.  An absent cell is NULL, one without a
value is '', and a cell whose text is the null token is NULL.  Rows in which no
cell has a value are left out.  Whole numbers are written
without a decimal part ('6', not '6.0'), so month and year cells read the
same as their text form.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import FeedConfig
from varejo.schemas import RAW_FIELDS

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_MAIN = "{%s}" % _NS["m"]
_CELL_REF = re.compile(r"([A-Z]+)([0-9]*)")
CHUNK_ROWS = 10_000

OUTPUT_SCHEMA = "path string, file_name string, row_no bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(elem) -> str:
    """Concatenated text of <t> elements (plain or rich-text runs)."""
    return "".join(t.text or "" for t in elem.iter(_MAIN + "t"))


def _sheet_path(zf: zipfile.ZipFile, name: str | None) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    sheet = next((s for s in sheets if name is None or s.get("name") == name), None)
    if sheet is None:
        raise ValueError(f"workbook has no sheet {name or ''}".rstrip())
    rel_id = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook lists a sheet that it does not hold")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _cell_value(cell, shared: list[str]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _text(cell)
    v = cell.find("m:v", _NS)
    raw = v.text if v is not None and v.text is not None else ""
    if kind == "s":
        return shared[int(raw)] if raw else ""
    if kind in ("str", "e"):
        return raw
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if raw == "":
        return ""
    number = float(raw)
    return str(int(number)) if number.is_integer() and "e" not in raw.lower() else raw


def workbook_rows(content: bytes, header_rows: int = 0, sheet_name: str | None = None) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts up to the last cell, None where a cell is absent) of one sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        with zf.open(_sheet_path(zf, sheet_name)) as sheet:
            seen = 0
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != _MAIN + "row":
                    continue
                seen += 1
                number = int(elem.get("r") or seen)
                cells: dict[int, str] = {}
                for position, cell in enumerate(elem.findall("m:c", _NS)):
                    ref = cell.get("r")
                    cells[_column_index(ref) if ref else position] = _cell_value(cell, shared)
                elem.clear()
                if seen <= header_rows:
                    continue
                if any(cells.values()):
                    yield number, [cells.get(i) for i in range(max(cells) + 1)]


def _decode(
    batches: Iterator[pd.DataFrame], header_rows: int, null_token: str, sheet_name: str | None = None, skip_broken: bool = False
) -> Iterator[pd.DataFrame]:
    width = len(RAW_FIELDS)
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            if skip_broken and not zipfile.is_zipfile(io.BytesIO(content)):
                continue
            name = posixpath.basename(path)
            chunk = []
            for number, cells in workbook_rows(bytes(content), header_rows, sheet_name):
                fields = [None if c == null_token else c for c in cells[:width]]
                fields += [None] * (width - len(fields))
                chunk.append([path, name, number, *fields])
                if len(chunk) >= CHUNK_ROWS:
                    yield pd.DataFrame(chunk, columns=["path", "file_name", "row_no", *RAW_FIELDS])
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=["path", "file_name", "row_no", *RAW_FIELDS])


def list_workbooks(spark: SparkSession, location: str, name_pattern: str | None = None) -> DataFrame:
    """Non-empty workbook files under ``location`` (a folder or glob), optionally filtered by name."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    files = files.where(F.col("length") > 0)
    if name_pattern:
        files = files.where(F.regexp_extract("path", r"([^/]+)$", 1).rlike(name_pattern))
    return files.select("path", "content")


def ingest_workbooks(
    spark: SparkSession, location: str, feed: FeedConfig, header_rows: int = 0, name_pattern: str | None = None
) -> DataFrame:
    """Raw feed rows of every workbook under ``location``: path, file name, row number and 18 fields."""
    files = list_workbooks(spark, location, name_pattern)
    # Files are not split; the file source packs them into partitions of at most
    # spark.sql.files.maxPartitionBytes (or one larger file), which bounds the bytes a task holds.
    null_token = feed.null_token
    return files.mapInPandas(lambda it: _decode(it, header_rows, null_token), OUTPUT_SCHEMA)


def decode_workbooks(files: DataFrame, feed: FeedConfig, header_rows: int, sheet_name: str) -> DataFrame:
    """Raw feed rows of workbooks held in a table of path and content.

    Uploads that broke off are no readable archives and give no rows; compare the
    result with another form of the delivery to see what they lack.
    """
    null_token = feed.null_token
    dealt = files.select("path", "content").repartition("path")
    return dealt.mapInPandas(lambda it: _decode(it, header_rows, null_token, sheet_name, skip_broken=True), OUTPUT_SCHEMA)
