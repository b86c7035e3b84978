"""Small hand-made input tables for the load tests.

All rows are made up for the tests: one delivery of four lines exercising
blank fields, decimal-comma values, a thousands point, an unknown store, a
blank store state, a malformed month, a NULL size and a duplicate product
registration.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from varejo.schemas import FACT_COLUMNS, SCHEMAS

BATCH = "20180705-101500"
RUN_TIME = dt.datetime(2018, 7, 5, 10, 15, 0)
FEED = "MERCADO_AURORA"
FILE = "201806_AURORA_CNPJ.xlsx"

LINES = [
    "1;One;B;RJ;01.234.567/0001-89;2018;6;100;Lager;Sol;Acme;Beer;1,5l;N;10,50;3;0,25;2",
    "1;One;B;RJ;01.234.567/0001-89;2018;06;101;Stout;Noite;Acme;;350ml;N;;1;0,5;1",
    "2;Two;B;MG;22.222.222/0001-22;2018;6; ;Lager;Sol;Acme;Beer;1.5L;N;1.234,56;1;1;1",
    "3;Three;B;BA;n/a;2018;13;102;Water;Fonte;Acme;Soft;\\N;N;2;1;x;1",
]


def _hist(month, sku, tax, batch="20180606-060000"):
    row = {c: None for c in FACT_COLUMNS}
    row.update(
        semana2_data=month, sku_id=sku, cnpj_pdv=tax, fonte="posfeed", subfonte="mercado_aurora",
        match_unmatch="unmatched", localtimestamp=batch, faturamento_sem2=1.0,
    )
    return tuple(row[c] for c in FACT_COLUMNS)


def edge_tables(
    spark,
    extra_lines: dict[str, list[str]] | None = None,
    committed_through: str = "201805",
    raw_batches: dict[str, list[str]] | None = None,
    with_history: bool = True,
    extra_products: list[tuple] | None = None,
) -> str:
    """Write the edge tables into a new folder and return it.

    ``raw_batches`` maps batch ids to delivery lines already landed in the raw table.
    """
    root = tempfile.mkdtemp(prefix="varejo-edge-")
    june = dt.date(2018, 6, 1)
    files = {FILE: LINES, **(extra_lines or {})}
    listing = [
        (f"landing/{name}", name, 1000, dt.datetime(2018, 7, 1)) for name in files
    ] + [("landing/notes.txt", "notes.txt", 10, dt.datetime(2018, 7, 1))]
    lines = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    raw_rows = []
    for batch, texts in (raw_batches or {}).items():
        for text in texts:
            pieces = text.split(";")
            pieces = [None if p == "\\N" else p for p in pieces] + [None] * (18 - len(pieces))
            raw_rows.append(tuple(pieces[:18]) + (batch,))
    tables = {
        "sellout_raw": raw_rows,
        "feed_lines": lines,
        "delivery_files": listing,
        "load_log": [(FEED, "201805_AURORA_CNPJ.xlsx", committed_through, "20180606-060000")],
        "pending_log": [],
        "product_dim": [
            (None, "ACME", "SOL", "1.5L", "LAGER", 5, "20170101-000000", "POSFEED"),
            (None, "ACME", "SOL", "1.5L", "LAGER", 7, "20170101-000000", "POSFEED"),
            (None, "OTHER CO", "X", "1L", "SOMETHING", 40, "20170101-000000", "OTHER"),
        ] + list(extra_products or []),
        "store_dim": [
            ("1234567000189", "SUDESTE", "SP-A", "C1", "DC ONE", "SP", "P1", "STORE ONE"),
            ("22222222000122", "SUDESTE", "MG-A", "C2", "DC TWO", " ", "P2", "STORE TWO"),
        ],
        "brand_map": [(" LAGER ", "ACME", "SOL")],
        "sellout_hist": [
            _hist(june, "100", "01234567000189"),
            _hist(dt.date(2018, 5, 1), "100", "01234567000189"),
            _hist(june, None, "22222222000122"),
            _hist(june, "999", "01234567000189"),
        ] if with_history else [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def write_workbook(path: str, lines: list[str]) -> None:
    """A minimal .xlsx whose first sheet holds the ';'-pieces of each line as inline strings."""
    import zipfile
    from xml.sax.saxutils import escape

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rows = []
    for n, line in enumerate(lines, start=1):
        cells = "".join(
            f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t xml:space="preserve">{escape(p)}</t></is></c>'
            for i, p in enumerate(line.split(";"))
        )
        rows.append(f'<row r="{n}">{cells}</row>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    '<sheets><sheet name="v" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="worksheet" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(rows)}</sheetData></worksheet>')
