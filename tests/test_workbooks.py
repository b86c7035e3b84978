"""Reading workbooks: shared strings, skipped cells, numbers and the null token."""

from __future__ import annotations

import os
import tempfile
import zipfile

from varejo.config import MERCADO_AURORA
from varejo.sources.workbooks import ingest_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(path, sheet_rows, shared):
    book = (f'<workbook {_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="s" sheetId="1" r:id="rId7"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
    sst = f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared[:-1]) + f"<si><r><t>{shared[-1][:2]}</t></r><r><t>{shared[-1][2:]}</t></r></si></sst>"
    sheet = f'<worksheet {_NS}><sheetData>{sheet_rows}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", sst)
        zf.writestr("xl/worksheets/data.xml", sheet)


def test_shared_strings_skipped_cells_and_numbers(spark):
    folder = tempfile.mkdtemp(prefix="varejo-xlsx-")
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c><c r="C2" t="s"><v>2</v></c><c r="F2"><v>2018</v></c><c r="G2"><v>6.0</v></c>'
        '<c r="O2"><v>10.5</v></c><c r="R2" t="inlineStr"><is><t>3</t></is></c></row>'
        '<row r="4"><c r="B4" t="s"><v>3</v></c></row>'
    )
    _workbook(os.path.join(folder, "201806_AURORA_CNPJ.xlsx"), rows, ["cod", "loja", "Aurora Vila", "\\N"])
    open(os.path.join(folder, "empty.xlsx"), "wb").close()
    got = {r.row_no: r for r in ingest_workbooks(spark, folder, MERCADO_AURORA, header_rows=1).collect()}
    assert set(got) == {2, 4}
    r2 = got[2]
    assert (r2.cod_loja, r2.loja, r2.bandeira, r2.ano, r2.mes, r2.venda_valor, r2.tickets) == ("7", None, "Aurora Vila", "2018", "6", "10.5", "3")
    assert r2.cnpj is None and r2.file_name == "201806_AURORA_CNPJ.xlsx"
    assert got[4].cod_loja is None and got[4].loja is None and got[4].bandeira is None
