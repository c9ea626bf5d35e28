"""CSV extracts and workbooks as they arrive, the damaged ones too. All contents are made up."""

import io
import zipfile

import pytest

from kilim.plans.orders import order_extract
from kilim.sources.sinks import read_csv, write_csv
from kilim.sources.tables import SALES_WORKBOOKS, STORE_ORDERS
from kilim.sources.workbooks import read_workbooks, stored_workbooks

TEXTS = [
    "plain", " outer ", "a,b", 'a "quoted" word', '"', '""', "\\", "a\\", '\\"', "line\nbreak", "cr\r\nlf", "\r", "tab\tbed", " é漢\U0001f600",
    "00123", "#note", "null", "1e5", ",", "\n", " ", "'", "ends with quote\"", "\\N", "row_id",
]


def test_texts_come_back_as_they_were(spark, tmp_path):
    rows = [(i, text, TEXTS[i - 1], -0.1 * i) for i, text in enumerate(TEXTS)] + [(None, None, None, None), (1, "", "x", 1e300), (1, "", "x", 1e300)]
    schema = spark.createDataFrame([], "n long, a string, b string, x double").schema
    write_csv(spark.createDataFrame(rows, schema).repartition(4), str(tmp_path / "csv"))
    got = read_csv(spark, str(tmp_path / "csv"), schema)
    assert got.schema == schema
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((n, a or None, b, x) for n, a, b, x in rows), key=str)


def test_hand_written_extract_and_a_wrong_header(spark, tmp_path):
    names = STORE_ORDERS.fieldNames()
    line = ["7", "SO-1", "1/2/2024", "", "Air", "C1", '"O""Neil, Ann"', "Home", "X", "Y", "Z", "01234", "R", "P", "A", "B", '"two\nlines"', "1.5", "3", "0"]
    (tmp_path / "good.csv").write_text(",".join(names) + "\n" + ",".join(line) + "\n", encoding="utf-8")
    [row] = order_extract(spark, str(tmp_path / "good.csv")).collect()
    assert (row.row_id, row.ship_date, row.customer_name, row.postal_code, row.product_name, row.quantity) == (7, None, 'O"Neil, Ann', "01234", "two\nlines", 3)
    (tmp_path / "bad.csv").write_text(",".join(names[::-1]) + "\n" + ",".join(line) + "\n", encoding="utf-8")
    with pytest.raises(Exception, match="header"):
        order_extract(spark, str(tmp_path / "bad.csv")).collect()


def workbook(sheet='<row r="1"><c t="inlineStr"><is><t>name</t></is></c></row><row r="2"><c><v>5</v></c></row>'):
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="One" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/s.xml"/></Relationships>',
        "xl/worksheets/s.xml": f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>' + " " * 3000,
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_damaged_workbooks_give_no_rows(spark, tmp_path):
    good = workbook()
    files = {"good.xlsx": good, "none.xlsx": b"no workbook", "cut.xlsx": good[:-30], "cell.xlsx": workbook('<row r="x"><c/></row>')}
    at = good.index(b"xl/worksheets/s.xml") + len("xl/worksheets/s.xml")
    for i in range(0, 60, 3):  # overwrite bytes of the sheet, one place at a time
        files[f"flip{i}.xlsx"] = good[: at + i] + b"\xff\x00\xff" + good[at + i + 3 :]
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert [tuple(r) for r in read_workbooks(spark, str(tmp_path), "One", ["v"], header_row=0).where("source_file not like 'flip%'").collect()] == [("good.xlsx", 1, "5")]
    stored = spark.createDataFrame([*((n, bytearray(c)) for n, c in files.items()), ("null.xlsx", None)], SALES_WORKBOOKS)
    rows = stored_workbooks(stored, {"v": 0}, header_row=0).collect()
    assert ("good.xlsx", 2, "5") in {tuple(r) for r in rows} and len(rows) < len(files) - 10
