"""Reading a folder of .xlsx workbooks on the executors.

Spark lists the files (``binaryFile``) and each task decodes its workbooks with ``zipfile`` and
``xml.etree``: the named sheet (or sheet index), a header row offset, columns by position, and
repeated header names suffixed '.1', '.2' as spreadsheet tools do. Every row gets the
``source_file`` name and its 1-based ``row_seq`` among the data rows. Cell values come back as
text exactly as stored (numbers in their stored form, shared and inline strings resolved);
typing is left to the caller's explicit schema. A workbook cannot be split, so one file is one
unit of work.
"""

from __future__ import annotations

import io
import os
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: What decoding raises for archives, sheets and cells that are cut off or damaged.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, LookupError, ValueError, OverflowError, RuntimeError,
    StopIteration, AttributeError, TypeError,
)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(z: zipfile.ZipFile, sheet: str | int) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, int):
        chosen = sheets[sheet] if sheet < len(sheets) else None
    else:
        chosen = next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == chosen.get(_REL))
    target = target.lstrip("/")
    return target if target.startswith("xl/") else "xl/" + target


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    own = {f.get("numFmtId"): re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", f.get("formatCode", "")).lower() for f in root.iter(f"{{{_NS['m']}}}numFmt")}
    dated = {str(i) for i in (*range(14, 23), *range(45, 48))} | {i for i, code in own.items() if re.search("[ymdhs]", code)}
    return {str(i) for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if xf.get("numFmtId") in dated}


def _as_date(serial: str) -> str:
    """A date cell's count of days, as text."""
    moment = datetime(1899, 12, 30) + timedelta(seconds=round(float(serial) * 86400))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def sheet_rows(data: bytes, sheet: str | int, dates: bool = False) -> list[list[str | None]]:
    """All rows of one sheet as lists of cell text (None for empty cells), sparse cells filled.

    With ``dates`` a date cell reads 'yyyy-MM-dd HH:mm:ss', else it is the number stored.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return []
        strings = _shared_strings(z)
        dated = _date_styles(z) if dates else set()
        root = ET.fromstring(z.read(path))
    rows: dict[int, dict[int, str | None]] = {}
    for r in root.iter(f"{{{_NS['m']}}}row"):
        rnum = int(r.get("r")) - 1
        cells = rows.setdefault(rnum, {})
        for k, c in enumerate(r.findall("m:c", _NS)):
            ref = c.get("r")
            col = _col_index(_CELL_REF.match(ref).group(1)) if ref else k
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                val = None if v is None else v.text
                if kind == "s" and val is not None:
                    val = strings[int(val)]
                elif kind in (None, "n") and val and c.get("s") in dated:
                    val = _as_date(val)
                elif kind == "b" and val is not None:
                    val = "TRUE" if val == "1" else "FALSE"
            cells[col] = val
    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows.get(i, {}).get(j) for j in range(width)] for i in range(max(rows) + 1)]


def readable_rows(content: bytes | None, sheet: str | int, dates: bool = False) -> list[list[str | None]]:
    """``sheet_rows``, or none if the content isn't a whole workbook with such a sheet."""
    try:
        return sheet_rows(bytes(content or b""), sheet, dates)
    except UNREADABLE:
        return []


def dedupe_headers(names: list[str | None]) -> list[str]:
    """Repeated header names get '.1', '.2', ... in order of appearance; blanks become 'Unnamed: i'."""
    seen: dict[str, int] = {}
    out = []
    for i, n in enumerate(names):
        base = n if n not in (None, "") else f"Unnamed: {i}"
        k = seen.get(base, 0)
        out.append(base if k == 0 else f"{base}.{k}")
        seen[base] = k + 1
    return out


def read_workbooks(spark: SparkSession, path: str, sheet: str | int, columns: list[str],
                   header_row: int = 0, usecols: list[int] | None = None, glob: str = "*.xlsx") -> DataFrame:
    """Data rows of ``sheet`` from every workbook under ``path`` as text columns.

    ``columns`` names the output columns (in ``usecols`` order, or the first len(columns)
    columns); ``header_row`` is the 0-based row holding the headers, data starts below it.
    Output columns: source_file, row_seq, *columns.
    """
    positions = list(usecols) if usecols is not None else list(range(len(columns)))
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("row_seq", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p, content in zip(b["path"], b["content"]):
                rows = readable_rows(content, sheet)[header_row + 1:]
                if not rows:
                    continue
                out = {"source_file": [os.path.basename(p)] * len(rows), "row_seq": list(range(1, len(rows) + 1))}
                for name, pos in zip(columns, positions):
                    out[name] = [r[pos] if pos < len(r) else None for r in rows]
                yield pd.DataFrame(out, columns=schema.fieldNames())

    return files.mapInPandas(decode, schema)


def workbook_headers(spark: SparkSession, path: str, sheet: str | int, header_row: int = 0,
                     glob: str = "*.xlsx") -> DataFrame:
    """source_file, position and header name (repeats suffixed) of every column of ``sheet``."""
    schema = "source_file string, position int, header string"
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p, content in zip(b["path"], b["content"]):
                rows = readable_rows(content, sheet)
                names = dedupe_headers(rows[header_row]) if len(rows) > header_row else []
                yield pd.DataFrame({"source_file": os.path.basename(p), "position": range(len(names)), "header": names})

    return files.mapInPandas(decode, schema)


def stored_workbooks(files: DataFrame, columns: dict[str, int], header_row: int = 0, sheet: str | int = 0) -> DataFrame:
    """Lines of workbooks held as bytes in ``files`` (source_file, content), as text columns.

    ``columns`` gives each output column's position in the sheet. A row with a value in any of them
    is a line; ``sheet_row`` is its 1-based number in the sheet. Content that isn't a readable workbook gives none.
    """
    schema = ", ".join(["source_file string, sheet_row int", *(f"{c} string" for c in columns)])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, content in zip(b["source_file"], b["content"]):
                rows = readable_rows(content, sheet, dates=True)
                cells = [(i + 1, [(r[p] if p < len(r) else None) or None for p in columns.values()]) for i, r in enumerate(rows) if i > header_row]
                lines = [(name, i, *c) for i, c in cells if any(c)]
                yield pd.DataFrame(lines, columns=["source_file", "sheet_row", *columns])

    return files.select("source_file", "content").mapInPandas(decode, schema)
