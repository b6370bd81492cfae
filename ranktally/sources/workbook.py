"""Spreadsheet workbooks (.xlsx), values only, read and written on executors.

A workbook is a zip of XML parts.  Only cell values are handled: strings
(shared or inline), numbers and booleans; styles, formulas and merged cells
are ignored.  A file cannot be split, so scale comes from the number of
files: ``read_workbooks`` lists a folder with Spark's ``binaryFile`` source
and parses each file in its own task, emitting one row per sheet row.
"""

from __future__ import annotations

import io
import itertools
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize, ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_ROW, _CELL, _VALUE, _TEXT = (f"{{{NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))
MAX_ROWS = 1_048_576  # rows per sheet allowed by the format
ROWS_AT_ONCE = 10_000
_ESCAPED = str.maketrans({"&": "&amp;", "<": "&lt;", ">": "&gt;", "\t": "&#9;", "\n": "&#10;"})
_TO_ESCAPE = re.compile("[&<>\t\n]")

_CONTENT_TYPES = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                  '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                  '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                  '<Default Extension="xml" ContentType="application/xml"/>'
                  '<Override PartName="/xl/workbook.xml" '
                  'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                  '{sheets}</Types>')
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{i}.xml" '
               'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
              '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
              '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
              'officeDocument" Target="xl/workbook.xml"/></Relationships>')


def _column_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        out = chr(65 + rem) + out
    return out


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _cell(ref: str, value) -> str:
    if isinstance(value, str):
        text = value
    elif value is None or (isinstance(value, float) and value != value):
        return ""
    elif isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    elif isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    else:
        text = str(value)
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text.translate(_ESCAPED)}</t></is></c>' if _TO_ESCAPE.search(text) \
        else f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def encode_workbook(sheets: dict[str, pd.DataFrame]) -> bytes:
    """A workbook with one sheet per table: header row, then values."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        names = list(sheets)
        z.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(i=i + 1) for i in range(len(names)))))
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheets>'
                   + "".join(f'<sheet name="{escape(n[:31])}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                             for i, n in enumerate(names)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<Relationships xmlns="{NS["rel"]}">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/'
                             f'officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                             for i in range(len(names))) + "</Relationships>")
        for i, name in enumerate(names):
            table = sheets[name]
            if len(table) + 1 > MAX_ROWS:
                raise ValueError(f"sheet {name!r} has {len(table)} rows; a sheet holds at most {MAX_ROWS - 1}")
            rows = [list(table.columns)] + table.astype(object).where(table.notna(), None).values.tolist()
            letters = [_column_letters(c) for c in range(len(table.columns))]
            body = "".join(
                f'<row r="{r}">' + "".join([_cell(f"{at}{r}", v) for at, v in zip(letters, row) if v is not None])
                + "</row>" for r, row in enumerate(rows, 1))
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                       f'<worksheet xmlns="{NS["m"]}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        plain = len(c) == 1 and len(c[0]) == 1 and c[0][0].tag == _TEXT
        return c[0][0].text or "" if plain else _text(c)
    v = c.find(_VALUE)
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text == "1" else "false"
    return v.text


def _sheet_rows(part: IO[bytes], shared: list[str]) -> Iterator[list[str | None]]:
    """Rows of cell text, one by one as the sheet is read."""
    places: dict[str, int] = {}  # of columns, by their letters
    for _, row in ET.iterparse(part):
        if row.tag != _ROW:
            continue
        cells: list[str | None] = []
        for c in row.iterfind(_CELL):
            letters = c.get("r").rstrip("0123456789")
            if letters not in places:
                places[letters] = _column_index(letters)
            if (at := places[letters]) >= len(cells):
                cells.extend([None] * (at + 1 - len(cells)))
            cells[at] = _cell_text(c, shared)
        row.clear()
        yield cells


def workbook_rows(data: bytes) -> Iterator[tuple[str, Iterator[list[str | None]]]]:
    """Each sheet's name and rows; the rows of one have to be taken before the next sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        files = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in files:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", NS).findall("m:sheet", NS):
            target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            with z.open(target if target.startswith("xl/") else f"xl/{target}") as part:
                yield sheet.get("name"), _sheet_rows(part, shared)


def decode_workbook(data: bytes) -> dict[str, list[list[str | None]]]:
    """Every sheet of a workbook as rows of cell text (None for empty cells)."""
    return {name: list(rows) for name, rows in workbook_rows(data)}


_PARSED = pa.schema([("workbook", pa.string()), ("sheet_index", pa.int32()), ("sheet", pa.string()), ("row", pa.int64()),
                     ("cells", pa.list_(pa.string()))])


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            workbook = path.as_py().rsplit("/", 1)[-1].rsplit(".", 1)[0]
            for s, (sheet, rows) in enumerate(workbook_rows(content.as_py())):
                first = 0
                while some := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    n = len(some)
                    yield pa.record_batch([[workbook] * n, [s] * n, [sheet] * n, range(first, first + n), some], schema=_PARSED)
                    first += n


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every sheet of every workbook matching ``path``.

    Columns: workbook (file name without extension), sheet_index, sheet, row
    (0 is the header) and cells.  Files are spread over tasks, one file per
    parse, and the parsed rows are landed once as Parquet so later tables
    read columns instead of re-parsing XML.  Nothing passes through the driver.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed = files.mapInArrow(_parse_files,
                              "workbook string, sheet_index int, sheet string, row long, cells array<string>")
    return materialize(parsed)


def workbook_table(rows: DataFrame, workbook: str | None, schema: StructType, sheet: str | None = None) -> DataFrame:
    """One workbook's sheet (the first by default) as a typed table, the first row naming the columns.

    Without a ``workbook``, the sheets of all workbooks make one table.

    Columns are found by header name and cast to the declared types; a column
    missing from the sheet comes out null.
    """
    mine = rows if workbook is None else rows.where(F.col("workbook") == workbook)
    mine = mine.where(F.col("sheet") == sheet) if sheet is not None else mine.where(F.col("sheet_index") == 0)
    # Places are found once a sheet.  Headers are as few as the files, which Spark lists on the driver too.
    place = [F.nullif(F.array_position("cells", F.lit(field.name)), F.lit(0)).cast("int").alias(f"_at{i}") for i, field in enumerate(schema.fields)]
    header = mine.where(F.col("row") == 0).select(F.col("workbook").alias("_w"), F.col("sheet").alias("_s"), *place)
    data = mine.where(F.col("row") > 0).join(F.broadcast(header), (F.col("workbook") == F.col("_w")) & (F.col("sheet") == F.col("_s")))
    return data.select(*[F.try_element_at("cells", F.col(f"_at{i}")).cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)])
