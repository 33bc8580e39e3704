"""Spreadsheet workbooks (``.xlsx``) as a distributed source.

Spark has no workbook reader.  Files are listed with the ``binaryFile``
source and each task unpacks its own workbooks with ``zipfile`` and
``xml.etree`` inside ``mapInPandas``, so many workbooks are read in parallel.
Every cell is returned as text together with the file path and the row
number within the first sheet, which keeps the catalogue's row order.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _cell_text(item: ElementTree.Element) -> str:
    """Text of a cell, its formatted pieces joined, without phonetic reading aids."""
    return "".join(t.text or "" for t in [*item.findall("m:t", _NS), *item.findall("m:r/m:t", _NS)])


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    out = []
    for si in root.findall("m:si", _NS):
        out.append(_cell_text(si))
    return out


def _first_sheet(z: zipfile.ZipFile) -> str:
    """Path of the sheet that the workbook lists first, whatever its part is called.

    An archive that lacks the list gives its first sheet by name.
    """
    if "xl/workbook.xml" not in z.namelist():
        return min(n for n in z.namelist() if n.startswith("xl/worksheets/"))
    sheet = ElementTree.fromstring(z.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no worksheet")
    for part in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")):
        if part.get("Id") == sheet.get(_RELATION):
            return posixpath.normpath(posixpath.join("/xl", part.get("Target", ""))).lstrip("/")
    raise ValueError("workbook lists a sheet without a part")


def parse_workbook(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, one list per row, in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(_first_sheet(z)))
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            idx = _column_index(ref.group(1)) if ref else len(cells)
            kind = c.get("t")
            if kind == "inlineStr":
                inline = c.find("m:is", _NS)
                value = None if inline is None else _cell_text(inline)
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = strings[int(value)]
                elif kind in (None, "n") and value is not None and float(value).is_integer():
                    value = str(int(float(value)))  # whole numbers, however they are written
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def workbook_rows(files: DataFrame, key: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Rows of the first sheet of every workbook in the ``content`` column of ``files``.

    The first sheet row holds the headings; ``columns`` are read wherever they stand.
    Returns ``key``, ``row_number`` (1 for the first data row) and a string column per
    requested heading.  A workbook that lacks one fails the job; ``name`` tells which.
    """
    cols = list(columns)
    kind = files.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", "row_number bigint"] + [f"`{c}` string" for c in cols])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for k, file, content in zip(pdf["key"], pdf["name"], pdf["content"]):
                rows = parse_workbook(bytes(content))
                header = [(h or "").strip() for h in rows[0]] if rows else []
                missing = [c for c in cols if c not in header]
                if missing:
                    raise ValueError(f"workbook {file} lacks the heading {missing[0]}")
                at = [header.index(c) for c in cols]
                for i, r in enumerate(rows[1:], start=1):
                    out.append((k, i, *(r[j] if j < len(r) else None for j in at)))
            yield pd.DataFrame(out, columns=[key, "row_number", *cols])

    slim = files.select(files[key].alias("key"), files[name].alias("name"), "content")
    return slim.mapInPandas(parse, schema)


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` file under ``path``, with the file's ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return workbook_rows(files, "path", "path", columns)
