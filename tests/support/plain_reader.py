"""A slow, simple reference reader for downloaded files. It verifies the library's reader and shares no code with it."""

import csv
import io
import re
import zipfile
from xml.dom import minidom

from proofsheet.model import MEASUREMENT_COLUMNS, TABLE_KEY
from proofsheet.sources.layouts import (
    CSV_KINDS,
    LAYOUTS,
    MISSING_WORDS,
    WORKBOOK_SHEETS,
)


def read_file(kind, content):
    """Return the rows of each dataset in a file as dicts, or None if the file cannot be parsed."""
    try:
        if kind == "workbook":
            document = minidom.parseString(
                zipfile.ZipFile(io.BytesIO(content)).read("content.xml")
            )
            sheets = {
                sheet.getAttribute("table:name"): sheet
                for sheet in document.getElementsByTagName("table:table")
            }
            grids = {
                dataset: _grid(sheets[name])
                for name, dataset in WORKBOOK_SHEETS.items()
            }
        else:
            grids = {
                CSV_KINDS[kind]: list(
                    csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
                )
            }
        return {dataset: _parse_rows(dataset, grid) for dataset, grid in grids.items()}
    except (zipfile.BadZipFile, LookupError, ValueError):
        return None


def _parse_rows(dataset, grid):
    layout = LAYOUTS[dataset]
    column_indexes = {
        name: grid[0].index(header)
        for name, header in zip(layout.columns, layout.headers)
    }
    rows = (
        {
            name: (cells + [""] * index + [""])[index]
            for name, index in column_indexes.items()
        }
        for cells in grid[1:]
    )
    non_empty_rows = (row for row in rows if set(row.values()) - set(MISSING_WORDS))
    return [
        {name: _value(dataset, name, cell) for name, cell in row.items()}
        for row in non_empty_rows
    ]


def _value(dataset, column, cell):
    if cell in MISSING_WORDS:
        return None
    if column in MEASUREMENT_COLUMNS:
        return (
            float(cell)
            if re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", cell, re.ASCII)
            else None
        )
    if column in TABLE_KEY and dataset != "curated":
        return (
            int(float(cell))
            if re.fullmatch(r" *-?\d{1,9}(\.\d+)? *", cell, re.ASCII)
            else None
        )
    return cell


def _grid(sheet):
    grid = []
    for row in sheet.getElementsByTagName("table:table-row"):
        cells = []
        for cell in row.childNodes:
            cells += [_extract_cell_text(cell)] * int(
                cell.getAttribute("table:number-columns-repeated") or 1
            )
        if any(cells):
            grid += [cells] * int(row.getAttribute("table:number-rows-repeated") or 1)
    return grid


def _extract_cell_text(cell):
    if cell.tagName == "table:covered-table-cell":
        return ""
    if cell.hasAttribute("office:value"):
        return str(float(cell.getAttribute("office:value"))).removesuffix(".0")
    return "\n".join(
        _text(child) for child in cell.childNodes if child.nodeName == "text:p"
    )


def _text(node):
    if node.nodeName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    if node.nodeName == "text:tab":
        return "\t"
    return (
        node.data if node.nodeName == "#text" else "".join(map(_text, node.childNodes))
    )
