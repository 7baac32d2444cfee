"""Row-by-row parser for OpenDocument spreadsheets. It runs inside a task, as Spark has no reader for the format."""

import io
import zipfile
from bisect import bisect_right
from collections.abc import Container, Iterator, Sequence
from decimal import Decimal
from itertools import accumulate
from xml.etree.ElementTree import Element, iterparse

from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"

_COLUMN_REPEATS = f"{_TABLE}number-columns-repeated"
_NUMERIC_TYPES = ("float", "percentage", "currency")
_WHITE_SPACE = {f"{_TEXT}s": " ", f"{_TEXT}tab": "\t", f"{_TEXT}line-break": "\n"}


class Cells(Sequence[str]):
    """A row's cell values. Repeated cells stay run-length encoded, and values are decoded lazily."""

    def __init__(self, row: Element):
        self._runs = list(row)
        self._bounds = list(
            accumulate(
                (_repeat_count(cell, _COLUMN_REPEATS) for cell in row), initial=0
            )
        )

    def __len__(self) -> int:
        return self._bounds[-1]

    def __getitem__(self, index: int) -> str:
        return _cell_value(self._runs[bisect_right(self._bounds, index) - 1])

    def first_positions(self) -> dict[str, int]:
        """Map each value to the index of its first occurrence."""
        starts = sorted(
            {start for start in self._bounds if start < len(self)}, reverse=True
        )
        return {self[start]: start for start in starts}


def iter_sheet_rows(
    content: bytes, sheet_names: Container[str]
) -> Iterator[tuple[str, int, Cells]]:
    """Yield (sheet name, repeat count, cells) for each stored row of the first sheet with each requested name."""
    sheet, seen = None, set()
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
        "content.xml"
    ) as document:
        for event, element in iterparse(document, ("start", "end")):
            if event == "start":
                if element.tag == f"{_TABLE}table":
                    name = element.get(f"{_TABLE}name")
                    sheet = name if name in sheet_names and name not in seen else None
                    seen.add(name)
            elif element.tag == f"{_TABLE}table-row":
                if sheet is not None and (
                    repeats := _repeat_count(element, f"{_TABLE}number-rows-repeated")
                ):
                    yield sheet, repeats, Cells(element)
                element.clear()


def _cell_value(cell: Element) -> str:
    if cell.tag != f"{_TABLE}table-cell":
        return ""
    raw_value = cell.get(f"{_OFFICE}value")
    if raw_value and cell.get(f"{_OFFICE}value-type") in _NUMERIC_TYPES:
        return _strip_zero_fraction(raw_value)
    return "\n".join(map(_text, cell.findall(f"{_TEXT}p")))


def _strip_zero_fraction(raw_value: str) -> str:
    """Format whole numbers without decimals. Non-numeric values pass through, to be rejected like any invalid cell."""
    try:
        return (
            f"{Decimal(raw_value):.0f}" if float(raw_value).is_integer() else raw_value
        )
    except (ValueError, ArithmeticError):
        return raw_value


def _text(element: Element) -> str:
    if element.tag in _WHITE_SPACE:
        return _WHITE_SPACE[element.tag] * _repeat_count(element, f"{_TEXT}c")
    if element.tag == f"{_OFFICE}annotation":
        return ""
    return (element.text or "") + "".join(
        _text(child) + (child.tail or "") for child in element
    )


def _repeat_count(element: Element, attribute: str) -> int:
    """Return the repeat count in ``attribute``, or 1 if it is missing or invalid."""
    count = element.get(attribute)
    return int(count) if count and count.strip().removeprefix("+").isdecimal() else 1
