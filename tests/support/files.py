"""Test builders for the files that curators download: CSV files and OpenDocument workbooks."""

import csv
import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

_NAMESPACES = " ".join(
    f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
    for name in ("office", "table", "text")
)


def build_csv_bytes(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def cell_xml(text):
    escaped_text = escape(text).replace(" ", "<text:s/>").replace("\t", "<text:tab/>")
    paragraphs = "".join(
        f"<text:p>{line}</text:p>" for line in escaped_text.split("\n")
    )
    return (
        f'<table:table-cell office:value-type="string">{paragraphs}</table:table-cell>'
    )


def build_rows_xml(rows):
    return "".join(
        f"<table:table-row>{''.join(map(cell_xml, row))}</table:table-row>"
        for row in rows
    )


def build_workbook_bytes(sheets, compression=zipfile.ZIP_DEFLATED):
    """Build an OpenDocument workbook from (sheet name, rows XML) pairs."""
    tables = "".join(
        f'<table:table table:name="{name}">{rows_xml}</table:table>'
        for name, rows_xml in sheets
    )
    body = (
        f"<office:body><office:spreadsheet>{tables}</office:spreadsheet></office:body>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr(
            "content.xml",
            f"<office:document-content {_NAMESPACES}>{body}</office:document-content>",
        )
    return buffer.getvalue()


def source_files(files, first_id=1):
    """Build ``source_files`` rows from (snapshot_id, kind, content) tuples."""
    return [
        {
            "file_id": file_id,
            "snapshot_id": snapshot_id,
            "kind": kind,
            "file_name": f"folder/{file_id}",
            "fetched_at": datetime(2025, 1, 1),
            "content": content,
        }
        for file_id, (snapshot_id, kind, content) in enumerate(files, start=first_id)
    ]
