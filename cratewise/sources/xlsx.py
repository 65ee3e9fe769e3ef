"""Reader and writer for the cell values of a single .xlsx worksheet. Runs on executors."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

MAX_SHEET_ROWS = 1_048_576

# Spreadsheet programs store numbers as doubles, so longer numbers are written as text.
_MAX_EXACT_DIGITS = 15

# The format escapes characters that XML cannot represent, for example as `_x000D_`.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

# Office Open XML namespaces and content types.
_SCHEMAS_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMAS_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMAS_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"


class SheetNotFoundError(Exception):
    """Raised when a valid workbook has no sheet with the requested name."""


def read_sheet(content: bytes, sheet_name: str) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's number and the text of its non-empty cells by column index (both 1-based)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        paths_by_id = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in relationships
        }
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        sheet = next(
            (sheet for sheet in sheets if sheet.get("name") == sheet_name), None
        )
        if sheet is None:
            raise SheetNotFoundError(sheet_name)
        shared_strings = [
            _extract_text(item)
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
            for item in _iter_elements(archive, paths_by_id[rel.get("Id")], "si")
        ]
        (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
        row_number = 0
        for row in _iter_elements(archive, paths_by_id[rel_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            yield row_number, _parse_row_cells(row, shared_strings)


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: Sequence[str]
) -> dict[int, str]:
    cells, column_index = {}, 0
    for cell in row:
        explicit_index = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            explicit_index = explicit_index * 26 + ord(letter) - ord("A") + 1
        column_index = explicit_index or column_index + 1
        for child in cell:
            if child.tag.endswith("}v"):
                text = (
                    shared_strings[int(child.text)]
                    if child.text and cell.get("t") == "s"
                    else child.text
                )
            else:
                text = _extract_text(child) if child.tag.endswith("}is") else None
            if text:
                cells[column_index] = text
    return cells


def write_sheet(
    sheet_name: str, rows: Iterable[Sequence[str | int | Decimal | None]]
) -> bytes:
    """Serialize rows as a single-sheet workbook of up to 26 columns. The output bytes are deterministic."""
    parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMAS_BASE_URL}/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
            f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
        ),
        "_rels/.rels": _relationships_xml("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'
            + "".join(
                _row_xml(row_number, row)
                for row_number, row in enumerate(rows, start=1)
            )
            + "</sheetData></worksheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            document = '<?xml version="1.0" encoding="UTF-8"?>\n' + xml
            archive.writestr(
                zipfile.ZipInfo(path), document, zipfile.ZIP_DEFLATED, compresslevel=1
            )
    return buffer.getvalue()


def _relationships_xml(rel_type: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_SCHEMAS_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/></Relationships>'
    )


def _row_xml(row_number: int, row: Sequence[str | int | Decimal | None]) -> str:
    if row_number > MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS} rows")
    cells = [
        _cell_xml(f"{letter}{row_number}", value)
        for letter, value in zip(ascii_uppercase, row)
        if value is not None
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _cell_xml(address: str, value: str | int | Decimal) -> str:
    text = str(value)
    if not isinstance(value, str) and len(text) <= _MAX_EXACT_DIGITS:
        return f'<c r="{address}"><v>{text}</v></c>'
    text = escape(
        _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
