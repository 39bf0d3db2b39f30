"""Record readers for individual source files. They run on executors and stream records one by one.

They only parse bytes into string fields. Casting and validation are left to Spark expressions.
"""

import csv
import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple
from xml.etree import ElementTree


class Record(NamedTuple):
    """A parsed row: non-empty fields keyed by column position, and the numeric cell positions."""

    number: int
    fields: dict[int, str]
    numeric: frozenset[int] = frozenset()
    width: int | None = None


# Exceptions that corrupt input can raise during decompression, decoding or parsing.
DECODING_ERRORS = (
    csv.Error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)


def text_records(content: bytes, separator: str) -> Iterator[Record]:
    """Yield the records of a UTF-8 delimited file, numbered from 0 and skipping empty lines."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    for row_number, values in enumerate(
        filter(None, csv.reader(lines, delimiter=separator))
    ):
        fields = {position: value for position, value in enumerate(values) if value}
        yield Record(row_number, fields, width=len(values))


def sheet_records(content: bytes, tab_name: str | None) -> Iterator[Record]:
    """Yield the rows of the named or first worksheet, preserving the sheet's row numbers."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive, tab_name)
        shared_strings = []
        if strings_part:
            shared_strings = [
                _parse_rich_text(item)
                for item in _iter_elements(archive.open(strings_part), "si")
            ]
        row_number = 0
        for row in _iter_elements(archive.open(sheet_part), "row"):
            row_number = int(row.get("r", row_number + 1))
            yield _parse_sheet_row(row_number, row, shared_strings)


def _find_parts(
    archive: zipfile.ZipFile, tab_name: str | None
) -> tuple[str, str | None]:
    """Find the worksheet and shared strings in the archive. Part names don't imply sheet order."""
    parts_by_id, strings_part = {}, None
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.get("Id")] = part
        if (
            relationship.get("Type", "").endswith("/sharedStrings")
            and part in archive.namelist()
        ):
            strings_part = part
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        if tab_name in (None, sheet.get("name")):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            return parts_by_id[attributes["id"]], strings_part
    raise LookupError(f"no tab named {tab_name!r}" if tab_name else "no tabs")


def _iter_elements(stream: IO[bytes], tag_name: str) -> Iterator[ElementTree.Element]:
    with stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag_name:
                yield element
                element.clear()


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_sheet_row(
    row_number: int, row: ElementTree.Element, shared_strings: list[str]
) -> Record:
    fields, numeric_positions, position = {}, set(), 0
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        explicit_position = sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        position = explicit_position or position + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            text = "".join(_parse_rich_text(item) for item in cell.iterfind("{*}is"))
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "b":
            text = "TRUE" if text == "1" else "FALSE"
        elif text and cell_type == "n":
            numeric_positions.add(position)
        if text:
            fields[position] = text
    return Record(row_number, fields, frozenset(numeric_positions))
