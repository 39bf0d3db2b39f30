"""Test helpers to build small XLSX files and read sample workbooks with a reference parser."""

import html
import io
import re
import zipfile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_sheet_xml(rows):
    """Build sheet XML from {row number: cells}, writing text as inline strings and skipping None."""

    def build_cell_xml(cell_ref, value):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_num}">'
        + "".join(
            build_cell_xml(f"{col}{row_num}", value)
            for col, value in zip("ABCDEFGH", cells)
        )
        + "</row>"
        for row_num, cells in rows.items()
    )


def build_workbook(sheets, shared_strings_xml=""):
    """Build XLSX bytes from {sheet name: sheet XML}. Sheet files are numbered in reverse order."""
    buffer = io.BytesIO()
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="r{sheet_id}"/>'
        for name, sheet_id in sheet_ids.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="r{sheet_id}" Target="/xl/sheet{sheet_id}.xml"/>'
        for sheet_id in sheet_ids.values()
    )
    rels_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/strings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        )
        for name, rows_xml in sheets.items():
            worksheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/sheet{sheet_ids[name]}.xml", worksheet_xml)
    return buffer.getvalue()


def parse_sheet_cells(content, sheet_name):
    """Parse a sample workbook sheet into {row number: {column letters: text}} using regexes."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(
        f'<sheet name="{sheet_name or ".*?"}".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    )
    if not sheet_match:
        return {}
    sheet_path = re.search(
        f'Id="{sheet_match[1]}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rows = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
    )
    for col, row_num, attrs, body in cells:
        if 't="s"' in attrs:
            body = shared_strings[int(re.sub("<.*?>", "", body))]
        rows.setdefault(int(row_num), {})[col] = html.unescape(
            re.sub("<.*?>", "", body)
        )
    return rows
