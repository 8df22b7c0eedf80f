"""Builders for test responses, seat pages and workbooks. All names in the data are synthetic."""

import io
import json
from html import escape
from zipfile import ZipFile

DISTRICT_HEADER = ["kode dapil", "jenis dapil", "nama dapil", "provinsi", "wilayah"]
REGENCY_HEADER = [
    "PROVINSI",
    "KODE KABUPATEN/ KOTA",
    "KABUPATEN/KOTA",
    *(f"Alokasi Kursi Dapil {number}" for number in range(1, 10)),
]

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def national_id(code):
    return f"dcs_dpr/dcs_dpr?kode_dapil={code}"


def provincial_id(code):
    return f"dcs_dprprov/dcs_dprprov?kode_dapil={code}"


def regency_id(code):
    return f"dcs_dprd/dcs_dprdkabko?kode_dapil={code}"


def payload_row(
    party="A", district="ACEH I", number=1, name="Calon", gender="PEREMPUAN"
):
    return [
        f"<b>{escape(party)} </b>",
        f"Dapil<br> {escape(district)}",
        f"<i>No</i><b>{number}</b>",
        "<img src='1.png'>",
        f"{escape(name)}\n",
        f"<span>{escape(gender)}&nbsp;</span>",
    ]


def body(*rows):
    return json.dumps({"data": rows})


def seat_page(*rows):
    html_rows = (
        "".join(f"<td>{escape(cell or '')}</td>" for cell in row) for row in rows
    )
    return f"<html><table>{''.join(f'<tr>{html_row}</tr>' for html_row in html_rows)}</table></html>"


def _relationships_xml(*targets):
    relationships = (
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def workbook_from_xml(rows_xml, shared_strings=""):
    """Build an XLSX file with `rows_xml` in its first sheet, stored after a decoy sheet."""
    sheet_template = (
        f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>%s</sheetData></worksheet>'
    )
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Decoy" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NAMESPACE}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": sheet_template
        % '<row r="1"><c r="A1"><v>99</v></c></row>',
        "xl/worksheets/sheet2.xml": sheet_template % rows_xml,
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for part_name, xml in parts.items():
            archive.writestr(part_name, xml)
    return buffer.getvalue()


def workbook(*rows):
    """Build an XLSX file with up to 26 columns, omitting cells whose value is None."""

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_number, row):
        cells = (
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(row)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return workbook_from_xml(
        "".join(render_row(row_number, row) for row_number, row in enumerate(rows, 1))
    )
