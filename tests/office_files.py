"""Minimal Office files built in memory for the extraction tests."""

import io
import zipfile
from xml.sax.saxutils import escape

W = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
A = 'xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main"'
P = 'xmlns:p="http://schemas.openxmlformats.org/presentationml/2006/main"'
S = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PR = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _zip(parts: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def docx(paragraphs, table_text=None) -> bytes:
    body = "".join(f"<w:p><w:r><w:t>{escape(p)}</w:t></w:r></w:p>" for p in paragraphs)
    if table_text:
        body += f"<w:tbl><w:tr><w:tc><w:p><w:r><w:t>{escape(table_text)}</w:t></w:r></w:p></w:tc></w:tr></w:tbl>"
    return _zip({"word/document.xml": f'<w:document {W}><w:body>{body}</w:body></w:document>'})


def pptx(slides) -> bytes:
    """``slides``: list of lists of shape texts (a shape text may hold newlines)."""
    parts = {}
    for n, shapes in enumerate(slides, 1):
        sps = "".join(
            "<p:sp><p:txBody>" + "".join(f"<a:p><a:r><a:t>{escape(line)}</a:t></a:r></a:p>"
                                          for line in s.split("\n")) + "</p:txBody></p:sp>"
            for s in shapes)
        parts[f"ppt/slides/slide{n}.xml"] = f"<p:sld {A} {P}><p:cSld><p:spTree>{sps}</p:spTree></p:cSld></p:sld>"
    return _zip(parts)


def _col(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def xlsx(sheets) -> bytes:
    """``sheets``: list of (name, rows); cells are str, int or float (inline strings and numbers)."""
    parts = {}
    entries, rels = [], []
    for i, (name, rows) in enumerate(sheets, 1):
        entries.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="worksheet"/>')
        xml_rows = []
        for r, cells in enumerate(rows, 1):
            xc = []
            for c, v in enumerate(cells, 1):
                if v is None:
                    continue
                ref = f"{_col(c)}{r}"
                if isinstance(v, str):
                    xc.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                else:
                    xc.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(xc)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet {S}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    parts["xl/workbook.xml"] = f'<workbook {S} {R}><sheets>{"".join(entries)}</sheets></workbook>'
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships {PR}>{"".join(rels)}</Relationships>'
    return _zip(parts)
