"""A minimal .xlsx writer for tests: enough parts for a reader, with every cell form."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_name(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


class Cell:
    """Explicit cell forms: Cell('inline', 'x'), Cell('rich', ['a', 'b']), Cell('formula', 2.5),
    Cell('error'), Cell('bool', True), Cell('fstr', 'x') (formula with a cached string)."""

    def __init__(self, kind, value=None):
        self.kind, self.value = kind, value


def _cell_xml(ref, v, shared):
    if v is None:
        return ""
    if isinstance(v, Cell):
        if v.kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v.value)}</t></is></c>'
        if v.kind == "rich":
            idx = shared.setdefault(("rich", tuple(v.value)), len(shared))
            return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
        if v.kind == "formula":
            return f'<c r="{ref}"><f>1+1</f><v>{v.value!r}</v></c>'
        if v.kind == "fstr":
            return f'<c r="{ref}" t="str"><f>A1</f><v>{escape(v.value)}</v></c>'
        if v.kind == "error":
            return f'<c r="{ref}" t="e"><v>#N/A</v></c>'
        if v.kind == "bool":
            return f'<c r="{ref}" t="b"><v>{1 if v.value else 0}</v></c>'
    if isinstance(v, str):
        idx = shared.setdefault(v, len(shared))
        return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
    return f'<c r="{ref}"><v>{v!r}</v></c>'


def _sheet_xml(rows, shared):
    out = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell_xml(f"{col_name(i)}{r}", v, shared) for i, v in enumerate(row))
        out.append(f'<row r="{r}">{cells}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def _shared_xml(shared):
    items = [None] * len(shared)
    for k, i in shared.items():
        items[i] = k
    parts = []
    for k in items:
        if isinstance(k, tuple):
            runs = "".join(f'<r><t xml:space="preserve">{escape(t)}</t></r>' for t in k[1])
            parts.append(f"<si>{runs}</si>")
        else:
            parts.append(f'<si><t xml:space="preserve">{escape(k)}</t></si>')
    return f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}">{"".join(parts)}</sst>'


def workbook(sheets, date1904=False):
    """Bytes of a workbook; ``sheets`` is a list of (name, rows)."""
    shared = {}
    sheet_xml = [_sheet_xml(rows, shared) for _, rows in sheets]
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
    book = f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{entries}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, x in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", x)
        z.writestr("xl/sharedStrings.xml", _shared_xml(shared))
    return buf.getvalue()
