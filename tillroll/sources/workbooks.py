"""Spreadsheet extracts (.xlsx) as a Spark source.

A workbook is a ZIP archive of XML parts and cannot be split, so the unit
of parallelism is the file: files are spread one per task and each task
streams its file's first sheet with ``iterparse``, yielding bounded Arrow
batches.  The Python side only turns XML cells into raw (text, number)
pairs per line field; all typing - missing tokens, integer text for
codes, date serials - is done afterwards by Spark expressions on the JVM.

Input is any DataFrame of files with ``path`` and ``content`` columns: the
``binaryFile`` source over a landing folder, or a table of stored extracts.
"""

import hashlib
import io
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import LINE_FIELDS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Cell texts read as missing values (the usual spreadsheet null tokens).
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan", "#N/A", "n/a", "<NA>")

BATCH_ROWS = 8192


class UnreadableWorkbookError(ValueError):
    """A file that is not a readable .xlsx workbook."""


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


class Workbook:
    """The parts of one .xlsx file needed to read its first sheet."""

    def __init__(self, content: bytes, path: str = "?"):
        try:
            self._zip = zipfile.ZipFile(io.BytesIO(content))
            book = ET.fromstring(self._zip.read("xl/workbook.xml"))
            rels = ET.fromstring(self._zip.read("xl/_rels/workbook.xml.rels"))
        except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
            raise UnreadableWorkbookError(f"{path} is not a readable workbook: {exc}") from exc
        props = book.find(f"{_MAIN}workbookPr")
        self.date1904 = props is not None and props.get("date1904", "0").lower() in ("1", "true")
        sheets = book.findall(f"{_MAIN}sheets/{_MAIN}sheet")
        if not sheets:
            raise UnreadableWorkbookError(f"{path} has no sheets")
        self.sheet_count = len(sheets)
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        target = targets[sheets[0].get(f"{_DOC_REL}id")]
        self._first_sheet = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        self._strings = self._shared_strings()

    def _shared_strings(self) -> list:
        if "xl/sharedStrings.xml" not in self._zip.namelist():
            return []
        out = []
        with self._zip.open("xl/sharedStrings.xml") as f:
            for _, el in ET.iterparse(f):
                if el.tag == f"{_MAIN}si":
                    out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t") if not _in_phonetic(el, t)))
                    el.clear()
        return out

    def _cell(self, c):
        """(text, number) of a cell: text for string cells, number for numeric ones."""
        kind = c.get("t", "n")
        v = c.find(f"{_MAIN}v")
        if kind == "inlineStr":
            return "".join(t.text or "" for t in c.iter(f"{_MAIN}t")), None
        if v is None or v.text is None:
            return None, None
        if kind == "s":
            return self._strings[int(v.text)], None
        if kind in ("str", "d"):
            return v.text, None
        if kind == "b":
            return ("TRUE" if v.text.strip() == "1" else "FALSE"), None
        if kind == "e":
            return None, None
        return None, float(v.text)

    def rows(self):
        """(row number, {column index: (text, number)}) for every row of the first sheet.

        A row without a number of its own follows the one before it.
        """
        number = 0
        with self._zip.open(self._first_sheet) as f:
            for _, el in ET.iterparse(f):
                if el.tag != f"{_MAIN}row":
                    continue
                cells, nxt = {}, 0
                for c in el.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else nxt
                    cells[idx] = self._cell(c)
                    nxt = idx + 1
                number = int(el.get("r", number + 1))
                yield number, cells
                el.clear()


def _in_phonetic(si, t) -> bool:
    for ph in si.iter(f"{_MAIN}rPh"):
        if any(x is t for x in ph.iter(f"{_MAIN}t")):
            return True
    return False


def _header_text(cell) -> str:
    text, number = cell
    if text is not None:
        return text
    if number is None:
        return None
    return str(int(number)) if number.is_integer() else repr(number)


def _cells_schema() -> T.StructType:
    fields = [
        T.StructField("source_path", T.StringType(), False),
        T.StructField("sheet_row", T.LongType(), False),
        T.StructField("date1904", T.BooleanType(), False),
    ]
    for f in LINE_FIELDS:
        fields.append(T.StructField(f"{f}__text", T.StringType(), True))
        fields.append(T.StructField(f"{f}__num", T.DoubleType(), True))
    return T.StructType(fields)


def _decode_cells(batches):
    wanted = {f.lower(): f for f in LINE_FIELDS}
    columns = [f.name for f in _cells_schema().fields]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            book = Workbook(content, path)
            mapping, out = None, []
            for number, cells in book.rows():
                if mapping is None:
                    mapping = {}
                    for idx, cell in cells.items():
                        name = (_header_text(cell) or "").strip().lower()
                        if name in wanted and wanted[name] not in mapping.values():
                            mapping[idx] = wanted[name]
                    continue
                rec = {"source_path": path, "sheet_row": number, "date1904": book.date1904}
                for idx, field in mapping.items():
                    text, num = cells.get(idx, (None, None))
                    rec[f"{field}__text"], rec[f"{field}__num"] = text, num
                out.append(rec)
                if len(out) >= BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns)


def spread_files(files: DataFrame, max_tasks: int = 100_000) -> DataFrame:
    """One file per task: range-partition the files on their path.

    The number of files (a single count over the file list) sets the
    number of partitions, capped at ``max_tasks``.
    """
    n = files.select("path").count()
    return files.repartitionByRange(max(1, min(n, max_tasks)), "path")


def _text(field, na_values):
    t = F.col(f"{field}__text")
    return F.when(~t.isin(*na_values), t) if na_values else t


def _num(field):
    return F.col(f"{field}__num")


def _integral_text(x):
    return F.when(x == F.floor(x), x.cast("decimal(38,0)").cast("string")).otherwise(x.cast("string"))


def _typed_lines(cells: DataFrame, na_values=MISSING_TOKENS) -> DataFrame:
    """Type the raw cells of each line field with Spark expressions."""

    def _text_of(f):
        return _text(f, tuple(na_values))

    def code(f):
        return F.coalesce(_text_of(f), _integral_text(_num(f)))

    def integer(f):
        n = _num(f)
        return F.coalesce(F.when(n == F.floor(n), n.cast("bigint")), F.trim(_text_of(f)).try_cast("bigint"))

    def price(f):
        return F.coalesce(_num(f), F.trim(_text_of(f)).try_cast("double"))

    def when_(f):
        serial = _num(f)
        base_1900 = F.when(serial < 60, F.lit("1899-12-31")).otherwise(F.lit("1899-12-30"))
        base = F.when(F.col("date1904"), F.lit("1904-01-01")).otherwise(base_1900).cast("timestamp_ntz")
        millis = F.round(serial * F.lit(86_400_000.0)).cast("bigint")
        from_serial = F.timestamp_add("MILLISECOND", millis, base)
        return F.coalesce(from_serial, _text_of(f).try_cast("timestamp_ntz"))

    typed = {
        "InvoiceNo": code("InvoiceNo"),
        "StockCode": code("StockCode"),
        "Description": code("Description"),
        "Quantity": integer("Quantity"),
        "InvoiceDate": when_("InvoiceDate"),
        "UnitPrice": price("UnitPrice"),
        "CustomerID": integer("CustomerID"),
        "Country": code("Country"),
    }
    return cells.select("source_path", "sheet_row", *[typed[f].alias(f) for f in LINE_FIELDS])


def workbook_lines(files: DataFrame, spread: bool = True, na_values=MISSING_TOKENS) -> DataFrame:
    """Every data row of every file's first sheet, typed as an invoice line.

    Output: source_path, sheet_row (1-based sheet row) and the eight line
    fields.  Headers are matched to the field names ignoring case, in any
    column order; absent and error cells are null, and so are text cells
    equal to one of ``na_values`` (pass ``()`` to keep such text);
    formulas give their cached value.  A file that is not a workbook fails
    the job.
    """
    src = spread_files(files.select("path", "content")) if spread else files.select("path", "content")
    cells = src.mapInPandas(_decode_cells, _cells_schema())
    return _typed_lines(cells, na_values)


def read_workbooks(spark: SparkSession, pattern: str, na_values=MISSING_TOKENS) -> DataFrame:
    """The typed line rows of every ``.xlsx`` file under a landing folder."""
    return workbook_lines(read_workbook_files(spark, pattern), na_values=na_values)


def read_workbook_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Workbook files of a landing folder (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(pattern)


_INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("sheets", T.IntegerType(), False),
        T.StructField("header", T.ArrayType(T.StringType()), True),
        T.StructField("data_rows", T.LongType(), False),
        T.StructField("date1904", T.BooleanType(), False),
        T.StructField("content_hash", T.StringType(), False),
    ]
)


def _inventory(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            book = Workbook(content, path)
            header, rows = None, 0
            for _, cells in book.rows():
                if header is None:
                    header = [_header_text(cells[i]) for i in sorted(cells) if _header_text(cells[i]) is not None]
                else:
                    rows += 1
            out.append({"path": path, "sheets": book.sheet_count, "header": header or [], "data_rows": rows,
                        "date1904": book.date1904, "content_hash": hashlib.sha256(content).hexdigest()})
        yield pd.DataFrame(out, columns=[f.name for f in _INVENTORY_SCHEMA.fields])


def workbook_file_inventory(files: DataFrame) -> DataFrame:
    """Per file: sheet count, first-sheet header as written, data rows, date system and
    the SHA-256 of the content (lower-case hex), all in one pass over each file."""
    return spread_files(files.select("path", "content")).mapInPandas(_inventory, _INVENTORY_SCHEMA)
