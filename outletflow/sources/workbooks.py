"""Distributed reading of ``.xlsx`` workbooks.

``binaryFile`` lists the workbooks and Spark spreads them over tasks;
``mapInArrow`` decodes each one on an executor with ``zipfile`` and
``xml.etree`` (shared and inline strings, sparse cells, booleans, serial
dates) and emits Arrow batches of text columns.  Columns are picked either
by header name (first row) or by column letter.  The jobs cast the text to
their declared types afterwards.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)

# Header of each automatic-delivery column and the raw column it becomes.
AUTO_DELIVERY_HEADERS = {
    "Дата поставки": "delivery_date",
    "ВСП": "vsp",
    "Кол-во доставл": "delivery_cnt",
    "ID Обращения": "request_id",
    "ID Организации ВК": "dep_id",
    "Статус": "status",
}
# Header of each urgent-delivery column (the amount header has two spaces).
URGENT_DELIVERY_HEADERS = {
    "Номер заказа": "order_no",
    "Дата доставки": "delivery_date",
    "Оценочная  сумма": "amount",
    "Состояние": "state",
    "Статус заказа": "order_status",
}
# Branch-plan sheet: column letter -> column.
BRANCH_PLAN_LETTERS = {
    "D": "urf_code", "F": "gosb", "G": "vsp", "J": "fact_address", "K": "ul_address", "M": "tb_name",
    "N": "subj_rf", "P": "city", "R": "format", "V": "actions", "AH": "kun",
}
# Master-registry sheet: column letter -> column.
BRANCH_REGISTRY_LETTERS = {
    "A": "vsp_code", "M": "ul_address", "S": "city", "T": "street", "U": "house", "V": "address_add",
    "Y": "near_vsp", "Z": "near_vsp_dist", "CZ": "subj_rf",
}
# Name of the branch-plan sheet; it ends in two spaces.
BRANCH_PLAN_SHEET = "Перечень ВСП в ЦС  "


def column_index(letters: str) -> int:
    """``A`` -> 0, ``Z`` -> 25, ``AA`` -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_path(z: zipfile.ZipFile, sheet) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, int):
        chosen = sheets[sheet]
    else:
        matches = [s for s in sheets if s.get("name") == sheet]
        if not matches:
            raise KeyError(f"sheet {sheet!r} not found")
        chosen = matches[0]
    rid = chosen.get(_REL_NS)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels:
        if r.get("Id") == rid:
            target = r.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise KeyError(f"relationship {rid} not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for f in st.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
        custom[int(f.get("numFmtId"))] = any(c in code for c in "dy") or ("m" in code and "h" not in code and "s" not in code)
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _serial_to_text(v: str) -> str:
    stamp = _EXCEL_EPOCH + dt.timedelta(days=float(v))
    stamp = stamp.replace(microsecond=0)
    return stamp.date().isoformat() if stamp.time() == dt.time(0) else stamp.isoformat(sep=" ")


def _number_text(v: str) -> str:
    f = float(v)
    return str(int(f)) if f.is_integer() and abs(f) < 1e18 else repr(f)


def decode_rows(content: bytes, sheet) -> Iterator[dict[str, str | None]]:
    """Rows of one sheet as ``{column letter: text}`` dicts (empty cells absent).

    The sheet XML is streamed with ``iterparse`` and each row is released once
    read, so memory stays bounded by the shared-string table, not the sheet.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(z)
        row_tag = f"{{{_NS['m']}}}row"
        with z.open(_sheet_path(z, sheet)) as stream:
            for _, row in ET.iterparse(stream, events=("end",)):
                if row.tag != row_tag:
                    continue
                yield _row_values(row, shared, dates)
                row.clear()


def _row_values(row, shared: list[str], dates: set[int]) -> dict[str, str | None]:
    out: dict[str, str | None] = {}
    for c in row.findall("m:c", _NS):
        m = _CELL_REF.match(c.get("r", ""))
        if not m:
            continue
        kind = c.get("t", "n")
        v = c.find("m:v", _NS)
        if kind == "inlineStr":
            val = _text(c.find("m:is", _NS)) if c.find("m:is", _NS) is not None else None
        elif v is None or v.text is None:
            val = None
        elif kind == "s":
            val = shared[int(v.text)]
        elif kind == "b":
            val = "true" if v.text == "1" else "false"
        elif kind in ("str", "e"):
            val = v.text
        elif int(c.get("s", "0")) in dates:
            val = _serial_to_text(v.text)
        else:
            val = _number_text(v.text)
        out[m.group(1)] = val
    return out


# Rows per Arrow batch handed back to Spark.
_BATCH_ROWS = 10_000


def _decoder(names: list[str], sheet, by_letter: Mapping[str, str] | None, header: bool):
    import pyarrow as pa

    schema = pa.schema([(n, pa.string()) for n in [*names, "_source"]])

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                rows = decode_rows(content, sheet)
                if by_letter is not None:
                    picks = dict(by_letter)
                    if header:
                        next(rows, None)
                else:
                    head = next(rows, {})
                    wanted = set(names)
                    picks = {letter: text for letter, text in head.items() if text in wanted}
                missing = [n for n in names if n not in picks.values()]
                cols: dict[str, list] = {n: [] for n in [*names, "_source"]}
                for r in rows:
                    if not r:
                        continue
                    for letter, name in picks.items():
                        cols[name].append(r.get(letter))
                    for n in missing:
                        cols[n].append(None)
                    cols["_source"].append(path)
                    if len(cols["_source"]) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict(cols, schema=schema)
                        cols = {n: [] for n in [*names, "_source"]}
                if cols["_source"]:
                    yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return decode


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet,
    columns: Mapping[str, str],
    by_letter: bool = False,
    header: bool = True,
) -> DataFrame:
    """Decode every workbook at ``path`` (a file, folder or glob) on the executors.

    ``columns`` maps header names (or, with ``by_letter``, column letters) to
    output names.  Returns text columns plus ``_source`` (the file) and
    ``_modified`` (its modification time).
    """
    files = spark.read.format("binaryFile").load(path)
    if by_letter:
        out_names = list(columns.values())
        decode = _decoder(out_names, sheet, dict(columns), header)
    else:
        out_names = list(columns.keys())
        decode = _decoder(out_names, sheet, None, header)
    schema = StructType([StructField(n, StringType(), True) for n in [*out_names, "_source"]])
    decoded = files.select("path", "content").mapInArrow(decode, schema)
    if not by_letter:
        decoded = decoded.select(*[F.col(f"`{h}`").alias(n) for h, n in columns.items()], "_source")
    stamps = files.select(F.col("path").alias("_source"), F.col("modificationTime").alias("_modified"))
    return decoded.join(stamps, on="_source", how="left")


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_auto_delivery_workbooks(spark: SparkSession, path: str, sheet="Sheet1") -> DataFrame:
    """Automatic-delivery workbooks as raw rows; the file time is the export time."""
    df = read_workbooks(spark, path, sheet, AUTO_DELIVERY_HEADERS)
    return _typed(df.withColumn("exported_at", F.col("_modified").cast("timestamp_ntz")), schemas.AUTO_DELIVERIES)


def read_urgent_delivery_workbooks(spark: SparkSession, path: str, sheet="Sheet1") -> DataFrame:
    """Courier-delivery workbooks as raw rows.

    A delivery date stored as a real date cell decodes as ISO text; it is
    rendered day-first, as the courier system exports it.
    """
    df = read_workbooks(spark, path, sheet, URGENT_DELIVERY_HEADERS)
    iso = F.col("delivery_date").rlike(r"^\d{4}-\d{2}-\d{2}")
    as_dayfirst = F.date_format(F.to_timestamp_ntz(F.col("delivery_date")), "dd.MM.yyyy HH:mm:ss")
    df = df.withColumn("delivery_date", F.when(iso, as_dayfirst).otherwise(F.col("delivery_date")))
    return _typed(df.withColumn("exported_at", F.col("_modified").cast("timestamp_ntz")), schemas.URGENT_DELIVERIES)


def read_branch_plan_workbook(spark: SparkSession, path: str, sheet=BRANCH_PLAN_SHEET) -> DataFrame:
    """The branch plan sheet, columns picked by letter."""
    return _typed(read_workbooks(spark, path, sheet, BRANCH_PLAN_LETTERS, by_letter=True), schemas.BRANCH_PLAN)


def read_branch_registry_workbook(spark: SparkSession, path: str, sheet=0) -> DataFrame:
    """The master registry (first sheet), columns picked by letter."""
    return _typed(read_workbooks(spark, path, sheet, BRANCH_REGISTRY_LETTERS, by_letter=True), schemas.BRANCH_REGISTRY)


def read_hours_raw_workbooks(spark: SparkSession, path: str, sheet=0) -> DataFrame:
    """Raw hours lists (first sheet, header row)."""
    cols = {"vsp_name": "vsp_name", "work_time": "work_time", "dt": "dt", "note": "note"}
    return _typed(read_workbooks(spark, path, sheet, cols), schemas.HOURS_RAW)
