"""Streaming XLSX reader and writer that run on executors and treat all cells as text."""

import hashlib
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partsdock.model import SHEETS, Sheet
from partsdock.sources.files import Folder, qualify_location
from partsdock.sources.scratch import materialize

MAX_DATA_ROWS = 1_048_575

# Exceptions raised when reading a corrupt ZIP or XML file. Storage errors are excluded so that Spark retries them.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OverflowError,
    RuntimeError,
    TypeError,
    ValueError,
)

# Namespaces and content types of the Office Open XML format.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

_TEXT_TAG, _RUN_TAG, _VALUE_TAG, _INLINE_TAG = (
    f"{{{_MAIN_NS}}}{name}" for name in ("t", "r", "v", "is")
)
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_CELL_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_CELL_END = "</t></is></c>"

# XLSX encodes XML-unsafe characters as _xHHHH_, so literal text matching that pattern must be escaped too.
_XML_UNSAFE_CHARS = r"\x00-\x08\x0b-\x1f\ufffe\uffff"
_NEEDS_ESCAPE_PATTERN = re.compile(
    f"[_{_XML_UNSAFE_CHARS}](?:(?<!_)|(?=x[0-9A-Fa-f]{{4}}[_{_XML_UNSAFE_CHARS}]))"
)
_ESCAPE_SEQUENCE_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

# Epochs (serial date 0) of Excel's default 1900 date system and its 1904 date system.
_DAY_ZERO = date(1899, 12, 30)
_DAY_ZERO_1904 = date(1904, 1, 1)

_READ_BYTES = 256 << 10
_ROWS_PER_CHUNK = 2_000
# Some spreadsheet applications handle ZIP64 entries poorly, so use them only for sheets above this size.
_ZIP64_THRESHOLD_BYTES = 128 << 20


def _build_package_parts(sheets: Sequence[Sheet]) -> dict[str, str]:
    numbered = list(enumerate(sheets, start=1))
    types = "".join(
        f'<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        for n, _ in numbered
    )
    rels_xml = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n, _ in numbered
    )
    sheets_xml = "".join(
        f'<sheet name="{escape(sheet.name)}" sheetId="{n}" r:id="rId{n}"/>'
        for n, sheet in numbered
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>{types}</Types>'
        ),
        "_rels/.rels": (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
            f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>',
    }


def _iter_sheet_chunks(sheet: Sheet, rows: Iterator[str]) -> Iterator[bytes]:
    header_xml = "".join(
        _CELL_START + escape(header) + _CELL_END for header in sheet.headers.values()
    )
    yield f'{_PROLOG}<worksheet xmlns="{_MAIN_NS}"><sheetData><row>{header_xml}</row>'.encode()
    while rows_xml := "".join(islice(rows, _ROWS_PER_CHUNK)):
        yield _NEEDS_ESCAPE_PATTERN.sub(
            lambda match: f"_x{ord(match.group()):04X}_", rows_xml
        ).encode()
    yield b"</sheetData></worksheet>"


def _add_part(archive: zipfile.ZipFile, name: str, chunks: Iterator[bytes]) -> None:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) > _ZIP64_THRESHOLD_BYTES:
            break
    with archive.open(
        name, "w", force_zip64=len(buffer) > _ZIP64_THRESHOLD_BYTES
    ) as part:
        for chunk in chain([buffer], chunks):
            part.write(chunk)


def _write_workbook(
    stream: BinaryIO, sheets: Sequence[Sheet], rows: Iterable[tuple[int, int, str]]
) -> None:
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, part_xml in _build_package_parts(sheets).items():
            _add_part(archive, name, iter([(_PROLOG + part_xml).encode()]))
        sheet_groups = groupby(rows, itemgetter(1))
        group_sheet_no, group_rows = next(sheet_groups, (None, ()))
        for sheet_no, sheet in enumerate(sheets):
            sheet_rows = map(
                itemgetter(2), group_rows if sheet_no == group_sheet_no else ()
            )
            _add_part(
                archive,
                f"xl/worksheets/sheet{sheet_no + 1}.xml",
                _iter_sheet_chunks(sheet, sheet_rows),
            )
            if sheet_no == group_sheet_no:
                group_sheet_no, group_rows = next(sheet_groups, (None, ()))


def _write_workbook_batches(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder, written_paths = Folder(root), []
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    for _, workbook_rows in groupby(rows, itemgetter(0)):
        _, sheet_no, path = next(workbook_rows)
        if sheet_no is None:
            with folder.create(path) as stream:
                _write_workbook(stream, SHEETS, workbook_rows)
            written_paths.append(path)
    yield pa.record_batch({"workbook": pa.array(written_paths, pa.string())})


def write_workbooks(
    workbooks_df: DataFrame, rows_df: DataFrame, root: str
) -> DataFrame:
    """Write each workbook in `workbooks_df` (batch_id, workbook) to its path under `root` and return the paths.

    `rows_df` has columns `batch_id`, `sheet_no`, `submission_id`, `pos` and `cells`. It is shuffled once, by batch,
    and deduplicated within each partition. Each workbook's path is passed in a marker row that sorts first; batches
    without one are skipped. Spark builds the XML and the Python workers only compress it, so no workbook is ever held
    in memory. The caller must keep sheets within `MAX_DATA_ROWS`, which also bounds a task's input for one batch.
    """

    def build_cell_xml(cell: Column) -> Column:
        text = cell
        for char in "&<>":
            text = F.replace(text, F.lit(char), F.lit(escape(char)))
        return F.when(cell == "", "<c/>").otherwise(
            F.concat(F.lit(_CELL_START), text, F.lit(_CELL_END))
        )

    spark = rows_df.sparkSession
    key_columns = ["batch_id", "sheet_no", "submission_id", "pos"]
    row_xml = F.concat(
        F.lit("<row>"),
        F.array_join(F.transform("cells", build_cell_xml), ""),
        F.lit("</row>"),
    )
    return materialize(
        rows_df.select(*key_columns, "cells")
        .unionByName(
            workbooks_df.select("batch_id", "workbook"), allowMissingColumns=True
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch_id")
        .dropDuplicates(key_columns)
        .sortWithinPartitions(*key_columns)
        .select(
            "batch_id", "sheet_no", F.coalesce("workbook", row_xml).alias("content")
        )
        .mapInArrow(
            partial(_write_workbook_batches, qualify_location(spark, root)),
            "workbook string",
        )
    )


def _iter_children(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the part's `tag` element, yielding and releasing them once they are fully parsed."""
    builder = ElementTree.TreeBuilder()
    partial_tree = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    with archive.open(part) as stream:
        while chunk := stream.read(_READ_BYTES):
            parser.feed(chunk)
            parent = next(partial_tree.iter(f"{{{_MAIN_NS}}}{tag}"), None)
            if parent is not None:
                yield from parent[:-1]
                del parent[:-1]
    builder.end("document")
    parser.close()
    yield from () if parent is None else parent


def _unescape(text: str) -> str:
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match.group(1), 16)), text)
        if "_x" in text
        else text
    )


def _extract_string_text(parts: Iterable[ElementTree.Element]) -> str:
    """Concatenate a string's plain text and rich text runs, ignoring phonetic hints."""
    return _unescape(
        "".join(
            [
                (
                    part.findtext(_TEXT_TAG, "")
                    if part.tag == _RUN_TAG
                    else part.text or ""
                )
                for part in parts
                if part.tag in (_TEXT_TAG, _RUN_TAG)
            ]
        )
    )


def _extract_cell_text(
    cell: ElementTree.Element, shared_strings: Sequence[str], epoch: date | None
) -> str:
    """Return a cell's stored value as text.

    Numbers are rounded to 15 significant digits. If `epoch` is given, valid serial dates become ISO dates instead.
    """
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return _extract_string_text(chain.from_iterable(cell.findall(_INLINE_TAG)))
    if not (value := cell.findtext(_VALUE_TAG)):
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    if cell_type != "n":
        return _unescape(value)
    number = float(value)
    if epoch and 0 <= number < (date.max - epoch).days + 1:
        return (epoch + timedelta(math.floor(number))).isoformat()
    return f"{Decimal(f'{number:z.15g}'):f}"


def _iter_sheet_rows(
    rows: Iterable[ElementTree.Element],
    shared_strings: Sequence[str],
    epoch: date,
    date_headers: Collection[str],
) -> Iterator[tuple[int, list[str]]]:
    row_no, date_columns = 0, {}
    for row in rows:
        row_no, cells = int(row.get("r", row_no + 1)), []
        if not 0 < row_no <= MAX_DATA_ROWS + 1:
            raise ValueError(f"No sheet has a row {row_no}.")
        for cell in row:
            if address := cell.get("r"):
                column = 0
                for letter in address.rstrip("0123456789")[:3]:
                    column = column * 26 + ord(letter) - ord("A") + 1
                cells.extend([""] * (column - 1 - len(cells)))
            cells.append(
                _extract_cell_text(cell, shared_strings, date_columns.get(len(cells)))
                if len(cell)
                else ""
            )
        if row_no == 1:
            date_columns = {
                index: epoch
                for index, header in enumerate(cells)
                if header.strip() in date_headers
            }
        yield row_no, cells


def read_sheets(
    stream: BinaryIO, date_headers: Collection[str] = ()
) -> Iterator[tuple[str, Iterator[tuple[int, list[str]]]]]:
    """Yield each sheet's name and (row number, cell texts) pairs. Numbers in `date_headers` columns become dates."""
    with zipfile.ZipFile(stream) as archive:
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        parts = {
            rel.get("Id"): posixpath.join("xl", rel.get("Target")).lstrip("/")
            for rel in relationships
        }
        shared_strings = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared_strings = list(
                map(
                    _extract_string_text,
                    _iter_children(archive, "xl/sharedStrings.xml", "sst"),
                )
            )
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        uses_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iter(f"{{{_MAIN_NS}}}workbookPr")
        )
        epoch = _DAY_ZERO_1904 if uses_1904 else _DAY_ZERO
        for sheet in workbook.iter(f"{{{_MAIN_NS}}}sheet"):
            rows = _iter_children(
                archive, parts[sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")], "sheetData"
            )
            yield sheet.get("name"), _iter_sheet_rows(
                rows, shared_strings, epoch, date_headers
            )


_DIGESTS_SCHEMA = pa.schema(
    [("workbook", pa.string()), ("sheet", pa.string()), ("digest", pa.string())]
)


def _digest_workbook_batches(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    for batch in batches:
        digest_rows = []
        for path in batch["workbook"].to_pylist():
            with folder.open(path) as stream:
                for name, rows in read_sheets(stream):
                    digest, separator = hashlib.sha256(), ""
                    for _, cells in rows:
                        digest.update((separator + "\x1f".join(cells)).encode())
                        separator = "\x1e"
                    digest_rows.append(
                        {"workbook": path, "sheet": name, "digest": digest.hexdigest()}
                    )
        yield pa.RecordBatch.from_pylist(digest_rows, _DIGESTS_SCHEMA)


def digest_workbooks(workbooks_df: DataFrame, root: str) -> DataFrame:
    """Read workbooks and compute a SHA-256 `digest` per sheet, joining cells with U+001F and rows with U+001E."""
    spark = workbooks_df.sparkSession
    paths_df = workbooks_df.select("workbook").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "workbook"
    )
    return paths_df.mapInArrow(
        partial(_digest_workbook_batches, qualify_location(spark, root)),
        from_arrow_schema(_DIGESTS_SCHEMA),
    )
