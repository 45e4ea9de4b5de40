"""Reader for landed ``.xlsx`` workbooks, for which Spark has no built-in data source.

Each workbook is parsed by a single task. The format itself limits a sheet to 1,048,576 rows.
"""

import io
import sys
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from string import ascii_uppercase, digits
from xml.etree import ElementTree
from zipfile import ZipFile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Excel stores timestamps as the number of days since this epoch.
EXCEL_EPOCH = datetime(1899, 12, 30)

_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"

# Pickle the helpers below by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(
    spark: SparkSession,
    paths: Sequence[str],
    sheet_name: str,
    columns: Sequence[str],
    times: Sequence[str] = (),
) -> DataFrame:
    """Read the rows below the header as strings, map them to ``columns`` by position, and add ``file_name``.

    Falls back to the first sheet if ``sheet_name`` is missing. Numbers in ``times`` columns become timestamp strings.
    """
    timestamp_flags = [name in times for name in columns]

    def parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content in batch.itertuples(index=False):
                rows = _read_sheet_rows(
                    ZipFile(io.BytesIO(content)), sheet_name, timestamp_flags
                )
                yield pd.DataFrame(rows, columns=list(columns), dtype=object).iloc[
                    1:
                ].assign(file_name=file_name)

    files_df = spark.read.format("binaryFile").load(list(paths))
    schema = ", ".join(f"{name} string" for name in (*columns, "file_name"))
    return files_df.select(
        F.substring_index("path", "/", -1).alias("name"), "content"
    ).mapInPandas(parse_workbooks, schema)


def _read_sheet_rows(
    workbook: ZipFile, sheet_name: str, timestamp_flags: list[bool]
) -> Iterator[list[str]]:
    """Yield the leading cells of each non-blank row, looked up by column letter since empty cells may be omitted."""
    has_shared_strings = _SHARED_STRINGS_PATH in workbook.namelist()
    shared_strings = (
        [
            _extract_text(entry)
            for entry in ElementTree.fromstring(workbook.read(_SHARED_STRINGS_PATH))
        ]
        if has_shared_strings
        else []
    )
    for _, row in ElementTree.iterparse(
        workbook.open(_get_sheet_path(workbook, sheet_name))
    ):
        if row.tag.endswith("}row"):
            cells = {
                cell.get("r", letter).rstrip(digits): cell
                for letter, cell in zip(ascii_uppercase, row)
            }
            values = [
                _parse_cell_value(cells.get(letter), shared_strings, is_timestamp)
                for letter, is_timestamp in zip(ascii_uppercase, timestamp_flags)
            ]
            row.clear()
            if any(values):
                yield values


def _get_sheet_path(workbook: ZipFile, sheet_name: str) -> str:
    sheets = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        ".//{*}sheet"
    )
    selected_sheet = next(
        (sheet for sheet in sheets if sheet.get("name") == sheet_name), sheets[0]
    )
    rel_id = next(
        value
        for attribute, value in selected_sheet.items()
        if attribute.endswith("}id")
    )
    target = (
        ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
        .find(f"*[@Id='{rel_id}']")
        .get("Target")
    )
    return target[1:] if target.startswith("/") else f"xl/{target}"


def _parse_cell_value(
    cell: ElementTree.Element | None, shared_strings: list[str], is_timestamp: bool
) -> str:
    if cell is None:
        return ""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if not raw_value:
        return _extract_text(cell)
    if (
        cell_type == "n"
        and is_timestamp
        and 0 <= float(raw_value) < (datetime.max - EXCEL_EPOCH).days
    ):
        return str(EXCEL_EPOCH + timedelta(seconds=round(float(raw_value) * 86_400)))
    return shared_strings[int(raw_value)] if cell_type == "s" else raw_value


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(node.text or "" for node in element.iterfind(".//{*}t"))
