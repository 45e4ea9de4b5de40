"""Parse semicolon-delimited text without letting a malformed record corrupt other records.

After an unclosed quote, a standard CSV parser consumes everything up to the next quote, even across records. This
module reads lines instead. A line with an odd number of quotes is merged with the lines through the next such line
only if they form one correctly quoted record. Otherwise it remains a separate record and is flagged as malformed.

A record spans at most ``MAX_LINES_PER_RECORD`` lines, so a task can parse its whole input split except the head and
tail. These boundary fragments are later merged with those of adjacent splits, so one file can be read in parallel.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.runtime import configure_worker_import_path

MAX_LINES_PER_RECORD = 256
LINE_OPTIONS = {"lineSep": "\n"}

# ``record`` holds a complete record or, if ``split_start`` is set, unresolved boundary lines from that split.
_FRAGMENT_SCHEMA = "path string, file_name string, split_start long, record binary"
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_EMPTY_LINES = pa.array([], pa.binary())


def split_records(
    lines_df: DataFrame, width: int, name_of: Callable[[str], str]
) -> DataFrame:
    """Group a text source's lines into records of ``width`` fields and unresolved split boundary fragments.

    ``name_of`` maps a file URI to its ``file_name``. Each file's header is dropped. Files read as a single split
    produce no boundary fragments.
    """
    configure_worker_import_path()
    with_metadata_df = lines_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_start + _metadata.file_block_length >= _metadata.file_size AS is_last",
        "binary(value) AS line",
    )
    return with_metadata_df.mapInArrow(
        partial(_read_splits, width=width, name_of=name_of), _FRAGMENT_SCHEMA
    )


def merge_split_boundaries(boundaries_df: DataFrame, width: int) -> DataFrame:
    """Reassemble records from boundary fragments, which hold a few hundred lines per input split."""

    def merge_fragments(file_fragments: pa.Table) -> pa.Table:
        lines = pc.split_pattern(
            file_fragments.sort_by("split_start")["record"].combine_chunks(), "\n"
        ).flatten()
        path, name = (
            file_fragments[column][0].as_py() for column in ("path", "file_name")
        )
        return pa.table(
            _build_fragment_batch(path, name, _assemble_records(lines, width))
        )

    return (
        boundaries_df.select("path", "file_name", "split_start", "record")
        .groupBy("path")
        .applyInArrow(merge_fragments, _FRAGMENT_SCHEMA)
    )


def parse_fields(
    records: DataFrame, columns: Sequence[str], encoding: str
) -> DataFrame:
    """Parse records into ``columns``, add the decoded ``raw_record`` and ``damage``, and drop blank lines.

    ``damage`` is 'open_quote' if a quoted value is not properly closed, otherwise 'surplus_fields' if there are
    more fields than columns, otherwise null. Missing trailing fields are null.
    """
    decoded = (
        F.make_valid_utf8(F.col("record").cast("string"))
        if encoding == "UTF-8"
        else F.decode("record", encoding)
    )
    raw = F.col("raw_record")
    terminated = F.concat("raw_record", F.lit(";"))
    has_quotes = raw.contains('"')
    fields = F.when(
        has_quotes,
        F.regexp_extract_all(terminated, F.lit(f"({_QUOTED_FIELD_PATTERN}|[^;]*+);")),
    ).otherwise(F.split(raw, ";"))
    has_unclosed_quote = has_quotes & ~terminated.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!")[^;]*+);)*+\z'
    )
    parse_error = F.when(has_unclosed_quote, "open_quote").when(
        F.size("_fields") > len(columns), "surplus_fields"
    )

    parsed_columns = {}
    for index, name in enumerate(columns):
        field = F.get("_fields", index)
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        parsed_columns[name] = F.when(
            field.startswith('"') & field.endswith('"'), unquoted
        ).otherwise(field)
    return (
        records.filter("split_start IS NOT NULL OR record NOT IN (X'', X'0D')")
        .withColumn("raw_record", F.rtrim(decoded, F.lit("\r")))
        .withColumn("_fields", fields)
        .withColumns({**parsed_columns, "damage": parse_error})
        .drop("_fields")
    )


def _read_splits(
    batches: Iterator[pa.RecordBatch], width: int, name_of: Callable[[str], str]
) -> Iterator[pa.RecordBatch]:
    for (path, split_start, is_last_split), chunks in groupby(
        _group_lines_by_split(batches), key=itemgetter(0)
    ):
        build_batch = partial(_build_fragment_batch, path, name_of(path))
        buffer = _EMPTY_LINES
        head = _EMPTY_LINES
        at_record_start = split_start == 0
        for chunk_index, (_, lines) in enumerate(chunks):
            buffer = pa.concat_arrays(
                [
                    buffer,
                    _drop_header(lines) if split_start == chunk_index == 0 else lines,
                ]
            )
            if len(record_starts := _find_record_boundaries(buffer, width)):
                first = 0 if at_record_start else record_starts[0]
                if not at_record_start:
                    # Pad with blank lines so the head's last records cannot merge with the tail appended later.
                    head = pa.concat_arrays(
                        [buffer[:first], pa.repeat(b"", MAX_LINES_PER_RECORD)]
                    )
                    at_record_start = True
                yield build_batch(
                    _assemble_records(buffer[first : record_starts[-1]], width)
                )
                buffer = buffer[record_starts[-1] :]
        if at_record_start and is_last_split:
            yield build_batch(_assemble_records(buffer, width))
            buffer = _EMPTY_LINES
        if boundary_lines := [*head.to_pylist(), *buffer.to_pylist()]:
            yield build_batch(pa.array([b"\n".join(boundary_lines)]), split_start)


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield (split key, lines) pairs in input order, with each chunk of lines coming from a single split."""
    for batch in batches:
        path, split_start, is_last_split, lines = batch.columns
        split_changed = pc.or_(
            pc.not_equal(path[1:], path[:-1]),
            pc.not_equal(split_start[1:], split_start[:-1]),
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
        ):
            yield (
                path[start].as_py(),
                split_start[start].as_py(),
                is_last_split[start].as_py(),
            ), lines[start:end].cast(pa.binary())


def _drop_header(lines: pa.Array) -> pa.Array:
    """Drop the header. A carriage return also ends it, so a file with CR-only line endings is not dropped entirely."""
    return pa.concat_arrays(
        [pa.array([lines[0].as_py().partition(b"\r")[2]]), lines[1:]]
    )


def _find_multiline_records(
    lines: pa.Array, width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the first line index, last line index and text of each correctly quoted multiline record.

    Two lines that are each truncated after an opening quote can look like one record with missing fields. Such a
    record is therefore accepted only if it has fewer delimiters, including quoted ones, than a complete line.
    """
    field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|[^;"\n]*+);'.encode()
    for first, last in pairwise(
        np.flatnonzero(pc.count_substring(lines, '"').to_numpy() % 2).tolist()
    ):
        if last - first < MAX_LINES_PER_RECORD:
            record = b"\n".join(lines[first : last + 1].to_pylist())
            terminated = record.rstrip(b"\r") + b";"
            is_well_formed = re.fullmatch(b"(?:%b)++" % field_pattern, terminated)
            if is_well_formed and (
                len(re.findall(field_pattern, terminated)) >= width
                or terminated.count(b";") < width
            ):
                yield first, last, record


def _assemble_records(lines: pa.Array, width: int) -> pa.Array:
    """Assemble ``lines`` into records. The first line must be the start of a record."""
    is_record_start = np.ones(len(lines), bool)
    is_multiline = np.zeros(len(lines), bool)
    multiline_records = []
    for first, last, record in _find_multiline_records(lines, width):
        if is_record_start[first]:
            is_record_start[first + 1 : last + 1], is_multiline[first] = False, True
            multiline_records.append(record)
    return (
        pc.replace_with_mask(
            lines, is_multiline, pa.array(multiline_records, lines.type)
        ).filter(is_record_start)
        if multiline_records
        else lines
    )


def _find_record_boundaries(lines: pa.Array, width: int) -> np.ndarray:
    """Return the indices of lines that start a record regardless of what precedes or follows ``lines``."""
    is_record_start = np.zeros(len(lines), bool)
    is_record_start[MAX_LINES_PER_RECORD:-MAX_LINES_PER_RECORD] = True
    for first, last, _ in _find_multiline_records(lines, width):
        is_record_start[first + 1 : last + 1] = False
    return np.flatnonzero(is_record_start)


def _build_fragment_batch(
    path: str, name: str, records: pa.Array, split_start: int | None = None
) -> pa.RecordBatch:
    constants = {
        "path": path,
        "file_name": name,
        "split_start": pa.scalar(split_start, pa.int64()),
    }
    columns = {
        column: pa.repeat(value, len(records)) for column, value in constants.items()
    }
    return pa.record_batch({**columns, "record": records})
