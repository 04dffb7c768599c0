"""Parse landed CSV files: plain, gzipped or zipped, with varying headers, separators and encodings.

The input is a table of ``path`` and ``content``, or a folder listing. Spark's CSV source is unsuitable
here: it matches columns by position, cannot read ZIP archives, and keeps partial rows from corrupt files.
Executors instead stream each file through Arrow's CSV reader, falling back to Python's for ragged rows, and
return string columns along with a status record for the file. Casting, filtering and joining stay in Spark.
"""

import codecs
import csv
import gzip
import io
import itertools
import lzma
import sys
import unicodedata
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import PurePosixPath
from typing import BinaryIO, NamedTuple, TextIO

import numpy as np
import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from motecast.scratch import materialize_columns
from motecast.sources.loose import read_listed_files, detect_separator

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 1 << 20
_BATCH_ROWS = 10_000
_HEADER_LIST_TYPE = pa.list_(pa.string())
_FILE_STATUS_FIELDS = {
    "raw_headers": _HEADER_LIST_TYPE,
    "headers": _HEADER_LIST_TYPE,
    "problem": pa.string(),
    "n_rows": pa.int64(),
}
_UNPACK_ERRORS = (
    OSError,
    EOFError,
    KeyError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zlib.error,
    zipfile.BadZipFile,
)


def lower_header(raw: str) -> str:
    """Trim and lower-case a header."""
    return raw.strip().lower()


def normalise_header(raw: str) -> str:
    """Convert a header to an ASCII snake_case name such as ``date_de_debut``, stripping accents."""
    underscored = lower_header(raw).translate(str.maketrans(" '", "__", '"'))
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", underscored)))


def plain(path: str, content: bytes) -> BinaryIO:
    """Open an uncompressed file."""
    return io.BytesIO(content)


def gzipped(path: str, content: bytes) -> BinaryIO:
    """Open a single- or multi-member gzip file."""
    return gzip.GzipFile(fileobj=io.BytesIO(content))


def zip_member(name: str) -> Callable[[str, bytes], BinaryIO]:
    """Return an opener for ``name`` in ``<stem>.zip``: under ``<stem>/`` if that folder exists, else at the root."""

    def open_member(path: str, content: bytes) -> BinaryIO:
        archive = zipfile.ZipFile(io.BytesIO(content))
        folder = f"{PurePosixPath(path).stem}/"
        is_nested = any(member.startswith(folder) for member in archive.namelist())
        return archive.open(folder + name if is_nested else name)

    return open_member


class CsvLayout(NamedTuple):
    """Parsing options and file-level validation rules for one CSV format.

    ``separators`` are tried in order against the header line; the last is the default.
    ``fallback`` is the encoding and error handler for non-UTF-8 files; None rejects them.
    """

    columns: Sequence[str]
    required: Sequence[str] = ()
    unpack: Callable[[str, bytes], BinaryIO] = plain
    header_name: Callable[[str], str] = str
    separators: str = ","
    fallback: tuple[str, str] | None = ("utf-8", "replace")
    unique_headers: bool = True


class ParsedFiles:
    """Parsed rows and per-file validation status for one or more layouts, computed in a single scan."""

    def __init__(self, files: DataFrame, *layouts: CsvLayout) -> None:
        if "uri" in files.columns:
            is_plain = len(layouts) == 1 and layouts[0].unpack is plain
            contents_df = read_listed_files(
                files, layouts[0].separators if is_plain else None
            )
        else:
            # One row group may hold many files; rebalance to distribute them across tasks by size.
            contents_df = files.select("path", "content").hint("rebalance", "path")
        data_fields = {
            name: pa.string() for layout in layouts for name in layout.columns
        }
        schema = pa.schema(
            {
                "layout": pa.int64(),
                "path": pa.string(),
                "record": pa.int64(),
                **_FILE_STATUS_FIELDS,
                **data_fields,
            }
        )

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            csv.field_size_limit(2**31 - 1)
            chunks = (
                batch.slice(index, 1).to_pylist()[0]
                for batch in batches
                for index in range(batch.num_rows)
            )
            parsed_batches = (
                _build_record_batch(
                    schema, layout=layout_index, path=chunk["path"], **columns
                )
                for chunk in chunks
                for layout_index, layout in enumerate(layouts)
                for columns in _parse_file(layout, **chunk)
            )
            return _coalesce_batches(parsed_batches)

        self._layouts = layouts
        self._parsed = materialize_columns(
            contents_df.mapInArrow(parse_batches, from_arrow_schema(schema))
        )

    def rows(self, layout: int = 0) -> DataFrame:
        """Return ``path``, ``record`` and the string columns of the accepted files for the given layout index.

        ``record`` increases within a file. Columns are matched by header; missing columns and empty fields are null.
        """
        records_df = self._parsed.where((col("layout") == layout) & (col("record") > 0))
        return records_df.select("path", "record", *self._layouts[layout].columns)

    def verdicts(self, layout: int = 0) -> DataFrame:
        """Return each file's ``raw_headers``, ``headers``, rejection reason (``problem``) if any, and ``n_rows``."""
        status_df = self._parsed.where((col("layout") == layout) & (col("record") == 0))
        return status_df.groupBy("path", "raw_headers", "headers", "problem").agg(
            F.sum("n_rows").alias("n_rows")
        )


def _parse_file(
    layout: CsvLayout,
    path: str,
    content: bytes,
    records_before: int | None = None,
    is_utf8: bool | None = None,
) -> Iterator[dict]:
    """Yield a dict of columns for each batch of rows, followed by the file's status as record 0."""

    def build_status(
        problem: str | None,
        raw_headers: Sequence[str] = (),
        headers: Sequence[str] = (),
        n_rows: int = 0,
    ):
        return {
            "record": [0],
            "raw_headers": raw_headers,
            "headers": headers,
            "problem": problem,
            "n_rows": n_rows,
        }

    def open_stream() -> BinaryIO:
        stream = layout.unpack(path, content)
        if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
            stream.seek(0)
        return stream

    try:
        is_utf8 = _is_utf8(layout.unpack(path, content)) if is_utf8 is None else is_utf8
    except _UNPACK_ERRORS as error:
        yield build_status(f"cannot be unpacked: {error}")
        return
    if (codec := ("utf-8", "strict") if is_utf8 else layout.fallback) is None:
        yield build_status("is not UTF-8")
        return
    lines = io.TextIOWrapper(open_stream(), *codec, newline="")
    header_line = lines.readline()
    separator = detect_separator(header_line, layout.separators)
    raw_headers = next(csv.reader([header_line], delimiter=separator))
    headers = [layout.header_name(raw) for raw in raw_headers]
    header_error, n_rows = (
        _find_header_error(list(itertools.compress(headers, raw_headers)), layout),
        0,
    )
    if not header_error and (
        positions := {
            name: headers.index(name) for name in layout.columns if name in headers
        }
    ):
        for columns in _read_columns(
            open_stream(), lines, separator, len(headers), list(positions.values())
        ):
            first_record = (records_before or 0) + n_rows + 1
            yield {
                "record": np.arange(first_record, first_record + len(columns[0])),
                **dict(zip(positions, columns)),
            }
            n_rows += len(columns[0])
    yield build_status(header_error, raw_headers, headers, n_rows)


def _read_columns(
    stream: BinaryIO,
    lines: TextIO,
    separator: str,
    n_columns: int,
    positions: Sequence[int],
) -> Iterator[list[pa.Array]]:
    """Read column batches from ``stream`` with Arrow; on a parse error, resume from ``lines`` with Python's reader."""
    names = [str(position) for position in range(n_columns)]
    rows_read = 0
    options = (
        pa_csv.ReadOptions(
            use_threads=False, skip_rows=1, column_names=names, encoding=lines.encoding
        ),
        pa_csv.ParseOptions(delimiter=separator, newlines_in_values=True),
        pa_csv.ConvertOptions(
            include_columns=[names[position] for position in positions],
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    try:
        for batch in pa_csv.open_csv(stream, *options):
            yield batch.columns
            rows_read += batch.num_rows
    except pa.ArrowInvalid:
        records = itertools.islice(
            filter(None, csv.reader(lines, delimiter=separator)), rows_read, None
        )
        while chunk := [
            record + [""] * (n_columns - len(record))
            for record in itertools.islice(records, _BATCH_ROWS)
        ]:
            yield [
                pa.array([record[position] or None for record in chunk], pa.string())
                for position in positions
            ]


def _build_record_batch(
    schema: pa.Schema, record: Sequence[int], **columns: object
) -> pa.RecordBatch:
    """Build a record batch from arrays and scalars. Scalars repeat for every row; omitted columns are null."""

    def build_column(field: pa.Field) -> pa.Array:
        value = (
            pa.array(record, field.type)
            if field.name == "record"
            else columns.get(field.name)
        )
        if value is None:
            return pa.nulls(len(record), field.type)
        return (
            value
            if isinstance(value, pa.Array)
            else pa.repeat(pa.scalar(value, field.type), len(record))
        )

    return pa.record_batch(list(map(build_column, schema)), schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files to reduce per-batch transfer overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _is_utf8(stream: BinaryIO) -> bool:
    """Return whether a stream is valid UTF-8. Always reads to EOF to detect corruption before any row is used."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_valid = True
    while True:
        block = stream.read(_BLOCK_BYTES)
        try:
            decoder.decode(block, final=not block)
        except UnicodeDecodeError:
            is_valid = False
        if not block:
            return is_valid


def _find_header_error(headers: list[str], layout: CsvLayout) -> str | None:
    if missing_columns := [name for name in layout.required if name not in headers]:
        return f"lacks the columns {', '.join(missing_columns)}"
    if layout.unique_headers and len(set(headers)) < len(headers):
        return "names a column twice"
    return None
