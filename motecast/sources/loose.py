"""List and read landed files stored directly in a folder rather than in a table."""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    col,
    is_valid_utf8,
    lit,
    min_by,
    monotonically_increasing_id,
    substr,
    when,
)

from motecast.operators.reshape import union_all
from motecast.scratch import create_local_table
from motecast.sources.filesystem import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_SCHEMA = "path string, content binary, records_before bigint, is_utf8 boolean"


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return relative ``path``, ``bytes`` and ``uri`` for all files under a location, including empty and hidden ones.

    All jobs accept this listing in place of a table of landed files, and open only the files they need.
    """
    folder = Folder(spark, location)
    listing = (
        (file.name, file.size, f"{folder.uri}/{file.name}") for file in folder.files()
    )
    return create_local_table(spark, listing, "path string, bytes bigint, uri string")


def read_listed_files(listing_df: DataFrame, separators: str | None) -> DataFrame:
    """Return ``path`` and ``content`` of the listed files; only file metadata is collected to the driver.

    Uncompressed CSV files that use one of ``separators`` and have one record per line are split into
    chunks, regardless of size, so that tasks can read them in parallel. Each chunk repeats the header, reports
    whether the whole file ``is_utf8``, and numbers its records from ``records_before``. Compressed files and
    files with quoted line breaks are unsplittable and limited to 2 GB.
    """
    spark = listing_df.sparkSession
    files = listing_df.select("path", "bytes", "uri").collect()
    visible_paths = {
        file.uri: file.path
        for file in files
        if file.bytes and not _is_hidden(file.path)
    }
    hidden_or_empty_df = create_local_table(
        spark,
        [(f.path, f.uri) for f in files if f.uri not in visible_paths],
        "path string, uri string",
    )
    sizes = {file.uri: file.bytes for file in files if file.uri not in visible_paths}

    @arrow_udf("binary")
    def read_content(uris: pa.Array) -> pa.Array:
        return pa.array(
            [_read_file_bytes(uri) if sizes[uri] else b"" for uri in uris.to_pylist()],
            pa.binary(),
        )

    dfs = [
        create_local_table(spark, [], _CHUNK_SCHEMA),
        hidden_or_empty_df.select("path", read_content("uri").alias("content")),
    ]
    splittable = (
        _inspect_splittable_files(spark, list(visible_paths), separators)
        if separators and visible_paths
        else {}
    )
    if splittable:
        dfs.append(
            _read_chunks(
                spark,
                {
                    uri: (visible_paths[uri], *metadata)
                    for uri, metadata in splittable.items()
                },
            )
        )
    if unsplittable := [uri for uri in visible_paths if uri not in splittable]:
        root_length = len(unsplittable[0]) - len(visible_paths[unsplittable[0]])
        binary_df = spark.read.format("binaryFile").load(_escape_globs(unsplittable))
        dfs.append(
            binary_df.select(
                substr("path", lit(root_length + 1)).alias("path"), "content"
            )
        )
    return union_all(dfs)


def detect_separator(header_line: str, separators: str) -> str:
    """Return the first of ``separators`` found in the header line, defaulting to the last."""
    return next(
        (separator for separator in separators if separator in header_line),
        separators[-1],
    )


def _is_hidden(path: str) -> bool:
    """Return whether Spark's file sources would skip this file as hidden."""
    return path.rpartition("/")[2].startswith(("_", "."))


def _read_file_bytes(uri: str) -> bytes:
    filesystem, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _escape_globs(uris: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri) for uri in uris]


def _read_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    lines_df = spark.read.text(_escape_globs(uris))
    return lines_df.selectExpr(
        "_metadata.file_path AS uri", "_metadata.file_block_start AS split", "value"
    )


def _inspect_splittable_files(
    spark: SparkSession, uris: Sequence[str], separators: str
) -> dict[str, tuple[bytes, bool]]:
    """Return ``(header, is_utf8)`` by URI for each file that has no multiline quoted fields."""
    line = col("value")

    def all_quotes_closed(separator: str) -> Column:
        field_pattern = f'(?:"(?:[^"]++|"")*+"|(?!")[^{separator}]*+)'
        return bool_and(
            ~line.contains('"')
            | line.rlike(rf"\A{field_pattern}(?:[{separator}]{field_pattern})*+\z")
        )

    lines_by_file = (
        _read_lines(spark, uris)
        .withColumn("number", monotonically_increasing_id())
        .groupBy("uri")
    )
    metadata_df = lines_by_file.agg(
        min_by(line.cast("binary"), when(col("split") == 0, col("number"))).alias(
            "header"
        ),
        bool_and(is_valid_utf8(line)).alias("is_utf8"),
        array(*map(all_quotes_closed, separators)).alias("all_closed"),
    )

    def is_splittable(file: Row) -> bool:
        return file.all_closed[
            separators.index(
                detect_separator(file.header.decode("latin-1"), separators)
            )
        ]

    return {
        unquote(file.uri): (bytes(file.header), file.is_utf8)
        for file in metadata_df.collect()
        if is_splittable(file)
    }


def _read_chunks(
    spark: SparkSession, file_metadata: dict[str, tuple[str, bytes, bool]]
) -> DataFrame:
    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, lines_read = None, 0
        for batch in batches:
            keys = batch["uri"], batch["split"]
            boundaries = pc.indices_nonzero(
                pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys))
            )
            for start, end in pairwise(
                [0, *(index + 1 for index in boundaries.to_pylist()), batch.num_rows]
            ):
                uri, offset = (key[start].as_py() for key in keys)
                if (uri, offset) != current_split:
                    current_split, lines_read = (uri, offset), 0
                path, header, is_utf8 = file_metadata[unquote(uri)]
                lines = [header] * bool(offset or lines_read) + batch["value"][
                    start:end
                ].to_pylist()
                # A split never has more lines than bytes, so numbering from its byte offset preserves record order.
                chunk = {
                    "path": path,
                    "content": b"\n".join(lines),
                    "records_before": offset + lines_read,
                }
                yield pa.RecordBatch.from_pylist([{**chunk, "is_utf8": is_utf8}])
                lines_read += end - start

    lines_df = _read_lines(spark, list(file_metadata)).withColumn(
        "value", col("value").cast("binary")
    )
    return lines_df.mapInArrow(build_chunks, _CHUNK_SCHEMA)
