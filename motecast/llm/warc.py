"""Write pages as WARC transactions, read WARC records, and assemble records into captures."""

import functools
import string
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motecast.concurrency import run_concurrently
from motecast.llm import warc_format
from motecast.llm.batches import MAX_CHUNK_BYTES, split_batches
from motecast.llm.keys import (
    select_id_and_content,
    join_skewed_groups,
    build_star_edges,
)
from motecast.operators.joins import Lookup
from motecast.scratch import materialize, materialize_columns
from motecast.sources.filesystem import Folder

ARCHIVE_BYTES = 128 << 20
DAMAGED = "damaged"
RECORD_SCHEMA = """
    archive string, position long, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, stated_digest string, head string,
    payload_bytes long, payload_digest string, payload binary"""

_MAIN_TYPES = ("response", "revisit", "resource")


@dataclass(frozen=True)
class _CrawlWriter:
    """Serializes the records of one run. Record ids derive from page ids, so task retries write identical bytes."""

    namespace: uuid.UUID
    date: str
    gzip_level: int

    def record_id(self, page_id: int, role: str) -> str:
        return f"<{uuid.uuid5(self.namespace, f'{page_id}/{role}').urn}>"

    def transaction(
        self, page_id: int, url: str | None, payload: bytes, original_id: int | None
    ) -> bytes:
        uri = quote(url or "about:blank", safe=string.punctuation)
        host, _, path = uri.partition("://")[2].partition("#")[0].partition("/")
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        main = {
            "WARC-Type": "response" if original_id is None else "revisit",
            "WARC-Payload-Digest": f"sha1:{warc_format.base32_sha1(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original_id is not None:
            main |= {
                "WARC-Profile": warc_format.REVISIT_PROFILE,
                "WARC-Refers-To": self.record_id(original_id, "main"),
            }
        link = {"WARC-Concurrent-To": self.record_id(page_id, "main")}
        request = {
            "WARC-Type": "request",
            **link,
            "Content-Type": "application/http; msgtype=request",
        }
        metadata = {
            "WARC-Type": "metadata",
            **link,
            "Content-Type": "application/warc-fields",
        }
        records = [
            (
                "request",
                request,
                f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
            ),
            ("main", main, head.encode() + (payload if original_id is None else b"")),
            ("metadata", metadata, f"page-id: {page_id}\r\n".encode()),
        ]
        common_headers = {"WARC-Date": self.date, "WARC-Target-URI": uri}
        serialized = b""
        for role, record_headers, block in records:
            headers = {
                "WARC-Record-ID": self.record_id(page_id, role),
                **common_headers,
                **record_headers,
            }
            serialized += warc_format.serialize_record(headers, block, self.gzip_level)
        return serialized


def write_archives(
    pages: DataFrame,
    location: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 4,
) -> None:
    """Write a request, a response and a metadata record for each page to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded page, or empty if the page is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id gets the response, and the others get a revisit
    record that refers to it. The id is stored in the metadata field ``page-id``. A null or empty URL is written
    as ``about:blank``, and whitespace and non-ASCII characters in URLs are percent-encoded.

    Rows with a null id are dropped, duplicate ids keep the maximum (payload, URL) pair, and other columns are
    ignored. Each archive holds about ``archive_bytes`` of page data. Files are committed by Spark's own writer,
    so a failed task leaves no partial output.
    """
    payload = coalesce(col(html_col), lit("")).cast("binary")
    content = struct(payload.alias("payload"), col(url_col).alias("url"))
    unique_pages = select_id_and_content(
        pages.select(col(id_col).alias("id"), content.alias("page")), "id", "page"
    )
    unique_pages = unique_pages.select("id", "content.url", "content.payload")
    revisit_candidates = unique_pages.where(
        octet_length("payload") >= min_revisit_bytes
    )
    digests = materialize(
        revisit_candidates.select("id", unhex(sha2("payload", 256)).alias("digest"))
    )
    revisits = Lookup(build_star_edges(digests, "digest"))
    crawl_writer = _CrawlWriter(
        uuid.uuid4(),
        datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        gzip_level,
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            serialized = b"".join(
                map(
                    crawl_writer.transaction,
                    *(column.to_pylist() for column in batch.columns),
                )
            )
            yield pa.record_batch({"value": [serialized[:-1]]})

    # The text writer passes bytes through, and its line separator restores the NUL stripped from each chunk.
    chunks = unique_pages.join(revisits.hinted, "id", "left").mapInArrow(
        serialize, "value binary"
    )
    writer = chunks.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, archive_bytes // MAX_CHUNK_BYTES)).text(
        location, "none", "\0"
    )
    folder = Folder(pages.sparkSession, location)
    renames = {
        name: name.removesuffix(".txt") + ".warc.gz"
        for name in folder.glob("part-*.txt")
    }
    run_concurrently(
        pages.sparkSession,
        (functools.partial(folder.move, *pair) for pair in renames.items()),
    )


def read_records(
    spark: SparkSession, location: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``location`` into one ``RECORD_SCHEMA`` row per record.

    ``head`` holds an HTTP message's start line and headers, or the text of a WARC fields block.
    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read, regardless of ``keep_payloads``.
    A corrupt archive's records end with a row of type ``DAMAGED``, with the error message in ``head``. Each
    task holds one whole archive in memory, still compressed.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for position, row in enumerate(
                    _record_rows(
                        memoryview(content.as_buffer()).cast("B"), keep_payloads
                    )
                ):
                    rows.append({"archive": path, "position": position, **row})
                    buffered_bytes += 256 + len(row.get("payload") or b"")
                    if buffered_bytes > MAX_CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join records into one row per capture: ``capture_id``, ``response``, ``requests``, ``metadata`` and ``others``.

    ``response`` is a response, revisit or resource record. Other records are attached by following
    WARC-Concurrent-To links in either direction for up to two hops, including across archives; ties go to
    the smallest capture id. An unmatched record becomes its own capture with a null ``response``. Records are
    deduplicated by id, falling back to archive path and position when the id is null.
    """
    record = struct(*StructType.fromDDL(RECORD_SCHEMA).names)
    record_key = coalesce("record_id", concat_ws("#", "archive", "position"))
    deduped = materialize_columns(
        records.groupBy(record_key.alias("id")).agg(F.min(record).alias("record"))
    )
    is_main = coalesce(col("record.record_type").isin(*_MAIN_TYPES), lit(False))
    responses = deduped.where(is_main).select(
        col("id").alias("capture_id"), col("record").alias("response")
    )

    links = deduped.select(
        "id", is_main.alias("is_main"), explode("record.concurrent_to").alias("other")
    )
    related = deduped.where(~is_main).join(
        _resolve_capture_ids(links, responses.select("capture_id")), "id", "left"
    )
    related_by_capture = related.groupBy(
        coalesce("capture_id", "id").alias("capture_id")
    ).agg(sort_array(collect_list("record")).alias("companions"))

    def filter_by_type(predicate: Callable[[Column], Column]) -> Column:
        related_records = coalesce("companions", array())
        return F.filter(
            related_records,
            lambda item: predicate(coalesce(item["record_type"], lit(""))),
        )

    return responses.join(related_by_capture, "capture_id", "full").select(
        "capture_id",
        "response",
        filter_by_type(lambda record_type: record_type == "request").alias("requests"),
        filter_by_type(lambda record_type: record_type == "metadata").alias("metadata"),
        filter_by_type(
            lambda record_type: ~record_type.isin("request", "metadata")
        ).alias("others"),
    )


def resolve_revisits(captures: DataFrame, value_expr: Column) -> DataFrame:
    """Add ``original``: ``value_expr`` evaluated on the referenced capture for revisits, otherwise on the row itself.

    It is null if a revisit's referenced response is missing from ``captures``. ``captures`` is scanned several times.
    """
    df = captures.drop("original")
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    revisits = df.where(is_revisit).select(
        struct("*").alias("row"),
        col("capture_id").alias("id"),
        col("response.refers_to").alias("target"),
    )
    originals = df.where(~is_revisit).select(
        col("capture_id").alias("target"), value_expr.alias("original")
    )
    targets = (
        revisits.groupBy("target")
        .agg(count("*").alias("size"))
        .join(originals, "target", "left")
    )
    resolved = join_skewed_groups(
        revisits, materialize(targets), "target", "left"
    ).select("row.*", "original")
    return (
        df.where(~is_revisit).withColumn("original", value_expr).unionByName(resolved)
    )


def metadata_field(name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records, or null if it is absent."""
    pattern = rf"(?im)^\Q{name}\E:[ \t]*(.*)$"
    return get(regexp_extract_all(array_join("metadata.head", "\n"), lit(pattern)), 0)


def _resolve_capture_ids(declared_links: DataFrame, captures: DataFrame) -> DataFrame:
    """Map each related record's ``id`` to a ``capture_id`` by following the declared links to ``other`` records."""
    outgoing = declared_links.where("NOT is_main").join(
        captures, col("other") == col("capture_id"), "left"
    )
    outgoing = outgoing.select("id", "other", "capture_id")
    incoming = declared_links.where("is_main").select(
        col("other").alias("id"), col("id").alias("capture_id")
    )
    links = materialize_columns(
        outgoing.unionByName(incoming, allowMissingColumns=True)
    )
    direct = (
        links.dropna(subset="capture_id")
        .groupBy("id")
        .agg(F.min("capture_id").alias("capture_id"))
    )

    unresolved_links = links.where("capture_id IS NULL").select("id", "other")
    neighbours = unresolved_links.union(unresolved_links.select("other", "id"))
    indirect = neighbours.join(direct.withColumnRenamed("id", "other"), "other").join(
        direct, "id", "left_anti"
    )
    return direct.union(indirect.groupBy("id").agg(F.min("capture_id")))


def _record_rows(archive: memoryview, keep_payloads: bool) -> Iterator[dict]:
    try:
        for headers, block in warc_format.parse_records(archive):
            header_map = dict(headers)
            media_type, head, payload = (
                header_map.get("content-type", "").lower(),
                None,
                block,
            )
            if media_type.startswith("application/http"):
                head, payload = warc_format.split_http(block)
            elif media_type.startswith("application/warc-fields"):
                head, payload = block.decode(errors="replace"), b""
            yield {
                "record_id": header_map.get("warc-record-id"),
                "record_type": header_map.get("warc-type"),
                "target_uri": header_map.get("warc-target-uri"),
                "date": header_map.get("warc-date"),
                "concurrent_to": [
                    value for name, value in headers if name == "warc-concurrent-to"
                ],
                "refers_to": header_map.get("warc-refers-to"),
                "stated_digest": header_map.get("warc-payload-digest"),
                "head": head,
                "payload_bytes": len(payload),
                "payload_digest": warc_format.base32_sha1(payload),
                "payload": payload if keep_payloads else None,
            }
    except warc_format.CorruptArchiveError as error:
        yield {"record_type": DAMAGED, "head": str(error)}
