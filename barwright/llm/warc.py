"""Write pages to WARC archives, read archives, and group their records into captures."""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    md5,
    octet_length,
    pmod,
    sha1,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.filesystem import Folder, escape_glob
from barwright.llm.frames import MAX_BROADCAST_BYTES, add_columns, materialize_with_size
from barwright.llm.warc_format import (
    Record,
    serialize_gzip_record,
    payload_digest,
    read_records,
)
from barwright.operators.salting import (
    join_salted_aggregates,
    join_with_salting,
    aggregate_with_salts,
)
from barwright.workspace import checkpoint

RECORD_SCHEMA = """file string, number long, record_id string, record_type string, date string, target_uri string,
    concurrent_to array<string>, refers_to string, http_status int, http_headers string, fields map<string, string>,
    payload_digest string, payload_bytes long, payload binary"""

# Record types that represent the fetched content. A capture's other records only describe it.
PRIMARY_TYPES = ("response", "revisit", "resource")

CAPTURES_PER_FILE = 5000
MAX_RECORDS_PER_ROW = 1000

# Spark loads archives up to this size in full, from any file system it supports. PyArrow streams larger ones.
MAX_WHOLE_FILE_BYTES = 32 << 20

_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%!#$&'()*+,/:;=?@[]"
_URI_PARTS = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    captures_per_file: int = CAPTURES_PER_FILE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> None:
    """Write pages (page_id, url, html) as ``.warc.gz`` files to ``folder``, which must not already exist.

    Each page produces a response with its UTF-8 HTML, a request, and a metadata record with its ``page-id``.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is stored in full
    and the others become revisit records that refer to it. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and a null ID sorts lowest and is omitted from the metadata. Record IDs are derived
    from the page, so task retries write identical bytes and duplicate rows write the same capture twice.
    """
    html = coalesce("html", lit(""))
    pages_df = pages.select(
        col("page_id").cast("long"),
        "url",
        html.alias("text"),
        sha1(html).alias("digest"),
    )
    pages_df = pages_df.withColumn(
        "name", md5(to_json(struct("page_id", "url", "digest")))
    )
    dedup_candidates = pages_df.where(octet_length("text") >= min_revisit_bytes).drop(
        "text"
    )
    original = F.max(struct("page_id", "name", "url")).alias("original")
    duplicates = aggregate_with_salts(
        dedup_candidates, ["digest"], "name", original, count("*").alias("copies")
    ).where("copies > 1")
    duplicates, size_bytes = materialize_with_size(
        duplicates.drop("copies"), coalesce(octet_length("original.url"), lit(0)) + 160
    )
    if size_bytes <= max_broadcast_bytes:
        pages_df = pages_df.join(broadcast(duplicates), "digest", "left")
    else:
        pages_df = join_salted_aggregates(
            pages_df, duplicates, ["digest"], "name", "left"
        )

    warc_date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    input_cols = ["page_id", "name", "url", "text", "original"]

    def serialize_batch(batch: pa.RecordBatch) -> list[list[bytes]]:
        return [
            [
                _strip_final_zero_byte(_serialize_capture(warc_date, *page))
                for page in zip(*(batch[name].to_pylist() for name in input_cols))
            ]
        ]

    # Spark's text writer leaves bytes unchanged and provides its commit protocol and file system support.
    lines = add_columns(
        pages_df.select("digest", *input_cols),
        serialize_batch,
        "line binary",
        input_cols,
        input_cols,
    )
    writer = lines.select(col("line").cast("string")).write.option(
        "maxRecordsPerFile", captures_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    output = Folder(pages.sparkSession, folder)
    output.rename_all(
        {
            name: name.removesuffix(".txt") + ".warc.gz"
            for name in output.names("part-*.txt")
        }
    )


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path`` into a DataFrame with `RECORD_SCHEMA`.

    ``payload_digest`` and ``payload_bytes`` are computed from the payload, but the ``payload`` column is null
    unless ``payloads`` is true. Revisit records have their declared digest and a null size. A corrupt file
    yields the records before the corruption, followed by one record of type ``damaged``.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            with _open(**file) as stream:
                for record_index, record in enumerate(read_records(stream)):
                    rows.append(
                        {
                            "file": file["path"],
                            "number": record_index,
                            **_record_to_row(record, payloads),
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(record.block) + 1000
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob(path))
    is_small = col("length") <= max_whole_file_bytes
    large_files = files.where(~is_small).select("path", lit(None).cast("binary"))
    return (
        files.where(is_small)
        .select("path", "content")
        .union(large_files)
        .mapInArrow(parse_archives, RECORD_SCHEMA)
    )


def assemble_captures(
    records: DataFrame, max_records_per_row: int = MAX_RECORDS_PER_ROW
) -> DataFrame:
    """Group records into one nested row per capture.

    The output columns are ``capture_id``, ``part``, ``primary``, ``requests``, ``metadata`` and ``others``.

    A capture is a primary record (response, revisit or resource) plus the records transitively linked to it
    by ``concurrent_to``, in either direction and across files. A record linked to several primaries is assigned
    to the nearest, with ties broken by lowest ID. A record linked to none becomes a capture without a primary.
    Records are deduplicated by ID, keeping the first, and missing IDs are built from the file and position.
    Captures with more than ``max_records_per_row`` records are split across rows, with the primary in ``part`` 0.
    """
    fallback_id = concat_ws("#", "file", "number")
    records = records.select(*StructType.fromDDL(RECORD_SCHEMA).names)
    records = checkpoint(
        records.withColumn("record_id", coalesce("record_id", fallback_id))
    )
    assignments = _propagate_capture_ids(records)
    num_parts = ceil(count("*") / max_records_per_row).alias("parts")
    large_captures = aggregate_with_salts(
        assignments, ["capture_id"], "record_id", num_parts
    ).where("parts > 1")
    assignments = join_salted_aggregates(
        assignments, large_captures, ["capture_id"], "record_id", "left"
    )

    is_first = expr(
        "row_number() OVER (PARTITION BY record_id ORDER BY file, number) = 1"
    )
    capture_records = (
        records.withColumn("first", is_first)
        .where("first")
        .join(assignments, "record_id", "left")
    )
    capture_records = capture_records.select(
        coalesce("capture_id", "record_id").alias("capture_id"),
        coalesce(pmod(xxhash64("record_id"), "parts"), lit(0))
        .cast("int")
        .alias("part"),
        struct(*records.columns).alias("record"),
    )
    sorted_records = array_sort(
        collect_list("record"),
        lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1),
    )

    def filter_by_type(*types: str, include: bool = True) -> Column:
        return F.filter(
            "records",
            lambda record: coalesce(record.record_type.isin(*types), lit(False))
            == include,
        )

    return (
        capture_records.groupBy("capture_id", "part")
        .agg(sorted_records.alias("records"))
        .select(
            "capture_id",
            "part",
            get(filter_by_type(*PRIMARY_TYPES), 0).alias("primary"),
            filter_by_type("request").alias("requests"),
            filter_by_type("metadata").alias("metadata"),
            filter_by_type(*PRIMARY_TYPES, "request", "metadata", include=False).alias(
                "others"
            ),
        )
    )


def page_index(captures: DataFrame) -> DataFrame:
    """Build an index with one row per capture written by `write_archives`.

    For revisits, ``payload_bytes`` and ``refers_to`` are the size and page ID of the original response.
    """
    pages = captures.where(col("primary").isNotNull()).select(
        "capture_id",
        get("metadata", 0)["fields"]["page-id"].try_cast("long").alias("page_id"),
        *(
            f"primary.{name}"
            for name in ("payload_bytes", "payload_digest", "record_type", "refers_to")
        ),
        col("primary.target_uri").alias("url"),
        (1 + size("requests") + size("metadata") + size("others")).alias("n_records"),
    )
    pages = checkpoint(
        pages.withColumn("response_id", coalesce("refers_to", "capture_id")).drop(
            "refers_to"
        )
    )
    responses = pages.selectExpr(
        "capture_id AS response_id",
        "page_id AS response_page",
        "payload_bytes AS full_bytes",
    )
    revisited_ids = aggregate_with_salts(
        pages.where("response_id != capture_id"), ["response_id"], "capture_id"
    )
    return join_salted_aggregates(
        pages,
        revisited_ids.join(responses, "response_id"),
        ["response_id"],
        "capture_id",
        "left",
    ).select(
        "page_id",
        coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("response_page")).alias("refers_to"),
        "url",
        "n_records",
    )


def _propagate_capture_ids(records: DataFrame) -> DataFrame:
    """Assign capture IDs to secondary records by breadth-first search from the primary records."""
    directed_edges = records.select("record_id", explode("concurrent_to").alias("peer"))
    primaries = records.where(col("record_type").isin(*PRIMARY_TYPES)).select(
        "record_id"
    )
    edges = directed_edges.union(directed_edges.select("peer", "record_id")).join(
        primaries, "record_id", "left_anti"
    )
    frontier = primaries.distinct().withColumn("capture_id", col("record_id"))
    assignments = frontier.limit(0)
    edges = checkpoint(edges)
    while not (edges.isEmpty() or frontier.isEmpty()):
        candidates = join_with_salting(
            edges,
            frontier.withColumnRenamed("record_id", "peer"),
            ["peer"],
            "record_id",
        )
        frontier = checkpoint(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        assignments = assignments.union(frontier)
        edges = checkpoint(edges.join(frontier, "record_id", "left_anti"))
    return assignments


def _record_id(page_hash: str, record_index: int) -> str:
    """Build a deterministic record ID as a version 8 UUID, the version for custom schemes such as content hashes."""
    return f"<urn:uuid:{page_hash[:8]}-{page_hash[8:12]}-8{page_hash[13:16]}-{8 + record_index:x}{page_hash[17:20]}-{page_hash[20:]}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def _serialize_capture(
    warc_date: str,
    page_id: int | None,
    page_hash: str,
    url: str | None,
    html: str,
    original: dict | None,
) -> bytes:
    payload, uri = html.encode(), _encode_uri(url)
    host, target = _URI_PARTS.match(uri).groups("")

    def serialize_record(
        record_index: int,
        record_type: str,
        content_type: str,
        block: bytes,
        extra_fields: dict[str, str],
    ) -> bytes:
        base_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page_hash, record_index),
            "WARC-Date": warc_date,
        }
        return serialize_gzip_record(
            {
                **base_fields,
                "WARC-Target-URI": uri,
                **extra_fields,
                "Content-Type": content_type,
            },
            block,
        )

    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, primary_fields = "response", {
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"
    }
    if original and original["name"] != page_hash:
        record_type, payload = "revisit", b""
        primary_fields["WARC-Profile"], primary_fields["WARC-Refers-To"] = (
            _REVISIT_PROFILE,
            _record_id(original["name"], 0),
        )
        (
            primary_fields["WARC-Refers-To-Target-URI"],
            primary_fields["WARC-Refers-To-Date"],
        ) = (_encode_uri(original["url"]), warc_date)
    link_fields = {"WARC-Concurrent-To": _record_id(page_hash, 0)}
    request = f"GET {target or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page_id is None else f"page-id: {page_id}\r\n"
    return (
        serialize_record(
            0,
            record_type,
            "application/http; msgtype=response",
            headers.encode() + payload,
            primary_fields,
        )
        + serialize_record(
            1,
            "request",
            "application/http; msgtype=request",
            request.encode(),
            link_fields,
        )
        + serialize_record(
            2, "metadata", "application/warc-fields", metadata.encode(), link_fields
        )
    )


def _strip_final_zero_byte(gzip_members: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer restores as its line separator.

    A gzip member ends with the high byte of its uncompressed size, so any member under 16 MiB ends with a zero.
    If the last byte is nonzero, an empty member is appended first.
    """
    return (
        gzip_members
        if gzip_members.endswith(b"\0")
        else gzip_members + _EMPTY_GZIP_MEMBER
    )[:-1]


def _open(path: str, content: bytes | None):
    if content is not None:
        return io.BytesIO(content)
    filesystem, fs_path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
    )
    return filesystem.open_input_stream(fs_path, compression=None)


def _record_to_row(record: Record, include_payload: bool) -> dict:
    (headers, payload), record_type = (
        record.http_message(),
        (record.field("warc-type") or "").lower() or None,
    )
    status_match = _STATUS_LINE.match(headers or b"")
    fields = None
    if (record.field("content-type") or "").startswith("application/warc-fields"):
        lines = (
            line.partition(":")
            for line in payload.decode(errors="replace").splitlines()
        )
        fields = {name.strip(): value.strip() for name, colon, value in lines if colon}
    row = {
        "record_id": record.field("warc-record-id"),
        "record_type": record_type,
        "date": record.field("warc-date"),
        "target_uri": record.field("warc-target-uri"),
        "concurrent_to": record.fields.get("warc-concurrent-to", []),
        "refers_to": record.field("warc-refers-to"),
        "http_status": status_match and int(status_match[1]),
        "http_headers": None if headers is None else headers.decode(errors="replace"),
        "fields": fields,
    }
    if record_type == "revisit":
        return row | {
            "payload_digest": (record.field("warc-payload-digest") or "").rpartition(
                ":"
            )[2]
            or None
        }
    digest = payload_digest(payload) if record_type in PRIMARY_TYPES else None
    output_payload = payload if include_payload else None
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": output_payload,
    }
