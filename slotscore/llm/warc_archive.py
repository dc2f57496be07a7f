"""Write pages as WARC archives and make the archives seekable.

Crawlers often compress a whole WARC file as one gzip stream, which can only
be read from its start.  ``normalise_archives`` inflates such a file once, as
a stream, and writes every record as a gzip member of its own, with an index
of their offsets beside it; single records can then be read by offset.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
READ_BYTES = 1 << 20
# Payload that a reading task hands on at once, besides one whole record.
BATCH_BYTES = 32 << 20
LEVEL = 5
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string"


def page_records(pages: DataFrame, captured_at: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One WARC record per page, as text in ``value``.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the smallest page_id is a response; the others are revisits of it
    and carry no payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    repeated = (
        keyed.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    revisit = F.coalesce(F.col("page_id") > F.col("first_page"), F.lit(False))
    body = F.concat(F.lit(HTTP_HEADER), F.when(revisit, "").otherwise(F.col("payload")))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("Payload-Length: "), F.col("size")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_page"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    return keyed.join(repeated, "digest", "left").select(F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), body).alias("value"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records to WARC files, each compressed as one gzip stream."""
    records.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path inside it."""
    scheme, _, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    elif scheme == "file" or not rest:
        return fs.LocalFileSystem(), unquote("/" + (rest or uri).lstrip("/"))
    return fs.FileSystem.from_uri(uri)


def _inflated(stream) -> Iterator[bytes]:
    """Contents of a gzip stream of one or more members."""
    inflate = zlib.decompressobj(GZIP)
    while data := stream.read(READ_BYTES):
        while data:
            yield inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(GZIP)


def _header(record: bytes) -> dict[str, str]:
    lines = record.partition(b"\r\n\r\n")[0].decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a WARC stream, holding one at a time.  A stream that
    ends inside a record is an error."""
    held = bytearray()
    needed = None
    for chunk in chunks:
        held += chunk
        while True:
            if needed is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                needed = end + 4 + int(_header(bytes(held[: end + 4]))["content-length"]) + 4
            if len(held) < needed:
                break
            yield bytes(held[:needed])
            del held[:needed]
            needed = None
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _normalised(target: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                store, path = _store(source)
                out_store, folder = _store(target)
                out_store.create_dir(folder)
                name = posixpath.basename(path).removesuffix(".gz").removesuffix(".txt") + ".warc.gz"
                # Written aside first, so a task that runs twice leaves one whole file.
                aside = f"{folder}/{name}.{TaskContext.get().taskAttemptId()}"
                rows: tuple[list, list, list] = ([], [], [])
                offset = 0
                with store.open_input_stream(path, compression=None) as stream, out_store.open_output_stream(
                    aside, compression=None
                ) as out:
                    for record in split_records(_inflated(stream)):
                        deflate = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        rows[0].append(offset)
                        rows[1].append(len(member))
                        rows[2].append(_header(record).get("warc-record-id"))
                        offset += len(member)
                out_store.move(aside, f"{folder}/{name}")
                archive = pa.array([f"{target}/{name}"] * len(rows[0]), pa.string())
                columns = [archive, pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["archive", "offset", "length", "record_id"])

    return run


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive in ``source`` with one gzip member per record.

    Writes the archives to ``target/archives`` and their offset index, which
    is returned, to ``target/index``.  Both folders must be on storage that
    all executors share.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).where("length > 0").select("path")
    files = files.repartition(max(1, files.count()))
    index = files.mapInArrow(_normalised(f"{target}/archives"), INDEX_SCHEMA)
    index.write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def _page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    for batch in batches:
        rows, held = [], 0
        for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
            if archive != name:
                store, path = _store(archive)
                name, file = archive, store.open_input_file(path)
            record = zlib.decompress(file.read_at(length, offset), GZIP)
            head = _header(record)
            _, _, block = record.partition(b"\r\n\r\n")
            payload = block[: int(head["content-length"])].partition(b"\r\n\r\n")[2]
            rows.append(
                {
                    "page_id": _page_number(head["warc-record-id"]),
                    "url": head.get("warc-target-uri"),
                    "record_type": head["warc-type"],
                    "refers_to": _page_number(head.get("warc-refers-to")),
                    "payload_bytes": int(head["payload-length"]),
                    "payload_digest": head["warc-payload-digest"].removeprefix("sha256:"),
                    "payload": None if head["warc-type"] == "revisit" else payload,
                }
            )
            held += len(payload)
            if held >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=_PAGE_FIELDS)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_PAGE_FIELDS)


_PAGE_FIELDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, each by its offset.

    A revisit has a null payload; its size and digest are those of the page
    it refers to.
    """
    return index.select("archive", "offset", "length").mapInArrow(
        _read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def archive_pages(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``path`` and
    return the offset index.

    A null html is an empty payload and a null url leaves its field out.
    """
    write_archives(page_records(pages, captured_at), f"{path}/streams")
    return normalise_archives(pages.sparkSession, f"{path}/streams", path)
