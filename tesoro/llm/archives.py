"""Web captures in WARC archives: write them, read them, and assemble each capture's records.

A capture is several records: the request, the response (or a revisit, which
refers to an earlier response with the same payload) and metadata. They name each
other in their concurrent-to fields; joining over these gives one nested row for each
capture. Spark's text source reads and writes the files, so they may lie wherever
Spark can store tables, and no file has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm.stored import stored
from tesoro.session import fresh_work_dir

#: Ends headers and records.
_GAP = "\r\n\r\n"
#: Payloads with fewer bytes are stored each time, as a revisit would save nothing.
MIN_REVISIT_BYTES = 100
#: Records that stand for the capture itself; the others describe it.
_MAIN = ("response", "revisit", "resource")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# -- writing ------------------------------------------------------------------------
def mark_revisits(captures: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` (SHA-256, hexadecimal) and ``refers_to``.

    ``captures`` has ``capture_id``, ``uri`` and ``payload`` (text; null counts as
    empty). Of captures with equal payloads of at least ``min_bytes`` bytes, those with
    the smallest id keep ``refers_to`` null; the others name that id.
    """
    payload = F.coalesce("payload", F.lit(""))
    captures = captures.withColumns({"payload": payload, "payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha2(payload, 256)})
    # Stored, so that Spark can split the rows of a very common payload when it joins them.
    first = stored(
        captures.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("capture_id").alias("first"), F.max("capture_id").alias("last"))
        .where("first < last")
        .drop("last"),
        "first-captures",
    )
    return captures.join(first, "payload_digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("capture_id"), F.col("first"))).drop("first")


def _record_id(kind: str, capture_id: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws(":", F.lit(kind), capture_id)), "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-8$3-8$4-"), F.lit(">"))


def _record(kind: str | Column, record_id: Column, content_type: str, block: Column, *fields: Column) -> Column:
    """A whole record but for the gap that ends it. Null fields are left out."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind),
        field("WARC-Record-ID", record_id),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        *fields,
        field("Content-Type", F.lit(content_type)),
        field("Content-Length", F.octet_length(block)),
    )
    return F.concat(head, F.lit(_GAP), block)


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write the captures of ``mark_revisits`` as compressed WARC files to a new folder.

    Each gives a response or revisit, a request and a metadata record, which holds its
    ``capture-id``. A revisit has no payload; its HTTP fields and its digest describe the full one.
    White space and control characters in a ``uri``, which can't stand in a header, are written as %20.
    """
    uri = F.regexp_replace("uri", r"[\x00-\x20\x7f]", "%20")
    target = F.concat(F.lit("WARC-Target-URI: "), uri)
    capture, revisit = F.col("capture_id").cast("string"), F.col("refers_to").isNotNull()
    main = _record_id("response", capture)
    part_of = F.concat(F.lit("WARC-Concurrent-To: "), main)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(_GAP))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        main,
        "application/http; msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, "payload")),
        target,
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("response", F.col("refers_to").cast("string")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
    )
    place = F.regexp_extract(F.coalesce(uri, F.lit("")), r"^[^:/?#]*://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract(F.coalesce(uri, F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1)
    asked = F.concat(F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_GAP))
    request = _record("request", _record_id("request", capture), "application/http; msgtype=request", asked, target, part_of)
    about = F.concat(F.lit("capture-id: "), capture, F.lit("\r\n"))
    metadata = _record("metadata", _record_id("metadata", capture), "application/warc-fields", about, target, part_of)
    records = captures.select(F.explode(F.array(response, request, metadata)).alias("value"))
    records.write.option("lineSep", _GAP).option("compression", "gzip").text(folder)


# -- reading ------------------------------------------------------------------------
_FIELDS = "array<struct<name: string, value: string>>"
_RECORD_DDL = f"record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, payload_digest string, fields {_FIELDS}, payload binary"
_PAIRS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_RECORD = pa.schema(
    [(name, pa.string()) for name in ("record_id", "type", "uri", "date")]
    + [("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("fields", _PAIRS), ("payload", pa.binary())]
)


def _header(lines: bytes) -> list[dict]:
    """The ``name: value`` lines of a header, names in lower case; indented lines go on with the one before."""
    found = []
    for line in lines.decode("utf-8", "replace").splitlines():
        if line[:1] in (" ", "\t") and found:
            found[-1]["value"] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            found.append({"name": name.strip().lower(), "value": value.strip()})
    return found


class RecordReader:
    """Puts records together from the parts of a file that stand between gaps."""

    def __init__(self):
        self.header: list[dict] | None = None

    def add(self, part: bytes) -> dict | None:
        """Take in the next part; returns the record that it completes."""
        if self.header is None:
            self._start(part)
            return None
        self.left -= len(part) + (len(_GAP) if self.parts else 0)
        self.parts.append(part)
        if self.left > 0:
            return None
        header, self.header = self.header, None
        block, rest = _GAP.encode().join(self.parts), b""
        if self.left < 0:  # the block ends with line breaks, which were read as the gap's
            block, rest = block[: self.left], block[self.left :]
            if not rest.startswith(_GAP.encode()):
                raise ValueError("a WARC record is longer than its Content-Length")
            if rest := rest[len(_GAP) :]:
                self._start(rest)
        return self._record(header, block)

    def _start(self, header: bytes) -> None:
        version, _, rest = header.partition(b"\n")
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {header[:40]!r}")
        self.header, self.parts = _header(rest), []
        self.left = int(next(f["value"] for f in self.header if f["name"] == "content-length"))

    @staticmethod
    def _record(header: list[dict], block: bytes) -> dict:
        first = {f["name"]: f["value"] for f in reversed(header)}
        kind, fields = first.get("content-type", ""), []
        if kind.startswith("application/http"):
            head, _, block = block.partition(_GAP.encode())
            fields = _header(head.partition(b"\n")[2])
        elif kind.startswith("application/warc-fields"):
            fields = _header(block)
        return {
            "record_id": first.get("warc-record-id"),
            "type": first.get("warc-type"),
            "uri": first.get("warc-target-uri"),
            "date": first.get("warc-date"),
            "concurrent_to": [f["value"] for f in header if f["name"] == "warc-concurrent-to"],
            "refers_to": first.get("warc-refers-to"),
            "payload_digest": first.get("warc-payload-digest"),
            "fields": fields,
            "payload": block,
        }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, file = RecordReader(), None
    for batch in batches:
        found, size = [], 0
        for part, path, start in zip(*(column.to_pylist() for column in batch.columns)):
            if path != file:
                if reader.header is not None:
                    raise ValueError(f"{file} ends within a record")
                if start:
                    raise ValueError(f"{path} is read in several parts; WARC files have to be compressed with gzip")
                file = path
            if record := reader.add(part):
                found.append(record)
                size += len(record["payload"])
            if size > 16 << 20:
                yield pa.RecordBatch.from_pylist(found, _RECORD)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, _RECORD)
    if reader.header is not None:
        raise ValueError(f"{file} ends within a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC files (compressed with gzip) in a folder.

    ``fields`` are the HTTP fields of a request, response or revisit, or the content of a
    metadata record, with names in lower case. ``payload`` is what follows the HTTP header,
    else the whole block. A broken file raises an error.
    """
    parts = spark.read.option("lineSep", _GAP).text(folder)
    return parts.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start").mapInArrow(_read, _RECORD_DDL)


def field(fields: Column | str, name: str) -> Column:
    """The first value of a named field, or null."""
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response, revisit or resource, with the records concurrent to it.

    Nests ``main`` (that record), and the arrays ``requests`` and ``metadata``, empty
    if there are none; each holds the columns that ``records`` has. Either record of a pair
    may name the other. Records that are named twice count once. Requests and metadata
    whose response isn't there belong to no capture and are left out. ``records`` is read
    several times, so it should be a stored table; payloads that aren't needed should be dropped first.
    """
    record = F.struct(*records.columns).alias("record")
    main = records.where(F.col("type").isin(*_MAIN))
    others = records.where(F.col("type").isin("request", "metadata"))
    naming = others.select(F.explode("concurrent_to").alias("of"), record)
    named = main.select(F.col("record_id").alias("of"), F.explode("concurrent_to").alias("id")).join(others.select(F.col("record_id").alias("id"), record), "id").drop("id")
    of_type = lambda kind: F.sort_array(F.collect_set(F.when(F.col("record.type") == kind, F.col("record"))))
    attached = naming.unionByName(named).groupBy("of").agg(of_type("request").alias("requests"), of_type("metadata").alias("metadata"))
    none = F.array().cast(attached.schema["requests"].dataType)
    return main.select(F.col("record_id").alias("of"), record.alias("main")).join(attached, "of", "left").select("main", *[F.coalesce(c, none).alias(c) for c in ("requests", "metadata")])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives say about each."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = fresh_work_dir(spark, "archives")
    write_archives(mark_revisits(pages.select(F.col("page_id").alias("capture_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))), folder)

    # A revisit's own payload is empty; its fields tell the size and digest of the full one.
    revisit = F.col("type") == "revisit"
    records = read_archives(spark, folder).withColumns(
        {
            "payload_bytes": F.when(revisit, field("fields", "content-length").cast("long")).otherwise(F.octet_length("payload")),
            "payload_digest": F.when(revisit, F.regexp_replace("payload_digest", "^sha256:", "")).otherwise(F.sha2("payload", 256)),
        }
    )
    captures = assemble_captures(stored(records.drop("payload"), "records"))
    found = stored(captures.select("main.*", field(F.get("metadata", F.lit(0))["fields"], "capture-id").cast("long").alias("page_id")), "captures")
    responses = found.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("refers_to_page")).distinct()
    return found.join(responses, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("refers_to_page").alias("refers_to"), "uri"
    )
