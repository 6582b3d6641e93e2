"""Web archives in the WARC format: writing captures as record sets, and assembling them again from their records.

A capture has a request, a response (or a revisit, which refers to an earlier equal payload) and a metadata record.
They name each other in WARC-Concurrent-To headers, which is all that the reader relies on to bring them together.
Files are written and read by Spark's text source, so any store that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
VERSION = "WARC/1."
RECORD = "record_id string, record_type string, concurrent_to array<string>, headers map<string,string>, http_headers string, payload binary"


def _urn(id: Column, kind: str) -> Column:
    """A record's identifier: fixed by the capture and the kind of record."""
    return F.concat(F.lit("<urn:capture:"), F.coalesce(id.cast("string"), F.lit("none")), F.lit(f":{kind}>"))


def _record(headers: list[tuple[str, Column | str]], kind: str, block: Column) -> Column:
    """One record; headers with a null value are left out. The last line break is the writer's."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    head = F.concat_ws(BREAK, F.lit(f"{VERSION}1"), *lines, F.lit(f"Content-Type: {kind}"), size)
    return F.concat(head, F.lit(2 * BREAK), block, F.lit(BREAK))


def revisits(captures: DataFrame, least_bytes: int) -> DataFrame:
    """The captures with payload_bytes, payload_digest and refers_to.

    Of equal payloads of at least ``least_bytes`` bytes, that with the largest id is archived and the others refer to
    it. refers_to is null for archived payloads.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    captures = captures.select("id", "url", payload.alias("payload"))
    captures = captures.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    long = captures.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    kept = long.agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    refers = F.when(F.col("id").isNull() | (F.col("id") < F.col("kept")), F.col("kept"))
    return captures.join(kept, "payload_digest", "left").withColumn("refers_to", refers).drop("kept")


def write_archive(captures: DataFrame, folder: str, least_bytes: int = 1000) -> None:
    """Write captures (id, url, payload) to compressed WARC files in a new folder.

    A null payload is empty. Line breaks and blanks in a url are written as %20; a null url as ``urn:none``. Captures
    should have distinct ids, as these name the records; null ids share one name. Other columns are ignored.
    """
    rows = revisits(captures, least_bytes)
    id, revisit = F.col("id"), F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("urn:none")), r"[\x00-\x20\x7f]", "%20")
    response = F.when(revisit, _urn(id, "revisit")).otherwise(_urn(id, "response"))
    digest = F.concat(F.lit("sha1:"), F.col("payload_digest"))
    at = ("WARC-Date", "1970-01-01T00:00:00Z")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{2 * BREAK}"), F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    fields = F.concat_ws(BREAK, F.concat(F.lit("capture-id: "), id.cast("string")), F.concat(F.lit("payload-bytes: "), F.col("payload_bytes").cast("string")), F.lit(""))
    line = F.concat(
        _record([("WARC-Type", "request"), ("WARC-Record-ID", _urn(id, "request")), at, ("WARC-Target-URI", url), ("WARC-Concurrent-To", response)],
                "application/http; msgtype=request", F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{2 * BREAK}"))), F.lit(BREAK),
        _record([("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", response), at, ("WARC-Target-URI", url),
                 ("WARC-Payload-Digest", digest), ("WARC-Refers-To", F.when(revisit, _urn(F.col("refers_to"), "response"))),
                 ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
                "application/http; msgtype=response", http), F.lit(BREAK),
        _record([("WARC-Type", "metadata"), ("WARC-Record-ID", _urn(id, "metadata")), at, ("WARC-Target-URI", url), ("WARC-Concurrent-To", response)],
                "application/warc-fields", fields),
    )
    rows.select(line.alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the compressed WARC files in a folder.

    Spark streams each file in pieces that end where the text of a version line starts. A payload may hold such a text
    too, so pieces are joined until a record has the length that its header states.
    """

    def parse(record: bytes) -> tuple | None:
        head, _, block = record.partition(b"\r\n\r\n")
        headers = [line.partition(b":")[::2] for line in head.split(b"\r\n")[1:]]
        named = {k.decode("utf-8", "replace").strip().lower(): v.decode("utf-8", "replace").strip() for k, v in headers}
        block = block[: int(named.get("content-length", 0))]
        http = b""
        if named.get("content-type", "").startswith("application/http"):
            http, _, block = block.partition(b"\r\n\r\n")
        near = [v.decode().strip() for k, v in headers if k.strip().lower() == b"warc-concurrent-to"]
        return named.get("warc-record-id"), named.get("warc-type"), near, list(named.items()), http.decode("utf-8", "replace"), block

    def length(record: bytes) -> int:
        """The bytes that a record has by its header, or as many as there are while the header isn't whole."""
        end = record.find(b"\r\n\r\n")
        if end < 0:
            return len(record) + 1
        for line in record[:end].split(b"\r\n"):
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length":
                return end + 4 + int(value)
        return end + 4

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[bytes] = []
        missing = size = 0
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("headers", pa.map_(pa.string(), pa.string())), ("http_headers", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            found = []
            for piece in batch.column(0):
                text = piece.as_py()
                if not pieces and not text.strip():
                    continue
                size += len(text) + (len(VERSION) if pieces else 0)
                pieces.append(text)
                if size < missing:
                    continue
                whole = VERSION.encode().join(pieces)
                missing = length(whole)
                if size >= missing:
                    found.append(parse(whole))
                    pieces, missing, size = [], 0, 0
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found, strict=True)) or [[]] * 6, schema.types, strict=True)], schema=schema)

    lines = spark.read.option("lineSep", VERSION).text(folder)
    return lines.select(F.col("value").cast("binary")).mapInArrow(records, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record: capture_id, request, response, metadata (each a struct).

    Request and metadata records belong to a response that they name, that names them, or that shares the record they
    name. Of several of a kind, the one of smallest identifier is taken; a kind that is missing is null. Requests and
    metadata without a response make no row.
    """
    answer = F.col("record_type").isin("response", "revisit")
    known = F.array_distinct(F.concat(F.array("record_id"), F.coalesce("concurrent_to", F.array().cast("array<string>"))))
    names = records.where(answer).select(F.col("record_id").alias("capture_id"), F.explode(known).alias("name")).distinct()
    beside = records.where(F.col("record_type").isin("request", "metadata"))
    part = F.struct("record_id", F.map_entries("headers").alias("headers"), "http_headers", "payload")
    beside = beside.select(F.explode(known).alias("name"), "record_type", part.alias("part"))
    found = names.join(beside, "name").groupBy("capture_id").agg(*(F.min(F.when(F.col("record_type") == kind, F.col("part"))).alias(kind) for kind in ("request", "metadata")))
    whole = records.where(answer).withColumnsRenamed({"record_id": "capture_id"})
    size, digest = F.octet_length("payload").cast("long"), F.sha1("payload")
    response = F.struct("record_type", "headers", "http_headers", "payload", size.alias("payload_bytes"), digest.alias("payload_digest"))
    return whole.select("capture_id", response.alias("response")).join(found, "capture_id", "left").select("capture_id", "request", "response", "metadata")
