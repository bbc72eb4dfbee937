"""WARC archives: write pages as web archive records and put them together again.

Pages are written as HTTP responses in chunked transfer framing. Repeated payloads become
revisit records, and long records are split into segments. Reading groups continuation
records by their origin, orders them by segment number, checks the total length and takes
the payload out of its framing.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks revisit records whose payload equals that of another record.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ends the header and every record, so archives can be written and read as "lines".
_END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 8_192) -> bytes:
    """A payload in HTTP chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; chunk extensions are ignored."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + _END + block


def write_archive(pages: DataFrame, path: str, *, date: str, segment_bytes: int = 32_768, min_revisit_bytes: int = 0) -> None:
    """Write `pages` (page_id, url, html) as compressed WARC files under `path`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one with the
    largest page_id is a response and the others revisit it. A null html is an empty payload.
    Record blocks above `segment_bytes` are split. Every row gets a record, repeated or not.
    Records are named by page and place in `pages`, which should be a stored table so that
    reading it again gives the same places.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.monotonically_increasing_id().alias("row"))
    digest = F.sha1("payload")
    original = F.max(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "row"))).alias("original")
    largest = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(digest.alias("digest")).agg(original)
    rows = rows.withColumn("digest", digest).join(largest, "digest", "left")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page, first, first_row, row, url, payload in zip(
                *(batch[c] for c in ("page", "first", "first_row", "row", "url", "payload")), strict=True
            ):
                name = f"<urn:page:{page or ''}:{row}>"
                target = "".join(c if c.isprintable() else "%20" for c in url) if url is not None else None
                headers = {
                    "WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": target,
                    "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                    "Content-Type": "application/http;msgtype=response",
                }
                if first is not None and first != page:
                    revisit = {"WARC-Type": "revisit", "WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{first}:{int(first_row)}>"}
                    out.append(_record(headers | revisit, b""))
                    continue
                block = _HTTP + chunked(payload)
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                out.append(_record(headers | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0]))
                for number, part in enumerate(parts[1:], start=2):
                    out.append(_record({
                        "WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": date, "WARC-Target-URI": target,
                        "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                        "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
                    }, part))
            yield pd.DataFrame({"record": out})

    texts = rows.select(
        F.col("page_id").cast("string").alias("page"), F.col("original.page_id").cast("string").alias("first"),
        F.col("original.row").alias("first_row"), "row", "url", "payload",
    )
    made = texts.mapInPandas(records, "record binary").select(F.col("record").cast("string").alias("value"))
    made.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def _parse(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a stream of pieces between record ends."""
    buffer = bytearray()
    headers, needed = None, 0
    for line in lines:
        buffer += line + _END
        while True:
            if headers is None:
                end = buffer.find(_END)
                if end < 0:
                    break
                pairs = bytes(buffer[:end]).decode().split("\r\n")[1:]
                headers = dict(pair.split(": ", 1) for pair in pairs)
                needed = int(headers["Content-Length"])
                del buffer[: end + 4]
            if len(buffer) < needed + 4:
                break
            yield headers, bytes(buffer[:needed])
            del buffer[: needed + 4]
            headers = None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under `path`: page, record_type, url, payload_digest, refers_to, payload, record_id, refers_to_record.

    Segmented records come back whole. A record whose segments are missing, or whose payload
    contradicts its digest, has a null payload. Revisits have none of their own.
    """
    lines = spark.read.option("lineSep", _END.decode()).text(path).select(F.col("value").cast("binary"))
    names = ["record_id", "record_type", "url", "payload_digest", "refers_to", "segment", "total", "block"]
    schema = "record_id string, record_type string, url string, payload_digest string, refers_to string, segment int, total long, block binary"

    def parse(segmented: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out, size = [], 0
            for h, block in _parse(line for batch in batches for line in batch["value"]):
                number = h.get("WARC-Segment-Number")
                if (number is not None) != segmented:
                    continue
                total = h.get("WARC-Segment-Total-Length")
                out.append((
                    h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), h["WARC-Type"], h.get("WARC-Target-URI"),
                    h.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, h.get("WARC-Refers-To"),
                    int(number or 0), int(total or 0), block,
                ))
                size += len(block) + 500
                if size > 8_000_000:
                    yield pd.DataFrame(out, columns=names)
                    out, size = [], 0
            yield pd.DataFrame(out, columns=names)

        return run

    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    head = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "url", "payload_digest", "refers_to")]
    joined = lines.mapInPandas(parse(True), schema).groupBy("record_id").agg(*head, F.max("total").alias("total"), parts.alias("parts"))
    block = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    joined = joined.withColumn("block", block).withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block")))
    columns = ["record_id", "record_type", "url", "payload_digest", "refers_to", "block"]
    records = lines.mapInPandas(parse(False), schema).select(columns).unionByName(joined.select(columns))

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series, digests: pd.Series) -> pd.Series:
        out = []
        for block, digest in zip(blocks, digests, strict=True):
            found = unchunked(block[block.index(_END) + 4 :]) if block else None
            out.append(found if found is not None and payload_digest(found) == digest else None)
        return pd.Series(out, dtype=object)

    def page(name: str) -> Column:
        found = F.regexp_extract(name, "^<urn:page:([^:]*):", 1)
        return F.when(found != "", found)

    return records.select(
        page("record_id").alias("page"), "record_type", "url", "payload_digest", page("refers_to").alias("refers_to"),
        payload("block", "payload_digest").alias("payload"), "record_id", F.col("refers_to").alias("refers_to_record"),
    )
