"""Metadata and plain-text records derived from the response records of web archives.

Both derivatives point to the response they were made from, carry its address, date and
payload digest on, and are complete WARC records themselves: written one after another
they make a metadata or plain-text archive.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerlens.llm.dom import parse, text_of

Headers = list[tuple[str, str]]
COLUMNS = ("source_id", "record_type", "record_id", "refers_to", "target_uri", "warc_date", "payload_digest", "content", "record", "error")
SCHEMA = "source_id bigint, record_type string, record_id string, refers_to string, target_uri string, warc_date string, payload_digest string, content string, record binary, error string"


def _headers(block: bytes) -> tuple[str, Headers]:
    """The first line, and the names and values that follow it; folded lines are joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs]


def _get(headers: Headers, name: str) -> str | None:
    return next((v for k, v in headers if k.lower() == name.lower()), None)


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0].strip() or b"0", 16)
        if not size:
            break
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


def read_response(record: bytes) -> tuple[Headers, str, Headers, bytes]:
    """WARC headers, HTTP status line, HTTP headers and payload bytes of a response record; ValueError if it isn't one."""
    head, _, block = record.partition(b"\r\n\r\n")
    version, warc = _headers(head)
    if not version.startswith("WARC/") or (_get(warc, "WARC-Type") or "").lower() != "response":
        raise ValueError("not a WARC response record")
    length = _get(warc, "Content-Length")
    if length is None or len(block) < int(length):
        raise ValueError("the record is cut short")
    http, _, payload = block[: int(length)].partition(b"\r\n\r\n")
    status, headers = _headers(http)
    return warc, status, headers, payload


def _inflated(payload: bytes) -> bytes:
    """What gzip members or a deflate stream hold, one after another; padding after them is left out."""
    out = []
    while payload.strip(b"\0"):
        raw = payload[:2] != b"\x1f\x8b" and int.from_bytes(payload[:2]) % 31 != 0
        stream = zlib.decompressobj(-15 if raw else 47)
        out.append(stream.decompress(payload))
        if not stream.eof:
            raise ValueError("the compressed payload is cut short")
        payload = stream.unused_data
    return b"".join(out)


def decoded_payload(headers: Headers, payload: bytes) -> bytes:
    """The payload without transfer and content encodings; ValueError for an encoding that can't be undone here."""
    if "chunked" in (_get(headers, "Transfer-Encoding") or "").lower():
        payload = _unchunked(payload)
    encodings = ",".join(value for name, value in headers if name.lower() == "content-encoding").lower()
    for encoding in reversed([e.strip() for e in encodings.split(",")]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            payload = _inflated(payload)
        elif encoding == "zstd":
            payload = zstandard.ZstdDecompressor().stream_reader(payload, read_across_frames=True).read()
        elif encoding not in ("", "identity"):
            raise ValueError(f"content encoding {encoding} is not supported")
    return payload


def text_kind(headers: Headers, body: bytes) -> str | None:
    """"html" or "plain" by the declared type, or by the content if none is declared; None for images and other binary content."""
    mime = (_get(headers, "Content-Type") or "").partition(";")[0].strip().lower()
    if not mime:
        return None if b"\0" in body[:1024] else "html"
    if "html" in mime:
        return "html"
    return "plain" if mime.startswith("text/") or re.search(r"\b(json|xml|javascript)$", mime) else None


def as_text(headers: Headers, body: bytes) -> str:
    """The content in its character set: by byte order mark, HTTP header or the page's own declaration, in this order, else UTF-8."""
    for mark, charset in ((codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be")):
        if body.startswith(mark):
            return body[len(mark) :].decode(charset, "replace")
    declared = re.search(r"charset\s*=\s*[\"']?([\w-]+)", _get(headers, "Content-Type") or "", re.I)
    declared = declared or re.search(r"<meta[^>]*charset\s*=\s*[\"']?([\w-]+)", body[:1024].decode("latin-1"), re.I)
    try:
        return body.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(headers: Headers, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))])
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _derivatives(source: int | None, record: bytes | None) -> Iterator[tuple]:
    try:
        warc, status, http, payload = read_response(record or b"")
    except ValueError as e:
        yield (source, *[None] * 8, str(e))
        return
    refers, uri, date = (_get(warc, k) for k in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"))
    payload_digest = _get(warc, "WARC-Payload-Digest") or digest(payload)
    facts = {"WARC-Header": warc, "HTTP-Status": status, "HTTP-Header": http, "Payload-Length": len(payload), "Payload-Digest": payload_digest}
    made, error = [("metadata", "application/json", json.dumps(facts, ensure_ascii=False))], None
    try:
        body = decoded_payload(http, payload)
        if kind := text_kind(http, body):
            text = as_text(http, body)
            made.append(("conversion", "text/plain; charset=utf-8", text_of(parse(text)) if kind == "html" else text))
    except (ValueError, zlib.error, zstandard.ZstdError) as e:
        error = str(e)
    for kind, mime, content in made:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers} {uri} {date}')}>"
        named = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", refers), ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Payload-Digest", payload_digest), ("Content-Type", mime)]
        block = content.encode("utf-8", "replace")
        yield source, kind, own, refers, uri, date, payload_digest, block.decode(), write_record([(k, v) for k, v in named if v is not None], block), error


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata record for each response record, and a conversion record for each that holds text.

    :param responses: ``source_id``, a number to find the record by, and ``record``, the whole record's bytes.
        Other columns are left out; repeated rows give repeated derivatives, and an empty table none.
    :return: for each derivative its ``record_type``, ids, source headers, ``content`` and whole ``record``. The metadata
        list all headers as pairs, in order, with repeated ones. Images and other binary content have no plain text.
        Where a payload can't be decoded, the metadata's row states the ``error``. What
        isn't a readable response gives one row with only ``source_id`` and the ``error``. Record ids are
        made from the source's, so reruns agree.
    """

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows = [r for pair in zip(*(c.to_pylist() for c in part.columns), strict=True) for r in _derivatives(*pair)]
                types = [pa.int64(), *[pa.string()] * 7, pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], list(COLUMNS))

    return responses.select("source_id", "record").mapInArrow(derived, SCHEMA)
