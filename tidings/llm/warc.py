"""Derived WARC records: from each response, a metadata record and a plain-text conversion.

Both refer to the response by its record id and keep its target and date. The metadata record
lists the response's status and headers, as they were sent, and its digests; the conversion
holds the visible text of the payload, after chunked transfer and compression are undone.
Record ids follow from the response's id, so a rerun gives the same records.

Defined cases: null and broken records, and records that are not responses, give nothing; a
payload that is not text gives a metadata record alone; repeated responses give repeated
records; further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.dom import parse_page

Headers = list[tuple[str, str]]
_COLUMNS = ("record_id", "warc_type", "refers_to", "target_uri", "warc_date", "block_digest", "text", "record")


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _headers(head: bytes) -> tuple[str, Headers]:
    """The first line and the fields of a header; a folded line continues the one before."""
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    return first.strip(), [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon]


def _value(headers: Headers, name: str) -> str:
    return next((value for own, value in headers if own.lower() == name.lower()), "")


def _split(data: bytes) -> tuple[bytes, bytes]:
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[: end.start()], data[end.end():]) if end else (data, b"")


def read_record(record: bytes) -> tuple[Headers, bytes] | None:
    """Headers and block of one WARC record; None if it is none or is cut off."""
    head, rest = _split(record)
    version, headers = _headers(head)
    size = _value(headers, "Content-Length")
    if not version.startswith("WARC/") or not size.isdecimal() or int(size) > len(rest):
        return None
    return headers, rest[: int(size)]


def write_record(headers: Headers, block: bytes) -> bytes:
    """One WARC record; records one after another make a WARC file."""
    lines = [*headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def _inflated(body: bytes, wrapping: int = 47) -> bytes:
    """All members of a compressed body, joined; what follows them and is no member is left out."""
    first = zlib.decompressobj(wrapping)
    parts, rest = [first.decompress(body)], first.unused_data
    while rest := rest.lstrip(b"\0"):
        member = zlib.decompressobj(wrapping)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts)


def _payload(headers: Headers, body: bytes) -> bytes | None:
    """The body without its transfer and content encodings; None if one of them can't be undone here.

    Crawlers may store a body decoded and leave the header, so a body that isn't compressed stays as it is.
    """
    if "chunked" in _value(headers, "Transfer-Encoding").lower():
        parts, at = [], 0
        while (line := re.compile(rb"([0-9A-Fa-f]+)[^\n]*\n").match(body, at)) and int(line[1], 16):
            at = line.end() + int(line[1], 16)
            parts.append(body[line.end(): at])
            at += len(re.compile(rb"\r?\n?").match(body, at)[0])
        body = b"".join(parts) if parts else body
    for encoding in reversed(re.findall(r"[^\s,]+", _value(headers, "Content-Encoding").lower())):
        if encoding not in ("gzip", "x-gzip", "deflate", "identity"):
            return None
        for wrapping in {"identity": (), "deflate": (47, -zlib.MAX_WBITS)}.get(encoding, (47,)):  # many servers send deflate without its header
            try:
                body = _inflated(body, wrapping)
                break
            except zlib.error:
                continue
    return body


def _text(headers: Headers, payload: bytes) -> str | None:
    """Visible text of an HTML or plain payload, None for any other kind."""
    kind = _value(headers, "Content-Type").lower()
    if kind and not re.match("text/|application/(xhtml|xml)", kind):
        return None
    named = re.search(r"charset=[\"']?([\w-]+)", kind) or re.search(r"<meta[^>]+charset=[\"']?([\w-]+)", payload[:2048].decode("latin-1"), re.I)
    try:
        text = payload.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = payload.decode("utf-8", "replace")
    return text if kind.startswith("text/plain") else "\n".join(block for _, block in parse_page(text).blocks)


def derived_records(record: bytes | None) -> list[tuple]:
    """The records that follow from one response, as rows of the operator's columns."""
    source = read_record(record or b"")
    if source is None or _value(source[0], "WARC-Type").lower() != "response":
        return []
    own, block = source
    response, uri, date = (_value(own, name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"))
    head, body = _split(block)
    status, sent = _headers(head)
    payload = _payload(sent, body)
    text = None if payload is None else _text(sent, payload)
    fields = [("response-status", status), *((f"response-header-{name}", value) for name, value in sent),
              ("source-block-digest", _value(own, "WARC-Block-Digest") or digest(block)),
              ("source-payload-digest", _value(own, "WARC-Payload-Digest") or digest(body))]
    blocks = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields), None)]
    if text is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", text, text))
    rows = []
    for kind, content, written, plain in blocks:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response} {kind}')}>"
        data = written.encode("utf-8", "replace")
        headers = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", response), ("WARC-Target-URI", uri),
                   ("WARC-Date", date), ("Content-Type", content)]
        rows.append((name, kind, response, uri, date, digest(data), plain, write_record(headers, data)))
    return rows


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Return the metadata and conversion records of WARC responses, given as one whole record a row."""

    def derive(batches):
        for batch in batches:
            rows = [row for value in batch.column(0) for row in derived_records(value.as_py())]
            columns = list(zip(*rows)) or [()] * len(_COLUMNS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "record" else pa.string()) for n, c in zip(_COLUMNS, columns)], list(_COLUMNS))

    shape = ", ".join(f"{name} {'binary' if name == 'record' else 'string'}" for name in _COLUMNS)
    return responses.select(F.col(record)).mapInArrow(derive, shape)
