"""Metadata and plain-text records derived from WARC responses."""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

COLUMNS = "record_id string, refers_to string, record_type string, target_uri string, date string, source_digest string, block_digest string, text string, record binary"
TAG = re.compile(r"<(?:!--|(/?[a-zA-Z][^\s/>]*+)|[!?])")
HIDDEN = {"script", "style", "template", "noscript"}
INLINE = {"a", "b", "i", "u", "em", "strong", "span", "code", "small", "sub", "sup", "font", "mark", "abbr", "q", "cite"}


class Headers(list):
    """Header lines as (name, value), in order and with repeats; a name is found in any case."""

    def get(self, name: str, default: str = "") -> str:
        """The value of the last line with this name."""
        return next((v for k, v in reversed(self) if k.lower() == name.lower()), default)

    def __getitem__(self, name: str) -> str:
        return self.get(name)


def split_headers(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, headers and body of a WARC or HTTP message."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, Headers((k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)), body


def dechunk(body: bytes) -> bytes:
    """The content of a chunked body; what follows a broken chunk length is left out."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def decoded_body(http: Headers, body: bytes) -> tuple[bytes, bytes]:
    """The payload as it was sent, without chunking, and with gzip or deflate undone.

    A payload that isn't encoded as its header says stays as it is; of a
    truncated one, what can be read counts.
    """
    if "chunked" in http.get("Transfer-Encoding").lower() and re.match(rb"[0-9a-fA-F]+[ \t]*(?:;[^\r]*)?\r\n", body):
        body = dechunk(body)
    content = body
    for encoding in reversed(http.get("Content-Encoding").lower().split(",")):
        for bits in {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}.get(encoding.strip(), ()):
            try:
                content = zlib.decompressobj(bits).decompress(content)
                break
            except zlib.error:
                continue
    return body, content


def plain_text(page: str) -> str:
    """Visible text of a page, one line per block element, entities decoded."""
    parts, at = [], 0
    while tag := TAG.search(page, at):
        name = (tag[1] or "").lower()
        end = page.find("-->" if tag[0] == "<!--" else ">", tag.end())
        if end < 0 and tag[0] != "<!--":  # no tag ends any more, so the rest is text
            break
        parts.append(page[at : tag.start()])
        if tag[0] == "<!--":
            at = len(page) if end < 0 else end + 3
            continue
        at = end + 1
        if name in HIDDEN:
            closing = re.compile(rf"</{name}\s*+>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        elif name.lstrip("/") not in INLINE:
            parts.append("\n")
    text = html.unescape("".join([*parts, page[at:]]))
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split())))


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": str(len(block))}.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _derived(source: bytes) -> Iterator[tuple]:
    version, warc, message = split_headers(source)
    if not version.startswith("WARC/") or warc.get("WARC-Type") != "response":
        return
    length = warc.get("Content-Length")
    message = message[: int(length)] if length.isascii() and length.isdigit() else message
    status, http, sent = split_headers(message)
    body, content = decoded_body(http, sent)
    charset = re.search(r"charset=[\"']?([\w-]+)", http.get("Content-Type"), re.I)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that doesn't exist
        page = content.decode("utf-8", "replace")
    refers_to = warc.get("WARC-Record-ID")
    digest = warc.get("WARC-Payload-Digest") or f"sha256:{hashlib.sha256(body).hexdigest()}"
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to} {digest}')}>" for kind in ("metadata", "conversion")}
    fields = [("source-status", status), *((f"source-{k.lower()}", v) for k, v in http), ("source-payload-digest", digest), ("source-length", len(body)), ("conversion", names["conversion"])]
    text = plain_text(page)
    blocks = {"metadata": "".join(f"{k}: {v}\r\n" for k, v in fields), "conversion": text}
    for kind, content in blocks.items():
        block = content.encode("utf-8", "replace")
        block_digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": names[kind], "WARC-Refers-To": refers_to,
            "WARC-Target-URI": warc.get("WARC-Target-URI"), "WARC-Date": warc.get("WARC-Date"), "WARC-Block-Digest": block_digest,
            "Content-Type": "application/warc-fields" if kind == "metadata" else "text/plain; charset=utf-8",
        }
        yield names[kind], refers_to, kind, headers["WARC-Target-URI"], headers["WARC-Date"], digest, block_digest, content, warc_record(headers, block)


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each WARC response.

    responses: record (binary), one whole WARC record each. Both new records
    name the response in WARC-Refers-To and keep its address and date. The
    metadata record lists the response's HTTP status and headers, the digest of
    its payload and the conversion's identifier; the conversion record holds
    the page's visible text. `record` is the new record as it goes into a file.

    Chunked, gzip and deflate bodies are decoded. Headers are found in any case,
    and repeated ones are all listed. A length that is no number is ignored.

    Identifiers follow from the response, so a rerun gives the same records.
    Other record types and null rows give nothing. A response without a body
    gives an empty text. Repeated responses give repeated records.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in batches:
            yield pd.DataFrame([row for source in batch["record"] if source is not None for row in _derived(bytes(source))], columns=names)

    return responses.select("record").mapInPandas(run, COLUMNS)
