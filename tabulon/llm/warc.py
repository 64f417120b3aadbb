"""WARC records in Zstandard archives: one frame per record, the dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import zstandard

FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
# An empty skippable frame, all ASCII. It may stand between records, so it can serve as line separator of text files.
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
SKIPPABLE = {bytes([k]) + b"\x2a\x4d\x18" for k in range(0x50, 0x60)}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 15


@dataclass
class Record:
    """A page as it was fetched, or a revisit that names an earlier record with the same payload instead of repeating it."""

    record_id: str
    target_uri: str | None
    date: str
    payload_bytes: int
    payload_digest: str
    payload: bytes | None = None
    refers_to: str | None = None

    @property
    def record_type(self) -> str:
        return "revisit" if self.refers_to else "response"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_bytes(record: Record) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % record.payload_bytes
    block = http + (record.payload or b"" if not record.refers_to else b"")
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Target-URI": quote(record.target_uri, safe="%/:=&?~#+!$,;'@()*[]") if record.target_uri is not None else None,
        "WARC-Date": record.date,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Refers-To": f"<{record.refers_to}>" if record.refers_to else None,
        "WARC-Profile": PROFILE if record.refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def split_headers(data: bytes, first_line: bytes) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and what follows them."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not blank or not lines[0].startswith(first_line):
        raise ValueError(f"No {first_line.decode()} header")
    pairs = (line.decode("utf-8").partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def from_bytes(data: bytes) -> Record:
    """The record in ``data``; ValueError if its headers, lengths or digest contradict each other."""
    headers, rest = split_headers(data, b"WARC/1.")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - headers.keys():
        raise ValueError(f"Headers are missing: {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"The block has {len(rest) - 4} bytes instead of {length}")
    http, payload = split_headers(rest[:-4], b"HTTP/")
    record = Record(
        headers["warc-record-id"].strip("<>"), headers.get("warc-target-uri"), headers["warc-date"],
        int(http["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:"),
        refers_to=headers.get("warc-refers-to", "").strip("<>") or None,
    )
    if record.record_type != headers["warc-type"]:
        raise ValueError(f"Unexpected record type {headers['warc-type']}")
    if not record.refers_to:
        if len(payload) != record.payload_bytes or payload_digest(payload) != record.payload_digest:
            raise ValueError(f"The payload of {record.record_id} does not match its length or digest")
        record.payload = payload
    return record


def train_dictionary(samples: list[bytes], size: int) -> bytes | None:
    """A dictionary for many similar records, or None if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return None


def dictionary_frame(dictionary: bytes) -> bytes:
    return DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary


def compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame. A dictionary is taken from the leading frame; other skippable frames are passed over."""
    view, at, known = memoryview(archive), 0, None
    while at < len(view):
        magic = bytes(view[at : at + 4])
        if magic in SKIPPABLE:
            (length,) = struct.unpack("<I", view[at + 4 : at + 8])
            if at == 0 and magic == DICTIONARY_FRAME:
                content = bytes(view[8 : 8 + length])
                known = zstandard.ZstdCompressionDict(zstandard.decompress(content) if content[:4] == FRAME else content)
            at += 8 + length
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=known).decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("The archive ends within a record")
            given = view[at : at + READ_BYTES]
            parts.append(frame.decompress(given))
            at += len(given) - len(frame.unused_data)
        yield b"".join(parts)
