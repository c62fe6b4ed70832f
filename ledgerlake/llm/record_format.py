"""Length-delimited records of token ids. All numbers are little-endian.

    frame    uint64 length, uint32 checksum of those 8 bytes, payload, uint32 checksum of payload
    payload  int64 document id, bool id-present flag, uint8 bytes per token id, token ids

Checksums are masked (rotated and offset) CRC-32 values, so they stay effective on data that itself
contains checksums. The length is checksummed separately so that a corrupt length is never used.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# Standard rotation and offset for CRC masking.
_MASK_ROTATION = 15
_MASK_OFFSET = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails a checksum, or a file does not match its index."""


def pack_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a document to a frame, using two bytes per token id if all fit, otherwise four."""
    bytes_per_id = 2 if token_ids.max(initial=0) < 2**16 else 4
    header = _PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, bytes_per_id)
    payload = header + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def unpack_records(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the document id and token ids of each frame until EOF, verifying checksums."""
    while header := stream.read(_LENGTH.size + _CHECKSUM.size):
        (length,) = _LENGTH.unpack(_verify_checksum(header, _LENGTH.size, "length"))
        payload = _verify_checksum(
            stream.read(length + _CHECKSUM.size), length, "payload"
        )
        doc_id, has_id, bytes_per_id = _PAYLOAD_HEAD.unpack_from(payload)
        token_ids = np.frombuffer(
            payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEAD.size
        )
        yield doc_id if has_id else None, token_ids


def masked_checksum(data: bytes) -> bytes:
    """Return the four-byte masked CRC-32 that follows ``data`` in a frame."""
    crc = zlib.crc32(data)
    rotated = crc >> _MASK_ROTATION | crc << (32 - _MASK_ROTATION)
    return _CHECKSUM.pack((rotated + _MASK_OFFSET) % 2**32)


def _verify_checksum(field: bytes, size: int, field_name: str) -> bytes:
    content = field[:size]
    if field[size:] != masked_checksum(content):
        raise CorruptRecordError(
            f"A record's {field_name} is cut short or fails its checksum."
        )
    return content
