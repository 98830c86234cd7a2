"""Binary format of token record files and their indexes. All numbers are little-endian.

A record file is a sequence of frames, laid out as in TFRecord but with zlib's CRC-32:

    uint64 length | uint32 masked CRC of those 8 bytes | payload | uint32 masked CRC of the payload

A payload is `int64 doc_id | bool has_id | uint8 bytes per token | tokens`. Tokens take two bytes
each if they all fit, and four otherwise. The sidecar index has one `INDEX_ENTRY_DTYPE` entry per
frame.
"""

import struct
import zlib

import numpy as np

INDEX_ENTRY_DTYPE = np.dtype(
    [("offset", "<u8"), ("frame_bytes", "<u8"), ("tokens_before", "<u8")]
)

_PAYLOAD_HEADER_FORMAT = "<q?B"
_MASK_DELTA = 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a frame's length or checksum does not match its contents."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset so it stays reliable for data with embedded CRCs."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_frame(doc_id: int | None, tokens: np.ndarray) -> bytes:
    """Serialize a sequence of non-negative token ids as a frame."""
    if tokens.min(initial=0) < 0:
        raise ValueError(f"document {doc_id} has a negative token id")
    token_width = 2 if tokens.max(initial=0) < 2**16 else 4
    payload = struct.pack(
        _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_width
    )
    payload += tokens.astype(f"<u{token_width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def from_frame(frame: bytes) -> tuple[int | None, np.ndarray]:
    """Return a frame's document id and tokens; raise `CorruptRecord` if truncated or corrupted."""
    length = frame[:8]
    length_crc = frame[8:12]
    payload = frame[12:-4]
    payload_crc = frame[-4:]
    if length_crc != masked_checksum(length):
        raise CorruptRecord("the length of a record fails its checksum")
    if struct.unpack("<Q", length) != (len(payload),):
        raise CorruptRecord("a record is not as long as it says")
    if payload_crc != masked_checksum(payload):
        raise CorruptRecord("the payload of a record fails its checksum")
    doc_id, has_id, token_width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    tokens = np.frombuffer(
        payload, f"<u{token_width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, tokens
