"""Synthetic headers for 300x200 pixel images, each truncated right after the dimensions."""

from struct import pack

WIDTH, HEIGHT = 300, 200


def _build_jpeg(leading_segments: bytes, frame_marker: int) -> bytes:
    return (
        b"\xff\xd8"
        + leading_segments
        + pack(">BBHBHH", 0xFF, frame_marker, 11, 8, HEIGHT, WIDTH)
    )


def _build_jpeg_segment(marker: int, payload: bytes) -> bytes:
    return pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def _build_webp(chunk_type: bytes, payload: bytes) -> bytes:
    return b"RIFF\n\0\0\0WEBP" + chunk_type + pack("<I", len(payload)) + payload


_THUMBNAIL = b"\xff\xd8" + pack(">BBHBHH", 0xFF, 0xC0, 11, 8, 16, 16)

SAMPLE_IMAGES = {
    "jpeg baseline": _build_jpeg(_build_jpeg_segment(0xE0, b"JFIF\0"), 0xC0),
    "jpeg progressive after a thumbnail": _build_jpeg(
        _build_jpeg_segment(0xE1, _THUMBNAIL)
        + _build_jpeg_segment(0xC4, bytes(9))
        + b"\xff\x01\xff\xff",
        0xC2,
    ),
    "png": b"\x89PNG\r\n\x1a\n" + pack(">I4sII", 13, b"IHDR", WIDTH, HEIGHT),
    "bmp top-down": b"BM" + bytes(12) + pack("<Iii", 40, WIDTH, -HEIGHT),
    "bmp short header": b"BM" + bytes(12) + pack("<IHH", 12, WIDTH, HEIGHT),
    "tiff little-endian": b"II*\0"
    + pack("<I4xH", 12, 9)
    + pack("<HHII", 254, 4, 1, 0)
    + pack("<HHII", 256, 4, 1, WIDTH)
    + pack("<HHII", 257, 4, 1, HEIGHT),
    "tiff big-endian": b"MM\0*"
    + pack(">IH", 8, 2)
    + pack(">HHIH2x", 256, 3, 1, WIDTH)
    + pack(">HHIH", 257, 3, 1, HEIGHT),
    "webp lossy": _build_webp(
        b"VP8 ", b"\0\0\0\x9d\x01\x2a" + pack("<HH", WIDTH | 0x4000, HEIGHT)
    ),
    "webp lossless": _build_webp(
        b"VP8L", b"\x2f" + pack("<I", WIDTH - 1 | HEIGHT - 1 << 14 | 1 << 28)
    ),
    "webp extended": _build_webp(
        b"VP8X",
        bytes(4)
        + (WIDTH - 1).to_bytes(3, "little")
        + (HEIGHT - 1).to_bytes(3, "little"),
    ),
}
