"""Read an image's format and dimensions from its header without decoding the pixels."""

import re
from struct import unpack_from

Size = tuple[int, int]

_MAX_DIMENSION = 2**31 - 1

# JPEG markers: start of frame (SOF), standalone (no length field) and end of header (EOI, SOS).
_JPEG_SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_STANDALONE_MARKERS = frozenset({0x01, *range(0xD0, 0xD9)})
_JPEG_STOP_MARKERS = frozenset({0xD9, 0xDA})

# TIFF tags for width and height, and the struct codes of the BYTE, SHORT and LONG field types.
_TIFF_WIDTH, _TIFF_HEIGHT = 256, 257
_TIFF_INTEGER_FORMATS = {1: "B", 3: "H", 4: "I"}


def _parse_jpeg_size(content: bytes) -> Size:
    offset = 2
    while (
        content[offset] == 0xFF
        and (marker := content[offset + 1]) not in _JPEG_STOP_MARKERS
    ):
        if marker in _JPEG_SOF_MARKERS:
            height, width = unpack_from(">HH", content, offset + 5)
            return width, height
        if marker == 0xFF:
            offset += 1
        elif marker in _JPEG_STANDALONE_MARKERS:
            offset += 2
        else:
            offset += 2 + unpack_from(">H", content, offset + 2)[0]
    raise ValueError("JPEG without a frame header")


def _parse_png_size(content: bytes) -> Size:
    if content[12:16] != b"IHDR":
        raise ValueError("PNG without a header chunk")
    return unpack_from(">II", content, 16)


def _parse_bmp_size(content: bytes) -> Size:
    has_core_header = unpack_from("<I", content, 14)[0] == 12
    width, height = unpack_from("<HH" if has_core_header else "<ii", content, 18)
    return width, abs(height)


def _parse_tiff_size(content: bytes) -> Size:
    byte_order = "<" if content.startswith(b"II") else ">"
    (ifd_offset,) = unpack_from(byte_order + "I", content, 4)
    (entry_count,) = unpack_from(byte_order + "H", content, ifd_offset)
    dimensions = {}
    for offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * entry_count, 12):
        tag, field_type = unpack_from(byte_order + "HH", content, offset)
        if tag in (_TIFF_WIDTH, _TIFF_HEIGHT) and field_type in _TIFF_INTEGER_FORMATS:
            (dimensions[tag],) = unpack_from(
                byte_order + _TIFF_INTEGER_FORMATS[field_type], content, offset + 8
            )
        if len(dimensions) == 2:
            return dimensions[_TIFF_WIDTH], dimensions[_TIFF_HEIGHT]
    raise ValueError("TIFF without a size")


def _parse_webp_size(content: bytes) -> Size:
    chunk_type = content[12:16]
    if chunk_type == b"VP8 " and content[23:26] == b"\x9d\x01\x2a":
        width, height = unpack_from("<HH", content, 26)
        return width & 0x3FFF, height & 0x3FFF
    if chunk_type == b"VP8L" and content[20:21] == b"\x2f":
        (bits,) = unpack_from("<I", content, 21)
        return (bits & 0x3FFF) + 1, (bits >> 14 & 0x3FFF) + 1
    if chunk_type == b"VP8X":
        width, height = unpack_from("3s3s", content, 24)
        return int.from_bytes(width, "little") + 1, int.from_bytes(height, "little") + 1
    raise ValueError("WebP without a picture chunk")


# File signature (magic bytes) and size parser for each format.
_FORMATS = {
    "jpeg": (re.compile(rb"\xff\xd8\xff"), _parse_jpeg_size),
    "png": (re.compile(rb"\x89PNG\r\n\x1a\n"), _parse_png_size),
    "bmp": (re.compile(rb"BM"), _parse_bmp_size),
    "tiff": (re.compile(rb"II\*\x00|MM\x00\*"), _parse_tiff_size),
    "webp": (re.compile(rb"RIFF....WEBP", re.DOTALL), _parse_webp_size),
}


def read_header(content: bytes) -> tuple[str, int, int]:
    """Return an image's format, width and height.

    Raises if the format is unsupported or the header is invalid or truncated.
    """
    for image_format, (signature, parse_size) in _FORMATS.items():
        if signature.match(content):
            width, height = parse_size(content)
            if not (0 < width <= _MAX_DIMENSION and 0 < height <= _MAX_DIMENSION):
                raise ValueError(f"impossible size {width} x {height}")
            return image_format, width, height
    raise ValueError("not a known image format")
