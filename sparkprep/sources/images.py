"""Image decoding and encoding for image files stored as binary rows.

Decodes PNG (8-bit grey, grey+alpha, RGB, RGBA and palette, all five scanline
filters) and uncompressed 24/32-bit BMP with NumPy and zlib; encodes 24-bit BMP.
Pixels travel between steps as raw 8-bit BGR bytes, the layout of Spark's image
source, with ``height``, ``width`` and ``nChannels`` beside them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# File extensions accepted as images (case ignored).
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff", "webp", "gif")

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PNG_MODES = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}


class DecodeError(ValueError):
    """The bytes are not an image this module can decode."""


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    data = np.frombuffer(raw, dtype=np.uint8)
    if data.size < height * (stride + 1):
        raise DecodeError("truncated image data")
    rows = data[: height * (stride + 1)].reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        kind = rows[y, 0]
        line = rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) & 0xFF).reshape(-1)
        elif kind == 2:
            cur = (line + prev) & 0xFF
        elif kind in (3, 4):
            cur = np.zeros(stride, dtype=np.int32)
            zero = np.zeros(bpp, dtype=np.int32)
            for x in range(0, stride, bpp):
                left = cur[x - bpp:x] if x >= bpp else zero
                up = prev[x:x + bpp]
                if kind == 3:
                    pred = (left + up) >> 1
                else:
                    up_left = prev[x - bpp:x] if x >= bpp else zero
                    p = left + up - up_left
                    pa, pb, pc = np.abs(p - left), np.abs(p - up), np.abs(p - up_left)
                    pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, up, up_left))
                cur[x:x + bpp] = (line[x:x + bpp] + pred) & 0xFF
        else:
            raise DecodeError("bad filter")
        out[y] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> tuple[np.ndarray, str]:
    """``(pixels H x W x C uint8, mode)`` of an 8-bit PNG."""
    if not data.startswith(PNG_SIGNATURE):
        raise DecodeError("not a PNG")
    pos, idat, palette, header = 8, [], None, None
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise DecodeError("truncated chunk")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
        pos += 12 + length
    if header is None or not idat:
        raise DecodeError("missing image data")
    width, height, depth, color, _, _, interlace = header
    if depth != 8 or interlace != 0 or color not in _PNG_CHANNELS:
        raise DecodeError("unsupported PNG layout")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError("corrupt image data") from exc
    channels = _PNG_CHANNELS[color]
    pixels = _unfilter(raw, height, width * channels, channels).reshape(height, width, channels)
    mode = _PNG_MODES[color]
    if color == 3:
        if palette is None:
            raise DecodeError("palette missing")
        pixels = palette[pixels[:, :, 0]]
        mode = "P"
    return pixels, mode


def decode_bmp(data: bytes) -> tuple[np.ndarray, str]:
    """``(pixels H x W x 3 RGB uint8, 'RGB')`` of an uncompressed 24/32-bit BMP."""
    if len(data) < 54 or not data.startswith(b"BM"):
        raise DecodeError("not a BMP")
    offset = struct.unpack("<I", data[10:14])[0]
    width, height = struct.unpack("<ii", data[18:26])
    bits, compression = struct.unpack("<HI", data[28:34])
    if bits not in (24, 32) or compression not in (0, 3) or width <= 0 or height == 0:
        raise DecodeError("unsupported BMP layout")
    nbytes = bits // 8
    stride = (width * nbytes + 3) & ~3
    rows = abs(height)
    if len(data) < offset + stride * rows:
        raise DecodeError("truncated BMP")
    grid = np.frombuffer(data[offset:offset + stride * rows], dtype=np.uint8).reshape(rows, stride)
    bgr = grid[:, : width * nbytes].reshape(rows, width, nbytes)[:, :, :3]
    if height > 0:
        bgr = bgr[::-1]
    return np.ascontiguousarray(bgr[:, :, ::-1]), "RGB"


def decode(data: bytes) -> tuple[np.ndarray, str]:
    """Decode by content (not by file name)."""
    if data.startswith(PNG_SIGNATURE):
        return decode_png(data)
    if data.startswith(b"BM"):
        return decode_bmp(data)
    raise DecodeError("unknown image format")


def to_bgr(pixels: np.ndarray, mode: str) -> np.ndarray:
    """Any decoded image as H x W x 3 BGR (grey replicated, alpha dropped)."""
    if pixels.shape[2] in (1, 2):
        grey = pixels[:, :, 0]
        return np.repeat(grey[:, :, None], 3, axis=2)
    return np.ascontiguousarray(pixels[:, :, 2::-1] if pixels.shape[2] >= 3 else pixels)


def encode_bmp(bgr: np.ndarray) -> bytes:
    """A 24-bit bottom-up BMP of a BGR image."""
    height, width, _ = bgr.shape
    stride = (width * 3 + 3) & ~3
    body = np.zeros((height, stride), dtype=np.uint8)
    body[:, : width * 3] = bgr[::-1].reshape(height, width * 3)
    size = 54 + body.size
    head = struct.pack("<2sIHHI", b"BM", size, 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, body.size, 2835, 2835, 0, 0)
    return head + info + body.tobytes()
