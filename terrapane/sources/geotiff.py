"""Georeferenced raster files (GeoTIFF) for blocks of pixel tables.

Only what the raster jobs need: north-up, strip-organised, pixel-interleaved
images in classic little-endian TIFF.  Files are written with float32 or
int16 samples, Deflate-compressed; files are read uncompressed, Deflate or
LZW, with or without horizontal differencing of integer samples.  Other
layouts (tiles, JPEG, floating-point prediction, big-endian, BigTIFF) are
rejected with a clear error rather than misread.

Georeferencing maps the grid coordinates of the pixel tables: raster column
``c`` and row ``r`` of a block whose first pixel is ``(x0, y0)`` hold grid
cell ``(x0 + c, y0 + r)``.  It is stored as a model tie point
``(0, 0) -> (x0, -y0)`` with a pixel scale of 1, so the model ``y`` axis
points north as GeoTIFF readers expect.  Band names, zone and quarter are
kept as JSON in the image description, and NaN is declared as no-data.
"""

from __future__ import annotations

import json
import struct
import zlib

import numpy as np

_TYPES = {1: "B", 2: "s", 3: "H", 4: "I", 12: "d"}
_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 12: 8}
#: Sample kinds: numpy type, bits per sample, TIFF sample format (1 uint, 2 int, 3 float).
SAMPLES = {"float32": (np.dtype("<f4"), 32, 3), "int16": (np.dtype("<i2"), 16, 2)}
COMPRESSION = {"none": 1, "deflate": 8}
ROWS_PER_STRIP = 16


def _entry(tag: int, typ: int, values) -> tuple:
    if typ == 2:
        data = values.encode() + b"\0"
        count = len(data)
    else:
        values = list(values)
        count = len(values)
        data = struct.pack("<" + _TYPES[typ] * count, *values)
    return tag, typ, count, data


def encode(stack: np.ndarray, x0: int, y0: int, description: dict,
           sample: str = "float32", compression: str = "deflate") -> bytes:
    """A GeoTIFF holding ``stack`` (bands, rows, columns)."""
    dtype, bits, fmt = SAMPLES[sample]
    bands, height, width = stack.shape
    pixels = np.ascontiguousarray(np.moveaxis(stack.astype(dtype), 0, -1))
    strips = []
    for r in range(0, height, ROWS_PER_STRIP):
        raw = pixels[r:r + ROWS_PER_STRIP].tobytes()
        strips.append(zlib.compress(raw, 6) if compression == "deflate" else raw)
    nodata = "nan" if sample == "float32" else "-32768"
    entries = [
        _entry(256, 4, [width]), _entry(257, 4, [height]), _entry(258, 3, [bits] * bands),
        _entry(259, 3, [COMPRESSION[compression]]), _entry(262, 3, [1]),
        _entry(270, 2, json.dumps(description)), _entry(273, 4, [0] * len(strips)),
        _entry(277, 3, [bands]), _entry(278, 4, [ROWS_PER_STRIP]),
        _entry(279, 4, [len(s) for s in strips]), _entry(284, 3, [1]),
        _entry(339, 3, [fmt] * bands), _entry(33550, 12, [1.0, 1.0, 0.0]),
        _entry(33922, 12, [0.0, 0.0, 0.0, float(x0), float(-y0), 0.0]),
        # GeoKey directory: version 1.1.0, 2 keys: raster is pixel-is-area,
        # model type projected with a user-defined system.
        _entry(34735, 3, [1, 1, 0, 2, 1024, 0, 1, 1, 1025, 0, 1, 1]),
        _entry(42113, 2, nodata),
    ]
    entries.sort(key=lambda e: e[0])
    ifd_size = 2 + 12 * len(entries) + 4
    out = bytearray(b"II*\0" + struct.pack("<I", 8))
    extra_at = 8 + ifd_size
    extra = bytearray()
    placed = {}
    for tag, typ, count, data in entries:
        if len(data) > 4:
            placed[tag] = extra_at + len(extra)
            extra += data + (b"\0" if len(data) % 2 else b"")
    strip_at = extra_at + len(extra)
    offsets, pos = [], strip_at
    for s in strips:
        offsets.append(pos)
        pos += len(s)
    ifd = bytearray(struct.pack("<H", len(entries)))
    for tag, typ, count, data in entries:
        if tag == 273:
            data = struct.pack("<" + "I" * len(offsets), *offsets)
            if len(data) > 4:
                extra[placed[tag] - extra_at:placed[tag] - extra_at + len(data)] = data
        ifd += struct.pack("<HHI", tag, typ, count)
        ifd += struct.pack("<I", placed[tag]) if len(data) > 4 else data.ljust(4, b"\0")
    ifd += struct.pack("<I", 0)
    out += ifd + extra
    for s in strips:
        out += s
    return bytes(out)


def lzw_decode(data: bytes) -> bytes:
    """Decode TIFF LZW: codes of 9 to 12 bits, most significant bit first,
    256 clears the table, 257 ends the strip, and the code width grows one
    code early (when the next free code reaches 2^width - 1)."""
    out = bytearray()
    table = [bytes((i,)) for i in range(256)] + [b"", b""]
    width, acc, bits, prev = 9, 0, 0, b""
    for byte in data:
        acc = (acc << 8) | byte
        bits += 8
        while bits >= width:
            bits -= width
            code = (acc >> bits) & ((1 << width) - 1)
            acc &= (1 << bits) - 1
            if code == 256:
                del table[258:]
                width, prev = 9, b""
                continue
            if code == 257:
                return bytes(out)
            if code < len(table):
                entry = table[code]
                if prev:
                    table.append(prev + entry[:1])
            elif prev:
                entry = prev + prev[:1]
                table.append(entry)
            else:
                raise ValueError("corrupt LZW data")
            out += entry
            prev = entry
            if len(table) >= (1 << width) - 1 and width < 12:
                width += 1
    return bytes(out)


def _tags(buf: bytes) -> dict[int, object]:
    if buf[:4] != b"II*\0":
        raise ValueError("only classic little-endian TIFF is supported")
    (ifd,) = struct.unpack_from("<I", buf, 4)
    (n,) = struct.unpack_from("<H", buf, ifd)
    tags: dict[int, object] = {}
    for k in range(n):
        tag, typ, count = struct.unpack_from("<HHI", buf, ifd + 2 + 12 * k)
        if typ not in _TYPES:
            continue
        size = _SIZES[typ] * count
        at = ifd + 2 + 12 * k + 8
        if size > 4:
            (at,) = struct.unpack_from("<I", buf, at)
        if typ == 2:
            tags[tag] = buf[at:at + count].rstrip(b"\0").decode()
        else:
            tags[tag] = list(struct.unpack_from("<" + _TYPES[typ] * count, buf, at))
    return tags


def decode(buf: bytes) -> tuple[np.ndarray, int, int, dict]:
    """(stack of bands, x0, y0, description) of a file written by :func:`encode`
    or by another writer using the same supported layout."""
    t = _tags(buf)
    if 322 in t or 273 not in t:
        raise ValueError("tiled TIFF layouts are not supported")
    comp = t.get(259, [1])[0]
    if comp not in (1, 5, 8, 32946):
        raise ValueError(f"TIFF compression {comp} is not supported")
    predictor = t.get(317, [1])[0]
    if t.get(284, [1])[0] != 1:
        raise ValueError("only pixel-interleaved TIFF is supported")
    width, height = t[256][0], t[257][0]
    bands = t.get(277, [1])[0]
    bits, fmt = t[258][0], t.get(339, [1])[0]
    kinds = {(32, 3): "<f4", (64, 3): "<f8", (16, 2): "<i2", (16, 1): "<u2", (8, 1): "u1",
             (32, 2): "<i4"}
    if (bits, fmt) not in kinds:
        raise ValueError(f"sample type {bits} bits, format {fmt} is not supported")
    if predictor not in (1, 2) or (predictor == 2 and fmt == 3):
        raise ValueError(f"TIFF predictor {predictor} is not supported for this sample type")
    raw = bytearray()
    for off, cnt in zip(t[273], t[279]):
        chunk = buf[off:off + cnt]
        if comp == 5:
            chunk = lzw_decode(chunk)
        elif comp != 1:
            chunk = zlib.decompress(chunk)
        raw += chunk
    pixels = np.frombuffer(bytes(raw), dtype=kinds[(bits, fmt)], count=width * height * bands)
    pixels = pixels.reshape(height, width, bands)
    if predictor == 2:
        # Horizontal differencing: each sample is stored as the difference to
        # its left neighbour in the same row and band.
        pixels = np.cumsum(pixels, axis=1, dtype=pixels.dtype)
    stack = np.moveaxis(pixels, -1, 0)
    tie = t.get(33922, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0])
    scale = t.get(33550, [1.0, 1.0, 0.0])
    if scale[0] != 1.0 or scale[1] != 1.0:
        raise ValueError("only unit pixel scale (grid coordinates) is supported")
    x0 = int(round(tie[3] - tie[0]))
    y0 = int(round(-tie[4] - tie[1]))
    desc = json.loads(t[270]) if isinstance(t.get(270), str) and t[270].startswith("{") else {}
    return stack, x0, y0, desc
