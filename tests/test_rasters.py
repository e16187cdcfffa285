"""GeoTIFF blocks: codec round trips and a distributed export and ingest."""

import os
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrapane.plans import rasters
from terrapane.sources import geotiff


@pytest.mark.parametrize("sample", ["float32", "int16"])
@pytest.mark.parametrize("compression", ["deflate", "none"])
def test_codec_round_trip(sample, compression):
    rng = np.random.default_rng(1)
    stack = rng.integers(-3000, 3000, size=(3, 37, 21)).astype(geotiff.SAMPLES[sample][0])
    if sample == "float32":
        stack[1, 5, 7] = np.nan
    buf = geotiff.encode(stack, 100, 250, {"zone": "z", "period": 8084, "bands": ["a", "b", "c"]},
                         sample, compression)
    back, x0, y0, desc = geotiff.decode(buf)
    assert (x0, y0) == (100, 250) and desc["period"] == 8084
    assert back.dtype == stack.dtype and np.array_equal(back, stack, equal_nan=sample == "float32")


def test_unsupported_compression_is_rejected():
    buf = bytearray(geotiff.encode(np.zeros((1, 2, 2), np.float32), 0, 0, {}, "float32", "none"))
    (n,) = struct.unpack_from("<H", buf, 8)
    for k in range(n):
        tag = struct.unpack_from("<H", buf, 10 + 12 * k)[0]
        if tag == 259:
            struct.pack_into("<H", buf, 10 + 12 * k + 8, 7)
    with pytest.raises(ValueError, match="compression 7"):
        geotiff.decode(bytes(buf))


def test_export_and_ingest_keep_values_and_positions(spark):
    rows = [("z", 8084, x, y, float(x), float(y), float(x * y), float("nan") if x == y else 1.0)
            for x in range(-3, 9) for y in range(5) if (x, y) != (2, 2)]
    df = spark.createDataFrame(rows, "zone string, period int, x int, y int, B2 float, "
                                     "B3 float, B4 float, B8 float")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tiles")
    manifest = rasters.export_blocks(df, folder, block=4).collect()
    assert sum(r["pixels"] for r in manifest) == len(rows)
    assert len(manifest) == len({(x // 4, y // 4) for _, _, x, y, *_ in rows})
    back = rasters.ingest_files(spark, folder).drop("path")
    # No-data (NaN) comes back as NULL, the tables' convention for gaps.
    want = df.withColumns({b: F.nanvl(b, F.lit(None).cast("float")) for b in ("B2", "B3", "B4", "B8")})
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def lzw_encode(data: bytes) -> bytes:
    """A plain TIFF LZW encoder (early change), written apart from the decoder."""
    out_bits, out = [], bytearray()
    table = {bytes((i,)): i for i in range(256)}
    next_code, width = 258, 9
    out_bits.append((256, width))
    w = b""
    for c in data:
        wc = w + bytes((c,))
        if wc in table:
            w = wc
            continue
        out_bits.append((table[w], width))
        table[wc] = next_code
        next_code += 1
        if next_code == (1 << width) - 1 + 1 and width < 12:
            width += 1
        if next_code >= 4094:
            out_bits.append((256, width))
            table = {bytes((i,)): i for i in range(256)}
            next_code, width = 258, 9
        w = bytes((c,))
    if w:
        out_bits.append((table[w], width))
    out_bits.append((257, width))
    acc, nbits = 0, 0
    for code, n in out_bits:
        acc = (acc << n) | code
        nbits += n
        while nbits >= 8:
            nbits -= 8
            out.append((acc >> nbits) & 0xFF)
            acc &= (1 << nbits) - 1
    if nbits:
        out.append((acc << (8 - nbits)) & 0xFF)
    return bytes(out)


@pytest.mark.parametrize("size", [10, 3000, 200000])
def test_lzw_round_trip(size):
    rng = np.random.default_rng(size)
    data = bytes(rng.integers(0, 7, size=size).astype(np.uint8)) + bytes(range(256)) * 3
    assert geotiff.lzw_decode(lzw_encode(data)) == data


def tiff(strips, width, height, bands, tags):
    """A minimal made-up TIFF: the given strips and (tag, type, values) entries."""
    types = {3: "H", 4: "I", 12: "d"}
    entries = sorted(tags + [(273, 4, [0] * len(strips)), (279, 4, [len(x) for x in strips]),
                             (256, 4, [width]), (257, 4, [height]), (277, 3, [bands])])
    head = 8 + 2 + 12 * len(entries) + 4
    extra, where = bytearray(), {}
    for tag, typ, vals in entries:
        data = struct.pack("<" + types[typ] * len(vals), *vals)
        if len(data) > 4:
            where[tag] = head + len(extra)
            extra += data
    offsets, pos = [], head + len(extra)
    for x in strips:
        offsets.append(pos)
        pos += len(x)
    out = bytearray(b"II*\0" + struct.pack("<IH", 8, len(entries)))
    for tag, typ, vals in entries:
        vals = offsets if tag == 273 else vals
        data = struct.pack("<" + types[typ] * len(vals), *vals)
        if len(data) > 4:
            extra[where[tag] - head:where[tag] - head + len(data)] = data
        out += struct.pack("<HHI", tag, typ, len(vals))
        out += struct.pack("<I", where[tag]) if len(data) > 4 else data.ljust(4, b"\0")
    return bytes(out + struct.pack("<I", 0) + extra + b"".join(strips))


def test_lzw_strips_with_horizontal_differencing_are_read():
    rng = np.random.default_rng(4)
    stack = rng.integers(-500, 500, size=(2, 20, 30)).astype(np.int16)
    pixels = np.moveaxis(stack, 0, -1)
    diff = np.diff(pixels, axis=1, prepend=np.zeros((20, 1, 2), np.int16)).astype("<i2")
    strips = [lzw_encode(diff[r:r + 8].tobytes()) for r in range(0, 20, 8)]
    tags = [(258, 3, [16, 16]), (259, 3, [5]), (278, 4, [8]), (284, 3, [1]), (339, 3, [2, 2]),
            (33550, 12, [1.0, 1.0, 0.0]), (33922, 12, [0.0, 0.0, 0.0, 5.0, -6.0, 0.0])]
    plain, x0, y0, _ = geotiff.decode(tiff(strips, 30, 20, 2, tags))
    assert not np.array_equal(plain, stack)
    back, x0, y0, _ = geotiff.decode(tiff(strips, 30, 20, 2, tags + [(317, 3, [2])]))
    assert (x0, y0) == (5, 6) and np.array_equal(back, stack)
    floats = [(258, 3, [32]), (259, 3, [5]), (278, 4, [8]), (339, 3, [3]), (317, 3, [3])]
    with pytest.raises(ValueError, match="predictor"):
        geotiff.decode(tiff([lzw_encode(b"\0" * 16)], 2, 2, 1, floats))
