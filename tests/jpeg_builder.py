"""Builds small made-up JPEG files with chosen Exif tags, for tests only."""

from __future__ import annotations

import struct


def _ifd(entries, endian, base):
    """Pack one IFD at offset ``base``; entries are (tag, type, count, payload bytes)."""
    n = len(entries)
    data_off = base + 2 + 12 * n + 4
    head = struct.pack(endian + "H", n)
    extra = b""
    for tag, typ, count, payload in entries:
        if len(payload) <= 4:
            head += struct.pack(endian + "HHI", tag, typ, count) + payload.ljust(4, b"\0")
        else:
            head += struct.pack(endian + "HHII", tag, typ, count, data_off + len(extra))
            extra += payload
    head += struct.pack(endian + "I", 0)
    return head + extra


def _rationals(values, endian):
    out = b""
    for num, den in values:
        out += struct.pack(endian + "II", num, den)
    return out


def make_jpeg(lat=None, lat_ref=b"N", lon=None, lon_ref=b"W", taken=b"2020:05:06 07:08:09",
              big_endian=False, exif=True, gps=True, truncate_exif=False) -> bytes:
    """A JPEG whose Exif carries the given GPS rationals and capture time.

    ``lat``/``lon`` are three (numerator, denominator) pairs.
    """
    e = ">" if big_endian else "<"
    soi, sos = b"\xff\xd8", b"\xff\xda\x00\x04\x00\x00" + b"\x11" * 8 + b"\xff\xd9"
    if not exif:
        app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\0" + b"\0" * 9
        return soi + app0 + sos
    header = (b"MM" if big_endian else b"II") + struct.pack(e + "HI", 42, 8)
    # IFD0 at 8 with pointers; Exif IFD and GPS IFD follow.
    ifd0_entries_count = 2 if gps else 1
    ifd0_size = 2 + 12 * ifd0_entries_count + 4
    exif_off = 8 + ifd0_size
    exif_ifd = _ifd([(0x9003, 2, len(taken) + 1, taken + b"\0")], e, exif_off) if taken else \
        _ifd([], e, exif_off)
    gps_off = exif_off + len(exif_ifd)
    entries0 = [(0x8769, 4, 1, struct.pack(e + "I", exif_off))]
    gps_ifd = b""
    if gps:
        entries0.append((0x8825, 4, 1, struct.pack(e + "I", gps_off)))
        g = []
        if lat is not None:
            g += [(1, 2, 2, lat_ref + b"\0"), (2, 5, 3, _rationals(lat, e))]
        if lon is not None:
            g += [(3, 2, 2, lon_ref + b"\0"), (4, 5, 3, _rationals(lon, e))]
        gps_ifd = _ifd(g, e, gps_off)
    tiff = header + _ifd(entries0, e, 8) + exif_ifd + gps_ifd
    if truncate_exif:
        tiff = tiff[: len(tiff) - 10]
    payload = b"Exif\0\0" + tiff
    app1 = b"\xff\xe1" + struct.pack(">H", len(payload) + 2) + payload
    return soi + app1 + sos
