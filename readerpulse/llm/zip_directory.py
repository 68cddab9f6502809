"""Locate ZIP members by parsing the central directory with range reads (PKWARE's APPNOTE, section 4.3)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """The signature and struct layout of a ZIP record type. The layout skips unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(f"Expected a whole ZIP record {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)


_END = _RecordFormat(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<40xQQ")
_CENTRAL_ENTRY = _RecordFormat(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a format that does not support range reads."""


class ZipMember(NamedTuple):
    """A ZIP entry. ``start`` and ``length`` give the byte range of its data, as compressed by ``method``."""

    name: str
    method: int
    start: int
    length: int


def iter_zip_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            length,
            size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_ENTRY.fields(directory, pos)
        extra_pos = pos + _CENTRAL_ENTRY.size + name_size
        name = directory[extra_pos - name_size : extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(directory[extra_pos : extra_pos + extra_size])
        size, length, header_offset = (
            next(zip64_values, None) if n == _ZIP64_SENTINEL else n
            for n in (size, length, header_offset)
        )
        if None in (size, length, header_offset):
            raise ArchiveError(f"The ZIP64 field of {name} is incomplete")
        # The local header has its own name and extra field, whose lengths may differ from the central directory's.
        variable_size = sum(
            _LOCAL_HEADER.fields(file.read_at(_LOCAL_HEADER.size, header_offset))
        )
        yield ZipMember(
            name, method, header_offset + _LOCAL_HEADER.size + variable_size, length
        )
        pos = extra_pos + extra_size + comment_size


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, so only accept a record whose comment ends at EOF.
    pos = len(tail) - _END.size + 1
    while (pos := tail.rfind(_END.signature, 0, max(pos + 3, 0))) >= 0:
        size, offset, comment_size = _END.fields(tail, pos)
        if pos + _END.size + comment_size == len(tail):
            break
    else:
        raise ArchiveError("There is no end of central directory record")
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        return _ZIP64_END.fields(
            file.read_at(_ZIP64_END.size, *_ZIP64_LOCATOR.fields(tail, locator_pos))
        )
    return size, offset


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
