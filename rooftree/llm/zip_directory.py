"""Locate the members of a ZIP file from its central directory, using only range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Record(NamedTuple):
    signature: bytes
    layout: str

    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size()
        ):
            raise ValueError(
                f"The ZIP record {self.signature!r} is missing or cut short."
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size(), offset))


# ZIP record layouts (APPNOTE 4.3). Unused fields are skipped.
_EOCD = _Record(b"PK\x05\x06", "<10xHIIH")
_ZIP64_EOCD_LOCATOR = _Record(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _Record(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = _Record(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Record(b"PK\x03\x04", "<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_SEE_EXTRA_FIELD, _EXTRA_FIELD_64 = 0xFFFFFFFF, 1
_UTF8_FLAG = 0x800

_CHUNK_BYTES = 2**20


class Member(NamedTuple):
    """A ZIP entry.

    Its ``size`` bytes, compressed with ``method``, follow the local header at ``header_offset``.
    """

    name: str
    method: int
    size: int
    header_offset: int

    def start(self, file: pa.NativeFile) -> int:
        """Return the data offset. The local and central headers may differ in length."""
        lengths = _LOCAL_HEADER.read(file, self.header_offset)
        return self.header_offset + _LOCAL_HEADER.size() + sum(lengths)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is packed by the unknown method {self.method}."
            )
        stream = file.get_stream(self.start(file), self.size)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        while chunk := stream.read(_CHUNK_BYTES):
            yield decompressor.decompress(chunk) if self.method == DEFLATED else chunk


def list_members(file: pa.NativeFile) -> list[Member]:
    """List the entries of the central directory. Raise ``ValueError`` if it is missing or corrupt."""
    n_entries, size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(n_entries):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _CENTRAL_HEADER.unpack(directory, pos)
        )
        name_start = pos + _CENTRAL_HEADER.size()
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        members.append(Member(name, method, compressed_size, header_offset))
        pos = name_start + sum(lengths)
    return members


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size() + _EOCD.size() + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear inside a comment. The real EOCD record's comment ends at EOF.
    for comment_length, pos in enumerate(range(len(tail) - _EOCD.size(), -1, -1)):
        if (
            tail.startswith(_EOCD.signature, pos)
            and _EOCD.unpack(tail, pos)[-1] == comment_length
        ):
            locator = tail[max(0, pos - _ZIP64_EOCD_LOCATOR.size()) : pos]
            if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
                return _ZIP64_EOCD.read(file, *_ZIP64_EOCD_LOCATOR.unpack(locator))
            return _EOCD.unpack(tail, pos)[:-1]
    raise ValueError("It does not end with a ZIP directory.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with successive values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _EXTRA_FIELD_64:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return [
                next(zip64_values, value) if value == _SEE_EXTRA_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
