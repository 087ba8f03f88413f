"""Locate the members of a ZIP file from its central directory, using a few byte-range reads."""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from veilmart.errors import VeilmartError

# Takes a byte count and an offset, like ``read_at`` on an Arrow file.
ReadAt = Callable[[int, int], bytes]

STORED, DEFLATED = 0, 8

# ZIP record formats as (signature, layout) pairs. Only the fields needed here are unpacked.
_EOCD = (b"PK\x05\x06", struct.Struct("<12xIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = (b"PK\x06\x06", struct.Struct("<40xQQ"))
_CENTRAL_DIRECTORY_HEADER = (b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x001, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 2**20


class BrokenArchiveError(VeilmartError):
    """Raised when an archive is truncated, corrupt, or does not support byte-range reads."""


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive, occupying ``stored_size`` bytes after its local header."""

    name: str
    method: int
    stored_size: int
    header_offset: int
    crc32: int

    def data_offset(self, read_at: ReadAt) -> int:
        """Return the data's offset. The local header may be longer than the directory entry."""
        header_size = _LOCAL_HEADER[1].size
        name_size, extra_size = _unpack(
            _LOCAL_HEADER, read_at(header_size, self.header_offset)
        )
        return self.header_offset + header_size + name_size + extra_size

    def chunks(self, read_at: ReadAt) -> Iterator[bytes]:
        """Yield the uncompressed content in chunks. Raises at the end on a checksum mismatch."""
        if self.method not in (STORED, DEFLATED):
            raise BrokenArchiveError(
                f"{self.name} is compressed by method {self.method}"
            )
        start = self.data_offset(read_at)
        stop = start + self.stored_size
        raw = (
            read_at(min(_READ_BYTES, stop - pos), pos)
            for pos in range(start, stop, _READ_BYTES)
        )
        checksum = 0
        for chunk in raw if self.method == STORED else inflate(raw, -zlib.MAX_WBITS):
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        if checksum != self.crc32:
            raise BrokenArchiveError(f"{self.name} does not match its checksum")


def read_directory(read_at: ReadAt, file_size: int) -> dict[str, ZipMember]:
    """Return the members of a ZIP or ZIP64 file of ``file_size`` bytes, keyed by name."""
    directory = read_at(*_locate_directory(read_at, file_size))
    members, pos = {}, 0
    while pos < len(directory):
        flags, method, crc32, stored_size, uncompressed_size, *lengths, offset = (
            _unpack(_CENTRAL_DIRECTORY_HEADER, directory, pos)
        )
        name_pos = pos + _CENTRAL_DIRECTORY_HEADER[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BrokenArchiveError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, stored_size, offset = _apply_zip64_extra(
            [uncompressed_size, stored_size, offset], extra
        )
        members[name] = ZipMember(name, method, stored_size, offset, crc32)
        pos = name_pos + sum(lengths)
    return members


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. Each stream must be complete."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            try:
                yield decompressor.decompress(chunk, _READ_BYTES)
            except zlib.error as error:
                raise BrokenArchiveError(
                    f"a member cannot be decompressed: {error}"
                ) from error
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise BrokenArchiveError("a compressed member is cut off")


def _locate_directory(read_at: ReadAt, file_size: int) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    (signature, eocd), locator = _EOCD, _ZIP64_LOCATOR[1]
    tail_size = min(file_size, locator.size + eocd.size + _MAX_COMMENT_BYTES)
    tail = read_at(tail_size, file_size - tail_size)
    pos = tail.rfind(signature, 0, max(0, tail_size - eocd.size + len(signature)))
    # The signature may also appear in the comment; the real EOCD record's comment ends at EOF.
    while pos >= 0 and pos + eocd.size + eocd.unpack_from(tail, pos)[2] != tail_size:
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise BrokenArchiveError("there is no ZIP directory at the end of the file")
    if pos >= locator.size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator.size):
        (offset,) = locator.unpack_from(tail, pos - locator.size)
        return _unpack(_ZIP64_EOCD, read_at(_ZIP64_EOCD[1].size, offset))
    return eocd.unpack_from(tail, pos)[:2]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their values from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
        pos += 4 + length
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise BrokenArchiveError("a ZIP64 entry lacks its sizes")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, pos) or len(data) < pos + layout.size:
        raise BrokenArchiveError(
            f"a ZIP record {signature!r} is not where it should be"
        )
    return layout.unpack_from(data, pos)
