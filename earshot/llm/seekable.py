"""Read and write files of token ids in the Zstandard seekable format.

    frame ... frame | skippable frame: document index | skippable frame: seek table

Each frame holds the little-endian token ids of a few complete documents and can be decompressed
independently. The seek table stores each frame's compressed and decompressed sizes and the low 32
bits of the XXH64 of its content. The index is a checksummed Zstandard frame of int64 values: the
bytes per id, all ``doc_id`` values and all document lengths. Standard Zstandard decoders skip the
index and seek table, and output the raw stream of token ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from earshot.llm.words import sizes_to_offsets

# Magic numbers for the two skippable frame types and the seek table footer.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Writes documents to a stream, frame by frame. Call ``finish`` to make the file readable."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def add_frame(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append one frame of documents, given their concatenated ``token_ids``."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._append(self._compressor.compress(content), content)
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths.copy())

    def finish(self) -> None:
        """Append the document index and the seek table."""
        index = np.concatenate(
            [[self._id_bytes], *self._doc_ids, *self._lengths]
        ).astype("<i8")
        compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(
            index.tobytes()
        )
        self._append(_build_skippable_frame(INDEX_MAGIC, compressed_index), b"")
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Reads selected documents from a seekable stream, loading only the frames that contain them.

    Attributes:
        doc_ids: the document ids in file order.
        starts: each document's token offset, followed by the total token count.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = stream.seek(0, os.SEEK_END) - footer_size
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, footer_size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC) or n_frames == 0:
            raise CorruptFileError("the file does not end in a seek table")
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        table = self._read(footer_offset - table_size, table_size)
        frame_sizes, content_sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).T
        )
        self._frame_offsets = sizes_to_offsets(frame_sizes)
        self._content_offsets = sizes_to_offsets(content_sizes)

        index_bytes = self._decompress(
            n_frames - 1, struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
        )
        index = np.frombuffer(index_bytes, "<i8")
        self._id_bytes = int(index[0])
        self.doc_ids, lengths = index[1:].reshape(2, -1)
        self.starts = sizes_to_offsets(lengths)

    def documents(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids of the documents at the given ascending ``positions`` in the file."""
        frame_starts = self._content_offsets // self._id_bytes
        frames = np.searchsorted(frame_starts, self.starts[positions], "right") - 1
        current_frame, token_ids = None, None
        for position, frame in zip(positions.tolist(), frames.tolist()):
            if frame != current_frame:
                content = self._decompress(frame)
                if _checksum(content) != self._checksums[frame]:
                    raise CorruptFileError(f"frame {frame} does not match its checksum")
                current_frame = frame
                token_ids = np.frombuffer(content, f"<u{self._id_bytes}")
            start, stop = self.starts[position : position + 2] - frame_starts[frame]
            yield token_ids[start:stop]

    def _decompress(self, frame: int, header_size: int = 0) -> bytes:
        start, stop = self._frame_offsets[frame : frame + 2].tolist()
        try:
            return zstandard.decompress(
                self._read(start + header_size, stop - start - header_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._stream.seek(start)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
