"""A file format for token ids, bit-packed to the minimum width for the vocabulary. All integers are little-endian.

| Section       | Contents                                                                       |
| ------------- | ------------------------------------------------------------------------------ |
| blocks        | `block_ids` ids each (the last may have fewer), LSB first, byte-aligned        |
| block offsets | 64 bits per block: its start offset; then the end offset of the last block     |
| documents     | 64 bits per document: its id, in ascending order                               |
| starts        | 64 bits per document: its token offset; then the total token count             |
| checksums     | 32 bits per block: the CRC-32 of its bytes                                     |
| metadata      | block and document counts (64 bits each), `block_ids` and `bits` (32 each)     |
| trailer       | the CRC-32 of the block offsets through the metadata; then `MAGIC`             |

Any token range is fetched in a single read of only the blocks it spans. Data loaders can use `TokenFile` without Spark.
"""

import struct
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

MAGIC = b"TOKBITS2"
IDS_PER_BLOCK = 4096

_SHAPE, _SEAL = "<QQII", "<I8s"
_SHAPE_BYTES = struct.calcsize(_SHAPE)
_FOOTER_BYTES = _SHAPE_BYTES + struct.calcsize(_SEAL)
_WORD, _NUMBER = np.dtype("<u4"), np.dtype("<i8")
# A group of this many ids is word-aligned at any bit width, so each lane uses the same shift in every group.
_WORD_BITS = 32


class CorruptTokenFileError(ValueError):
    """Raised when a file is truncated, modified or not a token file."""


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id below `vocabulary_size`."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack the ids contiguously, using `bit_width` bits each."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"The id {ids.max()} does not fit in {bit_width} bits")
    lanes = (
        np.pad(ids.astype(_WORD, copy=False), (0, -len(ids) % _WORD_BITS))
        .reshape(-1, _WORD_BITS)
        .T
    )
    words = np.zeros((bit_width, lanes.shape[1]), _WORD)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bit_width, _WORD_BITS)
        words[word_idx] |= lane << shift
        if shift + bit_width > _WORD_BITS:
            words[word_idx + 1] |= lane >> (_WORD_BITS - shift)
    return words.T.tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_ids(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from the output of `pack_ids`."""
    words = (
        np.frombuffer(data + bytes(-len(data) % (bit_width * _WORD.itemsize)), _WORD)
        .reshape(-1, bit_width)
        .T
    )
    lanes = np.empty((_WORD_BITS, words.shape[1]), _WORD)
    for lane_idx in range(_WORD_BITS):
        word_idx, shift = divmod(lane_idx * bit_width, _WORD_BITS)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + bit_width > _WORD_BITS:
            lanes[lane_idx] |= words[word_idx + 1] << (_WORD_BITS - shift)
    lanes &= (1 << bit_width) - 1
    return lanes.T.ravel()[:count]


def _build_checksum_trailer(index: bytes, metadata: bytes) -> bytes:
    return struct.pack(_SEAL, zlib.crc32(metadata, zlib.crc32(index)), MAGIC)


class TokenFileWriter:
    """Streams documents to a file in ascending id order. Only the index is kept in memory until `finish`."""

    def __init__(
        self, stream: pa.NativeFile, bit_width: int, block_ids: int = IDS_PER_BLOCK
    ) -> None:
        if block_ids < 1 or block_ids % 8:
            raise ValueError(f"A block must hold a multiple of 8 ids, not {block_ids}")
        self._stream = stream
        self._bits = bit_width
        self._block_ids = block_ids
        self._waiting = np.zeros(0, _WORD)
        self._offsets, self._checksums = [0], []
        self._doc_ids = [np.zeros(0, _NUMBER)]
        self._counts = [np.zeros(1, _NUMBER)]

    def add(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and their concatenated token ids."""
        self._doc_ids.append(np.array(doc_ids, _NUMBER))
        self._counts.append(token_counts)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % self._block_ids]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        doc_ids = np.concatenate(self._doc_ids)
        starts = np.concatenate(self._counts).cumsum()
        if (doc_ids[1:] <= doc_ids[:-1]).any():
            raise ValueError(
                "Documents must be added in ascending order of their ids, each once"
            )
        index = (
            np.concatenate([self._offsets, doc_ids, starts]).astype(_NUMBER).tobytes()
        )
        index += np.array(self._checksums, _WORD).tobytes()
        metadata = struct.pack(
            _SHAPE, len(self._checksums), len(doc_ids), self._block_ids, self._bits
        )
        self._stream.write(index + metadata + _build_checksum_trailer(index, metadata))

    def _write_blocks(self, ids: np.ndarray) -> None:
        data = pack_ids(ids, self._bits)
        block_bytes = self._block_ids * self._bits // 8
        for block in (
            data[start : start + block_bytes]
            for start in range(0, len(data), block_bytes)
        ):
            self._offsets.append(self._offsets[-1] + len(block))
            self._checksums.append(zlib.crc32(block))
        self._stream.write(data)


class TokenFile:
    """Random-access reader for an open file. Document `doc_ids[i]` spans tokens `starts[i]` to `starts[i + 1]`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, index_end) if index_end >= 0 else b""
        if not footer.endswith(MAGIC):
            raise CorruptTokenFileError("The file does not end like a token file")
        metadata = footer[:_SHAPE_BYTES]
        trailer = footer[_SHAPE_BYTES:]
        n_blocks, n_docs, self._block_ids, self.bits = struct.unpack(_SHAPE, metadata)
        n_entries = n_blocks + 1 + 2 * n_docs + 1
        index_bytes = n_entries * _NUMBER.itemsize + n_blocks * _WORD.itemsize
        index = (
            file.read_at(index_bytes, index_end - index_bytes)
            if index_bytes <= index_end
            else b""
        )
        if trailer != _build_checksum_trailer(index, metadata):
            raise CorruptTokenFileError("The file's index fails its checksum")
        entries = np.frombuffer(index, _NUMBER, n_entries)
        self._offsets, self.doc_ids, self.starts = np.split(
            entries, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self._checksums = np.frombuffer(index, _WORD, offset=entries.nbytes)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from offset `start` to `stop` (exclusive), relative to the start of the file."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"The range from {start} to {stop} is not within the file's {len(self)} ids"
            )
        start_block = start // self._block_ids
        end_block = -(-stop // self._block_ids)
        offsets = (
            self._offsets[start_block : end_block + 1] - self._offsets[start_block]
        ).tolist()
        data = self._file.read_at(offsets[-1], self._offsets[start_block])
        if [zlib.crc32(data[lo:hi]) for lo, hi in pairwise(offsets)] != self._checksums[
            start_block:end_block
        ].tolist():
            raise CorruptTokenFileError(
                f"A block between the ids at {start} and {stop} fails its checksum"
            )
        base_offset = start_block * self._block_ids
        return unpack_ids(data, self.bits, stop - base_offset)[start - base_offset :]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document."""
        doc_idx = int(np.searchsorted(self.doc_ids, doc_id))
        if doc_id not in self.doc_ids[doc_idx : doc_idx + 1]:
            raise KeyError(doc_id)
        return self.ids(*self.starts[doc_idx : doc_idx + 2].tolist())
