"""Read gzip files member by member, so that a corrupt member does not prevent reading later ones."""

import zlib
from collections.abc import Generator, Iterator
from enum import Enum
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.workers import Batches, map_batches

GZIP_EXTENSION = ".gz"
_MAGIC = b"\x1f\x8b\x08"
# A chunk decompresses to at most 17 MB.
_CHUNK_BYTES = 2**14
_BATCH_BYTES = 2 * 2**20
_BATCH_ROWS = 10_000
_SPOOL_BYTES = 32 * 2**20
_LINE_SCHEMA = pa.schema(
    {"path": pa.string(), "body": pa.binary(), "unreadable": pa.bool_()}
)
# Make the text source return the raw compressed bytes. Truncated reads are detected using the file size.
_PASSTHROUGH_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": GZIP_EXTENSION,
    # The same setting, under the key used by the shaded Hadoop client that ships with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": GZIP_EXTENSION,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    "ignoreCorruptFiles": True,
}
_End = Enum("_End", ["SOUND", "BROKEN"])


def read_compressed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the gzip files under ``input_dir`` as rows of ``path``, ``size`` and newline-delimited compressed ``piece``."""
    reader = spark.read.options(
        recursiveFileLookup=True,
        pathGlobFilter=f"*{GZIP_EXTENSION}",
        **_PASSTHROUGH_OPTIONS,
    )
    columns = [
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "binary(value) AS piece",
    ]
    return reader.text(input_dir, lineSep="\n").selectExpr(*columns)


def decompress_lines(pieces: DataFrame, separator: bytes) -> DataFrame:
    """Decompress the output of :func:`read_compressed_pieces` into ordered ``path`` and ``body`` rows, split on ``separator``.

    A decompression failure starts a new line, which is flagged ``unreadable`` and has no preceding separator.
    """

    def decompress_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for (path, size), chunks in groupby(
            _reassemble_pieces(batches), key=itemgetter(0)
        ):
            # A corrupt member may not fail until well past its end, so finding the next one requires seeking backwards.
            with SpooledTemporaryFile(_SPOOL_BYTES) as file:
                for _, data in chunks:
                    file.write(data[: size - file.tell()])
                for body, unreadable in _split_lines(
                    _decompress_members(file, size), separator
                ):
                    rows.append((path, body, unreadable))
                    buffered_bytes += len(body)
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.record_batch(list(zip(*rows)), schema=_LINE_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_LINE_SCHEMA)

    return map_batches(
        pieces, decompress_partition, "path string, body binary, unreadable boolean"
    )


def _reassemble_pieces(batches: Batches) -> Iterator[tuple[tuple[str, int], bytes]]:
    """For each file in each batch, yield its path and size with its pieces rejoined."""
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch["path"]).run_ends.to_pylist():
            file_key = batch["path"][start].as_py(), batch["size"][start].as_py()
            yield file_key, b"\n".join([*batch["piece"][start:end].to_pylist(), b""])
            start = end


def _split_lines(
    chunks: Iterator[bytes | _End], separator: bytes
) -> Iterator[tuple[bytes, bool]]:
    # ``valid_length`` is the length of the line's prefix from valid members, if any. Later corruption must not affect it.
    line = bytearray()
    unreadable = False
    valid_length = None
    for data in chunks:
        if data is _End.SOUND:
            valid_length = len(line)
        elif data is not _End.BROKEN:
            search_start = max(0, len(line) - len(separator) + 1)
            line += data
            while (index := line.find(separator, search_start)) >= 0:
                yield bytes(line[:index]), unreadable
                del line[: index + len(separator)]
                unreadable = False
                valid_length = None
                search_start = 0
        elif not unreadable:
            yield bytes(line[:valid_length]), False
            del line[:valid_length]
            unreadable = True
    yield bytes(line), unreadable


def _decompress_members(file: IO[bytes], size: int) -> Iterator[bytes | _End]:
    """Yield each member's decompressed chunks, followed by an end marker indicating whether it was valid."""
    start = 0
    while start is not None and start < size:
        end = yield from _decompress_member(file, start)
        yield _End.BROKEN if end is None else _End.SOUND
        start = _find_next_header(file, start + 1) if end is None else end


def _decompress_member(
    file: IO[bytes], start: int
) -> Generator[bytes, None, int | None]:
    """Yield a member's recoverable contents and return its end offset, or ``None`` if it is corrupt or truncated."""
    file.seek(start)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof and (chunk := file.read(_CHUNK_BYTES)):
        snapshot = decompressor.copy()
        try:
            yield decompressor.decompress(chunk)
        except zlib.error:
            # A failed call returns no partial output, so bisect the chunk to recover the bytes before the error.
            while len(chunk) > 1:
                trial, midpoint = snapshot.copy(), len(chunk) // 2
                try:
                    yield trial.decompress(chunk[:midpoint])
                    snapshot, chunk = trial, chunk[midpoint:]
                except zlib.error:
                    chunk = chunk[:midpoint]
            return None
    return file.tell() - len(decompressor.unused_data) if decompressor.eof else None


def _find_next_header(file: IO[bytes], start: int) -> int | None:
    file.seek(start)
    while len(chunk := file.read(_CHUNK_BYTES)) >= len(_MAGIC):
        if (index := chunk.find(_MAGIC)) >= 0:
            return start + index
        start += len(chunk) - len(_MAGIC) + 1
        file.seek(start)
    return None
