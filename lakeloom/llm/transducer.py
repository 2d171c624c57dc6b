"""Streaming byte-pair encoding (BPE) and decoding with bounded state.

Appending text can change the tokens at the end of a piece. However, the change propagates left by only one
token per merge, and only through merges of increasing rank (Berglund and van der Merwe, 2023). The merge list
therefore bounds the required lookahead, and tokens further back than that are final.
"""

import codecs
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lakeloom.errors import ModelError
from lakeloom.llm.vocabulary import ID_BYTES, Vocabulary

_CHUNK_SIZE = 2**14
_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 32


def compute_lookahead_bytes(vocabulary: Vocabulary) -> int:
    """Return a lookahead, in bytes, that guarantees a token is final regardless of later input.

    A merge makes its left token unstable if its right token is unstable. The right token is unstable if it
    reaches the end of the input, or starts with a token that an earlier merge made unstable. The lookahead is
    the length of the longest such chain.
    """
    lookaheads = [0] * len(vocabulary.token_bytes)
    prefixes = {
        token_id: (token_id,)
        for token_id, token in enumerate(vocabulary.token_bytes)
        if len(token) == 1
    }
    for left, right, merged in vocabulary.merges:
        if left not in prefixes or right not in prefixes or merged in prefixes:
            raise ModelError(
                "The lookahead is only bounded if each merge makes a new token from earlier ones."
            )
        right_lookahead = max(lookaheads[token] for token in prefixes[right])
        lookaheads[left] = max(
            lookaheads[left], right_lookahead + len(vocabulary.token_bytes[left])
        )
        prefixes[merged] = (*prefixes[left], merged)
    return max(lookaheads)


class StreamingEncoder:
    """Encodes text chunks as packed token ids. The output does not depend on chunk boundaries.

    Between chunks it buffers a few characters that may still belong to another piece or to a special token,
    plus the bytes of the current piece whose tokens are not yet final. It encodes one text at a time.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._merger = _CachingMerger(vocabulary)
        self._split = re.compile(vocabulary.piece_pattern).findall
        self._specials = {
            token: _pack_token_ids([token_id])
            for token, token_id in vocabulary.special_ids.items()
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_specials = re.compile(f"({special_pattern})").split
        self._undecided = max(map(len, self._specials), default=1) + 2
        self._text, self._bytes = "", b""

    @property
    def pending(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._text) + len(self._bytes)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token ids of one text as soon as they are final."""
        self._text, self._bytes = "", b""
        for chunk in chunks:
            for start in range(0, len(chunk), _CHUNK_SIZE):
                *segments, remainder = self._split_specials(
                    self._text + chunk[start : start + _CHUNK_SIZE]
                )
                for text, special in zip(segments[::2], segments[1::2]):
                    yield self._advance(text, 0) + self._specials[special]
                yield self._advance(remainder, self._undecided)
        yield self._advance(self._text, 0)

    def _advance(self, text: str, lookahead_chars: int) -> bytes:
        """Encode the pieces that end before the last ``lookahead_chars`` characters, and buffer the rest."""
        pieces, buffered_chars = self._split(text), 0
        while pieces and buffered_chars < lookahead_chars:
            buffered_chars += len(pieces.pop())
        ids = b""
        if self._bytes and pieces:
            ids, self._bytes = (
                self._merger.finish(self._bytes + pieces.pop(0).encode()),
                b"",
            )
        ids += b"".join(map(self._merger.__getitem__, pieces))
        self._text = text[len(text) - buffered_chars :]
        # Buffering two characters of a longer run is enough for the pattern to resume matching the same run.
        if (excess_chars := buffered_chars - lookahead_chars - 2) > 0:
            finalized_ids, self._bytes = self._merger.settle(
                self._bytes + self._text[:excess_chars].encode()
            )
            ids, self._text = ids + finalized_ids, self._text[excess_chars:]
        return ids


class StreamingDecoder:
    """Decodes chunks of packed token ids into text.

    A token can end mid-character, so an incremental UTF-8 decoder buffers up to three bytes between chunks.
    Invalid byte sequences are replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.token_bytes, pa.binary())

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Yield the text of one token id sequence. An id must not be split across chunks."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            for start in range(0, len(chunk), ID_BYTES * _CHUNK_SIZE):
                ids = np.frombuffer(
                    chunk[start : start + ID_BYTES * _CHUNK_SIZE], "<u4"
                )
                # An Arrow array stores its values contiguously in its last buffer.
                yield utf8_decoder.decode(
                    self._tokens.take(ids[ids < len(self._tokens)])
                    .buffers()[-1]
                    .to_pybytes()
                )
        yield utf8_decoder.decode(b"", final=True)


class _CachingMerger(dict):
    """Applies BPE merges within pieces, and acts as a bounded cache from piece to packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        ids = vocabulary.ordinary_ids()
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._lengths = [len(token) for token in vocabulary.token_bytes]
        self._merged = [merged for _, _, merged in vocabulary.merges]
        # Merge ranks are indexed by left token, then right token. Byte pairs also get a dense lookup table.
        self._ranks = [{} for _ in vocabulary.token_bytes]
        for rank, (left, right, _) in enumerate(vocabulary.merges):
            self._ranks[left][right] = rank
        self._byte_ranks = [
            [
                self._ranks[left].get(right, len(self._merged))
                for right in self._byte_ids
            ]
            for left in self._byte_ids
        ]
        self._lookahead = compute_lookahead_bytes(vocabulary)
        self._window = 2 * self._lookahead + max(self._lengths)

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _MAX_CACHED_PIECE_LENGTH:
            return self.finish(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        ids = self[piece] = _pack_token_ids(self._merge(piece.encode()))
        return ids

    def finish(self, data: bytes) -> bytes:
        """Encode all remaining bytes of a piece as packed token ids."""
        finalized_ids, remainder = self.settle(data)
        return finalized_ids + _pack_token_ids(self._merge(remainder))

    def settle(self, data: bytes) -> tuple[bytes, bytes]:
        """Return the finalized ids of an incomplete piece, and the remaining bytes (less than one window)."""
        ids, start = [], 0
        while len(data) - start >= self._window:
            limit = start + self._window - self._lookahead
            for token in self._merge(data[start : start + self._window]):
                if start + self._lengths[token] > limit:
                    break
                ids.append(token)
                start += self._lengths[token]
        return _pack_token_ids(ids), data[start:]

    def _merge(self, data: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked pair, leftmost first, until no merge applies."""
        pair_ranks = self._ranks
        byte_ranks = self._byte_ranks
        no_rank = len(self._merged)
        tokens = [self._byte_ids[byte] for byte in data]
        ranks = [byte_ranks[left][right] for left, right in pairwise(data)]
        while ranks and (rank := min(ranks)) != no_rank:
            index = ranks.index(rank)
            tokens[index] = merged = self._merged[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = pair_ranks[tokens[index - 1]].get(merged, no_rank)
            if index < len(ranks):
                ranks[index] = pair_ranks[merged].get(tokens[index + 1], no_rank)
        return tokens


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
