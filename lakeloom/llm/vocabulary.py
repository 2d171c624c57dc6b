"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file.

Token ids are serialized as little-endian unsigned 32-bit integers, the layout that training loaders memory-map.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from tokenizers import Regex, pre_tokenizers

from lakeloom.errors import MissingInputError, ModelError

ID_BYTES = 4

# Bytes that a vocabulary file maps to the same code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNICODE_PLANE_SIZE = 0x10000
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, merges as ``(left, right, merged)`` ids in rank order, and special tokens.

    ``piece_pattern`` is the pre-tokenizer regex, which splits a text into the pieces within which merges apply.
    """

    token_bytes: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    special_ids: dict[str, int]
    piece_pattern: str

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file. The file only needs to exist on the driver."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        ids = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        bytes_by_id = {
            ids[token]: token.translate(byte_decoder).encode("latin-1")
            for token in ids.keys() - special_ids.keys()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            merges,
            special_ids,
            _build_pretokenizer_pattern(),
        )

    def ordinary_ids(self) -> dict[bytes, int]:
        """Return a mapping from token bytes to id, excluding special tokens."""
        special_ids = set(self.special_ids.values())
        return {
            token: token_id
            for token_id, token in enumerate(self.token_bytes)
            if token and token_id not in special_ids
        }


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *[
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ],
        *[
            token[key]
            for token in spec["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ModelError(
            "Only plain byte-level BPE tokenizers, without normalisation or affixes, are supported."
        )


@cache
def _build_pretokenizer_pattern() -> str:
    """Build the byte-level split pattern for ``re``: contractions, letters, numbers, other symbols and whitespace."""
    space = _build_char_class(r"\s", [0])
    run_patterns = []
    for char_class in (r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"):
        # Match the Basic Multilingual Plane separately, so it uses a bitmap lookup and skips the other planes' many ranges.
        run_patterns.append(
            rf" ?(?:[{_build_char_class(char_class, [0])}]++|(?![\x00-\uffff])[{_build_char_class(char_class, range(1, 17))}])++"
        )
    return "|".join(
        [
            "'(?:s|t|re|ve|m|ll|d)",
            *run_patterns,
            f"[{space}]+(?![^{space}])",
            f"[{space}]+",
        ]
    )


def _build_char_class(char_class: str, planes: Sequence[int]) -> str:
    """Expand a character class into ranges using ``tokenizers``, whose Unicode version may differ from Python's."""
    matcher = pre_tokenizers.Split(Regex(f"{char_class}+"), "removed", invert=True)
    runs = []
    for plane in planes:
        code_points = (
            code
            for code in range(
                plane * _UNICODE_PLANE_SIZE, (plane + 1) * _UNICODE_PLANE_SIZE
            )
            if code not in _SURROGATES
        )
        runs += [
            run for run, _ in matcher.pre_tokenize_str("".join(map(chr, code_points)))
        ]
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
