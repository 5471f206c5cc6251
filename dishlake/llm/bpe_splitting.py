"""BPE pre-tokenization: added-token matching, normalisation and splitting into pieces."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from dishlake.llm.arrays import to_binary_array, flatten_bytes

# The two supported split patterns: one keeps a space with the next piece, the other drops it.
_KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": _DROP_WHITESPACE_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE_CONFIG = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The leading UTF-8 bytes of all Unicode whitespace characters.
_MAY_BE_SPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
# Below U+0300 there are no combining characters, and all Unicode versions agree.
_NON_LATIN_PATTERN = regex.compile("[^\x00-\u02ff]")


class PreTokenizer:
    """Splits texts into words, and words into pieces. BPE merges never cross a piece boundary."""

    def __init__(self, config: dict):
        *split_steps, byte_level = _get_sequence_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        normalizers = _get_sequence_steps(config["normalizer"], "normalizers")
        added_tokens = config["added_tokens"]
        supported_normalizers = (
            [_NFC, _LOWERCASE, _COLLAPSE_WHITESPACE_CONFIG]
            if split_steps
            else [_NFC, _LOWERCASE]
        )
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            byte_level.get("type") != "ByteLevel"
            or byte_level["add_prefix_space"]
            or split_steps
            != ([] if byte_level.get("use_regex", True) else [_SPLIT_CONFIG])
            or any(step not in supported_normalizers for step in normalizers)
            or any(
                token[option]
                for token in added_tokens
                for option in unsupported_options
            )
            or any(regex.search(r"\s", token["content"]) for token in added_tokens)
        ):
            raise ValueError(
                "this tokenizer splits or normalises text in an unsupported way"
            )

        self._pattern = regex.compile(
            _DROP_WHITESPACE_PATTERN if split_steps else _KEEP_WHITESPACE_PATTERN
        )
        self._lower = _LOWERCASE in normalizers
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._unusual = regex.compile(
            f"{_NON_LATIN_PATTERN.pattern}|{self._added.pattern}"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode_rules = Tokenizer.from_str(json.dumps(config | empty_model))

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts losslessly at whitespace where both patterns start a new piece.

        Returns the words and the per-text offsets.
        """
        data, offsets = flatten_bytes(texts)
        last_spaces = (_IS_SPACE[data[:-1]] & ~_MAY_BE_SPACE[data[1:]]).nonzero()[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[last_spaces] = True
        is_boundary[last_spaces[data[last_spaces] != ord(" ")] + 1] = True
        word_offsets = is_boundary.nonzero()[0]
        return to_binary_array(data, word_offsets), word_offsets.searchsorted(offsets)

    def pieces(self, words: pa.Array) -> pa.Array:
        """Return the normalised pieces of each word. An added token is a single piece."""
        split = self._pattern.findall
        needs_fallback = self._unusual.search
        lowercase = self._lower
        texts = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        pieces = [
            (
                self._unusual_pieces(text)
                if needs_fallback(text)
                else split(text.lower() if lowercase else text)
            )
            for text in texts
        ]
        return pa.array(pieces, pa.list_(pa.string()))

    def _unusual_pieces(self, word: str) -> list[str]:
        """Split a word using ``tokenizers``, whose Unicode table versions differ from Python's."""
        normalizer = self._unicode_rules.normalizer
        splitter = self._unicode_rules.pre_tokenizer
        pieces = []
        for index, part in enumerate(self._added.split(word)):
            if index % 2:
                pieces.append(part)
            else:
                text = normalizer.normalize_str(part) if normalizer else part
                pieces += [
                    text[start:end]
                    for _, (start, end) in splitter.pre_tokenize_str(text)
                ]
        return pieces


def _get_sequence_steps(step: dict | None, steps_key: str) -> list[dict]:
    if step is None:
        return []
    return step[steps_key] if step["type"] == "Sequence" else [step]
