"""Byte-pair encoding (BPE) and decoding using forced-boundary splitting.

Two adjacent bytes that never occur next to each other in a vocabulary token cannot be merged, so
there is always a token boundary between them. Splitting there yields short, independent fragments.
The distinct fragments of a batch are merged in one vectorized pass and then reassembled.

Vocabularies are byte-level BPE files in the format of the ``tokenizers`` library, with or without
end-of-word suffixes. Token ids and decoded texts match the library's output when special tokens
are neither added nor skipped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dishlake.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    get_list_offsets,
    to_list_array,
    concat_ranges,
    iter_chunk_slices,
)
from dishlake.llm.bpe_merges import MergeTable
from dishlake.llm.bpe_splitting import PreTokenizer
from dishlake.llm.corpus import limit_arrow_batch_size, text_or_empty

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and above.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BATCH_BYTES = 6 << 20


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Add the ``token_ids`` of each full text, plus ``decoded_text`` if ``decoded`` is true.

    Null or empty text has no tokens. Rows are encoded independently, so duplicates get the same
    result and no shuffle is needed. Other columns pass through unless an output column overwrites
    them.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(flatten_bytes(texts)[1], _BATCH_BYTES):
                yield vocabulary.encode(texts[chunk])

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "text"]
            )

    limit_arrow_batch_size(docs.sparkSession)
    if not decoded:
        return docs.withColumn(
            "token_ids", arrow_udf(encode_batches, "array<int>")(text_or_empty())
        )
    result = arrow_udf(round_trip_batches, "ids array<int>, text string")(
        text_or_empty()
    )
    return docs.withColumns(
        {"token_ids": result["ids"], "decoded_text": result["text"]}
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded_text`` of each row's ``token_ids``.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    limit_arrow_batch_size(encoded_df.sparkSession)
    return encoded_df.withColumn(
        "decoded_text", arrow_udf(decode_batches, "string")("token_ids")
    )


class Vocabulary:
    """A tokenizer file loaded into a few megabytes of arrays that are sent to every task."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        decoder = config["decoder"] and config["decoder"]["type"]
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder} decoder of {path} is not supported")

        token_to_id = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        code_points = count(0x100)
        alphabet = [
            chr(byte if byte in _PRINTABLE else next(code_points))
            for byte in range(256)
        ]
        self._splitter = PreTokenizer(config)
        self._merges = MergeTable(token_to_id, model["merges"], alphabet, suffix)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = pa.array(list(added_tokens), pa.string())
        self._added_ids = np.array(list(added_tokens.values()), np.int32)

        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.translate(byte_decoder).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in token_to_id.items()
            if token not in added_tokens
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct word only once."""
        words, text_offsets = self._splitter.words(texts)
        words = words.dictionary_encode()
        pieces = self._splitter.pieces(words.dictionary)
        piece_dict = pieces.flatten().dictionary_encode()
        ids, offsets = self._encode_pieces(piece_dict.dictionary)
        ids, offsets = _concat_token_ids(
            ids, offsets, piece_dict.indices.to_numpy(), get_list_offsets(pieces)
        )
        return to_list_array(
            *_concat_token_ids(ids, offsets, words.indices.to_numpy(), text_offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        offsets = get_list_offsets(ids)
        offsets -= is_unknown.nonzero()[0].searchsorted(offsets)
        tokens = to_list_array(self._spellings.take(flat_ids[~is_unknown]), offsets)
        joined = pc.binary_join(tokens, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._merges.encode(*flatten_bytes(pieces))
        added_idx = pc.index_in(pieces, self._added).fill_null(-1).to_numpy()
        starts = offsets[:-1]
        lengths = np.where(added_idx < 0, np.diff(offsets), 1)
        ids[starts[added_idx >= 0]] = self._added_ids[added_idx[added_idx >= 0]]
        return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def _concat_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the id lists at ``indices`` and return the flat ids with per-group offsets."""
    gathered = to_list_array(ids, offsets).take(indices)
    return gathered.flatten().to_numpy(), get_list_offsets(gathered)[group_offsets]
