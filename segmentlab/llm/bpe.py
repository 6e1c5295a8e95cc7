"""Byte-level BPE encoding, using dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. Each prefix
of a word therefore has exactly one possible last token: the one that ends there and is compatible
with the last token of the preceding prefix. An Aho-Corasick automaton finds the tokens ending at
each byte, and the ids are recovered by backtracking. No merges are applied, and the running time
is linear in the word length.
"""

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from segmentlab.llm.frames import with_struct_fields
from segmentlab.llm.pieces import PieceEncoder
from segmentlab.llm.ragged import Ragged, to_struct_array
from segmentlab.llm.tasks import map_slices

PAIR_CACHE_SIZE = 1 << 17

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str

        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {vocabulary[symbol]: (-1, -1, -1) for symbol in _CHAR_TO_BYTE}
        self._read_merges(vocabulary, config["model"]["merges"])
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._suffixes = ahocorasick.Automaton()
        for symbols, token in vocabulary.items():
            if token in self._origins:
                self._suffixes.add_word(symbols, (token, len(symbols)))
        self._suffixes.make_automaton()
        self._pieces = PieceEncoder(partial(map, self._encode_piece), special_tokens)

        token_bytes = {
            token: symbols.encode() for symbols, token in self._special.items()
        }
        for symbols, token in vocabulary.items():
            token_bytes[token] = token_bytes.get(token) or bytes(
                map(_CHAR_TO_BYTE.get, symbols)
            )
        self._spellings = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode UTF-8 texts as token ids. Special tokens in a text map to their own ids."""
        return self._pieces(texts)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode lists of token ids to strings, skipping unknown ids."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = Ragged.from_arrow(self._spellings.take(lookup_ids))
        return Ragged(tokens.values, tokens.bounds[ids.bounds]).to_strings()

    def _read_merges(self, vocabulary: dict[str, int], merges: list) -> None:
        """Record the merge rank and source pair of each token that is reachable by merging."""
        defined_tokens = set(_CHAR_TO_BYTE)
        for rank, merge in enumerate(merges):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            if first not in defined_tokens or second not in defined_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(first + second)
            left = vocabulary[first]
            right = vocabulary[second]
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._origins[vocabulary[first + second]] = rank, left, right
                self._ranks[left, right] = rank

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Undoes their merges in reverse order, checking at each step that the tokens on either side
        of the boundary have no higher-priority merge. On equal rank, the leftmost merge goes first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._special_pattern.split(piece):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._words(part):
                    ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> Iterator[int]:
        last_tokens, is_compatible = [], self._compatible
        for end, match in self._suffixes.iter(word):
            if end == len(last_tokens):
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens.append(match)
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return reversed(ids)


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, matching ``tokenizers`` with no special tokens added.

    Null or empty texts produce no ids, and texts are never truncated. Rows are encoded
    independently without a shuffle, so duplicate rows, nulls in other columns and empty input pass
    through. An existing ``ids`` column is replaced. The vocabulary file is read only on the driver.
    """
    definition = _read_definition(vocabulary_path)

    def encode_batch(texts: Ragged) -> pa.Array:
        return _get_codec(definition).encode(texts).to_lists()

    return docs.withColumn(
        "ids", map_slices(docs.sparkSession, "text", encode_batch, "array<int>")
    )


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    definition = _read_definition(vocabulary_path)

    def decode_batch(ids: Ragged) -> pa.Array:
        return pa.array(_get_codec(definition).decode(ids), pa.string())

    return encoded_df.withColumn(
        "decoded", map_slices(encoded_df.sparkSession, "ids", decode_batch, "string")
    )


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through one Python worker."""
    definition = _read_definition(vocabulary_path)

    def round_trip_batch(texts: Ragged) -> pa.Array:
        codec = _get_codec(definition)
        ids = codec.encode(texts)
        return to_struct_array(
            ids=ids.to_lists(), decoded=pa.array(codec.decode(ids), pa.string())
        )

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs, map_slices(docs.sparkSession, "text", round_trip_batch, schema)
    )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BytePairCodec:
    """Return a per-process codec, so a worker's later tasks reuse cached word encodings."""
    return BytePairCodec(definition)


def _read_definition(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    _validate_byte_level_config(json.loads(definition))
    return definition


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("the vocabulary is not plain byte-level BPE")
