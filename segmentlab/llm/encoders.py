"""Batch text encoding with the ``tokenizers`` library."""

import re
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from segmentlab.llm.pieces import PieceEncoder
from segmentlab.llm.ragged import Ragged

Encoder = Callable[[Ragged], Ragged]

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


def load_tokenizer_encoder(
    tokenizer_path: str, end_id: int, by_word: bool = False
) -> Encoder:
    """Load a ``tokenizers`` file and return an encoder that appends ``end_id`` to each document.

    ``by_word`` encodes each distinct word once, which is many times faster. The ids are identical
    provided the tokenizer splits before whitespace and between letters and punctuation.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(texts: Ragged) -> Ragged:
        ids = _load_encoder(definition, by_word)(texts)
        return Ragged.from_sizes(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
        )

    return encode


@lru_cache(maxsize=1)
def _load_encoder(definition: str, by_word: bool) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return PieceEncoder(
            partial(map, _build_word_encoder(tokenizer, added_tokens)), added_tokens
        )

    def encode(texts: Ragged) -> Ragged:
        ids = (_encode_text(tokenizer, text) for text in texts.to_strings())
        return Ragged.from_arrow(pa.array(ids, pa.list_(pa.int32())))

    return encode


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _build_word_encoder(
    tokenizer: Tokenizer, added_tokens: list[str]
) -> Callable[[str], list[int]]:
    """Build a piece encoder that passes plain words directly to the tokenizer model when possible.

    Normalisation and pre-tokenization dominate the cost of encoding a single word. If a probe shows
    that they only substitute characters in Latin words, a translation table is used instead.
    """
    has_wordlike_added_token = any(
        re.fullmatch(r"[\s\w]+", token) for token in added_tokens
    )
    if has_wordlike_added_token or not tokenizer.pre_tokenizer:
        return partial(_encode_text, tokenizer)

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    char_map = {
        ord(char): "".join(pre_tokenize(char)) for char in f" \n{_LATIN_LETTERS}"
    }
    probes = {prefix: prefix + _LATIN_LETTERS for prefix in ("", " ", "\n")}
    prefixes = [
        prefix
        for prefix, word in probes.items()
        if pre_tokenize(word) == [word.translate(char_map)]
    ]
    is_plain_word = re.compile(
        f"({'|'.join([*prefixes, '(?!)'])})[{_LATIN_LETTERS}]+"
    ).fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(piece: str) -> list[int]:
        if is_plain_word(piece):
            return [token.id for token in tokenize(piece.translate(char_map))]
        return _encode_text(tokenizer, piece)

    return encode
