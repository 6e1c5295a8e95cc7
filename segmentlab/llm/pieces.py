"""Cached tokenisation that encodes each distinct word once instead of at every occurrence."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from segmentlab.llm.ragged import Ragged
from segmentlab.llm.shingles import mix64

# Each worker caches short pieces in a 64 MB table with this many rows. A row consists of 32-bit
# integers: the key (the piece's bytes and length), followed by its token ids.
TABLE_ROWS = 1 << 20
_KEY_NUMBERS = 6
_ID_NUMBERS = 10

_PUNCTUATION = b".,;:!?*#$%&"

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of piece boundaries for byte pairs, indexed by ``first * 256 + second``."""
    letters = [code for code in range(128) if chr(code).isalpha()]
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[33:127, list(b" \n")] = True
    is_boundary[np.ix_(letters, list(_PUNCTUATION))] = True
    return is_boundary.ravel()


_BOUNDARY_TABLE = _build_boundary_table()


def split_pieces(texts: Ragged) -> Ragged:
    """Split UTF-8 texts before a word's leading space and before its trailing punctuation.

    Splits are only made where the adjacent bytes make the boundary unambiguous.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _BOUNDARY_TABLE.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~is_boundary[:-2])
    is_boundary[spaces[~np.isin(data[spaces + 1], list(_WHITESPACE_LEAD_BYTES))]] = True
    is_boundary[texts.bounds] = True
    return Ragged(data, np.flatnonzero(is_boundary))


class PieceEncoder:
    """Encodes texts piece by piece, for a tokenizer whose tokens never span two pieces.

    ``encode`` is called on cache misses. Special tokens must not contain a piece boundary.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        special_tokens: Sequence[str],
    ):
        special_bytes = Ragged.from_arrow(pa.array(special_tokens, pa.string()))
        if len(split_pieces(special_bytes)) != len(special_bytes):
            raise ValueError(
                "a special token holds a blank or punctuation that would part it"
            )
        self._encode = encode
        self._table = np.zeros((TABLE_ROWS, _KEY_NUMBERS + _ID_NUMBERS), np.int32)

    def __call__(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        pieces = split_pieces(texts)
        dict_encoded = pieces.to_binary().dictionary_encode()
        ids_per_piece = self._look_up(
            Ragged.from_arrow(dict_encoded.dictionary)
        ).to_binary()
        id_bytes = Ragged.from_arrow(ids_per_piece.take(dict_encoded.indices))
        bounds = id_bytes.bounds[np.searchsorted(pieces.bounds, texts.bounds)]
        return Ragged(id_bytes.values.view(np.int32), bounds // 4)

    def _look_up(self, pieces: Ragged) -> Ragged:
        """Return token ids for distinct pieces, using a direct-mapped cache that evicts on collision."""
        key_bytes = pieces.padded(4 * _KEY_NUMBERS, 0)
        key_bytes[:, -1] = np.minimum(pieces.sizes, 255)
        keys, hashes = key_bytes.view(np.int32), 0
        for chunk in key_bytes.view(np.uint64).T:
            hashes = mix64(hashes + chunk)
        slots = hashes % len(self._table)
        rows = self._table[slots]
        is_hit = (rows[:, :_KEY_NUMBERS] == keys).all(axis=1)

        misses = np.flatnonzero(~is_hit)
        encoded = pa.array(
            self._encode(pieces.take(misses).to_strings()), pa.list_(pa.int32())
        )
        new_ids = Ragged.from_arrow(encoded)
        cached_ids = rows[is_hit, _KEY_NUMBERS:]
        is_cacheable = (pieces.sizes[misses] < 4 * _KEY_NUMBERS) & (
            new_ids.sizes <= _ID_NUMBERS
        )
        target_slots, first_indices = np.unique(
            slots[misses[is_cacheable]], return_index=True
        )
        self._table[target_slots] = np.hstack(
            [keys[misses], new_ids.padded(_ID_NUMBERS, -1)]
        )[is_cacheable][first_indices]

        all_ids = Ragged.from_sizes(
            np.append(new_ids.values, cached_ids[cached_ids >= 0]),
            np.append(new_ids.sizes, (cached_ids >= 0).sum(axis=1)),
        )
        return all_ids.take(
            np.where(is_hit, len(misses) + is_hit.cumsum(), (~is_hit).cumsum()) - 1
        )
