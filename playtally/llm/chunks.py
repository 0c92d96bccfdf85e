"""Tokenising texts chunk by chunk, so that a word is worked out once and not wherever it occurs.

Token ids travel between operators as binary values: little-endian unsigned integers, end to end, of 32 bits
unless an `id_type` says otherwise.
"""

import os
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playtally.llm.arrays import (
    offsets_from_sizes,
    to_list_array,
    to_binary_array,
    unpack_binary_array,
)
from playtally.llm.tasks import map_rows, share, sanitized_text

ID_TYPE = "<u4"
# The more text is cut at once, the smaller the share of distinct chunks.
TEXT_BATCH_BYTES = 4 << 20

# Turns texts into their packed ids.
EncodeFn = Callable[[list[str]], list[bytes]]

_CACHED_CHUNKS, _LONGEST_CACHED = 500_000, 48
_WORDS_AT_ONCE, _TEXTS_AT_ONCE = 32, 4

# A chunk ends where a byte of the first set is followed by one of the second: no token spans such a place.
_SPLIT_RULES = [
    (bytes(range(0x21, 0x100)), b" \n"),
    (bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]), b"!#$%&*,.:;?"),
]
# The last byte but one of each white space character beyond ASCII. A run of white space is never cut.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_PROBE_TEXT = "It's  a test,\n\n of 12 cuts.\nAnd  more:  \n é. Fin!? "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a JSON file, with truncation and padding off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_to_array(ids: Column) -> Column:
    """Packed ids as an array of numbers."""
    big_endian = regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    return transform(
        regexp_extract_all(big_endian, lit(".{8}"), 0),
        lambda id_: conv(id_, 16, 10).cast("long"),
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts as UTF-8, and the bounds of each text's."""
    data, bounds = unpack_binary_array(texts)
    before, after = np.zeros((2, 256), np.uint8)
    for rule, (last, first) in enumerate(_SPLIT_RULES):
        before[list(last)] |= 1 << rule
        after[list(first)] |= 1 << rule
    places = np.flatnonzero(before.take(data[:-1]) & after.take(data[1:]) != 0) + 1
    doubtful = (data[places - 1] > 0x7F) & np.isin(
        data[places - 2], _UNICODE_SPACE_BYTES
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[places[~doubtful]] = is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary_array(data, cuts), np.searchsorted(cuts, bounds)


class ChunkEncoder:
    """Encodes the distinct chunks of a column of texts, and remembers a bounded number for later columns."""

    def __init__(self, encode: EncodeFn):
        self.encode = encode
        self.known: dict[bytes, bytes] = {}
        if self(pa.array([_PROBE_TEXT])).to_pylist() != encode([_PROBE_TEXT]):
            raise ValueError(
                "this tokenizer has tokens or prefixes that span words, which is not supported"
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, bounds = split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [place for place, found in enumerate(ids) if found is None]
        if len(self.known) + len(new) > _CACHED_CHUNKS:
            # Chunks that were first met late are the rarer ones.
            for chunk in list(
                islice(reversed(self.known), max(len(new), _CACHED_CHUNKS // 4))
            ):
                del self.known[chunk]
        for place, packed in zip(
            new, self.encode([distinct[place].decode() for place in new])
        ):
            ids[place] = packed
            if len(distinct[place]) <= _LONGEST_CACHED:
                self.known[distinct[place]] = packed
        return pc.binary_join(
            to_list_array(pa.array(ids, pa.binary()).take(encoded.indices), bounds), b""
        )


def encode_by_chunks(
    docs: DataFrame, encode: EncodeFn, keep: Sequence[str]
) -> DataFrame:
    """For every row, the columns `keep` and the packed `ids` of its whole `text`."""
    encoder = share(docs.sparkSession, ChunkEncoder(encode))
    return map_rows(
        docs,
        sanitized_text(),
        lambda texts: {"ids": encoder.value(texts)},
        "ids binary",
        keep,
        TEXT_BATCH_BYTES,
    )


class LibraryEncoder:
    """Encodes chunks with the tokenizers library, and packs their ids as `id_type`.

    The library spends nearly as long on taking a text as on encoding a word. A byte-level token is as long as
    its name, so such a tokenizer is given many words as one text, and their ids are parted by those lengths.
    """

    def __init__(self, path: str, id_type: str = ID_TYPE):
        self.tokenizer = load_tokenizer(path)
        self.id_type = id_type
        self.is_byte_level = self.tokenizer.normalizer is None and isinstance(
            self.tokenizer.pre_tokenizer, ByteLevel
        )
        largest = max(self.tokenizer.get_vocab().values())
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        if largest > np.iinfo(id_type).max:
            raise ValueError(f"the id {largest} does not fit the type {id_type}")
        self.token_bytes = np.zeros(largest + 1, np.int32)
        self.token_bytes[list(names.values())] = list(map(len, names))

    def __call__(self, chunks: list[str]) -> list[bytes]:
        words = (
            [chunk for chunk in chunks if chunk[:1] == " " and chunk[1:].isalpha()]
            if self.is_byte_level
            else []
        )
        packed = self._together(words)
        others = [chunk for chunk in chunks if chunk not in packed]
        packed.update(
            zip(
                others,
                (np.array(ids, self.id_type).tobytes() for ids in self._ids(others)),
            )
        )
        return [packed[chunk] for chunk in chunks]

    def _together(self, words: list[str]) -> dict[str, bytes]:
        """The packed ids of each word, or of none if an added or missing token makes the lengths disagree."""
        texts = [
            "".join(words[first : first + _WORDS_AT_ONCE])
            for first in range(0, len(words), _WORDS_AT_ONCE)
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), self.id_type)
        token_bounds, (_, word_bounds) = offsets_from_sizes(
            self.token_bytes[ids]
        ), unpack_binary_array(pa.array(words, pa.string()))
        if token_bounds[-1] != word_bounds[-1]:
            return {}
        return dict(
            zip(
                words,
                to_binary_array(
                    ids, np.searchsorted(token_bounds, word_bounds)
                ).to_numpy(zero_copy_only=False),
            )
        )

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for first in range(0, len(texts), _TEXTS_AT_ONCE):
            few = texts[first : first + _TEXTS_AT_ONCE]
            yield from (
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    few, add_special_tokens=False
                )
            )


def narrowest_id_type(path: str) -> str:
    """Two bytes for an id if all of the tokenizer's fit in them, and otherwise four."""
    return (
        "<u2" if max(load_tokenizer(path).get_vocab().values()) < 1 << 16 else ID_TYPE
    )


def tokenize(
    docs: DataFrame,
    path: str,
    keep: Sequence[str] = ("doc_id",),
    id_type: str = ID_TYPE,
) -> DataFrame:
    """For every row, `keep` and the `ids` that the tokenizers library gives its `text`, adding no special tokens."""
    return encode_by_chunks(docs, LibraryEncoder(path, id_type), keep)
