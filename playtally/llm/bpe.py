"""Byte-pair encoding and decoding with a given vocabulary.

Text is split into words by the vocabulary file's normaliser and pre-tokeniser. Merging and decoding are
implemented here and match the output of the tokenizers library.
"""

import json
import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit, substring

from playtally.llm.arrays import offsets_from_sizes, to_list_array, unpack_binary_array
from playtally.llm.chunks import (
    ID_TYPE,
    TEXT_BATCH_BYTES,
    ChunkEncoder,
    encode_by_chunks,
    load_tokenizer,
    pack_ids,
)
from playtally.llm.tasks import Columns, map_rows, share, sanitized_text

_REMOVED = -1


class BpeEncoder:
    """Byte-level BPE encoder for a tokenizers library file, with or without an end-of-word suffix."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "ignore_merges",
                "unk_token",
            )
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.vocabulary = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        # ranks[left][right] is the pair's index in merges. The trailing empty entry handles `_REMOVED` lookups.
        self.ranks = [{} for _ in range(max(self.vocabulary.values()) + 2)]
        self.merges = [
            tuple(self.vocabulary[token] for token in (a, b, a + b))
            for a, b in model["merges"]
        ]
        for rank, (left, right, _) in enumerate(self.merges):
            self.ranks[left][right] = rank

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [pack_ids(self.encode(text)) for text in texts]

    def encode(self, text: str) -> list[int]:
        ids, vocabulary = [], self.vocabulary
        for segment in self.specials.split(text):
            if segment in self.special_ids:
                ids.append(self.special_ids[segment])
                continue
            normalized = (
                self.normalizer.normalize_str(segment) if self.normalizer else segment
            )
            for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized):
                ids += self.merge(
                    [
                        *map(vocabulary.__getitem__, word[:-1]),
                        vocabulary[word[-1] + self.word_end],
                    ]
                )
        return ids

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word in O(n log n), lowest rank first, breaking ties from left to right.

        The symbols form a doubly linked list, and a heap holds the rank and position of each mergeable
        pair. Entries invalidated by a merge are deleted lazily: they are skipped when popped.
        """
        ranks = self.ranks
        merges = self.merges
        size = len(symbols)
        # One sentinel covers both ends, since index -1 wraps around to the last element.
        symbols = [*symbols, _REMOVED]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry % size
            left, right, merged = merges[entry // size]
            right_pos = next_pos[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            before, after = prev_pos[pos], next_pos[right_pos]
            symbols[pos], symbols[right_pos] = merged, _REMOVED
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, rank * size + before)
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _REMOVED]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level characters to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte): byte
        for byte in range(256)
    }


class BpeDecoder:
    """Decodes ids to text. Tokens are concatenated if the file has a byte-level decoder, or space-joined if it has none."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        decoder = json.loads(tokenizer.to_str())["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} is not supported")
        char_to_byte = _build_char_to_byte_map() if decoder else {}
        vocabulary = tokenizer.get_vocab()
        strings = [None] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            strings[token_id] = (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
        self.strings = pa.array(strings, pa.binary())
        self.separator = b"" if decoder else b" "

    def __call__(self, packed_ids: pa.Array) -> list[str]:
        ids, offsets = unpack_binary_array(packed_ids, ID_TYPE)
        tokens = self.strings.take(np.minimum(ids, len(self.strings) - 1))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                offsets_from_sizes(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), self.separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def bpe_encode(
    docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode the full `text` of every row, including duplicates, and return the `keep` columns and packed `ids`.

    Null or empty text produces no ids. Special token strings in the text are encoded as those tokens, and
    no special tokens are added. A `keep` column named `ids` is overwritten. Does not trigger a shuffle.
    """
    return encode_by_chunks(docs, BpeEncoder(path), keep)


def bpe_decode(
    df: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's packed `ids`, including special tokens, and return the `keep` columns and `decoded` text.

    Null ids decode to an empty string. Unknown ids and the bytes of a truncated final id are skipped. A `keep`
    column named `decoded` is overwritten.
    """
    decoder = share(df.sparkSession, BpeDecoder(path))
    complete_ids = coalesce(
        substring("ids", 1, length("ids") - length("ids") % 4), lit(b"")
    )
    return map_rows(
        df,
        complete_ids,
        lambda ids: {"decoded": decoder.value(ids)},
        "decoded string",
        keep,
    )


def bpe_encode_and_decode(
    docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the `ids` of `bpe_encode` and their `decoded` text in one step, using half as many Python workers."""
    codecs = share(
        docs.sparkSession, (ChunkEncoder(BpeEncoder(path)), BpeDecoder(path))
    )

    def round_trip(texts: pa.Array) -> Columns:
        encode, decode = codecs.value
        ids = encode(texts)
        return {"ids": ids, "decoded": decode(ids)}

    return map_rows(
        docs,
        sanitized_text(),
        round_trip,
        "ids binary, decoded string",
        keep,
        TEXT_BATCH_BYTES // 2,
    )
