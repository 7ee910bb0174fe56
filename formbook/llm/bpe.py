"""Encode and decode text with a pretrained byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from formbook.llm.batches import with_computed_columns
from formbook.llm.bpe_merges import MergeTable
from formbook.llm.ragged import flat_bytes, list_array, sizes_to_offsets
from formbook.llm.words import Words, join_strings

# Vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(0x100 + n)
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in _BYTE_TO_CHAR.items()}

# Printable Latin characters are already NFC-normalized and stable across Unicode versions.
_NOT_LATIN = r"[^\x21-\x7E\xA1-\x{24F}]"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    The file is read once on the driver, and its lookup tables are serialized with the tasks.
    ``tokenizers`` only handles normalization and pre-tokenization; merging and decoding are
    vectorized over whole batches.
    """

    def __init__(self, path: str | Path) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} is not supported")

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable({(ids[a], ids[b]): ids[a + b] for a, b in pairs})
        self._inner_ids = np.array(
            [ids[_BYTE_TO_CHAR[byte]] for byte in range(256)], np.int32
        )
        self._last_ids = np.array(
            [ids[_BYTE_TO_CHAR[byte] + suffix] for byte in range(256)], np.int32
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = pa.array(list(special_tokens), pa.binary())
        self._special_ids = pa.array(
            [[id_] for id_ in special_tokens.values()], pa.list_(pa.int32())
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"

        tokenizer = tokenizers.Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_pattern = _word_pattern(config)

        self._decodes_bytes = decoder is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        tokens = {id_: to_bytes(token) for token, id_ in ids.items()}
        tokens |= {id_: token.encode() for token, id_ in special_tokens.items()}
        self._tokens = pa.array(
            [tokens.get(id_) for id_ in range(max(tokens) + 1)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text, or an empty list for null text."""
        if self._word_pattern is None:
            return self._encode_any(texts.fill_null(""))
        words = Words.of(texts)
        needs_fallback = pc.match_substring_regex(
            words.distinct, f"{_NOT_LATIN}|{self._special_pattern}"
        )
        tokens = _merge_by_mask(
            needs_fallback,
            self._encode_any(words.distinct.filter(needs_fallback)),
            self._encode_latin(words.distinct.filter(pc.invert(needs_fallback))),
        )
        return _concat_lists(tokens.take(words.codes), words.offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and unknown IDs."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = list_array(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_latin(self, words: pa.Array) -> pa.ListArray:
        """Encode Latin words, pre-tokenizing in one regex pass with spaces as word terminators."""
        text = f"{join_strings(words).lower()} " if len(words) else ""
        matches = pa.array(regex.findall(f" |{self._word_pattern}", text), pa.binary())
        is_word_end = pc.equal(matches, b" ").to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.flatnonzero(is_word_end) - np.arange(len(words)))
        return _concat_lists(self._encode_pieces(matches.filter(~is_word_end)), offsets)

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        pieces = pa.array(map(self._split, texts.to_pylist()), pa.list_(pa.binary()))
        return _concat_lists(
            self._encode_pieces(pieces.values), pieces.offsets.to_numpy()
        )

    def _split(self, text: str) -> list[bytes]:
        pieces = []
        for i, part in enumerate(re.split(f"({self._special_pattern})", text)):
            if i % 2:
                pieces.append(part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
                pieces += (_token_to_bytes(piece) for piece, _ in pre_tokens)
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        encoded = pieces.dictionary_encode()
        special_idx = pc.index_in(encoded.dictionary, self._specials)
        data, offsets = flat_bytes(encoded.dictionary.filter(special_idx.is_null()))
        symbols = self._inner_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_ids[data[last_idx]]
        tokens = _merge_by_mask(
            special_idx.is_valid(),
            self._special_ids.take(special_idx.drop_null()),
            self._merges.merge(symbols, offsets),
        )
        return tokens.take(encoded.indices)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, replacing that column if it exists.

    No special tokens are inserted, but those already in the text map to their own IDs. Null and
    empty texts produce an empty list. Rows are encoded independently without a shuffle, so
    duplicate rows get identical results and empty input returns an empty DataFrame.
    """
    return with_computed_columns(
        docs,
        "text",
        "token_ids array<int>",
        lambda texts: {"token_ids": vocabulary.encode(texts)},
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, replacing that column if it exists.

    A vocabulary with a byte-level decoder restores the original text. Without a decoder, tokens are
    joined with spaces. Null and unknown IDs are skipped, and a null list yields an empty string.
    """
    return with_computed_columns(
        df,
        "token_ids",
        "decoded string",
        lambda ids: {"decoded": vocabulary.decode(ids)},
    )


def _word_pattern(config: Mapping[str, Any]) -> str | None:
    """Return the split pattern if the tokenizer lowercases text and drops whitespace, else None.

    With such a tokenizer, each word can be encoded independently of its neighbours.
    """
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    match (config["normalizer"] or {}).get(
        "normalizers"
    ) == _WORD_NORMALIZERS and pre_tokenizers:
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if " " not in "".join(regex.findall(pattern, " a a 1 1 . . ")):
            return pattern
    return None


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of lists delimited by consecutive ``offsets``."""
    return list_array(lists.offsets.to_numpy()[offsets], lists.values)


def _merge_by_mask(
    condition: pa.Array, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays split by the boolean mask ``condition``, in their original order."""
    mask = condition.to_numpy(zero_copy_only=False)
    indices = np.where(mask, mask.cumsum(), len(true_values) + (~mask).cumsum()) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
