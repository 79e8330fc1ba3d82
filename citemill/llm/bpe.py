"""Byte-pair encoding (BPE) and decoding of text columns using ``tokenizers`` vocabulary files.

Each task splits a batch of texts into segments and dictionary-encodes them. BPE merges run only on
the distinct segments, thousands at a time in a flat array (``merges.py``), and each text's token
IDs are gathered from the results. The IDs match ``tokenizers`` output without added special tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citemill.llm.arrays import (
    iter_chunk_slices,
    get_binary_buffers,
    listed,
    lengths_to_offsets,
    packed,
)
from citemill.llm.frames import sanitize_text
from citemill.llm.merges import MergeTable

# Segments are deduplicated over large chunks of text; all other steps use cache-sized batches.
_NUMBERED_BYTES = 8 << 20
_GATHERED_BYTES = 1 << 19
_MERGED_WORDS = 4096

# Pre-tokenization patterns for the two supported vocabulary types.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Fast path: most segments are Latin letters plus an optional period or comma and skip the full split.
_SIMPLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]*[.,]?$"

# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_NON_LATIN_PATTERN = re.compile("[^\x00-\u036f]")


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable bytes to themselves, others to U+0100 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    extra_code_points = count(0x100)
    return [
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(256)
    ]


def _split_at_boundaries(
    data: np.ndarray, is_boundary: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Split each text in the flat ``data`` buffer at the positions marked in ``is_boundary``."""
    boundaries = np.flatnonzero(is_boundary)
    return listed(
        packed(data, boundaries).view(pa.string()), boundaries.searchsorted(offsets)
    )


class Vocabulary(ABC):
    """A byte-level BPE vocabulary, loaded on the driver and serialized with the tasks."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        options = [model.get(name) for name in ("dropout", "continuing_subword_prefix")]
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        pattern = self._word_pattern(config)
        if (
            model["type"] != "BPE"
            or model.get("ignore_merges")
            or any(options)
            or not pattern
        ):
            raise ValueError(
                f"{path} is not a vocabulary that {type(self).__name__} supports"
            )

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable.of(pairs, ids)
        self._byte_ids = np.array([ids[character] for character in _bytes_to_unicode()])
        self._final_ids = np.array(
            [ids[character + suffix] for character in _bytes_to_unicode()]
        )
        self._pattern = regex.compile(pattern)

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = (
            "(" + ("|".join(map(re.escape, longest_first)) or r"[^\s\S]") + ")"
        )

        empty_tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = empty_tokenizer.normalizer
        self._pre_tokenizer = empty_tokenizer.pre_tokenizer
        self._prepare(ids)

    @staticmethod
    @abstractmethod
    def _word_pattern(config: dict) -> str | None:
        """Return the pre-tokenization regex, or None if this class does not support ``config``."""

    def _prepare(self, ids: dict[str, int]) -> None:
        """Initialize any subclass-specific state from the token-to-ID mapping."""

    @abstractmethod
    def _cut(self, texts: pa.Array) -> pa.Array:
        """Split each text into independently encodable segments, including special tokens."""

    @abstractmethod
    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Return the packed token IDs of each segment that is not a special token."""

    def encode_texts(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode ``texts`` in batches, yielding (row slice, flat token IDs, offsets) for each."""
        special_tokens = pa.array(list(self._special_ids), pa.string())
        special_ids = np.fromiter(self._special_ids.values(), np.int32)
        special_ids = packed(special_ids, np.arange(len(special_tokens) + 1))
        for chunk in iter_chunk_slices(texts, _NUMBERED_BYTES):
            segments = self._cut(texts[chunk])
            row_offsets = segments.offsets.to_numpy()
            segments = segments.flatten().dictionary_encode()
            matched_special_ids = special_ids.take(
                pc.index_in(segments.dictionary, special_tokens)
            )
            id_lookup = pc.coalesce(
                matched_special_ids, self._encode_pieces(segments.dictionary)
            )
            for batch in iter_chunk_slices(texts[chunk], _GATHERED_BYTES):
                batch_offsets = row_offsets[batch.start : batch.stop + 1]
                ids, offsets = get_binary_buffers(
                    id_lookup.take(
                        segments.indices[batch_offsets[0] : batch_offsets[-1]]
                    )
                )
                row_slice = slice(chunk.start + batch.start, chunk.start + batch.stop)
                yield row_slice, ids.view(np.int32), offsets[
                    batch_offsets - batch_offsets[0]
                ] // 4

    def _words(self, text: str) -> list[str]:
        # Regex engines disagree on new Unicode characters, so defer to the vocabulary's pre-tokenizer.
        non_latin_chars = (
            () if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))
        )
        if non_latin_chars and "Cn" in map(unicodedata.category, non_latin_chars):
            return [
                text[slice(*span)]
                for _, span in self._pre_tokenizer.pre_tokenize_str(text)
            ]
        return self._pattern.findall(text)

    def _merge_word_lists(self, word_lists: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word list, encoding each distinct word only once."""
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = get_binary_buffers(
            self._merge_words(words.dictionary).take(words.indices)
        )
        return packed(ids, offsets[word_lists.offsets])

    def _merge_words(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return the packed token IDs of each word."""
        encoded_batches = [pa.array([], pa.binary())]
        for start in range(0, len(words), _MERGED_WORDS):
            data, offsets = get_binary_buffers(words[start : start + _MERGED_WORDS])
            lengths = np.diff(offsets)
            is_non_empty = lengths > 0
            symbols = self._byte_ids[data]
            last_indices = offsets[1:][is_non_empty] - 1
            symbols[last_indices] = self._final_ids[data[last_indices]]
            ids, lengths[is_non_empty] = self._merges.apply(
                symbols, lengths[is_non_empty]
            )
            encoded_batches.append(packed(ids, lengths_to_offsets(lengths)))
        return pa.concat_arrays(encoded_batches)


class ReversibleVocabulary(Vocabulary):
    """A lossless vocabulary that preserves every byte, so decoding restores the original text."""

    @staticmethod
    def _word_pattern(config: dict) -> str | None:
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        is_supported = (
            not config["normalizer"]
            and expected.items() <= (config["pre_tokenizer"] or {}).items()
        )
        return _BYTE_LEVEL_SPLIT_PATTERN if is_supported else None

    def _prepare(self, ids: dict[str, int]) -> None:
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
        }
        tokens = {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        for token, token_id in ids.items():
            if token_id not in tokens:
                tokens[token_id] = token.translate(byte_decoder).encode("latin-1")
        # All unknown IDs map to the extra empty entry at the end.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        )

    def _cut(self, texts: pa.Array) -> pa.Array:
        """Split around special tokens and before spaces that are followed by non-whitespace."""
        data, offsets = get_binary_buffers(texts)
        special_spans = list(self._special_spans(texts, data, offsets))
        forced_boundaries = np.concatenate(
            [offsets, np.array(special_spans, np.int64).ravel()]
        )
        space_indices = np.flatnonzero(data[:-1] == ord(" "))

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices] = ~np.isin(
            data[space_indices + 1], _WHITESPACE_LEAD_BYTES
        )
        is_boundary[forced_boundaries - 1] = False
        for start, end in special_spans:
            is_boundary[start:end] = False
        is_boundary[forced_boundaries] = True
        return _split_at_boundaries(data, is_boundary, offsets)

    def _special_spans(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        pattern = re.compile(self._special.encode())
        for row in np.flatnonzero(pc.match_substring_regex(texts, self._special)):
            yield from (
                match.span()
                for match in pattern.finditer(data, *offsets[row : row + 2])
            )

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(segments)
        is_simple = np.asarray(pc.match_substring_regex(segments, _SIMPLE_WORD_PATTERN))
        is_boundary = np.zeros(len(data) + 1, bool)

        # A simple segment's trailing punctuation is a separate word unless preceded by a space.
        last_indices = offsets[1:][is_simple] - 1
        is_boundary[last_indices] = np.isin(data[last_indices], list(b".,")) & (
            data[last_indices - 1] != ord(" ")
        )
        is_boundary[offsets] = True

        words = [
            word
            for segment in segments.filter(~is_simple).to_pylist()
            for word in self._words(segment)
        ]
        byte_indices = np.flatnonzero(np.repeat(~is_simple, np.diff(offsets)))
        is_boundary[
            byte_indices[get_binary_buffers(pa.array(words, pa.string()))[1][:-1]]
        ] = True
        return self._merge_word_lists(_split_at_boundaries(data, is_boundary, offsets))

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to a string."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = get_binary_buffers(
            self._tokens.take(ids.clip(-1, unknown_id) % (unknown_id + 1))
        )
        text_offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())


class WordVocabulary(Vocabulary):
    """A vocabulary that lowercases text, drops whitespace and uses an end-of-word suffix."""

    @staticmethod
    def _word_pattern(config: dict) -> str | None:
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        split_pattern = (
            (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern")
        )
        is_supported = normalizer_types == [
            "NFC",
            "Replace",
            "Lowercase",
        ] and split_pattern == {"Regex": _WORD_SPLIT_PATTERN}
        return _WORD_SPLIT_PATTERN if is_supported else None

    def _cut(self, texts: pa.Array) -> pa.Array:
        return pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, self._special, r" \1 ")
        )

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        def pre_tokenize(segment: str) -> str:
            normalized = (
                segment.lower()
                if segment.isascii()
                else self._normalizer.normalize_str(segment)
            )
            return " ".join(self._words(normalized))

        pre_tokenized = pc.utf8_lower(segments)
        for punctuation in ".,":
            pre_tokenized = pc.replace_substring(
                pre_tokenized, punctuation, f" {punctuation}"
            )
        needs_fallback = pc.invert(
            pc.match_substring_regex(segments, _SIMPLE_WORD_PATTERN)
        )
        replacements = pa.array(
            map(pre_tokenize, np.asarray(segments.filter(needs_fallback))), pa.string()
        )
        pre_tokenized = pc.replace_with_mask(
            pre_tokenized, needs_fallback, replacements
        )
        return self._merge_word_lists(pc.ascii_split_whitespace(pre_tokenized))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode ``text`` as token IDs without truncation, returning an empty array for null.

    Special tokens in the text map to their reserved IDs.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                listed(ids, offsets)
                for _, ids, offsets in vocabulary.encode_texts(texts)
            )

    return F.arrow_udf(encode_batches, "ARRAY<INT>")(sanitize_text(text))


def decode(ids: Column | str, vocabulary: ReversibleVocabulary) -> Column:
    """Decode an array of token ``ids`` to text, keeping special tokens. Null decodes to ''.

    Null and unknown IDs are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    return F.arrow_udf(vocabulary.decode_lists, "STRING")(ids)


def encode_and_decode(text: Column | str, vocabulary: ReversibleVocabulary) -> Column:
    """Round-trip ``text`` in one pass, returning a struct of token ``ids`` and ``decoded`` text."""

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, ids, offsets in vocabulary.encode_texts(texts):
                id_lists = listed(ids, offsets)
                fields = [id_lists, vocabulary.decode_lists(id_lists)]
                yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    return F.arrow_udf(round_trip_batches, "ids ARRAY<INT>, decoded STRING")(
        sanitize_text(text)
    )
