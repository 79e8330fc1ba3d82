"""Detect and redact credentials in text.

Three kinds are detected by regex: a value assigned to a sensitive name (``assign``), a cloud
access key id (``access``) and a long hexadecimal number (``hex``). Two more require structural
validation, because most long base64 strings are harmless: a ``private_key`` must decode to a
well-formed key, and a ``signed_token`` must have a header consistent with its signature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from citemill.llm.frames import sanitize_text
from citemill.llm.key_formats import (
    KEY_PREFIXES,
    from_base64,
    from_hex,
    is_signed_token,
    private_key_size,
)
from citemill.llm.spans import split_around_spans, merge_spans

_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"

# Maps each kind to a regex that captures the secret, and the minimum length of that capture.
_PATTERNS = {
    "assign": (
        re.compile(
            rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
PATTERN_KINDS = tuple(_PATTERNS)

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_ENCODED_RUN_PATTERN = re.compile(f"{_BASE64_CHAR}{{40,}}")
_DOTTED_RUN_PATTERN = re.compile(r"[A-Za-z0-9_.-]{40,}")

# Matches one line of an encoded block. Line breaks are escaped inside quoted strings.
_ENCODED_LINE_PATTERN = re.compile(rf"({_BASE64_CHAR}+)(?:(?:\s|\\r|\\n)+|(=*))")

# Prefilter that matches wherever any detector could, so one fast pass rules out most texts.
_CANDIDATE_PATTERN = "|".join(
    pattern.pattern
    for pattern in (
        *[regex for regex, _ in _PATTERNS.values()],
        _ENCODED_RUN_PATTERN,
        _DOTTED_RUN_PATTERN,
    )
)

# (decoder, bits per encoded character) pairs.
_ENCODINGS = ((from_hex, 4), (from_base64, 6))

# Upper bound on the length of any supported key, including a hex-encoded PEM file.
_MAX_ENCODED_KEY_CHARS = 1 << 15


class SecretSpan(NamedTuple):
    """The location of a secret in its text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def _iter_encoded_lines(text: str, pos: int) -> Iterator[re.Match]:
    """Yield consecutive lines of encoded characters, starting at ``pos``."""
    n_chars = 0
    while n_chars < _MAX_ENCODED_KEY_CHARS and (
        line := _ENCODED_LINE_PATTERN.match(text, pos)
    ):
        yield line
        pos, n_chars = line.end(), n_chars + len(line[1])


def _find_key_end(text: str, start: int) -> int | None:
    """Return the end offset of the private key at ``start`` using its length fields, or None."""
    prefix = _ENCODED_LINE_PATTERN.match(text, start, start + 32)[1]
    for decode, bits_per_char in _ENCODINGS:
        if not decode(prefix).startswith(KEY_PREFIXES):
            continue
        lines = list(_iter_encoded_lines(text, start))
        key_size = private_key_size(decode("".join(line[1] for line in lines)))
        remaining_chars = (8 * key_size + bits_per_char - 1) // bits_per_char
        for line in lines if key_size else ():
            if remaining_chars == len(line[1]):
                return line.end(1) + len(line[2] or "")
            if remaining_chars < len(line[1]):
                return line.start() + remaining_chars
            remaining_chars -= len(line[1])
    return None


def _find_private_keys(text: str) -> Iterator[SecretSpan]:
    pos = 0
    while match := _ENCODED_RUN_PATTERN.search(text, pos):
        start = match.start()
        if text[start - 1 : start] == "\\":
            start += 1
        elif text.startswith("0x", start):
            start += 2
        end = _find_key_end(text, start)
        if end is not None:
            yield SecretSpan("private_key", start, end)
        pos = end or match.end()


def _find_signed_tokens(text: str) -> Iterator[SecretSpan]:
    for match in _DOTTED_RUN_PATTERN.finditer(text):
        parts = match[0].split(".")
        starts = list(
            accumulate((len(part) + 1 for part in parts), initial=match.start())
        )
        for i in range(len(parts) - 2):
            if is_signed_token(*parts[i : i + 3]):
                yield SecretSpan("signed_token", starts[i], starts[i + 3] - 1)


def scan_secrets(text: str, with_names: bool = False) -> list[SecretSpan]:
    """Return the secrets in ``text``, ordered by start, then kind. Different kinds may overlap.

    An ``assign`` span covers the value, or the whole assignment if ``with_names`` is set.
    """
    secrets = [
        SecretSpan(kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    secrets += [*_find_private_keys(text), *_find_signed_tokens(text)]
    return sorted(secrets, key=lambda secret: secret.start)


def find_secrets(text: Column | str, with_names: bool = False) -> Column:
    """Return ``scan_secrets`` results as an array of (kind, start, end); empty for null text."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_flags = enumerate(
            pc.match_substring_regex(texts, _CANDIDATE_PATTERN).to_pylist()
        )
        secrets = [
            scan_secrets(texts[i].as_py(), with_names) if flag else []
            for i, flag in candidate_flags
        ]
        secret_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(secrets, pa.list_(secret_type))

    schema = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    return F.arrow_udf(scan_batch, schema)(sanitize_text(text))


def redact_secrets(text: Column | str, placeholder: str = "[SECRET]") -> Column:
    """Replace each merged span of secrets in ``text`` with ``placeholder``, preserving nulls."""

    def redact(text: str) -> str:
        spans = merge_spans((secret.start, secret.end) for secret in scan_secrets(text))
        return placeholder.join(split_around_spans(text, spans))

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_flags = pc.match_substring_regex(
            texts, _CANDIDATE_PATTERN
        ).to_pylist()
        redacted = [
            redact(texts[i].as_py()) if flag else None
            for i, flag in enumerate(candidate_flags)
        ]
        return pa.array(redacted, pa.string())

    return F.coalesce(F.arrow_udf(redact_batch, "STRING")(sanitize_text(text)), text)
