"""Distinguish private keys and signed tokens from random bytes by validating their structure."""

from __future__ import annotations

import base64
import json
import re
import struct

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# OID prefixes of the password-based encryption schemes: PKCS #5 and PKCS #12.
_ENCRYPTION_SCHEME_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PEM_PATTERN = re.compile(
    rb"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/\s]+)=*\s*-----END [A-Z ]+-----\s*"
)

# Leading bytes of the supported key formats.
KEY_PREFIXES = (bytes([_SEQUENCE]), _OPENSSH_MAGIC, b"-----BEGIN")

# The signature sizes, in bytes, of the JSON Web Signature algorithms.
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    "RS256": _RSA_SIZES,
    "RS384": _RSA_SIZES,
    "RS512": _RSA_SIZES,
    "PS256": _RSA_SIZES,
    "PS384": _RSA_SIZES,
    "PS512": _RSA_SIZES,
}


def from_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring any incomplete trailing byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def from_hex(digits: str) -> bytes:
    """Decode the hexadecimal prefix of ``digits``, ignoring any incomplete trailing byte."""
    return bytes.fromhex(re.match(r"(?:[0-9A-Fa-f]{2})*", digits)[0])


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    tag, size = data[offset : offset + 2]
    start = offset + 2
    if size & 0x80:
        start += size & 0x7F
        size = int.from_bytes(data[offset + 2 : start], "big")
    if start + size > len(data):
        raise ValueError("an element is longer than what holds it")
    return tag, data[start : start + size], start + size


def _parse_der_children(content: bytes) -> tuple[list[int], list[bytes]]:
    """Return the tags and values of the child elements, which must span ``content`` exactly."""
    tags, values, offset = [], [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        tags.append(tag)
        values.append(value)
    return tags, values


def _der_key_size(data: bytes) -> int:
    _, content, end = _parse_der_element(data, 0)
    tags, values = _parse_der_children(content)
    if tags == [_SEQUENCE, _OCTETS]:  # Encrypted PKCS #8.
        tag, scheme, _ = _parse_der_element(values[0], 0)
        is_key = tag == _OBJECT_ID and scheme.startswith(_ENCRYPTION_SCHEME_OIDS)
    elif tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        is_key = False
    elif tags[1:3] == [_SEQUENCE, _OCTETS]:  # PKCS #8.
        is_key = (
            _parse_der_children(values[1])[0][:1] == [_OBJECT_ID]
            and len(values[2]) >= 16
        )
    elif tags[1:2] == [_OCTETS]:  # SEC 1 elliptic-curve key.
        is_key = values[0] == b"\1" and len(values[1]) >= 20
    else:  # PKCS #1 RSA key (nine integers) or DSA key (six integers).
        is_key = tags[:9] in ([_INTEGER] * 9, [_INTEGER] * 6) and len(values[1]) >= 32
    return end if is_key else 0


def _openssh_key_size(data: bytes) -> int:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + struct.unpack_from(">I", data, offset)[0]
        return offset

    # Layout: cipher, KDF name, KDF options, key count, public keys, one block of private keys.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    (n_keys,) = struct.unpack_from(">I", data, offset)
    end = skip_strings(offset + 4, n_keys + 1)
    return end if n_keys and end <= len(data) else 0


def private_key_size(data: bytes) -> int:
    """Return the size in bytes of the private key at the start of ``data``, or 0 if there is none.

    Supports DER, OpenSSH and complete PEM files containing either. All nested lengths must be
    consistent. Public keys and certificates are not matched.
    """
    try:
        if pem_match := _PEM_PATTERN.match(data):
            decoded = from_base64(b"".join(pem_match[1].split()).decode())
            return pem_match.end() if private_key_size(decoded) else 0
        if data.startswith(_OPENSSH_MAGIC):
            return _openssh_key_size(data)
        return _der_key_size(data) if data[:1] == bytes([_SEQUENCE]) else 0
    except (ValueError, struct.error):
        return 0


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check whether the header is JSON and the signature size is valid for its algorithm."""
    try:
        valid_sizes = _SIGNATURE_SIZES[json.loads(from_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return len(payload) % 4 != 1 and len(from_base64(signature)) in valid_sizes
