"""Test secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import json
import random
import struct
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citemill.llm.key_formats import private_key_size
from citemill.llm.secrets import find_secrets, redact_secrets, scan_secrets
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    encoded_length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + struct.pack(">H", len(content))
    )
    return bytes([tag]) + encoded_length + content


def encode_ssh_strings(*values):
    return b"".join(struct.pack(">I", len(value)) + value for value in values)


def encode_wrapped_base64(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_pem_block(body):
    return f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n"


def make_jwt(header, signature_size):
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_size),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def found(text, kind):
    return [
        text[secret.start : secret.end]
        for secret in scan_secrets(text)
        if secret.kind == kind
    ]


DER_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(129)) for _ in range(8)]
)
PRIVATE_KEYS = {
    "rsa": RSA_KEY,
    "dsa": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(64)) for _ in range(5)]
    ),
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, random_bytes(10)),
    ),
    "wrapped": encode_der(
        0x30,
        encode_der(2, b"\0"),
        DER_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RSA_KEY),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + struct.pack(">I", 1)
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
    "whole file": make_pem_block(encode_wrapped_base64(RSA_KEY)).encode(),
}
NON_PRIVATE_KEYS = {
    "random": random_bytes(600),
    "public": encode_der(0x30, DER_ALGORITHM_ID, encode_der(3, random_bytes(33))),
    "certificate": encode_der(
        0x30,
        encode_der(0x30, encode_der(2, b"\2")),
        DER_ALGORITHM_ID,
        encode_der(3, random_bytes(64)),
    ),
    "cut off": RSA_KEY[:-40],
    "wrong inner length": RSA_KEY[:10] + b"\x7f" + RSA_KEY[11:],
    "cut off openssh": PRIVATE_KEYS["openssh"][:-40],
    "file of noise": make_pem_block(encode_wrapped_base64(random_bytes(300))).encode(),
}


@pytest.mark.parametrize("name", PRIVATE_KEYS)
def test_detects_exact_private_key_span_in_every_encoding(name):
    key = PRIVATE_KEYS[name]
    single_line_encodings = [
        key.hex(),
        key.hex().upper(),
        base64.urlsafe_b64encode(key).decode(),
    ]
    for body in [*single_line_encodings, encode_wrapped_base64(key, "\r\n  ")]:
        assert (
            found(f"😀 {body} and more words, {make_pem_block(body)}", "private_key")
            == [body] * 2
        )
    assert found(
        json.dumps(make_pem_block(encode_wrapped_base64(key))), "private_key"
    ) == [encode_wrapped_base64(key, "\\n")]
    assert found(f"0x{key.hex()}", "private_key") == [key.hex()]


@pytest.mark.parametrize("name", NON_PRIVATE_KEYS)
def test_other_encoded_data_is_not_reported(name):
    assert (
        scan_secrets(make_pem_block(encode_wrapped_base64(NON_PRIVATE_KEYS[name])))
        == []
    )


def test_jwt_algorithm_must_match_signature_length():
    for valid_jwt in (
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"alg": "RS256"}, 256),
    ):
        assert (
            found(f"Bearer {valid_jwt}. Or v1.{valid_jwt}", "signed_token")
            == [valid_jwt] * 2
        )
    for header in (
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": []},
        {"typ": "JWT"},
        [1],
        7,
    ):
        assert scan_secrets(make_jwt(header, 32)) == []


def test_patterns_enforce_minimum_lengths_and_may_overlap():
    hex_secret = "0123456789abcdef"
    access_key = "AKIA" + "X" * 14
    assert scan_secrets(f'é API_Key\' : "{hex_secret}"') == [
        ("assign", 14, 30),
        ("hex", 14, 30),
    ]
    assert scan_secrets(f"x{access_key}x") == [("access", 1, 19)]
    assert (
        scan_secrets(
            f"{access_key[:-1]} {hex_secret[1:]} passwd=12345678901 to\u212aen=not-a-keyword"
        )
        == []
    )
    assert scan_secrets("token=secret: too-late-to-match") == []


@settings(deadline=None)
@given(
    st.sampled_from(sorted(PRIVATE_KEYS)), st.integers(0, 200), st.binary(max_size=4)
)
def test_corrupted_keys_do_not_raise(name, offset, replacement):
    corrupted_key = (
        PRIVATE_KEYS[name][:offset] + replacement + PRIVATE_KEYS[name][offset + 1 :]
    )
    assert 0 <= private_key_size(corrupted_key) <= len(corrupted_key)
    scan_secrets(encode_wrapped_base64(corrupted_key))


def test_columns_are_scanned_and_redacted_without_truncation(spark):
    long_text = generate_text(0, 30_000)
    rows = [
        (1, f"{long_text} password={'ab' * 9}!"),
        (2, make_pem_block(encode_wrapped_base64(RSA_KEY))),
        (3, "A" * 100_000),
    ]
    documents_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    expected = [
        (1, f"{long_text} password=[SECRET]!"),
        (2, make_pem_block("[SECRET]")),
        rows[2],
        *EDGE_CASE_ROWS,
    ]
    assert to_multiset(
        documents_df.withColumn("text", redact_secrets("text"))
    ) == to_multiset(expected)
    for text, secrets in documents_df.select("text", find_secrets("text")).collect():
        assert secrets == scan_secrets(text or "")
    assert make_documents_df(spark, []).select(find_secrets("text")).collect() == []
