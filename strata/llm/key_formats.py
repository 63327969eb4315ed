"""Structural detection of private keys and signed tokens in binary data."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

# ASN.1 tags (X.690) and the flag bit for constructed (nested) values.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 (PKCS #5) and ...1.12 (PKCS #12).
PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature lengths in bytes for the algorithms in RFC 7518, RFC 8037 and RFC 8812. RSA keys are 1,024 to 16,384 bits.
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049, 64)
    ),
}

_KEY_START = re.compile(b"|".join(map(re.escape, [bytes([SEQUENCE]), OPENSSH_MAGIC])))


def private_keys(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield the type, start and end of each private key in ``data``. Nested keys are not reported separately."""
    end = 0
    for start in (match.start() for match in _KEY_START.finditer(data)):
        if start >= end and (
            key := private_key(
                data[start : start + max_key_bytes(data[start : start + 16])]
            )
        ):
            end = start + key[1]
            yield key[0], start, end


def max_key_bytes(prefix: bytes) -> int:
    """Return the maximum length of a key starting with ``prefix``, to limit how much data is read."""
    if prefix.startswith(OPENSSH_MAGIC):
        return 2**31
    if len(prefix) < 4 or prefix[0] != SEQUENCE:
        return 0
    # A key's DER length always fits in two bytes.
    return 4 + (int.from_bytes(prefix[2:4], "big") if prefix[1] == 0x82 else 0xFF)


def private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``data``, or None if there is none.

    Public keys and certificates do not match.
    """
    try:
        if data.startswith(OPENSSH_MAGIC):
            return "openssh_key", _openssh_end(data)
        tag, start, end = _parse_der_element(data, 0)
        key_type = tag == SEQUENCE and _classify_der_key(data[start:end])
    except ValueError:
        return None
    return (key_type, end) if key_type else None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check that ``header`` is a JSON object whose signing algorithm matches the length of ``signature`` (RFC 7515)."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )


def _classify_der_key(body: bytes) -> str | None:
    fields = _parse_der_children(body)
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    has_version = tags[:1] == [INTEGER] and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == [INTEGER] * 9:
        modulus, _, _, first_prime, second_prime = (
            int.from_bytes(value, "big") for value in values[1:6]
        )
        key_type = "rsa_key" if modulus == first_prime * second_prime else None
    elif has_version and tags == [INTEGER] * 6:
        prime, subgroup_order = (int.from_bytes(value, "big") for value in values[1:3])
        key_type = "dsa_key" if subgroup_order and prime % subgroup_order == 1 else None
    elif (
        has_version
        and tags[1:3] == [SEQUENCE, OCTETS]
        and _parse_algorithm_oid(values[1])
    ):
        key_type = "pkcs8_key"
        fields += _parse_der_children(values[2])
    elif has_version and tags[1:2] == [OCTETS] and len(values[1]) >= 20:
        key_type = "ec_key"
    elif tags == [SEQUENCE, OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        PASSWORD_SCHEMES
    ):
        key_type = "encrypted_key"
    else:
        return None
    while fields:
        tag, value = fields.pop()
        fields += _parse_der_children(value) if tag & CONSTRUCTED else []
    return key_type


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, start, end = _parse_der_element(identifier, 0)
    return identifier[start:end] if tag == OBJECT_ID else b""


def _parse_der_children(body: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER elements into (tag, value) pairs. The elements must fill ``body`` exactly."""
    children, end = [], 0
    while end < len(body):
        tag, start, end = _parse_der_element(body, end)
        children.append((tag, body[start:end]))
    return children


def _parse_der_element(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag of the DER element at ``offset`` and the start and end offsets of its value."""
    tag, length = data[offset : offset + 2]
    start = offset + 2
    if length >= 0x80:
        start += length - 0x80
        length = int.from_bytes(data[offset + 2 : start], "big")
    if start + length > len(data):
        raise ValueError("an element is longer than what holds it")
    return tag, start, start + length


def _openssh_end(data: bytes) -> int:
    """Find the end of an OpenSSH key by skipping its cipher, KDF, KDF options, public keys and private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
            if offset > len(data):
                raise ValueError("a field is longer than the key")
        return offset

    key_count_offset = skip_strings(len(OPENSSH_MAGIC), 3)
    return skip_strings(
        key_count_offset + 4,
        int.from_bytes(data[key_count_offset : key_count_offset + 4], "big") + 1,
    )
