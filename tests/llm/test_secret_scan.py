"""Tests of secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.key_formats import private_key
from strata.llm.queries import document_secrets
from strata.llm.secret_scan import CONFIRMED_KINDS, find_secrets, mask_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    load_sample_rows,
    collect_texts,
)
from tests.support import assert_same_rows

RANDOM_BYTES = random.Random(1).randbytes


def encode_der_element(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else b"\x82" + len(body).to_bytes(2, "big")
        )
        + body
    )


def integers(*values):
    return b"".join(
        encode_der_element(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def encoded(data, line_break=""):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_jwt(header, signature_bytes):
    parts = (header, b'{"sub":"nobody"}', RANDOM_BYTES(signature_bytes))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA_ALGORITHM = encode_der_element(
    0x30,
    encode_der_element(6, bytes.fromhex("2a864886f70d010101")),
    encode_der_element(5),
)
PASSWORD_SCHEME = encode_der_element(
    0x30, encode_der_element(6, bytes.fromhex("2a864886f70d01050d"))
)
RSA = encode_der_element(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13))
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der_element(0x30, integers(0, 2 * P + 1, P, 2, 3, 5)),
    "pkcs8_key": encode_der_element(
        0x30, integers(0), RSA_ALGORITHM, encode_der_element(4, RSA)
    ),
    "ec_key": encode_der_element(
        0x30,
        integers(1),
        encode_der_element(4, RANDOM_BYTES(32)),
        encode_der_element(0xA0, encode_der_element(6, RANDOM_BYTES(8))),
    ),
    "encrypted_key": encode_der_element(
        0x30, PASSWORD_SCHEME, encode_der_element(4, RANDOM_BYTES(90))
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(RANDOM_BYTES(51), RANDOM_BYTES(136)),
}
NON_SECRETS = [
    encoded(RANDOM_BYTES(300), "\n"),
    encoded(RSA[:-5]),
    encoded(KEYS["openssh_key"][:-1]),
    encoded(
        encode_der_element(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13))
    ),
    encoded(
        encode_der_element(
            0x30,
            RSA_ALGORITHM,
            encode_der_element(
                3, b"\0", encode_der_element(0x30, integers(P * Q, 65537))
            ),
        )
    ),
    encoded(
        encode_der_element(
            0x30,
            integers(1),
            encode_der_element(4, RANDOM_BYTES(32)),
            encode_der_element(0xA0, b"\x06\x09short"),
        )
    ),
    encoded(b"an ordinary sentence that hides nothing at all"),
    make_jwt(b'{"alg":"HS256","typ":"JWT"}', 40),
    make_jwt(b'{"typ":"no algorithm"}', 32),
]


def scan_with_regex(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_pattern_detection_matches_reference_regex_scan(spark, tmp_path):
    edge_case_texts = [
        "😀é API_Key' : '" + "ab" * 16 + "' apikey=1234567 PASSWD:12345678",
        "token=secret: abcdefghij and toKen=abcdefghij",
        "AKIA" + "X" * 11 + " xAKIA" + "Z9" * 6 + "x " + "0" * 31 + " g" + "f" * 32,
        "padding " * 100_000 + "secret=at-the-very-end",
    ]
    rows = [*EDGE_CASE_ROWS, *load_sample_rows("sf0.01"), *enumerate(edge_case_texts)]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(doc_id, *scan_with_regex(text or "")) for doc_id, text in rows]
    assert_same_rows(document_secrets(spark, str(tmp_path)), expected)


def test_reports_encoded_secrets_only_when_structurally_valid(spark):
    secrets = [
        *(
            (kind, encoded(key, line_break))
            for kind, key in KEYS.items()
            for line_break in ("", "\n", "\r\n  ", "\\n")
        ),
        *(
            (kind, convert_case(key.hex()))
            for kind, key in KEYS.items()
            for convert_case in (str.lower, str.upper)
        ),
        ("signed_token", make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32)),
        ("signed_token", make_jwt(b'{"alg":"RS256"}', 256)),
        ("encoded", encoded(b"[login]\nuser = nobody\npassword = made-up-value\n")),
        ("encoded", encoded(f"-----BEGIN MADE-UP KEY-----\n{encoded(RSA)}\n".encode())),
    ]
    texts = [
        f"é:\n{text}." for text in [*(secret for _, secret in secrets), *NON_SECRETS]
    ]
    findings = (
        find_secrets(make_corpus(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    confirmed = [
        [
            (kind, texts[doc_id][start:end])
            for kind, start, end in spans
            if kind in CONFIRMED_KINDS
        ]
        for doc_id, spans in findings
    ]
    assert confirmed == [[secret] for secret in secrets] + [[]] * len(NON_SECRETS)


def test_masks_consecutive_keys_separately_and_preserves_trailing_text(spark):
    lines = [
        RANDOM_BYTES(32).hex().upper(),
        KEYS["ec_key"].hex().upper(),
        RSA.hex().upper(),
        "Added yesterday",
    ]
    masked_df = mask_secrets(make_corpus(spark, [(1, "\n".join(lines))]), "*")
    assert collect_texts(masked_df) == [(1, f"{lines[0]}\n*\n*\nAdded yesterday")]


def find_confirmed_secrets(spark, texts):
    findings = find_secrets(make_corpus(spark, list(enumerate(texts)))).collect()
    return [
        [
            (kind, texts[doc_id][start:end])
            for kind, start, end in spans
            if kind in CONFIRMED_KINDS
        ]
        for doc_id, spans in sorted(findings)
    ]


def test_detects_pem_block_in_escaped_string(spark):
    def json_escape(text):
        return json.dumps(text)[1:-1]

    escape_functions = [
        json_escape,
        lambda text: json_escape(text.replace("\n", "\r\n")),
        lambda text: json_escape(json_escape(text)),
        lambda text: json_escape(text).replace("/", "\\/"),
        lambda text: text.replace("\n", '\\n" +\n    "'),
    ]
    texts, expected = [], []
    for kind, key in KEYS.items():
        body = encoded(key, "\n")
        pem = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n"
        texts += [f'{{"private_key": "{escape(pem)}"}}' for escape in escape_functions]
        expected += [[(kind, escape(body))] for escape in escape_functions]
    assert find_confirmed_secrets(spark, texts) == expected
    [(_, masked_text)] = collect_texts(
        mask_secrets(make_corpus(spark, [(1, texts[0])]), "*")
    )
    assert json.loads(masked_text) == {
        "private_key": "-----BEGIN PRIVATE KEY-----\n*\n-----END PRIVATE KEY-----\n"
    }


def test_detects_keys_at_any_line_width(spark):
    secrets = [
        (kind, "\n".join(textwrap.wrap(encoded_key, width)))
        for kind, key in KEYS.items()
        for encoded_key in (encoded(key).rstrip("="), key.hex().upper())
        for width in (1, 16, 32, 39)
    ]
    assert find_confirmed_secrets(
        spark, [f"see here\n{text}." for _, text in secrets]
    ) == [[secret] for secret in secrets]


def test_detects_secrets_regardless_of_preceding_text(spark):
    encoded_config = encoded(b"[login]\nuser = nobody\npassword = made-up-value\n")
    jwt = make_jwt(b'{"alg":"HS256"}', 32)
    cases = [
        *(
            (prefix, "rsa_key", encoded(RSA))
            for prefix in ("a", "ab", "abc", "https://example.org/keys/")
        ),
        *((prefix, "rsa_key", RSA.hex()) for prefix in ("a", "ab")),
        *(
            (prefix, "encoded", encoded_config)
            for prefix in ("a\n", "it is\n", "see\n", "here\n", "here:\\n")
        ),
        ("here:\\n", "signed_token", jwt),
    ]
    assert find_confirmed_secrets(
        spark, [prefix + text for prefix, _, text in cases]
    ) == [[case[1:]] for case in cases]


def test_scans_decoded_text_with_bom_or_non_ascii_header(spark):
    def encode_config_variants(setting):
        codecs = ("utf-8", "utf-16-le", "utf-16-be")
        payloads = [
            f"{header}[login]\n{setting}\n".encode(codec)
            for header in ("\ufeff", "# Zugänge\n")
            for codec in codecs
        ]
        return [
            variant
            for payload in payloads
            for variant in (encoded(payload), payload.hex())
        ]

    secrets = encode_config_variants("password = made-up-value")
    non_secrets = encode_config_variants("greeting = made-up-value")
    assert find_confirmed_secrets(spark, secrets + non_secrets) == [
        [("encoded", text)] for text in secrets
    ] + [[]] * len(non_secrets)


def test_masking_replaces_only_secrets(spark):
    text_with_secrets = f"é token = '{'ab' * 20}' and AKIA{'Q' * 16}."
    masked_df = mask_secrets(
        make_corpus(
            spark, [*EDGE_CASE_ROWS, (1, text_with_secrets), (2, "no secret here")]
        )
    )
    assert collect_texts(masked_df) == sort_rows(
        [*EDGE_CASE_ROWS, (1, "é [SECRET]' and [SECRET]."), (2, "no secret here")]
    )
    assert find_secrets(make_corpus(spark, [])).count() == 0


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=3))
def test_parser_does_not_crash_on_corrupted_keys(key, offset, replacement):
    corrupted_key = key[:offset] + replacement + key[offset + 1 :]
    result = private_key(corrupted_key)
    assert result is None or result[1] <= len(corrupted_key)
