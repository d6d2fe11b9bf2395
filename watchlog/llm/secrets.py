"""Secrets in texts: patterns first, then a look at what candidates decode to.

Password-like assignments, cloud access keys and long hex strings are found by pattern.
Longer base64 and hex candidates count as key material only if they decode to the
structure they claim: nested DER lengths that add up to a private key, length-prefixed
fields of an OpenSSH one, or a signed token whose header names an algorithm. Public keys
and certificates are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from .columns import quoted, text_columns

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{4,})\.([A-Za-z0-9_-]*)")
#: Inside quoted strings, line breaks and slashes of a key are written with backslashes.
KEY_BLOCK = re.compile(r"-----BEGIN ((?:[A-Z]+ )*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[rn/]){32,}?)-----END \1-----")
WRITTEN_BREAKS = re.compile(r"\\+[rn]|[\\\s]")
#: Any base64 long enough for a key; what it decodes to decides. The letter of a written-out line break is no part of it.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])(?!(?<=\\)[rn])|(?<=\\[rn]))[A-Za-z0-9+/]{40,}={0,2}")

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "jwt", "pem", "der", "ssh")


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end exclusive, kind) in code points, by start and kind; none in a null text."""
    if not text:
        return []
    found = [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    for m in HEX.finditer(text):
        found.append((*m.span(), "hex"))
        if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            found.append((*m.span(), "der"))
    if "eyJ" in text:
        found += [(*m.span(), "jwt") for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])]
    if "-----BEGIN" in text:
        found += [(*m.span(), "pem") for m in KEY_BLOCK.finditer(text) if is_key(_decoded(WRITTEN_BREAKS.sub("", m[2])))]
    for m in BASE64_KEY.finditer(text):
        data = _decoded(m[0])
        if is_der_key(data):
            found.append((*m.span(), "der"))
        elif is_ssh_key(data):
            found.append((*m.span(), "ssh"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def is_token_header(part: str) -> bool:
    """Whether a token's first part is a JSON object that names its algorithm."""
    try:
        header = json.loads(_decoded(part.replace("-", "+").replace("_", "/")))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def is_key(data: bytes) -> bool:
    return is_der_key(data) or is_ssh_key(data)


def is_der_key(data: bytes) -> bool:
    """Whether data is one DER sequence that its members fill exactly, built like a private key.

    Private keys begin with a version of one byte, followed by numbers, a sequence or a
    string of bytes; an encrypted one is a sequence and a string of bytes. Public keys and
    certificates hold a string of bits instead, or two numbers of which the first is large.
    """
    outer = _der_member(data, 0)
    if not outer or data[0] != 0x30 or outer[1] != len(data):
        return False
    at, end = outer
    members = []
    while at < end:
        member = _der_member(data, at)
        if not member or member[1] > end:
            return False
        members.append((data[at], member[1] - member[0]))
        at = member[1]
    kinds = [kind for kind, _ in members]
    if kinds == [0x30, 0x04]:
        return True
    return len(members) >= 2 and members[0] == (0x02, 1) and kinds[1] in (0x02, 0x04, 0x30) and 0x03 not in kinds


def is_ssh_key(data: bytes) -> bool:
    """Whether data is an OpenSSH private key: cipher, derivation and its options, public keys and one private part, each with its length."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at, left = len(magic), 3
    while left and at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
    keys = int.from_bytes(data[at : at + 4], "big")
    at, left = at + 4, left + keys + 1
    while left and at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
    return keys > 0 and not left and at == len(data)


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with ``secrets``: an array of "kind:start:end" in order of start.

    Whole texts are scanned; a null or empty text has an empty array. An existing column
    of this name is replaced.
    """

    def compute(texts: list) -> dict[str, list]:
        return {"secrets": [[f"{kind}:{start}:{end}" for start, end, kind in find_secrets(t)] for t in texts]}

    return text_columns(documents, text, {"secrets": "array<string>"}, compute)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[removed]") -> DataFrame:
    """Documents with every secret in their texts replaced by ``mark``; null texts stay null."""

    def redacted(value: str | None) -> str | None:
        spans = find_secrets(value)
        if not spans:
            return value
        parts, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join(parts) + value[done:]

    def compute(texts: list) -> dict[str, list]:
        return {text: [redacted(t) for t in texts]}

    return text_columns(documents, text, {text: "string"}, compute).select(*[quoted(c) for c in documents.columns])


def _decoded(part: str) -> bytes:
    part = part.rstrip("=")
    try:
        return base64.b64decode(part + "=" * (-len(part) % 4))
    except (binascii.Error, ValueError):
        return b""


def _der_member(data: bytes, at: int) -> tuple[int, int] | None:
    """Where the content of the member at ``at`` begins and ends."""
    if at + 2 > len(data):
        return None
    size, at = data[at + 1], at + 2
    if size > 0x80:
        more = size & 0x7F
        if more > 4 or at + more > len(data):
            return None
        size, at = int.from_bytes(data[at : at + more], "big"), at + more
    elif size == 0x80:
        return None
    return (at, at + size) if at + size <= len(data) else None
