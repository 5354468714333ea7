"""Validators for the checksums and headers that distinguish credentials from random text."""

import base64
import hashlib
import json
import string
import zlib
from functools import reduce

# Each encoding's alphabet in order of digit value, and the Bech32 checksum generator.
_BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check that a ``<prefix>_<payload><checksum>`` token ends in the payload's six-digit base-62 CRC-32."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62_ALPHABET)


def is_base58check(key: str) -> bool:
    """Check that the last four decoded bytes equal the first four of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58_ALPHABET)
    raw = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(key: str) -> bool:
    """Check the Bech32 checksum over the human-readable prefix and the data after the last ``1``."""
    prefix, _, data = key.lower().rpartition("1")
    if not set(data) <= set(_BECH32_ALPHABET):
        return False
    prefix_bytes, checksum = prefix.encode(), 1
    high_bits = (byte >> 5 for byte in prefix_bytes)
    low_bits = (byte & 31 for byte in prefix_bytes)
    for value in (*high_bits, 0, *low_bits, *map(_BECH32_ALPHABET.index, data)):
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (overflow >> bit & 1)
    return checksum == 1


def has_jwt_header(token: str) -> bool:
    """Check that the part before the first dot decodes to a JSON object with an ``alg`` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
