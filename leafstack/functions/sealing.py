"""Helpers for content hashes and HMAC signatures that other systems can reproduce."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    encode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    unhex,
    when,
)

_SHA256_BLOCK_BYTES = 64


def canonical_json(record: str) -> Column:
    """Serialise a map of strings as compact ASCII JSON with sorted keys, so equal records produce identical text.

    ``to_json`` leaves non-ASCII characters unescaped and emits uppercase escapes, so both are normalised to
    lowercase Unicode escapes.
    """
    compact_json = expr(f"to_json(map_from_entries(sort_array(map_entries({record}))))")

    def escape_token(token: Column) -> Column:
        code_units = regexp_replace(
            lower(F.hex(encode(token, "UTF-16BE"))), "(.{4})", r"\\u$1"
        )
        return (
            when(token.startswith("\\"), lower(token))
            .when(token.rlike(r"\A[ -~]"), token)
            .otherwise(code_units)
        )

    tokens = regexp_extract_all(
        compact_json, lit(r"\\u.{4}|\\.|[^ -~]+|[ -~&&[^\\]]+"), 0
    )
    return array_join(transform(tokens, escape_token), "")


def hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 (RFC 2104) of a message as lowercase hex, using Spark's built-in ``sha2``."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest()
        if len(key_bytes) > _SHA256_BLOCK_BYTES
        else key_bytes
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ mask for byte in padded_key)) for mask in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_pad, message.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_digest), 256)
