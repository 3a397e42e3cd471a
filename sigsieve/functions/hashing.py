"""Deterministic pseudo-random numbers derived only from a row's key."""

from sigsieve.functions.sql import string


def key_hash(key: str, salt: str) -> str:
    """Return the first eight hex digits of MD5(salt + key) as an integer below 2 ** 32.

    Any tool with MD5 can reproduce it. Different salts give independent hashes for the same key.
    All null keys hash to the same value.
    """
    digest = f"md5(concat_ws('', {string(salt)}, CAST({key} AS STRING)))"
    return f"CAST(conv(substring({digest}, 1, 8), 16, 10) AS BIGINT)"


def hash_bucket(key: str, salt: str, n_buckets: int) -> str:
    return f"CAST({key_hash(key, salt)} % {n_buckets} AS INT)"
