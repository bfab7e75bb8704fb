"""Deterministic pseudorandom values derived from row keys, stable across retries and repartitioning."""

from __future__ import annotations

from holdfast.functions.sql import literal

DEFAULT_SEED = 42


def digest(salt: str, key: str) -> str:
    """Return the MD5 hex digest of ``salt:key``, a pseudorandom sort key that other systems can reproduce."""
    return f"md5(concat({literal(salt + ':')}, string({key})))"


def random_bits(salt: str, *keys: str) -> str:
    """Hash the salt and keys to a uniformly distributed 64-bit integer."""
    return f"xxhash64({literal(salt)}, {', '.join(keys)})"


def random_below(bound: int, salt: str, *keys: str) -> str:
    """Hash the salt and keys to a uniformly distributed integer in ``[0, bound)``."""
    return f"pmod({random_bits(salt, *keys)}, {bound})"


def random_fraction(salt: str, *keys: str) -> str:
    """Hash the salt and keys to a uniformly distributed double in ``[0, 1)``."""
    return f"(shiftrightunsigned({random_bits(salt, *keys)}, 11) / {literal(2.0**53)})"
