"""Deterministic keys and IDs that are stable across task retries and reruns."""

from collections.abc import Iterable

_MAX_BIGINT = 2**63 - 1


def surrogate_key(business_key: str) -> str:
    """Build a non-negative 63-bit hash key. Merges and joins use the business key, so collisions lose no rows."""
    return f"(xxhash64({business_key}) & {_MAX_BIGINT})"


def record_hash(columns: Iterable[str]) -> str:
    """Hash the given columns for change detection.

    ``xxhash64`` skips nulls, so a null flag is included per column to detect a value shifting to an adjacent column.
    """
    return (
        "xxhash64("
        + ", ".join(f"{column} IS NULL, {column}" for column in columns)
        + ")"
    )


def stable_id(*parts: str) -> str:
    """Build a deterministic 128-bit hex ID from the string expressions in ``parts``."""
    return f"left(sha2(to_json(array({', '.join(parts)})), 256), 32)"
