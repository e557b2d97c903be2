"""Deterministic random numbers.

Each row's value is a hash of its id and a seed, not the output of a stateful generator. It is
independent of partitioning and row order, and a retried task produces the same values.
"""

from __future__ import annotations

import hashlib

import numpy as np

DEFAULT_SEED = 42

# Shifts and multipliers of the SplitMix64 finalizer (Steele, Lea and Flood, 2014).
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_FRACTION_BITS = 52


def derive_seed(seed: int, *salts: object) -> int:
    """Derive an independent 63-bit seed from ``seed`` and ``salts``, such as a run number."""
    key = ":".join(map(str, (seed, *salts)))
    return (
        int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest(), "big")
        >> 1
    )


def uniform(row_id: str, seed: int) -> str:
    """Return SQL for a uniform random number in the open interval (0, 1)."""
    bits = f"shiftrightunsigned(xxhash64({derive_seed(seed)}L, {row_id}), {64 - _FRACTION_BITS})"
    return f"(({bits} + 0.5D) / {2**_FRACTION_BITS}D)"


def weighted_sort_key(row_id: str, weight: str, seed: int) -> str:
    """Return SQL for an ascending sort key that gives weighted sampling without replacement.

    Each remaining row comes next with probability proportional to its positive weight (Efraimidis
    and Spirakis, 2006). The key is computed in log space so extreme weights don't overflow.
    """
    return f"(ln(-ln({uniform(row_id, seed)})) - ln({weight}))"


def portable_sort_key(row_id: str, seed: int) -> str:
    """Return SQL for a uniformly random sort key that any engine with MD5 can reproduce."""
    return f"substring(md5(concat('{seed:d}:0:', string({row_id}))), 1, 13)"


def draw_exponentials(row_ids: np.ndarray, seed: int) -> np.ndarray:
    """Draw one positive, exponentially distributed value with mean 1 for each 64-bit id."""
    bits = _mix_bits(_mix_bits(row_ids.astype(np.uint64)) ^ np.uint64(seed))
    return -np.log(((bits >> np.uint64(64 - _FRACTION_BITS)) + 0.5) / 2**_FRACTION_BITS)


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_STEPS:
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return bits
