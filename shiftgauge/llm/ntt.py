"""Batched exact cyclic convolution using the number-theoretic transform (NTT).

Uses Cooley-Tukey with large radices, so there are few stages and each is one matrix multiplication.
Residues are stored as doubles to make those multiplications fast. Their magnitude is at most half
the prime, so every product and sum is an integer below 2**53 and there is no rounding error.
"""

import numpy as np

# The prime 3 * 2**18 + 1, and a generator of its multiplicative group.
PRIME = 786_433
_GENERATOR = 10

_MAX_RADIX = 48

# Stages keyed by (length, sign). A `functools.cache` could not be serialised with the task closure.
_STAGE_CACHE: dict[tuple[int, int], list] = {(1, 1): [], (1, -1): []}


def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the column-wise cyclic convolution of two residue arrays, modulo `PRIME`.

    The number of rows must divide `PRIME` - 1.
    """
    if (PRIME - 1) % len(left):
        raise ValueError(f"there is no transform of length {len(left)}")
    return _inverse_ntt(
        reduce_mod_prime(_forward_ntt(left) * _forward_ntt(right))
    ).reshape(left.shape)


def reduce_mod_prime(values: np.ndarray) -> np.ndarray:
    """Reduce integer-valued doubles to zero-centred residues modulo `PRIME`, in place."""
    multiples = values * (1 / PRIME)
    np.rint(multiples, out=multiples)
    multiples *= PRIME
    values -= multiples
    return values


def _forward_ntt(values: np.ndarray) -> np.ndarray:
    """Compute the NTT of each column, in the permuted order that `_inverse_ntt` expects."""
    length, num_columns = values.shape
    for matrix, twiddles in _get_stages(length, 1):
        radix, sub_length, _ = twiddles.shape
        values = reduce_mod_prime(
            matrix @ values.reshape(-1, radix, sub_length * num_columns)
        )
        if sub_length > 1:
            values = reduce_mod_prime(
                values.reshape(-1, radix, sub_length, num_columns) * twiddles
            )
    return values.reshape(length, num_columns)


def _inverse_ntt(values: np.ndarray) -> np.ndarray:
    length, num_columns = values.shape
    for matrix, twiddles in reversed(_get_stages(length, -1)):
        radix, sub_length, _ = twiddles.shape
        if sub_length > 1:
            values = reduce_mod_prime(
                values.reshape(-1, radix, sub_length, num_columns) * twiddles
            )
        values = reduce_mod_prime(
            matrix @ values.reshape(-1, radix, sub_length * num_columns)
        )
    return values


def _get_stages(length: int, sign: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each stage's matrix and twiddle factors. Inverse matrices are scaled by 1 / radix."""
    if (length, sign) in _STAGE_CACHE:
        return _STAGE_CACHE[length, sign]
    radix = length if length <= _MAX_RADIX else 32 if length > 768 else 16
    root = pow(_GENERATOR, sign * (PRIME - 1) // length, PRIME)
    powers = np.array([pow(root, exponent, PRIME) for exponent in range(length)], float)
    digits = np.arange(radix)[:, None]
    sub_length = length // radix
    matrix = powers[digits * digits.T * sub_length % length] * pow(
        radix, min(sign, 0), PRIME
    )
    twiddles = powers[digits * np.arange(sub_length)][:, :, None]
    stages = [
        (reduce_mod_prime(matrix), reduce_mod_prime(twiddles)),
        *_get_stages(sub_length, sign),
    ]
    return _STAGE_CACHE.setdefault((length, sign), stages)
