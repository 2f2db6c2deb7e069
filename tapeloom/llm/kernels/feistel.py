"""A keyed permutation over an integer range of arbitrary size (Black and Rogaway, 2002)."""

import hashlib
from math import isqrt

ROUNDS = 10


def step(key: bytes, domain: str, number: int, size: int, direction: int = 1) -> int:
    """Return the successor of ``number`` in a keyed cycle over ``range(size)``, or its predecessor for direction -1.

    Unlike plain encryption, stepping along a single cycle has no fixed points, so no number is its own pseudonym.
    ``domain`` provides domain separation, giving each type of value its own cycle.
    """
    seed = hashlib.blake2b(f"{domain}/{size:x}".encode(), key=key).digest()
    position = _permute(seed, number, size, 1)
    return _permute(seed, (position + direction) % size, size, -1)


def _permute(seed: bytes, number: int, size: int, sign: int) -> int:
    """Apply a Feistel network (its inverse for sign -1) over a square domain covering the range, with cycle walking."""
    modulus = isqrt(size - 1) + 1
    n_bytes = modulus.bit_length() // 8 + 1
    while True:
        halves = list(divmod(number, modulus))
        for round_index in range(ROUNDS)[::sign]:
            message = (
                seed
                + bytes([round_index])
                + halves[1 - round_index % 2].to_bytes(n_bytes)
            )
            round_output = int.from_bytes(
                hashlib.shake_256(message).digest(n_bytes + 8)
            )
            halves[round_index % 2] = (
                halves[round_index % 2] + sign * round_output
            ) % modulus
        number = halves[0] * modulus + halves[1]
        if number < size:
            return number
