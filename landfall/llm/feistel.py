"""Keyed permutations of ranges of any size: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

Symbol = TypeVar("Symbol")

_ROUNDS = 10


class FeistelCipher:
    """A family of keyed permutations, one for each ``tweak`` and domain size."""

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()

    def substitute(
        self, value: int, domain_size: int, tweak: str, step: int = 1
    ) -> int:
        """Return the successor of ``value`` in a keyed cyclic permutation of ``range(domain_size)``.

        No value maps to itself unless the domain has only one element. A ``step`` of -1 inverts the substitution.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        seed = hashlib.shake_256(self._key + f"{domain_size}/{tweak}/".encode())

        def round_function(round_index: int, half: int) -> int:
            state = seed.copy()
            state.update(b"%d/%d" % (round_index, half))
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16), "big")

        def encrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            number = left * modulus + right
            return number if number < domain_size else encrypt(number)

        def decrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            number = left * modulus + right
            return number if number < domain_size else decrypt(number)

        return decrypt((encrypt(value) + step) % domain_size)

    def substitute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Substitute the symbols as a single mixed-radix number, keeping each within the alphabet of its position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.substitute(value, math.prod(map(len, alphabets)), tweak)
        substitutes = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            substitutes.append(alphabet[index])
        return substitutes[::-1]
