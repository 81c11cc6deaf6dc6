"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import math
from collections.abc import Callable, Sequence

_ROUNDS = 10
# With a radix of at most 256, this keeps each half well below the round function's 512 bits.
_DIGITS_PER_BLOCK = 96


class Feistel:
    """A family of permutations derived from one key, or their inverses if ``inverse`` is set."""

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._step = -1 if inverse else 1

    def number(
        self,
        tweak: str,
        value: int,
        size: int,
        classify: Callable[[int], object] | None = None,
    ) -> int:
        """Map ``value`` to another integer below ``size`` with the same ``classify`` result.

        Each ``tweak`` selects a separate permutation. The network defines a secret ordering of the
        domain, and each value maps to the next one in its class. Unlike a plain Feistel network,
        this has no fixed points, unless a value is the only member of its class.
        """
        position = self._walk(tweak, value, size, forward=True)
        while True:
            position = (position + self._step) % size
            candidate = self._walk(tweak, position, size, forward=False)
            if classify is None or classify(candidate) == classify(value):
                return candidate

    def choices(
        self, tweak: str, values: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Permute each block of ``values`` as a mixed-radix number with one alphabet per digit."""
        permuted = []
        for start in range(0, len(values), _DIGITS_PER_BLOCK):
            block = slice(start, start + _DIGITS_PER_BLOCK)
            number, size = 0, 1
            for value, alphabet in zip(values[block], alphabets[block], strict=True):
                number = number + size * alphabet.index(value)
                size = size * len(alphabet)
            number = self.number(f"{tweak}/{start}", number, size)
            for alphabet in alphabets[block]:
                number, digit = divmod(number, len(alphabet))
                permuted.append(alphabet[digit])
        return permuted

    def _walk(self, tweak: str, value: int, size: int, forward: bool) -> int:
        """Cycle-walk the smallest square domain covering ``size`` until the result is in range."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.blake2b(f"{tweak}/{size}/".encode(), key=self._key)

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%d/%d" % (round_index, half))
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS) if forward else reversed(range(_ROUNDS)):
                if forward:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
                else:
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < size:
                return value
