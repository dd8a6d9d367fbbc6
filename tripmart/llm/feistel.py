"""Keyed permutations of small domains, using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """Permutation that shifts each value by ``step`` positions in a keyed ordering of its domain.

    It has no fixed points unless ``step`` is a multiple of the domain size. Negating ``step`` gives
    the inverse permutation.
    """

    key: bytes
    step: int = 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer in ``range(domain_size)``; each tweak gives an independent mapping."""
        position = self._walk(value, domain_size, tweak, forward=True)
        return self._walk(
            (position + self.step) % domain_size, domain_size, tweak, forward=False
        )

    def symbols(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Map a sequence to a format-preserving substitute, using one alphabet per position."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            rank, symbol_idx = divmod(rank, len(alphabet))
            result.append(alphabet[symbol_idx])
        return result[::-1]

    def _walk(self, value: int, domain_size: int, tweak: str, forward: bool) -> int:
        """Cycle-walk the network over ``range(radix ** 2)`` until the value is in the domain."""
        radix = math.isqrt(domain_size - 1) + 1
        base_hasher = hashlib.blake2b(f"{tweak}/{domain_size}/".encode(), key=self.key)

        def round_function(round_idx: int, half: int) -> int:
            hasher = base_hasher.copy()
            hasher.update(b"%d/%d" % (round_idx, half))
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(value, radix)
            if forward:
                for round_idx in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % radix,
                    )
            else:
                for round_idx in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % radix, left
            value = left * radix + right
            if value < domain_size:
                return value
