"""A keyed permutation of any range of integers: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 12


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed family of permutations, one per ``tweak`` and domain size. Set ``backwards`` for their inverses."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def of_number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within ``range(domain_size)``."""
        if not 0 <= value < domain_size:
            raise ValueError("the value lies outside the range to be permuted")
        modulus = math.isqrt(domain_size - 1) + 1

        def round_function(round_no: int, half: int) -> int:
            seed = hmac.digest(
                self.key, f"{tweak}/{domain_size}/{round_no}/{half}".encode(), "sha256"
            )
            return int.from_bytes(
                hashlib.shake_128(seed).digest(modulus.bit_length() // 8 + 16)
            )

        # The network permutes modulus**2 values, which can exceed the domain; cycle-walk until back in range.
        while True:
            left, right = divmod(value, modulus)
            for round_no in range(ROUNDS):
                if self.backwards:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_no, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_no, right)) % modulus,
                    )
            if (value := left * modulus + right) < domain_size:
                return value

    def of_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several fields as one mixed-radix integer. Each field stays within its entry in ``domains``."""
        number = 0
        for value, domain in zip(values, domains, strict=True):
            number = number * len(domain) + domain.index(value)
        number = self.of_number(number, math.prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            fields.append(domain[index])
        return fields[::-1]
