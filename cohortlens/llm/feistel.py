"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002) whose halves
are the even and odd positions. The design is similar to NIST FF1 but does not implement that standard.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from cohortlens.llm.columns import let

NUM_ROUNDS = 10

# A half whose string form is longer than this is hashed once per round, to avoid runtime quadratic in its length.
LONG_HALF_THRESHOLD = 2048


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations determined by ``key``. Set ``inverse`` to apply the inverse permutations."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, values: Column, radices: Column | int, domain: str) -> Column:
        """Map an array of ``values``, each less than its radix, to another array with the same radices.

        ``radices`` is a single radix or an array with one per position. Each ``domain`` has its own permutation.
        """
        domain_key = hashlib.sha256(f"{domain}:{self.key}".encode()).hexdigest()

        def apply_round(state: Column, round_num: Column) -> Column:
            def shift_value(value: Column, pos: Column, other_half: Column) -> Column:
                digest = sha2(
                    concat_ws(
                        ":", lit(domain_key), size(state), round_num, pos, other_half
                    ),
                    256,
                )
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                radix = lit(radices) if isinstance(radices, int) else radices[pos]
                shifted = pmod(value - shift if self.inverse else value + shift, radix)
                return when(pos % 2 == round_num % 2, shifted).otherwise(value)

            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_num % 2).cast(
                "string"
            )
            fixed_half = let(
                fixed_half,
                lambda half: when(
                    length(half) > LONG_HALF_THRESHOLD, sha2(half, 256)
                ).otherwise(half),
            )
            return let(
                fixed_half,
                lambda half: transform(
                    state, lambda value, pos: shift_value(value, pos, half)
                ),
            )

        first_round, last_round = (NUM_ROUNDS, 1) if self.inverse else (1, NUM_ROUNDS)
        return aggregate(
            sequence(lit(first_round), lit(last_round)),
            values.cast("array<long>"),
            apply_round,
        )
