"""A keyed permutation of digit sequences, implemented with only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    conv,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

ROUNDS = 10


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it many times (a let binding)."""
    return transform(array(value), body)[0]


def replace_matches(
    text: Column, pattern: str, replace_fn: Callable[[Column], Column]
) -> Column:
    """Replace all matches of a pattern. ``replace_fn`` maps the array of matches to an equal-length array of strings."""
    replacements = bind(regexp_extract_all(text, lit(pattern), 0), replace_fn)
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda segment, repl: concat_ws("", segment, repl),
        ),
        "",
    )


def permute(digits: Column, radices: Column, secret: Column) -> Column:
    """Map an array with ``0 <= digits[i] < radices[i]`` to another such array, bijectively for each secret.

    This is an alternating Feistel network whose halves are the even and the odd positions. A round adds to each
    digit of one half, modulo its radix, a SHA-256 of the secret, the round, the other half and the position.
    Every output stays within the domain, so no cycle walking is needed.
    """

    def run_network(params: Column) -> Column:
        def run_round(state: Column, round_index: Column) -> Column:
            other_half = F.filter(
                state, lambda _, index: (index + round_index) % 2 == 1
            )
            seed = sha2(
                concat_ws(
                    "|", params["secret"], round_index, other_half.cast("string")
                ),
                256,
            )

            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                shift = conv(
                    substring(sha2(concat_ws("|", seed, index), 256), 1, 15), 16, 10
                ).cast("long")
                return when(
                    (index + round_index) % 2 == 0,
                    (digit + shift) % params["radices"][index],
                ).otherwise(digit)

            return bind(
                seed,
                lambda seed: transform(
                    state, lambda digit, index: shift_digit(seed, digit, index)
                ),
            )

        return aggregate(
            sequence(lit(0), lit(ROUNDS - 1)), digits.cast("array<long>"), run_round
        )

    tweaked_secret = concat_ws("|", secret, radices.cast("string"))
    return bind(
        struct(radices.alias("radices"), tweaked_secret.alias("secret")), run_network
    )
