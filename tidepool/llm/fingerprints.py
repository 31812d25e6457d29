"""Document fingerprints that follow edit distance, by order-preserving minhashes.

A text's pairs of neighbouring words are numbered by occurrence and dealt into bins by hash. Each
bin keeps its two smallest, puts them in text order and hashes them together, so the fingerprint
changes with what a text says and with its order. Everything runs as built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits that number the bins, and those for a place in the text.
BIN_BITS, PLACE_BITS = 6, 24
#: Bits of a word pair's hash that decide the order within a bin.
ORDER_BITS = 63 - BIN_BITS - PLACE_BITS


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """At most one number per bin: the bin's number, then 24 bits of hash.

    Null, empty and blank texts have no numbers; a text of one word counts that word alone.
    """
    place = F.lit((1 << PLACE_BITS) - 1)
    top = lambda x: F.shiftrightunsigned(x, PLACE_BITS)
    in_bin = lambda x: F.shiftrightunsigned(x, PLACE_BITS + ORDER_BITS)

    words = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    pairs = bound(
        words,
        lambda w: F.when(F.size(w) < 2, w).otherwise(
            F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.xxhash64(F.get(w, i), x))
        ),
    )
    # Equal pairs next to each other, in text order.
    placed = F.sort_array(
        F.transform(pairs, lambda x, i: F.shiftleft(F.shiftrightunsigned(x, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(i.cast("bigint").bitwiseAND(place)))
    )

    def numbered(sorted_pairs: Column) -> Column:
        """Each pair hashed with its occurrence number, in front of its place."""
        size = F.size(sorted_pairs)
        at = F.when(size > 0, F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        starts = F.filter(at, lambda i: (i == 0) | (top(F.get(sorted_pairs, i - 1)) != top(F.get(sorted_pairs, i))))

        def run(begins: Column) -> Column:
            one = lambda begin, k: F.transform(
                F.slice(sorted_pairs, begin + 1, F.coalesce(F.get(begins, k + 1), size) - begin),
                lambda x, occurrence: F.shiftleft(F.shiftrightunsigned(F.xxhash64(top(x), occurrence), PLACE_BITS + 1), PLACE_BITS).bitwiseOR(x.bitwiseAND(place)),
            )
            return F.flatten(F.transform(begins, one))

        return bound(starts, run)

    ordered = F.sort_array(bound(placed, numbered))
    least = bound(ordered, lambda o: F.filter(o, lambda x, i: (i < 2) | (in_bin(F.get(o, i - 2)) != in_bin(x))))

    def hashed(chosen: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            other = F.get(chosen, i + 1)
            after = x.bitwiseAND(place) < other.bitwiseAND(place)
            both = F.when(after, F.xxhash64(top(x), top(other))).otherwise(F.xxhash64(top(other), top(x)))
            code = F.when(in_bin(other) == in_bin(x), both).otherwise(F.xxhash64(top(x)))
            first = (i == 0) | (in_bin(F.get(chosen, i - 1)) != in_bin(x))
            return F.when(first, F.shiftleft(in_bin(x), 24).bitwiseOR(F.shiftrightunsigned(code, 40)).cast("int"))

        return F.filter(F.transform(chosen, one), lambda x: x.isNotNull())

    return bound(least, hashed)


def likeness(left: Column | str, right: Column | str) -> Column:
    """From 0 to 1: the root of the share of bins that agree, as a bin keeps two pairs."""
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    bins = lambda codes: F.transform(codes, lambda x: F.shiftright(x, 24))
    either = F.size(F.array_union(bins(left), bins(right)))
    return F.when(either == 0, 1.0).otherwise(F.sqrt(F.size(F.array_intersect(left, right)) / either))


def printed(codes: Column | str) -> Column:
    return F.array_join(F.transform(codes, lambda x: F.lpad(F.hex(x), 8, "0")), "")
