"""Column expressions for edit distance joins: segment join keys, a signature and a verifier.

An edit inserts, deletes or replaces one code point. Everything here runs inside Spark's JVM.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    concat,
    get,
    getbit,
    greatest,
    lit,
    log2,
    octet_length,
    repeat,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripmart.llm.frames import let

# Round segment widths down to this many significant bits, so similar lengths usually share a width.
WIDTH_DIGITS = 4


def with_segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add a ``keys`` array of join keys, computed from the ``line`` and ``length`` columns.

    The first ``max_edits + 1`` keys are the line's own segments, used for indexing; ``max_edits``
    edits leave at least one of them intact. Probing with all keys matches an indexed segment of
    every line of equal or shorter length within the distance. This holds because some intact
    segment is preceded by no more edits than segments, which bounds its shift, and if it is the
    last segment, it is still a suffix of the line.
    A line of at most ``max_edits`` characters can be rewritten entirely, so its segments are empty.
    """
    line, length = col("line"), col("length")

    def build_keys(width: Column) -> Column:
        def hash_segment(segment: int, shift: int) -> Column:
            start = width * segment + shift if segment < max_edits else length - width
            return xxhash64(lit(segment), substr(line, start + 1, width))

        return array(*(hash_segment(*probe) for probe in _probe_shifts(max_edits)))

    width = col("width")
    min_width = col("narrower")
    with_widths = lines.withColumns(
        {
            "width": _segment_width(length, max_edits),
            "narrower": _segment_width(length - max_edits, max_edits),
        }
    )
    min_width_keys = when(min_width < width, build_keys(min_width)).otherwise(array())
    return with_widths.withColumn(
        "keys", concat(build_keys(width), min_width_keys)
    ).drop("width", "narrower")


def segment_keys_at_offsets(line: Column, offsets: Sequence[Column]) -> Column:
    """Build join keys like `with_segment_keys`, given one split offset per allowed edit.

    Any ascending offsets are valid, as long as the lines being compared use the same ones.
    """
    max_edits = len(offsets)
    starts = [lit(0), *offsets]
    # Pad every line past the last offset; a common suffix does not affect edit distance.
    padded = concat(line, repeat(lit("\n"), starts[-1]))

    def hash_segment(segment: int, shift: int) -> Column:
        width = offsets[segment] - starts[segment] if segment < max_edits else None
        return xxhash64(
            lit(segment), substr(padded, starts[segment] + shift + 1, width)
        )

    suffix_probes = [(max_edits, shift + 1) for shift in range(max_edits)]
    return array(
        *(hash_segment(*probe) for probe in _probe_shifts(max_edits) + suffix_probes)
    )


def bigram_parities(text: Column) -> Column:
    """Compute a 64-bit parity signature in which each character bigram flips one bit."""

    def compute_signature(chars: Column) -> Column:
        next_chars = F.slice(chars, 2, size(chars))
        bits = zip_with(
            chars,
            next_chars,
            lambda x, y: call_function("shiftleft", _bigint_literal(1), F.hash(x, y)),
        )
        return aggregate(bits, _bigint_literal(0), lambda acc, bit: acc.bitwiseXOR(bit))

    return let(split(text, ""), compute_signature)


def passes_parity_filter(
    left_parities: Column, right_parities: Column, max_edits: int
) -> Column:
    """Return whether two parity signatures could belong to texts within ``max_edits`` edits.

    There are no false negatives: an edit removes at most two bigrams and adds at most two.
    """
    return bit_count(left_parities.bitwiseXOR(right_parities)) <= 4 * max_edits


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance between two texts is at most ``max_edits``.

    Uses a banded version of Myers' bit-parallel algorithm. Two bit vectors hold the vertical deltas
    of ``2 * max_edits + 1`` cells of a DP column, and the band moves down one row per column
    (Hyyrö). The distance is tracked along the diagonal that ends in the last cell. It never
    decreases there, so updates stop once it exceeds ``max_edits``.
    The common prefix and suffix do not affect the distance and are stripped first.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError("the band must fit in 62 bits")
    band_width = 2 * max_edits + 1
    mask = _bigint_literal((1 << band_width) - 1)

    def make_state(v_plus: Column, v_minus: Column, distance: Column) -> Column:
        return struct(
            v_plus.alias("plus"), v_minus.alias("minus"), distance.alias("distance")
        )

    def bitwise_nor(x: Column, y: Column) -> Column:
        return x.bitwiseOR(y).bitwiseXOR(mask)

    def compute_distance(pair: Column) -> Column:
        row_chars, col_chars = pair[0], pair[1]
        diagonal = size(row_chars) - size(col_chars)

        def process_column(acc: Column, j: Column) -> Column:
            v_plus, v_minus = acc["plus"], acc["minus"]
            matches = (
                when(
                    get(row_chars, j + (bit - max_edits)) == col_chars[j],
                    _bigint_literal(1 << bit),
                )
                for bit in range(band_width)
            )
            match_mask = reduce(
                add, (match.otherwise(_bigint_literal(0)) for match in matches)
            )

            def compute_diagonal_zero(match_mask: Column) -> Column:
                carry = (match_mask.bitwiseAND(v_plus) + v_plus).bitwiseXOR(v_plus)
                return carry.bitwiseOR(match_mask).bitwiseOR(v_minus).bitwiseAND(mask)

            def advance_band(d_zero: Column) -> Column:
                h_plus = v_minus.bitwiseOR(bitwise_nor(d_zero, v_plus))
                h_minus = d_zero.bitwiseAND(v_plus)
                d_zero_shifted = shiftright(d_zero, 1)
                return make_state(
                    h_minus.bitwiseOR(bitwise_nor(d_zero_shifted, h_plus)),
                    d_zero_shifted.bitwiseAND(h_plus),
                    acc["distance"] + 1 - getbit(d_zero, max_edits + diagonal),
                )

            next_state = let(let(match_mask, compute_diagonal_zero), advance_band)
            return when(acc["distance"] > max_edits, acc).otherwise(next_state)

        # The first column decreases to 0 over the padding rows above the DP table, then increases.
        padding_mask = (1 << max_edits) - 1
        initial = make_state(
            mask - padding_mask, _bigint_literal(padding_mask), F.abs(diagonal)
        )
        col_indices = transform(col_chars, lambda _, j: j)
        return aggregate(col_indices, initial, process_column)["distance"]

    trimmed = _strip_common_affix(
        _strip_common_affix(array(left, right), F.left, F.right), F.right, F.left
    )
    return let(transform(trimmed, _split_characters), compute_distance) <= max_edits


def _strip_common_affix(pair: Column, end: Callable, other_end: Callable) -> Column:
    """Strip the common prefix or suffix of two texts, finding its length by binary search."""

    def trim(texts: Column) -> Column:
        def extend_affix(acc: Column, bit: Column) -> Column:
            length = acc + call_function("shiftleft", lit(1), bit)
            return when(
                end(texts[0], length) == end(texts[1], length), length
            ).otherwise(acc)

        def remove_affix(affix_length: Column) -> Column:
            return transform(
                texts, lambda text: other_end(text, F.length(text) - affix_length)
            )

        bit_positions = sequence(log2(octet_length(texts[0]) + 1).cast("int"), lit(0))
        return let(aggregate(bit_positions, lit(0), extend_affix), remove_affix)

    return let(pair, trim)


def _probe_shifts(max_edits: int) -> list[tuple[int, int]]:
    """Return the (segment index, shift) pairs to probe, with unshifted segments first."""
    unshifted = [(i, 0) for i in range(max_edits + 1)]
    shifted = [(i, shift) for i in range(max_edits) for shift in range(-i, i + 1)]
    return list(dict.fromkeys(unshifted + shifted))


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width for a line of the given length."""
    raw_width = greatest((length / (max_edits + 1)).cast("int"), lit(0))
    excess_bits = greatest(log2(raw_width + 0.5).cast("int") + 1 - WIDTH_DIGITS, lit(0))
    return raw_width - raw_width % call_function("shiftleft", lit(1), excess_bits)


def _split_characters(text: Column) -> Column:
    return when(text == "", array()).otherwise(split(text, ""))


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
