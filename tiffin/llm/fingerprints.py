"""Order MinHash fingerprints, using only built-in Spark SQL functions.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Every k-mer in a text
is tagged with its occurrence number. Each signature coordinate randomly permutes the tagged k-mers,
selects the smallest few, restores their text order and hashes the tuple. Two texts match in a
coordinate only if they share the selected k-mers in the same order, so unlike plain MinHash,
similarity decreases when passages are moved or repeated.

Each k-mer is assigned to one coordinate per round (`turn`), in a sequence derived from its hash.
Each coordinate ranks k-mers by assignment round and then by a hash. The minima are therefore known
after a few rounds, at a cost of about one hash per k-mer instead of one per k-mer and coordinate.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Words longer than this are split into characters, to handle scripts written without spaces.
MAX_WORD_BYTES = 48

# Sort keys are longs with the text position in the low bits. No Spark array holds 2^27 strings.
POSITION_BITS = 27
RANK_BITS = 22
_ROUND_BITS = 7
_ROUND_SHIFT = POSITION_BITS + RANK_BITS
_COORDINATE_SHIFT = _ROUND_SHIFT + _ROUND_BITS
_POSITION_MASK = (1 << POSITION_BITS) - 1
_RANK_MASK = ((1 << RANK_BITS) - 1) << POSITION_BITS

_SPARE_VISITS = 9


def with_fingerprints(docs: DataFrame, **options: int) -> DataFrame:
    """Add or replace the `signature` and `fingerprint` columns, computed from `text`.

    Rows are processed independently: duplicates are kept and other columns pass through unchanged.
    `options` are forwarded to `order_minhash`.
    """
    with_signatures = docs.withColumn(
        "signature", order_minhash(col("text"), **options)
    )
    return with_signatures.withColumn("fingerprint", signature_to_hex(col("signature")))


def order_minhash(
    text: Column, k: int = 2, tuple_size: int = 2, coordinates: int = 64
) -> Column:
    """Compute the signature of a full text of any length as `coordinates` 32-bit hashes.

    A k-mer is `k` consecutive tokens. A shorter text forms one k-mer, and null is treated as empty.
    """
    if coordinates.bit_count() != 1 or coordinates > 1 << _ROUND_BITS:
        raise ValueError(f"coordinates must be a power of two up to {1 << _ROUND_BITS}")

    def compute_signature(kmers: Column) -> Column:
        min_positions = _let(
            _build_occurrence_keys(kmers),
            lambda keys: _select_min_positions(keys, tuple_size, coordinates),
        )
        return _let(
            min_positions, lambda positions: _hash_tuples(kmers, positions, coordinates)
        )

    return _let(
        _let(_tokenize(text), lambda tokens: _kmer_hashes(tokens, k)), compute_signature
    )


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of coordinates in which two signatures match, from 0 to 1."""
    matches = F.filter(
        zip_with(signature, other, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per coordinate."""
    return lower(array_join(transform(signature, lambda h: lpad(F.hex(h), 8, "0")), ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1, lit(1))


def _tokenize(text: Column) -> Column:
    is_long = lambda word: octet_length(word) > MAX_WORD_BYTES
    split_if_long = lambda word: when(is_long(word), split(word, "")).otherwise(
        array(word)
    )

    def split_long_words(words: Column) -> Column:
        tokens = flatten(transform(words, split_if_long))
        return when(exists(words, is_long), tokens).otherwise(words)

    normalized_text = replace(coalesce(text, lit("")), lit("\n"), lit("\n "))
    return _let(split(normalized_text, " "), split_long_words)


def _kmer_hashes(tokens: Column, k: int) -> Column:
    starts = _index_range(greatest(size(tokens) - (k - 1), lit(1)))
    return transform(
        starts, lambda start: xxhash64(*(get(tokens, start + i) for i in range(k)))
    )


def _extract_hash(key: Column) -> Column:
    return key.bitwiseAND(lit(~_POSITION_MASK).cast("long"))


def _extract_position(key: Column) -> Column:
    return key.bitwiseAND(lit(_POSITION_MASK).cast("long"))


def _build_occurrence_keys(kmers: Column) -> Column:
    """Hash each k-mer with its occurrence number and pack its position into the low bits."""

    def number_within_runs(starts: Column) -> Column:
        run_end = lambda run: coalesce(get(starts, run + 1), size(kmers))
        return flatten(
            transform(starts, lambda start, run: _index_range(run_end(run) - start))
        )

    def hash_occurrences(keys: Column) -> Column:
        is_run_start = lambda i: (i == 0) | (
            keys[i].bitwiseXOR(keys[i - 1]) > _POSITION_MASK
        )
        occurrences = _let(
            F.filter(_index_range(size(keys)), is_run_start), number_within_runs
        )
        rehash = lambda key, occurrence: _extract_hash(
            xxhash64(_extract_hash(key), occurrence)
        )
        return zip_with(
            keys,
            occurrences,
            lambda key, occurrence: rehash(key, occurrence).bitwiseOR(
                _extract_position(key)
            ),
        )

    sort_keys = transform(
        kmers, lambda h, i: _extract_hash(shiftrightunsigned(h, 1)).bitwiseOR(i)
    )
    return _let(sort_array(sort_keys), hash_occurrences)


def _assign_coordinate(key: Column, turn: Column, coordinates: int) -> Column:
    """Pack a k-mer's coordinate, round, rank and position into a sort key for round `turn`."""
    start = shiftrightunsigned(key, 56)
    stride = shiftrightunsigned(key, 48).bitwiseOR(1)
    coordinate = (start + turn * stride).bitwiseAND(coordinates - 1)
    return (
        shiftleft(shiftleft(coordinate, _ROUND_BITS).bitwiseOR(turn), _ROUND_SHIFT)
        .bitwiseOR(xxhash64(_extract_hash(key).bitwiseOR(turn)).bitwiseAND(_RANK_MASK))
        .bitwiseOR(_extract_position(key))
    )


def _select_min_positions(keys: Column, tuple_size: int, coordinates: int) -> Column:
    """Return the positions of each coordinate's smallest k-mers, flattened in coordinate order."""

    def take_smallest(assignments: Column) -> Column:
        get_coordinate = lambda assignment: shiftright(assignment, _COORDINATE_SHIFT)
        is_within_limit = lambda assignment, i: get_coordinate(
            assignment
        ) != get_coordinate(assignments[i - tuple_size])
        return F.filter(
            assignments,
            lambda assignment, i: (i < tuple_size) | is_within_limit(assignment, i),
        )

    def compute_minima(num_rounds: Column) -> Column:
        assign_round = lambda turn: transform(
            keys, lambda key: _assign_coordinate(key, turn, coordinates)
        )
        assignments = flatten(
            transform(_index_range(num_rounds.cast("long")), assign_round)
        )
        return _let(sort_array(assignments), take_smallest)

    def recompute_if_incomplete(candidates: Column) -> Column:
        is_complete = size(candidates) == coordinates * least(
            size(keys), lit(tuple_size)
        )
        return when(is_complete, candidates).otherwise(compute_minima(lit(coordinates)))

    estimated_rounds = ceil(coordinates * (tuple_size + _SPARE_VISITS) / size(keys))
    minima = _let(
        compute_minima(least(estimated_rounds, lit(coordinates))),
        recompute_if_incomplete,
    )
    return transform(
        minima, lambda assignment: _extract_position(assignment).cast("int")
    )


def _hash_tuples(kmers: Column, positions: Column, coordinates: int) -> Column:
    width = (size(positions) / coordinates).cast("int")

    def hash_tuple(coordinate: Column) -> Column:
        tuple_positions = transform(
            _index_range(width), lambda i: positions[coordinate * width + i]
        )
        ordered_kmers = transform(
            sort_array(tuple_positions), lambda position: kmers[position]
        )
        return shiftrightunsigned(xxhash64(coordinate, ordered_kmers), 32)

    return transform(_index_range(lit(coordinates)), hash_tuple)
