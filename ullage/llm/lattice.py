"""Segmenting words into pieces with a relational lattice, in built-in functions only.

A word explodes into its substrings up to the longest piece, an equi-join with the piece table
leaves the lattice's edges, and `aggregate` folds each word's edges into its cheapest path.

For a unigram model, a path's cost is the sum of minus its scores. Adding scores would not give the
segmentation of a BPE model, which always makes the best-ranked, leftmost merge next. That is the
path whose merges, sorted by rank and position, come first in dictionary order. Such costs can be
extended piece by piece just like sums, so the same fold finds it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from ullage.llm.frames import power_of_two
from ullage.llm.piece_model import PieceModel

_NO_PIECE = -1
# Ends every list of merges, so that going on merging sorts before stopping.
_NO_MORE_MERGES = 2**31 - 1
# What an unknown character costs a unigram model beyond its dearest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_PACKED_EDGES = 61


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Each word's edges: one per piece that it holds, and one per character that is no piece."""
    pieces = words.sparkSession.createDataFrame(model.piece_table())
    longest = max(map(len, model.pieces))
    start, end, part, piece = map(col, ("start", "end", "part", "piece"))
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start", explode(sequence(greatest(end - longest, lit(0)), end - 1))
        )
        .withColumn("part", substring("word", start + 1, end - start))
    )
    # A long key is looked up several times faster than a string. The strings must agree as well,
    # which is stated as a range because an equality would become part of the key.
    is_piece = (xxhash64(part) == xxhash64(piece)) & part.between(piece, piece)
    matched = substrings.join(broadcast(pieces), is_piece, "left")
    unknown = (
        []
        if model.is_bpe
        else _UNKNOWN_PENALTY - min(s for _, s in model.pieces.values())
    )
    known = {
        "id": coalesce("id", lit(_NO_PIECE)),
        "cost": coalesce("cost", lit(unknown)),
    }
    return matched.where(isnotnull("id") | (end - start == 1)).withColumns(known)


def _edge_struct() -> Column:
    """An edge, with all that the fold asks about it worked out here, where code is compiled."""
    start, end = col("start"), col("end")
    ends = power_of_two(start).bitwiseOR(power_of_two(end))
    from_start, past_end = (
        call_function("shiftleft", lit(-1).cast("long"), place)
        for place in (start, end + 1)
    )
    return struct(
        *(end, start, "id"),
        (end - start == 1).alias("settles"),
        power_of_two(end).alias("end_bit"),
        ends.alias("end_bits"),
        from_start.bitwiseXOR(past_end).alias("span_bits"),
        "cost",
    )


def _viterbi(origin: Column, extend: Callable[[Column, Column], Column]) -> Column:
    """The least path through sorted `edges`, where a path is any value that can be compared.

    The fold keeps the best path to each position so far. Of the edges into a position, the one
    character long comes last, and settles it.
    """

    def state_of(settled: Column, best: Column) -> Column:
        return struct(settled.alias("settled"), best.alias("best"))

    def relax(state: Column, edge: Column) -> Column:
        settled = state["settled"]
        best = least(state["best"], extend(get(settled, edge["start"]), edge))
        moved_on = state_of(array_append(settled, best), no_path)
        return when(edge["settles"], moved_on).otherwise(state_of(settled, best))

    no_path = when(lit(False), origin)
    start = state_of(array(origin), no_path)
    return aggregate(
        "edges", start, relax, lambda state: element_at(state["settled"], -1)
    )


def _best_path_as_array(model: PieceModel) -> Column:
    """The edges of the best path, for any lattice. A path is its cost and its edges."""

    def extend(path: Column, edge: Column) -> Column:
        if model.is_bpe:
            placed = transform(edge["cost"], lambda merge: merge + edge["start"])
            cost = sort_array(concat(path["cost"], placed))
        else:
            cost = path["cost"] + edge["cost"]
        return struct(
            cost.alias("cost"), array_append(path["edges"], edge).alias("edges")
        )

    nothing = lit([_NO_MORE_MERGES] if model.is_bpe else 0.0).alias("cost")
    return _viterbi(struct(nothing, F.slice("edges", 1, 0).alias("edges")), extend)[
        "edges"
    ]


def _merge_bit_map(merges: Column) -> Column:
    """A map from each of a word's merges to its bit: the better the merge, the higher the bit."""
    best = F.slice(sort_array(array_distinct(merges)), 1, _MAX_PACKED_EDGES)
    bits = lit([1 << place for place in range(_MAX_PACKED_EDGES, 0, -1)])
    return map_from_arrays(best, F.slice(bits, 1, size(best)))


def _best_path_with_bitmask() -> Column:
    """The same for a small BPE lattice, several times faster. A path is minus a set of bits.

    The word's possible merges have a bit each, the better the higher, so that one outweighs all
    worse ones together. Below them, a bit for each position marks the ends of the path's pieces.
    """

    def extend(path: Column, edge: Column) -> Column:
        def with_merge(rest: Column, merge: Column) -> Column:
            return rest - col("merge_bits")[merge + edge["start"]]

        ended = path - edge["end_bit"]
        merged = aggregate(edge["cost"], ended, with_merge)
        return when(edge["settles"], ended).otherwise(merged)

    def edges_of(bits: Column) -> Column:
        def is_taken(edge: Column) -> Column:
            return bits.bitwiseAND(edge["span_bits"]) == edge["end_bits"]

        return F.filter("edges", is_taken)

    # Passing the bits through a function of an array computes them only once.
    return transform(array(-_viterbi(lit(-1).cast("long"), extend)), edges_of)[0]


def _path_to_piece_ids(path: Column, model: PieceModel) -> Column:
    """The ids along a path, with unknown characters spelled out in bytes if the model can."""

    def byte_id(digits: Column) -> Column:
        return model.byte_ids[0] + conv(digits, 16, 10).cast("int")

    def spelled(edge: Column) -> Column:
        unknown = array(lit(model.unknown_id))
        if model.byte_ids:
            character = substring("word", edge["end"], 1)
            unknown = transform(
                regexp_extract_all(F.hex(character), lit(".."), 0), byte_id
            )
        return when(edge["id"] == _NO_PIECE, unknown).otherwise(array(edge["id"]))

    has_unknown = array_contains(path["id"], _NO_PIECE)
    return when(has_unknown, flatten(transform(path, spelled))).otherwise(path["id"])


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece `ids` of each `word`. Rows must be distinct, and words short but not empty."""
    matched = _build_lattice_edges(words, model).withColumn("edge", _edge_struct())
    edges = sort_array(collect_list("edge")).alias("edges")
    if model.is_bpe:
        last_merge = try_element_at("cost", lit(-1)) + col("start")
        by_word = matched.withColumn("merge", last_merge).groupBy(*words.columns)
        lattices = by_word.agg(
            edges, _merge_bit_map(collect_list("merge")).alias("merge_bits")
        )
        is_small = size("edges") <= _MAX_PACKED_EDGES
        path = when(is_small, _best_path_with_bitmask()).otherwise(
            _best_path_as_array(model)
        )
    else:
        lattices = matched.groupBy(*words.columns).agg(edges)
        path = _best_path_as_array(model)
    solved = lattices.select(*words.columns, path.alias("path"))
    return solved.select(
        *words.columns, _path_to_piece_ids(col("path"), model).alias("ids")
    )
