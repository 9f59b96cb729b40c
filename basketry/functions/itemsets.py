"""Column expressions over baskets and itemsets (arrays of items)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_set(items: Column | str) -> Column:
    """The distinct, non-NULL items of a basket, ascending."""
    return F.sort_array(F.array_distinct(F.filter(as_col(items), lambda x: x.isNotNull())))


def drop_one_subsets(itemset: Column | str) -> Column:
    """Array of the ``k`` subsets of ``k - 1`` items of a k-itemset."""
    s = as_col(itemset)
    return F.transform(
        F.sequence(F.lit(0), F.size(s) - 1),
        lambda i: F.filter(s, lambda _x, j: j != i),
    )


def drop_one_pairs(itemset: Column | str) -> Column:
    """Array of structs ``(rest, dropped)`` for each item of the itemset."""
    s = as_col(itemset)
    return F.transform(
        F.sequence(F.lit(0), F.size(s) - 1),
        lambda i: F.struct(
            F.filter(s, lambda _x, j: j != i).alias("rest"),
            F.element_at(s, i + 1).alias("dropped"),
        ),
    )


def proper_splits(itemset: str) -> Column:
    """Array of structs ``(lhs, rhs)`` for every non-empty proper subset ``lhs``.

    Subsets are enumerated by bit masks ``1 .. 2^k - 2``; itemsets stay short
    because every subset of a frequent itemset is frequent too.
    """
    return F.expr(
        f"transform(sequence(1L, shiftleft(1L, size({itemset})) - 2L), m -> named_struct("
        f"'lhs', filter({itemset}, (x, i) -> (shiftright(m, i) & 1L) = 1L), "
        f"'rhs', filter({itemset}, (x, i) -> (shiftright(m, i) & 1L) = 0L)))")


def format_itemset(itemset: Column | str, freq: Column | str, style: str) -> Column:
    """Text line for an itemset and its count in one of three styles.

    ``list``: ``([1, 2], 5)``; ``tuple``: ``((1, 2), 5)`` and ``((1,), 5)`` for a
    single item; ``tabbed``: ``1, 2<TAB>(5)``.
    """
    s = as_col(itemset)
    f = as_col(freq).cast("string")
    joined = F.array_join(F.transform(s, lambda x: x.cast("string")), ", ")
    if style == "list":
        return F.concat(F.lit("(["), joined, F.lit("], "), f, F.lit(")"))
    if style == "tuple":
        inner = F.when(F.size(s) == 1, F.concat(joined, F.lit(","))).otherwise(joined)
        return F.concat(F.lit("(("), inner, F.lit("), "), f, F.lit(")"))
    if style == "tabbed":
        return F.concat(joined, F.lit("\t("), f, F.lit(")"))
    raise ValueError(f"unknown itemset text style: {style!r}")


ITEMSET_STYLES = ("list", "tuple", "tabbed")
