"""Array expressions for class scores and packet addresses.

Higher-order functions (``transform``, ``aggregate``, ``array_sort``) keep
per-row vector work on the JVM instead of in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def softmax(logits: Column | str) -> Column:
    """exp(l_i - max) / sum_j exp(l_j - max), element type double."""
    lg = _c(logits)
    top = F.array_max(lg)
    exps = F.transform(lg, lambda x: F.exp(x.cast("double") - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def argmax(values: Column | str) -> Column:
    """0-based index of the largest element; ties go to the lowest index."""
    v = _c(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def topk(probs: Column | str, k: int = 3) -> Column:
    """The k (cls, prob) pairs with the highest prob, highest first, equal
    probabilities by lower class id."""
    pairs = F.transform(_c(probs), lambda p, i: F.struct(i.cast("int").alias("cls"), p.cast("double").alias("prob")))
    ordered = F.array_sort(
        pairs,
        lambda a, b: F.when(a["prob"] > b["prob"], -1)
        .when(a["prob"] < b["prob"], 1)
        .otherwise(a["cls"] - b["cls"]),
    )
    return F.slice(ordered, 1, k)


def restrict(probs: Column | str, valid: list[int] | None, mode: str = "softmax") -> Column:
    """Zero the classes outside ``valid`` and renormalise the rest.

    ``mode="softmax"`` applies a second softmax over the allowed
    probabilities; ``mode="plain"`` divides by their sum.
    """
    p = _c(probs)
    if not valid:
        return p
    allowed = F.array(*[F.lit(int(v)) for v in sorted(set(valid))])

    def inside(i: Column) -> Column:
        return F.array_contains(allowed, i)

    if mode == "plain":
        total = F.aggregate(F.transform(p, lambda x, i: F.when(inside(i), x).otherwise(0.0)),
                            F.lit(0.0), lambda a, x: a + x)
        return F.transform(p, lambda x, i: F.when(inside(i), x / total).otherwise(F.lit(0.0)))
    if mode != "softmax":
        raise ValueError(f"unknown restriction mode {mode!r}")
    total = F.aggregate(F.transform(p, lambda x, i: F.when(inside(i), F.exp(x)).otherwise(0.0)),
                        F.lit(0.0), lambda a, x: a + x)
    return F.transform(p, lambda x, i: F.when(inside(i), F.exp(x) / total).otherwise(F.lit(0.0)))


def ipv4_to_long(addr: Column | str) -> Column:
    """``w.x.y.z`` as w*2^24 + x*2^16 + y*2^8 + z; null unless four parts."""
    a = _c(addr)
    parts = F.split(a, r"\.")
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda acc, x: acc * 256 + x.cast("long"))
    return F.when(a.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"), value)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
