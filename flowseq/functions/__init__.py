"""Reusable column expressions: names, paths, numbers, time text, arrays."""

from flowseq.functions.arrays import argmax, dot, ipv4_to_long, restrict, softmax, topk
from flowseq.functions.columns import (
    file_name, file_stem, finite_or_null, float_or_zero, is_missing_number, is_present,
    nan_to_zero, normalize_name, normalize_name_py, parent_dir,
)
from flowseq.functions.time import DEFAULT_EPOCH_SECONDS, epoch_seconds, is_defaulted, parsed_instant

__all__ = [
    "argmax", "dot", "ipv4_to_long", "restrict", "softmax", "topk",
    "file_name", "file_stem", "finite_or_null", "float_or_zero", "is_missing_number", "is_present",
    "nan_to_zero", "normalize_name", "normalize_name_py", "parent_dir",
    "DEFAULT_EPOCH_SECONDS", "epoch_seconds", "is_defaulted", "parsed_instant",
]
