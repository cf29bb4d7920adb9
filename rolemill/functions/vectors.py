"""Checks and conversions of `array<float>` columns."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rolemill.functions.matrices import to_matrix, to_packed
from rolemill.rules import EMBEDDING_DIM

_DECIMALS = 9
_VECTOR_BATCH_SIZE = 128


def _has_expected_width(vector: Column) -> Column:
    return F.array_size(vector).eqNullSafe(EMBEDDING_DIM)


def _is_finite(vector: Column) -> Column:
    # Both array functions support codegen, whereas a per-element lambda would be interpreted. NaN
    # sorts above infinity, and `array_contains` returns null instead of false if an element is null.
    has_neg_inf = F.array_contains(vector, F.lit(-math.inf).cast("float"))
    return has_neg_inf.eqNullSafe(False) & (F.array_max(vector) < math.inf)


def _is_zero(vector: Column) -> Column:
    return vector == F.array_repeat(F.lit(0).cast("float"), EMBEDDING_DIM)


def is_well_formed(vector: Column) -> Column:
    """Check whether a vector has the expected dimension and only finite values. Never null."""
    return _has_expected_width(vector) & _is_finite(vector)


def is_sound(vector: Column) -> Column:
    """Check whether a vector is well formed and nonzero, as cosine similarity requires."""
    return is_well_formed(vector) & ~_is_zero(vector)


def vector_status(vector: Column) -> Column:
    """Return the first validation failure ('wrong_width', 'not_finite', 'zero'), or 'ok'."""
    return (
        F.when(~_has_expected_width(vector), "wrong_width")
        .when(~_is_finite(vector), "not_finite")
        .when(_is_zero(vector), "zero")
        .otherwise("ok")
    )


def _pack_batch(vectors: pa.Array) -> pa.Array:
    return to_packed(to_matrix(vectors).astype(np.float32, copy=False))


def pack_vector(vector: Column | str) -> Column:
    """Pack a valid vector into one binary value, which is much cheaper to store and shuffle."""
    return F.arrow_udf(_pack_batch, "binary")(vector)


def _format_fixed_point(values: np.ndarray) -> pa.Array:
    """Format float32 values as strings with nine decimal places, rounding half to even."""
    # A float32 times 10^9 is exact in float64, so scaling introduces no extra rounding error.
    scaled = np.rint(np.abs(values, dtype=np.float64) * 10**_DECIMALS)
    overflow_mask = scaled >= 2.0**63
    digits = pa.array(np.where(overflow_mask, 0, scaled).astype(np.int64)).cast(
        pa.string()
    )
    padded = pc.ascii_lpad(digits, _DECIMALS + 1, "0")
    unsigned = pc.binary_replace_slice(padded, -_DECIMALS, -_DECIMALS, ".")
    formatted = pc.binary_join_element_wise(
        pc.if_else(np.signbit(values), "-", ""), unsigned, ""
    )
    if not overflow_mask.any():
        return formatted
    replacements = pa.array(
        f"{value:.{_DECIMALS}f}" for value in values[overflow_mask].tolist()
    )
    return pc.replace_with_mask(formatted, overflow_mask, replacements)


def _describe_batch(vectors: pa.Array) -> pa.Array:
    starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
    return pa.concat_arrays(
        [_describe(vectors.slice(start, _VECTOR_BATCH_SIZE)) for start in starts]
    )


def _describe(vectors: pa.Array) -> pa.Array:
    non_null_vectors = vectors.drop_null()
    values = non_null_vectors.flatten().to_numpy(zero_copy_only=False)
    norms = np.linalg.norm(values.reshape(-1, EMBEDDING_DIM).astype(np.float64), axis=1)
    offsets = np.arange(len(non_null_vectors) + 1, dtype=np.int32) * EMBEDDING_DIM
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, _format_fixed_point(values)), ","
    )
    literals = pc.binary_join_element_wise("[", joined, "]", "")
    structs = pa.StructArray.from_arrays([norms, literals], ["norm", "literal"])
    is_null = vectors.is_null().to_numpy(zero_copy_only=False)
    return structs.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))


def norm_and_literal(vector: Column) -> Column:
    """Return a struct of a valid vector's `norm` and vector store `literal`, preserving nulls."""
    return F.arrow_udf(_describe_batch, "norm double, literal string")(vector)
