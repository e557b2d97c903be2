"""Spark SQL expressions over ``array<double>`` vectors.

Each function returns a SQL string for ``selectExpr``, ``where`` or ``expr``. A vector argument is
either a SQL string, such as a column name, or a sequence of elements (numbers or SQL strings).

Spark interprets ``transform`` and ``aggregate`` row by row, outside whole-stage code generation.
Expressions over low-dimensional vectors are therefore unrolled, which runs about ten times faster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

Vector = str | Sequence[float] | Sequence[str]

# Above this dimension, an unrolled expression generates a method too large for the JVM to compile.
MAX_UNROLLED_DIM = 24


def number(value: float | str) -> str:
    """Return a double literal that round-trips to ``value``. SQL strings pass through."""
    if isinstance(value, str):
        return value
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array(elements: str | Iterable[float | str]) -> str:
    """Return SQL for an array of the given elements. SQL strings pass through."""
    return (
        elements
        if isinstance(elements, str)
        else f"array({', '.join(map(number, elements))})"
    )


def element(vector: Vector, index: int) -> str:
    """Return SQL for the element at a 0-based index."""
    return f"{vector}[{index}]" if isinstance(vector, str) else number(vector[index])


def lookup_constant(values: Iterable[float], index_col: str) -> str:
    """Return SQL for the constant at the 0-based index in ``index_col``; null if out of range."""
    return f"get(CAST({array(values)} AS array<double>), {index_col})"


def is_finite(value: str) -> str:
    """Return a predicate for finite numbers. Spark orders NaN above infinity, so NaN fails too."""
    return f"abs({value}) < double('inf')"


def is_valid(vector: str, dim: int) -> str:
    """Return a predicate that is true for exactly ``dim`` finite numbers, else false or null."""
    # array_contains returns null if the array has a null and no match, so null elements fail too.
    return (
        f"(size({vector}) = {dim} AND NOT array_contains({vector}, double('-inf'))"
        f" AND array_max({vector}) < double('inf'))"
    )


def validation_status(vector: str, dim: int) -> str:
    """Return SQL for a vector's first validation error, or ``'valid'`` if it has none."""
    return f"""CASE
        WHEN {vector} IS NULL THEN 'null_vector'
        WHEN size({vector}) != {dim} THEN 'wrong_length'
        WHEN {is_valid(vector, dim)} THEN 'valid'
        WHEN sort_array({vector})[0] IS NULL THEN 'null_element'
        ELSE 'not_finite' END"""


def map_elements(func: Callable[..., str], dim: int, *vectors: Vector) -> str:
    """Return SQL for the vector produced by applying ``func`` element-wise across ``vectors``."""
    if dim <= MAX_UNROLLED_DIM:
        return array(unroll_elements(func, dim, *vectors))
    body = func(*(f"{array(vector)}[_i]" for vector in vectors))
    return f"transform(sequence(0, {dim - 1}), _i -> {body})"


def total(func: Callable[..., str], dim: int, *vectors: Vector) -> str:
    """Return SQL that sums the result of ``map_elements`` in feature order."""
    if dim <= MAX_UNROLLED_DIM:
        return f"({' + '.join(unroll_elements(func, dim, *vectors))})"
    return f"aggregate({map_elements(func, dim, *vectors)}, 0D, (_sum, _term) -> _sum + _term)"


def unroll_elements(func: Callable[..., str], dim: int, *vectors: Vector) -> list[str]:
    """Like ``map_elements``, but return one scalar expression per element."""
    return [func(*(element(vector, i) for vector in vectors)) for i in range(dim)]


def add(left: Vector, right: Vector, dim: int) -> str:
    """Return SQL for element-wise ``left + right``."""
    return map_elements("{} + {}".format, dim, left, right)


def subtract(left: Vector, right: Vector, dim: int) -> str:
    """Return SQL for element-wise ``left - right``."""
    return map_elements("{} - {}".format, dim, left, right)


def divide(left: Vector, right: Vector, dim: int) -> str:
    """Return SQL for element-wise ``left / right``, with null wherever the divisor is zero."""
    return map_elements("try_divide({}, {})".format, dim, left, right)


def multiply(vector: Vector, factor: float | str, dim: int) -> str:
    """Return SQL that multiplies a vector by a scalar."""
    return map_elements(lambda value: f"{value} * ({number(factor)})", dim, vector)


def squared_distance(left: Vector, right: Vector, dim: int) -> str:
    """Return SQL for the squared Euclidean distance. Equal vectors give exactly 0."""
    return total("({0} - {1}) * ({0} - {1})".format, dim, left, right)


def distance(left: Vector, right: Vector, dim: int) -> str:
    """Return SQL for the Euclidean distance."""
    return f"sqrt({squared_distance(left, right, dim)})"


def aggregate_elementwise(agg_func: str, vector: str, dim: int) -> str:
    """Return SQL for an element-wise aggregate, such as ``sum`` or ``avg``: one vector per group."""
    return array(f"{agg_func}({element(vector, i)})" for i in range(dim))
