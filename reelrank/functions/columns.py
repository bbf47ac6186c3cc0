"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split labels, by the last digit of the rating timestamp.
TRAIN, VALIDATION, TEST = "train", "validation", "test"


def split_key(ts: Column | str) -> Column:
    """Last digit of the timestamp with its sign kept (truncated remainder).

    ``-13`` gives ``-3`` and ``17`` gives ``7``; Spark's ``%`` on integers
    already has these semantics (``pmod`` would not).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts % F.lit(10)).cast("bigint")


def split_label(key: Column | str) -> Column:
    """'train' below 6 (every negative key), 'validation' for 6 and 7, else 'test'."""
    key = F.col(key) if isinstance(key, str) else key
    return (
        F.when(key < 6, F.lit(TRAIN))
        .when(key < 8, F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )


def is_train(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return key < 6


def is_validation(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return (key >= 6) & (key < 8)


def is_test(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return key >= 8


def is_positive(rating: Column | str) -> Column:
    """``rating > 0`` as a strict number test.

    Spark orders NaN above every number, so ``NaN > 0`` is true in SQL; the
    explicit ``isnan`` keeps NaN out, and a null rating compares to null,
    which a filter drops.
    """
    rating = F.col(rating) if isinstance(rating, str) else rating
    return (rating > 0) & ~F.isnan(rating)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long numeric arrays, as a DOUBLE."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def id_text(item_id: Column | str) -> Column:
    """Plain decimal text of an integer id, the form metadata ids are matched on.

    Comparing the string to the string (never the integer to the string)
    keeps ``'0123'`` and ``'123 '`` from matching item 123.
    """
    item_id = F.col(item_id) if isinstance(item_id, str) else item_id
    return item_id.cast("string")


def has_field_after(parts: Column, index: int) -> Column:
    """True when a non-empty field follows position ``index`` (0-based) of a split.

    Java's and Scala's ``String.split`` drop trailing empty fields, so field
    ``index + 1`` exists in their result exactly when some field after
    ``index`` is non-empty: ``'7::'`` has no second field, ``'8::::Drama'``
    has an empty one.
    """
    rest = F.slice(parts, index + 2, F.greatest(F.size(parts) - (index + 1), F.lit(0)))
    return F.exists(rest, lambda x: x != F.lit(""))


def strip_blanks(field: Column) -> Column:
    """Remove surrounding spaces, tabs and carriage returns."""
    return F.regexp_replace(field, r"^[ \t\r]+|[ \t\r]+$", "")


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int(text: Column) -> Column:
    """Base-10 integer in INT range, else null."""
    return F.when(text.rlike(_INTEGER), _try_cast(text, "int"))


def parse_long(text: Column) -> Column:
    """Base-10 integer in BIGINT range, else null."""
    return F.when(text.rlike(_INTEGER), _try_cast(text, "bigint"))


def parse_double(text: Column) -> Column:
    """Decimal number (optionally with exponent), else null."""
    return F.when(text.rlike(_DECIMAL), _try_cast(text, "double"))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)
