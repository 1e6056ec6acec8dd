"""Column expressions that decode raw dump text into typed values.

All of them are built-in Spark expressions, so decoding runs inside
whole-stage code generation on the executors; no Python runs per row.

Default mode preserves data: text is kept exactly and flags accept both
``0``/``1`` and ``true``/``false``.  ``compat=True`` reproduces the lossy
behaviour of Hive tables declared with VARCHAR(n) columns: text is cut to
its declared width and flags accept only ``true``/``false``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee import specs

NULL_MARKER = "\\N"

# \z, since $ also matches before a final line feed
_SIGNED_DIGITS = r"^-?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def unmark(c: Column) -> Column:
    """The null marker ``\\N`` becomes null; a missing field stays null."""
    return F.when(c != F.lit(NULL_MARKER), c)


def to_int(c: Column, trim: bool = True, signed: bool = True) -> Column:
    """Lenient integer: text of digits (optionally signed, optionally padded
    with spaces) within int range; anything else gives null."""
    text = F.trim(c) if trim else c
    pattern = _SIGNED_DIGITS if signed else _DIGITS
    return F.when(text.rlike(pattern), text.try_cast("int"))


def to_float(c: Column) -> Column:
    """Decimal with a '.' separator; a decimal comma or other text gives null."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("float"))


def to_flag(c: Column, compat: bool = False) -> Column:
    """Boolean from ``1``/``true`` and ``0``/``false`` in any case; under
    ``compat`` only the words are accepted."""
    low = F.lower(c)
    true_words = ["true"] if compat else ["1", "true"]
    false_words = ["false"] if compat else ["0", "false"]
    return F.when(low.isin(true_words), F.lit(True)).when(
        low.isin(false_words), F.lit(False))


def to_list(c: Column, null_items: bool = True) -> Column:
    """Split a comma-joined field, keeping order, repeats and empty items.

    A null field stays null and an empty field gives ``[]`` (a plain split
    would give ``['']``).  With ``null_items`` an item ``\\N`` is a null item.
    """
    parts = F.split(c, ",", -1)
    if null_items:
        parts = F.transform(parts, lambda x: F.when(x != F.lit(NULL_MARKER), x))
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(parts)


def cut(c: Column, width: int | None) -> Column:
    """Keep the first ``width`` characters (VARCHAR semantics)."""
    if width is None:
        return c
    return F.substring(c, 1, width)


def cut_items(c: Column, width: int | None) -> Column:
    if width is None:
        return c
    return F.transform(c, lambda x: F.substring(x, 1, width))


def decode_field(f: specs.Field, compat: bool = False) -> Column:
    """Typed value of one raw column, aliased to its typed name."""
    raw = F.col(f"`{f.source}`")
    value = unmark(raw)
    if f.kind == specs.TEXT:
        out = cut(value, f.width) if compat else value
    elif f.kind == specs.INT:
        out = to_int(value, trim=True, signed=True)
    elif f.kind == specs.UINT:
        out = to_int(value, trim=False, signed=False)
    elif f.kind == specs.UINT_TRIM:
        out = to_int(value, trim=True, signed=False)
    elif f.kind == specs.FLOAT:
        out = to_float(value)
    elif f.kind == specs.FLAG:
        out = to_flag(value, compat=compat)
    elif f.kind == specs.LIST:
        out = to_list(value, null_items=True)
        if compat:
            out = cut_items(out, f.width)
    elif f.kind == specs.LIST_RAW:
        out = to_list(value, null_items=False)
        if compat:
            out = cut_items(out, f.width)
    else:
        raise ValueError(f"unknown kind {f.kind}")
    return out.alias(f.name)


def decode_columns(spec: specs.TableSpec, compat: bool = False,
                   keep_snapshot: bool = True) -> list[Column]:
    # Text keys are never missing.  As plain aliases they keep the grouping
    # that choosing the current record has given the rows.
    cols = [F.col(f"`{f.source}`").alias(f.name)
            if f.source in spec.raw_key and f.kind == specs.TEXT and not compat
            else decode_field(f, compat) for f in spec.fields]
    if keep_snapshot:
        cols.append(F.col(specs.SNAPSHOT))
    return cols
