"""Value normalisation, null-safe comparison and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """An empty string becomes NULL; a partition directory cannot tell them apart."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def record_struct(fields: Sequence[str], prefix: str = "") -> Column:
    """The given fields as one struct, for exact null-safe comparison."""
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in fields])


def same_values(a: Column, b: Column) -> Column:
    """Null-safe equality, never NULL itself (structs compare field by field)."""
    return a.eqNullSafe(b)


def legacy_fingerprint(fields: Sequence[str]) -> Column:
    """MD5 of the non-NULL field values joined with ``|``.

    This is the fingerprint older histories were compared with.  NULLs are
    skipped without a separator and ``|`` is not escaped, so ``('x', NULL)``
    and ``(NULL, 'x')`` in neighbouring fields hash alike.  Doubles are written
    as Spark casts them to text (``-96.0746427``, ``1.0E7``, ``1.5E-4``).
    """
    return F.md5(F.concat_ws("|", *[F.col(f).cast("string") for f in fields]))


def strict_fingerprint(fields: Sequence[str]) -> Column:
    """MD5 that changes whenever any field changes, NULLs included.

    Each field is written as a JSON value under its own name, NULLs kept, so
    a value moving between neighbouring fields or a ``|`` inside a value
    cannot produce the same text.  An empty ``country`` counts as NULL.
    """
    cols = []
    for f in fields:
        c = F.col(f)
        if f == "country":
            c = blank_to_null(c)
        cols.append(c.alias(f))
    return F.md5(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))
