"""Choosing, ordering and renaming columns by name, with a check for missing ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def select_renamed(df: DataFrame, mapping: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Keep the columns named by ``mapping``'s keys, in its order, renamed to its values.

    With ``strict`` a name that ``df`` lacks raises ``ValueError`` naming every
    missing column (a feed that dropped or renamed a column is caught before
    any job runs); otherwise missing names are skipped.  A projection only:
    nothing is read or moved.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing and strict:
        raise ValueError(f"columns missing from the input: {missing}")
    return df.select(*[df[c].alias(n) for c, n in mapping.items() if c in df.columns])
