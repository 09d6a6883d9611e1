"""Helpers for joining computed results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from termflock.plans.joins import Lookup
from termflock.plans.layout import get_unused_column_name

# Fraction of the broadcast limit available to one lookup, since a query plan may contain several.
LOOKUP_MEMORY_FRACTION = 1 / 8


def text_key() -> Column:
    """Return a 16-byte hash of the ``text`` column, or empty bytes if the text is null.

    This is the join key for results that depend only on the text, so null or duplicate ids cannot
    drop or duplicate rows.
    """
    return expr("coalesce(unhex(left(sha2(text, 256), 32)), X'')")


def attach(
    rows: DataFrame, lookup_df: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have one row per join key.

    ``keys`` maps each key column of ``lookup_df`` to an expression over ``rows``. Added columns
    replace existing columns of the same name. ``rows`` is not shuffled if the measured size of
    ``lookup_df`` is small enough to broadcast; otherwise only rows with infrequent keys are shuffled.
    """
    key_aliases = {name: get_unused_column_name(rows, name) for name in keys}
    keyed_df = rows.withColumns({key_aliases[name]: key for name, key in keys.items()})
    keyed_df = keyed_df.drop(*(name for name in lookup_df.columns if name not in keys))
    lookup = Lookup(
        lookup_df.withColumnsRenamed(key_aliases),
        *key_aliases.values(),
        share=LOOKUP_MEMORY_FRACTION
    )
    return lookup.join(keyed_df, how).drop(*key_aliases.values())
