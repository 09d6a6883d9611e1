"""Column expressions for text and tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_replace,
    split,
    when,
)

SEPARATOR = " "
DEFAULT_BUCKETS = 2**20


def trim_trailing_spaces(text: str = "text") -> Column:
    """Strip trailing spaces from a text column, returning null for texts with no tokens.

    Two texts have the same tokens if and only if their trimmed values are equal.
    """
    return expr(
        f"CASE WHEN `{text}` = '' OR rtrim(`{text}`) != '' THEN rtrim(`{text}`) END"
    )


def split_tokens(text: str = "text") -> Column:
    """Split a text column on every space, with no case folding or other normalization.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty text yields one
    empty token, and a null or all-space text yields none.
    """
    return coalesce(split(trim_trailing_spaces(text), SEPARATOR), array())


def replace_line_breaks(text: str = "text") -> Column:
    """Replace each run of line breaks with one space."""
    return regexp_replace(text, r"[\r\n]+", " ")


def hash_bucket(term: Column | str, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return the term's Murmur3 bucket index, matching the JVM's ``mllib.feature.HashingTF``.

    Neither of PySpark's ``HashingTF`` classes produces these indices, but SQL ``hash`` does.
    """
    return pmod(F.hash(term), lit(n_buckets))


def parse_strict_int(text: str) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer; return null for other input."""
    return when(col(text).rlike(r"\A[+-]?[0-9]+\z"), col(text).try_cast("int"))
