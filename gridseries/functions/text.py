"""Column expressions for labels and other text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    # Trimming by a character set is slow, so skip it in the common case where both ends are visible ASCII.
    first_byte, last_byte = (
        F.substring(text.cast("binary"), position, 1) for position in (1, -1)
    )
    is_trimmed = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def matches_ignore_case(text: Column, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text, ignoring Unicode case. Returns false for null text."""
    return text.isNotNull() & text.rlike(f"(?iu){pattern}")


def digit_shape(label: Column) -> Column:
    """Replace each run of digits with a single ``9``, so that ``12,50`` becomes ``9,9``."""
    return F.regexp_replace(label, "[0-9]+", "9")


def _normalize_nfd(labels: pa.Array) -> pa.Array:
    return pc.utf8_normalize(labels, form="NFD")


def fold_label(label: Column) -> Column:
    """Normalize a label by removing accents, lowercasing and collapsing whitespace.

    Spark has no Unicode decomposition, so that step runs in an Arrow UDF. Apply this to distinct labels, not to cells.
    """
    unaccented = F.regexp_replace(
        F.arrow_udf(_normalize_nfd, "string")(label), r"\p{M}+", ""
    )
    return F.regexp_replace(F.lower(unaccented), r"(?U)\s+", " ")


def content_hash(content: Column) -> Column:
    """Return the SHA-256 digest as a lowercase hex string."""
    return F.sha2(content, 256)
