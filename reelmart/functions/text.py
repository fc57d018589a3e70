"""Text cleaning expressions. By design, empty strings count as missing but whitespace-only strings do not."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches leading and trailing Unicode whitespace and the separators U+001C to U+001F.
_TRIM_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null or empty."""
    return blank_to_null(text).isNull()


def text_fallback(preferred: Column | str, fallback: Column | str) -> Column:
    """Return ``preferred``, or ``fallback`` if it is null or empty. An empty ``fallback`` is returned as is."""
    return F.coalesce(blank_to_null(preferred), fallback)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; null becomes empty. Spark's ``trim`` would remove plain spaces only."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _TRIM_PATTERN, "")


def normalise_code(code: Column | str) -> Column:
    """Strip and uppercase a code. The ASCII fast path avoids loading the Unicode case tables, which takes seconds."""
    code = strip(code)
    is_ascii = F.octet_length(code) == F.length(code)
    return F.when(
        is_ascii, F.translate(code, ascii_lowercase, ascii_uppercase)
    ).otherwise(F.upper(code))


def split_words(text: Column | str) -> Column:
    """Split text into lowercase words, defined as runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
