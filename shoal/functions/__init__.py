"""Column -> Column helpers built only from Spark's native expressions."""

from shoal.functions.text import (
    collapse_repeats,
    concat_text,
    digits_to_number,
    leading_number,
    list_tokens,
    normalize_name,
    sort_chars,
    squish,
    title_case,
)
