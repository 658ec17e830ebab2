"""Name-based rules that classify cleaned claims as generic, vaccine or brand."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlake.functions.reuse import built_once
from rxlake.functions.text import contains_any

# A drug is a vaccine if its generic name contains one of these whole words or substrings.
VACCINE_WORDS = ["VAC", "VACC", "VACINE", "VACCINE", "TOX", "TOXOID", "TOXOIDS"]
VACCINE_FRAGMENTS = ["ANTIGEN", "AS01"]

_WORD_STEMS = sorted({word[:3] for word in VACCINE_WORDS})
_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
_WHOLE_WORD = (
    f"(?<!{_WORD_CHARACTER})(?:{'|'.join(VACCINE_WORDS)})(?!{_WORD_CHARACTER})"
)


@built_once
def is_generic() -> Column:
    """Match generics, whose brand name equals their generic name."""
    return F.col("brand_name") == F.col("generic_name")


@built_once
def is_vaccine() -> Column:
    """Match vaccines by generic name. A substring prefilter skips the regex for nearly all rows."""
    generic_name = F.col("generic_name")
    has_vaccine_word = contains_any(generic_name, _WORD_STEMS) & generic_name.rlike(
        _WHOLE_WORD
    )
    return contains_any(generic_name, VACCINE_FRAGMENTS) | has_vaccine_word


@built_once
def is_brand() -> Column:
    """Match brand drugs. Vaccines are excluded because they have no generic alternative."""
    return ~(is_generic() | is_vaccine())
