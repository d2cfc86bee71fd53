"""Facility name normalization for matching across the two registries."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeledger.config import LEGAL_SUFFIXES
from plumeledger.functions.quoting import identifier, literal

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_WHITE_SPACE = r"\p{IsWhite_Space}+"


def name_key(name: str, suffixes: Sequence[str] = LEGAL_SUFFIXES) -> Column:
    """Normalize a name column to a lowercase join key without periods, commas, legal suffixes or extra whitespace.

    Accents and hyphens are preserved. A null name yields an empty string.
    """
    # Check the first character up front to skip the slow lookbehind at most positions.
    first_chars = re.escape("".join(suffix[0] for suffix in suffixes))
    suffix_pattern = f"(?=[{first_chars}])(?<!{_WORD_CHARACTER})(?:{'|'.join(map(re.escape, suffixes))})(?!{_WORD_CHARACTER})"
    cleaned_name = f"regexp_replace(replace(replace(lower({identifier(name)}), '.'), ','), {literal(suffix_pattern)}, '')"
    return F.expr(
        f"coalesce(trim(regexp_replace({cleaned_name}, {literal(_WHITE_SPACE)}, ' ')), '')"
    )
