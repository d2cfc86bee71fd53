"""Label lookups and display formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeledger import config
from plumeledger.functions.quoting import identifier, literal


def decode(code: Column, labels: Mapping[str, str] = config.SOURCE_LABELS) -> Column:
    """Map a code to its label. Unknown codes pass through unchanged, so new categories are not lost."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(label_map, code), code)


def emitter_tier_sql(tonnes_col: str) -> str:
    """Build the SQL expression that maps a tonnes column to an emitter tier. Nulls map to the lowest tier."""
    return f"""CASE WHEN {identifier(tonnes_col)} >= {config.TOP_EMITTER_TONNES} THEN {literal(config.TOP_TIER)}
                    WHEN {identifier(tonnes_col)} >= {config.LARGE_EMITTER_TONNES} THEN {literal(config.LARGE_TIER)}
                    ELSE {literal(config.LOWEST_TIER)}
               END"""


def emitter_tier(tonnes_col: str) -> Column:
    """Return the emitter tier for a tonnes column."""
    return F.expr(emitter_tier_sql(tonnes_col))


def format_yes_no(flag_col: str) -> Column:
    """Format a flag as ``Yes`` if it equals 1, otherwise ``No``."""
    return F.when(F.col(flag_col) == 1, "Yes").otherwise("No")


def format_whole_tonnes(tonnes: Column | str) -> Column:
    """Format tonnes as ``1,234,568``, rounding half away from zero (``format_number`` alone rounds half to even)."""
    return F.format_number(F.round(tonnes), 0)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage such as ``66.7%``, preserving nulls."""
    return F.concat(
        F.round(fraction * 100, 1).cast("decimal(20,1)").cast("string"), F.lit("%")
    )
