"""Quantity conversions for the delivery feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this count an automatic delivery is stated in packs of 100 cards.
PACK_THRESHOLD = 40
PACK_SIZE = 100
# An urgent delivery states its value; one card is worth this much.
UNIT_VALUE = 20

LEDGER_DECIMAL = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packs_to_units(c) -> Column:
    """Counts below 40 are packs of 100; NULL stays NULL.  Result DECIMAL(18,2)."""
    q = _col(c).try_cast(LEDGER_DECIMAL)
    return F.when(q >= PACK_THRESHOLD, q).otherwise((q * PACK_SIZE).try_cast(LEDGER_DECIMAL))


def amount_to_units(c) -> Column:
    """``2000,00`` -> 100: drop ``,00``, read an integer, divide by 20 exactly.

    A missing amount counts as 0; text that is not an integer once ``,00``
    is removed (``н/д``, ``1000,50``) gives NULL.
    """
    raw = F.replace(_col(c), F.lit(",00"), F.lit(""))
    trimmed = F.trim(raw)
    number = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("decimal(38,0)"))
    units = F.when(_col(c).isNull(), F.lit(0).cast("decimal(38,0)")).otherwise(number) / F.lit(UNIT_VALUE)
    return units.try_cast(LEDGER_DECIMAL)
