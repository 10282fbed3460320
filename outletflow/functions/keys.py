"""Outlet-key normalisation.

Every feed spells the outlet differently; all rules converge on the canonical
``DDDD_NNNNN`` form (division padded to four digits, outlet number padded to
five).  Padding never truncates: ``zpad('123456', 5)`` stays ``'123456'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Old division code and the division that replaced it, applied to the
# automatic-delivery and sales feeds.
OLD_DIVISION = "0029"
NEW_DIVISION = "8647"

# Canonical key: four digits, underscore, five or more digits.
CANONICAL_KEY_PATTERN = r"^[0-9]{4}_[0-9]{5,}$"

# Whitespace as Python's str.strip() sees it (Unicode spaces plus the
# information-separator controls U+001C..U+001F).
_PY_SPACE = r"[\s\x{1c}-\x{1f}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zpad(c, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters, never truncating."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def py_strip(c) -> Column:
    """Trim leading and trailing whitespace, Unicode spaces included."""
    return F.regexp_replace(_col(c), rf"(?U)^{_PY_SPACE}+|{_PY_SPACE}+$", "")


def remap_division(c, old: str = OLD_DIVISION, new: str = NEW_DIVISION) -> Column:
    """Rewrite a leading old division code to its successor."""
    c = _col(c)
    return F.when(c.startswith(old), F.concat(F.lit(new), c.substr(F.lit(len(old) + 1), F.lit(1 << 30)))).otherwise(c)


def key_from_slash(c) -> Column:
    """``division/number`` -> padded key; text without ``/`` is returned unchanged."""
    c = _col(c)
    left = F.regexp_extract(c, r"(?s)^(.*)/[^/]*$", 1)
    right = F.substring_index(c, "/", -1)
    return F.when(c.contains("/"), F.concat(zpad(left, 4), F.lit("_"), zpad(right, 5))).otherwise(c)


def key_from_dash(c) -> Column:
    """Ticket outlet text ``38-12-345``: parts two and three, padded when all digits.

    Two parts are joined by ``_`` unpadded; text without ``-`` is unchanged.
    """
    c = _col(c)
    parts = F.split(c, "-", -1)
    p1 = F.get(parts, 1)
    p2 = F.get(parts, 2)
    left = F.when(p1.rlike(r"^[0-9]+$"), zpad(p1, 4)).otherwise(p1)
    right = F.when(p2.rlike(r"^[0-9]+$"), zpad(p2, 5)).otherwise(p2)
    n = F.size(parts)
    return (
        F.when(n >= 3, F.concat(left, F.lit("_"), right))
        .when(n == 2, F.concat(F.get(parts, 0), F.lit("_"), F.get(parts, 1)))
        .otherwise(c)
    )


def key_from_underscore(c) -> Column:
    """Warehouse and plan code ``038_12_345`` -> ``0012_00345``; NULL gives ``''``.

    A is the text between the first and the last ``_`` (empty with a single
    ``_``; all but the last character when there is none), B the text after
    the last ``_`` (all of it when there is none).
    """
    c = _col(c)
    b = F.substring_index(c, "_", -1)
    # Patterns would take most of the time of a load, which parses the outlet of every sale.
    first = F.instr(c, "_")
    between = c.substr(first + 1, F.length(c) - first - F.length(b) - 1)
    all_but_last = c.substr(F.lit(1), F.length(c) - 1)
    a = F.when(first > 0, between).otherwise(all_but_last)
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(zpad(a, 4), F.lit("_"), zpad(b, 5)))


def key_from_fixed_width(c) -> Column:
    """Registry code ``038`` + 4-character division + number; NULL gives ``''``."""
    c = _col(c)
    division = py_strip(c.substr(F.lit(4), F.lit(4)))
    number = py_strip(c.substr(F.lit(8), F.lit(1 << 30)))
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(zpad(division, 4), F.lit("_"), zpad(number, 5)))


def key_from_prefixed(c) -> Column:
    """Hours-list name ``ВСП_<division>_<number>``: drop four characters, split at the last ``_``."""
    rest = _col(c).substr(F.lit(5), F.lit(1 << 30))
    a = F.when(rest.contains("_"), F.regexp_extract(rest, r"(?s)^(.*)_[^_]*$", 1)).otherwise(F.lit(""))
    b = F.substring_index(rest, "_", -1)
    return F.concat(zpad(a, 4), F.lit("_"), zpad(b, 5))


def pad_code(c, width: int) -> Column:
    """Integer code to zero-padded text; NULL counts as 0."""
    return zpad(F.coalesce(_col(c).cast("bigint"), F.lit(0)).cast("string"), width)


def key_with_fallback(code, division, number) -> Column:
    """Plan key: the code's key if present, else ``division_number``, else ``division_новое``.

    Returns a struct with fields ``vsp_mod`` and ``gosb`` (the padded division,
    taken from the code's key when there is one).
    """
    key = key_from_underscore(code)
    gosb = F.when(key != "", key.substr(F.lit(1), F.lit(4))).otherwise(pad_code(division, 4))
    vsp = pad_code(number, 5)
    vsp_mod = (
        F.when((key == "") & (vsp != "00000"), F.concat(gosb, F.lit("_"), vsp))
        .when(key == "", F.concat(gosb, F.lit("_новое")))
        .otherwise(key)
    )
    return F.struct(vsp_mod.alias("vsp_mod"), gosb.alias("gosb"))


def is_canonical(c) -> Column:
    """True when the key is four digits, ``_``, five or more digits."""
    return _col(c).rlike(CANONICAL_KEY_PATTERN)
