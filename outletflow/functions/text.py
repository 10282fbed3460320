"""Text rules: ticket-field extraction, names, addresses, decision notes, flags.

Patterns run in Java's regex engine.  ``(?d)`` makes ``.`` stop only at
``\\n`` (so a ``\\r`` before a line feed belongs to the line, as in Python),
and ``(?U)`` makes ``\\s`` Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title of an urgent SIM-card order ticket; anything else is an automatic one.
URGENT_ORDER_TITLE = "Заказ СИМ-карт Вектор"

# Labelled fields of the ticket description ("." stands for any character).
COUNT_PATTERN = r"(?d)Количество ...-карт для заказа: ([0-9]+)"
BALANCE_PATTERN = r"(?d)Остатки ... карт в ВСП на начало дня: ([0-9]+) ТБ-ГОСБ-ВСП:"
OUTLET_PATTERN = r"(?dU)ТБ-ГОСБ-ВСП: ([^\s\x{1c}-\x{1f}]{3,15})"
PHONE_PATTERN = r"(?d)Мобильный номер телефона: (.+) Здание:"
ADDRESS_PATTERN = r"(?d)Здание: (.+)"
ADDRESS_TRAILER_PATTERN = r"(?d)Заказ ...-карт Вектор.+"
REASON_PATTERN = r"(?d)Причина подкрепления: (.+) Остатки ... карт в ВСП на начало дня:"
# First run of Latin or Cyrillic letters (not ё), hyphens and spaces after a space.
CLIENT_SHORT_PATTERN = r" ([a-zA-Zа-яА-Я\- ]+)"

# Day.month.year tokens in a decision note.
NOTE_DATE_PATTERN = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{2,4}"

# Settlement-type prefixes dropped from a lower-cased city before the address
# check, tried in this order, each followed by up to two dots or spaces.
SETTLEMENT_PREFIXES = ["г", "д", "с", "пгт", "п", "м", "р.п", "х"]

# Address-check verdicts.
MATCHES = "Совпадает"
DIFFERS = "Не совпадает"

# Triage messages, in the order they are appended.
FLAG_NEARBY_ORDER = "Заявка до 14 дней; "
FLAG_DELIVERED_THIS_MONTH = "В этом месяце уже была доставка; "
FLAG_STOCK_HIGHER = "Расчетный остаток больше; "

# States that mark an urgent delivery as handed over.
DELIVERED_STATES = ["Завершено", "Доставлен"]
DELIVERED_ORDER_STATUS = "Доставлен"

# Ticket statuses that close an order.
CLOSED_STATUSES = ["Закрыто", "Выполнено"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(c, pattern: str, group: int = 1) -> Column:
    """First regex match group, NULL when there is no match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def ticket_fields(desc) -> dict[str, Column]:
    """Columns parsed out of a ticket description (NULL when a field is absent)."""
    desc = _col(desc)
    address = first_match(desc, ADDRESS_PATTERN)
    return {
        "order_count_raw": first_match(desc, COUNT_PATTERN),
        "balance_raw": first_match(desc, BALANCE_PATTERN),
        "vsp_src": first_match(desc, OUTLET_PATTERN),
        "phone": first_match(desc, PHONE_PATTERN),
        "address": strip_address_trailer(address),
        "reason": first_match(desc, REASON_PATTERN),
    }


def strip_address_trailer(c) -> Column:
    """Remove a repeated order title and the rest of its line; no trimming."""
    return F.regexp_replace(_col(c), ADDRESS_TRAILER_PATTERN, "")


def digits_or_zero(c) -> Column:
    """Extracted digit text to BIGINT; a missing field counts as 0."""
    return F.coalesce(_col(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def client_short_name(c) -> Column:
    return first_match(c, CLIENT_SHORT_PATTERN)


def order_type(short_desc, urgent_title: str = URGENT_ORDER_TITLE) -> Column:
    """0 for an exact urgent-order title, 1 otherwise (also when missing)."""
    return F.when(_col(short_desc) == urgent_title, F.lit(0)).otherwise(F.lit(1)).cast("int")


def combine_status(state, status) -> Column:
    """``state;status``, NULL if either part is NULL."""
    return F.concat(_col(state), F.lit(";"), _col(status))


def clean_employee_id(c) -> Column:
    """Employee number as decimal text; NULL stays NULL."""
    return _col(c).cast("bigint").cast("string")


def compose_address(city, street, house) -> Column:
    """``city, street, house`` skipping NULL and empty parts."""
    parts = [F.nullif(_col(p), F.lit("")) for p in (city, street, house)]
    return F.concat_ws(", ", *parts)


def last_date_in_text(c) -> Column:
    """Last ``d.m.yy(yy)``-shaped token, as text; ``''`` when there is none."""
    found = F.regexp_extract_all(_col(c), F.lit(NOTE_DATE_PATTERN), F.lit(0))
    return F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(""))


def _settlement_regex() -> str:
    alternatives = "|".join(p.replace(".", r"\.") for p in SETTLEMENT_PREFIXES)
    return rf"^(?:{alternatives})[. ]{{0,2}}"


def strip_settlement_prefix(city) -> Column:
    """Lower-case the city and drop one leading settlement-type prefix."""
    return F.regexp_replace(F.lower(_col(city)), _settlement_regex(), "")


def address_check_reason(address, city, house) -> Column:
    """Why an address check passes or fails.

    ``empty`` (address or city empty), ``city_missing`` (stripped city not in
    the address), ``house_found`` / ``house_missing`` (the house's digits do or
    do not occur from the 8th character on; a house without digits is found),
    ``no_house`` (house empty).  Inputs are text with NULL read as ``''``.
    """
    adr = F.lower(F.coalesce(_col(address), F.lit("")))
    cty = F.coalesce(_col(city), F.lit(""))
    hs = F.lower(F.coalesce(_col(house), F.lit("")))
    stripped = strip_settlement_prefix(cty)
    digits = F.regexp_replace(hs, r"[^0-9]", "")
    return (
        F.when((adr == "") | (cty == ""), F.lit("empty"))
        .when(~adr.contains(stripped), F.lit("city_missing"))
        .when(hs == "", F.lit("no_house"))
        .when(adr.substr(F.lit(8), F.lit(1 << 30)).contains(digits), F.lit("house_found"))
        .otherwise(F.lit("house_missing"))
    )


def address_matches(address, city, house) -> Column:
    reason = address_check_reason(address, city, house)
    return F.when(reason.isin("city_missing", "house_missing"), F.lit(DIFFERS)).otherwise(F.lit(MATCHES))


def ticket_link(c, template: str) -> Column:
    """Replace the single ``{}`` slot of a URL template with the id, verbatim."""
    head, sep, tail = template.partition("{}")
    if not sep or "{}" in tail:
        raise ValueError("template must contain '{}' once")
    return F.concat(F.lit(head), _col(c), F.lit(tail))
