"""Format-preserving pseudonyms for personal data.

Each value found is turned into a number within the set of all values of its format, and a keyed
Feistel network permutes that set.  Equal values get equal pseudonyms in all documents, different
values different ones, and a pseudonym passes the same checks (check digits, calendar) as the value.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.words import unused_name

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: Patterns for long values start only where no character of theirs stands before, so that long words take linear time.
_EMAIL = r"(?P<email>(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+)"
#: Words and digits that follow the number match too; ``account_number`` cuts them off.
_IBAN = r"(?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)"
_OTHERS = r"""
    (?P<secret>(?<![\w/-])(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{20,}(?![\w/]))
  | (?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<date>(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\d-]|\.\d))
  | (?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d(?:[ ().-]{0,2}\d){7,13}(?!\d))
  | (?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
  | (?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))
    """
_FOUND = re.compile(f"{_EMAIL} | {_IBAN} | {_OTHERS}", re.VERBOSE)
_NO_IBAN = re.compile(f"{_EMAIL} | {_OTHERS}", re.VERBOSE)
#: Characters of a bank account number by country; those of other countries may have any length.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
PART = 64
#: First digits of the calling codes with one and two digits; all others have three.
CALLING_CODE = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
_HEX = {"[0-9a-f]+": ("0123456789abcdef",), "[0-9A-F]+": ("0123456789ABCDEF",)}


def permute(number: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed one-to-one map of the numbers under ``size`` that are ``valid`` onto themselves.

    The network permutes the next larger square of a power of two; walking on until a number is back
    in the set keeps the map one-to-one."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    tweak = size.to_bytes((size.bit_length() + 7) // 8, "big")
    while True:
        left, right = number >> half, number & mask
        for turn in range(ROUNDS):
            digest = blake2b(right.to_bytes((half + 7) // 8, "big") + tweak, key=key, salt=bytes([turn]), digest_size=min(64, (half + 7) // 8 + 1)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        number = left << half | right
        if number < size and valid(number):
            return number


def permute_characters(value: str, key: bytes, valid: Callable[[str], bool] = lambda _: True, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Permutes ``value`` among the strings that have characters of the same alphabets in the same places."""
    places = [(i, a) for i, c in enumerate(value) for a in alphabets if c in a]
    size, number = 1, 0
    for i, alphabet in places:
        size, number = size * len(alphabet), number * len(alphabet) + alphabet.index(value[i])

    def text(n: int) -> str:
        out = list(value)
        for i, alphabet in reversed(places):
            n, digit = divmod(n, len(alphabet))
            out[i] = alphabet[digit]
        return "".join(out)

    return text(permute(number, size, key, lambda n: valid(text(n)))) if places else value


def permute_long(value: str, key: bytes, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """``permute_characters`` in parts of ``PART`` characters; the key of each depends on all parts before it."""
    out = []
    for at in range(0, len(value), PART):
        part = value[at : at + PART]
        out.append(permute_characters(part, key, alphabets=alphabets))
        key = blake2b(part.encode("utf-8", "surrogatepass"), key=key, digest_size=32).digest()
    return "".join(out)


def local_number(value: str) -> int:
    """Where the digits behind the calling code start in a phone number; 0 if it has no code."""
    if value[0] != "+":
        return 0
    digits = [i for i, c in enumerate(value) if c.isdecimal()]
    return digits[CALLING_CODE.match("".join(str(int(value[i])) for i in digits)).end()]


def passes_luhn(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdecimal()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def passes_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def account_number(value: str) -> str | None:
    """The valid bank account number that ``value`` starts with, the longest if its country sets no length."""
    length = IBAN_LENGTHS.get(value[:2])
    for end in [m.end() for m in re.finditer("[^ ]+", value)][::-1]:
        size = end - value.count(" ", 0, end)
        if size == (length or size) and size >= 12 and passes_iban(value[:end]):
            return value[:end]
    return None


def _date(value: str, key: bytes) -> str | None:
    a, mark, b, c = re.fullmatch(r"(\d+)([-./])(\d+)[-./](\d+)", value).groups()
    for year, month, day in ((a, b, c),) if mark == "-" else ((c, b, a), (c, a, b)):
        try:
            at = dt.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= at <= LAST_DAY - FIRST_DAY:
            return None
        new = dt.date.fromordinal(FIRST_DAY + permute(at, LAST_DAY - FIRST_DAY + 1, key))
        wide = 2 if len(a) == len(b) == 2 or mark == "-" else 1
        parts = {"y": f"{new.year}", "m": f"{new.month:0{wide}}", "d": f"{new.day:0{wide}}"}
        form = "ymd" if mark == "-" else "dmy" if (year, month, day) == (c, b, a) else "mdy"
        return mark.join(parts[p] for p in form)
    return None


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of ``value``, or None if it isn't a valid value of its kind."""
    key = blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "date":
        return _date(value, key)
    if kind == "address":
        octets = [int(x) for x in value.split(".")]
        return ".".join(map(str, permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key).to_bytes(4, "big"))) if max(octets) < 256 else None
    if kind == "email":
        name, _, end = value.rpartition(".")
        return f"{permute_long(name, key)}.{end}"
    if kind == "iban":
        if not passes_iban(value):
            return None
        return value[:2] + permute_characters(value[2:], key, lambda rest: passes_iban(value[:2] + rest))
    if kind == "card":  # numbers that fail the check are hidden too, among their like
        valid = passes_luhn(value)
        return permute_characters(value, key, lambda other: passes_luhn(other) == valid)
    if kind == "secret":
        return permute_long(value, key, next((a for form, a in _HEX.items() if re.fullmatch(form, value)), _ALPHABETS))
    if kind == "phone":  # spellings of one number differ only between its digits
        start = local_number(value)
        return value[:start] + permute_characters(value[start:], key)
    return permute_characters(value, key)


def hide_values(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms for the personal data in it, and their number."""
    if "@" not in text and not re.search(r"\d", text):
        return text, 0
    parts, done, at, count = [], 0, 0, 0
    while match := _FOUND.search(text, at):
        start, value = match.start(), match[0]
        if match.lastgroup == "iban":
            value = account_number(value)
            if value is None:  # another rule may hold here, and any rule further on
                match = _NO_IBAN.match(text, start)
                if match is None:
                    at = start + 1
                    continue
                value = match[0]
        at = start + len(value)
        new = pseudonym(match.lastgroup, value, key)
        if new is not None:
            parts += [text[done:start], new]
            done, count = at, count + 1
    return "".join(parts) + text[done:], count


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and their number in the column ``count`` if one is named.

    Hidden are e-mail and IPv4 addresses, phone, card, social security and bank account numbers, dates,
    and secrets (20 or more letters and digits mixed).  The whole text is searched.  Null and empty
    texts stay; all rows, repeated ones too, and other columns stay as they are."""
    hidden = unused_name(docs, "hidden")

    def build(values: pa.Array) -> pa.Array:
        found = [(None, 0) if v is None else hide_values(v, key) for v in values.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["text", "n"])

    changed = docs.withColumn(hidden, F.arrow_udf(build, "text string, n bigint")(F.col(text)))
    columns = [F.col(f"{hidden}.text").alias(c) if c == text else F.col(c) for c in docs.columns if c != count]
    return changed.select(*columns, *([F.col(f"{hidden}.n").alias(count)] if count else []))
