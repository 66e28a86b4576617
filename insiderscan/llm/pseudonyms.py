"""Pseudonyms for personal data that keep each value's format.

Card, phone, account and social security numbers, network addresses, dates, email addresses and credentials are found,
checked and replaced by another value of the same form. A keyed Feistel permutation does this, so equal values get equal
pseudonyms in all documents, different ones stay different, and the holder of the key can undo them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
_CHARACTERS = {"digits": "0123456789", "hex": "abcdef", "HEX": "ABCDEF", "lower": "abcdefghijklmnopqrstuvwxyz",
               "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
# Country calling codes of one and two digits; all others have three.
_COUNTRY_CODE = re.compile(r"(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}))?")
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 200 * 365

PATTERN = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    r"|(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}([ .-])\d{3}\4\d{4}(?!\d)|(?<!\w)\+\d{8,15}(?!\d)"
    # With a country code: 8 to 15 digits in groups. +1 has ten more, so that a number after it isn't taken along.
    r"|(?<!\w)\+1[ .-]\d{3}[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<!\w)\+\d(?:(?:[ .-]|[ .-]?\(|\)[ .-]?)?\d){7,14}(?!\d)"
    r"|(?<![\w.-])(?:\d{3} \d\d|\d\d \d{3}) \d\d \d\d(?! ?\d))"
    r"|(?<![\w-])(?P<date>\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!\d)"
    r"|(?<![\w-])(?P<security>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?<!\w)(?P<account>[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?))(?!\w)"
    r"|(?<!\d)(?P<card>\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{6}(?P=gap)\d{5})|\d{13,19})(?!\d)"
    # A national number after its leading zero, which stays.
    r"|(?<![\w.,/-])0(?P<national>\d(?:[ ./-]?\d){7,9})(?!\w)"
    # A credential without quotes has a digit, as "password: forgotten" holds none.
    r"|(?i:(?:token|secret|password|passwd|api_?key)\b\s*[:=]\s*)(?:(?P<quote>[\"'])(?P<quoted>[\w/+=.-]{8,})(?=(?P=quote))"
    r"|(?P<credential>(?=[A-Za-z_/+=-]*\d)[\w/+=-]{8,}))"
    r"|(?<!\w)(?:AKIA|ASIA)(?P<key_id>[A-Z0-9]{16})(?!\w)")


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` undoes it.

    A Feistel network over two digits in mixed radix covers a few numbers more; one of those is permuted again.
    """
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)

    def noise(step: int, half: int) -> int:
        said = len(key).to_bytes(2, "big") + key + f"{kind}/{size}/{step}/{half}".encode()
        return int.from_bytes(hashlib.shake_256(said).digest(a.bit_length() // 8 + 9), "big")

    while True:
        left, right = value % a, value // a
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if step % 2:
                left = (left + sign * noise(step, right)) % a
            else:
                right = (right + sign * noise(step, left)) % b
        value = left + a * right
        if value < size:
            return value


def _symbols(text: str, alphabet: str, key: bytes, kind: str, back: bool) -> str:
    """Permute the characters of ``text`` that are in ``alphabet``, taken as one number; others stay in place."""
    number, places = 0, 0
    for c in text:
        if c in alphabet:
            number, places = number * len(alphabet) + alphabet.index(c), places + 1
    if not places:
        return text
    number, out = permute(number, len(alphabet) ** places, key, f"{kind}{places}", back), []
    for c in reversed(text):
        if c in alphabet:
            number, digit = divmod(number, len(alphabet))
            c = alphabet[digit]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _symbols(text[:-1], _CHARACTERS["digits"], key, "card", back)
    return body + luhn_digit(re.sub(r"\D", "", body))


def _phone(text: str, key: bytes, back: bool) -> str:
    head = _COUNTRY_CODE.match(text)[0]  # the country code stays, so a number has one pseudonym with and without it
    return head + _symbols(text[len(head):], _CHARACTERS["digits"], key, "phone", back)


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(x) for x in permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address", back).to_bytes(4, "big"))


def _date(text: str, key: bytes, back: bool) -> str | None:
    mark = re.search(r"\D", text)[0]
    parts = [int(x) for x in text.split(mark)]
    # Where year, month and day stand. With slashes, the day comes first only where it can't be a month.
    day_first = mark == "/" and 12 < parts[0] <= 31
    order = (0, 1, 2) if text[:4].isdigit() else (2, 1, 0) if mark == "." or day_first else (2, 0, 1)
    try:
        day = dt.date(*(parts[i] for i in order)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    late = parts[order[2]] > 12
    while True:  # until the day is as clearly a day as before, so that every order of writing can be undone
        day = permute(day, DAYS, key, "date", back)
        new = dt.date.fromordinal(FIRST_DAY + day)
        if (new.day > 12) == late:
            break
    out = dict(zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")))
    return mark.join(out[i] for i in range(3))


@cache
def _letters(block: int, kind: str) -> str:
    """The characters of one kind, such as small letters, in a block of 256: mostly those of one script. ASCII is left out."""
    return "".join(c for c in map(chr, range(max(128, block << 8), (block + 1) << 8)) if unicodedata.category(c) == kind)


def _email(text: str, key: bytes, back: bool) -> str:
    name, domain = text.split("@")
    for kind in ("lower", "upper", "digits"):
        name = _symbols(name, _CHARACTERS[kind], key, "email-" + kind, back)
    for block, kind in sorted({(ord(c) >> 8, unicodedata.category(c)) for c in name if c > "\x7f"}):
        name = _symbols(name, _letters(block, kind), key, f"email-{block}-{kind}", back)
    return f"{name}@{domain}"


def _security(text: str, key: bytes, back: bool) -> str | None:
    area, group, serial = (int(x) for x in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(number, 898 * 99 * 9999, key, "security", back), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def account_check(country: str, body: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{body}{country}00'.replace(' ', ''))) % 97:02d}"


def _account(text: str, key: bytes, back: bool) -> str | None:
    country, check, body = text[:2], text[2:4], text[4:]
    if account_check(country, body) != check:
        return None
    for kind in ("upper", "digits"):
        body = _symbols(body, _CHARACTERS[kind], key, "account-" + kind, back)
    return country + account_check(country, body) + body


def _credential(text: str, key: bytes, back: bool) -> str:
    def hexadecimal(x: str) -> bool:
        return bool(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", x))

    plain = not hexadecimal(text)
    while True:
        for kind in ("lower", "upper", "digits") if plain else ("hex", "HEX", "digits"):
            text = _symbols(text, _CHARACTERS[kind], key, "credential-" + kind, back)
        if plain != hexadecimal(text):  # else it would be undone as a hexadecimal one
            return text


_REPLACE: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": _email, "address": _address, "phone": _phone, "national": _phone, "date": _date, "card": _card,
    "security": _security, "account": _account, "quoted": _credential, "credential": _credential, "key_id": _credential}


def replace_values(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with pseudonyms, and how many values they replace; ``back`` restores the original."""
    out, end, count = [], 0, 0
    for m in PATTERN.finditer(text):
        kind = next(k for k in _REPLACE if m[k] is not None)
        new = _REPLACE[kind](m[kind], key, back)
        if new is not None:
            out += [text[end:m.start(kind)], new]
            end, count = m.end(kind), count + 1
    return ("".join([*out, text[end:]]), count) if count else (text, 0)


def pseudonymize(docs: DataFrame, key: bytes, column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``column``; all other columns and rows stay as they are.

    ``count_column`` names a column to add with the number of replaced values. A null text
    stays null and counts 0. Numbers that fail their check (a card's last digit, a day of the calendar, a part of an
    address above 255) are no personal data and stay. ``docs`` must not have a ``count_column`` yet.
    """
    if count_column in docs.columns:
        raise ValueError(f"there is a column {count_column} already")
    schema = docs.schema if count_column is None else docs.select("*").schema.add(count_column, "long")
    at = docs.columns.index(column)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, 0) if x is None else replace_values(x, key) for x in batch.column(at).to_pylist()]
            columns = [*batch.columns[:at], pa.array([x for x, _ in found], pa.string()), *batch.columns[at + 1:]]
            names = list(batch.schema.names)
            if count_column is not None:
                columns, names = [*columns, pa.array([n for _, n in found], pa.int64())], [*names, count_column]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(rewrite, schema)
