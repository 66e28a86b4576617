"""Scalar text functions as native Spark Column expressions.

Every function here compiles to built-in expressions (no Python UDF), so it
stays inside whole-stage code generation. Values and patterns that decide
results are stated as constants below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space -- the set that
# "strip all Unicode white space" removes: tab, LF, VT, FF, CR, the four
# information separators U+001C..U+001F, space, NEL, no-break space, ogham
# space mark, U+2000..U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex character class for the same set.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_escape(literal: str) -> str:
    """Escape a literal so that Java regex matches it verbatim."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in literal)


def strip_text(c) -> Column:
    """Remove every leading and trailing Unicode white-space character."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_spaces(c) -> Column:
    """Remove leading and trailing ASCII spaces only (SQL ``trim``)."""
    return F.trim(_col(c))


def join_texts(arr) -> Column:
    """Join stripped texts with newlines; leading empty texts vanish, later ones stay."""
    stripped = F.transform(_col(arr), lambda x: strip_text(x))
    first = F.array_position(F.transform(stripped, lambda x: x != F.lit("")), True)
    return (F.when(_col(arr).isNull(), F.lit(None).cast("string"))
            .when(first == 0, F.lit(""))
            .otherwise(F.array_join(F.slice(stripped, first.cast("int"), F.size(stripped)), "\n")))


def split_pick(c, delimiter: str, indexes: Sequence[int], join_char: str = "") -> Column:
    """Split on a literal delimiter, pick 0-based (or negative, from the end) positions,
    strip each piece and put ``join_char`` before each; an index out of range adds
    only ``join_char``."""
    if delimiter == "":
        raise ValueError("split_pick needs a non-empty delimiter")
    parts = F.split(_col(c), regex_escape(delimiter), -1)
    picked = []
    for i in indexes:
        i = int(i)
        idx = F.lit(i) if i >= 0 else F.size(parts) + F.lit(i)
        piece = F.coalesce(strip_text(F.get(parts, idx)), F.lit(""))
        picked.append(F.lit(join_char))
        picked.append(piece)
    out = F.concat(*picked) if picked else F.lit("")
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(out)


def java_regex(pattern: str) -> str:
    """A Python-style pattern for Java: ``(?U)`` gives ``\\s``, ``\\w`` and ``\\d`` their Unicode meaning."""
    return "(?U)" + pattern


def remove_patterns(c, patterns: Sequence[str], extra: str = "") -> Column:
    """Delete every match of the alternation of ``patterns``, then of ``extra``."""
    out = _col(c)
    alternation = "|".join(p for p in patterns)
    if alternation:
        out = F.regexp_replace(out, java_regex(alternation), "")
    if extra:
        out = F.regexp_replace(out, java_regex(extra), "")
    return out


def ascii_only(c) -> Column:
    """Delete every character outside code points 0..127."""
    return F.regexp_replace(_col(c), "[^\\x00-\\x7F]", "")


def reformat_date(c, input_formats: Sequence[str], output_format: str) -> Column:
    """Parse with the first input format that matches the whole text; print in ``output_format``."""
    parsed = F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(fmt)) for fmt in input_formats])
    return F.date_format(parsed, output_format)


def date_token(c) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(_col(c), " ", 1)


PLAIN_DIGITS = "\\A[0-9]+\\z"
SIGNED_DIGITS = "\\A[+-]?[0-9]+\\z"


def plain_integer(c, signed: bool = False) -> Column:
    """BIGINT value of text made only of decimal digits (optionally signed), else NULL."""
    rx = SIGNED_DIGITS if signed else PLAIN_DIGITS
    return F.when(_col(c).rlike(rx), _col(c).try_cast("bigint"))


def scale_thousands(c, signed: bool = True) -> Column:
    """Integer text in thousands to units (x1000); anything else, or overflow, is NULL."""
    return F.try_multiply(plain_integer(c, signed=signed), F.lit(1000).cast("bigint"))


def plain_decimal(c, precision: int = 20, scale: int = 4) -> Column:
    """DECIMAL value of a plain decimal number (digits with an optional point and sign), else NULL."""
    return F.when(_col(c).rlike("\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z"),
                  _col(c).try_cast(f"decimal({precision},{scale})"))


def normalize_symbol(c) -> Column:
    """Issuer symbol as a lookup key: white space stripped at both ends, upper-cased."""
    return F.upper(strip_text(c))
