"""Text cleanup expressions, all JVM-side (no Python per row)."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters whose plain-ASCII transliteration is more than one letter or
# is not their canonical decomposition (these have no combining-mark form).
SPECIAL_LATIN = {
    "ß": "ss", "ẞ": "SS", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe",
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
    "Ł": "L", "ł": "l", "Þ": "TH", "þ": "th", "Ħ": "H", "ħ": "h",
    "ı": "i", "Ŧ": "T", "ŧ": "t", "Ŀ": "L", "ŀ": "l",
}


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Single-letter fold table built by rule from the Latin Unicode blocks.

    Every letter in Latin-1 Supplement and Latin Extended-A/B/Additional whose canonical
    decomposition starts with an ASCII letter maps to that letter; the few
    letters without such a decomposition come from ``SPECIAL_LATIN``.
    """
    src, dst, multi = [], [], {}
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        if ch in SPECIAL_LATIN:
            plain = SPECIAL_LATIN[ch]
        else:
            base = unicodedata.normalize("NFD", ch)[0]
            if not (base.isascii() and base.isalpha()):
                continue
            plain = base
        if len(plain) == 1:
            src.append(ch)
            dst.append(plain)
        else:
            multi[ch] = plain
    return "".join(src), "".join(dst), multi


def ascii_fold(col: Column) -> Column:
    """Replace accented and special Latin letters by plain ASCII.

    ``ã``->``a``, ``Ê``->``E``, ``ß``->``ss``; case, blanks and every other
    character are kept; null stays null.
    """
    src, dst, multi = _fold_tables()
    # Accents written as characters of their own; in other scripts such marks are letters.
    out = F.regexp_replace(col, r"(?<=\p{IsLatin}\p{Mn}{0,9})\p{Mn}", "")
    for ch, plain in multi.items():
        out = F.replace(out, F.lit(ch), F.lit(plain))
    return F.translate(out, src, dst)


def title_after_non_letter(col: Column) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the rest.

    ``la_cuisine`` gives ``La_Cuisine`` and ``not found`` gives ``Not Found``
    (the usual "title" casing of scripting languages, where ``_`` and digits
    also start a word).
    """
    pieces = F.split(col, r"(?<=[^\p{L}])")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                               F.lower(F.substring(p, 2, 1 << 30)))),
        "")


def words_capitalized(col: Column) -> Column:
    """Each blank-separated word with its first letter upper-case, rest lower."""
    return F.initcap(col)


def is_ascii_digits(col: Column) -> Column:
    """True when the value is a non-empty string of ASCII digits 0-9 only."""
    return col.rlike(r"\A[0-9]+\z")


def blank_to_null(col: Column) -> Column:
    """Null for null or empty text, the text otherwise."""
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)


def short_id(text: Column) -> Column:
    """An id as bytes: 16 for 32 lower-case hex digits, more for any other text.

    Different texts have different bytes, and :func:`long_id` gives the text back.
    Hex ids hardly compress, so rows that carry several are much lighter this way.
    """
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(
        F.concat(F.lit(bytearray(17)), text.cast("binary")))


def long_id(short: Column) -> Column:
    """The text of which :func:`short_id` made these bytes."""
    other = F.substring(short, 18, 2 ** 31 - 1).cast("string")
    return F.when(F.length(short) == 16, F.lower(F.hex(short))).otherwise(other)
