"""Text cleaning expressions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character that Unicode counts as white space, no-break spaces included.
WHITE_SPACE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# Java regex with UNICODE_CHARACTER_CLASS: \s also matches no-break and other Unicode spaces.
_SPACE_RUN = r"(?U)\s+"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Trim white space at both ends, no-break spaces included; inner text is kept."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def collapse_spaces(c: Column | str) -> Column:
    """Trim, and make each inner run of white space (no-break spaces included) one space."""
    return F.regexp_replace(trim_unicode(c), _SPACE_RUN, " ")


def blank_to_null(c: Column | str) -> Column:
    """NULL for null, empty or all-space text, else the trimmed text."""
    t = trim_unicode(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


# Colour words deleted from collection labels, as whole case-sensitive words.
COLOUR_WORDS = ("GREY", "BEIGE", "GREEN", "BLUE", "BEJ")
# Stock suffixes removed once from the end of a collection label.
STOCK_SUFFIXES = ("_K", "_M")


def clean_collection(c: Column | str, suffixes=STOCK_SUFFIXES, stop_words=COLOUR_WORDS) -> Column:
    """Clean a collection label.

    In order: remove one trailing stock suffix; remove one trailing '.'; delete whole colour
    words (a word is bounded by the ends or by characters other than Unicode letters, digits
    and underscore); trim. Inner double spaces are kept. Only labels with such an end or word go
    through the regular expressions, which take most of the time.
    """
    label = col_(c)
    end_re = r"\.?(" + "|".join(suffixes) + r")\z|\.\z"
    words_re = r"(?<![\p{L}\p{Nd}_])(" + "|".join(stop_words) + r")(?![\p{L}\p{Nd}_])"
    ended = reduce(or_, (label.endswith(end) for end in (".", *suffixes)))
    x = F.when(ended, F.regexp_replace(label, end_re, "")).otherwise(label)
    coloured = reduce(or_, map(label.contains, stop_words), F.lit(False))
    return trim_unicode(F.when(coloured, F.regexp_replace(x, words_re, "")).otherwise(x))


def code_letters(c: Column | str) -> Column:
    """All ASCII letters of a code, joined in order ('AB12-c034' -> 'ABc')."""
    return F.regexp_replace(col_(c), "[^A-Za-z]", "")


def code_numbers(c: Column | str) -> Column:
    """Digit runs of a code joined by '_', leading zeros kept ('AB12-c034' -> '12_034')."""
    return F.array_join(F.regexp_extract_all(col_(c), F.lit("([0-9]+)"), 1), "_")


def plant_of(source_file: Column | str) -> Column:
    """Text of a workbook name before the first '-'."""
    return F.substring_index(col_(source_file), "-", 1)


LISTED_LOOMS = tuple(f"T{i:02d}" for i in range(1, 36))


def is_listed_loom(machine: Column | str, looms=LISTED_LOOMS) -> Column:
    """True when the machine text is exactly one of the listed looms (T01..T35); never NULL."""
    return F.coalesce(listed_loom_filter(machine, looms), F.lit(False))


def listed_loom_filter(machine: Column | str, looms=LISTED_LOOMS) -> Column:
    """The same test as a plain IN list, for ``where``: the scan can push it down to Parquet."""
    return col_(machine).isin(list(looms))
