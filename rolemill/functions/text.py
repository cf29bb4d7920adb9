"""Helpers for whitespace normalization, phrase matching and string arrays."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace. Spark's `trim` and Java's `\s` each cover only a subset.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"
WORD_CHARACTERS = r"\p{L}\p{Nd}_"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return strip(or_empty(text)) == ""


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first non-null, non-empty string, or null if there is none."""
    return F.coalesce(*(F.nullif(column, F.lit("")) for column in columns))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    # The pattern skips single spaces to avoid a redundant replacement between every pair of words.
    return F.regexp_replace(text, r"\s(?!(?<= )\S)\s*", " ")


def normalize_term(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace in a user-entered skill or tag for comparison."""
    return F.trim(F.regexp_replace(F.lower(text), f"{SPACE}+", " "))


def clean_list(values: Column) -> Column:
    """Strip elements and drop nulls and blanks, keeping order and duplicates. Null becomes []."""
    stripped = F.array_compact(F.transform(values, strip))
    return or_empty_list(F.array_remove(stripped, ""))


def or_empty_list(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def text_array(values: Iterable[str]) -> Column:
    """Build a constant array of one or more single-line strings, sent to Spark as one literal."""
    return F.split(F.lit("\n".join(values)), "\n")


def build_phrase_pattern(
    phrases: Sequence[str], suffixes: Sequence[str] = (), any_spacing: bool = False
) -> str:
    """Build an ASCII case-insensitive regex matching `phrases` anywhere or `suffixes` at the end.

    With `any_spacing`, the pattern matches as if `collapse_whitespace` had been applied first.
    """
    alternation = _build_alternation(phrases, any_spacing)
    if suffixes:
        end_anchor = r"(?!\s)$" if any_spacing else "$"
        alternation += f"|(?:{_build_alternation(suffixes, any_spacing)}){end_anchor}"
    prefix_classes = _prefix_char_classes([*phrases, *suffixes])
    # Match the prefix first, then use a lookbehind to test the full phrases from its start.
    return (
        f"(?i){''.join(prefix_classes)}(?<=(?={alternation}).{{{len(prefix_classes)}}})"
    )


def find_whole_phrases(text: Column, phrases: Sequence[str]) -> Column:
    """Extract distinct phrase matches that have no adjacent letter, digit or underscore.

    Any whitespace may separate a phrase's words, and matches keep their original whitespace.
    """
    # Java's lookbehind reads only half a surrogate pair unless the pattern has a non-BMP character.
    word_character = f"[{WORD_CHARACTERS}\N{MATHEMATICAL BOLD SMALL A}]"
    phrase_pattern = (
        f"({_build_alternation(phrases, any_spacing=True)})(?!{word_character})"
    )
    pattern = f"[^a-z](?={''.join(_prefix_char_classes(phrases))})(?={phrase_pattern})(?<!{word_character})"
    return F.array_distinct(
        F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(pattern))
    )


def _build_alternation(phrases: Sequence[str], any_spacing: bool) -> str:
    separator = r"\s+" if any_spacing else " "
    longest_first = sorted(phrases, key=len, reverse=True)
    return "|".join(
        separator.join(map(re.escape, phrase.split(" "))) for phrase in longest_first
    )


def _prefix_char_classes(phrases: Sequence[str]) -> list[str]:
    """Build a regex character class for each of the first few positions in the phrases.

    Java tries every alternative at every position. Testing these classes first rejects most
    positions immediately, which makes scanning long text several times faster.
    """
    chars_by_position = list(zip(*(phrase.split(" ")[0] for phrase in phrases)))[:3]
    return [
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in chars_by_position
    ]


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words. Null becomes []."""
    tokens = F.split(F.lower(or_empty(text)), f"[^{WORD_CHARACTERS}]+")
    return F.array_remove(F.array_distinct(tokens), "")
