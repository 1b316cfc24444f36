"""Text cleaning and surrogate key generation."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

# Words are delimited by ASCII whitespace and punctuation, except apostrophe, backtick and '='.
WORD_DELIMITERS = frozenset(string.whitespace + string.punctuation) - frozenset("'`=")


def literal(value: str | bool) -> str:
    """Format a string or boolean as a SQL literal."""
    if isinstance(value, bool):
        return str(value).lower()
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(value: str, choices: Iterable[str | bool]) -> str:
    return f"{value} IN ({', '.join(map(literal, choices))})"


def blank_to_null(text: str, normalize: Callable[[str], str] = str) -> str:
    """Trim spaces (but no other whitespace), then return null if the result is empty or apply ``normalize`` if not."""
    return f"if(trim({text}) = '', NULL, {normalize(f'trim({text})')})"


def placeholder_to_null(
    text: str, placeholders: Iterable[str], normalize: Callable[[str], str] = str
) -> str:
    """Like `blank_to_null`, but also nulls case-insensitive matches of ``placeholders``, which must be uppercase."""
    return f"if({is_one_of(f'upper(trim({text}))', ['', *placeholders])}, NULL, {normalize(f'trim({text})')})"


def _character_class(characters: Iterable[str]) -> str:
    """Build a regex character class body. Java matches explicit lists much faster than ranges or named classes."""
    return "".join(rf"\x{ord(character):02x}" for character in sorted(characters))


def title_case(text: str) -> str:
    """Capitalize every word. Unlike ``initcap``, this also splits on punctuation: ``CAR/VAN`` becomes ``Car/Van``."""
    delimiters = _character_class(WORD_DELIMITERS)
    words = f"regexp_extract_all(lower({text}), r'[^{delimiters}]+[{delimiters}]*|[{delimiters}]+', 0)"
    fallback = f"array_join(transform({words}, word -> concat(upper(substr(word, 1, 1)), substr(word, 2))), '')"
    # Fast path: for ASCII letters and spaces, initcap gives the same result and is several times faster.
    return rf"if({text} RLIKE r'\A[A-Za-z ]*+\z', initcap({text}), {fallback})"


def surrogate_key(*natural_key: str) -> str:
    """Return the hex MD5 hash of a natural key, which is deterministic across runs and needs no coordination."""
    parts = ", '|', ".join(f"cast({part} AS string)" for part in natural_key)
    return f"md5(concat({parts}))"


def text_template(text: str) -> str:
    """Lowercase text, mask numbers and normalize whitespace so that boilerplate responses compare equal."""
    return rf"trim(regexp_replace(regexp_replace(lower({text}), '[0-9]+', '#'), r'\s+', ' '))"


def distinct_words(text: str) -> str:
    """Tokenize text into distinct lowercase words, in any Unicode script."""
    return rf"array_distinct(regexp_extract_all(lower({text}), r'\p{{L}}+', 0))"
