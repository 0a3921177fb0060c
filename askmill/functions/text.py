"""HTML stripping, text normalization and tokenization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    collate,
    concat_ws,
    length,
    lower,
    regexp_replace,
    rtrim,
    split,
    when,
)

# A tag is anything matching <[^>]+>. The second alternative captures an unclosed "<" and the rest
# of the text, and the replacement restores both. Without it, every subsequent "<" would also scan
# to the end of the input, which takes quadratic time.
_MARKUP_OR_UNCLOSED_TAG_PATTERN = r"<(?:[^>]++>|(?<=(<))([^>]*+))"

# Tab, line feed, vertical tab, form feed and carriage return.
_CONTROL_WHITESPACE_PATTERN = r"[\t-\r]"


def strip_html(html: Column) -> Column:
    """Remove HTML tags without inserting spaces. Entities and script and code text are kept."""
    return regexp_replace(html, _MARKUP_OR_UNCLOSED_TAG_PATTERN, "$1$2")


def concat_text(*parts: Column, sep: str = " ") -> Column:
    """Concatenate text columns with ``sep``, skipping nulls."""
    return concat_ws(sep, *parts)


def text_length(text: Column) -> Column:
    """Return the length in Unicode code points."""
    return length(text)


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode's default rules; plain ``lower`` depends on the executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def token_line(text: Column) -> Column:
    """Return the :func:`tokenize` tokens as a space-delimited string, or null if there are none."""
    normalized = rtrim(
        regexp_replace(lower_case(text), _CONTROL_WHITESPACE_PATTERN, " ")
    )
    return when(text.rlike(r"\S"), normalized)


def split_token_line(line: Column) -> Column:
    """Split the output of :func:`token_line` into an array of tokens."""
    return coalesce(split(line, " "), array())


def tokenize(text: Column, drop_empty: bool = False) -> Column:
    """Lowercase ``text`` and split it on each ASCII whitespace character.

    Punctuation stays attached to its token. Consecutive whitespace produces empty tokens, a proxy
    for the amount of indented code in a post, so only trailing ones are dropped unless
    ``drop_empty`` is set. Blank or null text returns an empty array.
    """
    tokens = split_token_line(token_line(text))
    return array_remove(tokens, "") if drop_empty else tokens


def is_stop_word(token: Column, stop_words: Sequence[str]) -> Column:
    """Check whether a lowercase token is in ``stop_words``, which are lowercased first."""
    return token.isin(sorted({word.lower() for word in stop_words}))


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from lowercase ``tokens``, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~is_stop_word(token, stop_words))
