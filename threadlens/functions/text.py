"""Column expressions for comment text.  Everything here runs inside the JVM.

Python's ``str.split()`` and ``re`` disagree with Java's defaults on what white space is,
so the patterns below spell the classes out: white space is the Unicode White_Space
property plus the four information separators U+001C..U+001F, exactly the characters
``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions (Java syntax), passed as literals.
WHITE = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = rf"[{WHITE}]"                     # one white-space character
TOKEN = rf"[^{WHITE}]+"                   # a maximal run of non-white-space
URL = rf"[^\n]http[^{WHITE}]+"            # a URL together with the character before it
HTML_ENTITY = r"&[^\n]*?;"                # '&' and a later ';' on the same line
URL_AFTER_SPACE = rf"{SPACE}https?:"      # a URL that survived stripping
CAPITAL = r"\p{IsUppercase}"
ASCII_PUNCT = r"\p{Punct}"                # the 32 ASCII punctuation characters
EDGE_PUNCT = r"^\p{Punct}+|\p{Punct}+$"
_UPPER = r"\p{IsUppercase}\p{Lt}"         # upper- or title-case letters
_LOWER = r"\p{IsLowercase}"
_CASED = rf"{_UPPER}{_LOWER}"

DELETED_BODY = "[deleted]"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_deleted(body: str | Column) -> Column:
    """'' for a NULL body or exactly '[deleted]'; any other body unchanged."""
    b = _c(body)
    return F.when(b.isNull() | (b == F.lit(DELETED_BODY)), F.lit("")).otherwise(b)


def strip_urls(text: str | Column) -> Column:
    """Replace each 'http' run, together with the character before it, by one space.

    A URL at the very start of the text or right after a newline has no eligible
    preceding character and is kept.
    """
    return F.regexp_replace(_c(text), F.lit(URL), F.lit(" "))


def clean_text(body: str | Column) -> Column:
    """Blanked and URL-stripped text that every text statistic reads."""
    return strip_urls(blank_deleted(body))


def tokens(text: str | Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_c(text), F.lit(TOKEN), 0)


def count_matches(text: str | Column, pattern: str) -> Column:
    return F.regexp_count(_c(text), F.lit(pattern)).cast("bigint")


def is_upper_token(t: Column) -> Column:
    """``str.isupper``: an upper-case letter and no lower- or title-case letter."""
    return t.rlike(CAPITAL) & ~t.rlike(rf"[{_LOWER}\p{{Lt}}]")


def is_title_token(t: Column) -> Column:
    """``str.istitle``: cased, upper/title letters only at word starts, lower ones only after cased."""
    return (t.rlike(rf"[{_CASED}]")
            & ~t.rlike(rf"[{_CASED}][{_UPPER}]")
            & ~t.rlike(rf"(^|[^{_CASED}]){_LOWER}"))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as double; ``default`` when ``den`` is 0."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def lexicon_words(text: str | Column) -> Column:
    """Lower-cased tokens with leading and trailing ASCII punctuation removed; empties dropped."""
    cleaned = F.transform(tokens(text), lambda t: F.regexp_replace(F.lower(t), F.lit(EDGE_PUNCT), F.lit("")))
    return F.filter(cleaned, lambda w: w != F.lit(""))


def normalise_lexicon_word(word: str | Column) -> Column:
    return F.regexp_replace(F.lower(_c(word)), F.lit(EDGE_PUNCT), F.lit(""))


def tagger_words(text: str | Column) -> Column:
    """Pieces between U+0020 spaces with every ASCII punctuation character removed, lower-cased."""
    pieces = F.split(_c(text), " ", -1)
    stripped = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, F.lit(ASCII_PUNCT), F.lit(""))))
    return F.filter(stripped, lambda w: w != F.lit(""))
