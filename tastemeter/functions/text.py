"""Text expressions: whitespace, blank checks, tokens and the English stop list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character of Unicode whitespace, as Python's str.isspace() defines it: the
# C0 controls TAB..CR, the separators FS..US, NEL, and every space, line and
# paragraph separator (category Z: no-break, en/em, ideographic spaces...).
# Java's \s matches only six of these, so the class is spelled out.
WHITESPACE = r"[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"

# Any character that is not whitespace.
NON_WHITESPACE = r"[^\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"

# Characters deleted before splitting: all but ASCII letters and whitespace.
NOT_LETTER_OR_SPACE = r"[^a-z\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"

# English stop words (the common 179-word list used by text-mining toolkits).
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're",
    "you've", "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he",
    "him", "his", "himself", "she", "she's", "her", "hers", "herself", "it", "it's",
    "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "that'll", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because",
    "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below",
    "to", "from", "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t",
    "can", "will", "just", "don", "don't", "should", "should've", "now", "d", "ll",
    "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't",
    "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't",
    "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn",
    "mustn't", "needn", "needn't", "shan", "shan't", "shouldn", "shouldn't",
    "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn", "wouldn't",
)

# Tokens shorter than this are dropped together with the stop words.
MIN_TOKEN_LENGTH = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """Not null and holding at least one non-whitespace character."""
    c = _col(c)
    return c.isNotNull() & c.rlike(NON_WHITESPACE)


def usable_text(c: str | Column, min_length: int = 11) -> Column:
    """Text that is not blank and has at least ``min_length`` code points, untrimmed."""
    c = _col(c)
    return F.coalesce(has_text(c) & (F.length(c) >= min_length), F.lit(False))


def tokens(c: str | Column) -> Column:
    """Lower-case ASCII word tokens: delete every non-letter, split on whitespace.

    Deletion joins neighbours ("good,bad" is one token "goodbad"); null or blank
    text gives an empty array.
    """
    cleaned = F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), NOT_LETTER_OR_SPACE, "")
    return F.regexp_extract_all(cleaned, F.lit("[a-z]+"), 0)


def content_tokens(tok: str | Column, stop_words=STOP_WORDS,
                   min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Tokens of at least ``min_length`` letters that are not stop words, in order."""
    stops = list(stop_words)
    return F.filter(_col(tok), lambda t: (F.length(t) >= min_length) & ~t.isin(stops))


def words(cleaned: str | Column, min_length: int = 1) -> Column:
    """Space-separated words of a cleaned text, at least ``min_length`` letters long."""
    return F.filter(F.split(_col(cleaned), " "), lambda w: F.length(w) >= min_length)


def shorten(name: str | Column, width: int = 25, keep: int = 22, marker: str = "...") -> Column:
    """Names longer than ``width`` code points become the first ``keep`` plus ``marker``."""
    name = _col(name)
    return F.when(F.length(name) > width,
                  F.concat(F.substring(name, 1, keep), F.lit(marker))).otherwise(name)
