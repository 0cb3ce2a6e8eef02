"""Text normalization and keyword lists for catalog text and logged requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation folded to ASCII before non-printable characters are dropped:
# left/right double quotes, left/right single quotes, en dash, em dash.
_FOLD_FROM = "\u201c\u201d\u2018\u2019\u2013\u2014"
_FOLD_TO = "\"\"''--"
ELLIPSIS = "\u2026"
NO_BREAK_SPACE = "\u00a0"

# Not printable: control, format, surrogate, private-use and unassigned
# characters, and separators other than the ordinary space; newline and tab stay.
NON_PRINTABLE = "[\\p{C}\\p{Z}&&[^ \\n\\t]]"

# Request intents, in priority order, each with its keywords (substring match).
INTENT_KEYWORDS = (
    ("events", ("event", "happening", "outcome")),
    ("markets", ("market", "betting", "odds", "price", "prediction")),
    ("trending", ("trending", "popular", "hot", "most traded", "high volume")),
    ("recent", ("recent", "latest", "new", "today", "current", "active")),
    ("search", ("search", "find", "looking for", "about")),
)

# Request topics, in priority order; the first one found in the text wins.
TOPICS = ("crypto", "cryptocurrency", "bitcoin", "ethereum", "btc", "eth",
          "politics", "election", "political", "vote", "candidate", "trump", "biden",
          "sports", "game", "match", "team", "player", "nfl", "nba", "soccer",
          "weather", "climate", "ai", "tech", "technology", "stock", "finance")

# Words that mark a request as asking for active items only.
ACTIVE_WORDS = ("active", "current", "ongoing")

# A result count: digits at a word boundary, then event(s), market(s), result(s) or item(s).
LIMIT_PATTERN = r"\b([0-9]+)\s*(?:events?|markets?|results?|items?)\b"


def clean(c) -> Column:
    """Fold curly quotes, dashes, ellipsis and no-break space; drop non-printable characters."""
    col = F.col(c) if isinstance(c, str) else c
    folded = F.translate(col, _FOLD_FROM, _FOLD_TO)
    folded = F.replace(folded, F.lit(ELLIPSIS), F.lit("..."))
    folded = F.replace(folded, F.lit(NO_BREAK_SPACE), F.lit(" "))
    return F.regexp_replace(folded, NON_PRINTABLE, "")


def strip_space(c: Column) -> Column:
    """Trim white space (including Unicode spaces) at both ends."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def request_text(query_col="query") -> Column:
    """A logged request as matched: NULL as empty, cleaned, trimmed, lower-cased."""
    q = F.col(query_col) if isinstance(query_col, str) else query_col
    return F.lower(strip_space(clean(F.coalesce(q, F.lit("")))))


def contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def first_match(text: Column, words) -> Column:
    """The first of ``words`` (in order) that ``text`` contains, else NULL."""
    expr = F.lit(None).cast("string")
    for w in reversed(words):
        expr = F.when(text.contains(w), F.lit(w)).otherwise(expr)
    return expr
