"""Column expressions over post text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A space-separated piece that starts with '@' and has at least one more
# character is a mention; a piece that starts with lower-case 'http' is a link.
# Pieces are split on the single space only, so the leading group is either the
# start of the text or one space.
MENTION_PIECE = r"(^| )@[^ ]+"
LINK_PIECE = r"(^| )http[^ ]*"

# For ticker matching, a white-space piece that starts with 'http' or '@'
# (after lower-casing) is dropped whole.
DROPPED_PIECE = r"(^|\s)(http|@)\S*"
TICKER_RUN = "[a-z0-9]+"
WORD_RUN = "[a-z]+"


def mask_text(text: Column) -> Column:
    """Replace mentions by ``@user`` and links by ``http``.

    Equivalent to splitting on ' ' (keeping empty pieces), mapping each piece
    and joining with ' ': tabs and newlines do not split, case, hashtags and
    all other characters are kept.  Masking is idempotent and keeps the piece
    count.  NULL stays NULL.
    """
    return F.regexp_replace(F.regexp_replace(text, MENTION_PIECE, "$1@user"),
                            LINK_PIECE, "$1http")


def ticker_tokens(text: Column) -> Column:
    """Tokens used to find ticker mentions in a post.

    Lower-case, drop white-space pieces that start with 'http' or '@', then
    take the maximal runs of a-z and 0-9; everything else separates.
    """
    cleaned = F.regexp_replace(F.lower(text), DROPPED_PIECE, " ")
    return F.regexp_extract_all(cleaned, F.lit(TICKER_RUN), 0)


def symbol_tokens(symbol: Column) -> Column:
    """Tokens of a ticker symbol: runs of a-z and 0-9 of its lower-cased form.

    ``BRK.B`` gives ``[brk, b]``, ``ABC^A`` gives ``[abc, a]``.
    """
    return F.regexp_extract_all(F.lower(symbol), F.lit(TICKER_RUN), 0)


def names_clearly(text: Column, symbol: Column) -> Column:
    """Whether a text that mentions ``symbol`` surely means the stock and not a common word.

    It does when a white-space piece starts with the symbol as listed (``ABC``), or holds it
    in any case after ``$`` or ``#`` (``($abc``).  A letter or digit may not follow, and
    pieces that ``ticker_tokens`` drops do not count.
    """
    kept = F.regexp_replace(text, "(?i)" + DROPPED_PIECE, " ")
    name = F.regexp_replace(symbol, "([^A-Za-z0-9])", r"\\$1")
    ends = F.lit("(?![A-Za-z0-9])")
    found = F.regexp_like(kept, F.concat(F.lit(r"(?:^|\s)"), name, ends, F.lit("|[$#](?i:"), name, F.lit(")"), ends))
    # A pattern for each symbol is slow, and plain searches settle most texts.
    padded, lower, low = F.concat(F.lit(" "), text, F.lit(" ")), F.lower(text), F.lower(symbol)
    alone = F.contains(padded, F.concat(F.lit(" "), symbol, F.lit(" "))) & F.regexp_like(symbol, F.lit("^(?!(?i:http))[A-Za-z0-9]+$"))
    cashtag = F.contains(padded, F.concat(F.lit(" $"), symbol, F.lit(" ")))
    absent = ~(F.contains(text, symbol) | F.contains(lower, F.concat(F.lit("$"), low)) | F.contains(lower, F.concat(F.lit("#"), low)))
    return F.when(alone | cashtag, True).when(absent & ~F.contains(symbol, F.lit(" ")), False).otherwise(found)


def word_runs(text: Column) -> Column:
    """Maximal runs of a-z in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def ngrams(tokens: Column, max_n: int) -> Column:
    """All distinct runs of 1..max_n consecutive tokens, each joined by ' '.

    Tokens hold only a-z and 0-9, so after joining them with single spaces a
    run of n tokens starts at every word boundary; one zero-width look-ahead
    per n collects them all in a single regex pass over the text.
    """
    if max_n <= 1:
        return F.array_distinct(tokens)
    joined = F.array_join(tokens, " ")
    parts = [tokens]
    for n in range(2, max_n + 1):
        run = TICKER_RUN + "(?: " + TICKER_RUN + "){" + str(n - 1) + "}"
        parts.append(F.regexp_extract_all(joined, F.lit(r"(?=\b(" + run + "))"), 1))
    return F.array_distinct(F.concat(*parts))
