"""Text preparation for the encoder: lower-casing and token limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The command placeholders of the rule catalogue; each stays one token.
PLACEHOLDERS = ("{open}", "{close}", "{set_up}", "{set_down}", "{set}", "{set_min}", "{set_max}", "{NUM}")

MAX_TOKENS = 512


def _token_pattern(placeholders: tuple[str, ...]) -> str:
    # Longest placeholders first so that alternation never stops at a prefix;
    # any other single character (line breaks included) is its own token.
    alts = sorted({p.lower() for p in placeholders}, key=len, reverse=True)
    escaped = "|".join(a.replace("{", r"\{").replace("}", r"\}") for a in alts)
    return f"(?s)(?:{escaped}|.)"


def text_tokens(
    c: str | Column,
    max_tokens: int | None = MAX_TOKENS,
    keep_placeholders: bool = True,
    placeholders: tuple[str, ...] = PLACEHOLDERS,
) -> Column:
    """Lower-case a text and split it into at most ``max_tokens`` tokens (all when None).

    Chinese text has no spaces to split on, so a token is one character
    (white space included) unless it is one of the placeholders.
    """
    lowered = F.lower(F.col(c) if isinstance(c, str) else c)
    pattern = _token_pattern(placeholders) if keep_placeholders else "(?s)."
    tokens = F.regexp_extract_all(lowered, F.lit(pattern), 0)
    return tokens if max_tokens is None else F.slice(tokens, 1, max_tokens)
