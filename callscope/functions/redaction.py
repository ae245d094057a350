"""Regex redaction of personal data, as JVM-side column expressions.

The five rules run in order, each on the previous rule's output, and every
leftmost non-overlapping match is replaced.  ``(?U)`` makes ``\\d`` and ``\\s``
Unicode-aware, as they are in Python's ``re``; other character classes match
as written.  Java counts the marks that follow an emoji or a letter as part of
a word, so a word edge is spelled out by letters, numbers and the underscore.  Known gaps are kept on purpose: a phone number's
leading ``(`` or ``+`` survives, card numbers with separators pass, and IP
octets are not range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The redaction rules: placeholder and pattern, in the order they are applied.  Each pattern first
# looks at the next sign, so that the costly word edge is tried only where a match can start.
PII_RULES = [
    ("EMAIL", r"(?=[A-Za-z0-9._%+-])\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"),
    ("PHONE", r"(?=[\d+(])\b(?:\+?1[-.\s]?)?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\b"),
    ("SSN", r"(?=\d)\b\d{3}-\d{2}-\d{4}\b"),
    ("CREDIT_CARD", r"(?=[3-6])\b(?:4[0-9]{12}(?:[0-9]{3})?|5[1-5][0-9]{14}|3[47][0-9]{13}|6(?:011|5[0-9]{2})[0-9]{12})\b"),
    ("IP_ADDRESS", r"(?=\d)\b(?:\d{1,3}\.){3}\d{1,3}\b"),
]

PII_KINDS = [kind for kind, _ in PII_RULES]


WORD_EDGE = r"(?:(?<=[\p{L}\p{N}_])(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_]))"
# Signs that Java takes for parts of words and letters, numbers and the underscore leave out, or the
# other way round: marks, joiners, fractions and other numbers, ties, and letters in circles or squares.
# Only texts with such a sign need the spelled-out edge, which takes more than twice the time.
ODD_SIGNS = (r"[\p{M}\p{Cf}\p{No}\p{Nl}\x{203F}\x{2040}\x{2054}\x{FE33}\x{FE34}\x{FE4D}-\x{FE4F}\x{FF3F}"
             r"\x{24B6}-\x{24E9}\x{1F130}-\x{1F189}]")


def java_pattern(pattern: str, odd_signs: bool = True) -> str:
    """The pattern with Unicode-aware classes and word edges, as Java's regex engine needs.

    For texts without ``ODD_SIGNS``, Java's own word edge gives the same matches.
    """
    return "(?U)" + (pattern.replace(r"\b", WORD_EDGE) if odd_signs else pattern)


def placeholder(kind: str) -> str:
    return f"[{kind}]"


# Every rule after the first needs a digit to match, and the first needs an
# '@'; texts without them skip those rules, which leaves them unchanged.
ANY_DIGIT = r"(?U)\d"


def redact_pii(c: Column) -> Column:
    """Apply the five rules in order; NULL stays NULL."""
    (first_kind, first_pattern), *rest = PII_RULES
    out = F.when(c.contains("@"),
                 F.regexp_replace(c, java_pattern(first_pattern), placeholder(first_kind))).otherwise(c)
    chained = out
    for kind, pattern in rest:
        chained = F.regexp_replace(chained, java_pattern(pattern), placeholder(kind))
    return F.when(c.rlike(ANY_DIGIT), chained).otherwise(out)


def was_redacted(original: Column, redacted: Column) -> Column:
    """True when redaction changed the text; NULL or '' input gives false."""
    return F.coalesce(original != redacted, F.lit(False))
