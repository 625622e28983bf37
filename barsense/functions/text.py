"""Text normalisation for lexicon scoring, as native regular-expression expressions.

Java's ``\\w`` and ``\\s`` are ASCII-only, so the classes are spelled out with
Unicode properties: a word character is a letter, a number or ``_``; white
space is any Unicode white space (plus the ASCII separators U+001C-U+001F).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsense.functions.numeric import col_of

WORD = r"[\p{L}\p{N}_]"
SPACE = r"[\s\x{1C}-\x{1F}]"

# Negation words that flip a token's valence when among the three tokens before it
# (apostrophes are removed by cleaning, so contractions appear without them).
NEGATORS = ["not", "no", "never", "dont", "isnt", "cant", "wont", "didnt", "doesnt", "nothing"]
NEGATION_FACTOR = -0.74
NEGATION_SCOPE = 3


def clean_text(text: Column | str) -> Column:
    """Normalised post text.

    In order: null becomes empty; links (``http``/``www`` followed by
    non-space characters) and ``@mentions`` are removed; the ``#`` of a tag
    is dropped; white-space runs become one space; every character other
    than a letter, number, ``_``, space or ``.!?`` is deleted; both ends are
    trimmed.  Case is kept and double spaces next to deleted characters
    survive.
    """
    s = F.coalesce(col_of(text), F.lit(""))
    s = F.regexp_replace(s, r"(?U)(?:http|www)[^\s\x{1C}-\x{1F}]+", "")
    s = F.regexp_replace(s, r"@" + WORD + "+", "")
    s = F.regexp_replace(s, r"#(?=" + WORD + ")", "")
    s = F.regexp_replace(s, r"(?U)" + SPACE + "+", " ")
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}_\s.!?]", "")
    return F.trim(s)


def tokens(clean: Column | str) -> Column:
    """Lower-cased tokens of cleaned text: split on spaces, ``.!?`` stripped from both ends, empties dropped."""
    parts = F.split(F.lower(col_of(clean)), " ")
    stripped = F.transform(parts, lambda t: F.btrim(t, F.lit(".!?")))
    return F.filter(stripped, lambda t: t != F.lit(""))


def negator_flags(toks: Column) -> Column:
    """Per token: is it a negation word."""
    negators = F.array(*[F.lit(w) for w in NEGATORS])
    return F.transform(toks, lambda t: F.array_contains(negators, t))


def negated_tokens(toks: Column, flags: Column) -> Column:
    """Array of ``(tok, negated)``: ``negated`` when one of the three tokens before is a negator.

    ``toks`` and ``flags`` (from :func:`negator_flags`) must be plain column
    references: the lambda indexes into ``flags`` for every token, so an
    expression there would be re-evaluated per token.
    """

    def mark(t, i):
        before = [F.coalesce(F.when(i >= k, F.try_element_at(flags, i - F.lit(k - 1))), F.lit(False))
                  for k in range(1, NEGATION_SCOPE + 1)]
        negated = before[0]
        for b in before[1:]:
            negated = negated | b
        return F.struct(t.alias("tok"), negated.alias("negated"))

    return F.transform(toks, mark)
