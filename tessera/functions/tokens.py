"""Tokenizer expressions for the two word-count semantics.

*Whitespace tokens* are maximal runs of characters other than space, tab, LF, CR and form
feed.  Vertical tab, no-break space and ideographic space are word characters.  Nothing is
case-folded, stripped of punctuation or Unicode-normalised.

*Space tokens* follow the rules of Java's ``String.split(" ")`` applied line by line:
a value is cut into lines at LF, CR or CRLF (a final terminator adds no line); trailing
spaces of a line are dropped; the rest is split at every single U+0020, keeping empty
pieces.  So ``''`` gives ``['']``, ``'   '`` gives ``[]`` and ``' a'`` gives ``['', 'a']``.

All functions return plain Spark column expressions, so tokenizing stays inside the JVM and
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separator characters of whitespace tokenization, as a Java regex class body:
# space, tab, line feed, carriage return, form feed.
WHITESPACE_SEPARATORS = r" \t\n\r\f"
WORD_PATTERN = rf"[^{WHITESPACE_SEPARATORS}]+"
SEPARATOR_RUN = rf"[{WHITESPACE_SEPARATORS}]+"

# Line terminators for space tokenization: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of whitespace tokens of ``text`` in order; null for a null value."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def whitespace_pieces(text: Column | str) -> Column:
    """Pieces between separator runs, possibly with empty strings at the ends.

    Cheaper than :func:`whitespace_tokens` (one ``split``); callers that only count words
    explode it and drop the empty pieces.
    """
    return F.split(_col(text), SEPARATOR_RUN, -1)


def _space_split_line(line: Column) -> Column:
    """Space tokens of one line that holds no line terminator."""
    stripped = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def text_lines(text: Column | str) -> Column:
    """Lines of ``text`` cut at LF, CR or CRLF; a final terminator adds no line."""
    t = _col(text)
    pieces = F.split(t, LINE_BREAK, -1)
    return F.when(t.rlike(r"[\r\n]\z"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def space_tokens(text: Column | str) -> Column:
    """Array of space tokens of ``text`` across its lines, in order; null for a null value.

    Values without a line terminator (nearly all) take the single-line branch; only
    multi-line values pay for the per-line higher-order function.
    """
    t = _col(text)
    multi = F.flatten(F.transform(text_lines(t), _space_split_line))
    return F.when(t.rlike(r"[\r\n]"), multi).otherwise(_space_split_line(t))
