"""Column expressions that parse link-list lines ``page<SEP>rank<SEP>link,link,...``.

Two field separators are supported:

* ``"tab"``: fields are cut at every TAB, so page names may contain spaces;
* ``"whitespace"``: fields are cut at runs of space, tab, LF, vertical tab, form feed or CR,
  so ``'A 1 B'`` is a valid line and a name holding a space shifts the rank field.

In both, trailing empty fields are dropped, a missing third field means no links, and later
fields are ignored.  Links are cut at commas; trailing empty pieces are dropped and inner
ones kept, so ``'B,,C'`` links to a page named ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = ("tab", "whitespace")

# Java regex class of the whitespace separators: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# A rank field: optional sign, decimal digits with an optional point, optional exponent.
RANK_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BLANK_PATTERN = rf"^{WHITESPACE_CLASS}*\z"


def _fields(line: Column, sep: str) -> Column:
    if sep == "tab":
        return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)
    if sep == "whitespace":
        run = WHITESPACE_CLASS + "+"
        return F.split(F.regexp_replace(line, run + r"\z", ""), run, -1)
    raise ValueError(f"sep must be one of {SEPARATORS}, got {sep!r}")


def split_links(field: Column) -> Column:
    """Comma-separated link names; null or empty gives ``[]``; trailing empty pieces dropped."""
    stripped = F.regexp_replace(field, r",+\z", "")
    empty = F.array().cast("array<string>")
    return F.when(field.isNull() | (stripped == F.lit("")), empty).otherwise(F.split(stripped, ",", -1))


def parse_link_line(line: Column, sep: str = "tab") -> Column:
    """Struct ``(page, rank, links, reason)`` for one line.

    ``reason`` is ``'blank'`` for an empty or all-whitespace line, ``'bad_rank'`` when the
    rank field is missing, not a decimal number or not finite, and null otherwise.  Duplicate
    pages are a property of the whole input and are judged by the caller.
    """
    fields = _fields(line, sep)
    rank_text = F.get(fields, 1)
    rank = F.when(rank_text.rlike(RANK_PATTERN), rank_text.try_cast("double"))
    finite = rank.isNotNull() & ~F.isnan(rank) & (F.abs(rank) < F.lit(float("inf")))
    reason = F.when(line.rlike(BLANK_PATTERN), F.lit("blank")).when(~finite, F.lit("bad_rank"))
    return F.struct(
        F.get(fields, 0).alias("page"),
        F.when(finite, rank).alias("rank"),
        split_links(F.get(fields, 2)).alias("links"),
        reason.alias("reason"),
    )


def format_link_line(page: Column, rank: Column, links: Column) -> Column:
    """``page<TAB>rank<TAB>link,link``; no links leaves a trailing TAB.

    Doubles are written with Java's shortest round-trip representation, so the rank reads
    back bit-identical.
    """
    return F.concat_ws("\t", page, rank.cast("string"), F.array_join(links, ","))
