"""Word-frequency operators: tokenize, count, compare tokenizations, rank words.

Counting is ``explode`` followed by a grouped ``count``: Spark runs a partial aggregate on
each map task before the shuffle, so even the most frequent word (and the largest file)
crosses the network as at most one row per task.  Counts are ``bigint``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import space_tokens, whitespace_pieces, whitespace_tokens
from tessera.operators.joins import frequent_keys, look_up

MODES = ("whitespace", "space")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def token_array(text: Column | str, mode: str = "whitespace") -> Column:
    """The token array of ``text`` under ``mode`` ('whitespace' or 'space')."""
    _check_mode(mode)
    return whitespace_tokens(text) if mode == "whitespace" else space_tokens(text)


def tokenize(
    df: DataFrame,
    text_col: str = "line",
    mode: str = "whitespace",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``.

    Rows with a null text or no tokens give no rows.
    """
    arr = token_array(text_col, mode)
    return df.select(*keep, F.posexplode(arr).alias("pos", "word"))


def words(df: DataFrame, text_col: str = "line", mode: str = "whitespace", keep: Sequence[str] = ()) -> DataFrame:
    """Token occurrences without positions: ``keep`` columns and ``word``.

    The whitespace path splits at separator runs and drops the empty end pieces, which is
    cheaper than extracting every match.
    """
    _check_mode(mode)
    if mode == "whitespace":
        return df.select(*keep, F.explode(whitespace_pieces(text_col)).alias("word")).where(
            F.col("word") != F.lit("")
        )
    return df.select(*keep, F.explode(space_tokens(text_col)).alias("word"))


def word_count(df: DataFrame, text_col: str = "line", mode: str = "whitespace") -> DataFrame:
    """``(word string, n bigint)``: occurrences of every distinct token."""
    return words(df, text_col, mode).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(
    df: DataFrame, keys: Sequence[str], text_col: str = "line", mode: str = "whitespace"
) -> DataFrame:
    """Occurrences per ``keys`` and word, e.g. per source file."""
    return words(df, text_col, mode, keep=keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def distinct_lines(df: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Take each record id once; re-delivered copies of a line are identical rows."""
    return df.dropDuplicates([id_col])


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``(position int, word, n)``.

    Ties on ``n`` are broken by the word's UTF-8 bytes, which is Spark's default string
    order.  ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task, so no full sort happens.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "n")


def mode_difference(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Words whose whitespace and space counts differ: ``(word, n_ws, n_sp)``.

    Both tokenizations are produced in one scan and counted in one aggregation, tagged by
    mode, so the input is read and shuffled once.
    """
    tagged = df.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("ws"), whitespace_tokens(text_col).alias("toks")),
                F.struct(F.lit(0).alias("ws"), space_tokens(text_col).alias("toks")),
            )
        ).alias("m")
    ).select(F.col("m.ws").alias("ws"), F.explode("m.toks").alias("word"))
    counts = tagged.groupBy("word").agg(
        F.sum("ws").cast("bigint").alias("n_ws"),
        F.sum(1 - F.col("ws")).cast("bigint").alias("n_sp"),
    )
    return counts.where(F.col("n_ws") != F.col("n_sp"))


def token_totals(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Whole-table totals for both tokenizations in one row.

    ``rows, null_lines, ws_tokens, ws_distinct, sp_tokens, sp_distinct, sp_empty``.  Lines are
    tokenized once: totals and distinct counts both come from the counts by ``(mode, word)``.
    """
    t = F.col(text_col)
    row_totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_lines"),
    )
    pairs = (
        df.select(
            F.explode(
                F.array(
                    F.struct(F.lit("ws").alias("mode"), whitespace_tokens(t).alias("toks")),
                    F.struct(F.lit("sp").alias("mode"), space_tokens(t).alias("toks")),
                )
            ).alias("m")
        )
        .select(F.col("m.mode").alias("mode"), F.explode("m.toks").alias("word"))
        .groupBy("mode", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tokens = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    distinct = pairs.agg(
        tokens(F.col("mode") == "ws").alias("ws_tokens"),
        tokens(F.col("mode") == "sp").alias("sp_tokens"),
        F.count_if(F.col("mode") == "ws").alias("ws_distinct"),
        F.count_if(F.col("mode") == "sp").alias("sp_distinct"),
        tokens((F.col("mode") == "sp") & (F.col("word") == "")).alias("sp_empty"),
    )
    both = row_totals.unionByName(distinct, allowMissingColumns=True)
    names = ["rows", "null_lines", "ws_tokens", "ws_distinct", "sp_tokens", "sp_distinct", "sp_empty"]
    return both.agg(*[F.max(c).cast("bigint").alias(c) for c in names])


def file_token_stats(df: DataFrame, file_col: str = "file_path", text_col: str = "line") -> DataFrame:
    """Per file: ``lines, null_lines, tokens, distinct_words``.

    Tokens and distinct words both come from the counts by ``(file, word)``, so the hot file's words are spread over all reducers.
    """
    t = F.col(text_col)
    per_file = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(t.isNull()).alias("null_lines"),
    )
    distinct = (
        word_count_by(df, [file_col], text_col)
        .groupBy(file_col)
        .agg(F.count(F.lit(1)).alias("distinct_words"), F.sum("n").alias("tokens"))
    )
    return per_file.join(distinct, file_col, "left").select(
        file_col,
        "lines",
        "null_lines",
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def keywords(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic words of every group: ``(group, position, word, n, files, score)``.

    ``counts`` holds ``(group, word, n)``, one row per group and word; it is read several times, so
    store it before.  The score is ``n * ln(groups / groups with the word)``, rounded to six places;
    equal scores go by the word's UTF-8 bytes.  Each task first ranks the rows it has, so of a group
    of any size at most ``k`` rows per task meet in one.
    """
    groups = counts.select(group).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    frequent = frequent_keys(spread.withColumnRenamed("files", "n"), "word", counts.count())
    scored = look_up(counts, spread, "word", frequent)
    score = F.round(F.col("n") * F.log(F.lit(float(groups)) / F.col("files")), 6)
    order = Window.partitionBy(group).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("score", score).withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= k).select(group, "position", "word", "n", "files", "score")


def word_pairs(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Words that directly follow each other within a text, counted: ``(first, second, n)``."""
    found = df.select(whitespace_tokens(text_col).alias("words")).where(F.size("words") > 1)
    steps = F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first"), F.expr("slice(words, 2, size(words) - 1)").alias("second"))
    pairs = found.select(F.explode(steps).alias("pair")).select("pair.first", "pair.second")
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def associated_pairs(pairs: DataFrame, least_score: float) -> DataFrame:
    """Pairs that occur twice or more and far more often than chance would have it: ``(first, second, n, score)``.

    ``pairs`` holds ``(first, second, n)``, one row per pair; it is read several times, so store it
    before.  The score is the log-likelihood ratio of the pair's two-by-two table of counts.  Totals of
    very frequent words are sent to all tasks, so no task gets all pairs of such a word.
    """
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    distinct = pairs.count()
    scored = pairs.where("n >= 2")
    for side, name in (("first", "row"), ("second", "col")):
        totals = pairs.groupBy(side).agg(F.sum("n").alias(name), F.count(F.lit(1)).alias("n"))
        scored = look_up(scored, totals.drop("n"), side, frequent_keys(totals, side, distinct))
    n, row, col, whole = F.col("n"), F.col("row"), F.col("col"), F.lit(float(total))
    cells = ((n, row, col), (row - n, row, total - col), (col - n, total - row, col), (total - row - col + n, total - row, total - col))
    parts = [F.when(o > 0, o * F.log(o * whole / (r.cast("double") * c))).otherwise(0.0) for o, r, c in cells]
    score = 2 * (parts[0] + parts[1] + parts[2] + parts[3])
    often = scored.where(n > row.cast("double") * col / whole).select("first", "second", "n", score.alias("score"))
    return often.where(F.col("score") >= least_score)
