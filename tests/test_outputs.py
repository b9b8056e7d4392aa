"""Jobs that write: chosen places, order in files, refusal to overwrite, rejected rows."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from tessera.plans import cluster as C
from tessera.plans import graph as G
from tessera.plans import text as T


def _new(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tessera-out-"), name)


def test_word_counts_of_text_files_are_sorted_and_never_overwritten(spark):
    source, out = _new("in.txt"), _new("counts")
    with open(source, "w", encoding="utf-8") as f:
        f.write("b a\té\nA b\n\n")
    assert {tuple(r) for r in T.wordcount_files(spark, source, out).collect()} == {("A", 1), ("a", 1), ("b", 2), ("é", 1)}
    read = lambda: [x for p in sorted(glob.glob(f"{out}/part-*")) for x in open(p, encoding="utf-8").read().splitlines()]
    before = read()
    assert before == ["A\t1", "a\t1", "b\t2", "é\t1"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        T.wordcount_files(spark, source, out)
    assert read() == before


@pytest.mark.parametrize("scan,listed,key", [(G.adjacency_scan_tab, G.adjacency_quarantine, "line_id"), (C.points_source, C.points_quarantine, "id")])
def test_bad_rows_are_set_aside(spark, small, scan, listed, key):
    rejects = _new("rejects")
    scan(spark, small, rejects=rejects)
    got = sorted((r[key], r["reason"]) for r in spark.read.parquet(rejects).collect())
    other = "point_id" if key == "id" else key
    assert got and got == sorted((r[other], r["reason"]) for r in listed(spark, small).collect())


def _lines(folder: str) -> dict[str, str]:
    return {p: open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/*/part-*.txt"))}


def test_ranks_go_on_from_the_last_complete_round(spark):
    rows = [(1, "f", "a\t1\tb,c,"), (2, "f", "b\t0.25\ta,,b"), (3, "f", "d\tn/a\ta")]
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line string")
    straight, first, second = _new("straight"), _new("first"), _new("second")
    want = {tuple(r) for r in G.rank_pages(lines, straight, rounds=5).collect()}
    G.rank_pages(lines, first, rounds=2)
    os.makedirs(f"{first}/iter03")  # a round that was cut short
    assert {tuple(r) for r in G.continue_ranks(spark, first, second, rounds=3).collect()} == want
    assert sorted(os.listdir(second)) == ["iter03", "iter04", "iter05"]

    before = _lines(second)
    assert before
    for again in (lambda: G.continue_ranks(spark, first, second), lambda: G.rank_pages(lines, second)):
        with pytest.raises(FileExistsError):
            again()
    assert _lines(second) == before
    with pytest.raises(FileNotFoundError):
        G.continue_ranks(spark, _new("none"), _new("out"))
