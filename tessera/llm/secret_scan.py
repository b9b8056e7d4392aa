"""Finding credentials in texts with regular expressions behind a trigram index.

From each expression follows a condition on the three-letter sequences that any match contains:
``token|secret`` needs all of *tok oke ken* or all of *sec ecr cre ret*.  For every block of texts
an inverted index of these sequences gives the texts that meet the condition, and only those are
searched.  An expression from which no sequence follows searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, small_batches, with_fields


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches count if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


_LABEL = r"[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----"
_BREAK = r"(?:\r?\n|\\r\\n|\\n)"  # of a line, also as escaped in a string literal
_HEADER = rf"(?:\s+[A-Za-z-]+:[^\n\\]{{0,200}}?(?=\s[A-Za-z0-9+/=]{{40}})|{_BREAK}+[\t\x20]*[A-Za-z-]+:[^\n\\]*)"
_GAP = r"""(?:\\[nrt]|\+(?=\s)|[\s\\"'`,>|#*])*+"""
_LINE = rf"""(?:{_GAP}[A-Za-z0-9+/=]{{16,}}|{_BREAK}[\t\x20>|#*]*[A-Za-z0-9+/=]+(?=[\t\x20]*(?:[\r\n\\"']|\Z)))"""
#: A private key up to its END line or, if that is missing, over the headers and base64 that follow.
PRIVATE_KEY = (
    rf"-----BEGIN\x20{_LABEL}(?:[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END\x20{_LABEL}"
    rf"|{_HEADER}*+(?:{_LINE}++(?:{_GAP}(?=[A-Za-z]*[0-9+/=])[A-Za-z0-9+/=]+){{0,2}})?)"
)

#: Kinds in their order for spans that start together.  The first three are always reported.
RULES = (
    SecretRule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", PRIVATE_KEY),
)

#: A condition: any of these sets of trigrams is present in full.  None: nothing follows.
Condition = frozenset[frozenset[bytes]] | None
_MOST_STRINGS = 64


def _strings(node: tuple) -> set[str] | None:
    """Every string that a part of an expression can match, in lower case, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is op.IN and all(k is op.LITERAL and v < 128 for k, v in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _all_strings(value[3])
    if kind is op.BRANCH:
        found = [_all_strings(x) for x in value[1]]
        return set().union(*found) if all(x is not None for x in found) else None
    if kind is op.MAX_REPEAT and value[:2] == (0, 1) and (inner := _all_strings(value[2])) is not None:
        return inner | {""}
    return None


def _all_strings(nodes: Sequence[tuple]) -> set[str] | None:
    out = {""}
    for node in nodes:
        if (more := _strings(node)) is None or len(out) * len(more) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _trigrams(strings: set[str]) -> Condition:
    sets = frozenset(frozenset(s[k : k + 3].encode() for k in range(len(s) - 2)) for s in strings)
    return sets if all(sets) else None


def _conditions(nodes: Sequence[tuple]) -> list[frozenset[frozenset[bytes]]]:
    """Conditions that every match of a sequence of parts meets."""
    out, run = [], {""}
    for node in [*nodes, (None, None)]:
        more = _strings(node) if node[0] is not None else None
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        out.append(_trigrams(run))
        run = more if more is not None else {""}
        if more is None and node[0] is op.SUBPATTERN:
            out += _conditions(node[1][3])
        elif more is None and node[0] in (op.MAX_REPEAT, op.MIN_REPEAT) and node[1][0] > 0:
            out += _conditions(node[1][2])
    return [x for x in out if x is not None]


def trigram_query(pattern: str) -> list[frozenset[frozenset[bytes]]]:
    """What the lower-case trigrams of any text with a match must satisfy; empty: nothing is known."""
    return _conditions(list(_parser.parse(pattern)))


class Scanner:
    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self.rules = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        self.columns = {t: k for k, t in enumerate(sorted({t for *_, q in self.rules for any_ in q for all_ in any_ for t in all_}))}
        self.number = np.zeros(1 << 24, np.uint16)
        for t, k in self.columns.items():
            self.number[int.from_bytes(t, "big")] = k + 1

    def _postings(self, texts: list[bytes]) -> np.ndarray:
        """For each text of a block and each trigram that some rule asks for: whether the text has it."""
        has = np.zeros((len(texts), len(self.columns)), bool)
        a = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8).astype(np.uint32)
        found = self.number[(a[:-2] << 16) | (a[1:-1] << 8) | a[2:]]
        at = np.flatnonzero(found)
        starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
        has[np.searchsorted(starts, at, "right") - 1, found[at] - 1] = True
        return has

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, str]]]:
        """Per text: (start, end, kind) of each secret in code points, by start, then by order of kinds."""
        has = self._postings(texts) if texts else np.zeros((0, 0), bool)
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        decoded: dict[int, str] = {}
        for rank, (rule, pattern, query) in enumerate(self.rules):
            candidates = np.ones(len(texts), bool)
            for any_ in query:
                candidates &= np.any([has[:, [self.columns[t] for t in all_]].all(1) for all_ in any_], axis=0)
            for k in np.flatnonzero(candidates).tolist():
                if k not in decoded:
                    decoded[k] = texts[k].decode("utf-8", "surrogatepass")
                out[k] += [(m.start(), rank, m.end()) for m in pattern.finditer(decoded[k]) if len(m[rule.group]) >= rule.least]
        return [[(start, end, self.rules[rank][0].kind) for start, rank, end in sorted(spans)] for spans in out]


def add_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with an array of (kind, start, end) for the secrets in ``text``; a null text has none.

    Places are code points from 0, ends exclusive.  A column of that name is replaced.
    """
    docs = docs.select(*(c for c in docs.columns if c != column))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in (b for big in batches for b in small_batches(big, 250)):
            spans = [[{"kind": k, "start": s, "end": e} for s, e, k in found] for found in scanner.scan(byte_texts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, column])

    return docs.mapInArrow(find, with_fields(docs, f"{column} array<struct<kind: string, start: bigint, end: bigint>>"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts of the standard kinds, all spans, and a digest."""
    from tessera.llm.tables import documents

    base = ("assign", "access", "hex")
    found = add_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    standard = F.filter("secrets", lambda s: s["kind"].isin(*base))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(of(k).alias(f"n_{k}") for k in base), F.sha2(joined(standard), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets; ``n_chars`` follows."""
    names = docs.schema.names

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in (b for big in batches for b in small_batches(big, 250)):
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(scanner.scan(byte_texts(batch.column("text")))):
                if spans:
                    parts, at = [], 0
                    for start, end, kind in spans:
                        if start >= at:
                            parts += [texts[k][at:start], f"[{kind}]"]
                        at = max(at, end)
                    texts[k] = "".join([*parts, texts[k][at:]])
            columns = dict(zip(names, batch.columns))
            columns["text"] = pa.array(texts, batch.column("text").type)
            if "n_chars" in columns:
                changed = pa.array([None if t is None else len(t) for t in texts], pa.int64())
                columns["n_chars"] = changed.cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(redact, docs.schema)
