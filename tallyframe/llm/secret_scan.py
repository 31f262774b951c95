"""Secrets left in texts: passwords, access keys, tokens and private keys.

All rules are compiled into one deterministic automaton. It reads each text once, from its last byte
to its first, and so tells at every byte which rules have a match that begins there. Where such a
match ends is then read off at the few places found. Nothing is shuffled, and whole texts are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.rule_automaton import compile_rules, longest_match, parse


class Rule(NamedTuple):
    """A secret: what stands before its value, the set of characters of the value, and how many at least."""

    kind: str
    head: str
    characters: str
    least: int
    any_case: bool = False


# Words that announce a secret, and long runs of characters that are one.
BASE_RULES = [
    Rule("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", "[A-Za-z0-9+/_.=-]", 6, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
]
# Published formats of keys and tokens that tell their origin by how they begin.
RULES = [
    *BASE_RULES,
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----[\x0A\x0D]*", r"[A-Za-z0-9+/=\x0A\x0D]", 16),
]


class Scanner:
    """Rules ready to scan: one automaton for all, and two small ones a rule that find where a match ends."""

    def __init__(self, rules: list[Rule]) -> None:
        self.rules = rules
        counted = [r.characters + ("+" if r.head else f"{{{r.least},}}") for r in rules]
        self.starts = compile_rules([parse(r.head + c, r.any_case) for r, c in zip(rules, counted, strict=True)], backwards=True, anywhere=True)
        self.heads = [compile_rules([parse(r.head, r.any_case)]) for r in rules]
        self.values = [compile_rules([parse(r.characters + "+", r.any_case)]) for r in rules]

    def starts_in(self, data: bytes) -> list[tuple[int, int]]:
        """Places where a rule has a match that begins there, first to last, each with the state that says which rules."""
        moves, state, final = self.starts.moves, self.starts.start, self.starts.final
        hits, last = [], len(data) - 1
        for back, symbol in enumerate(data.translate(self.starts.symbols)[::-1]):
            state = moves[state + symbol]
            if state >= final:
                hits.append((last - back, state))
        hits.reverse()
        return hits

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Byte spans (start, rule, end). Matches of one rule are taken from the left and never overlap.

        A match takes as much as it can. One with too short a value is no secret, but its bytes stay taken.
        """
        taken, spans = [0] * len(self.rules), []
        for start, state in self.starts_in(data):
            for rule in self.starts.found[state]:
                if start < taken[rule]:
                    continue
                value = longest_match(self.heads[rule], data, start)
                end = longest_match(self.values[rule], data, value)
                if end < 0:
                    continue
                taken[rule] = end
                if end - value >= self.rules[rule].least:
                    spans.append((start, rule, end))
        return sorted(spans)


def _in_characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The same spans counted in characters instead of bytes."""
    places, at, count = {}, 0, 0
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        count += len(data[at:place].decode(errors="replace"))
        places[place], at = count, place
    return [(places[start], rule, places[end]) for start, rule, end in spans]


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``secrets``: an array of (kind, start, end) in characters, the end exclusive.

    Spans are sorted by start, then by the rules' order. Null and empty texts have none. The column may
    not exist yet. Rows are neither moved nor dropped, whatever repeats among them.
    """
    if "secrets" in docs.columns:
        raise ValueError("the table has a column secrets already")
    spot = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        for batch in batches:
            found = []
            for text in batch.column(spot):
                data = (text.as_py() or "").encode()
                spans = scanner.scan(data)
                found.append([{"kind": rules[rule].kind, "start": start, "end": end} for start, rule, end in _in_characters(data, spans)] if spans else [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(run, ", ".join([*fields, "secrets array<struct<kind: string, start: long, end: long>>"]))


def redacted(docs: DataFrame, rules: list[Rule] = RULES, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping ones by a single mark. A null text stays null."""
    spot = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def cleaned(text: str | None) -> str | None:
        data = (text or "").encode()
        parts, at = [], 0
        for start, _, end in shared.value.scan(data):
            if start >= at:
                parts += [data[at:start], mark.encode()]
            at = max(at, end)
        return b"".join([*parts, data[at:]]).decode() if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[spot] = pa.array([cleaned(text.as_py()) for text in batch.column(spot)], batch.column(spot).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: the id, counts by base rule, a digest of the base spans, and all spans.

    Spans are written ``kind:start:end`` and joined by commas; ``base_sha256`` is taken of those of
    ``BASE_RULES`` alone, so it can be compared with any other search for the same three patterns.
    """
    base = [r.kind for r in BASE_RULES]
    found = find_secrets(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, written = [], [], []
            for spans in batch.column(1).to_pylist():
                own = [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans if s["kind"] in base]
                counts.append([sum(s["kind"] == kind for s in spans) for kind in base])
                digests.append(hashlib.sha256(",".join(own).encode()).hexdigest())
                written.append(",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(len(base))), pa.array(digests, pa.string()), pa.array(written, pa.string())],
                ["id", *(f"n_{kind}" for kind in base), "base_sha256", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in base)
    return found.select("id", "secrets").mapInArrow(run, f"id {kind}, {counts}, base_sha256 string, spans string").withColumnRenamed("id", id_col)
