"""Credentials in texts, by pattern and by the format that known ones have.

Patterns find assignments to names like ``password``, access keys and long
hex strings. From a bounded sample of what they find, a probabilistic
automaton is learned for each kind: the strings' prefix tree, in which states
with statistically compatible futures are merged. Every candidate, found by a
pattern or just holding a digit, is then scored by how much likelier these automata
are to write it than ordinary text is. So each finding tells how much
it looks like a credential, and one is found also where nothing names it.

Credentials are never written anywhere: the sample goes straight to the model.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelog.llm.workers import map_arrow

#: Pattern, group whose length counts, least length; in order of kinds at one place.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
LEARNED = "format"
#: Whole tokens with a digit, which the automata judge as well.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
#: Characters of dates, phone and account numbers.
NUMERIC = frozenset("0123456789+/-_")
#: Known credentials of each kind to learn from, and the length up to which they are chosen.
PER_KIND = 300
MAX_LENGTH = 256
#: How much likelier than ordinary text a credential must be, as a natural logarithm.
EVIDENCE = 12.0
CONFIDENCE = 0.05


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches, by start, then kind as listed."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        # Cheap tests that every match passes.
        if (kind == "assign" and not ("=" in text or ":" in text) or kind == "access" and "AKIA" not in text
                or kind == "hex" and not LONG_HEX.search(text)):
            continue
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def secret_of(kind: str, match: str) -> str:
    """The credential itself in what a pattern matched."""
    pattern, group, _ = PATTERNS[kind]
    return pattern.match(match)[group]


# --- grammar inference ----------------------------------------------------

@dataclass
class State:
    """Strings that pass through a state, end in it, and go on by each character."""

    total: int = 0
    ends: int = 0
    counts: Counter | None = None
    next: dict[str, int] | None = None


def prefix_tree(strings: Iterable[str]) -> list[State]:
    states = [State(0, 0, Counter(), {})]
    for s in strings:
        at = 0
        states[0].total += 1
        for c in s:
            states[at].counts[c] += 1
            if c not in states[at].next:
                states[at].next[c] = len(states)
                states.append(State(0, 0, Counter(), {}))
            at = states[at].next[c]
            states[at].total += 1
        states[at].ends += 1
    return states


def _differ(a: int, n: int, b: int, m: int) -> bool:
    """Whether two observed shares differ by more than chance (Hoeffding's bound)."""
    bound = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
    return abs(a / n - b / m) > bound


def _compatible(states: list[State], a: int, b: int) -> bool:
    """Whether two states and all that follows them look alike."""
    pairs = [(a, b)]
    while pairs:
        x, y = (states[i] for i in pairs.pop())
        if _differ(x.ends, x.total, y.ends, y.total):
            return False
        for c in y.counts.keys() | x.counts.keys():
            if _differ(x.counts[c], x.total, y.counts[c], y.total):
                return False
            if c in x.next and c in y.next:
                pairs.append((x.next[c], y.next[c]))
    return True


def _fold(states: list[State], a: int, b: int) -> None:
    """Add the tree below state ``b`` to state ``a``."""
    pairs = [(a, b)]
    while pairs:
        i, j = pairs.pop()
        x, y = states[i], states[j]
        x.total, x.ends = x.total + y.total, x.ends + y.ends
        x.counts.update(y.counts)
        for c, child in y.next.items():
            if c in x.next:
                pairs.append((x.next[c], child))
            else:
                x.next[c] = child


def learn_automaton(strings: list[str]) -> list[State]:
    """Merge compatible states of the strings' prefix tree, breadth first."""
    states = prefix_tree(strings)
    final, fringe = [0], sorted((0, c) for c in states[0].next)
    while fringe:
        parent, c = fringe.pop(0)
        state = states[parent].next[c]
        if state in final:
            continue
        for other in final:
            if _compatible(states, other, state):
                states[parent].next[c] = other
                _fold(states, other, state)
                break
        else:
            final.append(state)
        fringe = [(f, c) for f in final for c in sorted(states[f].next) if states[f].next[c] not in final]
    number = {s: i for i, s in enumerate(final)}
    return [State(states[s].total, states[s].ends, states[s].counts,
                  {c: number[t] for c, t in states[s].next.items()}) for s in final]


@dataclass(frozen=True)
class SecretModel:
    """An automaton per kind of credential, and the characters of ordinary text."""

    automata: dict[str, list[State]]
    ordinary: dict[str, float]

    def evidence(self, token: str) -> float:
        """Log-likelihood ratio of the best automaton against ordinary text or numbers, over the whole token."""
        plain = sum(self.ordinary.get(c, -9.0) for c in token)
        numeric = sum(-2.5 if c in NUMERIC else -9.0 for c in token)
        best = -math.inf
        for states in self.automata.values():
            at, log = 0, 0.0
            for c in token:
                s = states[at]
                log += math.log((s.counts[c] + 0.01) / (s.total + 1))
                at = s.next.get(c, at)
            best = max(best, log)
        return best - max(plain, numeric)

    def spans(self, text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str, float | None]]:
        """``known`` spans and those that only the automata find, by start, with their evidence.

        It is null if there were too few credentials to learn from.
        """
        if not self.automata:
            return [(*span, None) for span in known]
        found = [(start, end, kind, self.evidence(secret_of(kind, text[start:end]))) for start, end, kind in known]
        # Both lists ascend, so one pass tells which candidates a known span covers.
        at, covered = 0, 0
        for m in CANDIDATE.finditer(text):
            while at < len(known) and known[at][0] < m.end():
                covered = max(covered, known[at][1])
                at += 1
            if covered <= m.start() and (evidence := self.evidence(m.group())) >= EVIDENCE:
                found.append((m.start(), m.end(), LEARNED, evidence))
        return sorted(found, key=lambda s: s[0]) if len(found) > len(known) else found


def learn_model(known: dict[str, list[str]], letters: dict[str, int]) -> SecretModel:
    """Learn from known credentials by kind, and from how often each character occurs."""
    total = sum(letters.values()) + 100
    chars = "0123456789+/_=-ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    return SecretModel({kind: learn_automaton(sorted(found))
                        for kind, found in sorted(known.items()) if len(found) >= 10},
                       {c: math.log((letters.get(c, 0) + 1) / total) for c in chars})


def train(docs: DataFrame, per_kind: int = PER_KIND, text_col: str = "text") -> SecretModel:
    """Learn from at most ``per_kind`` credentials of each kind that the patterns find.

    Which ones is decided by their hash, among those of up to ``MAX_LENGTH``
    characters. How common each character is in ordinary text is counted
    over all documents.
    """

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen = np.zeros(256, np.int64)
        for batch in batches:
            found = []
            for text in batch[0]:
                text = text.as_py() or ""
                bytes_seen += np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
                values = ((kind, secret_of(kind, text[start:end])) for start, end, kind in pattern_spans(text))
                found += [(kind, value, 1) for kind, value in values if len(value) <= MAX_LENGTH]
            yield rows(found)
        # Behind ASCII, a character counts by its first byte.
        bytes_seen[0x80:0xC0] = 0
        yield rows([(None, chr(i), int(n)) for i, n in enumerate(bytes_seen) if n and not chr(i).isspace()])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds, values, counts = zip(*found) if found else ((), (), ())
        return pa.record_batch([pa.array(kinds, pa.string()), pa.array(values, pa.string()),
                                pa.array(counts, pa.int64())], names=["kind", "value", "n"])

    # At most 256 values have no kind: one for each byte.
    first = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    found = (map_arrow(docs.select(text_col), known, "kind string, value string, n long")
             .groupBy("kind", "value").agg(F.sum("n").alias("n"))
             .withColumn("_first", first).where(F.col("_first") <= max(per_kind, 256)).collect())
    credentials = {kind: [r.value for r in found if r.kind == kind and r["_first"] <= per_kind] for kind in PATTERNS}
    return learn_model(credentials, {r.value: r.n for r in found if r.kind is None})


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All credentials of every whole text: ``doc_id`` and ``spans``.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``evidence``: how much likelier the learned formats are to write it than
    ordinary text is, as a natural logarithm, or null if there was nothing to learn
    from. Spans stand in order of their start. Kinds ``assign``, ``access`` and
    ``hex`` are pattern matches, ``format`` those that only the automata find.
    Texts without credentials, empty and null ones get an empty list. Repeated
    rows get equal results, other columns are not read, and an empty table
    gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.spans
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("evidence", pa.float64())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e, "evidence": v} for s, e, k, v in find(t, pattern_spans(t))]
                     for t in (x.as_py() or "" for x in batch[1])]
            yield pa.record_batch([batch[0], pa.array(spans, kind)], names=["doc_id", "spans"])

    return map_arrow(docs.select(F.col(id_col).cast("long"), F.col(text_col)), work,
                     "doc_id long, spans array<struct<kind: string, start: long, end: long, evidence: double>>")
