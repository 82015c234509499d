"""Find credentials in text: fixed patterns plus formats learned as probabilistic automata.

Labelled credentials of one format form a prefix tree; states whose next characters are
statistically alike are merged (ALERGIA) into a small probabilistic automaton. Every place of a text
where a format can begin, also inside a longer run of characters, is then scored by its likelihood.

Defined results: a null text counts as an empty one and has no spans; repeated rows give
repeated rows; an empty table gives an empty result; other columns stay untouched.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns that always count, with the group whose length is tested and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_SAFE = DIGITS + LOWER + UPPER + "_-"
#: Published credential formats as parts: a fixed text, the characters that follow, and the least and
#: most of them. Longer ones of the same build are recognised too, since like states are merged.
PUBLISHED = {
    "github": [("ghp_", DIGITS + LOWER + UPPER, 36, 40)],
    "gitlab": [("glpat-", URL_SAFE, 20, 50)],
    "google": [("AIza", URL_SAFE, 35, 39)],
    "npm": [("npm_", DIGITS + LOWER + UPPER, 36, 40)],
    "slack": [("xoxb-", DIGITS + LOWER + UPPER + "-", 40, 72)],
    "stripe": [("sk_live_", DIGITS + LOWER + UPPER, 24, 99)],
    "web_token": [("eyJ", URL_SAFE, 15, 40), (".eyJ", URL_SAFE, 15, 60), (".", URL_SAFE, 40, 90)],
}
#: Characters of the shortest credential that is told by its likelihood.
LEAST_LENGTH = 16
#: A private key between its marks: the marks alone tell it, whatever stands between.
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----[^-]*+(?:-(?!----)[^-]*+)*+-----END \1-----")


def labelled_examples(per_format: int = 400, seed: int = 7) -> list[tuple[str, str]]:
    """Labelled credentials drawn at random from the published formats; none is a real one."""
    draw = random.Random(seed)
    return [
        (name, "".join(start + "".join(draw.choices(characters, k=draw.randint(least, most))) for start, characters, least, most in parts))
        for name, parts in PUBLISHED.items() for _ in range(per_format)
    ]


#: Stands for the end of a credential; no text character equals it.
END = ""


class Automaton:
    """Probabilistic automaton of one credential format, learned from examples.

    ``alpha`` is the significance below which two states' next-character frequencies differ.
    The end of a credential counts as one more character, ``END``, so length is learned too.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self._margin = math.sqrt(0.5 * math.log(2 / alpha))
        self._seen = [0]
        self._next: list[dict[str, int]] = [{}]
        self._uses: list[dict[str, int]] = [defaultdict(int)]
        examples = list(examples)
        for value in examples:
            state = 0
            self._seen[0] += 1
            for char in value:
                self._uses[state][char] += 1
                if char not in self._next[state]:
                    self._next[state][char] = len(self._seen)
                    self._seen.append(0)
                    self._next.append({})
                    self._uses.append(defaultdict(int))
                state = self._next[state][char]
                self._seen[state] += 1
            self._uses[state][END] += 1
        self._merge_states()
        scores = [self.score(value) for value in examples]
        self.threshold = 2 * min(scores) - max(scores)
        self.prefix = ""
        state = 0
        while len(self._next[state]) == 1 and END not in self._uses[state]:
            ((char, state),) = self._next[state].items()
            self.prefix += char

    def _alike(self, a: int, b: int) -> bool:
        """True unless some next character's frequency differs by more than chance allows."""
        n, m = self._seen[a], self._seen[b]
        bound = self._margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return all(
            abs(self._uses[a].get(char, 0) / n - self._uses[b].get(char, 0) / m) <= bound
            for char in {*self._uses[a], *self._uses[b]}
        )

    def _fold(self, kept: int, gone: int) -> None:
        """Add a subtree's counts to a kept state and, along equal characters, to its successors."""
        todo = [(kept, gone)]
        while todo:
            kept, gone = todo.pop()
            if kept == gone:
                continue
            self._seen[kept] += self._seen[gone]
            for char, count in self._uses[gone].items():
                self._uses[kept][char] += count
                if char == END:
                    continue
                if char in self._next[kept]:
                    todo.append((self._next[kept][char], self._next[gone][char]))
                else:
                    self._next[kept][char] = self._next[gone][char]

    def _merge_states(self) -> None:
        """Settle states from the root on, each merged into the latest settled state like it."""
        settled = [0]
        frontier = [(0, char) for char in self._next[0]]
        while frontier:
            # The best-attested state comes first: its frequencies say most.
            state, char = max(frontier, key=lambda edge: self._seen[self._next[edge[0]][edge[1]]])
            target = self._next[state][char]
            match = next((old for old in reversed(settled) if self._alike(old, target)), None)
            if match is None:
                settled.append(target)
            else:
                self._next[state][char] = match
                self._fold(match, target)
            known = set(settled)
            frontier = [(s, c) for s in settled for c, t in self._next[s].items() if t not in known]
        place = {old: new for new, old in enumerate(settled)}
        self._seen = [self._seen[old] for old in settled]
        self._uses = [dict(self._uses[old]) for old in settled]
        self._next = [{char: place[to] for char, to in self._next[old].items()} for old in settled]

    def score(self, value: str) -> float:
        """Mean log-likelihood of a character and the end; minus infinity where the format has no such step."""
        state, total = 0, 0.0
        for char in value:
            following = self._next[state].get(char)
            if following is None:
                return -math.inf
            total += math.log(self._uses[state][char] / self._seen[state])
            state = following
        ends = self._uses[state].get(END, 0)
        return (total + math.log(ends / self._seen[state])) / (len(value) + 1) if ends else -math.inf


    def longest(self, text: str, start: int) -> int:
        """End of the longest credential of this format that begins at a place of a text, or ``start``.

        It never ends between two letters or digits.
        """
        state, total, best, at = 0, 0.0, start, start
        while at < len(text) and text[at] in self._next[state]:
            total += math.log(self._uses[state][text[at]] / self._seen[state])
            state = self._next[state][text[at]]
            at += 1
            ends = self._uses[state].get(END, 0)
            if ends and at - start >= LEAST_LENGTH and not text[at : at + 1].isalnum():
                if (total + math.log(ends / self._seen[state])) / (at - start + 1) >= self.threshold:
                    best = at
        return best


def learn_formats(labelled: Iterable[tuple[str, str]]) -> dict[str, Automaton]:
    """One automaton for each format named in (format, credential) pairs."""
    values = defaultdict(list)
    for name, value in labelled:
        values[name].append(value)
    return {name: Automaton(examples) for name, examples in values.items()}


def find_spans(text: str, formats: dict[str, Automaton]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential, by start, then by kind; ends are exclusive.

    Learned formats and key blocks add credentials that no fixed pattern touches.
    """
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, least) in PATTERNS.items()
        for match in pattern.finditer(text) if len(match[group]) >= least
    ]
    found = [("private_key", *match.span()) for match in KEY_BLOCK.finditer(text)] if "-----BEGIN " in text else []
    for name, automaton in formats.items():
        # A format without a fixed start can begin wherever letters or digits do.
        begin, at = re.compile(re.escape(automaton.prefix) or r"(?<![^\W_])(?=[^\W_])"), 0
        while match := begin.search(text, at):
            end = automaton.longest(text, match.start())
            if end > match.start():
                found.append((name, match.start(), end))
            at = max(end, match.end(), match.start() + 1)
    # In order of their place, each is kept if nothing kept before touches it.
    taken = sorted((start, end) for _, start, end in spans)
    begins = [start for start, _ in taken]
    reach = list(accumulate((end for _, end in taken), max))
    last = 0
    for name, start, end in sorted(found, key=lambda span: (span[1], -span[2])):
        before = bisect_left(begins, end)
        if start >= last and not (before and reach[before - 1] > start):
            spans.append((name, start, end))
            last = end
    order = [*PATTERNS, "private_key", *formats]
    return sorted(spans, key=lambda span: (span[1], order.index(span[0])))


def secret_spans(text: Column, labelled: Iterable[tuple[str, str]] | None = None) -> Column:
    """Credentials of each text as an array of (kind, start, end)."""
    formats = learn_formats(labelled_examples() if labelled is None else labelled)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([
                [{"kind": kind, "start": start, "end": end} for kind, start, end in find_spans(text or "", formats)]
                for text in batch
            ], dtype=object)

    return spans(text)


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every credential in the texts by ``mark``; all rows and columns stay."""
    formats = learn_formats(labelled_examples())

    @F.pandas_udf("string")
    def cleaned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: None if text is None else _without(text, find_spans(text, formats), mark))

    return docs.withColumn(text_col, cleaned(F.col(text_col)))


def _without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per fixed pattern, a digest of those, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    counts = [_count(F.col("found"), kind).alias(f"n_{kind}") for kind in PATTERNS]
    fixed = F.filter("found", lambda span: span["kind"].isin(*PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
