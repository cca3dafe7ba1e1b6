"""Secrets in texts: known forms, and values that are costly to guess where a credential is named.

Assignments, access keys and long hexadecimal runs are found by their form. What
follows the name of a credential is also rated by the number of guesses that an
attacker needs who combines words, dates, repeats, walks on the keyboard and
single characters in the cheapest way. A dynamic program over the characters of
the value finds this way; its states are filled in order of cost, so it ends as
soon as a value is known to be costly enough.
"""

from __future__ import annotations

import heapq
import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of findings, in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "password")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{%d,}" % LEAST_HEX)
# A credential's name, and its value: all within quotes, or else up to white space.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[\x20_-]?key)["']?\x20*[:=]\x20*"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""", re.I | re.A)
# What templates write in place of a value.
PLACEHOLDER = re.compile(r"\$?(?:\{.*\}|\(.*\)|\[.*\]|<.*>)|%\w+%")
# One of these is part of every credential's name.
NAME_PARTS = re.compile(r"pass|pwd|secret|token|credential|key", re.I | re.A)

# Guesses are counted by their logarithm to base 10.
LEAST_GUESSES = 8.0
# Costlier values are not told apart.
MOST_GUESSES = 20.0
# What it costs to choose the kind of the next piece, out of five.
NEXT_PIECE = math.log10(5)
SHORTEST_WORD = 3
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (x, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
# A walk starts at any key and then keeps its direction or takes one of eight.
WALK_START, WALK_ON, WALK_TURN = math.log10(len(KEYS)), math.log10(2), math.log10(16)
LOOKALIKES = str.maketrans("@4301$57", "aaeoisst")
DAY, MONTH, YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
# Years of two centuries; a whole date also has its day and one of four separators.
DATES = [(re.compile(YEAR, re.A), math.log10(200)), *(
    (re.compile(form, re.A), math.log10(200 * 365 * 4)) for form in (
        rf"{DAY}([./-]?){MONTH}\1{YEAR}", rf"{MONTH}([./-]?){DAY}\1{YEAR}", rf"{YEAR}([./-]?){MONTH}\1{DAY}"))]
REPEATS = re.compile(r"(.{1,8}?)\1+", re.S)

BETWEEN, SINGLE = "between", "single"
Direction = tuple[int, int]


def ranked_words(tokenizer: str) -> list[str]:
    """Whole words of a tokenizer file whose vocabulary marks word ends, the most frequent first."""
    model = json.loads(tokenizer)["model"]
    suffix = model["end_of_word_suffix"]
    words = (t.removesuffix(suffix) for t in sorted(model["vocab"], key=model["vocab"].get) if t.endswith(suffix))
    return [w for w in words if len(w) >= SHORTEST_WORD and w.isalpha()]


def character_cost(character: str) -> float:
    """Guesses for one character that is part of no pattern."""
    if not character.isascii():
        return 3.0
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


class GuessCosts:
    """Rates values by the guesses that they withstand."""

    def __init__(self, words: list[str]):
        self.words: dict[str, float] = {}
        for rank, word in enumerate(words):
            self.words.setdefault(word.lower(), math.log10(rank + 1))
        self.longest = max(map(len, self.words), default=0)

    def word_cost(self, piece: str) -> float:
        """Guesses for a word that may have capitals or characters that look like its letters."""
        lower = piece.lower()
        plain = lower.translate(LOOKALIKES)
        capitals = min(sum(c.isupper() for c in piece), 1 if piece.isupper() or piece[:1].isupper() and piece[1:].islower() else len(piece))
        changed = sum(a != b for a, b in zip(lower, plain, strict=True))
        return min(self.words.get(lower, math.inf), self.words.get(plain, math.inf) + changed * math.log10(2)) + capitals * math.log10(2)

    def spans(self, value: str, at: int) -> Iterator[tuple[float, int]]:
        """(guesses, end) of the words, dates and repeats that start at a place."""
        for end in range(at + SHORTEST_WORD, min(len(value), at + self.longest) + 1):
            cost = self.word_cost(value[at:end])
            if cost < math.inf:
                yield cost, end
        for form, cost in DATES:
            if found := form.match(value, at):
                yield cost, found.end()
        if found := REPEATS.match(value, at):
            unit = found[1]
            yield self.guesses(unit) + math.log10((found.end() - at) / len(unit)), found.end()

    def _moves(self, value: str, at: int, state: str | Direction) -> Iterator[tuple[float, int, str | Direction]]:
        """(guesses, next place, next state) of each way to go on."""
        if state == BETWEEN:
            for cost, end in self.spans(value, at):
                yield NEXT_PIECE + cost, end, BETWEEN
            yield NEXT_PIECE + character_cost(value[at]), at + 1, SINGLE
            if value[at].lower() in KEYS:
                yield NEXT_PIECE + WALK_START, at + 1, (0, 0)
            return
        yield 0.0, at, BETWEEN
        if state == SINGLE:
            yield character_cost(value[at]), at + 1, SINGLE
            return
        here, there = KEYS[value[at - 1].lower()], KEYS.get(value[at].lower())
        if there:
            step = (there[0] - here[0], there[1] - here[1])
            if max(map(abs, step)) == 1:
                yield WALK_ON if step == state else WALK_TURN, at + 1, step

    def guesses(self, value: str) -> float:
        """The logarithm of the fewest guesses that lead to ``value``, at most ``MOST_GUESSES``."""
        queue: list[tuple[float, int, int, str | Direction]] = [(0.0, 0, 0, BETWEEN)]
        done, made = set(), 0
        while queue:
            cost, _, at, state = heapq.heappop(queue)
            if cost >= MOST_GUESSES:
                break
            if at == len(value):
                return cost
            if (at, state) in done:
                continue
            done.add((at, state))
            for more, end, then in self._moves(value, at, state):
                made += 1
                heapq.heappush(queue, (cost + more, made, end, then))
        return MOST_GUESSES


def secrets_of(text: str, costs: GuessCosts) -> list[tuple[int, int, str, float | None]]:
    """(start, end, kind, guesses) of the secrets in a text, in order."""
    found: list[tuple[int, int, str, float | None]] = []
    named = NAME_PARTS.search(text) is not None
    if named:
        found += [(*m.span(), "assign", costs.guesses(m[2])) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(*m.span(), "access", None) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(*m.span(), "hex", None) for m in HEX_RUN.finditer(text)]
    if named:
        known = sorted((start, end) for start, end, _, _ in found)
        starts, reach = [start for start, _ in known], [0, *accumulate((end for _, end in known), max)]
        for match in CREDENTIAL.finditer(text):
            start, end = match.span(match.lastindex)
            if reach[bisect_right(starts, start)] >= end or PLACEHOLDER.fullmatch(text, start, end):
                continue
            guesses = costs.guesses(text[start:end])
            if guesses >= LEAST_GUESSES:
                found.append((start, end, "password", guesses))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, words: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, secrets) of each row of ``docs``: an array of (kind, start, end, guesses) in order of start.

    Places count code points, the end exclusive. ``guesses`` is the logarithm to base 10
    of the guesses that a named value withstands, null for access keys and hexadecimal
    runs. ``words`` are those an attacker tries first, in order. Null and empty texts have
    no secrets. Rows that repeat are each returned; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = GuessCosts(words)
        for batch in batches:
            found = [[{"kind": kind, "start": start, "end": end, "guesses": guesses}
                      for start, end, kind, guesses in secrets_of(text.as_py() or "", costs)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, secret_type)], ["id", "secrets"])

    secret_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())]))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, "
                                 "secrets array<struct<kind: string, start: long, end: long, guesses: double>>") \
        .withColumnRenamed("id", id_column)
