"""Personal data by exact patterns and a conditional random field.

Patterns find the regular forms of mail addresses, IP addresses, payment cards
and phone numbers.  A linear-chain conditional random field over word shapes
adds forms that people write by hand, such as "ann at example dot org" or
phone numbers without a country code.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.tables import utf8

KINDS = ("email", "ip", "card", "phone")
# Regular forms.  A mail address is what _MAIL_NAME and _MAIL_HOST find on the two sides of an "@".
_MAIL_NAME = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    # Starting at the first digit of a number only keeps long numbers from being tried at each digit.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NEEDS = {"ip": ".", "card": "", "phone": "+"}

# Invented examples: what the field learns from.  [text] is personal data of the kind.
_EXAMPLES = {
    "phone": ["[(555) 010-4477]", "[555-010-2234]", "[030 5550147]", "[0171 5550 199]", "[01 55 50 12 34]", "[(030) 555 01 22]",
              "[555 010 7788]", "[0049 30 5550199]", "[091 555 01 62]", "[555.010.3321]", "[(0551) 555 20 11]", "[(555) 010 4477]", "[555-0102]",
              "[0551-55520]", "[030/5550122]", "[06 55 50 18 20]"],
    "email": ["[ann dot lee at example dot org]", "[max at example dot com]", "[kim (at) example.org]", "[eva [at] example.net]",
              "[tom.ray (at) mail.example.com]", "[lea [at] example [dot] com]", "[jo (at) example (dot) de]", "[sam at mail dot example dot com]",
              "[ann at example.org]", "[tom.ray at mail.example.com]"],
    "": ["1998", "12 000", "2.10.4", "pages 12-14", "12.99", "2024-05-17", "10:30", "3 to 4", "12/05/2023", "1.5 million", "45 %", "7",
         "a1b2c3d4e5f6", "= \"9f8e7d6c5b4a3f2e\"", "1234567890123456", "look at the dot", "at home", "a dot on the map", "at 5 dot 30",
         "(at) noon", "4.1 and 5.2", "1 2 3 4 5 6 7 8", "chapter 3.2.1", "100-200", "AB-1234", "123456", "20230517", "1 000 000", "at example", "@home",
         *(f"{word} at {name}" for word in ("more", "available", "us", "it", "online", "found", "look", "them", "met", "site", "hosted", "info", "information")
           for name in ("example.org", "www.example.com"))],
}
_FRAMES = ["{}", "call {} today", "the {} and", "tel. {}.", "mail: {},", "von {} und der", "de {} la.", "que {} les", "({})", "in {} we saw 3 of", "write me at {} now", "ring {} or {}", "{} and {}"]

_DIALLED = re.compile(r"[0-9(][0-9 ()./-]+[0-9]")
#: What a spelled-out address must have: one at, and a dot after it.
_SPELLED = re.compile(r"\S+(\s+dot\s+\S+)*\s*(@|[(\[]at[)\]]|\bat\b)\s*[\w-]+(\s*(\.|\bdot\b|[(\[]dot[)\]])\s*[\w-]+)+", re.I)

_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\s]")
#: A text is decoded around its words with a digit, an at sign, a spelled-out dot or "at" before a dotted name.
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]|\bdot\b|\bat\s+[\w-]+\.[\w-]", re.I)
_AROUND = re.compile(r"\S+")
_REACH = 40
#: Tokens decoded at a time, and those that two blocks share: more than twice the longest span.
_BLOCK = 512
_SHARED = 128
_NAMED = {"at", "dot", "tel", "mail", "call", "com", "org", "net", "de", "fr", "es",
          # before "at", these tell a place on the web from an address
          "more", "available", "us", "it", "online", "found", "look", "them", "met", "site", "hosted", "info", "information"}
_OFFSETS = (-2, -1, 0, 1, 2)


def shape(token: str, joined: bool) -> str:
    """Class of a token: digits by their number, letters by case, other characters as they are.
    ``joined`` says that no blank stands before it."""
    if token[0].isascii() and token[0].isdigit():
        form = f"9{min(len(token), 9)}"
    elif token[0].isalpha():
        form = token.lower() if token.lower() in _NAMED else "x" if token.islower() else "X" if token.isupper() else "Xx"
    else:
        form = token if token.isascii() else "?"
    return form + ("+" if joined else "")


def tokens_in(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[str]]:
    spans = [m.span() for m in _TOKEN.finditer(text, start, end)]
    return spans, [shape(text[a:b], i > 0 and spans[i - 1][1] == a) for i, (a, b) in enumerate(spans)]


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows), default=0)), fill, dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


@dataclass
class ShapeField:
    """Linear-chain field.  ``near[o, s, l]`` scores label l for shape s at offset o;
    ``step[k, l]`` scores label l after k.  Labels are outside, then begin and inside per kind."""

    shapes: dict[str, int]
    kinds: tuple[str, ...]
    near: np.ndarray
    step: np.ndarray

    def numbers(self, rows: list[list[str]]) -> np.ndarray:
        """Shape numbers, one row per sequence; 0 is padding and 1 any other shape."""
        return _padded([np.array([self.shapes.get(s, 1) for s in row], dtype=np.int64) for row in rows], 0)

    def emissions(self, numbers: np.ndarray) -> np.ndarray:
        width = max(map(abs, _OFFSETS))
        wide = np.pad(numbers, ((0, 0), (width, width)))
        return sum(self.near[i, wide[:, width + o:width + o + numbers.shape[1]]] for i, o in enumerate(_OFFSETS))

    def decode(self, rows: list[list[str]]) -> np.ndarray:
        """Best labels of many sequences at once, by Viterbi."""
        numbers = self.numbers(rows)
        scores = self.emissions(numbers)
        ended, same = (numbers == 0)[:, :, None], np.arange(scores.shape[2])  # padding must not sway the labels before it
        best, back = scores[:, 0] + self.step[0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.step
            back.append(np.where(ended[:, t], same, paths.argmax(axis=1)))
            best = np.where(ended[:, t], best, paths.max(axis=1) + scores[:, t])
        labels = [best.argmax(axis=1)]
        for came in reversed(back):
            labels.append(came[np.arange(len(came)), labels[-1]])
        return np.stack(labels[::-1], axis=1)


def labelled_examples() -> list[tuple[list[str], list[int]]]:
    """The training table: shapes and labels of every example in every frame."""
    rows = []
    for number, kind in enumerate(_EXAMPLES):
        for frame, example in product(_FRAMES, _EXAMPLES[kind]):
            inner = example[1:-1] if kind else example
            text = frame.replace("{}", inner)
            spans, shapes = tokens_in(text, 0, len(text))
            slots = [m.span() for m in re.finditer(re.escape(inner), text)] if kind else []
            inside = [any(start <= a < end for start, end in slots) for a, _ in spans]
            rows.append((shapes, [0 if not yes else 2 * number + 1 + (i > 0 and inside[i - 1]) for i, yes in enumerate(inside)]))
    return rows


def train(rows: list[tuple[list[str], list[int]]], kinds: tuple[str, ...], rounds: int = 150, ridge: float = 0.01) -> ShapeField:
    """Fit the field by gradient ascent on the likelihood of the labels."""
    shapes = {s: i + 2 for i, s in enumerate(sorted({s for row, _ in rows for s in row}))}
    labels = 2 * len(kinds) + 1
    legal = np.zeros((labels, labels))
    for inside in range(2, labels, 2):  # an inside label follows only its own begin or inside
        legal[[k for k in range(labels) if k not in (inside - 1, inside)], inside] = -1e3
    field = ShapeField(shapes, kinds, np.zeros((len(_OFFSETS), len(shapes) + 2, labels)), legal.copy())
    numbers = field.numbers([r for r, _ in rows])
    gold = _padded([np.array(y) for _, y in rows], 0)
    real = numbers > 0
    n, length = numbers.shape
    width = max(map(abs, _OFFSETS))
    wide = np.pad(numbers, ((0, 0), (width, width)))
    hot = np.eye(labels)[gold] * real[:, :, None]
    speed = [np.zeros_like(field.near), np.zeros_like(field.step)]
    for _ in range(rounds):
        scores = field.emissions(numbers)
        ahead, behind = np.zeros((n, length, labels)), np.zeros((n, length, labels))
        ahead[:, 0] = scores[:, 0] + field.step[0]
        for t in range(1, length):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + field.step, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = np.logaddexp.reduce(field.step + (scores[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        missing = hot - np.exp(ahead + behind - total) * real[:, :, None]
        grow = np.zeros_like(field.near)
        for i, o in enumerate(_OFFSETS):
            np.add.at(grow[i], wide[:, width + o:width + o + length][real], missing[real])
        pairs = np.exp(ahead[:, :-1, :, None] + field.step + (scores + behind)[:, 1:, None] - total[..., None]) * real[:, 1:, None, None]
        moves = np.einsum("ntk,ntl->kl", hot[:, :-1], hot[:, 1:]) - pairs.sum(axis=(0, 1))
        for held, weights, slope in zip(speed, (field.near, field.step), (grow, moves)):
            slope = slope - ridge * np.where(weights < -500, 0, weights)
            held += slope ** 2
            weights += 0.5 * slope / np.sqrt(held + 1e-6)
    field.step = np.where(legal < 0, -1e3, field.step)
    return field


@cache
def default_field() -> ShapeField:
    return train(labelled_examples(), tuple(k for k in _EXAMPLES if k))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in found.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return 9 <= len(digits) <= 15


def mail_spans(text: str) -> list[tuple[int, int]]:
    """Mail addresses from left to right, in time that grows with the text."""
    out, free = [], 0  # from where on a name may begin
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_MAIL_NAME))
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            out.append((start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return out


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all regular forms, in order."""
    found = [(start, KINDS.index("email"), end) for start, end in mail_spans(text)]
    for kind, pattern in _PATTERNS.items():
        if _NEEDS[kind] in text:
            found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if _holds(kind, m.group())]
    return sorted(found)


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around the triggers, cut at blanks."""
    out: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        if out and m.start() <= out[-1][1]:
            out[-1][1] = max(out[-1][1], m.end() + _REACH)
        else:
            out.append([max(0, m.start() - _REACH), m.end() + _REACH])
    cut = []
    for start, end in out:
        words = [w.span() for w in _AROUND.finditer(text, start, min(end, len(text)))]
        if words:
            cut.append((words[0][0], words[-1][1]))
    return cut


def field_spans(texts: list[str], taken: list[list[tuple[int, int, int]]], field: ShapeField) -> list[list[tuple[int, int, int]]]:
    """Spans that the field finds outside those already taken."""
    rows, where = [], []
    for number, text in enumerate(texts):
        for start, end in _regions(text):
            spans, shapes = tokens_in(text, start, end)
            for at in range(0, max(1, len(spans) - _SHARED), _BLOCK - _SHARED):
                rows.append(shapes[at:at + _BLOCK])
                # A span is taken from the block in which it begins further from the cut.
                own = (_SHARED // 2 if at else 0, _BLOCK - _SHARED // 2 if at + _BLOCK < len(spans) else _BLOCK)
                where.append((number, spans[at:at + _BLOCK], own))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
    for at in range(0, len(order), 256):
        part = order[at:at + 256]
        for i, labels in zip(part, field.decode([rows[i] for i in part])):
            number, spans, (first, end_of_own) = where[i]
            for begin in first + np.flatnonzero(labels[first:min(end_of_own, len(spans))] % 2 == 1):
                last = begin
                while last + 1 < len(spans) and labels[last + 1] == labels[begin] + 1:
                    last += 1
                start, end, kind = spans[begin][0], spans[last][1], KINDS.index(field.kinds[labels[begin] // 2])
                found = texts[number][start:end]
                alone = not texts[number][max(0, start - 1):start].isalnum() and not texts[number][end:end + 1].isalnum()
                right = alone and (_DIALLED.fullmatch(found) and 7 <= sum(c.isdigit() for c in found) <= 15
                                   if KINDS[kind] == "phone" else _SPELLED.fullmatch(found))
                if right and not any(a < end and start < b for a, _, b in taken[number]):
                    out[number].append((start, kind, end))
    return out


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(text: Column, field: ShapeField | None = None) -> Column:
    """Personal data of a text as a struct.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``regular`` cover the exact
    patterns; ``spans`` adds what the field finds.  Spans are listed as
    kind:start:end in code points, the end exclusive.  Null is read as empty.
    """
    field = field or default_field()

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, regular string, spans string")
    def of(texts: pd.Series) -> pd.DataFrame:
        whole = [t.decode() if t else "" for t in texts]
        regular = [pattern_spans(t) for t in whole]
        more = field_spans(whole, regular, field)
        return pd.DataFrame([(*(sum(k == kind for _, k, _ in own) for kind in range(4)), _listed(own), _listed(own + extra))
                             for own, extra in zip(regular, more)],
                            columns=["n_email", "n_ip", "n_card", "n_phone", "regular", "spans"])

    return of(utf8(text))
