"""Toxicity by a support vector machine over a subsequence string kernel.

Two words are alike if they share subsequences of three characters, gaps
discounted, so an insult with inserted or replaced characters stays close to
the plain one.  Nystroem landmarks turn the kernel into a few features per word.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import utf8

DECAY = np.float32(0.6)
PIECE = 24
LEAD = 5
ALIKE = 0.5
#: Most words in a landmark.
RUN = 3
#: Chance that a landmark is one by accident, over all words tried.
CHANCE = 0.05
#: Width of the Gaussian-like kernel laid over the string kernel.
WIDTH = np.float32(0.7)
_PUNCTUATION = string.punctuation.encode()
_SPACED = re.compile(rb"(?<!\S)(?:[a-z] ){2,}[a-z](?!\S)")
_CHUNK = 64
#: Words that a worker remembers, about 200 bytes each, before it forgets all but those just read.
#: It keeps them while it works on other jobs.
_CACHED_WORDS = 100_000
#: Characters of text scored at once, besides those of a longer single text.
_PART_CHARS = 1_000_000
#: Margins of words, and whether they resemble a part of a landmark, by model;
#: kept by a Python worker from one task to the next.
_KNOWN: dict[bytes, tuple[dict[bytes, float], dict[bytes, bool]]] = {}


def line_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation, in order.  Spelled-out words ("a b c") are joined."""
    line = b" ".join((text or "").lower().encode("utf-8", "replace").translate(None, _PUNCTUATION).split())
    return _SPACED.sub(lambda m: m.group().replace(b" ", b""), line).split()


def _whole(line: list[bytes]) -> set[bytes]:
    """Distinct words; those over 24 bytes are read in overlapping pieces."""
    words = set(line)
    for word in [w for w in words if len(w) > PIECE]:
        words.remove(word)
        words.update(word[i:i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2))
    return words


def words_of(line: list[bytes]) -> set[bytes]:
    """Distinct words after a mark for their start.  Longer words also count by
    their beginning, which compounds keep."""
    words = _whole(line)
    return {b"^" + w for w in words} | {b"^" + w[:LEAD] for w in words if len(w) > LEAD + 1}


def runs_of(line: list[bytes]) -> set[bytes]:
    """Distinct runs of two and three words, after the same mark."""
    return {b"^" + b" ".join(line[i:i + n]) for n in range(2, RUN + 1) for i in range(len(line) - n + 1)}


def _near_runs(lines: list[list[bytes]], landmarks: list[bytes], near: dict[bytes, bool]) -> list[set[bytes]]:
    """Runs of words that each resemble a word of a landmark of several words.
    ``near`` remembers which words do."""
    parts = sorted({w for m in landmarks if b" " in m for w in m[1:].split(b" ")})
    if not parts:
        return [set() for _ in lines]
    new = [w for w in {w for line in lines for w in line} if w not in near]
    if new:
        alike = similarity([b"^" + w[:PIECE] for w in new], [b"^" + p[:PIECE] for p in parts]).max(axis=1) > ALIKE
        near.update((w, bool(yes) or w in parts) for w, yes in zip(new, alike))
    out = []
    for line in lines:
        found, start = set(), 0
        for end in range(len(line) + 1):
            if end == len(line) or not near[line[end]]:
                if end - start > 1:
                    found |= runs_of(line[start:end])
                start = end + 1
        out.append(found)
    return out


def _codes(words: list[bytes]) -> np.ndarray:
    width = max(map(len, words))
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)


def _carry(size: int) -> np.ndarray:
    """Matrix that gives each place the decayed sum of all earlier ones."""
    gap = np.subtract.outer(np.arange(size), np.arange(size))
    return np.where(gap > 0, DECAY ** (gap - 1.0), 0).astype(np.float32)


def _own_kernel(codes: np.ndarray) -> np.ndarray:
    """Kernel of each word with itself; ``codes`` is (length, n), padded with 0."""
    size, n = codes.shape
    carry, total = _carry(size), np.zeros(n, dtype=np.float32)
    one, two = np.zeros((size, n), dtype=np.float32), np.zeros((size, n), dtype=np.float32)
    for char in codes:
        match = ((codes == char) & (char > 0)).astype(np.float32)
        total += (match * two).sum(axis=0)
        two = DECAY * two + carry @ (match * one)
        one = DECAY * one + carry @ match
    return total


def similarity(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel between words and landmarks, scaled to 1 for equal words.

    The kernel sums over common subsequences of three characters.  Each is
    counted at its middle one: matches before it times matches after it, all
    decayed by the gaps in both words.
    """
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    if not out.size:
        return out
    marks = _codes(landmarks).T
    size, count = marks.shape
    # By byte value: where it matches each landmark, and the decayed sums on both sides.
    match = (marks[None] == np.arange(256, dtype=np.uint8)[:, None, None]).astype(np.float32)
    match[0] = 0
    before, after = (np.einsum("st,btm->bsm", c, match).reshape(256, -1) for c in (_carry(size), _carry(size).T))
    match = match.reshape(256, -1)
    own = np.sqrt(_own_kernel(marks))
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for at in range(0, len(order), _CHUNK):
        part = order[at:at + _CHUNK]
        codes = _codes([words[i] for i in part]).T
        if len(codes) < 3:
            continue
        left = np.zeros((len(part), size * count), dtype=np.float32)
        middle = []
        for char in codes:
            middle.append(match[char] * left)
            left *= DECAY
            left += before[char]
        right, total = np.zeros_like(left), np.zeros_like(left)
        for char, held in zip(codes[::-1], middle[::-1]):
            held *= right
            total += held
            right *= DECAY
            right += after[char]
        norm = np.sqrt(_own_kernel(codes))
        out[part] = total.reshape(-1, size, count).sum(axis=1) / np.maximum(norm[:, None] * own, np.float32(1e-9))
    return out


def _sharp(alike: np.ndarray) -> np.ndarray:
    """Kernel of near words: falls off quickly with the distance in the string kernel."""
    return np.exp((alike - 1) / WIDTH)


def _landmarks(toxic: list[list[bytes]], clean: list[list[bytes]]) -> list[bytes]:
    """Words and short runs that tell toxic texts from clean ones, no two of them alike.

    The most telling one is taken first.  Rarer ones stand out in the toxic
    texts that have none so far.  This ends when what is left over could be chance.
    """
    toxic = [list(line) for line in dict.fromkeys(map(tuple, toxic))]  # copies say nothing new
    hot = [{b"^" + w for w in _whole(line)} | runs_of(line) for line in toxic]
    held = Counter(w for b in hot for w in b)
    names = sorted((w for w, n in held.items() if n > 2 and len(w) > 3), key=lambda w: (w.count(b" "), -len(w), w))
    place = {w: i for i, w in enumerate(names)}
    seen, clean_size = np.zeros(len(names)), 1
    for line in clean:
        words = {b"^" + w for w in _whole(line)}
        clean_size += len(words)
        seen[[place[w] for w in words | runs_of(line) if w in place]] += 1
    rate = 5 * len(toxic) / max(1, len(clean))
    usable = np.array([held[w] for w in names]) > rate * seen
    pairs = np.array([(place[w], i) for i, b in enumerate(hot) for w in b if w in place], dtype=np.int64).reshape(-1, 2)
    sizes = np.array([len(set(line)) for line in toxic])

    def surprise(texts: np.ndarray) -> np.ndarray:
        """How far each word's count in some toxic texts lies above what chance could give."""
        count = np.bincount(pairs[texts[pairs[:, 1]], 0], minlength=len(names))
        share = sizes[texts].sum() / (sizes[texts].sum() + clean_size)
        both = np.maximum(count + seen, 1)
        part = count / both
        bound = both * (part * np.log(np.maximum(part, 1e-9) / share) + (1 - part) * np.log(np.maximum(1 - part, 1e-9) / (1 - share)))
        tried = max(1, len(names))
        for _ in range(5):  # words too rare ever to pass don't count as tried
            tried = max(1, int((both * -np.log(share) > np.log(tried / CHANCE)).sum()))
        return np.where(part > share, bound, 0) - np.log(tried / CHANCE)

    left, chosen = np.ones(len(toxic), dtype=bool), []
    overall = surprise(left) if sizes.sum() else np.zeros(len(names))
    while usable.any():
        now = np.where(usable, np.maximum(overall, surprise(left)) if sizes[left].sum() else overall, -np.inf)
        best = int(now.argmax())
        if now[best] <= 0:
            break
        chosen.append(names[best])
        open_ = np.flatnonzero(usable)
        alike = open_[similarity([names[i] for i in open_], [names[best]])[:, 0] > ALIKE]
        usable[alike] = usable[best] = False
        taken = {names[best][1:], *(names[i][1:] for i in alike)}
        usable[[i for i in open_ if b" " in names[i] and not taken.isdisjoint(names[i][1:].split(b" "))]] = False  # nothing new
        covers = np.zeros(len(names), dtype=bool)
        covers[alike] = covers[best] = True
        left[pairs[covers[pairs[:, 0]], 1]] = False
    return chosen


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Linear SVM with squared hinge loss, by Newton steps; the last entry is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    weight = weight / weight.sum()
    for _ in range(30):
        inside = y * (x @ beta) < 1
        a, w = x[inside], weight[inside, None]
        new = np.linalg.solve((a * w).T @ a + ridge * np.eye(len(beta)), (a * w).T @ y[inside])
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta


def _fit_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a margin into a probability (Platt's method)."""
    x = np.column_stack([margin, np.ones(len(margin))])
    goal = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (goal - p) - 1e-4 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(max(beta[0], 0)), float(beta[1])


@dataclass
class ToxicityModel:
    """A text is as toxic as its most toxic word."""

    landmarks: list[bytes]
    weights: np.ndarray  # one per landmark, then the bias
    slope: float
    offset: float

    def margins(self, words: list[bytes]) -> np.ndarray:
        return _sharp(similarity(words, self.landmarks)) @ self.weights[:-1] + self.weights[-1]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Toxicity of each text, taken in small parts: words in sets need far more memory than text."""
        parts, start, size = [np.empty(0)], 0, 0
        for end, text in enumerate(texts):
            if size and size + len(text or "") > _PART_CHARS:
                parts.append(self._part_scores(texts[start:end]))
                start, size = end, 0
            size += len(text or "")
        return np.concatenate([*parts, self._part_scores(texts[start:])])

    def _part_scores(self, texts: list[str]) -> np.ndarray:
        own = self.weights.tobytes()
        if own not in _KNOWN:
            _KNOWN.clear()
        cache, near = _KNOWN.get(own, ({}, {}))
        lines = [line_of(t) for t in texts]
        if len(near) > _CACHED_WORDS:
            near = {w: near[w] for line in lines for w in line if w in near}
        bags = [words_of(line) | runs for line, runs in zip(lines, _near_runs(lines, self.landmarks, near))]
        seen = set().union(*bags)
        if len(cache) > _CACHED_WORDS:
            cache = {w: cache[w] for w in seen if w in cache}
        new = [w for w in seen if w not in cache]
        if new and self.landmarks:
            cache.update(zip(new, self.margins(new).tolist()))
        _KNOWN[own] = cache, near
        lowest = float(self.weights[-1])
        top = np.array([max((cache.get(w, lowest) for w in bag), default=lowest) for bag in bags])
        return 1 / (1 + np.exp(-np.clip(self.slope * top + self.offset, -30, 30)))


def train(texts: list[str], toxic: list[int], rounds: int = 6) -> ToxicityModel:
    """Fit the model on labelled texts.

    A toxic label says that some word is toxic, not which.  Training starts
    from the landmarks found in each toxic text, then alternates between
    fitting the machine and picking each text's most toxic word anew.  The
    most toxic words of clean texts weigh most against them.
    Without any landmark there is no sign of toxicity, and every text scores under 1 %.
    """
    y = np.array(toxic, dtype=float)
    lines = [line_of(t) for t in texts]
    sides = [[line for line, t in zip(lines, toxic) if bool(t) == side] for side in (True, False)]
    marks = _landmarks(*sides) if all(sides) else []
    if not marks:
        return ToxicityModel([], np.zeros(1), 0.0, -5.0)
    bags = [words_of(line) | runs for line, runs in zip(lines, _near_runs(lines, marks, {}))]
    hot, cold = [b for b, t in zip(bags, toxic) if t], [b for b, t in zip(bags, toxic) if not t]
    clean = sorted(set().union(*cold))
    known = set(clean)
    suspects = sorted(set().union(*hot) - known)
    place = {w: i for i, w in enumerate(suspects)} | {w: i for i, w in enumerate(clean)}
    own = [[place[w] for w in b if w not in known] for b in hot]
    others = [[place[w] for w in b] for b in cold if b]
    alike_clean, alike_hot = similarity(clean, marks), similarity(suspects, marks)
    # Clean words that come closest to an insult are landmarks too, to set the two apart.
    near = [clean[i] for i in np.argsort(-alike_clean.max(axis=1), kind="stable")[:8 * len(marks)]
            if clean[i] not in marks and len(clean[i]) <= max(map(len, marks))][:len(marks) // 3]
    marks = marks + near
    x_clean = np.column_stack([alike_clean, similarity(clean, near)])
    x_hot = np.column_stack([alike_hot, similarity(suspects, near)])
    value, vectors = np.linalg.eigh(_sharp(similarity(marks, marks)).astype(float))
    kept = value > 1e-3 * value.max()
    root = vectors[:, kept] / np.sqrt(value[kept])  # Nystroem map: kernel with the landmarks, whitened
    x_clean, x_hot = _sharp(x_clean) @ root, _sharp(x_hot) @ root
    closest = alike_hot.max(axis=1)
    telling = [i for rows in own for i in rows if closest[i] > 0.9]  # every insult counts, not one per text
    witness = telling
    rivals = list(range(len(clean)))
    for _ in range(rounds):
        x = np.vstack([x_hot[witness], x_clean, x_clean[rivals]])
        sizes = (len(witness), len(clean), len(rivals))
        side = np.repeat([1.0, -1.0, -1.0], sizes)
        share = np.array([0.3, 0.2, 0.5]) / np.maximum(1, sizes)
        beta = _fit_svm(x, side, np.repeat(share, sizes), 1e-5)
        margin, rival = x_hot @ beta[:-1] + beta[-1], x_clean @ beta[:-1] + beta[-1]
        best = [max(rows, key=margin.__getitem__) for rows in own if rows]
        witness = telling + [i for i in best if margin[i] > 0]
        rivals = [max(rows, key=rival.__getitem__) for rows in others] or rivals
    model = ToxicityModel(marks, np.append(root @ beta[:-1], beta[-1]).astype(np.float32), 1.0, 0.0)
    cache = dict(zip(clean, (x_clean @ beta[:-1] + beta[-1]).tolist())) | dict(zip(suspects, margin.tolist()))
    top = np.array([max((cache[w] for w in b), default=beta[-1]) for b in bags])
    explained = (y == 0) | (top > -0.5)  # a toxic label without any telling word is noise to the curve
    model.slope, model.offset = _fit_curve(top[explained], y[explained])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 1000, max_chars: int = 20_000) -> list[tuple[str, int]]:
    """At most ``per_class`` toxic and clean labelled texts of up to ``max_chars``
    characters, chosen by a hash of the id.  This bounds what the machine is
    fitted on; scoring covers everything."""
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = marked.join(docs.where(F.length("text") <= max_chars).select("doc_id").distinct(), "doc_id")
    parts = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    rows = docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(chosen, "doc_id").collect()
    return sorted((r["text"], int(r["toxic"])) for r in rows)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts get the lowest score."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t.decode() if t else "" for t in texts]))

    return of(utf8(text))
