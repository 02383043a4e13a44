"""Personal data in texts: fixed patterns, and a character-level BiLSTM with a CRF.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms. The network, trained in numpy from labelled examples, adds
spans in other forms (a phone number without its plus, say). Texts are read in
overlapping windows; each character takes its scores from the window in which
it stands furthest from an edge, and the tags of the whole text are then
decoded together.
"""

from __future__ import annotations

import ipaddress
import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelry.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# No match can start inside a run of digits, so looking behind changes nothing but the time.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(p and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    return 12 <= len(d := _digits(text)) <= 19 and luhn(d)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[Span]:
    """Addresses found from their @ signs, so that no long run of letters is tried twice."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        free = at + 1
        if domain:
            found.append(("email", begin, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind; those of different kinds may overlap."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# The network. Tags are 0 for other text and 1 + the kind's place in KINDS.
TAGS = 1 + len(KINDS)
HIDDEN = 8
WINDOW, EDGE = 512, 32
#: Characters that the network reads of a labelled example.
EXAMPLE = 192
#: Windows that are read side by side.
ABREAST = 1024

#: Added at each step, as values that fade out below 1e-38 are a hundred times slower to compute with.
TINY = np.float32(1e-20)

#: Classes of characters: digits, lower and upper case, other letters, spaces, line ends, each mark.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES = 6 + len(_MARKS)
_CLASS = np.full(129, 5, np.uint8)
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91], _CLASS[128], _CLASS[32] = 0, 1, 2, 3, 4
_CLASS[[ord(c) for c in _MARKS]] = np.arange(6, CLASSES)


def _read(text: str) -> np.ndarray:
    """The class of every character."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


class Direction:
    """One LSTM reading windows from left to right, with clipped-linear gates.

    Arrays hold one column per window. Gates are ordered input, forget, output,
    candidate.
    """

    def __init__(self, rng: np.random.Generator):
        h = HIDDEN
        self.x = (rng.standard_normal((4 * h, CLASSES)) * 0.4).astype(np.float32)
        self.h = (rng.standard_normal((4 * h, h)) * 0.3).astype(np.float32)
        self.x[: 3 * h] += 0.5
        self.x[h : 2 * h] += 0.3
        self.out = (rng.standard_normal((TAGS, h)) * 0.3).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.x, self.h, self.out]

    def forward(self, seen: np.ndarray, keep: list | None = None, scores: np.ndarray | None = None) -> np.ndarray:
        """Tag scores (step, tag, window) of characters (step, window), added to ``scores`` if given."""
        n, h = seen.shape[1], HIDDEN
        cell = np.zeros((h, n), np.float32)
        state = np.zeros((h, n), np.float32)
        if scores is None:
            scores = np.zeros((len(seen), TAGS, n), np.float32)
        # One product gives the scores of this step and what the next one adds to its gates.
        both = np.concatenate([self.h, self.out])
        passed = np.zeros((4 * h + TAGS, n), np.float32)
        gates = np.empty((4 * h, n), np.float32)
        for t, chars in enumerate(seen):
            if keep is not None:
                gates, before = np.empty((4 * h, n), np.float32), (state, cell)
            np.take(self.x, chars, axis=1, out=gates, mode="clip")
            gates += passed[: 4 * h]
            np.clip(gates[: 3 * h], 0, 1, out=gates[: 3 * h])
            np.clip(gates[3 * h :], -1, 1, out=gates[3 * h :])
            cell = gates[h : 2 * h] * cell
            cell += gates[:h] * gates[3 * h :]
            cell += TINY
            state = np.clip(cell, -1, 1)
            state *= gates[2 * h : 3 * h]
            np.matmul(both, state, out=passed)
            scores[t] += passed[4 * h :]
            if keep is not None:
                keep.append((gates, *before, cell, state))
        return scores

    def backward(self, seen: np.ndarray, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights from those of the tag scores."""
        h = HIDDEN
        gx, gh, gout = (np.zeros_like(w) for w in self.weights())
        dstate = dcell = np.zeros_like(kept[0][1])
        for t in range(len(seen) - 1, -1, -1):
            gates, state0, cell0, cell, state = kept[t]
            i, f, o, g = gates[:h], gates[h : 2 * h], gates[2 * h : 3 * h], gates[3 * h :]
            gout += slope[t] @ state.T
            dstate = dstate + self.out.T @ slope[t]
            dcell = dcell + dstate * o * (np.abs(cell) < 1)
            dgates = np.concatenate([dcell * g, dcell * cell0, dstate * np.clip(cell, -1, 1), dcell * i])
            dgates *= np.concatenate([(gates[: 3 * h] > 0) & (gates[: 3 * h] < 1), np.abs(g) < 1])
            gh += dgates @ state0.T
            one = np.zeros((seen.shape[1], CLASSES), np.float32)
            one[np.arange(seen.shape[1]), seen[t]] = 1
            gx += dgates @ one
            dstate, dcell = self.h.T @ dgates, dcell * f + TINY
        return [gx, gh, gout]


class Tagger:
    """Both directions, a bias per tag, and the CRF's scores of neighbouring tags."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.bias = np.zeros(TAGS, np.float32)
        self.moves = np.zeros((TAGS, TAGS), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [*self.ahead.weights(), *self.back.weights(), self.bias, self.moves]

    def scores(self, seen: np.ndarray) -> np.ndarray:
        out = self.ahead.forward(seen)
        self.back.forward(seen[::-1], scores=out[::-1])
        out += self.bias[:, None]
        return out

    def slopes(self, seen: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the negative log-likelihood of the tags (step, window)."""
        kept: tuple[list, list] = ([], [])
        scores = self.ahead.forward(seen, kept[0]) + self.back.forward(seen[::-1], kept[1])[::-1] + self.bias[:, None]
        steps, n = seen.shape
        chance = np.exp(scores - scores.max(1, keepdims=True))
        move = np.exp(self.moves)
        ahead, back = np.empty_like(chance), np.empty_like(chance)
        ahead[0], back[-1] = chance[0] / chance[0].sum(0), 1 / TAGS
        for t in range(1, steps):
            ahead[t] = chance[t] * (move.T @ ahead[t - 1])
            ahead[t] /= ahead[t].sum(0)
        gmoves = np.zeros_like(self.moves)
        for t in range(steps - 2, -1, -1):
            later = chance[t + 1] * back[t + 1]
            back[t] = move @ later
            gmoves += (ahead[t] / (ahead[t] * back[t]).sum(0)) @ later.T * move
            back[t] /= back[t].sum(0)
        slope = ahead * back
        slope /= slope.sum(1, keepdims=True)
        slope[np.arange(steps)[:, None], tags, np.arange(n)[None]] -= 1
        np.add.at(gmoves, (tags[:-1], tags[1:]), -1)
        slope, gmoves = slope / n, gmoves / n
        ahead_g = self.ahead.backward(seen, kept[0], slope)
        back_g = self.back.backward(seen[::-1], kept[1], slope[::-1])
        return [*ahead_g, *back_g, slope.sum((0, 2)), gmoves]

    def _decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of a stretch (step, tag) that other text surrounds."""
        best, came = scores[0] + self.moves[0], []
        for row in scores[1:]:
            sums = best[:, None] + self.moves
            came.append(sums.argmax(0))
            best = sums.max(0) + row
        tag = int((best + self.moves[:, 0]).argmax())
        tags = [tag]
        for back in reversed(came):
            tags.append(tag := int(back[tag]))
        return np.array(tags[::-1])

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Spans of every text, decoded over the whole of it.

        Where other text beats every tag by more than neighbours can make up
        for, it is part of the best path whatever surrounds it. Only the
        stretches between such characters are searched.
        """
        step = WINDOW - 2 * EDGE
        codes = [_read(t) for t in texts]
        counts = [-(-len(c) // step) for c in codes]
        data = np.full((sum(counts), WINDOW), 5, np.uint8)
        at = 0
        for c, n in zip(codes, counts):
            padded = np.full(n * step + 2 * EDGE, 5, np.uint8)
            padded[EDGE : EDGE + len(c)] = c
            if n:
                data[at : at + n] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]
            at += n
        moves = self.moves
        gain = (moves.max(0) + moves.max(1))[1:] - moves[:, 0].min() - moves[0].min()
        open_at, open_scores = [np.empty(0, np.int64)], [np.empty((0, TAGS), np.float32)]
        for at in range(0, len(data), ABREAST):
            scores = self.scores(np.ascontiguousarray(data[at : at + ABREAST].T))[EDGE:-EDGE]
            best = scores[:, 1] + gain[0]
            for k in range(2, TAGS):
                np.maximum(best, scores[:, k] + gain[k - 1], out=best)
            unsure = best >= scores[:, 0]
            where, window = np.nonzero(unsure)
            open_at.append((window + at) * step + where)
            open_scores.append(scores[where, :, window])
        place, scores = np.concatenate(open_at), np.concatenate(open_scores)
        order = np.argsort(place)
        starts = np.r_[0, np.cumsum(counts)] * step
        doc = np.searchsorted(starts, place[order], "right") - 1
        own = place[order] - starts[doc]
        inside = own < np.array([len(c) for c in codes])[doc] if len(own) else slice(0)
        own, doc, scores = own[inside], doc[inside], scores[order][inside]
        found: list[list[Span]] = [[] for _ in texts]
        for s, e in self._hopeful(own, doc, scores):
            tags = self._decode(scores[s:e])
            edges = np.r_[0, np.flatnonzero(np.diff(tags)) + 1, len(tags)]
            first = int(own[s])
            found[doc[s]] += [(KINDS[tags[i] - 1], first + int(i), first + int(j)) for i, j in zip(edges, edges[1:]) if tags[i]]
        return found

    def _hopeful(self, own: np.ndarray, doc: np.ndarray, scores: np.ndarray):
        """Stretches (first, end) of neighbouring characters whose best path may hold a span.

        A span gains at most the lead of its characters over other text, each
        with the dearest move between spans' tags, and the moves into and out of it.
        """
        if not len(own):
            return []
        moves = self.moves
        within = moves[1:, 1:].max() - moves[0, 0]
        lead = np.maximum(scores[:, 1:].max(1) - scores[:, 0] + within, 0)
        border = moves[0, 1:].max() + moves[1:, 0].max() - moves[0, 0] - moves[1:, 1:].max()
        cuts = np.r_[0, np.flatnonzero((np.diff(own) != 1) | (np.diff(doc) != 0)) + 1]
        kept = np.add.reduceat(lead, cuts) + border > 0
        return zip(cuts[kept].tolist(), np.r_[cuts[1:], len(own)][kept].tolist())


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up line of words with personal data of known place in it.

    Besides the forms that the patterns know there are others: spelled-out or
    accented addresses, IP addresses of eight groups, and numbers with unusual
    marks between their parts.
    """
    some = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    digits = lambda n: some("0123456789", n, n)
    letters = lambda low, high: some("etaoinshrdlucmfgpbvkw" * 3 + "éüñç", low, high)
    case = rng.choice([str, str, str, str.capitalize, str.upper])
    mark = rng.choice(["", "", "", *"!?:;*#%$|\"'"])
    word = lambda: case(letters(1, 11)) + (mark if rng.random() < 0.2 else "")

    def parts(*sizes: int, marks=(" ", "-", ".", "/")) -> str:
        return rng.choice(marks).join(map(digits, sizes))

    def email() -> str:
        at, dot = rng.choice([("@", "."), ("@", "."), (" @ ", "."), (" [at] ", "."), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]")])
        name = rng.choice(["", "", ".", "_", "-"]).join(letters(2, 8) for _ in range(2)) + digits(rng.choice([0, 0, 2]))
        return case(name + at + letters(2, 9) + digits(rng.choice([0, 0, 1])) + "".join(dot + some("comrgnetduk", 2, 4) for _ in range(rng.randint(1, 2))))

    def ip() -> str:
        groups = [some("0123456789abcdef", 1, 4) for _ in range(8)]
        short = ":".join(groups[: rng.randint(1, 4)]) + "::" + ":".join(groups[4 : rng.randint(5, 7)])
        return rng.choice([".".join(str(rng.randint(0, 255)) for _ in range(4)), ":".join(groups), short])

    def phone() -> str:
        area = rng.choice(["({})", "{}"]).format("0" + digits(rng.randint(2, 4)))
        ahead = rng.choice(["+" + digits(rng.randint(1, 2)) + " ", "00" + digits(2) + " ", "", ""])
        return ahead + area + rng.choice([" ", "-", "/"]) + parts(*rng.choice([(3, 4), (4, 4), (2, 2, 2), (3, 3)]), marks=" -.")

    card = lambda: parts(*rng.choice([(4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5), (16,)]), marks=("", " ", "-", ".", "/", "  "))
    plain = [
        lambda: digits(rng.randint(1, 7)), lambda: parts(1, 2, marks=".,:"), lambda: parts(4, 2, 2, marks="-/."), lambda: parts(2, 2, 2, marks=":"),
        lambda: some("0123456789abcdef", 8, 40), lambda: f"({letters(3, 9)})", lambda: f"{letters(3, 8)}.{letters(2, 5)}",
    ]
    makers = dict(zip(KINDS, (email, ip, card, phone)))
    text, spans = "", []
    while len(text) < 2 * EXAMPLE:
        draw = rng.random()
        if draw < 0.12:
            kind = rng.choice(KINDS)
            piece = makers[kind]()
            spans.append((kind, len(text), len(text) + len(piece)))
            text += piece
        elif draw < 0.2:
            text += rng.choice(plain)()
        else:
            text += word()
        text += rng.choice([" ", " ", " ", " ", ", ", ". ", ".\n", "\n"])
    return text, spans


def labelled_examples(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Made-up lines with labelled spans, the same for the same seed."""
    rng = random.Random(seed)
    return [_example(rng) for _ in range(count)]


@lru_cache(1)
def trained_tagger(examples: int = 3000, steps: int = 450, seed: int = 0) -> Tagger:
    """Train on labelled examples with Adam; 450 steps take about a minute."""
    made = labelled_examples(examples, seed)
    seen, tags = np.full((EXAMPLE, len(made)), 5), np.zeros((EXAMPLE, len(made)), np.int64)
    for i, (text, spans) in enumerate(made):
        seen[:, i] = _read(text)[:EXAMPLE]
        for kind, a, b in spans:
            tags[a:b, i] = 1 + KINDS.index(kind)
    rng, model = np.random.default_rng(seed), Tagger(seed)
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    for step in range(1, steps + 1):
        rows = rng.choice(len(made), min(len(made), 160), replace=False)
        slopes = model.slopes(seen[:, rows], tags[:, rows])
        norm = np.sqrt(sum((g**2).sum() for g in slopes))
        for w, g, m, v in zip(model.weights(), slopes, first, second):
            g = g * min(1.0, 20 / norm)
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= 0.02 * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


_AT, _DOT = r"(?:\s?@\s?|\s?[\[(]at[\])]\s?)", r"(?:\.|\s?[\[(]dot[\])]\s?)"
_ADDRESS = re.compile(rf"[\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+", re.IGNORECASE)


def _is_ipv6(text: str) -> bool:
    """Whether a text is an address of eight groups; without digits, as in ``a::b``, it is taken for code."""
    if ":" not in text or len(text) < 6 or not _DIGIT.search(text):
        return False
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


_HOLDS = {
    "email": lambda t: bool(_ADDRESS.fullmatch(t)),
    "ip": lambda t: _is_ipv6(t) or (bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", t)) and _is_ip(t)),
    "card": _is_card,
    "phone": _is_phone,
}


def all_spans(text: str, tagged: list[Span], base: list[Span]) -> list[Span]:
    """The pattern spans and those tagged spans that overlap none and are sound for their kind."""
    added = []
    for kind, a, b in tagged:
        if all(b <= s or a >= e for _, s, e in base) and _HOLDS[kind](text[a:b]):
            added.append((kind, a, b))
    return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _groups(texts: list, chars: int = 2_000_000):
    """Neighbouring texts with about ``chars`` characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= chars:
            yield group
            group, size = [], 0
    yield group


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (kind, start, end in characters) of every whole text.

    ``base`` holds what the patterns find, ``spans`` also what the network adds.
    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def start():
        tagger = shared.value

        def work(texts):
            base, spans = [], []
            for group in _groups([(t or b"").decode() for t in texts]):
                for text, tagged in zip(group, tagger.tag(group)):
                    base.append(pattern_spans(text))
                    spans.append(all_spans(text, tagged, base[-1]))
            as_rows = lambda column: [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in column]
            return {"base": as_rows(base), "spans": as_rows(spans)}

        return work

    return map_texts(docs, start, [("base", _SPANS), ("spans", _SPANS)])


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping ones by the first's."""
    out, done = [], 0
    for kind, a, b in spans:
        if a >= done:
            out += [text[done:a], f"<{kind}>"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id`` and ``clean_text``: whole texts with personal data masked; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def start():
        tagger = shared.value

        def work(texts):
            clean = []
            for group in _groups([(t or b"").decode() for t in texts]):
                clean += [mask_spans(t, all_spans(t, tagged, pattern_spans(t))) for t, tagged in zip(group, tagger.tag(group))]
            return {"clean_text": [None if t is None else c for t, c in zip(texts, clean)]}

        return work

    return map_texts(docs, start, [("clean_text", pa.string())])
