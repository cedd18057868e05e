"""Personal data in texts: fixed patterns, joined by a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. The
random field looks at the places around digits and @ signs, spelled out or not, and finds looser spellings.
Features describe whole spans (digit groups, checksums, cue words before), and dynamic
programming over spans of bounded length chooses boundaries and kinds together."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from tabflow.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
# A run of digits is entered at its first digit only, which changes no match but keeps
# long runs linear; the address pattern is tried from @ signs for the same reason.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]|[(\[]at[)\]]", re.I)
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s|.", re.S)
REACH = 32        # characters around an anchor that its window holds
SPAN_TOKENS = 16  # longest span
MARGIN = 2.0      # log-odds by which a span must beat leaving its place alone


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed personal data as (kind, start, end), by kind, then by place."""
    spans = [("email", *s) for s in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


CUES = [re.compile(p, re.I) for p in (
    r"(e-?mail|contact|write|mailto)\W*(\w+\W+)?$", r"\b(ip|host|server|address)\W*(\w+\W+)?$",
    r"(card|visa|mastercard|payment)\W*(\w+\W+)?$", r"(phone|tel|call|mobile|fax|dial)\W*(\w+\W+)?$")]
_SHAPES = [re.compile(p, re.I) for p in (
    r"[\w.%+-]+ ?(@|\(at\)|\[at\]| at ) ?[\w-]+( ?(\.|\(dot\)|\[dot\]| dot ) ?[\w-]+)+",
    r"[0-9]{1,3}( ?(\.|\[\.\]|\(\.\)| dot ) ?[0-9]{1,3}){3}", r"[0-9]{4}([ ./_-]?[0-9]{4}){3}[0-9]{0,3}",
    r"(00|\+)?[0-9]{0,3}[ .-]?\(?[0-9]{3}\)?[ ./-]?[0-9]{3}[ ./-]?[0-9]{4}", r"(00|\+) ?[0-9].*", r"[0-9 ().+/-]+", r"[0-9]+", r".*[a-z].*")]
_LENGTHS = ((0, 0), (1, 7), (8, 9), (10, 11), (12, 15), (16, 16), (17, 19), (20, 10**9))


def span_features(text: str, start: int, end: int) -> list[int]:
    """1 or 0 for each property of the whole span and of what stands beside it."""
    span, before = text[start:end], text[max(0, start - 24):start]
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    glued = text[start - 1:start] in tuple("._-/=@\"#$€:") or (text[end:end + 1] in tuple("_-/=@\"%") or bool(re.match(r"[.:,][0-9A-Za-z]", text[end:end + 2])))
    return [1, *(a <= len(digits) <= b for a, b in _LENGTHS), *(bool(s.fullmatch(span)) for s in _SHAPES),
            len(digits) >= 16 and luhn(digits), len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups),
            span.count("(") != span.count(")"), glued, "\n" in span, *(bool(c.search(before)) for c in CUES)]


def candidates(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of tokens of a window, and its candidate spans as (first token, token after the
    last, start, end): they begin and end at whole words or numbers and hold a digit or an @ sign."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    joins = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    spans = []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+(") or joins(a):
            continue
        anchored = False
        for j, (c, b) in enumerate(tokens[i:i + SPAN_TOKENS], i + 1):
            anchored |= text[c] in "@0123456789" or text[c - 1:c] in ("(", "[") and text[c:b].lower() == "at"
            if anchored and text[b - 1].isalnum() and not joins(b):
                spans.append((i, j, a, b))
    return len(tokens), spans


class SpanField:
    """A semi-Markov conditional random field: a window is cut into single tokens that mean
    nothing (score 0) and spans of a kind (score: features times that kind's weights)."""

    def __init__(self):
        self.weights = np.zeros((len(KINDS), len(span_features("0", 0, 1))))

    def _forward(self, n: int, spans: list, scores: np.ndarray) -> np.ndarray:
        """Log-sum over all ways to cut the first i tokens."""
        total, ending = np.zeros(n + 1), [[] for _ in range(n + 1)]
        for k, (i, j, *_) in enumerate(spans):
            ending[j].append((i, k))
        for j in range(1, n + 1):
            total[j] = np.logaddexp.reduce([total[j - 1], *(total[i] + s for i, k in ending[j] for s in scores[k])])
        return total

    def gradient(self, text: str, wanted: dict[tuple[int, int], int]) -> np.ndarray:
        """Of the log-likelihood of the wanted spans (start, end): kind."""
        n, spans = candidates(text, 0, len(text))
        if not spans:
            return np.zeros_like(self.weights)
        x = np.array([span_features(text, a, b) for _, _, a, b in spans], float)
        scores = x @ self.weights.T
        ahead = self._forward(n, spans, scores)
        mirrored = self._forward(n, [(n - j, n - i) for i, j, *_ in spans], scores)[::-1]
        i, j = np.array([s[:2] for s in spans]).T
        expected = np.exp(ahead[i][:, None] + scores + mirrored[j][:, None] - ahead[n])
        observed = np.zeros_like(expected)
        for k, (_, _, a, b) in enumerate(spans):
            if (a, b) in wanted:
                observed[k, wanted[a, b]] = 1
        return (observed - expected).T @ x

    def fit(self, examples: list[tuple[str, dict]], epochs: int = 12, rate: float = 0.5, penalty: float = 1e-3) -> None:
        square = np.full_like(self.weights, 1e-6)
        for _ in range(epochs):
            for text, wanted in examples:
                g = self.gradient(text, wanted) - penalty * self.weights
                square += g * g
                self.weights += rate * g / np.sqrt(square)

    def spans(self, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
        """The best way to cut a window, as (kind, start, end)."""
        n, spans = candidates(text, start, end)
        if not spans:
            return []
        scores = np.array([span_features(text, a, b) for _, _, a, b in spans], float) @ self.weights.T - MARGIN
        kinds, tops = scores.argmax(1), scores.max(1)
        best, back, ending = [0.0] * (n + 1), [-1] * (n + 1), [[] for _ in range(n + 1)]
        for k in np.flatnonzero(tops > 0).tolist():
            ending[spans[k][1]].append(k)
        for j in range(1, n + 1):
            best[j] = best[j - 1]
            for k in ending[j]:
                if best[spans[k][0]] + tops[k] > best[j]:
                    best[j], back[j] = best[spans[k][0]] + tops[k], k
        found, j = [], n
        while j:
            k = back[j]
            if k >= 0:
                found.append((KINDS[kinds[k]], *spans[k][2:]))
            j = spans[k][0] if k >= 0 else j - 1
        return found[::-1]


def training_texts(count: int = 160, seed: int = 5) -> list[tuple[str, dict[tuple[int, int], int]]]:
    """Made-up sentences with personal data in regular and loose spellings, and with numbers
    that are none: versions, dates, amounts, keys."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        body = "4" + number(14)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def personal(kind: int) -> str:
        if kind == 0:
            at, dot = rng.choice([("@", "."), ("@", "."), (" @ ", "."), ("(at)", "."), ("[at]", "[dot]")])
            return f"{word()}{rng.choice(['.', '_', ''])}{rng.choice([number(2), word()])}{at}{word()}{dot}{rng.choice(['com', 'org', 'de'])}"
        if kind == 1:
            return rng.choice([".", ".", "[.]", " dot "]).join(str(rng.randint(1, 255)) for _ in range(4))
        if kind == 2:
            digits = card()
            return rng.choice(["", " ", "-", ".", "/"]).join(digits[i:i + 4] for i in range(0, 16, 4))
        return rng.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "001 {} {} {}", "{}.{}.{}"]).format(number(3), number(3), number(4))

    def harmless() -> str:
        return rng.choice([f"{number(1)}.{number(1)}", f"Version {number(1)}.{number(1)}.{number(2)}", f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)}",
                           f"${number(3)}.{number(2)}", f"key={number(6)}{word()}{number(9)}", f'"{number(3)}{word()}{number(12)}a"', number(rng.randint(1, 7)),
                           f"{number(16)}{number(8)}", f"@{word()}", f"{number(2)}:{number(2)}", f"{number(3)},{number(3)},{number(3)}", number(10), f"{number(2)} {number(2)} {number(2)}"])

    texts = []
    for i in range(count):
        text, wanted = " ".join(word() for _ in range(rng.randint(0, 3))), {}
        if i % 2:
            text += " " + harmless()
        else:
            kind = i // 2 % 4
            text += rng.choice([" ", " ", (" email ", " ip ", " card ", " phone ")[kind]])
            found = personal(kind)
            wanted[len(text), len(text) + len(found)] = kind
            text += found
        texts.append((text + rng.choice([" ", ". ", ", "]) + word(), wanted))
    return texts


@cache
def trained_field() -> SpanField:
    field = SpanField()
    field.fit(training_texts())
    return field


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and @ signs, apart from each other, cut at line ends
    and words."""
    begin = end = -1
    for m in _ANCHOR.finditer(text):
        if m.start() > end:
            if end >= 0:
                yield begin, end
            begin = max(m.start() - REACH, end, 0)
            begin = max(begin, text.rfind("\n", begin, m.start()) + 1)
        end = min(len(text), m.end() + REACH)
    if end >= 0:
        yield begin, end


def personal_spans(text: str, field: SpanField) -> tuple[list, list]:
    """The patterns' spans, and those together with the field's: the patterns' stay as they are, and
    the field's are added where they touch none."""
    base = pattern_spans(text)
    found = [s for w in windows(text) for s in field.spans(text, *w)]
    new = [s for s in found if all(s[2] <= b[1] or b[2] <= s[1] for b in base)] if len(base) < 50 else _apart(found, base)
    return base, sorted(base + new, key=lambda s: (KINDS.index(s[0]), s[1:]))


def _apart(found: list, base: list) -> list:
    """As above, for texts with many spans: both lists are walked once."""
    taken, kept, at, reach = sorted((b[1:] for b in base)), [], 0, -1
    for s in found:
        while at < len(taken) and taken[at][0] < s[2]:
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= s[1]:
            kept.append(s)
    return kept


def find_personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """``doc_id``, ``patterns`` and ``spans`` (arrays of kind, start and end in code points; the end is
    exclusive) for every row; null texts hold none."""
    field = field or trained_field()

    def start() -> Callable:
        name = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

        def find(texts: list[bytes | None]):
            both = [personal_spans((t or b"").decode(), field) for t in texts]
            return [name(b) for b, _ in both], [name(s) for _, s in both]
        return find

    span = "array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, start, f"patterns {span}, spans {span}")
