"""Personal data in texts: e-mail addresses, IP addresses, payment card and phone numbers.

Fixed patterns find the usual notations. A character tagger, trained on spans labelled by the
patterns and on the same data in other notations ("name [at] host.com", "(816) 555-0142"), adds
what the patterns miss. It reads overlapping windows around every digit and at-sign and joins what
their edges cut; where windows disagree, the surest spans that don't overlap win over the whole text.
"""

from __future__ import annotations

import random
import re
import uuid
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.char_tagger import PAD, CharTagger, encode
from quoteflow.llm.common import kept, sampled_texts, table, with_findings

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Where the tagger looks.
TRIGGER = re.compile(r"[0-9@]|[\[(]at[\])]")
DIGIT = re.compile(r"[0-9]")
SPACE = re.compile(r"\s")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
REST_OF_HOST = re.compile(r"[A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)*")
AT = re.compile(r" ?(?:@|[\[(]at[\])]) ?")

WIDTH, STRIDE, MARGIN = 80, 40, 24
#: No datum is longer than an e-mail address, which has at most so many characters.
LONGEST = 320
#: A tagged span counts if the network is at least this sure of its characters on average.
SURE = 0.8
#: The tagger learns from at most this many documents, and one window of each span in them.
TAUGHT_DOCUMENTS, TAUGHT_WINDOWS, TAUGHT_CHARS = 1200, 1600, 20_000

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a match can be of its kind."""
    digits = "".join(DIGIT.findall(text))
    if kind == "ip":
        return all(len(n := part.lstrip("0")) < 4 and int(n or 0) <= 255 for part in text.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def email_spans(text: str) -> list[Span]:
    """E-mail addresses: local part, at-sign, and a host of two labels or more.

    They are sought from each at-sign, as a pattern would start anew at every character before it.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        host = HOST.match(text, at + 1)
        free = at + 1
        if host and start < at:
            found.append(("email", start, host.end()))
            free = host.end()
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place. Matches that can't be of their kind are dropped."""
    kinds = KINDS[1:] if DIGIT.search(text) else ()
    return email_spans(text) + [
        (kind, m.start(), m.end())
        for kind in kinds for m in PATTERNS[kind].finditer(text) if plausible(kind, m[0])
    ]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _other_notation(kind: str, text: str, rng: random.Random) -> str:
    """The same datum as people also write it."""
    if kind == "email":
        return text.replace("@", rng.choice(["@", " [at] ", "(at)", " @ ", "[at]"]))
    digits = "".join(DIGIT.findall(text))
    if kind == "card":
        return rng.choice(["", " ", "-", "."]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == "phone" and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return rng.choice([text, f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{digits}"])
    return text


def _harmless(rng: random.Random) -> str:
    """Numbers that are no personal data: dates, versions, amounts, counts."""
    n = rng.randint
    return rng.choice(
        [f"{n(1900, 2030)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 9)}.{n(0, 20)}.{n(0, 9)}", f"{n(1, 999)},{n(0, 999):03}.{n(0, 99):02}",
         f"{n(0, 10 ** n(1, 7))}", f"{n(1, 28)}.{n(1, 12)}.{n(1900, 2030)}", f"{n(0, 23)}:{n(0, 59):02}", f"{n(0, 16**12):x}"]
    )


def teach_tagger(texts: list[str]) -> CharTagger | None:
    """Train on windows of the texts; None if there is nothing to learn from."""
    rng, windows, tags = random.Random(11), [], []
    for text in texts:
        spans = pattern_spans(text)
        free = [m.start() for m in TRIGGER.finditer(text) if not any(a <= m.start() < b for _, a, b in spans)]
        for kind, a, b in spans + [("", i, i) for i in rng.sample(free, min(2, len(free)))]:
            shown = _other_notation(kind, text[a:b], rng) if kind else _harmless(rng) + " " if rng.random() < 0.5 else ""
            room = max(0, WIDTH - len(shown))
            before = text[max(0, a - rng.randint(0, room)) : a]
            window = (before + shown + text[b : b + room - len(before)])[:WIDTH]
            labels = np.zeros(WIDTH, np.int64)
            for other, c, d in pattern_spans(window):
                labels[c:d] = 2 * KINDS.index(other) + 2
                labels[c] -= 1
            if kind:
                end = min(WIDTH, len(before) + len(shown))
                labels[len(before) : end] = 2 * KINDS.index(kind) + 2
                labels[len(before)] -= 1
            windows.append(np.pad(encode(window), (0, WIDTH - len(window)), constant_values=PAD))
            tags.append(labels)
    chosen = rng.sample(range(len(windows)), min(TAUGHT_WINDOWS, len(windows)))
    if not chosen:
        return None
    return CharTagger(2 * len(KINDS) + 1).fit(np.stack([windows[i] for i in chosen], 1), np.stack([tags[i] for i in chosen], 1))


def _stretches(text: str) -> list[tuple[int, int]]:
    """Where to look: around each trigger, up to white space within reach, joined where they meet."""
    out: list[list[int]] = []
    spaces: list[int] = []
    for m in TRIGGER.finditer(text):
        if out and m.end() + MARGIN <= out[-1][1]:
            continue
        spaces = spaces or [-1, *(s.start() for s in SPACE.finditer(text)), len(text)]
        start = max(m.start() - LONGEST, spaces[bisect_left(spaces, max(0, m.start() - MARGIN)) - 1] + 1)
        end = min(m.end() + LONGEST, spaces[bisect_left(spaces, min(len(text), m.end() + MARGIN))])
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _best_together(spans: dict[Span, float]) -> list[Span]:
    """The spans without overlap whose scores sum up highest."""
    order = sorted(spans, key=lambda s: (s[2], s[1], s[0]))
    ends, best = [0], [(0.0, None, 0)]  # by number of spans looked at: score, last span, where it was added
    for span in order:
        free = int(np.searchsorted(ends, span[1], side="right")) - 1
        taken = best[free][0] + spans[span]
        best.append((taken, span, free) if taken > best[-1][0] else (best[-1][0], None, len(best) - 1))
        ends.append(span[2])
    at, out = len(best) - 1, []
    while at:
        _, span, before = best[at]
        if span:
            out.append(span)
        at = before
    return out


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    places = []
    for i, text in enumerate(texts):
        for a, b in _stretches(text):
            places += [(i, start, a, b) for start in range(a, max(a + 1, b - (WIDTH - STRIDE)), STRIDE)]
    found: list[dict[Span, float]] = [{} for _ in texts]
    # The span that the end of the last window cut off: its text and stretch, the span, how sure it is.
    cut = None
    for at in range(0, len(places), 256):
        some = places[at : at + 256]
        chars = [encode(texts[i][start : start + WIDTH]) for i, start, _, _ in some]
        tags, sure = tagger.decode(np.stack([np.pad(c, (0, WIDTH - len(c)), constant_values=PAD) for c in chars], 1))
        for k, (i, start, a, b) in enumerate(some):
            row = tags[:, k]
            cuts = [0, *(np.flatnonzero((row[1:] != row[:-1]) & ~((row[1:] % 2 == 0) & (row[:-1] == row[1:] - 1))) + 1).tolist(), WIDTH]
            before, cut = cut, None
            for c, d in zip(cuts, cuts[1:], strict=False):
                if not row[c]:
                    continue
                kind, share, first = KINDS[(row[c] - 1) // 2], sure[c:d, k].mean(), start + c
                whole = row[c] % 2 == 1 and (c > 0 or start == a)
                options = [(first, share)] if whole else []
                if before and before[:2] == (i, a) and before[2][0] == kind and before[2][1] < first < before[2][2]:
                    options.append((before[2][1], min(share, before[3])))
                if not options:
                    continue
                if d == WIDTH and start + d < b:
                    # The next window shows how it goes on.
                    first, share = min(options)
                    cut = (i, a, (kind, first, start + d), share)
                    continue
                for first, share in options:
                    joins = first < start + c
                    if share >= SURE and start + d <= len(texts[i]) and (not joins or _complete(kind, texts[i][first : start + d])):
                        span = (kind, first, start + d)
                        found[i][span] = found[i].get(span, 0) + share * (start + d - first)
    return [_best_together(f) if f else [] for f in found]


def _complete(kind: str, text: str) -> bool:
    """Whether a tagged span has all that its kind needs."""
    digits = len(DIGIT.findall(text))
    if kind == "email":
        parts = AT.split(text)
        return len(parts) == 2 and parts[0] != "" and "." in parts[1].strip(".")
    if kind == "ip":
        return PATTERNS["ip"].fullmatch(text) is not None and plausible(kind, text)
    return plausible(kind, text) and (kind == "card" or digits >= 10)


def _grown(text: str, span: Span) -> Span:
    """An e-mail address with all characters that belong to it, where the tagger saw only a part."""
    kind, start, end = span
    if kind == "email":
        while start and text[start - 1] in LOCAL_PART:
            start -= 1
        end = REST_OF_HOST.match(text, end).end()
    return kind, start, end


def all_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text, what the patterns find, and that with what the tagger adds beside it."""
    base = [pattern_spans(t) for t in texts]
    more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    out = []
    for text, fixed, extra in zip(texts, base, more, strict=True):
        extra = {_grown(text, s) for s in extra}
        added = [s for s in extra if _complete(s[0], text[s[1] : s[2]]) and all(s[2] <= a or b <= s[1] for _, a, b in fixed)]
        out.append((fixed, sorted(fixed + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the personal data in its whole text.

    ``n_email`` to ``n_phone`` count what the patterns find and ``base_spans`` lists it as
    kind:start:end; ``spans`` has the tagger's finds too, and ``redacted`` is the text without
    them all. Places are in characters. A null text has no spans and stays null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text")).where(
        (F.length("text") <= TAUGHT_CHARS) & F.col("text").rlike("[0-9@]")
    )
    tagger = teach_tagger(sampled_texts(texts, TAUGHT_DOCUMENTS))
    shared, key = spark.sparkContext.broadcast(tagger), uuid.uuid4().hex
    counts = ", ".join(f"n_{k} long" for k in KINDS)

    def prepare():
        tagger = kept("personal data", key, lambda: shared.value)

        def find(texts: list[str | None]) -> list:
            found = all_spans([t or "" for t in texts], tagger)
            columns = [[sum(s[0] == k for s in base) for base, _ in found] for k in KINDS]
            clean = [t and redacted(t, every) for t, (_, every) in zip(texts, found, strict=True)]
            return [*columns, [joined(b) for b, _ in found], [joined(e) for _, e in found], clean]

        return find

    return with_findings(docs, text_column, prepare, f"{counts}, base_spans string, spans string, redacted string")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the patterns' spans, all spans."""
    found = find_personal_data(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
