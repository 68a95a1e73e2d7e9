"""Find personal data: mail addresses, IP addresses, card and phone numbers.

Strict patterns find the plain forms.  A semi-Markov conditional random field
adds what is written differently (a phone number without its plus sign, a card
number with unusual gaps): it scores whole candidate spans by their features
and picks boundaries and kinds together by dynamic programming over spans of
up to ``MAX_TOKENS`` tokens.  It learns from what the patterns find.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.common import spread_hash, table

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 6
#: Documents the random field is fitted on, at most about so many.
MAX_SAMPLE = 20_000
EPOCHS = 6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_MARKED = re.compile(r"[0-9@]")
_EDGE = ".,;:!?\"'()[]{}<>"

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")  # addresses start after the last one, in time linear in the text
    while at >= 0:
        name = at - len(text[free:at]) + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if domain and name < at:
            yield name, domain.end(), "email"
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def plain_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that the strict patterns find, by start and kind."""
    if not _MARKED.search(text):
        return []
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def zones(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that hold a digit or an at sign."""
    run: list[tuple[int, int]] = []
    at = 0
    while first := _MARKED.search(text, at):
        start = first.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        token = _TOKEN.match(text, start)
        if run and text[run[-1][1] : start].strip():
            yield run
            run = []
        run.append(token.span())
        at = token.end()
    if run:
        yield run


def features(text: str, start: int, end: int, tokens: int) -> list[str]:
    """What a candidate span looks like as a whole."""
    span = text[start:end]
    digits = _digits(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(20, len(m[0]))) + "d", span[:80]))
    marks = "".join(sorted(set(re.sub(r"[\w\s]", "", span[:80]))))
    found = [
        "any", f"shape {shape}", f"marks {marks}", f"tokens {tokens}", f"digits {min(20, len(digits))}",
        f"letters {len(digits) < len(re.sub(r'[^A-Za-z0-9]', '', span))}",
        f"groups {min(6, len(re.findall('[0-9]+', span)))} {min(20, len(digits))}",
    ]
    if "@" in span:
        found.append(f"mail {'.' in span.partition('@')[2]}")
    if 14 <= len(digits) <= 19:
        found.append(f"luhn {luhn(digits)}")
    if span.count(".") == 3:
        found.append(f"bytes {all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in span.split('.'))}")
    return found


def candidates(text: str, zone: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int, list[str]]]:
    """Features and character range of every span of tokens i to j (exclusive) of a zone."""
    found = {}
    for i in range(len(zone)):
        for j in range(i + 1, min(len(zone), i + MAX_TOKENS) + 1):
            start, end = zone[i][0], zone[j - 1][1]
            whole = text[start:end]
            end = start + len(whole.rstrip(_EDGE))
            start += len(whole) - len(whole.lstrip(_EDGE if "(" not in whole or ")" not in whole else _EDGE.replace("(", "")))
            if end > start:
                found[i, j] = start, end, features(text, start, end, j - i)
    return found


Weights = dict[tuple[str, str], float]


def _scores(spans: dict, weights: Weights) -> dict[tuple[int, int, str], float]:
    return {(i, j, k): sum(weights.get((f, k), 0.0) for f in found) for (i, j), (_, _, found) in spans.items() for k in KINDS}


def _add(a: float, b: float) -> float:
    a, b = max(a, b), min(a, b)
    return a + log(1 + exp(b - a)) if b > -1e300 else a


def fit(examples: list[tuple[int, dict, set]]) -> Weights:
    """Weights by stochastic gradient steps on the likelihood of whole segmentations.

    An example has its number of tokens, its candidate spans and the true
    (i, j, kind).  A token outside all spans scores 0.
    """
    weights: Weights = defaultdict(float)
    squares: Weights = defaultdict(lambda: 1e-6)
    order = random.Random(5)
    for _ in range(EPOCHS):
        order.shuffle(examples)
        for n, spans, truth in examples:
            score = _scores(spans, weights)
            ahead, behind = [0.0] + [-1e308] * n, [-1e308] * n + [0.0]
            by_end = defaultdict(list)
            for (i, j, _), s in score.items():
                by_end[j].append((i, s))
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1]
                for i, s in by_end[j]:
                    ahead[j] = _add(ahead[j], ahead[i] + s)
            for j in range(n, 0, -1):
                behind[j - 1] = _add(behind[j - 1], behind[j])
                for i, s in by_end[j]:
                    behind[i] = _add(behind[i], behind[j] + s)
            for (i, j, kind), s in score.items():
                slope = ((i, j, kind) in truth) - exp(min(0.0, ahead[i] + s + behind[j] - ahead[n]))
                if abs(slope) > 1e-3:
                    for f in spans[i, j][2]:
                        if order.random() < 0.8:  # hidden features make the others carry weight
                            squares[f, kind] += slope * slope
                            weights[f, kind] += 0.3 * (slope - 0.002 * weights[f, kind]) / squares[f, kind] ** 0.5
    return {f: w for f, w in weights.items() if abs(w) > 1e-3}


def best_spans(text: str, zone: list[tuple[int, int]], weights: Weights) -> list[Span]:
    """The most likely segmentation of a zone."""
    spans = candidates(text, zone)
    best: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(zone) + 1)
    by_end = defaultdict(list)
    for key, s in _scores(spans, weights).items():
        if s > 0:
            by_end[key[1]].append((key, s))
    for j in range(1, len(zone) + 1):
        best[j] = max([(best[j - 1][0], None), *((best[k[0]][0] + s, k) for k, s in by_end[j])], key=lambda x: x[0])
    found, j = [], len(zone)
    while j:
        key = best[j][1]
        if key:
            found.append((*spans[key[0], key[1]][:2], key[2]))
        j = key[0] if key else j - 1
    return found


def _varied(text: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """The text with its numbers written in other ways, and where they are then."""
    parts, found, at = [], [], 0
    size = 0
    for start, end, kind in spans:
        if start < at:
            continue
        span = text[start:end]
        if kind == "phone":
            span = draw.choice([span, span.lstrip("+"), re.sub(r"^\+[0-9]+ +", "", span), re.sub(r"[ ()-]+", ".", span.lstrip("+")).strip(".")])
        elif kind == "card":
            digits, gap = _digits(span), draw.choice(["", " ", "-", ".", "  "])
            span = gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))
        parts += [text[at:start], span]
        size += start - at
        found.append((size, size + len(span), kind))
        size += len(span)
        at = end
    return "".join(parts) + text[at:], found


def learn(texts: list[str]) -> Weights:
    """Fit the random field on the zones of some texts, half of them with varied numbers."""
    examples, draw = [], random.Random(3)
    for text in texts:
        spans = plain_spans(text)
        if draw.random() < 0.5:
            text, spans = _varied(text, spans, draw)
        for zone in zones(text):
            if len(zone) > 40:
                continue
            found = candidates(text, zone)
            known = {(a, b): key for key, (a, b, _) in reversed(found.items())}
            inside = [s for s in spans if zone[0][0] <= s[0] < zone[-1][1]]
            if all((a, b) in known for a, b, _ in inside):
                examples.append((len(zone), found, {(*known[a, b], k) for a, b, k in inside}))
    return fit(examples)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def all_spans(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those together with what the random field adds beside them."""
    plain = plain_spans(text)
    added, turn = [], 0
    reach = sorted(plain)
    for zone in zones(text):
        for a, b, kind in sorted(best_spans(text, zone, weights)):
            while turn < len(reach) and reach[turn][1] <= a:
                turn += 1
            at, free = turn, True
            while free and at < len(reach) and reach[at][0] < b:
                free = reach[at][1] <= a
                at += 1
            if free:
                added.append((a, b, kind))
    return plain, plain + added


def personal_data(docs: DataFrame, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """(doc_id, plain, spans): spans as text kind:start:end, by code points, joined with commas.

    ``plain`` are those of the patterns, ``spans`` all.  The random field is
    fitted on a repeatable sample of about ``max_sample`` documents with digits
    or at signs.  Null texts count as empty and have no spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    useful = texts.where(F.col("text").rlike("[0-9@]") & (F.length("text") < 20_000))
    share = min(1.0, max_sample / max(1, useful.count()))
    sample = useful.where(spread_hash("text") < F.lit(share * 2.0**63)).select("text").distinct().orderBy("text").toPandas()
    weights = docs.sparkSession.sparkContext.broadcast(learn(sample["text"].tolist()))

    @F.pandas_udf("struct<plain:string,spans:string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [tuple(map(joined, all_spans(text, weights.value))) for text in batch]
            yield pd.DataFrame(rows, columns=["plain", "spans"])

    return texts.select("doc_id", search("text").alias("found")).select("doc_id", "found.plain", "found.spans")


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain forms, and all spans."""
    found = personal_data(table(spark, data_dir, "documents"))
    counts = [F.regexp_count("plain", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")
