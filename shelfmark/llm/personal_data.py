"""Personal data in documents: fixed patterns and a skip-chain conditional random field.

E-mail and network addresses, card and telephone numbers are found by pattern. A second
look takes the tokens with a digit or an at sign as a chain, in which tokens that repeat
or resemble each other are linked however far apart they stand. Loopy message passing lets
linked tokens agree on a label, so a number that is written in full once is recognised
where it is repeated in part. Tokens without a link are labelled by what they look like,
such as a card number that a pattern misses because another number stands before it. The
field learns from what the patterns find in a sample.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.texts import SPANS, map_texts, read_documents, row_hash, span_columns

KINDS = ["email", "ip", "card", "phone"]
# Spans that only the field finds are of these kinds.
LINKED_KINDS = [f"linked_{kind}" for kind in KINDS]
# Documents to learn from (about so many) and the least probability of a span of the field.
SAMPLE_DOCUMENTS = 20_000
LEAST_PROBABILITY = 0.95
ROUNDS = 8
# No number has more digits, so neighbouring tokens with more are several numbers.
MOST_DIGITS = 19
# Pairs of similar tokens with the same label that are taken as seen before any document.
AGREEING_PAIRS = 10

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_REST = re.compile(r"\S*")
_EDGE = ".,;:!?()[]{}<>\"'"


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of local part, at sign and dotted domain, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as its position in KINDS) and end of what the patterns find."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _tokens(text: str) -> list[tuple[int, int]]:
    """Runs without white space that hold a digit or an at sign, without outer marks."""
    found, after = [], 0
    for m in re.finditer(r"[0-9@]", text):
        if m.start() < after:
            continue
        start = m.start()
        while start > after and not text[start - 1].isspace():
            start -= 1
        end = _REST.match(text, m.start()).end()
        whole = text[start:end]
        start += len(whole) - len(whole.lstrip(_EDGE))
        found.append((start, max(start + 1, start + len(whole.strip(_EDGE)))))
        after = end
    return found


def _features(token: str) -> list[float]:
    """What a token looks like, whatever stands around it."""
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    return [1.0, "@" in token, token.count(".") == 3 and digits + 3 == len(token), token[0] == "+",
            digits == len(token), 12 <= digits <= 19, 7 <= digits <= 11, digits == 3, digits < 3,
            "-" in token and not letters, letters > 0, "=" in token or ":" in token,
            letters > 0 and digits > 8,
            digits == len(token) and 12 <= digits <= 19 and token.isascii() and _luhn(token)]


def _similar(token: str) -> str | None:
    """Tokens with the same key are linked: the same last seven digits, or else the same
    letters in either case. Short numbers are too common to mean anything."""
    digits = "".join(filter(str.isdigit, token))
    if len(digits) >= 7:
        return digits[-7:]
    return token.lower() if "@" in token else None


def _token_labels(tokens, spans) -> list[int]:
    """0 for a token outside all spans, else 1 plus the kind of the span."""
    labels, k = [], 0
    for start, end in tokens:
        while k < len(spans) and spans[k][2] <= start:
            k += 1
        labels.append(1 + spans[k][1] if k < len(spans) and spans[k][0] < end else 0)
    return labels


class Field(NamedTuple):
    """Log potentials: ``weights`` of features and labels, ``chain`` of the labels of
    neighbours and ``skip`` of those of similar tokens."""
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _neighbours(tokens) -> list[tuple[int, int]]:
    return [(k, k + 1) for k in range(len(tokens) - 1) if tokens[k + 1][0] - tokens[k][1] <= 3]


def _links(names: list[str]) -> list[tuple[int, int]]:
    """Each token with the previous similar one, so that links grow with the tokens."""
    last: dict[str, int] = {}
    links = []
    for k, name in enumerate(names):
        key = _similar(name)
        if key is not None:
            if key in last:
                links.append((last[key], k))
            last[key] = k
    return links


def fit_field(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Field:
    """Learns from about ``sample`` documents, chosen by a hash of ``doc_id``. Executors
    reduce them to counts by features and by pairs of labels, which are few.

    A token outside all patterns that resembles one inside may be the same number in part.
    Its label is not known, so nothing is learnt from it."""
    share = min(1.0, sample / max(1, documents.count()))
    chosen = documents.where(F.pmod(row_hash(), F.lit(1 << 20)) < int(share * (1 << 20)))

    def start():
        def observe(text):
            tokens = _tokens(text or "")
            names = [text[a:b] for a, b in tokens]
            labels = _token_labels(tokens, pattern_spans(text or ""))
            keys = [_similar(n) for n in names]
            matched = {key for key, label in zip(keys, labels) if label and key is not None}
            known = [label > 0 or key not in matched for key, label in zip(keys, labels)]
            rows = [("token", "".join(str(int(x)) for x in _features(n)), label)
                    for n, label, sure in zip(names, labels, known) if sure]
            for kind, pairs in (("chain", _neighbours(tokens)), ("skip", _links(names))):
                rows += [(kind, str(labels[a]), labels[b]) for a, b in pairs if known[a] and known[b]]
            return ([dict(zip(("part", "seen", "label"), row)) for row in rows],)

        return lambda texts: [observe(text) for text in texts]

    seen = map_texts(chosen, start, "rows array<struct<part: string, seen: string, label: int>>")
    counts = seen.select(F.inline("rows")).groupBy("part", "seen", "label").agg(
        F.count(F.lit(1)).alias("n")).collect()
    size = len(KINDS) + 1
    pairs = {"chain": np.ones((size, size)), "skip": 1 + AGREEING_PAIRS * np.eye(size)}
    for r in counts:
        if r["part"] != "token":
            pairs[r["part"]][int(r["seen"]), r["label"]] += r["n"]
    # association of two labels beyond how often each occurs
    potentials = {part: np.log(n * n.sum() / np.outer(n.sum(axis=1), n.sum(axis=0))).clip(-3, 3)
                  for part, n in pairs.items()}
    return Field(_fit_weights([r for r in counts if r["part"] == "token"], size),
                 potentials["chain"], potentials["skip"])


def _fit_weights(counts, size: int) -> np.ndarray:
    """Multinomial logistic regression by gradient steps."""
    weights = np.zeros((len(_features("0")), size))
    if not counts:
        return weights
    x = np.array([[float(c) for c in r["seen"]] for r in counts])
    n = np.array([r["n"] for r in counts], dtype=float)
    y = np.eye(size)[[r["label"] for r in counts]]
    n /= n.sum()
    for _ in range(3000):
        p = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights += x.T @ (n[:, None] * (y - p)) - 1e-5 * weights
    return weights


def label_probabilities(field: Field, tokens, names: list[str], labels: list[int]) -> np.ndarray:
    """The probability of each label of each token after message passing. Tokens within
    spans of the patterns keep their label."""
    nodes = np.array([_features(n) for n in names], dtype=float) @ field.weights
    known = np.array(labels) > 0
    nodes[known] = -20.0
    nodes[known, np.array(labels)[known]] = 0.0
    chain, skip = _neighbours(tokens), _links(names)
    edges = np.array(chain + skip, dtype=int).reshape(-1, 2)
    pair = np.concatenate([np.repeat(field.chain[None], len(chain), 0),
                           np.repeat(field.skip[None], len(skip), 0)])
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), nodes.shape[1]))
    for _ in range(ROUNDS if len(edges) else 0):
        total = nodes.copy()
        np.add.at(total, target, messages)
        sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + pair, axis=1)
        messages = (messages + sent - sent.max(axis=1, keepdims=True)) / 2
    total = nodes.copy()
    np.add.at(total, target, messages)
    likely = np.exp(total - total.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def find_spans(text: str | None, field: Field) -> list[tuple[int, int, int]]:
    """Spans of the patterns and, with kinds counted on from those, of the field."""
    if not text or not re.search("[0-9@]", text):
        return []
    spans = pattern_spans(text)
    tokens = _tokens(text)
    labels = _token_labels(tokens, spans)
    if all(labels):
        return spans
    names = [text[a:b] for a, b in tokens]
    likely = label_probabilities(field, tokens, names, labels)
    best = likely.argmax(axis=1)
    close = set(_neighbours(tokens))
    digits = [sum(map(str.isdigit, n)) for n in names]
    # tokens side by side with the same label are one number, and the surest speaks for it
    groups: list[list[int]] = []
    for k in np.flatnonzero(best > 0).tolist():
        if labels[k]:
            continue
        if groups and (groups[-1][-1], k) in close and best[k] == best[k - 1] and (
                sum(digits[j] for j in groups[-1]) + digits[k] <= MOST_DIGITS):
            groups[-1].append(k)
        else:
            groups.append([k])
    more = [(tokens[g[0]][0], len(KINDS) + int(best[g[0]]) - 1, tokens[g[-1]][1])
            for g in groups if likely[g].max() >= LEAST_PROBABILITY]
    return sorted(spans + more)


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive) in code points, by start.

    Spans of one kind do not overlap. A null or empty text has none; repeated rows each
    get a result, and an empty table gives none.
    """
    kinds = KINDS + LINKED_KINDS

    def start():
        return lambda texts: [([{"kind": kinds[k], "start": a, "end": b}
                                for a, k, b in find_spans(text, field)],) for text in texts]

    return map_texts(documents, start, f"spans {SPANS}")


def redact(documents: DataFrame, field: Field, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``text`` with each span replaced by its kind, such as
    ``<email>``. Where spans overlap, the one that starts first gives the name."""
    def start():
        def clean(text):
            parts, after = [], 0
            for a, k, b in find_spans(text, field):
                if a >= after:
                    parts += [text[after:a], f"<{KINDS[k % len(KINDS)]}>"]
                after = max(after, b)
            return ("".join([*parts, text[after:]]) if parts else text,)

        return lambda texts: [clean(text) for text in texts]

    return map_texts(documents, start, "text string", keep)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with counts and a digest of what the patterns find."""
    documents = read_documents(spark, data_dir)
    return span_columns(find_personal_data(documents, fit_field(documents)), KINDS)
