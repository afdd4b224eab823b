"""Finding secrets in documents through a trigram index.

Each rule is a regular expression. The trigrams that all its matches must contain form a
Boolean query; every run of texts gets an inverted index of the trigrams that the rules
ask for, the postings are intersected, and only the texts that remain are searched with
the expression itself. A rule without such trigrams searches every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.texts import SPANS, map_texts, read_documents, span_columns
from shelfmark.llm.trigrams import ANY, Segment, trigram_query


class Rule(NamedTuple):
    """``least``: the fewest characters of the group numbered ``group``."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
# Published formats of credentials: PEM keys, tokens of code hosts, chat and map
# services, signed web tokens and logins within addresses.
MORE_RULES = [
    Rule("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[A-Za-z0-9._~-]{1,64}:[^\s:/@]{6,128}@"),
]
RULES = BASE_RULES + MORE_RULES


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive) in code points of every
    match, by start and then in the order of the rules.

    Matches of one rule do not overlap; those of different rules may. A null or empty
    text has no spans. Repeated rows each get a result; an empty table gives none.
    """
    def start():
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        queries = [trigram_query(p) for p in patterns]
        index = Segment(sorted({t for q in queries for term in q for t in term}))

        def work(texts):
            index.build([(t or "").encode("utf-8").lower() for t in texts])
            found = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for k in range(len(texts)) if query == ANY else index.search(query):
                    found[k] += [
                        (m.start(), order, m.end()) for m in pattern.finditer(texts[k] or "")
                        if m.end(rule.group) - m.start(rule.group) >= rule.least]
            return [([{"kind": rules[order].kind, "start": a, "end": b}
                      for a, order, b in sorted(spans)],) for spans in found]

        return work

    return map_texts(documents, start, f"spans {SPANS}")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with counts and a digest of the assigned values,
    access keys and hexadecimal strings."""
    return span_columns(find_secrets(read_documents(spark, data_dir)),
                        [rule.kind for rule in BASE_RULES])
