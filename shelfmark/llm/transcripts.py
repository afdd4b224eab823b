"""Chat transcripts as plain text, parsed into turns with roles.

The lines of a transcript are the outputs of a hidden Markov model. Its states are the
roles, each either beginning a turn or going on with it; what is seen of a line is the
speaker marker at its start, whether a blank line precedes it, whether it asks a question
and how long it is. The Viterbi path gives the turns, also where markers are missing or
unusual, and these are rendered in one format.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.texts import map_texts

ROLES = ["system", "user", "assistant"]
STATES = [f"{role}:{part}" for role in ROLES for part in ("first", "more")]
# Speaker markers that the model tells apart.
MARKERS_KEPT = 200
_MARKER = re.compile(r"[#*\[<\s]{0,6}([A-Za-z]{1,12})[\]*>]{0,3}\s?[:>]\s*")
TURN = "<|{role}|>\n{text}\n<|end|>\n"


class TurnModel(NamedTuple):
    states: list[str]
    start: np.ndarray
    step: np.ndarray
    seen: dict[str, np.ndarray]
    unseen: np.ndarray


def _observe(lines: list[str]) -> list[tuple[int, str]]:
    """Position and features of the lines that hold text."""
    found, blank = [], True
    for k, line in enumerate(lines):
        if line.strip():
            marker = _MARKER.match(line)
            length = min(3, len(line).bit_length() // 3)
            found.append((k, f"{marker[1].lower() if marker else ''}|{int(blank)}"
                             f"{int(line.rstrip().endswith('?'))}{length}"))
        blank = not line.strip()
    return found


def fit_turns(labelled: DataFrame) -> TurnModel:
    """Learns from transcripts (``doc_id``, ``text``) with ``states``, the state of each
    line that holds text. The roles are those that occur there. Spark counts starts, steps
    and features; only counts of the most frequent features are gathered."""
    def start():
        def pairs(row):
            seen = [f for _, f in _observe((row["text"] or "").split("\n"))]
            states = row["states"] or []
            before = ["", *states]
            return ([{"before": b, "state": s, "seen": f} for b, s, f in zip(before, states, seen)],)

        return lambda rows: [pairs(row) for row in rows]

    source = labelled.select("doc_id", F.struct("text", "states").alias("text"))
    rows = map_texts(source, start, "rows array<struct<before: string, state: string, seen: string>>"
                     ).select(F.inline("rows"))
    # a row for each pair of states
    pairs = rows.groupBy("before", "state").count().collect()
    states = sorted({r["state"] for r in pairs}) or STATES
    size = len(states)
    steps = np.full((size + 1, size), 0.1)
    for r in pairs:
        steps[states.index(r["before"]) if r["before"] else size, states.index(r["state"])] += r["count"]
    counts = rows.groupBy("seen", "state").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("state").orderBy(F.desc("n"), "seen")
    kept = counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= MARKERS_KEPT)
    seen: dict[str, np.ndarray] = {}
    for r in kept.collect():
        seen.setdefault(r["seen"], np.full(size, 0.1))[states.index(r["state"])] += r["n"]
    total = sum(seen.values(), np.ones(size))
    steps = np.log(steps / steps.sum(axis=1, keepdims=True))
    return TurnModel(states, steps[size], steps[:size], {k: np.log(v / total) for k, v in seen.items()},
                     np.log(0.1 / total))


def _viterbi(model: TurnModel, seen: list[str]) -> list[int]:
    best, back = model.start + model.seen.get(seen[0], model.unseen), []
    for feature in seen[1:]:
        paths = best[:, None] + model.step
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + model.seen.get(feature, model.unseen)
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def _turns(text: str | None, model: TurnModel) -> list[dict[str, str]]:
    lines = (text or "").split("\n")
    seen = _observe(lines)
    if not seen:
        return []
    turns: list[tuple[str, list[str]]] = []
    after = 0
    for (k, feature), state in zip(seen, _viterbi(model, [f for _, f in seen])):
        role, part = model.states[state].rsplit(":", 1)
        if part == "first" or not turns or turns[-1][0] != role:
            marker = _MARKER.match(lines[k]) if feature[0] != "|" else None
            turns.append((role, [lines[k][marker.end():] if marker else lines[k]]))
        else:
            turns[-1][1].extend(lines[after:k + 1])
        after = k + 1
    return [{"role": role, "text": "\n".join(part).strip()} for role, part in turns]


def parse_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """``doc_id``, ``turns`` (role and text) and ``rendered``, all turns in one format.

    A null text or one without anything but white space has no turns and is rendered as an
    empty text. Repeated rows each get a result.
    """
    def start():
        def parse(text):
            turns = _turns(text, model)
            return turns, "".join(TURN.format(**turn) for turn in turns)

        return lambda texts: [parse(text) for text in texts]

    return map_texts(transcripts, start,
                     "turns array<struct<role: string, text: string>>, rendered string")
