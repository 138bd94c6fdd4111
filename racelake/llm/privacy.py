"""Find personal data by weak supervision.

Labelers that look at different evidence vote on every candidate span: its form, its
check digits, a gazetteer, the words around it, and its surroundings in the line.
Expectation-maximisation estimates from all votes in the corpus how reliable each
labeler is. The spans weighed that way train a final classifier, a logistic
regression over votes and kinds, which decides the candidates that no strict pattern
settles. Votes and kinds take few values, so fitting needs only their counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.config import checkpoint_root

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "identity", "person")
LABELERS = ("form", "check", "gazetteer", "context", "edges")
CONTEXT_CHARS = 48

DIGIT = re.compile("[0-9]")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a number is only ever entered at its first digit, so a long run of digits is read once
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Common given names.
NAMES = set("James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph "
            "Jessica Thomas Sarah Charles Karen Anna Peter Maria Paul Hans Julia Pierre Marie Jean Sophie Carlos Ana Luis Carmen".split())

#: Looser forms: kind, pattern, and the vote of the form alone for the kind.
LOOSE = [
    ("phone", re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![\w-])"), 1),
    ("phone", re.compile(r"(?<![\w+.-])0[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![\w-])"), 0),
    ("account", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"), 1),
    ("identity", re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"), 1),
    ("person", re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? [A-Z][a-zà-ÿ]+(?: [A-Z][a-zà-ÿ]+)?"), 1),
    ("person", re.compile(rf"\b(?:{'|'.join(sorted(NAMES))}) [A-Z][a-zà-ÿ]+"), 0),
    ("person", re.compile(rf"\b(?:{'|'.join(sorted(NAMES))})\b"), -1),
]
#: Words near which personal data of a kind stands.
CUES = {
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax|telefon|téléphone|teléfono|whatsapp)\b", re.I),
    "account": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
    "identity": re.compile(r"\b(?:ssn|social security|identity|passport|tax)\b", re.I),
    "person": re.compile(r"\b(?:name|contact|signed|regards|born|patient|employee)\b", re.I),
}


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail addresses, IP addresses, card and phone numbers by their strict patterns."""
    out, last = [], 0
    for m in HOST.finditer(text):
        local = m.start()
        while local > last and (text[local - 1].isascii() and text[local - 1].isalnum() or text[local - 1] in "._%+-"):
            local -= 1
        if local < m.start():
            last = m.end()
            out.append(("email", local, last))
    out += [("ip", *m.span()) for m in IP.finditer(text)
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _checks(kind: str, found: str) -> int:
    """1 if the span's own digits hold up, -1 if they don't, 0 if there is nothing to check."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "account":
        code = re.sub(r"\s", "", found)
        return 1 if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else -1
    if kind == "identity":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    return (1 if len(set(digits)) > 2 else -1) if kind == "phone" else 0


def candidates(text: str) -> list[tuple[str, int, int, bool, list[int]]]:
    """All candidate spans: kind, start, end, whether a strict pattern found it, and the labelers' votes."""
    strict = base_spans(text)
    found = [(*s, True, 1) for s in strict]
    digits = DIGIT.search(text)
    for kind, pattern, form in LOOSE:
        if digits or kind == "person":  # all other kinds are numbers
            for m in pattern.finditer(text):
                if not any(s < m.end() and m.start() < e for _, s, e, *_ in found):
                    found.append((kind, *m.span(), False, form))
    out = []
    for kind, start, end, is_base, form in found:
        span, around = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
        named = 1 if kind == "person" and not NAMES.isdisjoint(span.split()) else -1 if kind == "person" else 0
        cue = 1 if kind in CUES and CUES[kind].search(around) else 0
        after = text[end : end + 1]
        edges = 1 if (not around or around[-1] in " \n\t(:<\"'") and (not after or after in " \n\t),;>\"'.") else -1
        out.append((kind, start, end, is_base, [form, 1 if is_base else _checks(kind, span), named, cue, edges]))
    return out


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``found`` spans of each row of docs; null and empty texts have none."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["found"] = [[{"kind": k, "start": s, "end": e, "base": b, "votes": v} for k, s, e, b, v in candidates(t or "")]
                              for t in frame.pop("text")]
            yield frame

    spans = "array<struct<kind: string, start: int, end: int, base: boolean, votes: array<int>>>"
    done = docs.selectExpr("string(doc_id) doc_id", "text").mapInPandas(rows, f"doc_id string, found {spans}")
    return done.selectExpr("bigint(doc_id) doc_id", "found")


def fit_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a span with such votes is real, by expectation-maximisation.

    Each labeler has its own rates of the votes -1, 0 and 1 on real spans and on
    others. The start is the balance of votes, and one made-up observation of each
    kind keeps every rate above 0.
    """
    real = np.clip(0.5 + 0.2 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        before = real
        logs = []
        for weight in (counts * real, counts * (1 - real)):
            log = np.full(len(votes), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for column in votes.T:
                seen = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                log += np.log(seen / seen.sum())[column + 1]
            logs.append(log)
        real = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(real - before).max() < 1e-9:
            break
    return real


def fit_classifier(rows: np.ndarray, real: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression on the estimated labels, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    share = counts / counts.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (share * (p - real)) + 1e-3 * weights
        curve = (rows * (share * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _rows(kinds: list[str], votes: np.ndarray) -> np.ndarray:
    return np.hstack([votes == 1, votes == -1, np.array([[k == x for x in KINDS] for k in kinds]), np.ones((len(kinds), 1))]).astype(float)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end, base), by kind and then start.

    Offsets count code points; the end is exclusive. ``base`` spans follow strict
    patterns and always stay. The others stay if the classifier finds them more
    likely real than not.
    """
    checkpoint_root(docs.sparkSession)
    found = find_candidates(docs).checkpoint()
    seen = (found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count()
            .orderBy("kind", "votes").collect())  # at most 7 kinds x 3^5 votes
    accepted: list[str] = []
    if seen:
        votes, counts = np.array([r.votes for r in seen]), np.array([r["count"] for r in seen], float)
        rows = _rows([r.kind for r in seen], votes)
        weights = fit_classifier(rows, fit_reliability(votes, counts), counts)
        accepted = [f"{r.kind}:{','.join(map(str, r.votes))}" for r, score in zip(seen, rows @ weights, strict=True) if score > 0]
    key = lambda s: F.concat_ws(":", s["kind"], F.array_join(s["votes"].cast("array<string>"), ","))
    keep = F.filter("found", lambda s: s["base"] | key(s).isin(accepted)) if accepted else F.filter("found", lambda s: s["base"])
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    ordered = F.array_sort(F.transform(keep, lambda s: F.struct(
        rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["base"].alias("base"))))
    return found.select("doc_id", ordered.alias("spans"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("spans", lambda s: s["base"])
    of = lambda kind: lambda s: s["kind"] == kind
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(F.filter(base, of(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
