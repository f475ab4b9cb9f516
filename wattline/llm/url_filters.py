"""Allow or block urls: explicit rules first, else a classifier over the words of host and path.

Host names join words without spaces, so they are first split into the likeliest
words by a unigram model (Viterbi). A multinomial naive Bayes model over those
words and the path's then decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm import text

#: Words that mark a host as unwanted; they label the urls the classifier learns from.
UNWANTED = ("ads", "adult", "betting", "casino", "gambling", "lottery", "malware", "phishing", "poker", "porn", "spam", "viagra", "warez", "xxx")
#: A word enters a model if it makes up at least this share of the words seen, or of those of one class, so a model has at most 200,000 a class.
LEAST_SHARE = 5e-6

_URL = re.compile(r"\A.*?://([^/?#]*)([^?#]*)", re.DOTALL)
_TOKEN = re.compile(r"[^\W\d_]+|\d+")
_LOWER = {code: code + 32 for code in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z in small letters, and path; both empty for null or a url without `://`."""
    found = _URL.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


@dataclass
class Segmenter:
    """Splits joined words with word counts; unknown words cost more the longer they are."""

    counts: dict[str, int]
    known: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.total = math.log(sum(self.counts.values()) + 1)
        self.longest = max(map(len, self.counts), default=1)

    def split(self, name: str) -> list[str]:
        """The likeliest words; of equally likely splits, the one with the longest last words."""
        found = self.known.get(name)
        if found is not None:
            return found
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - max(self.longest, 12)), end):
                count = self.counts.get(name[start:end])
                cost = self.total - math.log(count) if count else self.total + 2.5 * (end - start)
                options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        if len(self.known) > 200_000:
            self.known.clear()
        self.known[name] = words[::-1]
        return self.known[name]

    def tokens(self, host: str, path: str) -> tuple[list[str], list[str]]:
        """Words of the host, and those of the path; numbers become `#`."""
        hosts = [w for part in _TOKEN.findall(host) for w in (self.split(part) if not part.isdigit() else "#")]
        return hosts, [w.translate(_LOWER) if not w.isdigit() else "#" for w in _TOKEN.findall(path)]


@dataclass
class UrlModel:
    """Segmenter and, for each token, the log odds of blocked against allowed."""

    segmenter: Segmenter
    odds: dict[str, float]
    prior: float

    def score(self, host: str, path: str) -> float:
        """Probability that the url should be blocked."""
        hosts, paths = self.segmenter.tokens(host, path)
        found = self.prior + sum(self.odds.get(f"host:{w}", 0) for w in hosts) + sum(self.odds.get(f"path:{w}", 0) for w in paths)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, found))))


def count_words(texts: DataFrame, text_col: str) -> dict[str, int]:
    """Unigram counts of a text column's words of letters, for the segmenter."""
    words = texts.select(F.explode(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return {r["word"]: r["n"] for r in counts.where(F.col("n") >= words.count() * LEAST_SHARE).collect()}


def fit_url_model(urls: DataFrame, words: dict[str, int], url_col: str = "url", unwanted: tuple[str, ...] = UNWANTED) -> UrlModel:
    """Learn which words go with unwanted hosts.

    A url is an example of the blocked class if its host, split into words,
    contains one of the unwanted words, and of the allowed class otherwise.
    """
    usual = max(words.values(), default=1)
    segmenter = Segmenter({**words, **{w: max(usual, words.get(w, 0)) for w in unwanted}})
    shared = urls.sparkSession.sparkContext.broadcast(segmenter)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocked, found = [], []
            for url in batch.column(0).to_pylist():
                hosts, paths = shared.value.tokens(*split_url(url))
                blocked.append(any(w in unwanted for w in hosts))
                found.append([*(f"host:{w}" for w in hosts), *(f"path:{w}" for w in paths)])
            yield pa.RecordBatch.from_arrays([pa.array(blocked, pa.bool_()), pa.array(found, pa.list_(pa.string()))], ["blocked", "words"])

    labelled = urls.select(F.col(url_col).cast("string")).mapInArrow(tokens, "blocked boolean, words array<string>")
    classes = {r["blocked"]: r["n"] for r in labelled.groupBy("blocked").agg(F.count("*").alias("n")).collect()}
    seen = labelled.select("blocked", F.explode("words").alias("word"))
    both = [F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed")]
    total = seen.agg(*both).first()
    # A word that is frequent in one class is counted in both, or it would seem to be absent from the other.
    frequent = [(F.col(kind) > 0) & (F.col(kind) >= total[kind] * LEAST_SHARE) for kind in ("blocked", "allowed")]
    counts: dict[bool, dict[str, int]] = {False: {}, True: {}}
    for row in seen.groupBy("word").agg(*both).where(frequent[0] | frequent[1]).collect():
        counts[True][row["word"]], counts[False][row["word"]] = row["blocked"], row["allowed"]
    vocabulary = sorted({*counts[False], *counts[True]})
    sizes = {kind: sum(own.values()) + len(vocabulary) for kind, own in counts.items()}
    odds = {
        word: math.log((counts[True].get(word, 0) + 1) / sizes[True]) - math.log((counts[False].get(word, 0) + 1) / sizes[False])
        for word in vocabulary
    }
    return UrlModel(segmenter, odds, math.log((classes.get(True, 0) + 1) / (classes.get(False, 0) + 1)))


class _Judge:
    def __init__(self, model: UrlModel, rules: dict[str, str]) -> None:
        self.model = model
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host.translate(_LOWER), []).append((slash + path, rule, verdict))

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits; of equally long ones, the last in order."""
        labels = host.split(".")
        fitting = [
            (len(rule), rule, verdict)
            for k in range(len(labels))
            for start, rule, verdict in self.by_host.get(".".join(labels[k:]), ())
            if path.startswith(start)
        ]
        return max(fitting)[1:] if fitting else None

    def apply(self, column: pa.Array) -> tuple:
        rows = []
        for url in column.to_pylist():
            host, path = split_url(url)
            score = self.model.score(host, path)
            rule, verdict = self.rule(host, path) or (None, "block" if score >= 0.5 else "allow")
            rows.append((host, path, rule, verdict, score))
        host, path, rule, verdict, score = zip(*rows)
        return host, path, pa.array(rule, pa.string()), verdict, score


def judge_urls(pages: DataFrame, model: UrlModel, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score to every row.

    `rules` maps `host/path` to a verdict. A rule fits its host and all
    subdomains if the url's path starts with the rule's; the longest fitting
    rule decides. Where none fits, rule is null and the model's score decides:
    0.5 or more is blocked. A null url, or one without `://`, has an empty host
    and path. Existing columns of these names are replaced.
    """
    kinds = {"host": "string", "path": "string", "rule": "string", "verdict": "string", "score": "double"}
    return text.with_results(pages, url_col, _Judge(model, rules), _Judge.apply, kinds)
