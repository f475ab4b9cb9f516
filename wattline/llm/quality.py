"""Quality rules whose cutoffs are chosen with a guarantee on good documents.

Each rule compares one measure of a document with a cutoff per stratum of
length. Labelled holdout documents decide the cutoffs: the strictest one is
taken for which an exact binomial bound still guarantees that only a limited
share of good documents is rejected. The bound's error probability is divided
by the number of cutoffs tried, so all guarantees hold at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from wattline.llm.storage import stored

WHITE_SPACE = r"[ \x09-\x0D]+"
#: Words of the windows in which repetition is looked for.
REPEAT_WINDOW = 8
#: Upper word counts of the strata; longer documents form the last one.
STRATA = (100, 1000)
#: Measures compared with cutoffs, per word or line where sizes differ.
RULES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "letters_per_word": "word_chars / n_words",
}
#: Cutoffs tried for every rule, from lenient to strict. They must not depend on the documents.
CUTOFFS = {
    "symbols_per_word": [2.0, 1.5, 1.0, 0.75, 0.5, 0.3, 0.2, 0.1],
    "repeated_words": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeated_lines": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1],
    "letters_per_word": [50.0, 30.0, 20.0, 16.0, 14.0, 12.0],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside any window of eight words that occurs twice or more in the text."""

    def joined(hashes: Column, apart: int) -> Column:
        """Hash every entry with the one `apart` places later."""
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + apart))))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        places = _let(
            ordered,
            lambda o: F.transform(
                F.filter(
                    F.transform(
                        o,
                        lambda x, i: F.when(
                            (F.get(o, i + 1)["hash"] == x["hash"]) | (F.get(o, i - 1)["hash"] == x["hash"]), x["place"]
                        ),
                    ),
                    lambda x: x.isNotNull(),
                ),
                lambda x: x,
            ),
        )
        return _let(
            F.array_sort(places),
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(REPEAT_WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    hashes = joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    windows = _let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (REPEAT_WINDOW - 1), F.lit(0))))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over the whole text of every document, one row each.

    Gives n_words, word_chars (characters in words), n_symbols (characters of
    `#*$%&|<>`), n_lines and n_dup_lines (lines with a word; those equal to an
    earlier one) and n_repeat_words (words in eight-word windows that occur
    more than once). Words lie between ASCII white space. A null or empty text
    has none of anything.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.when(F.size(w) >= REPEAT_WINDOW, _repeated_words(w)).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        ),
    )
    line_counts = _let(
        lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    )
    return docs.select(
        F.col(id_col),
        counts.alias("counts"),
        line_counts.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    ).select(id_col, "counts.*", "lines.*", "n_symbols")


def _with_rules(measured: DataFrame) -> DataFrame:
    """Add the stratum (0 for the shortest texts) and the rules' measures; texts without words measure 0."""
    stratum = sum((F.col("n_words") > limit).cast("int") for limit in STRATA)
    rules = [F.coalesce(F.expr(f"try_divide({r.replace(' / ', ', ')})"), F.lit(0.0)).alias(name) for name, r in RULES.items()]
    return measured.select("*", stratum.alias("stratum"), *rules)


def _chance_of_at_most(rejected: Column, total: Column, share: float) -> Column:
    """Probability of at most `rejected` successes in `total` trials that succeed with the given share.

    Terms are summed as logarithms, so that it doesn't underflow for many trials.
    """
    odds = math.log(share) - math.log1p(-share)
    start = F.struct((total * math.log1p(-share)).alias("term"), (total * math.log1p(-share)).alias("sum"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((total - k + 1) / k) + F.lit(odds)
        top = F.greatest(term, state["sum"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(state["sum"] - top))).alias("sum"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda state: F.exp(state["sum"]))


def choose_cutoffs(measured: DataFrame, good: DataFrame, id_col: str = "doc_id", most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Strictest safe cutoff per stratum and rule: stratum, rule, cutoff, holdout, rejected.

    `good` holds the ids of documents labelled as good. With probability
    1 - error at least, in every stratum no more than the share most_rejected
    of all good documents exceeds any of the chosen cutoffs; each rule gets an
    equal part of that share. A stratum and rule for which no cutoff is safe,
    for lack of labelled documents say, has no row.
    """
    tests = (len(STRATA) + 1) * sum(map(len, CUTOFFS.values()))
    holdout = _with_rules(measured).join(good.select(id_col).distinct(), id_col, "left_semi")
    exceeded = [
        F.count_if(F.col(rule) > cutoff).alias(f"{rule}_{k}") for rule, cutoffs in CUTOFFS.items() for k, cutoff in enumerate(cutoffs)
    ]
    tried = F.explode(
        F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{rule}_{k}").alias("rejected"))
                for rule, cutoffs in CUTOFFS.items()
                for k, cutoff in enumerate(cutoffs)
            ]
        )
    )
    share = most_rejected / len(RULES)
    return (
        holdout.groupBy("stratum")
        .agg(F.count("*").alias("holdout"), *exceeded)
        .select("stratum", "holdout", tried.alias("tried"))
        .select("stratum", "holdout", "tried.*")
        # Beyond the expected count the chance is over one half, so no cutoff is safe there.
        .where(F.col("rejected") <= F.col("holdout") * share)
        .where(_chance_of_at_most(F.col("rejected"), F.col("holdout"), share) <= error / tests)
        .groupBy("stratum", "rule")
        .agg(F.min("cutoff").alias("cutoff"), F.first("holdout").alias("holdout"), F.max_by("rejected", -F.col("cutoff")).alias("rejected"))
    )


def judge(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: float) -> DataFrame:
    """Measure every document and keep those within the cutoffs learned from the good ones.

    Adds to :func:`measure` base_failed (fewer than 20 words, or over 30 % of
    them repeated), failed_rules and kept, which is false if either applies.
    """
    measured = stored(measure(docs, id_col, text_col), "measured")
    cutoffs = choose_cutoffs(measured, good, id_col, **limits)
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    broken = F.array_compact(F.array(*[F.when(F.col(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES]))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # One row per stratum, so the lookup is small whatever the input.
    return (
        _with_rules(measured)
        .join(F.broadcast(by_stratum), "stratum", "left")
        .select(*measured.columns, base_failed.alias("base_failed"), broken.alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
