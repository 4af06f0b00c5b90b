"""Quality rules whose cutoffs come with a bound on the clean texts they lose.

Each rule compares one rate of a text (symbols per word, repeated words,
...) with a cutoff; a text goes as soon as one rule rejects it.  Labelled texts
serve as holdouts: a combination of cutoffs is certified for a stratum (a
language, say) when the exact binomial probability of losing as few clean
holdouts as its rules together did, if they really lost more than ``max_loss``
of them, stays below the error level divided by the number of possible
combinations in all strata (Bonferroni).  With probability ``1 - error`` the
rules together therefore reject at most ``max_loss`` of the clean texts of any
stratum.  Everything runs on Spark's own expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
"""Words in a window of the repetition signal."""

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOSS = 0.05
ERROR = 0.05
CLEAN_WEIGHT = 10
"""Low-quality texts a cutoff must catch for each clean holdout it loses."""


@dataclass(frozen=True)
class Rule:
    """Reject a text when ``numerator / denominator`` exceeds the cutoff."""

    name: str
    numerator: str
    denominator: str
    cutoffs: tuple[float, ...]

    def value(self) -> Column:
        return F.col(f"signals.{self.numerator}") / F.greatest(F.col(f"signals.{self.denominator}"), F.lit(1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", (0.05, 0.1, 0.2, 0.3, 0.4, 0.6, 1.0)),
    Rule("word_length", "word_chars", "n_words", (6.5, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0)),
    Rule("repeated_words", "n_repeat_words", "n_words", (0.04, 0.06, 0.08, 0.1, 0.12, 0.15)),
    Rule("duplicate_lines", "n_dup_lines", "n_words", (0.01, 0.02, 0.03, 0.05, 0.1)),
)


def add_signals(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``signals``: counts of words, symbols, duplicate lines and repeated words.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines equal to
    an earlier one, ``n_repeat_words`` words inside a window of five words that
    occurs again in the text.  A null text counts as empty.
    """
    columns = [F.col(f"`{c}`") for c in df.columns if c != "signals"]
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = df.select(
        *columns,
        F.struct(
            F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        ).alias("_counts"),
        F.array_remove(F.split(content, SPACE), "").alias("_words"),
    )
    hashes = words.select(
        *columns,
        "_counts",
        F.char_length(F.array_join("_words", "")).cast("long").alias("_word_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    count = F.size("_hashes")
    windows = hashes.withColumn(
        "_windows",
        F.when(
            count >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), count - WINDOW),
                lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Only texts with a repeated window pay for sorting their windows.
    ordered = windows.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))),
        ),
    )
    repeated = F.filter(
        "_ordered",
        lambda w, i: (w["window"] == F.get("_ordered", i - 1)["window"])
        | (w["window"] == F.get("_ordered", i + 1)["window"]),
    )
    # A repeated window covers five words, less those its predecessor covers.
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda done, at: F.struct(
            at.alias("last"), (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words")
        ),
        lambda done: done["words"],
    )
    return ordered.select(
        *columns,
        F.struct(
            count.cast("long").alias("n_words"),
            F.col("_word_chars").alias("word_chars"),
            F.col("_counts.n_symbols").alias("n_symbols"),
            F.col("_counts.n_dup_lines").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        ).alias("signals"),
    )


def base_failed() -> Column:
    """Too short, or too much of it repeated: rejected whatever the cutoffs."""
    words, repeated = F.col("signals.n_words"), F.col("signals.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, chance), summed term by term.

    Counts at or above the mean are not summed: their probability is about a
    half or more, and 1 is returned.
    """
    odds = F.log(F.lit(chance / (1 - chance)))
    first = trials * F.log1p(F.lit(-chance))
    total = F.aggregate(
        F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("log"), F.exp(first).alias("total")),
        lambda done, k: F.struct(
            (done["log"] + F.log((trials - k + 1) / k) + odds).alias("log"),
            (done["total"] + F.exp(done["log"] + F.log((trials - k + 1) / k) + odds)).alias("total"),
        ),
        lambda done: done["total"],
    )
    return F.when(successes >= trials * chance, F.lit(1.0)).otherwise(total)


def fit_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    key: str = "doc_id",
    rules: tuple[Rule, ...] = RULES,
    max_loss: float = MAX_LOSS,
    error: float = ERROR,
) -> DataFrame:
    """Certified cutoffs: one row per stratum with one nullable column per rule.

    ``labels`` holds ``key`` and ``quality`` (1 clean, 0 low; others are
    ignored).  Of the cutoffs of a rule that are certified alone, the one with
    the best balance of caught and lost holdouts is chosen, the mildest on
    ties.  Of these rules, those are used that catch most while certified
    together.  Any other rule gets null and rejects nothing in that stratum.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(key).alias("label_key"), "quality")
    held = signals.where(~base_failed()).join(known, F.col(key) == F.col("label_key"))
    held = stored(held.select(F.col(stratum).alias("stratum"), "signals", "quality"), "holdouts")
    clean, low = F.col("quality") == 1, F.col("quality") == 0
    counted = held.groupBy("stratum").agg(
        F.count_if(clean).alias("clean"),
        *[
            F.array(
                *[
                    F.struct(
                        F.lit(float(cutoff)).alias("cutoff"),
                        F.count_if(clean & (rule.value() > cutoff)).alias("lost"),
                        F.count_if(low & (rule.value() > cutoff)).alias("caught"),
                    )
                    for cutoff in rule.cutoffs
                ]
            ).alias(rule.name)
            for rule in rules
        ],
    )
    counted = stored(counted, "cutoff-counts")
    tests = max(1, counted.count() * (math.prod(len(rule.cutoffs) + 1 for rule in rules) - 1))

    def balance(test: Column) -> Column:
        return test["caught"] - CLEAN_WEIGHT * test["lost"]

    def is_certified(test: Column) -> Column:
        return binomial_tail(test["lost"], F.col("clean"), max_loss) <= error / tests

    def choice(rule: Rule) -> Column:
        certified = F.filter(rule.name, lambda t: (balance(t) > 0) & is_certified(t))
        best = F.array_max(F.transform(certified, lambda t: F.struct(balance(t).alias("balance"), t["cutoff"])))
        return best["cutoff"].alias(rule.name)

    alone = stored(counted.select("stratum", *[choice(rule) for rule in rules]), "cutoffs-alone")
    # Sets of rules are numbers with one bit per rule.
    chosen = alone.withColumnRenamed("stratum", "chosen_for")
    rejecting = sum((F.when(rule.value() > F.col(rule.name), 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))
    judged = held.join(chosen, F.col("stratum").eqNullSafe(F.col("chosen_for"))).select(
        "stratum", "quality", rejecting.alias("rejecting"), F.struct(*[rule.name for rule in rules]).alias("cutoffs")
    )

    def together(used: int) -> Column:
        rejected = F.col("rejecting").bitwiseAND(F.lit(used)) != 0
        return F.struct(
            F.count_if(low & rejected).alias("caught"), F.count_if(clean & rejected).alias("lost"), F.lit(used).alias("used")
        )

    sets = judged.groupBy("stratum", "cutoffs").agg(
        F.count_if(clean).alias("clean"), F.array(*[together(used) for used in range(1, 1 << len(rules))]).alias("sets")
    )
    best = F.array_max(
        F.transform(F.filter("sets", is_certified), lambda t: F.struct(t["caught"], -t["lost"], t["used"].alias("used")))
    )
    used = sets.select("stratum", "cutoffs", best["used"].alias("used"))
    return stored(
        used.select(
            "stratum",
            *[
                F.when(F.col("used").bitwiseAND(F.lit(1 << i)) != 0, F.col(f"cutoffs.{rule.name}")).alias(rule.name)
                for i, rule in enumerate(rules)
            ],
        ),
        "cutoffs",
    )


def judge(signals: DataFrame, cutoffs: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with signals; a stratum without cutoffs keeps all but base failures."""
    chosen = cutoffs.select(F.struct("*").alias("_cutoffs"))
    rejected = F.lit(False)
    for rule in rules:
        rejected = rejected | F.coalesce(rule.value() > F.col(f"_cutoffs.{rule.name}"), F.lit(False))
    joined = signals.join(chosen, F.col(stratum).eqNullSafe(F.col("_cutoffs.stratum")), "left")
    return joined.withColumns({"base_failed": base_failed(), "kept": ~(base_failed() | rejected)}).drop("_cutoffs")
