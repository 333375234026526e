"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Labels are split into tuning and holdout sets. The tuning set determines a limit for each rule. The
rules are then tested jointly on each stratum's good holdout documents, at decreasing slack, using
exact binomial tests ("learn then test"; Angelopoulos et al., 2021). Fixed-sequence testing needs no
correction within a stratum, and a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.llm.frames import temp_column_name
from fleetmetrics.llm.quality_signals import with_signals
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.storage.scratch import materialize

# Each rule limits the ratio of two count columns: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Ratios are measured in thousandths, so a stratum of any size reduces to a small histogram.
_PER_MILLE = 1000
_MIN_WORDS = 50
_MAX_REPEAT_PERCENT = 50
_TUNING_SPLIT_MODULUS = 3
# When tuning limits, the cost of rejecting a good document relative to accepting a bad one.
_FALSE_REJECTION_COST = 2


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated rule thresholds, in thousandths.

    A rule rejects ratios above its limit plus the stratum's slack. ``strata`` holds the
    ``stratum``, ``n_holdout``, ``n_allowed`` and ``slack`` of each stratum with enough labels for
    its own guarantee. All other strata are pooled and use ``pooled_slack``.
    """

    limits: Mapping[str, int]
    strata: DataFrame
    pooled_slack: int


def base_failed() -> Column:
    """Return whether a text is too short or too repetitive to evaluate against the rules."""
    n_words = F.col("n_words")
    return (n_words < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.coalesce(
        F.ceil(F.try_divide(_PER_MILLE * F.col(numerator), F.col(denominator))),
        F.lit(0),
    )


def allowed_rejections(n: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n, rate) <= k) <= ``alpha``, or -1 if there is none.

    With at most k rejections out of n, the Clopper-Pearson upper bound is below ``rate``.
    """

    def make_state(log_mass: Column, cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_mass.alias("log_mass"), cdf.alias("below"), allowed.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_mass"])
        next_log_mass = acc["log_mass"] + F.log((n - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(
            next_log_mass, cdf, F.when(cdf <= alpha, k).otherwise(acc["allowed"])
        )

    initial = make_state(n * math.log1p(-rate), F.lit(0.0), F.lit(-1).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.floor(n * rate)), initial, add_term)[
        "allowed"
    ]


def _propose_limits(tuning: DataFrame) -> dict[str, int]:
    """Return each rule's limit: the midpoint of the gap that best separates good and bad documents.

    A rule is left unlimited if no split has a positive gain.
    """
    ratios = tuning.select("good", *(_rule_ratio(rule).alias(rule) for rule in RULES))
    desc_window = Window.partitionBy("rule").orderBy(F.desc("share"))
    next_lower = F.lead("share", default=0).over(desc_window)
    best_limits = (
        ratios.unpivot("good", list(RULES), "rule", "share")
        .filter("share > 0")
        .groupBy("rule", "share")
        .agg(
            F.sum(F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1)).alias(
                "gain"
            )
        )
        .select(
            "rule",
            F.sum("gain").over(desc_window).alias("gain"),
            F.floor((F.col("share") + next_lower) / 2).alias("limit"),
        )
        .filter("gain > 0")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "limit"))["limit"])
    )
    return dict.fromkeys(RULES, _PER_MILLE) | dict(best_limits.collect())


def _calibrate_slack(histogram: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Return the minimum ``slack`` that passes the test per stratum, omitting strata with none."""
    stratum_stats = histogram.groupBy("stratum").agg(
        F.sum("count").alias("n_holdout"),
        F.sort_array(F.collect_list(F.struct("excess", "count")), asc=False).alias(
            "bins"
        ),
    )

    def make_state(rejected: Column, slack: Column) -> Column:
        return F.struct(
            rejected.cast("long").alias("rejected"), slack.cast("long").alias("slack")
        )

    def tighten_slack(acc: Column, bucket: Column) -> Column:
        passes = acc["rejected"] <= F.col("n_allowed")
        slack = F.when(passes, bucket["excess"]).otherwise(acc["slack"])
        return make_state(acc["rejected"] + bucket["count"], slack)

    slack = F.aggregate("bins", make_state(F.lit(0), F.lit(_PER_MILLE)), tighten_slack)[
        "slack"
    ]
    return (
        stratum_stats.withColumn(
            "n_allowed", allowed_rejections(F.col("n_holdout"), rate, alpha)
        )
        .filter("n_allowed >= 0")
        .select("stratum", "n_holdout", "n_allowed", slack.alias("slack"))
    )


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    stratum_col: str = "source",
    id_col: str = "doc_id",
) -> Cutoffs:
    """Calibrate cutoffs from `with_signals` rows and all ``labels`` (id and quality, 1 for good).

    With probability ``confidence``, every stratum has at most ``max_false_rejection`` of its good
    documents rejected, among those that pass the base checks. This assumes the labelled documents
    are a random sample. The null stratum and strata with too few labels are pooled, and the
    guarantee applies to the pool. If the pool also has too few labels, the rules reject nothing in
    it. Null labels are ignored, and a document with conflicting labels counts as good. Rows with
    the same id and signals are deduplicated.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "the rate must lie between 0 and 1, and the confidence between 0.5 and 1"
        )
    doc_labels = materialize(
        labels.groupBy(F.col(id_col).alias("id"))
        .agg((F.max("quality") > 0).alias("good"))
        .dropna()
    )
    count_cols = sorted({count_col for pair in RULES.values() for count_col in pair})
    eligible = signals.filter(~base_failed()).select(
        F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), *count_cols
    )
    labelled = materialize(
        join_lookup_table(eligible, doc_labels, ["id"], "inner").distinct()
    )
    is_tuning = F.pmod(F.xxhash64("id"), F.lit(_TUNING_SPLIT_MODULUS)) == 0
    limits = _propose_limits(labelled.filter(is_tuning))

    excess = F.greatest(
        F.lit(0), *(_rule_ratio(rule) - limit for rule, limit in limits.items())
    )
    holdout = labelled.filter(~is_tuning & F.col("good"))
    histogram = materialize(holdout.groupBy("stratum", excess.alias("excess")).count())
    alpha = (1 - confidence) / (
        histogram.select(F.count_distinct("stratum")).first()[0] + 1
    )
    strata = materialize(
        _calibrate_slack(histogram.dropna(), max_false_rejection, alpha)
    )
    pooled_histogram = (
        histogram.join(strata, "stratum", "anti")
        .groupBy("excess")
        .agg(F.sum("count").alias("count"), F.lit("pool").alias("stratum"))
    )
    pooled_rows = _calibrate_slack(
        pooled_histogram, max_false_rejection, alpha
    ).collect()
    return Cutoffs(
        limits, strata, pooled_rows[0]["slack"] if pooled_rows else _PER_MILLE
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: Cutoffs, stratum_col: str = "source"
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` (failed rule names) and ``kept`` (all checks pass)."""
    join_key_col = temp_column_name()
    slack_col = temp_column_name()
    slack_lookup = cutoffs.strata.select("stratum", "slack").toDF(
        join_key_col, slack_col
    )
    slack = F.coalesce(slack_col, F.lit(cutoffs.pooled_slack))
    violations = [
        F.when(_rule_ratio(rule) > slack + limit, rule)
        for rule, limit in cutoffs.limits.items()
    ]
    return (
        signals.join(slack_lookup, F.col(stratum_col) == F.col(join_key_col), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("broken_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop(join_key_col, slack_col)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    stratum_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, stratum, signals and check results, scanning the texts once.

    A null or empty text fails the base checks. Without labels, only the base checks reject rows.
    """
    docs_with_signals = with_signals(
        docs.select(id_col, stratum_col, text_col), text_col
    )
    signals = materialize(docs_with_signals.drop(text_col))
    cutoffs = calibrate(
        signals, labels, max_false_rejection, confidence, stratum_col, id_col
    )
    return apply_cutoffs(signals, cutoffs, stratum_col)
