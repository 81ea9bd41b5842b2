"""Quality filters whose cutoffs are calibrated to bound the false rejection rate on good documents.

A single tolerance scales the cutoffs of all rules. In each stratum, a labelled holdout gives an exact
binomial upper bound on each tolerance's false rejection rate, and only tolerances within the risk limit
are eligible (Learn then Test; Angelopoulos et al., 2021). A Bonferroni correction is applied across strata.
Within a stratum the tolerances are nested, so fixed-sequence testing needs no further correction.

Only built-in Spark functions are used, and document text is never shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyworks.functions.arrays import let
from tallyworks.llm.binomial import upper_bound
from tallyworks.llm.corpus import WORD_PATTERN, prefilter_documents, row_key, staged
from tallyworks.operators.joins import join_null_safe

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
RISK = 0.05
CONFIDENCE = 0.95
TOLERANCES = tuple(2 ** (step / 2) for step in range(-6, 7))


class QualityRule(NamedTuple):
    """A threshold on the ratio of two counts: ``harmless`` at tolerance 0 and ``suspect`` at tolerance 1."""

    counted: str
    per: str
    harmless: float
    suspect: float

    def severity(self) -> Column:
        """Return the minimum tolerance at which a document passes this rule."""
        return (try_divide(self.counted, self.per) - self.harmless) / (
            self.suspect - self.harmless
        )

    def cutoff(self, tolerance: Column) -> Column:
        return self.harmless + tolerance * (self.suspect - self.harmless)


RULES = {
    "max_symbols_per_word": QualityRule("n_symbols", "n_words", 0, 0.1),
    "max_dup_line_share": QualityRule("n_dup_lines", "n_lines", 0, 0.3),
    "max_repeat_word_share": QualityRule("n_repeat_words", "n_words", 0, 0.2),
    "max_capital_share": QualityRule("n_capitals", "word_chars", 0, 0.2),
    "max_word_length": QualityRule("word_chars", "n_words", 7, 10),
    "min_word_length": QualityRule("word_chars", "n_words", 4, 3),
}


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = RISK,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each row's ``quality_signals``, its stratum's ``tolerance``, and a ``kept`` flag.

    A row is kept unless it fails the base rules or a cutoff selected by ``certify_cutoffs``. Strata with
    no certified cutoff, such as those with few or no labels, use only the base rules, which null and
    empty texts fail. Duplicate rows and rows with a null id are each evaluated, a value exactly on a
    cutoff passes, and empty input returns no rows.
    """
    signals = staged(quality_signals(documents, stratum))
    return _apply_cutoffs(signals, certify_cutoffs(signals, labels, risk, confidence))


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = RISK,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their original columns.

    Cutoffs are calibrated on the labelled documents first, so the corpus can be filtered as it is scanned.
    """
    cutoffs = certify_cutoffs(
        quality_signals(prefilter_documents(documents, labels), stratum),
        labels,
        risk,
        confidence,
    )
    signals = quality_signals(documents, stratum, struct("*").alias("row"))
    return _apply_cutoffs(signals, cutoffs).where("kept").select("row.*")


def quality_signals(
    documents: DataFrame, stratum: str = "lang", *extra_cols: Column
) -> DataFrame:
    """Compute each document's full-text counts, ``base_failed`` flag, and maximum ``severity`` across rules.

    ``word_chars`` counts characters inside words, ``n_lines`` lines containing a word, ``n_dup_lines`` those
    that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated trigram. The base
    rules require at least 50 words, at most half of them repeated. ``extra_cols`` are passed through.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: _compute_text_counts(text, words, lines),
    )
    # Use a generator so the counts are evaluated once, however many downstream columns and filters use them.
    with_counts = documents.select(
        "doc_id",
        row_key("text", stratum),
        col(stratum).alias("stratum"),
        inline(array(counts)),
        *extra_cols
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return with_counts.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            "severity": greatest(*(rule.severity() for rule in RULES.values())),
        }
    )


def certify_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    risk: float = RISK,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each stratum's selected ``tolerance``, per-rule cutoffs, and holdout statistics.

    If the labelled documents are a random sample, then with probability ``confidence`` no stratum rejects
    more than ``risk`` of its good documents that pass the base rules. The certified tolerance that maximizes
    bad rejections minus good rejections is selected, with ties going to the most lenient. Strata with no
    positive gain are omitted. Null is treated as its own stratum. ``quality`` is 1 for good, 0 for bad
    and null for unlabelled; a document with conflicting labels counts as good.
    """
    if not (0 < risk < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "risk must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    doc_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    holdout = (
        signals.where(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .dropDuplicates(["doc_id", "row_key"])
    )
    is_good = col("good")
    is_rejected = col("severity") > col("tolerance")
    trials = staged(
        holdout.withColumn("tolerance", explode(lit(list(TOLERANCES))))
        .groupBy("stratum", "tolerance")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good).alias("n_bad"),
            count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    alpha = (1 - confidence) / max(trials.count() // len(TOLERANCES), 1)
    good_rejected = col("good_rejected")
    n_good = col("n_good")
    bound = when(
        good_rejected < risk * n_good, upper_bound(good_rejected, n_good, alpha)
    )
    gain = col("bad_rejected") - good_rejected
    certified = trials.withColumn("false_rejection_bound", bound).where(
        (bound <= risk) & (gain > 0)
    )
    best_trials = certified.groupBy("stratum").agg(
        max_by(struct("*"), struct(gain, "tolerance")).alias("trial")
    )
    return best_trials.select("trial.*").withColumns(
        {name: rule.cutoff(col("tolerance")) for name, rule in RULES.items()}
    )


def _apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    with_tolerance = join_null_safe(
        signals, staged(cutoffs.select("stratum", "tolerance")), ["stratum"], "left"
    )
    passes_cutoffs = coalesce(col("severity") <= col("tolerance"), lit(True))
    return with_tolerance.withColumn("kept", ~col("base_failed") & passes_cutoffs)


def _compute_text_counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": when(
            size(words) > 3,
            let(_word_trigrams(words), _count_words_in_repeated_trigrams),
        ).otherwise(0),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _word_trigrams(words: Column) -> Column:
    third_words = F.slice(words, 3, size(words) - 2)
    return transform(
        third_words,
        lambda third_word, start: concat_ws(
            " ", words[start], words[start + 1], third_word
        ),
    )


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    """Count words covered by a repeated trigram. Sorting makes duplicates adjacent, keeping long texts O(n log n)."""

    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                get(sorted_entries, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        covered_positions = transform(
            F.filter(sorted_entries, is_duplicate),
            lambda entry: sequence(entry["start"], entry["start"] + 2),
        )
        return size(array_distinct(flatten(covered_positions)))

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(
        _count_duplicates(windows) > 0, let(sort_array(entries), count_covered_words)
    ).otherwise(0)
