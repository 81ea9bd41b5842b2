"""Sample a corpus so that its token distribution matches target shares by source, language and topic at once.

Tokens are summed per cell, that is, per combination of categories. Iterative proportional fitting
(see ``raking``) adjusts the cell weights to each set of marginals in turn, and each
document is then sampled with its cell's weight as its probability. Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.corpus import WORD_PATTERN, row_key, staged
from tallyworks.llm.raking import Target, rake
from tallyworks.llm.topics import hash_terms, fit_topics, predict_topic
from tallyworks.operators.joins import join_null_safe

DEFAULT_TARGETS: Mapping[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 0.9}
SAMPLE_FRACTION = 0.6


def calibrate_mix(
    documents: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
    topic: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, categories, ``n_tokens``, sampling ``probability`` and ``sampled`` flag.

    ``targets`` is keyed by column name. The topic comes from the ``topic`` expression, then the column of that name,
    and is otherwise learned from the texts (see ``topics``). ``tokens`` defaults to the word count. Null is a regular
    category. A category missing from explicit weights gets probability 0, as does a null or empty text; weights that
    match no category in the corpus raise an error. Texts are never truncated. Sampling depends only on
    the seed and the row, so task retries and duplicate rows give the same result. Null ids are allowed, columns
    not named in ``targets`` are ignored, and empty input returns no rows.
    """
    token_counts, _ = _categorise_documents(documents, targets, topic, tokens)
    return _with_sample_flags(
        token_counts, token_counts, targets, sample_fraction, seed
    )


def sample_mix(
    documents: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    sample_fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
    topic: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the rows sampled by ``calibrate_mix``, with all columns. One scan counts tokens and a second samples."""
    token_counts, rows = _categorise_documents(documents, targets, topic, tokens)
    return (
        _with_sample_flags(token_counts, rows, targets, sample_fraction, seed)
        .where("sampled")
        .select("row.*")
    )


def _categorise_documents(
    documents: DataFrame,
    targets: Mapping[str, Target],
    topic: Column | None,
    tokens: Column | None,
) -> tuple[DataFrame, DataFrame]:
    """Return per-row categories and ``n_tokens`` twice: materialized without text, and lazily with the full ``row``."""
    categories = {
        name: topic if name == "topic" and topic is not None else col(name)
        for name in targets
    }
    needs_topic_model = (
        "topic" in targets and topic is None and "topic" not in documents.columns
    )
    if needs_topic_model:
        language = col("lang") if "lang" in documents.columns else lit("")
        categories["topic"] = struct(
            language.alias("language"), hash_terms(col("text")).alias("terms")
        )
    n_tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    rows = documents.select(
        "doc_id",
        row_key("text", *(name for name in targets if name != "topic")),
        *(category.alias(name) for name, category in categories.items()),
        nvl(n_tokens, lit(0)).cast("long").alias("n_tokens"),
        struct("*").alias("row"),
    )
    token_counts = staged(rows.drop("row"))
    if not needs_topic_model:
        return token_counts, rows
    predicted_topic = predict_topic(
        col("topic.terms"), fit_topics(token_counts.select("topic.*"))
    ).cast("string")
    return staged(token_counts.withColumn("topic", predicted_topic)), rows.withColumn(
        "topic", predicted_topic
    )


def _with_sample_flags(
    token_counts: DataFrame,
    rows: DataFrame,
    targets: Mapping[str, Target],
    sample_fraction: float,
    seed: int,
) -> DataFrame:
    cells = rake(
        token_counts.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens")),
        targets,
        sample_fraction,
    )
    weighted = join_null_safe(rows, staged(cells.drop("tokens")), list(targets), "left")
    probability = coalesce(when(col("n_tokens") > 0, col("probability")), lit(0.0))
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "row_key"), 11) / 2.0**53
    )
    return weighted.withColumns(
        {"probability": probability, "sampled": uniform_draw < probability}
    ).drop("row_key")
