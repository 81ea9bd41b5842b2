"""Topic clustering for an unlabelled corpus, trained on all documents using only built-in Spark functions.

Each document is represented as a set of hashed terms. A topic weights each term by its log lift: how much more often
it occurs in the topic's documents than in all documents of the same languages. Normalizing per language keeps the
topics from simply reproducing the languages. Starting from a random assignment, each pass counts terms per topic
and then reassigns each document to its highest-scoring topic.
"""

from collections.abc import Sequence
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    split,
    transform,
    xxhash64,
)

from tallyworks.functions.arrays import let

NUM_TOPICS = 8
NUM_PASSES = 4
# Limits the size of the model, which is collected to the driver and embedded in the query plan.
TERM_BUCKETS = 4096
# Shorter words are mostly stop words.
TERM_PATTERN = r"\p{L}{5,}"
# Added to a term's observed and expected counts to down-weight rare terms.
SMOOTHING = 5
# Weights are small integers, so the scores of three topics can be packed into one 64-bit sum.
SCORES_PER_SUM, SCORE_BITS = 3, 21
MAX_WEIGHT = (2**SCORE_BITS - 1) // TERM_BUCKETS

TopicWeights = Sequence[Sequence[int]]


def hash_terms(text: Column) -> Column:
    """Return the distinct hash buckets of all lowercased terms in a text, or an empty array for null."""
    terms = regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)
    return array_distinct(
        transform(terms, lambda term: pmod(F.hash(term), lit(TERM_BUCKETS)))
    )


def fit_topics(
    df: DataFrame,
    num_topics: int = NUM_TOPICS,
    num_passes: int = NUM_PASSES,
    seed: int = 0,
) -> TopicWeights:
    """Fit each topic's weights from the ``terms`` and ``language`` columns, scanning the input once per pass.

    Null is treated as its own language, duplicate rows are all counted, and empty input produces zero weights.
    """
    topic = pmod(xxhash64(lit(seed), "terms"), lit(num_topics))
    topic_ids = range(num_topics)
    language_window = Window.partitionBy("language")
    for _ in range(num_passes):
        counts = (
            df.select("language", "terms", topic.alias("topic"))
            .select("language", "topic", explode("terms").alias("term"))
            .groupBy("language", "term")
            .agg(
                count("*").alias("all"),
                *(expr(f"sum(int(topic = {k})) as held_{k}") for k in topic_ids),
            )
        )
        # Each window partition has at most one row per term bucket, regardless of the language's document count.
        rate = col("all") / F.sum("all").over(language_window)
        expected = counts.withColumns(
            {
                f"due_{k}": rate * F.sum(f"held_{k}").over(language_window)
                for k in topic_ids
            }
        )
        lifts = (
            (F.sum(f"held_{k}") + SMOOTHING) / (F.sum(f"due_{k}") + SMOOTHING)
            for k in topic_ids
        )
        term_weights = dict(
            expected.groupBy("term")
            .agg(array(*map(log, lifts)).alias("weights"))
            .collect()
        )
        topics = _quantize_weights(
            list(
                zip(
                    *(
                        term_weights.get(term, [0] * num_topics)
                        for term in range(TERM_BUCKETS)
                    )
                )
            )
        )
        topic = predict_topic(col("terms"), topics)
    return topics


def predict_topic(terms: Column, topics: TopicWeights) -> Column:
    """Return the index of the highest-scoring topic. Ties, as with empty ``terms``, resolve to the lowest index."""

    def sum_packed_weights(doc_terms: Column, group: TopicWeights) -> Column:
        packed = (
            sum(weight << SCORE_BITS * slot for slot, weight in enumerate(weights))
            for weights in zip(*group)
        )
        lookup = split(lit(" ".join(map(str, packed))), " ").cast("array<long>")
        return aggregate(
            doc_terms, lit(0).cast("long"), lambda acc, term: acc + lookup[term]
        )

    def select_best_topic(sums: Column) -> Column:
        positions = (
            divmod(topic_id, SCORES_PER_SUM) for topic_id in range(len(topics))
        )
        scores = array(
            *(
                shiftright(sums[group], SCORE_BITS * slot) % 2**SCORE_BITS
                for group, slot in positions
            )
        )
        return array_position(scores, array_max(scores)) - 1

    groups = list(batched(topics, SCORES_PER_SUM))
    return let(
        let(
            terms,
            lambda doc_terms: array(
                *(sum_packed_weights(doc_terms, group) for group in groups)
            ),
        ),
        select_best_topic,
    )


def _quantize_weights(topics: Sequence[Sequence[float]]) -> TopicWeights:
    """Min-max scale all weights to integers from 0 to ``MAX_WEIGHT``, using one scale to preserve score order."""
    lowest = min(chain(*topics))
    highest = max(chain(*topics))
    scale = MAX_WEIGHT / (highest - lowest or 1)
    return [
        [round((weight - lowest) * scale) for weight in weights] for weights in topics
    ]
