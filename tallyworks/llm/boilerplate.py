"""Prune candidate buckets inflated by dissimilar texts that share boilerplate, without losing a true match.

If two texts have weights a and b on their common shingles, their probability Jaccard similarity is at
most ab / (a + b - ab). A single aggregation over a set of texts bounds that weight for all of a text's
candidates at once, which eliminates most pairs without generating any.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.llm.corpus import staged
from tallyworks.llm.probminhash import weighted_shingles
from tallyworks.llm.tasks import lengths_to_offsets, slices_by_size
from tallyworks.llm.tiles import ROUNDING_TOLERANCE

SHINGLE_SCHEMA = "doc_id long, label long, shingle long, weight double"
BATCH_BYTES = 1 << 20


def compute_shared_weights(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute ``shared`` per ``doc_id``: the total weight of its shingles that also occur under another ``label``.

    Documents with no such shingles are omitted.
    """
    staged_texts = staged(texts.select("doc_id", "label", "text"))
    shingles = staged_texts.mapInArrow(
        partial(_extract_shingles, size=shingle_words), SHINGLE_SCHEMA
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared_shingles = shingles.join(
        staged(shingle_flags.where("several").select("shingle")), "shingle", "semi"
    )
    return shared_shingles.groupBy("doc_id").agg(F.sum("weight").alias("shared"))


def prune_candidates(
    members: DataFrame, bucket_cols: Sequence[str], weights: DataFrame, threshold: float
) -> DataFrame:
    """Keep the members whose weight from ``compute_shared_weights`` can reach the threshold, and reduce ``probe`` load.

    Every remaining candidate pair needs a probe on one side. A similar pair also has a generic side, one that
    shares at least 2t / (1 + t) of its weight, so each bucket probes with whichever set has the lower load.
    """
    min_weight = threshold - 2 * ROUNDING_TOLERANCE
    eligible = staged(
        members.join(staged(weights.where(col("shared") >= min_weight)), "doc_id")
    )
    is_generic = col("shared") >= 2 * min_weight / (1 + min_weight)
    is_probe = col("probe")
    saved_load = F.sum(col("load") * (is_probe.cast("int") - is_generic.cast("int")))
    joined = eligible.join(
        staged(eligible.groupBy(*bucket_cols).agg(saved_load.alias("saved_load"))),
        list(bucket_cols),
    )
    return joined.withColumn(
        "probe", when(col("saved_load") > 0, is_generic).otherwise(is_probe)
    ).select(members.columns)


def _extract_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_size(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), BATCH_BYTES
        ):
            bags = [
                weighted_shingles(text, size)
                for text in batch["text"][chunk].to_pylist()
            ]
            shingle_counts = [len(bag.shingles) for bag in bags]
            shingles, weights = map(np.concatenate, zip(*bags))
            doc_columns = {
                name: batch[name][chunk].to_numpy().repeat(shingle_counts)
                for name in ("doc_id", "label")
            }
            yield pa.record_batch(
                doc_columns | {"shingle": shingles.view(np.int64), "weight": weights}
            )
