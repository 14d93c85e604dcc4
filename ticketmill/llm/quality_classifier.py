"""Score document quality with a byte-level convolutional network trained on labelled texts."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    xxhash64,
)

from ticketmill.llm import byte_network, hashing
from ticketmill.llm.text import text_or_empty

# Minimum score to keep a document. Set low, as dropping a good text is worse than keeping a poor one.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Its weights (about 17 kB) are serialized with the tasks."""

    network: byte_network.ByteNetwork

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good quality. Null is scored as empty text."""
        network = self.network

        @arrow_udf("double")
        def predict(texts: pa.Array) -> pa.Array:
            batches = (
                chunk.to_numpy(zero_copy_only=False) for chunk in hashing.pieces(texts)
            )
            return pa.array(
                np.concatenate([network.predict(batch) for batch in batches])
            )

        return predict(coalesce(text, lit("")).cast("binary"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs``, unchanged, whose ``text`` scores at least ``threshold``."""
        return docs.filter(self.score(col("text")) >= threshold)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8192,
    max_bytes: int = 2**25,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 good, 0 poor) from texts joined on ``doc_id``.

    The network is fitted on a random sample of untruncated labelled texts, capped at
    ``max_documents`` texts and ``max_bytes`` in total. The sample depends only on the rows and ``seed``.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to the lower one. Rows are
    deduplicated. If there are no labelled texts, every text scores 0.5.
    """
    labels = labels.filter(col("quality").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    text = text_or_empty().cast("binary")
    sample_key = xxhash64(lit(seed), "doc_id", text)
    texts = docs.select("doc_id", sample_key.alias("draw"), text.alias("text"))
    # Select the sample using only sizes and labels, to avoid shuffling the texts.
    sizes = texts.select("doc_id", "draw", length("text").alias("size")).distinct()
    candidates = sizes.filter(col("size") <= max_bytes).join(labels, "doc_id")
    candidates = candidates.orderBy("draw").limit(max_documents).collect()
    cumulative_bytes = itertools.accumulate(row.size for row in candidates)
    label_by_key = {
        row.draw: row.quality
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    }

    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array([*label_by_key], pa.int64())})
    )
    sample = texts.join(broadcast(keys_df), "draw").select("draw", "text").distinct()
    sample = sample.toArrow().sort_by("draw")
    targets = np.array([label_by_key[key] for key in sample["draw"].to_pylist()])
    return QualityModel(
        byte_network.fit(sample["text"].to_pylist(), targets, steps, seed)
    )
