"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are interleaved, with one bit per language in each cell, so ANDing the cells of an
n-gram gives the set of languages that contain it. The predicted language is the one with the
highest n-gram hit rate after correcting for expected false positives.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or, col, concat_ws, count, desc, lit

from ticketmill.llm import hashing
from ticketmill.llm.workspace import workspace
from ticketmill.operators.joins import join_summary

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 4)
NUM_HASHES = 3
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, in descending order of training data size.

    Bit ``b`` of ``cells[n]`` belongs to the language at index ``8 * n + b``.
    """

    languages: tuple[str, ...]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        fill_ratios = [
            (self.cells[i // 8] >> i % 8 & 1).mean() for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** NUM_HASHES

    def identify(self, text: Column) -> Column:
        """Return a struct column with the predicted ``lang`` and a ``score`` from 0 to 1.

        The score is the fraction of the text's n-grams found in the language's filter, corrected
        for false positives. Ties go to the language with more training text. Returns ``und`` with
        score 0 if the text is null or has no letters, or if no languages were trained.
        """
        broadcast_cells = SparkSession.active().sparkContext.broadcast(self.cells)
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        @arrow_udf("lang string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            folding_table = _build_case_folding_table()
            predictions = (
                _predict_languages(
                    sub_batch, folding_table, broadcast_cells.value, fp_rates
                )
                for sub_batch in hashing.pieces(texts)
            )
            lang_ids, scores = map(np.concatenate, zip(*predictions))
            return pa.StructArray.from_arrays(
                [labels.take(lang_ids), scores], ["lang", "score"]
            )

        return predict(_pad_text(text))


def train_language_filters(
    docs: DataFrame,
    min_frequency: float = 1e-5,
    min_dominance: float = 0.2,
    cell_bits: int = 20,
    max_bytes: int = 2**26,
) -> LanguageFilters:
    """Train Bloom filters on the full ``text`` of every document with a non-null ``lang``.

    An n-gram is added to a language's filter if its frequency in that language is at least
    ``min_frequency`` and at least ``min_dominance`` times its frequency in any other language. This
    excludes typos and foreign-language quotations. The filters have ``2 ** cell_bits`` cells, or
    fewer if needed to fit all languages in ``max_bytes``. Duplicate rows are counted every time.
    """
    labelled = docs.filter(col("lang").isNotNull())
    labelled = labelled.select(
        col("lang").cast("string"), _pad_text(col("text")).alias("text")
    )
    with workspace(docs) as ws:
        counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, count long"
        )
        counts = ws.save(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        agg_exprs = F.sum("count").alias("size"), count("*").alias("grams")
        lang_stats = ws.save(counts.groupBy("lang").agg(*agg_exprs))
        languages = tuple(
            row.lang for row in lang_stats.orderBy(desc("size"), "lang").collect()
        )
        n_lanes = len(languages) // 8 + 1
        cell_bits = min(cell_bits, (max_bytes // n_lanes).bit_length() - 1)
        cell_masks = (
            join_summary(counts, lang_stats, ["lang"], count="grams", spread_by="gram")
            .withColumn("frequency", col("count") / col("size"))
            .filter(col("frequency") >= min_frequency)
            .withColumn("highest", F.max("frequency").over(Window.partitionBy("gram")))
            .filter(col("frequency") >= min_dominance * col("highest"))
            .select("lang", "gram")
            .mapInArrow(
                functools.partial(
                    _set_bloom_filter_bits, languages=languages, cell_bits=cell_bits
                ),
                "cell long, bits long",
            )
            .groupBy("cell")
            .agg(bit_or("bits").cast("short").alias("bits"))
            .toArrow()
        )
    cells = np.zeros(n_lanes << cell_bits, np.uint8)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return LanguageFilters(languages, cells.reshape(n_lanes, -1))


def _pad_text(text: Column) -> Column:
    """Pad the text with a space on each side so that even a single letter yields an n-gram."""
    return concat_ws("", lit(" "), text, lit(" "))


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that maps letters to lowercase and all other code points to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    letters = code_points[np.strings.isalpha(code_points.view("U1"))]
    folding_table = np.full(len(code_points), _SPACE)
    lowercase = pc.utf8_lower(pa.array([letters.tobytes().decode("utf-32-le")]))
    folding_table[letters] = hashing.code_points(lowercase)[0]
    return folding_table


def _hash_ngrams(
    texts: pa.Array, folding_table: np.ndarray
) -> Iterator[hashing.Ragged]:
    """Yield character n-gram hashes for each order, after case folding and collapsing spaces."""
    code_points, lengths = hashing.code_points(texts)
    code_points, starts = folding_table[code_points], hashing.segment_starts(lengths)
    keep_mask = (code_points != _SPACE) | hashing.differs_from_previous(code_points)
    keep_mask[starts] = True
    code_points, lengths = code_points[keep_mask], np.add.reduceat(
        keep_mask, starts, dtype=np.int64
    )
    return (
        hashing.window_hashes(code_points, lengths, order) for order in NGRAM_ORDERS
    )


def _bloom_filter_indices(ngrams: np.ndarray, cell_bits: int) -> Iterator[np.ndarray]:
    multipliers = hashing.mix_bits(
        np.arange(1, NUM_HASHES + 1, dtype=np.uint32)
    ) | np.uint32(1)
    return (
        ngrams * multiplier >> np.uint32(32 - cell_bits) for multiplier in multipliers
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folding_table = _build_case_folding_table()
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngram_arrays = [
                ngrams
                for sub_batch in hashing.pieces(texts)
                for ngrams, _ in _hash_ngrams(sub_batch, folding_table)
            ]
            ngrams, counts = np.unique(np.concatenate(ngram_arrays), return_counts=True)
            columns = [pa.repeat(lang, len(ngrams)), ngrams.astype(np.int64), counts]
            yield pa.record_batch(columns, names=["lang", "gram", "count"])


def _set_bloom_filter_bits(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...], cell_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        lane, bit = np.divmod(lang_ids, 8)
        for cell in _bloom_filter_indices(
            batch["gram"].to_numpy().astype(np.uint32), cell_bits
        ):
            yield pa.record_batch(
                {"cell": (lane << cell_bits) + cell, "bits": 1 << bit}
            )


def _predict_languages(
    texts: pa.Array, folding_table: np.ndarray, cells: np.ndarray, fp_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (``len(fp_rates)`` if undetermined) and score."""
    hits = np.zeros((len(fp_rates), len(texts)))
    totals = np.zeros(len(texts))
    if not len(fp_rates):
        return totals.astype(np.int64), totals
    cell_bits = cells.shape[1].bit_length() - 1
    for ngrams, counts in _hash_ngrams(texts, folding_table):
        probed_cells = (
            cells.take(idx, axis=1) for idx in _bloom_filter_indices(ngrams, cell_bits)
        )
        masks = functools.reduce(np.bitwise_and, probed_cells)
        starts = hashing.segment_starts(counts)
        totals += counts
        for i in range(len(fp_rates)):
            is_hit = masks[i // 8] >> i % 8 & 1
            hits[i, counts > 0] += np.add.reduceat(
                is_hit, starts[counts > 0], dtype=np.int32
            )
    fp_rates = fp_rates[:, None]
    scores = (
        (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
    ).clip(0, 1)
    return np.where(totals > 0, scores.argmax(axis=0), len(fp_rates)), scores.max(
        axis=0
    )
