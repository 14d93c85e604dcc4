"""Naive Bayes label scoring for a single block of tickets.

This module is serialized to the executors with the job, so it imports nothing from the package.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Fixed-point scale. Weights are summed as integers so the result is independent of summation order.
UNIT = 1e-9
# Sentinel term added once to every ticket. It adds fallback candidates without affecting scores.
ANY_TICKET = ""
# Approximate number of weights expanded per batch. A ticket is never split across batches.
_SLAB_WEIGHTS = 2**16


def rank_block(tickets: pa.Table, model: pa.Table, *, top: int) -> pa.Table:
    """Replace each ticket's ``block`` and ``terms`` with a ``ranking`` of its ``top`` labels.

    ``model`` has one row per vocabulary ``term``. Its ``labels`` column is a list of structs with
    the ``label``, ``weight``, log ``prior`` and ``dilution`` (normalization penalty per known term).
    """
    output = tickets.drop_columns(["block", "terms"])
    entries = pa.Table.from_struct_array(
        pc.list_flatten(model["labels"]).combine_chunks()
    )
    label_names = pc.unique(entries["label"]).sort()
    label_ids = pc.index_in(entries["label"], label_names).to_numpy()
    weights = entries["weight"].to_numpy()
    log_priors, term_penalties = np.zeros((2, len(label_names)))
    log_priors[label_ids], term_penalties[label_ids] = (
        entries["prior"],
        entries["dilution"],
    )
    term_offsets = _offsets(pc.list_value_length(model["labels"]).to_numpy())

    term_matches = pc.index_in(pc.list_flatten(tickets["terms"]), model["term"])
    ticket_ids = (
        pc.list_parent_indices(tickets["terms"])
        .filter(term_matches.is_valid())
        .to_numpy()
    )
    term_ids = term_matches.drop_null().to_numpy()
    starts = term_offsets[term_ids]
    sizes = np.diff(term_offsets)[term_ids]
    match_counts = np.bincount(ticket_ids, minlength=len(tickets))
    ticket_offsets = _offsets(match_counts)
    known_term_counts = match_counts - 1
    _, batch_starts = np.unique(
        _offsets(sizes)[ticket_offsets] // _SLAB_WEIGHTS, return_index=True
    )

    top_pairs = []
    for low, high in pairwise([*ticket_offsets[batch_starts], len(term_ids)]):
        lengths = sizes[low:high]
        entry_idx = np.repeat(
            starts[low:high] - _offsets(lengths)[:-1], lengths
        ) + np.arange(lengths.sum())
        pair_idx, pairs = pd.factorize(
            np.repeat(ticket_ids[low:high] * len(label_names), lengths)
            + label_ids[entry_idx]
        )
        weight_sums = np.zeros(len(pairs), np.int64)
        np.add.at(weight_sums, pair_idx, weights[entry_idx])
        ticket_idx, label_idx = np.divmod(pairs, len(label_names))
        scores = (
            log_priors[label_idx]
            + weight_sums * UNIT
            - known_term_counts[ticket_idx] * term_penalties[label_idx]
        )
        # Pairs are already ordered by ticket, so sorting only reorders them within each ticket.
        ranks = np.arange(len(pairs)) - np.searchsorted(ticket_idx, ticket_idx)
        top_pairs.append(
            pairs[np.lexsort((label_idx, -scores, ticket_idx))[ranks < top]]
        )

    ticket_idx, label_idx = np.divmod(np.concatenate(top_pairs), len(label_names))
    offsets = _offsets(np.bincount(ticket_idx, minlength=len(tickets)))
    return output.append_column(
        "ranking", pa.ListArray.from_arrays(offsets, label_names.take(label_idx))
    )


def _offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
