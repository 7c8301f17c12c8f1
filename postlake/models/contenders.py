"""Generate each poster's top-k tag candidates using score bounds from truncated rankings."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from postlake.models.blocks import elements

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tag and audience ids are assigned from 0 in lexicographic order.
ALL_POSTERS = -1
UNRESOLVED = -1
# Scores equal to this many decimal places are tied; ties go to the lower tag id.
ROUNDING_DIGITS = 12

CANDIDATES_SCHEMA = "poster_name string, tag bigint, audience bigint, weight double"


def find_candidate_tags(
    posters: pa.Table, rankings: pa.Table, places: int, depth: int
) -> pa.Table:
    """Return a row per poster, candidate tag and audience whose ranking may have cut off that tag.

    Each candidate also has an ``ALL_POSTERS`` row whose weight is its partial score. If a tag absent
    from all of a poster's truncated rankings could make the top ``places``, that poster gets a
    single row with the tag ``UNRESOLVED``.
    """
    entries = np.stack(
        [elements(rankings[name]).to_numpy() for name in ("tag", "count", "posters")]
    )
    by_audience = dict(
        zip(
            rankings["audience"].to_pylist(),
            _split_by_list_lengths(entries, rankings["tag"]),
        )
    )
    # The lowest count in a truncated ranking is an upper bound for any tag that was cut off.
    upper_bounds = {
        key: ranking[1].min() * (ranking.shape[1] == depth)
        for key, ranking in by_audience.items()
    }
    audience_lists = posters["audiences"]
    fields = elements(audience_lists).flatten()
    all_audiences, all_weights = (
        _split_by_list_lengths(field.to_numpy(), audience_lists) for field in fields
    )
    all_used_tags = _split_by_list_lengths(
        elements(posters["used"]).to_numpy(), posters["used"]
    )

    candidates = []
    for used_tags, audiences, weights in zip(all_used_tags, all_audiences, all_weights):
        poster_rankings = [by_audience[key] for key in audiences.tolist()]
        bounds = np.array([upper_bounds[key] for key in audiences.tolist()])
        tags, rows, row_weights = _find_poster_candidates(
            used_tags, poster_rankings, bounds, weights, places
        )
        candidates.append((tags, audiences[rows], row_weights))
    poster_indices = np.repeat(
        np.arange(len(candidates)), [len(tags) for tags, _, _ in candidates]
    )
    return pa.table(
        [
            posters["poster_name"].take(poster_indices),
            *map(np.concatenate, zip(*candidates)),
        ],
        ["poster_name", "tag", "audience", "weight"],
    )


def _find_poster_candidates(
    used_tags: np.ndarray,
    rankings: list[np.ndarray],
    bounds: np.ndarray,
    weights: np.ndarray,
    places: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tag, ranking index and weight of each candidate row for one poster.

    The first ranking must be the global one, for ``ALL_POSTERS``.
    """
    ranked_tags, counts, global_counts = np.concatenate(rankings, axis=1)
    tags, columns = np.unique(ranked_tags, return_inverse=True)
    known_counts = np.zeros((len(rankings), len(tags)))
    known_counts[
        np.repeat(np.arange(len(rankings)), [ranking.shape[1] for ranking in rankings]),
        columns,
    ] = counts
    known_counts[0, columns] = global_counts
    is_new = ~np.isin(tags, used_tags, assume_unique=True, kind="sort")
    tags = tags[is_new]
    known_counts = known_counts[:, is_new]

    is_unknown = (known_counts == 0) & (bounds > 0)[:, None]
    scores = weights @ known_counts
    lower = scores.round(ROUNDING_DIGITS)
    upper = (scores + (weights * bounds) @ is_unknown).round(ROUNDING_DIGITS)
    cutoff, cutoff_tag = -np.inf, 0
    if len(tags) >= places:
        kth_index = np.argsort(-lower, kind="stable")[places - 1]
        cutoff = lower[kth_index]
        cutoff_tag = tags[kth_index]

    if bounds[0]:
        # An unlisted tag that reaches every upper bound sorts after the global ranking's last tag.
        last_ranked_tag = rankings[0][0][rankings[0][1] == bounds[0]].max()
        if ((weights @ bounds).round(ROUNDING_DIGITS), -last_ranked_tag) > (
            cutoff,
            -cutoff_tag,
        ):
            return np.array([UNRESOLVED]), np.array([0]), np.array([0.0])

    is_unknown[0] = True
    rows, columns = np.nonzero(
        is_unknown & ((upper > cutoff) | ((upper == cutoff) & (tags <= cutoff_tag)))
    )
    return tags[columns], rows, np.where(rows == 0, scores[columns], weights[rows])


def _split_by_list_lengths(
    values: np.ndarray, lists: pa.ChunkedArray
) -> list[np.ndarray]:
    """Split flattened values along the last axis to match the lengths of the Arrow lists."""
    return np.split(
        values, np.cumsum(pc.list_value_length(lists).to_numpy())[:-1], axis=-1
    )
