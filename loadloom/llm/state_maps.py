"""State maps: a transducer's exit state and token count over a span of text, for every possible entry state.

This lets chunks be processed independently. Map composition is associative, so a prefix scan combines the results.
A state is identified by its number of pending characters, which is consistent across processes.
"""

import numpy as np

from loadloom.llm.arrays import (
    lengths_to_bounds,
    distinct,
    concat_ranges,
    bounds_to_row_indices,
)
from loadloom.llm.transducer import END_OF_TEXT, START_STATE, Transducer

# Runs that enter a chunk in different states almost always converge within this many characters.
_MERGE_AFTER = 12


def _run_transducer(
    transducer: Transducer,
    symbols: np.ndarray,
    states: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the transducer over all ranges in lockstep and return the final state and token count of each."""
    order = np.argsort(starts - ends)
    states = states[order]
    positions = starts[order]
    counts = np.zeros(len(order), np.int64)
    active_per_step = len(order) - np.cumsum(np.bincount(ends - starts))[:-1]
    for step, n_active in enumerate(active_per_step):
        states[:n_active], emitted = transducer.step(
            states[:n_active], symbols[step:].take(positions[:n_active])
        )
        counts[:n_active] += emitted
    inverse_order = np.argsort(order)
    return states[inverse_order], counts[inverse_order]


def _entries(
    transducer: Transducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    lookback: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate entry states by starting a run at each offset from 0 to ``lookback`` characters before a chunk.

    Returns the chunk index, pending length, state and token count of each run. A run that emits a token before its
    chunk is stopped early, since its characters cannot all be pending at the chunk boundary.
    """
    chunks = bounds_to_row_indices(lengths_to_bounds(lookback + 1))
    pending = concat_ranges(0, lookback + 1)
    states = np.full(len(chunks), START_STATE)
    counts = np.zeros(len(chunks), np.int64)
    active, n_consumed = np.flatnonzero(pending), 0
    while len(active):
        positions = starts[chunks[active]] - pending[active] + n_consumed
        states[active], counts[active] = transducer.step(
            states[active], symbols[positions]
        )
        n_consumed += 1
        active = active[(counts[active] == 0) & (pending[active] > n_consumed)]
    return chunks, pending, states, counts


def chunk_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    lookback: np.ndarray,
    reach: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exit state and token count for each chunk and each entry state from 0 to ``reach``.

    The extra state ``reach + 1`` is an absorbing overflow state, used for more than ``reach`` pending characters.
    """
    chunks, pending, states, lookback_counts = _entries(
        transducer, symbols, starts, np.minimum(lookback, reach)
    )
    chunks = chunks[lookback_counts == 0]
    pending = pending[lookback_counts == 0]
    states = states[lookback_counts == 0]
    merge_points = np.minimum(starts + _MERGE_AFTER, ends)
    states, prefix_counts = _run_transducer(
        transducer, symbols, states, starts[chunks], merge_points[chunks]
    )
    unique_runs, inverse = distinct(chunks << 32 | states)
    states, counts = _run_transducer(
        transducer,
        symbols,
        states[unique_runs],
        merge_points[chunks[unique_runs]],
        ends[chunks[unique_runs]],
    )

    exits = np.full((len(starts), reach + 2), reach + 1)
    emitted = np.zeros((len(starts), reach + 2), np.int64)
    exits[chunks, pending] = np.minimum(transducer.pending_lengths(states), reach + 1)[
        inverse
    ]
    emitted[chunks, pending] = prefix_counts + counts[inverse]
    return exits, emitted


def prefix_scan(exits: np.ndarray, emitted: np.ndarray, ordinals: np.ndarray) -> None:
    """Compose each map in place with all preceding maps of the same text, in O(log n) rounds."""
    stride = 1
    while len(targets := np.flatnonzero(ordinals >= stride)):
        gather_index = targets[:, None], exits[targets - stride]
        exits[targets], emitted[targets] = (
            exits[gather_index],
            emitted[targets - stride] + emitted[gather_index],
        )
        stride *= 2


def section_maps(
    transducer: Transducer,
    sections: list[str],
    overlap: np.ndarray,
    is_last: np.ndarray,
    reach: int,
    chunk_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each section's state map. Its first ``overlap`` characters are only context from the previous section."""
    transducer.trim()
    symbols = transducer.symbols("\0".join(sections) + "\0")
    bounds = lengths_to_bounds([len(section) + 1 for section in sections])
    symbols[bounds[1:] - 1] = END_OF_TEXT
    section_starts = bounds[:-1] + overlap
    section_ends = bounds[1:] - 1 + is_last

    chunk_counts = -((section_starts - section_ends) // chunk_length)
    section_ids = bounds_to_row_indices(lengths_to_bounds(chunk_counts))
    ordinals = concat_ranges(0, chunk_counts)
    starts = section_starts[section_ids] + ordinals * chunk_length
    ends = np.minimum(starts + chunk_length, section_ends[section_ids])
    exits, emitted = chunk_maps(
        transducer, symbols, starts, ends, starts - bounds[section_ids], reach
    )
    prefix_scan(exits, emitted, ordinals)
    last_chunks = lengths_to_bounds(chunk_counts)[1:] - 1
    return exits[last_chunks], emitted[last_chunks]
