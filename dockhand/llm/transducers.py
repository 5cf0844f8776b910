"""Data-parallel execution of a deterministic transducer over the chunks of a long input.

Each chunk defines a map from entry state to exit state. These maps are computed for all chunks at
once, covering the states that can reach them. A parallel prefix scan then composes the maps to
resolve each chunk's actual entry state, and therefore its output.
"""

from collections.abc import Callable

import numpy as np

# Vectorized transition function: (states, symbols) -> (next states, outputs).
Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

CHUNK_SIZE = 128
# Tokenizer states converge quickly, so a chunk's suffix nearly always determines its exit state.
_WARMUP_SYMBOLS = 16
_MAX_LOOKAHEAD_CHUNKS = 256
# An entry is a packed integer: the entry state in these low bits and the chunk index above them.
_STATE_BITS = 32


def transduce(
    step: Step, symbols: np.ndarray, initial_state: int
) -> tuple[np.ndarray, int]:
    """Run the transducer from `initial_state`; return each symbol's output and the final state."""
    aligned_len = len(symbols) // CHUNK_SIZE * CHUNK_SIZE
    outputs, state = _scan_chunks(
        step, symbols[:aligned_len].reshape(-1, CHUNK_SIZE), initial_state
    )
    final_states, tail_outputs = _run(
        step, symbols[None, aligned_len:], np.array([state])
    )
    return np.concatenate([outputs.ravel(), tail_outputs[0]]), int(final_states[0])


def _scan_chunks(
    step: Step, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, int]:
    if not len(chunks):
        return np.zeros(0, np.uint16), initial_state
    entries, exit_states, outputs = _build_state_maps(step, chunks, initial_state)

    order = np.argsort(entries)
    positions = np.searchsorted(
        entries, _next_chunk_entries(entries, exit_states), sorter=order
    )
    jumps = order[np.minimum(positions, len(order) - 1)]
    # Pointer doubling: `jumps` points len(path) chunks ahead, and both double on each pass.
    path = np.zeros(1, np.int64)
    while len(path) < len(chunks):
        path = np.concatenate([path, jumps[path]])[: len(chunks)]
        jumps = jumps[jumps]
    return outputs[path], exit_states[path[-1]]


def _build_state_maps(
    step: Step, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, ...]:
    """Return packed (chunk, state) entries with their exit states and outputs.

    The initial entry comes first. Every exit state of a chunk has an entry for the next chunk.
    """
    predicted_states, _ = _run(
        step, chunks[:-1, -_WARMUP_SYMBOLS:], np.full(len(chunks) - 1, initial_state)
    )
    pending = np.arange(len(chunks)) << _STATE_BITS | np.append(
        initial_state, predicted_states
    )
    entries = pending[:0]
    exit_states = pending[:0]
    outputs = []
    lookahead = 1
    while len(pending):
        chunk_indices, states = np.divmod(pending, 1 << _STATE_BITS)
        new_exit_states, new_outputs = _run(step, chunks[chunk_indices], states)
        entries = np.append(entries, pending)
        exit_states = np.append(exit_states, new_exit_states)
        outputs.append(new_outputs)
        # Periodic text keeps producing the same missed states, so try them on later chunks too.
        missing = np.setdiff1d(_next_chunk_entries(pending, new_exit_states), entries)
        speculative = missing[:, None] + (np.arange(lookahead) << _STATE_BITS)
        pending = np.setdiff1d(
            speculative[speculative >> _STATE_BITS < len(chunks)], entries
        )
        lookahead = min(
            2 * lookahead, max(1, _MAX_LOOKAHEAD_CHUNKS // max(1, len(missing)))
        )
    return entries, exit_states, np.concatenate(outputs)


def _next_chunk_entries(entries: np.ndarray, exit_states: np.ndarray) -> np.ndarray:
    return ((entries >> _STATE_BITS) + 1) << _STATE_BITS | exit_states


def _run(
    step: Step, chunks: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    outputs = np.empty(chunks.shape[::-1], np.uint16)
    for pos, symbols in enumerate(np.ascontiguousarray(chunks.T)):
        states, outputs[pos] = step(states, symbols)
    return states, outputs.T
