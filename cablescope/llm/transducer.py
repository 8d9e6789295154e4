"""A sorted vocabulary as a minimal acyclic transducer: terms to lexicographic ordinals and back.

Equal endings of terms share their states, so the transducer is much smaller
than the terms. Each arc carries the number of terms that sort before those it
leads to; their sum along a term's path is the term's ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

#: The columns that hold a transducer in a table.
COLUMNS = "arcs array<long>, targets array<int>, skips array<int>, ends array<boolean>"


class Transducer:
    """``arcs`` are sorted ``state << 8 | byte``; the last state is the start."""

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, skips: np.ndarray, ends: np.ndarray) -> None:
        self.arcs, self.targets, self.skips, self.ends = arcs, targets, skips, ends

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending byte order.

        Only the path of the last term is open. Nodes that the next term leaves
        are final and become a new state or an equal one that exists already.
        """
        states: dict[tuple, int] = {}
        arcs, targets, skips, ends, sizes = [], [], [], [], []
        path, last = [[False]], b""

        def close(depth: int) -> int:
            state = -1
            while len(path) > depth:
                node = tuple(path.pop())
                state = states.setdefault(node, len(ends))
                if state == len(ends):
                    before = int(node[0])
                    for byte, target in zip(node[1::2], node[2::2]):
                        arcs.append(state << 8 | byte)
                        targets.append(target)
                        skips.append(before)
                        before += sizes[target]
                    ends.append(node[0])
                    sizes.append(before)
                if path:
                    path[-1] += last[len(path) - 1], state
            return state

        for term in terms:
            shared = 0
            for a, b in zip(term, last):
                if a != b:
                    break
                shared += 1
            close(shared + 1)
            path += ([False] for _ in range(len(term) - shared))
            path[-1][0] = True
            last = term
        close(0)
        return cls(np.array(arcs, np.int64), np.array(targets, np.int32), np.array(skips, np.int32), np.array(ends, bool))

    @classmethod
    def of(cls, row: Mapping[str, pa.Scalar]) -> Transducer:
        """From a table row that holds ``COLUMNS``."""
        return cls(*(row[name].values.to_numpy(zero_copy_only=False) for name in ("arcs", "targets", "skips", "ends")))

    def columns(self) -> list[pa.Array]:
        """One row of ``COLUMNS``."""
        kinds = pa.int64(), pa.int32(), pa.int32(), pa.bool_()
        return [pa.array([x], pa.list_(kind)) for x, kind in zip((self.arcs, self.targets, self.skips, self.ends), kinds)]

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        """The ordinal of each term, -1 for those not in the vocabulary; all terms advance a byte at a time."""
        terms = terms.cast(pa.large_binary())
        _, offsets, data = terms.buffers()
        offsets = np.frombuffer(offsets, np.int64)[terms.offset:terms.offset + len(terms) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at, stop = offsets[:-1].copy(), offsets[1:]
        state, found = np.full(len(terms), len(self.ends) - 1), np.zeros(len(terms), np.int64)
        live = np.flatnonzero(at < stop)
        while len(live) and len(self.arcs):
            wanted = state[live] << 8 | data[at[live]]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            state[live[~known]] = -1
            live, arc = live[known], arc[known]
            state[live] = self.targets[arc]
            found[live] += self.skips[arc]
            at[live] += 1
            live = live[at[live] < stop[live]]
        return np.where((state >= 0) & self.ends[state], found, -1)

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, found = len(self.ends) - 1, bytearray()
        while ordinal or not self.ends[state]:
            first, stop = np.searchsorted(self.arcs, (state << 8, state + 1 << 8))
            arc = first + np.searchsorted(self.skips[first:stop], ordinal, "right") - 1
            found.append(self.arcs[arc] & 255)
            ordinal -= int(self.skips[arc])
            state = int(self.targets[arc])
        return bytes(found)
