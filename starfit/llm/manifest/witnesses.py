"""Build one block of a Merkle tree incrementally, updating the inclusion proofs as leaves are appended."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

# One step per level from a node up to the root, holding the concatenated left and right sibling digests.
MERKLE_PROOF_DDL = "array<struct<before: string, after: string>>"


@dataclass(slots=True)
class _Subtree:
    """A completed node. Its siblings so far form one proof step, shared by all leaves below it."""

    digest: str
    before: str
    after: str = ""


class IncrementalMerkleTree:
    """An append-only Merkle tree. Each level has at most one open group of completed subtrees awaiting siblings."""

    def __init__(self, arity: int):
        self._arity = arity
        self._levels: dict[int, list[_Subtree]] = defaultdict(list)
        self._open: dict[int, list[_Subtree]] = defaultdict(list)

    def append(self, digest: str, level: int = 0) -> None:
        """Append a node at `level`, recording its left siblings and adding its digest to their proofs."""
        siblings = self._open[level]
        for sibling in siblings:
            sibling.after += digest
        siblings.append(
            _Subtree(
                digest, siblings[-1].before + siblings[-1].digest if siblings else ""
            )
        )
        self._levels[level].append(siblings[-1])
        if len(siblings) == self._arity:
            self._close(level)

    def finish(self, min_height: int) -> str:
        """Close open groups, including singletons, until one node remains at `min_height` or above. Return its digest."""
        level = 0
        while level < min_height or len(self._levels[level]) > 1:
            if self._open[level]:
                self._close(level)
            level += 1
        return self._levels[level][0].digest

    def witnesses(self, root_proof: pa.StructArray) -> pa.ListArray:
        """Return the proof (`MERKLE_PROOF_DDL`) for every leaf of a finished tree, with `root_proof` appended."""
        levels = [self._levels[level] for level in range(len(self._levels) - 1)]
        steps = pa.array(
            [(node.before, node.after) for nodes in levels for node in nodes],
            root_proof.type,
        )
        leaf_indices = np.arange(len(self._levels[0]))[:, None]
        level_offsets = np.cumsum([0, *map(len, levels)])[:-1]
        local_paths = level_offsets + leaf_indices // self._arity ** np.arange(
            len(levels)
        )
        paths = np.hstack(
            [
                local_paths,
                np.tile(
                    len(steps) + np.arange(len(root_proof)), (len(leaf_indices), 1)
                ),
            ]
        )
        list_offsets = paths.shape[1] * np.arange(len(leaf_indices) + 1)
        return pa.ListArray.from_arrays(
            list_offsets, pa.concat_arrays([steps, root_proof]).take(paths.ravel())
        )

    def _close(self, level: int) -> None:
        last_sibling = self._open.pop(level)[-1]
        self.append(
            sha256((last_sibling.before + last_sibling.digest).encode()).hexdigest(),
            level + 1,
        )
