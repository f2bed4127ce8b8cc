"""An LSH forest of prefix tries over MinHash signatures (Bawa, Condie and Ganesan 2005).

In each tree, a document's label is a string of MinHash digits. A trie is stored as its sorted labels: the
documents under a node are contiguous, and common prefixes of adjacent labels mark node boundaries. Each
document starts at its leaves and shortens its prefixes in all trees at once, until a document at the similarity
threshold would share one of them with the target probability. This stop depth depends on the document's own
signature: a digit derived from a very small hash is unlikely to be changed by another document's extra shingles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import hash_columns, mix64

_DIGIT_DTYPE = np.dtype(">u2")
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries of depth ``height`` that finds pairs at ``threshold`` with probability ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    height: int = 8

    def __post_init__(self):
        if not self._sure_depths():
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall} at {self.threshold}"
            )

    @property
    def shortest_prefix(self) -> int:
        """The minimum stop depth: one level above the deepest that meets the target recall on average."""
        return max(max(self._sure_depths()) - 1, 1)

    def sign(self, sets: Sequence[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
        """Return each shingle set's MinHash labels, concatenated across trees, and its stop depth."""
        multipliers = (
            mix64(np.arange(self.trees * self.height, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
        for row, shingles in zip(minhashes, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for i in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    np.outer(odd_hashes[i : i + _SHINGLES_PER_BATCH], multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        labels = mix64(minhashes.astype(np.uint64)).astype(_DIGIT_DTYPE)
        return [label.tobytes() for label in labels], self._stop_depths(
            minhashes, np.array([len(s) for s in sets])
        )

    def nodes(self, signatures: DataFrame) -> DataFrame:
        """Return (``node``, ``doc_id``) rows for the documents under each node where some document's search stops.

        ``signatures`` has the columns ``doc_id``, ``labels`` and ``depth``. The tries are range-partitioned,
        so a node with very many documents is spread across tasks.
        """
        size = self.height * _DIGIT_DTYPE.itemsize
        entries = signatures.selectExpr(
            "*", f"explode(sequence(0, {self.trees - 1})) AS tree"
        )
        leaves = entries.selectExpr(
            "tree",
            f"substring(labels, tree * {size} + 1, {size}) AS label",
            "doc_id",
            "depth",
        )
        sort_keys = ["tree", "label", "doc_id"]
        tries = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        return tries.mapInArrow(self._climb, "node bigint, doc_id bigint")

    def _sure_depths(self) -> list[int]:
        depths = range(1, self.height + 1)
        return [
            depth
            for depth in depths
            if (1 - self.threshold**depth) ** self.trees <= 1 - self.recall
        ]

    def _stop_depths(self, minhashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each document's longest prefix length that meets the target recall for matches at the threshold.

        The smaller document of a pair is responsible for finding it. Its match lies between two extremes:
        one that only adds shingles and one that drops as many as it adds. A digit is shared if its shingle
        is retained and no added shingle has a lower hash.
        """
        log_survival = sizes[:, None, None] * np.log1p(
            -minhashes.reshape(-1, self.trees, self.height).astype(float) / 2**32
        )
        swap_fraction = (1 - self.threshold) / (1 + self.threshold)
        miss_prob = 0
        for dropped, added in (
            (0, 1 / self.threshold - 1),
            (swap_fraction, swap_fraction),
        ):
            collision_prob = np.cumprod(
                (1 - dropped) * np.exp(added * log_survival), axis=2
            )
            miss_prob = np.maximum(miss_prob, np.prod(1 - collision_prob, axis=1))
        return np.maximum(
            (miss_prob <= 1 - self.recall).sum(axis=1), self.shortest_prefix
        ).astype(np.int32)

    def _climb(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, doc_id, stop_depth = (
                batch[name].to_numpy() for name in ("tree", "doc_id", "depth")
            )
            labels = (
                batch["label"]
                .cast(pa.binary(self.height * _DIGIT_DTYPE.itemsize))
                .buffers()[1]
            )
            digits = np.frombuffer(
                labels, _DIGIT_DTYPE, len(batch) * self.height
            ).reshape(-1, self.height)
            matches_previous = (digits[1:] == digits[:-1]) & (tree[1:] == tree[:-1])[
                :, None
            ]
            common_prefix_len = np.concatenate(
                [[0], np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)]
            )
            node_depth = np.zeros(len(batch), np.uint64)
            for depth in range(self.height, self.shortest_prefix - 1, -1):
                node = np.cumsum(common_prefix_len < depth) - 1
                visited = (np.bincount(node) > 1) & (
                    np.bincount(node, stop_depth <= depth) > 0
                )
                # The first and last nodes may extend into another batch, where a document may visit them.
                visited[[0, -1]] = True
                node_depth[visited[node]] = depth
            rows = np.flatnonzero(node_depth)
            prefixes = np.where(
                np.arange(self.height) < node_depth[rows, None], digits[rows], 0
            )
            keys = hash_columns(
                [tree[rows].astype(np.uint64), node_depth[rows], *prefixes.T]
            )
            yield pa.record_batch({"node": keys.view(np.int64), "doc_id": doc_id[rows]})
