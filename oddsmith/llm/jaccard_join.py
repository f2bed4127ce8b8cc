"""Self-join a corpus on the Jaccard similarity of word shingles, without materializing document pairs.

1. Deduplicate documents by shingle set, keeping the one with the minimum id.
2. An LSH forest groups candidate matches under shared nodes.
3. Each candidate is assigned a leader: the minimum id among the documents it shares a node with. Documents
   with the same leader form a cell, which is split into blocks of bounded size.
4. A document probes the blocks of every larger cell it shares a node with, and the later blocks of its own
   cell. A block's probe rows (``guest``) are salted into lanes of bounded size, and the block is replicated
   to each lane. Each candidate pair is therefore compared in exactly one bounded task, which computes its
   exact similarity and emits only match counts and enough edges to recover the connected components.

Jaccard distance is a metric, so all documents within half the maximum distance of a given set match each
other. In an oversized cell, those that close to its consensus (majority) shingle set form a core whose
matches are counted without comparisons. This keeps the cost linear for a large group of near-duplicates.

Pages generated from one template are the opposite case. A document is a *loner* if it has so many unique
shingles that no document of equal or greater size can match it. In any pair of loners one is the smaller,
so loners never match each other and are compared only with non-loners. This keeps such groups linear too.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.arrays import batch_by_weight, make_struct_array
from oddsmith.llm.components import connected_components
from oddsmith.llm.lsh_forest import LshForest
from oddsmith.llm.shingles import ShingleIndex, meets_jaccard_threshold, shingle_sets
from oddsmith.llm.tables import ScratchDir, has_unique_ids, store, exclude_ids
from oddsmith.llm.words import block_slices, map_text_blocks
from oddsmith.operators.joins import join_lookup

# A document's weight is its shingle count, but at least this, so that a block's row count is bounded too.
MIN_WEIGHT = 1024
# Approximate sample size for a consensus set. The sample affects the number of comparisons, never the result.
CONSENSUS_TEXTS = 15
# Cell kinds: the documents need pairwise comparison, all match each other, or never match each other.
MIXED, CORE, LONERS = range(3)

_GUEST_BATCH_WEIGHT = 2**16
_DEVIATION_SCHEMA = "close boolean, needed bigint, extra array<bigint>"
_MATCH_TYPE = pa.struct(dict.fromkeys(("doc_id", "partner", "links"), pa.int64()))


class _BlockRecord(NamedTuple):
    """A document assigned to a block and lane, on either the build side or the probe side (``guest``)."""

    leader: int
    kind: int
    block: int
    lane: int
    guest: bool
    doc_id: int
    copies: int
    shingles: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Words are split on whitespace and lowercased. A text with fewer than ``width`` words matches only
    texts with the same words, so null, empty and blank texts form one cluster.
    """

    width: int = 5
    forest: LshForest = LshForest()
    block_weight: int = 2**20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (minimum id in its cluster) and ``n_links`` (match count).

        Every row is matched on its own text, including duplicate rows and rows with a null or non-unique
        id; null ids sort last. Empty input returns an empty result, and other columns may have any names.
        """
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        if has_unique_ids(texts):
            return self._classes(texts)
        keyed = _assign_surrogate_ids(texts)
        clusters = self._classes(keyed).join(
            keyed.selectExpr("doc_id", "row.doc_id AS own"), "doc_id"
        )
        resolved = join_lookup(
            clusters,
            keyed.selectExpr("doc_id AS class_id", "row.doc_id AS least"),
            ["class_id"],
        )
        return resolved.selectExpr("own AS doc_id", "least AS class_id", "n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id from each cluster found by :meth:`classes`, unchanged."""
        if has_unique_ids(docs):
            return exclude_ids(docs, self._classes(docs).filter("doc_id != class_id"))
        return self.deduplicate(_assign_surrogate_ids(docs)).select("row.*")

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Cluster rows whose ids are unique and non-null."""
        with ScratchDir(docs.sparkSession) as scratch:
            signature = map_text_blocks(
                self._sign, "digest binary, weight bigint, labels binary, depth int"
            )
            texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
            signatures = scratch.store(
                texts.select("doc_id", signature.alias("own")).select("doc_id", "own.*")
            )
            min_aggs = (F.min(name).alias(name) for name in ("doc_id", "weight"))
            deduped = scratch.store(
                signatures.groupBy("digest").agg(
                    *min_aggs, F.count("*").alias("copies")
                )
            )
            nodes = scratch.store(
                self.forest.nodes(signatures.join(deduped, "doc_id", "left_semi"))
            )

            members = scratch.store(
                _find_leaders(nodes, scratch)
                .join(deduped, "doc_id")
                .join(texts, "doc_id")
            )
            doc_cells = self._seats(members, scratch)
            matches = scratch.store(
                self._verified(self._visits(doc_cells, nodes, scratch), members)
            )
            core_docs = doc_cells.filter(F.col("cell.kind") == CORE)
            matches = matches.union(
                core_docs.selectExpr(
                    "doc_id", "cell.least_id AS partner", "cell_mates AS links"
                )
            )

            roots = connected_components(
                matches.select("doc_id", "partner"), scratch
            ).toDF("doc_id", "root")
            match_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
            clusters = deduped.join(roots, "doc_id", "left").join(
                match_counts, "doc_id", "left"
            )
            by_digest = clusters.selectExpr(
                "digest",
                "coalesce(root, doc_id) AS class_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
            return store(
                signatures.join(scratch.store(by_digest), "digest").select(
                    "doc_id", "class_id", "n_links"
                )
            )

    def _sign(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.width)
        labels, depths = self.forest.sign(sets)
        digests = [xxhash.xxh3_128_digest(s) for s in sets]
        weights = [_weight(s) for s in sets]
        return make_struct_array(
            digest=digests, weight=weights, labels=labels, depth=depths
        )

    def _seats(self, members: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Assign each member a ``cell`` (sortable by weight) and count the other members' rows as ``cell_mates``."""
        kinds = self._kinds(members, scratch)
        labeled = scratch.store(
            members.drop("text", "digest")
            .join(kinds, "doc_id", "left")
            .fillna({"kind": MIXED})
        )
        aggs = (
            F.sum("weight").alias("total"),
            F.sum("copies").alias("docs"),
            F.min("doc_id").alias("least_id"),
        )
        cells = scratch.store(labeled.groupBy("leader", "kind").agg(*aggs))
        doc_cells = labeled.join(
            cells.withColumn("blocks", self._blocks(cells)), ["leader", "kind"]
        )
        cell_expr = "struct(total, leader, kind, blocks, least_id) AS cell"
        return scratch.store(
            doc_cells.selectExpr(
                "doc_id", "weight", cell_expr, "docs - copies AS cell_mates"
            )
        )

    def _blocks(self, cells: DataFrame) -> Column:
        """Return a block count per cell that bounds block weight and allocates tasks in proportion to pair count."""
        total_pairs = cells.agg(F.sum(F.pow("total", 2))).first()[0] or 1
        proportional = F.floor(
            F.col("total") * math.sqrt(2 * _get_shuffle_partitions(cells) / total_pairs)
        )
        capped = F.least(proportional, F.floor(F.col("total") / _GUEST_BATCH_WEIGHT))
        return F.greatest(F.ceil(F.col("total") / self.block_weight), capped)

    def _kinds(self, members: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return the ``kind`` of each member of an oversized cell: ``CORE``, ``LONERS``, or null if neither."""
        threshold = self.forest.threshold

        def compute_consensus(sample: pa.Table) -> pa.Table:
            sets = shingle_sets(sample["text"].combine_chunks(), self.width)
            shingles, votes = np.unique(np.concatenate(sets), return_counts=True)
            return pa.table(
                {
                    "leader": sample["leader"][:1],
                    "consensus": [shingles[2 * votes > len(sets)].view("i8")],
                }
            )

        def compute_deviation(
            shingles: np.ndarray, consensus: pa.ListScalar
        ) -> tuple[bool, int, np.ndarray | None]:
            """Return (close to the consensus, unique shingles required of a loner, possibly unique shingles)."""
            extra = np.setdiff1d(
                shingles.view("i8"), consensus.values.to_numpy(), assume_unique=True
            )
            is_close = meets_jaccard_threshold(
                len(shingles) - len(extra),
                len(shingles) + len(consensus),
                (1 + threshold) / 2,
            )
            min_unique = (
                math.floor(len(shingles) * (1 - threshold) / (1 + threshold) + 1e-6) + 1
            )
            return (
                is_close,
                min_unique,
                None if is_close or len(extra) < min_unique else extra,
            )

        @F.arrow_udf(_DEVIATION_SCHEMA)
        def deviation_udf(texts: pa.Array, consensus: pa.Array) -> pa.Array:
            sets = chain.from_iterable(
                shingle_sets(texts[rows], self.width) for rows in block_slices(texts)
            )
            is_close, min_unique, extra = zip(*map(compute_deviation, sets, consensus))
            return make_struct_array(
                close=is_close,
                needed=min_unique,
                extra=pa.array(extra, pa.list_(pa.int64())),
            )

        sizes = members.groupBy("leader").agg(
            F.sum("weight").alias("total"), F.count("*").alias("texts")
        )
        oversized = members.join(
            scratch.store(sizes.filter(F.col("total") > self.block_weight)), "leader"
        )
        sample = oversized.filter(
            F.expr("pmod(xxhash64(doc_id), texts)") < CONSENSUS_TEXTS
        ).select("leader", "text")
        consensus = scratch.store(
            sample.groupBy("leader").applyInArrow(
                compute_consensus, "leader long, consensus array<long>"
            )
        )
        deviations = members.join(consensus, "leader").select(
            "doc_id", deviation_udf("text", "consensus").alias("own")
        )
        deviations = scratch.store(deviations.select("doc_id", "own.*"))

        # A shingle in any consensus may occur in documents that omit it from ``extra``, so it never counts as unique.
        consensus_shingles = consensus.selectExpr("NULL", "explode(consensus)")
        postings = deviations.selectExpr("doc_id", "explode(extra) AS shingle").union(
            consensus_shingles
        )
        doc_freqs = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unique_counts = (
            doc_freqs.filter("holders = 1").dropna().groupBy("doc_id").count()
        )
        kind_expr = f"CASE WHEN close THEN {CORE} WHEN count >= needed THEN {LONERS} END AS kind"
        return (
            deviations.drop("extra")
            .join(unique_counts, "doc_id", "left")
            .selectExpr("doc_id", kind_expr)
        )

    def _visits(
        self, doc_cells: DataFrame, nodes: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Return each member's ``block`` and ``lane`` assignments, on the build side or the probe side (``guest``).

        Probe rows from other cells use lanes 0 and up; those from block b of the same cell use lane -1 - b.
        """
        entries = nodes.join(doc_cells.select("doc_id", "weight", "cell"), "doc_id")
        node_cells = scratch.store(
            entries.selectExpr("node", "cell AS host").distinct()
        )
        candidates = entries.join(node_cells, "node").filter(
            f"host > cell AND least(host.kind, cell.kind) != {LONERS}"
        )
        probes = scratch.store(
            candidates.selectExpr("doc_id", "weight", "host AS cell").distinct()
        )
        lanes = scratch.store(
            probes.groupBy("cell").agg(
                F.ceil(F.sum("weight") / self.block_weight).alias("lanes")
            )
        )
        doc_blocks = doc_cells.selectExpr(
            "doc_id", "cell", "pmod(xxhash64(doc_id), cell.blocks) AS home"
        )
        lane_expr = f"explode(sequence(if(cell.kind = {MIXED}, -home, 0), nvl(lanes, 1) - 1)) AS lane"
        build_rows = doc_blocks.join(lanes, "cell", "left").selectExpr(
            "doc_id", "cell", "home AS block", lane_expr
        )
        same_cell = doc_blocks.filter(
            f"cell.kind = {MIXED} AND home + 1 < cell.blocks"
        ).selectExpr(
            "doc_id",
            "cell",
            "explode(sequence(home + 1, cell.blocks - 1)) AS block",
            "-1 - home AS lane",
        )
        cross_cell = probes.join(lanes, "cell").selectExpr(
            "doc_id",
            "cell",
            "explode(sequence(0, cell.blocks - 1)) AS block",
            "pmod(xxhash64(doc_id), lanes) AS lane",
        )
        assignments = build_rows.selectExpr("*", "false AS guest").union(
            same_cell.union(cross_cell).selectExpr("*", "true")
        )
        return assignments.select(
            "doc_id",
            "cell.leader",
            "cell.kind",
            "cell.blocks",
            "block",
            "lane",
            "guest",
        )

    def _verified(self, assignments: DataFrame, members: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``partner`` in its cluster and its match count (``links``) per matched assignment."""
        group_keys = ["leader", "kind", "block", "lane"]

        def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockRecord]:
            for batch in batches:
                for rows in block_slices(batch["text"]):
                    metadata = batch[rows].drop_columns("text").to_pydict().values()
                    yield from map(
                        _BlockRecord,
                        *metadata,
                        shingle_sets(batch["text"][rows], self.width),
                    )

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                group
                for _, group in groupby(iter_records(batches), attrgetter(*group_keys))
            )
            matches = chain.from_iterable(
                _verify_block(block, self.forest.threshold) for block in blocks
            )
            for chunk in batch_by_weight(matches, lambda _: 1, 10_000):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, _MATCH_TYPE))

        replicated = members.select("doc_id", "copies", "text").join(
            assignments, "doc_id"
        )
        # Send a cell's (block, lane) groups to consecutive partitions, which balances them better than hashing.
        partition_id = F.pmod(
            F.hash("leader", "kind") + F.expr("lane * blocks + block"),
            _get_shuffle_partitions(assignments),
        ).cast("int")
        ordered = replicated.repartitionById(
            _get_shuffle_partitions(assignments), partition_id
        ).sortWithinPartitions(*group_keys, "guest", "doc_id")
        records = ordered.select(*_BlockRecord._fields[:-1], "text")
        return records.mapInArrow(
            verify_partition, "doc_id bigint, partner bigint, links bigint"
        )


def _assign_surrogate_ids(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``text`` and a unique surrogate ``doc_id`` that preserves the original id order."""
    rows = docs.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")
    )
    ordered = rows.orderBy(
        F.asc_nulls_last("row.doc_id"), F.xxhash64(F.to_json("row")), "place"
    )
    return store(
        ordered.select(F.monotonically_increasing_id().alias("doc_id"), "row")
    ).select("*", "row.text")


def _find_leaders(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the ``leader`` of each document that shares a node: the minimum id across its shared nodes."""
    shared = (
        nodes.groupBy("node")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    return (
        nodes.join(scratch.store(shared), "node")
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
    )


def _verify_block(
    records: Iterator[_BlockRecord], threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Compare a block's build rows (sorted first, by id) with its probe rows and, in lane 0, with each other."""
    sides = groupby(records, attrgetter("guest"))
    probe_only, first_side = next(sides)
    if probe_only:
        return
    build_rows = list(first_side)
    probe_rows = chain.from_iterable(side for _, side in sides)
    index = ShingleIndex([row.shingles for row in build_rows])
    ids, copies = (
        np.array([getattr(row, name) for row in build_rows])
        for name in ("doc_id", "copies")
    )
    roots = ids.copy()
    match_counts = np.zeros(len(build_rows), np.int64)

    queries = (
        probe_rows
        if build_rows[0].kind != MIXED or build_rows[0].lane
        else chain(build_rows, probe_rows)
    )
    for batch in batch_by_weight(
        queries, lambda query: _weight(query.shingles), _GUEST_BATCH_WEIGHT
    ):
        for query, is_match in zip(
            batch, index.links([query.shingles for query in batch], threshold)
        ):
            if not is_match.any():
                continue
            matched_roots = roots[is_match]
            if matched_roots.min() < matched_roots.max():
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
            match_counts[is_match & (ids != query.doc_id)] += query.copies
            if query.guest:
                yield query.doc_id, int(matched_roots.min()), int(
                    copies[is_match].sum()
                )
    yield from zip(
        *(column[match_counts > 0].tolist() for column in (ids, roots, match_counts))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _weight(shingles: np.ndarray) -> int:
    return max(len(shingles), MIN_WEIGHT)
