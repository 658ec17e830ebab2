"""Exact verification of candidate sets by their word shingles, in cells of bounded size.

Candidate pairs are never materialized as rows. Each row of ``meetings`` is a candidate group whose
``probers`` must be compared with its ``members``, and a *cell* holds the candidate groups between two
blocks of sets. Each text is shuffled to a cell once, however many of the cell's groups include it.
Sets are rows of ``node``, ``label`` and ``text``. Sets with the same label are already connected, so
a probing set is only compared with sets that have lower labels.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.pigeonhole import JaccardSimilarity
from rxlake.llm.shingles import split_words, word_shingles
from rxlake.operators.joins import salted_join
from rxlake.sources.scratch import materialize


def spanning_links(
    meetings: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges ``(a, b)`` between labels, skipping those already connected within the cell."""
    return _map_cells(
        meetings, sets, similarity, _VerificationCell.spanning_links
    ).toDF("a", "b")


def partner_weights(
    meetings: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``(node, partners)`` rows that sum to the ``copies`` of all sets matching the node."""
    return _map_cells(
        meetings, sets, similarity, _VerificationCell.partner_weights
    ).toDF("node", "partners")


class _VerificationCell:
    def __init__(
        self, similarity: JaccardSimilarity, meetings: list[dict], sets: list[dict]
    ):
        self.similarity = similarity
        self.meetings = meetings
        self.sets = {row["node"]: row for row in sets}
        get_shingle_id = defaultdict(count().__next__).__getitem__
        length = similarity.shingle_words
        self.shingles = {
            row["node"]: frozenset(
                map(get_shingle_id, word_shingles(split_words(row["text"]), length))
            )
            for row in sets
        }

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        labels = {node: row["label"] for node, row in self.sets.items()}
        components = {label: [label] for label in labels.values()}
        for node, other in self._candidates():
            node_component = components[labels[node]]
            other_component = components[labels[other]]
            if node_component is not other_component and self._linked(node, other):
                yield labels[node], labels[other]
                smaller, larger = sorted([node_component, other_component], key=len)
                larger += smaller
                components.update(dict.fromkeys(smaller, larger))

    def partner_weights(self) -> Iterator[tuple[int, int]]:
        match_counts = Counter()
        for node, other in self._candidates():
            if self._linked(node, other):
                match_counts[node] += self.sets[other]["copies"]
                match_counts[other] += self.sets[node]["copies"]
        yield from match_counts.items()

    def _candidates(self) -> Iterator[tuple[int, int]]:
        candidates_by_node = defaultdict(list)
        for group in self.meetings:
            for node in group["probers"]:
                candidates_by_node[node].append(group["members"])
        for node in sorted(candidates_by_node):
            label = self.sets[node]["label"]
            candidates = sorted(set().union(*candidates_by_node[node]))
            yield from (
                (node, other)
                for other in candidates
                if self.sets[other]["label"] < label
            )

    def _linked(self, node: int, other: int) -> bool:
        left = self.shingles[node]
        right = self.shingles[other]
        return self.similarity.links(
            len(left) - len(left - right), len(left), len(right)
        )


def _map_cells(
    meetings: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    work: Callable[[_VerificationCell], Iterator],
) -> DataFrame:
    cells = materialize(
        meetings.groupBy("cell").agg(
            F.collect_set(F.struct("probers", "members")).alias("met")
        )
    )
    cell_nodes = F.array_distinct(F.flatten(F.concat("met.probers", "met.members")))
    texts = salted_join(
        cells.select("cell", F.explode(cell_nodes).alias("node")), sets, ["node"]
    )
    sets_by_cell = texts.groupBy("cell").agg(
        F.collect_list(F.struct(*sets.columns)).alias("sets")
    )
    return (
        cells.join(sets_by_cell.hint("merge"), "cell")
        .select("met", "sets")
        .mapInArrow(
            partial(_process_cell_batches, similarity, work), "first long, second long"
        )
    )


def _process_cell_batches(
    similarity: JaccardSimilarity,
    work: Callable[[_VerificationCell], Iterator],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            pair
            for candidate_groups, sets in zip(*batch.columns)
            for pair in work(
                _VerificationCell(similarity, candidate_groups.as_py(), sets.as_py())
            )
        ]
        if results:
            yield pa.record_batch(list(map(list, zip(*results))), ["first", "second"])
