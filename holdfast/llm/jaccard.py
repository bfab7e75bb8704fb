"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Each document's shingles are sorted by ascending document frequency. Two sets that must overlap in ``o`` shingles share
at least ``m`` of their first ``size - o + m``. ``m`` is chosen per document: a longer prefix hits more documents, but
fewer of them match often enough to need verification (Wang, Li and Feng 2012, "Can We Beat the Prefix Filtering?").

Large groups of similar documents are never expanded into a table of pairs:

* Documents that differ only in shingles unique to them have the same similarity to every other document, and form one
  equivalence *class*.
* Classes that are likely to be similar form a *family*, and the prefix join runs at family level.
* In an oversized family, the classes close to the centre (its most typical class) provably all link. They form a
  *clique*, whose links are counted without pairwise comparison.
* Families are partitioned into *cells* of bounded size, and each candidate pair of cells is a *tile*. A task filters
  and verifies a tile's pairs, and emits only each class's link count and one class it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import to_aliased_columns
from holdfast.llm.arrays import lengths_to_offsets, to_list_array, segment_indices
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import (
    materialise_and_release,
    unpack_doc_results,
    join_doc_results,
)
from holdfast.llm.frequencies import Postings, map_with_frequencies
from holdfast.llm.words import Words, span_hashes
from holdfast.operators.joins import lookup_join, salted_join, shuffle_join

# Verification cost per shingle, relative to a cost of 1 per prefix hit.
_VERIFY_COST = 0.02

# Number of distinct shingles per chunk when computing a tile's overlaps.
_TILE_COLUMNS = 8192

_PROFILE_FIELDS = {
    "doc_id": "LONG",
    "n_shingles": "LONG",
    "shared": "ARRAY<LONG>",
    "class_key": "BINARY",
    "prefix_length": "LONG",
    "matches": "LONG",
    "anchor": "LONG",
    "commonness": "DOUBLE",
}


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. ``shingle_words`` and ``threshold`` define a link; the others do not affect the components.

    If ``count_links`` is false, documents that link to the same centre are not compared with each other. Only the
    members of an oversized family that do not link to its centre are then compared with all the rest.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    count_links: bool = True
    max_matches: int = 16
    cell_classes: int = 256
    cell_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold link."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def similar_documents(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest connected id) and ``n_links`` for each ``doc_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle yields one
    shingle; a null or blank text yields none and has no links. Shingles are compared by 64-bit hash.
    Rows are deduplicated by id, and null ids are dropped. Empty input gives empty output.
    Texts are never truncated, the threshold is inclusive, and other columns are ignored.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PROFILE_FIELDS.items()
    )
    profiles = map_with_frequencies(docs, partial(_ShingledBlock, join), schema)
    classes = _assign_cells(
        _assign_families(_build_equivalence_classes(profiles), join), join
    )
    verified_links = _verify(_tiles(classes, join), classes, join)
    clique_links = classes.filter("is_clique").selectExpr(
        "node", "family_weight - weight AS links", "family_root AS root"
    )
    all_links = materialise_and_release(verified_links.unionByName(clique_links))

    numerator, denominator = join.ratio
    intra_class_links = f"IF({denominator} * n_shared >= {numerator} * (2 * n_shingles - n_shared), weight - 1, 0)"
    link_counts = shuffle_join(
        classes,
        all_links.groupBy("node").agg(*to_aliased_columns(outside="sum(links)")),
        ["node"],
        "left",
    )
    class_components = shuffle_join(
        link_counts,
        connected_components(all_links.select("node", "root")),
        ["node"],
        "left",
    ).selectExpr(
        "class_key",
        "coalesce(component_id, node) AS component_id",
        f"coalesce(outside, 0) + {intra_class_links} AS n_links",
    )
    members = profiles.select("doc_id", "n_shingles", "class_key")
    doc_components = lookup_join(
        members,
        materialise_and_release(class_components.filter("n_links > 0")),
        ["class_key"],
        "doc_id",
        "left",
    )
    count_exprs = ["coalesce(n_links, 0) AS n_links"] if join.count_links else []
    return doc_components.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *count_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return the rows of ``docs`` whose id is null or the smallest in its component, unchanged."""
    components = similar_documents(docs, replace(join, count_links=False))
    duplicates = components.filter("component_id <> doc_id").select(
        "doc_id", "component_id"
    )
    return unpack_doc_results(
        join_doc_results(docs, duplicates).filter("component_id IS NULL")
    )


def choose_required_matches(
    frequencies: np.ndarray, shortest: int, size: int, most: int
) -> int:
    """Return the number of required prefix matches that minimises a document's estimated candidate cost.

    ``frequencies`` are those of its sorted shingles, and ``shortest`` is the prefix length needed for one match. If a
    prefix has ``n`` hits in other documents, at most ``n / m`` of those documents can match it ``m`` times.
    """
    prefix_hits = np.cumsum(frequencies - 1)[shortest - 1 : shortest - 1 + most]
    matches = np.arange(1, len(prefix_hits) + 1)
    return int(
        matches[np.argmin(prefix_hits + _VERIFY_COST * size * prefix_hits / matches)]
    )


class _ShingledBlock:
    def __init__(self, join: JaccardJoin, ids: np.ndarray, texts: pa.Array) -> None:
        self.join, self.ids = join, ids
        words = Words(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        widths = np.clip(word_counts, 1, join.shingle_words)
        doc_indices, positions = segment_indices(word_counts - widths + 1)
        starts = words.bounds[doc_indices] + positions
        self.postings = Postings(
            doc_indices, span_hashes(words.hashes, starts, starts + widths[doc_indices])
        )

    def finish(self, frequencies: np.ndarray) -> pa.Table:
        """Return one profile per document. Only those with enough shared shingles get a shingle list and class key."""
        docs = self.postings.docs
        terms = self.postings.terms
        num_docs = len(self.ids)
        numerator, denominator = self.join.ratio
        sizes = np.bincount(docs, minlength=num_docs)
        min_overlaps = -(-sizes * numerator // denominator)
        keep_mask = frequencies[terms] > 1
        keep_mask &= (np.bincount(docs[keep_mask], minlength=num_docs) >= min_overlaps)[
            docs
        ]
        docs, terms = docs[keep_mask], terms[keep_mask]
        terms = terms[np.lexsort((frequencies[terms], docs))]
        hashes = self.postings.hashes[terms].view(np.int64)
        frequencies = frequencies[terms]
        lengths = np.bincount(docs, minlength=num_docs)
        offsets = lengths_to_offsets(lengths)

        class_keys, (prefix_lengths, matches, anchors) = [None] * num_docs, np.zeros(
            (3, num_docs), np.int64
        )
        for doc in np.flatnonzero(lengths):
            doc_slice = slice(offsets[doc], offsets[doc + 1])
            min_prefix_length = lengths[doc] - min_overlaps[doc] + 1
            matches[doc] = choose_required_matches(
                frequencies[doc_slice],
                min_prefix_length,
                sizes[doc],
                self.join.max_matches,
            )
            prefix_lengths[doc] = min_prefix_length + matches[doc] - 1
            # Similar documents end their prefixes at different shingles, but usually share the first frequent one.
            anchors[doc] = hashes[doc_slice][
                np.searchsorted(
                    frequencies[doc_slice],
                    frequencies[doc_slice][prefix_lengths[doc] - 1] / 2,
                )
            ]
            class_keys[doc] = xxhash.xxh3_128_digest(
                hashes[doc_slice], seed=int(sizes[doc])
            )
        commonness = np.bincount(docs, frequencies, num_docs) / np.maximum(sizes, 1)
        columns = [
            to_list_array(hashes, lengths),
            pa.array(class_keys, pa.binary()),
            prefix_lengths,
            matches,
            anchors,
            commonness,
        ]
        return pa.table([self.ids, sizes, *columns], list(_PROFILE_FIELDS))


def _build_equivalence_classes(profiles: DataFrame) -> DataFrame:
    """Return one row per class, with its smallest id as ``node`` and its document count as ``weight``."""
    group_cols = [name for name in profiles.columns if name != "doc_id"]
    classes = (
        profiles.dropna(subset="class_key")
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(node="min(doc_id)", weight="count(*)"))
    )
    return materialise_and_release(
        classes.selectExpr("*", "bigint(size(shared)) AS n_shared")
    )


def _explode_prefixes(classes: DataFrame) -> DataFrame:
    return classes.selectExpr(
        "*", "explode(slice(shared, 1, prefix_length)) AS shingle"
    )


def _assign_families(classes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Add each class's ``family``, keyed by its anchor or, if ``is_clique``, by the centre it is close to.

    The overlap of two sets is at least the sum of their overlaps with a centre, minus the centre's size. A class is
    close if it meets its half of the bound needed for a link or, when links are not counted, if it links to the centre.
    """
    hot_anchors = materialise_and_release(
        classes.groupBy(F.col("anchor").alias("shingle"))
        .count()
        .filter(f"count > {join.cell_classes}")
    )
    if hot_anchors.isEmpty():
        return classes.selectExpr("*", "false AS is_clique", "anchor AS family")
    centre_candidates = lookup_join(
        _explode_prefixes(classes), hot_anchors, ["shingle"], "node"
    )
    centre_nodes = centre_candidates.groupBy("shingle").agg(
        *to_aliased_columns(node="max_by(node, (commonness, node))")
    )
    centres = lookup_join(
        classes, materialise_and_release(centre_nodes), ["node"], "node"
    ).select(
        *to_aliased_columns(
            anchor="shingle", centre="node", centre_size="n_shingles", core="shared"
        )
    )
    numerator, denominator = join.ratio
    overlap = "bigint(size(array_intersect(shared, core)))"
    links_with_all = f"{numerator + denominator} * (2 * {overlap} - size(core)) >= {2 * numerator} * n_shingles"
    links_with_centre = f"{numerator + denominator} * {overlap} >= {numerator} * (n_shingles + centre_size)"
    is_close = f"core IS NOT NULL AND {links_with_all if join.count_links else links_with_centre}"
    flagged = lookup_join(
        classes, materialise_and_release(centres), ["anchor"], "node", "left"
    ).withColumn("is_clique", F.expr(is_close))
    return materialise_and_release(
        flagged.selectExpr(
            *classes.columns,
            "is_clique",
            "IF(is_clique, xxhash64(centre), anchor) AS family",
        )
    )


def _assign_cells(classes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Hash-partition each family into cells, adding ``cell``, the cell count ``parts`` and the family totals."""
    parts_expr = f"ceil(greatest(count(*) / {join.cell_classes}, sum(n_shared) / {join.cell_shingles}))"
    family_aggs = to_aliased_columns(
        parts=parts_expr,
        family_size="count(*)",
        family_weight="sum(weight)",
        family_root="min(node)",
    )
    with_totals = lookup_join(
        classes,
        materialise_and_release(classes.groupBy("family").agg(*family_aggs)),
        ["family"],
        "node",
    )
    return materialise_and_release(
        with_totals.withColumn(
            "cell", F.expr("xxhash64(family, pmod(xxhash64(node), parts))")
        )
    )


def _tiles(classes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the candidate cell pairs (``one``, ``other``) that still need verification.

    Very frequent shingles do not become hot keys. A family's anchor is at least half as frequent as any shingle in its
    prefixes, and few shingles can be that frequent, so the more frequent a shingle, the fewer families can index it.
    """
    numerator, denominator = join.ratio
    bound_aggs = to_aliased_columns(
        matches="min(matches)", smallest="min(n_shingles)", largest="max(n_shingles)"
    )
    prefix_index = (
        _explode_prefixes(classes)
        .groupBy("shingle", "family", "parts")
        .agg(*bound_aggs)
    )
    prefix_hits = shuffle_join(
        prefix_index.alias("a"), prefix_index.alias("b"), ["shingle"]
    ).filter(
        f"a.family < b.family AND {denominator} * least(a.largest, b.largest) >= {numerator} * greatest(a.smallest, b.smallest)"
    )
    family_pairs = prefix_hits.groupBy(
        *to_aliased_columns(
            one="a.family", one_parts="a.parts", other="b.family", other_parts="b.parts"
        )
    )
    candidate_pairs = (
        family_pairs.agg(
            *to_aliased_columns(enough="count(*) >= min(least(a.matches, b.matches))")
        )
        .filter("enough")
        .drop("enough")
    )
    non_clique_families = classes.filter(
        "node = family_root AND family_size > 1 AND NOT is_clique"
    )
    return materialise_and_release(
        candidate_pairs.union(
            non_clique_families.select("family", "parts", "family", "parts")
        )
        .selectExpr("*", "explode(sequence(0L, one_parts - 1)) AS part")
        .repartition("one", "other", "part")
        .selectExpr(
            "*",
            "explode(sequence(IF(one = other, part, 0L), other_parts - 1)) AS other_part",
        )
        .selectExpr(
            "xxhash64(one, part) AS one", "xxhash64(other, other_part) AS other"
        )
    )


def _verify(tiles: DataFrame, classes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Verify each tile, returning every linked class's ``links`` count and its smallest connected class as ``root``."""
    numerator, denominator = join.ratio
    tile_cells = tiles.selectExpr(
        "*", "one ^ other AS tile", "explode(array_distinct(array(one, other))) AS cell"
    )
    # Only classes on different sides are compared, so pairs within a cell are handled by that cell's own tile.
    member_expr = "struct(node, IF(one = other, node, cell) AS side, weight, n_shingles, prefix_length, matches, shared)"
    members = salted_join(tile_cells, classes, ["cell"], "tile").repartition(
        "one", "other"
    )
    members_by_tile = members.groupBy("one", "other").agg(
        *to_aliased_columns(members=f"collect_list({member_expr})")
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tile_links = [
                _link_tile(tile.values, numerator, denominator)
                for tile in batch["members"]
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)), ["node", "links", "root"]
            )

    return members_by_tile.select("members").mapInArrow(
        verify_batches, "node LONG, links LONG, root LONG"
    )


def _link_tile(members: pa.StructArray, numerator: int, denominator: int) -> np.ndarray:
    *numeric_columns, shared = members.flatten()
    nodes, sides, weights, sizes, prefix_lengths, matches = (
        column.to_numpy() for column in numeric_columns
    )
    set_indices, positions = segment_indices(shared.value_lengths().to_numpy())
    _, shingles = np.unique(shared.flatten().to_numpy(), return_inverse=True)

    in_prefix = positions < prefix_lengths[set_indices]
    prefix_matched = _count_pairwise_overlaps(
        set_indices[in_prefix], shingles[in_prefix], len(nodes)
    ) >= np.minimum.outer(matches, matches)
    candidates = prefix_matched & (sides[:, None] != sides)
    in_candidate = candidates.any(axis=1)[set_indices]
    overlaps = _count_pairwise_overlaps(
        set_indices[in_candidate], shingles[in_candidate], len(nodes)
    )
    links = candidates & (
        denominator * overlaps >= numerator * (np.add.outer(sizes, sizes) - overlaps)
    )

    roots = nodes
    while not np.array_equal(
        roots, next_roots := np.where(links, roots, roots[:, None]).min(axis=1)
    ):
        roots = next_roots
    return np.stack([nodes, links @ weights, roots])[:, links.any(axis=1)]


def _count_pairwise_overlaps(
    set_indices: np.ndarray, shingles: np.ndarray, count: int
) -> np.ndarray:
    """Return the matrix of intersection sizes for ``count`` shingle sets. Only off-diagonal entries are valid."""
    is_shared = np.bincount(shingles) > 1
    set_indices = set_indices[is_shared[shingles]]
    shingles = (is_shared.cumsum() - 1)[shingles[is_shared[shingles]]]
    overlaps = np.zeros((count, count), np.int64)
    num_shingles = shingles.max(initial=-1) + 1
    for start in range(0, num_shingles, _TILE_COLUMNS):
        in_chunk = (shingles >= start) & (shingles < start + _TILE_COLUMNS)
        incidence = np.zeros(
            (count, min(_TILE_COLUMNS, num_shingles - start)), np.float32
        )
        incidence[set_indices[in_chunk], shingles[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
