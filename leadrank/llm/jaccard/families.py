"""Answer-level skipping: derive a set's overlaps from those of a highly similar set.

Similar sets are grouped into a family. Its most central member, the pivot, is stored in full, and
every member is stored as signed deltas from the pivot. With sets as indicator vectors, the overlap
between members ``P + a`` and ``Q + b`` of two families is

    P.Q + a.Q + P.b + a.b

Only the pivots need a full intersection. All other overlaps follow from that result and the deltas.
This is exact for any grouping into families; a good grouping only makes the deltas smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadrank.llm.arrays import find_run_starts
from leadrank.llm.bounds import salt_groups
from leadrank.llm.jaccard.settings import JoinSettings
from leadrank.llm.shards import pack_columns, unpack_columns
from leadrank.llm.text import each_value
from leadrank.sources.scratch import as_scratch_table


def _struct_of_arrays(*names: str) -> pa.DataType:
    return pa.struct({name: pa.list_(pa.int64()) for name in names})


PACKED_FAMILY_TYPE = pa.struct(
    {name: pa.binary() for name in ("members", "pivot", "changes")}
)
FAMILY_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "packed": PACKED_FAMILY_TYPE,
        "members": _struct_of_arrays("doc_id", "root", "n_links"),
        "prefix": _struct_of_arrays("token", "size", "reach"),
    }
)
VERIFICATION_SCHEMA = pa.schema(
    {
        "members": _struct_of_arrays("doc_id", "n_links"),
        "edges": _struct_of_arrays("high", "low"),
    }
)

TOKENS_PER_MATMUL = 4096
ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class Family:
    """A group of sets sorted by id. ``roots`` labels the connected components within the family.

    ``changes`` holds the deltas from the pivot in three rows: member index, token, and +1 or -1.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    roots: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray

    @classmethod
    def around_pivot(
        cls,
        ids: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        sets: list[np.ndarray],
    ) -> Family:
        """Build a family whose pivot is the member that minimizes the total number of deltas."""
        member_idx = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )
        tokens = np.concatenate(sets)
        _, token_idx, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        pivot = sets[
            np.bincount(member_idx, 2 * token_counts[token_idx] - len(sets)).argmax()
        ]
        pivot_idx, in_pivot = _search_sorted(tokens, pivot)
        is_missing = np.ones((len(sets), len(pivot)), dtype=bool)
        is_missing[member_idx[in_pivot], pivot_idx[in_pivot]] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        added = [
            member_idx[~in_pivot],
            tokens[~in_pivot],
            np.ones_like(member_idx[~in_pivot]),
        ]
        removed = [missing_rows, pivot[missing_cols], -np.ones_like(missing_rows)]
        return cls(
            ids, sizes, copies, ids, pivot, np.concatenate([added, removed], axis=1)
        )

    @classmethod
    def unpacked(cls, packed: dict[str, bytes]) -> Family:
        members = unpack_columns(packed["members"], 4)
        pivot = unpack_columns(packed["pivot"], 1)[0]
        return cls(*members, pivot, unpack_columns(packed["changes"], 3))

    def packed(self) -> dict[str, bytes]:
        members = pack_columns(self.ids, self.sizes, self.copies, self.roots)
        return {
            "members": members,
            "pivot": pack_columns(self.pivot),
            "changes": pack_columns(*self.changes),
        }

    def links(self, other: Family, settings: JoinSettings) -> np.ndarray:
        """Return a boolean matrix of matches between this family's members and the other's."""
        pivot_overlap = _search_sorted(self.pivot, other.pivot)[1].sum()
        pivot_member_overlap = pivot_overlap + other._gain(self.pivot)
        overlap = pivot_member_overlap + self._gain(other.pivot)[:, None]
        shared_delta_tokens = np.intersect1d(self.changes[1], other.changes[1])
        for start in range(0, len(shared_delta_tokens), TOKENS_PER_MATMUL):
            tokens = shared_delta_tokens[start : start + TOKENS_PER_MATMUL]
            overlap += (self._signs(tokens) @ other._signs(tokens).T).astype(np.int64)
        return settings.links(overlap, self.sizes[:, None], other.sizes)

    def _gain(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``tokens`` minus the pivot's overlap."""
        member_idx, token, sign = self.changes
        found = _search_sorted(token, tokens)[1]
        return np.bincount(member_idx, sign * found, len(self.ids)).astype(np.int64)

    def _signs(self, tokens: np.ndarray) -> np.ndarray:
        """Return the deltas for the sorted ``tokens`` as a matrix with one row per member."""
        member_idx, token, sign = self.changes
        token_idx, found = _search_sorted(token, tokens)
        signs = np.zeros((len(self.ids), len(tokens)), np.float32)
        signs[member_idx[found], token_idx[found]] = sign[found]
        return signs


def build_families(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Group sets by ``kin`` into families of bounded size, and self-join each family.

    Each row holds the ``packed`` family, its ``members`` with their within-family match counts,
    and the ``prefix`` entries that represent it in the inverted index.
    """
    weight = F.greatest("size", F.lit(settings.family_tokens // settings.family_sets))
    grouped = (
        salt_groups(sets, "kin", weight, settings.family_tokens, "doc_id")
        .groupBy("kin", "part")
        .agg(
            F.collect_list(F.struct("doc_id", "size", "copies", "tokens")).alias("sets")
        )
        .select(F.sort_array("sets").alias("sets"))
    )
    families = grouped.mapInArrow(
        partial(_map_rows, partial(_build_family, settings), FAMILY_SCHEMA),
        from_arrow_schema(FAMILY_SCHEMA),
    )
    return as_scratch_table(families, "families")


def verify_candidates(
    candidates: DataFrame, families: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Run the exact similarity join between the two families of each candidate pair.

    Each row holds the additional match counts of their ``members``, and ``edges`` between their
    roots. The edges form a spanning forest, so there are never more edges than members.
    """
    for side in ("left", "right"):
        packed = families.select(
            F.col("family").alias(side), F.col("packed").alias(f"{side}_sets")
        )
        candidates = candidates.join(packed, side)
    results = candidates.select("left_sets", "right_sets").mapInArrow(
        partial(_map_rows, partial(_verify_pair, settings), VERIFICATION_SCHEMA),
        from_arrow_schema(VERIFICATION_SCHEMA),
    )
    return as_scratch_table(results, "verdicts")


def unnest(rows: DataFrame, column: str, *keep_cols: str) -> DataFrame:
    """Explode a struct of equal-length arrays into one row per array position."""
    fields = rows.schema[column].dataType.names
    return rows.select(*keep_cols, f"{column}.*").select(
        *keep_cols, F.inline(F.arrays_zip(*fields))
    )


def _map_rows(
    compute: partial, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            columns = map(each_value, batch.slice(start, ROWS_PER_BATCH).columns)
            yield pa.RecordBatch.from_pylist(list(map(compute, *columns)), schema)


def _build_family(settings: JoinSettings, rows: list[dict]) -> dict:
    sets = [unpack_columns(row["tokens"], 1)[0] for row in rows]
    ids, sizes, copies = np.array(
        [(row["doc_id"], row["size"], row["copies"]) for row in rows]
    ).T
    family = Family.around_pivot(ids, sizes, copies, sets)
    matches = family.links(family, settings)
    np.fill_diagonal(matches, False)
    roots = ids[_label_components(len(ids), *np.nonzero(np.triu(matches)))]
    return {
        "family": ids[0],
        "packed": replace(family, roots=roots).packed(),
        "members": {"doc_id": ids, "root": roots, "n_links": matches @ copies},
        "prefix": _build_prefix_entries(sets, sizes, settings),
    }


def _build_prefix_entries(
    sets: list[np.ndarray], sizes: np.ndarray, settings: JoinSettings
) -> dict:
    """Build index entries for tokens that could be a member's first shared token with a match.

    Only tokens from that position onward can overlap, which bounds the matching set's size by the
    entry's ``reach``. When members share a token, the entry uses the loosest of their bounds.
    """
    lengths = [len(token_set) for token_set in sets]
    token = np.concatenate(sets)
    size = np.repeat(sizes, lengths)
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(token))
    prefix = np.flatnonzero(settings.suffices(remaining, size))
    prefix = prefix[np.argsort(token[prefix])]
    starts = find_run_starts(token[prefix])
    return {
        "token": token[prefix[starts]],
        "size": np.minimum.reduceat(size[prefix], starts),
        "reach": np.maximum.reduceat(
            settings.reach(remaining[prefix], size[prefix]), starts
        ),
    }


def _verify_pair(settings: JoinSettings, *packed: dict[str, bytes]) -> dict:
    left, right = map(Family.unpacked, packed)
    matches = left.links(right, settings)
    match_counts = np.concatenate([matches @ right.copies, left.copies @ matches])
    roots, root_idx = np.unique(
        np.concatenate([left.roots, right.roots]), return_inverse=True
    )
    left_idx, right_idx = np.nonzero(matches)
    new_roots = roots[
        _label_components(
            len(roots), root_idx[left_idx], root_idx[len(left.ids) + right_idx]
        )
    ]
    ids = np.concatenate([left.ids, right.ids])
    is_relabeled = new_roots < roots
    return {
        "members": {
            "doc_id": ids[match_counts > 0],
            "n_links": match_counts[match_counts > 0],
        },
        "edges": {"high": roots[is_relabeled], "low": new_roots[is_relabeled]},
    }


def _search_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted, non-empty array, returning each value's index and a found mask."""
    idx = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return idx, sorted_array[idx] == values


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
