"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from collections.abc import Iterable
from hashlib import sha256
from itertools import groupby


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(fields: Iterable) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def _build_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Return the root hash and each leaf's Merkle proof (sibling hashes in bottom-up order)."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            sibling_index = (leaf_index >> level) ^ 1
            proof += nodes[sibling_index : sibling_index + 1]
        nodes, level = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def build_expected_manifest(rows: Iterable[tuple]) -> list[tuple]:
    """Return (ID, leaf hash, subroot, root, proof digest) for each (ID, source, language, length, text) row."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2] or "",
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, lambda row: row[2])]
    if not groups:
        return []
    subtrees = [
        _build_tree([compute_leaf_hash(row) for row in group]) for group in groups
    ]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees])
    return [
        (
            row[0],
            compute_leaf_hash(row),
            subroot,
            root,
            digest(*leaf_proof, *subroot_proof),
        )
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(group, leaf_proofs, strict=True)
    ]
