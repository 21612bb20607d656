"""A Merkle manifest of a corpus: one root digest, and for every document a proof that it belongs to that root.

Each group of documents, by default a language, has a binary tree over its leaves by ascending ``doc_id``. The groups'
*subroots* are in turn the leaves of the root's tree. A parent is the SHA-256 of its children's hex digests; the last
node of a level is hashed alone if it has no sibling.

Bitmap ranks give every leaf its position, so no leaf is sorted. A position's high bits are the key of a *slot array*
and its low bits the slot. One shuffle fills these arrays, each of which reduces several levels, a *tier*, by itself.
Their tops fill the next tier's arrays. On the way back an array learns the proof of its top and extends it for each
slot, so the documents' proofs never cross a shuffle. All of it is native expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName, as_column, quoted
from islario.llm.bitmap_rank import with_id_ranks
from islario.operators.joins import join_aggregate
from islario.operators.ordering import number_rows
from islario.runtime.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A step up the tree: the sibling to the left and the one to the right, each empty if there is none.
PROOF_TYPE = "array<struct<left: string, right: string>>"

# The levels of a slot array, from its own nodes up to its top.
_TREE_LEVELS_SQL = """
    aggregate(array_repeat(0, levels), array(nodes), (tower, level) -> array_append(tower, transform(
        sequence(0, size(element_at(tower, -1)) - 1, 2),
        at -> sha2(concat_ws('', element_at(tower, -1)[at], get(element_at(tower, -1), at + 1)), 256))))"""
_SUBTREE_ROOT_SQL = "element_at(tower, -1)[0]"
_SUBTREE_PROOF_SQL = """
    transform(slice(tower, 1, size(tower) - 1), (nodes, level) -> IF(bit_get(slot, level) = 1,
        named_struct('left', nodes[shiftright(slot, level) - 1], 'right', ''),
        named_struct('left', '', 'right', coalesce(get(nodes, shiftright(slot, level) + 1), ''))))"""


def leaf_digest(fields: Sequence[ColumnOrName] = LEAF_FIELDS) -> Column:
    """The SHA-256 of the fields, each written as its UTF-8 byte count, ``:`` and its text, or as ``-`` if null."""
    texts = [as_column(field).cast("string") for field in fields]
    framed = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*framed), 256)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """The root that a leaf and its proof lead to. It is the manifest's root only if both are genuine."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """The SHA-256 of a proof's siblings, from the leaf upwards."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class _Forest:
    """Stored tiers of slot arrays, lowest first. An array has its ``tree``, ``block``, ``tower`` and ``payloads``."""

    tiers: list[DataFrame]
    tier_levels: int

    @classmethod
    def grow(cls, nodes: DataFrame, sizes: DataFrame, tier_levels: int) -> "_Forest":
        """Reduce leaves, each a ``tree``, ``position``, ``node`` and ``payload``, given every tree's ``count``."""
        heights = sizes.selectExpr(
            "tree", "IF(count > 1, length(bin(count - 1)), 0) AS height"
        )
        heights = materialize(heights, tallest=F.max("height"))
        tiers = []
        for done in range(0, heights.metrics["tallest"] or 1, tier_levels):
            entry = f"(int(position % {1 << tier_levels}), (node, payload))"
            filled = nodes.groupBy(
                "tree", F.shiftright("position", tier_levels).alias("block")
            )
            filled = filled.agg(
                F.expr(f"map_from_entries(collect_list({entry})) AS by_slot")
            )
            arrays = join_aggregate(filled, heights.frame, ["tree"]).selectExpr(
                "tree",
                "block",
                "transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot]) AS slots",
                f"least(height - {done}, {tier_levels}) AS levels",
            )
            arrays = arrays.withColumn("nodes", F.col("slots.node"))
            reduced = arrays.selectExpr(
                "tree",
                "block",
                f"{_TREE_LEVELS_SQL} AS tower",
                "slots.payload AS payloads",
            )
            tiers.append(materialize(reduced).frame)
            nodes = tiers[-1].selectExpr(
                "tree",
                "block AS position",
                f"{_SUBTREE_ROOT_SQL} AS node",
                "0 AS payload",
            )
        return cls(tiers, tier_levels)

    def tops(self) -> DataFrame:
        """Each ``tree`` with its top ``node``."""
        return self.tiers[-1].selectExpr("tree", f"{_SUBTREE_ROOT_SQL} AS node")

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with their tree's ``top`` and their ``proof``, which goes on with their tree's in ``above``."""
        nodes = (
            self.tops()
            .join(above, "tree")
            .selectExpr("tree", "0L AS position", "node AS top", "proof")
        )
        for tier in reversed(self.tiers):
            arrays = tier.join(
                nodes.selectExpr("tree", "position AS block", "top", "proof"),
                ["tree", "block"],
            )
            each_slot = f"""
                inline(transform(tower[0], (node, slot) -> named_struct(
                    'position', shiftleft(block, {self.tier_levels}) + slot, 'node', node, 'payload', payloads[slot],
                    'proof', concat({_SUBTREE_PROOF_SQL}, proof))))"""
            nodes = arrays.selectExpr("tree", "top", each_slot)
        return nodes


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    group_by: str = "lang",
    keep: Sequence[str] = (),
    tier_levels: int = 10,
) -> DataFrame:
    """Every row's ``doc_id``, ``position`` in its group, ``leaf``, ``subroot``, ``root``, ``proof`` and ``keep``.

    The leaf is the ``leaf_digest`` of ``fields``, which tells null from empty and covers texts of any length. Groups
    are ordered bytewise, null first, and a group's only leaf is its subroot. Every row is a leaf, repeated ones too:
    a null id comes first, and rows with one id follow each other by digest. An empty table gives no rows. A task
    holds ``2 ** tier_levels`` leaves at a time, however large a group is.
    """
    carried = F.struct("doc_id", *map(quoted, keep)).alias("payload")
    digests = [
        F.struct(F.col(group_by).alias("name")).alias("tree"),
        leaf_digest(fields).alias("node"),
    ]
    leaves = materialize(docs.select("doc_id", *digests, carried)).frame
    sizes = materialize(leaves.groupBy("tree").count()).frame
    groups = _Forest.grow(
        with_id_ranks(leaves, "tree", "doc_id", "position", ties=["node"]),
        sizes,
        tier_levels,
    )

    subroots = number_rows(groups.tops(), ["tree"], "position").selectExpr(
        "position", "node", "tree AS payload"
    )
    subroots = materialize(subroots.withColumn("tree", F.lit("all"))).frame
    whole = _Forest.grow(subroots, subroots.groupBy("tree").count(), tier_levels)
    root = whole.tops().agg(F.max("node")).first()[0]
    to_root = whole.proofs(
        whole.tops().selectExpr("tree", f"CAST(array() AS {PROOF_TYPE}) AS proof")
    )
    return groups.proofs(to_root.selectExpr("payload AS tree", "proof")).select(
        "payload.doc_id",
        "position",
        F.col("node").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        "proof",
        *(F.col("payload")[name].alias(name) for name in keep),
    )


def verify_leaves(manifest: DataFrame, leaf: ColumnOrName = "leaf") -> DataFrame:
    """Add the ``folded_root`` that each row's proof gives for ``leaf``, and whether that ``verified`` the root.

    A null leaf is not verified.
    """
    folded = manifest.withColumn("folded_root", compute_root_from_proof(leaf, "proof"))
    return folded.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))


def audit_corpus(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """The ``status`` of each ``doc_id`` that a corpus or its manifest has. Only ``root`` needs to be trusted.

    It is ``'intact'``, ``'altered'``, ``'missing'``, ``'added'``, or ``'forged'`` if the manifest's own row does not
    lead to the root. The rows of one id, or without one, are judged together, so a further copy is an alteration. A row
    that was taken out of both tables shows only in the root of a new manifest. No text or proof is shuffled.
    """
    proven = compute_root_from_proof("leaf", "proof").eqNullSafe(root).alias("proven")
    listed = manifest.select("doc_id", "leaf", F.lit(True).alias("listed"), proven)
    found = docs.select("doc_id", leaf_digest(fields), F.lit(False), F.lit(True))
    tallies = (
        listed.union(found)
        .groupBy("doc_id", "leaf")
        .agg(
            F.expr("count_if(listed) AS listed"),
            F.expr("count_if(NOT listed) AS found"),
            F.expr("every(proven) AS proven"),
        )
    )
    status = """
        CASE WHEN NOT every(proven) THEN 'forged' WHEN sum(found) = 0 THEN 'missing' WHEN sum(listed) = 0 THEN 'added'
             WHEN every(found = listed) THEN 'intact' ELSE 'altered' END"""
    return tallies.groupBy("doc_id").agg(F.expr(status).alias("status"))
