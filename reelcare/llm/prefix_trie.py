"""Build a trie of conversation prefixes to measure savings from prefix caching or tree packing.

A node is a distinct sequence of leading turns, identified by a SHA-256 hash chain over the turn
digests. Two prefixes share a node only if they are equal or their hashes collide. Each part of a
long conversation has its own chain, and a second chain links the parts. Texts are hashed map-side.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.llm.digests import EMPTY_DIGEST, digest_ordered_blocks, concat_ordered
from reelcare.llm.euler_tour import BLOCK_SIZE, subtree_totals, with_child_sibling_links
from reelcare.llm.turns import (
    PART_ROWS,
    OrderedTurns,
    conversation_key,
    ordered_parts_window,
    with_running_state,
)
from reelcare.operators.joins import skew_join
from reelcare.operators.ordering import with_row_index
from reelcare.workspace import materialize

# Fingerprint of the empty prefix.
_ROOT = b""
# Domain separator that distinguishes hash links between parts from those between turns.
_PATH_SEPARATOR = b"/"


def build_prefix_trie(
    rows: DataFrame,
    conversations: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per node.

    A node's members are the conversations that start with its turns; the root, at ``depth`` 0,
    contains them all. ``conversations`` may list additional integer ``conv_id`` values, and any
    without rows end at the root. The output columns are:

        conv_id, parent_conv_id   the minimum member id of the node and of its parent
        n_convs, n_children       the number of members and of children
        n_leaves                  the number of leaves in the subtree, including the node itself
        saved_tokens              the subtree sum of the UTF-8 byte length of each node's last text
                                  times (n_convs - 1)
        ends_sha256               the digest of the ids that end here, ascending and comma-joined
        node_id, parent_id        zero-based ids, ordered by conv_id and depth
        enter_at, exit_at         Euler tour positions, which enclose those of all descendants

    A null role or text is treated as empty. Null turns sort first, and ties on turn are broken by
    role and text. Duplicate rows count as separate turns. Rows with a null id form one conversation,
    which counts as a member but is excluded from digests. Texts are never truncated, empty input
    returns no nodes, and other columns are ignored regardless of name. ``block_size`` and
    ``part_rows`` limit the arcs and turns a task processes at once, and do not affect the result.
    """
    paths = _explode_paths(OrderedTurns(rows, part_rows), conversations)
    nodes = paths.groupBy("prefix", "parent", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    nodes = with_row_index(nodes, ["conv_id", "depth"], "node_id")
    parents = nodes.selectExpr(
        "prefix AS parent", "node_id AS parent_id", "conv_id parent_conv_id"
    )
    linked_nodes = (
        skew_join(nodes, parents, ["parent"], "left")
        .join(_digest_terminal_ids(paths), "prefix", "left")
        .fillna(EMPTY_DIGEST, ["ends_sha256"])
    )
    tree = materialize(with_child_sibling_links(linked_nodes.drop("prefix", "parent")))
    weights = {
        "n_leaves": F.expr("bigint(n_children = 0)"),
        "saved_tokens": F.expr("(n_convs - 1) * n_bytes"),
    }
    return tree.join(subtree_totals(tree, weights, block_size), "node_id").select(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *weights,
            "ends_sha256",
        ),
        *("node_id", "parent_id", "enter_at", "exit_at"),
    )


def _explode_paths(
    ordered_turns: OrderedTurns, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and path node, with its id in ``ending`` at the last node."""

    def extend_chain(chain: bytes, content: bytes) -> bytes:
        return hashlib.sha256(chain + content).digest()

    def build_fingerprint(chain_col: str) -> Column:
        combined_hash = F.unhex(
            F.sha2(F.concat("opening", F.lit(_PATH_SEPARATOR), chain_col), 256)
        )
        return F.coalesce(
            F.when(F.col(chain_col) == _ROOT, F.col("opening")).otherwise(
                combined_hash
            ),
            chain_col,
        )

    turns = ordered_turns.numbered(
        F.expr("bigint(octet_length(text)) AS n_bytes"),
        F.expr(
            "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS content"
        ),
    )
    part_window = Window.partitionBy("part").orderBy("position")
    turns = with_running_state(
        turns, part_window, "before binary", _ROOT, extend_chain, "content"
    )
    chain = F.unhex(F.sha2(F.concat("before", "content"), 256))
    turns = materialize(turns.withColumn("chain", chain).drop("content"))
    if ordered_turns.has_long:
        turns_with_prefix = _with_prefix_fingerprints(turns, ordered_turns.part_rows)
    else:
        turns_with_prefix = turns.selectExpr("*", "binary(NULL) AS opening")
    non_root_rows = turns_with_prefix.select(
        "conv_id",
        F.expr("if(position + 1 = n_turns, conv_id, NULL) AS ending"),
        build_fingerprint("chain").alias("prefix"),
        build_fingerprint("before").alias("parent"),
        F.expr("position + 1 AS depth"),
        "n_bytes",
    )
    root_rows = turns.filter("position = 0").selectExpr("conv_id", "NULL AS ending")
    if conversations is not None:
        conversation_keys = conversations.select(conversation_key()).distinct()
        empty_conversations = conversation_keys.join(
            root_rows.select(conversation_key()), "conversation", "left_anti"
        )
        root_rows = root_rows.union(
            empty_conversations.select("conversation.conv_id", "conversation.conv_id")
        )
    return non_root_rows.union(root_rows.select("*", *map(F.lit, (_ROOT, None, 0, 0))))


def _with_prefix_fingerprints(turns: DataFrame, part_rows: int) -> DataFrame:
    """Add ``opening``, the fingerprint of all turns in earlier parts, or null if there are none."""

    def extend_prefix(prefix: bytes | None, chain: bytes) -> bytes:
        return (
            hashlib.sha256(prefix + _PATH_SEPARATOR + chain).digest()
            if prefix
            else chain
        )

    is_part_end = (
        f"n_turns > {part_rows} AND position + 1 IN (start + {part_rows}, n_turns)"
    )
    part_hashes = turns.filter(is_part_end).select("part", "chain")
    prefixes = with_running_state(
        part_hashes,
        ordered_parts_window(),
        "opening binary",
        None,
        extend_prefix,
        "chain",
    )
    return turns.join(materialize(prefixes.drop("chain")), "part", "left")


def _digest_terminal_ids(paths: DataFrame) -> DataFrame:
    """Hash the conversation ids ending at each node, concatenating in blocks first to limit skew."""
    blocks = (
        paths.filter("ending IS NOT NULL")
        .groupBy("prefix", F.expr("shiftright(bigint(ending), 12) AS block"))
        .agg(
            concat_ordered(F.col("ending").cast("string"), ["ending"], ",").alias(
                "text"
            )
        )
    )
    return digest_ordered_blocks(blocks, "prefix", ",", "ends_sha256")
