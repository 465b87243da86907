"""Format reply trees as training conversations using only Spark built-in functions.

Root-to-leaf paths are scored by pointer jumping: each self-join doubles the distance covered towards
the root, so a tree of depth ``d`` needs about ``log2(d)`` joins. The best paths of each tree are
then expanded using the same jump tables, and only those paths are joined to the message texts.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent marker injection, escaping adds one extra backslash between ``<`` and ``|`` in the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwarden.operators.skew import join_lookup
from stockwarden.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Percent-encode characters that would end the role line or start a marker.
_ROLE_ESCAPES = {"%": "%25", "\n": "%0A", "<": "%3C"}
# Query planning time grows much faster than the number of nested joins.
_JUMPS_PER_PLAN = 4
_PAGE_CHARS = 256


def format_reply_trees(
    messages_df: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return ``conv_id, branch, leaf_id, score, formatted, loss_spans`` for each tree's best paths.

    Input columns are ``conv_id, message_id, parent_id, role, text, score``. Paths are ranked by
    mean message score. Each tree keeps its top ``max_branches`` (all if ``None``), numbered from 1;
    ties go to the longer path, then the smaller leaf id. ``loss_spans`` holds the zero-based
    ``start`` and the ``length`` of each assistant text in ``formatted``, in code points.

    Null roles and texts become empty strings, and null scores become 0. Rows with a null
    ``conv_id`` form one tree. A message with a null or missing parent is a root, and one with a
    null id is a leaf. Paths that lead into a cycle have no root and are dropped. Messages are
    deduplicated by id, keeping the highest by score, role and text. Texts are never truncated, and
    other columns are ignored.
    """
    nodes_df = materialize(_build_nodes(messages_df))
    jump_tables, root_paths_df = _build_ancestor_jumps(nodes_df)
    best_paths_df = materialize(
        _select_best_paths(nodes_df, root_paths_df, max_branches)
    )
    texts_df = nodes_df.select("tree", "node", "role", "text")
    turns_df = _expand_paths(best_paths_df, jump_tables).join(
        texts_df, ["tree", "node"]
    )
    rendered_df = best_paths_df.join(
        _render_conversations(turns_df), ["tree", "branch"]
    )
    return rendered_df.select(
        "conv_id", "branch", "leaf_id", "score", "formatted", "loss_spans"
    )


def to_reply_chains(turns_df: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to messages that each reply to the previous one.

    All rows are kept, including duplicates. Null turns sort last; ties are broken by role and text.
    """
    sort_cols = (F.asc_nulls_last(name) for name in ("turn", "role", "text"))
    message_id = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    numbered_df = turns_df.select(
        "conv_id", message_id.alias("message_id"), "role", "text"
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return numbered_df.withColumns({"parent_id": parent_id, "score": F.lit(0.0)})


def escape(text: Column) -> Column:
    """Apply minimal, reversible escaping so that the text contains no ``<|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into ``array<struct<role, text>>``."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.split(turn, "\n", 2)[index] for index in range(2))
        role = F.substr(role, F.lit(len(TURN_START) + 1))
        for char, encoded in reversed(_ROLE_ESCAPES.items()):
            role = F.replace(role, F.lit(encoded), F.lit(char))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators.

    Spark locates a code point by scanning from the start of the string. To keep the cost linear,
    the conversation is split into fixed-size pages once and each span reads only its own pages.
    """

    def extract_spans(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start, length = span["start"], span["length"]
            first_page, last_page = (
                (offset / _PAGE_CHARS).cast("int") for offset in (start, start + length)
            )
            span_pages = F.transform(
                F.sequence(first_page, last_page), lambda index: F.get(pages, index)
            )
            return unescape(
                F.substr(F.array_join(span_pages, ""), start % _PAGE_CHARS + 1, length)
            )

        return F.array_join(F.transform(loss_spans, extract_span), "")

    pages = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    # Bind the pages to a lambda argument so they are evaluated once rather than per span.
    return F.transform(F.array(pages), extract_spans)[0]


def _build_nodes(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and add the non-null join keys ``tree`` and ``node``."""

    def to_join_key(name: str) -> Column:
        return F.concat(F.lit("="), F.col(name).cast("string"))

    score = F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0)).alias(
        "score"
    )
    text_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    content = F.max(
        F.struct(score, *text_cols, to_join_key("parent_id").alias("parent"))
    ).alias("content")
    id_cols = ("conv_id", "message_id")
    tree, node = (F.coalesce(to_join_key(name), F.lit("")) for name in id_cols)
    deduplicated_df = messages_df.groupBy(*id_cols).agg(content)
    return deduplicated_df.select(
        *id_cols, tree.alias("tree"), node.alias("node"), "content.*"
    )


def _build_ancestor_jumps(nodes_df: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the jump tables and the path ``score`` and ``length`` of each node that has a root.

    In table ``k``, ``above`` is the ancestor ``2 ** k`` levels up, for nodes deep enough to have
    one. Nodes that reach their root skip later joins, so one long thread does not slow the rest.
    """
    initial_df = nodes_df.select(
        "tree", "node", F.col("parent").alias("above"), "score"
    )
    initial_df = initial_df.withColumn("length", F.lit(1).cast("long"))
    resolved_df = initial_df.filter("above IS NULL")
    pending_df = initial_df.filter("above IS NOT NULL")
    jump_tables = []
    join_keys = ["tree", "above"]
    previous_count = None
    # Each join resolves at least one node, until only cycles and their descendants remain.
    while (pending_count := pending_df.count()) not in (0, previous_count):
        ancestors_df = resolved_df.union(pending_df).toDF(
            *join_keys, "beyond", "more_score", "more_length"
        )
        lookup_df = ancestors_df.join(
            pending_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        doubled_df = materialize(
            join_lookup(pending_df, lookup_df, join_keys).select(
                "tree",
                "node",
                F.col("beyond").alias("above"),
                (F.col("score") + F.zeroifnull("more_score")).alias("score"),
                (F.col("length") + F.zeroifnull("more_length")).alias("length"),
            )
        )
        jump_tables.append(pending_df)
        resolved_df = resolved_df.union(doubled_df.filter("above IS NULL"))
        pending_df = doubled_df.filter("above IS NOT NULL")
        previous_count = pending_count
    return jump_tables, resolved_df.drop("above")


def _select_best_paths(
    nodes_df: DataFrame, root_paths_df: DataFrame, max_branches: int | None
) -> DataFrame:
    parents_df = nodes_df.select("tree", F.col("parent").alias("node")).distinct()
    candidates_df = nodes_df.select(
        "tree", "node", "conv_id", F.col("message_id").alias("leaf_id")
    )
    paths_df = (
        candidates_df.join(parents_df, ["tree", "node"], "left_anti")
        .join(root_paths_df, ["tree", "node"])
        .withColumn("score", F.col("score") / F.col("length"))
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    ranked_df = paths_df.withColumn("branch", F.row_number().over(rank_window))
    return (
        ranked_df
        if max_branches is None
        else ranked_df.filter(F.col("branch") <= max_branches)
    )


def _expand_paths(paths_df: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand paths to one ``tree, branch, node, depth`` row per message, longest jump first.

    Each jump doubles a path's known messages. A path enters at the first jump below its length.
    """
    leaves_df = paths_df.select(
        "tree", "branch", "node", F.col("length").alias("depth")
    )
    path_nodes_df = leaves_df.limit(0)
    for level, jump_df in reversed(list(enumerate(jump_tables))):
        distance = 1 << level
        path_nodes_df = path_nodes_df.union(
            leaves_df.filter(F.col("depth").between(distance + 1, 2 * distance))
        )
        joined_df = path_nodes_df.join(
            jump_df.select("tree", "node", "above"), ["tree", "node"], "left"
        )
        exploded_df = joined_df.select(
            "tree", "branch", "depth", F.posexplode(F.array("node", "above"))
        )
        node_cols = F.col("col").alias("node"), F.expr(
            f"depth - pos * {distance}"
        ).alias("depth")
        path_nodes_df = exploded_df.filter("col IS NOT NULL").select(
            "tree", "branch", *node_cols
        )
        if level and level % _JUMPS_PER_PLAN == 0:
            path_nodes_df = materialize(path_nodes_df)
    return path_nodes_df.union(leaves_df.filter("depth = 1"))


def _render_conversations(turns_df: DataFrame) -> DataFrame:
    role = F.col("role")
    for char, encoded in _ROLE_ESCAPES.items():
        role = F.replace(role, F.lit(char), F.lit(encoded))
    rendered_df = turns_df.withColumn("body", escape(F.col("text"))).withColumn(
        "written",
        F.concat(F.lit(TURN_START), role, F.lit("\n"), "body", F.lit(TURN_END)),
    )
    turn_end = F.sum(F.length("written")).over(
        Window.partitionBy("tree", "branch").orderBy("depth")
    )
    body_start = (turn_end - len(TURN_END) - F.length("body")).cast("int")
    span = F.struct(body_start.alias("start"), F.length("body").alias("length"))
    masked_df = rendered_df.withColumn(
        "span", F.when(F.col("role") == TRAINED_ROLE, span)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "written")))
    return masked_df.groupBy("tree", "branch").agg(
        F.array_join(sorted_turns["written"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
