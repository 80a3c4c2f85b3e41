"""Select the best branches of reply trees and format them as training conversations.

A turn is serialized as `<turn>role<text>content</turn>` followed by a newline. Markers inside roles
and texts are escaped by inserting a backslash after the `<`, even if backslashes are already there.
The escaping is lossless and leaves all other text unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.llm.columns import extract_substrings, cumulative_sums, sanitize_text
from ledgertide.plans.joins import broadcast_if_small, skewed_join, union_by_name
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.staging import (
    freeing_shuffles,
    release,
    shared,
    stage,
    stage_with_metric,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

# Trees with more rows than this have their texts distributed across tasks to avoid skew.
SMALL_TREE_ROWS = 256

_MARKER_SUFFIX_PATTERN = r"(\\*(?:/?turn|text)>)"


def escape_markers(text: Column) -> Column:
    """Escape all chat template markers in `text`."""
    return F.regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse `escape_markers`."""
    return F.regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<$1")


def _conversation_key() -> Column:
    """Return a null-safe conversation join key: structs compare equal even with null fields."""
    return F.struct("conv_id").alias("tree")


def _address(id_col: str) -> Column:
    return F.struct("conv_id", F.col(id_col).alias("id"))


def _message_columns() -> list[Column]:
    return [sanitize_text(name).alias(name) for name in ("role", "text")]


def _filter_rooted_nodes(levels: list[DataFrame]) -> DataFrame:
    return union_by_name(*levels).filter(F.isnull("above"))


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build ancestor tables by pointer jumping, doubling the distance with each self-join.

    Staged table k maps each `node` to its 2^k-th ancestor, `above`. If that is null, the row is the
    node's last and holds the `depth`, `total` score and `scored` message count of its full path.
    """
    has_ancestor = F.col("above").isNotNull()
    progress_metric = F.array(F.count_if(has_ancestor), F.count_if(~has_ancestor))
    base_level = edges.select(
        _address("message_id").alias("node"),
        F.when(F.col("parent_id").isNotNull(), _address("parent_id")).alias("above"),
        F.lit(1).cast("long").alias("depth"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("long").alias("scored"),
    )
    path_sums = [
        (F.col(name) + F.coalesce(f"up.{name}", F.lit(0))).alias(name)
        for name in ("depth", "total", "scored")
    ]
    level, (num_unresolved, _) = stage_with_metric(base_level, progress_metric)
    levels = [level]
    while num_unresolved:
        unresolved = level.filter(has_ancestor)
        ancestors = union_by_name(unresolved, _filter_rooted_nodes(levels)).select(
            F.col("node").alias("above"),
            F.struct("above", "depth", "total", "scored").alias("up"),
        )
        level, (num_unresolved, num_resolved) = stage_with_metric(
            unresolved.join(ancestors, "above", "left").select(
                "node", "up.above", *path_sums
            ),
            progress_metric,
        )
        levels.append(level)
        # Each pass resolves at least one path unless all remaining nodes are in or below a cycle.
        if not num_resolved:
            break
    return levels


def _select_best_paths(edges: DataFrame, branches: int | None) -> DataFrame:
    """Return one staged row per `node` on a selected path, with its `tree`, `branch` and `depth`."""
    levels = _build_ancestor_tables(edges)
    jump_tables = [
        level.select("node", "above").filter(F.isnotnull("above")) for level in levels
    ]
    parents = jump_tables[0].select(F.col("above").alias("node")).distinct()
    # Without `shared`, Spark would join and sort each level separately, all in the same tasks.
    leaves = (
        shared(_filter_rooted_nodes(levels))
        .join(parents, "node", "left_anti")
        .select(
            "node",
            "node.conv_id",
            "depth",
            F.try_divide("total", "scored").alias("score"),
        )
    )
    order = F.desc_nulls_last("score"), F.desc("depth"), "node"
    top_leaves = top_per_group(
        leaves, ["conv_id"], order, 2**31 - 1 if branches is None else branches
    )
    branch = F.struct(
        "conv_id",
        F.col("node.id").alias("leaf_id"),
        F.col("place").alias("rank"),
        "score",
    )
    paths = top_leaves.select(
        _conversation_key(), branch.alias("branch"), "node", "depth"
    )
    # Each distance from the leaf has a unique binary representation, so each ancestor appears once.
    for power, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        ancestor_depth = F.col("depth") - 2**power
        ancestor = F.struct(F.col("above").alias("node"), ancestor_depth.alias("depth"))
        paths = (
            paths.join(jump_table, "node", "left")
            .select(
                "tree", "branch", F.inline(F.array(F.struct("node", "depth"), ancestor))
            )
            .filter("depth > 0")
        )
    paths = stage(paths)
    release(*levels)
    return paths


def _join_turns_by_tree(paths: DataFrame, said: DataFrame) -> DataFrame:
    """Join texts to paths on the tree key, so grouping by branch needs no further shuffle."""
    depth_by_node = F.map_from_entries(F.collect_list(F.struct("node", "depth")))
    return (
        said.join(
            paths.groupBy("tree", "branch").agg(depth_by_node.alias("depths")), "tree"
        )
        .withColumn("depth", F.try_element_at("depths", "node"))
        .filter(F.isnotnull("depth"))
    )


def _join_turns_by_message(paths: DataFrame, said: DataFrame) -> DataFrame:
    """Join texts to paths on the message key, so no single task processes a whole tree."""
    return skewed_join(paths, said.drop("tree"), "node")


def _find_large_trees(messages: DataFrame) -> DataFrame:
    tree_sizes = messages.groupBy("conv_id").count()
    return broadcast_if_small(
        stage(
            tree_sizes.filter(F.col("count") > SMALL_TREE_ROWS).select(
                _conversation_key()
            )
        )
    )


def _assemble_turns(
    paths: DataFrame, messages: DataFrame, large_trees: DataFrame
) -> DataFrame:
    """Return each `branch` with its ordered `turns`, choosing the join strategy by tree size."""
    message_texts = messages.select(
        _conversation_key(), _address("message_id").alias("node"), "role", "text"
    )
    turns = F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias(
        "turns"
    )

    def collect_turns(
        join_func: Callable[[DataFrame, DataFrame], DataFrame], how: str
    ) -> DataFrame:
        join_inputs = (
            skewed_join(df, large_trees, "tree", how) for df in (paths, message_texts)
        )
        return (
            join_func(*join_inputs)
            .groupBy("tree", "branch")
            .agg(turns)
            .select("branch", "turns")
        )

    return union_by_name(
        collect_turns(_join_turns_by_tree, "left_anti"),
        collect_turns(_join_turns_by_message, "left_semi"),
    )


def _apply_chat_template(branches: DataFrame, trained_role: str) -> DataFrame:
    def escape_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(TURN_START), escape_markers(turn.role), F.lit(TEXT_START)
            ).alias("opening"),
            escape_markers(turn.text).alias("body"),
            (turn.role == trained_role).alias("is_trained"),
        )

    def compute_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn.body)).alias("start"), end.alias("end"))
        return F.when(turn.is_trained, span)

    formatted_turns = F.transform(
        "turns", lambda turn: F.concat(turn.opening, turn.body, F.lit(TURN_END))
    )
    turn_ends = cumulative_sums(
        F.transform(formatted_turns, lambda turn: F.length(turn))
    )
    return branches.withColumn("turns", F.transform("turns", escape_turn)).select(
        "branch.*",
        F.array_join(formatted_turns, "").alias("formatted"),
        F.array_compact(F.zip_with("turns", turn_ends, compute_loss_span)).alias(
            "loss_spans"
        ),
    )


def format_reply_trees(
    messages: DataFrame, branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of every tree, or all paths if it is None.

    Messages have `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked
    by mean score, then length, then leaf id. Returns `conv_id`, `leaf_id`, a 1-based `rank`,
    `score`, the `formatted` text and its `loss_spans`: the (`start`, `end`) code point offsets of
    each escaped message from `trained_role`.

    The self-joins take a logarithmic number of passes and do not shuffle message text. Trees may
    be any size, since only a single selected path is ever collected in one place.

    A null role or text is treated as empty. Null and NaN scores are ignored, and unscored paths
    rank last. Rows with a null `conv_id` form their own conversation. A message with a null or
    missing parent is a root, and messages in or below a cycle are excluded. Duplicate `message_id`
    rows resolve to the highest score. Other columns are dropped, and empty input gives no rows.
    """
    key = ["conv_id", "message_id"]
    order = [F.desc_nulls_last("score"), "parent_id"]
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    cleaned_df = messages.select(*key, "parent_id", score, *_message_columns())
    with freeing_shuffles(messages.sparkSession):
        paths = _select_best_paths(top_per_group(cleaned_df, key, order, 1), branches)
    deduplicated_df = top_per_group(cleaned_df, key, [*order, "role", "text"], 1)
    return _apply_chat_template(
        _assemble_turns(paths, deduplicated_df, _find_large_trees(cleaned_df)),
        trained_role,
    )


def format_chat_logs(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format flat logs (`conv_id`, `turn`, `role`, `text`) as reply trees with a single branch.

    Each turn is a reply to the previous one, and the output matches that of `format_reply_trees`.
    All rows are kept, including duplicates: null turns sort last, and ties sort by role, then text.
    """
    messages = turns.select(
        "conv_id", F.col("turn").alias("message_id"), *_message_columns()
    )
    turn_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("message_id"))
    edge_cols = {
        "parent_id": F.lag("message_id").over(turn_window),
        "score": F.lit(None).cast("double"),
    }
    edges = messages.select("conv_id", "message_id").distinct().withColumns(edge_cols)
    with freeing_shuffles(turns.sparkSession):
        paths = _select_best_paths(edges, branches=1)
    return _apply_chat_template(
        _assemble_turns(paths, messages, _find_large_trees(messages)), trained_role
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(turn, F.lit(TEXT_START), F.lit(part)) for part in (1, 2)
        )
        role = F.substr(role, F.lit(len(TURN_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text under the loss mask, concatenated without separators."""
    parts = extract_substrings(formatted, loss_spans["start"], loss_spans["end"])
    return F.array_join(F.transform(parts, unescape), "")
