"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

Spark sorts the rows and detects their faults. Python receives only one byte per row and returns
the edits, which Spark applies. Long conversations are split into segments. Each segment is first
reduced to a small cost matrix between entry and exit states, those matrices determine the states at
the segment boundaries, and the segments are then repaired independently. The result is the same as
processing the whole conversation in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from claimroles.errors import SettingError
from claimroles.llm import turn_edits
from claimroles.llm.columns import WHITE_SPACE, sanitize_text
from claimroles.llm.turn_edits import (
    DELETE,
    FREE_STATE,
    INSERT,
    KEEP,
    ROLES,
    EditCosts,
    EditGraph,
)
from claimroles.llm.workers import sizes_to_offsets, prepare_workers, slices_by_size
from claimroles.operators.joins import (
    join_wide_rows,
    lookup_join,
    salted_join,
    spread_join,
)
from claimroles.operators.ordering import with_row_index
from claimroles.operators.sizing import row_count
from claimroles.sources.scratch import keep

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SENTENCE_ENDS = (".", "!", "?")
_SORT_COLUMNS = ("turn", "role", "text")
_PLAN_SCHEMA = "cost bigint, edits array<struct<edit: string, row: int, role: string>>"
_GRAPH_BYTES_PER_ROW = 64


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 4096
) -> DataFrame:
    """Audit and repair rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per zero-based ``segment`` of a conversation's ``n_segments``. A conversation
    has a single segment unless it exceeds ``segment_rows``. These columns are additive across
    segments:

    * ``blank``, ``duplicate`` and ``truncated`` count each row's first fault: empty or
      whitespace-only text, the same role and text as an earlier row, or no terminal punctuation.
    * ``gaps`` counts skipped turn numbers, and ``illegal`` counts role transitions other than
      system to user or between user and assistant. Roles are identified by their first letter.
    * ``cost`` is the total cost of the ``edits``. Each has a one-letter ``edit`` code and its row's
      ``turn``, ``fault``, new ``role`` and ``text``. Blank and duplicate rows are always deleted,
      and inserted rows are empty. Ties on cost go to the lexicographically smallest edit sequence.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and texts of any length are compared in full. A repeated row is a duplicate, and null IDs
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    if segment_rows < 1:
        raise SettingError("a segment must have at least one row")
    prepare_workers(turns.sparkSession)
    rows = turns.select(
        "conv_id",
        col("turn").cast("bigint"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    turn_counts = rows.groupBy("conv_id").count()
    long_conversations = keep(
        turn_counts.where(col("count") > segment_rows).select(_build_conversation_key())
    )
    if row_count(long_conversations):
        segments = _build_single_segments(
            join_wide_rows(
                rows, _build_conversation_key(), long_conversations, "left_anti"
            )
        ).unionByName(
            _split_into_segments(
                join_wide_rows(
                    rows, _build_conversation_key(), long_conversations, "left_semi"
                ),
                segment_rows,
                costs,
            )
        )
    else:
        segments = _build_single_segments(rows)

    @arrow_udf(_PLAN_SCHEMA)
    def plan_edits_udf(
        kinds: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return _plan_edits(costs, kinds, entry_states, exit_states)

    return segments.withColumn(
        "plan", plan_edits_udf("rows.kind", "entry", "exit")
    ).select(
        "conv_id",
        "segment",
        "n_segments",
        *COUNT_COLUMNS,
        "plan.cost",
        transform("plan.edits", _apply_edit).alias("edits"),
    )


def filter_surviving_edits(edits: Column | str) -> Column:
    """Return the ``edits`` that are not deletions."""
    return F.filter(edits, lambda edit: edit["edit"] != DELETE)


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repairs into rows of ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

    A conversation with no remaining turns produces no rows.
    """
    join_keys = ["conversation", "segment"]
    segments = keep(
        repairs.select(
            _build_conversation_key(),
            "segment",
            filter_surviving_edits("edits").alias("turns"),
        )
    )
    n_turns = size("turns")
    turn_offset = (
        F.sum(n_turns).over(Window.partitionBy("conversation").orderBy("segment"))
        - n_turns
    )
    segment_offsets = keep(
        segments.select(*join_keys, turn_offset.alias("before")).where(
            col("before") > 0
        )
    )
    exploded = lookup_join(segments, segment_offsets, join_keys, "left").select(
        "*", posexplode("turns")
    )
    turn = (coalesce("before", lit(0)) + col("pos")).alias("turn")
    return exploded.select("conversation.conv_id", turn, "col.role", "col.text")


def _build_conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return struct("conv_id").alias("conversation")


def _build_neighbour_struct() -> Column:
    """Return the turn number and role initial that the next row is validated against."""
    return struct("turn", left("role", lit(1)).alias("initial"))


def _build_single_segments(rows: DataFrame) -> DataFrame:
    """Build one segment per conversation, using a single shuffle."""
    conversation_window = Window.partitionBy("conv_id")
    content = struct("role", "text")
    turn_window = conversation_window.orderBy(*_SORT_COLUMNS)
    content_window = conversation_window.orderBy("role", "text", "position")
    indexed_rows = rows.select(
        "*",
        row_number().over(turn_window).cast("bigint").alias("position"),
        lag(_build_neighbour_struct()).over(turn_window).alias("previous"),
    )
    indexed_rows = indexed_rows.withColumn(
        "repeated", lag(content).over(content_window) == content
    )
    segment_defaults = {
        "segment": 0,
        "n_segments": 1,
        "entry": FREE_STATE,
        "exit": FREE_STATE,
    }
    return _aggregate_segment_rows(indexed_rows).withColumns(
        {name: lit(value) for name, value in segment_defaults.items()}
    )


def _split_into_segments(
    rows: DataFrame, segment_rows: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into segments, each with its required entry and exit states."""
    content_hash = sha2(to_json(struct("conv_id", "role", "text")), 256).alias(
        "content"
    )
    indexed_rows = with_row_index(
        rows.select("*", _build_conversation_key(), content_hash),
        "conv_id",
        *_SORT_COLUMNS,
    )
    first_occurrences = indexed_rows.groupBy("content").agg(
        F.min("position").alias("first")
    )
    next_position = (col("position") + 1).alias("position")
    previous_rows = indexed_rows.select(
        "conversation", next_position, _build_neighbour_struct().alias("previous")
    )
    indexed_rows = salted_join(indexed_rows, first_occurrences, "content")
    indexed_rows = spread_join(
        indexed_rows, previous_rows, ["conversation", "position"], "left"
    ).withColumns(
        {
            "repeated": col("position") > col("first"),
            "stretch": expr(f"position div {segment_rows}"),
        }
    )
    segment_keys = ["conversation", "stretch"]
    segments = keep(_aggregate_segment_rows(indexed_rows, *segment_keys))
    return lookup_join(
        segments, keep(_compute_boundary_states(segments, costs)), segment_keys
    ).drop(*segment_keys)


def _compute_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the segment index and the entry and exit states of each conversation ``stretch``."""

    @arrow_udf("array<double>")
    def cost_matrix_udf(kinds: pa.Array) -> pa.Array:
        return pa.array(
            [
                turn_edits.summarise_segment(segment_kinds.values.to_numpy(), costs)
                for segment_kinds in kinds
            ]
        )

    cost_matrices = segments.select(
        "conversation", "stretch", cost_matrix_udf("rows.kind").alias("crossings")
    )
    chain = sort_array(collect_list(struct("stretch", "crossings")))
    chains = cost_matrices.groupBy("conversation").agg(chain.alias("chain"))
    states = arrow_udf(_compute_states_between, "array<int>")("chain.crossings")
    state_paths = chains.select("conversation", "chain.stretch", states.alias("states"))
    segment_states = transform(
        "stretch",
        lambda stretch, index: struct(
            stretch.alias("stretch"),
            index.alias("segment"),
            size("stretch").alias("n_segments"),
            col("states")[index].alias("entry"),
            col("states")[index + 1].alias("exit"),
        ),
    )
    return state_paths.select("conversation", inline(segment_states))


def _aggregate_segment_rows(indexed_rows: DataFrame, *keys: str) -> DataFrame:
    """Count the faults of each segment and collect its rows in order.

    The input must have ``position``, ``previous`` and ``repeated`` columns.
    """
    current = _build_neighbour_struct()
    previous = col("previous")
    last_character = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_character == "", BLANK)
        .when(col("repeated"), DUPLICATE)
        .when(~last_character.isin(*_SENTENCE_ENDS), TRUNCATED)
    )
    role_code = coalesce(
        *(
            when(current["initial"] == name[0], index)
            for index, name in enumerate(ROLES)
        ),
        lit(turn_edits.OTHER_ROLE),
    )
    fault_code = when(col("fault") == TRUNCATED, turn_edits.TRUNCATED)
    fault_code = fault_code.when(isnotnull("fault"), turn_edits.UNUSABLE).otherwise(0)
    row = struct(
        "position",
        *_SORT_COLUMNS,
        "fault",
        (role_code + fault_code).cast("tinyint").alias("kind"),
    )
    # The difference between two turn numbers can overflow a bigint.
    skipped_turns = greatest(
        current["turn"].cast("decimal(20)") - previous["turn"] - 1, lit(0)
    )
    is_valid_transition = concat(previous["initial"], current["initial"]).isin(
        *_VALID_ROLE_TRANSITIONS
    )
    return (
        indexed_rows.withColumn("fault", fault)
        .groupBy("conv_id", *keys)
        .agg(
            F.sum(skipped_turns).alias("gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(~is_valid_transition).alias("illegal"),
            sort_array(collect_list(row)).alias("rows"),
        )
    )


def _apply_edit(edit: Column) -> Column:
    row = when(edit["edit"] != INSERT, get("rows", edit["row"]))
    return struct(
        edit["edit"].alias("edit"),
        row["turn"].alias("turn"),
        row["fault"].alias("fault"),
        when(edit["edit"].isin(KEEP, DELETE), row["role"])
        .otherwise(edit["role"])
        .alias("role"),
        coalesce(row["text"], lit("")).alias("text"),
    )


def _plan_edits(
    costs: EditCosts, kinds: pa.Array, entry_states: pa.Array, exit_states: pa.Array
) -> pa.Array:
    sizes = kinds.value_lengths().to_numpy().astype(np.int64)
    plans = []
    for batch_slice in slices_by_size(_GRAPH_BYTES_PER_ROW * (sizes + 1)):
        flat_kinds = kinds[batch_slice].flatten().to_numpy()
        graph = EditGraph(
            flat_kinds,
            sizes_to_offsets(sizes[batch_slice]),
            exit_states[batch_slice].to_numpy(),
            costs,
        )
        total_costs, edits, offsets = graph.least_edits(
            entry_states[batch_slice].to_numpy()
        )
        edits = pa.StructArray.from_arrays(list(edits.values()), list(edits))
        edit_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), edits)
        plans.append(
            pa.StructArray.from_arrays([total_costs, edit_lists], ["cost", "edits"])
        )
    return pa.concat_arrays(plans)


def _compute_states_between(chains: pa.Array) -> pa.Array:
    cost_matrices = (
        chain.values.flatten().to_numpy().reshape(len(chain), -1) for chain in chains
    )
    return pa.array(
        list(map(turn_edits.states_between, cost_matrices)), pa.list_(pa.int32())
    )
