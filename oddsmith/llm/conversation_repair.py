"""Detect structural faults in conversations and repair them with minimum-cost edits.

Spark validates and numbers the turns, then reduces each conversation to an outline with two characters per
turn: the role initial and a fault code. Only the outline is parsed. The edits are then joined back to the
texts, so no task has to hold a whole conversation's text in memory.
"""

from dataclasses import dataclass
from functools import cache
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from oddsmith.llm.role_grammar import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    SOUND,
    TRUNCATED,
    EditCosts,
    find_min_cost_repair,
)
from oddsmith.llm.tables import store
from oddsmith.llm.turns import sha256_by_key, add_turn_positions, normalize_turns
from oddsmith.llm.words import WHITE_SPACE
from oddsmith.session import ship_package

SENTENCE_TERMINATORS = ".!?"
# Matches each role initial that is followed by a valid next role.
VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
# Conversation outlines are pre-aggregated in chunks of this many turns.
STRETCH_TURNS = 4_096

_REPAIR_SCHEMA = "cost bigint, audit string, steps array<struct<action: string, position: bigint, new_role: string>>"
# Turns share this key only if they have the same conversation, role and text.
_UTTERANCE_KEY_EXPR = "concat(binary(coalesce(string(conv_id), '')), said) AS utterance"


@dataclass(frozen=True)
class ConversationRepair:
    """Repair result containing a per-conversation ``report`` and the repaired ``turns``.

    The report counts ``gaps`` in the turn numbers, ``illegal`` role transitions, and turns by their first
    matching fault: ``blank``, ``duplicate`` (same role and text as an earlier turn), or ``truncated``
    (ends mid-sentence). It also includes the repair ``cost`` and an ``audit`` string with one letter per
    turn: kept (K), role replaced (R), deleted (D) or inserted (I).

    A repaired conversation is either empty or an optional system turn followed by user/assistant pairs.
    Its turns have ``conv_id``, a new zero-based ``turn``, ``role``, ``text``, ``action`` and
    ``source_turn``. Inserted turns have empty text.
    """

    report: DataFrame
    turns: DataFrame

    @classmethod
    def of(
        cls,
        turns_df: DataFrame,
        conversations_df: DataFrame | None = None,
        costs: EditCosts = EditCosts(),
    ) -> Self:
        """Repair a table of turns. Ids in ``conversations_df`` without any turns are reported with no faults.

        Null text is treated as blank, and texts can be any length. Roles are identified by their initial, so
        null or unrecognised roles must be replaced. Null turn numbers sort first and create no gap, ties are
        broken as in ``add_turn_positions``, and repeated rows count as duplicates. Turns with a null
        ``conv_id`` form one conversation. Empty input produces empty results, and other columns are ignored.
        """
        flagged_df = store(_flag_turn_faults(turns_df))
        repairs_df = store(
            _plan_repairs(_build_outlines(flagged_df, conversations_df), costs)
        )
        fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        report_df = repairs_df.selectExpr(
            "conv_id",
            "gaps",
            *(
                f"bigint(regexp_count(faults, '{code}')) AS {name}"
                for name, code in fault_codes.items()
            ),
            f"greatest(length(initials) - 1L, 0L) - regexp_count(initials, '{VALID_TRANSITION_PATTERN}') AS illegal",
            "cost",
            "audit",
        )
        return cls(report_df, _apply_repairs(turns_df, flagged_df, repairs_df))

    def with_digests(self) -> DataFrame:
        """Return the report with ``repaired_sha256``, the digest of the repaired turns as ``role:text`` lines."""
        digests_df = sha256_by_key(
            self.turns, "conv_id", "turn", F.concat_ws(":", "role", "text"), "\n"
        )
        joined_df = self.report.join(
            digests_df.toDF("id", "sha256"), F.expr("conv_id <=> id"), "left"
        )
        return joined_df.selectExpr(
            *self.report.columns, "coalesce(sha256, sha2('', 256)) AS repaired_sha256"
        )


def _flag_turn_faults(turns_df: DataFrame) -> DataFrame:
    """Compute each turn's ``position``, role ``initial`` and ``fault`` code, and drop its text."""
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE.decode())), F.lit(1)).alias(
        "last"
    )
    numbered_df = add_turn_positions(turns_df, last_char).selectExpr(
        "*", _UTTERANCE_KEY_EXPR
    )
    first_seen_df = (
        numbered_df.groupBy("utterance")
        .agg(F.min("position").alias("position"))
        .withColumn("is_first", F.lit(True))
    )
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.isnull("is_first"), DUPLICATE)
        .when(F.col("last").isin(*SENTENCE_TERMINATORS), SOUND)
        .otherwise(TRUNCATED)
    )
    return numbered_df.join(first_seen_df, ["utterance", "position"], "left").select(
        "conv_id",
        "turn",
        "position",
        "utterance",
        F.rpad("role", 1, " ").alias("initial"),
        fault.alias("fault"),
    )


def _build_outlines(
    flagged_df: DataFrame, conversations_df: DataFrame | None
) -> DataFrame:
    """Aggregate each conversation's ``initials`` and ``faults`` in turn order, and count its ``gaps``."""

    def concat_ordered(order_col: str, value_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col], ""
        )

    chunks_df = flagged_df.groupBy(
        "conv_id", F.expr(f"position div {STRETCH_TURNS} AS stretch")
    ).agg(
        concat_ordered("position", "initial").alias("initials"),
        concat_ordered("position", "fault").alias("faults"),
        F.expr(
            "struct(min(turn) AS low, max(turn) AS high, size(collect_set(turn)) AS used) AS numbers"
        ),
    )
    if conversations_df is not None:
        chunks_df = chunks_df.unionByName(
            conversations_df.select("conv_id").distinct(), allowMissingColumns=True
        )
    outlines_df = chunks_df.groupBy("conv_id").agg(
        concat_ordered("stretch", "initials").alias("initials"),
        concat_ordered("stretch", "faults").alias("faults"),
        F.expr(
            "sort_array(collect_list(numbers) FILTER (WHERE numbers.used > 0)) AS numbers"
        ),
    )
    # Count the turn numbers missing within each chunk and between it and the previous chunk.
    gaps_fn = "(own, no) -> own.high - own.low + 1 - own.used + greatest(own.low - get(numbers, no - 1).high - 1, 0)"
    gaps_expr = f"aggregate(transform(numbers, {gaps_fn}), 0L, (total, own) -> total + own) AS gaps"
    return outlines_df.selectExpr("conv_id", "initials", "faults", gaps_expr)


def _plan_repairs(outlines_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the repair ``cost``, ``audit`` and ``steps`` to each outline, with one step per repaired turn."""
    ship_package(outlines_df.sparkSession)
    repair_type = to_arrow_type(StructType.fromDDL(_REPAIR_SCHEMA))

    def repair_batch(initials: pa.Array, faults: pa.Array) -> pa.Array:
        # Memoize repairs, since most conversations share their outline with many others.
        @cache
        def repair(*outline: str) -> tuple:
            cost, edits = find_min_cost_repair(*outline, costs)
            return (
                cost,
                "".join(edit.action for edit in edits),
                [(*edit,) for edit in edits if edit.action != DELETE],
            )

        return pa.array(
            map(repair, initials.to_pylist(), faults.to_pylist()), repair_type
        )

    repairs_df = outlines_df.withColumn(
        "repair", F.arrow_udf(repair_batch, _REPAIR_SCHEMA)("initials", "faults")
    )
    return repairs_df.select(*outlines_df.columns, "repair.*")


def _apply_repairs(
    turns_df: DataFrame, flagged_df: DataFrame, repairs_df: DataFrame
) -> DataFrame:
    """Apply the planned edits to the turns. Each text is shuffled once, even if its conversation repeats it."""
    steps_df = repairs_df.selectExpr(
        "conv_id", "posexplode(steps) AS (turn, step)"
    ).select("conv_id", "turn", "step.*")
    sources_df = flagged_df.selectExpr(
        "conv_id AS id", "position AS source", "turn AS source_turn", "utterance"
    )
    texts_df = (
        normalize_turns(turns_df)
        .selectExpr(_UTTERANCE_KEY_EXPR, "role", "text")
        .dropDuplicates(["utterance"])
    )
    retained_df = steps_df.join(
        sources_df, F.expr("conv_id <=> id AND position = source")
    ).join(texts_df, "utterance")
    return retained_df.unionByName(
        steps_df.where(F.col("action") == INSERT), allowMissingColumns=True
    ).selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(new_role, role) AS role",
        "coalesce(text, '') AS text",
        "action",
        "source_turn",
    )
