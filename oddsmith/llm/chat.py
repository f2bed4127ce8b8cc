"""Turn conversations into one training example per assistant reply, with built-in functions only."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``opening``, role, ``middle``, text, ``closing``.

    These markers and the ``reserved`` strings of other templates must not pass for control tokens when
    a text contains them. A backslash is put after their first character, or one more where there are
    some already, which can be undone exactly and leaves all other text alone.
    """

    opening: str = "<|turn|>"
    middle: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        special = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or "\\" in control or special & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and first characters found only there"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.middle, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{self._control_start()}\\", "$1")

    def header(self, role: Column) -> Column:
        """What stands before a turn's text."""
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.middle))

    def parse(self, formatted: Column) -> Column:
        """The array of ``role`` and ``text`` that a formatted text was made from."""

        def read(turn: Column) -> Column:
            role = F.substring_index(turn, self.middle, 1)
            text = F.substring_index(
                F.substring_index(turn, self.middle, -1), self.closing, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.opening)), ""), read
        )

    def _control_start(self) -> str:
        starts = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(starts)})"


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """One example for every turn of ``trained_role``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``conv_id``, ``n_turns``, the formatted ``text`` of all turns up to the reply, and
    ``is_whole`` if no turn follows. Only the reply is trainable: the code points from ``loss_start``
    (from 0) up to ``loss_end``. With ``keep_unanswered``, a conversation that ends in another role's
    turn also gives a last example with an empty loss span, so that every turn is in the output.

    Null roles and texts are empty, and a null ``conv_id`` is one conversation. Rows are ordered by turn,
    null last, then by role and text. Repeated rows are repeated turns, and no rows give no examples.
    There is one shuffle, and the prefixes are cut after it. A conversation must fit into one string,
    as its last example must. Other columns are ignored, whatever their names.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    written = turns.select("conv_id", "turn", role, text).withColumns(
        {
            "header": template.header(F.col("role")),
            "body": template.escape(F.col("text")),
        }
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "body"
    )
    size = F.length("header") + F.length("body") + len(template.closing)
    placed = written.withColumns(
        {
            "n_turns": F.row_number().over(in_order).cast("bigint"),
            "end": F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
            "is_whole": F.lead("role").over(in_order).isNull(),
        }
    )
    trained = F.col("role") == trained_role
    turn = F.struct(
        "n_turns",
        F.concat("header", "body", F.lit(template.closing)).alias("formatted"),
    )
    target = F.struct(
        "n_turns",
        "end",
        "is_whole",
        F.when(trained, F.length("body")).otherwise(0).alias("loss"),
    )
    conversations = placed.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(turn))["formatted"], "").alias(
            "formatted"
        ),
        F.collect_list(
            F.when(trained | (F.col("is_whole") & keep_unanswered), target)
        ).alias("targets"),
    )
    loss_end = F.col("end") - len(template.closing)
    return conversations.select("conv_id", "formatted", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        F.left("formatted", F.col("end").cast("int")).alias("text"),
        (loss_end - F.col("loss")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read each conversation back from its examples, to prove that formatting lost and added nothing.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed per turn) come from parsing the
    longest example. ``loss_chars`` and ``loss_sha256`` cover the unescaped trainable spans in order.
    ``formatted_chars`` is the length of all ``n_examples`` together.
    """
    reply = template.unescape(
        F.expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))")
    )
    replies = F.sort_array(F.collect_list(F.struct("n_turns", reply.alias("reply"))))
    read_back = examples.groupBy("conv_id").agg(
        template.parse(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(replies["reply"], "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return read_back.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )
