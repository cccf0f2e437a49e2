"""Chat formatting by prefix-target expansion, in built-in expressions.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
its own text is trainable. Texts are escaped, so that nothing a user writes can end or open a turn.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.llm.columns import indices, let, null_to_empty

REPLY_ROLE = "assistant"
EXAMPLES_PER_BATCH = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, its role, `text_start`, its text and `turn_end`.

    These marks and the `reserved` strings are control strings. Inside a role or a text, the first
    character of each is written as a numeric character reference, as is the `&` of any `&#`.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        for control in self.controls:
            if not re.fullmatch(r"[<\[][\w/|]+[>\]]", control):
                raise ValueError(
                    f"A control string is a name in brackets, unlike {control!r}."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """A form of `text` that holds no control string."""
        for control in ("&#", *self.controls):
            text = F.replace(
                text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        for character in "<[&":
            text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
        return text

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted example, as structs of `role` and `text`."""

        def turn(marked: Column) -> Column:
            inner = F.substring_index(marked, self.turn_start, -1)
            return F.struct(
                self.unescape(F.substring_index(inner, self.text_start, 1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(inner, self.text_start, -1)).alias(
                    "text"
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), turn
        )


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Each conversation formatted once as `transcript`, with the `cuts` at which examples end."""
    filled = (null_to_empty(name).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", "turn", *filled)
    body = template.escape(F.col("text"))
    head = [
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    ]
    is_reply = F.col("role") == REPLY_ROLE
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Numbering comes first, so that the shuffle carries each text but not its marked form.
    numbered = turns.withColumn("n_turns", F.row_number().over(in_order))
    placed = numbered.withColumn(
        "marked", F.concat(*head, body, F.lit(template.turn_end))
    ).select(
        "conv_id",
        "n_turns",
        "marked",
        F.sum(F.length("marked")).over(so_far).alias("end"),
        F.when(is_reply, F.length(body)).otherwise(0).alias("loss_chars"),
        is_reply.alias("is_reply"),
        F.lead("role").over(in_order).isNull().alias("is_last"),
    )
    ends_example = F.col("is_reply") | (F.col("is_last") & F.lit(keep_unanswered))
    cut = F.when(
        ends_example, F.struct("n_turns", "end", "loss_chars", "is_reply", "is_last")
    )
    marked_turns = F.sort_array(F.collect_list(F.struct("n_turns", "marked")))["marked"]
    return placed.groupBy("conv_id").agg(
        F.array_join(marked_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(cut)).alias("cuts"),
    )


def _repartition_transcripts(transcripts: DataFrame) -> DataFrame:
    """Share the examples of a long conversation, whose size is quadratic, between many tasks."""
    is_long = F.size("cuts") > EXAMPLES_PER_BATCH
    batches = F.transform(
        indices(F.ceil(F.size("cuts") / EXAMPLES_PER_BATCH).cast("int")),
        lambda batch: F.slice(
            "cuts", batch * EXAMPLES_PER_BATCH + 1, EXAMPLES_PER_BATCH
        ),
    )
    long = (
        transcripts.filter(is_long)
        .withColumn("cuts", F.explode(batches))
        .withColumn(
            "transcript",
            F.left("transcript", F.element_at("cuts", -1)["end"].cast("int")),
        )
        .repartition("conv_id", F.col("cuts")[0]["n_turns"])
    )
    short = transcripts.filter(~is_long).withColumn("is_spread", F.lit(False))
    return short.unionByName(long.withColumn("is_spread", F.lit(True)))


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_on_turn_end: bool = True,
    keep_unanswered: bool = False,
) -> DataFrame:
    """One example per assistant turn of a table with `conv_id`, `turn`, `role` and `text`.

    An example has its `conv_id`, its `n_turns`, the `formatted` text, and the loss mask as the code
    points from `loss_start` up to but excluding `loss_end`. It `is_whole` if it reaches the last
    turn, and `is_spread` if its conversation is so long that several tasks share its examples. With
    `keep_unanswered`, a conversation that does not end with a reply gives one more example: all of
    its turns and an empty mask.

    Null roles and texts are empty, and null ids form one conversation. Turns are ordered by `turn`
    with null last, then by role and text; repeated rows all stay. Other columns are ignored. The
    last example holds the whole conversation, which must therefore fit into one string.
    """
    cuts = _repartition_transcripts(
        _format_transcripts(turns, template, keep_unanswered)
    )
    text_end = F.col("end") - len(template.turn_end)
    marks_end = F.col("is_reply") & F.lit(train_on_turn_end)
    return cuts.select("conv_id", "transcript", "is_spread", F.inline("cuts")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", F.col("end").cast("int")).alias("formatted"),
        (text_end - F.col("loss_chars")).alias("loss_start"),
        F.when(marks_end, F.col("end")).otherwise(text_end).alias("loss_end"),
        F.col("is_last").alias("is_whole"),
        "is_spread",
    )


def _parse_examples(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    start = F.col("loss_start").cast("int")
    stop = F.col("loss_end").cast("int")
    masked = template.unescape(F.substring("formatted", start + 1, stop - start)).alias(
        "masked"
    )
    in_order = F.sort_array(F.collect_list(F.struct("n_turns", "masked")))["masked"]
    turns = template.parse(F.col("formatted"))
    chars = F.length("formatted").alias("chars")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )

    def digest(lines: Column) -> Column:
        sha256 = F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256")
        return F.struct(F.size(lines).cast("long").alias("n_turns"), sha256)

    whole = F.when(F.col("is_whole"), let(lines, digest)).alias("whole")
    parts = examples.select("conv_id", "n_turns", whole, masked, chars)
    read_back = parts.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(in_order, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return read_back.select(
        "conv_id",
        "whole.*",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read examples back into digests per conversation, to prove that formatting lost nothing.

    `n_turns` and `turns_sha256` describe the turns of the whole example, each as role, line feed,
    text and line feed. `loss_chars` and `loss_sha256` describe the unescaped text under all masks.
    """
    # Read apart from the others, examples that still lie together by conversation need no shuffle.
    together = examples.filter("NOT is_spread")
    spread = examples.filter("is_spread")
    return _parse_examples(together, template).union(_parse_examples(spread, template))
