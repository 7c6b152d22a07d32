"""Convert conversations into fine-tuning examples: one per assistant turn, with all preceding turns as context.

Only built-in DataFrame functions are used. Input rows have the columns `conv_id`, `turn`, `role` and `text`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.errors import SettingsError
from stammwerk.operators.frames import repartition_evenly

# Output size is quadratic in the number of turns, so long conversations are split across tasks in batches this size.
EXAMPLES_PER_BATCH = 8


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    If a role or text contains one of these markers or a `reserved` string, it is escaped with a backslash after its
    first character. If backslashes are already there, one more is added, which keeps the escaping reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        tokens = self._control_strings()
        special_chars = {"\\", *(token[:1] for token in tokens)}
        is_invalid = any(
            len(token) < 2 or token[0] == "\\" or special_chars & set(token[1:])
            for token in tokens
        )
        if is_invalid or sum(
            other.startswith(token) for token in tokens for other in tokens
        ) > len(tokens):
            raise SettingsError(
                "Control strings need two characters or more. None may start with another, hold a backslash, "
                "or hold further on a character that one of them starts with."
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener(r"\\*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, "(" + self._opener(r"\\+") + r")\\", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns, as an array of `role` and `text` structs."""

        def parse_turn(turn: Column) -> Column:
            content = F.substring(turn, 1, F.length(turn) - len(self.turn_end))
            role, text = (
                F.substring_index(content, self.text_start, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, rf"\Q{self.turn_start}\E")
        return F.transform(F.filter(turns, lambda _, index: index > 0), parse_turn)

    def trained_text(self) -> Column:
        """Return the unescaped reply covered by an example's loss mask."""
        return self.unescape(
            F.substring(
                "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
            )
        )

    def _control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _opener(self, escape_pattern: str) -> str:
        """Build a regex for a control string's first character, with a lookahead for `escape_pattern` and the rest."""
        return "|".join(
            rf"\Q{token[0]}\E(?={escape_pattern}\Q{token[1:]}\E)"
            for token in self._control_strings()
        )


def expand_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
) -> DataFrame:
    """Return one example per `target_role` turn, with `conv_id`, a zero-based `example` index, `n_turns` and `text`.

    The loss mask spans code points [`loss_start`, `loss_end`) and covers only the final reply. To avoid dropping
    turns, a conversation that does not end with a reply gets a final example with an empty mask. The last example,
    flagged `complete`, always contains the whole conversation, which must therefore fit in one row.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept. A null role
    or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = F.array_sort(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", role, text))
    )
    grouped = conversations.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def is_example_end(n_turns: Column) -> Column:
        return (F.col("turns")[n_turns - 1]["role"] == target_role) | (
            n_turns == F.size("turns")
        )

    rendered = grouped.select(
        "conv_id",
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("rendered"),
        F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end).alias(
            "turn_counts"
        ),
    )
    batch_starts = F.sequence(
        F.lit(0), F.size("turn_counts") - 1, F.lit(EXAMPLES_PER_BATCH)
    )
    batches = rendered.withColumn("first", F.explode(batch_starts))
    batches = batches.filter(F.col("first") == 0).union(
        repartition_evenly(batches.filter(F.col("first") > 0), ["conv_id", "first"])
    )

    batch_turn_counts = F.slice("turn_counts", F.col("first") + 1, EXAMPLES_PER_BATCH)
    examples = batches.select(
        "*", F.posexplode(batch_turn_counts).alias("place", "n_turns")
    ).select(
        "conv_id",
        (F.col("first") + F.col("place")).alias("example"),
        "n_turns",
        F.array_join(F.slice("rendered", 1, F.col("n_turns")), "").alias("text"),
        F.element_at("rendered", F.col("n_turns")).alias("last_turn"),
        (F.col("n_turns") == F.size("rendered")).alias("complete"),
    )
    header = template.header(F.lit(target_role))
    loss_end = F.length("text") - len(template.turn_end)
    reply_start = F.length("text") - F.length("last_turn") + F.length(header)
    loss_start = F.when(F.col("last_turn").startswith(header), reply_start).otherwise(
        loss_end
    )
    return examples.withColumns({"loss_start": loss_start, "loss_end": loss_end}).drop(
        "last_turn"
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums to verify that examples contain every turn and train on each reply once.

    `n_turns` and `turns_sha256` cover the parsed turns, each serialized as role, newline, text, newline. `loss_chars`
    and `loss_sha256` cover the target replies in order. `formatted_chars` is the total length of all examples.
    """
    parsed = examples.select(
        "conv_id",
        F.struct("example", template.trained_text().alias("reply")).alias("trained"),
        F.when(F.col("complete"), template.parse(F.col("text"))).alias("turns"),
        F.length("text").alias("characters"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.max(F.size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.array_sort(F.collect_list("trained"))["reply"], "").alias(
            "replies"
        ),
        F.sum("characters").alias("formatted_chars"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
