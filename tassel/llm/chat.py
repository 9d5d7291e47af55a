r"""Chat formatting by prefix-target expansion, in built-in expressions only.

A turn is written as ``<turn>role<says>text</turn>`` and a line end. Where a role or text holds
one of these three control strings, a backslash is put after its ``<``, and one more wherever
backslashes already stand there. Nothing else is changed, and the escape can be undone exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.llm.workspace import settled
from tassel.operators.ordering import with_running_total

TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>\n"
TURNS_PER_PART = 128

_CONTROL_TAG_LOOKAHEAD = r"(?=\\*(?:turn|says|/turn)>)"


def escape(text: Column) -> Column:
    """``text`` in a form that holds no control string."""
    return F.regexp_replace(text, f"<{_CONTROL_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_TAG_LOOKAHEAD}", "<")


def expand_replies(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """One example per reply: all turns before it as context, and only the reply under the loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``example`` (its number of turns), ``part``, ``text``, ``trainable``, and the loss mask as the
    code points ``loss_start:loss_end`` of ``text``. An example of up to ``part_turns`` turns is
    one row; a longer one continues in parts 1, 2 and so on, with the mask in the last. No task
    therefore holds a whole long conversation. With ``keep_unanswered``, turns after the last
    reply make a final example that is not trainable.

    Null roles and texts are empty. Turns are ordered by ``turn``, nulls last, then by role and
    text; repeated rows are repeated turns. Rows without ``conv_id`` form one conversation.
    """
    parts = settled(_parts(turns, trained_role, keep_unanswered, part_turns))
    endings = parts.select("conv_id", "part", "turns", F.inline("endings"))

    turn_count = (F.col("example") - F.col("part") * part_turns).cast("int")
    loss_end = F.length("text") - len(TURN_END)
    last_parts = endings.withColumn(
        "text", F.array_join(F.slice("turns", 1, turn_count), "")
    )
    last_parts = last_parts.withColumns(
        {"loss_start": loss_end - F.col("loss_chars"), "loss_end": loss_end}
    )

    earlier = F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part")
    conversation = F.struct("conv_id").alias("conversation")
    full_parts = parts.where(F.size("turns") == part_turns).select(
        conversation, "conv_id", "part", F.array_join("turns", "").alias("text")
    )
    context_parts = (
        endings.where(F.col("part") > 0)
        .select(conversation, "example", "trainable", earlier)
        .join(full_parts, ["conversation", "part"])
        .withColumns({"loss_start": F.lit(0), "loss_end": F.lit(0)})
    )
    columns = [
        "conv_id",
        "example",
        "part",
        "text",
        "trainable",
        "loss_start",
        "loss_end",
    ]
    return last_parts.select(columns).unionByName(context_parts.select(columns))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as structs of ``role`` and ``text`` with escapes undone."""

    def fields(turn: Column) -> Column:
        halves = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), TEXT_START)
        return F.struct(
            unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), fields)


def loss_text() -> Column:
    """What lies under the loss mask of a row of ``expand_replies``, with escapes undone."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substr("text", start + 1, end - start))


def _parts(
    turns: DataFrame, trained_role: str, keep_unanswered: bool, size: int
) -> DataFrame:
    """Up to ``size`` formatted ``turns`` per row, and the ``endings`` of examples among them."""
    filled = turns.select(
        "conv_id",
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    numbered = with_running_total(filled, ["conv_id"], order, F.lit(1))

    number = F.col("running_total")
    body = escape(F.col("text"))
    trainable = F.col("role") == trained_role
    ends_example = trainable | (
        F.lit(keep_unanswered) & (number == F.col("group_total"))
    )
    formatted = F.concat(
        F.lit(TURN_START),
        escape(F.col("role")),
        F.lit(TEXT_START),
        body,
        F.lit(TURN_END),
    )
    ending = F.struct(
        number.alias("example"),
        trainable.alias("trainable"),
        F.when(trainable, F.length(body)).otherwise(0).alias("loss_chars"),
    )
    in_order = F.sort_array(F.collect_list(F.struct(number, formatted.alias("turn"))))
    return numbered.groupBy("conv_id", F.floor((number - 1) / size).alias("part")).agg(
        in_order["turn"].alias("turns"),
        F.collect_list(F.when(ends_example, ending)).alias("endings"),
    )
