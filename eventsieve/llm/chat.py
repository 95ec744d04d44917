"""Prefix-target expansion of conversations into training examples.

Every assistant turn becomes an example of its own: all turns before it are its
context, and only its reply is trainable. Turns are marked as
``<|im_start|>role`` / text / ``<|im_end|>``. Marks inside roles and texts are
escaped by one more backslash after ``<``, which ``unescape`` takes away, so a
text can't open or close a turn and every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
#: Characters of examples that are handed to Spark at a time.
BATCH_CHARS = 8_000_000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Roles also keep to one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted example."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, rest = part.partition("\n")
        turns.append((unescape_role(role), unescape(rest[: rest.rindex(END)])))
    return turns


def prefix_examples(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One example per assistant turn, in order within a conversation.

    Columns: the conversation, ``example`` (from 0), ``formatted`` (context and
    reply), ``loss_start`` and ``loss_end`` (the reply's characters; the only
    trainable ones). Turns after the last reply, or of a conversation without
    one, follow as a last example with nothing to train, so no turn is lost.

    Null roles and texts count as empty. Turns are ordered by number, null first,
    then role and text; repeated rows are turns like any other. Rows with a null
    conversation form one conversation. An empty table gives no rows; other
    columns are ignored. One example is held in memory at a time; their total
    length grows with the square of a conversation's, which the format implies.
    """
    key = turns.schema[conversation_col]
    schema = T.StructType(
        [
            T.StructField(conversation_col, key.dataType),
            T.StructField("example", T.LongType()),
            T.StructField("formatted", T.StringType()),
            T.StructField("loss_start", T.LongType()),
            T.StructField("loss_end", T.LongType()),
        ]
    )

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        chars = 0
        current: object = expand  # no conversation yet
        context, example, open_turns = "", 0, False

        def table() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=schema.names).astype({conversation_col: object})

        for batch in batches:
            for conv, role, text in zip(batch["conv"].astype(object), batch["role"], batch["text"]):
                conv = None if pd.isna(conv) else conv
                if conv != current:
                    if open_turns:
                        rows.append((current, example, context, len(context), len(context)))
                    current, context, example, open_turns = conv, "", 0, False
                head = f"{context}{START}{escape_role(role)}\n"
                body = escape(text)
                context = f"{head}{body}{END}\n"
                open_turns = role != trained_role
                if not open_turns:
                    rows.append((conv, example, context, len(head), len(head) + len(body)))
                    example += 1
                    chars += len(context)
                    if chars > BATCH_CHARS:
                        yield table()
                        rows, chars = [], 0
        if open_turns:
            rows.append((current, example, context, len(context), len(context)))
        if rows:
            yield table()

    return (
        turns.select(
            F.col(conversation_col).alias("conv"),
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        )
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "role", "text")
        .mapInPandas(expand, schema)
    )
