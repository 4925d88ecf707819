"""Chat logs to training text: replaying message events, then rendering conversations.

A chat service logs what happens: pieces of a message as they stream in (``delta``),
a message replaced by its author (``edit``), a message begun anew
(``regenerate``). Replaying a conversation's events in order gives its final
messages, which are then rendered in one string with marks around each turn, and
with the spans that a model should learn from.

The template::

    <|start|>role
    text<|end|>

A text that holds ``<|`` itself gets a backslash between the two characters, and one
more where there are some already, so no text can end its turn or start another,
and the original is restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from airwaves.session import ship_package

START, END = "<|start|>", "<|end|>"
#: Event kinds: a piece is added, the text is replaced, the text is dropped to begin anew.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
#: The role whose texts are learned.
LEARNED = "assistant"

DESCRIPTION = StructType(
    [
        StructField("n_turns", LongType()),
        StructField("turns_sha256", StringType()),
        StructField("loss_chars", LongType()),
        StructField("loss_sha256", StringType()),
        StructField("formatted_chars", LongType()),
    ]
)

_TURN = re.compile(r"<\|start\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escape_role(role: Column) -> Column:
    """Roles stand on one line: line breaks and backslashes in them are written out."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def final_messages(events: DataFrame) -> DataFrame:
    """Replay ``events`` to the final messages: ``conv_id``, ``place``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (unique within the conversation), ``seq``
    (orders the conversation's events), ``kind``, ``role`` and ``text``. A message's
    text is its last ``edit`` (or nothing, after a ``regenerate``) and the deltas since.
    It stands where its first event does, and has that event's role. Unknown kinds and
    null texts add nothing; a null role is empty. Messages are replayed apart from each
    other, so a long conversation is many small pieces of work.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    logged = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.filter(F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i)), lambda i: i.isNotNull())
    since = F.coalesce(F.array_max(resets), F.lit(0))
    live = F.filter("log", lambda e, i: (i >= since) & e["kind"].isin(DELTA, EDIT))
    return logged.select(
        "conv_id",
        F.col("log")[0]["seq"].alias("place"),
        F.col("log")[0]["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, learned: str = LEARNED) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans`` (start, end) within it.

    ``messages`` has ``conv_id``, ``place``, ``role`` and ``text``; turns come in the order
    of ``place``. The spans cover the texts of the role ``learned``, without any mark.
    """
    turns = messages.select(
        "conv_id",
        "place",
        (F.col("role") == learned).alias("learned"),
        F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("text"),
    )
    end = f"{END}\n"
    length = F.char_length("head") + F.char_length("text") + F.lit(len(end))
    earlier = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(length).over(earlier), F.lit(0)) + F.char_length("head")
    span = F.struct(start.alias("start"), (start + F.char_length("text")).alias("end"))
    turn = F.struct("place", F.concat("head", "text", F.lit(end)).alias("turn"), F.when(F.col("learned"), F.col("span")).alias("span"))
    return (
        turns.withColumn("span", span)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.col("turns.turn"), "").alias("formatted"),
            F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a rendered conversation, as they were before rendering."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def describe(rendered: DataFrame) -> DataFrame:
    """What rendered conversations hold, read back from their strings.

    Per conversation: the number of turns and a digest of their roles and texts, the length
    and digest of all text to be learned (taken by ``loss_spans``), and the whole length.
    """
    ship_package(rendered.sparkSession)
    schema = StructType([rendered.schema["conv_id"], *DESCRIPTION.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), _sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), _sha256(learned), len(formatted)))
            columns = [pa.array(c) for c in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return rendered.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
