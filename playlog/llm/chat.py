"""Chat formatting of records in different layouts.

The layout of a record is recognised by a fingerprint: a hash of its sorted nested field
paths.  The fingerprint selects a declarative mapping, which says where the turns are,
and so turns prompt, instruction and message layouts into the same list of turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts by field paths.  ``turns`` names a list with the fields for role and text of
#: each turn; ``fields`` names single fields and the role that speaks in them.
LAYOUTS = [
    {"paths": ["role", "text"], "turns": "", "role": "role", "text": "text"},
    {"paths": ["messages[].content", "messages[].role"], "turns": "messages", "role": "role", "text": "content"},
    {"paths": ["conversations[].from", "conversations[].value"], "turns": "conversations", "role": "from", "text": "value"},
    {"paths": ["instruction", "output"], "fields": [("instruction", "user"), ("output", "assistant")]},
    {"paths": ["input", "instruction", "output"], "fields": [(("instruction", "input"), "user"), ("output", "assistant")]},
    {"paths": ["prompt", "response"], "fields": [("prompt", "user"), ("response", "assistant")]},
    {"paths": ["completion", "prompt"], "fields": [("prompt", "user"), ("completion", "assistant")]},
]
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Strings that have a meaning in this template or in common others, never left whole inside a text.
CONTROL = ["<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
           "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
ESCAPE = "␛"
_control = re.compile("|".join(map(re.escape, CONTROL)))
_escaped = re.compile(ESCAPE + "(" + ESCAPE + "?)")
_turn = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def field_paths(value, path: str = "") -> set[str]:
    """Nested field paths of a JSON value; ``[]`` marks the elements of a list."""
    if isinstance(value, dict):
        return {p for key, inner in value.items() for p in field_paths(inner, f"{path}.{key}" if path else key)}
    if isinstance(value, list) and value:
        return {p for inner in value for p in field_paths(inner, path + "[]")}
    return {path}


def fingerprint(paths) -> str:
    """Hash that identifies a layout."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(layout["paths"]): layout for layout in LAYOUTS}
KNOWN_PATHS = {path for layout in LAYOUTS for path in layout["paths"]}


def canonical_turns(record: dict) -> list[tuple[str, str]] | None:
    """``(role, text)`` turns of a record, or None if its layout is unknown.  Nulls are empty strings.

    Fields that no layout has, such as an id or a name, do not count.
    """
    layout = MAPPINGS.get(fingerprint(field_paths(record) & KNOWN_PATHS))
    if layout is None:
        return None
    if "turns" in layout:
        turns = record[layout["turns"]] if layout["turns"] else [record]
        found = [(turn.get(layout["role"]), turn.get(layout["text"])) for turn in turns]
    else:
        found = [(role, "\n".join(str(record[name]) for name in ([names] if isinstance(names, str) else names) if record[name]))
                 for names, role in layout["fields"]]
    return [(ROLE_NAMES.get(role, role or ""), "" if text is None else str(text)) for role, text in found]


def escape(text: str) -> str:
    """Break up control strings inside a text so that ``unescape`` gives it back exactly."""
    doubled = text.replace(ESCAPE, ESCAPE * 2)
    return _control.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], doubled)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and start and end of the span on which a model is trained."""
    head, body = f"<|turn|>{escape(role)}<|text|>", escape(text)
    trained = len(body) if role == "assistant" else 0
    return head + body + "<|end|>", len(head), len(head) + trained


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from formatted turns."""
    return [(unescape(role), unescape(text)) for role, text in _turn.findall(formatted)]


def format_records(records: DataFrame, record: Column | str = "record") -> DataFrame:
    """Format JSON records; adds ``formatted`` and ``loss_spans`` to every row of ``records``.

    ``loss_spans`` are character ranges of ``formatted`` that hold what the assistant says.
    Both are null for a record that is null, is no JSON object or has an unknown layout.
    Columns named like the added ones are replaced; repeated rows are formatted alike.
    """
    def one(source: str | None) -> dict | None:
        try:
            value = json.loads(source or "null")
        except ValueError:
            return None
        turns = canonical_turns(value) if isinstance(value, dict) else None
        if turns is None:
            return None
        parts, spans, at = [], [], 0
        for role, text in turns:
            part, start, end = format_turn(role, text)
            if end > start:
                spans.append({"start": at + start, "end": at + end})
            parts.append(part)
            at += len(part)
        return {"formatted": "".join(parts), "loss_spans": spans}

    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kind = pa.struct([("formatted", pa.string()), ("loss_spans", span)])

    @F.arrow_udf("formatted string, loss_spans array<struct<start:int,end:int>>")
    def run(sources: pa.Array) -> pa.Array:
        return pa.array([one(s) for s in sources.to_pylist()], kind)

    source = F.col(record) if isinstance(record, str) else record
    return records.withColumn("_formatted", run(source)).withColumns(
        {"formatted": F.col("_formatted.formatted"), "loss_spans": F.col("_formatted.loss_spans")}).drop("_formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations read back from formatted turns ``(conv_id, turn, formatted, loss_spans)``.

    One row per conversation: ``n_turns``; ``turns_sha256`` of role, line break, text, line
    break per turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss
    spans; ``formatted_chars``.  Turns are streamed in order, so a conversation of any
    length needs memory for one batch only.  Turns of equal number follow in text order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def result():
            n, told, chars, trained, size = state
            return {"conv_id": current[0], "n_turns": n, "turns_sha256": told.hexdigest(), "loss_chars": chars,
                    "loss_sha256": trained.hexdigest(), "formatted_chars": size}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if current:
                        done.append(result())
                    current, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in row["loss_spans"]:
                    trained = unescape(row["formatted"][span["start"]:span["end"]])
                    state[2] += len(trained)
                    state[3].update(trained.encode())
                state[4] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([result()], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = turns.where("formatted is not null").select("conv_id", "turn", "formatted", "loss_spans").repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
