"""Chat formatting with a template that is treated as a black box.

A template is any function from a list of turns to a string.  Rendering a
conversation one turn at a time shows what every turn adds, so spans and the
loss mask come from the output itself and need no knowledge of the template.
Templates that change earlier output when a turn is added are found the same
way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


class Rendered(NamedTuple):
    """``spans`` holds where each turn's addition and text lie: (begin, text begin, text end, end)."""

    text: str
    spans: list[tuple[int, int, int, int]]
    rewrites: bool


Template = Callable[[list[Turn]], str]

#: The template's marks, each with any number of escapes after its first character.
_MARK = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\])")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash more inside everything that looks like a mark."""
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)(?=/?s>|/?INST\])", r"\1\2", text)


def marked(turns: list[Turn]) -> str:
    """Each turn as ``<s>[INST]role[/INST]text</s>``, marks in texts escaped."""
    return "".join(f"<s>[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns)


def read_back(text: str) -> list[Turn]:
    """The turns that ``marked`` made ``text`` from."""
    return [Turn(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def _common(a: str, b: str) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


def render(turns: list[Turn], template: Template = marked) -> Rendered:
    """The whole conversation, with the span that each turn added.

    Two probes in place of a turn's text differ in one character only, which
    gives the length of what the template puts before and after the text.
    ``rewrites`` says that some turn changed output before its own; spans then
    start where the change starts.
    """
    before, spans, rewrites = template([]), [], False
    for k, turn in enumerate(turns):
        now = template(turns[: k + 1])
        begin = _common(before, now)
        rewrites |= begin < len(before)
        one, two = (template([*turns[:k], Turn(turn.role, probe)]) for probe in "ab")
        head = _common(one, two)
        spans.append((begin, head, len(now) - (len(one) - head - 1), len(now)))
        before = now
    return Rendered(before, spans, rewrites)


def formatted(conversations: DataFrame, template: Template = marked, learn: str = "assistant") -> DataFrame:
    """One row for each conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (begin and end of the
    texts of role ``learn``, in characters) and ``rewrites``.  Turns follow ``turn``,
    null first, then role and text, so ties have one order; repeated rows stay.
    Null roles and texts are empty.  A conversation is one string and is
    rendered in one piece.
    """
    turns = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))

    @F.arrow_udf("struct<formatted:string,loss_spans:array<struct<begin:bigint,end:bigint>>,rewrites:boolean>")
    def rendered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("rewrites", pa.bool_())])
        for batch in batches:
            rows = []
            for said in batch.to_pylist():
                out = render([Turn(t["role"], t["text"]) for t in said], template)
                spans = [{"begin": a, "end": b} for t, (_, a, b, _) in zip(said, out.spans, strict=True) if t["role"] == learn]
                rows.append({"formatted": out.text, "loss_spans": spans, "rewrites": out.rewrites})
            yield pa.array(rows, kind)

    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", rendered("turns").alias("r")).select("conv_id", "r.*")


def digests(formatted_rows: DataFrame) -> DataFrame:
    """What can be read back from conversations that ``marked`` formatted.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_sha256`` the unescaped texts under the loss mask, joined.
    """
    import hashlib

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, masked in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns = read_back(text)
            loss = "".join(unescape(text[s["begin"] : s["end"]]) for s in masked)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append(
                {
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
                    "loss_chars": len(loss),
                    "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(text),
                }
            )
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted_rows.select("conv_id", read("formatted", "loss_spans").alias("r")).select("conv_id", "r.*")
