"""Conversations as training sequences, with a mask over what the assistant says."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ovenbird.llm.storage import map_texts

# <|im_start|>role<|im_sep|>text<|im_end|>, turn after turn.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str) -> str:
    """``<|`` becomes ``<\\|``, so no text holds a control string; see :func:`unescape`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where the text of each turn stands in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that :func:`render` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def mask_spans(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """1 for each token that overlaps one of the sorted, disjoint spans, by binary search."""
    if not len(offsets) or not spans:
        return np.zeros(len(offsets), np.int8)
    starts, ends = np.array(spans).T
    place = np.searchsorted(ends, offsets[:, 0], side="right")  # the first span that ends after the token starts
    inside = place < len(starts)
    return (inside & (starts[np.minimum(place, len(starts) - 1)] < offsets[:, 1])).astype(np.int8)


def masked_text(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """What the masked tokens cover, unescaped. Tokens that share a character count it once."""
    runs: list[list[int]] = []
    for a, b in offsets[mask > 0].tolist():
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    return "".join(unescape(formatted[a:b]) for a, b in runs)


def format_conversations(turns: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``ids``, ``offsets_start``, ``offsets_end`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's turns are put in
    order (NULL first; turns with equal numbers by role, then text), written out as one text with
    control strings in roles and texts escaped, and encoded once. The control strings are tokens
    of their own, so no token reaches from a text into the template. The mask is 1 on tokens of
    the texts of ``trained_role``. NULL roles and texts count as empty, repeated rows as turns of
    their own, and other columns are left out. An empty table gives an empty table.
    """
    given = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(given)).alias("turns"))
    new = [StructField("formatted", StringType()), StructField("ids", ArrayType(IntegerType()))]
    new += [StructField(n, ArrayType(IntegerType())) for n in ("offsets_start", "offsets_end", "loss_mask")]

    def start():
        from tokenizers import AddedToken, Tokenizer
        from tokenizers.processors import ByteLevel

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = False
        tokenizer.post_processor = ByteLevel(trim_offsets=False)  # offsets with leading spaces
        tokenizer.add_tokens([AddedToken(t, normalized=False) for t in (START, SEPARATOR, END)])

        def compute(conversations: list) -> list[tuple]:
            rows = []
            for conversation in conversations:
                said = [(t["role"], t["text"]) for t in conversation]
                formatted, spans = render(said)
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                trained = [s for s, (role, _) in zip(spans, said, strict=True) if role == trained_role and s[0] < s[1]]
                mask = mask_spans(offsets, trained)
                rows.append((formatted, encoded.ids, offsets[:, 0].tolist(), offsets[:, 1].tolist(), mask.tolist()))
            return rows

        return compute

    return map_texts(whole, "turns", StructType([whole.schema["conv_id"], *new]), start)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what can be read back from its formatted text and mask.

    ``n_turns`` and ``turns_sha256`` (each turn's role and text, a line end after either) come
    from the formatted text, ``loss_chars`` and ``loss_sha256`` from the tokens under the mask.
    """
    import hashlib

    rows = formatted.select("conv_id", F.struct("formatted", "offsets_start", "offsets_end", "loss_mask").alias("row"))
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def start():
        def compute(given: list) -> list[tuple]:
            done = []
            for row in given:
                said = read_turns(row["formatted"])
                offsets = np.array([row["offsets_start"], row["offsets_end"]], np.int64).reshape(2, -1).T
                loss = masked_text(row["formatted"], offsets, np.array(row["loss_mask"]))
                turns = "".join(f"{role}\n{text}\n" for role, text in said)
                done.append((len(said), digest(turns), len(loss), digest(loss), len(row["formatted"])))
            return done

        return compute

    names = {"n_turns": LongType, "turns_sha256": StringType, "loss_chars": LongType, "loss_sha256": StringType}
    new = [StructField(n, t()) for n, t in (names | {"formatted_chars": LongType}).items()]
    return map_texts(rows, "row", StructType([rows.schema["conv_id"], *new]), start)
