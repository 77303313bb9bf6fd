"""Format chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered and tokenized once, as the prompt. The remaining turns on each
side form its completion, with a loss mask that selects only the assistant's tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import column
from lendscope.llm.frames import stash_columns, restore_columns
from lendscope.llm.lookups import Lookup
from lendscope.operators.ranking import rank_within
from lendscope.operators.skew import with_group_summary
from lendscope.sources.scratch import materialize

PART_TURNS = 4096

# Pre-tokenization pattern expected by byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long texts are encoded in chunks. Splitting before a word, where possible, leaves the tokens unchanged.
_PIECE = re.compile(r".{1,8192}(?:\Z|(?= \S))|.{1,8192}", re.DOTALL)
_TOKEN_COLUMNS = (
    "prompt_ids",
    "chosen_ids",
    "chosen_mask",
    "rejected_ids",
    "rejected_mask",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``start``, the role, a newline, the text, ``end`` and a newline.

    The two special tokens take the first ids after the vocabulary. Literal occurrences inside a message are encoded
    as ordinary text, so message content cannot inject a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, messages: Column) -> Column:
        """Render an array of ``(role, text)`` messages as a single string."""
        start = F.lit(self.start)
        newline = F.lit("\n")
        end = F.lit(self.end)
        return F.array_join(
            F.transform(
                messages,
                lambda m: F.concat(start, m["role"], newline, m["text"], end, newline),
            ),
            "",
        )


def group_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Aggregate ``turns(conv_id, turn, role, text)`` into ``(conv_id, messages, part, n_parts)``.

    Each conversation becomes one row with an array of messages. Conversations longer than ``part_turns`` turns are
    split into parts of that size, numbered from 0, so that no task has to hold one in full.

    Messages are sorted by turn, role and text, with null turns last. Duplicate rows are removed, and rows with a
    null ``conv_id`` are dropped.
    """
    entry = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    entries = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", entry.alias("entry")
    )
    unsplit_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    oversized_ids = (
        entries.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count")
    )
    if oversized_ids.isEmpty():
        return _collect_messages(entries).withColumns(unsplit_cols)

    oversized = Lookup.of(oversized_ids, "conv_id")
    ranked = rank_within(
        oversized.join(entries).distinct().withColumn("n", F.lit(1)),
        ["conv_id"],
        ["entry"],
        "n",
    )
    split_cols = {
        "part": F.floor((F.col("place") - 1) / part_turns),
        "n_parts": F.ceil(F.col("total") / part_turns),
    }
    return (
        _collect_messages(oversized.exclude(entries))
        .withColumns(unsplit_cols)
        .unionByName(_collect_messages(ranked.withColumns(split_cols), *split_cols))
    )


def pair_conversations(
    chosen: DataFrame, rejected: DataFrame, part_turns: int = PART_TURNS
) -> DataFrame:
    """Group and join two turn tables into ``(conv_id, part, n_parts, chosen, rejected)``. A missing side is null."""
    chosen_convs = group_conversations(chosen, part_turns).toDF(
        "conv_id", "chosen", "part", "our_parts"
    )
    rejected_convs = group_conversations(rejected, part_turns).toDF(
        "conv_id", "rejected", "part", "their_parts"
    )
    paired = chosen_convs.join(rejected_convs, ["conv_id", "part"], "full")
    n_parts = F.greatest("our_parts", "their_parts").alias("n_parts")
    return materialize(paired.select("conv_id", "part", n_parts, "chosen", "rejected"))


def format_preferences(
    pairs: DataFrame,
    vocab_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    key: str | None = None,
) -> DataFrame:
    """Convert ``pairs(chosen, rejected)``, two arrays of ``(role, text)``, into a prompt and two masked completions.

    ``chosen`` and ``rejected`` are replaced by the rendered completions, and ``prompt`` and ``prompt_turns`` are added.
    ``prompt_ids``, ``chosen_ids`` and ``rejected_ids`` hold the token ids. ``chosen_mask`` and ``rejected_mask`` are 1
    on the text and end token of the trained role. ``status`` is ``identical`` if the conversations are equal,
    ``no_reply`` if a completion has no turn of that role, and otherwise ``ok``.

    Each input row produces one output row, with no deduplication or truncation. A null conversation, role or text is
    treated as empty. Other columns are preserved unless their names collide with an output column.

    Args:
        vocab_path: Path to a file of byte-level BPE ranks in the tiktoken format. Defaults to
            ``byte_bpe_50k.tiktoken`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
        key: The pair id column, if pairs may span several rows with ``part`` and ``n_parts``. Concatenating their
            results in ``part`` order gives the result for the whole pair, and each row has the pair's status.
    """
    vocab_bytes = Path(
        vocab_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ).read_bytes()
    pair_id, part, n_parts = (
        map(column, (key, "part", "n_parts")) if key else map(F.lit, (0, 0, 1))
    )
    chosen = _fill_null_messages(F.col("chosen"))
    rejected = _fill_null_messages(F.col("rejected"))
    df = _with_prompt_split(
        stash_columns(
            pairs,
            ours=chosen,
            theirs=rejected,
            pair=pair_id,
            part=part,
            n_parts=n_parts,
        ),
        template,
    )

    prompt_turns = F.col("prompt_turns")
    sections = {
        "prompt": F.slice("ours", 1, prompt_turns),
        "chosen": F.slice("ours", prompt_turns + 1, F.size("ours")),
        "rejected": F.slice("theirs", prompt_turns + 1, F.size("theirs")),
    }
    formatted = df.withColumns(
        {
            **{name: template.render(messages) for name, messages in sections.items()},
            "tokens": _make_tokenizer_udf(vocab_bytes, template)(
                F.array(*sections.values())
            ),
        }
    )
    return restore_columns(
        formatted.select("*", "tokens.*"),
        pairs,
        "status",
        "prompt_turns",
        *sections,
        *_TOKEN_COLUMNS,
    )


def _collect_messages(entries: DataFrame, *keys: str) -> DataFrame:
    sorted_entries = F.sort_array(F.collect_set("entry"))
    messages = F.transform(
        sorted_entries,
        lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")),
    )
    return entries.groupBy("conv_id", *keys).agg(messages.alias("messages"))


def _with_prompt_split(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``prompt_turns`` and ``status`` based on each pair's first differing turn and each side's last reply."""

    def turn_position(turn: Column) -> Column:
        return F.struct("part", turn.alias("turn"))

    def find_last_reply(side: str) -> Column:
        from_end = F.array_position(
            F.reverse(F.col(side)["role"]), template.trained_role
        )
        return F.when(from_end > 0, turn_position(F.size(side) - from_end))

    turn_matches = F.array_append(
        F.zip_with("ours", "theirs", lambda a, b: a.eqNullSafe(b)), False
    )
    compared = df.withColumn("agreed", F.array_position(turn_matches, False) - 1)
    first_diff = F.when(
        F.col("ours") != F.col("theirs"), turn_position(F.col("agreed"))
    )
    last_replies = {
        "our_reply": find_last_reply("ours"),
        "their_reply": find_last_reply("theirs"),
    }
    pair_aggs = [
        F.min(first_diff).alias("fork"),
        *(F.max(reply).alias(name) for name, reply in last_replies.items()),
    ]
    is_multipart = F.coalesce(
        (F.col("n_parts") > 1) & F.col("pair").isNotNull(), F.lit(False)
    )
    single_part = compared.filter(~is_multipart).withColumns(
        {"fork": first_diff, **last_replies}
    )
    annotated = single_part.unionByName(
        with_group_summary(compared.filter(is_multipart), "pair", "part", *pair_aggs)
    )

    divergence = F.col("fork")
    both_have_reply = (F.col("our_reply") >= divergence) & (
        F.col("their_reply") >= divergence
    )
    return annotated.withColumns(
        {
            "prompt_turns": F.when(F.col("part") > divergence["part"], 0)
            .otherwise(F.col("agreed"))
            .cast("int"),
            "status": F.when(divergence.isNull(), "identical")
            .when(both_have_reply, "ok")
            .otherwise("no_reply"),
        }
    )


def _fill_null_messages(messages: Column) -> Column:
    def fill_null_fields(message: Column) -> Column:
        return F.struct(
            *(
                F.coalesce(message[name], F.lit("")).alias(name)
                for name in ("role", "text")
            )
        )

    return F.coalesce(F.transform(messages, fill_null_fields), F.array())


def _make_tokenizer_udf(vocab_bytes: bytes, template: ChatTemplate):
    """Build a UDF that converts ``[prompt, chosen, rejected]`` messages to token ids and loss masks."""

    @F.arrow_udf(", ".join(f"{name} array<int>" for name in _TOKEN_COLUMNS))
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_bytes.splitlines())
        }
        encoding = tiktoken.Encoding(
            "chat", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        start_id = encoding.n_vocab
        end_id = encoding.n_vocab + 1
        newline_ids = encoding.encode_ordinary("\n")

        def encode(text: str) -> list[int]:
            return [
                token
                for chunk in _PIECE.findall(text)
                for token in encoding.encode_ordinary(chunk)
            ]

        def encode_with_mask(messages: list[dict]) -> tuple[list[int], list[int]]:
            ids, mask = [], []
            for message in messages:
                header = [start_id, *encode(message["role"]), *newline_ids]
                body = [*encode(message["text"]), end_id]
                ids += header + body + newline_ids
                mask_value = int(message["role"] == template.trained_role)
                mask += (
                    [0] * len(header)
                    + [mask_value] * len(body)
                    + [0] * len(newline_ids)
                )
            return ids, mask

        def encode_example(sections: pa.Scalar) -> tuple:
            prompt, chosen, rejected = map(encode_with_mask, sections.as_py())
            return prompt[0], *chosen, *rejected

        output_type = pa.struct(dict.fromkeys(_TOKEN_COLUMNS, pa.list_(pa.int32())))
        for batch in batches:
            # Python integer lists use a lot of memory, so convert to Arrow in small slices.
            for offset in range(0, len(batch), 256):
                yield pa.array(
                    [
                        encode_example(sections)
                        for sections in batch[offset : offset + 256]
                    ],
                    output_type,
                )

    return tokenize
