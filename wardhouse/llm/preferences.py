"""Turning pairs of conversations into examples for preference training, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    floor,
    greatest,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wardhouse.llm.expressions import null_to_empty
from wardhouse.operators.joins import lookup_join
from wardhouse.runtime import materialize

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening + role + after_role + text + closing + separator``.

    The loss covers the text and the closing of the ``trained_roles``. Everything else is masked.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Pair the conversations of two tables of turns (conv_id, turn, role, text) by ``conv_id``.

    The turns with which both begin, equal in role and text, are rendered once as ``prompt``, and the rest
    of each as the completions ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` list the
    ``(start, end)`` characters of a completion that the loss covers, from 0 with the end excluded.
    ``n_prompt_turns``, ``n_chosen_turns`` and ``n_rejected_turns`` count turns. A pair is ``trainable`` if both
    masks cover something, which isn't so when the sides are equal or one is missing.

    A pair is one row, unless its turn numbers span several multiples of ``turns_per_part``. Then it has
    a row for each ``part``, so that no task holds an endless conversation; each of its three texts is
    that of the parts in order, and both sides must number their shared turns alike. All its parts have
    the ``trainable`` of the whole pair, so a filter on it keeps or drops them together.

    Turns are ordered by number, null first, then by role and text, and a repeated row counts once. A
    null text is empty and a null role is ``missing_role``. Turns without ``conv_id`` belong to no
    conversation and are left out. A space is put into any marker of the template that a role or text
    contains, so that it can't pose as a turn. No text is cut. Other columns are ignored, and no turns
    give no rows.
    """

    def turns_of(table: DataFrame, side: str) -> DataFrame:
        role = coalesce("role", lit(template.missing_role))
        message = struct(role.alias("role"), null_to_empty("text").alias("text"))
        return table.where(col("conv_id").isNotNull()).select(
            "conv_id",
            floor(greatest("turn", lit(0)) / turns_per_part).alias("part"),
            lit(side).alias("side"),
            struct("turn", message.alias("message")).alias("entry"),
        )

    turns = turns_of(chosen, "chosen").union(turns_of(rejected, "rejected"))
    parts = lookup_join(
        _pair_messages(turns),
        _find_divergence_points(turns, template),
        "conv_id",
        keys_like=turns,
    )
    shared = when(col("part") > col("fork"), 0).otherwise(
        _common_prefix_length(col("chosen"), col("rejected"))
    )
    measured = parts.withColumn("shared", shared)
    split = measured.select(
        "conv_id",
        "part",
        "trainable",
        _render_messages(F.slice("chosen", 1, col("shared")), template).alias("prompt"),
        *(
            _render_messages(
                F.slice(side, col("shared") + 1, size(side)), template
            ).alias(side)
            for side in _SIDES
        ),
    )
    sections = ("prompt", *_SIDES)
    covers_both = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return split.select(
        "conv_id",
        "part",
        *(array_join(col(name)["text"], "").alias(name) for name in sections),
        *(_mask(col(side)).alias(f"{side}_mask") for side in _SIDES),
        *(size(name).alias(f"n_{name}_turns") for name in sections),
        "trainable",
    ).withColumn("trainable", coalesce("trainable", covers_both))


def _pair_messages(turns: DataFrame) -> DataFrame:
    """Per conversation and part, the ordered messages of each side."""
    entries = (
        sort_array(collect_set(when(col("side") == side, col("entry"))))
        for side in _SIDES
    )
    return turns.groupBy("conv_id", "part").agg(
        *(own["message"].alias(side) for own, side in zip(entries, _SIDES))
    )


def _find_divergence_points(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """For each conversation of several parts, the first part in which its sides differ, and if it is ``trainable``."""
    extents = turns.groupBy("conv_id").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    long = materialize(extents.where("is_long").select("conv_id"), "long-conversations")
    parts = _pair_messages(lookup_join(turns, long, "conv_id", "left_semi"))
    measured = parts.withColumn(
        "shared", _common_prefix_length(col("chosen"), col("rejected"))
    )
    fork = F.min(when(col("chosen") != col("rejected"), col("part")))

    def has_loss(messages: Column) -> Column:
        return exists(
            messages, lambda message: message["role"].isin(list(template.trained_roles))
        )

    def completion_has_loss(side: str) -> Column:
        unshared = F.slice(side, col("shared") + 1, size(side))
        last_with_loss = F.max(when(has_loss(col(side)), col("part")))
        return bool_or(has_loss(unshared)) | coalesce(last_with_loss > fork, lit(False))

    trainable = completion_has_loss("chosen") & completion_has_loss("rejected")
    return materialize(
        measured.groupBy("conv_id").agg(
            fork.alias("fork"), trainable.alias("trainable")
        ),
        "forks",
    )


def _common_prefix_length(first: Column, second: Column) -> Column:
    agreements = zip_with(first, second, lambda one, other: one.eqNullSafe(other))
    return (array_position(concat(agreements, array(lit(False))), False) - 1).cast(
        "int"
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    """Per message: its rendered ``text``, and the ``start`` and ``end`` of the loss in it, null if masked."""

    def defused(text: Column) -> Column:
        for marker in (template.opening, template.closing):
            if len(marker.strip()) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def render(message: Column) -> Column:
        header = concat(
            lit(template.opening), defused(message["role"]), lit(template.after_role)
        )
        closed = concat(header, defused(message["text"]), lit(template.closing))
        is_trained = message["role"].isin(list(template.trained_roles))
        return struct(
            concat(closed, lit(template.separator)).alias("text"),
            when(is_trained, length(header)).alias("start"),
            when(is_trained, length(closed)).alias("end"),
        )

    return transform(messages, render)


def _mask(rendered: Column) -> Column:
    """The loss spans of rendered messages, as places in their concatenation."""

    def add(so_far: Column, message: Column) -> Column:
        span = struct(
            *(
                (so_far["length"] + message[bound]).alias(bound)
                for bound in ("start", "end")
            )
        )
        spans = when(message["start"].isNull(), so_far["spans"]).otherwise(
            concat(so_far["spans"], array(span))
        )
        return struct(
            (so_far["length"] + length(message["text"])).alias("length"),
            spans.alias("spans"),
        )

    nothing = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(rendered, nothing, add)["spans"]
