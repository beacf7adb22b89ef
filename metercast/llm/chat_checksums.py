"""Round-trip checksums of formatted conversations, used to verify that formatting is lossless."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from metercast.llm.chat import (
    TURNS_PER_CHUNK,
    format_conversations,
    chunk_index,
    extract_loss_texts,
    parse_turns,
)
from metercast.operators.skew import skew_aware_join


def _format_transcript_line(turn: Column) -> Column:
    return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))


def _hash_if(condition: Column, text: Column) -> Column:
    return when(condition, sha2(text, 256)).otherwise(text)


def conversation_checksums(
    messages: DataFrame, turns_per_piece: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Format the messages, parse them back, and return one row of checksums per conversation.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of all ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` characters under the loss mask, and ``formatted_chars`` is the length of the formatted
    text. Nulls, ties, duplicates, other columns and empty input are handled as in :func:`format_conversations`.

    Single-chunk conversations are hashed in the task that formats them. Partial SHA-256 digests cannot be merged, so
    the text of longer conversations, and only those, is shuffled again and must fit in a single task.
    """
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    chunk = chunk_index(turns_per_piece)
    is_split = (F.min(chunk) < F.max(chunk)) | (count("*") > turns_per_piece)
    split_conversations = (
        messages.groupBy(conversation_key)
        .agg(is_split.alias("is_cut"))
        .filter("is_cut")
    )

    formatted_df = format_conversations(messages, turns_per_piece=turns_per_piece)
    parsed_df = formatted_df.withColumn("turns", parse_turns(col("text"))).select(
        conversation_key,
        struct("piece", "section").alias("piece"),
        size("turns").alias("n_turns"),
        length("text").alias("formatted_chars"),
        array_join(transform("turns", _format_transcript_line), "").alias("transcript"),
        array_join(extract_loss_texts(col("text"), col("loss_spans")), "").alias(
            "loss"
        ),
    )
    chunks = (
        skew_aware_join(
            parsed_df, split_conversations, ["conversation"], ["piece"], "left"
        )
        .withColumn("loss_chars", length("loss"))
        .withColumns(
            {
                name: _hash_if(col("is_cut").isNull(), col(name))
                for name in ("transcript", "loss")
            }
        )
    )
    conversations = chunks.groupBy("conversation").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        ],
        sort_array(collect_list(struct("piece", "transcript", "loss"))).alias("pieces"),
    )
    is_split = size("pieces") > 1
    return conversations.select(
        "conversation.conv_id",
        "n_turns",
        _hash_if(is_split, array_join("pieces.transcript", "")).alias("turns_sha256"),
        "loss_chars",
        _hash_if(is_split, array_join("pieces.loss", "")).alias("loss_sha256"),
        "formatted_chars",
    )
