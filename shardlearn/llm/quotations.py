"""Reconstruct reply-ordered dialogues from threads with quoted replies, stripping the quoted text.

Messages have ``conv_id``, ``turn``, ``role`` and ``text`` columns. A line starting with n ``>`` signs is a
level-n quote, except inside fenced code. A message's parent is the one that first wrote the text it quotes.
Only built-in Spark expressions are used, and no step holds an entire thread in memory.

Null text is treated as empty, null roles become ``unknown`` and null turns sort last. Messages with a null
``conv_id`` are dropped. Duplicate rows are removed, while distinct messages with the same turn are all
kept and ordered by hash. Long texts are not truncated, and empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.frames import checkpoint_and_reset_stats, repartition_if_small
from shardlearn.operators.ordering import with_rank

_FENCED_CODE = r"^```[\s\S]*?^```"
_QUOTE_PREFIX = r"^[ \t]*>[> \t]*"
_ATTRIBUTION = r"^.*\b(?:wrote|writes|said):[ \t]*\n+(?=[ \t]*>)"
_MESSAGE_KEY = ["conv_id", "message"]
_MESSAGES_PER_BLOCK = 128


def strip_quoted_text(text: Column) -> Column:
    """Remove quoted lines and the attribution lines that introduce them, such as "Kim wrote:"."""
    unquoted = F.regexp_replace(
        text, rf"(?md)({_FENCED_CODE})|{_QUOTE_PREFIX}.*\n*|{_ATTRIBUTION}", "$1"
    )
    return F.btrim(unquoted, F.lit(" \t\n"))


def extract_quoted_passages(text: Column) -> Column:
    """Extract each quoted block's ``level`` and ``passages`` (structs of ``passage`` hash and length ``n_chars``)."""
    prose = F.regexp_replace(text, rf"(?md){_FENCED_CODE}", "")
    # A block is a run of consecutive lines with the same quote prefix.
    blocks = F.regexp_extract_all(
        prose, F.lit(r"(?md)^([ \t]*>(?:[> \t]*>)?+).*(?:\n\1(?![ \t]*>).*)*+"), 0
    )

    def fingerprint_passage(passage: Column) -> Column:
        return F.struct(
            F.xxhash64(passage).alias("passage"), F.length(passage).alias("n_chars")
        )

    def parse_block(block: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(block, _QUOTE_PREFIX, 0), F.lit(">"))
        passages = _passages(F.regexp_replace(block, f"(?md){_QUOTE_PREFIX}", ""))
        return F.struct(
            level.alias("level"),
            F.transform(passages, fingerprint_passage).alias("passages"),
        )

    return F.transform(blocks, parse_block)


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to its parent and dialogue, and strip the quotes from its ``text``.

    ``message`` is the zero-based index within the thread, ordered by turn. ``parent`` is the message being
    replied to, chosen from the earlier quoted messages by lowest ``quote_level``, then most quoted text,
    then recency. A message that quotes none of them replies to the previous message and has a null level.
    The first reply to a message continues its ``dialogue`` at the next ``position``. Each later reply
    starts a new dialogue, identified by the index of its first message.
    """
    cleaned = _clean_messages(messages)
    passage_hashes = F.transform(
        _passages(strip_quoted_text(F.col("text"))), lambda passage: F.xxhash64(passage)
    )
    parsed = cleaned.select(
        "conv_id",
        "turn",
        "digest",
        passage_hashes.alias("written"),
        extract_quoted_passages(F.col("text")).alias("quoted"),
    ).dropDuplicates(["conv_id", "turn", "digest"])
    ranked = checkpoint_and_reset_stats(
        with_rank(parsed, ["conv_id"], [F.asc_nulls_last("turn"), "digest"], "message")
    )

    previous = F.when(F.col("message") > 0, F.col("message") - 1)
    with_parents = ranked.join(_find_quoted_parents(ranked), _MESSAGE_KEY, "left")
    links = checkpoint_and_reset_stats(
        with_parents.select(
            *_MESSAGE_KEY,
            "digest",
            F.coalesce("original", previous).alias("parent"),
            "quote_level",
        )
    )
    bodies = cleaned.withColumn(
        "text", strip_quoted_text(F.col("text"))
    ).dropDuplicates(["conv_id", "digest"])
    with_dialogues = bodies.join(
        links.join(_assign_dialogues(links), _MESSAGE_KEY), ["conv_id", "digest"]
    )
    return with_dialogues.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "message",
        "parent",
        "quote_level",
        "dialogue",
        "position",
    )


def format_dialogues(messages: DataFrame, part_size: int = 256) -> DataFrame:
    """Format the dialogues from ``link_replies`` as chat transcripts, in parts of at most ``part_size`` messages.

    Each row has ``conv_id``, ``dialogue``, ``part``, ``answers`` (the parent of its first message), ``turns``
    in reply order, ``n_quoting`` (the number of messages linked by a quote) and ``text``. Each message is
    rendered as ``<|role|>``, a newline, its body and ``<|end|>``. A literal ``<|`` is escaped as ``< |``.
    """
    role, body = (
        F.replace(F.col(name), F.lit("<|"), F.lit("< |")) for name in ("role", "text")
    )
    entry = F.struct(
        "position",
        "turn",
        F.format_string("<|%s|>\n%s<|end|>", role, body).alias("text"),
    )
    parts = link_replies(messages).groupBy(
        "conv_id", "dialogue", F.expr(f"position div {part_size:d}").alias("part")
    )
    aggregated = parts.agg(
        F.min_by("parent", "position").alias("answers"),
        F.count("quote_level").alias("n_quoting"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    turns = F.col("entries.turn").alias("turns")
    text = F.array_join("entries.text", "\n").alias("text")
    return aggregated.select(
        "conv_id", "dialogue", "part", "answers", turns, "n_quoting", text
    )


def _clean_messages(messages: DataFrame) -> DataFrame:
    """Drop rows without a ``conv_id``, normalize role and text, and add a ``digest`` hash for deduplication."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")), r"\r\n?", "\n"
    )
    valid_messages = repartition_if_small(
        messages.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    )
    return valid_messages.withColumns({"role": role, "text": text}).withColumn(
        "digest", F.xxhash64("turn", "role", "text")
    )


def _passages(text: Column) -> Column:
    """Split text into distinct lines and sentences, normalized to lowercase letters and digits.

    Sentences still match after a quote is rewrapped, and lines match when there is no punctuation.
    """
    passages = F.concat(F.split(text, r"\n"), F.split(text, r"[.!?]\s|\n[ \t]*\n"))
    normalized = F.transform(
        passages,
        lambda passage: F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", ""),
    )
    return F.array_remove(F.array_distinct(normalized), "")


def _find_quoted_parents(ranked: DataFrame) -> DataFrame:
    """Return each quoting message's parent (``original``) and the ``quote_level`` at which it is quoted."""
    authored_passages = ranked.select(
        *_MESSAGE_KEY, F.explode("written").alias("passage")
    )
    originals = checkpoint_and_reset_stats(
        authored_passages.groupBy("conv_id", "passage").agg(
            F.min("message").alias("original")
        )
    )
    quotes = ranked.select(*_MESSAGE_KEY, F.inline("quoted")).select(
        *_MESSAGE_KEY, "level", F.inline("passages")
    )
    matches = quotes.join(originals.hint("merge"), ["conv_id", "passage"]).filter(
        "original < message"
    )
    candidates = matches.groupBy(*_MESSAGE_KEY, "original", "level").agg(
        F.sum("n_chars").alias("n_chars")
    )
    best_parent = F.max_by("original", F.struct(-F.col("level"), "n_chars", "original"))
    return candidates.groupBy(*_MESSAGE_KEY).agg(
        best_parent.alias("original"), F.min("level").alias("quote_level")
    )


def _assign_dialogues(links: DataFrame) -> DataFrame:
    """Assign each message a ``dialogue`` and ``position`` using pointer jumping.

    Each message points to the ancestor ``position`` steps back in its dialogue. Pointers within a block of
    consecutive messages are resolved in one pass. Each cross-block pointer is then replaced by its target's
    pointer, doubling the number of blocks covered per iteration, until it reaches the dialogue's root.
    """
    replies_by_parent = links.filter("parent is not null").groupBy("conv_id", "parent")
    dialogue_links = links.select(*_MESSAGE_KEY).join(
        replies_by_parent.agg(F.min("message").alias("message")), _MESSAGE_KEY, "left"
    )
    block_start = F.col("message") - F.col("message") % _MESSAGES_PER_BLOCK
    sorted_entries = F.sort_array(F.collect_list(F.struct("message", "parent")))

    def append_pointer(acc: Column, entry: Column) -> Column:
        parent = entry["parent"]
        parent_pointer = F.get(
            acc, F.greatest(parent - F.col("first"), F.lit(-1)).cast("int")
        )
        pointer = F.struct(
            entry["message"].alias("message"),
            F.coalesce(parent_pointer["dialogue"], parent, entry["message"]).alias(
                "dialogue"
            ),
            (
                F.zeroifnull(parent_pointer["position"])
                + parent.isNotNull().cast("int")
            ).alias("position"),
            F.coalesce(parent_pointer["done"], parent.isNull()).alias("done"),
        )
        return F.array_append(acc, pointer)

    empty_pointers = F.array().cast(
        "array<struct<message: bigint, dialogue: bigint, position: bigint, done: boolean>>"
    )
    blocks = dialogue_links.groupBy("conv_id", block_start.alias("first")).agg(
        sorted_entries.alias("entries")
    )
    pointers = checkpoint_and_reset_stats(
        blocks.select(
            "conv_id", F.inline(F.aggregate("entries", empty_pointers, append_pointer))
        )
    )
    resolved = pointers.filter("done")
    while not (unresolved := pointers.filter("not done")).isEmpty():
        targets = resolved.union(unresolved).toDF(
            "conv_id", "dialogue", "further", "distance", "arrived"
        )
        joined = unresolved.join(targets, ["conv_id", "dialogue"])
        pointers = checkpoint_and_reset_stats(
            joined.selectExpr(
                *_MESSAGE_KEY,
                "further as dialogue",
                "position + distance as position",
                "arrived as done",
            )
        )
        resolved = resolved.union(pointers.filter("done"))
    return resolved.drop("done")
