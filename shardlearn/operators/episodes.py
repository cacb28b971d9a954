"""Compute episodes, step numbers and exploration rates from bitmaps of the step log.

Each agent's log is split into *words* of 64 consecutive ``seq`` values, and each step flag is stored
as one bit of its word. Setting a bit is idempotent, so steps are deduplicated before the shuffle and
a dense log shrinks 64-fold. Running counts over the words use ``with_running_aggregates``, so a long
log is distributed across many tasks.

A words DataFrame has ``agent_id``, ``word`` and bitmaps such as ``logged``, ``terminal`` and
``transition``. An *index* adds ``<bitmap>_before``: the number of set bits in the agent's preceding words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions import bitmaps
from shardlearn.functions.bitmaps import WORD_SHIFT, WORD_SIZE
from shardlearn.operators.ordering import with_running_aggregates
from shardlearn.operators.partitioning import get_shuffle_partitions
from shardlearn.operators.transitions import has_valid_state, is_valid_step, is_terminal
from shardlearn.settings import POLE_BALANCING, AgentSettings
from shardlearn.sources.storage import materialize

# A block has 16,384 words (about a million steps). A span has about four million blocks, and
# the range of seq allows at most that many spans, so every window partition is bounded.
BLOCK_SHIFT = 14
SPAN_SHIFT = 22


def step_word_id() -> Column:
    """Return the ID of the bitmap word that contains a step."""
    return F.shiftright("seq", WORD_SHIFT).alias("word")


def bitmap_agg(condition: Column, offset: int = 0) -> Column:
    """Aggregate the steps matching ``condition`` into a bitmap, shifting each bit position by ``offset``."""
    bit = bitmaps.only(F.col("seq").bitwiseAND(WORD_SIZE - 1) + offset)
    return F.bit_or(F.when(condition, bit).otherwise(0))


def to_bitmap_words(df: DataFrame, **flags: Column) -> DataFrame:
    """Build one bitmap per named boolean expression from rows with ``agent_id`` and ``seq``."""
    return df.groupBy("agent_id", step_word_id()).agg(
        *(bitmap_agg(flag).alias(name) for name, flag in flags.items())
    )


def episode_words(steps: DataFrame) -> DataFrame:
    """Build the ``logged`` and ``terminal`` bitmaps from a raw step log without reading its states."""
    return to_bitmap_words(steps, logged=F.lit(True), terminal=is_terminal())


def step_words(steps: DataFrame, settings: AgentSettings = POLE_BALANCING) -> DataFrame:
    """Build the ``logged``, ``terminal`` and ``transition`` bitmaps from a raw step log."""
    position = F.col("seq").bitwiseAND(WORD_SIZE - 1)
    is_original = F.col("_back") == 0
    terminal = bitmap_agg(is_original & is_terminal())
    has_next = bitmap_agg(
        has_valid_state(settings) & ((position > 0) | ~is_original), offset=-1
    )
    # Replicate each word's first step to the previous word, to flag that word's last step as having a successor.
    exploded = steps.withColumn(
        "_back", F.explode(F.when(position == 0, F.lit([0, 1])).otherwise(F.lit([0])))
    )
    return exploded.groupBy(
        "agent_id", (step_word_id() - F.col("_back")).alias("word")
    ).agg(
        bitmap_agg(is_original).alias("logged"),
        terminal.alias("terminal"),
        bitmap_agg(is_original & is_valid_step(settings))
        .bitwiseAND(terminal.bitwiseOR(has_next))
        .alias("transition"),
    )


def word_block_id() -> Column:
    """Return the ID of the block that contains a word."""
    return F.shiftright("word", BLOCK_SHIFT)


def _materialize_and_partition(words: DataFrame) -> DataFrame:
    """Materialize the words so the log is scanned only once, and repartition them for running counts.

    Adds a ``block`` partition key if any agent has too many words for one window, and a ``span``
    key as well if a log is so sparse that it has too many blocks.
    """
    materialized = materialize(words)
    agent_stats = materialized.groupBy("agent_id").agg(
        F.count("*").alias("n_words"),
        (F.max(word_block_id()) - F.min(word_block_id())).alias("extent"),
    )
    max_sizes = agent_stats.agg(
        F.zeroifnull(F.max("n_words")),
        F.zeroifnull(F.max(F.least("n_words", "extent"))),
    )
    [(max_words, max_blocks)] = max_sizes.collect()
    levels = {}
    if max_blocks > 1 << SPAN_SHIFT:
        levels["span"] = F.shiftright(word_block_id(), SPAN_SHIFT)
    if max_words > 1 << BLOCK_SHIFT:
        levels["block"] = word_block_id()
    return materialized.withColumns(levels).repartition(
        get_shuffle_partitions(words), "agent_id", *levels
    )


def _with_running_aggregates(words: DataFrame, **kwargs) -> DataFrame:
    levels = [level for level in ("span", "block") if level in words.columns]
    return with_running_aggregates(words, ["agent_id"], levels, ["word"], **kwargs)


def index_words(words: DataFrame) -> DataFrame:
    """Add the running count ``<bitmap>_before`` for every bitmap."""
    names = [name for name in words.columns if name not in ("agent_id", "word")]
    return _with_running_aggregates(
        _materialize_and_partition(words),
        sums={f"{name}_before": F.bit_count(name) for name in names},
    )


def step_index(steps: DataFrame, settings: AgentSettings = POLE_BALANCING) -> DataFrame:
    """Build the bitmap index of a raw step log."""
    return index_words(step_words(steps, settings))


def _seq(position: Column) -> Column:
    return F.shiftleft("word", WORD_SHIFT) + position


def _count_before(bitmap: str, position: Column) -> Column:
    return F.col(f"{bitmap}_before") + F.bit_count(
        bitmaps.bits_below(F.col(bitmap), position)
    )


def _count_through(bitmap: str, position: Column) -> Column:
    return F.col(f"{bitmap}_before") + F.bit_count(
        bitmaps.bits_up_to(F.col(bitmap), position)
    )


def _explode_set_bits(words: DataFrame, bitmap: Column) -> DataFrame:
    """Return one row per set bit, with its bit position ``place`` and its ``seq``."""
    exploded = words.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)))
    )
    return exploded.filter(bitmaps.contains(bitmap, F.col("place"))).withColumn(
        "seq", _seq(F.col("place"))
    )


def _current_episode_bits(position: Column) -> Column:
    """Return a bitmap of the word's steps after the previous terminal step, up to and including ``position``."""
    steps = bitmaps.bits_up_to(F.col("logged"), position)
    prior_ends = bitmaps.bits_below(F.col("terminal"), position)
    since_last_end = bitmaps.bits_from(steps, bitmaps.highest_set_bit(prior_ends) + 1)
    return F.when(prior_ends == 0, steps).otherwise(since_last_end)


def episode_table(index: DataFrame) -> DataFrame:
    """Return one row per agent and ``episode``, with ``first_seq``, ``last_seq``, ``score`` and ``finished``.

    The score is the number of steps minus 1, not a sum of rewards. If the index has the matching bitmaps,
    ``transition_count`` and ``replay_count`` hold the agent's cumulative counts at the end of the episode.
    """
    bitmap_names = [name for name in ("transition", "replay") if name in index.columns]
    position, segment = F.col("place"), F.col("piece")
    # An episode has one segment per word it overlaps, ending at a terminal step or the word boundary.
    segment_ends = F.col("terminal").bitwiseOR(bitmaps.only(F.lit(WORD_SIZE - 1)))
    segments = (
        _explode_set_bits(index, segment_ends)
        .withColumn("piece", _current_episode_bits(position))
        .filter(segment != 0)
    )
    return segments.groupBy(
        "agent_id", _count_before("terminal", position).alias("episode")
    ).agg(
        F.min(_seq(bitmaps.lowest_set_bit(segment))).alias("first_seq"),
        F.max(_seq(bitmaps.highest_set_bit(segment))).alias("last_seq"),
        (F.sum(F.bit_count(segment)) - 1).alias("score"),
        F.bool_or(bitmaps.contains(F.col("terminal"), position)).alias("finished"),
        *(
            F.max(_count_through(name, position)).alias(f"{name}_count")
            for name in bitmap_names
        ),
    )


def step_numbers(index: DataFrame) -> DataFrame:
    """Return each step's ``episode`` and its ``step`` number within that episode, both zero-based."""
    position = F.col("place")
    terminal = F.col("terminal")

    def count_finished_steps(terminal_bits: Column) -> Column:
        return F.when(
            terminal_bits != 0,
            _count_through("logged", bitmaps.highest_set_bit(terminal_bits)),
        )

    index = _with_running_aggregates(
        index, maxima={"closed_before": count_finished_steps(terminal)}
    )
    episode_offset = F.coalesce(
        count_finished_steps(bitmaps.bits_below(terminal, position)),
        "closed_before",
        F.lit(0),
    )
    return _explode_set_bits(index, F.col("logged")).select(
        "agent_id",
        "seq",
        _count_before("terminal", position).alias("episode"),
        (_count_before("logged", position) - episode_offset).alias("step"),
    )


def transition_numbers(index: DataFrame) -> DataFrame:
    """Return each transition's ``ordinal``: its zero-based position among the agent's transitions."""
    ordinal = _count_before("transition", F.col("place"))
    return _explode_set_bits(index, F.col("transition")).select(
        "agent_id", "seq", ordinal.alias("ordinal")
    )


def get_latest_transitions(words: DataFrame, n: int) -> DataFrame:
    """Return each agent's latest ``n`` transitions by ``seq``; ``recency`` is 0 for the most recent."""
    with_counts = _with_running_aggregates(
        _materialize_and_partition(words),
        sums={"later": F.bit_count("transition")},
        descending=True,
    )
    transition = F.col("transition")
    recency = (
        F.col("later") + F.bit_count(bitmaps.bits_from(transition, F.col("place"))) - 1
    )
    candidates = _explode_set_bits(with_counts.filter(F.col("later") < n), transition)
    return candidates.select("agent_id", "seq", recency.alias("recency")).filter(
        F.col("recency") < n
    )


def epsilon_after(n_replays: Column, settings: AgentSettings) -> Column:
    """Return the decayed exploration rate after ``n_replays`` replays."""
    n_decays = F.least(n_replays, F.lit(settings.max_decays))
    return settings.epsilon_start * F.pow(settings.epsilon_decay, n_decays)


def _with_replays(index: DataFrame, settings: AgentSettings) -> DataFrame:
    """Add and index the ``replay`` bitmap: terminal steps at which the agent has over ``replay_size`` transitions."""
    n_remaining = settings.replay_size - F.col("transition_before")
    threshold_position = F.get(
        bitmaps.set_bit_positions(F.col("transition")), n_remaining.cast("int")
    )
    replay = (
        F.when(n_remaining < 0, F.col("terminal"))
        .when(
            n_remaining < F.bit_count("transition"),
            bitmaps.bits_from(F.col("terminal"), threshold_position),
        )
        .otherwise(0)
    )
    return _with_running_aggregates(
        index.withColumn("replay", replay),
        sums={"replay_before": F.bit_count("replay")},
    )


def epsilon_schedule(
    steps: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Return the ``episode_table`` with each episode's prior replay count ``replays_before`` and its ``epsilon``."""
    has_replay = F.col("finished") & (F.col("transition_count") > settings.replay_size)
    replays_before = F.col("replay_count") - has_replay.cast("int")
    return episode_table(
        _with_replays(step_index(steps, settings), settings)
    ).withColumns(
        {
            "replays_before": replays_before,
            "epsilon": epsilon_after(replays_before, settings),
        }
    )


def episode_scores(
    steps: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Return the ``score``, ``last_seq`` and ``epsilon`` of every finished episode."""
    finished = epsilon_schedule(steps, settings).filter("finished")
    return finished.select("agent_id", "episode", "score", "last_seq", "epsilon")


def step_epsilons(
    steps: DataFrame, settings: AgentSettings = POLE_BALANCING
) -> DataFrame:
    """Return the ``epsilon`` in effect at each step."""
    epsilon = epsilon_after(_count_before("replay", F.col("place")), settings)
    index = _with_replays(step_index(steps, settings), settings)
    return _explode_set_bits(index, F.col("logged")).select(
        "agent_id", "seq", epsilon.alias("epsilon")
    )
