"""DuckDB reference queries for the expected output of the agent jobs."""

from shardlearn.plans.sql import (
    Q_NETWORK_BLOCKS,
    forward,
    saved_layers_sql,
    valid_vector_sql,
)

_IS_VALID_STEP = (
    f"{valid_vector_sql('state', 4)} AND action IN (0, 1) AND isfinite(reward)"
)

STEPS = f"""
    WITH steps AS (
        SELECT DISTINCT agent_id, seq, state, action::BIGINT AS action, reward, done IS TRUE AS done, logged_at
        FROM agent_steps),
    paired AS (
        SELECT *, count(*) FILTER (done) OVER log - done::BIGINT AS episode,
               CASE WHEN NOT done AND lead(seq) OVER log - 1 = seq THEN lead(state) OVER log END AS next_state
        FROM steps WINDOW log AS (PARTITION BY agent_id ORDER BY seq))
    SELECT *, row_number() OVER (PARTITION BY agent_id, episode ORDER BY seq) - 1 AS step,
           ({_IS_VALID_STEP} AND (done OR {valid_vector_sql("next_state", 4)})) IS TRUE AS is_transition
    FROM paired
"""

VALID_TRANSITIONS = f"""
    SELECT DISTINCT agent_id, seq, state, action::BIGINT AS action, if(done, -10, reward) AS reward,
           if(done, NULL, next_state) AS next_state, done IS TRUE AS done
    FROM replay_transitions WHERE {_IS_VALID_STEP} AND (done OR {valid_vector_sql("next_state", 4)})
"""

EPISODES = f"""
    WITH episodes AS (
        SELECT agent_id, episode, count(*) - 1 AS score, min(seq) AS first_seq, max(seq) AS last_seq,
               bool_or(done) AS finished,
               sum(count(*) FILTER (is_transition)) OVER (PARTITION BY agent_id ORDER BY episode) AS n_transitions
        FROM ({STEPS}) GROUP BY agent_id, episode)
    SELECT *, count(*) FILTER (n_transitions > 32) OVER earlier AS replays_before,
           0.995::DOUBLE ** least(replays_before, 919) AS epsilon
    FROM episodes
    WINDOW earlier AS (PARTITION BY agent_id ORDER BY episode ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_VALID_CHECKPOINTS = f"(SELECT DISTINCT * FROM agent_checkpoints WHERE {valid_vector_sql('params', 770)})"
LATEST_CHECKPOINTS = f"SELECT DISTINCT ON (agent_id) * FROM {_VALID_CHECKPOINTS} ORDER BY episode DESC, saved_at DESC"

# Unpack a checkpoint's parameters into the same layer columns as saved_layers_sql.
_CHECKPOINT_LAYERS = ", ".join(
    f"list_transform(range({n_out}), lambda j: params[{start} + j + 1:{end}:{n_out}]::DOUBLE[]) AS w{layer}, "
    f"params[{end} + 1:{end + n_out}]::DOUBLE[] AS b{layer}"
    for layer, (start, end, n_out) in enumerate(
        [(0, 96, 24), (120, 696, 24), (720, 768, 2)]
    )
)


def _with_targets(transitions: str) -> str:
    """Build a query that adds ``q``, ``best_next_q`` and ``target`` to transitions joined with network layers."""
    scored_sql = forward(
        f"({forward('given', 'state', 'q')})", "coalesce(next_state, state)", "next_q"
    )
    return f"""
        WITH given AS MATERIALIZED (SELECT * FROM {transitions})
        SELECT *, if(done, NULL, list_max(next_q)) AS best_next_q, if(done, -10, reward + 0.95 * best_next_q) AS target
        FROM ({scored_sql})"""


_SHARED_TARGETS = _with_targets(
    f"({VALID_TRANSITIONS}), ({saved_layers_sql('control')})"
)

STATE_WIDTHS = """
    SELECT agent_id, count(*) AS n_steps, count(*) - count(width) AS n_missing, min(width) AS min_width,
           max(width) AS max_width, min_width IS DISTINCT FROM max_width AS ragged
    FROM (SELECT DISTINCT agent_id, seq, len(state) AS width FROM agent_steps) GROUP BY agent_id
"""

TRANSITIONS = f"""
    SELECT agent_id, seq, episode, step, state, action, reward, next_state, done FROM ({STEPS}) WHERE is_transition
"""

TERMINAL_REWARD_SHAPING = (
    f"SELECT agent_id, seq, done, reward FROM ({VALID_TRANSITIONS})"
)

REPLAY_WINDOW = f"""
    SELECT agent_id, seq, row_number() OVER (PARTITION BY agent_id ORDER BY seq DESC) - 1 AS recency, action,
           if(done, -10, reward) AS reward, done
    FROM ({TRANSITIONS}) QUALIFY recency < 2000
"""

EPSILON_SCHEDULE = (
    f"SELECT agent_id, episode, replays_before, epsilon FROM ({EPISODES})"
)

EPISODE_SCORES = f"SELECT agent_id, episode, score, last_seq, epsilon FROM ({EPISODES}) WHERE finished"

GREEDY_ACTIONS = f"""
    WITH steps AS MATERIALIZED (SELECT DISTINCT agent_id, seq, state FROM agent_steps WHERE {valid_vector_sql("state", 4)})
    SELECT agent_id, seq, q[1] AS q0, q[2] AS q1, (q1 > q0)::BIGINT AS greedy_action
    FROM ({forward(f"steps, ({saved_layers_sql('control')})", "state", "q")})
"""

BELLMAN_TARGETS = f"SELECT agent_id, seq, best_next_q, target FROM ({_SHARED_TARGETS})"

Q_TARGET_VECTORS = f"""
    SELECT agent_id, seq, action, if(action = 0, target, q[1]) AS target0, if(action = 1, target, q[2]) AS target1
    FROM ({_SHARED_TARGETS})
"""

LATEST_CHECKPOINT_WEIGHTS = f"""
    SELECT agent_id, layer::BIGINT AS layer, param, unnest(range(size)) AS pos, episode,
           unnest(params[start + 1:start + size])::DOUBLE AS value
    FROM ({LATEST_CHECKPOINTS}), {Q_NETWORK_BLOCKS}
"""

AGENT_POLICY_AGREEMENT = f"""
    WITH steps AS MATERIALIZED (
        SELECT DISTINCT agent_id, seq, state, action FROM agent_steps
        WHERE {valid_vector_sql("state", 4)} AND action IN (0, 1)),
    networks AS (SELECT agent_id, episode, {_CHECKPOINT_LAYERS} FROM ({LATEST_CHECKPOINTS}))
    SELECT agent_id, episode, count(*) AS n_steps, count(*) FILTER (action = (q[2] > q[1])::INTEGER) AS n_agree,
           n_agree / n_steps AS agreement, avg(list_max(q)) AS mean_best_q
    FROM ({forward("steps JOIN networks USING (agent_id)", "state", "q")}) GROUP BY agent_id, episode
"""

_TRANSITIONS_AS_OF = f"""(
    SELECT steps.*, networks.* EXCLUDE (agent_id, episode)
    FROM (SELECT * EXCLUDE (episode) FROM ({STEPS}) WHERE is_transition) AS steps
    ASOF JOIN networks ON steps.agent_id = networks.agent_id AND logged_at >= saved_at)"""

CHECKPOINT_BELLMAN_ERROR = f"""
    WITH networks AS MATERIALIZED (SELECT agent_id, episode, saved_at, {_CHECKPOINT_LAYERS} FROM {_VALID_CHECKPOINTS})
    SELECT agent_id, saved_at, episode, count(seq) AS n_transitions,
           avg((q[action + 1] - target) ** 2) AS mean_squared_error
    FROM networks LEFT JOIN ({_with_targets(_TRANSITIONS_AS_OF)}) USING (agent_id, saved_at)
    GROUP BY agent_id, saved_at, episode
"""
