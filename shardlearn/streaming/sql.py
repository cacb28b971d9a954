"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from shardlearn.plans.agents.sql import EPISODES, TRANSITIONS, VALID_TRANSITIONS
from shardlearn.plans.bank.sql import (
    CSV_TYPED_INGEST,
    CURRENT_PREDICTIONS,
    IS_COMPLETE,
    moments,
)
from shardlearn.plans.digits.sql import SCORED_EXAMPLES
from shardlearn.plans.runs.sql import EVALUABLE_SCORES, MERGED_WORKER_WEIGHTS
from shardlearn.plans.sql import clip_score_sql

FILE_COUNTS = f"""
    SELECT file_id, count(line_no) AS n_lines, count(*) FILTER (is_record) AS n_records,
           count(*) FILTER (NOT is_record) AS n_rejected, count(*) FILTER ({IS_COMPLETE}) AS n_complete
    FROM (SELECT DISTINCT file_id FROM bank_csv_lines) LEFT JOIN ({CSV_TYPED_INGEST}) USING (file_id)
    GROUP BY file_id
"""

FEATURE_STATISTICS = f"SELECT column_name, n, stddev, kurtosis, needs_scaling FROM {moments('bank_contacts')}"

PROSPECT_PREDICTIONS = (
    f"SELECT id, updated_at, score_yes, prediction FROM ({CURRENT_PREDICTIONS})"
)

DIGIT_CONFUSION_COUNTS = f"SELECT split, label, prediction, count(*) AS n FROM ({SCORED_EXAMPLES}) GROUP BY ALL"

SHAPED_TRANSITIONS = f"""
    SELECT agent_id, seq, state, action, if(done, -10, reward) AS reward, next_state, done FROM ({TRANSITIONS})
"""

REPLAY_MEMORIES = f"""
    SELECT agent_id, seq, action, reward, done FROM ({VALID_TRANSITIONS})
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY seq DESC) <= 2000
"""

FINISHED_EPISODES = (
    f"SELECT agent_id, last_seq, first_seq, score FROM ({EPISODES}) WHERE finished"
)

RUN_METRICS = f"""
    SELECT run_id, split, count(*) AS n, avg((label = prediction)::DOUBLE) AS accuracy,
           avg(-ln({clip_score_sql("scores[label + 1]")})) AS loss
    FROM ({EVALUABLE_SCORES}) GROUP BY run_id, split
"""

LATEST_MERGED_WEIGHTS = f"""
    SELECT run_id, pos, epoch, n_workers, value FROM ({MERGED_WORKER_WEIGHTS})
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
"""
