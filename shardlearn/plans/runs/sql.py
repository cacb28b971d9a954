"""DuckDB reference queries for the jobs on logged scores and worker weights."""

from shardlearn.plans.sql import (
    Q_NETWORK_BLOCKS,
    argmax,
    clip_score_sql,
    valid_vector_sql,
)

_VALIDATED_SCORES = f"""(
    SELECT run_id, example_id, split, label::BIGINT AS label, scores::DOUBLE[] AS scores,
           {valid_vector_sql("scores", "n_classes")} AS valid, if(valid, {argmax("scores")}, NULL) AS prediction,
           coalesce(valid AND label >= 0 AND label < n_classes, false) AS gradable
    FROM (SELECT DISTINCT * FROM score_log))"""

EVALUABLE_SCORES = f"SELECT * FROM {_VALIDATED_SCORES} WHERE gradable"

PREDICTED_CLASSES = f"""
    SELECT run_id, example_id, prediction, if(valid, list_max(scores), NULL) AS top_score FROM {_VALIDATED_SCORES}
"""

LOSS_BY_RUN = f"""
    SELECT run_id, split, count(*) AS n,
           avg(-ln({clip_score_sql("scores[label + 1]")})) AS categorical_loss,
           avg(list_avg(list_transform(
               scores, lambda s, i: -ln(if(i = label + 1, {clip_score_sql("s")}, 1 - {clip_score_sql("s")}))))) AS binary_loss,
           avg(list_avg(list_transform(scores, lambda s, i: (s - (i = label + 1)::DOUBLE) ** 2))) AS squared_loss
    FROM ({EVALUABLE_SCORES}) GROUP BY run_id, split
"""

ACCURACY_BY_RUN = f"""
    SELECT run_id, split, count(*) FILTER (gradable) AS n, count(*) - n AS n_skipped,
           count(*) FILTER (gradable AND label = prediction) AS n_correct, n_correct / nullif(n, 0) AS accuracy
    FROM {_VALIDATED_SCORES} GROUP BY run_id, split
"""

CLASS_PRECISION_RECALL = f"""
    SELECT run_id, split, class_id, count(*) FILTER (label = class_id) AS n_true,
           count(*) FILTER (prediction = class_id) AS n_predicted, count(*) FILTER (label = prediction) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_true, 0) AS recall
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_id FROM ({EVALUABLE_SCORES}))
    GROUP BY run_id, split, class_id
"""

CONFUSION_MATRIX = f"""
    WITH cells AS (SELECT run_id, split, label, prediction, count(*) AS n FROM ({EVALUABLE_SCORES}) GROUP BY ALL),
    predicted AS (SELECT DISTINCT run_id, split, prediction FROM cells)
    SELECT cells.run_id, cells.split, label, predicted.prediction,
           sum(if(cells.prediction = predicted.prediction, n, 0))::BIGINT AS n
    FROM cells JOIN predicted ON cells.run_id = predicted.run_id AND cells.split IS NOT DISTINCT FROM predicted.split
    GROUP BY ALL
"""

MERGED_WORKER_WEIGHTS = f"""
    WITH counted AS (
        SELECT DISTINCT ON (run_id, epoch, worker) * FROM worker_weights
        WHERE n_rows > 0 AND {valid_vector_sql("params", 770)} ORDER BY sent_at DESC)
    SELECT run_id, epoch::BIGINT AS epoch, pos, sum(n_rows * weight::DOUBLE) / sum(n_rows) AS value,
           count(*) AS n_workers, sum(n_rows)::BIGINT AS total_rows
    FROM (SELECT run_id, epoch, n_rows, unnest(range(770)) AS pos, unnest(params) AS weight FROM counted)
    GROUP BY ALL
"""

SAVED_CHECKPOINTS = f"""
    SELECT run_id, epoch, layer::BIGINT AS layer, param, pos - start AS pos, value
    FROM ({MERGED_WORKER_WEIGHTS}) JOIN {Q_NETWORK_BLOCKS} ON pos >= start AND pos < start + size
    WHERE epoch % 50 = 0
"""
