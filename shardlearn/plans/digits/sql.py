"""DuckDB reference queries for the digit jobs."""

from shardlearn.plans.sql import argmax, clip_score_sql, forward, saved_layers_sql

IMAGE_SHAPE_VALIDATION = """
    SELECT image_id, len(pixels) AS n_rows, len(flatten(pixels)) AS n_values,
           CASE WHEN pixels IS NULL THEN 'missing'
                WHEN n_rows <> 28 OR len(list_filter(pixels, lambda row: len(row) = 28)) <> 28 THEN 'bad_shape'
                WHEN len(list_filter(flatten(pixels), lambda p: p BETWEEN 0 AND 255)) <> 784 THEN 'bad_value'
                ELSE 'ok' END AS verdict
    FROM digit_images
"""

_LABELS = "(SELECT DISTINCT image_id, label::BIGINT AS label FROM digit_labels)"
_VALID_LABELS = f"(SELECT * FROM {_LABELS} WHERE label BETWEEN 0 AND 9)"

_VALID_IMAGES = f"""(
    SELECT image_id, split, list_transform(flatten(pixels), lambda p: p / 255) AS features
    FROM digit_images JOIN ({IMAGE_SHAPE_VALIDATION}) USING (image_id) WHERE verdict = 'ok')"""

_SCORED_IMAGES = f"""(
    WITH images AS MATERIALIZED {_VALID_IMAGES},
    powers AS MATERIALIZED ({forward(f"images, ({saved_layers_sql('digits')})", "features", "e", "exp({})")})
    SELECT image_id, split, list_transform(e, lambda x: x / list_sum(e)) AS scores, {argmax("e")} AS prediction
    FROM powers)"""

SCORED_EXAMPLES = f"SELECT * FROM {_SCORED_IMAGES} JOIN {_VALID_LABELS} USING (image_id) WHERE split IN ('train', 'test')"

IMAGE_LABEL_PAIRING = f"""
    SELECT image_id, split, label,
           CASE WHEN images.image_id IS NULL THEN 'no_image' WHEN labels.image_id IS NULL THEN 'no_label'
                WHEN label BETWEEN 0 AND 9 THEN 'paired' ELSE 'bad_label' END AS status
    FROM digit_images AS images FULL JOIN {_LABELS} AS labels USING (image_id)
"""

DIGIT_DATASET_SHAPE = f"""
    SELECT split, count(*) AS n_images, count(label) AS n_labeled, count(DISTINCT label) AS n_classes
    FROM digit_images LEFT JOIN {_VALID_LABELS} USING (image_id) GROUP BY split
"""

DIGIT_EXAMPLE_TABLE = f"""
    SELECT image_id, split, label, features::FLOAT[] AS features,
           list_transform(range(10), lambda digit: (digit = label)::FLOAT) AS target
    FROM {_VALID_IMAGES} JOIN {_VALID_LABELS} USING (image_id) WHERE split IN ('train', 'test')
"""

DIGIT_CLASS_SCORES = f"""
    SELECT image_id, digit, score, digit = prediction AS predicted
    FROM (SELECT *, unnest(range(10)) AS digit, unnest(scores) AS score FROM {_SCORED_IMAGES})
"""

DIGIT_MODEL_EVALUATION = f"""
    SELECT split, count(*) AS n, count(*) FILTER (label = prediction) AS n_correct,
           avg(-ln({clip_score_sql("scores[label + 1]")})) AS loss, n_correct / n AS accuracy
    FROM ({SCORED_EXAMPLES}) GROUP BY split
"""

DIGIT_CONFUSION_TABLE = f"""
    SELECT split, label, {", ".join(f"count(*) FILTER (prediction = {n}) AS predicted_{n}" for n in range(10))}
    FROM ({SCORED_EXAMPLES}) GROUP BY split, label
"""
