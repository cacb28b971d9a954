"""Compare every job that can be expressed in SQL against its reference query."""

import pytest

from shardlearn.plans.agents import experience, learning, policy
from shardlearn.plans.agents import sql as agent_sql
from shardlearn.plans.bank import features, ingest, profile
from shardlearn.plans.bank import scoring as bank_scoring
from shardlearn.plans.bank import sql as bank_sql
from shardlearn.plans.digits import examples
from shardlearn.plans.digits import scoring as digit_scoring
from shardlearn.plans.digits import sql as digit_sql
from shardlearn.plans.runs import scores, weights
from shardlearn.plans.runs import sql as run_sql
from tests.support import assert_same_rows, run_duckdb_query

DEFINITIONS = {
    ingest.csv_typed_ingest: bank_sql.CSV_TYPED_INGEST,
    ingest.csv_schema_inference: bank_sql.CSV_SCHEMA_INFERENCE,
    profile.record_preview: bank_sql.RECORD_PREVIEW,
    profile.integer_feature_columns: bank_sql.INTEGER_FEATURE_COLUMNS,
    profile.kurtosis_profile: bank_sql.KURTOSIS_PROFILE,
    profile.features_to_scale: bank_sql.FEATURES_TO_SCALE,
    profile.network_sizing: bank_sql.NETWORK_SIZING,
    features.category_vocabulary: bank_sql.CATEGORY_VOCABULARY,
    features.one_hot_categories: bank_sql.ONE_HOT_CATEGORIES,
    features.label_indexing: bank_sql.LABEL_INDEXING,
    features.standard_scaling: bank_sql.STANDARD_SCALING,
    features.feature_slot_layout: bank_sql.FEATURE_SLOT_LAYOUT,
    features.deposit_feature_table_job: bank_sql.DEPOSIT_FEATURE_TABLE,
    features.prospect_features: bank_sql.PROSPECT_FEATURES,
    features.unseen_categories: bank_sql.UNSEEN_CATEGORIES,
    bank_scoring.deposit_scoring_job: bank_sql.DEPOSIT_SCORING,
    bank_scoring.deposit_model_report: bank_sql.DEPOSIT_MODEL_REPORT,
    examples.image_shape_validation: digit_sql.IMAGE_SHAPE_VALIDATION,
    examples.image_label_pairing: digit_sql.IMAGE_LABEL_PAIRING,
    examples.digit_dataset_shape: digit_sql.DIGIT_DATASET_SHAPE,
    examples.digit_example_table_job: digit_sql.DIGIT_EXAMPLE_TABLE,
    digit_scoring.digit_class_scores: digit_sql.DIGIT_CLASS_SCORES,
    digit_scoring.digit_model_evaluation: digit_sql.DIGIT_MODEL_EVALUATION,
    digit_scoring.digit_confusion_table: digit_sql.DIGIT_CONFUSION_TABLE,
    scores.predicted_classes: run_sql.PREDICTED_CLASSES,
    scores.loss_by_run: run_sql.LOSS_BY_RUN,
    scores.accuracy_by_run: run_sql.ACCURACY_BY_RUN,
    scores.class_precision_recall: run_sql.CLASS_PRECISION_RECALL,
    scores.confusion_matrix: run_sql.CONFUSION_MATRIX,
    weights.merge_worker_weights: run_sql.MERGED_WORKER_WEIGHTS,
    weights.checkpoint_save: run_sql.SAVED_CHECKPOINTS,
    experience.state_widths: agent_sql.STATE_WIDTHS,
    experience.build_transitions: agent_sql.TRANSITIONS,
    experience.terminal_reward_shaping: agent_sql.TERMINAL_REWARD_SHAPING,
    experience.replay_window: agent_sql.REPLAY_WINDOW,
    experience.epsilon_schedule: agent_sql.EPSILON_SCHEDULE,
    experience.episode_scores: agent_sql.EPISODE_SCORES,
    policy.greedy_actions: agent_sql.GREEDY_ACTIONS,
    policy.bellman_targets: agent_sql.BELLMAN_TARGETS,
    policy.q_target_vectors: agent_sql.Q_TARGET_VECTORS,
    policy.agent_policy_agreement: agent_sql.AGENT_POLICY_AGREEMENT,
    policy.checkpoint_bellman_error: agent_sql.CHECKPOINT_BELLMAN_ERROR,
    learning.checkpoint_load_latest: agent_sql.LATEST_CHECKPOINT_WEIGHTS,
}


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", DEFINITIONS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), run_duckdb_query(data_dir, DEFINITIONS[job]))
