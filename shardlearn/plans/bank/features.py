"""Feature encoding, shuffling and train/test split jobs for the bank's records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.catalog import job
from shardlearn.operators import sampling
from shardlearn.operators.encoding import (
    fit_deviations,
    index_categories,
    index_label,
    one_hot_encode,
    standard_scale,
)
from shardlearn.operators.features import (
    FeatureEncoder,
    FeatureEncoderModel,
    feature_pipeline,
)
from shardlearn.operators.partitioning import repartition_if_few_splits
from shardlearn.operators.vocabulary import Vocabulary, count_categories
from shardlearn.plans.bank.records import (
    CONTACT_ROLES,
    EXPORT_ROLES,
    read_complete_contacts,
    ingest_complete_exports,
    read_export_lines,
    get_latest_prospects,
)
from shardlearn.sources.storage import (
    accepted,
    resolve_output_dir,
    publish,
    publish_with_quarantine,
    raw_if_quarantined,
)
from shardlearn.sources.tables import read_table


@job
def category_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the values of every categorical column by frequency. Writes ``vocabulary``."""
    vocabulary = Vocabulary.fit(
        read_table(spark, data_dir, "bank_contacts"), CONTACT_ROLES.categorical
    )
    return vocabulary.save(f"{resolve_output_dir(spark, out_dir)}/vocabulary")


@job
def one_hot_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index and one-hot encode every categorical column of every record.

    Writes ``indicators``, with an index and a vector per column. Returns one row per record and
    column with the vector's ``width`` and its non-zero index (``hot_slot``), if any.
    """
    contacts = read_table(spark, data_dir, "bank_contacts")
    columns = CONTACT_ROLES.categorical
    vocabulary = Vocabulary.fit(contacts, columns)
    indexed = index_categories(
        repartition_if_few_splits(contacts.select("id", *columns), "id"),
        columns,
        vocabulary,
        ["id"],
    )
    encoded = one_hot_encode(indexed, vocabulary.sizes).drop(*columns)
    published = publish(encoded, f"{resolve_output_dir(spark, out_dir)}/indicators")
    stack_args = ", ".join(
        f"'{column}', {column}_index, {column}_class_vec" for column in columns
    )
    return published.selectExpr(
        "id",
        f"stack({len(columns)}, {stack_args}) AS (column_name, category_index, vector)",
    ).selectExpr(
        "* EXCEPT (vector)",
        "bigint(vector.size) AS width",
        "bigint(get(vector.indices, 0)) AS hot_slot",
    )


@job
def label_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's label as a class index, then decode the index back to the label."""
    key = CONTACT_ROLES.key
    label = CONTACT_ROLES.label
    labels = read_table(spark, data_dir, "bank_contacts").select(*key, label)
    vocabulary = Vocabulary.fit(labels, [label])
    indexed = index_label(labels, label, vocabulary, key).drop(label)
    return vocabulary.decode(indexed, label, "label_index", label, key)


@job
def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every numeric column to unit standard deviation without centring it."""
    numeric_features = read_table(spark, data_dir, "bank_contacts").select(
        "id", *CONTACT_ROLES.numeric
    )
    return standard_scale(
        numeric_features, fit_deviations(numeric_features, CONTACT_ROLES.numeric)
    )


@job
def feature_slot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoders on all complete records and describe each slot of the feature vector."""
    return (
        FeatureEncoder(CONTACT_ROLES)
        .fit(read_complete_contacts(spark, data_dir))
        .layout()
    )


@job
def deposit_feature_table_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Transform the raw CSV exports into feature vectors and label indexes for training.

    Writes ``records`` with its quarantine, the fitted ``encoder`` and ``features``. Returns the
    non-zero slots of every vector.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    records = ingest_complete_exports(
        read_export_lines(spark, data_dir, csv_dir), f"{out_dir}/records"
    )
    encoder, encoded = feature_pipeline(records, EXPORT_ROLES)
    encoder.publish(spark, f"{out_dir}/encoder")
    feature_table = encoded.select(*EXPORT_ROLES.key, "id", "features", "label_index")
    slots = _explode_non_zero_slots(publish(feature_table, f"{out_dir}/features"))
    return slots.select(*EXPORT_ROLES.key, "slot", "id", "value", "label_index")


@job
def prospect_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the latest version of each prospect with encoders fitted on the labelled records.

    Writes and reloads the ``encoder``, then writes ``features``. Prospects that are incomplete or
    have an unseen category are quarantined with their ``raw`` fields. Returns the non-zero slots
    of the accepted prospects.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fitted_encoder = FeatureEncoder(CONTACT_ROLES, handle_invalid="flag").fit(
        read_complete_contacts(spark, data_dir)
    )
    fitted_encoder.publish(spark, f"{out_dir}/encoder")
    encoder = FeatureEncoderModel.read_published(spark, f"{out_dir}/encoder")
    prospects = get_latest_prospects(read_table(spark, data_dir, "bank_prospects"))
    encoded = encoder.transform(prospects).select(
        "id", "features", "reason", raw_if_quarantined(*prospects.columns)
    )
    published = publish_with_quarantine(encoded, f"{out_dir}/features")
    return _explode_non_zero_slots(accepted(published)).select("id", "slot", "value")


@job
def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prospects for each category that the fitted encoders would reject as unseen."""
    columns = CONTACT_ROLES.categorical
    prospects = get_latest_prospects(
        read_table(spark, data_dir, "bank_prospects").select(
            "id", "updated_at", *columns
        )
    )
    known = count_categories(read_complete_contacts(spark, data_dir), columns)
    unseen = count_categories(prospects, columns).join(
        known, ["column_name", "category"], "left_anti"
    )
    return unseen.withColumnRenamed("n", "n_prospects")


@job
def shuffled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record its position in a reproducible random permutation of the table."""
    return sampling.shuffle_rows(
        read_table(spark, data_dir, "bank_contacts").select("id"), ["id"]
    )


@job
def train_test_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a deterministic 80/20 train/test split. Writes ``splits``, partitioned by ``split``."""
    records = sampling.train_test_split(
        read_table(spark, data_dir, "bank_contacts"), ["id"]
    )
    return publish(
        records, f"{resolve_output_dir(spark, out_dir)}/splits", ["split"]
    ).select("id", "split")


def _explode_non_zero_slots(df: DataFrame) -> DataFrame:
    entries = df.select("*", F.posexplode("features.values").alias("entry", "value"))
    return entries.withColumn(
        "slot", F.get("features.indices", F.col("entry")).cast("bigint")
    )
