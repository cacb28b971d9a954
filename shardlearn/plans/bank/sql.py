"""DuckDB reference queries for the expected output of the bank jobs."""

from shardlearn.plans.sql import clip_score_sql, forward, saved_layers_sql

_COLUMNS = (
    "id age job marital education in_default balance housing loan contact call_day call_month "
    "duration campaign pdays previous poutcome deposit"
).split()
_CATEGORICALS = [
    "job",
    "marital",
    "education",
    "in_default",
    "housing",
    "loan",
    "contact",
    "poutcome",
]
_NUMERICS = ["age", "balance", "duration", "campaign", "pdays", "previous"]
_INTEGER_TYPES = {"id": "BIGINT", "call_day": "INTEGER"} | dict.fromkeys(
    _NUMERICS, "INTEGER"
)

_HAS_INPUTS = " AND ".join(
    f"{column} IS NOT NULL" for column in _CATEGORICALS + _NUMERICS
)
IS_COMPLETE = f"{_HAS_INPUTS} AND deposit IS NOT NULL"
_COMPLETE_CONTACTS = f"(SELECT * FROM bank_contacts WHERE {IS_COMPLETE})"
_LATEST_PROSPECTS = (
    "(SELECT DISTINCT ON (id) * FROM bank_prospects ORDER BY id, updated_at DESC)"
)


def _unpivot_sql(table: str, columns: list[str], key: str = "id") -> str:
    """Build SQL that unpivots ``columns`` to one ``(key, column_name, place, value)`` row per record and column."""
    return f"""(
        SELECT {key}, unnest({columns}) AS column_name, unnest(range({len(columns)})) AS place,
               unnest([{", ".join(columns)}]) AS value
        FROM {table})"""


def _vocabulary_sql(table: str, columns: list[str]) -> str:
    return f"""(
        SELECT column_name, place, value AS category, count(*) AS n,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS category_index,
               count(*) OVER (PARTITION BY column_name) - 1 AS width
        FROM {_unpivot_sql(table, columns)} WHERE value IS NOT NULL GROUP BY column_name, place, value)"""


def moments(table: str) -> str:
    """Build SQL for the count, standard deviation and kurtosis of each numeric column, using central moments."""
    return f"""(
        WITH centred AS (
            SELECT place, value - avg(value) OVER (PARTITION BY place) AS d FROM {_unpivot_sql(table, _NUMERICS)}),
        sums AS (
            SELECT column_name, place, count(d) AS n, avg(d ** 2) AS m2, avg(d ** 4) AS m4
            FROM (SELECT unnest({_NUMERICS}) AS column_name, unnest(range(6)) AS place)
            LEFT JOIN centred USING (place) GROUP BY ALL)
        SELECT column_name, place, n, CASE WHEN n > 1 THEN sqrt(m2 * n / (n - 1)) END AS stddev,
               CASE WHEN n > 3 AND m2 > 0
                    THEN ((n + 1) * (m4 / m2 ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis,
               coalesce(abs(kurtosis) > 2, false) AS needs_scaling
        FROM sums)"""


def _slot_layout_sql(table: str) -> str:
    return f"""(
        SELECT row_number() OVER (ORDER BY part, place, category_index) - 1 AS slot,
               column_name, kind, category, divisor
        FROM (
            SELECT if(needs_scaling, 0, 2) AS part, place, column_name, if(needs_scaling, 'scaled', 'plain') AS kind,
                   if(needs_scaling, stddev, NULL) AS divisor
            FROM {moments(table)} WHERE n > 0
            UNION ALL BY NAME
            SELECT 1 AS part, place, column_name, 'indicator' AS kind, category, category_index
            FROM {_vocabulary_sql(table, _CATEGORICALS)} WHERE category_index < width))"""


def _non_zero_slots_sql(table: str, key: str) -> str:
    """Build SQL for a table's non-zero feature values, using the slots of a relation named ``layout``."""
    return f"""
        SELECT {key}, slot, value / coalesce(divisor, 1) AS value
        FROM {_unpivot_sql(table, _NUMERICS, key)} JOIN layout USING (column_name) WHERE value <> 0
        UNION ALL
        SELECT {key}, slot, 1 FROM {_unpivot_sql(table, _CATEGORICALS, key)} AS cell
        JOIN layout ON cell.column_name = layout.column_name AND cell.value = layout.category"""


def scored(table: str) -> str:
    """Build SQL that computes ``score_no`` and ``score_yes`` for each id with the saved model."""
    inputs = f"""(
        SELECT id, list(x ORDER BY slot) AS features FROM (
            SELECT id, slot, value / divisor AS x
            FROM {_unpivot_sql(table, _NUMERICS)} JOIN model_inputs ON column_name = source_column
            UNION ALL
            SELECT id, slot, (value = category)::DOUBLE
            FROM {_unpivot_sql(table, _CATEGORICALS)} JOIN model_inputs ON column_name = source_column)
        GROUP BY id), ({saved_layers_sql("deposit")})"""
    outputs = forward(inputs, "features", "scores", "1 / (1 + exp(-{}))")
    return (
        f"(SELECT id, scores[1] AS score_no, scores[2] AS score_yes FROM ({outputs}))"
    )


_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN})){{17}}') THEN list_transform(
               regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) END AS fields
    FROM bank_csv_lines WHERE line_no > 1)"""
_HAS_VALID_TYPES = " AND ".join(
    f"(fields[{n}] IS NULL OR regexp_full_match(fields[{n}], '-?[0-9]+') "
    f"AND try_cast(fields[{n}] AS {_INTEGER_TYPES[column]}) IS NOT NULL)"
    for n, column in enumerate(_COLUMNS, 1)
    if column in _INTEGER_TYPES
)
_TYPED_FIELDS = ", ".join(
    f"if(is_record, fields[{n}], NULL)::{_INTEGER_TYPES.get(column, 'VARCHAR')} AS {column}"
    for n, column in enumerate(_COLUMNS, 1)
)

CSV_TYPED_INGEST = f"""
    SELECT file_id, line_no, is_record, {_TYPED_FIELDS}
    FROM (SELECT *, fields[1] IS NOT NULL AND {_HAS_VALID_TYPES} AS is_record FROM {_SPLIT_LINES})
"""

CSV_SCHEMA_INFERENCE = rf"""
    WITH cells AS (
        SELECT file_id, unnest(range(18)) AS field_no, unnest(fields) AS value
        FROM {_SPLIT_LINES} ANTI JOIN (SELECT * FROM bank_csv_lines WHERE line_no = 1) USING (file_id, line)),
    fields AS (
        SELECT file_id, unnest(range(18)) AS field_no, unnest({_COLUMNS}) AS column_name
        FROM (SELECT DISTINCT file_id FROM bank_csv_lines))
    SELECT file_id, field_no, column_name,
           CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) IS NOT TRUE THEN 'string'
                WHEN bool_or(value LIKE '%.%') OR count(try_cast(value AS BIGINT)) < count(value) THEN 'double'
                WHEN count(try_cast(value AS INTEGER)) < count(value) THEN 'bigint'
                ELSE 'int' END AS inferred_type,
           count(value) AS n_values
    FROM fields LEFT JOIN cells USING (file_id, field_no) GROUP BY file_id, field_no, column_name
"""

RECORD_PREVIEW = (
    "SELECT * EXCLUDE (call_day, call_month) FROM bank_contacts ORDER BY id LIMIT 5"
)

INTEGER_FEATURE_COLUMNS = (
    "SELECT age, balance, duration, campaign, pdays, previous FROM bank_contacts"
)

KURTOSIS_PROFILE = f"SELECT column_name, n, kurtosis FROM {moments('bank_contacts')}"

FEATURES_TO_SCALE = f"""
    SELECT column_name, row_number() OVER (ORDER BY place) - 1 AS slot
    FROM {moments("bank_contacts")} WHERE needs_scaling
"""

NETWORK_SIZING = f"""
    SELECT *, 256 * input_width + 66048 + 257 * n_classes AS n_parameters
    FROM (
        SELECT count(*) AS n_records, count(DISTINCT deposit) AS n_classes,
               CASE WHEN count(*) > 0
                    THEN 6 + {" + ".join(f"count(DISTINCT {column}) - 1" for column in _CATEGORICALS)}
               END AS input_width
        FROM {_COMPLETE_CONTACTS})
"""

CATEGORY_VOCABULARY = f"""
    SELECT column_name, category, n, category_index FROM {_vocabulary_sql("bank_contacts", _CATEGORICALS)}
"""

ONE_HOT_CATEGORIES = f"""
    WITH vocabulary AS {_vocabulary_sql("bank_contacts", _CATEGORICALS)}
    SELECT id, cell.column_name, category_index,
           coalesce(max(width) OVER (PARTITION BY cell.column_name), 0) AS width,
           if(category_index < vocabulary.width, category_index, NULL) AS hot_slot
    FROM {_unpivot_sql("bank_contacts", _CATEGORICALS)} AS cell
    LEFT JOIN vocabulary ON cell.column_name = vocabulary.column_name AND value = category
"""

LABEL_INDEXING = f"""
    SELECT id, category_index AS label_index, deposit
    FROM bank_contacts LEFT JOIN {_vocabulary_sql("bank_contacts", ["deposit"])} ON deposit = category
"""

STANDARD_SCALING = "SELECT id, {} FROM bank_contacts".format(
    ", ".join(
        f"coalesce({column} / nullif(stddev_samp({column}) OVER (), 0), {column} * 0) AS {column}"
        for column in _NUMERICS
    )
)

FEATURE_SLOT_LAYOUT = f"SELECT * FROM {_slot_layout_sql(_COMPLETE_CONTACTS)}"

DEPOSIT_FEATURE_TABLE = f"""
    WITH records AS MATERIALIZED (SELECT * FROM ({CSV_TYPED_INGEST}) WHERE {IS_COMPLETE}),
    layout AS {_slot_layout_sql("records")}
    SELECT file_id, line_no, slot, id, value, category_index AS label_index
    FROM ({_non_zero_slots_sql("records", "file_id, line_no, id, deposit")})
    JOIN {_vocabulary_sql("records", ["deposit"])} ON deposit = category
"""

_UNSEEN_CELLS = f"""(
    SELECT * FROM {_unpivot_sql(_LATEST_PROSPECTS, _CATEGORICALS)}
    ANTI JOIN {_unpivot_sql(_COMPLETE_CONTACTS, _CATEGORICALS)} USING (column_name, value) WHERE value IS NOT NULL)"""

PROSPECT_FEATURES = f"""
    WITH layout AS {_slot_layout_sql(_COMPLETE_CONTACTS)},
    accepted AS (SELECT * FROM {_LATEST_PROSPECTS} ANTI JOIN {_UNSEEN_CELLS} USING (id) WHERE {_HAS_INPUTS})
    {_non_zero_slots_sql("accepted", "id")}
"""

UNSEEN_CATEGORIES = f"SELECT column_name, value AS category, count(*) AS n_prospects FROM {_UNSEEN_CELLS} GROUP BY ALL"

CURRENT_PREDICTIONS = f"""
    WITH prospects AS {_LATEST_PROSPECTS}
    SELECT id, updated_at, score_no IS NOT NULL AS scored, score_no, score_yes,
           CASE WHEN score_yes > score_no THEN 'yes' WHEN score_yes <= score_no THEN 'no' END AS prediction
    FROM prospects LEFT JOIN {scored(f"(SELECT * FROM prospects WHERE {_HAS_INPUTS})")} USING (id)
"""

DEPOSIT_SCORING = f"SELECT * EXCLUDE (updated_at) FROM ({CURRENT_PREDICTIONS})"

DEPOSIT_MODEL_REPORT = f"""
    WITH records AS (SELECT * FROM {_COMPLETE_CONTACTS} WHERE deposit IN ('no', 'yes')),
    judged AS (
        SELECT deposit = 'yes' AS is_yes, score_yes > score_no AS said_yes,
               {clip_score_sql("if(is_yes, score_yes, score_no)")} AS own,
               {clip_score_sql("if(is_yes, score_no, score_yes)")} AS other
        FROM records JOIN {scored("records")} USING (id))
    SELECT tp, fp, fn, tn, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
           tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall, loss
    FROM (
        SELECT count(*) FILTER (is_yes AND said_yes) AS tp, count(*) FILTER (NOT is_yes AND said_yes) AS fp,
               count(*) FILTER (is_yes AND NOT said_yes) AS fn, count(*) FILTER (NOT is_yes AND NOT said_yes) AS tn,
               avg(-(ln(own) + ln(1 - other)) / 2) AS loss
        FROM judged)
"""
