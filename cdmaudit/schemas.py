"""Declared column types: the inputs the jobs read, and the results they store.

Input tables are read with their own schema and the required columns are cast to the types
below; extra columns pass through untouched.  Results are stored as text, so every result has a
declared schema that is applied when it is read back (no type guessing).
"""

from __future__ import annotations

# Column holding the release label in every lake table, and its name in results.
RELEASE_COLUMN = "cdm_release"
DB = "db"

# Required columns per lake table, with the Spark SQL type they are cast to.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "person": {
        "person_id": "bigint",
        "gender_concept_id": "bigint",
        "year_of_birth": "int",
    },
    "observation_period": {
        "observation_period_id": "bigint",
        "person_id": "bigint",
        "observation_period_start_date": "date",
        "observation_period_end_date": "date",
    },
    "visit_occurrence": {
        "person_id": "bigint",
        "visit_concept_id": "bigint",
        "visit_start_date": "date",
        "visit_end_date": "date",
    },
    "condition_occurrence": {
        "person_id": "bigint",
        "condition_concept_id": "bigint",
        "condition_start_date": "date",
        "condition_type_concept_id": "bigint",
        "condition_source_concept_id": "bigint",
    },
    "drug_exposure": {
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_exposure_start_date": "date",
        "drug_type_concept_id": "bigint",
        "quantity": "double",
        "days_supply": "int",
        "drug_source_value": "string",
    },
    "procedure_occurrence": {
        "person_id": "bigint",
        "procedure_concept_id": "bigint",
    },
    "measurement": {
        "person_id": "bigint",
        "measurement_concept_id": "bigint",
        "measurement_type_concept_id": "bigint",
        "value_as_number": "double",
    },
    "observation": {
        "person_id": "bigint",
        "observation_concept_id": "bigint",
        "value_as_string": "string",
        "observation_source_value": "string",
    },
    "death": {
        "person_id": "bigint",
        "death_date": "date",
    },
    "device_exposure": {
        "person_id": "bigint",
    },
    "fact_relationship": {
        "relationship_concept_id": "bigint",
    },
    "pregnancy_episode": {
        "pregnancy_start_date": "date",
        "pregnancy_end_date": "date",
    },
    "concept": {
        "concept_id": "bigint",
        "concept_name": "string",
        "domain_id": "string",
        "vocabulary_id": "string",
        "concept_class_id": "string",
        "standard_concept": "string",
        "concept_code": "string",
    },
    "concept_relationship": {
        "concept_id_1": "bigint",
        "concept_id_2": "bigint",
        "relationship_id": "string",
    },
    "source_to_concept_map": {
        "source_code": "string",
        "source_concept_id": "bigint",
        "source_vocabulary_id": "string",
        "source_code_description": "string",
        "target_concept_id": "bigint",
        "target_vocabulary_id": "string",
        "valid_start_date": "date",
        "valid_end_date": "date",
        "invalid_reason": "string",
    },
    "cdm_source": {
        "cdm_source_name": "string",
        "cdm_version": "string",
        "cdm_release_date": "date",
    },
    "vocabulary": {
        "vocabulary_id": "string",
        "vocabulary_version": "string",
    },
}

# The clinical tables the core profile reads, in the order they are reported.
CLINICAL_TABLES = (
    "person",
    "observation_period",
    "visit_occurrence",
    "condition_occurrence",
    "drug_exposure",
    "procedure_occurrence",
    "measurement",
    "observation",
    "death",
)
VOCABULARY_TABLES = ("concept", "concept_relationship", "source_to_concept_map")

# Event tables counted by table_counts (device_exposure may be absent).
EVENT_TABLES = (
    "condition_occurrence",
    "drug_exposure",
    "visit_occurrence",
    "observation",
    "measurement",
    "procedure_occurrence",
    "device_exposure",
)
# Event tables whose columns are null-profiled by table_cols_na.
NULL_PROFILED_TABLES = EVENT_TABLES[:-1]

# Stored profile results (without the db column, which is the folder they live in).
RESULT_SCHEMAS: dict[str, str] = {
    "cdm_snapshot": (
        "cdm_name STRING, cdm_version STRING, cdm_release_date DATE, vocabulary_version STRING, "
        "person_count BIGINT, latest_observation_period_end_date DATE, snapshot_date DATE"
    ),
    "birth": "year_of_birth INT, sex STRING, n BIGINT",
    "observation_period_months": "date DATE, n_start BIGINT, n_end BIGINT",
    "death_by_year": "death_date INT, n BIGINT",
    "table_counts": "table STRING, n_rec BIGINT, n_sub BIGINT",
    "fact_relationship": "relationship_concept_id BIGINT, concept_name STRING, n BIGINT",
    "pregnancies": "date DATE, n_start BIGINT, n_end BIGINT",
    "source_to_concept_copy": (
        "source_code STRING, source_concept_id BIGINT, source_vocabulary_id STRING, "
        "source_code_description STRING, target_concept_id BIGINT, target_vocabulary_id STRING, "
        "valid_start_date DATE, valid_end_date DATE, invalid_reason STRING"
    ),
    "procedures_by_vocabulary": "vocabulary_id STRING, n_total_voc BIGINT",
    "observation_source_values": (
        "observation_source_value STRING, obs_concept_id BIGINT, n BIGINT, "
        "source_concept_id BIGINT, source_concept_name STRING, "
        "concept_relationship_target_concept_id BIGINT, "
        "source_to_concept_map_target_concept_id BIGINT"
    ),
    "obs_nationality": "nationality STRING, n BIGINT",
    "measurements_concepts": (
        "measurement_concept_id BIGINT, concept_name STRING, n_rec BIGINT, n_sub BIGINT"
    ),
    "visits_by_year": "visit_concept_id BIGINT, date_visit INT, n BIGINT, type_visit STRING",
    "drug_quantity": (
        "drug_type_concept_id BIGINT, concept_name STRING, quantity_val STRING, n BIGINT"
    ),
    "drug_days_supply": (
        "drug_type_concept_id BIGINT, concept_name STRING, days_supply_val STRING, n BIGINT"
    ),
    "drug_source_values": "n BIGINT, n_id0 BIGINT",
    "drug_source_values_id0_n": "drug_source_value STRING, drug_type_concept_id BIGINT, n BIGINT",
    "drugs_id_n": "drug_type_concept_id BIGINT, n_rec BIGINT",
    "cancer_sex": "cohort_name STRING, sex STRING, n BIGINT",
    "conditions_medications": "cohort_name STRING, cohort_start_date INT, n BIGINT",
    "table_cols_na": (
        "table STRING, variable STRING, n_na BIGINT, n_total BIGINT, pct_na DOUBLE"
    ),
    "conditions_source_vocabularies": "vocabulary_id STRING, n_total_source_voc BIGINT",
    "concept_cohorts": (
        "cohort_name STRING, subject_id BIGINT, cohort_start_date DATE, cohort_end_date DATE"
    ),
}
