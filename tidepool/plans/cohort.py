"""Patient cohorts: counts of patients matching a disease and symptoms, and gender breakdowns.

Comparisons are exact and case-sensitive: dirty spellings (``asthma``, ``male``) are groups of
their own, and a null never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.relational import count_where, first_in_order, top_per_group
from tidepool.session import logger
from tidepool.sources.files import read_csv_inferred
from tidepool.sources.tables import read_table
from tidepool.streaming.runner import print_rows

log = logger("cohort")

PATIENTS = "patients"
YES = "Yes"


def read_patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PATIENTS)


# Header names of the published patient dataset that differ from the column names used here.
HEADER_ALIASES = {"outcome_variable": "outcome"}


def column_name(header: str) -> str:
    """A CSV header as a column name: trimmed, lower case, spaces as underscores."""
    name = "_".join(header.strip().lower().split())
    return HEADER_ALIASES.get(name, name)


def read_patients_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A header CSV of patient records with inferred types, headers turned into column names
    (``Difficulty Breathing`` becomes ``difficulty_breathing``)."""
    df = read_csv_inferred(spark, path)
    return df.toDF(*[column_name(c) for c in df.columns])


def _matches(**values) -> Column:
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def asthma_count(patients: DataFrame, disease: str = "Asthma", age: int = 30, gender: str = "Male") -> DataFrame:
    """Patients with the disease, age and gender given, as one ``patient_count`` row."""
    return count_where(patients, _matches(disease=disease, age=age, gender=gender), "patient_count")


ASTHMA_COUNT_SQL = """
SELECT count(*) AS patient_count FROM patients WHERE disease = 'Asthma' AND age = 30 AND gender = 'Male'
"""


def no_fever_count(
    patients: DataFrame, gender: str = "Female", disease: str = "Hyperthyroidism", fever: str = "No"
) -> DataFrame:
    """Patients of the gender and disease given whose fever symptom equals ``fever``."""
    return count_where(patients, _matches(gender=gender, disease=disease, fever=fever), "patient_count")


NO_FEVER_COUNT_SQL = """
SELECT count(*) AS patient_count FROM patients WHERE gender = 'Female' AND disease = 'Hyperthyroidism' AND fever = 'No'
"""


def _breakdown_filter(disease: str, cough: str, fatigue: str) -> Column:
    return _matches(disease=disease, cough=cough, fatigue=fatigue)


def breakdown(patients: DataFrame, disease: str = "Sinusitis", cough: str = YES, fatigue: str = YES) -> DataFrame:
    """Patients with the disease and both symptoms, counted by gender as stored."""
    rows = patients.filter(_breakdown_filter(disease, cough, fatigue))
    return rows.groupBy("gender").agg(F.count(F.lit(1)).alias("volume"))


BREAKDOWN_SQL = """
SELECT gender, count(*) AS volume FROM patients
WHERE disease = 'Sinusitis' AND cough = 'Yes' AND fatigue = 'Yes' GROUP BY gender
"""


def predominant_order() -> list[Column]:
    """Largest volume first; ties to the smallest gender, a null gender last."""
    return [F.desc("volume"), F.asc_nulls_last("gender")]


def predominant(counts: DataFrame) -> DataFrame:
    """The breakdown row with the largest volume; no row for an empty breakdown."""
    return first_in_order(counts, predominant_order())


PREDOMINANT_SQL = BREAKDOWN_SQL.strip() + " ORDER BY volume DESC, gender ASC NULLS LAST LIMIT 1\n"


def predominant_by_disease(patients: DataFrame, cough: str = YES, fatigue: str = YES) -> DataFrame:
    """For every disease, the predominant gender among patients with both symptoms."""
    rows = patients.filter(_matches(cough=cough, fatigue=fatigue) & F.col("disease").isNotNull())
    counts = rows.groupBy("disease", "gender").agg(F.count(F.lit(1)).alias("volume"))
    return top_per_group(counts, ["disease"], predominant_order(), 1).select("disease", "gender", "volume")


PREDOMINANT_BY_DISEASE_SQL = """
WITH c AS (SELECT disease, gender, count(*) AS volume FROM patients
           WHERE cough = 'Yes' AND fatigue = 'Yes' AND disease IS NOT NULL GROUP BY disease, gender)
SELECT disease, gender, volume FROM c
QUALIFY row_number() OVER (PARTITION BY disease ORDER BY volume DESC, gender ASC NULLS LAST) = 1
"""

SYMPTOMS = {"fever_yes": "fever", "cough_yes": "cough", "fatigue_yes": "fatigue", "breathing_yes": "difficulty_breathing"}


def symptom_profile(patients: DataFrame) -> DataFrame:
    """Per disease as stored: patients, and how many report each symptom as ``Yes``."""
    return patients.groupBy("disease").agg(
        F.count(F.lit(1)).alias("patient_count"),
        *[F.count_if(F.col(col) == F.lit(YES)).alias(name) for name, col in SYMPTOMS.items()],
    )


SYMPTOM_PROFILE_SQL = """
SELECT disease, count(*) AS patient_count,
       count(*) FILTER (WHERE fever = 'Yes') AS fever_yes,
       count(*) FILTER (WHERE cough = 'Yes') AS cough_yes,
       count(*) FILTER (WHERE fatigue = 'Yes') AS fatigue_yes,
       count(*) FILTER (WHERE difficulty_breathing = 'Yes') AS breathing_yes
FROM patients GROUP BY disease
"""


def job_answers(patients: DataFrame) -> DataFrame:
    """The three cohort answers as one row, from a single scan of the records.

    Records are first counted per gender (partial aggregation), then the few gender rows are
    combined: the two counts are sums, and the predominant gender is the smallest
    ``(-volume, gender is null, gender)`` among genders with a positive volume.
    """
    per_gender = patients.groupBy("gender").agg(
        F.count_if(_matches(disease="Asthma", age=30, gender="Male")).alias("asthma"),
        F.count_if(_matches(gender="Female", disease="Hyperthyroidism", fever="No")).alias("no_fever"),
        F.count_if(_breakdown_filter("Sinusitis", YES, YES)).alias("volume"),
    )
    rank_key = F.struct(
        (-F.col("volume")).alias("neg_volume"),
        F.col("gender").isNull().alias("unknown"),
        F.col("gender").alias("gender"),
        F.col("volume").alias("volume"),
    )
    best = F.min(F.when(F.col("volume") > 0, rank_key)).alias("best")
    combined = per_gender.agg(
        F.coalesce(F.sum("asthma"), F.lit(0)).cast("bigint").alias("asthma_males_30"),
        F.coalesce(F.sum("no_fever"), F.lit(0)).cast("bigint").alias("hyperthyroid_females_no_fever"),
        best,
    )
    return combined.select(
        "asthma_males_30",
        "hyperthyroid_females_no_fever",
        F.col("best.gender").alias("predominant_gender"),
        F.col("best.volume").cast("bigint").alias("predominant_volume"),
    )


JOB_SQL = """
WITH b AS (SELECT gender, count(*) AS volume FROM patients
           WHERE disease = 'Sinusitis' AND cough = 'Yes' AND fatigue = 'Yes' GROUP BY gender),
top AS (SELECT gender, volume FROM b ORDER BY volume DESC, gender ASC NULLS LAST LIMIT 1)
SELECT (SELECT count(*) FROM patients WHERE disease = 'Asthma' AND age = 30 AND gender = 'Male') AS asthma_males_30,
       (SELECT count(*) FROM patients WHERE gender = 'Female' AND disease = 'Hyperthyroidism' AND fever = 'No')
           AS hyperthyroid_females_no_fever,
       (SELECT gender FROM top) AS predominant_gender,
       (SELECT volume FROM top) AS predominant_volume
"""


def cohort_job(spark: SparkSession, patients: DataFrame, show_breakdown: bool = True) -> DataFrame:
    """Runs the cohort job: shows the breakdown, logs each answer and returns them as one row."""
    if show_breakdown:
        print_rows(breakdown(patients))
    row = job_answers(patients).first()
    log.info("30-year-old males with asthma: %s", row["asthma_males_30"])
    log.info("females with hyperthyroidism and no fever: %s", row["hyperthyroid_females_no_fever"])
    log.info("predominant gender for sinusitis with cough and fatigue: %s (%s)", row["predominant_gender"], row["predominant_volume"])
    return spark.createDataFrame(
        [tuple(row)],
        "asthma_males_30 bigint, hyperthyroid_females_no_fever bigint, predominant_gender string, predominant_volume bigint",
    )


def asthma_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return asthma_count(read_patients(spark, folder))


def no_fever_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return no_fever_count(read_patients(spark, folder))


def breakdown_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return breakdown(read_patients(spark, folder))


def predominant_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return predominant(breakdown(read_patients(spark, folder)))


def predominant_by_disease_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return predominant_by_disease(read_patients(spark, folder))


def symptom_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return symptom_profile(read_patients(spark, folder))


def cohort_job_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_job(spark, read_patients(spark, folder))


def cohort_job_from_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Runs the cohort job over a header CSV of patient records, types inferred."""
    return cohort_job(spark, read_patients_csv(spark, path))
