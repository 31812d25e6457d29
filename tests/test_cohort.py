"""Cohort jobs on small hand-built patient records (made up for the tests)."""

import os

from tidepool import schemas
from tidepool.plans import cohort


def patients(spark, rows):
    full = []
    for r in rows:
        base = dict(disease=None, fever=None, cough=None, fatigue=None, difficulty_breathing=None, age=None,
                    gender=None, blood_pressure=None, cholesterol_level=None, outcome="Negative")
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.PATIENTS.fields))
    return spark.createDataFrame(full, schemas.PATIENTS)


SINUS = dict(disease="Sinusitis", cough="Yes", fatigue="Yes")


def test_counts_are_exact_and_case_sensitive(spark):
    df = patients(spark, [
        dict(disease="Asthma", age=30, gender="Male"),
        dict(disease="Asthma", age=30, gender="Male"),
        dict(disease="asthma", age=30, gender="Male"),
        dict(disease="Asthma ", age=30, gender="Male"),
        dict(disease="Asthma", age=29, gender="Male"),
        dict(disease="Asthma", age=31, gender="male"),
        dict(disease="Asthma", age=None, gender="Male"),
        dict(disease="Hyperthyroidism", gender="Female", fever="No"),
        dict(disease="Hyperthyroidism", gender="Female", fever=None),
        dict(disease="Hyperthyroidism", gender="F", fever="No"),
    ])
    assert cohort.asthma_count(df).first()["patient_count"] == 2
    assert cohort.no_fever_count(df).first()["patient_count"] == 1


def test_empty_cohort_counts_zero_and_has_no_predominant(spark):
    df = patients(spark, [dict(disease="Flu", gender="Male")])
    assert cohort.asthma_count(df).first()["patient_count"] == 0
    assert cohort.breakdown(df).count() == 0
    assert cohort.predominant(cohort.breakdown(df)).count() == 0
    row = cohort.job_answers(df).first()
    assert tuple(row) == (0, 0, None, None)


def test_breakdown_groups_genders_as_stored_and_ties_go_to_smallest(spark):
    df = patients(spark, [
        dict(SINUS, gender="Male"), dict(SINUS, gender="Female"), dict(SINUS, gender=None),
        dict(SINUS, gender=None), dict(SINUS, gender="Male"), dict(SINUS, gender="Female"),
        dict(SINUS, gender="male"), dict(disease="Sinusitis", cough="Yes", fatigue=None, gender="Male"),
    ])
    got = {r["gender"]: r["volume"] for r in cohort.breakdown(df).collect()}
    assert got == {"Male": 2, "Female": 2, None: 2, "male": 1}
    assert tuple(cohort.predominant(cohort.breakdown(df)).first()) == ("Female", 2)
    assert tuple(cohort.job_answers(df).first())[2:] == ("Female", 2)


def test_null_gender_loses_ties(spark):
    df = patients(spark, [dict(SINUS, gender=None), dict(SINUS, gender="Zed")])
    assert tuple(cohort.predominant(cohort.breakdown(df)).first()) == ("Zed", 1)
    assert tuple(cohort.job_answers(df).first())[2:] == ("Zed", 1)


def test_predominant_by_disease_and_symptom_profile(spark):
    df = patients(spark, [
        dict(disease="Flu", cough="Yes", fatigue="Yes", gender="Male", fever="Yes"),
        dict(disease="Flu", cough="Yes", fatigue="Yes", gender="Female"),
        dict(disease="flu", cough="Yes", fatigue="Yes", gender=None, difficulty_breathing="Yes"),
        dict(disease=None, cough="Yes", fatigue="Yes", gender="Male"),
    ])
    got = sorted(tuple(r) for r in cohort.predominant_by_disease(df).collect())
    assert got == [("Flu", "Female", 1), ("flu", None, 1)]
    profile = {r["disease"]: tuple(r)[1:] for r in cohort.symptom_profile(df).collect()}
    assert profile == {"Flu": (2, 1, 2, 2, 0), "flu": (1, 0, 1, 1, 1), None: (1, 0, 1, 1, 0)}


def test_header_csv_with_inferred_types(spark, scratch):
    path = os.path.join(scratch, "patients.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Disease,Fever,Cough,Fatigue,Difficulty Breathing,Age,Gender,Blood Pressure,Cholesterol Level,Outcome Variable\n")
        fh.write("Asthma,Yes,No,Yes,Yes,30,Male,Low,Normal,Positive\n")
        fh.write("Asthma,,No,Yes,No,,Female,High,High,Negative\n")
    df = cohort.read_patients_csv(spark, path)
    assert df.columns == [f.name for f in schemas.PATIENTS.fields]
    types = dict(df.dtypes)
    assert types["age"] == "int" and types["fever"] == "string"
    assert cohort.asthma_count(df).first()["patient_count"] == 1
    assert df.filter("fever is null").count() == 1


def test_job_from_csv(spark, scratch):
    path = os.path.join(scratch, "p.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Disease,Fever,Cough,Fatigue,Difficulty Breathing,Age,Gender,Blood Pressure,Cholesterol Level,Outcome Variable\n")
        fh.write("Sinusitis,No,Yes,Yes,No,40,Female,Low,Low,Positive\n")
        fh.write("Asthma,No,No,No,No,30,Male,Low,Low,Negative\n")
    assert tuple(cohort.cohort_job_from_csv(spark, path).first()) == (1, 0, "Female", 1)
