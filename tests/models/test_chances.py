"""Tests for the injury and alcohol models: case selection, held-out accuracy and excluded data."""

from datetime import datetime
from random import Random

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_rows,
    values,
    write_tables,
)
from wreckon.models import unit_risks
from wreckon.models.training import with_probability
from wreckon.plain_sql import load_statement
from wreckon.sources.parquet import read_tables

CASE_SCHEMA = "crash_id long, kind string, outcome boolean"


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "cases"),
    [
        (unit_risks.injury_risk_model, "injury_cases"),
        (unit_risks.alcohol_result_imputation, "alcohol_cases"),
    ],
)
def test_every_case_gets_a_probability(spark, request, tables, query, cases):
    data_dir = request.getfixturevalue(tables)
    scored_df = query(spark, data_dir)
    assert_matches_sql(scored_df.drop("probability"), data_dir, load_statement(cases))
    assert all(0 < probability < 1 for probability in values(scored_df, "probability"))


@pytest.mark.parametrize(
    ("query", "outcome", "least_area", "most_bias"),
    [
        (unit_risks.injury_risk_model, "injured", 0.72, 0.03),
        (unit_risks.alcohol_result_imputation, "tested_positive", 0.68, 0.05),
    ],
)
def test_held_out_predictions_meet_auc_and_calibration_thresholds(
    spark, large_sample_dir, query, outcome, least_area, most_bias
):
    held_out_pdf = query(spark, large_sample_dir).where("held_out").dropna().toPandas()
    is_positive = held_out_pdf[outcome].astype(bool)
    probabilities = held_out_pdf["probability"]
    mean_rank = probabilities.rank()[is_positive].mean()
    roc_auc = (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
    assert roc_auc >= least_area
    assert probabilities.mean() == pytest.approx(is_positive.mean(), abs=most_bias)


def test_learns_injected_signal_despite_edge_case_rows(spark, tmp_path):
    tables = generate_edge_case_tables()
    for crash_id in range(1_000, 3_000):
        key = {"crash_id": crash_id}
        is_severe = crash_id % 2 == 0
        is_night = crash_id % 3 == 0
        person = {
            "prsn_injry_sev_id": "KILLED" if is_severe else "NOT INJURED",
            "prsn_alc_rslt_id": "Positive" if is_night else "Negative",
        }
        damage = "DAMAGED 6" if is_severe else "DAMAGED 1"
        tables["primary_person"].append(key | person | {"unit_nbr": 1})
        tables["units"].append(key | {"unit_nbr": 1, "veh_dmag_scl_1_id": damage})
        tables["crashes"].append(
            key | {"crash_ts": datetime(2024, 1, 1, 2 if is_night else 14)}
        )

    data_dir = write_tables(tmp_path, tables)
    positive_id_moduli = {
        unit_risks.injury_risk_model: 2,
        unit_risks.alcohol_result_imputation: 3,
    }
    for query, modulus in positive_id_moduli.items():
        held_out_df = query(spark, data_dir).where(
            "held_out AND crash_id BETWEEN 1000 AND 2999"
        )
        predicted_positive_ids = values(
            held_out_df.where("probability > 0.5"), "crash_id"
        )
        assert predicted_positive_ids == [
            crash_id for crash_id in range(1_000, 3_000, 5) if crash_id % modulus == 0
        ]


def test_recovers_true_probabilities_without_held_out_leakage(spark):
    rng = Random(0)
    true_probabilities = {"safe": 0.1, "risky": 0.7}
    labelled_rows = [
        (crash_id, kind, crash_id % 5 == 0 or rng.random() < probability)
        for crash_id in range(3_000)
        for kind, probability in true_probabilities.items()
    ]
    cases = create_df(
        spark, [*labelled_rows, (1, "unseen", None), (1, None, None)], CASE_SCHEMA
    )
    predicted = dict(
        collect_rows(
            with_probability(cases, "outcome", ["kind"]), "kind", "probability"
        )
    )
    assert {kind: predicted[kind] for kind in true_probabilities} == pytest.approx(
        true_probabilities, abs=0.03
    )
    assert (
        predicted["safe"] < predicted["unseen"] == predicted[None] < predicted["risky"]
    )


def test_single_class_training_data_returns_probabilities(spark):
    cases = create_df(spark, [(1, "a", False), (2, "b", False)], CASE_SCHEMA)
    assert values(with_probability(cases, "outcome", ["kind"]), "probability") == [
        0.25,
        0.25,
    ]


def test_neither_model_reads_ethnicity(spark, empty_dir):
    persons, units, crashes = read_tables(
        spark, empty_dir, "primary_person", "units", "crashes"
    )
    persons = persons.drop("prsn_ethnicity_id")
    assert unit_risks.predict_injury_risk(persons, units).isEmpty()
    assert unit_risks.predict_alcohol_risk(persons, units, crashes).isEmpty()
