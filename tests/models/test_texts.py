"""Tests for charge classification and damage topic modelling on synthetic texts and typos."""

from random import Random

from tests.support import (
    assert_matches_sql,
    run_duckdb,
    collect_rows,
    table,
    values,
    write_tables,
)
from wreckon.models.charge_classes import charge_class_model, classify_charges
from wreckon.models.damage_topics import NO_TOPIC, damage_text_topics, assign_topics
from wreckon.plain_sql import load_statement


def test_predicts_a_training_label_for_every_charge(spark, any_dir):
    classified_df = charge_class_model(spark, any_dir)
    assert_matches_sql(
        classified_df.drop("predicted_class"), any_dir, load_statement("charge_texts")
    )
    labelled = run_duckdb(any_dir, load_statement("labelled_charges")).fetchall()
    training_labels = {label for _, label, held_out in labelled if not held_out}
    assert set(values(classified_df, "predicted_class")) <= training_labels


def test_meets_accuracy_thresholds_on_held_out_and_unseen_charges(
    spark, large_sample_dir
):
    predictions = {
        row.charge: row for row in charge_class_model(spark, large_sample_dir).collect()
    }
    labelled = run_duckdb(
        large_sample_dir, load_statement("labelled_charges")
    ).fetchall()
    test_set = [(text, label) for text, label, held_out in labelled if held_out]
    unseen = [
        (text, label)
        for text, label in test_set
        if not predictions[text].seen_in_training
    ]
    for cases, min_accuracy in [(test_set, 0.9), (unseen, 0.8)]:
        correct_count = sum(
            predictions[text].predicted_class == label for text, label in cases
        )
        assert len(cases) >= 50 and correct_count / len(cases) >= min_accuracy


def test_handles_typos_and_long_texts_without_label_leakage(spark):
    long_text = "0 " * 10_000 + "speeding"
    labelled = [
        (1, "SPEEDING", "SPEED"),
        (2, "RAN RED LIGHT", "SIGNAL"),
        (3, "RAN RED LIGHT", "SIGNAL"),
        (5, "spedding", "HELD OUT"),
        (None, "red lihgt", "NO CRASH"),
        (6, long_text, None),
    ]
    records = [
        dict(zip(("crash_id", "charge", "offense_class"), row)) for row in labelled
    ]
    classified_df = classify_charges(table(spark, "charges", records))
    unseen = collect_rows(
        classified_df.filter("NOT seen_in_training"), "charge", "predicted_class"
    )
    assert dict(unseen) == {
        "spedding": "SPEED",
        "red lihgt": "SIGNAL",
        long_text: "SPEED",
    }


def test_recovers_synthetic_topics_despite_typos_and_extra_text(spark):
    random = Random(0)
    topics = random.choices(
        ["WIRE FENCE", "STREET LAMP", "SHOP WINDOW", "NO DAMAGE"], k=2_000
    )

    def add_noise(topic: str) -> str:
        typo_index = random.randrange(len(topic))
        with_typo = topic[:typo_index] + topic[typo_index + 1 :]
        return random.choice(
            [*[topic] * 5, topic.lower(), with_typo, f"{topic}, owner told"]
        )

    notes = [
        {"crash_id": n, "damaged_property": add_noise(topic)}
        for n, topic in enumerate(topics)
    ]
    assigned_df = assign_topics(table(spark, "damages", notes))
    assert collect_rows(assigned_df, "crash_id", "topic") == list(enumerate(topics))


def test_topics_count_distinct_crashes_and_group_unassigned_notes_separately(
    spark, tmp_path
):
    notes = [
        (1, "FENCE"),
        (1, "FENCE"),
        (1, "fence"),
        (None, "FENCE"),
        (2, "12"),
        (3, None),
    ]
    records = [
        {"crash_id": crash_id, "damaged_property": text} for crash_id, text in notes
    ]
    topics_df = damage_text_topics(spark, write_tables(tmp_path, {"damages": records}))
    assert collect_rows(topics_df) == [(NO_TOPIC, 1, 1, 1), ("FENCE", 1, 3, 2)]


def test_every_note_has_exactly_one_topic(spark, any_dir):
    (note_count,) = run_duckdb(
        any_dir, load_statement("property_note_count")
    ).fetchone()
    assert sum(values(damage_text_topics(spark, any_dir), "notes")) == note_count
