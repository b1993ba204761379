"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import date

import pytest

from kithgate import Store, Tables
from kithgate.learning import duplicate_contacts, opt_out_risk, unusual_grants
from tests.support import collect_sorted_rows

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def store(spark, data_folder, tmp_path):
    return Store(spark, str(tmp_path), str(data_folder / "sf0.1"))


def compute_and_check_metrics(
    scored_df, label_col: str, metrics_df
) -> tuple[float, float]:
    """Return the ROC AUC and overall calibration error, asserting that the AUC matches the job's reported value."""
    scores_pdf = scored_df.selectExpr(f"int({label_col}) AS label", "score").toPandas()
    assert scores_pdf.score.between(0, 1).all()
    num_pos = scores_pdf.label.sum()
    num_neg = (1 - scores_pdf.label).sum()
    auc = (
        (
            scores_pdf.score.rank()[scores_pdf.label == 1].sum()
            - num_pos * (num_pos + 1) / 2
        )
        / num_pos
        / num_neg
    )
    assert metrics_df.first().area_under_roc == pytest.approx(auc, abs=0.005)
    return auc, abs(scores_pdf.score.mean() - scores_pdf.label.mean())


def test_duplicate_model_meets_auc_threshold_on_holdout(store):
    scored_df = duplicate_contacts.learn_duplicate_contacts(
        store, store.latest().tables.user_request, date(2024, 6, 21)
    )
    auc, _ = compute_and_check_metrics(
        scored_df, "label", store.latest().read("duplicate_quality")
    )
    assert auc >= 0.88


def test_opt_out_model_meets_auc_and_calibration_thresholds(store):
    scored_df = opt_out_risk.learn_opt_out_risk(store, NEW_YEAR)
    auc, calibration_error = compute_and_check_metrics(
        scored_df, "label", store.latest().read("opt_out_quality")
    )
    assert auc >= 0.64 and calibration_error <= 0.05


def test_grant_model_meets_auc_and_calibration_thresholds(store):
    scored_df = unusual_grants.learn_unusual_grants(store)
    auc, calibration_error = compute_and_check_metrics(
        scored_df, "granted", store.latest().read("grant_quality")
    )
    assert auc >= 0.82 and calibration_error <= 0.03
    assert (
        store.latest().read("unusual_grant").count()
        == scored_df.where("granted AND score < 0.05").count()
        > 0
    )


def test_model_without_training_data_predicts_even_odds(spark, odd_source, tmp_path):
    store = Store(spark, str(tmp_path), odd_source)
    scored_df = duplicate_contacts.learn_duplicate_contacts(
        store, store.latest().tables.user_request, NEW_YEAR
    )
    assert collect_sorted_rows(scored_df.select("score").distinct()) == [(0.5,)]


def test_pair_features_are_symmetric(spark, odd_source):
    tables = Tables.from_folder(spark, odd_source)
    pairs_df = tables.user_request.select("request_id", "contact_id", "other_id")
    original_features, swapped_features = (
        collect_sorted_rows(
            duplicate_contacts.add_pair_features(df, tables.contact),
            "request_id",
            "features",
        )
        for df in (pairs_df, pairs_df.toDF("request_id", "other_id", "contact_id"))
    )
    assert original_features and original_features == swapped_features


def test_future_history_does_not_leak_into_training_labels_or_features(
    spark, odd_source
):
    history_df = Tables.from_folder(spark, odd_source).subscription_history
    with_future_df, without_future_df = (
        opt_out_risk.build_member_examples(df, NEW_YEAR).selectExpr(
            "* EXCEPT (label)", "if(is_past, label, NULL)"
        )
        for df in (history_df, history_df.where("date < '2024-01-01'"))
    )
    assert (
        collect_sorted_rows(with_future_df)
        == collect_sorted_rows(without_future_df)
        != []
    )


def test_relationship_flags_do_not_leak_into_own_score(spark, odd_source):
    tables = Tables.from_folder(spark, odd_source)
    relationships_df = tables.contact_relationship
    relationship_id = (
        relationships_df.where(
            "is_active AND NOT is_permission_a_b AND NOT is_permission_a_b_v"
        )
        .first()
        .id
    )
    flagged_df = relationships_df.selectExpr(
        "* EXCEPT (is_permission_a_b)",
        f"is_permission_a_b OR id = {relationship_id} AS is_permission_a_b",
    )
    scores_before, scores_after = (
        collect_sorted_rows(
            unusual_grants.score_grants(variant).where(
                f"relationship_id = {relationship_id}"
            ),
            "direction",
            "score",
        )
        for variant in (tables, tables.replacing(contact_relationship=flagged_df))
    )
    assert scores_before == scores_after
