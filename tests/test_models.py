"""Model accuracy and data leakage tests on held-out tickets. Ticket descriptions are synthetic."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, translate

from tests.builders import make_dataframe, ticket
from tests.comparison import connect_duckdb, records, collect_sorted_tuples
from ticketmill.models import evidence, forecast, outcomes, themes, triage
from ticketmill.plans import predictions, shared_sql
from ticketmill.schemas import RAISED_ROLLUP
from ticketmill.sources.tables import read_report_rows, read_table

SPLIT_TIME = datetime(2023, 1, 1)
RESOLVED_TICKETS_SQL = f"""(
    SELECT *, greatest(time_to_resolution, 0) AS hours
    FROM {shared_sql.scored_incidents(shared_sql.latest_tickets("closed"))} WHERE resolved IS NOT NULL)"""


def run_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_breach_risk_meets_auc_threshold(spark, sample_dir):
    scored_pdf = predictions.sla_breach_risk(spark, sample_dir).toArrow().to_pandas()
    holdout_codes = run_sql(
        sample_dir,
        "SELECT incident_code FROM stored_incidents WHERE clean_date >= '2022-01-01'",
    )
    assert sorted(scored_pdf.incident_code) == sorted(code for (code,) in holdout_codes)
    assert scored_pdf.breach_probability.between(0, 1).all()

    labelled_pdf = scored_pdf.dropna()
    breached = labelled_pdf.breached.astype(bool)
    mean_rank = labelled_pdf.breach_probability.rank()[breached].mean()
    assert (mean_rank - (breached.sum() + 1) / 2) / (~breached).sum() >= 0.7


def test_breach_risk_has_no_target_leakage(spark, awkward_dir):
    split_time = datetime(2022, 2, 1)
    incidents_df = read_table(spark, awkward_dir, "stored_incidents")
    flipped_df = incidents_df.withColumn(
        "sla_met", expr("sla_met != (clean_date >= '2022-02-01')")
    )
    before, after = (
        dict(
            collect_sorted_tuples(
                outcomes.breach_risk(df, split_time),
                "incident_code",
                "breach_probability",
            )
        )
        for df in (incidents_df, flipped_df)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_breach_risk_handles_no_breaches_and_empty_training_set(spark, awkward_dir):
    incidents_df = read_table(spark, awkward_dir, "stored_incidents").withColumn(
        "sla_met", lit(True)
    )
    incidents_df.observe(Observation(), F.count("*")).count()
    no_breach_scores = collect_sorted_tuples(
        outcomes.breach_risk(incidents_df, datetime(2022, 2, 1)), "breach_probability"
    )
    assert all(0 <= risk < 0.05 for (risk,) in no_breach_scores)
    untrained_scores = collect_sorted_tuples(
        outcomes.breach_risk(incidents_df, datetime(2000, 1, 1)), "breach_probability"
    )
    assert untrained_scores == [(None,)] * incidents_df.count()


def test_resolution_estimates_beat_priority_median_baseline(spark, sample_dir):
    result_df = predictions.resolution_time_estimate(spark, sample_dir)
    holdout_sql = f"SELECT incident_code, priority, hours FROM {RESOLVED_TICKETS_SQL} WHERE resolved >= '2023-01-01'"
    assert collect_sorted_tuples(result_df.drop("predicted_hours")) == sorted(
        run_sql(sample_dir, holdout_sql)
    )

    medians_sql = f"""
        SELECT priority, median(hours) FROM {RESOLVED_TICKETS_SQL} WHERE resolved < '2023-01-01' GROUP BY 1"""
    scored_pdf = result_df.toArrow().to_pandas()

    def mean_absolute_log_error(hours):
        return np.abs(np.log1p(scored_pdf.actual_hours) - np.log1p(hours)).mean()

    assert (scored_pdf.predicted_hours >= 0).all()
    assert mean_absolute_log_error(
        scored_pdf.predicted_hours
    ) <= 0.9 * mean_absolute_log_error(
        scored_pdf.priority.map(dict(run_sql(sample_dir, medians_sql)))
    )


def test_resolution_estimates_have_no_target_leakage(spark):
    train = [
        ticket(f"P{n}", resolution_tstamp=f"03/01/2022 {9 + n}:00") for n in range(10)
    ]
    holdout = [
        ticket(
            f"N{year}", resolution_tstamp=f"01/06/{year} 00:00", support_group="unseen"
        )
        for year in (2023, 2030)
    ]
    first, second = collect_sorted_tuples(
        outcomes.resolution_estimate(
            make_dataframe(spark, train + holdout), SPLIT_TIME
        ),
        "predicted_hours",
    )
    assert first == second and 1 < first[0] < 10


@pytest.mark.parametrize("resolved", ["03/01/2022 08:00", "03/01/2022 11:00"])
def test_resolution_estimate_handles_single_training_row(spark, resolved):
    rows = [
        ticket("P", resolution_tstamp=resolved),
        ticket("N", resolution_tstamp="1/1/2023 0:00"),
    ]
    ((hours,),) = collect_sorted_tuples(
        outcomes.resolution_estimate(make_dataframe(spark, rows), SPLIT_TIME),
        "predicted_hours",
    )
    assert hours == pytest.approx(int(resolved[11:13]) - 8)


def held_out(data_dir, sheet, label_col):
    return run_sql(
        data_dir,
        f"""SELECT incident_code, {label_col} FROM {shared_sql.latest_tickets(sheet)}
        WHERE {label_col} IS NULL OR modified_at >= '2023-01-01' ORDER BY 1""",
    )


def test_cause_inference_meets_accuracy_threshold(spark, sample_dir):
    rows = collect_sorted_tuples(predictions.cause_from_description(spark, sample_dir))
    assert [row[:2] for row in rows] == held_out(sample_dir, "raised", "inc_type")
    assert all(predicted is not None for _, _, predicted in rows)
    assert np.mean([cause == predicted for _, cause, predicted in rows if cause]) >= 0.7


def test_cause_inference_uses_full_description_and_ignores_case(spark):
    def make_raised_ticket(code, text, cause=None):
        return ticket(code, "raised", incident_description=text, inc_type=cause)

    train = [make_raised_ticket(f"N{n}", "no hay red", "Red") for n in range(4)]
    train += [
        make_raised_ticket(f"P{n}", "tóner straße", "Impresión") for n in range(3)
    ]
    holdout = [
        make_raised_ticket("a", "TÓNER"),
        make_raised_ticket("b", "STRASSE"),
        make_raised_ticket("c", "relleno " * 5000 + "tóner"),
        make_raised_ticket("d", None),
        make_raised_ticket("e", "😀 unheard of"),
    ]
    inferred = collect_sorted_tuples(
        triage.infer_causes(make_dataframe(spark, train + holdout), SPLIT_TIME),
        "predicted_cause",
    )
    assert inferred == [("Impresión",)] * 3 + [("Red",)] * 2
    assert (
        collect_sorted_tuples(
            triage.infer_causes(make_dataframe(spark, holdout), SPLIT_TIME),
            "predicted_cause",
        )
        == [(None,)] * 5
    )


def test_cause_inference_does_not_cap_vocabulary_or_class_count(spark):
    class_id = col("id") % 21_000
    word = translate(class_id.cast("string"), "0123456789", "abcdefghij")
    df = spark.range(42_000).select(
        col("id").cast("string").alias("incident_code"),
        expr("make_timestamp_ntz(2022 + id div 21000, 6, 1, 0, 0, 0)").alias(
            "modified_at"
        ),
        *(lit(1).alias(name) for name in ("file_path", "row_no")),
        *(word.alias(name) for name in ("incident_description", "inc_type")),
    )
    assert (
        triage.infer_causes(df, SPLIT_TIME).where("inc_type = predicted_cause").count()
        == 21_000
    )


def test_team_suggestions_meet_top_3_accuracy_threshold(spark, sample_dir):
    rows = collect_sorted_tuples(predictions.support_group_routing(spark, sample_dir))
    assert [row[:2] for row in rows] == held_out(sample_dir, "closed", "support_group")
    assert {len(set(suggested)) for _, _, suggested in rows} == {3}
    assert np.mean([team in suggested for _, team, suggested in rows if team]) >= 0.65


def test_two_teams_are_both_suggested_by_descending_ticket_count(spark):
    train = [
        ticket(f"P{n}", support_group=team) for n, team in enumerate(["b", "a", "b"])
    ]
    suggestions_df = triage.suggest_teams(
        make_dataframe(spark, [*train, ticket("new")]), SPLIT_TIME
    )
    assert collect_sorted_tuples(suggestions_df) == [("new", None, ["b", "a"])]


@pytest.mark.parametrize("block_terms", [50, 10**6])
def test_team_suggestions_match_reference_naive_bayes_for_any_block_size(
    spark, monkeypatch, block_terms
):
    monkeypatch.setattr(triage, "_BLOCK_TERMS", block_terms)
    monkeypatch.setattr(evidence, "_SLAB_WEIGHTS", block_terms)
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Both teams in a pair get identical training tickets, so their scores tie.
    team_pairs = [
        ("z", "ñ"),
        ("a", "A"),
        ("b ", "b"),
        ("", "😀"),
        ("c", "d"),
        ("e", "f"),
    ]
    documents = [
        (rng.choice(team_pairs), rng.sample(letters[:20], rng.randrange(5)))
        for _ in range(30)
    ]
    train = [(team, tokens) for pair, tokens in documents for team in pair]
    holdout = [(None, rng.sample(letters, rng.randrange(6))) for _ in range(300)]
    ticket_counts = Counter(team for team, _ in train)
    token_totals = Counter(team for team, tokens in train for _ in tokens)
    term_counts = Counter((team, word) for team, tokens in train for word in tokens)
    vocabulary = {word for _, word in term_counts}
    most_frequent_teams = sorted(
        ticket_counts, key=lambda team: (-ticket_counts[team], team)
    )[:3]

    def predict_top_teams(tokens):
        known_words = sorted(vocabulary.intersection(tokens))
        scores = {
            team: Fraction(count)
            * math.prod(2 * term_counts[team, word] + 1 for word in known_words)
            / (2 * token_totals[team] + len(vocabulary)) ** len(known_words)
            for team, count in ticket_counts.items()
            if team in most_frequent_teams
            or any(term_counts[team, word] for word in known_words)
        }
        return sorted(scores, key=lambda team: (-scores[team], team))[:3]

    rows = [
        ticket(f"{n:03}", support_group=team, incident_description=" ".join(tokens))
        for n, (team, tokens) in enumerate(holdout + train)
    ]
    expected = [
        (f"{n:03}", None, predict_top_teams(tokens))
        for n, (_, tokens) in enumerate(holdout)
    ]
    assert (
        collect_sorted_tuples(
            triage.suggest_teams(make_dataframe(spark, rows), SPLIT_TIME)
        )
        == expected
    )


def test_forecast_beats_previous_month_mean_baseline(spark, sample_dir):
    forecast_pdf = predictions.raised_forecast(spark, sample_dir).toArrow().to_pandas()
    baseline = run_sql(
        sample_dir,
        """SELECT customer_company_group, sum(if(month_year = '2022-02-01', total_raised, 0)) / 28
        FROM stored_raised WHERE clean_date < '2022-03-01' GROUP BY 1""",
    )
    assert (
        len(forecast_pdf) == 31 * len(baseline)
        and (forecast_pdf.forecast_raised >= 0).all()
    )
    forecast_pdf["flat_error"] = (
        forecast_pdf.customer_company_group.map(dict(baseline))
        - forecast_pdf.actual_raised
    )
    forecast_pdf["error"] = forecast_pdf.forecast_raised - forecast_pdf.actual_raised
    assert (forecast_pdf.error**2).sum() <= (forecast_pdf.flat_error**2).sum()
    daily_mae = (
        forecast_pdf.groupby("clean_date")[["error", "flat_error"]].sum().abs().mean()
    )
    assert daily_mae.error < 0.8 * daily_mae.flat_error


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    monday = date(2022, 2, 28)
    weekly_pattern = [9, 5, 5, 5, 4, 0, 0]
    rows = [
        {
            "customer_company_group": "A",
            "clean_date": monday + timedelta(days=n),
            "total_raised": count,
        }
        for n, count in [
            *(
                (n, weekly_pattern[n % 7])
                for n in range(-56, 0)
                if weekly_pattern[n % 7]
            ),
            (1, 1000),
        ]
    ]
    rows.append(
        {"customer_company_group": "new", "clean_date": monday, "total_raised": 1}
    )
    result = collect_sorted_tuples(
        forecast.raised_forecast(make_dataframe(spark, rows, RAISED_ROLLUP), monday, 7)
    )
    assert [row[2] for row in result] == [0, 1000, 0, 0, 0, 0, 0]
    assert [row[3] for row in result] == pytest.approx(weekly_pattern)


def test_themes_capture_complaints_and_ignore_boilerplate(spark):
    complaints = {"la impresora no imprime": "Impresión", "el disco está lleno": None}
    templates = [
        "{}",
        "Buenos días, {}",
        "{} en EQ-0042. Muchas gracias",
        "Ayer {}. Muchas gracias",
    ]
    rows = [
        ticket(
            f"{n}-{complaint}",
            "raised",
            incident_description=template.format(complaint),
            inc_type=cause,
        )
        for complaint, cause in complaints.items()
        for n, template in enumerate(templates * 3)
    ]
    rows.append(ticket("silent", "raised"))
    summary_df = themes.summarise_themes_by_month(
        themes.assign_ticket_themes(make_dataframe(spark, rows))
    )
    columns = ("theme", "month_year", "tickets", "tickets_without_cause", "main_cause")
    assert collect_sorted_tuples(summary_df, *columns) == [
        (None, date(2022, 1, 1), 1, 1, None),
        ("disco lleno", date(2022, 1, 1), 12, 12, None),
        ("impresora no imprime", date(2022, 1, 1), 12, 0, "Impresión"),
    ]


def test_every_ticket_is_counted_under_one_theme(spark, sample_dir):
    rows = records(predictions.description_themes(spark, sample_dir))
    raised_df = read_report_rows(spark, sample_dir, "raised")
    ticket_count = raised_df.agg(count_distinct("incident_code")).first()[0]
    assert sum(row["tickets"] for row in rows) == ticket_count
    assert sum(row["tickets"] for row in rows if row["theme"]) >= 0.7 * ticket_count


def test_themes_exclude_generic_phrases_and_prefixed_duplicates(spark, sample_dir):
    theme_names = {
        row["theme"]
        for row in records(predictions.description_themes(spark, sample_dir))
    }
    assert len(theme_names) > 50 and not theme_names & {"no funciona", "revisar favor"}
    assert not [
        theme
        for theme in theme_names
        if theme and theme.partition(" ")[2] in theme_names
    ]
