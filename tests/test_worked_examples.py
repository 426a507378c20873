"""Small test cases with hand-computed expected results. All people and addresses are synthetic."""

import csv
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from math import sqrt

import numpy as np
import pytest

from campaign_engine.columns import BASE_SCORE, FEATURES, OUTCOME
from campaign_engine.frames import create_local_df
from campaign_engine.operators.profiling import describe
from campaign_engine.plans.email_campaign import run_email_campaign
from campaign_engine.plans.scoring import export_segments
from campaign_engine.queries.campaigns_sql import CAMPAIGN_FEATURE_HISTORY
from campaign_engine.queries.catalog import QUERIES
from campaign_engine.sources.synthetic import TRUE_MODEL
from campaign_engine.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.comparing import (
    assert_same_rows,
    read_csv_export,
    fetch_duckdb_df,
    collect_rows,
)
from tests.support.failures import Interrupted, failing_before
from tests.support.warehouses import (
    make_adjustment,
    contact,
    customer,
    make_table_df,
    order,
    make_upload_lines,
    write_warehouse,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: collect_rows(
        QUERIES[query_name](spark, write_warehouse(tmp_path, **tables))
    )


def campaign(key, first=date(2026, 3, 2), last=date(2026, 3, 9)):
    return {
        "campaign_id": key,
        "channel": "email",
        "window_start": first,
        "window_end": last,
    }


def make_member(key, segment, base=2.0, campaign_id=1):
    return {
        "campaign_id": campaign_id,
        "enterprise_id": key,
        "segment": segment,
        BASE_SCORE: base,
    }


def make_march_order(order_id, key, day=5):
    return order(order_id, key, order_date=datetime(2026, 3, day))


def make_one_customer_per_decile():
    """Return ten customers, where customer n falls in decile n."""
    return [customer(key, base=(11 - key) / 2) for key in range(1, 11)]


def listed(key, month=5):
    return {
        "email_address": f"BUYER{key}@mail.example",
        "file_date": date(2026, month, 1),
    }


def test_uploads_move_customers_between_tiers(answer):
    lines = make_upload_lines(
        "a.csv",
        1,
        *(f"{prefix},0,0,0,0,0,,,,,," for prefix in ("1,0", "2,4.5", "99,8")),
    )
    rows = answer(
        "upload_tier_changes",
        customer_signals=make_one_customer_per_decile(),
        upload_lines=lines,
    )
    expected = [
        ("Priority", "Suppress", 1, 0.2227 - 0.348645),
        ("New", "Priority", 1, None),
    ]
    assert_same_rows(rows, [*expected, ("High Reach", "High Reach", 1, 0.0)])


def test_balance_check_flags_only_biased_holdout(answer):
    biased = [
        make_member(key, "TH"[key % 2], base=6.0 - 4 * (key % 2)) for key in range(20)
    ]
    balanced = [
        make_member(key, "TH"[key % 2], 6.0 - 4 * (key < 10), campaign_id=2)
        for key in range(20)
    ]
    tables = {
        "campaign_audiences": biased + balanced,
        "campaign_calendar": map(campaign, (1, 2)),
    }
    rows = answer("holdout_balance_check", **tables)
    std_error = sqrt(80 / 19 * (1 / 10 + 1 / 10))
    flagged = [row for row in rows if row[-1]]
    assert_same_rows(flagged, [(1, BASE_SCORE, 6.0, 2.0, std_error, sqrt(19), True)])


def test_audit_counts_sends_suppressed_before_and_after_window_start(answer):
    records = [contact(key, deceased_flag="Y") for key in (1, 5)]
    records.append(contact(2, nixie_flag="X", loaded_at=datetime(2026, 3, 2)))
    assert answer(
        "suppressed_sends_audit",
        campaign_audiences=[
            make_member(key, "H" if key == 5 else "T") for key in range(1, 6)
        ],
        campaign_calendar=[campaign(1)],
        contact_records=records,
    ) == [(1, "email", 4, 1, 1, 0.25)]


def test_email_status_uses_latest_snapshot(answer):
    rows = answer(
        "send_list_email_status",
        customer_signals=make_one_customer_per_decile(),
        order_headers=[order(key, key) for key in (1, 2, 3, 7)],
        email_safelist=[listed(1), listed(2, month=4), listed(7)],
    )
    assert [row[-3:] for row in sorted(rows)] == [
        ("emailable", "buyer1@mail.example", False),
        ("unsubscribed", None, False),
        *[("never_listed", None, False)] * 4,
    ]


def test_shared_email_is_flagged_as_duplicate_except_for_top_ranked_customer(answer):
    shared_emails = {3: "BUYER2@mail.example", 5: "buyer2@mail.example"}
    orders = [
        order(key, key, email_address=address) for key, address in shared_emails.items()
    ]
    rows = answer(
        "send_list_email_status",
        customer_signals=make_one_customer_per_decile(),
        order_headers=[order(2, 2), order(4, 4), *orders],
        email_safelist=[listed(2), listed(4)],
    )
    assert [row[-1] for row in sorted(rows)] == [False, False, True, False, True, False]


def test_each_buyer_in_campaign_window_has_one_origin(answer):
    rows = answer(
        "campaign_buyer_origins",
        campaign_audiences=[
            make_member(1, "T"),
            make_member(2, "H"),
            make_member(5, "T"),
        ],
        campaign_calendar=[campaign(1)],
        order_headers=[
            *(make_march_order(key, key) for key in range(1, 5)),
            make_march_order(8, 1),
            order(9, 4),
        ],
    )
    revenue_by_origin = {
        "contacted": 220,
        "held_out": 110,
        "new": 110,
        "not_selected": 110,
    }
    assert sorted(rows) == [
        (1, origin, 1, amount, 0.25) for origin, amount in revenue_by_origin.items()
    ]


def test_deceased_date_uses_earliest_flagged_record(answer):
    deceased_records = [
        contact(1, deceased_flag="Y", loaded_at=datetime(2026, m, 1)) for m in (4, 2)
    ]
    records = [contact(1), *deceased_records, contact(2, deceased_flag="y")]
    assert answer("deceased_customers", contact_records=records) == [
        (1, 2, 3, datetime(2026, 2, 1))
    ]


def test_top_driver_varies_by_decile(answer):
    customers = [customer(1, base=2.0, flags=(1, 0, 0, 0, 0)), customer(2, base=2.0)]
    top_decile, bottom_decile = sorted(
        answer("driver_mix_by_decile", customer_signals=customers)
    )
    assert (top_decile[0], *top_decile[-5:]) == (
        1,
        25,
        75,
        0,
        "Seasonal Return Signal",
        75,
    )
    assert (bottom_decile[0], *bottom_decile[-5:]) == (
        10,
        100,
        0,
        0,
        "Customer Health Score",
        100,
    )


def test_household_linked_through_suppressed_member_gets_one_mail_piece(answer):
    rows = answer(
        "household_send_list",
        customer_signals=make_one_customer_per_decile(),
        contact_records=[
            contact(1, deceased_flag="Y"),
            contact(3, address="1 SAMPLE ST"),
        ],
        order_headers=[order(1, 1), order(2, 5, email_address="Buyer1@mail.example")],
    )
    mail_pieces = [(*row[:2], *row[-2:]) for row in sorted(rows)]
    assert mail_pieces == [(1, 3, 3, 2), (2, 2, 1, 1), (4, 4, 1, 1), (6, 6, 1, 1)]


def test_holdout_sizes_for_25_percent_baseline_rate(answer):
    rows = answer(
        "holdout_size_plan",
        campaign_audiences=[
            make_member(key, "H" if key < 4 else "T") for key in range(400)
        ],
        campaign_calendar=[
            campaign(1),
            campaign(2, date(2026, 6, 1), date(2026, 6, 9)),
        ],
        order_headers=[make_march_order(0, 0)],
    )
    # Detecting a 100% lift with holdout size h and treatment size t requires
    # 0.1875 / h + 0.25 / t <= (0.25 / 2.801585)^2, which is 0.007963.
    assert sorted(row[2:] for row in rows)[-2:] == [
        (50, 2, 400, 0.25, None, 212),
        (100, 2, 400, 0.25, 26, 55),
    ]


def test_customer_reenters_pool_when_reactivation_order_is_cancelled(answer):
    old_dates = dict.fromkeys(["order_date", "loaded_at"], datetime(2023, 6, 15))
    reactivation_order = order(
        9, 1, order_date=datetime(2024, 9, 5), loaded_at=datetime(2024, 10, 1)
    )
    rows = answer(
        "reactivation_pool_history",
        order_headers=[
            *(order(key, 1, **old_dates) for key in range(3)),
            reactivation_order,
        ],
        order_adjustments=[make_adjustment(9)],
    )
    assert sorted(rows) == [
        (1, date(2024, 8, 1), Decimal(330), date(2024, 11, 1), "returned"),
        (1, date(2025, 2, 1), Decimal(330), date(2025, 7, 1), "expired"),
    ]


def test_late_arriving_credit_ends_pool_membership_but_preserves_history(answer):
    old_dates = dict.fromkeys(["order_date", "loaded_at"], datetime(2023, 6, 15))
    late_credit = old_dates | {
        "loaded_at": datetime(2024, 10, 9),
        "merchandise_amount": Decimal(-500),
    }
    rows = answer(
        "reactivation_pool_history",
        order_headers=[
            *(order(key, 1, **old_dates) for key in range(3)),
            order(9, 1, **late_credit),
        ],
    )
    assert rows == [(1, date(2024, 8, 1), Decimal(330), date(2024, 11, 1), "expired")]


@pytest.mark.parametrize("scenario", ["sample"])
@pytest.mark.query("customer_uplift_scores")
def test_uplift_for_customers_without_orders_matches_two_model_reference(
    result, data_dir
):
    history_pdf = fetch_duckdb_df(
        data_dir,
        f"""FROM ({CAMPAIGN_FEATURE_HISTORY}) JOIN campaign_calendar USING (campaign_id)
        WHERE segment IN ('T', 'H') AND window_end < '2026-06-01' AND isfinite({BASE_SCORE})""",
    )
    non_buyers_pdf = fetch_duckdb_df(
        data_dir,
        "FROM customer_signals ANTI JOIN order_headers ON enterprise_id = customer_id",
    ).merge(result.to_pandas())
    x = history_pdf[list(FEATURES)].to_numpy(float)
    lower, upper = np.percentile(x, [2, 98], axis=0)
    for segment, column in (("T", "p_contacted"), ("H", "p_held_out")):
        segment_mask = (history_pdf.segment == segment).to_numpy()
        beta = brute_force.fit_logistic_newton(
            x[segment_mask].clip(lower, upper),
            history_pdf[OUTCOME].to_numpy()[segment_mask],
            1,
            1,
        )
        logits = beta[0] + beta[1] * non_buyers_pdf[BASE_SCORE].clip(lower[0], upper[0])
        np.testing.assert_allclose(
            non_buyers_pdf[column], brute_force.sigmoid(logits), rtol=1e-5
        )
    assert (
        len(non_buyers_pdf)
        and (
            non_buyers_pdf.uplift
            == non_buyers_pdf.p_contacted - non_buyers_pdf.p_held_out
        ).all()
    )


def test_restarted_email_run_reuses_model_and_deduplicates_addresses(spark, tmp_path):
    orders = [order(key, key) for key in (1, 2, 4, 5, 9, 10)]
    orders += [
        order(20, 3, email_address="Buyer2@mail.example"),
        order(21, 4, email_address=""),
    ]
    folder = write_warehouse(
        tmp_path,
        campaign_calendar=[
            campaign(1),
            campaign(2, date(2026, 6, 8), date(2026, 6, 9)),
        ],
        customer_signals=make_one_customer_per_decile(),
        upload_lines=make_upload_lines("a.csv", 1, "10,9,0,0,0,0,0,,,,,,"),
        order_headers=orders,
        contact_records=[contact(1, deceased_flag="Y")],
        email_safelist=[*map(listed, (1, 2, 4, 9, 10)), listed(5, month=4)],
    )

    def run_campaign(model):
        paths = f"{folder}/state", f"{folder}/run"
        return run_email_campaign(
            Warehouse(spark, folder), model, date(2026, 6, 1), *paths
        )

    with failing_before(tmp_path, "_stages/scored"), pytest.raises(Interrupted):
        run_campaign(TRUE_MODEL)
    rows = sorted(
        collect_rows(
            run_campaign(
                replace(TRUE_MODEL, coefficients=dict.fromkeys(FEATURES, -1.0))
            )
        )
    )
    assert [(row[0], row[1], row[4]) for row in rows] == [
        (2, 2, 3),
        (2, 4, 5),
        (2, 10, 1),
    ]
    recipients = [row[2] for row in rows if row[-1] == "T"]
    assert [
        line[2] for line in read_csv_export(tmp_path / "run/send_file")[1]
    ] == recipients
    assert len(recipients) == 2


def test_segment_export_uses_stable_paths_and_removes_stale_partitions(spark, tmp_path):
    def export(customers):
        export_segments(
            make_table_df(spark, "customer_signals", customers),
            TRUE_MODEL,
            str(tmp_path),
        )
        return tmp_path / "segments" / "current"

    first_export = export([customer(1, base=0.0, flags=(1, 0, 0, 0, 0))])
    assert (first_export / "tier=suppress" / "driver=seasonal").is_dir()
    second_export = export(make_one_customer_per_decile()[::-1])
    assert not list(second_export.glob("*/driver=seasonal"))
    part_files = sorted(second_export.glob("tier=suppress/driver=health/*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [(row["Customer ID"], row["Converted"]) for row in rows] == [
        (str(key), "0") for key in range(7, 11)
    ]


def test_describe_handles_large_offset_constant_single_and_missing_values(spark):
    columns = ("far_off", "constant", "lone", "missing")
    values = [
        (1e9 - 1, 0.1, 5.0, None),
        (1e9, 0.1, None, np.nan),
        (1e9 + 1, 0.1, np.inf, None),
    ]
    df = create_local_df(spark, values, ", ".join(f"{name} double" for name in columns))
    assert {row[0]: row[1:5] for row in describe(df, columns).collect()} == {
        "far_off": (3, 0, 1e9, 1.0),
        "constant": (3, 0, 0.1, 0.0),
        "lone": (1, 2, 5.0, None),
        "missing": (0, 3, None, None),
    }


def audience(campaign_id, segment, *customer_ids, base=None):
    common_fields = {"campaign_id": campaign_id, "segment": segment, BASE_SCORE: base}
    return [common_fields | {"enterprise_id": key} for key in customer_ids]


def make_march_orders(*customer_days):
    """Return one March order for each (customer ID, day of month) pair."""
    customer_timestamps = [
        (key, datetime(2026, 3, day, 12)) for key, day in customer_days
    ]
    return [
        order(order_id, key, order_date=timestamp)
        for order_id, (key, timestamp) in enumerate(customer_timestamps)
    ]


def test_covariate_adjustment_removes_lift_explained_by_scores(answer):
    """All four high scorers buy and nobody else does; by chance, three are in the treatment group."""
    high_scorers = [
        *audience(1, "T", 1, 2, 3, base=8.0),
        *audience(1, "H", 4, base=8.0),
    ]
    low_scorers = [*audience(1, "T", 5, base=0.0), *audience(1, "H", 6, 7, 8, base=0.0)]
    (row,) = answer(
        "adjusted_holdout_lift",
        campaign_calendar=[campaign(1)],
        campaign_audiences=high_scorers + low_scorers,
        order_headers=make_march_orders((1, 5), (2, 5), (3, 5), (4, 5)),
    )
    slope = 1 / (0.437823 - 0.2227)
    std_error = sqrt(2 * 0.75 * 0.25 / 4)
    assert row == pytest.approx((1, 4, 4, 0.5, std_error, slope, 0, 0, 0, 0), abs=1e-7)


def test_payback_deduplicates_costs_and_charges_per_piece_for_treatment_only(answer):
    """The treatment group spends 220, 110 and 0; the holdout group spends 110 and 0."""
    cost_lines = [
        (1, Decimal(100), None),
        (1, Decimal(100), None),
        (2, Decimal(-5), Decimal(5)),
    ]
    (row,) = answer(
        "campaign_payback",
        campaign_calendar=[campaign(1)],
        campaign_audiences=[*audience(1, "T", 1, 2, 3), *audience(1, "H", 4, 5)],
        order_headers=make_march_orders((1, 2), (1, 9), (2, 9), (3, 10), (4, 9)),
        campaign_costs=[
            {
                "cost_id": key,
                "campaign_id": 1,
                "fixed_cost": fixed,
                "cost_per_piece": per_piece,
            }
            for key, fixed, per_piece in cost_lines
        ],
    )
    std_error = 3 * sqrt(2 * 110**2 / 3 / 3 + 55**2 / 2)
    assert_same_rows([row], [(1, 3, 2, 165.0, std_error, Decimal(110), 55.0, 1.5)])


def test_attribution_uses_last_touch_and_excludes_holdouts(answer):
    later_window = date(2026, 3, 5), date(2026, 3, 7)
    attributed_orders = answer(
        "campaign_order_attribution",
        campaign_calendar=[
            campaign(1),
            campaign(2, *later_window),
            campaign(3, *later_window),
        ],
        campaign_audiences=[
            *audience(1, "T", 7, 7, 8),
            *audience(2, "T", 7),
            *audience(2, "H", 8, 9),
            *audience(3, "T", 7),
        ],
        order_headers=make_march_orders((7, 4), (7, 6), (8, 6), (9, 6)),
    )
    attributions = [row[2:5] for row in sorted(attributed_orders)]
    assert attributions == [(1, 1, 2), (2, 3, 1), (1, 1, 4), (None, 0, None)]


def test_purchase_curve_right_censors_members_of_recent_send(answer):
    """Of five members, one buys on day 0, one is censored on day 1, and one of the rest buys later."""
    curve = answer(
        "time_to_purchase_curves",
        campaign_calendar=[
            campaign(1),
            campaign(2, date(2026, 5, 30), date(2026, 6, 5)),
        ],
        campaign_audiences=audience(1, "T", 1, 2, 3, 4, base=8.0)
        + audience(2, "T", 5, base=8.0),
        order_headers=[
            *make_march_orders((1, 2), (1, 3), (2, 22), (3, 1)),
            order(9, 5, order_date=datetime(2026, 6, 1)),
        ],
    )
    expected_points = [
        (0, 5, 1, 0, 0.2),
        (1, 4, 0, 1, 0.2),
        (20, 3, 1, 0, 7 / 15),
        (90, 2, 0, 2, 7 / 15),
    ]
    assert_same_rows(
        curve, [("Customer Health Score", "T", *point) for point in expected_points]
    )
