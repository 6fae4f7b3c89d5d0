"""Reconciliation, revenue, journeys and complaint terms on a few rows made up for these tests."""

import datetime as dt

from ridefunnel.operators import charges, journey, terms
from ridefunnel.plans import jobs
from test_hand_worked import at, table


def month(number, day=5, year=2023):
    return dt.datetime(year, number, day)


def paid(ride, transaction, usd=10.0, status="Approved", ts=month(3)):
    return {"ride_id": ride, "transaction_id": transaction, "purchase_amount_usd": usd, "charge_status": status,
            "transaction_ts": ts}


def test_every_reconciliation_status(spark):
    rides = table(spark, "ride_requests", {"ride_id": 1, "dropoff_ts": at(9, 0)}, {"ride_id": 1},
                  {"ride_id": 2, "dropoff_ts": at(9, 0)}, {"ride_id": 3, "dropoff_ts": at(9, 0)}, {"ride_id": 4},
                  {"ride_id": 5}, {"ride_id": 7, "dropoff_ts": at(9, 0)})
    payments = table(spark, "payments", paid(1, 100, 7.25), paid(1, 100, 7.25), paid(1, 101, 7.25, "Declined"),
                     paid(2, 102, 5.0, "approved"), paid(2, 103, 5.0, None), paid(3, 104, None), paid(3, 105, 0.5),
                     paid(4, 106), paid(5, 107, 1.0, "Declined"), paid(6, 108))
    rows = {r.ride_id: tuple(r)[1:] for r in charges.reconcile_payments(rides, payments).collect()}
    assert rows == {1: (1, 1, 7.25, "settled"), 2: (0, 2, 0.0, "unpaid"), 3: (2, 0, 0.5, "charged_again"),
                    4: (1, 0, 10.0, "unfinished_ride"), 6: (1, 0, 10.0, "unknown_ride"), 7: (0, 0, 0.0, "unpaid")}


def test_reconciliation_job_can_be_repeated(spark, odd, tmp_path):
    def published():
        jobs.payment_reconciliation_job(spark, odd, str(tmp_path))
        return [sorted(map(tuple, spark.read.parquet(str(tmp_path / name)).collect()))
                for name in ("rides", "open_cases", "status_totals")]
    rides, open_cases, totals = published()
    assert open_cases == [r for r in rides if r[-1] != "settled"] and len(open_cases) < len(rides)
    assert {status: n for status, n, _ in totals} == {s: sum(r[-1] == s for r in rides) for s in {r[-1] for r in rides}}
    assert published() == [rides, open_cases, totals]


def test_a_charge_counts_once_per_cohort_however_many_links_lead_to_it(spark):
    downloads = table(spark, "app_downloads", {"app_download_key": "a", "platform": "ios", "download_ts": month(1)},
                      {"app_download_key": "a", "platform": "ios", "download_ts": month(1)},
                      {"app_download_key": "b", "platform": "ios", "download_ts": month(1, 9)},
                      {"app_download_key": "c", "platform": None, "download_ts": month(2)},
                      {"app_download_key": "d", "platform": "web", "download_ts": month(12)},
                      {"app_download_key": "e", "platform": "web"})
    # User 1 signed up from two downloads of one cohort; ride 11 belongs to users 1 and 2.
    signups = table(spark, "signups", {"user_id": 1, "session_id": "a"}, {"user_id": 1, "session_id": "b"},
                    {"user_id": 2, "session_id": "b"}, {"user_id": 2, "session_id": "c"}, {"user_id": 3, "session_id": "c"})
    rides = table(spark, "ride_requests", {"ride_id": 10, "user_id": 1}, {"ride_id": 10, "user_id": 1},
                  {"ride_id": 11, "user_id": 1}, {"ride_id": 11, "user_id": 2}, {"ride_id": 12, "user_id": 3})
    payments = table(spark, "payments", paid(10, 1, 4.0, ts=month(2)), paid(10, 1, 4.0, ts=month(2)),
                     paid(11, 2, 1.0, ts=month(4)), paid(12, 3, 8.0, ts=month(1)), paid(12, 4, 9.0, "Declined", month(8)),
                     paid(12, 5, None, ts=month(3)))
    rows = charges.platform_revenue_curve(downloads, signups, rides, payments).collect()
    curves = {}
    for r in sorted(rows, key=lambda r: r.months_since):
        curves.setdefault((r.platform, r.download_month.month, r.downloads), []).append(r.revenue_usd)
        assert r.revenue_per_download == r.revenue_usd / r.downloads
    assert curves == {("ios", 1, 2): [0.0, 4.0, 4.0, 5.0], (None, 2, 1): [8.0, 8.0, 9.0]}


def test_revenue_needs_an_approved_charge(spark, sf001):
    downloads, signups, rides = (table(spark, "app_downloads", {"app_download_key": "a", "download_ts": month(1)}),
                                 table(spark, "signups"), table(spark, "ride_requests"))
    declined = table(spark, "payments", paid(1, 1, status="Declined"))
    assert charges.platform_revenue_curve(downloads, signups, rides, declined).count() == 0


def test_furthest_stage_is_the_last_one_reached(spark):
    signups = table(spark, "signups", *[{"user_id": u, "signup_ts": at(1, 0)} for u in range(1, 8)],
                    {"user_id": 1, "signup_ts": at(0, 30)}, {"user_id": 7})
    rides = table(spark, "ride_requests", {"ride_id": 20, "user_id": 2, "request_ts": at(2, 0)},
                  {"ride_id": 30, "user_id": 3, "request_ts": at(3, 0)}, {"ride_id": 30, "user_id": 3, "accept_ts": at(3, 1)},
                  {"ride_id": 40, "user_id": 4, "dropoff_ts": at(4, 0)}, {"ride_id": 50, "user_id": 5},
                  {"ride_id": 51, "user_id": 5, "request_ts": at(5, 0)}, {"ride_id": 90, "user_id": 99})
    payments = table(spark, "payments", paid(50, 1, 3.0), paid(50, 1, 3.0), paid(50, 2, None), paid(40, 3, status="Declined"))
    reviews = table(spark, "reviews", {"review_id": 1, "user_id": 6}, {"review_id": 1, "user_id": 6}, {"review_id": 2, "user_id": 6})
    rows = {r.user_id: r for r in journey.rider_journeys(signups, rides, payments, reviews).collect()}
    assert [rows[u].furthest_stage for u in range(1, 8)] == [
        "signup", "ride_requested", "ride_accepted", "ride_completed", "payment", "review", "signup"]
    assert tuple(rows[3])[2:8] == (at(3, 0), 1, 1, 0, 0, 0.0)
    assert tuple(rows[5])[2:9] == (at(5, 0), 2, 0, 0, 1, 3.0, 0)
    assert rows[1].signup_ts == at(0, 30) and rows[6].reviews == 2 and len(rows) == 7


def test_users_of_one_stage_are_read_alone(spark, sf001, tmp_path):
    published = jobs.rider_journey_job(spark, sf001, str(tmp_path)).where("furthest_stage = 'payment'")
    assert "PartitionFilters: [isnotnull(furthest_stage" in published._jdf.queryExecution().toString()
    totals = {r.furthest_stage: r.users for r in spark.read.parquet(str(tmp_path / "stage_totals")).collect()}
    assert totals["payment"] == published.count()


def test_terms_of_reviews(spark):
    rows = [{"review_id": 1, "rating": 1, "review": "Driver didN'T  wait.\nDriver late"},
            {"review_id": 1, "rating": 1, "review": "Driver didN'T  wait.\nDriver late"},
            {"review_id": 2, "rating": 2, "review": None}, {"review_id": 3, "rating": 5, "review": "cafÉ driver"},
            {"review_id": 4, "rating": 3, "review": "average"}, {"review_id": 5, "rating": None, "review": "unrated"}]
    found = {r.term: tuple(r)[1:] for r in terms.complaint_terms(table(spark, "reviews", *rows)).collect()}
    low, high = (1, 0, 0.5, 0.0), (0, 1, 0.0, 1.0)
    assert found == {"driver": (1, 1, 0.5, 1.0), "caf": high, "caf driver": high} | dict.fromkeys(
        ["did", "not", "wait", "late", "driver did", "did not", "not wait", "wait driver", "driver late"], low)
    only_low = terms.complaint_terms(table(spark, "reviews", rows[0])).first()
    assert only_low.high_share is None
