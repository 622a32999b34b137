"""Worked examples on small rows built here, including NULLs, ties and repeats."""

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from parcelcalc.operators import accounts, costs, pricing, relational, weights
from parcelcalc.params import WEIGHT_CLASS_NAMES, MonthWindow, PriceCodes, closed_months, product, weight_months
from parcelcalc.sources.tables import SCHEMAS

D = dt.date


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_cost_drivers_example(spark):
    rows = [("paket", "A", 202405, 10.0, 2.0), ("paket", "A", 202405, 5.0, None), ("paket", "A", 202405, None, 3.0),
            ("paket", "A", 202405, 30.0, 4.0), ("paket", "B", 202405, 5.0, None), ("paket", "A", 202406, 1.0, 1.0),
            ("warenpost", "A", 202405, 99.0, 1.0)]
    out = {(r.abrnr, r.monat): r for r in costs.cost_drivers(frame(spark, "cost_drivers", rows), 202405, product("paket")).collect()}
    assert set(out) == {("A", 202405), ("B", 202405)}
    a = out[("A", 202405)]
    assert (a.volumen, a.absatz, a.raummass, a.menge) == (140.0, 40.0, 3.5, 45.0)
    b = out[("B", 202405)]
    assert (b.volumen, b.absatz, b.raummass, b.menge) == (0.0, None, None, 5.0)


def test_exclusion_rules(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")

    def kept(keys, null_matches):
        lst = spark.createDataFrame([(k,) for k in keys], "key string")
        op = relational.exclude_matching if null_matches else relational.exclude_listed
        return sorted(op(df, "x", lst).collect(), key=lambda r: (r.x is None, r.x))

    assert [r.x for r in kept(["a"], True)] == ["b", None]
    assert [r.x for r in kept(["a", None], True)] == ["b"]
    assert [r.x for r in kept([None], True)] == ["a", "b"]
    assert [r.x for r in kept([], True)] == ["a", "b", None]
    assert [r.x for r in kept(["a"], False)] == ["b"]
    assert [r.x for r in kept(["a", None], False)] == ["b"]
    assert [r.x for r in kept([None], False)] == ["a", "b", None]
    assert [r.x for r in kept([], False)] == ["a", "b", None]


def test_profile_example(spark):
    months = MonthWindow(202305, 202404)
    mv = [("5000000001", "01", "01", 2024, 1, 2.0, 10), ("5000000001", "01", "01", 2024, 3, 4.0, 10),
          ("5000000001", "01", "01", 2024, 4, 3.0, 20), ("5000000002", "01", "01", 2024, 4, 1.0, 5),
          (None, "01", "01", 2024, 4, 1.0, 5), ("5000000003", "01", "01", 2024, 2, None, None)]
    since = frame(spark, "customer_since", [("50000000010101", "5000000001", 202403), ("50000000010101", "5000000001", None),
                                            ("50000000030101", "5000000003", 202301)])
    excluded = spark.createDataFrame([], "key string")
    base = accounts.base_rows(frame(spark, "monthly_volume", mv), excluded, months)
    s = accounts.customer_since(since)
    prof = {r.abrnr: r for r in accounts.profile(base, s, months).collect()}
    assert set(prof) == {"50000000010101", "50000000030101"}
    a = prof["50000000010101"]
    assert a.kunden_seit == 202401
    assert (a.amount_01m, a.vol_01m_avg, a.amount_03m, a.vol_03m_avg) == (20, 3.0, 30, 3.33)
    assert a.amount_06m is None and a.vol_12m_avg is None
    z = prof["50000000030101"]
    assert z.mnt_202402 == 0 and z.vol_202402 == 0.0 and z.amount_12m == 0 and z.vol_12m_avg is None
    dup = {r.abrnr: r.anzahl for r in accounts.duplicate_since(accounts.monthly_volume_per_account(base, s)).collect()}
    assert dup == {"50000000010101": 2}
    missing = {r.abrnr: r.sendungen for r in accounts.missing_since(base, s).collect()}
    assert missing == {"50000000020101": 5}


def test_weight_distribution_example(spark):
    rows = [("X", "5000000001", "K1", 0.5), ("X", "5000000001", "K1", 1.0), ("X", "5000000001", "K1", 1.5),
            ("X", "5000000001", "K1", 3.0), ("Y", "5000000002", "K1", 1.5), ("Y", "5000000002", "K1", 1.5)]
    owned = spark.createDataFrame(rows, "abrnr string, ekpnr string, kalknr string, gewicht double")
    hist = weights.weight_histogram(owned, ["abrnr", "ekpnr"])
    contract_rows = spark.createDataFrame([("X", "5000000001", "K1"), ("Y", "5000000002", "K2")], "abrnr string, ekpnr string, kalknr string")
    shares = {r.abrnr: r for r in weights.class_shares(hist, contract_rows).collect()}
    assert shares["X"].gewicht_avg == 1.5 and shares["X"].anteil_gewicht_bis01kg == 0.5
    assert shares["Y"].anteil_gewicht_bis02kg == 1.0
    dist = weights.distribution(weights.class_shares(hist, contract_rows)).collect()
    assert len(dist) == 1
    d = dist[0]
    assert (d.gewicht_avg_est, d.anz_kunde) == (1.5, 2.0)
    assert (d.anteil_gewicht_bis01kg_est, d.anteil_gewicht_bis02kg_est, d.anteil_gewicht_bis05kg_est) == (0.25, 0.625, 0.125)


def test_announcement_window_and_month_counting(spark):
    months = MonthWindow(202401, 202404)
    scans = frame(spark, "scan_events", [
        ("S1", 2.0, "5000000001", D(2024, 3, 10), "01", "01", dt.datetime(2024, 3, 10)),
        ("S1", 2.0, "5000000001", D(2024, 4, 2), "01", "01", dt.datetime(2024, 4, 2)),
        ("S2", 1.0, "5000000003", D(2024, 3, 10), "01", "01", dt.datetime(2024, 3, 10)),
    ])
    anns = frame(spark, "announcements", [
        ("S1", "5000000002", dt.datetime(2024, 1, 31, 0, 0), "01", "02"),
        ("S1", "5000000009", dt.datetime(2024, 1, 30, 23, 59), "01", "09"),
        ("S2", "5000000008", dt.datetime(2024, 1, 30, 12, 0), "62", "01"),
    ])
    out = {(r.sendungs_code, r.jahr_monat): r for r in weights.attribute_owners(scans, anns, months).collect()}
    assert out[("S1", 202403)].owner == "5000000002" and out[("S1", 202403)].owner_teiln == "02"
    assert out[("S1", 202404)].owner == "5000000001" and not out[("S1", 202404)].announced
    assert out[("S2", 202403)].owner == "5000000003"
    late = frame(spark, "announcements", [("S1", "5000000007", dt.datetime(2024, 3, 31, 18, 0), None, None)])
    again = {(r.sendungs_code, r.jahr_monat): r for r in weights.attribute_owners(scans, anns.unionByName(late), months).collect()}
    assert again[("S1", 202403)].owner == "5000000007"
    owned = weights.owned_shipments(weights.attribute_owners(scans, anns.unionByName(late), months))
    # The load on 03-31 also lies in April's window, so it owns both months of S1.
    assert sorted((r.jahr_monat, r.abrnr) for r in owned.collect() if r.sendungs_code == "S1") == [
        (202403, "5000000007"), (202404, "5000000007")]


def test_latest_scan_ties(spark):
    months = MonthWindow(202403, 202403)
    scans = frame(spark, "scan_events", [
        ("S", 2.0, "5000000001", D(2024, 3, 5), None, None, dt.datetime(2024, 3, 5)),
        ("S", 3.0, None, D(2024, 3, 5), None, None, dt.datetime(2024, 3, 5)),
        ("S", 3.0, "5000000002", D(2024, 3, 5), None, None, dt.datetime(2024, 3, 5)),
        ("S", 9.0, "5000000003", D(2024, 3, 4), None, None, dt.datetime(2024, 3, 4)),
        ("S", 0.0, "5000000004", D(2024, 3, 9), None, None, dt.datetime(2024, 3, 9)),
    ])
    anns = spark.createDataFrame([], SCHEMAS["announcements"])
    (row,) = weights.attribute_owners(scans, anns, months).collect()
    assert (row.gewicht, row.scan_ekp) == (3.0, "5000000002")


def test_validity_cases(spark):
    ab_l, bis_l, ab_r, bis_r = "gueltig_ab_l", "gueltig_bis_l", "gueltig_ab_r", "gueltig_bis_r"
    cases = [("PA01", D(2024, 1, 1), None, D(2024, 3, 1), D(2024, 9, 30)),
             ("", D(2024, 1, 1), D(2024, 6, 30), D(2024, 3, 1), D(2024, 9, 30)),
             ("", D(2024, 4, 1), None, D(2024, 3, 1), D(2024, 9, 30)),
             ("", D(2024, 3, 1), D(2024, 6, 30), D(2024, 3, 1), D(2024, 9, 30)),
             ("", D(2024, 1, 1), D(2024, 6, 30), None, D(2024, 9, 30))]
    df = spark.createDataFrame(cases, f"pl string, {ab_l} date, {bis_l} date, {ab_r} date, {bis_r} date")
    got = [(r.gueltig_ab, r.gueltig_bis) for r in pricing.resolved_validity(df, F.col("pl") != "").collect()]
    assert got == [(D(2024, 1, 1), D(2024, 9, 30)), (D(2024, 3, 1), D(2024, 9, 30)), (D(2024, 4, 1), None),
                   (D(2024, 3, 1), D(2024, 9, 30)), (D(2024, 1, 1), D(2024, 9, 30))]


def test_price_list_selection(spark):
    rows = [
        ("A1", "5000000001", "01 ", "01", "PA01", None, None, None, None, None, None, D(2024, 1, 1), None, None, None),
        ("A1", "5000000001", "01 ", "01", "XQ9", "MT9", None, None, None, None, None, D(2024, 2, 1), None, None, None),
        ("A1", "5000000001", "01 ", "01", "XX", "MT9", None, None, None, None, None, D(2025, 2, 1), None, None, None),
        ("K", "5000000002", "01", "01", "PA02", "", None, None, None, None, None, D(2024, 1, 1), None, None, None),
        (None, "5000000003", "62", "01", "WP01", "", None, None, None, None, None, D(2024, 1, 1), None, None, None),
    ]
    pc = frame(spark, "price_conditions", rows)
    small = spark.createDataFrame([("K",), (None,)], "key string")
    periods = pricing.validity_periods(pc, small, product("paket"), PriceCodes())
    got = sorted((r.abrnr, r.pl, r.gueltig_ab) for r in periods.collect())
    assert got == [("500000000101 01", "", D(2024, 2, 1)), ("500000000101 01", "PA01", D(2024, 1, 1))]
    report = pricing.exclusion_report(pc, small).collect()[0]
    assert (report.zeilen, report.entfernt, report.verbleibend) == (5, 2, 3)
    contract_rows = frame(spark, "contracts", [("500000000101 01", "5000000001", "K7", None, None, "x"),
                                               ("500000000101 01", "5000000001", "K7", None, None, "y")])
    (cur,) = pricing.current_price_list(periods, contract_rows).collect()
    assert (cur.kalknr, cur.pl, cur.gueltig_ab) == ("K7", "", D(2024, 2, 1))


def test_months_cover_defaults():
    assert closed_months(D(2026, 7, 1)) == MonthWindow(202507, 202606)
    assert weight_months(D(2026, 7, 1)) == MonthWindow(202508, 202608)


def test_price_list_history_merges_splits_and_leaves_gaps(spark):
    day = dt.date.fromisoformat
    periods = [
        ("1", "1A", "PA01", day("2024-01-01"), day("2024-03-31")),
        ("1", "1A", "PA01", day("2024-04-01"), day("2024-06-30")),  # Continues the list before it.
        ("1", "1A", "PA01", day("2024-04-01"), day("2024-06-30")),
        ("1", "1B", "PA02", day("2024-02-01"), day("2024-07-31")),  # Counts only once the smaller account has ended.
        ("1", "1A", "", day("2025-01-01"), None),
        ("1", "1A", "PB10", day("2025-02-01"), day("2025-02-01")),  # One day within an endless period.
        ("1", "1A", "PB10", day("2023-02-02"), day("2023-02-01")),  # Ends before it starts.
        ("1", "1A", "PB10", None, day("2030-01-01")),
        ("1", "1X", "PB10", day("2000-01-01"), None),  # No calculation.
        ("2", "2A", "PF20", day("2024-01-01"), day("9999-12-31")),
    ]
    rows = spark.createDataFrame(periods, "ekpnr string, abrnr string, pl string, gueltig_ab date, gueltig_bis date")
    contracts = spark.createDataFrame([("1A", "K"), ("1A", "K"), ("1B", "K"), ("1X", None), ("2A", "K")], "abrnr string, kalknr string")
    got = pricing.price_list_history(rows, contracts).orderBy("ekpnr", "gueltig_ab").collect()
    assert [(r.ekpnr, str(r.gueltig_ab), r.gueltig_bis and str(r.gueltig_bis), r.pl) for r in got] == [
        ("1", "2024-01-01", "2024-06-30", "PA01"),
        ("1", "2024-07-01", "2024-07-31", "PA02"),
        ("1", "2025-01-01", "2025-01-31", ""),
        ("1", "2025-02-01", "2025-02-01", "PB10"),
        ("1", "2025-02-02", None, ""),
        ("2", "2024-01-01", "9999-12-31", "PF20"),
    ]


def test_distribution_rounds_exact_ties_to_even(spark):
    draw = random.Random(3)
    names = [f"anteil_{c}" for c in WEIGHT_CLASS_NAMES]
    rows, expected = [], {}
    for group in range(300):
        count = draw.choice([2, 4, 6, 8, 16])
        first = [draw.randrange(1000) for _ in range(count)]
        # Half a millionth of remainder, so that the mean is a tie.
        first[0] += (count // 2 - sum(first)) % count
        rows += [(group / 10, *(x / 1e6 for x in (a, 1_000_000 - a)), *[0.0] * 5) for a in first]
        mean = Decimal(sum(first)) / count
        expected[group / 10] = float(mean.quantize(Decimal(1), ROUND_HALF_EVEN)) / 1e6, float(count)
    found = weights.distribution(spark.createDataFrame(rows, ["gewicht_avg", *names])).collect()
    assert {r.gewicht_avg_est: (r.anteil_gewicht_bis01kg_est, r.anz_kunde) for r in found} == expected


def test_monthly_price_rows_equal_a_comparison_of_all_periods(spark):
    draw = random.Random(4)
    day = lambda: D(2025, 1, 1) + dt.timedelta(days=draw.randrange(700))
    # One account has most of the periods.
    periods = [(draw.choice(["a", "a", "a", "b"]), draw.choice(["", "PA01", "PB10"]), draw.choice([day(), day(), None]), draw.choice([day(), day(), None])) for _ in range(3000)]
    months = closed_months(D(2026, 7, 1))
    found = pricing.price_list_by_month(spark.createDataFrame(periods, "abrnr string, pl string, gueltig_ab date, gueltig_bis date"), months).collect()
    expected = {}
    for month in months.keys:
        first = D(month // 100, month % 100, 1)
        for account, pl, since, until in periods:
            if since and since <= first and (until is None or until >= first):
                rank = (since, until is not None, until or D.min, pl)
                if (account, month) not in expected or rank > expected[account, month][0]:
                    expected[account, month] = rank, (pl, since, until)
    assert {(r.abrnr, r.monat): (r.pl, r.gueltig_ab, r.gueltig_bis) for r in found} == {k: v[1] for k, v in expected.items()}


def test_audit_samples_draw_by_cost(spark):
    # In each of 4000 process levels, "b" costs three times as much as "a"; rows without costs are never drawn.
    rows = [(level, account, Decimal(cost), None) for level in range(4000) for account, cost in (("a", 10), ("b", 30), ("c", 0), (None, 90))]
    frame = spark.createDataFrame(rows, "prozessebene_id long, abrnr string, fixkosten decimal(28,2), varkosten decimal(28,2)")
    drawn = costs.audit_sample(frame, 1).collect()
    share = sum(r.abrnr == "b" for r in drawn) / len(drawn)
    assert len(drawn) == 4000 and {r.abrnr for r in drawn} == {"a", "b"}
    assert abs(share - 0.75) < 0.03
    assert sorted(map(tuple, costs.audit_sample(frame.repartition(5), 1).collect())) == sorted(map(tuple, drawn))
