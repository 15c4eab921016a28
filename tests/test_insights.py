"""Reports on habits, split cards, categories, periods, refunds, instalments and outliers.

Figures are worked out by hand; card holders and merchants are made up for the tests.
"""

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal as D

import pytest

from cardledger.operators import clean
from cardledger.plans import insights, instalments, refunds
from tests.statements import landed

DAY = dt.date


def loaded(spark, rows):
    return clean.loaded_lines(landed(spark, rows))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def line(date, brl, name="ANA", digits="1", category="Lazer", merchant="CINE", part="Única"):
    return f"{date};{name};{digits};{category};{merchant};{part};0;0;{brl}"


def test_streaks_pass_new_year_and_break_at_gaps(spark):
    rows = [line(d, b) for d, b in (
        ("05/11/2024", "10"), ("06/12/2024", "20"), ("07/12/2024", "5"), ("01/01/2025", "1"),  # three months
        ("01/03/2025", "1"), ("01/04/2025", "1"),  # two only
        ("01/06/2025", "2"), ("30/07/2025", "2"), ("01/08/2025", "2"), ("01/09/2025", "2"),  # four
        ("01/10/2025", "-2"), ("01/10/2025", "0"),  # no purchases
    )]
    rows += [line(f"01/0{m}/2025", "3", digits="", merchant="GYM") for m in (1, 2, 3)]
    rows += [line(f"01/0{m}/2025", "3", merchant="-") for m in (1, 2, 3)]
    assert rows_of(insights.recurring_charges(loaded(spark, rows))) == [
        ("Ana", "0001", "CINE", "2024-11", "2025-01", 3, 4, D("36.00")),
        ("Ana", "0001", "CINE", "2025-06", "2025-09", 4, 4, D("8.00")),
        ("Ana", None, "GYM", "2025-01", "2025-03", 3, 3, D("9.00")),
    ]


def test_names_that_differ_in_accents_are_unified_by_vote(spark):
    cards = [("JOÃO LIMA", "1")] * 2 + [("JOAO LIMA", "1")] + [("JOÃO  LIMA", "1"), ("JOAO LIMA", "2"), ("JOÃO LIMA", ""), ("JOAO LIMA", "")]
    cards += [("ZOE", "3"), ("ZOÉ", "3"), ("ZOÉ", "3")]
    found = rows_of(insights.unify_cards(loaded(spark, [line("01/01/2025", "1", *c) for c in cards])))
    assert [r for r in found if r[0].startswith("Jo")] == sorted([
        ("João Lima", "0001", 2, "João Lima", 2), ("Joao Lima", "0001", 1, "João Lima", 2),
        ("João  Lima", "0001", 1, "João  Lima", 1), ("Joao Lima", "0002", 1, "Joao Lima", 1),
        ("João Lima", None, 1, "João Lima", 1), ("Joao Lima", None, 1, "Joao Lima", 1),
    ], key=repr)
    assert {r[3:] for r in found if r[0].startswith("Zo")} == {("Zoé", 3)}  # a tie goes to the last in code-point order


def test_categories_are_suggested_by_the_other_lines(spark):
    tagged = [("A", "Lazer"), ("A", "Casa"), ("A", "-"), ("A", ""), ("B", "NA"), ("C", "Casa"), ("-", "-"), ("D", "x"), ("D", "x"), ("D", "a"), ("D", "-")]
    rows = [line("01/01/2025", str(i), category=c, merchant=m) for i, (m, c) in enumerate(tagged, 1)] + [line("01/01/2025", "-10", category="-", merchant="A")]
    assert rows_of(insights.suggest_categories(loaded(spark, rows))) == [
        ("A", 3, D("-3.00"), "Casa", 1), ("B", 1, D("5.00"), None, 0), ("D", 1, D("11.00"), "x", 2),
    ]


def test_periods_of_equal_length_are_compared(spark):
    rows = [line(d, b, merchant=m, category=c, digits=n) for d, b, m, c, n in (
        ("31/12/2024", "9", "A", "Casa", "1"), ("01/01/2025", "10", "A", "Casa", "1"), ("10/01/2025", "20", "A", "Casa", "1"),
        ("11/01/2025", "45.01", "A", "Casa", "1"), ("20/01/2025", "5", "B", "Casa", "1"), ("21/01/2025", "5", "B", "Casa", "1"),
        ("05/01/2025", "7", "C", "Casa", "1"), ("12/01/2025", "7", "D", "Lazer", "1"), ("12/01/2025", "7", "E", "Casa", "2"),
        ("12/01/2025", "7", "F", "Casa", ""), ("12/01/2025", "-7", "G", "Casa", "1"),
    )]
    labels = spark.createDataFrame([("Ana (****0001)",), ("Ana (****0001)",), ("Rui (****0009)",), (None,)], "titular string")
    lines, span = loaded(spark, rows), (DAY(2025, 1, 11), DAY(2025, 1, 20))
    assert rows_of(insights.compare_periods(lines, *span, ["Casa"], labels)) == [
        ("A", 2, D("30.00"), 1, D("45.01"), D("50.03")),
        ("B", 0, D("0.00"), 1, D("5.00"), None),
        ("C", 1, D("7.00"), 0, D("0.00"), D("-100.00")),
    ]
    assert {r[0] for r in rows_of(insights.compare_periods(lines, *span))} == set("ABCDEF")
    with pytest.raises(ValueError):
        insights.compare_periods(lines, span[1], span[0])


def test_upcoming_instalments_go_by_the_latest_statement(spark):
    files = spark.createDataFrame(
        [("old", 1, DAY(2026, 1, 20)), ("new", 1, DAY(2026, 2, 20)), ("other", 2, DAY(2025, 11, 20))], "arquivo string, id_conta long, data_fechamento date"
    )
    rows = {
        "old": [line("01/01/2025", "99", part="1/9")],
        "new": [line("01/01/2025", "50.00", part="2/4"), line("01/01/2025", "1", part="4/4"), line("01/01/2025", "-1", part="1/4"), line("01/01/2025", "1")],
        "other": [line("01/01/2025", "7", part="1/5"), line("01/01/2025", "2", digits="", part="1/2"), line("01/01/2025", "2", digits="", part="1/2")],
    }
    assert rows_of(instalments.upcoming_installments(loaded(spark, rows), files)) == [
        ("Ana", "0001", "2025-12", 1, D("7.00")), ("Ana", "0001", "2026-01", 1, D("7.00")), ("Ana", "0001", "2026-02", 1, D("7.00")),
        ("Ana", "0001", "2026-03", 2, D("57.00")), ("Ana", "0001", "2026-04", 1, D("50.00")), ("Ana", None, "2025-12", 2, D("4.00")),
    ]


def test_plans_show_instalments_billed_twice_or_never(spark):
    months = [DAY(2025, 11, 20), DAY(2025, 12, 20), DAY(2026, 1, 20), DAY(2026, 3, 20), DAY(2026, 4, 20)]
    files = spark.createDataFrame([(f"f{i}", 7, m) for i, m in enumerate(months)], "arquivo string, id_conta long, data_fechamento date")
    part = lambda p, merchant="LOJA", brl="10": line("15/11/2025", brl, merchant=merchant, part=p)
    rows = {
        "f0": [part("1/3", "TV")],
        # 2 of 6 is first billed in December, so 1 was due in November, 3 in January, 4 in February (no statement), 5 in March.
        "f1": [part("2/6"), part("2/6", brl="11"), part("2/3", "TV")],
        "f2": [part("3/3", "TV"), part("0/3", "TV"), part("4/3", "TV")],
        "f4": [part("6/6")],
        "unknown": [part("1/2", "CAR")],
    }
    assert rows_of(instalments.installment_plans(loaded(spark, rows), files)) == [
        (7, "Ana", "0001", "LOJA", DAY(2025, 11, 15), 6, 2, D("31.00"), [2], [1, 3, 5]),
        (7, "Ana", "0001", "TV", DAY(2025, 11, 15), 3, 3, D("30.00"), [], []),
    ]


def matched_by_hand(events):
    """Refunds by date, each taking the latest free purchase: the rule itself, one refund after another."""
    free, out = defaultdict(list), []
    for key, date in sorted((k, d) for k, d, amount in events if amount > 0 and k[1] != "-"):
        free[key].append(date)
    for key, date in sorted(((k, d) for k, d, amount in events if amount < 0), key=lambda e: e[1]):
        usable = [d for d in free[key] if d <= date]
        if usable:
            free[key].remove(max(usable))
        out.append((key, date, max(usable, default=None)))
    return sorted(out, key=repr)


def test_refunds_cancel_the_latest_free_purchase_once(spark):
    draw = random.Random(5)
    events = [((draw.choice(["1", ""]), draw.choice(["A", "B", "-"]), draw.choice([5, 7])), DAY(2025, 1, draw.randint(1, 28)), draw.choice([1, 1, -1])) for _ in range(600)]
    rows = [line(f"{d:%d/%m/%Y}", str(sign * k[2]), digits=k[0], merchant=k[1]) for k, d, sign in events]
    found = refunds.match_refunds(loaded(spark, rows)).collect()
    key = lambda r: ("1" if r.final_cartao else "", "-" if r.nome_estabelecimento == "Não Informado" else r.nome_estabelecimento, int(-r.valor_brl))
    assert sorted(((key(r), r.data_estorno, r.data_compra) for r in found), key=repr) == matched_by_hand(events)
    assert any(r.data_compra is None for r in found) and any(r.data_compra for r in found)


def test_unusual_purchases_exceed_ten_times_the_exact_median(spark):
    rows = [line("01/01/2025", b) for b in ("1", "2", "3.01", "4", "25.05", "25.06", "-900")]  # median 3.505: nothing above 35.05
    rows += [line("01/01/2025", b, digits="2") for b in ("1", "1", "2", "15", "15.00", "15.01", "0.5", "0.5", "0.5")]  # median 1
    rows += [line("02/01/2025", b, digits="") for b in ("1", "2", "15.00", "15.01", "15.01", "1", "1", "2")]  # median 2
    assert rows_of(insights.unusual_purchases(loaded(spark, rows))) == [
        ("Ana", "0002", DAY(2025, 1, 1), "CINE", D("15.00"), D("1.000")), ("Ana", "0002", DAY(2025, 1, 1), "CINE", D("15.00"), D("1.000")),
        ("Ana", "0002", DAY(2025, 1, 1), "CINE", D("15.01"), D("1.000")),
    ]


def test_medians_are_exact_for_a_card_spread_over_partitions(spark):
    draw = random.Random(3)
    amounts = {"1": [draw.randint(1, 5000) for _ in range(4001)], "2": [draw.randint(1, 50) for _ in range(100)], "3": [8]}
    bought = spark.createDataFrame([("Ana", d, D(a) / 100) for d, values in amounts.items() for a in values], "nome_titular string, final_cartao string, valor_brl decimal(12,2)")
    found = {r.final_cartao: r.mediana_brl for r in insights.card_medians(bought).collect()}
    assert found == {d: D(str(statistics.median(D(a) / 100 for a in values))).quantize(D("0.001")) for d, values in amounts.items()}


def test_reports_on_nothing_are_empty(spark):
    nothing = loaded(spark, ["x;ANA;1;c;m;1/2;0;0;1"])
    files = spark.createDataFrame([], "arquivo string, id_conta long, data_fechamento date")
    for report in (insights.recurring_charges, insights.unify_cards, insights.suggest_categories, insights.unusual_purchases, refunds.match_refunds):
        assert report(nothing).count() == 0
    assert instalments.upcoming_installments(nothing, files).count() == instalments.installment_plans(nothing, files).count() == 0
