"""Dashboard filters and panels on the small landing folder."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.operators import clean
from cardledger.plans import jobs, views
from cardledger.sources import landing
from tests.statements import landed


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return clean.loaded_lines(landing.read_lines(spark, os.path.join(data_dir, "sf0.001"))).cache()


def test_empty_selection_is_everything(lines):
    assert views.apply_filters(lines, views.Filters()).count() == lines.count()
    bounds = views.date_bounds(lines).first()
    full = views.Filters(date_from=bounds.data_min, date_to=bounds.data_max)
    assert views.apply_filters(lines, full).count() == lines.count()


def test_selection_filters_cards_categories_and_dates(lines):
    card = lines.select(F.concat("nome_titular", F.lit(" (****"), "final_cartao", F.lit(")")).alias("t")).first().t
    selection = views.Filters(cards=(card,), categories=("Restaurante", "Farmácia"), date_from=dt.date(2025, 3, 1), date_to=dt.date(2025, 8, 31))
    scoped = views.apply_filters(lines, selection).collect()
    assert all(f"{r.nome_titular} (****{r.final_cartao})" == card for r in scoped)
    assert all(r.nome_categoria in ("Restaurante", "Farmácia") for r in scoped)
    assert all(dt.date(2025, 3, 1) <= r.data <= dt.date(2025, 8, 31) for r in scoped)
    unknown = views.Filters(cards=("Nobody (****0000)",))
    assert views.apply_filters(lines, unknown).count() == 0


def test_kpis_of_nothing_are_zeros(lines):
    kpis = views.view_kpis(views.filtered_lines(lines, views.Filters(cards=("Nobody (****0000)",)))).first()
    assert (kpis.qtd_transacoes, kpis.total_compras, kpis.saldo_liquido, kpis.ticket_medio) == (0, Decimal("0.00"), Decimal("0.00"), 0.0)


def test_refund_panels_ignore_categories(lines):
    a = views.view_refunds_by_card(lines, views.Filters()).collect()
    b = views.view_refunds_by_card(lines, views.Filters(categories=("Restaurante",))).collect()
    assert a == b
    c = views.view_refunds_by_category(lines, views.Filters(categories=("Restaurante",))).collect()
    assert c == views.view_refunds_by_category(lines, views.Filters()).collect()


def test_top_categories_share_is_among_the_eight(lines):
    top = views.view_top_categories(views.filtered_lines(lines, views.Filters())).collect()
    assert len(top) <= 8
    assert abs(sum(r.pct for r in top) - 100.0) < 1e-6


def test_kpi_cards_text(lines):
    cards = {r.kpi: r.valor for r in views.view_kpi_cards(lines, views.Filters()).collect()}
    assert cards["Total Compras"].startswith("R$ ") and "," in cards["Total Compras"]
    assert not cards["Estornos"].startswith("R$ -")
    assert cards["Período"].count("/") == 4


def test_refresh_job_returns_every_panel_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    selection = views.Filters(categories=("Restaurante",))
    rows = jobs.dashboard_refresh(spark, folder, selection).orderBy("painel", "ordem").collect()
    shown = {name: [json.loads(r.valores) for r in rows if r.painel == name] for name in {r.painel for r in rows}}
    months = [r.ano_mes for r in jobs.view_monthly(spark, folder, selection).collect()]
    assert [r["ano_mes"] for r in shown["view_monthly"]] == months
    refunds = [r.titular for r in jobs.view_refunds_by_card(spark, folder, selection).collect()]
    assert [r["titular"] for r in shown["view_refunds_by_card"]] == refunds
    kpis = jobs.view_kpis(spark, folder, selection).first()
    assert shown["view_kpis"][0]["qtd_transacoes"] == kpis.qtd_transacoes < jobs.view_kpis(spark, folder).first().qtd_transacoes


def test_cards_without_digits_stay_apart(spark):
    rows = ["1/3/2025;ANA;;c;m;Única;0;0;10", "1/3/2025;RUI;;c;m;Única;0;0;20", "1/4/2025;RUI;;c;m;Única;0;0;-5", "1/4/2025;RUI;7;c;m;Única;0;0;1"]
    lines = clean.loaded_lines(landed(spark, rows))
    base = views.filtered_lines(lines, views.Filters())
    assert [tuple(r) for r in views.view_spend_by_card(base).collect()] == [(None, 20, 1), (None, 10, 1), ("Rui (****0007)", 1, 1)]
    assert sorted(map(str, (tuple(r)[1:] for r in views.view_card_month(base).collect()))) == sorted(
        map(str, [("2025-03", Decimal("10.00")), ("2025-03", Decimal("20.00")), ("2025-04", None), ("2025-04", Decimal("1.00"))])
    )
    assert sorted(tuple(r)[1:] for r in views.view_card_month_matrix(base, ["2025-03", "2025-04"]).collect()) == [(0, 1), (10, 0), (20, 0)]
    assert [tuple(r) for r in views.view_refunds_by_card(lines, views.Filters()).collect()] == [(None, 1, -5, 5)]
