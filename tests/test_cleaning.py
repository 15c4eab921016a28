"""Cleaning expressions on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions import cleaning as C
from cardledger.operators import clean
from cardledger.session import small_methods


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def apply(spark, values, fn):
    df = one_column(spark, values).select(fn(F.col("v")).alias("out"))
    return [r.out for r in df.collect()]


def test_null_tokens_exact_and_untrimmed(spark):
    values = ["", "NA", " NA ", "na", "N/A", "nan", "NULL", "None", "x", None, "#N/A N/A"]
    assert apply(spark, values, C.null_tokens) == [None, None, " NA ", "na", None, None, None, None, "x", None, None]


def test_trim_strips_unicode_space_only_at_the_ends(spark):
    values = ["\t a  b ", "　x ", "   ", "​x"]
    assert apply(spark, values, C.trim_space) == ["a  b", "x", "", "​x"]


def test_dates_day_month_four_digit_year(spark):
    values = ["5/3/2025", "05/03/2025", "31/02/2025", "2025-03-05", "05/03/25", "13/13/2025", "0/1/2025", "5/3/02025", "1/1/0000", "1/1/0001", None]
    expected = [dt.date(2025, 3, 5), dt.date(2025, 3, 5), None, None, None, None, None, None, None, dt.date(1, 1, 1), None]
    assert apply(spark, values, C.parse_date) == expected


def test_title_case_runs_of_letters(spark):
    values = ["ANA D'AVILA-SÁ j.p", "D'ÁVILA-SÁ j.p", "joão   da silva", "", "ana2b", None]
    expected = ["Ana D'Avila-Sá J.P", "D'Ávila-Sá J.P", "João   Da Silva", "", "Ana2B", None]
    assert apply(spark, values, C.title_case) == expected


def test_card_suffix_pads_and_never_truncates(spark):
    assert apply(spark, ["7", "77", "1234", "12345", "12a4", "", None], C.card_suffix) == [
        "0007", "0077", "1234", "12345", "12a4", "0000", None,
    ]


def test_default_labels(spark):
    values = [None, "", "-", "NA", "Supermercado", "SUPERMERCADO"]
    assert apply(spark, values, C.category_name) == [
        "Não Categorizado", "Não Categorizado", "Não Categorizado", "NA", "Supermercado", "SUPERMERCADO",
    ]
    assert apply(spark, [None, "-", "LOJA"], C.merchant_name) == ["Não Informado", "Não Informado", "LOJA"]


def test_amounts_either_decimal_mark(spark):
    values = ["12,5", "1e3", "1,234", "2.675", "-2.675", "-", "R$ 5", "1.234,56", "inf", "1_0", ".5", "5.", None]

    def parse(c):
        return C.parse_decimal(C.number_text(c), 2)

    expected = [
        Decimal("12.50"), Decimal("1000.00"), Decimal("1.23"), Decimal("2.68"), Decimal("-2.68"),
        None, None, None, None, None, Decimal("0.50"), Decimal("5.00"), None,
    ]
    assert apply(spark, values, parse) == expected


def test_too_large_amount_is_an_error(spark):
    df = one_column(spark, ["99999999999"]).select(
        C.narrow(C.parse_decimal(C.number_text(F.col("v")), 2), 12, 2, C.MONEY_LIMIT).alias("out")
    )
    with pytest.raises(Exception):
        df.collect()


def test_fx_zero_before_rounding(spark):
    lines = spark.createDataFrame(
        [("f", "1/1/2025", "A", "1", "c", "d", "u", "0", "0", "10"),
         ("f", "1/1/2025", "A", "1", "c", "d", "u", "0.001", "0.0", "0"),
         ("f", "1/1/2025", "A", "1", "c", "d", "u", "10,00", "5.12345", "0,00")],
        "arquivo_origem string, data_compra string, nome_titular string, final_cartao string, categoria string, "
        "descricao string, parcela_texto string, valor_usd_str string, cotacao_str string, valor_brl_str string",
    )
    rows = clean.fx_zero_view(lines).collect()
    assert [(r.valor_brl, r.valor_usd, r.cotacao) for r in rows] == [
        (Decimal("10.00"), None, None),
        (Decimal("0.00"), Decimal("0.00"), None),
        (Decimal("0.00"), Decimal("10.00"), Decimal("5.1235")),
    ]


def test_instalments(spark):
    values = ["10/12", "1/1", "5/3", "02/10", "1 / 3", "1 de 3", "única", "UNICA", ""]
    nums = apply(spark, values, lambda c: C.instalment_part(c, 1))
    totals = apply(spark, values, lambda c: C.instalment_part(c, 2))
    assert nums == [10, 1, 5, 2, None, None, None, None, None]
    assert totals == [12, 1, 3, 10, None, None, None, None, None]
    assert apply(spark, ["", "Única"], C.instalment_text) == [None, "Única"]


def test_numbers_beyond_every_type_are_errors_not_missing(spark):
    parsed = apply(spark, ["1e40", "0e50", "1e-99999999999", "-"], lambda c: C.parse_decimal(C.number_text(c), 2))
    assert parsed == [C.TOO_LARGE, 0, 0, None]
    lines = spark.createDataFrame(
        [("f", "1/1/2025", "A", "1", "c", "d", "1/2", "0", "0", "1e40")], schemas.STATEMENT_LINE
    )
    for view in (clean.amount_view, clean.fx_zero_view, clean.clean_transactions):
        with pytest.raises(Exception, match="too large"):
            view(lines).collect()


def test_oversized_instalment_is_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        apply(spark, ["40000/2"], lambda c: C.instalment_part(c, 1))


def test_small_methods_hold_for_the_queries_inside_only(spark):
    limit = lambda: spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    before = limit()
    with pytest.raises(ValueError), small_methods(spark):
        assert limit() == "8000"
        raise ValueError
    assert limit() == before


def test_filtering_staged_lines_computes_no_value_twice(spark):
    lines = spark.createDataFrame([], schemas.STATEMENT_LINE)
    plan = clean.kept(clean.stage(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("d/M/yyyy") == 1


def test_white_space_of_any_kind_is_trimmed_at_either_end(spark):
    texts = ["a b", " a", "a\u3000", "\u00a0a\x1f", "\u00e9", "\u00e9 ", "", " ", "~", "\x7f", "a\t", None]
    assert apply(spark, texts, C.trim_space) == [t and t.strip() for t in texts]
