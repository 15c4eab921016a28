"""Date parts and Portuguese calendar labels, computed from the purchase date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# ISO weekday names, Monday to Sunday.
WEEKDAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)


def _label(values: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def year(d: Column) -> Column:
    return F.year(d).cast("smallint")


def month(d: Column) -> Column:
    return F.month(d).cast("smallint")


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("smallint")


def month_name(month_number: Column) -> Column:
    return _label(MONTH_NAMES, month_number)


def weekday_name(iso_day: Column) -> Column:
    return _label(WEEKDAY_NAMES, iso_day)


def year_month(d: Column) -> Column:
    """'yyyy-MM' label of the date's month."""
    return F.date_format(d, "yyyy-MM")


def is_weekend(iso_day: Column) -> Column:
    return iso_day >= 6
