"""Column expressions that clean statement text.

Each function takes and returns a `Column`, so the whole cleaning step is one
projection of built-in Spark expressions: it stays inside whole-stage code
generation, needs no Python UDF and lets Catalyst prune the columns a report does
not read.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import NO_CATEGORY, NO_MERCHANT

# Missing-value tokens of the statement exports, compared exactly and untrimmed.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character that Python's str.isspace() treats as white space; all of them
# lie below U+3001.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

_DATE_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_SHORT_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_GROUPED_SHAPE = r"\A[+-]?[0-9]{1,3}(([.][0-9]{3})+,|(,[0-9]{3})+[.])[0-9]+\z"
_NUMBER_SHAPE = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_ZERO_SHAPE = r"\A[+-]?(0+[.]?0*|[.]0+)([eE][+-]?[0-9]+)?\z"
# An exponent so negative that the number rounds to zero.
_VANISHING = r"[eE]-0*[1-9][0-9]{9,}\z"
_INSTALMENT_SHAPE = r"\A([0-9]+)/([0-9]+)\z"
_FOUR_DIGITS = r"\A[0-9]{4}\z"

# Magnitude limits of the warehouse's money and rate columns.
MONEY_LIMIT = 10**10
RATE_LIMIT = 10**6
INSTALMENT_LIMIT = 2**15
# What a number too long for 38 digits reads as: over every limit, so the checks report it.
TOO_LARGE = Decimal(10**30)


def null_tokens(c: Column) -> Column:
    """NULL when the whole value is a missing-value token, else the value."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space of any kind, Unicode spaces included.

    Trimming by a list of characters is slow, so a text that starts and ends with visible ASCII is left as it is.
    """
    bare = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def base_text(c: Column) -> Column:
    """The first two cleaning steps every text column goes through."""
    return F.when(~c.isin(*NULL_TOKENS), trim_space(c))


def parse_date(text: Column) -> Column:
    """Day/month/four-digit-year text as a date; anything else, an impossible date or year 0000, is NULL."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, "d/M/yyyy"))


def parse_any_date(text: Column) -> Column:
    """As `parse_date`, and also year-month-day in full width and day/month/yy of this century."""
    century = F.regexp_replace(text, r"/([0-9]{2})\z", "/20$1")
    iso = F.when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(parse_date(text), parse_date(F.when(text.rlike(_SHORT_DATE), century)), iso)


def title_case(text: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Any character that is not a letter ends a word, so ``D'ÁVILA-SÁ`` becomes
    ``D'Ávila-Sá``; accents are kept.  Built from codegen-friendly expressions: a
    space is put after every non-letter, `initcap` capitalises each
    space-separated word, and the inserted spaces are taken out again (each one
    directly follows its non-letter, so the pairs never overlap).  Most names hold
    letters and spaces only, for which `initcap` alone gives the same.
    """
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    every_word = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    return F.when(text.rlike(r"[^\p{L} ]"), every_word).otherwise(F.initcap(text))


def card_suffix(text: Column) -> Column:
    """Left-pad the card digits with zeros to four characters, never truncating."""
    return F.when(F.length(text) < 4, F.lpad(text, 4, "0")).otherwise(text)


def is_four_digits(text: Column) -> Column:
    return text.rlike(_FOUR_DIGITS)


def default_label(text: Column, label: str) -> Column:
    """The text, or `label` when it is NULL, empty or a dash."""
    return F.when(text.isNull() | text.isin("", "-"), F.lit(label)).otherwise(text)


def category_name(text: Column) -> Column:
    return default_label(text, NO_CATEGORY)


def merchant_name(text: Column) -> Column:
    return default_label(text, NO_MERCHANT)


def number_text(text: Column) -> Column:
    """Amount text with ',' read as the decimal mark; NULL unless it is a plain decimal number.

    The shape test also rejects '', '-', currency signs and thousands marks.
    """
    dotted = F.replace(text, F.lit(","), F.lit("."))
    return F.when(dotted.rlike(_NUMBER_SHAPE), dotted)


def any_number_text(text: Column) -> Column:
    """As `number_text`, but 'R$' may stand first, and thousands marks if the other mark precedes the decimals."""
    amount = F.when(text.startswith("R$"), F.ltrim(F.substr(text, F.lit(3)), F.lit(WHITESPACE))).otherwise(text)
    digits = F.regexp_replace(amount, r"[.,](?=.*[.,])", "")
    return F.coalesce(number_text(amount), number_text(F.when(amount.rlike(_GROUPED_SHAPE), digits)))


def is_zero(number: Column) -> Column:
    """True when a validated number text is exactly zero, whatever its length."""
    return number.rlike(_ZERO_SHAPE)


def parse_decimal(number: Column, scale: int) -> Column:
    """A validated number text rounded half away from zero to `scale` places.

    The result is wide (38 digits) so that a value too large for the warehouse
    stays visible to the constraint checks instead of turning into NULL; a number
    beyond even that width reads as `TOO_LARGE`.
    """
    wide = f"decimal(38,{scale})"
    unfit = F.when(is_zero(number) | number.rlike(_VANISHING), F.lit(0)).when(number.isNotNull(), F.lit(TOO_LARGE))
    return F.coalesce(number.try_cast(wide), unfit.cast(wide))


def narrow_instalment(value: Column) -> Column:
    """Cast an instalment number to the warehouse's smallint, failing rather than wrapping on overflow."""
    too_large = F.raise_error(F.lit("instalment number too large for smallint"))
    return F.when(value >= INSTALMENT_LIMIT, too_large).otherwise(value.cast("smallint")).cast("smallint")


def narrow(value: Column, precision: int, scale: int, limit: int) -> Column:
    """Cast to the warehouse type, failing rather than returning NULL on overflow."""
    return F.when(
        F.abs(value) >= F.lit(limit),
        F.raise_error(F.lit(f"value too large for decimal({precision},{scale})")),
    ).otherwise(value.cast(f"decimal({precision},{scale})"))


def instalment_text(text: Column) -> Column:
    """The trimmed instalment text, NULL when empty."""
    return F.when(text != "", text)


def wide_instalment_part(text: Column, part: int) -> Column:
    """Instalment number (part 1) or count (part 2) of `X/Y` text, else NULL.

    The result is an int, so that the checks see a number too large for the warehouse; any beyond an int is its largest.
    """
    number = F.regexp_extract(text, _INSTALMENT_SHAPE, part).try_cast("int")
    return F.when(text.rlike(_INSTALMENT_SHAPE), F.coalesce(number, F.lit(2**31 - 1)))


def instalment_part(text: Column, part: int) -> Column:
    """As `wide_instalment_part` in the warehouse's type, failing on a number too large for it."""
    return narrow_instalment(wide_instalment_part(text, part))
