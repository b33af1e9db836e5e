"""Order value rules.

Orders carry no amount column; the value lives in the payload as a number
(``numericPrice``) and/or a display label (``price`` such as ``$1,200.00``).
Two readings are in use and both are kept:

* the *ledger* amount, used by every cash report, and
* the *statement* amount, used on customer statements.

Both ignore currency, and stripping a label loses its minus sign.  Each
amount is rounded half-up to cents so sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souq.functions import json as J
from souq.functions.text import js_trim, try_cast

# A leading decimal number, as parseFloat reads it after non-numeric
# characters are removed: '1.2.3' reads as 1.2.
LEADING_NUMBER = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def _cents(c: Column) -> Column:
    return try_cast(F.round(c, 2), J.MONEY)


def _label_digits(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9.]", "")


# Payload keys the amount rules read.
KEYS = ("numericPrice", "price", "currency")


def ledger_amount(d: J.Doc) -> Column:
    """numericPrice when present and not null (0 when not a number), else the
    digits and dots of price read whole (0 when empty or invalid)."""
    label = try_cast(_label_digits(d.text("price")), J.WIDE)
    value = F.when(d.present("numericPrice"), F.coalesce(d.number("numericPrice"), F.lit(0))).otherwise(
        F.coalesce(label, F.lit(0))
    )
    return F.coalesce(_cents(value), F.lit(0).cast(J.MONEY))


def ledger_amount_bad(d: J.Doc) -> Column:
    """The value the ledger amount used was present and non-blank but unreadable."""
    np_bad = d.present("numericPrice") & d.number("numericPrice").isNull() & (js_trim(d.text("numericPrice")) != "")
    price_text = d.text("price")
    price_bad = (
        ~d.present("numericPrice")
        & d.present("price")
        & (js_trim(price_text) != "")
        & try_cast(_label_digits(price_text), J.WIDE).isNull()
    )
    return F.coalesce(np_bad | price_bad, F.lit(False))


def statement_amount(d: J.Doc) -> Column:
    """price if truthy, else currency (default '$') + numericPrice, else '$0.00';
    then the longest leading number of its digits and dots, 0 if none."""
    currency = F.coalesce(d.truthy_text("currency"), F.lit("$"))
    shown = (
        F.when(d.truthy("price"), d.text("price"))
        .when(d.present("numericPrice"), F.concat(currency, d.text("numericPrice")))
        .otherwise(F.lit("$0.00"))
    )
    lead = F.regexp_extract(_label_digits(shown), LEADING_NUMBER, 1)
    return F.coalesce(_cents(try_cast(lead, J.WIDE)), F.lit(0).cast(J.MONEY))
