"""Phone number keys.

Phones are stored raw and unique only as written.  Matching uses keys derived
from them: the ASCII digits, and international / national forms built from the
customer's country.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souq.functions.text import col

# Dialling codes by country name as stored (Iraq, Turkey, Saudi Arabia, UAE).
COUNTRY_CODES = {
    "العراق": "964",
    "تركيا": "90",
    "السعودية": "966",
    "الإمارات": "971",
}


def country_code(country: Column | str) -> Column:
    """Dialling code for an exact country name, else NULL (no trimming or case folding)."""
    c = col(country)
    expr = F.lit(None).cast("string")
    for name, code in COUNTRY_CODES.items():
        expr = F.when(c == name, code).otherwise(expr)
    return expr


def international(digit_text: Column | str, code: Column | str) -> Column:
    """Digits without leading zeros, prefixed with the code unless already there."""
    d = F.regexp_replace(col(digit_text), "^0+", "")
    cc = col(code)
    return F.when(cc.isNull() | d.startswith(cc), d).otherwise(F.concat(cc, d))


def national(intl: Column | str, code: Column | str) -> Column:
    """International form without a leading country code."""
    i, cc = col(intl), col(code)
    return F.when(cc.isNotNull() & i.startswith(cc), i.substr(F.length(cc) + 1, F.lit(1 << 30))).otherwise(i)
