"""URL filtering by rules, and by a character language-model ratio where no rule fits.

URLs that the rules accept or reject train two smoothed Markov models of
variable order.  A URL is scored by how much likelier the accepting model finds
its characters, per character, against a threshold calibrated on the rules' own
URLs.  All work is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.session import stored

#: Characters that a model looks back at most.
ORDER = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-cased host and the path without query and fragment; both are empty
    if the URL is null or has no ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the (host, path, verdict) ``rules`` that fits, as a struct of rule
    and verdict; null if none does.  A rule fits its host and all subdomains if the
    path starts with the rule's."""
    longest = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in longest
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _grams(text: str) -> Column:
    """Each character of a text after its ORDER predecessors; blanks stand before the start."""
    letters = F.split(F.concat(F.lit(" " * ORDER), F.col(text), F.lit(" ")), "")
    letters = F.filter(letters, lambda x: x != "")
    return F.transform(F.sequence(F.lit(1), F.size(letters) - ORDER), lambda i: F.array_join(F.slice(letters, i, ORDER + 1), ""))


def likelihood_ratio(texts: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Add ``ratio``: log-likelihood under the accepting minus the rejecting model, per character.

    ``texts``: text, distinct, and verdict (allow, block or null).  A character's
    probability after a context is smoothed towards that after the next shorter
    one, down to equal chances.
    """
    each = texts.select("text", "verdict", F.explode(_grams("text")).alias("gram"))
    counts = stored(each.groupBy("gram").agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")))
    model = counts.select("gram")
    chance = {"allow": F.lit(1 / 256), "block": F.lit(1 / 256)}
    for order in range(ORDER + 1):
        # What the last order + 1 characters, and the order characters before the last, occurred.
        seen, context = F.substring("gram", ORDER + 1 - order, order + 1), F.substring("gram", ORDER + 1 - order, order)
        for kind, key in (("seen", seen), ("context", context)):
            level = counts.groupBy(key.alias(f"{kind}{order}")).agg(*(F.sum(v).alias(f"{v}_{kind}{order}") for v in chance))
            model = model.withColumn(f"{kind}{order}", key).join(level, f"{kind}{order}").drop(f"{kind}{order}")
        chance = {v: (F.col(f"{v}_seen{order}") + smoothing * p) / (F.col(f"{v}_context{order}") + smoothing) for v, p in chance.items()}
    model = stored(model.select("gram", (F.log(chance["allow"]) - F.log(chance["block"])).alias("ratio")))
    ratios = each.join(model, "gram").groupBy("text").agg(F.avg("ratio").alias("ratio"))
    return texts.join(ratios, "text")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page's url.

    The threshold lies between the mean ratios of accepted and rejected URLs, as
    many standard deviations from either.  If the rules accept or reject
    nothing, URLs without a rule are allowed, and so are empty ones.
    """
    host, path = host_and_path("url")
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    pages = pages.select("page_id", "host", "path", F.concat("host", "path").alias("text"), "fit.rule", "fit.verdict")
    texts = stored(pages.where("text != ''").groupBy("text").agg(F.min("verdict").alias("verdict")))
    scored = stored(likelihood_ratio(texts))
    by = {v: scored.where(F.col("verdict") == v).agg(F.avg("ratio"), F.stddev_pop("ratio")).first() for v in ("allow", "block")}
    if by["allow"][0] is None or by["block"][0] is None:
        return pages.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    (good, good_spread), (bad, bad_spread) = by["allow"], by["block"]
    threshold = (good * bad_spread + bad * good_spread) / (good_spread + bad_spread) if good_spread + bad_spread else (good + bad) / 2
    model = F.when(F.col("ratio") < threshold, "block").otherwise("allow")
    open_ = scored.where("verdict is null").select("text", model.alias("judged"))
    return pages.join(open_, "text", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "judged", F.lit("allow")).alias("verdict"))
