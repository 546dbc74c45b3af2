"""Secrets in texts: known forms by pattern, random strings by character statistics.

Everything is a column expression.  A pattern's matches and the gaps between
them, taken by two regular-expression functions, give the position of every
match.  A string is random when a Markov model of secrets explains its
characters better than one of ordinary identifiers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind: pattern, least number of characters, and the group that must have them.
PATTERNS = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
               r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]++", 24, 0),
}
#: Cheaper patterns with the same matches once the short ones are left out.
LONG_ONLY = {"hex": r"(?<![0-9a-f])[0-9a-f]{24,}+"}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{12,}+"
#: Shorter strings say less, so the ratio asked of them grows in proportion.
FULL_LENGTH = 20
WORD = r"[A-Za-z0-9+/_=-]{8,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Array elements summed one by one; longer arrays are summed in blocks first.
BLOCK = 128
#: Pairs that the general frequency of characters counts for, beside those seen after a character.
PRIOR = 5


def running_totals(sizes: Column) -> Column:
    """For each element of an array, the sum of those before it."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    before = lambda part: F.transform(part, lambda _, i: total(F.slice(part, F.lit(1), i)))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK)))
    nested = F.when(F.size(sizes) <= BLOCK, before(sizes)).otherwise(F.flatten(F.zip_with(
        blocks, before(F.transform(blocks, total)), lambda part, start: F.transform(before(part), lambda x: x + start))))
    return F.when(F.size(sizes) > 0, nested).otherwise(F.array().cast("array<int>"))


def _matches(docs: DataFrame, kind: str, pattern: str, keep) -> DataFrame:
    """Add ``kind``: the matches that ``keep`` accepts, as structs of start, end and text."""
    found, gaps, sizes = f"{kind}_found", f"{kind}_gaps", f"{kind}_sizes"
    docs = docs.withColumn(found, F.regexp_extract_all("body", F.lit(pattern), F.lit(0)))
    docs = docs.withColumn(gaps, F.when(F.size(found) > 0, F.split("body", pattern, -1)))
    # Characters from the start of a match to that of the next; the first gap comes before all of them.
    docs = docs.withColumn(sizes, F.when(F.size(found) > 0, running_totals(F.zip_with(
        F.slice(gaps, F.lit(2), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match)))))
    spans = F.zip_with(found, sizes, lambda match, at: F.struct(
        (at + F.length(F.element_at(gaps, 1))).alias("start"),
        (at + F.length(F.element_at(gaps, 1)) + F.length(match)).alias("end"), match.alias("text")))
    return docs.withColumn(kind, F.when(F.size(found) > 0, F.filter(spans, lambda s: keep(s["text"]))).otherwise(
        F.array().cast("array<struct<start:int,end:int,text:string>>"))).drop(found, gaps, sizes)


def _long_enough(kind: str):
    pattern, least, group = PATTERNS[kind]
    return lambda text: F.length(F.regexp_extract(text, pattern, group) if group else text) >= least


def _known_secrets(docs: DataFrame) -> DataFrame:
    for kind, (pattern, _, _) in PATTERNS.items():
        docs = _matches(docs, kind, LONG_ONLY.get(kind, pattern), _long_enough(kind))
    return docs


def labelled_strings(docs: DataFrame, rows: int, text_col: str = "text") -> DataFrame:
    """Training samples from about ``rows`` rows spread over ``docs``: ``token`` and whether it is ``secret``.

    Values that the known patterns find are secrets; the other long words of
    the same texts are ordinary.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    sample = docs.select(F.coalesce(text_col, F.lit("")).alias("body")).sample(share, 17)
    value = lambda text: F.regexp_extract(text, r"([A-Za-z0-9+/_=-]+)[.]*$", 1)
    secret = _known_secrets(sample).select(F.explode(F.concat(
        F.transform("assign", lambda s: value(s["text"])), F.transform("access", lambda s: s["text"]),
        F.transform("hex", lambda s: s["text"]))).alias("token"), F.lit(True).alias("secret"))
    rest = F.col("body")
    for kind, (pattern, _, _) in PATTERNS.items():
        rest = F.regexp_replace(rest, LONG_ONLY.get(kind, pattern), " ")
    ordinary = sample.select(F.explode(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0))).alias("token"), F.lit(False))
    return secret.union(ordinary).filter(F.length("token") > 1)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from ``token`` and ``secret``.

    Both models are first-order Markov chains; pairs seen seldom lean on how
    common their second character is.  The table has a row and a column per character of ``ALPHABET``, the first of
    each being for all other characters.
    """
    size = len(ALPHABET) + 1
    letters = F.transform(F.split("token", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = samples.dropna().filter(F.length("token") > 1).select("secret", letters.alias("at")).select("secret", F.explode(
        F.zip_with(F.slice("at", F.lit(1), F.size("at") - 1), F.slice("at", F.lit(2), F.size("at") - 1),
                   lambda a, b: a * size + b)).alias("pair"))
    counts = [[0.0] * size**2 for _ in range(2)]
    for secret, pair, count in pairs.groupBy("secret", "pair").count().collect():  # two rows per pair of characters at most
        counts[secret][pair] += count
    chances = []
    for table in counts:
        common = [(sum(table[b::size]) + 0.5) / (sum(table) + 0.5 * size) for b in range(size)]
        rows = [sum(table[a * size : (a + 1) * size]) for a in range(size)]
        chances.append([(n + PRIOR * common[k % size]) / (rows[k // size] + PRIOR) for k, n in enumerate(table)])
    return [math.log(secret / ordinary) for ordinary, secret in zip(*chances)]


def likelihood_ratio(token: Column, table: list[float]) -> Column:
    """The mean log-likelihood ratio of a token's character pairs: above 0, it looks more like a secret."""
    size = len(ALPHABET) + 1
    ratios = F.lit(table) if table else F.array(F.lit(0.0))
    step = lambda state, c: F.struct(
        (state["sum"] + F.when(state["last"] >= 0, F.element_at(
            ratios, state["last"] * size + F.instr(F.lit(ALPHABET), c) + 1)).otherwise(0.0)).alias("sum"),
        F.instr(F.lit(ALPHABET), c).alias("last"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))
    return F.aggregate(F.split(token, ""), start, step, lambda s: s["sum"]) / (F.length(token) - 1)


def _looks_random(table: list[float], threshold: float):
    """Whether a string with letters and digits looks like a secret."""
    asked = lambda text: threshold * F.greatest(F.lit(1.0), FULL_LENGTH / F.length(text))
    return lambda text: text.rlike("[A-Za-z]") & (likelihood_ratio(text, table) > asked(text))


def find_secrets(docs: DataFrame, table: list[float], threshold: float = 0.5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    ``table`` comes from ``train``; ``threshold`` is the least mean ratio of
    strings of 20 characters or more, and shorter ones need more.  Returns one row per input row: the id
    column; ``n_assign``, ``n_access`` and ``n_hex``, the matches of the known
    patterns; ``base_sha256`` over their spans; ``spans``, all spans including
    ``random`` ones that meet no known secret, as ``kind:start:end`` in code
    points with the end exclusive, sorted by start and then by kind; and
    ``n_random``.  A null text counts as empty.  Repeated rows and null ids
    stay; other columns are not read.
    """
    body = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    found = _matches(_known_secrets(body), "random", CANDIDATE, _looks_random(table, threshold))
    place = lambda kind, order: F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    known = F.array_sort(F.concat(*[place(kind, k) for k, kind in enumerate(PATTERNS)]))
    found = found.select("id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS], known.alias("known"),
                         place("random", len(PATTERNS)).alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    found = found.withColumn("random", apart)
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("id").alias(id_col), *[f"n_{k}" for k in PATTERNS], F.sha2(told(F.col("known")), 256).alias("base_sha256"),
        told(F.array_sort(F.concat("known", "random"))).alias("spans"), F.size("random").cast("long").alias("n_random"))


def _masked_by(keep, mask: str):
    return lambda match: F.when(keep(match), mask).otherwise(match)


def mask_secrets(docs: DataFrame, table: list[float], threshold: float = 0.5, text_col: str = "text",
                 mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mask``; other columns, null texts and all rows stay."""
    text = F.col(text_col)
    kinds = {kind: (LONG_ONLY.get(kind, pattern), _long_enough(kind)) for kind, (pattern, _, _) in PATTERNS.items()}
    kinds["random"] = (CANDIDATE, _looks_random(table, threshold))
    out = docs
    for pattern, keep in kinds.values():
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        hidden = F.concat(F.transform(matches, _masked_by(keep, mask)), F.array(F.lit("")))
        out = out.withColumn(text_col, F.when(F.size(matches) > 0, F.array_join(
            F.flatten(F.zip_with(F.split(text, pattern, -1), hidden, lambda gap, m: F.array(gap, m))), "")).otherwise(text))
    return out
