"""Secrets in text: known forms, and strings that look random.

Assignments to secret-like names, access keys and long hexadecimal runs are
found by pattern.  Other long strings of letters and digits go through a
battery of randomness tests over the alphabet of the encoding they seem to
have.  A string is reported if no test tells it from random characters, and if
it is too even and too mixed for ordinary text.  How unlikely is too unlikely
depends on all strings of similar length in the table: a
Benjamini-Hochberg cut per length keeps the share of false reports low.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kinds with a fixed form, in order; the assigned value must have LEAST_VALUE characters
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_VALUE = 6
#: strings that go through the randomness tests
STRING = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: expected share of false reports among the random-looking strings of one length class
FALSE_REPORTS = 0.01
#: chance that two characters of ordinary text are equal (English letters), at least this times 1/alphabet
COINCIDENCE, UNEVENNESS = 0.066, 1.7
#: how often ordinary names and words change between letters and digits or cases, per character
CHANGES = 0.12
#: standard deviations at which a test tells a string from random characters
REJECT = 3.3
_ALPHABETS = {
    "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "mixed": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
_STRENGTH = 400  # evidence is binned in tenths of a power of ten up to this


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: array of ``(start, end, match)`` in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches,
                       lambda gap, m: F.struct(F.length(gap).cast("bigint").alias("gap"), m.alias("match")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("cast(array() as array<struct<start:bigint,end:bigint,match:string>>)").alias("spans"))
    found = F.aggregate(steps, start, lambda acc, s: F.struct(
        (acc["at"] + s["gap"] + F.length(s["match"])).alias("at"),
        F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + s["gap"]).alias("start"), (acc["at"] + s["gap"] + F.length(s["match"])).alias("end"),
            s["match"].alias("match")))).alias("spans")), lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), found).otherwise(start["spans"])


def _alphabet(s: Column) -> Column:
    return (F.when(s.rlike("^[0-9a-f]+$"), _ALPHABETS["hex"]).when(s.rlike("^[0-9A-F]+$"), _ALPHABETS["HEX"])
            .when(s.rlike("^[A-Z2-7]+=*$"), _ALPHABETS["base32"])
            .when(s.rlike("^[A-Za-z0-9]+=*$"), _ALPHABETS["base62"]).when(s.rlike("^[A-Za-z0-9+/]+=*$"), _ALPHABETS["base64"])
            .when(s.rlike("^[A-Za-z0-9_-]+=*$"), _ALPHABETS["base64url"]).otherwise(_ALPHABETS["mixed"]))


def _statistics(s: Column, alphabet: Column) -> Column:
    """What the tests need to know of a string, in time proportional to its length."""
    chars = F.filter(F.split(s, ""), lambda c: c != "")
    counts = F.transform(F.array_distinct(chars), lambda c: (F.length(s) - F.length(F.replace(s, c, F.lit("")))).cast("double"))
    # runs of one class of character (capital, small letter, digit, sign)
    kinds = F.translate(s, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=-_", "A" * 26 + "a" * 26 + "0" * 10 + "-" * 5)
    # sums over the characters' places in the alphabet: of places, squares, and products of neighbours
    start = F.struct(*[F.lit(0.0).alias(x) for x in ("sum", "squares", "products", "last")])
    places = F.aggregate(F.transform(chars, lambda c: F.instr(alphabet, c).cast("double")), start, lambda a, v: F.struct(
        (a["sum"] + v).alias("sum"), (a["squares"] + v * v).alias("squares"), (a["products"] + a["last"] * v).alias("products"),
        v.alias("last")))
    return F.struct(
        F.length(s).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"),
        F.aggregate(counts, F.lit(0.0), lambda a, count: a + count * count).alias("pairs"),
        (F.length(F.regexp_replace(kinds, r"(.)\1*", "x")).cast("double") - 1).alias("changes"),
        F.instr(alphabet, F.substring(s, 1, 1)).cast("double").alias("first"), places.alias("places"))


def _test(of: Column) -> Column:
    """Chi-squared distance of a string from equal counts, and how its neighbouring characters vary and vary together."""
    n, places = of["n"], of["places"]
    mean = places["sum"] / n
    return F.struct(
        n.alias("n"), of["k"].alias("k"), (of["changes"] / (n - 1)).alias("share"), (of["k"] / n * of["pairs"] - n).alias("chi"),
        (places["squares"] - n * mean * mean).alias("spread"),
        (places["products"] - mean * (2 * places["sum"] - of["first"] - places["last"]) + (n - 1) * mean * mean).alias("follow"))


def _evidence(of: Column) -> Column:
    """Evidence against ordinary text from the tests' results; null where one of them rules random characters out."""
    n, k, chi = of["n"], of["k"], of["chi"]
    free = k - 1
    uneven = n * (F.greatest(F.lit(COINCIDENCE), UNEVENNESS / k) * k - 1)
    z_text = (chi - free - uneven) / F.sqrt(2 * (free + 2 * uneven))
    share = F.least(of["share"], F.lit(0.999))
    # natural logarithms of upper bounds for ordinary text (normal and binomial tails)
    log_even = F.when(z_text < 0, F.log(F.lit(0.5)) - z_text * z_text / 2).otherwise(0.0)
    log_mixed = F.when(share > CHANGES, -(n - 1) * (
        share * F.log(share / CHANGES) + (1 - share) * F.log((1 - share) / (1 - CHANGES)))).otherwise(0.0)
    both = -(log_even + log_mixed)  # Fisher's combination of two tests
    strength = 10 * (both - F.log(1 + both)) / F.log(F.lit(10.0))
    # neighbours go together in strings such as 12345678 or abcdefgh
    random = ((of["spread"] > 0) & (chi < free + REJECT * F.sqrt(2 * free) + REJECT)
              & (F.abs(of["follow"]) * F.sqrt(n) < REJECT * of["spread"]))
    return F.when(random, F.least(F.floor(strength), F.lit(_STRENGTH)).cast("int"))


def _strength(s: Column) -> Column:
    """Evidence against ordinary text (tenths of a power of ten); null for strings that aren't random."""
    # a step over an array of one evaluates what it passes on once, however often the next step uses it
    known = F.transform(F.array(_alphabet(s)), lambda alphabet: _statistics(s, alphabet))
    tested = F.transform(F.transform(known, _test), _evidence)
    return F.when(s.rlike("[0-9]") & s.rlike("[A-Za-z]"), F.get(tested, F.lit(0)))


def _length_class(s: Column) -> Column:
    return F.floor(2 * F.log2(F.length(s))).cast("int")


def random_cuts(docs: DataFrame, text_col: str = "text", false_reports: float = FALSE_REPORTS) -> dict[int, int]:
    """Least evidence per length class at which a string of this table is reported as random."""
    strings = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(STRING), F.lit(0))).alias("s"))
    bins = (strings.select(_length_class(F.col("s")).alias("size"), F.coalesce(_strength(F.col("s")), F.lit(0)).alias("strength"))
            .groupBy("size", "strength").count())  # at most _STRENGTH rows for each doubling of the length, twice
    cuts: dict[int, int] = {}
    by_size: dict[int, list[tuple[int, int]]] = {}
    for size, strength, n in bins.collect():
        by_size.setdefault(size, []).append((strength, n))
    for size, found in by_size.items():
        total, above = sum(n for _, n in found), 0
        for strength, n in sorted(found, reverse=True):
            above += n
            if strength > 0 and 10 ** (-strength / 10) <= false_reports * above / total:
                cuts[size] = strength
    return cuts


def secret_spans(text: Column, cuts: dict[int, int]) -> Column:
    """All spans in ``text`` by start, then kind as in KINDS: array of ``(start, kind, end)``; kind is its number."""
    text = F.coalesce(text, F.lit(""))

    def of(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    value = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= LEAST_VALUE
    found = [of(0, F.filter(find_spans(text, ASSIGN), value)), of(1, find_spans(text, ACCESS)), of(2, find_spans(text, HEX))]
    if cuts:
        cut = F.create_map(*[F.lit(x) for pair in sorted(cuts.items()) for x in pair])
        found.append(of(3, F.filter(find_spans(text, STRING), lambda s: F.coalesce(
            _strength(s["match"]) >= F.element_at(cut, _length_class(s["match"])), F.lit(False)))))
    return F.array_sort(F.concat(*found))


def with_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` plus the array of secret spans of each whole text, as :func:`secret_spans` gives them.

    Null and empty texts have none.  Rows and other columns stay as they are;
    a column called ``name`` is replaced.
    """
    return docs.withColumn(name, secret_spans(F.col(f"`{text_col}`"), random_cuts(docs, text_col)))


def span_names(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; spans that overlap get one mask."""
    spans, text = "_secret_spans", F.col(f"`{text_col}`")
    found = with_secrets(docs, text_col, spans)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(F.col(spans), start, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] >= acc["at"], F.concat(
            acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(mask)))
        .otherwise(acc["out"]).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text)).drop(spans)
