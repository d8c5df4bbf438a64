"""Find secrets in texts: known forms, and strings that look random for their length.

Known forms are assignments to a name such as ``password``, access key ids
and long hexadecimal runs. Beyond them, every long unbroken string is put to
a battery of tests for its own encoding (hexadecimal, base 32 or base 64):
chi-squared uniformity over the alphabet, the number of runs above and below
the alphabet's middle, and the serial correlation of neighbours. Words of
letters alone, and names and paths made of such words, show how often ordinary
language passes; per length class the limit is set where such false discoveries stay
below one in a hundred of what is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.spans import matches
from flowstats.session import new_run_dir

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}+"
KINDS = ("assign", "access", "hex", "random")
#: Unbroken strings that are tested, and the share of false discoveries allowed.
CANDIDATE, FALSE_SHARE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}", 0.01
_WORD = "(?:[A-Za-z]?[a-z]+|[A-Z]+)(?:[0-9]{1,4}(?![0-9A-Za-z]))?"
#: A word, or words joined as in names and paths; each can end in a short number.
ORDINARY = f"^(?:{_WORD}|(?=.*[/_-])[/_-]*{_WORD}(?:[/_-]+{_WORD})*[/_-]*=*)$"
#: Alphabets in the order in which they are tried: pattern and symbols in code order.
ALPHABETS = (("[0-9a-f]+", "0123456789abcdef"), ("[0-9A-F]+", "0123456789ABCDEF"),
             ("[A-Z2-7]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"


def _kind(spans: Column, place: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("kind"), s["end"].alias("end"),
        s["found"].alias("found")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def known_forms(text: Column) -> Column:
    """Spans of the three known forms."""
    named = F.when(text.contains("=") | text.contains(":"), text)  # cheaper than the pattern
    assigned = F.filter(matches(named, ASSIGN), lambda s: F.length(
        F.regexp_extract(s["found"], ASSIGN, 2)) >= 8)
    return F.concat(_kind(assigned, 0), _kind(matches(text, ACCESS), 1), _kind(matches(text, HEX), 2))


def randomness(found: Column) -> Column:
    """The worst of the three test scores, in standard deviations; low for random strings."""
    bare = F.rtrim(found, F.lit("="))
    alphabet, size = F.lit(BASE64), F.lit(64)
    for pattern, symbols in reversed(ALPHABETS):
        fits = found.rlike(f"^{pattern}$")
        alphabet = F.when(fits, F.lit(symbols)).otherwise(alphabet)
        size = F.when(fits, F.lit(len(symbols))).otherwise(size)
    n = F.length(bare)
    codes = F.transform(F.split(bare, "(?!^)(?!$)"), lambda c: F.instr(alphabet, c) - 1)
    middle = (size - 1) / 2
    values = F.transform(codes, lambda c: c - middle)
    add = lambda total, x: total + x
    squares = F.aggregate(
        F.transform(F.array_distinct(codes), lambda c: F.pow(
            F.size(F.filter(codes, lambda x: x == c)).cast("double"), 2.0)), F.lit(0.0), add)
    chi = squares * size / n - n
    uniform = F.abs(chi - (size - 1)) / F.sqrt(2.0 * (size - 1))
    pairs = F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1),
                       F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: a * b)
    changes = F.size(F.filter(pairs, lambda p: p < 0))
    runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    spread = (F.pow(size.cast("double"), 2.0) - 1) / 12
    serial = F.abs(F.aggregate(pairs, F.lit(0.0), add)) / (spread * F.sqrt(n - 1.0))
    return F.greatest(uniform, runs, serial)


def random_strings(texts: DataFrame) -> DataFrame:
    """Strings of ``texts`` (text_key, text) that pass the battery: text_key, start, end, found."""
    spark = texts.sparkSession
    folder = new_run_dir(spark, "random-strings")
    (texts.filter(F.col("text").rlike(CANDIDATE))
     .select("text_key", F.explode(matches(F.col("text"), CANDIDATE)).alias("span"))
     .select("text_key", "span.*").distinct()
     .withColumn("word", F.col("found").rlike(ORDINARY))
     .withColumn("score", F.floor(randomness(F.col("found")) * 10).cast("int"))
     .withColumn("size", F.floor(F.log2(F.length("found")) * 2).cast("int"))
     .write.parquet(folder))
    scored = spark.read.parquet(folder)
    upto = Window.partitionBy("size").orderBy("score")
    limits = (scored.groupBy("size", "score")
              .agg(F.count_if("word").alias("words"), F.count_if(~F.col("word")).alias("others"))
              .select("size", "score", F.sum("words").over(upto).alias("false"),
                      F.sum("others").over(upto).alias("all"))
              .filter(F.col("false") <= FALSE_SHARE * F.col("all"))
              .groupBy("size").agg(F.max("score").alias("limit")))
    # Three standard deviations cover random strings; looser ones are never reported.
    return (scored.join(limits, "size").filter("NOT word AND score <= least(limit, 30)")
            .select("text_key", "start", "end", "found"))


def secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the known forms, their digest and all spans.

    ``spans`` lists kind:start:end by start; places count code points, ends
    are exclusive. Random strings that overlap a known form are not repeated.
    A null or empty text has no spans; repeated documents are each reported.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    extra = random_strings(keyed).groupBy("text_key").agg(
        F.collect_list(F.struct("start", F.lit(3).alias("kind"), "end", "found")).alias("extra"))
    found = keyed.select("doc_id", "text_key", known_forms(F.col("text")).alias("base"))
    count = lambda place: F.size(F.filter("base", lambda s: s["kind"] == place)).cast("long")
    fresh = F.filter("extra", lambda r: ~F.exists(
        "base", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    return found.join(extra, "text_key", "left").select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.concat("base", fresh)))
        .alias("spans"))
