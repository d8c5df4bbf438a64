"""Find test-set passages in training documents with a positional inverted index.

The index lists, for a term, the documents and positions where it stands; a
term is a word with the one behind it, as such pairs are far rarer than words.
A test passage of ``window`` words is looked up by its halves. Half a passage
occurs where the lists of its rarest terms (by their frequency in the whole
corpus), each shifted by the term's offset, meet. As one changed word leaves
one half intact, this finds exact passages and those with a single word
replaced, inserted or dropped; the words in between are compared at last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.session import new_run_dir

#: Lists that are intersected for each half of a passage.
RAREST = 2
#: Passages of fewer words are looked up as a whole.
HALVED = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters; none for null."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def passages(items: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of an item, or all words of a shorter one: item_id, words."""
    terms = items.select("item_id", words(F.col("text")).alias("all")).filter("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (terms.select("item_id", "all", F.explode(starts).alias("at"))
            .select("item_id", F.slice("all", F.col("at"), F.lit(window)).alias("words")))


def _terms(df: DataFrame, text: Column, single: bool) -> DataFrame:
    """``df`` with a row for each word and its successor: ``at`` and the pair's hash ``term``.

    With ``single`` there is one for the word alone too, as for the last word.
    """
    behind = F.slice("_words", F.lit(2), F.size("_words"))
    pairs = F.arrays_zip(F.col("_words").alias("word"), behind.alias("next"))
    rows = (df.select("*", text.alias("_words")).select("*", F.posexplode(pairs).alias("at", "pair"))
            .select(*df.columns, "at", F.xxhash64("pair.word", "pair.next").alias("term"),
                    F.xxhash64("pair.word").alias("_alone")))
    if single:
        rows = rows.withColumn("term", F.explode(F.array("term", "_alone")))
    return rows.drop("_alone")


def _shared(x: Column, y: Column) -> Column:
    """How many leading elements two arrays have in common."""
    differs = F.array_position(F.zip_with(x, y, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.size(x)).otherwise(differs - 1)


def _one_word_off(length: int) -> Column:
    """Whether a text has the passage with one word changed, where ``length`` words stand for its own.

    They start where the passage's first half does, or end where its second does.
    """
    size = F.size("words") + length
    first = F.when(F.col("half") == 0, F.col("start")).otherwise(F.col("start") - length)
    found = F.slice("all", F.greatest(first, F.lit(0)) + 1, F.greatest(size, F.lit(0)))
    same = _shared(found, F.col("words")) + _shared(F.reverse(found), F.reverse("words"))
    return (first >= 0) & (F.size(found) == size) & (same >= F.greatest(size, F.size("words")) - 1)


def occurrences(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Where passages of ``items`` stand in ``docs`` (text, text_key).

    Rows of text, passage and start, with the passage's ``items``; ``exact`` is
    false where one word of it was replaced, inserted or dropped. A row can repeat.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "positional-index")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    wanted = stored(passages(items, window).groupBy("words").agg(
        F.collect_set("item_id").alias("items")).withColumn(
            "passage", F.monotonically_increasing_id()), "passages")
    single = not wanted.filter("size(words) = 1").isEmpty()
    middle = F.when(F.size("words") >= HALVED, F.floor(F.size("words") / 2)).otherwise(F.size("words"))
    last = F.greatest(F.size("words") - 2, F.lit(0))
    terms = stored(
        _terms(wanted.select("passage", "words", middle.alias("middle"), last.alias("last")), F.col("words"), False)
        .filter((F.col("at") <= F.col("last")) & (F.col("at") != F.col("middle") - 1) | (F.size("words") == 1))
        .select("passage", (F.col("at") >= F.col("middle")).cast("int").alias("half"),
                F.col("at").alias("shift"), "term"), "terms")

    postings = stored(_terms(docs, words(F.col("text")), single).select("text_key", "at", "term")
                      .join(terms.select("term").distinct(), "term", "left_semi").distinct(), "postings")
    frequency = postings.groupBy("term").agg(F.count("*").alias("many"))
    half = Window.partitionBy("passage", "half")
    chosen = stored(
        terms.join(frequency, "term", "left").withColumn("many", F.coalesce("many", F.lit(0)))
        .withColumn("rank", F.row_number().over(half.orderBy("many", "term", "shift")))
        .withColumn("least", F.min("many").over(half))
        .withColumn("lists", F.least(F.count("*").over(half), F.lit(RAREST)))
        .filter((F.col("rank") <= RAREST) & (F.col("least") > 0))
        .select("passage", "half", "term", "shift", "lists"), "chosen")

    met = (postings.join(chosen, "term")
           .groupBy("text_key", "passage", "half", (F.col("at") - F.col("shift")).alias("start"))
           .agg(F.count("*").alias("meeting"), F.first("lists").alias("lists"))
           .filter("meeting = lists").drop("meeting", "lists"))
    met = stored(met.join(wanted, "passage"), "met")
    texts = (docs.join(met.select(F.col("text_key")).distinct(), "text_key", "left_semi")
             .select("text_key", "text").dropDuplicates(["text_key"])
             .select("text_key", words(F.col("text")).alias("all")))
    exact = (F.col("start") >= 0) & (
        F.slice("all", F.greatest("start", F.lit(0)) + 1, F.size("words")) == F.col("words"))
    near = (F.size("words") >= HALVED) & (_one_word_off(0) | _one_word_off(1) | _one_word_off(-1))
    return (met.join(texts, "text_key").withColumn("exact", exact).filter(F.col("exact") | near)
            .select("text_key", "passage", "start", F.size("words").alias("length"), "items", "exact"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: how much of it stands in a test set, and in which items.

    Columns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``
    and ``n_near``, the passages of four words or more that stand there only
    with one word replaced, inserted or dropped. A null or empty text has no words and no hits; an item without words, or a null
    one, matches nothing; repeated documents are each reported.
    """
    keyed = docs.select("doc_id", "text", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"))
    found = occurrences(keyed, items, window)
    folder = new_run_dir(docs.sparkSession, "occurrences")
    found.write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    exact = found.filter("exact")
    hit = (exact.select("text_key", F.explode(F.sequence(
        F.col("start"), F.col("start") + F.col("length") - 1)).alias("at")).distinct()
        .groupBy("text_key").agg(F.count("*").alias("n_hit")))
    in_items = (exact.select("text_key", F.explode(F.col("items").cast("array<string>")).alias("item")).distinct()
                .groupBy("text_key").agg(F.array_sort(F.collect_list("item")).alias("item_ids")))
    near = (found.groupBy("text_key", "passage").agg(F.max("exact").alias("exact"))
            .groupBy("text_key").agg(F.count_if(~F.col("exact")).alias("n_near")))
    report = near.join(hit, "text_key", "left").join(in_items, "text_key", "left")
    return (keyed.select("doc_id", "text_key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
            .join(report, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.when(F.col("item_ids").isNull(), 0).otherwise(F.size("item_ids")).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256)
                    .alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), F.coalesce("n_near", F.lit(0)).alias("n_near")))


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a passage of ``items``; other columns can have any names."""
    key = F.coalesce(F.xxhash64("text"), F.lit(0))
    found = occurrences(docs.select("text", key.alias("text_key")), items, window)
    folder = new_run_dir(docs.sparkSession, "contaminated")
    found.filter("exact").select("text_key").distinct().write.parquet(folder)
    held = docs.sparkSession.read.parquet(folder)
    return docs.join(held, key == held.text_key, "left_anti")
