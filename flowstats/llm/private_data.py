"""Replace personal data by surrogates of the same kind and form.

E-mail addresses, IP addresses, bank account, telephone and card numbers, and
names behind a title or a common first name are found by pattern. Each distinct
value gets one keyed surrogate throughout the corpus, and so does each word of
a name, so that mentions of one person still refer to one person: digits stand
for digits, letters for letters of the same case, and a first name for one of
the same gender. Family names keep their script, telephone numbers their country
code, bank accounts their country with valid check digits, and card numbers their
network and, where it was right, a right check digit. Surrogates that two values
share, or that are themselves real values, are drawn again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.session import new_run_dir

#: First names by which a person is recognised without a title.
KNOWN = {
    "female": (
        "Anna Maria Emma Sophie Julia Laura Sarah Claire Elena Carmen Lucia Marie Camille Ingrid Petra Sabine "
        "Alice Helen Grace Ruth Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Nancy Lisa "
        "Margaret Sandra Ashley Emily Michelle Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen "
        "Amy Angela Anne Ann Nicole Katherine Catherine Olivia Charlotte Hannah Rachel Jane Lucy Chloe Sophia "
        "Monika Ursula Renate Brigitte Karin Heike Andrea Birgit Gisela Christa Susanne Katharina Lena Lea Johanna "
        "Isabelle Nathalie Sylvie Monique Martine Valérie Hélène Céline Élodie Aurélie Juliette Manon "
        "Ana Isabel Pilar Teresa Cristina Marta Rosa Beatriz Raquel Silvia Sofía María Lucía Inés Fatima Aisha "
        "Olga Irina Natalia Svetlana Priya Mei Yuki").split(),
    "male": (
        "Peter Thomas Michael Martin Daniel David James Robert Pierre Louis Jean Carlos Miguel Javier Pablo Hans "
        "Klaus Stefan Henry George John William Richard Joseph Charles Christopher Matthew Anthony Steven Paul "
        "Andrew Joshua Kenneth Kevin Brian Edward Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric "
        "Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Oliver Simon "
        "Wolfgang Jürgen Dieter Manfred Uwe Günter Horst Bernd Werner Andreas Matthias Jens Markus Lukas Felix "
        "Michel Philippe Alain Jacques François Laurent Olivier Nicolas Julien Antoine Guillaume Étienne René "
        "José Juan Antonio Manuel Francisco Luis Ángel Jesús Alejandro Fernando Sergio Jorge Alberto Diego Rafael "
        "Mohammed Muhammad Ahmed Ali Omar Ivan Sergei Dmitri Raj Wei Hiroshi").split()}
#: Parts of the first names that surrogates get, over a thousand for each gender.
_STEMS = ("Al Ad Bel Bren Cal Cor Dal Dor El Er Fal Fior Gal Ger Hal Hel Il Is Jal Jor Kal Kel Lor Lin "
          "Mel Mir Nor Nel Or Os Ros Rin Sal Sel Tal Tor Ul Val Ver Wil").split()
_ENDINGS = {"female": ("ana anda anna aria ea ena enda essa eta etta ia iana ida ilda ina inda ine inia isa issa "
                       "ita ola ona onda oria osa una ura ya yne").split(),
            "male": ("ado ando ano ard aric aro as ath ebert eck emar en enzo eric erto ian ico idor igo in "
                     "io iric mar mund on ond or oric us win").split()}
#: Names by gender: known ones and all that surrogates can get.
FEMALE, MALE = ([*names, *(a + b for a in _STEMS for b in _ENDINGS[k])] for k, names in KNOWN.items())
#: Syllables of family names by script; the last is for all others.
_SYLLABLES = {script: [a + b for a in starts.split() for b in vowels] for script, starts, vowels in (
    ("Cyrillic", "б в г д ж з к л м н п р с т ф ш", "аеиоу"), ("Greek", "β γ δ ζ θ κ λ μ ν π ρ σ τ φ χ", "αειου"),
    ("Latin", "b d f g h k l m n p r s t v w z br dr gr kl st tr", "aeiou"))}
#: Country calling codes of one and of two digits; all others have three.
_CALLING = (r"^\+[17]", r"^\+(?:2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
#: Draws after which values whose form has hardly any free ones left exchange theirs.
DRAWS = 6
_TITLE = ("(?:(?:Mr|Mrs|Ms|Miss|Mister|Dr|Doctor|Prof|Professor|Sir|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Mme|"
          r"Mlle|Señora?|Señorita|Sra?|Srta|Don|Doña)\.?|M\.)")
_WORD = r"(?:\p{Lu}\. ){0,2}(?:(?:von|van|de|del|della|der|den|da|di|du|la|le|ten|ter|zu) ){0,2}" \
        r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*"
_FIRST = "|".join(KNOWN["female"] + KNOWN["male"])
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kinds in the order in which they are tried at a place of a text.
KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "phone": r"(?<![A-Za-z0-9+])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}"
             r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"
             r"|0[0-9]{2,4}[ /-][0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}(?![ -]?[0-9]))(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![A-Za-z0-9])[0-9](?:[ -]?[0-9]){12,18}(?![A-Za-z0-9])",
    "name": rf"(?<!\p{{L}})(?:(?:{_TITLE} )+{_WORD}(?: {_WORD})?|(?:{_FIRST})(?:-(?:{_FIRST}))?(?: {_WORD}){{1,2}})",
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
#: A text without any of these has none of the above.
_LIKELY = f"[0-9@]|{KINDS['name']}"


def _is_name(found: Column) -> Column:
    return ~found.rlike("[0-9@]")  # every other kind has one of these


def _values(hit: Column) -> Column:
    """What is replaced in a hit: the words of a name but titles and particles, or else all of it."""
    return F.when(_is_name(hit), F.filter(F.split(hit, " "), lambda w: w.rlike(r"^\p{Lu}") & ~w.rlike(
        f"^{_TITLE}$"))).otherwise(F.array(hit))


def kind_of(value: Column) -> Column:
    """The kind of a found value; first names are told by the lists, the rest by pattern."""
    kinds = [F.when(value.isin(names), k) for k, names in KNOWN.items()]
    kinds += [F.when(_is_name(value), "family")]
    kinds += [F.when(value.rlike(f"^(?:{p})$"), k) for k, p in KINDS.items() if k != "name"]
    return F.coalesce(*kinds, F.lit("card"))


def bare(value: Column) -> Column:
    """A value without the punctuation that its writers choose, but for a leading plus.

    Names stay whole, and so do e-mail and IP addresses.
    """
    return F.when(_is_name(value), value).when(
        value.rlike("[@]") | value.rlike(f"^(?:{KINDS['ip']})$"), F.lower(value)).otherwise(
        F.regexp_replace(value, r"(?!^\+)[^A-Za-z0-9]", ""))


def _number(draw: Column, place: Column) -> Column:
    return F.conv(F.substring(draw, F.pmod(place * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int")


def _characters(value: Column) -> Column:
    return F.split(value, "(?!^)(?!$)")


def iban_remainder(value: Column) -> Column:
    """``value``, letters counting from A = 10, modulo 97; 1 for an account whose first four stand last."""
    return F.aggregate(_characters(value), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def card_remainder(value: Column) -> Column:
    """The digit sum of a card number, every second digit doubled, modulo 10; 0 for a right one."""
    def add(total: Column, c: Column, i: Column) -> Column:
        digit = (F.ascii(c) - 48) * (i % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    digits = F.transform(_characters(F.reverse(value)), lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    return F.aggregate(digits, F.lit(0), lambda total, d: add(total, d["c"], d["i"])) % 10


def _kept(kind: Column, value: Column) -> Column:
    """How many leading characters of a number its surrogate shares: country, calling code or card network."""
    one, two = (value.rlike(codes) for codes in _CALLING)
    return F.when(kind == "iban", 2).when(kind == "card", 1).when(kind != "phone", 0).when(
        one, 2).when(two, 3).when(value.startswith("+"), 4).when(value.startswith("0"), 1).otherwise(0)


def surrogate(kind: Column, value: Column, draw: Column, turn: int = 0) -> Column:
    """``value`` (bare) with its letters and digits replaced as ``draw`` (128 hex digits) says.

    Family names grow by a syllable each ``turn`` and e-mail addresses by a letter, so there are
    always enough of them.
    """
    fixed = F.when(kind == "email", F.length(value) - F.length(F.substring_index(value, ".", -1)))
    fixed = F.coalesce(fixed, F.length(value))  # the top-level domain stays
    letters = F.lit("abcdefghijklmnopqrstuvwxyz")
    letter = lambda i: F.substring(letters, F.pmod(_number(draw, i), F.lit(26)) + 1, F.lit(1))
    mixed = F.array_join(F.transform(_characters(value), lambda c, i: F.when(
        (i >= fixed) | (i < _kept(kind, value)), c).when(
        c.between("0", "9"), F.pmod(_number(draw, i), F.lit(10)).cast("string")).when(
        c.between("a", "z"), letter(i)).when(c.between("A", "Z"), F.upper(letter(i))).otherwise(c)), "")
    more = F.concat(F.lit(""), *(letter(F.lit(62 - i)) for i in range(turn)), mixed)
    country, account = F.substring(value, 1, 2), F.substring(mixed, 5, 40)
    check = F.lpad((98 - iban_remainder(F.concat(account, country, F.lit("00")))).cast("string"), 2, "0")
    unchecked = F.concat(F.left(mixed, F.length(mixed) - 1), F.lit("0"))
    right = F.concat(F.left(mixed, F.length(mixed) - 1), F.pmod(-card_remainder(unchecked), F.lit(10)).cast("string"))
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)),
                         lambda i: (F.pmod(_number(draw, i), F.lit(254)) + 1).cast("string"))
    pick = lambda parts, i: F.get(F.array(*map(F.lit, parts)), F.pmod(_number(draw, F.lit(i)), F.lit(len(parts))))
    names = [F.when(kind == k, F.concat(pick(_STEMS, 0), pick(v, 1))) for k, v in _ENDINGS.items()]
    for script, parts in _SYLLABLES.items():
        written = value.rlike(rf"\p{{Is{script}}}") if script != "Latin" else F.lit(True)
        names.append(F.when((kind == "family") & written,
                            F.initcap(F.concat(*(pick(parts, i) for i in range(3 + turn))))))
    return F.coalesce(
        *names, F.when(kind == "ip", F.array_join(octets, ".")), F.when(kind == "email", more),
        F.when(kind == "iban", F.concat(country, check, account)),
        F.when((kind == "card") & (card_remainder(value) == 0), right), mixed)


def _exchanged(values: DataFrame, key: str) -> DataFrame:
    """Each value with the next one of its kind and form, where there are several."""
    kind, value = F.col("kind"), F.col("value")
    rest = F.regexp_replace(F.regexp_replace(F.expr("substring(value, kept + 1)"), "[0-9]", "0"), "[A-Z]", "A")
    form = F.concat_ws("|", F.expr("left(value, kept)"), rest,
                       F.when(kind == "card", card_remainder(value) == 0).cast("string"))
    alike = Window.partitionBy("kind", "form")
    order = alike.orderBy(F.sha2(F.concat_ws("|", F.lit(key), "value"), 256))
    return (values.withColumn("kept", _kept(kind, value)).withColumn("form", form)
            .withColumn("given", F.coalesce(F.lead("value").over(order), F.first("value").over(order)))
            .filter("given <> value").select("kind", "value", "given"))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (kind, value); the stored table of all.

    All are distinct within their kind and none is its own value. They are no
    other real value either, unless a corpus holds nearly all numbers of a
    form: then those left after some draws exchange theirs.
    """
    spark = values.sparkSession
    folder = new_run_dir(spark, "surrogates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def drawn(df: DataFrame, turn: int) -> DataFrame:
        draw = F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", F.lit(turn)), 512)
        return df.select("kind", "value", surrogate(
            F.col("kind"), F.col("value"), draw, min(turn, 40)).alias("given")).filter("given <> value")

    values = stored(values.select("kind", "value").distinct(), "values")
    real = values.select("kind", F.col("value").alias("given"))
    waiting, settled, turn = values, [], 0
    while True:
        if turn == DRAWS:
            settled.append(stored(_exchanged(waiting, key), "exchanged"))
        else:
            fresh = stored(drawn(waiting, turn), f"drawn-{turn}")
            taken = [df.select("kind", "given") for df in settled] + ([real] if turn < DRAWS else [])
            first = fresh.groupBy("kind", "given").agg(F.min("value").alias("value"))
            good = first.join(reduce(DataFrame.union, taken).distinct(), ["kind", "given"], "left_anti")
            settled.append(stored(good.select("kind", "value", "given"), f"settled-{turn}"))
        waiting = waiting.join(settled[-1], ["kind", "value"], "left_anti")
        turn += 1
        if waiting.isEmpty():
            return reduce(DataFrame.union, settled)


def _reformat(value: Column, given: Column) -> Column:
    """Put the letters and digits of ``given`` into the punctuation of ``value``."""
    plain = _characters(F.ltrim(given, F.lit("+")))
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(_characters(value), state, lambda s, c: F.when(
        c.rlike("[A-Za-z0-9]"), F.struct(F.concat(s["text"], F.get(plain, s["used"])).alias("text"),
                                         (s["used"] + 1).alias("used"))).otherwise(
        F.struct(F.concat(s["text"], c).alias("text"), s["used"].alias("used"))), lambda s: s["text"])


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; every row and other column stays.

    ``n_chars``, where there is one, is counted anew. Null texts stay null,
    texts without personal data stay as they are; other columns can have any names. Without ``key`` nobody can
    tell which surrogate stands for which value.
    """
    spark = docs.sparkSession
    found = (docs.filter(F.col("text").rlike(_LIKELY))
             .select(F.xxhash64("text").alias("text_key"),
                     F.explode(F.array_distinct(F.flatten(F.transform(
                         F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), _values)))).alias("found")).distinct()
             .withColumn("kind", kind_of(F.col("found"))).withColumn("value", bare(F.col("found"))))
    folder = new_run_dir(spark, "private-data")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    given = surrogates(found, key)
    whole = F.col("kind").isin("email", "ip", "family", *KNOWN)
    replaced = found.join(given, ["kind", "value"]).select("text_key", "found", F.when(
        whole, F.col("given")).otherwise(_reformat(F.col("found"), F.col("given"))).alias("put"))
    tables = replaced.groupBy("text_key").agg(F.map_from_entries(F.collect_list(
        F.struct("found", "put"))).alias("put_for"))
    put_for = tables["put_for"]
    parts = F.split(docs["text"], ANY, -1)
    hits = F.regexp_extract_all(docs["text"], F.lit(ANY), F.lit(0))
    put = lambda hit: F.when(_is_name(hit), F.array_join(F.transform(F.split(hit, " "), lambda w: F.coalesce(
        F.try_element_at(put_for, w), w)), " ")).otherwise(F.element_at(put_for, hit))
    text = F.array_join(F.zip_with(parts, hits, lambda gap, hit: F.concat(
        gap, F.when(hit.isNull(), "").otherwise(put(hit)))), "")
    columns = [F.when(put_for.isNull(), docs["text"]).otherwise(text).alias("text")
               if c == "text" else docs[c] for c in docs.columns]
    out = docs.join(tables, F.xxhash64(docs["text"]) == tables["text_key"], "left").select(columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out
