"""Replaces personal data in texts by keyed surrogates of the same kind and format, with DataFrame functions only.

The same value always gets the same surrogate, so mentions of one person or account still belong together, and
different values get different ones.  Names keep gender and script, numbers their grouping, secrets their alphabet.
Without the key, surrogates say nothing about the values they stand for.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.columns import numbered
from candlewick.llm.repeats import row_key

# Titles that come before a name and tell its gender.
MALE_TITLES = ("Mr", "Mister", "Sir", "Lord", "Herr", "Monsieur", "Señor", "Sr", "Signor", "господин", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Lady", "Dame", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Dra", "Signora", "госпожа", "г-жа")

# Titles of either gender.
OTHER_TITLES = ("Dr", "Doctor", "Doktor", "Prof", "Professor", "доктор", "профессор")

_TITLE = rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.? "
_LABEL = r"""(?i:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""

# Patterns by kind; where several fit, the first counts.
KINDS = {
    "name": rf"(?=\p{{Lu}})(?<={_TITLE})(?!{_TITLE})\p{{Lu}}\p{{L}}+(?: (?!{_TITLE})\p{{Lu}}\p{{L}}+)?",
    "secret": _LABEL + r"""[^\s"',;]{6,}""",
    "key": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z_-]{20,}",
    "email": r"[\p{L}0-9._%+-]+@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)*\.\p{L}{2,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"\d(?:[ -]?\d){12,18}(?![\d-]*\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?![\d-]*\d)|\+\d{8,15}(?!\d)",
}

PATTERN = r"(?<![\p{L}\p{N}_])(?:" + "|".join(KINDS.values()) + ")"

# A word that can be a name.
_CAPITALISED = r"(?<![\p{L}\p{N}_])\p{Lu}\p{L}+(?![\p{L}\p{N}_])"

# Syllables from which names are built, by script, and endings by gender.
_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ka ke la le lo ma me mi na ne no pa pe ra re ri sa se ta to",
    "cyrillic": "ба бе бо да де до фа фе га го ха хе ка ке ла ле ло ма ме ми на не но па пе ра ре ри са се та то",
}
NAME_KINDS = ("female", "male", "given", "surname")
_ENDINGS = {
    ("latin", "female"): "na la ria sa", ("latin", "male"): "n rd s k", ("latin", "surname"): "ner man ley ton",
    ("latin", "given"): "lin ri ve mo", ("cyrillic", "given"): "лин ри ве мо",
    ("cyrillic", "female"): "на ла рия са", ("cyrillic", "male"): "н рд с к", ("cyrillic", "surname"): "енко ук ян ич",
}

# Letters from which those of other scripts than ASCII are replaced; a script not listed gets ASCII letters.
_ALPHABETS = {
    script: "".join(map(chr, range(first, last + 1)))
    for script, first, last in (
        ("Cyrillic", 0x430, 0x44F), ("Greek", 0x3B1, 0x3C9), ("Hebrew", 0x5D0, 0x5EA), ("Arabic", 0x628, 0x63A), ("Devanagari", 0x915, 0x939),
        ("Thai", 0xE01, 0xE2E), ("Hiragana", 0x3042, 0x3093), ("Katakana", 0x30A2, 0x30F3), ("Hangul", 0xAC00, 0xADFF), ("Han", 0x4E00, 0x4FFF),
    )
}


def _number(seed: Column, i: Column | int) -> Column:
    """A number below 65536 from four of the 64 hexadecimal digits of a hash, for each i."""
    return F.conv(F.substr(seed, F.pmod(F.lit(i) * 3, F.lit(61)).cast("int") + 1, F.lit(4)), 16, 10).cast("int")


def _respelled(value: Column, seed: Column, letters: Column | int = 26, symbols: Column | None = None) -> Column:
    """Other digits for digits and other letters of the same script for letters, case kept.

    Symbols are replaced by some of ``symbols``, if given; otherwise they stay, as white space always does.
    """

    def other(c: Column, i: Column) -> Column:
        n = _number(seed, i)
        found = F.when(c.rlike("^[0-9]$"), (n % 10).cast("string")).when(c.rlike("^[a-z]$"), F.chr(n % letters + 97))
        found = found.when(c.rlike("^[A-Z]$"), F.chr(n % letters + 65))
        for script, alphabet in _ALPHABETS.items():
            letter = F.substr(F.lit(alphabet), n % len(alphabet) + 1, F.lit(1))
            found = found.when(c.rlike(rf"^\p{{Is{script}}}$"), F.when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).otherwise(letter))
        found = found.when(c.rlike(r"^[\p{L}\p{M}\p{N}]$"), F.chr(n % 26 + 97))
        if symbols is not None:
            found = found.when(c.rlike(r"^\S$"), F.substr(symbols, n % F.length(symbols) + 1, F.lit(1)))
        return found.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _built_name(seed: Column, script: str, ending: str, longer: Column) -> Column:
    syllables = F.array(*map(F.lit, _SYLLABLES[script].split()))
    endings = F.array(*map(F.lit, _ENDINGS[script, ending].split()))
    parts = F.transform(F.sequence(F.lit(0), longer + 2), lambda i: F.get(syllables, _number(seed, i * 5) % 32))
    return F.initcap(F.concat(F.array_join(parts, ""), F.get(endings, _number(seed, 16) % 4)))


def surrogate(kind: Column, value: Column, seed: Column, longer: Column) -> Column:
    """What replaces a value of a kind, by a hash that decides among all that would fit.

    It is ``longer`` by so many syllables or digits than the format asks for.
    """
    latin = ~value.rlike(r"\p{IsCyrillic}")
    prefix = F.regexp_extract(value, f"^({_LABEL}|AKIA|ASIA|gh[pousr]_|sk-|[A-Z]{{2}}(?=\\d{{2}}))", 1)
    rest = F.substr(value, F.length(prefix) + 1)
    letters = F.when(rest.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)
    symbols = F.when(kind == "key", "-_").otherwise("!#$%&*+-./:?@^_~")
    more = _respelled(F.repeat(F.lit("0"), longer), F.reverse(seed))
    octets = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda i: (_number(seed, i) % 254 + 1).cast("string")), ".")
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .-])|\d(?=(?:[ -]?\d){12}))", 1)
    digits = F.concat(country, _respelled(F.substr(value, F.length(country) + 1), seed), more)
    address = F.concat(
        _respelled(F.substring_index(value, "@", 1), seed), F.lit("@"), _respelled(F.lit("mail"), F.reverse(seed)), more, F.lit(".example.com")
    )
    found = F.when(kind == "email", address).when(kind == "ip", F.concat(octets, F.when(longer > 0, F.concat(F.lit("."), more)).otherwise("")))
    for ending in NAME_KINDS:
        found = found.when(
            kind == ending,
            F.when(latin, _built_name(seed, "latin", ending, longer)).otherwise(_built_name(seed, "cyrillic", ending, longer)),
        )
    return found.when(kind.isin("phone", "card", "ssn"), digits).otherwise(F.concat(prefix, _respelled(rest, seed, letters, symbols), more))


def _assign(values: DataFrame, key: str, plain_draws: int = 4) -> DataFrame:
    """(kind, value, surrogate) of distinct values: no surrogate is given twice or equals a value.

    Values whose surrogate is taken draw again; only their number comes to the driver.  After ``plain_draws`` each
    further draw is longer by one place, so there is room for any number of values.
    """
    drawn = values.select("kind", "value", F.lit(0).alias("draw"))
    while True:
        seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", "draw"), 256)
        longer = F.greatest(F.lit(0), F.col("draw") - (plain_draws - 1))
        drawn = drawn.select("kind", "value", "draw", surrogate(F.col("kind"), F.col("value"), seed, longer).alias("surrogate")).checkpoint()
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("draw", "value"))["value"].alias("owner"))
        real = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        judged = judged.withColumn("taken", F.col("real").isNotNull() | (F.col("owner") != F.col("value")))
        if not judged.where("taken").count():
            return drawn.select("kind", "value", "surrogate")
        drawn = judged.select("kind", "value", (F.col("draw") + F.col("taken").cast("int")).alias("draw"))


def replace_personal_data(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data in their texts replaced, and ``replaced``, how many places that was.

    Finds e-mail and IP addresses, phone, card, account and social security numbers, access keys, labelled secrets and
    names after a title, in whole texts; such a name is replaced wherever else its text has it, too.  A null or empty text, or one without personal data, stays as it is.  Case of
    an e-mail address makes no difference.  All columns are returned, but one named ``replaced`` gives way.  Needs a
    checkpoint folder.
    """
    documents, (id_col, text_col), names = numbered(documents.drop("replaced"), id_col, text_col)
    text = F.col(text_col).cast("string")
    found = F.regexp_extract_all(text, F.lit(PATTERN), 0)
    rows = documents.select(row_key(id_col, text_col).alias("key"), found.alias("found"), text.alias("text"))
    some = rows.where(F.size("found") > 0).dropDuplicates(["key"])
    gaps = F.split("text", PATTERN, -1)
    places = some.select("key", F.posexplode(F.arrays_zip(F.col("found"), gaps.alias("before"))).alias("place", "hit"))
    places = places.where("hit.found IS NOT NULL").select("key", "place", F.col("hit.found").alias("value"), F.col("hit.before").alias("before"))
    kind = F.lit(None).cast("string")
    titled = F.col("before").rlike(f"{_TITLE}$")
    for name, pattern in reversed(KINDS.items()):
        fits = titled & F.col("value").rlike(r"^\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?$") if name == "name" else F.col("value").rlike(f"^(?:{pattern})$")
        kind = F.when(fits, F.lit(name)).otherwise(kind)
    gender = F.lit("given")
    for name, titles in (("male", MALE_TITLES), ("female", FEMALE_TITLES)):
        gender = F.when(F.col("before").rlike(rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.? (?:{_TITLE})*$"), name).otherwise(gender)
    words = F.split("value", " ")
    surname = F.struct(F.lit("surname").alias("kind"), F.element_at(words, -1).alias("value"))
    given = F.struct(gender.alias("kind"), F.element_at(words, 1).alias("value"))
    whole = F.struct(
        F.coalesce("kind", F.lit("secret")).alias("kind"), F.when(F.col("kind") == "email", F.lower("value")).otherwise(F.col("value")).alias("value")
    )
    parts = F.when(F.col("kind") != "name", F.array(whole)).when(F.size(words) > 1, F.array(given, surname)).otherwise(F.array(surname))
    parts = places.withColumn("kind", F.coalesce(kind, F.lit("secret"))).select("key", "place", F.posexplode(parts).alias("part", "unit"))
    parts = parts.select("key", "place", "part", "unit.kind", "unit.value").checkpoint()
    given_out = _assign(parts.select("kind", "value").distinct(), key)
    # A given name after a title of either gender is that of the same name after others.
    gendered = given_out.where(F.col("kind").isin("female", "male")).groupBy("value").agg(F.min(F.struct("kind", "surrogate"))["surrogate"].alias("known"))
    same = F.when(F.col("kind") == "given", F.coalesce("known", "surrogate")).otherwise(F.col("surrogate"))
    given_out = given_out.join(gendered, "value", "left").select("kind", "value", same.alias("surrogate"))
    new = parts.join(given_out, ["kind", "value"]).groupBy("key", "place").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "surrogate"))), lambda p: p["surrogate"]), " ").alias("new"),
        F.collect_list(F.when(F.col("kind").isin(*NAME_KINDS), F.struct("value", "surrogate"))).alias("names"),
    )
    new = new.groupBy("key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "new"))), lambda p: p["new"]).alias("_new"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("_names"),
    )
    joined = documents.withColumn("_key", row_key(id_col, text_col)).join(new.withColumnRenamed("key", "_key"), "_key", "left")
    between = F.when(F.col("_new").isNotNull(), F.split(text, PATTERN, -1))

    def renamed(gap: Column) -> Column:
        """The text between two places with the names that its document has after titles replaced."""
        new_word = lambda word: F.coalesce(F.get("_names.surrogate", (F.array_position("_names.value", word) - 1).cast("int")), word)
        words = F.transform(F.regexp_extract_all(gap, F.lit(_CAPITALISED), 0), new_word)
        return F.array_join(F.zip_with(F.split(gap, _CAPITALISED, -1), words, lambda rest, word: F.concat(rest, F.coalesce(word, F.lit("")))), "")

    named = F.size("_names") > 0
    again = F.filter(F.flatten(F.transform(between, lambda gap: F.regexp_extract_all(gap, F.lit(_CAPITALISED), 0))), lambda word: F.array_contains("_names.value", word))
    mentions = F.when(named, F.size(again)).otherwise(0)
    between = F.when(named, F.transform(between, renamed)).otherwise(between)
    replaced = F.array_join(F.zip_with(between, "_new", lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return joined.select(
        *[F.coalesce(replaced, c).alias(c) if c == text_col else F.col(c) for c in documents.columns],
        F.coalesce(F.when(F.col("_new").isNotNull(), F.size("_new") + mentions), F.lit(0)),
    ).toDF(*names, "replaced")


def surrogate_key() -> str:
    """The secret that ``SURROGATE_KEY`` of the environment holds, or a new random one.

    With a key of one's own, the same value has the same surrogate in every run.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with surrogates in place of personal data."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return replace_personal_data(documents, key or surrogate_key()).select("doc_id", "text", "replaced")
