"""Replace personal data in texts by surrogates of the same kind and form.

E-mail addresses, phone and card numbers, IP addresses, bank accounts and names after a title
are found by patterns; so are later mentions, without a title, of names found in the same document.
Each distinct entity gets one surrogate, made from a keyed hash of it: digits stay digits and
letters stay letters of the same case, so lengths, separators and prefixes survive; card numbers
keep a valid check digit; a name becomes another one of the same gender and script. An entity gets
the same surrogate in every document and however it is written: separators of numbers and the case
of addresses don't matter, and given names and surnames are replaced apart. Surrogates are checked
against one another and against the entities found, and made anew until all differ; where a form
has too few, they get longer.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

import secrets
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.llm.rows import packed, unpacked
from tabprobe.session import stored

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
CARD = r"(?<![\d.-])\d{4}(?:[ -]?\d{4}){3}(?![\d-])"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w+(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: Titles that tell a name and its bearer's gender.
MALE_TITLES = r"Mr\.?|Herr|Señor|Sr\.|Monsieur|М-р|Господин|Κύριος"
FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Señora|Sra\.|Madame|Mme|Госпожа|Κυρία"
NAME = rf"(?<![\p{{L}}\d])(?:{MALE_TITLES}|{FEMALE_TITLES}) \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
ENTITY = "|".join((EMAIL, CARD, PHONE, ADDRESS, ACCOUNT, NAME))

#: Given names by gender, and syllables for surnames, in each script.
NAMES = {
    "latin": {
        "male": ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karl", "Leo", "Marco", "Noel", "Oscar", "Paul"],
        "female": ["Alma", "Berta", "Clara", "Dora", "Emma", "Frida", "Greta", "Helena", "Ida", "Julia", "Karin", "Laura", "Maria", "Nina", "Olivia", "Paula"],
        "syllables": ["ba", "den", "fer", "gar", "hol", "jan", "kel", "lin", "mar", "nor", "pal", "ren", "sten", "tor", "ul", "win"],
    },
    "cyrillic": {
        "male": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл"],
        "female": ["Анна", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Ирина", "Ксения"],
        "syllables": ["ба", "вен", "гор", "дар", "ким", "лен", "мар", "нко", "пол", "рен", "сав", "тим", "хар", "чен", "шев", "юр"],
    },
    "greek": {
        "male": ["Αντώνης", "Γιώργος", "Δημήτρης", "Κώστας", "Μάριος", "Νίκος", "Πέτρος", "Σπύρος"],
        "female": ["Άννα", "Βασιλική", "Γεωργία", "Δήμητρα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
        "syllables": ["αλ", "βα", "γιαν", "δου", "κων", "λα", "μαρ", "νι", "παπ", "ρη", "σα", "τσι", "φω", "χρι", "ζα", "θε"],
    },
}
#: The country code of a phone number: what stands before a separator, or else a code in use.
COUNTRY = r"^\+(?:\d{1,3}(?=[ .(-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Attempts at a surrogate of the same length; each one after them adds a character.
SAME_LENGTH = 3

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def kind_of(mention):
    """email, name, ip, card, account or phone, as told by the form of a mention."""
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(r"^\p{L}+\.?( |$)") & ~mention.rlike(rf"^(?:{ACCOUNT})$"), "name")
        .when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(mention.rlike(rf"^(?:{CARD})$"), "card")
        .when(mention.rlike(r"^[A-Z]{2}\d{2}"), "account")
        .otherwise("phone")
    )


def _number(seed, i):
    """A keyed number of up to 28 bits for position ``i``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 7), 16, 10).cast("long")


def _shuffled(text, seed, keep):
    """``text`` with every ASCII digit and letter replaced in its class; the first ``keep`` stay."""

    def one(char, i):
        pick = lambda letters: F.substring(F.lit(letters), (_number(seed, i) % len(letters) + 1).cast("int"), F.lit(1))
        return (
            F.when(i < keep, char).when(char.rlike("[0-9]"), pick(_DIGITS)).when(char.rlike("[a-z]"), pick(_LOWER))
            .when(char.rlike("[A-Z]"), pick(_UPPER)).otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _card(entity, seed):
    """Another number with the same first digit and separators whose check digit is right."""
    drawn = _shuffled(entity, seed, F.lit(1))
    digits = F.transform(F.split(F.regexp_replace(drawn, "[^0-9]", ""), ""), lambda d: d.cast("int"))
    doubled = lambda d, i: F.when(i % 2 == 0, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d)
    total = F.aggregate(F.transform(F.slice(digits, 1, 15), doubled), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), ((10 - total % 10) % 10).cast("string"))


def _name(entity, kind, seed, attempt: int):
    """Another given name of the same gender, or another surname, in the same script."""

    def pick(names, i):
        return F.element_at(F.array(*map(F.lit, names)), (_number(seed, F.lit(i)) % len(names) + 1).cast("int"))

    def part(names):
        given = lambda gender: F.concat_ws("-", *[pick(names[gender], i) for i in range(attempt + 1)])
        surname = F.initcap(F.concat(*[pick(names["syllables"], i) for i in range(attempt + 3)]))
        return F.when(kind == "male", given("male")).when(kind == "female", given("female")).otherwise(surname)

    found = F.when(entity.rlike(r"\p{IsCyrillic}{2}"), part(NAMES["cyrillic"])).when(entity.rlike(r"\p{IsGreek}{2}"), part(NAMES["greek"]))
    return found.otherwise(part(NAMES["latin"]))


def surrogate(kind, entity, key: str, attempt: int):
    """The replacement of an entity on a given attempt; later ones are longer, so there are enough."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), kind, entity), 256)
    user, host = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    parts = F.transform(F.split(entity, r"\."), lambda part, i: (_number(seed, i) % 254 + 1).cast("string"))
    more = max(0, attempt + 1 - SAME_LENGTH)
    longer = lambda text, char: _shuffled(F.concat(text, F.lit(char * more)), seed, F.lit(0))
    code = F.regexp_extract(entity, COUNTRY, 0)
    return (
        F.when(kind == "email", F.concat(longer(user, "a"), F.lit("@"), host))
        .when(kind.isin("male", "female", "surname"), _name(entity, kind, seed, attempt))
        .when(kind == "ip", F.array_join(parts, ".")).when(kind == "card", _card(entity, seed))
        .when(kind == "account", _shuffled(F.concat(entity, F.lit("0" * more)), seed, F.lit(2)))
        .otherwise(F.concat(code, longer(F.substring(entity, F.length(code) + 1, F.length(entity)), "0")))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for each distinct ``kind`` and ``entity``: within a kind no two are
    alike and none is an entity itself.

    Of entities that draw the same surrogate the first keeps it and the others draw again.
    """
    left = stored(entities.select("kind", "entity").where("entity is not null").distinct(), "entities")
    originals, given = left.select("kind", F.col("entity").alias("surrogate")), None
    for attempt in count():
        drawn = left.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), key, attempt))
        drawn = drawn.join(originals, ["kind", "surrogate"], "left_anti")
        if given is not None:
            drawn = drawn.join(given.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        new = stored(drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).select("kind", "entity", "surrogate"), "surrogates")
        given = new if given is None else given.unionByName(new)
        left = stored(left.join(new, ["kind", "entity"], "left_anti"), "entities")
        if left.isEmpty():
            return given


def _entities(mention, names):
    """The (kind, entity) that a mention stands for: one, or a given name and a surname.

    ``names`` holds the document's titled names; a word that is a given name in one of them is
    taken for it everywhere in the document.
    """
    kind = kind_of(mention)
    given = lambda titles: F.transform(names, lambda name: F.regexp_extract(name, rf"^(?:{titles}) (\p{{L}}+) ", 1))
    role = lambda word: F.when(F.array_contains(given(MALE_TITLES), word), "male").when(F.array_contains(given(FEMALE_TITLES), word), "female").otherwise("surname")
    words = F.split(F.regexp_replace(mention, rf"^(?:{MALE_TITLES}|{FEMALE_TITLES}) ", ""), " ")
    written = (
        F.when(kind == "email", F.lower(mention)).when(kind == "ip", mention).otherwise(F.regexp_replace(mention, "[^A-Z0-9+]", ""))
    )
    return F.when(kind == "name", F.transform(words, lambda word: F.struct(role(word).alias("kind"), word.alias("entity")))).otherwise(
        F.array(F.struct(kind.alias("kind"), written.alias("entity")))
    )


def _as_written(mention, new):
    """The surrogates ``new`` of a mention's entities with its title, separators and letter case."""
    kind, first = kind_of(mention), F.element_at(new, 1)
    title = F.regexp_extract(mention, rf"^(?:{MALE_TITLES}|{FEMALE_TITLES}) ", 0)
    chars = lambda text: F.split(text, "")
    same_case = F.zip_with(
        chars(F.substring_index(mention, "@", 1)), chars(F.substring_index(first, "@", 1)),
        lambda old, char: F.when(old.rlike("[A-Z]"), F.upper(char)).otherwise(char),
    )
    # numbers: every digit or letter gives way to the next of the surrogate, and what is left comes last
    spaced = F.aggregate(
        chars(mention), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda done, char: F.when(char.rlike("[A-Z0-9+]"), F.struct(
            F.concat(done["text"], F.substring(first, done["used"] + 1, F.lit(1))).alias("text"), (done["used"] + 1).alias("used")
        )).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["used"].alias("used"))),
        lambda done: F.concat(done["text"], F.substring(first, done["used"] + 1, F.length(first))),
    )
    return (
        F.when(kind == "email", F.concat(F.array_join(same_case, ""), F.lit("@"), F.substring_index(mention, "@", -1)))
        .when(kind == "name", F.concat(title, F.array_join(new, " "))).when(kind == "ip", first).otherwise(spaced)
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``text`` rewritten and ``n_replaced``, the number of mentions in it.

    ``docs`` has a unique doc_id and a text; null texts stay null. Whoever has ``key`` can tell
    which surrogate an entity gets, so keep it secret.
    """
    names = F.array_distinct(F.regexp_extract_all("text", F.lit(NAME), F.lit(0)))
    words = F.array_distinct(F.flatten(F.transform("names", lambda name: F.slice(F.split(name, " "), 2, 2))))
    again = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}\d@.-])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\d@])"))
    some = docs.where(F.col("text").rlike(ENTITY)).select(F.col("doc_id").alias("id"), "text", names.alias("names"))
    some = some.withColumn("pattern", F.when(F.size("names") > 0, again).otherwise(F.lit(ENTITY)))
    found = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    some = stored(some.select("id", "names", "pattern", found.alias("found")), "found-mentions")
    mentions = some.select("id", "names", F.posexplode("found").alias("at", "mention"))
    each = mentions.select("id", "at", "mention", F.posexplode(_entities(F.col("mention"), F.col("names"))).alias("part", "is"))
    each = each.select("id", "at", "mention", "part", "is.*")
    in_order = lambda place, value: F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda s: s[value])
    drawn = (
        each.join(assign_surrogates(each, key), ["kind", "entity"])
        .groupBy("id", "at", "mention").agg(in_order("part", "surrogate").alias("new"))
        .select("id", "at", _as_written(F.col("mention"), F.col("new")).alias("written"))
        .groupBy("id").agg(in_order("at", "written").alias("new"))
        .join(some.select("id", "pattern"), "id")
    )
    # the pieces between the mentions, each followed by the surrogate of the mention after it
    rows, text = packed(docs).join(drawn, F.col("row.doc_id") == F.col("id"), "left"), F.col("row.text")
    pieces = F.zip_with(F.split(text, F.col("pattern"), -1), F.col("new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return unpacked(rows, docs.columns, {
        "text": F.when(F.col("new").isNull(), text).otherwise(F.array_join(pieces, "")),
        "n_replaced": F.coalesce(F.array_size("new"), F.lit(0)),
    })


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were.

    The session's setting ``spark.tabprobe.surrogates.key`` gives the key, which makes surrogates
    the same from run to run. Without it each run draws a key of its own.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get("spark.tabprobe.surrogates.key", None) or secrets.token_hex(16))
