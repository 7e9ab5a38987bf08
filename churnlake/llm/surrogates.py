"""Personal data replaced by surrogates, with Spark's own functions.

E-mail addresses, phone numbers, IP addresses, card and account numbers and names
after a title, with all other mentions of these in the same document, give way to
invented ones of the same kind and format. A surrogate is
drawn from a keyed hash of what it replaces, so one person keeps one surrogate in all
documents, and without the key nobody can work backwards.

Two entities may draw the same surrogate, or one may draw a value that somebody in the
corpus really has. A table of all distinct entities is checked for this, and those that
collide draw again until none do.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.staging import staged, unused
from churnlake.sources.tables import read_table

#: Titles before a name, by the gender they state.
TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|г-жа|Госпожа|Κυρία",
    "male": "Mr|Herr|Monsieur|Señor|Sr|Signor|г-н|Господин|Κύριος",
    "person": "Dr|Prof",
}
_ANY_TITLE = "|".join(TITLES.values())
#: What may stand between a title and a name, and between two parts of a name.
_AFTER_TITLE, _SPACE = r"(?:\.?[\s\x{a0}]|\.)", r"[ \x{a0}]"
#: One word of a name, small words that belong to a name, and a word or initial with those before it.
WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+)*+"
_SMALL = rf"(?:(?:van|von|vom|zu|zur|der|den|dem|de|del|della|di|da|do|dos|das|du|la|las|los|le|ten|ter|bin|ibn|al|el|y|af|av){_SPACE})"
_PART = rf"{_SMALL}{{0,3}}+(?!(?:{_ANY_TITLE})(?!\p{{L}}))(?:\p{{Lu}}\.|{WORD})"
NAME = (
    rf"(?=\p{{Lu}}|{_SMALL})(?<=[\s\x{{a0}}.])(?<=(?<!\p{{L}})(?:{_ANY_TITLE}){_AFTER_TITLE})"
    rf"{_PART}(?:(?:{_SPACE}|-|(?<=\.)){_PART}){{0,7}}+"
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: What counts as personal data; the first that matches at a place decides.
PLAIN_ENTITY = "|".join(
    (
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9])",
        rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
        r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    )
)
ENTITY = f"{PLAIN_ENTITY}|{NAME}"
#: Sixteen syllables per script for invented names, one for each digit of the hash, and endings by gender.
SYLLABLES = {
    "Cyrillic": "ба ве га до жу зи ка ле ми но па ру са то фе ха",
    "Greek": "βα γε δι ζο θα κε λι μο να πε ρι σο τα φε χι ψο",
    "Latin": "ba ce di fo ga he ji ko la me ni po ra se ti vo",
}
ENDINGS = {
    "Cyrillic": {"female": "на", "male": "в", "person": "й", "surname": "ко"},
    "Greek": {"female": "α", "male": "ος", "person": "ι", "surname": "ης"},
    "Latin": {"female": "na", "male": "rd", "person": "s", "surname": "ley"},
}


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def _number(digest: Column, i: Column) -> Column:
    """A number from 0 to 255 out of a hexadecimal digest."""
    return F.conv(F.substring(digest, (i * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")


def _like(value: Column, digest: Column, fixed: int) -> Column:
    """The value with other digits and small letters from place ``fixed`` on."""
    letters = F.lit("abcdefghijklmnopqrstuvwxyz")

    def other(char: Column, i: Column) -> Column:
        n = _number(digest, i)
        return (
            F.when(i < fixed, char).when(char.between("0", "9"), (n % 10).cast("string"))
            .when(char.between("a", "z"), F.substring(letters, n % 26 + 1, F.lit(1))).otherwise(char)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _name(value: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    """An invented name in the script of the value; longer after each collision."""
    made = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        own = F.array(*[F.lit(s) for s in syllables.split()])
        ending = F.element_at(F.create_map(*[F.lit(x) for pair in ENDINGS[script].items() for x in pair]), kind)
        sounds = F.transform(F.sequence(F.lit(1), 3 + attempt), lambda i: F.element_at(own, _number(digest, i) % 16 + 1))
        made = F.when(made.isNull() & (value.rlike(rf"^\p{{Is{script}}}") | F.lit(script == "Latin")), F.concat(F.array_join(sounds, ""), ending)).otherwise(made)
    return made


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity in its canonical form, which it has itself."""

    def drawn(digest: Column) -> Column:
        octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.when(i == 0, _number(digest, i) % 223 + 1).otherwise(_number(digest, i)))
        mailbox = F.substring_index(value, "@", 1)
        # at least eight letters and digits that can change, so that there is always another to draw
        mailbox = F.concat(mailbox, F.repeat(F.lit("a"), F.greatest(8 - F.length(F.regexp_replace(mailbox, "[^a-z0-9]", "")), F.lit(0))))
        host = F.substring_index(F.substring_index(value, "@", -1), ".", 1)
        return (
            F.when(kind == "email", F.concat(_like(mailbox, digest, 0), F.lit("@"), _like(host, F.reverse(digest), 0), F.lit(".example")))
            .when(kind == "ip", F.array_join(octets.cast("array<string>"), "."))
            .when(kind == "number", _like(value, digest, 1))
            .otherwise(_name(value, kind, digest, attempt))
        )

    return _let(F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt), 256), drawn)


def _parts(found: Column, before: Column, names: Column | None) -> Column:
    """What an occurrence consists of, as an array of (kind, value) in canonical form.

    A name without a title takes the kind that it has among the document's ``names``.
    """
    part = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))
    gender = F.lit("person")
    for name in ("male", "female"):
        gender = F.when(before.rlike(rf"(?<!\p{{L}})(?:{TITLES[name]}){_AFTER_TITLE}$"), F.lit(name)).otherwise(gender)
    pieces = F.split(found, rf"(?<=\.){_SPACE}?|{_SPACE}", -1)
    words = lambda piece, i: F.transform(
        F.regexp_extract_all(piece, F.lit(WORD), F.lit(0)), lambda w: part(F.when(i == F.size(pieces) - 1, "surname").otherwise(gender), F.lower(w))
    )
    titled = F.flatten(F.transform(pieces, words))
    if names is not None:
        known = F.filter(names, lambda n: n["value"] == F.lower(found))
        titled = F.when(before.rlike(rf"(?<!\p{{L}})(?:{_ANY_TITLE}){_AFTER_TITLE}$"), titled).otherwise(F.array(F.coalesce(F.get(known, F.lit(0)), part(F.lit("surname"), F.lower(found)))))
    return (
        F.when(found.contains("@"), F.array(part(F.lit("email"), F.lower(found))))
        .when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$"), F.array(part(F.lit("ip"), found)))
        .when(found.rlike(r"^[0-9+(]"), F.array(part(F.lit("number"), F.regexp_replace(found, "[^0-9]", ""))))
        .otherwise(titled)
    )


def _in_format(found: Column, parts: Column, made: Column) -> Column:
    """Surrogates of an occurrence's parts, written as the occurrence was."""

    def digit(char: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(char.between("0", "9"), F.substring(made[0], place, F.lit(1))).otherwise(char)

    def word(name: Column, old: Column) -> Column:
        return F.when(F.length(old) == 1, F.substring(F.initcap(name), 1, 1)).otherwise(F.initcap(name))

    words = F.zip_with(made, F.regexp_extract_all(found, F.lit(WORD), F.lit(0)), word)
    kind = parts[0]["kind"]
    return (
        F.when(kind == "number", F.array_join(F.transform(F.split(found, ""), digit), ""))
        .when(kind.isin("email", "ip"), made[0])
        .otherwise(F.array_join(F.zip_with(F.split(found, WORD, -1), words, lambda b, w: F.concat(b, F.coalesce(w, F.lit("")))), ""))
    )


def _each(text: Column, pattern: Column, names: Column | None = None) -> Column:
    """Array of (before, found, parts): each match of the pattern and the text up to it."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    hit = lambda b, f: F.struct(b.alias("before"), f.alias("found"), _parts(f, b, names).alias("parts"))
    return F.when(F.rlike(text, pattern), F.zip_with(F.slice(between, 1, F.size(found)), found, hit))


def _occurrences(docs: DataFrame, text_col: str, hits: str) -> DataFrame:
    """The rows with an array of (before, found, parts) for all entities.

    Names found after a title are entities wherever else the text has them with a capital.
    """
    text, names = F.col(text_col), unused(docs, "names")
    titled = F.array_distinct(F.flatten(F.transform(_each(text, F.lit(NAME)), lambda hit: hit["parts"])))
    # the search for names is slow, and most texts have no title
    rows = docs.withColumn(names, F.when(text.rlike(rf"(?:{_ANY_TITLE}){_AFTER_TITLE}"), titled))
    full = F.filter(names, lambda part: F.length(part["value"]) > 1)
    known = F.when(F.size(full) > 0, F.array_join(F.transform(full, lambda part: part["value"]), "|")).otherwise("(?!)")
    mention = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{M}])(?=\p{Lu})(?iu:"), known, F.lit(r")(?![\p{L}\p{M}])"))
    found = F.when(F.size(names) > 0, _each(text, mention, F.col(names))).otherwise(_each(text, F.lit(PLAIN_ENTITY)))
    return rows.withColumn(hits, found).drop(names)


def _redrawn(entities: DataFrame, key: str) -> DataFrame | None:
    """(kind, value, attempt) of the entities whose first surrogate collides; None if none does."""
    waiting, given, attempt = entities, [], 0
    while True:
        drawn = waiting.withColumn("made", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key))
        real = entities.select("kind", F.col("value").alias("made"))
        free = drawn.groupBy("kind", "made").agg(F.min("value").alias("value")).join(real, ["kind", "made"], "left_anti")
        for earlier in given:
            free = free.join(earlier, ["kind", "made"], "left_anti")
        given.append(staged(free.select("kind", "made", "value", F.lit(attempt).alias("attempt")), "surrogates"))
        waiting = staged(waiting.join(given[-1], ["kind", "value"], "left_anti"), "surrogates-waiting")
        if waiting.isEmpty():
            return reduce(DataFrame.union, given[1:]).select("kind", "value", "attempt") if given[1:] else None
        attempt += 1


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with personal data in the text column replaced.

    E-mail addresses differing in case, and numbers differing in punctuation, are one
    entity; given names and surnames are replaced each for itself, so a person keeps
    the surname with and without the given name, and with or without a title. Null texts stay null, texts without
    personal data stay as they are, and equal texts stay equal. Rows may repeat an id or
    have none.
    """
    hits, again, end, own_id = (unused(docs, name) for name in ("hits", "redrawn", "rest", "entity_row"))
    found = _occurrences(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "hits").where("hits IS NOT NULL")
    parts = found.select("id", F.explode(F.flatten(F.col("hits.parts"))).alias("part")).select("id", "part.*")
    redrawn = _redrawn(staged(parts.select("kind", "value").distinct(), "entities"), key)
    rows = _occurrences(docs, text_col, hits)
    name = lambda part: F.concat_ws(":", part["kind"], part["value"])
    if redrawn is None:
        rows = rows.withColumn(again, F.lit(None).cast("map<string,int>"))
    else:
        own = parts.join(redrawn, ["kind", "value"]).select("id", F.struct(F.concat_ws(":", "kind", "value"), "attempt").alias("entry"))
        own = staged(own.groupBy("id").agg(F.map_from_entries(F.collect_set("entry")).alias(again)), "redrawn")
        own = own.withColumnRenamed("id", own_id)
        rows = rows.join(own, rows[id_col].eqNullSafe(own[own_id]), "left").drop(own_id)

    def replaced(hit: Column) -> Column:
        attempt = lambda part: F.coalesce(F.element_at(F.col(again), name(part)), F.lit(0))
        made = F.transform(hit["parts"], lambda part: surrogate(part["kind"], part["value"], attempt(part), key))
        return F.concat(hit["before"], _let(made, lambda m: _in_format(hit["found"], hit["parts"], m)))

    used = F.aggregate(hits, F.lit(0), lambda n, hit: n + F.length(hit["before"]) + F.length(hit["found"]))
    rest = F.substring(F.col(text_col), used + 1, F.length(text_col))
    rows = rows.withColumn(end, F.when(F.col(hits).isNotNull(), F.concat(F.array_join(F.transform(hits, replaced), ""), rest)).otherwise(F.col(text_col)))
    return rows.select(*[F.col(end).alias(c) if c == text_col else F.col(c) for c in docs.columns])


def document_surrogates(spark: SparkSession, data_dir: str, key: str = "churnlake") -> DataFrame:
    """Every document with its personal data replaced."""
    return with_surrogates(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
