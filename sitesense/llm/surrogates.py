"""Replace personal data with surrogates of the same kind and form.

A surrogate is a keyed permutation of the original within its form: digits stay
digits, letters keep their script and case, separators stay in place. The same
entity gets the same surrogate everywhere, however it is punctuated, and two
entities of one form never share one. Names keep their title, and known given
names change for others of the same gender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.llm.expressions import let

MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"]
OTHER_TITLES = ["Dr", "Prof"]

MALE_NAMES = ["James", "John", "Robert", "Michael", "David", "Thomas", "Peter", "Paul", "Pierre", "Jean", "Hans", "Karl", "Carlos", "Juan", "Luis", "Иван", "Пётр", "Олег"]
FEMALE_NAMES = ["Mary", "Anna", "Emma", "Laura", "Julia", "Sarah", "Sophie", "Marie", "Claire", "Greta", "Heidi", "Ingrid", "Carmen", "Lucia", "Elena", "Ольга", "Ирина", "Мария"]

_EDGE = "(?<![\\p{L}\\p{N}])"
_END = "(?![\\p{L}\\p{N}])"
_TITLE = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
_GIVEN = "|".join(MALE_NAMES + FEMALE_NAMES)

# National layouts: North American, French, Spanish, and area codes that start with 0.
_NATIONAL_PHONE = "|".join([
    "\\(\\d{3}\\) ?\\d{3}[ .-]\\d{4}",
    "\\d{3}[ .-]\\d{3}[ .-]\\d{4}",
    "0\\d(?:[ .-]?\\d{2}){4}",
    "[6-9]\\d{2}(?:[ -]\\d{3}){2}",
    "[6-9]\\d{2}(?:[ -]\\d{2}){3}",
    "(?!\\d{3}-\\d{2}-\\d{4})(?=(?:[ /()-]{0,2}\\d){8})(?:\\(0\\d{1,4}\\)|0\\d{1,4}) ?[ /-]? ?\\d{2,8}(?:[ -]\\d{2,5}){0,3}",
])

_HEX_GROUPS = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"

# What each kind of personal data looks like; an earlier kind wins.
PATTERNS = {
    "email": "(?<![\\p{L}\\p{N}._%+-])[\\p{L}\\p{N}._%+-]{1,64}+@[\\p{L}\\p{N}-]{1,63}+(?:\\.[\\p{L}\\p{N}-]{1,63}+){1,126}",
    "secret": f"{_EDGE}(?:[0-9a-f]{{32,}}+|[0-9A-F]{{32,}}+){_END}"
    "|(?<=(?i:token|secret|password|passwd|api.?key)[\"']?\\s{0,3}[=:]\\s{0,3}[\"']?)[A-Za-z0-9/+_-][A-Za-z0-9/+_.-]{6,}[A-Za-z0-9/+_-]",
    "ip": f"(?<![\\p{{L}}\\p{{N}}.])(?:(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)\\.){{3}}(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)(?!\\.?[\\p{{L}}\\p{{N}}])",
    # Short forms need a digit or three groups, as names in program code also have double colons.
    "ip6": f"(?<![\\p{{L}}\\p{{N}}:])(?:{_HEX_GROUPS}{{7}}|(?=[A-Fa-f:]*\\d|(?:[A-Fa-f]{{1,4}}:+){{2}})(?:{_HEX_GROUPS}{{0,6}})?::(?:{_HEX_GROUPS}{{0,6}})?)(?![\\p{{L}}\\p{{N}}:])",
    "phone": f"(?<![\\p{{L}}\\p{{N}}+])(?:\\+\\d{{1,3}}[ .-]?\\(?\\d{{2,4}}\\)?(?:[ .-]?\\d{{2,4}}){{2,4}}|(?<![\\p{{N}}][ .,/-])(?:{_NATIONAL_PHONE})(?![ .,/-]?\\p{{N}})){_END}",
    "number": f"{_EDGE}(?:\\d{{4}}[ -]\\d{{4}}[ -]\\d{{4}}[ -]\\d{{1,7}}|\\d{{13,19}}|\\d{{3}}-\\d{{2}}-\\d{{4}}|[A-Z]{{2}}\\d{{2}}[A-Z0-9]{{11,30}}){_END}",
    "name": f"{_EDGE}(?:{_TITLE})\\.? \\p{{Lu}}[\\p{{L}}'-]++(?: \\p{{Lu}}[\\p{{L}}'-]++)?"
    f"|{_EDGE}(?:{_GIVEN}) \\p{{Lu}}[\\p{{L}}'-]++",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# A text without any of these holds nothing that PATTERNS finds.
_HINT = f"[0-9@]|(?=[KPSTkpst])(?i:token|secret|passw|key)|(?=[DFHMPS])(?:{_TITLE})\\.? \\p{{Lu}}|::|(?:[A-Fa-f]{{1,4}}:){{7}}|(?=\\p{{Lu}})(?:{_GIVEN}) \\p{{Lu}}"

# Characters that stand in for each other, in lower case. Names keep vowels and consonants apart.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
# Characters of a secret that are replaced together.
SECRET_PIECE = 128

HEX_ALPHABETS = ["0123456789", "abcdef"]
NAME_ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αειου", "βγδζθκλμνξπρστφχψ"]


def _offset(key: Column, seen: Column) -> Column:
    """A number that the key and what was seen before a character determine."""
    return F.conv(F.substring(F.sha2(F.concat(key, F.lit("|"), seen), 256), 1, 7), 16, 10).cast("int")


def _replace(char: Column, offset: Column, alphabets: list[str]) -> Column:
    """The character ``offset`` places on in its own alphabet; others stay."""
    options = []
    for letters in (*alphabets, *(a.upper() for a in alphabets if a.upper() != a)):
        at = F.instr(F.lit(letters), char)
        options.append(F.when(at > 0, F.substring(F.lit(letters), F.pmod(at - 1 + offset, F.lit(len(letters))) + 1, F.lit(1))))
    return F.coalesce(*options, char)


def _one_way(value: Column, key: Column, alphabets: list[str], fixed: int) -> Column:
    """Replace character after character; each depends on all before it.

    Undone by the same walk with opposite offsets, so no two values of one form
    give the same result. The first ``fixed`` letters and digits stay.
    """
    start = F.struct(F.lit("").alias("out"), F.lit("").alias("seen"))

    def step(state: Column, char: Column) -> Column:
        new = F.when(F.length(state["seen"]) < fixed, char).otherwise(_replace(char, _offset(key, state["seen"]), alphabets))
        known = lambda n: F.regexp_replace(F.lower(n), "[^\\p{L}\\p{N}]", "")
        return let(new, lambda n: F.struct(F.concat(state["out"], n).alias("out"), F.concat(state["seen"], known(n)).alias("seen")))

    return F.aggregate(F.filter(F.split(value, ""), lambda c: c != ""), start, step, lambda state: state["out"])


def _permute(value: Column, key: str | Column, alphabets: list[str] = ALPHABETS, fixed: int = 0) -> Column:
    """Both ways, so that every character depends on all others."""
    key = F.lit(key) if isinstance(key, str) else key
    back = F.reverse(_one_way(F.reverse(value), F.concat(key, F.lit("<")), alphabets, 0)) if not fixed else value
    return _one_way(back, F.concat(key, F.lit(">")), alphabets, fixed)


def _secret(value: Column, key: str, alphabets: list[str] = ALPHABETS) -> Column:
    """Piece after piece, each by a key that follows from those before it, so that time grows with the length alone."""
    start = F.struct(F.lit("").alias("out"), F.lit("").alias("before"))

    def step(state: Column, piece: Column) -> Column:
        new = _permute(piece, F.concat(F.lit(key), state["before"]), alphabets)
        return let(new, lambda n: F.struct(F.concat(state["out"], n).alias("out"), F.sha2(F.concat(state["before"], n), 256).alias("before")))

    return F.aggregate(F.regexp_extract_all(value, F.lit(f".{{1,{SECRET_PIECE}}}"), F.lit(0)), start, step, lambda state: state["out"])


def _ip(value: Column, key: str) -> Column:
    """Each of the four numbers moves within 0 to 255."""
    step = lambda done, part: F.array_append(done, F.pmod(part.cast("int") + _offset(F.lit(key), F.array_join(done, ".")), F.lit(256)).cast("string"))
    return F.array_join(F.aggregate(F.split(value, "\\."), F.array().cast("array<string>"), step), ".")


def _email(value: Column, key: str) -> Column:
    """The last part of the domain stays."""
    return F.concat(_permute(F.regexp_extract(value, "^(.*)\\.[^.]*$", 1), key), F.regexp_extract(value, "(\\.[^.]*)$", 1))


def _given_name(name: Column, names: list[str], key: str) -> Column:
    """Another name of the list in the same script, or null for a name that isn't in it."""
    latin = [n for n in names if n.isascii()]
    out = []
    for group in (latin, [n for n in names if n not in latin]):
        at = F.array_position(F.lit(group), name)
        turn = F.pmod(_offset(F.lit(key), F.lit("given")), F.lit(len(group) - 1)) + 1
        out.append(F.when(at > 0, F.get(F.lit(group), F.pmod(at - 1 + turn, F.lit(len(group))).cast("int"))))
    return F.coalesce(*out)


def _name(value: Column, key: str) -> Column:
    """The title if there is one, then a given name of the same gender and letters of the same kind."""
    parts = F.split(value, " ")
    title = F.regexp_replace(parts[0], "\\.", "")

    def word(part: Column) -> Column:
        male, female = _given_name(part, MALE_NAMES, key), _given_name(part, FEMALE_NAMES, key)
        known = F.when(title.isin(MALE_TITLES), male).when(title.isin(FEMALE_TITLES), female).otherwise(F.coalesce(male, female))
        return F.coalesce(known, _one_way(part, F.lit(key), NAME_ALPHABETS, 0))

    has_title = title.isin(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
    names = F.when(has_title, F.slice(parts, 2, 8)).otherwise(parts)
    return F.concat_ws(" ", F.when(has_title, parts[0]), F.array_join(F.transform(names, word), " "))


def surrogate(value: Column, key: str, families: Column) -> Column:
    """The kind of an entity and its surrogate; ``families`` are the last words of the text's names."""
    is_kind = lambda kind: value.rlike(f"^(?:{PATTERNS[kind].replace(_EDGE, '')})$")
    of = lambda kind, new: F.struct(F.lit(kind).alias("kind"), new.alias("text"))
    return (
        F.when(F.array_contains(families, value), of("name", _name(value, key)))
        .when(value.contains("@"), of("email", _email(value, key)))
        .when(is_kind("ip"), of("ip", _ip(value, key)))
        .when(is_kind("ip6"), of("ip", _permute(value, key, HEX_ALPHABETS)))
        .when(is_kind("phone"), of("phone", _permute(value, key, fixed=1)))
        .when(is_kind("number"), of("number", _permute(value, key, fixed=1)))
        .when(is_kind("name"), of("name", _name(value, key)))
        .when(value.rlike("^[0-9A-Fa-f]+$"), of("secret", _secret(value, key, HEX_ALPHABETS)))
        .otherwise(of("secret", _secret(value, key)))
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and what was replaced.

    Adds ``entities`` (kind and surrogate of each, in reading order) and ``distinct``
    (whether the text has as many different surrogates as it had entities). A null
    text stays null and an empty one empty, without entities. The key decides the
    surrogates; the same key gives the same ones in every run and document. Where a
    full name is found, its last word is replaced wherever it stands alone, too.
    Columns named like the new ones are replaced.
    """
    content = F.col(text)
    has_any = F.coalesce(content.rlike(_HINT), F.lit(False))
    none = F.array().cast("array<string>")
    found = docs.drop("entities", "distinct").withColumn("entities found", F.when(has_any, F.regexp_extract_all(content, F.lit(_ANY), F.lit(0))).otherwise(none))
    names = F.filter("entities found", lambda e: e.rlike(f"^(?:{PATTERNS['name'].replace(_EDGE, '')})$"))
    found = found.withColumn("families", F.array_distinct(F.transform(names, lambda name: F.element_at(F.split(name, " "), -1))))
    # Only texts with names are read again, for places where the family name stands alone.
    named = F.size("families") > 0
    pattern = F.concat(F.lit(f"{_ANY}|{_EDGE}(?:"), F.array_join("families", "|"), F.lit(f"){_END}"))
    found = found.withColumn("entities found", F.when(named, F.regexp_extract_all(content, pattern, F.lit(0))).otherwise(F.col("entities found")))
    replaced = found.withColumn("entities", F.transform("entities found", lambda e: surrogate(e, key, F.col("families"))))
    gaps = F.when(named, F.split(content, pattern, -1)).otherwise(F.split(content, _ANY, -1))
    joined = F.array_join(F.zip_with(gaps, F.col("entities.text"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    # However it is punctuated or capitalised, an entity is its letters and digits.
    different = lambda values: F.size(F.array_distinct(F.transform(values, lambda v: F.regexp_replace(F.lower(v), "[^\\p{L}\\p{N}]", ""))))
    return replaced.withColumns({
        text: F.when(F.size("entities") > 0, joined).otherwise(content),
        "distinct": different(F.col("entities found")) == different(F.col("entities.text")),
    }).drop("entities found", "families")
