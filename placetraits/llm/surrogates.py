"""Replacing personal data by surrogates of the same type and form.

A value such as an address or a card number gets the same surrogate wherever
it stands in the corpus, also when its case or spacing differs, and two
values never share one.  Surrogates are drawn with a secret key.  A draw that
another value already holds, or that is itself a value of the corpus, is
drawn again.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import Workspace

MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "г-н", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "госпожа")
#: Given names by (gender, script).
GIVEN_NAMES = {
    ("male", "latin"): "Adam Bruno Carl Daniel Emil Felix Georg Hugo Ivan Jonas Karim Leo Marco Noah Oscar Paul Rafael Simon Theo Victor".split(),
    ("female", "latin"): "Ada Bianca Clara Diana Emma Flora Greta Hanna Irene Julia Klara Lena Maria Nora Olivia Paula Rosa Sofia Teresa Vera".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Павел Роман Тимур".split(),
    ("female", "cyrillic"): "Анна Белла Вера Галина Дарья Елена Ирина Ксения Мария Ольга Полина Татьяна".split(),
}
#: A letter or digit is replaced by one of its own group.
GROUPS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
#: Letters of other scripts become one of a run of letters of their own; any other letter becomes a Latin one.
SCRIPTS = {"Han": (0x4E00, 0x4F00), "Hangul": (0xAC00, 0xAD00), "Hiragana": (0x3042, 0x3093), "Katakana": (0x30A2, 0x30F3), "Hebrew": (0x5D0, 0x5EA), "Arabic": (0x628, 0x63A), "Devanagari": (0x915, 0x939), "Thai": (0xE01, 0xE2E), "Georgian": (0x10D0, 0x10F0), "Armenian": (0x561, 0x586)}
ACCENTS = ("áàâäãåéèêëíìîïóòôöõúùûüçñ", "aaaaaaeeeeiiiiooooouuuucn")

_TITLE = "|".join((*MALE_TITLES, *FEMALE_TITLES))
#: What stands before a secret, in any case.
_LABEL = "(?i:password|passwd|secret|token|api_key)"
#: Smith or McDonald, up to where its letters end.  Groups without a bound repeat possessively (``++``), here and
#: below: otherwise a run of some thousand names overflows the stack, which ends the executor.
_WORD = r"(?:\p{Lu}\p{Ll}+)++(?!\p{L})"
#: O'Brien too; initials may stand before it.
_NAME = rf"(?:\p{{Lu}}\.[ -]?)*+(?:\p{{Lu}}['’])?{_WORD}(?:['’]{_WORD})*+"
_INITIALS = r"^(?:\p{L}\.-?)++$"
#: With a country code of 1, with another one, and two ways without.
_PHONES = (
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}\b",
    r"\+\d{1,3}[ .-]?(?:\(0\) ?)?(?:\(\d{1,4}\)|\d{1,4})(?:(?:[ .-]?\d{2,4}){3,4}|(?:[ .-]?\d{3,4}){2})\b",
    r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b",
    r"(?<![\d.])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4})\b",
)
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)++",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": "|".join(_PHONES),
    "social": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"\b\d{4}(?:[ -]?\d{4}){3}\b|\b3\d{3}[ -]?\d{6}[ -]?\d{5}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?:{_TITLE})\.? {_NAME}(?:[ -]{_NAME})*+",
    "secret": rf"\bAKIA[A-Z0-9]{{16}}\b|(?<={_LABEL} ?[=:] ?[\"']?)[\p{{L}}\p{{N}}+/_-]{{8,}}",
}
PATTERN = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every match holds one of these, and most texts hold none.
HINT = rf"[@\d]|(?:{_TITLE})\.? \p{{Lu}}|{_LABEL} ?[=:]"
#: Written with or without spaces and dashes, these are the same value.
SPACED = ("phone", "social", "card", "iban")


def _kind(value: Column) -> Column:
    kind = F.lit("secret")
    for name in reversed([k for k in PATTERNS if k != "secret"]):
        kind = F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), F.lit(name)).otherwise(kind)
    return kind


def _plain(kind: Column, value: Column) -> Column:
    """What all ways to write a value have in common."""
    return F.lower(F.when(kind.isin(*SPACED), F.regexp_replace(value, r"[^\p{L}\p{N}]", "")).otherwise(value))


def _draw(seed: Column, at: Column, n: int | Column) -> Column:
    return F.pmod(F.xxhash64(seed, at), F.lit(n) if isinstance(n, int) else n).cast("int")


def _redrawn(value: Column, seed: Column) -> Column:
    """``value`` with every letter and digit drawn anew from its group or script."""

    def of(letters: str, at: Column) -> Column:
        return F.substr(F.lit(letters), _draw(seed, at, len(letters)) + 1, F.lit(1))

    def drawn(char: Column, at: Column) -> Column:
        out = F.when(char.rlike(r"\p{L}"), of("abcdefghijklmnopqrstuvwxyz", at)).otherwise(char)
        for script, (first, last) in SCRIPTS.items():
            out = F.when(char.rlike(rf"\p{{Is{script}}}"), of("".join(map(chr, range(first, last + 1))), at)).otherwise(out)
        for group in GROUPS:
            out = F.when(F.instr(F.lit(group), char) > 0, of(group, at)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(F.translate(value, *ACCENTS), ""), drawn), "")


def _checked(number: Column) -> Column:
    """A card number with its last digit set so that the Luhn sum holds."""
    body = F.split(F.reverse(F.substr(number, F.lit(1), F.length(number) - 1)), "")
    doubled = F.transform(body, lambda d, k: F.when(k % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.floor(d / 10).cast("int") + d % 10)
    return F.concat(F.substr(number, F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _person(name: Column, seed_of: Column, attempt: int) -> Column:
    """Title kept; given name of the title's gender and the name's script; initials and other names letter by letter.

    Each name is drawn on its own, so a surname stays the same beside other given names.
    """
    words = F.split(name, " ")
    female = F.regexp_replace(words[0], r"\.$", "").isin(*[t.lower() for t in FEMALE_TITLES])
    cyrillic = name.rlike(r"\p{IsCyrillic}")
    given = {k: F.array(*[F.lit(n.lower()) for n in v]) for k, v in GIVEN_NAMES.items()}
    names = F.when(cyrillic, F.when(female, given["female", "cyrillic"]).otherwise(given["male", "cyrillic"])).otherwise(
        F.when(female, given["female", "latin"]).otherwise(given["male", "latin"])
    )

    def drawn(word: Column, at: Column) -> Column:
        seed = F.sha2(F.concat(seed_of, word), 256)
        longer = _redrawn(F.concat(word, F.lit("an" * (attempt // 4))), seed)
        given_name = F.get(names, _draw(seed, F.lit(0), F.size(names)))
        return F.when(at == 0, word).when(word.rlike(_INITIALS), _redrawn(word, seed)).when((at == 1) & (F.size(words) > 2), given_name).otherwise(longer)

    return F.array_join(F.transform(words, drawn), " ")


def surrogate(kind: Column, plain: Column, key: str, attempt: int) -> Column:
    """The ``attempt``-th draw for a value: an address keeps its ending, a phone number its
    first two digits, a card its first digit and check sum.

    A secret without letters or digits becomes one of letters and digits.  Later
    draws for addresses, secrets and names are longer, so that every value finds a free one.
    """
    keyed = F.concat(F.lit(f"{key}\n{attempt}\n"), kind, F.lit("\n"))
    seed = F.sha2(F.concat(keyed, plain), 256)
    anew = F.when((kind == "secret") & plain.rlike("^[0-9a-f]{1,64}$"), F.left(seed, F.length(plain))).otherwise(_redrawn(plain, seed))
    anew = F.when((kind == "secret") & ~plain.rlike(r"[\p{L}\p{N}]"), F.left(F.repeat(seed, F.ceil(F.length(plain) / 64).cast("int")), F.length(plain))).otherwise(anew)
    more = F.left(seed, F.lit(min(attempt // 4, 64)))
    keep = lambda pattern: F.regexp_extract(plain, pattern, 0)
    kept_end = keep(r"\.[^.]*$")
    kept_start = F.when(kind == "iban", keep("^.{4}")).when(kind == "card", keep("^.")).when(kind == "phone", keep("^..")).otherwise(keep("^akia"))
    octets = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda k: (_draw(seed, k, 254) + 1).cast("string")), ".")
    rest = lambda start: F.concat(start, F.substr(anew, F.length(start) + 1))
    return (
        F.when(kind == "ip", octets)
        .when(kind == "email", F.concat(more, F.substr(anew, F.lit(1), F.length(plain) - F.length(kept_end)), kept_end))
        .when(kind == "person", _person(plain, keyed, attempt))
        .when(kind == "card", _checked(rest(kept_start)))
        .when(kind == "secret", F.concat(rest(kept_start), more))
        .when(kind.isin("iban", "phone"), rest(kept_start))
        .otherwise(anew)
    )


def _written(kind: Column, value: Column, drawn: Column) -> Column:
    """``drawn`` in the spacing and case of ``value``."""
    spaced = kind.isin(*SPACED)

    def char(c: Column, at: Column) -> Column:
        before = F.regexp_replace(F.substr(value, F.lit(1), at), r"[^\p{L}\p{N}]", "")
        own = F.substr(drawn, F.when(spaced, F.length(before)).otherwise(at) + 1, F.lit(1))
        own = F.when(c != F.lower(c), F.upper(own)).otherwise(own)
        return F.when(spaced & c.rlike(r"[^\p{L}\p{N}]"), c).otherwise(own)

    def name(word: Column, at: Column) -> Column:
        """Capitals stand where the own name has them; a given name from the list has one."""
        own = F.get(words, at)
        listed = (at == 1) & (F.size(words) > 2) & ~own.rlike(_INITIALS)
        cased = F.transform(F.split(word, ""), lambda c, k: F.when(F.substr(own, k + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c))
        return F.when(at == 0, own).when(listed, F.initcap(word)).otherwise(F.array_join(cased, ""))

    words = F.split(value, " ")
    named = F.array_join(F.transform(F.split(drawn, " "), name), " ")
    in_form = F.array_join(F.transform(F.split(value, ""), char), "")
    in_form = F.when(spaced, in_form).otherwise(F.concat(in_form, F.substr(drawn, F.length(value) + 1)))
    return F.when(kind == "ip", drawn).when(kind == "person", named).otherwise(in_form)


def _settled(values: DataFrame, key: str, work: Workspace) -> DataFrame:
    """``values`` (kind, plain) with a ``drawn`` surrogate of their own each.

    Each pass draws for the values still without one and keeps a draw if no
    other value holds it.  A pass writes its result, so a lost executor costs
    no more than that pass.
    """
    values = waiting = work.store(values, "values")
    real = values.select("kind", F.col("plain").alias("drawn"))
    taken = real
    for attempt in count():
        drawn = waiting.select("kind", "plain", surrogate(F.col("kind"), F.col("plain"), key, attempt).alias("drawn"))
        first = F.row_number().over(Window.partitionBy("kind", "drawn").orderBy("plain")) == 1
        free = drawn.join(taken.withColumn("taken", F.lit(True)), ["kind", "drawn"], "left")
        work.store(free.select("kind", "plain", "drawn", (first & F.col("taken").isNull()).alias("kept")), f"draws/attempt={attempt}")
        done = work.spark.read.parquet(f"{work.folder}/draws")
        waiting = done.filter((F.col("attempt") == attempt) & ~F.col("kept")).select("kind", "plain")
        if waiting.isEmpty():
            return done.filter("kept").select("kind", "plain", "drawn")
        taken = real.union(done.filter("kept").select("kind", "drawn"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``; ``n_replaced`` counts them.

    Found are the values of ``PATTERNS``: mail and network addresses, phone,
    social security, card and bank account numbers, names after a title, and
    secrets.  All other text, other columns and the number of rows stay as
    they are; null and empty texts stay too.  Equal ``key`` and corpus give equal
    surrogates.  A column named ``n_replaced`` is replaced.
    """
    work = Workspace(docs.sparkSession, "surrogates")
    docs = docs.drop("n_replaced")
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    values = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    text_key = F.sha2(F.encode("text", "UTF-8"), 256)
    found = docs.filter(hinted).select(text_key.alias("text_key"), F.explode(F.array_distinct(values)).alias("value"))
    found = found.distinct().withColumn("kind", _kind(F.col("value")))
    found = found.select("text_key", "value", "kind", _plain(F.col("kind"), F.col("value")).alias("plain"))
    found = work.store(found, "found")
    settled = _settled(found.select("kind", "plain").distinct(), key, work)
    pairs = found.join(settled, ["kind", "plain"]).select(
        F.col("text_key").alias("__text_key"), F.struct("value", _written(F.col("kind"), F.col("value"), F.col("drawn"))).alias("pair")
    )
    maps = pairs.groupBy("__text_key").agg(F.map_from_entries(F.collect_list("pair")).alias("__surrogates"))
    own = values
    between = F.split("text", PATTERN, -1)
    replaced = F.array_join(
        F.transform(between, lambda part, k: F.concat(part, F.coalesce(F.try_element_at("__surrogates", F.get("__values", k)), F.lit("")))), ""
    )
    with_values = docs.filter(hinted).withColumns({"__text_key": text_key, "__values": own}).join(maps, "__text_key", "left")
    changed = with_values.withColumns(
        {
            "text": F.when(F.size("__values") > 0, replaced).otherwise(F.col("text")),
            "n_replaced": F.size("__values"),
        }
    )
    return docs.filter(~hinted).withColumn("n_replaced", F.lit(0)).unionByName(changed.drop("__text_key", "__values", "__surrogates"))
