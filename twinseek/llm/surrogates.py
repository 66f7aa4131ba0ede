"""Replacing personal data in texts by surrogates of the same kind and format.

E-mail addresses, telephone, card and identity numbers, network addresses and
names are found by pattern: names after a title, or from a common given name
on; plain digits only in the layouts of such numbers or after a word such as
"phone". Each gets a replacement derived from a secret key: digits stay digits,
letters keep their case, names keep gender and script.

Equal entities get equal surrogates in every document, also when a number is
laid out differently or a family name stands behind another title or given
name, and different entities never share one. Numbers, network addresses and
common given names are exchanged among themselves in a secret order, which
needs no search. Other names and e-mail addresses are made up; clashes are
looked for over the whole corpus, and every further attempt is longer, so that
there are always enough. Everything is DataFrame expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinseek.llm.decontamination import text_key
from twinseek.session import checkpoint_dir
from twinseek.sources.tables import read_table

# Titles by gender; the last ones say nothing about it.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "г-жа"], "m": ["Mr", "Herr", "Monsieur", "Señor", "г-н"],
          "": ["Dr", "Prof", "Professor"]}
# Common given names by gender and script, without those that are also ordinary words or places.
GIVEN = {
    ("f", "latin"): ["Ada", "Anna", "Barbara", "Carmen", "Clara", "Elena", "Elizabeth", "Emma", "Greta", "Ines", "Jennifer", "Julia", "Laura",
                     "Linda", "Maria", "Marta", "Mary", "Nora", "Patricia", "Sarah", "Sofia", "Susan"],
    ("m", "latin"): ["Adam", "Bruno", "Carlos", "David", "Emil", "Felix", "Hans", "Hugo", "James", "John", "Jürgen", "Leon", "Marco", "Michael",
                     "Oscar", "Peter", "Pierre", "Richard", "Robert", "Thomas", "Tomas", "William"],
    ("f", "cyrillic"): ["Анна", "Елена", "Ирина", "Мария", "Ольга", "Софья", "Татьяна", "Юлия"],
    ("m", "cyrillic"): ["Антон", "Борис", "Глеб", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
SYLLABLES = {"latin": ["ba", "den", "fer", "gor", "hal", "kin", "lo", "mar", "nel", "ros", "sten", "vi"],
             "cyrillic": ["ба", "вен", "гор", "дан", "ка", "лев", "мар", "нов", "ров", "сен", "тор", "чен"]}
# Endings of made-up given names.
ENDINGS = {("f", "latin"): "na", ("m", "latin"): "do", ("f", "cyrillic"): "на", ("m", "cyrillic"): "мир"}

# Latin, Greek and Cyrillic letters with their accents, for use in a character class. Scripts written without spaces are
# left out, as the words before an address would count as part of it.
LETTERS = r"A-Za-z\u00C0-\u052F\u1E00-\u1FFF"

# Dates are no telephone numbers, though they have as many digits.
DATE = (r"(?:(?:19|20)[0-9]{2}[ ./-][01]?[0-9][ ./-][0-3]?[0-9]|[0-3]?[0-9][ ./-][0-3]?[0-9][ ./-](?:19|20)[0-9]{2}"
        r"|[01]?[0-9][./-](?:19|20)[0-9]{2})(?![0-9])")
# Words that announce a number of any layout.
CUES = ["tel", "phone", "telephone", "mobile", "cell", "fax", "call", "card", "account", "telefon", "handy", "konto", "téléphone", "teléfono", "móvil"]

# Layouts of telephone, card and identity numbers of at most 19 digits; the first that fits counts.
NUMBERS = [
    # After a country or area code: groups of any size.
    r"(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,5}\)[ .-]?)?|\((?!(?:19|20)[0-9]{2}\))[0-9]{2,5}\)[ .-]?)[0-9](?:[ ./-]?[0-9]){5,13}",
    # Five pairs from a 0 on.
    r"0[1-9](?:[ .-][0-9]{2}){4}",
    # Other numbers from a 0 on: groups of any size.
    rf"(?<![0-9][./-])(?!{DATE})0[0-9](?:[ ./-]?[0-9]){{5,13}}",
    # North American and Spanish telephone numbers, social security numbers.
    r"(?<![0-9][ ./-])(?:[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}|9[0-9] [0-9]{7}|[0-9]{3}-[0-9]{2}-[0-9]{4})",
    # Card numbers in groups, and other numbers too long for a count.
    r"[3-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{13,19}",
    # After a word that announces them: groups of any size.
    rf"(?<=(?<!\p{{L}})(?i:{'|'.join(CUES)})[.:]{{0,2}} {{0,2}}(?:(?:no|nr|number)[.:]{{0,2}} {{0,2}})?)(?!{DATE})[0-9](?:[ ./-]?[0-9]){{5,14}}",
]

OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
TITLE = rf"(?:(?:{'|'.join(t for own in TITLES.values() for t in own)})\.? )"
# O'Brien and Müller-Lüdenscheidt are one word.
WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:[-'’]\p{Lu}[\p{L}\p{M}]+)*+"
FAMILY = rf"(?:(?:van|von|zu|de|der|den|del|della|di|da|la|le|dos) ){{0,3}}{WORD}"
COMMON = "|".join(name for own in GIVEN.values() for name in own)

PATTERNS = {
    # A name starts after other characters than its own, or after leading punctuation.
    "email": rf"(?:(?<![{LETTERS}0-9._%+-])|(?<=[.%+-])(?<=(?:^|[^{LETTERS}0-9._%+-])[.%+-]{{1,30}}))"
             rf"[{LETTERS}0-9_][{LETTERS}0-9._%+-]*+"
             rf"@[{LETTERS}0-9-]+(?:\.[{LETTERS}0-9-]+)*\.[{LETTERS}]{{2,}}",
    "address": rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])",
    "number": r"(?<![0-9A-Za-z])(?:" + "|".join(NUMBERS) + r")(?![0-9A-Za-z]|[./-][0-9])",
    "name": rf"(?<!\p{{L}})(?:{TITLE}{{1,3}}(?:(?:{WORD}|\p{{Lu}}\.) (?:\p{{Lu}}\. )?)?|(?:{COMMON}) (?:\p{{Lu}}\. )?){FAMILY}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
CUE = rf"[0-9@]|(?<!\p{{L}})(?:{TITLE}|(?:{COMMON}) )"


def has_entity(text: Column) -> Column:
    """Whether a text holds any entity. Texts without a digit, an @, a title or a common name are told apart without the long pattern."""
    return F.coalesce(F.when(text.rlike(CUE), text.rlike(ANY)), F.lit(False))


def entity_kind(value: Column) -> Column:
    kind = F.when(value.contains("@"), "email").when(value.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), "address") \
        .when(value.rlike(r"^[+(0-9]"), "number")
    return kind.otherwise("name")


def _draw(key: str, *seed: Column) -> Column:
    """60 bits that only the holder of the key can foretell."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[s.cast("string") for s in seed]), 256), 1, 15), 16, 10).cast("long")


def _next_in_secret_order(high: Column, low: Column, first: Column, highs: Column, lows: Column, key: str) -> Column:
    """What follows a number in a secret order of its kind, as struct(high, low): never itself, and different for different numbers.

    ``high`` is one of ``highs`` values from ``first`` on, ``low`` one of
    ``lows`` from 0 on. Four keyed rounds mix the halves (a Feistel network),
    the mixed number is raised by one, and the rounds are undone.
    """
    def step(now: Column, turn: Column) -> Column:
        sign, at = F.signum(turn).cast("long"), F.abs(turn)
        mixed_high = first + F.pmod(now["high"] - first + sign * _draw(key, highs, lows, at, now["low"]), highs)
        mixed_low = F.pmod(now["low"] + sign * _draw(key, highs, lows, at, now["high"]), lows)
        return F.struct(F.when(at % 2 == 1, mixed_high).otherwise(now["high"]).alias("high"),
                        F.when(at == 0, F.pmod(now["low"] + 1, lows)).when(at % 2 == 0, mixed_low).otherwise(now["low"]).alias("low"))

    return F.aggregate(F.array(*map(F.lit, [1, 2, 3, 4, 0, -4, -3, -2, -1])), F.struct(high.alias("high"), low.alias("low")), step)


def other_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 19) for every string of digits; a first digit 0 stays, and no other becomes 0."""
    size = F.char_length(digits)
    half = F.floor((size + 1) / 2).cast("int")
    tens = F.pow(F.lit(10), half - 1).cast("long")
    zero = digits.startswith("0")
    got = _next_in_secret_order(F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, size).cast("long"),
                                F.when(zero, 0).otherwise(tens).cast("long"), F.when(zero, tens).otherwise(9 * tens),
                                F.pow(F.lit(10), size - half).cast("long"), key)
    return F.concat(F.lpad(got["high"].cast("string"), half, F.lit("0")), F.lpad(got["low"].cast("string"), size - half, F.lit("0")))


def other_number(value: Column, key: str) -> Column:
    """A number in the same layout. Its country code and the 0 in the place of one stay, so all layouts of a number agree."""
    own = F.regexp_replace(F.regexp_replace(value, r"^(?:\+|00)[0-9]{1,3}(?=[ .(-])|[^0-9]", ""), "^0(?=[1-9][0-9]{7})", "")
    every = F.regexp_replace(value, "[^0-9]", "")
    digits = F.concat(F.substring(every, F.lit(1), F.char_length(every) - F.char_length(own)), other_digits(own, key))
    place = lambda at: F.char_length(F.regexp_replace(F.substring(value, F.lit(1), at + 1), "[^0-9]", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda char, at: F.when(char.rlike("[0-9]"), F.substring(digits, place(at), F.lit(1)))
                                    .otherwise(char)), "")


def other_address(value: Column, key: str) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    all_ = F.lit(65536).cast("long")
    got = _next_in_secret_order(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(0).cast("long"), all_, all_, key)
    return F.concat_ws(".", *[n.cast("string") for half in ("high", "low") for n in (F.floor(got[half] / 256), got[half] % 256)])


def _exchange(options: list[str], key: str) -> dict[str, str]:
    """Each option's successor in a secret order."""
    order = sorted(options, key=lambda o: hashlib.sha256(f"{key}|{o}".encode()).digest())
    return dict(zip(order, order[1:] + order[:1], strict=True))


def name_parts(value: Column, key: str) -> Column:
    """The words of a name as (id, text): the id of a word that needs a made-up surrogate, or else the final text."""
    titles = F.regexp_extract(value, rf"^{TITLE}*", 0)
    words = F.split(F.substring(value, F.char_length(titles) + 1, F.char_length(value)), " ")
    gender = F.when(titles.rlike(rf"(?:^| )(?:{'|'.join(TITLES['f'])})\b"), "f").when(titles.rlike(rf"(?:^| )(?:{'|'.join(TITLES['m'])})\b"), "m")
    known = {f"{sex}:{old}": new for (sex, _), names in GIVEN.items() for old, new in _exchange(names, key).items()}
    known_names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    letters = _exchange(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), key)

    def part(word: Column, at: Column) -> Column:
        guess = F.when(word.isin([n for (sex, _), names in GIVEN.items() if sex == "f" for n in names]), "f") \
            .when(word.isin([n for (sex, _), names in GIVEN.items() if sex == "m" for n in names]), "m") \
            .when(word.rlike("[aeiyаея]$"), "f").otherwise("m")
        sex = F.coalesce(gender, guess)
        text = F.when(word.rlike(r"^\p{Ll}"), word).when(word.endswith("."), F.translate(word, "".join(letters), "".join(letters.values()))) \
            .when(at < F.size(words) - 1, known_names[F.concat_ws(":", sex, word)])
        made = F.concat_ws(":", F.when(at == F.size(words) - 1, "family").otherwise(sex), F.lower(word))
        return F.struct(F.when(text.isNull(), made).alias("id"), F.coalesce(text, word).alias("text"))

    title = F.when(titles != "", F.array(F.struct(F.lit(None).cast("string").alias("id"), F.rtrim(titles).alias("text"))))
    return F.concat(F.coalesce(title, F.array().cast("array<struct<id:string,text:string>>")), F.transform(words, part))


def made_up(id_: Column, attempt: Column, key: str) -> Column:
    """A surrogate in lower case for an e-mail address or a word of a name; later attempts are longer."""
    kind, word = F.substring_index(id_, ":", 1), F.regexp_replace(id_, "^[a-z]+:", "")
    pick = lambda options, at: F.element_at(F.array(*map(F.lit, options)), (F.pmod(_draw(key, id_, attempt, at), F.lit(len(options))) + 1).cast("int"))
    letter = lambda at: F.char(F.pmod(_draw(key, id_, attempt, at), F.lit(26)) + 97)
    recast = F.transform(F.split(F.regexp_extract(word, r"^(.*)\.[^.]*$", 1), ""), lambda char, at: F.when(
        char.rlike("[0-9]"), F.pmod(_draw(key, id_, attempt, at), F.lit(10)).cast("string")).when(char.rlike(r"\p{L}"), letter(at)).otherwise(char))
    more = F.transform(F.sequence(F.lit(0), attempt), lambda i: F.when(i > 0, letter(-i)).otherwise(""))
    email = F.concat(F.array_join(more, ""), F.array_join(recast, ""), F.regexp_extract(word, r"\.[^.]*$", 0))

    def name(script: str) -> Column:
        size = F.when(kind == "family", 4).otherwise(2) + attempt
        ending = F.when(kind == "f", ENDINGS["f", script]).when(kind == "m", ENDINGS["m", script]).otherwise("")
        return F.concat(F.array_join(F.transform(F.sequence(F.lit(1), size), lambda i: pick(SYLLABLES[script], i)), ""), ending)

    return F.when(kind == "email", email).when(word.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))


def settle_made_up(ids: DataFrame, key: str) -> DataFrame:
    """(id, made) for distinct ids. A surrogate that two ids share, or that the corpus or the common names hold, is drawn anew."""
    common = [f"{sex}:{n.lower()}" for (sex, _), names in GIVEN.items() for n in names]
    open_, settled = ids.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = open_.withColumn("made", made_up(F.col("id"), F.col("attempt"), key)) \
            .withColumn("taken", F.concat_ws(":", F.substring_index("id", ":", 1), "made")).checkpoint()
        first = drawn.where(~F.col("taken").isin(common)).groupBy("taken").agg(F.min("id").alias("id")) \
            .join(ids.select(F.col("id").alias("taken")), "taken", "left_anti")
        if settled is not None:
            first = first.join(settled.select("taken"), "taken", "left_anti")
        won = drawn.join(first, ["taken", "id"], "left_semi").select("id", "made", "taken")
        settled = (won if settled is None else settled.union(won)).checkpoint()
        open_ = drawn.join(settled, "id", "left_anti").select("id", (F.col("attempt") + 1).alias("attempt")).checkpoint()
        if open_.isEmpty():
            return settled.select("id", "made")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for a column ``value`` of found entities; different entities get different surrogates."""
    value, kind = F.col("value"), entity_kind(F.col("value"))
    final = lambda text: F.array(F.struct(F.lit(None).cast("string").alias("id"), text.alias("text")))
    parts = F.when(kind == "email", F.array(F.struct(F.concat(F.lit("email:"), F.lower(value)).alias("id"), value.alias("text")))) \
        .when(kind == "address", final(other_address(value, key))).when(kind == "number", final(other_number(value, key))) \
        .otherwise(name_parts(value, key))
    # A set number of partitions, by another key than that of distinct: the values are small, but the work on each is not.
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = entities.select("value").distinct().repartition(tasks, F.xxhash64("value")).select("value", F.posexplode(parts).alias("at", "part")) \
        .select("value", "at", "part.id", "part.text").checkpoint()
    made = settle_made_up(words.where("id IS NOT NULL").select("id").distinct(), key)
    text, new = F.col("text"), F.col("made")
    cased = F.when((text == F.upper(text)) & (text != F.lower(text)), F.upper(new)).when(text.rlike(r"^\p{Lu}"), F.initcap(new)).otherwise(new)
    looked_up = words.where("id IS NOT NULL").join(made, "id").select("value", "at", cased.alias("text"))
    return words.where("id IS NULL").select("value", "at", "text").union(looked_up).groupBy("value") \
        .agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("words")) \
        .select("value", F.array_join(F.col("words.text"), " ").alias("surrogate"))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every entity in its texts replaced, and ``n_entities``.

    Null and empty texts stay as they are, repeated rows stay repeated, and a
    column ``n_entities`` that the input already has is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_entities")
    source, found = F.col(text_col), F.regexp_extract_all(F.col(text_col), F.lit(ANY), F.lit(0))
    some, plain = docs.where(has_entity(source)), docs.where(~has_entity(source))
    mentions = some.select(text_key(text_col).alias("key"), found.alias("found")) \
        .dropDuplicates(["key"]).select("key", F.posexplode("found").alias("at", "value")).checkpoint()
    replaced = mentions.join(assign_surrogates(mentions, key), "value").groupBy("key") \
        .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("surrogates")).checkpoint()
    text = F.array_join(F.zip_with(F.split(source, ANY, -1), "__surrogates",
                                   lambda gap, s: F.concat(gap, F.coalesce(s["surrogate"], F.lit("")))), "")
    some = some.withColumn("__key", text_key(text_col)) \
        .join(replaced.withColumnsRenamed({"key": "__key", "surrogates": "__surrogates"}), "__key") \
        .withColumns({text_col: text, "n_entities": F.size("__surrogates").cast("long")})
    return plain.withColumn("n_entities", F.lit(0).cast("long")).unionByName(some.select(*docs.columns, "n_entities"))


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "twinseek") -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many entities were found.

    Whoever must not be able to link surrogates to people needs a ``key`` of
    their own, kept secret.
    """
    return replace_entities(read_table(spark, folder, "documents").select("doc_id", "text"), key)
