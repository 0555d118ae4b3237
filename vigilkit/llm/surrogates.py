"""Replacing personal data by surrogates of the same kind, in DataFrame functions only.

Mail addresses, phone, card and social security numbers, network addresses and
hexadecimal secrets are found by pattern, and names by a title before them. Each
distinct entity gets one surrogate from a secret key, so that mentions of the same
entity stay recognisable as such, whatever their spacing. Surrogates keep the
format: digits stay digits, separators stay, names keep their script and the
gender of their title. No two entities share a surrogate, and no surrogate is
an entity of the corpus.

Each word of a name is an entity of its own. So "Mr. Moss" and "Dr. Carl Moss" keep
their surname in common, and the words are also replaced where the same document
has them without a title. Common words that are names too, such as "Will", are
then replaced only beside another word of a name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.llm.storage import quoted, stored

# Groups repeat a bounded number of times: without a bound they would exhaust the stack on very long texts.
_DIGIT = r"(?:[ ./-]?\(?\d\)?)"
# Numbers without a country code need separators, as plain numbers have none, and don't go on after another one.
PHONES = [
    r"\+?\d{0,3}[ .-]?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}",
    # After a country code: countries with ten digits, those with nine, and others, up to an address that follows.
    rf"(?:\+|00(?=\d{{1,3}}[ .-]))(?:1|7|44|52|90|91)(?:[ .-]?\(0\))?{_DIGIT}{{10}}",
    rf"(?:\+|00(?=\d{{1,3}}[ .-]))(?:27|3[1234]|4[1568]|61|351|380)(?:[ .-]?\(0\))?{_DIGIT}{{9}}",
    rf"\+[1-9](?:(?! \d+\.\d+\.\d+\.\d){_DIGIT}){{7,14}}",
    r"00[1-9]\d{0,2}[ .-]\d{1,5}[ ./-]\d{3,8}(?:[ .-]\d{2,4}){0,2}",
    # North America, Russia, France, and other countries with a leading zero.
    r"(?<!\d[.-])(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)",
    r"(?<!\d[.-])8[ -]?\(?\d{3}\)?[ -]?\d{3}-\d{2}-\d{2}(?!-?\d)",
    r"(?<!\d[.-])0[1-9](?<gap>[ .-])\d{2}\k<gap>\d{2}\k<gap>\d{2}\k<gap>\d{2}(?![.-]?\d)",
    r"(?<!\d[.-])(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ ./-])(?:\d{3,4}[ .-]\d{3,4}|\d{5,8})(?![.-]?\d)",
]
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9][A-Za-z0-9-]*+\.[A-Za-z0-9.-]*[A-Za-z0-9]",
    "card": (r"(?<![\w.])(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"
             r"|3[0689]\d{2}[ -]\d{6}[ -]\d{4})(?!\w)"),
    "phone": rf"(?<![\w+])(?:{'|'.join(PHONES)})(?!\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w)(?!\.\d)",
    "secret": r"(?<!\w)[0-9a-fA-F]{32,}+(?!\w)",
}
_of = lambda *kinds: "|".join(PATTERNS[kind] for kind in kinds)
# Any entity but names. The first character rules most alternatives out at once.
ENTITY = (f"{_of('email')}|(?=[+(0-9])(?:{_of('card', 'phone', 'ssn', 'address')})|(?=[0-9a-fA-F])(?:{_of('secret')})")

# Titles by the gender they tell. Some count only as abbreviations, with a full stop.
_MAN = r"Mr|Mister|Sir|Lord|Herrn?|Monsieur|(?<!\.)M(?=\.)|Señor|Sr|Господин|Г-н"
_WOMAN = (r"Mrs|Ms|Miss|Madam|(?<!Notre )Dame|Lady|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doña"
          r"|Госпожа|Г-жа")
_ANYONE = (r"Mx|Dra?|Doctor|Doktor|Docteur|Prof|Professor|President|Senator|Governor|Judge|Reverend|Captain|Colonel|Lieutenant"
           r"|Sergeant|(?:Rev|Hon|Sen|Rep|Gov|Gen|Col|Maj|Capt|Lt|Sgt)(?=\.)|Доктор|Профессор")
_GAP = r"[ \u00a0]"
_TITLE = rf"(?:{_MAN}|{_WOMAN}|{_ANYONE})(?:\.(?:{_GAP}{{1,2}}|\n)?|{_GAP}{{1,2}})"
_TITLES = rf"(?:{_TITLE}){{1,4}}"
# A word of a name, as in O'Brien or Smith-Jones; a possessive ending is not part of it.
_WORD = r"\p{Lu}(?=[\p{L}\p{M}'’-])[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]++|-\p{L}[\p{L}\p{M}]++){0,3}"
_INITIALS = rf"(?:\p{{Lu}}(?:\.(?:{_GAP}|-)?|{_GAP})){{0,4}}"
_LINKS = (rf"(?:(?:(?:v[ao]n|de|zu)(?:{_GAP}(?:de[nrm]?|la|las|los|het))?|del|della|di|da|dos|du|ten|ter|bin|ibn|al|af|av|y){_GAP}"
          r"|[ae]l-|d['’]){0,2}")
_NEXT = rf"{_LINKS}{_INITIALS}(?!{_TITLE}\p{{Lu}}){_WORD}"
_MORE = rf"(?:{_GAP}{{1,2}}{_NEXT}){{0,5}}"
# A name after titles, but not a new sentence after an abbreviation; and any words that could be a name.
TITLED = (rf"(?=\p{{Lu}})(?<!\p{{L}}){_TITLES}(?!Th(?:e|is|at|ese|ose|en|ere|ey)(?!\p{{L}}))"
          rf"{_LINKS}{_INITIALS}{_WORD}{_MORE}")
NAMELIKE = rf"{TITLED}|(?<!\p{{L}}){_NEXT}{_MORE}"
_PIECE = rf"{_WORD}|\p{{Lu}}(?=\.|{_GAP})"
# Words that alone, without a title, are not taken for a name.
COMMON_WORDS = """
    a an and as at but by for from he her his how i if in is it my no not of on or our she so some that the their then there
    these they this those to we what when where who why will with yes you your may mark april june august
    president doctor professor judge captain sir lord lady
    aber als am an auf aus bei das dem den der die du ein eine er es für ich ihr im in ist mit nach sie so und von war was wer wie wir zu
    au aux ce ces cette dans de des elle en est et il ils je la le les mais ne nous on ou par pour que qui sa se si son sur tu un une vous
    al como con cuando del el ella en era es esta este la las lo los más no para pero por que se sin su te tu un una y yo
    а в вы да для до его ее если и из к как мы на не но о он она они от по с так то ты у что это я""".split()

# Given names by gender, those of "anyone" for names without a telling title or with titles of both genders, and syllables of surnames, for names in Latin and in Cyrillic letters.
GIVEN_NAMES = {
    ("man", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul"],
    ("woman", "latin"): ["Anna", "Clara", "Diana", "Emma", "Flora", "Helena", "Ida", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("man", "cyrillic"): ["Андрей", "Борис", "Виктор", "Денис", "Егор", "Иван", "Максим", "Павел"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
    ("anyone", "latin"): ["Alex", "Charlie", "Jamie", "Jules", "Kim", "Noel", "Robin", "Sascha"],
    ("anyone", "cyrillic"): ["Валя", "Женя", "Саша", "Шура"],
}
SYLLABLES = {"latin": ["ba", "del", "fa", "gor", "hal", "ke", "lin", "mor", "ne", "ro", "san", "ti", "var", "win", "ze", "lo"],
             "cyrillic": ["ба", "вер", "гор", "да", "зе", "кор", "ли", "мо", "на", "пе", "ро", "са", "ти", "фе", "хо", "ши"]}


def _kind(entity: Column) -> Column:
    kinds = [F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds, F.lit("secret"))


def _canonical(kind: Column, entity: Column) -> Column:
    """What all mentions of one entity have in common."""
    return (F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(entity, r"\D", ""))
            .otherwise(F.lower(entity)))


def _draw(seed: Column, at: Column, below: int) -> Column:
    """Number ``at`` of a keyed series of numbers from 0 to ``below`` - 1."""
    return F.conv(F.substring(F.sha2(F.concat(seed, F.lit("/"), at.cast("string")), 256), 1, 8), 16, 10).cast("long") % below


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number.cast("int") + 1)


def _surrogate(kind: Column, entity: Column, roles: Column, key: str, attempt: int) -> Column:
    """The candidate for a canonical entity; later attempts draw anew, and get longer where the format allows."""
    seed = F.concat_ws("/", F.lit(key), kind, entity, F.lit(str(attempt)))

    def like(text: Column) -> Column:
        """Each letter or digit gives way to another of its sort; the first digit is zero only where a phone number's is."""
        def other(char: Column, i: Column) -> Column:
            digit = F.when((i == 0) & (kind == "phone") & (char == "0"), 0).when(i == 0, 1 + _draw(seed, i, 9)).otherwise(_draw(seed, i, 10)).cast("string")
            letters = F.when(kind == "secret", _draw(seed, i, 6)).otherwise(_draw(seed, i, 26))
            return F.when(char.rlike("[0-9]"), digit).when(
                char.rlike("[a-z]"), F.char(97 + letters)).otherwise(char)
        return F.array_join(F.transform(F.split(text, "(?!^)"), other), "")

    longer = _draw(seed, F.lit("more"), 10 ** 6).cast("string") if attempt > 3 else F.lit("")
    email = F.concat(like(F.substring_index(entity, "@", 1)), longer, F.lit("@example."), F.substring_index(entity, ".", -1))
    network = 11 + _draw(seed, F.lit(9), 200) if attempt > 3 else F.lit(10)
    address = F.concat_ws(".", network, *[1 + _draw(seed, F.lit(i), 254) for i in range(3)])

    def name(script: str) -> Column:
        syllables = lambda n: [_pick(SYLLABLES[script], _draw(seed, F.lit(i), 16)) for i in range(1, n + 1)]
        given = {gender: F.lower(F.concat(*syllables(attempt), _pick(names, _draw(seed, F.lit(0), len(names)))))
                 for (gender, of), names in GIVEN_NAMES.items() if of == script}
        man, woman = F.array_contains(roles, "man"), F.array_contains(roles, "woman")
        return (F.when(roles == F.array(F.lit("family")), F.concat(*syllables(max(4, attempt + 1))))
                .when(man & ~woman, given["man"]).when(woman & ~man, given["woman"]).otherwise(given["anyone"]))

    names = F.when(entity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    return F.when(kind == "email", email).when(kind == "address", address).when(kind == "name", names).otherwise(like(entity))


def assign(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``kind`` and ``entity``: adds ``surrogate``.

    Words of names have a ``role``: "family", or for given names "man", "woman" or "anyone".
    Entities draw again while another holds their surrogate or it occurs in
    the corpus itself. Few do, so each pass is much smaller than the one before.
    """
    known = stored(entities.groupBy("kind", "entity").agg(F.collect_set("role").alias("roles")), "entities")
    done, waiting, attempt = [], known, 0
    while True:
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), F.col("roles"), key, attempt))
        first = Window.partitionBy("kind", "surrogate").orderBy("entity")
        taken = reduce(DataFrame.unionByName, [rows.select("kind", "surrogate") for rows in done],
                       known.select("kind", F.col("entity").alias("surrogate")))
        free = drawn.join(taken.withColumn("_taken", F.lit(True)), ["kind", "surrogate"], "left").withColumn(
            "_free", F.col("_taken").isNull() & (F.row_number().over(first) == 1))
        drawn = stored(free.select("kind", "entity", "roles", "surrogate", "_free"), "surrogates")
        done.append(drawn.where("_free").drop("_free", "roles"))
        waiting, attempt = drawn.where("NOT _free").select("kind", "entity", "roles"), attempt + 1
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, done)


def _written_like(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the mention: numbers keep separators, secrets their case."""
    digits_before = lambda i: F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), r"\D", ""))
    numbers = F.array_join(F.transform(F.split(mention, "(?!^)"), lambda char, i: F.when(
        char.rlike("[0-9]"), F.substring(surrogate, digits_before(i), F.lit(1))).otherwise(char)), "")
    return (F.when(kind.isin("phone", "card", "ssn"), numbers)
            .when((kind == "secret") & (F.upper(mention) == mention), F.upper(surrogate)).otherwise(surrogate))


def _name_words(hit: DataFrame) -> DataFrame:
    """The words of all titled names: ``_id``, ``kind``, ``entity`` and ``role``."""
    names = hit.select("_id", F.explode(F.array_distinct("_titled")).alias("_name"))
    title, name = F.regexp_extract("_name", f"^{_TITLES}", 0), F.regexp_replace("_name", f"^{_TITLES}", "")
    tells = lambda titles: title.rlike(rf"(?<!\p{{L}})(?:{titles})(?!\p{{L}})")
    gender = F.when(tells(_WOMAN), "woman").when(tells(_MAN), "man").otherwise("anyone")
    words = names.select("_id", gender.alias("_gender"), F.regexp_extract_all(name, F.lit(_WORD), F.lit(0)).alias("_words"))
    words = words.select("_id", "_gender", F.size("_words").alias("_n"), F.posexplode("_words").alias("_i", "_word"))
    role = F.when(F.col("_i") == F.col("_n") - 1, "family").otherwise(F.col("_gender"))
    return words.select("_id", F.lit("name").alias("kind"), F.lower("_word").alias("entity"), role.alias("role"))


def _joined(between: Column, new: Column) -> Column:
    """The text with ``new`` in the gaps of ``between``."""
    return F.array_join(F.flatten(F.zip_with(between, new, lambda kept, put: F.array(kept, F.coalesce(put, F.lit(""))))), "")


def _renamed(mention: Column, names: Column, key: str) -> Column:
    """Words that could be a name, with those in ``names`` replaced, and initials beside them."""
    title, name = F.regexp_extract(mention, f"^{_TITLES}", 0), F.regexp_replace(mention, f"^{_TITLES}", "")
    pieces = F.regexp_extract_all(name, F.lit(_PIECE), F.lit(0))
    known = lambda word: F.try_element_at(names, F.lower(word)).isNotNull()
    meant = F.exists(pieces, lambda word: known(word) & ((title != "") | ~F.lower(word).isin(COMMON_WORDS)))

    def other(piece: Column) -> Column:
        new = F.try_element_at(names, F.lower(piece))
        letters = F.when(piece.rlike(r"\p{IsCyrillic}"), "АБВГДЕЗИКЛМНОПРСТФ").otherwise("ABCDEFGHIJKLMNOPRS")
        drawn = _draw(F.concat_ws("/", F.lit(key), piece, F.lower(F.element_at(pieces, -1))), F.lit(0), 17).cast("int")
        initial = F.substring(F.replace(letters, piece, F.lit("")), drawn + 1, F.lit(1))
        return (F.when(F.length(piece) == 1, initial).when(new.isNull(), piece)
                .when(F.upper(piece) == piece, F.upper(new)).otherwise(F.initcap(new)))
    return F.when(meant, F.concat(title, _joined(F.split(name, _PIECE, -1), F.transform(pieces, other)))).otherwise(mention)


def replace(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_entities``, the number of mentions.

    Texts without any are passed on where they are; only the others are
    shuffled, with their surrogates. Null texts stay null. Equal rows stay
    equal, and other columns are kept, but for one named ``n_entities``.
    """
    docs = docs.drop("n_entities")
    packed = docs.select(F.struct(*quoted(docs)).alias("_row"), F.col("text").alias("_text"))
    personal = F.coalesce(F.col("_text").rlike(f"{ENTITY}|{TITLED}"), F.lit(False))
    columns = [F.col(f"_row.`{c}`").alias(c) if c != "text" else F.col("_text").alias("text") for c in docs.columns]
    clean = packed.where(~personal).select(*columns, F.lit(0).alias("n_entities"))
    found = [F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)).alias(name) for pattern, name in ((ENTITY, "_found"), (TITLED, "_titled"))]
    hit = stored(packed.where(personal).select("*", *found, F.monotonically_increasing_id().alias("_id")), "personal")
    mentions = hit.select("_id", F.posexplode("_found").alias("_at", "_mention"))
    mentions = mentions.withColumn("kind", _kind(F.col("_mention")))
    mentions = mentions.withColumn("entity", _canonical(F.col("kind"), F.col("_mention"))).withColumn("role", F.lit(None).cast("string"))
    mentions = mentions.unionByName(_name_words(hit), allowMissingColumns=True)
    new = F.struct("_at", _written_like(F.col("_mention"), F.col("kind"), F.col("surrogate")).alias("new"))
    named = mentions.join(assign(mentions, key), ["kind", "entity"]).select(
        "_id", F.when(F.col("kind") != "name", new).alias("_new"), F.when(F.col("kind") == "name", F.struct("entity", "surrogate")).alias("_name"))
    news = named.groupBy("_id").agg(F.array_sort(F.collect_list("_new"))["new"].alias("_news"),
                                    F.map_from_entries(F.collect_set("_name")).alias("_names"))
    changed = hit.join(news, "_id").withColumn("_text", _joined(F.split("_text", ENTITY, -1), F.col("_news")))
    has_names = F.size("_names") > 0
    changed = changed.withColumn("_old", F.when(has_names, F.regexp_extract_all("_text", F.lit(NAMELIKE), F.lit(0))))
    changed = changed.withColumn("_renamed", F.transform("_old", lambda mention: _renamed(mention, F.col("_names"), key)))
    n_names = F.size(F.filter(F.zip_with("_old", "_renamed", lambda old, new: old != new), lambda differs: differs))
    changed = changed.withColumn("_size", F.size("_found") + F.when(has_names, n_names).otherwise(0)).withColumn(
        "_text", F.when(has_names, _joined(F.split("_text", NAMELIKE, -1), F.col("_renamed"))).otherwise(F.col("_text")))
    return clean.unionByName(changed.select(*columns, F.col("_size").alias("n_entities")))
