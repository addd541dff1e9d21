"""Personal data replaced by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, IP addresses, payment cards, bank accounts, social
security numbers, credentials and names after a form of address are found with one regular
expression.  Every distinct
value of the whole corpus gets one surrogate, derived from its SHA-256 under a secret
key: the same person or address reads the same in every text, while nobody without
the key can tell which value stood there.  A surrogate keeps the punctuation, case,
length and check digit of its value; names keep gender and script.

Two values never share a surrogate, and no surrogate equals a value found in the
corpus: values that clash are derived again until every one has its own.  After a few
attempts a surrogate grows by a digit each time, so a short format never runs out.
Only SQL functions run here, on the distinct values and on the texts that hold any.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.names import unused_name
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
ADDRESS = rf"(?<![\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])"
ADDRESS_V6 = (r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
              r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])")
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
SOCIAL_SECURITY = r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])"
PHONE = (r"(?<![\p{L}\p{N}+])(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}"
         r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"
         r"|[2-9][0-9]{2}[2-9][0-9]{6})(?![\p{L}\p{N}])")
CARD = r"(?<![\p{L}\p{N}])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![\p{L}\p{N}])"
# The short conditions before a long look back follow from it; they spare most characters the search for a keyword.
CREDENTIAL = (r"(?<![\p{L}\p{N}])AKIA[0-9A-Z]{16}(?![\p{L}\p{N}])"
              r"|(?<=[=:\s\"'])(?<=[=:]\s{0,2}[\"']?)"
              r"(?<=(?i:password|passwd|secret|token|api_key|apikey)\s{0,2}[=:]\s{0,2}[\"']?)(?![\"'])[^\s\"'=:]{6,}+"
              r"|(?<=\s)(?<=(?i:bearer)\s{1,2})(?=[A-Za-z._~+/-]*[0-9])[A-Za-z0-9._~+/-]{16,}+=*")
# No value starts after a digit, and only one that starts with a digit may follow a letter.
DETECTED = (r"(?<!\p{N})(?>(?<!\p{L})|(?=[0-9]))(?:"
            + "|".join((EMAIL, ADDRESS, ADDRESS_V6, ACCOUNT, SOCIAL_SECURITY, CARD, PHONE, CREDENTIAL)) + ")")

# Words that stand after "password:" in forms and messages, where no secret is told.
NO_SECRETS = ("changed", "disabled", "enabled", "encrypted", "expired", "forgotten", "hidden", "incorrect", "invalid",
              "mandatory", "missing", "optional", "protected", "required", "string", "unknown", "updated")

# A credential that someone has already blotted out, such as ********, tells nothing.
MASK = r"^([^\p{L}\p{N}])\1*$"
SAME_LENGTH_ATTEMPTS = 8

# Forms of address by the gender they tell.
MALE = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "κύριος")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "κυρία")
NEUTRAL = ("Dr", "Prof", "Professor", "Professorin", "доктор")
TITLES = MALE + FEMALE + NEUTRAL
_NAME = r"\p{Lu}[\p{L}'-]*\p{Ll}(?![\p{L}])"
ADDRESSED = (rf"(?<!\p{{L}})(?=[{''.join(sorted({t[0] for t in TITLES}))}])"
             rf"(?:{'|'.join(TITLES)})\.? \p{{Lu}}")

# Syllables of made-up names: starts, middles, and endings for men, women and families, by script.
SYLLABLES = {
    "latin": ("Ba Be Bo Da De Do Fa Fe Ga Ha Jo Ka Ke La Le Lo Ma Me Mo Na No Pa Ra Re Ro Sa Ta Te To Va",
              "ba be da de di do ga la le li lo ma mi na ne ni no ra re ri ro sa se si ta te ti va ve vi",
              "n r s l rd", "na ra lia nne sa", "mann ton ley berg sen"),
    "cyrillic": ("Ба Бе Бо Да До Га Ка Ко Ла Ле Ма Ми На Ни Па Ра Ро Са Та То",
                 "ба ве да до га ка ла ле ли ма ми на не ни ра ре ри са та ти",
                 "н р с л м", "на ра лия нна са", "енко ский ман берг ич"),
    "greek": ("Βα Γα Δα Κα Κο Λα Λε Μα Με Να Νι Πα Ρα Ρο Σα Τα",
              "βα γα δα κα λα λε λι μα μι να νε νι ρα ρε ρι σα τα τι",
              "νος ρος λος", "να ρα λια", "ιδης ακης ου"),
}


def _digit(value: Column, place: Column | int, base: int, attempt: int, secret: str) -> Column:
    """A number below ``base`` that depends on the key, the value, the attempt and a place in it."""
    seed = F.concat_ws("\x1f", F.lit(secret), F.lit(str(attempt)), value, F.lit(place).cast("string"))
    return F.conv(F.substring(F.sha2(seed, 256), 1, 8), 16, 10).cast("long") % base


def _same_format(value: Column, attempt: int, secret: str, letters: int = 26) -> Column:
    """Every digit and letter replaced by another of its kind, from the first ``letters``; all else stays."""
    def replaced(char: Column, place: Column) -> Column:
        new = _digit(value, place, 260 * letters, attempt, secret)
        return (F.when(char.rlike(r"^\p{N}$"), (new % 10).cast("string"))
                .when(char.rlike(r"^\p{Lu}$"), F.char(new % letters + 65))
                .when(char.rlike(r"^\p{L}$"), F.char(new % letters + 97)).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def _digits(value: Column, attempt: int, secret: str) -> Column:
    """As many digits as the value has characters."""
    return F.array_join(F.transform(F.split(value, ""), lambda _, place: _digit(value, place, 10, attempt, secret)), "")


def _growth(value: Column, attempt: int, secret: str) -> Column:
    """Digits that lengthen a surrogate, one more for every attempt after the first few."""
    return F.concat(F.lit(""), *(_digit(value, -k, 10, attempt, secret).cast("string")
                                 for k in range(1, attempt - SAME_LENGTH_ATTEMPTS + 2)))


def _luhn_sum(digits: Column) -> Column:
    """Sum of a number's digits with every second one from the right doubled; divisible by ten for a valid card."""
    def weighted(digit: Column, place: Column) -> Column:
        number = digit.cast("int")
        return F.when(place % 2 == 0, number).when(number < 5, number * 2).otherwise(number * 2 - 9)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighted), F.lit(0), lambda s, d: s + d)


def _card(value: Column, attempt: int, secret: str) -> Column:
    """A number of the same layout and first digit whose last digit makes it valid."""
    mixed = F.concat(F.substring(value, 1, 1), _same_format(F.expr("substring(value, 2, length(value) - 2)"), attempt,
                                                            secret), _growth(value, attempt, secret))
    check = (10 - _luhn_sum(F.concat(F.regexp_replace(mixed, "[^0-9]", ""), F.lit("0"))) % 10) % 10
    return F.concat(mixed, check.cast("string"))


def _account_remainder(account: Column) -> Column:
    """Remainder by 97 of an IBAN, read as a number with its first four characters last; 1 for a valid one."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _account(value: Column, attempt: int, secret: str) -> Column:
    """An account of the same country and layout with right check digits."""
    mixed = F.concat(_same_format(F.substr(value, F.lit(5)), attempt, secret), _growth(value, attempt, secret))
    check = 98 - _account_remainder(F.concat(F.substring(value, 1, 2), F.lit("00"), mixed))
    return F.concat(F.substring(value, 1, 2), F.lpad(check.cast("string"), 2, "0"), mixed)


def _name(value: Column, kind: Column, attempt: int, secret: str) -> Column:
    """A made-up name of the value's script with an ending for its gender or for a family."""
    def made(script: str) -> Column:
        starts, middles, *endings = (F.array(*map(F.lit, s.split())) for s in SYLLABLES[script])
        pick = lambda table, place, size: F.get(table, _digit(value, place, size, attempt, secret).cast("int"))
        sizes = [len(s.split()) for s in SYLLABLES[script]]
        ending = F.when(kind == "male", pick(endings[0], 3, sizes[2])).when(
            kind == "female", pick(endings[1], 3, sizes[3])).otherwise(pick(endings[2], 3, sizes[4]))
        more = [pick(middles, 4 + k, sizes[1]) for k in range(attempt)]
        return F.concat(pick(starts, 1, sizes[0]), pick(middles, 2, sizes[1]), *more, ending)

    return (F.when(value.rlike(r"\p{IsCyrillic}"), made("cyrillic"))
            .when(value.rlike(r"\p{IsGreek}"), made("greek")).otherwise(made("latin")))


def surrogate(attempt: int, secret: str) -> Column:
    """The surrogate of columns ``value`` and ``kind``; another one for every attempt."""
    value, kind = F.col("value"), F.col("kind")
    domain = F.substring_index(value, "@", -1)
    host = F.substring_index(domain, ".", -1)
    name = F.expr("substring(substring_index(value, '@', -1), 1, "
                  "length(substring_index(value, '@', -1)) - length(substring_index(value, '.', -1)) - 1)")
    octets = F.array_join(F.array(*(_digit(value, k, 254, attempt, secret) + 1 for k in range(4))), ".")
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    number = F.expr(r"substring(value, length(regexp_extract(value, '^\\+[0-9]{1,3}(?=[ .(-])', 0)) + 1)")
    more = _growth(value, attempt, secret)
    port = F.when(more != "", F.concat(F.lit(":"), more)).otherwise("")
    return (F.when(kind == "email", F.concat(_same_format(F.substring_index(value, "@", 1), attempt, secret), more,
                                             F.lit("@"), _same_format(name, 0, secret), F.lit("."), host))
            .when(kind == "address", F.concat(octets, port))
            .when(kind == "address_v6", F.concat(_same_format(value, attempt, secret, letters=6),
                                                 F.when(more != "", F.concat(F.lit("%"), more)).otherwise("")))
            .when(kind == "account", _account(value, attempt, secret))
            .when(kind == "social_security", F.concat(_same_format(value, attempt, secret), more))
            .when(kind == "card", _card(value, attempt, secret))
            .when(kind == "phone", F.concat(country, _same_format(number, attempt, secret), more))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _same_format(F.substring(value, 5, 16), attempt, secret),
                                                     more))
            .when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), F.concat(_same_format(value, attempt, secret, letters=6), more))
            .when((kind == "credential") & ~value.rlike(r"[\p{L}\p{N}]"), F.concat(_digits(value, attempt, secret), more))
            .when(kind == "credential", F.concat(_same_format(value, attempt, secret), more))
            .otherwise(_name(value, kind, attempt, secret)))


def _kind(value: Column) -> Column:
    """Type of a detected value; null for a card or account with a wrong check digit, a mask, and a word such as "required"."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    word = F.lower(F.regexp_replace(value, r"\P{L}+$", ""))
    return (F.when(value.rlike(f"^(?:{EMAIL})$"), "email").when(value.rlike(f"^(?:{ADDRESS})$"), "address")
            .when(value.rlike(f"^(?:{ADDRESS_V6})$"), "address_v6")
            .when(value.rlike(f"^(?:{ACCOUNT})$"), F.when(_account_remainder(value) == 1, "account"))
            .when(value.rlike(f"^(?:{SOCIAL_SECURITY})$"), "social_security")
            .when(value.rlike(f"^(?:{CARD})$"), F.when(_luhn_sum(digits) % 10 == 0, "card"))
            .when(value.rlike(f"^(?:{PHONE})$"), "phone")
            .when(~value.rlike(MASK) & ~word.isin(*NO_SECRETS), "credential"))


def _names(text: Column) -> Column:
    """Name words after forms of address, as structs of value and kind; a lone name is a family name."""
    def after(titles: tuple[str, ...], gender: str) -> Column:
        found = F.regexp_extract_all(
            text, F.lit(rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.? ({_NAME}(?: {_NAME})?)"), F.lit(1))
        words = F.transform(found, lambda n: F.split(n, " "))
        return F.flatten(F.transform(words, lambda w: F.transform(w, lambda word, i: F.struct(
            word.alias("value"), F.when(i < F.size(w) - 1, gender).otherwise("family").alias("kind")))))

    likely = text.rlike(ADDRESSED)
    return F.when(likely, F.array_distinct(F.concat(after(MALE, "male"), after(FEMALE, "female"), after(NEUTRAL, "any"))))


def _pattern(names: Column) -> Column:
    """The detection pattern, which in a text with names also finds their later mentions."""
    words = F.array_join(F.transform(names, lambda n: n["value"]), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(DETECTED + r"|(?<!\p{L})(?:"), words, F.lit(r")(?!\p{L})"))
                  ).otherwise(F.lit(DETECTED))


def _own_surrogates(values: DataFrame, secret: str, folder: str) -> DataFrame:
    """Give each distinct value a surrogate that no other value has and that is no value itself."""
    spark = values.sparkSession
    values.write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    pending, done, attempt = values, None, 0
    while True:
        made = pending.withColumn("surrogate", surrogate(attempt, secret))
        used = values.select(F.col("value").alias("surrogate"))
        if done is not None:
            used = used.union(done.select("surrogate"))
        first = made.join(used, "surrogate", "left_anti").groupBy("surrogate").agg(F.min("value").alias("value"))
        first.select("value", "surrogate").write.parquet(f"{folder}/surrogates/attempt={attempt}")
        done = spark.read.parquet(f"{folder}/surrogates")
        pending = values.join(done, "value", "left_anti")
        attempt += 1
        if pending.isEmpty():
            return done.select("value", "surrogate")


def replace_personal_data(texts: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace personal data in a text column; all other columns and rows stay as they are.

    Texts without personal data, empty and null ones come back unchanged.  The same
    secret gives the same surrogates for the same corpus.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "surrogates")
    likely = F.col("text").rlike(f"[0-9@=:]|{ADDRESSED}")
    held = texts.select(F.col(text).alias("text")).where(likely).select("text", _names(F.col("text")).alias("names"))
    held = held.withColumn("pattern", _pattern(F.col("names"))).select(
        F.md5("text").alias("same"), "names",
        F.array_distinct(F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).alias("found"))
    held.write.parquet(f"{folder}/found")
    held = spark.read.parquet(f"{folder}/found").where(F.size("found") > 0)

    names = held.select(F.explode("names").alias("name")).groupBy("name.value").agg(F.max("name.kind").alias("name_kind"))
    values = held.select(F.explode("found").alias("value")).distinct().join(names, "value", "left").select(
        "value", F.coalesce("name_kind", _kind(F.col("value"))).alias("kind")).where("kind is not null")
    surrogates = _own_surrogates(values, secret, folder)

    by_text = held.select("same", F.explode("found").alias("value")).distinct().join(surrogates, "value").groupBy(
        "same").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("new"))
    same, new, pattern = (unused_name(texts, n) for n in ("same", "new", "pattern"))
    by_text = by_text.join(held.groupBy("same").agg(F.any_value("names").alias("names")), "same").select(
        F.col("same").alias(same), F.col("new").alias(new), _pattern(F.col("names")).alias(pattern))
    pieces = F.expr(f"split(`{text}`, {pattern}, -1)")
    found = F.concat(F.regexp_extract_all(text, F.col(pattern), F.lit(0)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(pieces, found, lambda piece, value: F.concat(
        piece, F.coalesce(F.element_at(new, value), value))), "")
    return texts.join(by_text, F.md5(text) == F.col(same), "left").withColumn(
        text, F.when(F.col(same).isNull(), F.col(text)).otherwise(joined)).select(
            *(F.col(f"`{c}`") for c in texts.columns))


def surrogate_key() -> str:
    """The secret in ``SURROGATE_KEY``; without it a new random one, so that surrogates differ from run to run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced under the key in ``SURROGATE_KEY``."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), surrogate_key())
