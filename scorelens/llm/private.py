"""Replace personal data in texts by keyed surrogates of the same type and format.

Mail addresses, phone numbers, payment cards, network addresses, access tokens
and titled names are found by pattern. Each different value gets one surrogate,
derived from a secret key, so that all its mentions stay linked even when they
are written differently. Two values never share a surrogate, and no surrogate is
a value that occurs in the texts. Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.storage import kept, table, text_or_empty

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "г-жа", "госпожа")
MALE_TITLES = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "г-н", "господин")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NAME = r"\p{Lu}[\p{L}'’-]++"
# Digits of an international number may be grouped in any way; where the country fixes their count, a number behind it stays out.
_NEXT_DIGIT = r"(?:(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?\d)"
#: Patterns by type, tried in this order at every position.
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "phone": r"(?<![\d+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             rf"|\+[17]{_NEXT_DIGIT}{{10}}(?!\d)|\+33{_NEXT_DIGIT}{{9}}(?!\d)|\+\(?\d{_NEXT_DIGIT}{{6,14}}(?!\d)",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)",
    "token": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|AKIA[0-9A-Z]{16}|(?:sk|ghp|xoxb|xoxp)[_-][A-Za-z0-9_-]{16,60})(?![\p{L}\p{N}])",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? {_NAME}(?: {_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Given names by script and gender; surnames are put together from syllables.
GIVEN_NAMES = {
    ("latin", "female"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nina", "Sofia"),
    ("latin", "male"): ("Adam", "Daniel", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul"),
    ("cyrillic", "female"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("cyrillic", "male"): ("Антон", "Борис", "Глеб", "Иван", "Лев", "Олег", "Павел", "Роман"),
}
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi du".split(), "cyrillic": "ба де фи го ка ле ми но па ре си то ва ду зи лу".split()}


def _hex_digit(digest: Column, at: Column) -> Column:
    return F.conv(F.substring(digest, at, F.lit(1)), 16, 10).cast("int")


def _luhn_sum(digits: Column) -> Column:
    """Checksum of a card number; valid numbers give a multiple of ten."""
    def step(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(digits))), F.lit(0), step)


def _only(mention: Column, drop: str) -> Column:
    return F.regexp_replace(mention, drop, "")


def _script(text: Column) -> Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def recognised(mentions: DataFrame) -> DataFrame:
    """Add the type of each mention and the value it stands for; numbers that are no valid card get no type."""
    mention = F.col("mention")
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    digits = _only(mention, r"\D")
    value = (F.when(F.col("kind") == "mail", F.lower(mention)).when(F.col("kind") == "phone", F.when((F.char_length(digits) == 10) & ~mention.startswith("+"), F.concat(F.lit("1"), digits)).otherwise(digits))
             .when(F.col("kind") == "card", digits).when(F.col("kind") == "person", F.concat(_script(mention), F.lit(" "), F.element_at(F.split(mention, " "), -1))).otherwise(mention))
    typed = mentions.withColumn("kind", kind).withColumn("value", value)
    return typed.where((F.col("kind") != "card") | (_luhn_sum(digits) % 10 == 0)).where("kind is not null")


def _shaped(text: Column, digest: Column) -> Column:
    """Letters become letters of the same script and case, digits become digits, the rest stays."""
    def one(c: Column, i: Column) -> Column:
        n = _hex_digit(digest, i % 64 + 1)
        latin, cyrillic = (F.substring(F.lit(letters), n + 1, F.lit(1)) for letters in ("abdefgiklmnoprst", "абвгдеиклмнопрст"))
        letter = F.when(c.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)
        return F.when(c.rlike(r"^\p{N}$"), (n % 10).cast("string")).when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter).otherwise(c)
    return F.array_join(F.transform(F.split(text, ""), one), "")


def _candidate(secret: str) -> Column:
    """The surrogate value of (kind, value) at the current attempt."""
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("\x00", F.lit(secret), kind, value, F.col("attempt")), 256)
    digits = F.translate(digest, "abcdef", "012345")
    size = F.char_length(value)
    body = F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(1), size - 2))
    card = F.concat(body, ((10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
    phone = F.concat(F.substring(value, F.lit(1), F.greatest(size - 10, F.lit(1))), F.substring(digits, F.lit(1), F.least(size - 1, F.lit(10))))
    octets = F.concat_ws(".", *[F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10) for i in range(4)])
    mail = F.concat(_shaped(F.substring_index(value, "@", 1), digest), F.lit("@"), F.translate(F.substring(digest, 33, 6), "0123456789", "ghijklmnop"), F.lit(".example.net"))
    token = F.when(value.rlike("^[0-9a-f]+$"), F.substring(digest, F.lit(1), size)).otherwise(F.concat(F.substring(value, 1, 4), _shaped(F.substring(value, F.lit(5), size), digest)))
    # Names get longer with each attempt, so there are always enough.
    name = F.array_join(F.transform(F.sequence(F.lit(1), 3 + F.col("attempt")), lambda i: F.when(value.startswith("cyrillic"), F.element_at(
        F.lit(SYLLABLES["cyrillic"]), _hex_digit(digest, i) + 1)).otherwise(F.element_at(F.lit(SYLLABLES["latin"]), _hex_digit(digest, i) + 1))), "")
    person = F.concat(F.substring_index(value, " ", 1), F.lit(" "), F.initcap(name))
    return F.when(kind == "mail", mail).when(kind == "phone", phone).when(kind == "card", card).when(kind == "address", octets).when(kind == "token", token).otherwise(person)


def assign_surrogates(values: DataFrame, secret: str, most_attempts: int = 40) -> DataFrame:
    """Give every different (kind, value) a surrogate of its own that is no real value either.

    Candidates that clash are drawn again. Raises an error if values are still
    open after ``most_attempts`` draws, which means their format has too few forms.
    """
    values = kept(values.select("kind", "value").distinct(), "surrogates", "values")
    real = values.select("kind", F.col("value").alias("surrogate"))
    open_, done = values, None
    for attempt in range(most_attempts):
        drawn = open_.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", _candidate(secret)).drop("attempt")
        taken = real if done is None else real.union(done.select("kind", "surrogate"))
        first = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        won = kept(first.select("kind", "value", "surrogate"), "surrogates", "assigned")
        done = won if done is None else done.union(won)
        open_ = kept(open_.join(won, ["kind", "value"], "left_anti"), "surrogates", "open")
        if open_.isEmpty():
            return done
    raise ValueError("some values have no free surrogate left in their format")


def _rendered(secret: str) -> Column:
    """The surrogate written the way the mention was: same separators, brackets, title and number of names."""
    mention, value = F.col("mention"), F.col("surrogate")
    count = F.char_length(_only(mention, r"\D"))
    offset = F.char_length(value) - count  # a phone number without its country code

    def digit(c: Column, i: Column) -> Column:
        before = F.char_length(_only(F.substring(mention, F.lit(1), i), r"\D"))
        return F.when(c.rlike(r"^\d$"), F.substring(value, before + offset + 1, F.lit(1))).otherwise(c)

    numbers = F.array_join(F.transform(F.split(mention, ""), digit), "")
    words = F.split(mention, " ")
    female = F.regexp_replace(words[0], r"\.$", "").isin(*FEMALE_TITLES)
    pick = _hex_digit(F.sha2(F.concat_ws("\x00", F.lit(secret), words[1]), 256), F.lit(1)) % 8 + 1
    given = F.lit(None).cast("string")
    for (script, gender), names in GIVEN_NAMES.items():
        given = F.when((_script(mention) == script) & (female if gender == "female" else ~female), F.element_at(F.lit(list(names)), pick)).otherwise(given)
    person = F.concat_ws(" ", words[0], F.when(F.size(words) > 2, given), F.substring_index(value, " ", -1))
    return F.when(F.col("kind").isin("phone", "card"), numbers).when(F.col("kind") == "person", person).otherwise(value)


def replace_private(docs: DataFrame, secret: str, text: str = "text", count: str | None = None) -> DataFrame:
    """The same rows with personal data in ``text`` replaced; ``count`` names an extra column for how many mentions were.

    All other columns stay as they are, and so do texts without personal data,
    null ones among them. Repeated rows stay repeated.
    """
    names = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names if c != text]).alias("row"), F.col(text).alias("text"))
    found = row.withColumn("mentions", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    # Texts with mentions are few: only these are cut into pieces, joined and put together again.
    cut = found.where(F.size("mentions") > 0).withColumn("number", F.monotonically_increasing_id()).select(
        "number", "row", F.posexplode(F.arrays_zip(F.split("text", ANY, -1).alias("gap"), F.col("mentions").alias("mention"))))
    pieces = kept(cut.select("number", "pos", F.when(F.col("pos") == 0, F.col("row")).alias("row"), F.col("col.gap").alias("gap"), F.col("col.mention").alias("mention")), "surrogates", "pieces")
    known = kept(recognised(pieces.select("mention").where("mention is not null").distinct()), "surrogates", "mentions")
    new = known.join(assign_surrogates(known, secret), ["kind", "value"]).select("mention", _rendered(secret).alias("new"))
    put = pieces.join(new, "mention", "left").groupBy("number").agg(
        F.first("row", ignorenulls=True).alias("row"), F.count("new").alias("count"),
        F.sort_array(F.collect_list(F.struct("pos", F.concat("gap", F.coalesce("new", "mention", F.lit(""))).alias("piece")))).alias("pieces"))
    changed = put.select("row", F.array_join("pieces.piece", "").alias("text"), "count")
    untouched = found.where(F.coalesce(F.size("mentions"), F.lit(-1)) <= 0).select("row", "text", F.lit(0).cast("long").alias("count"))
    columns = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in names]
    return untouched.union(changed).select(*columns, *([F.col("count").alias(count)] if count else []))


def surrogate_texts(spark: SparkSession, data_dir: str, secret: str = "change me") -> DataFrame:
    """Every document's text with personal data replaced, and how many mentions were."""
    return replace_private(table(spark, data_dir, "documents").select("doc_id", text_or_empty().alias("text")), secret, count="n_replaced")
