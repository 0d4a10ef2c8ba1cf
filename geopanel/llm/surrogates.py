"""Personal data and secrets replaced by made-up ones of the same kind.

Mentions are found by pattern.  Each entity behind them, such as a phone
number in whatever notation, gets one surrogate for the whole corpus, drawn
from a keyed hash: the same person stays the same person, and nobody without
the key can tell who it was.  Surrogates keep the type and the format, and
names keep gender and script.  Draws that meet another surrogate or a real
entity are repeated until all are distinct.  What is stored on the way is
encrypted with the key, which itself is data to the plans and never part of
them.

A person is found by a title before one or two names.  Both names are then
replaced wherever they stand alone in the same document, also where the word
means something else, such as the month after a Mr. May.  Not found are people
who have no title anywhere in the document, titles that aren't listed below,
names in capitals or in scripts without them, and names after the second.
Numbers of a card's length count as cards only if their check digit is right,
and so do the surrogates of cards.

All of it is column expressions and joins.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.staging import documents, staged

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
NAME = r"\p{Lu}(?:(?!'s\b)[\p{L}'-])*\p{Ll}"
# Phone numbers with a country code, with an area code in brackets, in groups of 3, 3 and 4 digits, and after a 0.
PHONES = [
    r"(?<!\w)\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\w+])(?:1[ .-]?)?\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d|[.-]\d)",
    r"(?<![\w+]|\d[.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d|[.-]\d)",
    # At least nine digits with one kind of gap, so that dates stay.
    r"(?<![\w+]|\d[.-])(?=0(?:[ ./-]?\d){8,11}(?!\d))0\d{1,4}(?<gap>[ ./-])\d{2,8}(?:\k<gap>\d{2,4}){0,4}(?!\d|[./-]\d)",
]
# What to replace, by kind; the first kind that matches a place wins.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"""(?i:\b(?:token|password|passwd|secret|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)[A-Za-z0-9_/+-]{8,}""",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": "|".join(PHONES),
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "man": rf"\b(?:{MALE_TITLES})\.? {NAME}(?: {NAME})?",
    "woman": rf"\b(?:{FEMALE_TITLES})\.? {NAME}(?: {NAME})?",
}
ANY = "|".join(PATTERNS.values())
# What stands before the private part of a mention and stays.
LEADS = {
    "secret": r"""^.*?[=:]\s*["']?""",
    "key": "^AKIA",
    "phone": r"^(?:\+(?:\d{1,3}(?=[ .(-]))?|1(?=[ .(-])|\(?0)",
    "man": rf"^(?:{MALE_TITLES})\.? ",
    "woman": rf"^(?:{FEMALE_TITLES})\.? ",
}
DIGITS_ONLY = ["phone", "social", "card"]
NAMES = ["man", "woman", "family"]
# Draws for one entity before there must be too few surrogates of its kind.
MOST_ATTEMPTS = 100
HEX = "0123456789abcdef"
LATIN = ["ba", "de", "fi", "go", "hu", "ja", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "va", "ze"]
CYRILLIC = ["ба", "де", "фи", "го", "ху", "жа", "ке", "ли", "мо", "ну", "па", "ре", "си", "то", "ва", "зе"]


def _by_kind(choices: dict[str, Column], otherwise: Column) -> Column:
    for kind, value in reversed(choices.items()):
        otherwise = F.when(F.col("kind") == kind, value).otherwise(otherwise)
    return otherwise


def _sealed(df: DataFrame, name: str, key: Column) -> DataFrame:
    """``df`` staged with every row encrypted, so that the files tell nothing without the key."""
    secret = F.unhex(F.substring(F.sha2(key, 256), 1, 32))
    rows = staged(df.select(F.aes_encrypt(F.to_json(F.struct(*df.columns)).cast("binary"), secret).alias("row")), name)
    return rows.select(F.from_json(F.aes_decrypt("row", secret).cast("string"), df.schema).alias("row")).select("row.*")


def _digit_sum(digits: str) -> str:
    """SQL for the sum of a card's digits in which every second one from the right is doubled; valid ones end in 0."""
    return f"""aggregate(transform(split(reverse({digits}), ''), (digit, at) ->
        cast(digit AS int) * (at % 2 + 1) - IF(at % 2 = 1 AND digit > '4', 9, 0)), 0, (total, n) -> total + n)"""


def _parts(mentions: DataFrame) -> DataFrame:
    """The private parts of each mention: place, lead, body, kind and entity.  Numbers that are no cards have none."""
    valid = {"card": F.expr(_digit_sum(r"regexp_replace(mention, '[^0-9]', '')") + " % 10 = 0")}
    kind = F.coalesce(*[F.when(F.col("mention").rlike(f"^(?:{p})$") & valid.get(k, F.lit(True)), k) for k, p in PATTERNS.items()])
    lead = _by_kind({k: F.regexp_extract("mention", p, 0) for k, p in LEADS.items()}, F.lit(""))
    body = F.expr("substring(mention, length(lead) + 1)")
    names = F.split("body", " ")
    own = F.struct(F.lit(0).alias("place"), "lead", "body", "kind")
    family = F.struct(
        (F.size(names) - 1).alias("place"), F.when(F.size(names) > 1, " ").otherwise(F.col("lead")).alias("lead"),
        F.element_at(names, -1).alias("body"), F.lit("family").alias("kind"),
    )
    given = F.struct(F.lit(0).alias("place"), "lead", names[0].alias("body"), "kind")
    person = F.when(F.size(names) > 1, F.array(given, family)).otherwise(F.array(family))
    entity = F.when(F.col("kind").isin(DIGITS_ONLY), F.regexp_replace("body", r"\D", "")).when(
        F.col("kind").isin("email", "man", "woman", "family"), F.lower("body")
    ).otherwise(F.col("body"))
    return (
        mentions.withColumn("kind", kind).where("kind IS NOT NULL").withColumn("lead", lead).withColumn("body", body)
        .select("mention", F.explode(F.when(F.col("kind").isin("man", "woman"), person).otherwise(F.array(own))).alias("part"))
        .select("mention", "part.*").withColumn("entity", entity)
    )


def _shaped(text: str) -> str:
    """SQL for ``text`` with each letter and digit replaced by one of its class, as ``digest`` says."""
    return f"""array_join(transform(split({text}, ''), (char, at) -> CASE
        WHEN char RLIKE '[0-9]' THEN translate(substring(digest, at % 128 + 1, 1), 'abcdef', '135792')
        WHEN char RLIKE '[A-Z]' THEN upper(substring(letters, at % 128 + 1, 1))
        WHEN char RLIKE '[a-z]' THEN substring(letters, at % 128 + 1, 1)
        ELSE char END), '')"""


def _name(syllables: list[str], endings: dict[str, str]) -> str:
    """SQL for a made-up name; its ending tells given names of men and women and family names apart."""
    ending = " ".join(f"WHEN '{kind}' THEN '{end}'" for kind, end in endings.items())
    return f"""initcap(concat(array_join(transform(sequence(1, 3 + least(attempt, 100)), at ->
        element_at(array({", ".join(map(repr, syllables))}), instr('{HEX}', substring(digest, at, 1)))), ''),
        CASE kind {ending} END))"""


def _drawn() -> Column:
    """The surrogate of ``entity``; later attempts are longer where short ones may all be taken."""
    byte = "conv(substring(digest, {}, 2), 16, 10)".format
    return F.expr(f"""CASE
        WHEN kind = 'email' THEN concat({_shaped("substring_index(entity, '@', 1)")}, substring(letters, 100, attempt),
            '@example.', element_at(array('com', 'net', 'org'), cast({byte(1)} AS int) % 3 + 1))
        WHEN kind = 'address' THEN concat_ws('.', IF(attempt < 4, 10, 224 + {byte(7)} % 32), {byte(1)}, {byte(3)}, {byte(5)})
        WHEN kind = 'card' THEN transform(array(substring({_shaped("entity")}, 2)), rest ->
            concat(rest, (10 - {_digit_sum("concat(rest, '0')")} % 10) % 10))[0]
        WHEN kind = 'secret' AND entity RLIKE '^[0-9a-f]+$'
            THEN substring(repeat(digest, cast(length(entity) / 128 AS int) + 1), 1, length(entity))
        WHEN kind IN ('man', 'woman', 'family') THEN CASE
            WHEN entity RLIKE '[а-яё]' THEN {_name(CYRILLIC, {"man": "н", "woman": "на", "family": "ко"})}
            ELSE {_name(LATIN, {"man": "n", "woman": "na", "family": "ck"})} END
        ELSE {_shaped("entity")} END""")


def _draw(entities: DataFrame, key: Column) -> DataFrame:
    digest = F.sha2(F.concat_ws("|", key, "kind", F.col("attempt").cast("string"), "entity"), 512)
    return (
        entities.withColumn("digest", digest).withColumn("letters", F.translate("digest", HEX, "bcdfghklmnprstvz"))
        .select("kind", "entity", "attempt", _drawn().alias("surrogate"))
    )


def draw_surrogates(entities: DataFrame, key: Column) -> DataFrame:
    """Columns kind, entity and surrogate for distinct (kind, entity) rows.

    Within a kind no surrogate serves two entities, and none is itself a real
    entity; names of all kinds are compared, whatever their case.  Of entities that
    meet, the one drawn in fewer attempts keeps its surrogate and the others
    draw again.  It is an error if an entity finds no free surrogate, as when
    there are more addresses than made-up ones.
    """
    is_name = F.col("kind").isin(NAMES)
    pool = F.when(is_name, "name").otherwise(F.col("kind")).alias("pool")
    real = entities.select(pool, F.col("entity").alias("meant"), F.lit(True).alias("real")).distinct()
    drawn = _sealed(_draw(entities.withColumn("attempt", F.lit(0)), key), "surrogates", key)
    for _ in range(MOST_ATTEMPTS):
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("first"))
        meant = F.when(is_name | (F.col("kind") == "email"), F.lower("surrogate")).otherwise(F.col("surrogate"))
        checked = drawn.join(first, ["kind", "surrogate"]).withColumns({"pool": pool, "meant": meant}).join(real, ["pool", "meant"], "left")
        again = F.coalesce("real", F.lit(False)) | (F.col("first.entity") != F.col("entity"))
        checked = _sealed(checked.select("kind", "entity", "attempt", "surrogate", again.alias("again")), "surrogates", key)
        if checked.where("again").isEmpty():
            return checked.select("kind", "entity", "surrogate")
        redrawn = _draw(checked.where("again").withColumn("attempt", F.col("attempt") + 1), key)
        drawn = _sealed(checked.where("NOT again").drop("again").unionByName(redrawn), "surrogates", key)
    raise ValueError("too few surrogates for all entities")


def _replacements(mentions: DataFrame, key: Column) -> DataFrame:
    """What each distinct mention is replaced by, and the names in it; digits keep the mention's own notation."""
    parts = _sealed(_parts(mentions), "mention-parts", key)
    surrogates = draw_surrogates(parts.select("kind", "entity").distinct(), key)
    noted = F.expr(r"""CASE WHEN kind IN ('phone', 'social', 'card') THEN array_join(transform(split(body, ''),
        (char, at) -> CASE WHEN char RLIKE '[0-9]'
            THEN substring(surrogate, length(regexp_replace(substring(body, 1, at + 1), '[^0-9]', '')), 1)
            ELSE char END), '') ELSE surrogate END""")
    name = F.struct(F.col("body").alias("name"), (F.col("kind") != "family").alias("given"), noted.alias("surrogate"))
    return (
        parts.join(surrogates, ["kind", "entity"])
        .groupBy("mention")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", F.concat("lead", noted).alias("text")))).alias("parts"),
            F.collect_list(F.when(F.col("kind").isin(NAMES), name)).alias("names"),
        )
        .select("mention", F.array_join("parts.text", "").alias("replacement"), "names")
    )


def _replaced(plain: Column, pattern: Column, by: Column) -> Column:
    """The pieces of ``plain``, with each match of ``pattern`` replaced by its entry in the map ``by``."""
    return F.flatten(F.zip_with(
        F.split(plain, pattern, -1), F.regexp_extract_all(plain, pattern, F.lit(0)),
        lambda kept, match: F.array(kept, F.coalesce(by[match], F.lit(""))),
    ))


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every private mention in ``text`` replaced, and ``n_replaced`` after the other columns.

    The same ``key`` gives the same surrogates in every run, as long as the
    same entities meet.  Keep it secret.  All rows and columns stay, in any
    number; null and empty texts stay as they are.  A column named
    ``n_replaced`` is overwritten.
    """
    key_column = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    mentions = docs.select("doc_id", F.explode(F.array_distinct(found)).alias("mention")).distinct()
    seen = _sealed(mentions, "private-mentions", key_column)
    replaced = _sealed(_replacements(seen.select("mention").distinct(), key_column), "replacements", key_column)
    by_doc = (
        seen.join(replaced, "mention").groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("mention", "replacement"))).alias("replacements"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
        )
        # A name that is both a family name and a given name counts as the former.
        .withColumn("names", F.expr("filter(names, (x, i) -> i = 0 OR names[greatest(i - 1, 0)].name != x.name)"))
        .withColumn("alone", F.when(F.size("names") > 0, F.concat(
            F.lit(r"(?<![\p{L}\p{N}_])(?:"), F.array_join(F.reverse("names.name"), "|"), F.lit(r")(?![\p{L}\p{N}_])")
        )))
        .withColumn("names", F.expr("map_from_entries(transform(names, x -> struct(x.name, x.surrogate)))"))
    )
    # The row is kept whole, so that its own column names can't clash with those used here.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    joined = rows.join(by_doc, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
    private = F.when(F.col("replacements").isNotNull(), found)
    between = F.split("text", ANY, -1)
    bare = F.when(F.col("alone").isNotNull(), F.aggregate(
        between, F.lit(0), lambda n, plain: n + F.regexp_count(plain, F.col("alone"))
    ))
    between = F.when(F.col("alone").isNull(), between).otherwise(
        F.transform(between, lambda plain: F.array_join(_replaced(plain, F.col("alone"), F.col("names")), ""))
    )
    text = F.array_join(
        F.flatten(F.zip_with(
            between, private, lambda plain, mention: F.array(plain, F.coalesce(F.col("replacements")[mention], mention, F.lit("")))
        )), "",
    )
    columns = [
        F.when(F.col("replacements").isNull(), F.col("text")).otherwise(text).alias("text") if name == "text"
        else F.col("row")[name].alias(name)
        for name in docs.columns if name != "n_replaced"
    ]
    replaced_count = F.size(F.filter(private, lambda mention: F.map_contains_key("replacements", mention)))
    return joined.select(*columns, (F.when(private.isNull(), 0).otherwise(replaced_count) + F.coalesce(bare, F.lit(0))).cast("long").alias("n_replaced"))


def surrogate_key() -> str:
    """The key in the environment variable SURROGATE_KEY, or else a fresh one for this run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def pseudonymise(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return replace_private(documents(spark, data_dir), key or surrogate_key()).select("doc_id", "text", "n_replaced")
