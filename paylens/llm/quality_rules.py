"""Line-first cleaning: lines that fail a rule go, then documents that lost too much text.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.texts import read_table

SPACES = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"[|>]"
SHOUTING = r"[\p{Lu}!]"
#: Legal and cookie notices (English, French, German, Spanish) wherever they stand in a line of notice length.
NOTICE = r"(?iu)\b(?:" + "|".join([
    r"all rights reserved|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados",
    r"(?:we|(?:this|our) (?:web)?site) uses? cookies|(?:accept|reject|manage) (?:all )?cookies|cookie (?:policy|settings|preferences)",
    r"(?:nous utilisons|ce site utilise) des cookies|(?:accepter|refuser|gérer) (?:tous )?les cookies|politique (?:de|relative aux) cookies",
    r"(?:wir verwenden|diese (?:website|webseite|seite) verwendet) cookies|(?:alle )?cookies (?:akzeptieren|ablehnen)|cookie-(?:richtlinie|einstellungen)",
    r"(?:utilizamos|usamos|este sitio (?:web )?(?:utiliza|usa)) cookies|(?:aceptar|rechazar) (?:todas )?las cookies|política de cookies",
]) + r")\b"
#: Lines that only ask to subscribe or lead to another page.
PROMPT = r"(?iu)^[^\p{L}]*(?:" + "|".join([
    r"(?:subscribe|sign up)(?: now| today| here| (?:to|for) (?:our|the|my) [^.!?]*)?|read (?:more|on)|continue reading|learn more|click here[^.!?]*",
    r"(?:abonnez|inscrivez)-vous(?: à (?:notre|la) [^.!?]*)?|lire (?:la suite|plus)|en savoir plus|cliquez ici[^.!?]*",
    r"(?:(?:jetzt )?(?:unseren |den )?newsletter (?:abonnieren|bestellen))|jetzt abonnieren|weiterlesen|mehr (?:lesen|erfahren)|hier klicken[^.!?]*",
    r"suscríbete(?: a (?:nuestro|nuestra|la|el) [^.!?]*)?|suscribirse|leer más|seguir leyendo|más información|haz clic aquí[^.!?]*",
    r"privacy policy|terms (?:of (?:use|service)|and conditions)|mentions légales|politique de confidentialité|impressum|datenschutz(?:erklärung)?",
    r"aviso legal|política de privacidad|términos y condiciones",
]) + r")[^\p{L}]*$"

MIN_WORDS = 50
#: Percent of a document's words that may stand in repeated three-word windows.
MAX_REPEATED = 50
#: Punctuation rule: a line fails if more than this share of its characters are symbols.
MAX_SYMBOLS = 0.1
#: Navigation rule: a line fails with more menu separators than this share of its characters.
MAX_SEPARATORS = 0.04
#: Boilerplate rule: longer lines are running text, even where they hold a notice's words.
MAX_NOTICE = 300
#: Capitals rule: a line fails if more than this share of its characters are capitals or exclamation marks.
MAX_SHOUTED = 0.5
#: A document is rejected if it loses more than this share of its characters with its lines.
MAX_LOST = 0.4


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _is_clean(line: Column) -> Column:
    size = F.length(line)
    return (
        (F.regexp_count(line, F.lit(SYMBOLS)) <= size * MAX_SYMBOLS)
        & (F.regexp_count(line, F.lit(SEPARATORS)) <= size * MAX_SEPARATORS)
        & (F.regexp_count(line, F.lit(SHOUTING)) <= size * MAX_SHOUTED)
        & ~((size <= MAX_NOTICE) & (line.rlike(PROMPT) | line.rlike(NOTICE)))
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with its measures, its ``cleaned`` text and the verdict ``kept``.

    A line that repeats an earlier line of its document, or fails the
    punctuation, navigation, capitals or boilerplate rule, is removed. A document is
    rejected if it loses too much text that way, has too few words, or
    mostly repeats itself. Null and empty texts have no words and are
    rejected. Repeated three-word windows are found by their 64-bit hashes,
    sorted with their places so that equal ones are neighbours.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _words(text).alias("words"), F.split(text, "\n").alias("lines"))
    rows = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("lines", lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]")).alias("lines"),
    )
    window = F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("i")),
    )
    rows = rows.select(
        "doc", "n_words", "word_chars", "lines", F.array_distinct("lines").alias("distinct"), F.sort_array(window).alias("w")
    )
    twice = F.filter("w", lambda w, i: (w.h == F.get("w", i + 1).h) | (w.h == F.get("w", i - 1).h))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w.i, w.i + 1, w.i + 2))))
    rows = rows.select(
        "doc",
        "n_words",
        "word_chars",
        F.regexp_count(F.coalesce("doc.text", F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("distinct")).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.length(F.array_join("lines", "\n")).alias("chars"),
        F.array_join(F.filter("distinct", _is_clean), "\n").alias("cleaned"),
    )
    # One row out of an array of one: a later filter on the verdict then stays behind the measures,
    # and doesn't repeat their work inside its own condition.
    measured = F.struct(*[c for c in rows.columns if c != "doc"])
    rows = rows.select("doc", F.explode(F.array(measured)).alias("m")).select("doc", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    lost = F.col("chars") - F.length("cleaned") > F.col("chars") * MAX_LOST
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost).drop("chars")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents kept, without the lines that failed; ``n_chars`` follows where there is one."""
    kept = judge_documents(docs).filter("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return kept.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures, whether it fails on them alone, and whether it is kept."""
    judged = judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(F.col("doc.doc_id").alias("doc_id"), *[c for c in judged.columns if c not in ("doc", "cleaned")])
