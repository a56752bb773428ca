"""Secrets in texts: passwords that are assigned, access keys, and random strings.

Plain patterns find values assigned to a telling name, access keys and long hexadecimal
numbers. What they miss, such as a key pasted without its name, shows by its characters:
each follows the one before it as by chance, while in names, paths and dates they follow
as in words and numbers. Two Markov models of characters, one of random strings and one
of ordinary identifiers, give every long run of key characters a likelihood, and the
ratio of the two decides. The models learn from labelled strings only, so what counts as
a secret in one text doesn't depend on the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: A telling name with its assignment, and the shortest value that counts.
NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
SHORTEST_VALUE = 6
#: Characters that keys are made of.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9+/_=-])"
#: What each kind looks like. Possessive repeats keep every search linear in the text. Runs
#: without a digit are words, UUIDs are names, and longer runs than these are encoded files.
PATTERNS = {
    "assign": NAME + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    "random": rf"(?<![A-Za-z0-9+/_=-])(?!{UUID})(?=[A-Za-z+/_=-]{{0,256}}+[0-9])[A-Za-z0-9+/_=-]{{20,256}}+(?![A-Za-z0-9+/_=-])",
}
SPANS = "array<struct<start: int, kind: int, end: int>>"
#: Part of the ordinary identifiers kept aside that may pass for random ones.
FALSE_ALARMS = 0.001
#: Words that names in programs, addresses and files are put together from, in four languages.
WORDS = (
    "access account address array asset author batch book branch button cache camera change channel "
    "check child class client cloud code color config content copy count create current daily data default delete device display "
    "document download edit email error event example factory field file filter final folder format frame game general get "
    "group handler head height history home house http image index input item java job key label layout left length "
    "level list local main map market max memory menu message model month move music my name network new next node "
    "number object old open option order owner page part path photo player point price print product project proxy public query queue "
    "quick read record report request response result review right row sample search section server service set shop show size "
    "sort source start state story string summer system table target test text theme time title token tool train type "
    "unit update user utility value version video view water week width wiki window work world wrapper xml year yellow young "
    "zero zone adresse anzeige benutzer datei einstellung fehler kunde nachricht rechnung strasse zeitung bonjour commande courriel "
    "fichier journal livraison utilisateur voiture archivo ciudad cuenta mensaje noticias pedido tienda usuario"
).split()


@dataclass(frozen=True)
class StringModels:
    """How much likelier each pair of characters is in random strings than in ordinary ones.

    ``ratios`` holds the log-likelihood ratio of each character after each other, and first
    of each first character, in thousandths. A string is random from ``threshold`` on.
    """

    ratios: tuple[int, ...]
    threshold: int

    def evidence(self, string: Column) -> Column:
        """The log-likelihood ratio of a string of ``ALPHABET``, in thousandths."""
        ratios = F.split(F.lit(",".join(map(str, self.ratios))), ",").cast("array<int>")
        start = F.struct(F.lit(0).alias("last"), F.lit(0).alias("sum"))

        def step(done: Column, character: Column) -> Column:
            place = F.instr(F.lit(ALPHABET), character)
            ratio = F.get(ratios, done["last"] * len(ALPHABET) + place - 1)
            return F.struct(place.alias("last"), (done["sum"] + ratio).alias("sum"))

        return F.aggregate(F.split(string, ""), start, step, lambda done: done["sum"])


def labelled_strings(spark: SparkSession, number: int = 4000) -> DataFrame:
    """``(string, secret)``: made-up keys in several encodings, and as many ordinary identifiers.

    Keys are cut from digests; identifiers join words in the ways that programs, addresses
    and files do, some with a number or date. The same ``number`` gives the same strings.
    """

    def pick(values: list[str], *salt) -> Column:
        return F.element_at(F.split(F.lit(" ".join(values)), " "), F.pmod(F.xxhash64("id", *salt), F.lit(len(values))).cast("int") + 1)

    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.base64(F.unhex(digest))
    keys = F.array(
        digest, F.upper(digest), base64, F.translate(base64, "+/=", "-_"), F.translate(base64, "+/=", ""), F.upper(F.translate(base64, "+/=", ""))
    )
    length = (20 + F.pmod(F.xxhash64("id"), F.lit(45))).cast("int")
    key = F.left(F.get(keys, (F.col("id") % 6).cast("int")), length)

    words = F.transform(F.sequence(F.lit(1), (2 + F.col("id") % 4).cast("int")), lambda i: pick(WORDS, i))
    capital = F.transform(words, F.initcap)
    number_of = F.pmod(F.xxhash64("id", F.lit("number")), F.pow(F.lit(10), 1 + F.col("id") % 9).cast("long")).cast("string")
    date = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.xxhash64("id", F.lit("date")), F.lit(12000)).cast("int")).cast("string")
    names = F.array(
        F.array_join(words, "_"), F.array_join(words, "-"), F.array_join(capital, ""), F.concat(F.get(words, 0), F.array_join(capital, "")),
        F.upper(F.array_join(words, "_")), F.concat(F.lit("/"), F.array_join(words, "/")), F.array_join(words, ""), F.lit(""),
        F.array_join(capital, "_"), F.concat(F.lit("/"), F.get(words, 0), F.lit("/"), F.array_join(capital, "_")), F.array_join(capital, "-"),
    )
    ends = F.array(F.lit(""), number_of, F.concat(F.lit("-"), date), F.concat(F.lit("_"), number_of), F.concat(F.lit("/"), F.translate(date, "-", "/")))
    name = F.concat(F.get(names, (F.col("id") % 11).cast("int")), F.get(ends, F.pmod(F.xxhash64("id", F.lit("end")), F.lit(5)).cast("int")))
    ids = spark.range(number)
    return ids.select(key.alias("string"), F.lit(1).alias("secret")).union(ids.select(name, F.lit(0)))


def fit(labelled: DataFrame) -> StringModels:
    """Learn both models from ``labelled`` strings (string, secret 0/1).

    Three quarters of the strings give counts. The others set the threshold, which at most
    ``FALSE_ALARMS`` of the ordinary ones reach. Null strings and labels are passed over, and
    so are characters outside ``ALPHABET``. Without labelled strings nothing is random.
    """
    clean = labelled.select(F.regexp_replace("string", "[^A-Za-z0-9+/_=-]", "").alias("string"), "secret").where("string != '' and secret in (0, 1)")
    aside = F.pmod(F.xxhash64("string"), F.lit(4)) == 0
    place = F.transform(F.split("string", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(0)), place).alias("last"), place.alias("next"))
    counts = clean.where(~aside).select("secret", F.inline(pairs)).where("next is not null").groupBy("last", "next").agg(
        *(F.count(F.when(F.col("secret") == c, 1)).alias(f"times{c}") for c in (0, 1))
    )
    size = len(ALPHABET)
    all_after = Window.partitionBy("last")
    likely = [(F.col(f"times{c}") + 0.5) / (F.sum(f"times{c}").over(all_after) + 0.5 * size) for c in (0, 1)]
    ratio = F.round(1000 * F.ln(likely[1] / likely[0])).cast("int")
    # At most size * (size + 1) rows, however many strings there are.
    found = {(r["last"], r["next"] - 1): r["ratio"] for r in counts.select("last", "next", ratio.alias("ratio")).collect()}
    ratios = tuple(found.get((last, following), 0) for last in range(size + 1) for following in range(size))
    evidence = StringModels(ratios, 0).evidence(F.col("string"))
    ordinary = clean.where(aside & (F.col("secret") == 0)).agg(F.percentile(evidence, F.lit(1 - FALSE_ALARMS)).alias("most")).first()["most"]
    return StringModels(ratios, max(1, int(ordinary or 0) + 1))


def secret_spans(documents: DataFrame, models: StringModels) -> DataFrame:
    """``documents`` as one struct column ``row``, with their ``plain`` and ``spans``.

    Both are arrays of ``(start, kind, end)`` in that order, in characters from 0 with the
    end left out, ``kind`` being its place in ``KINDS``. ``plain`` is what the plain patterns
    find, which may overlap; ``spans`` has the random strings outside them too. Null and empty
    texts have none. Rows are judged one by one, so repeated ones get the same spans.
    """
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    rows = documents.select(F.struct("*").alias("row"))
    parts = {}
    for kind, pattern in PATTERNS.items():
        hinted = text.rlike(pattern)
        parts[f"{kind}_found"] = F.when(hinted, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        parts[f"{kind}_between"] = F.when(hinted, F.split(text, pattern))
    cut = rows.select("row", *(column.alias(name) for name, column in parts.items()))
    passes = {
        "assign": lambda match: F.length(F.regexp_replace(match, "^" + NAME, "")) >= SHORTEST_VALUE,
        "random": lambda match: models.evidence(match) >= models.threshold,
    }
    spans = {kind: _places(kind, passes.get(kind, lambda match: F.lit(True))) for kind in KINDS}
    plain = F.array_sort(F.concat(*(spans[kind] for kind in KINDS[:-1])))
    found = cut.select("row", plain.alias("plain"), spans["random"].alias("random"))
    return found.select("row", "plain", F.when(F.size("random") == 0, F.col("plain")).otherwise(_joined()).alias("spans"))


def _joined() -> Column:
    """The plain spans and those random ones that overlap none of them, in one pass by start."""
    nothing, random = F.array().cast(SPANS), KINDS.index("random")
    # A random span waits until the next plain one is known to begin after it.
    start = F.struct(F.lit(0).alias("end"), nothing.alias("spans"), nothing.alias("waiting"))

    def add(done: Column, span: Column) -> Column:
        free = F.concat(done["spans"], F.filter(done["waiting"], lambda w: (span["kind"] == random) | (w["end"] <= span["start"])))
        waiting = F.when((span["kind"] == random) & (done["end"] <= span["start"]), F.array(span)).otherwise(nothing)
        plain = span["kind"] != random
        return F.struct(
            F.when(plain, F.greatest(done["end"], span["end"])).otherwise(done["end"]).alias("end"),
            F.when(plain, F.array_append(free, span)).otherwise(free).alias("spans"),
            waiting.alias("waiting"),
        )

    return F.aggregate(F.array_sort(F.concat("plain", "random")), start, add, lambda done: F.concat(done["spans"], done["waiting"]))


def _places(kind: str, passes) -> Column:
    """Places of those matches of a kind that pass, from what lies between the matches."""
    found, between = F.col(f"{kind}_found"), F.col(f"{kind}_between")
    steps = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + F.length(step["before"])
        end = begin + F.length(step["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        spans = F.when(passes(step["match"]), F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, start, add, lambda done: done["spans"])).otherwise(F.array().cast(SPANS))
