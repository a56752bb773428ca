"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Generators propose spans generously and overlapping. The first of each kind is a
plain pattern whose matches are checked by a rule (card numbers by their check digit,
for instance); what passes is personal data. Others propose what that pattern
misses, such as one of two card numbers in a row, or a phone number without its
country. These must pass the rule too, and boosted trees judge them by format and
context, which tells a phone number from an order number with the same digits. The
trees learn from labelled examples only, and a threshold that is calibrated on examples
kept aside decides. So a text's spans depend on nothing but the text, and one pass finds them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce
from zlib import crc32

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Part of the accepted examples kept aside that must be right.
PRECISION = 0.95
#: The features of a span and how many values each has.
FEATURES = {"kind": 4, "digits": 32, "separators": 16, "groups": 8, "lead": 3, "before": 4, "after": 4, "named": 3}
#: Words ahead of a span that name it as a person's, or as the number of a thing.
OF_PERSONS = (
    "appel\\p{L}*|call|cell|contact\\p{L}*|fax|fon|handy|ll[aá]m\\p{L}*|mobil\\p{L}*|m[oó]vil|phone|portable|ruf\\p{L}*|sms|"
    "tel|telefon\\p{L}*|telephone|t[eé]l[eé]\\p{L}*|text|whatsapp"
)
OF_THINGS = (
    "account|art|article|artikel\\p{L}*|art[ií]culo|batch|bestell\\p{L}*|case|commande|factura|facture|id|invoice|isbn|item|"
    "model|order|part|pedido|product\\p{L}*|rechnung\\p{L}*|ref|reference|r[eé]f[eé]ren\\p{L}*|serial|serie\\p{L}*|sku|ticket|tracking|version"
)


@dataclass(frozen=True)
class Generator:
    """Proposes the matches of ``pattern`` in texts that ``hint`` matches too."""

    kind: str
    pattern: str
    hint: str


#: Atomic groups and look-behinds keep each search linear in the text; matches are as without them.
PLAIN = (
    Generator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Generator("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    Generator("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}"),
    Generator("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
)
WIDER = (
    Generator("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])", r"[0-9]{13}"),
    Generator("card", r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", r"[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}"),
    Generator("phone", r"(?<![0-9+.-])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", r"[0-9]{3}[ .-][0-9]{4}"),
    Generator(  # national numbers: 030 1234567, 01 23 45 67 89, 612 34 56 78, 612 345 678, 91 234 56 78
        "phone",
        r"(?<![0-9+.,/-])(?<![0-9][ )])(?:\(0[0-9]{1,4}\) ?[0-9]{2,8}(?:[ -][0-9]{2,5}){0,3}|0[0-9]{1,4}[ /-][0-9]{3,8}(?:[ -][0-9]{2,5}){0,3}"
        r"|0[1-9](?:[ .-][0-9]{2}){4}|[6-9][0-9]{2}(?:(?:[ .-][0-9]{2}){3}|(?:[ .-][0-9]{3}){2})|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2})"
        r"(?![ .,/-]?[0-9])",
        r"[0-9]{2}\)?[ ./-]?[0-9]{2}(?:[ .-]?[0-9]){4}",
    ),
    Generator(  # 0049 30 1234567, and digits without a gap, which only words ahead can tell
        "phone",
        r"(?<![0-9A-Za-z+.,/_-])(?<![0-9][ )])(?:00[1-9][0-9]{0,2}(?:[ /-](?:\([0-9]{1,5}\)|[0-9]{1,8})){1,5}|[0-9]{9,12})(?![ .,/_-]?[0-9])(?![A-Za-z_])",
        r"[0-9]{9}|00[1-9][0-9]{0,2}[ /-]",
    ),
    Generator(  # name (at) example (dot) com, name at example dot com, name@example . com
        "email",
        r"(?iu)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:(?: ?[\[({] ?(?:at|ät|arroba|arobase|@) ?[\])}] ?| ?@ ?)[a-z0-9-]++"
        r"(?:(?: ?[\[({] ?(?:dot|punkt|punto|point|\.) ?[\])}] ?| (?:dot|punkt|punto|point) | \. |\.)[a-z0-9-]++)++"
        r"| (?:at|ät|arroba|arobase) [a-z0-9-]++(?: (?:dot|punkt|punto|point) [a-z0-9-]++)++)",
        r"(?iu)[\[({ ](?:at|ät|arroba|arobase)[\])} ]|@ | @|[\[({] ?@|@[a-z0-9.-]++ ?[\[({. dp]",
    ),
    Generator(  # 10[.]0[.]0[.]25, 2001:db8:0:0:0:0:0:1, 2001:db8::1
        "ip",
        r"(?<![0-9A-Za-z:.])(?:[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\[dot\]|\(dot\))[0-9]{1,3}){3}"
        r"|(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])",
        r"[0-9][\[(](?:\.|dot)[\])][0-9]|[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
    ),
)
#: Last parts of addresses, without those that are common words.
ENDINGS = "com|org|net|edu|gov|info|biz|io|eu|de|fr|es|uk|ch|nl|pt|mx|ar|ca"
#: Made-up examples. These are personal data whatever is ahead, unless that names a thing.
CLEAR = (
    "555-010-1234", "(555) 010-1234", "555 010 1234", "555.010.1234", "030 1234567", "030/1234567", "(030) 1234567", "0171 123 45 67",
    "0171-1234567", "01 23 45 67 89", "01.23.45.67.89", "01-23-45-67-89", "612 34 56 78", "91 234 56 78", "0049 30 1234567", "0033 1 23 45 67 89",
)
#: These are phone numbers only where the text says so.
UNCLEAR = ("612 345 678", "612.345.678", "612-345-678", "2125550101", "030123456", "491711234567")
#: These are personal data everywhere.
ALWAYS = (
    "jo (at) example (dot) com", "jo[at]example.org", "jo at example dot com", "jo@example . net", "jo (at) example.de", "jo arroba example punto es",
    "10[.]0[.]0[.]25", "2001:db8:0:0:0:0:0:1", "2001:db8::1", "4111 1111 1111 1111", "4111111111111111",
)
NEVER = ("stay at home dot then", "is at work point two", "one (at) a (dot) time", "sat@ noon . later", "all at sea dot after")
#: What can surround an example: nothing telling, a person's word, a thing's word, or signs of a longer code.
NEUTRAL = ("{}", "{}.", "and {}, then", "on {} today", "({})", "“{}”")
PERSONS = ("call {}", "tel. {}.", "phone: {}, then", "fax number is {}", "mobile ({})")
THINGS = ("order {}", "part no. {}.", "invoice {}, then", "ref: {}", "item number is {}")
CODES = ("x{}", "{}x", "/{}", "={}", "#{}", "_{}", "{}_1", "{}/x")
EMPTY = "array<struct<kind: int, start: int, end: int, code: int>>"


def personal_spans(documents: DataFrame) -> DataFrame:
    """``documents`` as one struct column ``row``, with their ``plain`` and ``spans``.

    Both are arrays of ``(kind, start, end, code)`` sorted by kind (its place in
    ``KINDS``) and start, in characters from 0 with the end left out: ``plain`` what the
    plain patterns find, ``spans`` that and what the trees add. Null texts have none.
    """
    proposed = _propose(documents)
    trees = fit(documents.sparkSession)
    chosen = F.filter("wider", lambda s: _checked(s["code"]) & trees.accept(s["code"]))
    plain = F.filter("plain", lambda s: _checked(s["code"]))
    found = proposed.select("row", plain.alias("plain"), chosen.alias("wider"))
    added = F.filter("wider", lambda s: ~F.exists("plain", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"])))
    return found.select("row", "plain", F.array_sort(F.array_distinct(F.concat("plain", added))).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each personal span of ``text`` replaced by its kind, as ``[EMAIL]``.

    All columns are kept; ``n_chars``, where there is one, is counted anew. Null texts
    stay null.
    """
    text = F.col("row")["text"]
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    tags = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.get(tags, span["kind"]))
        longer = F.struct(span["end"].alias("at"), F.array_append(done["parts"], piece).alias("parts"))
        return F.when(span["start"] >= done["at"], longer).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts"))
        )

    def joined(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    clean = F.when(F.size("spans") == 0, text).otherwise(F.aggregate(by_place, start, replace, joined))
    columns = [clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    redacted = personal_spans(documents).select(*columns)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else redacted


def _propose(documents: DataFrame) -> DataFrame:
    """``row``, and in ``plain`` and ``wider`` the spans that the generators propose."""
    rows = documents.select(F.struct("*").alias("row"))
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    generators = {"plain": PLAIN, "wider": WIDER}
    parts = {}
    for name, group in generators.items():
        for i, g in enumerate(group):
            hinted = text.contains(g.hint) if g.hint == "@" else text.rlike(g.hint)
            parts[f"{name}{i}_found"] = F.when(hinted, F.regexp_extract_all(text, F.lit(g.pattern), F.lit(0)))
            parts[f"{name}{i}_between"] = F.when(hinted, F.split(text, g.pattern))
    cut = rows.select("row", *(column.alias(name) for name, column in parts.items()))
    spans = {
        name: F.concat(*(_spans(f"{name}{i}", KINDS.index(g.kind)) for i, g in enumerate(group)))
        for name, group in generators.items()
    }
    return cut.select("row", *(column.alias(name) for name, column in spans.items()))


def _spans(name: str, kind: int) -> Column:
    """Places and features of the matches in one column, from what lies between them."""
    found, between = F.col(f"{name}_found"), F.col(f"{name}_between")
    steps = F.arrays_zip(
        found.alias("match"),
        F.slice(between, 1, F.size(found)).alias("before"),
        F.slice(between, 2, F.size(found)).alias("after"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(EMPTY).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + F.length(step["before"])
        end = begin + F.length(step["match"])
        code = _code(kind, step["match"], step["before"], step["after"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), code.alias("code"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, start, add, lambda done: done["spans"])).otherwise(F.array().cast(EMPTY))


def _code(kind: int, match: Column, before: Column, after: Column) -> Column:
    """All features of a span as one number, the last bit being whether it passes its rule."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    separators = reduce(lambda a, b: a + b, ((match.contains(c)).cast("int") * (1 << i) for i, c in enumerate(" -.(")))
    octets = F.split(F.regexp_replace(match, r"[\[(](?:\.|dot)[\])]", "."), r"\.")
    checked = {
        "email": F.lit(True),
        "ip": F.forall(octets, lambda o: F.coalesce(o.try_cast("int") <= 255, F.lit(False))) | match.contains(":"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[KINDS[kind]]
    groups = F.size(F.split(F.regexp_replace(match, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+"))
    if KINDS[kind] == "email":
        lead = match.rlike(f"(?i)[^a-z](?:{ENDINGS})[^a-z]*$").cast("int")
    else:
        lead = F.when(match.startswith("+"), 2).when(match.rlike(r"^\(?0"), 1).otherwise(0)
    values = [
        F.lit(kind), F.least(F.length(digits), F.lit(31)), separators, F.least(groups, F.lit(7)), lead,
        _touching(F.right(before, F.lit(1))), _touching(F.left(after, F.lit(1))), _named(F.right(before, F.lit(30))),
    ]
    code = reduce(lambda code, value: code * value[1] + value[0], zip(values, FEATURES.values()), F.lit(0))
    return code * 2 + checked.cast("int")


def _named(before: Column) -> Column:
    """What the words ahead of a span call it: nothing, a person's, or a thing's."""
    ahead = r"(?iu)(?<!\p{L})(?:%s)(?!\p{L})[^\p{L}0-9]*+(?:(?:is|no|nr|num|number|nummer|n[uú]mero|al|an|at|au|me|us)(?!\p{L})[^\p{L}0-9]*+){0,2}$"
    return F.when(before.rlike(ahead % OF_THINGS), 2).when(before.rlike(ahead % OF_PERSONS), 1).otherwise(0)


def _touching(character: Column) -> Column:
    """What is next to a span: nothing, white space or punctuation; a letter; a digit; or another sign."""
    ends = character.rlike(r"""^(?:$|[\s.,;:!?()\[\]{}"'“”„«»¿¡])""")
    return F.when(ends, 0).when(character.rlike(r"^\p{L}"), 1).when(character.rlike("^[0-9]"), 2).otherwise(3)


def _checked(code: Column) -> Column:
    return code % 2 == 1


@dataclass(frozen=True)
class SpanTrees:
    """Boosted trees over the features in a span's code.

    A tree is the number it adds, or ``(feature, most, left, right)``: values up to ``most``
    go left. A span is personal data if the sum is at least ``threshold``.
    """

    trees: tuple
    threshold: float

    def accept(self, code: Column) -> Column:
        sizes = list(FEATURES.values())

        def value(feature: int) -> Column:
            below = reduce(lambda a, b: a * b, sizes[feature + 1 :], 2)
            return F.floor(code / below) % sizes[feature]

        def grown(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(tree)
            feature, most, left, right = tree
            return F.when(value(feature) <= most, grown(left)).otherwise(grown(right))

        return reduce(lambda a, b: a + b, map(grown, self.trees)) >= self.threshold

    def evidence(self, values: list[int]) -> float:
        """The sum for one span's features."""

        def reach(tree) -> float:
            while isinstance(tree, tuple):
                feature, most, left, right = tree
                tree = left if values[feature] <= most else right
            return tree

        return sum(map(reach, self.trees))


def labelled_texts() -> list[tuple[str, int]]:
    """Made-up texts and whether the wider spans in them are personal data."""
    rules = (
        (CLEAR, NEUTRAL + PERSONS, 1), (CLEAR, THINGS + CODES, 0), (UNCLEAR, PERSONS, 1), (UNCLEAR, NEUTRAL + THINGS + CODES, 0),
        (ALWAYS, NEUTRAL + PERSONS + THINGS, 1), (NEVER, NEUTRAL + PERSONS + THINGS, 0),
    )
    return [(place.format(span), label) for spans, places, label in rules for span in spans for place in places]


@lru_cache(maxsize=1)
def fit(spark: SparkSession) -> SpanTrees:
    """Learn from three quarters of the labelled texts; the others set the threshold."""
    texts = spark.createDataFrame(labelled_texts(), "text string, label int").coalesce(1)
    lessons = [
        (r["label"], crc32(r["text"].encode()) % 4 == 0, _features(span["code"]))
        for r in _propose(texts).select("row.*", "wider").collect()
        for span in r["wider"]
        if span["code"] % 2
    ]
    table = spark.createDataFrame([(float(label), *values) for label, kept, values in lessons if not kept], ["label", *FEATURES]).coalesce(1)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    model = GBTClassifier(maxIter=6, maxDepth=5, stepSize=0.5, seed=1).fit(vectors)
    trees = tuple(_tree(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights))
    grown = SpanTrees(trees, 0.0)
    return SpanTrees(trees, _threshold([(grown.evidence(values), label) for label, kept, values in lessons if kept]))


def _features(code: int) -> list[int]:
    values, rest = [], code // 2
    for size in reversed(FEATURES.values()):
        values.append(rest % size)
        rest //= size
    return values[::-1]


def _tree(node, weight: float):
    """A fitted tree as plain numbers and tuples."""
    if node.numDescendants() == 0:
        return weight * node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight)


def _threshold(judged: list[tuple[float, int]]) -> float:
    """The least evidence, 0 at least, from which ``PRECISION`` of the examples are right."""
    right = taken = 0
    lowest = 0.0
    judged = sorted((j for j in judged if j[0] >= 0), reverse=True)
    for i, (evidence, label) in enumerate(judged):
        right, taken = right + label, taken + 1
        if i + 1 == len(judged) or judged[i + 1][0] < evidence:
            lowest = evidence if right >= PRECISION * taken else lowest
    return lowest
