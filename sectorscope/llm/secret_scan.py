"""Credentials in documents: candidate words scored by a random forest.

Candidates are long words that look generated, whatever is assigned to a word
that names a credential, and the passwords of addresses.  A forest trained on labelled
findings tells credentials from lookalikes such as commit hashes, identifiers
and placeholders, by the candidate's length, character transitions, dictionary
coverage, path and neighbouring words.  The trained forest becomes one SQL
expression, so a scan is a single pass over the texts without a join or shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm.quality import SPACE, let

MIN_LENGTH = 16
NEAR_WORDS = 3
THRESHOLD = 0.5
REDACTED = "[SECRET]"

# Words that name a credential, and words that name something which only looks like one.
CREDENTIAL_WORDS = "password passwd pwd secret token apikey api_key api-key access_key auth bearer credential private".split()
LOOKALIKE_WORDS = "commit sha sha1 sha256 md5 digest checksum etag uuid guid revision build version hash order invoice tracking".split()
SAMPLE_PATH_WORDS = "test tests example examples sample samples docs fixture fixtures mock demo".split()

# Words common inside placeholders and identifiers.
DICTIONARY = (
    "about access account address admin after api app auth base before build change changeme client cloud code commit config "
    "content copy count create data date default delete demo dev document dummy email enter error event example fake feature "
    "file first for from get group hash header hello here home host id image index info insert item key last link list local "
    "login main message model module my name new null number object order page pass password path place placeholder private "
    "production project public query read release replace request response sample secret send server service session set "
    "source staging start state status string system table test text the this time title to token type update upload url user "
    "value version view web with word world write xxxx your"
).split()

# Prefixes by which services mark the credentials that they issue.
ISSUED = "AKIA ASIA ghp_ gho_ ghs_ glpat- sk_live_ rk_live_ xoxb- xoxp- AIza npm_ SG.".split()


# Words, names in code, small numbers, placeholders, calls, paths and addresses.
ORDINARY = r"^([a-z]*([A-Z][a-z]{2,})*+|[A-Z]+|[0-9]{1,4}|[A-Za-z]*+[._-][A-Za-z._-]*+)$|^[$<{%\[(*/]|[(\[{]|://"


def _any_of(words: list[str]) -> str:
    """One of ``words``, alone or as a part of a name such as ``db_password`` or ``clientSecret``."""
    hump = "(?<=[a-z])(?=[A-Z])"
    return f"(?:(?<![A-Za-z])|{hump})(?i:" + "|".join(re.escape(w) for w in words) + f")(?:(?![A-Za-z])|{hump})"


# Patterns of candidates; the first group is the value, which ends the match.
GENERATED = rf"([A-Za-z0-9_+/.\-]{{{MIN_LENGTH},}}={{0,2}})"
ASSIGNMENT = _any_of(CREDENTIAL_WORDS) + r"""[\w\-]{0,64}\\?["'\]]{0,2}\s*(?:=>|:=|[=:>])\s*"""
# In quotes up to the closing one; otherwise up to the next assignment or closing tag, without final punctuation.
VALUE = r"""\\?["'`]?((?<=")[^"]+(?=")|(?<=')[^']+(?=')|(?:(?![;,&]["']?[\w.\-]+["']?[=:]|</)\S)*[^\s"'`;,.)\]}>\\])"""
ADDRESS = r"""(?:://[^\s/:@]*|(?<![\w.+/\-])[\w.+\-]+):([^\s/"<>]+)(?=@[\w\[])"""


def finding_features(value: Column, before: Column, after: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe a candidate and its surroundings; null context counts as empty."""
    length = F.length(value).cast("double")
    share = lambda count: count.cast("double") / length
    flag = lambda text, pattern: F.coalesce(text, F.lit("")).rlike(pattern).cast("double")
    # What stands between a colon and an @ is a password, unless it is the name in a mail address.
    in_address = flag(before, ":$") * flag(after, "^@")
    mail = flag(before, "(?i)(mail|mailto|contact|from|to|cc):$")
    sample = flag(path, _any_of(SAMPLE_PATH_WORDS))  # sample files name credentials that open nothing
    covered = F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return {
        "length": length,
        "transitions": share(F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))),
        "digits": share(F.regexp_count(value, F.lit("[0-9]"))),
        "distinct": share(F.size(F.array_distinct(F.split(value, "")))),
        "dictionary": 1 - share(F.length(covered)),
        "separators": share(F.regexp_count(value, F.lit("[/._-]"))),
        "symbols": share(F.regexp_count(value, F.lit("[^A-Za-z0-9/._-]"))),
        "ordinary": flag(value, ORDINARY),
        "issued": flag(value, "^(" + "|".join(map(re.escape, ISSUED)) + ")"),
        "credential_near": F.greatest(flag(before, _any_of(CREDENTIAL_WORDS)), in_address * (1 - mail)) * (1 - sample),
        "lookalike_near": F.greatest(flag(before, _any_of(LOOKALIKE_WORDS)), in_address * mail),
        "assigned": flag(before, r"[=:>]\s*[\"']?$"),
        "closed": flag(after, r"^[\"';,]"),
        "sample_path": sample,
    }


def starter_findings(spark: SparkSession, rows: int = 6000, seed: int = 7) -> DataFrame:
    """Labelled findings to start from: invented credentials and lookalikes in typical surroundings.

    Columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    Reviewed findings of the same columns can replace or join them.
    """
    random = Random(seed)
    pick = random.choice
    draw = lambda alphabet, length: "".join(random.choices(alphabet, k=length))
    hexes = lambda length: draw("0123456789abcdef", length)
    mixed = lambda length: draw(ascii_letters + digits, length)
    issued = lambda: pick([lambda: "AKIA" + draw(ascii_uppercase + "234567", 16), lambda: pick(ISSUED[3:]) + mixed(32)])()
    generated = lambda: pick([lambda: hexes(pick([18, 24, 32, 40, 64])), lambda: mixed(pick([20, 24, 40]))])()
    prose = lambda: pick(["", "and then we ", "the following ", "see also ", "of this ", "set it to "])
    sign = lambda: pick(["=", " = ", ": ", '="', ' = "', ': "'])
    path = lambda: pick(["src/app/config", "deploy/settings", "src3", "www/page", "notes"])
    sample_path = lambda: pick(["tests/fixtures/keys", "docs/examples", "src/test/mock"])
    credential = lambda: prose() + pick(CREDENTIAL_WORDS) + sign()
    lookalike = lambda: prose() + pick(LOOKALIKE_WORDS) + pick([" ", *[sign()] * 2])
    address = lambda: prose() + pick(["postgres", "https", "amqp", "mysql", "ftp"]) + "://" + pick(["admin", "app", "root", "user7"]) + ":"
    login = lambda: prose() + pick(["admin", "root", "app", "deploy", "user7"]) + ":"
    mail = lambda: prose() + pick(["mail", "email", "mailto", "contact", "from", "to", "cc"]) + ":"
    syllables = lambda least, most: "".join(random.choices("ba ke lo mi nu ra so ti er st an ing".split(), k=random.randint(least, most)))
    shuffled = lambda text: "".join(random.sample(text, len(text)))
    password = lambda: pick([
        lambda: pick(ascii_letters) + shuffled(pick(ascii_letters) + pick(digits) + mixed(random.randint(3, 11))) + pick(digits),
        lambda: pick(ascii_letters) + shuffled(pick("@!$%:") + pick(digits) + draw(ascii_letters + digits + "@!$%:", random.randint(4, 24))) + pick(digits),
        lambda: pick([str, str.title])(syllables(2, 4)) + draw(digits, random.randint(1, 4)) + pick(["", "!", "$"]),
    ])()
    letters = lambda: draw(ascii_letters, random.randint(16, 40))
    names = lambda count: random.sample(DICTIONARY, count)
    camel = lambda: "".join([syllables(1, 3), *map(str.title, names(3)), syllables(1, 3).title()])
    code = lambda: pick([
        lambda: "${" + "_".join(names(2)).upper() + "}", lambda: "<" + "-".join(names(2)) + ">", lambda: ".".join([syllables(1, 3), *names(2)]),
        lambda: "_".join(names(2)), lambda: pick(names(1)) + "." + camel() + "()", lambda: "/" + "/".join([*names(2), syllables(1, 3)]),
        lambda: "https://" + syllables(2, 4) + ".com/" + pick(names(1)), lambda: "*" * random.randint(3, 12),
    ])()
    plain = lambda: pick([lambda: pick([str, str.title])(syllables(1, 5)), lambda: pick(names(1)), lambda: draw(digits, random.randint(1, 4))])()
    # (is_secret, value, before, path), drawn equally often
    forms = [
        (1, issued, prose, path),
        (1, issued, credential, path),
        (1, generated, credential, path),
        (1, generated, credential, path),
        (0, generated, lookalike, path),
        (0, generated, prose, path),
        (0, generated, credential, sample_path),
        (0, lambda: "-".join(map(hexes, (8, 4, 4, 4, 12))), prose, path),
        (0, lambda: pick("-_/").join([*random.sample(DICTIONARY, 4), draw(digits, 2)]), credential, path),
        (0, lambda: draw(digits, pick([16, 19, 24])), lookalike, path),
        (0, lambda: "".join(random.sample(DICTIONARY, 6)).upper(), prose, path),
        (1, password, credential, path),
        (1, password, credential, path),
        (0, password, credential, sample_path),
        (0, letters, credential, sample_path),
        (1, password, address, path),
        (1, password, login, path),
        (1, letters, credential, path),
        (0, plain, credential, path),
        (0, plain, credential, path),
        (0, code, credential, path),
        (0, camel, lambda: pick([prose, credential])(), path),
        (0, lambda: syllables(2, 4) + pick(["", "." + syllables(2, 3), draw(digits, 2)]), mail, path),
    ]
    found = []
    for _ in range(rows):
        is_secret, value, before, where = pick(forms)
        context = before()
        host = "@" + syllables(2, 4) + pick([".com", ".example:5432/main"])
        after = '"' if context.endswith('"') else host if before in (address, login, mail) else pick(["", "", ",", ";"])
        found.append((value(), context, after, where(), is_secret))
    return spark.createDataFrame(found, "value string, before string, after string, path string, is_secret int")


def train_forest(findings: DataFrame, trees: int = 15, depth: int = 5, seed: int = 7) -> RandomForestClassificationModel:
    """A random forest on labelled findings (columns as in :func:`starter_findings`); unlabelled rows are left out."""
    features = finding_features(F.col("value"), F.col("before"), F.col("after"), F.col("path"))
    rows = findings.where("value <> '' and is_secret is not null").select(
        F.col("is_secret").cast("double").alias("label"), *[column.alias(name) for name, column in features.items()]
    )
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt").fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    )


def forest_share(model: RandomForestClassificationModel, features: list[Column]) -> Column:
    """The share of the forest's trees that vote for a credential, as one expression over ``features``."""
    lines = iter([line.strip() for line in model.toDebugString.splitlines()[1:]])

    def branch() -> Column:
        line = next(lines)
        if line.startswith("Predict:"):
            return F.lit(float(line.split()[1]))
        number, cutoff = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = branch()
        next(lines)  # the matching Else line
        return F.when(features[int(number)] <= float(cutoff), low).otherwise(branch())

    votes = [branch() for line in lines if line.startswith("Tree")]
    return reduce(lambda a, b: a + b, votes) / len(votes)


def findings_in(text: Column, path: Column, model: RandomForestClassificationModel) -> Column:
    """Every candidate of a text, in order, as an array of (``word``, ``value``, ``score``).

    ``word`` counts the white-space separated words before it.  A null text has none.
    """
    words = F.split(F.coalesce(F.ltrim(text), F.lit("")), SPACE)
    generated = lambda word: (F.length(word) >= MIN_LENGTH) & word.rlike(rf"[0-9]|[a-z][A-Z]|[A-Z_]{{{MIN_LENGTH},}}")
    matches = lambda word, pattern: F.arrays_zip(*[
        F.regexp_extract_all(word, F.lit(pattern), F.lit(group)).alias(name) for group, name in enumerate(("match", "value"))
    ])

    def values_in(word: Column, context: Column) -> Column:
        none = F.filter(matches(word, GENERATED), lambda _: F.lit(False))
        named = F.concat(
            F.when(context.rlike(ASSIGNMENT + "$"), matches(word, "^" + VALUE)).otherwise(none),
            matches(word, ASSIGNMENT + VALUE), matches(word, ADDRESS),
        )
        runs = F.when(generated(word), matches(word, GENERATED)).otherwise(none)
        return let(named, lambda n: F.concat(n, F.filter(runs, lambda r: ~F.exists(n, lambda m: m["value"] == r["value"]))))

    def in_word(words: Column, at: Column) -> Column:
        word = F.get(words, at)
        near = F.least(at, F.lit(NEAR_WORDS))
        context = F.array_join(F.slice(words, at - near + 1, near), " ")
        end = lambda found: F.position(found["match"], word) + F.length(found["match"])
        return F.transform(values_in(word, context), lambda found: F.struct(
            at.alias("word"), found["value"].alias("value"),
            F.concat(context, F.lit(" "), F.left(word, end(found) - F.length(found["value"]) - 1)).alias("before"),
            F.substr(word, end(found)).alias("after"),
        ))

    def scored(found: Column) -> Column:
        features = finding_features(found["value"], found["before"], found["after"], path)
        score = let(F.struct(*[c.alias(n) for n, c in features.items()]), lambda f: forest_share(model, [f[n] for n in features]))
        return F.struct(found["word"].alias("word"), found["value"].alias("value"), score.alias("score"))

    assigned = lambda words, at: F.get(words, at).rlike("[=:>].") | F.coalesce(F.get(words, at - 1).rlike("[=:>]$"), F.lit(False))
    places = lambda words: F.filter(
        F.sequence(F.lit(0), F.size(words) - 1), lambda at: generated(F.get(words, at)) | assigned(words, at)
    )
    candidates = let(words, lambda w: F.flatten(F.transform(places(w), lambda at: in_word(w, at))))
    return F.transform(candidates, scored)


def scan_secrets(
    docs: DataFrame, findings: DataFrame | None = None, path_column: str = "source", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per candidate in the whole ``text`` of each document, with the forest's verdict.

    Columns: ``doc_id``, ``word`` (its position), ``length``, ``sha256`` of the
    value, so that a report never repeats a credential, ``score`` and
    ``is_secret``.  ``findings`` are labelled rows to train on (default:
    :func:`starter_findings`).

    Null and empty texts have no candidates; null ids and paths are carried;
    repeated rows and repeated values are all reported; an empty table gives no
    rows.
    """
    model = train_forest(starter_findings(docs.sparkSession) if findings is None else findings)
    found = F.explode(findings_in(F.col("text"), F.col(path_column), model)).alias("found")
    return docs.select("doc_id", found).select(
        "doc_id", "found.word", F.length("found.value").alias("length"), F.sha2("found.value", 256).alias("sha256"),
        "found.score", (F.col("found.score") > threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame | None = None, path_column: str = "source", threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a marker; all other columns and rows stay.

    A credential is replaced wherever the text repeats it, a short one only where
    it is not part of a longer word.
    """
    model = train_forest(starter_findings(docs.sparkSession) if findings is None else findings)
    secrets = F.filter(findings_in(F.col("text"), F.col(path_column), model), lambda f: f["score"] > threshold)
    # The longest first, since a credential may contain another one.
    ordered = F.sort_array(F.transform(secrets, lambda f: F.struct(F.length(f["value"]).alias("length"), f["value"].alias("value"))), asc=False)

    def without(text: Column, found: Column) -> Column:
        quoted = F.replace(found["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q"))
        alone = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), quoted, F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(found["length"] >= MIN_LENGTH, F.replace(text, found["value"], F.lit(REDACTED))).otherwise(
            F.regexp_replace(text, alone, F.lit(REDACTED))
        )

    return docs.withColumn("text", F.aggregate(ordered, F.col("text"), without))
