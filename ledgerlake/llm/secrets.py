"""Find secrets in texts, and tell them from look-alikes with a random forest.

Candidates are values assigned to a word such as "password", passwords in URLs,
and long runs of key characters, dots between them included, with a digit among
them. Most are no secrets but numbers, addresses, identifiers or checksums, so a random forest
decides from a candidate's length, its changes between kinds of characters, how
much of it dictionary words cover, the path it is part of and the words beside
it. The forest learns from labelled findings. Where nobody has labelled any,
``label_by_rule`` gives labels to those whose own form or neighbours are beyond
doubt. These keep their labels, and the forest extends them to the rest.

All of it is DataFrame functions and Spark ML. Texts are cut at their
candidates in one pass, so the cost grows with their length only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.keys import unused

#: Characters kept from before and after a candidate.
BESIDE = 80
#: Words beside a candidate that speak for a secret, and for something else.
SECRET_WORDS = r"passw|passphrase|secret(?!ar)|token(?!i[sz])|api.?key|access.?key|private.?key|credential|auth(?!or(?!i[sz]))|bearer"
OTHER_WORDS = r"sha|md5|commit|checksum|digest|uuid|guid|hash|example|sample|dummy|phone|call|card|order|isbn|http|www"
#: A name with a secret word in it, up to the sign that assigns a value to it; a type may stand between them.
NAME = rf"(?i:{SECRET_WORDS})[A-Za-z0-9_-]{{0,40}}[\\\"'\])]{{0,3}}(?:: ?[A-Za-z]{{1,10}})?[ \t]{{0,8}}[:=]"
#: What may stand between that sign and the value.
OPENING = r"[=>]?[ \t]{0,8}(?:(?i:bearer|basic|token)[ \t]{1,3})?(?:\\?[\"'`])?"
#: A value in quotes reaches to the closing one, any other to the next space, quote, tag or URL parameter, without closing punctuation.
VALUE = (
    r"(?<=\\\")[^\"\\\n]++(?=\\\")|(?<=\")(?:[^\"\\\n]|\\.)++(?=\")|(?<=')(?:[^'\\\n]|\\.)++(?=')|(?<=`)[^`\n]++(?=`)"
    r"|(?:[^\s\"'`&<\\.,;:)\]}]|\\(?![\"'n])|&(?![A-Za-z_]\w*+=)|<(?!/?[A-Za-z])|[.,;:)\]}]++(?![\s\"'`<\\]|\z))++"
)
#: At least 16 key characters with a digit among them; single dots join them.
KEY = r"[A-Za-z0-9+/_-]"
TOKEN = (
    rf"(?<!{KEY})(?<!{KEY}\.)(?=[A-Za-z+/_-]*+(?:\.(?={KEY})[A-Za-z+/_-]*+)*+[0-9])(?={KEY}(?:\.?{KEY}){{15}})"
    rf"{KEY}++(?:\.{KEY}++)*+"
)
#: All candidates: groups 2, 4 and 5 hold them, groups 1 and 3 what leads to them.
CANDIDATE = rf"([:=](?<={NAME})(?!//){OPENING})({VALUE})|(://[^\s/:@\"<>]*+:)([^\s/\"<>]+(?=@))|({TOKEN})"
#: Forms that providers give to their keys.
KEY_FORMS = r"^eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*$|^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^sk_(live|test)_[A-Za-z0-9]{16,}$"
#: Bounds of the dictionary and of the values of either label that the forest learns from.
DICTIONARY_WORDS = 500
TRAINING_FINDINGS = 20_000
TREES, DEPTH = 40, 8
#: A candidate is a secret from this probability on.
SECRET = 0.5

FEATURES = ("length", "changes", "digits", "capitals", "vowels", "covered", "slashes", "in_path", "assigned", "named", "quoted", "spaces", "secret_word", "other_word")


def _pieces(text: Column) -> Column:
    """The text cut at its candidates: they are every second piece."""
    mark = "\x01"
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), mark, " ")
    return F.split(F.regexp_replace(plain, CANDIDATE, f"$1$3{mark}$2$4$5{mark}"), mark, -1)


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, number, value, before, after) of every candidate, numbered from 1 within its text.

    Every row of ``docs`` is searched by itself; a NULL text holds nothing.
    """
    cut = docs.select("doc_id", _pieces(F.col("text")).alias("pieces")).where(F.size("pieces") > 1)
    found = F.transform(
        F.sequence(F.lit(1), F.size("pieces") - 1, F.lit(2)),
        lambda i: F.struct(
            ((i + 1) / 2).cast("int").alias("number"),
            F.get("pieces", i).alias("value"),
            F.right(F.get("pieces", i - 1), F.lit(BESIDE)).alias("before"),
            F.left(F.get("pieces", i + 1), F.lit(BESIDE)).alias("after"),
        ),
    )
    return cut.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def label_by_rule(findings: DataFrame) -> DataFrame:
    """``findings`` with ``label``: 1 for certain secrets, 0 for certain look-alikes, NULL for all others."""
    value, before, after = F.col("value"), F.lower("before"), F.col("after")
    named, quoted = before.rlike(f"{NAME}{OPENING}$"), before.rlike("[\"'`]$")
    placeholder = F.lower("value").rlike(r"example|x{4}|(.)\1{7}") | F.lower("value").rlike(
        r"^(true|false|null|none|nil|undefined|str|string|int|bool|bytes)$|^(\$?\{.*|\$[a-z_]+|%[a-z]|<.*>)$|^([^a-z0-9])\3*$"
    )
    in_url = before.rlike(r"://[^\s/:@]*:$") & after.startswith("@")
    number = value.rlike(r"^[0-9+/_.,-]*$")
    other = before.rlike(rf"({OTHER_WORDS})\W{{0,4}}$")
    # A variable, a call, a word of a sentence, or a whole sentence.
    code = value.rlike(rf"(?i)^[a-z_.]*({SECRET_WORDS})[a-z_.]*$|^[a-z_]+(\.[a-z_]+)+$|^[a-z_][\w.]*[(\[]$") | (value.rlike(r"^[A-Za-z_][\w.]*[(\[]") & after.rlike(r"^[)\]]"))
    word = value.rlike("^[A-Za-z][a-z-]{0,14}$") & before.rlike(r":\s+$") & after.rlike(r"^[.,;]?\s+[A-Za-z]")
    sentence = value.rlike(r"(\s\S+){3}") & value.rlike(r"[a-z][.,;:!?](\s|$)")
    like_a_key = ~value.rlike(r"\s") & (quoted | (F.length("value") >= 16) | value.rlike("[A-Za-z].*[0-9]|[0-9].*[A-Za-z]"))
    of_password = before.rlike(r"pass(w|phrase)[a-z0-9_-]*\W*$")
    return findings.withColumn(
        "label",
        F.when(placeholder, 0)
        .when(value.rlike(KEY_FORMS) | in_url, 1)
        .when(other | (number & ~(named & of_password)), 0)
        .when(named & ((~quoted & (code | word)) | sentence), 0)
        .when(named & (like_a_key | number), 1)
        .when(named, None)
        .when(before.rlike("[./@]$") | value.rlike(r"^//|(?i)\.(com|org|net|edu|gov|io|html?|php|jpe?g|png|gif|pdf|js|css|py|txt|json|xml|csv|gz|zip)(/|$)"), 0)
        .when(before.rlike(rf"({SECRET_WORDS})[a-z_]*\W{{0,4}}$") & value.rlike("[A-Za-z]"), 1),
    )


def dictionary(findings: DataFrame) -> list[str]:
    """The most frequent words beside candidates, at most DICTIONARY_WORDS."""
    words = findings.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    counted = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [r.word for r in counted.collect()]


def with_features(findings: DataFrame, words: list[str]) -> DataFrame:
    """``findings`` with the columns FEATURES."""
    value, before = F.col("value"), F.lower("before")
    length = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    uncovered = F.regexp_replace(F.lower(value), "|".join(sorted(words, key=lambda w: (-len(w), w))), "") if words else value
    columns = {
        "length": length,
        "changes": share(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "vowels": share("[aeiouAEIOU]"),
        "covered": 1 - F.length(uncovered) / length,
        "slashes": share("[/]"),
        "in_path": before.rlike(r"[/.@]$") | F.col("after").rlike(r"^[.@/][a-z]"),
        "assigned": before.rlike(r"[=:]\s?[\"']?$"),
        "named": before.rlike(f"{NAME}{OPENING}$"),
        "spaces": share(r"\s"),
        "quoted": before.rlike(r"[\"']$"),
        "secret_word": before.rlike(SECRET_WORDS),
        "other_word": before.rlike(OTHER_WORDS),
    }
    return findings.withColumns({k: c.cast("double") for k, c in columns.items()})


def train_forest(labelled: DataFrame, words: list[str]) -> PipelineModel | float:
    """A random forest from findings with a ``label`` of 0 or 1.

    With labels of one kind only, this label stands for all; without any, 1:
    what nobody told apart stays a finding. Each value counts once per label,
    however often it occurs. At most TRAINING_FINDINGS values of either label
    are learned from, chosen by a hash, and both labels weigh the same: secrets
    are rare among look-alikes.
    """
    values = labelled.where(F.col("label").isin(0, 1)).groupBy(F.col("label").cast("double"), "value").agg(F.min(F.struct("before", "after")).alias("beside"))
    values = values.select("label", "value", "beside.*").checkpoint()
    order = (F.xxhash64("value"), F.col("value"))
    picked = [values.where(F.col("label") == label).orderBy(*order).limit(TRAINING_FINDINGS) for label in (0, 1)]
    sample = with_features(picked[0].unionByName(picked[1]), words).select(*FEATURES, "label").checkpoint()
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return next(iter(size), 1.0)
    sample = sample.withColumn("weight", F.when(F.col("label") == 1, size[0.0] / size[1.0]).otherwise(1.0))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featuresCol="features", labelCol="label", weightCol="weight").fit(assembler.transform(sample))
    return PipelineModel([assembler, forest])


def score_findings(findings: DataFrame, forest: PipelineModel | float, words: list[str], ruled: bool = False) -> DataFrame:
    """``findings`` with ``probability`` and ``is_secret``, by the forest; with ``ruled`` only where ``label_by_rule`` is in doubt."""
    if isinstance(forest, float):
        scored = findings.withColumn("probability", F.lit(forest))
    else:
        scored = forest.transform(with_features(findings, words)).withColumn("probability", vector_to_array("probability")[1])
    if ruled:
        scored = label_by_rule(scored).withColumn("probability", F.coalesce(F.col("label").cast("double"), "probability"))
    return scored.select(*findings.columns, "probability").withColumn("is_secret", F.col("probability") >= SECRET)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, number, value, before, after, probability, is_secret) of every candidate in ``docs``.

    ``labelled`` holds findings with a ``label`` that people gave them; the
    forest then decides alone. Without it, findings of ``docs`` itself are
    labelled by rule, and those that a rule is certain of keep its label.
    """
    findings = find_candidates(docs).checkpoint()
    words = dictionary(findings)
    ruled = labelled is None
    return score_findings(findings, train_forest(label_by_rule(findings) if ruled else labelled, words), words, ruled)


def redact_secrets(docs: DataFrame, scanned: DataFrame, instead: str = "[secret]") -> DataFrame:
    """``docs`` with every secret that ``scanned`` holds for its doc_id replaced; other texts and columns stay as they are.

    Documents without a doc_id count as one: each loses the secrets found in any of them.
    """
    doc, found = unused(docs, "_doc"), unused(docs, "_secrets")
    secrets = scanned.where("is_secret").groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("value").alias(found))
    clean = F.array_join(F.transform(_pieces(F.col("text")), lambda p, i: F.when((i % 2 == 1) & F.array_contains(found, p), instead).otherwise(p)), "")
    return (
        docs.join(secrets, F.col("doc_id").eqNullSafe(F.col(doc)), "left")
        .withColumn("text", F.when(F.col(found).isNull(), F.col("text")).otherwise(clean))
        .select(*docs.columns)
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Every candidate in the documents under ``source`` with its verdict; values appear as a digest and at most a quarter of their characters."""
    found = scan_secrets(spark.read.parquet(f"{source}/documents.parquet"))
    return found.select(
        "doc_id", "number", F.left("value", F.least(F.lit(4), F.length("value") / 4).cast("int")).alias("starts_with"), F.length("value").alias("n_chars"),
        F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"), F.round("probability", 6).alias("probability"), "is_secret",
    )
